"""Size thresholds used to choose an execution plan. They never affect results.

Each is read from the Spark session config, so it can be set like any other Spark option.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame


class Limit(NamedTuple):
    """An integer session option and its default."""

    option: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the value configured in the session of ``df``, or the default."""
        return int(df.sparkSession.conf.get(self.option, str(self.default)))


# Maximum measured size of a table to broadcast.
BROADCAST_BYTES = Limit("spark.coembed.broadcastBytes", 128 << 20)
# Maximum rows per key before the key is split.
GROUP_ROWS = Limit("spark.coembed.groupRows", 100_000)
# Per-task memory budget for one tile's cells and their vectors.
TILE_BYTES = Limit("spark.coembed.tileBytes", 256 << 20)
# Maximum rows on either side of one block of a many-to-many join.
BLOCK_ROWS = Limit("spark.coembed.blockRows", 2048)
# Average number of regions probed per query above which a vector search uses two passes.
ONE_PASS_REGIONS = Limit("spark.coembed.onePassRegions", 8)


def shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured in the session of ``df``."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
