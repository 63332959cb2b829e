"""Detection and splitting of skewed keys that have too many rows for one task."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from coembed.functions import draws
from coembed.functions.names import quoted_columns
from coembed.plans.limits import GROUP_ROWS
from coembed.plans.lineage import checkpoint, run_with_metrics

# A hot key must also exceed this fraction of all rows. That bounds the number of hot keys
# regardless of table size, so they can be broadcast.
MIN_HOT_KEY_FRACTION = 1e-6
# Fraction of rows sampled to estimate hot key sizes. It affects the plan, not the result.
SAMPLE_FRACTION = 0.02


@dataclass(frozen=True)
class HotKeys:
    """Keys that exceed both ``GROUP_ROWS`` and ``MIN_HOT_KEY_FRACTION``, with their split counts."""

    parts: DataFrame | None = None

    @classmethod
    def find(
        cls,
        df: DataFrame,
        key_columns: Sequence[str],
        distinct_by: Sequence[str] = (),
        n_rows: int | None = None,
        rows_per_split: int | None = None,
    ) -> HotKeys:
        """Detect hot keys by counting the ids in the ``key_columns`` of ``df``.

        Args:
            distinct_by: Columns that are nearly unique per row. If given, only a sample is counted,
                and Spark pushes the sampling filter below any aggregation by these columns.
            n_rows: The row count, if known. The scan is skipped if it is too low for a hot key.
            rows_per_split: Maximum rows per split. Overrides ``GROUP_ROWS``.
        """
        rows_per_split = rows_per_split or GROUP_ROWS.of(df)
        if n_rows is not None and n_rows <= rows_per_split:
            return cls()
        if distinct_by:
            df = df.filter(
                f"{draws.uniform(0, 'hot keys', *distinct_by)} < {SAMPLE_FRACTION}D"
            )
            rows_per_split *= SAMPLE_FRACTION
        candidates_df, metrics = run_with_metrics(
            df.selectExpr(f"explode(array({', '.join(key_columns)})) AS _hot_key")
            .groupBy("_hot_key")
            .agg(expr("count(1) AS n")),
            lambda counts_df: checkpoint(counts_df.filter(f"n > {rows_per_split}D")),
            n_counted="sum(n)",
            largest="max(n)",
        )
        threshold = max(rows_per_split, MIN_HOT_KEY_FRACTION * metrics["n_counted"])
        if metrics["largest"] <= threshold:
            return cls()
        n_splits_expr = f"int(ceil(n / {rows_per_split}D)) AS _parts"
        return cls(
            candidates_df.filter(f"n > {threshold}D").selectExpr(
                "_hot_key", n_splits_expr
            )
        )

    def __bool__(self) -> bool:
        return self.parts is not None

    def mark(self, df: DataFrame, key: str, output_column: str) -> DataFrame:
        """Add ``output_column`` with the split count for each row's ``key`` (1 unless it is hot)."""
        if self.parts is None:
            return df.selectExpr("*", f"1 AS {output_column}")
        joined_df = df.join(broadcast(self.parts), expr(f"{key} <=> _hot_key"), "left")
        return joined_df.selectExpr(
            *quoted_columns(df), f"coalesce(_parts, 1) AS {output_column}"
        )
