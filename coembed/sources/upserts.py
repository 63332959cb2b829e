"""Parquet tables that support incremental upserts without a full rewrite for each batch."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from coembed.plans.lookup import bloom_semi_join
from coembed.sources.manifest import Manifest


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table that inserts new keys and aggregates the values of existing keys.

    A batch of counts updates keys scattered across a much larger table, so the table is stored as
    a few segments with size-tiered compaction. An upsert merges the batch with the newest segments
    only; an older segment is compacted once the combined size of newer ones reaches its own. Reads
    merge the remaining segments, whose number grows logarithmically with the table size.

    Attributes:
        manifest: The manifest whose state lists the table's segments under ``name``.
        keys: The columns that identify a row.
        merges: The aggregate (``sum``, ``min`` or ``max``) for each non-key column. If empty, the
            table is append-only and the caller is responsible for deduplication.
    """

    manifest: Manifest
    name: str
    schema: str
    keys: Sequence[str]
    merges: Mapping[str, str] = field(default_factory=dict)

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Read the committed rows, optionally filtered to the keys in ``only``."""
        df = self._scan(self._parts)
        if only is not None and self._parts:
            df = bloom_semi_join(df, only, self.keys)
        return self._merge(df) if len(self._parts) > 1 else df

    def upsert(self, df: DataFrame) -> dict[str, Any]:
        """Stage a batch with one row per key. Commit the returned change to make it visible."""
        n_retained = self._settled_parts()
        if to_compact := self._parts[n_retained:]:
            df = self._merge(self._scan(to_compact).unionByName(df))
        table_name = self.manifest.write(self.name, df.sortWithinPartitions(*self.keys))
        segment = {"table": table_name, "bytes": self.manifest.folder.size(table_name)}
        return {self.name: [*self._parts[:n_retained], segment]}

    @property
    def _parts(self) -> list[dict[str, Any]]:
        return self.manifest.state.get(self.name, [])

    def _settled_parts(self) -> int:
        """Count the leading segments that are each larger than all newer segments combined."""
        sizes = [segment["bytes"] for segment in self._parts]
        compactable = (
            index for index, size in enumerate(sizes) if size <= sum(sizes[index + 1 :])
        )
        return next(compactable, len(sizes))

    def _scan(self, segments: Sequence[Mapping[str, Any]]) -> DataFrame:
        return self.manifest.read(
            self.schema, *(segment["table"] for segment in segments)
        )

    def _merge(self, df: DataFrame) -> DataFrame:
        if not self.merges:
            return df
        agg_exprs = (
            expr(f"{agg}({column}) AS {column}") for column, agg in self.merges.items()
        )
        return df.groupBy(*self.keys).agg(*agg_exprs)
