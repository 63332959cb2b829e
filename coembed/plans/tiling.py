"""One-time partitioning of matrix cells for iterative jobs.

Cells are partitioned into tiles and cached, one tile per partition, along with *routing tables* that
map each id to the tiles containing it. Each iteration sends a parameter only to those tiles. Cells are
never reshuffled and the model is never broadcast, so a task holds only the parameters for its own
cells, regardless of model size. After executor loss, a tile is recomputed from the stored cells.

A table that is routed repeatedly can store its routes in a column to avoid the routing joins.
"""

from __future__ import annotations

import copy
import math
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    collect_list,
    expr,
    inline,
    struct,
)

from coembed.functions import draws
from coembed.plans.blocks import Kernel, apply_to_groups
from coembed.plans.limits import BROADCAST_BYTES, TILE_BYTES
from coembed.plans.lookup import ID_BYTES
from coembed.plans.skew import HotKeys

# Below this many cells per tile, task overhead outweighs the extra parallelism.
MIN_TILE_CELLS = 20_000

OTHER_SIDE = {"i": "j", "j": "i"}

Widening = Callable[[DataFrame], DataFrame]


class GridShape(NamedTuple):
    """Grid dimensions, and whether words use a sort-merge join instead of a hash join."""

    n_rows: int
    n_columns: int
    is_merged: bool = False


class Tiles:
    """Cached cells with a ``tile`` column. Use as a context manager to unpersist them on exit."""

    def __init__(
        self,
        cells: DataFrame,
        n_tiles: int,
        order: str,
        keys: Sequence[str],
        add_columns: Widening | None = None,
        is_merged: bool = False,
    ):
        """Partition ``cells`` by tile, sorted by batch (``lot``), if present, and the id column ``order``.

        ``keys`` are the id columns used to route parameters. ``add_columns`` is applied after
        partitioning, so the columns it adds are not shuffled.

        If ``is_merged`` is set, cells are sorted by ``order`` across all batches, and :meth:`join`
        uses a sort-merge join for that key, which needs no hash table.
        """
        batch_columns = ["lot"] if "lot" in cells.columns else []
        self.n_tiles = n_tiles
        self.merged_key = order if is_merged else None
        partitioned_df = self._by_tile(cells).sortWithinPartitions(
            *self._sort_keys(batch_columns, order)
        )
        # Sort-merge tiles are so large that caching them in memory would leave too little for the joins.
        storage_level = (
            StorageLevel.DISK_ONLY if is_merged else StorageLevel.MEMORY_AND_DISK_DESER
        )
        self.cells = (
            add_columns(partitioned_df) if add_columns else partitioned_df
        ).persist(storage_level)
        # Later plans can rely on the cache's partitioning only once it is materialized.
        n_cells = self.cells.count()
        # Each route has a bitmask of the batches that use it; batch ids equal modulo 64 share a bit.
        batch_mask = expr(
            f"bit_or(shiftleft(1L, {'lot' if batch_columns else 0})) AS lots"
        )
        routing_tables = {
            key: self.cells.groupBy(key, "tile").agg(batch_mask) for key in keys
        }
        self._lots, self._is_used = batch_mask, "true"
        # A unique column name prevents one layout's routes from being used with another layout.
        self._routes_column = f"routes_{uuid4().hex}"
        self._has_few_routes = n_cells * ID_BYTES <= BROADCAST_BYTES.of(cells)
        self._routes = {
            key: (
                routes_df if self._has_few_routes else routes_df.repartition(key)
            ).persist()
            for key, routes_df in routing_tables.items()
        }
        self._cached = [*self._routes.values(), self.cells]

    def __enter__(self) -> Tiles:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.close()

    def close(self) -> None:
        """Unpersist the cached cells and routing tables."""
        for cached_df in self._cached:
            cached_df.unpersist()

    def of_lots(self, batch_ids: Iterable[int]) -> Tiles:
        """Return a view filtered to ``batch_ids``, skipping ids and cache blocks with no matching cells."""
        view, batch_ids = copy.copy(self), sorted(batch_ids)
        view.cells = self.cells.filter(col("lot").isin(batch_ids))
        view._is_used = f"lots & ({' | '.join(f'shiftleft(1L, {batch_id})' for batch_id in batch_ids)}) != 0"
        return view

    def with_routes(self, df: DataFrame) -> DataFrame:
        """Add a column with the routes of each ``id``. An id has at most two routes per tile."""
        routes_df = (
            self.cells.selectExpr("*", "stack(2, i, true, j, false) AS (id, by_word)")
            .groupBy("id", "by_word", "tile")
            .agg(self._lots)
            .groupBy("id")
            .agg(
                collect_list(struct("by_word", "tile", "lots")).alias(
                    self._routes_column
                )
            )
        )
        return df.join(routes_df.hint("merge"), "id", "left")

    def carried_by(self, df: DataFrame) -> list[str]:
        """Return the columns of ``df`` that :meth:`with_routes` added, if any."""
        return [name for name in df.columns if name == self._routes_column]

    def address(self, df: DataFrame, key: str) -> DataFrame:
        """Replicate each row of ``df``, keyed by ``i`` or ``j``, for every tile containing its id."""
        if self.carried_by(df):
            return (
                df.select("*", inline(self._routes_column))
                .filter(f"by_word = {key == 'i'} AND {self._is_used}")
                .drop(self._routes_column, "by_word", "lots")
            )
        routes_df = self._routes[key].filter(self._is_used).drop("lots")
        return df.join(
            routes_df.hint("broadcast" if self._has_few_routes else "merge"), key
        )

    def join(
        self,
        cells: DataFrame,
        lookup_df: DataFrame,
        join_key: str,
        projection: Sequence[str] = (),
    ) -> DataFrame:
        """Inner-join ``lookup_df`` to ``cells``, which is ``self.cells`` filtered or with added columns.

        ``projection`` lists expressions over ``lookup_df`` to join in place of its columns.
        """
        routed_df = self.address(lookup_df, join_key)
        partitioned_df = self._by_tile(
            routed_df.selectExpr("tile", *projection, join_key)
            if projection
            else routed_df
        )
        hint = "merge" if join_key == self.merged_key else "shuffle_hash"
        return cells.join(partitioned_df.hint(hint), ["tile", join_key])

    def apply(
        self,
        cells: DataFrame,
        routed_df: DataFrame,
        kernel: Kernel,
        schema: str,
        derived_columns: Sequence[str] = (),
    ) -> DataFrame:
        """Run ``kernel`` on each tile's ``cells`` and the rows of ``routed_df`` for that tile.

        ``derived_columns`` are expressions added to the routed rows after the shuffle.
        """
        partitioned_df = self._by_tile(routed_df).selectExpr("*", *derived_columns)
        return apply_to_groups(cells, partitioned_df, ["tile"], kernel, schema)

    def _sort_keys(self, batch_columns: Sequence[str], order: str) -> Sequence[str]:
        return ["tile", order] if self.merged_key else [*batch_columns, order]

    def _by_tile(self, df: DataFrame) -> DataFrame:
        return df.repartitionById(self.n_tiles, "tile")


def tile_by_grid(
    cells: DataFrame,
    n_cells: int,
    dim: int,
    add_columns: Widening | None = None,
    streamed: bool = False,
    may_merge: bool = False,
) -> Tiles:
    """Partition cells into a 2D grid of tiles, with rows keyed by word and columns by context.

    Each id then occurs in one grid row or column, which bounds its vector's replication factor at
    about the square root of the tile count. A hot id is split across several rows or columns.

    Set ``streamed`` if the tiles are used only for :meth:`Tiles.join`, where a task holds their
    parameters in memory but streams their cells. This allows larger tiles and less replication.
    Also set ``may_merge`` if the caller buffers no per-word sums when the input is sorted by word.
    With many ids, a sort-merge join is then used, which allows even larger tiles.
    """
    n_tiles = choose_tile_count(cells, n_cells, dim)
    shape = (
        streamed_grid_shape(cells, n_tiles, dim, may_merge)
        if streamed
        else _square_grid_shape(n_tiles)
    )
    return tile_by_grid_shape(cells, n_cells, shape, add_columns)


def tile_by_grid_shape(
    cells: DataFrame, n_cells: int, shape: GridShape, add_columns: Widening | None
) -> Tiles:
    """Like :func:`tile_by_grid`, with an explicit grid shape."""
    n_rows, n_columns, is_merged = shape
    # An id needs another grid row or column only if it has too many cells in a single tile.
    hot_keys = HotKeys.find(cells, ["i", "j"], n_rows=math.ceil(n_cells / n_columns))
    marked_df = hot_keys.mark(hot_keys.mark(cells, "i", "i_parts"), "j", "j_parts")
    row_expr = _grid_index_expr("i", n_rows, f"ceil(i_parts / {n_columns})")
    column_expr = _grid_index_expr("j", n_columns, f"ceil(j_parts / {n_rows})")
    tiled_df = marked_df.selectExpr(
        *cells.columns, f"{row_expr} * {n_columns} + {column_expr} AS tile"
    )
    return Tiles(tiled_df, n_rows * n_columns, "i", ["i", "j"], add_columns, is_merged)


def tile_by_key(
    cells: DataFrame, n_cells: int, dim: int, key: str, hot_keys: HotKeys
) -> Tiles:
    """Partition cells into tiles by ``key`` alone, so one task processes all cells of an id.

    The cells of a hot id are split across several tiles instead, and have ``is_split`` set.
    """
    n_tiles = choose_tile_count(cells, n_cells, dim)
    tiled_df = hot_keys.mark(cells, key, "parts").selectExpr(
        *cells.columns,
        "parts > 1 AS is_split",
        f"{_grid_index_expr(key, n_tiles, 'parts')} AS tile",
    )
    return Tiles(tiled_df, n_tiles, key, [OTHER_SIDE[key]])


def _grid_index_expr(key: str, n_buckets: int, n_splits_expr: str) -> str:
    """Return SQL for a cell's grid row or column: the bucket of ``key``, salted by the other id."""
    return draws.slot(
        key, n_buckets, key, draws.slot("part", n_splits_expr, OTHER_SIDE[key])
    )


def min_tile_count(cells: DataFrame, n_cells: int, dim: int) -> int:
    """Return the minimum tile count that keeps each tile's cells and vectors within ``TILE_BYTES``."""
    bytes_per_cell = 8 * (dim + 8)
    return math.ceil(n_cells * bytes_per_cell / TILE_BYTES.of(cells))


def choose_tile_count(cells: DataFrame, n_cells: int, dim: int) -> int:
    """Choose a tile count that respects ``TILE_BYTES`` and avoids idle cores in the last task wave."""
    n_cores = cells.sparkSession.sparkContext.defaultParallelism
    min_tiles = min_tile_count(cells, n_cells, dim)
    if min_tiles > n_cores:
        return n_cores * math.ceil(min_tiles / n_cores)
    # Use at least two tiles, because Spark would reshuffle a single partition for each join.
    return max(2, min_tiles, min(n_cores, n_cells // MIN_TILE_CELLS))


def _square_grid_shape(n_tiles: int) -> GridShape:
    n_columns = math.isqrt(n_tiles)
    return GridShape(math.ceil(n_tiles / n_columns), n_columns)


def streamed_grid_shape(
    cells: DataFrame, max_tiles: int, dim: int, may_merge: bool
) -> GridShape:
    """Choose a grid shape that keeps each tile's join hash tables within ``TILE_BYTES``.

    A task uses about the same amount again for spillable aggregation or sort-merge buffers.
    """
    n_cores = cells.sparkSession.sparkContext.defaultParallelism
    if max_tiles <= n_cores:
        return _square_grid_shape(max_tiles)
    n_words, n_contexts = cells.select(*map(approx_count_distinct, OTHER_SIDE)).first()
    # Number of vectors that fit in a hash table and in a sort buffer, including keys and pointers.
    hash_capacity, sort_capacity = (
        TILE_BYTES.of(cells) / (8 * (dim + overhead)) for overhead in (16, 9)
    )
    side_length = (n_words + n_contexts) / hash_capacity
    n_tiles = min(max_tiles, n_cores * max(1, math.ceil(side_length**2 / n_cores)))
    # Hash-joining both sides is faster as long as the sums fit in memory alongside the parameters.
    if may_merge and (2 * side_length) ** 2 > n_cores:
        n_rows = max(math.ceil(n_words / sort_capacity), math.isqrt(n_cores))
        n_columns = math.ceil(max(n_contexts / hash_capacity, n_cores / n_rows))
        if n_rows * n_columns <= n_tiles:
            return GridShape(n_rows, n_columns, is_merged=True)
    return _square_grid_shape(n_tiles)
