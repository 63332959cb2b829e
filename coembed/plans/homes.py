"""Partitioning for small batches that colocates each cell with the model row of one of its ids.

An id has few cells per batch, so grid partitioning replicates its model row about once per cell,
for both ids of the cell. Here every id has an *owner* tile that holds its model row. A cell is
assigned to the owner tile of its less frequent id (``host``). Only the row of its other id
(``guest``) is replicated to that tile, and one replica of a frequent id serves many cells. The
replica count never exceeds the cell count, regardless of the number of tiles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline

from coembed.functions import draws
from coembed.plans.skew import HotKeys
from coembed.plans.tiling import (
    GridShape,
    Tiles,
    Widening,
    tile_by_grid_shape,
    streamed_grid_shape,
    choose_tile_count,
    min_tile_count,
)

# When both ids have fewer cells than this, it hardly matters which one is replicated.
FREQUENT_ID_MIN_CELLS = 200

REPLICA_KEYS = ("guest", "by_word", "tile")


class ColocatedTiles(Tiles):
    """Cells partitioned by the owner tile of their ``host`` id.

    ``by_word`` is true when the replicated ``guest`` id is the word rather than the context.
    """

    def __init__(
        self, cells: DataFrame, n_tiles: int, widen: Widening | None, on_disk: bool
    ):
        super().__init__(cells, n_tiles, "guest", [], widen, on_disk)
        self.cells = self.cells.selectExpr(
            "IF(by_word, guest, host) AS i", "IF(by_word, host, guest) AS j", "*"
        )

    def at_home(self, table: DataFrame) -> DataFrame:
        """Set ``tile`` to the owner tile of each row's ``id`` and partition by it."""
        return self._by_tile(
            table.withColumn("tile", expr(_owner_tile_expr("id", self.n_tiles)))
        )

    def with_routes(self, table: DataFrame) -> DataFrame:
        """Partition a table with :meth:`at_home` and add the tiles each ``id`` is replicated to."""
        replicas = self.cells.groupBy(*REPLICA_KEYS).agg(self._lots)
        route_expr = "struct(by_word, visited AS tile, lots)"
        routes = (
            self.at_home(replicas.toDF("id", "by_word", "visited", "lots"))
            .groupBy("id", "tile")
            .agg(expr(f"collect_list({route_expr}) AS {self._routes_column}"))
        )
        return self.at_home(table).join(routes.hint("merge"), ["id", "tile"], "left")

    def carried_by(self, table: DataFrame) -> list[str]:
        """Return the routing columns that :meth:`with_routes` added to ``table``, if any."""
        route_columns = super().carried_by(table)
        return ["tile", *route_columns] if route_columns else []

    def join_both(
        self,
        cells: DataFrame,
        table: DataFrame,
        column_pairs: Sequence[tuple[str, str]],
    ) -> DataFrame:
        """Inner-join both ids of ``cells`` to a table that has routing columns.

        ``column_pairs`` lists the (word, context) columns to select; each pair must share a type.
        Replicas are sort-merge joined to the sorted cells, so each task builds a hash table only
        for its own partition of ``table``.
        """
        replica_exprs = (
            f"IF(by_word, {word}, {context}) AS guest_{word}"
            for word, context in column_pairs
        )
        replicas = (
            table.drop("tile")
            .select("*", inline(self._routes_column))
            .filter(self._is_used)
            .selectExpr("tile", "by_word", *replica_exprs, "id AS guest")
        )
        local_rows = table.selectExpr(
            "id AS host", "tile", *(name for pair in column_pairs for name in pair)
        )
        joined = cells.join(self._by_tile(replicas).hint("merge"), list(REPLICA_KEYS))
        return joined.join(
            local_rows.hint("shuffle_hash"), ["host", "tile"]
        ).selectExpr(
            *cells.columns,
            *(
                f"IF(by_word, guest_{word}, {word}) AS {word}"
                for word, _ in column_pairs
            ),
            *(
                f"IF(by_word, {context}, guest_{word}) AS {context}"
                for word, context in column_pairs
            ),
        )

    def _sort_keys(self, batch_columns: Sequence[str], order: str) -> Sequence[str]:
        return REPLICA_KEYS


def tiles_for_batches(
    cells: DataFrame,
    n_cells: int,
    dim: int,
    n_batches: int,
    widen: Widening | None = None,
) -> Tiles:
    """Partition cells with the colocated or grid layout, whichever shuffles fewer rows per batch.

    A grid is cheaper when most ids have many cells even within a batch. Small tables always use a
    grid and skip the estimate.
    """
    shape = streamed_grid_shape(
        cells, choose_tile_count(cells, n_cells, dim), dim, may_merge=True
    )
    n_tiles = shape.n_rows * shape.n_columns
    if min_tile_count(cells, n_cells, dim) > 1:
        assigned_cells = _assign_owner_tiles(cells, n_cells, n_tiles)
        if _reduces_shuffle(assigned_cells, shape, n_batches):
            return ColocatedTiles(
                assigned_cells.drop("i", "j"), n_tiles, widen, on_disk=shape.is_merged
            )
    return tile_by_grid_shape(cells, n_cells, shape, widen)


def _owner_tile_expr(key: str, n_tiles: int) -> str:
    return draws.slot("home", n_tiles, key)


def _assign_owner_tiles(cells: DataFrame, n_cells: int, n_tiles: int) -> DataFrame:
    """Add ``by_word``, ``guest``, ``host`` and ``tile`` to each cell."""
    hot_keys = HotKeys.find(
        cells, ["i", "j"], ["i", "j"], n_cells, FREQUENT_ID_MIN_CELLS
    )
    marked = hot_keys.mark(hot_keys.mark(cells, "i", "i_parts"), "j", "j_parts")
    return (
        marked.selectExpr(*cells.columns, "i_parts > j_parts AS by_word")
        .selectExpr(
            "bigint(IF(by_word, i, j)) AS guest",
            "bigint(IF(by_word, j, i)) AS host",
            "*",
        )
        .selectExpr("*", f"{_owner_tile_expr('host', n_tiles)} AS tile")
    )


def _reduces_shuffle(
    assigned_cells: DataFrame, shape: GridShape, n_batches: int
) -> bool:
    """Estimate from a batch-sized sample whether colocation shuffles fewer rows than a grid.

    Each replica costs two shuffled rows: the replica itself and the partial sum sent back. A
    colocated ``host`` id costs only the partial sum.
    """
    key_sets = (
        ", ".join(REPLICA_KEYS),
        "host, by_word",
        f"i, {draws.slot('j', shape.n_columns, 'j')}",
        f"j, {draws.slot('i', shape.n_rows, 'i')}",
    )
    n_replicas, n_local_rows, n_word_replicas, n_context_replicas = (
        assigned_cells.filter(f"{draws.slot('trial batch', n_batches, 'i', 'j')} = 0")
        .selectExpr(*(f"approx_count_distinct(xxhash64({keys}))" for keys in key_sets))
        .first()
    )
    return 2 * n_replicas + n_local_rows < 2 * (n_word_replicas + n_context_replicas)
