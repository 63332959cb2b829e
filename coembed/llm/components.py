"""Connected components over an edge list with 64-bit node ids."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from coembed.llm.frames import Columns, look_up, map_partitions, store
from coembed.plans.limits import GROUP_ROWS

# Edges always point from the larger node id to the smaller one.
EDGES_SCHEMA = "node bigint, root bigint"

Edges = tuple[np.ndarray, np.ndarray]


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node id in its component.

    Alternates large-star and small-star steps (Kiveris et al., 2014), which takes a logarithmic
    number of passes even on long chains. Between rounds, each task contracts its partition's edges.
    """
    buffer_size = GROUP_ROWS.of(edges)

    def contract_partition(batches):
        edge_batches = (
            (batch["node"].to_numpy(), batch["root"].to_numpy()) for batch in batches
        )
        return compact_edges(edge_batches, buffer_size)

    while True:
        edges = store(
            map_partitions(edges.distinct(), contract_partition, EDGES_SCHEMA), "links"
        )
        if _is_star_forest(edges):
            return edges
        edges = _small_star(store(_large_star(edges), "links"))


def compact_edges(edge_batches: Iterable[Edges], buffer_size: int) -> Iterator[Columns]:
    """Compact a stream of edges, about ``buffer_size`` at a time, preserving connectivity."""
    buffer, n_buffered = [], 0
    for batch in edge_batches:
        buffer.append(np.stack(batch))
        n_buffered += len(batch[0])
        if n_buffered >= buffer_size:
            yield _to_star_edges(np.hstack(buffer))
            buffer, n_buffered = [], 0
    if n_buffered:
        yield _to_star_edges(np.hstack(buffer))


def _to_star_edges(edges: np.ndarray) -> Columns:
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = nodes[roots] != nodes
    return {"node": nodes[is_non_root], "root": nodes[roots[is_non_root]]}


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    return (
        edges.selectExpr("stack(2, node, true, root, false) AS (id, has_root)")
        .groupBy("id")
        .agg(expr("any(has_root) AND count(1) > 1 AS is_open"))
        .filter("is_open")
        .count()
        == 0
    )


def _get_min_roots(edges: DataFrame) -> DataFrame:
    return store(edges.groupBy("node").agg(F.min("root").alias("least")), "least-roots")


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_roots = _get_min_roots(edges).withColumnRenamed("node", "root")
    return look_up(edges, min_roots, "root", "left").selectExpr(
        "node", "nvl(least, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to the smallest of them."""
    node_expr = "if(root = least, node, root) AS node"
    return look_up(edges, _get_min_roots(edges), "node").selectExpr(
        node_expr, "least AS root"
    )
