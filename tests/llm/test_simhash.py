"""Tests for the Hamming distance join, connected components and near-duplicate removal."""

import random
from itertools import pairwise, product

import numpy as np
import pytest

from coembed.llm.components import EDGES_SCHEMA, connected_components
from coembed.llm.hamming import (
    HISTOGRAM_BITS,
    ProbePlan,
    allocate_thresholds,
    choose_num_partitions,
    group_bits,
    build_hamming_edges,
)
from coembed.llm.simhash import drop_near_duplicates
from coembed.llm.tables import read_table
from coembed.plans.limits import BLOCK_ROWS
from coembed.sources.tables import create_small_dataframe
from tests.llm import plain
from tests.llm.corpus import random_sentence
from tests.support import executed_nodes


def clustered_fingerprints():
    """Generate chains of fingerprints a few bits apart, plus a cluster that shares 40 bits."""
    rng, values = random.Random(9), {0, 2**63, 2**64 - 1}
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(8):
            value ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.choice([1, 4, 4, 5]))
            )
            values.add(value)
    values |= {rng.getrandbits(24) for _ in range(500)}
    return [value - 2**64 * (value >= 2**63) for value in values]


@pytest.mark.parametrize(
    ("max_distance", "n_parts"), [(4, None), (4, 3), (3, 2), (4, 7), (0, 1)]
)
def test_hamming_edges_produce_same_components_as_brute_force(
    spark, options, max_distance, n_parts
):
    options(
        {BLOCK_ROWS.option: 100, "spark.sql.execution.arrow.maxRecordsPerBatch": 70}
    )
    values = clustered_fingerprints()
    df = create_small_dataframe(
        spark, [(value,) for value in values], "fingerprint bigint"
    )
    edges = build_hamming_edges(df, max_distance, n_parts).collect()
    assert plain.components(values, edges) == plain.hamming_components(
        values, max_distance
    )


def test_thresholds_minimize_cost_without_missing_edges():
    costs = np.random.default_rng(0).exponential(size=(3, 6, 50)).cumsum(axis=1)
    valid_allocations = [
        levels for levels in product(range(6), repeat=3) if sum(levels) == 5
    ]
    for row_costs, thresholds in zip(
        costs.transpose(2, 0, 1), allocate_thresholds(costs).T
    ):
        assert tuple(thresholds + 1) == min(
            valid_allocations, key=lambda x: row_costs[range(3), x].sum()
        )


def test_probe_skips_partition_with_skewed_bucket():
    uniform = np.full((2, 1 << HISTOGRAM_BITS), 1e-4)
    skewed = uniform.copy()
    skewed[0, 0] = 1 / 3
    plan = ProbePlan(
        [list(range(13)), list(range(13, 26))], [[skewed], [uniform]], 10**6, 1
    )
    assert allocate_thresholds(plan.costs(np.array([0, 1]))).T.tolist() == [
        [-1, 1],
        [0, 0],
    ]


def test_correlated_bits_share_a_partition():
    group_ids = np.arange(64) % 4
    partitions = group_bits(np.where(group_ids[:, None] == group_ids, -0.8, 0.1), 4)
    assert sorted(map(sorted, partitions)) == [
        list(range(first_bit, 64, 4)) for first_bit in range(4)
    ]


def test_larger_tables_use_wider_bit_partitions():
    assert [
        choose_num_partitions(n_rows, 4) for n_rows in (10**5, 10**8, 10**11)
    ] == [5, 3, 2]


@pytest.mark.usefixtures("large_plans")
def test_connected_components_merges_chains_and_stars_across_tasks(spark):
    chain = random.Random(2).sample(range(-30, 30), 60)
    pairs = [
        *pairwise(chain),
        *((200, leaf) for leaf in range(100, 130)),
        (300, 301),
        (300, 301),
    ]
    edges_df = create_small_dataframe(
        spark, [(max(pair), min(pair)) for pair in pairs], EDGES_SCHEMA
    )
    components = plain.components({node for pair in pairs for node in pair}, pairs)
    expected = sorted(
        (node, min(nodes)) for node, nodes in components.items() if node != min(nodes)
    )
    assert sorted(connected_components(edges_df).collect()) == expected


@pytest.mark.usefixtures("either_plan")
def test_deduplication_keeps_exactly_one_row_per_group(spark):
    text = random_sentence(1, 2000)
    other = random_sentence(2, 50)
    third = random_sentence(3, 50)
    rows = [
        (5, text),
        (3, f"{text} more"),
        (None, text),
        (3, other),
        (3, other),
        (8, None),
    ]
    rows += [(9, ""), (None, third), (None, third)] + [
        (n, other.upper()) for n in range(10, 40)
    ]
    deduped_rows = drop_near_duplicates(
        create_small_dataframe(spark, rows, "doc_id bigint, text string")
    ).collect()
    assert len(deduped_rows) == 4
    assert set(deduped_rows) == {
        (3, f"{text} more"),
        (3, other),
        (8, None),
        (None, third),
    }


def test_deduplication_shuffles_text_once(spark, tiny_dir, options):
    options({"spark.sql.autoBroadcastJoinThreshold": -1})
    nodes = executed_nodes(
        drop_near_duplicates(read_table(spark, tiny_dir, "documents"))
    )
    column_counts = [
        node.output().size() for node in nodes if node.nodeName() == "Exchange"
    ]
    assert sum(n_columns > 1 for n_columns in column_counts) == 1
