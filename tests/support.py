"""Test helpers for comparing tables, inspecting plans and querying data without Spark."""

import duckdb
import numpy as np
import pyarrow as pa

from coembed.sources.tables import SCHEMAS


def run_sql(data_dir, sql):
    """Run a DuckDB query over the tables in a data directory and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def collect_sorted_rows(table):
    """Return the rows of a DataFrame or Arrow table as a sorted list of tuples, nulls last."""
    if not isinstance(table, pa.Table):
        table = table.toArrow()
    rows = (tuple(row.values()) for row in table.to_pylist())
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def assert_same_table(frame, expected):
    """Assert that column names, types and rows match, ignoring row order.

    Floats are compared with a tolerance because summation order can vary.
    """
    actual = frame.toArrow()
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_list(field.type)
    ]
    scalar_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    sort_keys = [(field.name, "ascending") for field in scalar_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        left, right = actual[name].combine_chunks(), expected[name].combine_chunks()
        assert left.is_null() == right.is_null(), name
        if pa.types.is_list(left.type):
            assert left.value_lengths() == right.value_lengths(), name
            left, right = left.flatten(), right.flatten()
        assert left.type == right.type, name
        if pa.types.is_floating(left.type):
            values = (column.to_numpy(zero_copy_only=False) for column in (left, right))
            np.testing.assert_allclose(*values, rtol=1e-9, atol=1e-9, err_msg=name)
        else:
            assert left == right, name


def get_executed_plan(frame):
    """Execute a DataFrame and return its final physical plan as a string."""
    frame.collect()
    plan = frame._jdf.queryExecution().executedPlan()
    return (
        plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
    ).toString()


def executed_nodes(frame):
    """Execute a DataFrame and list its final plan nodes breadth-first, excluding cached subplans."""
    frame.collect()
    nodes = [frame._jdf.queryExecution().executedPlan()]
    for node in nodes:
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        else:
            nodes += [node.children().apply(n) for n in range(node.children().size())]
    return nodes
