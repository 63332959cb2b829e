"""Joins between a large, skewed table and a lookup table of any size.

The lookup table is measured first and broadcast if it is small enough. Otherwise both sides are
shuffled, with hot keys salted and their lookup rows replicated once per salt.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import ArrayType, StringType, StructField

from coembed.functions.names import quoted_columns
from coembed.plans.limits import BROADCAST_BYTES, shuffle_partitions
from coembed.plans.lineage import checkpoint, run_with_metrics
from coembed.plans.skew import HotKeys

# This many salts per shuffle partition distribute a key evenly; more would not help.
SALTS_PER_PARTITION = 8
# Per-row hash table overhead, excluding the values.
ROW_OVERHEAD_BYTES = 32
ID_BYTES = ROW_OVERHEAD_BYTES + 16


class TableSize(NamedTuple):
    """The row count and uncompressed size of a table."""

    n_rows: int
    n_bytes: int


def measure_size(table: DataFrame) -> TableSize:
    """Measure the size of a table with numeric, string and numeric array columns."""
    return TableSize(
        *table.selectExpr(
            "count(1)", f"coalesce({_total_bytes_expr(table)}, 0)"
        ).collect()[0]
    )


def checkpoint_and_measure(table: DataFrame) -> tuple[DataFrame, TableSize]:
    """Checkpoint and measure a table in one pass. Use for tables that are expensive to compute."""
    checkpointed_df, metrics = run_with_metrics(
        table, checkpoint, n_rows="count(1)", n_bytes=_total_bytes_expr(table)
    )
    return checkpointed_df, TableSize(**metrics)


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    join_key: str,
    how: str = "inner",
    size: TableSize | None = None,
    distinct_by: Sequence[str] = (),
) -> DataFrame:
    """Join ``df`` to a lookup ``table`` that has few rows per ``join_key``.

    Args:
        how: ``"inner"`` or ``"left"``.
        size: The size of ``table``, if already measured.
        distinct_by: Columns that identify the rows of ``df``, used to detect hot keys by sampling.
    """
    size = size or measure_size(table)
    if size.n_bytes <= BROADCAST_BYTES.of(df):
        return df.join(broadcast(table), join_key, how)
    return _join_by_size(
        df, table, join_key, how, size, HotKeys.find(df, [join_key], distinct_by)
    )


def attach_pairs(
    pairs: DataFrame,
    table: DataFrame,
    word_columns: Sequence[str],
    context_columns: Sequence[str],
    how: str = "inner",
    repeats: bool = False,
    size: TableSize | None = None,
) -> DataFrame:
    """Look up both ids of each pair ``(i, j)`` in a table with one row per ``id``.

    Args:
        word_columns: Expressions to add to the pair, evaluated on the lookup row for ``i``.
        context_columns: Expressions to add to the pair, evaluated on the lookup row for ``j``.
        how: ``"inner"`` drops pairs with an unmatched id; ``"left"`` keeps them.
        repeats: Whether a pair may have many duplicates. If not, hot ids are detected by sampling.
        size: The size of the lookup columns, if already measured.
    """
    words_df = table.selectExpr("id AS i", *word_columns)
    contexts_df = table.selectExpr("id AS j", *context_columns)
    size = size or measure_size(table.selectExpr("id", *word_columns, *context_columns))
    if size.n_bytes <= BROADCAST_BYTES.of(pairs):
        joined_df = pairs.join(broadcast(words_df), "i", how).join(
            broadcast(contexts_df), "j", how
        )
    else:
        hot_keys = HotKeys.find(
            pairs, ["i", "j"], distinct_by=[] if repeats else ["i", "j"]
        )
        joined_df = _join_by_size(pairs, words_df, "i", how, size, hot_keys)
        joined_df = _join_by_size(joined_df, contexts_df, "j", how, size, hot_keys)
    return joined_df.selectExpr(
        *quoted_columns(pairs), *words_df.columns[1:], *contexts_df.columns[1:]
    )


def mark_known_pairs(
    pairs: DataFrame, ids_df: DataFrame, repeats: bool = False
) -> DataFrame:
    """Add an ``is_known`` flag: whether both ``i`` and ``j`` are among the unique ids in ``ids_df``.

    Ids are usually contiguous apart from a few gaps. If there are too many to broadcast, the
    missing ids are looked up instead, which usually still avoids shuffling the pairs.
    """
    min_id, max_id, n_ids = ids_df.selectExpr(
        "nvl(min(id), 1)", "nvl(max(id), 0)", "count(1)"
    ).collect()[0]
    n_lookup_ids = n_ids
    is_known_expr = "i_listed AND j_listed"
    if n_ids * ID_BYTES > BROADCAST_BYTES.of(ids_df) and max_id - min_id < 2 * n_ids:
        ids_df = ids_df.sparkSession.range(min_id, max_id).join(
            ids_df, "id", "left_anti"
        )
        n_lookup_ids = max_id - min_id + 1 - n_ids
        predicates = (
            f"{key} BETWEEN {min_id} AND {max_id} AND {key}_listed IS NULL"
            for key in ("i", "j")
        )
        is_known_expr = " AND ".join(predicates)
    flags = ["true AS i_listed"], ["true AS j_listed"]
    flagged_df = attach_pairs(
        pairs,
        ids_df,
        *flags,
        "left",
        repeats,
        TableSize(n_lookup_ids, n_lookup_ids * ID_BYTES),
    )
    return flagged_df.selectExpr(
        *quoted_columns(pairs), f"({is_known_expr}) IS TRUE AS is_known"
    )


def bloom_semi_join(
    df: DataFrame, keys_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Semi-join ``df`` to ``keys_df``, dropping nearly all unmatched rows before the shuffle.

    Rows are prefiltered with a Bloom filter of ``keys_df``, in which each key sets three bits of one
    64-bit word. The filter is sized to the broadcast limit, and only nonzero words are broadcast.
    """
    n_words = max(1, BROADCAST_BYTES.of(df) // ID_BYTES)
    hash_expr = f"xxhash64({', '.join(join_keys)})"
    word_index_expr = f"pmod({hash_expr}, {n_words}) AS _word"
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
        for shift in (40, 46, 52)
    )
    bloom_df = keys_df.groupBy(expr(word_index_expr)).agg(
        expr(f"bit_or({mask_expr}) AS _bits")
    )
    candidates_df = df.selectExpr("*", word_index_expr).join(
        broadcast(bloom_df.withColumnRenamed("_word", "_at")),
        expr(f"_word = _at AND ({mask_expr}) & ~_bits = 0"),
        "left_semi",
    )
    return candidates_df.drop("_word").join(keys_df, list(join_keys), "left_semi")


def salted_join(
    df: DataFrame,
    table: DataFrame,
    join_key: str,
    how: str,
    hot_keys: HotKeys,
    hint: str | None = None,
) -> DataFrame:
    """Join ``df`` to ``table``, salting ``hot_keys`` and replicating their lookup rows.

    ``hint`` is a join strategy hint. If omitted, Spark chooses the strategy.
    """
    n_salts_expr = (
        f"least(_parts_needed, {SALTS_PER_PARTITION * shuffle_partitions(df)})"
    )
    # Salting by source partition distributes even identical rows and is stable across task retries.
    salted_df = hot_keys.mark(df, join_key, "_parts_needed").selectExpr(
        *quoted_columns(df), f"pmod(spark_partition_id(), {n_salts_expr}) AS _salt"
    )
    replicated_df = hot_keys.mark(table, join_key, "_parts_needed").selectExpr(
        *quoted_columns(table), f"explode(sequence(0, {n_salts_expr} - 1)) AS _salt"
    )
    return salted_df.join(
        replicated_df.hint(hint) if hint else replicated_df, [join_key, "_salt"], how
    ).drop("_salt")


def _join_by_size(
    df: DataFrame,
    table: DataFrame,
    join_key: str,
    how: str,
    size: TableSize,
    hot_keys: HotKeys,
) -> DataFrame:
    # A shuffle hash join avoids sorting, but only a sort-merge join can spill to disk.
    fits_in_memory = size.n_bytes <= shuffle_partitions(df) * BROADCAST_BYTES.of(df)
    return salted_join(
        df,
        table,
        join_key,
        how,
        hot_keys,
        "shuffle_hash" if fits_in_memory else "merge",
    )


def _total_bytes_expr(table: DataFrame) -> str:
    return f"sum({' + '.join([str(ROW_OVERHEAD_BYTES), *map(_field_bytes_expr, table.schema)])})"


def _field_bytes_expr(field: StructField) -> str:
    if isinstance(field.dataType, ArrayType):
        return f"24 + 8L * coalesce(array_size({field.name}), 0)"
    if isinstance(field.dataType, StringType):
        return f"16L + coalesce(octet_length({field.name}), 0)"
    return "8L"
