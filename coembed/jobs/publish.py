"""Jobs that export models and cells for downstream consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from coembed.functions import vectors
from coembed.functions.scalars import in_id_range, is_valid_count
from coembed.operators import id_ranges
from coembed.operators.entries import sum_cells
from coembed.operators.parameters import MODEL_COLUMNS, merge_vocabulary
from coembed.plans.lineage import checkpoint, save
from coembed.plans.parallel import run_concurrently
from coembed.settings import DEFAULTS, Settings


def export_word_vectors(
    model: DataFrame, vocabulary: DataFrame, output_path: str
) -> DataFrame:
    """Write ``w + wc`` for each word in ``vocabulary (id, word)`` as a ``table`` and as ``text``.

    Each text line holds a label and the vector components, separated by single spaces. A word that
    would break this format is labelled ``#<id>``. Returns the saved table.
    """
    label = r"IF(word RLIKE r'^[^ \t\r\n]++\z', word, concat('#', id)) AS label"
    word_vectors = model.join(vocabulary, "id").selectExpr(
        "id", label, f"{vectors.elementwise('w', 'wc', '+')} AS vec"
    )
    table = save(word_vectors, f"{output_path}/table")
    lines = table.selectExpr("concat_ws(' ', label, CAST(vec AS array<string>))")
    lines.write.text(f"{output_path}/text", lineSep="\n")
    return table


def upsert_model_vocabulary(
    model: DataFrame, ids: DataFrame, output_path: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write a model with one valid row for each of ``ids``; return the action taken per id."""
    merged = checkpoint(merge_vocabulary(model, ids, settings))
    save(merged.filter("action != 'removed'").select(*MODEL_COLUMNS), output_path)
    return merged


def shard_model(
    model: DataFrame, vocab_size: int, n_buckets: int, output_path: str
) -> DataFrame:
    """Write a model to ``shards/bucket=<n>``, partitioned by id range; return the saved shards.

    Rows with an id outside 1..``vocab_size`` are written to ``rejected``.
    """
    is_valid = in_id_range("id", vocab_size)
    shards = id_ranges.bucket_ids(model.filter(is_valid), vocab_size, n_buckets)
    return _write_shards(shards, model.filter(f"{is_valid} IS NOT TRUE"), output_path)


def shard_cells(
    triples: DataFrame, vocab_size: int, n_buckets: int, output_path: str
) -> DataFrame:
    """Write cells to ``shards/bucket=<n>``, partitioned by word id range; return the saved shards.

    Triples with an invalid count or an id outside 1..``vocab_size`` are written to ``rejected``.
    """
    conditions = (
        is_valid_count("x"),
        in_id_range("i", vocab_size),
        in_id_range("j", vocab_size),
    )
    is_valid = f"({' AND '.join(conditions)})"
    shards = id_ranges.bucket_pairs(
        sum_cells(triples.filter(is_valid)), vocab_size, n_buckets
    )
    return _write_shards(shards, triples.filter(f"{is_valid} IS NOT TRUE"), output_path)


def renumber_by_frequency(cells: DataFrame, output_path: str) -> DataFrame:
    """Write a mapping of all ids to 1..V, most frequent first, and add the new ids to the cells."""
    cells = checkpoint(cells)
    return id_ranges.renumber_cells(
        cells, save(id_ranges.frequency_ranks(cells), output_path)
    )


def _write_shards(
    shards: DataFrame, rejected: DataFrame, output_path: str
) -> DataFrame:
    # Each shard is a partition directory that every task writes to. One task per shard would be
    # skewed, because the id range of the most frequent words holds most of the cells.
    saved_shards, _ = run_concurrently(
        shards.sparkSession,
        lambda: save(shards, f"{output_path}/shards", ["bucket"]),
        lambda: save(rejected, f"{output_path}/rejected"),
    )
    return saved_shards
