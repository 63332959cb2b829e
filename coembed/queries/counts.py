"""Queries that read, validate, profile and store co-occurrence counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from coembed.jobs import ingest, publish
from coembed.jobs.deliveries import IncrementalCounts
from coembed.operators import audits, entries, id_ranges
from coembed.plans.lineage import resolve_output_folder
from coembed.queries.inputs import Inputs
from coembed.sources import triples
from coembed.sources.folders import Folder

SAMPLE_SHARE = 0.01
SHARDS = 4
PERCENTS = (50, 75, 90, 95, 99)


def typed_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the first three fields of each text line by position; malformed fields become null."""
    return triples.parse_entries(Inputs(spark, data_dir).table("triple_lines"))


def infer_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each text file's schema and check it against the expected (int, int, double)."""
    return triples.infer_schemas(Inputs(spark, data_dir).table("triple_lines"))


def triple_file_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line count and first line number per text file and validation status."""
    return triples.count_lines_by_status(Inputs(spark, data_dir).table("triple_lines"))


def validate_entries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split the triples into accepted and quarantined rows, and count them by day and status."""
    inputs = Inputs(spark, data_dir)
    output = resolve_output_folder(spark, output, "entries")
    return (
        ingest.split_entries(inputs.triples(), inputs.ids(), output)
        .groupBy(expr("to_date(arrived_at) AS arrival_day"), "status")
        .agg(expr("count(1) AS n_rows"))
    )


def sample_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 1% sample of the triples. Duplicate rows are sampled independently."""
    table_dir = Folder(spark, f"{data_dir}/cooccurrences.parquet")
    row_key = [table_dir.relative("_metadata.file_path"), "_metadata.row_index"]
    triples_df = Inputs(spark, data_dir).triples()
    return entries.sample_entries(triples_df, SAMPLE_SHARE, by=row_key).select(
        "i", "j", "x"
    )


def weighted_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cell's total count, negative log count and weight."""
    return entries.weighted_cells(Inputs(spark, data_dir).cells())


def symmetric_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both (i, j) and (j, i) for each triple."""
    return entries.symmetric_pairs(Inputs(spark, data_dir).triples())


def merge_count_deliveries(
    spark: SparkSession, data_dir: str, output: str | None = None, days_per_run: int = 4
) -> DataFrame:
    """Upsert each day's counts into the stored training table, and return that table.

    The first run stops after ``days_per_run`` daily batches. The second resumes from stored state
    alone and receives the full input again: it skips the days already merged and merges the rest.
    """
    triples_df = Inputs(spark, data_dir).triples()
    output = resolve_output_folder(spark, output, "training-table")
    IncrementalCounts(spark, output).merge(triples_df, at_most=days_per_run)
    table = IncrementalCounts(spark, output)
    table.merge(triples_df)
    return table.read()


def check_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run nine checks that the counts fit a V by V matrix and the saved model has V valid rows."""
    inputs = Inputs(spark, data_dir)
    return audits.check_shape(inputs.triples(), inputs.saved(), inputs.vocab_size())


def id_range_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the id ranges in 1..V missing from the vocabulary, the saved model or the counts."""
    inputs = Inputs(spark, data_dir)
    vocab_size = inputs.vocab_size()
    ids_by_table = {
        "vocabulary": inputs.ids(),
        "model_state": inputs.saved(),
        "cooccurrences": inputs.triples().selectExpr("explode(array(i, j)) AS id"),
    }
    gap_dfs = (
        audits.id_gaps(ids_df, vocab_size).selectExpr(f"'{name}' AS table_name", "*")
        for name, ids_df in ids_by_table.items()
    )
    return reduce(DataFrame.union, gap_dfs)


def symmetry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pairs whose (i, j) and (j, i) counts differ."""
    return audits.symmetry_audit(Inputs(spark, data_dir).triples())


def word_count_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each word's cells, counts and weight; flag where the lagged rule would overshoot."""
    inputs = Inputs(spark, data_dir)
    return audits.word_count_profile(inputs.cells(), inputs.ids())


def approx_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the cell totals, to help choose where to cap the weights."""
    return audits.count_quantiles(Inputs(spark, data_dir).cells(), PERCENTS)


def approx_distinct_contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct contexts per word, to help size a training run."""
    return audits.distinct_contexts(Inputs(spark, data_dir).triples())


def bucket_pairs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the cells as four shards, range-partitioned by word id, and return them."""
    inputs = Inputs(spark, data_dir)
    output = resolve_output_folder(spark, output, "cell-shards")
    return publish.shard_cells(inputs.triples(), inputs.vocab_size(), SHARDS, output)


def balanced_id_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the cell distribution over four equal-width and four load-balanced id ranges."""
    inputs = Inputs(spark, data_dir)
    return id_ranges.compare_range_schemes(inputs.cells(), inputs.vocab_size(), SHARDS)


def renumber_by_frequency(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Remap the cells' ids to 1..V by descending frequency, and write the mapping to ``output``."""
    output = resolve_output_folder(spark, output, "id-mapping")
    renumbered_df = publish.renumber_by_frequency(
        Inputs(spark, data_dir).cells(), output
    )
    return renumbered_df.select("i", "j", "new_i", "new_j", "x")
