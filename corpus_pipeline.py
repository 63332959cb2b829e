"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. Its result
is written to Parquet before the next stage reads it, so an executor failure recomputes at most
one stage. All stages except the last preserve their input columns.

Every stage handles empty tables, nulls in any column, duplicate rows and arbitrary extra columns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from coembed.llm.decontamination import find_contamination
from coembed.llm.frames import passthrough_columns
from coembed.llm.pii import find_personal_data, train_on_patterns
from coembed.llm.quality import clean_lines
from coembed.llm.queries import pack_documents
from coembed.llm.simhash import drop_near_duplicates
from coembed.llm.stages import run_stages
from coembed.llm.tables import read_table
from coembed.plans.lineage import resolve_output_folder


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove non-prose lines and drop documents that fail the rules, such as null or empty ones."""
    return _apply_text_operator(
        docs, lambda df: clean_lines(df).filter("kept"), "clean_text"
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash (Hamming distance <= 4), keeping one lowest-id row per cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Documents with no words are kept."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    is_clean = ~col("contaminated")
    return _apply_text_operator(
        docs, lambda df: find_contamination(df, benchmark).filter(is_clean)
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put markers in place of personal data and credentials. Every row stays; a null text too."""
    tagger = train_on_patterns(docs)
    return _apply_text_operator(
        docs, lambda df: find_personal_data(df, tagger), "masked_text"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences. Return one row per segment, with its token ids."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed segments.

    Rerunning with the same ``output_dir`` resumes after the last completed stage.
    """
    return run_stages(
        spark, STAGES, sf_dir, resolve_output_folder(spark, output_dir, "corpus")
    )


def _apply_text_operator(
    docs: DataFrame,
    operator: Callable[[DataFrame], DataFrame],
    new_text_col: str | None = None,
) -> DataFrame:
    """Return the rows kept by ``operator``, replacing ``text`` with ``new_text_col`` if given.

    Other columns are passed through in a struct to avoid name collisions with the operator's output.
    """
    passthrough = struct(*passthrough_columns(docs, ["text"]))
    result = operator(docs.select("doc_id", "text", passthrough.alias("row")))
    overrides = {"text": col("text")}
    if new_text_col:
        text = when(col("text").isNotNull(), col(new_text_col))
        overrides = {"text": text, "n_chars": length(text).cast("long")}
    columns = (
        overrides.get(name, col("row")[name]).alias(name) for name in docs.columns
    )
    return result.select(*columns)
