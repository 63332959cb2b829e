"""Read headerless text files with one ``i j x`` triple per line, delimited by single spaces.

A *lines* DataFrame has the columns ``file_id`` and ``raw_line``. Files are read as plain text
rather than CSV, so that invalid lines can be quarantined verbatim with a rejection reason.
"""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from coembed.functions import text
from coembed.functions.names import quoted_columns
from coembed.functions.scalars import is_finite
from coembed.plans.lineage import checkpoint
from coembed.plans.lookup import lookup_join, checkpoint_and_measure
from coembed.sources.tables import file_stream_reader

log = logging.getLogger(__name__)

# Candidate types for schema inference, ordered from narrowest to widest.
FIELD_TYPES = ("int", "bigint", "double", "string")

QUARANTINE_SCHEMA = "file_id string, raw_line string, status string"

_IS_BLANK = "(raw_line IS NULL OR raw_line = '')"
_STRIP_TRAILING_CR = (
    r"IF(endswith(raw_line, '\r'), left(raw_line, length(raw_line) - 1), raw_line)"
)


class MalformedLinesError(ValueError):
    """Raised in strict mode when lines cannot be parsed as triples."""


class LineFormat(NamedTuple):
    """Options for lenient line parsing. All are disabled by default.

    Attributes:
        extra_fields: Whether to ignore fields after the third.
        crlf: Whether to strip one trailing carriage return, accepting both LF and CRLF endings.
    """

    extra_fields: bool = False
    crlf: bool = False


class TripleScan(NamedTuple):
    """The triples parsed from text files and the number of malformed lines."""

    entries: DataFrame
    n_malformed: int


def read_lines(spark: SparkSession, path: str, line_end: str = "\n") -> DataFrame:
    """Read the lines of the text files at ``path``.

    ``file_id`` is the source file path. A file too large for one writer may be stored as part files
    in a ``file_id=<id>`` partition directory, in which case the partition value is used instead.
    """
    lines = spark.read.text(path, lineSep=line_end)
    return lines.selectExpr(_file_id_expr(lines), "value AS raw_line")


def read_numbered_lines(
    spark: SparkSession, path: str, line_end: str = "\n"
) -> DataFrame:
    """Read lines like :func:`read_lines`, adding a 1-based ``line_no`` within each file.

    Large files are still read in parallel; per-split line counts determine each split's offset.
    Part files are ordered by name.
    """
    lines = spark.read.text(path, lineSep=line_end)
    lines = checkpoint(
        lines.selectExpr(
            _file_id_expr(lines),
            "struct(_metadata.file_name, _metadata.file_block_start) AS first_byte",
            "xxhash64(_metadata.file_path, _metadata.file_block_start) AS split",
            "monotonically_increasing_id() AS serial",
            "value AS raw_line",
        )
    )
    n_preceding_lines = (
        "sum(n_lines) OVER (PARTITION BY file_id ORDER BY first_byte) - n_lines"
    )
    split_offsets, size = checkpoint_and_measure(
        lines.groupBy("file_id", "first_byte", "split")
        .agg(expr("count(1) AS n_lines"), expr("min(serial) AS first_serial"))
        .selectExpr("split", f"{n_preceding_lines} - first_serial + 1 AS shift")
    )
    with_offsets = lookup_join(lines, split_offsets, "split", size=size)
    return with_offsets.selectExpr("file_id", "serial + shift AS line_no", "raw_line")


def read_lines_stream(
    spark: SparkSession,
    path: str,
    files_per_batch: int | None = None,
    line_end: str = "\n",
) -> DataFrame:
    """Stream lines from text files under ``path``, with the source file path as ``file_id``."""
    lines = file_stream_reader(spark, files_per_batch).text(path, lineSep=line_end)
    return lines.selectExpr("_metadata.file_path AS file_id", "value AS raw_line")


def read_cooccurrences(
    spark: SparkSession, path: str, strict: bool = False, line_end: str = "\n"
) -> TripleScan:
    """Read text triples as ``file_id, i, j, x`` without validating value ranges.

    Blank lines are skipped. Other lines that are not two 64-bit integers and a number are counted
    and dropped; with ``strict`` they raise :class:`MalformedLinesError`.
    """
    parsed = _with_fields(read_lines(spark, path, line_end).filter(f"NOT {_IS_BLANK}"))
    is_triple = "n_fields = 3 AND i IS NOT NULL AND j IS NOT NULL AND x IS NOT NULL"
    malformed = parsed.filter(f"NOT ({is_triple})")
    n_malformed, example_file = malformed.selectExpr(
        "count(1)", "min(file_id)"
    ).collect()[0]
    if n_malformed:
        message = f"{n_malformed} malformed lines at {path}, some of them in file {example_file}"
        if strict:
            raise MalformedLinesError(message)
        log.warning(message)
    return TripleScan(
        parsed.filter(is_triple).select("file_id", "i", "j", "x"), n_malformed
    )


def parse_entries(lines: DataFrame) -> DataFrame:
    """Parse the first three fields of each non-blank line, ignoring any extra fields.

    A missing or unparseable field becomes null without affecting the other columns.
    """
    return _with_fields(lines.filter(f"NOT {_IS_BLANK}")).drop("raw_line", "n_fields")


def classify_lines(
    lines: DataFrame,
    vocab_size: int | None = None,
    line_format: LineFormat = LineFormat(),
) -> DataFrame:
    """Add ``i``, ``j``, ``x`` and a ``status``: ``good``, ``blank`` or the first failed check."""
    is_out_of_range = (
        f"greatest(i, j) > {vocab_size}" if vocab_size is not None else "false"
    )
    line_expr = _STRIP_TRAILING_CR if line_format.crlf else "raw_line"
    status_expr = f"""CASE
        WHEN nvl({line_expr}, '') = '' THEN 'blank'
        WHEN n_fields {"<" if line_format.extra_fields else "!="} 3 THEN 'field_count'
        WHEN i IS NULL OR j IS NULL THEN 'id_text'
        WHEN x IS NULL THEN 'count_text'
        WHEN i <= 0 OR j <= 0 THEN 'id_not_positive'
        WHEN NOT {is_finite("x")} THEN 'count_not_finite'
        WHEN x <= 0 THEN 'count_not_positive'
        WHEN {is_out_of_range} THEN 'id_out_of_range'
        ELSE 'good' END"""
    parsed = _with_fields(lines, line_expr)
    return parsed.selectExpr(
        *quoted_columns(lines), "i", "j", "x", f"{status_expr} AS status"
    )


def filter_valid_lines(classified: DataFrame) -> DataFrame:
    """Return the triples that are valid for training, as ``file_id, i, j, x``."""
    return classified.filter("status = 'good'").select("file_id", "i", "j", "x")


def filter_invalid_lines(classified: DataFrame) -> DataFrame:
    """Return the invalid lines to quarantine, as ``file_id, raw_line, status``."""
    invalid = classified.filter("status NOT IN ('good', 'blank')")
    return invalid.select("file_id", "raw_line", "status")


def count_lines_by_status(lines: DataFrame) -> DataFrame:
    """Count each file's lines by status, with the ``line_no`` where the status first occurs."""
    return (
        classify_lines(lines)
        .groupBy("file_id", "status")
        .agg(expr("count(1) AS n_lines"), expr("min(line_no) AS first_line_no"))
    )


def infer_schemas(lines: DataFrame) -> DataFrame:
    """Infer the narrowest types of each file's first three fields from all its non-blank lines.

    ``fits`` indicates whether they match the expected schema of int, int and double.
    """
    columns = ("i", "j", "x")
    types = ", ".join(f"'{name}'" for name in FIELD_TYPES)
    type_exprs = (
        f"coalesce(elt(max({_type_index_expr(c)}), {types}), 'string')" for c in columns
    )
    return (
        lines.filter(f"NOT {_IS_BLANK}")
        .selectExpr("file_id", "split(raw_line, ' ') AS fields")
        .selectExpr(
            "file_id",
            "size(fields) AS n_fields",
            *(f"get(fields, {position}) AS {c}" for position, c in enumerate(columns)),
        )
        .groupBy("file_id")
        .agg(
            expr("count(1) AS n_lines"),
            expr("max(n_fields) AS max_fields"),
            *(
                expr(f"{type_expr} AS {c}_type")
                for c, type_expr in zip(columns, type_exprs)
            ),
        )
        .selectExpr(
            "*", "i_type = 'int' AND j_type = 'int' AND x_type = 'double' AS fits"
        )
    )


def _file_id_expr(text_lines: DataFrame) -> str:
    column = "file_id" if "file_id" in text_lines.columns else "_metadata.file_path"
    return f"string({column}) AS file_id"


def _with_fields(lines: DataFrame, line_expr: str = "raw_line") -> DataFrame:
    """Add the parsed columns ``i``, ``j``, ``x`` and ``n_fields`` (capped at four)."""
    struct_expr = f"""named_struct(
        'i', {text.parse_integer("get(fields, 0)")},
        'j', {text.parse_integer("get(fields, 1)")},
        'x', {text.parse_double("get(fields, 2)")},
        'n_fields', size(fields))"""
    # The inline generator blocks predicate pushdown, which would reparse the line for each filter.
    return lines.selectExpr("*", f"split({line_expr}, ' ', 4) AS fields").selectExpr(
        *quoted_columns(lines), f"inline(array({struct_expr}))"
    )


def _type_index_expr(field: str) -> str:
    """Build SQL for the 1-based ``FIELD_TYPES`` index of a field's narrowest type.

    The expression is null for an empty field.
    """
    return f"""CASE
        WHEN {text.parse_integer(field)} IS NOT NULL THEN IF(try_cast({field} AS int) IS NULL, 2, 1)
        WHEN {text.matches(field, text.NUMBER_PATTERN)} THEN 3
        WHEN {field} != '' THEN 4 END"""
