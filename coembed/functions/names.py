"""Helpers for quoting column names in SQL expressions."""

from __future__ import annotations

from pyspark.sql import DataFrame


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a SQL identifier, escaping any backticks."""
    return f"`{name.replace('`', '``')}`"


def quoted_columns(df: DataFrame) -> list[str]:
    """Return all column names of ``df`` as quoted identifiers."""
    return [quote_identifier(name) for name in df.columns]
