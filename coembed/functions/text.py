"""Parsing for the numeric fields of a text triple ``i j x``.

Spark's casts also accept other formats, such as padded values, ``1.5f`` and hexadecimal floats, so
each field is validated against a regex before it is cast.
"""

from __future__ import annotations

INTEGER_PATTERN = r"[+-]?[0-9]++"
NUMBER_PATTERN = (
    rf"(?:{INTEGER_PATTERN}(?:[.][0-9]++)?(?:[eE]{INTEGER_PATTERN})?|NaN|-?Infinity)"
)


def matches(text: str, pattern: str) -> str:
    """True if ``text`` fully matches ``pattern``."""
    return rf"({text} RLIKE r'^{pattern}\z')"


def parse_integer(text: str) -> str:
    """Parse ``text`` as a 64-bit integer, or null if it is invalid."""
    return f"IF({matches(text, INTEGER_PATTERN)}, try_cast({text} AS bigint), NULL)"


def parse_double(text: str) -> str:
    """Parse ``text`` as the nearest double, or null if it is invalid."""
    return f"IF({matches(text, NUMBER_PATTERN)}, try_cast({text} AS double), NULL)"
