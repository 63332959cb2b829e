"""The written forms of personal data. Every search here takes time linear in the text."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHECKED_KINDS = ("email", "ip", "card", "phone")
KINDS = (*CHECKED_KINDS, "secret")

# Characters allowed in the local part of an email address (before the @).
MAILBOX_CHARS = string.ascii_letters + string.digits + "._%+-"
# Regex for each PII kind. Emails are matched by domain, then extended left over the local part.
PATTERNS = {
    "email": r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": r"(?:^|[^0-9])([0-9]+\.[0-9]+\.[0-9]+\.[0-9]+)",
    "card": r"[0-9](?:[ -]?[0-9]){15,}",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "secret": r"AKIA[0-9A-Z]{16}"
    r"|(?:password|secret|token|api_key) ?[=:] ?[\"']?([0-9A-Za-z/+_-]{8,})",
}
# Minimum and maximum digit counts, inclusive.
DIGIT_COUNT_RANGES = {"card": (16, 19), "phone": (8, 15)}


class Span(NamedTuple):
    """A half-open range of characters."""

    kind: str
    start: int
    end: int


def find_pattern_matches(
    texts: pa.Array, kinds: Sequence[str]
) -> Iterator[tuple[int, Span, str]]:
    """Yield the row index, span and text of each kind's leftmost non-overlapping matches."""
    for kind in kinds:
        # Prefilter with Arrow's regex engine, which rules out most texts much faster than ``re``.
        has_match = pc.match_substring_regex(texts, PATTERNS[kind]).to_numpy(
            zero_copy_only=False
        )
        for row in np.flatnonzero(has_match).tolist():
            text = texts[row].as_py()
            for start, end in (
                _find_email_spans(text)
                if kind == "email"
                else _find_numeric_spans(text, kind)
            ):
                yield row, Span(kind, start, end), text[start:end]


def is_valid(kind: str, matched_text: str) -> bool:
    """Validate a match: IP octets must be at most 255 and card numbers must pass the Luhn check."""
    if kind == "ip":
        return all(
            int(octet.lstrip("0")[:4] or 0) <= 255 for octet in matched_text.split(".")
        )
    if kind == "card":
        digits = [int(char) for char in reversed(matched_text) if char.isdigit()]
        doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
        return (sum(digits[0::2]) + sum(doubled)) % 10 == 0
    return True


def _find_numeric_spans(text: str, kind: str) -> Iterator[tuple[int, int]]:
    min_digits, max_digits = DIGIT_COUNT_RANGES.get(kind, (0, len(text)))
    for match in re.finditer(PATTERNS[kind], text):
        if min_digits <= sum(map(str.isdigit, match[0])) <= max_digits:
            yield match.span(match.lastindex or 0)


def _find_email_spans(text: str) -> Iterator[tuple[int, int]]:
    min_start = 0
    for domain in re.finditer(PATTERNS["email"], text):
        start = min_start + len(text[min_start : domain.start()].rstrip(MAILBOX_CHARS))
        if start < domain.start():
            yield start, domain.end()
        min_start = domain.end() if start < domain.start() else domain.start()
