"""The operators' definitions in the plainest Python, to compare the operators with."""

import re
import string
from collections import Counter
from hashlib import sha256
from itertools import combinations

from xxhash import xxh64_intdigest

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def digest(text):
    return sha256(text.encode()).hexdigest()


def spaced_words(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def bare_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def windows(words, length):
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def matching_window_positions(words, length, is_wanted):
    """The places of the words in a window that ``is_wanted``."""
    starts = (
        start
        for start, window in enumerate(windows(words, length))
        if is_wanted(window)
    )
    return {place for start in starts for place in range(start, start + length)}


def find_license_positions(text, names):
    words = bare_words(text)
    return sorted(
        (start, label)
        for label, phrase, _ in names
        for start, window in enumerate(windows(words, len(phrase.split())))
        if " ".join(window) == phrase
    )


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for done, char in enumerate(left, 1):
        above, row = row, [done]
        for place, other in enumerate(right):
            row.append(
                min(above[place] + (char != other), above[place + 1] + 1, row[-1] + 1)
            )
    return row[-1]


def quality_counts(text):
    words = spaced_words(text)
    lines = list(filter(spaced_words, (text or "").split("\n")))
    seen = Counter(windows(words, 8))
    n_repeat = len(matching_window_positions(words, 8, lambda window: seen[window] > 1))
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        n_repeat,
        len(words) < 20 or 100 * n_repeat > 30 * len(words),
    )


def without_repeats(texts, length):
    """The words that each text keeps."""
    all_words = list(map(spaced_words, texts))
    seen = Counter(window for words in all_words for window in windows(words, length))
    for words in all_words:
        removed = matching_window_positions(
            words, length, lambda window: seen[window] > 1
        )
        yield [word for place, word in enumerate(words) if place not in removed]


def compute_contamination(texts, items, length=13):
    """For each text, its number of words, the places of its hit words and the items that hit."""
    owners = {}
    for item_id, text in items:
        if words := bare_words(text):
            for window in windows(words, min(length, len(words))):
                owners.setdefault(window, set()).add(item_id)
    lengths = set(map(len, owners))
    for words in map(bare_words, texts):
        hit = set().union(
            *(matching_window_positions(words, n, owners.__contains__) for n in lengths)
        )
        found = {
            item
            for n in lengths
            for one in windows(words, n)
            for item in owners.get(one, ())
        }
        yield len(words), hit, sorted(str(item) for item in found - {None})


def find_pii_spans(text):
    def passes(kind, wording):
        digits = [int(char) for char in wording if char in string.digits][::-1]
        luhn = sum(digits[::2]) + sum(
            2 * digit - 9 * (digit > 4) for digit in digits[1::2]
        )
        if kind == "ip":
            return max(map(int, wording.split("."))) <= 255
        if kind == "card":
            return 16 <= len(digits) <= 19 and luhn % 10 == 0
        return kind == "email" or 8 <= len(digits) <= 15

    return [
        (kind, *match.span())
        for kind, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if passes(kind, match[0])
    ]


def simhash(text):
    words = spaced_words((text or "").translate(LOWER))
    shingles = windows(words, min(4, len(words))) if words else []
    hashes = Counter(
        xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    )
    votes = (
        sum(n for value, n in hashes.items() if value >> bit & 1) for bit in range(64)
    )
    return sum(1 << bit for bit, n in enumerate(votes) if 2 * n > len(shingles))


def components(nodes, links):
    """The set of nodes that each node is connected to."""
    sets = {node: {node} for node in nodes}
    for left, right in links:
        if sets[left] is not sets[right]:
            merged = sets[left] | sets[right]
            sets.update(dict.fromkeys(merged, merged))
    return sets


def hamming_components(fingerprints, max_distance):
    pairs = combinations(set(fingerprints), 2)
    links = ((a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance)
    return components(fingerprints, links)
