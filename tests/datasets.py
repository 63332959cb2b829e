"""Builders for small test datasets. All content, including malformed text, is synthetic."""

import math
from datetime import datetime, timedelta

import numpy as np
import pyarrow.parquet as pq

from coembed.sources.tables import SCHEMAS, to_arrow_table

NAN, INF = math.nan, math.inf
INT64_MAX = 2**63 - 1
MONDAY = datetime(2025, 3, 3)

EDGE_CASE_LINES = [
    None,
    "",
    " ",
    "1 2",
    "1  2 3.0",
    " 1 2 3.0",
    "1 2 3.0 ",
    "1 2 3.0 4",
    "1\t2\t3.0",
    "1 2 3.0\r",
    "1 2 3.0 ",
    "1 2 3.",
    "1 2 .5",
    "1 2 3,5",
    "1 2 1.5f",
    "1 2 0x1p3",
    '"1" 2 3',
    "7.0 2 3",
    "+1 +002 +3E+1",
    "1 2 1e2",
    "1 2 1e999",
    "1 2 1e-999",
    "1 2 NaN",
    "1 2 nan",
    "1 2 Infinity",
    "1 2 -Infinity",
    "1 2 +Infinity",
    "1 2 -0.0",
    "0 2 3",
    "1 -1 3",
    "١ 2 3",
    "3000000000 2 1.5",
    f"{INT64_MAX} 2 1.5",
    f"{INT64_MAX + 1} 2 1.5",
    f"{-INT64_MAX - 1} 2 1.5",
    "word context weight",
    "1 2 " + "0" * 40_000 + "7",
]


def write_folder(path, tables):
    """Write each table to ``path`` as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            to_arrow_table(tables.get(name, []), schema), path / f"{name}.parquet"
        )
    return str(path)


def make_edge_case_tables():
    """Build tables with 30 words, a hot key in a third of the rows, and all kinds of invalid values."""
    rng = np.random.default_rng(1)

    def sample_skewed_ids(n, low=1):
        return np.where(rng.random(n) < 1 / 3, low, rng.integers(low, 31, n)).tolist()

    def sample_counts(n):
        return (np.ceil(rng.lognormal(2, 2, n) * 16) / 16).tolist()

    def make_cells(n):
        edge_cases = [
            (None, 1, 1.0),
            (-1, 2, 1.0),
            (1, 1, NAN),
            (2, 2, None),
            (2, 3, INF),
            (3, 16, 1.0),
        ]
        zero_sum_rows = [(40, 5, 2.5), (40, 5, -2.5)]
        return [
            *zip(sample_skewed_ids(n, 0), sample_skewed_ids(n, 0), sample_counts(n)),
            *edge_cases,
            *zero_sum_rows,
        ]

    triples = [
        *zip(sample_skewed_ids(500), sample_skewed_ids(500), sample_counts(500)),
        *[(1, 2, 0.25)] * 200,
    ]
    triples += [(3, 4, x) for x in (None, 0.0, -1.0, NAN, INF)] + [(31, 32, 100.0)]
    triples += [(bad_id, 1, 2.0) for bad_id in (None, 0, -1, 99, INT64_MAX)] + [
        (1, None, 2.0)
    ]
    hours = sorted(rng.integers(0, 72, len(triples)).tolist())
    arrival_times = [MONDAY + timedelta(hours=hour) for hour in hours]
    delays = rng.choice([0, 1, 24, 25, 90, -30, None], len(triples))
    pairs = [
        *zip(sample_skewed_ids(60), sample_skewed_ids(60)),
        (None, 1),
        (1, None),
        (99, 1),
        (5, 5),
    ]
    lines = [f"{i} {j} {x}" for i, j, x in triples[:90]]
    files = [
        lines[:60],
        lines[40:] + EDGE_CASE_LINES,
        ["3000000000 1 2", "1 2 3"],
        [None],
        ["x"],
    ]
    files.append(["\ufeff1 2 3"])
    words = [
        "cat",
        "Cat",
        None,
        "",
        "two words",
        "tab\tbed",
        "line\n",
        "é",
        "é",
        "😀",
        "cat",
    ]
    return {
        "cooccurrences": [
            (
                *triples[n],
                None if delay is None else arrival_time - timedelta(hours=delay),
                arrival_time,
            )
            for n, delay, arrival_time in zip(
                rng.permutation(len(triples)), delays, arrival_times
            )
        ],
        "triple_lines": [
            (file_id, line_no, line)
            for file_id, content in enumerate(files, start=-1)
            for line_no, line in enumerate(content, start=1)
        ],
        "vocabulary": [
            (n, words[n % len(words)]) for n in range(1, 36) if n not in (9, 20, 21)
        ],
        "model_state": _make_saved_model(rng),
        "word_vectors": _make_wide_vectors(rng),
        "word_probes": [
            (n, *probe)
            for n, probe in enumerate(
                [
                    (1, 2, 3),
                    (1, 2, 3),
                    (4, 4, 5),
                    (2, 1, 6),
                    (10, 11, 1),
                    (13, 1, 2),
                    (25, 1, 2),
                ]
                + [(None, 1, 2), (99, 1, 2), (1, None, 2), (3, 1, 13)]
            )
        ],
        "pair_requests": [
            (n, i, j, None if n % 7 == 0 else MONDAY) for n, (i, j) in enumerate(pairs)
        ]
        + [(1, *pairs[1], MONDAY)] * 30,
        "pair_gradients": [(i, j, rng.normal()) for i, j in pairs]
        + [(1, 2, g) for g in (None, 0.0, NAN, -INF, *[0.5] * 30)],
        "left_cells": make_cells(120),
        "right_cells": make_cells(90),
        "factor_cells": make_cells(150),
        "lineitem": [(i, j % 5, x) for i, j, x in triples[:200]]
        + [(None, 1, 1.0), (1, 7, -1.0)],
    }


def _make_saved_model(rng):
    """Build model rows for ids 0-30 except 2, 7 and 8, with duplicate parameters and corrupt rows."""
    rows = {
        n: [n, *rng.normal(0, 0.5, (2, 4)).tolist(), *rng.normal(size=2)]
        + [*rng.uniform(1, 3, (2, 4)).tolist(), *rng.uniform(1, 3, 2)]
        for n in range(31)
        if n not in (2, 7, 8)
    }
    rows[11] = [11, *rows[10][1:]]
    corruptions = [
        (1, None),
        (2, [1.0] * 3),
        (1, [1.0, None, 1.0, 1.0]),
        (3, None),
        (4, NAN),
    ]
    corruptions += [(5, [1.0, 0.0, 1.0, 1.0]), (6, [1.0] * 5), (8, INF)]
    for n, (column, value) in enumerate(corruptions, start=22):
        rows[n][column] = value
    rows[30][1] = rows[30][2] = []
    return [tuple(row) for row in rows.values()]


def _make_wide_vectors(rng):
    """Build vectors with more ties than fit in a top-k result, a zero vector and invalid vectors."""
    rows = {n: rng.normal(size=32).tolist() for n in range(1, 26)}
    rows |= {n: rows[10] for n in (11, *range(40, 55))} | {13: [0.0] * 32, 0: rows[3]}
    invalid_vectors = [
        None,
        [],
        [1.0] * 5,
        [1.0] * 300,
        *([value] + [1.0] * 31 for value in (None, NAN, INF)),
    ]
    return [*rows.items(), *enumerate(invalid_vectors, start=26)]
