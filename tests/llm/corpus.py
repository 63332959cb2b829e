"""Small test corpora. All texts, addresses, numbers and credentials are synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq

from coembed.sources.tables import to_arrow_table, create_small_dataframe

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}
SYLLABLES = {
    "aa": "ka ki ko ta ti to ma mi mo ra ri ro".split(),
    "bb": "sch ung ver ein ach lich bei öst übe".split(),
    "cc": "при вет мир сло во дом ный ать".split(),
}


def random_sentence(seed, n_words, lang="aa"):
    """Generate a reproducible sentence of ``n_words`` random words."""
    rng = random.Random(seed)
    return (
        " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(n_words))
        + "."
    )


BENCHMARK_ITEMS = [
    (10, random_sentence("item", 30)),
    (9, random_sentence("item", 14)),
    (2, "Short, short ITEM"),
    (2, "another text of item two"),
    (None, "item without id"),
    (4, None),
    (5, "?!"),
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "one",
    "12 34 !!",
    "́",
    "nul\x00byte and\xa0other spaces\x1c\x85 İstanbul ΟΔΟΣ é 😀 <|endoftext|> it's",
    "😀é MIT  License; cc-BY cc by\nGNU general\tPublic license, the apache license",
    "submit licenses, mit licensed, acc by",
    "é a.b@c.de@f.gh x@y 1.2.3.4.5.6.7.8 1.2.3.256 4111 1111 1111 1111 +1 (555) 010-9999",
    "again " * 100,
    "#*$%&|<>\n\n\nsame line.\nsame line.\n \n ",
    random_sentence("copy", 60),
    random_sentence("copy", 60),
    random_sentence("copy", 60).replace(" ", "\n ", 9),
    random_sentence("copy", 60).upper(),
    random_sentence("near", 400),
    random_sentence("near", 400) + " tail",
    f"{random_sentence(1, 30)} {random_sentence('passage', 35)} {random_sentence(2, 30)}",
    f"{random_sentence('passage', 35)} {random_sentence(3, 30)} {random_sentence('just short', 34)}",
    f"{random_sentence('just short', 34)} {random_sentence(4, 30)}",
    f"{random_sentence(5, 40)} {random_sentence('item', 30).upper()} {random_sentence(6, 40)}",
    f"{random_sentence(7, 400)} {random_sentence('item', 13)}",
    f"{random_sentence(8, 20)} short short item, another text of item two; item without id",
    "\n".join(random_sentence(f"long {line}", 50) for line in range(400)),
    *(
        random_sentence(f"{lang} {n}", 40, lang)
        for lang in ("bb", "cc")
        for n in range(6)
    ),
]
URLS = [
    None,
    "",
    "example.com/en/",
    "://",
    "http://com",
    "http://com/",
    "HTTP://WWW.Example.COM/en/a?b#c",
    "http://a.www.example.com/en/",
    "http://awww.example.com/en/",
    "http://example.com/EN/",
    "http://example.com/en",
    "http://example.com?x=/en/",
    "http://example.com:80/en/",
    "http://internet/es/",
    "http://É.net/fr/\nx#://y.com/",
]


def make_edge_case_tables():
    """Build tables with nulls in every column, duplicate rows and duplicate ids."""
    langs = [None] * 8 + ["aa"] * (len(EDGE_CASE_TEXTS) - 20) + ["bb"] * 6 + ["cc"] * 6
    docs = [
        (n, text, langs[n], "web", len(text or ""))
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    docs += [(-(2**63), random_sentence("twice", 50), "aa", None, None)] * 2
    docs += [(3, random_sentence("same id", 50), None, None, None)]
    docs += [
        (None, x, "aa", None, None)
        for x in (None, random_sentence("copy", 60), random_sentence("no id", 50))
    ]
    pages = [(n, url, None) for n, url in enumerate(URLS)] + [(None, URLS[6], "")] * 2
    return {
        "documents": docs,
        "benchmark": BENCHMARK_ITEMS + BENCHMARK_ITEMS[:1],
        "pages": pages,
    }


def write_folder(folder, tables):
    for name, schema in SCHEMAS.items():
        pq.write_table(
            to_arrow_table(tables.get(name, []), schema),
            Path(folder, f"{name}.parquet"),
        )
    return str(folder)


def read_rows(folder, table_name, *columns):
    table = pq.read_table(Path(folder, f"{table_name}.parquet"), columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]


def documents(spark, texts):
    """Create a DataFrame from ``texts`` with sequential ``doc_id`` values starting at 0."""
    return create_small_dataframe(
        spark, list(enumerate(texts)), "doc_id bigint, text string"
    )


def collect_sorted(df):
    return sorted(df.collect(), key=lambda row: row.doc_id)
