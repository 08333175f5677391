"""Helpers for building small test corpora. All texts here are synthetic."""

import random

import pyarrow.parquet as pq

from tests.support import frame

DOCS_SCHEMA = "doc_id long, text string"

# Extra columns whose names collide with the operators' output and intermediate columns,
# plus a map column, which Spark cannot hash.
CONFLICTING_COLUMNS = {
    name: f"'{name}'"
    for name in (
        *(
            "score",
            "Spans",
            "fingerprint",
            "component_id",
            "root",
            "identity",
            "place",
            "key",
        ),
        *(
            "ids",
            "n_tokens",
            "label",
            "shingles",
            "words",
            "block",
            "kept",
            "others",
            "a.b",
        ),
    )
} | {"extras": "map('k', 1)"}


def generate_text(
    seed,
    num_words,
    syllables=("ta", "ne", "ro", "mi", "su", "ke", "la", "po", "di", "fu"),
):
    """Generate a string of random words that is deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, "12 + 34 = ?"),
    (5, "repeated row"),
    (5, "repeated row"),
    (5, "the same id with another text"),
    (None, "a row without an id"),
    (6, "\x00İ ǅ ß \U0001f600 \u0301 語"),
    (7, generate_text("long", 50_000)),
]


def make_docs(spark, rows):
    return frame(spark, DOCS_SCHEMA, rows)


def make_docs_from_texts(spark, texts):
    return make_docs(spark, list(enumerate(texts)))


def with_conflicting_columns(docs):
    return docs.selectExpr(
        "*", *(f"{value} AS `{name}`" for name, value in CONFLICTING_COLUMNS.items())
    )


def make_edge_case_docs(spark):
    return with_conflicting_columns(make_docs(spark, EDGE_CASE_ROWS))


def collect_by_doc_id(df):
    return {row.doc_id: row for row in df.collect()}


def stored(input_dir, table, key, value):
    """Read a Parquet table into a dict that maps the `key` column to the `value` column."""
    columns = pq.read_table(f"{input_dir}/{table}.parquet").to_pydict()
    return dict(zip(columns[key], columns[value]))
