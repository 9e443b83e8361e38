"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

import duckdb

from salesrefine import definitions

DOCUMENT_SCHEMA = "doc_id long, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE  two",
    "É\u00a0é İ ß 漢字 🙂\x00x \u2028y",
    "\n leading and trailing \n",
    "x" * 70_000,
    "again " * 3_000,
]
# Column names that can collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "rank",
    "digest",
    "copy",
    "words",
    "lines",
    "kept",
    "starts",
    "fingerprint",
    "n_words",
    "a.b",
)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lowercase(text):
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return (text or "").encode().lower().decode()


def prose(seed, n_words=80):
    """Generate sentences of random words, distinct for each seed."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices("abcdefghij", k=rng.randint(4, 7))) for _ in range(n_words)
    )
    return " ".join(word + "." * (i % 10 == 9) for i, word in enumerate(words))


def documents(spark, texts, partitions=3):
    """Create a documents DataFrame from ``(doc_id, text)`` pairs, or from plain texts numbered from zero."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(partitions)


def collect_by_id(df, key_col="doc_id"):
    return {row[key_col]: row for row in df.collect()}


def run_reference_sql(name, **tables):
    """Run the named SQL definition on the given DataFrames in DuckDB and return its rows keyed by ``doc_id``."""
    with duckdb.connect(config={"threads": 2}) as conn:
        for table_name, df in tables.items():
            conn.register(table_name, df.toArrow())
        return {
            row["doc_id"]: row
            for row in conn.sql(definitions.build_sql_statement(name))
            .to_arrow_table()
            .to_pylist()
        }
