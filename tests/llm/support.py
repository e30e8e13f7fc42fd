"""Helpers for building small synthetic corpora and comparing results with reference SQL."""

import random
import re
import string
from collections import Counter

import duckdb

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that the operators use internally or add to their output.
CONFLICTING_COLUMNS = "key doc block shard fingerprint score label kept verdict epoch domain copy _position"


def generate_text(seed, num_words):
    """Generate a deterministic sequence of random words, distinct for each seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))
        for _ in range(num_words)
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def create_documents_df(spark, rows):
    """Create a DataFrame from strings, (doc_id, text) or (doc_id, text, lang, source) tuples."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    full_rows = [
        (*(*row, "en", "src0")[:4], row[1] and len(row[1]) or 0) for row in rows
    ]
    return spark.createDataFrame(full_rows, DOCUMENTS_SCHEMA).coalesce(2)


def with_conflicting_columns(df):
    extra_columns = [
        name for name in CONFLICTING_COLUMNS.split() if name not in df.columns
    ]
    return df.selectExpr("*", *[f"'mine' AS {name}" for name in extra_columns])


def create_labels_df(spark, pairs):
    return spark.createDataFrame(list(pairs), "doc_id long, label int").coalesce(1)


def assert_matches_sql(result, statement, data_dir):
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table in ("documents", "pages"):
            connection.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        tables = result.toArrow(), connection.sql(statement).to_arrow_table()
    actual, expected = (
        [(field.name, field.type) for field in table.schema] for table in tables
    )
    assert actual == expected
    actual, expected = (Counter(zip(*table.to_pydict().values())) for table in tables)
    assert actual == expected


EDGE_CASE_ROWS = [
    (1001, None, None, None),
    (1002, "", "en", "src0"),
    (1003, " \t\n\x0b\x0c\r", "en", None),
    (None, generate_text("nameless", 60), "de", "src1"),
    (1004, generate_text("twice", 60), None, "src1"),
    (1004, generate_text("twice", 60), None, "src1"),
    (1005, "Ünïcödé\u00a0stays İ 😀 one\x1cword", "fr", "src2"),
    (-1006, generate_text("long", 70_000), "en", "src2"),
]
