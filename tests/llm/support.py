"""Synthetic documents and brute-force reference helpers for tests."""

import random
from pathlib import Path

import duckdb
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"

# Column names that could collide with the operators' internal columns.
CLASHING_NAMES = """
    row key keys first leader node fingerprint origin draw size weight target copies fold features
    text_key text_hash new forms vector group tile conversation index piece_id rank each _slice a.b
    _metadata
""".split()

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu".split()


def generate_text(seed, word_count=120):
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    words = []
    while len(words) < word_count:
        sentence = [
            (
                rng.choice(["the", "of", "and"])
                if rng.random() < 0.3
                else "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3)))
            )
            for _ in range(rng.randint(5, 14))
        ]
        words += f"{' '.join(sentence).capitalize()}.".split()
    return " ".join(words)


def edge_case_documents():
    """Return documents with nulls, blank, non-ASCII and very long text, and duplicate rows/IDs."""
    return [
        (9001, None, "a"),
        (9002, "", None),
        (9003, " \t\n\x0b\x0c\r", "a"),
        (9004, "One", "b"),
        (9005, "ÄRGER\u00a0im  Büro 😀 東京", "é"),
        (9006, generate_text("long", 60_000), "b"),
        (9007, "x" * 100_000, "b"),
        (9008, generate_text("twice"), "a"),
        (9008, generate_text("twice"), "a"),
        (9008, generate_text("same id"), "a"),
        (None, generate_text("no id"), None),
        (None, None, None),
    ]


def with_clashing_columns(df):
    """Add a column for each name that an operator might also use internally."""
    return df.select("*", *[lit(name).alias(name) for name in CLASHING_NAMES])


def assert_extra_columns_kept(rows):
    """Assert that the columns added by `with_clashing_columns` are unchanged."""
    assert rows and all(row[name] == name for row in rows for name in CLASHING_NAMES)


def connected_components(num_nodes, edges):
    """Return each node's connected component as a set of node indices."""
    components = [{node} for node in range(num_nodes)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return components


def run_corpus_sql(folder, table, sql):
    """Run a DuckDB query against one table in a corpus folder and return the rows."""
    connection = duckdb.connect()
    connection.sql(f"CREATE VIEW {table} AS FROM '{Path(folder, table)}.parquet'")
    return connection.sql(sql).fetchall()


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
