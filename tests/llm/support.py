"""Synthetic text generators and reference implementations shared by the tests."""

import random
from itertools import product
from pathlib import Path

import duckdb

from shelfcast.llm.tables import SCHEMAS

DOC_SCHEMA = "doc_id long, text string"
VOCABULARY = [
    "".join(parts) for parts in product(["ba", "ké", "lo", "mu", "ni", "ra"], repeat=3)
]


def make_words(n, seed):
    return random.Random(seed).choices(VOCABULARY, k=n)


def make_text(n, seed):
    return " ".join(make_words(n, seed))


def reference_connected_components(nodes, edges):
    """Map each node to its component by propagating the minimum label until convergence."""
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def add_conflicting_columns(df, *names):
    """Add columns that collide with an operator's own column names, each set to its name."""
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in (*names, "with.dot"))
    )


def run_sql(statement, data_dir):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return connection.sql(statement).to_arrow_table()
