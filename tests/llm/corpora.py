"""Helpers for building small test corpora. All texts are synthetic."""

import random
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfwise.llm.corpus import MAX_ID
from shelfwise.sources.folders import materialise

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key_id",
    "key_hash",
    "doc",
    "utf8",
    "rank",
    "runs",
    "size",
    "row",
    "vector",
    "node",
    "_lane",
    "shared",
)
SYLLABLES = "ba de fi go hu ja ké lo mü ne pa qui ro sa tö vu".split()


def table(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a file-backed DataFrame from the rows, with extra columns to expose name conflicts."""
    df = spark.createDataFrame(rows, schema).coalesce(2)
    return materialise(
        df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra")))
    )


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate a line of random synthetic words."""
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def sort_distinct_documents(rows: list[tuple]) -> list[tuple]:
    """Return the distinct documents sorted by id, nulls last."""
    return sorted(set(rows), key=lambda row: MAX_ID if row[0] is None else row[0])


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            components.update(dict.fromkeys(components[right], components[left]))
    return {node: min(component) for node, component in components.items()}


def create_corpus_database(data_dir: Path) -> duckdb.DuckDBPyConnection:
    """Create an in-memory DuckDB database with the corpus tables registered as views."""
    connection = duckdb.connect()
    for name in ("documents", "embeddings", "conversations", "labels"):
        connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection
