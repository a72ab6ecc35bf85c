"""Synthetic text data and helpers for the corpus tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    " Two  WORDS\n",
    "ÄÖ äö İ 😀 no break \x00 \x1c",
    "<|endoftext|>",
)

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = "row chunk words document path key draw rank score length start kept rule size a.b".split()


def words(text: str | None, lower: bool = True) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").encode().lower().decode() if lower else text or "",
    )


def generate_words(
    rng: random.Random, length: int, vocabulary: int = 5000
) -> list[str]:
    return [f"w{int(vocabulary ** rng.random())}" for _ in range(length)]


def apply_random_edits(
    rng: random.Random, original: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``original`` with random word substitutions, insertions or deletions."""
    edited = list(original)
    for _ in range(num_edits):
        position, (num_deleted, num_inserted) = rng.randrange(len(edited)), rng.choice(
            [(1, 1), (0, 1), (1, 0)]
        )
        edited[position : position + num_deleted] = [
            f"x{rng.randrange(10**9)}"
        ] * num_inserted
    return edited


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str, parts: int = 3
) -> DataFrame:
    """Create a DataFrame with ``parts`` partitions and all ``CONFLICTING_COLUMN_NAMES`` as extra columns."""
    df = spark.createDataFrame(
        spark.sparkContext.parallelize(list(rows), parts), schema
    )
    return df.select(
        "*", *(F.lit("theirs").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def documents(spark: SparkSession, rows: Iterable[tuple], parts: int = 3) -> DataFrame:
    texts = [
        (doc_id, " ".join(text) if isinstance(text, list) else text)
        for doc_id, text in rows
    ]
    return table(spark, texts, "doc_id long, text string", parts)


def run_sql(statement: str, folder: str) -> list[tuple]:
    connection = duckdb.connect()
    for name in ("documents", "pages"):
        path = Path(folder) / f"{name}.parquet"
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection.execute(statement).fetchall()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
