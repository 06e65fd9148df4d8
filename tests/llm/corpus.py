"""Helpers for building small test corpora. All texts are synthetic, and some are intentionally malformed."""

import random
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.sources.scratch import materialize
from tagtide.sources.tables import table_path
from tests.support import create_df

TEXTS_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "\t\x0b\x0c\r",
    "a",
    "É é",
    "\xa0",
    "\x00",
    "a\x1fb c",
    "🧩 ｚｅｎ 漢字",
    "İß",
]

# Intermediate column names used by the operators, plus names that require quoting.
CONFLICTING_COLUMN_NAMES = [
    "key",
    "fact",
    "box",
    "row",
    "hash",
    "position",
    "label",
    "line",
    "at",
    "_range",
    "a.b",
    "c`d",
]

_SYLLABLES = [
    "ka",
    "to",
    "mi",
    "ren",
    "sol",
    "da",
    "vu",
    "len",
    "or",
    "is",
    "pe",
    "tha",
    "gor",
    "ni",
    "e",
    "a",
]


def random_words(
    rng: random.Random, n: int, syllables: Sequence[str] = _SYLLABLES
) -> list[str]:
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n)]


def random_prose(
    rng: random.Random, n_words: int, syllables: Sequence[str] = _SYLLABLES
) -> str:
    """Generate random text with ten words per sentence and three sentences per line."""
    words = random_words(rng, n_words, syllables)
    sentences = [
        " ".join(words[start : start + 10]).capitalize() + "."
        for start in range(0, n_words, 10)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


def create_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_file_backed_df(spark, enumerate(texts))


def create_file_backed_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = TEXTS_SCHEMA
) -> DataFrame:
    """Materialize the rows as three files so that tests exercise multiple tasks."""
    return materialize(create_df(spark, rows, schema).repartition(3))


def collect_by_doc_id(df: DataFrame, *columns: str) -> list:
    """Collect the values of the given columns, sorted by ``doc_id``."""
    rows = sorted(df.select("doc_id", *columns).collect(), key=lambda row: row[0])
    return [row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows]


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        {name: F.lit(name) for name in [*CONFLICTING_COLUMN_NAMES, *extra_columns]}
    )


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    connection = duckdb.connect()
    connection.read_parquet(table_path(data_dir, "documents")).create_view("documents")
    return connection.execute(sql).fetchall()
