"""Small synthetic test corpora. All generated text is built from random syllables."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.comparison import assert_same_rows, tuples
from weektwo.session import create_small_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "\0",
    "İSTANBUL ǅ ΟΔΟΣ straße é",
    "日本語のテキスト、句読点。",
    "𝒜𝒜 👩‍👩‍👧 ٣٤",
    "no break wide\x85next\x1cfield​﻿",
    "it's I'll 'twas ''s we'VE \n'd",
    "<|endoftext|>a <|endoftext|> <|ENDOFTEXT|><|endoftext",
    "a" * 5000,
]
_SYLLABLES = "an ble ce de er for ga he in ing ja ko le men nd on pa que re st th ti un ve wa".split()


def random_words(rng: random.Random, n_words: int) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]


def random_text(rng: random.Random, n_words: int) -> str:
    return " ".join(random_words(rng, n_words))


def mutate_text(rng: random.Random, text: str, n_edits: int) -> str:
    """Apply `n_edits` random edits, each replacing a word with zero, one or two random words."""
    words = text.split()
    for _ in range(n_edits):
        idx = rng.randrange(max(len(words), 1))
        words[idx : idx + 1] = random_words(rng, rng.randrange(3))
    return " ".join(words)


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    return create_small_df(
        spark, (dict(zip(struct_type.names, row)) for row in rows), struct_type
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its `doc_id`."""
    return create_documents_df(spark, enumerate(texts))


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_df(spark, "doc_id long, text string", rows)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add dummy columns whose names collide with the columns an operator creates."""
    return df.withColumns({name: F.lit("clash") for name in names})


def assert_agrees_with_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `result` has the same rows as the SQL query, comparing only the query's columns."""
    connection = duckdb.connect()
    for name in ("documents", "pages", "embeddings"):
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{Path(data_dir, name)}.parquet'"
        )
    expected = connection.sql(sql).to_arrow_table()
    assert_same_rows(tuples(result.select(expected.column_names)), tuples(expected))
