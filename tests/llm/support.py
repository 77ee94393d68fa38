"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df, get_sample_dir
from trastienda.llm.corpus import CORPUS_TABLES

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "a\xa0b c\x0bd\x1ce",
    "ÁÉ İ 😀 \x00",
    "x" * 50_000,
    "la " * 30_000,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return [word.encode().lower().decode() for word in split_words(text)]


def generate_random_text(
    rng: random.Random, n_words: int, vocab_size: int = 5000
) -> str:
    digits_to_letters = str.maketrans("0123456789", "aeioulmnrs")
    return " ".join(
        f"w{rng.randrange(vocab_size)}".translate(digits_to_letters)
        for _ in range(n_words)
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a multi-partition DataFrame of the texts, with sequential ids starting at 0."""
    return create_df(spark, "doc_id bigint, text string", enumerate(texts)).repartition(
        3
    )


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    return df.withColumns({name: F.lit("the caller's own") for name in column_names})


def index_by_id(df: DataFrame, key: str = "doc_id") -> dict[int, dict]:
    rows = df.toArrow().to_pylist()
    assert len(rows) == len({row[key] for row in rows})
    return {row[key]: row for row in rows}


def read_sample_rows(table: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{get_sample_dir(scale)}/{table}.parquet").to_pylist()


def write_corpus(
    spark: SparkSession, folder: Path, **tables: Iterable[tuple | dict]
) -> str:
    """Write the corpus tables to `folder` as Parquet and return its path. Omitted tables are written empty."""
    for table, schema in CORPUS_TABLES.items():
        pq.write_table(
            create_df(spark, schema, tables.get(table, [])).toArrow(),
            folder / f"{table}.parquet",
        )
    return str(folder)
