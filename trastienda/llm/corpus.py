"""Schemas and a reader for the training corpus tables, with helpers for fold assignment and sampling."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.llm.words import select_id_and_text
from trastienda.operators.keyed import first_by
from trastienda.operators.samples import sample_rows

NUM_FOLDS = 5
CORPUS_TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
    "embeddings": "vec_id bigint, embedding array<double>",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus(
    spark: SparkSession, data_dir: str, table: str, widen: bool = True
) -> DataFrame:
    """Read `<data_dir>/<table>.parquet`, a file or a directory. By default, narrower numeric types are widened."""
    reader = spark.read.schema(CORPUS_TABLES[table]) if widen else spark.read
    return reader.parquet(f"{data_dir}/{table}.parquet")


def in_fold(fold: int) -> Column:
    """Check whether a row's `doc_id` hashes to the given fold. Assignments are stable as the corpus grows."""
    return F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == fold


def sample_ids(df: DataFrame, limit: int, salt: str) -> DataFrame:
    """Deterministically sample at most `limit` distinct `doc_id` values. Different salts give different samples."""
    ids = df.select("doc_id").filter(F.col("doc_id").isNotNull())
    return sample_rows(ids, limit, F.lit(salt), "doc_id").distinct()


def join_sample_texts(documents: DataFrame, sample: DataFrame) -> DataFrame:
    """Join one `text` to each row of a sample bounded by `sample_ids`. Broadcasting it avoids shuffling the corpus."""
    return first_by(
        select_id_and_text(documents).join(F.broadcast(sample), "doc_id"),
        ["doc_id"],
        ["text"],
    )
