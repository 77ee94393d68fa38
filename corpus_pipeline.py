"""Corpus pipeline: filter toxic and low-quality documents, remove near-duplicates, mix sources, and tokenize.

Each stage takes the Spark session, the previous stage's output, and the directory of the corpus tables.
"""

from pyspark.sql import DataFrame, SparkSession

from trastienda.llm.corpus import read_corpus
from trastienda.llm.jaccard import JaccardJoin
from trastienda.llm.mixing import Mix
from trastienda.llm.pieces import PieceTokenizer
from trastienda.llm.quality import fit_line_labeller, filter_low_quality
from trastienda.llm.toxicity import fit_on_labels, filter_toxic
from trastienda.sources.scratch import stage

ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python workers, unless the session already sets a limit.

    By default a batch may hold 64 MB, and each task keeps several copies of it outside the JVM heap.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, "4m")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a classifier trained on confirmed toxic examples. Null and empty texts are kept."""
    _limit_arrow_batch_size(spark)
    return filter_toxic(docs, fit_on_labels(docs, read_corpus(spark, sf_dir, "labels")))


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are mostly boilerplate, along with null, empty, very short and repetitive texts."""
    _limit_arrow_batch_size(spark)
    return filter_low_quality(
        docs, fit_line_labeller(docs, read_corpus(spark, sf_dir, "labels"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    _limit_arrow_batch_size(spark)
    return JaccardJoin(width=5, threshold=0.8).deduplicate(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to match the source weights, and return them in training order."""
    return Mix.plan(docs).whole_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, including duplicates, into SentencePiece ids and check that they decode to the input text."""
    _limit_arrow_batch_size(spark)
    return PieceTokenizer().encode(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_junk),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each stage's output in the shared scratch directory."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
