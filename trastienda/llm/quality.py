"""Quality filtering: label each line as content or boilerplate, then filter documents by their content ratio.

Lines are classified in context, so a short line within prose stays content and one within a menu does not.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.llm.corpus import read_corpus, sample_ids, join_sample_texts
from trastienda.llm.crf import ChainCrf
from trastienda.llm.lines import FEATURE_WEIGHTS, Lines
from trastienda.llm.words import to_list_array, lengths_to_offsets, iter_text_chunks

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
MIN_CONTENT_SHARE = 0.5
LINES_PER_SEQUENCE = 6
CHAIN_LINES = 24
REGULARIZATION = 0.002
DEFAULT_CRF = ChainCrf(
    np.array(list(FEATURE_WEIGHTS.values())), np.array([[0.0, -1.5], [-1.5, 0.0]])
)

_ASSESSMENT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
    "kept boolean, content_share double, is_content array<boolean>"
)


def _assess_texts(
    texts: pa.Array, model: ChainCrf, min_content_share: float
) -> pa.StructArray:
    lines = Lines.of(texts)

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(lines.owners, values, len(texts)).astype(np.int64)

    metrics = {name: sum_per_text(values) for name, values in lines.measures.items()}
    n_words = metrics["n_words"]
    base_failed = (n_words < MIN_WORDS) | (
        100 * metrics["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )
    is_content = ~model.decode(lines.features, lines.owners)
    share = sum_per_text(lines.measures["word_chars"] * is_content) / np.maximum(
        metrics["word_chars"], 1
    )
    result = {
        "base_failed": base_failed,
        "kept": ~base_failed & (share >= min_content_share),
        "content_share": share,
    }
    labels = to_list_array(is_content, np.bincount(lines.owners, minlength=len(texts)))
    return pa.record_batch(
        {**metrics, **result, "is_content": labels}
    ).to_struct_array()


def assess_quality(
    text: Column,
    model: ChainCrf = DEFAULT_CRF,
    min_content_share: float = MIN_CONTENT_SHARE,
) -> Column:
    """Return a struct column with each text's quality metrics and filter result.

    `n_dup_lines` counts the lines that contain a word and duplicate an earlier line. `n_repeat_words` counts
    the words in 8-grams that repeat within the text. `base_failed` is true if the text is too short or too
    repetitive. `is_content` labels each line that contains a word, with ties resolved as content.
    `content_share` is weighted by word characters. For null, empty or blank text, all metrics are 0 and `kept`
    is false. The result depends only on the text, so duplicate rows get the same result.
    """

    @F.arrow_udf(_ASSESSMENT_SCHEMA)
    def assessment(texts: pa.Array) -> pa.Array:
        chunks = iter_text_chunks([pa.record_batch({"text": texts.fill_null("")})])
        return pa.concat_arrays(
            [_assess_texts(chunk["text"], model, min_content_share) for chunk in chunks]
        )

    return assessment(text)


def _extract_sequence_features(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one row per sequence of up to `LINES_PER_SEQUENCE` lines, with features flattened in line order."""
    for chunk in iter_text_chunks(batches):
        lines = Lines.of(chunk["text"])
        positions = (
            np.arange(len(lines.owners))
            - lengths_to_offsets(np.bincount(lines.owners))[lines.owners]
        )
        starts = np.flatnonzero(positions % LINES_PER_SEQUENCE == 0)
        features = to_list_array(
            lines.features.ravel(),
            np.diff(starts, append=len(positions)) * len(FEATURE_WEIGHTS),
        )
        sequences = chunk.select(["doc_id", "junk"]).take(lines.owners[starts])
        yield sequences.append_column(
            "line", pa.array(positions[starts])
        ).append_column("features", features)


def fit_line_labeller(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 4_000,
    max_sequences: int = 5_000,
) -> ChainCrf:
    """Train the line CRF on a sample of `documents` labelled good (1) or junk (0) in `labels(doc_id, quality)`.

    Labels are document-level, so no document contains a label transition. Training chains are therefore built
    by concatenating line sequences from different documents, with each line inheriting its document's label.
    The `max_` parameters cap the sample size. Null labels are ignored, and duplicates resolve to the minimum.
    Returns `DEFAULT_CRF` unless the sample contains lines of both classes.
    """
    doc_labels = (
        labels.filter(F.col("quality").isNotNull())
        .groupBy("doc_id")
        .agg((F.min("quality") == 0).alias("junk"))
    )
    sample = doc_labels.join(
        F.broadcast(sample_ids(doc_labels, max_documents, "rated")), "doc_id"
    )
    sequences = join_sample_texts(documents, sample).mapInArrow(
        _extract_sequence_features,
        "doc_id long, junk boolean, line long, features array<double>",
    )
    sampled_sequences = (
        sequences.orderBy(F.xxhash64("doc_id", "line")).limit(max_sequences).toArrow()
    )
    sequence_lengths = pc.list_value_length(
        sampled_sequences["features"]
    ).to_numpy() // len(FEATURE_WEIGHTS)
    is_junk = np.repeat(sampled_sequences["junk"].to_numpy(), sequence_lengths)
    is_junk = is_junk[: len(is_junk) - len(is_junk) % CHAIN_LINES]
    if is_junk.all() or not is_junk.any():
        return DEFAULT_CRF
    features = pc.list_flatten(sampled_sequences["features"]).to_numpy()[
        : is_junk.size * len(FEATURE_WEIGHTS)
    ]
    chain_labels = is_junk.reshape(-1, CHAIN_LINES)
    return DEFAULT_CRF.trained(
        features.reshape(*chain_labels.shape, -1), chain_labels, REGULARIZATION
    )


def filter_low_quality(
    documents: DataFrame, model: ChainCrf = DEFAULT_CRF
) -> DataFrame:
    """Return the rows whose text passes the quality filter, preserving all columns."""
    return documents.filter(assess_quality(F.col("text"), model)["kept"])


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quality metrics, line labels and filter result for every document."""
    documents = read_corpus(spark, data_dir, "documents")
    model = fit_line_labeller(documents, read_corpus(spark, data_dir, "labels"))
    return documents.select(
        "doc_id", assess_quality(F.col("text"), model).alias("assessment")
    ).select("doc_id", "assessment.*")
