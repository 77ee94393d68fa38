"""Tests for line labelling and the quality rules. The example pages are synthetic."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    generate_random_text,
    read_sample_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import create_df, get_sample_dir, to_sorted_tuples
from trastienda.llm.corpus import read_corpus
from trastienda.llm.crf import ChainCrf
from trastienda.llm.quality import (
    DEFAULT_CRF,
    assess_quality,
    fit_line_labeller,
    filter_low_quality,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
BOILERPLATE_LINES = [
    "Home | Shop | Blog",
    "Sign in",
    "Spring candles",
    "ACCEPT ALL COOKIES",
    "© 2024 Example",
]


def measure(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def assess_texts(spark, texts: list) -> dict[int, dict]:
    return index_by_id(
        documents(spark, texts)
        .select("doc_id", assess_quality(F.col("text")).alias("a"))
        .select("doc_id", "a.*")
    )


def score_label_sequence(
    crf: ChainCrf, features: np.ndarray, labels: tuple[int, ...]
) -> float:
    return features @ crf.weights @ labels + sum(
        crf.transitions[transition] for transition in zip(labels, labels[1:])
    )


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(1)
    fragments = ["a ", "b ", "é| ", "\n", "\r\n", " ", "<x>\t", "a b a b a b "]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(300)),
    ]
    rows = assess_texts(spark, texts)
    assert [
        tuple(rows[doc_id][name] for name in METRIC_COLUMNS) for doc_id in sorted(rows)
    ] == list(map(measure, texts))
    assert not any(row["kept"] for row in rows.values() if row["base_failed"])


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(2)
    crf = ChainCrf(rng.normal(size=3), rng.normal(size=(2, 2)))
    sequences = [rng.normal(size=(length, 3)) for length in (1, 7, 2, 6, 6, 1)]
    best_labels = []
    for sequence in sequences:
        labellings = list(product((0, 1), repeat=len(sequence)))
        weights = np.exp(
            [score_label_sequence(crf, sequence, labels) for labels in labellings]
        )
        best_labels += labellings[weights.argmax()]
        assert crf.marginals(sequence[None])[0][0] == pytest.approx(
            weights @ labellings / weights.sum()
        )
    sequence_ids = np.repeat(np.arange(len(sequences)), list(map(len, sequences)))
    assert crf.decode(np.concatenate(sequences), sequence_ids).tolist() == best_labels
    assert (
        not ChainCrf(np.zeros(3), np.zeros((2, 2)))
        .decode(np.concatenate(sequences), sequence_ids)
        .any()
    )


def test_training_from_scratch_learns_feature_and_transition_weights():
    rng = np.random.default_rng(3)
    labels = np.repeat(rng.random((200, 4)) < 0.5, 5, axis=1)
    features = np.stack(
        [2 * labels - 1 + rng.normal(size=labels.shape), rng.normal(size=labels.shape)],
        -1,
    )
    crf = ChainCrf(np.zeros(2), np.zeros((2, 2))).trained(
        features[:100], labels[:100], stiffness=0.001
    )
    predictions = crf.decode(
        features[100:].reshape(-1, 2), np.repeat(np.arange(100), 20)
    )
    assert (predictions == labels[100:].ravel()).mean() > (
        (features[100:, :, 0] > 0) == labels[100:]
    ).mean() + 0.05


def test_labels_lines_in_context_and_filters_by_content_ratio(spark):
    rng = random.Random(4)
    article = [
        f"{generate_random_text(rng, 30)}.",
        "Spring candles",
        f"{generate_random_text(rng, 30)}.",
    ]
    listing = [" | ".join(generate_random_text(rng, 12).split()) for _ in range(3)]
    rows = assess_texts(
        spark,
        [
            "\n\n".join(article),
            "\n".join(BOILERPLATE_LINES + article[:1]),
            "\n".join(["A short one.", *listing]),
        ],
    )
    assert [rows[0]["is_content"], rows[1]["is_content"]] == [
        3 * [True],
        5 * [False] + [True],
    ]
    assert [rows[doc_id]["kept"] for doc_id in range(3)] == [
        True,
        True,
        False,
    ] and not rows[2]["base_failed"]


def test_filter_preserves_columns_and_duplicate_rows(spark):
    df = with_conflicting_columns(
        documents(spark, [f"{generate_random_text(random.Random(5), 30)}.", None]),
        "kept",
        "n_words",
    )
    filtered_df = filter_low_quality(df.union(df))
    assert filtered_df.columns == df.columns and to_sorted_tuples(
        filtered_df, "doc_id"
    ) == [(0,), (0,)]


def test_falls_back_to_default_crf_without_both_label_classes(spark):
    labels_df = create_df(
        spark, "doc_id bigint, quality int", [(0, 1), (0, 1), (1, None), (None, 0)]
    )
    assert (
        fit_line_labeller(documents(spark, ["a\n" * 100, "b", None]), labels_df)
        is DEFAULT_CRF
    )


def test_held_out_accuracy_on_sample_corpus(spark):
    docs_df, labels_df = (
        read_corpus(spark, get_sample_dir("sf0.01"), table)
        for table in ("documents", "labels")
    )
    retained_ids = set(
        index_by_id(
            filter_low_quality(
                docs_df, fit_line_labeller(docs_df, labels_df.filter("doc_id % 2 = 0"))
            )
        )
    )
    held_out = [row for row in read_sample_rows("labels") if row["doc_id"] % 2]
    retention_rates = [
        np.mean(
            [
                row["doc_id"] in retained_ids
                for row in held_out
                if row["quality"] == label
            ]
        )
        for label in (0, 1)
    ]
    assert retention_rates[0] < 0.1 and retention_rates[1] > 0.95
