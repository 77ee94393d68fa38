import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    split_lowercase_words,
    generate_random_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, get_sample_dir, to_sorted_tuples
from trastienda.llm.bilinear import LogBilinear, ModelShape
from trastienda.llm.likelihood import LanguageModel, language_model_scores

BASE_COLUMNS = ("doc_id", "n_tokens", "n_known", "train_tokens", "base_score")
SMALL_SHAPE = ModelShape(classes=9, class_size=128, dimensions=16, context=2)


def unigram_scores(
    train_texts: list[str | None], texts_by_id: dict[int, str | None]
) -> list[tuple]:
    counts = Counter(
        token for text in train_texts for token in [*split_lowercase_words(text), None]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    rows = []
    for doc_id, text in texts_by_id.items():
        token_counts = [counts[token] for token in [*split_lowercase_words(text), None]]
        score = math.fsum(
            math.log10((count + 0.5) / smoothed_total) for count in token_counts
        )
        rows.append(
            (
                doc_id,
                len(token_counts),
                sum(count > 0 for count in token_counts),
                counts.total(),
                score,
            )
        )
    return rows


def test_probabilities_sum_to_one_and_match_reference_softmax():
    shape = ModelShape(classes=3, class_size=4, dimensions=5, context=2)
    rng = np.random.default_rng(1)
    priors = rng.random(12)
    parameters = rng.normal(size=shape.initial_parameters().shape)
    actual = np.exp(
        LogBilinear(shape, priors, parameters).log_probabilities(
            np.tile([[7], [12]], 12), np.arange(12)
        )
    )

    position_weights, context_embeddings, class_embeddings, target_embeddings = (
        shape.tables(parameters)
    )
    predicted = (
        position_weights[0] * context_embeddings[7]
        + position_weights[1] * context_embeddings[12]
    )
    class_scores = priors.reshape(3, 4).sum(axis=1) * np.exp(
        class_embeddings @ predicted
    )
    token_scores = (priors * np.exp(target_embeddings @ predicted)).reshape(3, 4)
    expected = (
        (class_scores / class_scores.sum())[:, None]
        * token_scores
        / token_scores.sum(axis=1, keepdims=True)
    )
    assert actual == pytest.approx(
        expected.ravel(), rel=1e-4
    ) and actual.sum() == pytest.approx(1, rel=1e-5)


def test_counts_are_exact_for_out_of_lexicon_tokens_edge_cases_and_duplicate_rows(
    spark,
):
    rng = random.Random(2)
    train_texts = [
        *EDGE_CASE_TEXTS,
        *(generate_random_text(rng, 80, 900) for _ in range(60)),
    ]
    texts = [
        *train_texts[:20],
        "ONE La unseen áé",
        generate_random_text(rng, 200, 2000),
    ]
    model = LanguageModel.fit(
        documents(spark, train_texts), SMALL_SHAPE, lexicon_size=150
    )
    df = with_conflicting_columns(
        documents(spark, texts), "key", "count", "row", "score"
    )
    scores = model.score(df.union(df)).toArrow()
    assert_rows(
        scores.select(BASE_COLUMNS),
        2 * unigram_scores(train_texts, dict(enumerate(texts))),
    )
    assert all(-math.inf < score < 0 for (score,) in to_sorted_tuples(scores, "score"))


def test_learns_word_order_across_partitions(spark):
    rng = random.Random(3)
    cycle = [f"word{i}" for i in range(30)]
    texts = [
        " ".join(cycle[(start + step) % 30] for step in range(300))
        for start in range(1500)
    ]
    model = LanguageModel.fit(documents(spark, texts), SMALL_SHAPE)
    rows = index_by_id(
        model.score(
            documents(spark, [" ".join(cycle), " ".join(rng.sample(cycle, 30))])
        )
    )
    assert rows[0]["base_score"] == pytest.approx(rows[1]["base_score"])
    assert (
        rows[0]["score"] > rows[0]["base_score"] + 15
        and rows[1]["score"] < rows[1]["base_score"]
    )


def test_model_fit_on_empty_corpus_returns_finite_scores(spark):
    scores = (
        LanguageModel.fit(documents(spark, []), SMALL_SHAPE)
        .score(documents(spark, ["a b"]))
        .toArrow()
    )
    assert_rows(scores.select(BASE_COLUMNS), [(0, 3, 0, 0, 0.0)])
    assert math.isfinite(scores["score"][0].as_py())


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark):
    texts_by_id = {row["doc_id"]: row["text"] for row in read_sample_rows("documents")}
    train_texts = [
        text
        for doc_id, text in texts_by_id.items()
        if zlib.crc32(b"%d" % doc_id) % 5 != 1
    ]
    scores = language_model_scores(spark, get_sample_dir("sf0.01")).toArrow()
    assert_rows(scores.select(BASE_COLUMNS), unigram_scores(train_texts, texts_by_id))
    held_out = scores.filter(scores["held_out"]).to_pandas()
    assert len(held_out) == len(texts_by_id) - len(train_texts)
    assert (held_out.score - held_out.base_score).sum() / held_out.n_tokens.sum() > 0.15
