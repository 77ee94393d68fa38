"""Tests for the toxicity classifier. The toxic words are synthetic."""

import random
import string
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    generate_random_text,
    read_sample_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import create_df, get_sample_dir, to_sorted_tuples
from trastienda.llm.fitting import sigmoid
from trastienda.llm.toxicity import (
    fit_toxicity,
    risk_gradients,
    toxicity_scores,
    filter_toxic,
)

TOXIC_WORDS = ["Grobnik!", "snarfle", "(vexwort)", "GRUMPLE"]


def make_texts(count: int, seed: int, every: int = 10) -> list[str]:
    """Generate random texts, appending toxic words to one in every `every` texts."""
    rng = random.Random(seed)
    suffixes = (
        rng.sample(TOXIC_WORDS, 3) if i % every == 0 else [] for i in range(count)
    )
    return [" ".join([generate_random_text(rng, 60), *suffix]) for suffix in suffixes]


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model with only half of the toxic texts labelled as confirmed positives."""
    confirmed_df = create_df(
        spark,
        "doc_id bigint",
        [(None,), *2 * [(doc_id,) for doc_id in range(0, 1000, 20)]],
    )
    return fit_toxicity(
        documents(spark, [*make_texts(1000, 1), *EDGE_CASE_TEXTS]),
        confirmed_df,
        prior=0.1,
    )


def test_flags_unlabelled_and_unseen_toxic_texts(spark, model):
    docs_df = documents(spark, make_texts(1000, 1) + make_texts(300, 2))
    flagged_df = docs_df.filter(model.score(F.col("text")) >= 0.5)
    assert sorted(to_sorted_tuples(flagged_df, "doc_id")) == [
        (doc_id,) for doc_id in range(0, 1300, 10)
    ]


@pytest.mark.parametrize("copies", [False, True])
def test_flags_toxic_texts_with_high_class_prior(spark, copies):
    texts = make_texts(3000, 6, every=3)
    if copies:
        texts[::3] = 1000 * texts[:1]
    confirmed_df = create_df(
        spark, "doc_id bigint", [(doc_id,) for doc_id in range(0, 3000, 3)]
    )
    model = fit_toxicity(
        documents(spark, texts), confirmed_df, prior=1 / 3, max_confirmed=100
    )
    flagged = model.score_texts(pa.array(texts)) >= 0.5
    assert (flagged[::3].sum(), flagged.sum()) == (1000, 1000)


def test_handles_large_toxic_vocabulary(spark):
    rng = random.Random(7)
    toxic_words = [
        "".join(rng.choices(string.ascii_lowercase, k=9)) for _ in range(800)
    ]

    def make_corpus(repeats: int) -> list[str]:
        suffixes = [*repeats * toxic_words, *4 * repeats * len(toxic_words) * [""]]
        return [f"{generate_random_text(rng, 30, 200)} {suffix}" for suffix in suffixes]

    confirmed_df = create_df(
        spark, "doc_id bigint", [(doc_id,) for doc_id in range(4000)]
    )
    model = fit_toxicity(documents(spark, make_corpus(5)), confirmed_df, prior=0.2)
    flagged = model.score_texts(pa.array(make_corpus(1))) >= 0.5
    assert (flagged[:800].sum(), flagged.sum()) == (800, 800)


def test_cue_selection_uses_full_deduplicated_corpus(spark):
    docs_df = documents(spark, make_texts(1000, 8))
    confirmed_df = create_df(
        spark, "doc_id bigint", [(doc_id,) for doc_id in range(0, 1000, 20)]
    )
    cues = fit_toxicity(docs_df, confirmed_df, prior=0.1).cues.to_pylist()
    duplicated_df = docs_df.union(docs_df.filter("doc_id < 300"))
    assert "snarfle" in cues
    assert (
        fit_toxicity(
            duplicated_df, confirmed_df, prior=0.1, max_unlabelled=30
        ).cues.to_pylist()
        == cues
    )


def test_filter_keeps_edge_cases_and_drops_long_text_with_toxic_suffix(spark, model):
    long_text = " ".join(
        [generate_random_text(random.Random(3), 400_000), *3 * TOXIC_WORDS]
    )
    docs_df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, long_text]), "score", "confirmed"
    )
    scores = dict(
        to_sorted_tuples(docs_df.select("doc_id", model.score(F.col("text"))))
    )
    assert scores[0] == scores[1] and all(0 <= score <= 1 for score in scores.values())
    filtered_df = filter_toxic(docs_df.union(docs_df), model)
    assert filtered_df.columns == docs_df.columns
    assert to_sorted_tuples(filtered_df, "doc_id") == [
        (doc_id,) for doc_id in range(len(EDGE_CASE_TEXTS)) for _ in range(2)
    ]


@pytest.mark.parametrize(
    ("confirmed_margin", "overfitted"), [(-1.0, False), (4.0, True)]
)
def test_non_negative_risk_gradients_match_finite_differences(
    confirmed_margin, overfitted
):
    margins = np.array([confirmed_margin, confirmed_margin + 0.5, -1, -2, -1.5])
    is_confirmed, prior = np.arange(5) < 2, 0.3

    def objective(values: np.ndarray) -> float:
        negative_risk = (
            sigmoid(values[~is_confirmed]).mean()
            - prior * sigmoid(values[is_confirmed]).mean()
        )
        assert (negative_risk < 0) == overfitted
        return (
            -negative_risk
            if overfitted
            else negative_risk + prior * sigmoid(-values[is_confirmed]).mean()
        )

    expected = [
        (objective(margins + step) - objective(margins - step)) / 2e-6
        for step in 1e-6 * np.eye(5)
    ]
    assert risk_gradients(margins, is_confirmed, ~is_confirmed, prior) == pytest.approx(
        expected, abs=1e-8
    )


def test_scores_default_to_prior_without_confirmed_positives(spark):
    docs_df = documents(spark, ["a b", None])
    model = fit_toxicity(
        docs_df, create_df(spark, "doc_id bigint", [(404,)]), prior=0.2
    )
    assert [
        score
        for (score,) in to_sorted_tuples(docs_df.select(model.score(F.col("text"))))
    ] == pytest.approx([0.2, 0.2])


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    rows = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in enumerate(make_texts(300, 4))
    ]
    results = []
    for flip_labels in (False, True):
        held_out = [
            flip_labels and zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in range(300)
        ]
        labels = [
            (doc_id, None, int((doc_id % 10 == 0) != is_flipped))
            for doc_id, is_flipped in enumerate(held_out)
        ]
        results.append(
            index_by_id(
                toxicity_scores(
                    spark, write_corpus(spark, tmp_path, documents=rows, labels=labels)
                )
            )
        )
    assert results[0] == results[1]
    assert [results[0][doc_id]["held_out"] for doc_id in range(300)] == held_out


def test_flags_unseen_toxic_word_variants_but_not_their_benign_prefix(spark):
    rng = random.Random(5)

    def make_text(is_toxic: bool) -> str:
        return " ".join(
            [
                generate_random_text(rng, 60),
                *(f"grob{generate_random_text(rng, is_toxic)[1:]}" for _ in range(2)),
            ]
        )

    confirmed_df = create_df(
        spark, "doc_id bigint", [(doc_id,) for doc_id in range(0, 400, 50)]
    )
    model = fit_toxicity(
        documents(spark, [make_text(doc_id % 25 == 0) for doc_id in range(400)]),
        confirmed_df,
        prior=0.04,
    )
    labels = 20 * [True, False]
    assert (
        model.score_texts(pa.array(map(make_text, labels))) >= 0.5
    ).tolist() == labels


def test_held_out_accuracy_on_sample_corpus(spark):
    scores = index_by_id(toxicity_scores(spark, get_sample_dir("sf0.1")))
    labels = [
        row
        for row in read_sample_rows("labels", "sf0.1")
        if scores[row["doc_id"]]["held_out"]
    ]
    flagged_rates = [
        np.mean(
            [scores[row["doc_id"]]["predicted"] for row in labels if row["toxic"] == y]
        )
        for y in (0, 1)
    ]
    assert len(scores) == 10_000 and flagged_rates[0] < 0.01 and flagged_rates[1] > 0.92
