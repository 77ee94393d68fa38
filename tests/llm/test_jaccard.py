import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    split_lowercase_words,
    generate_random_text,
    with_conflicting_columns,
)
from tests.support import assert_rows, create_df, to_sorted_tuples
from trastienda.llm.jaccard import JaccardJoin
from trastienda.llm.prefix_filters import Block, candidates, spanning_links


def build_shingles(text: str | None, width: int) -> set[tuple]:
    words = split_lowercase_words(text)
    return (
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        if words
        else set()
    )


def brute_force_clusters(
    texts: list[str | None], width: int, threshold_percent: int
) -> list[tuple]:
    shingle_sets = [build_shingles(text, width) for text in texts]
    labels = list(range(len(shingle_sets)))
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        if labels[a] != labels[b] and (overlap := len(left & right)):
            if 100 * overlap >= threshold_percent * (len(left) + len(right) - overlap):
                low, high = sorted((labels[a], labels[b]))
                labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingles), label)
        for doc_id, (shingles, label) in enumerate(zip(shingle_sets, labels))
    ]


def edited(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = generate_random_text(
            rng, rng.randrange(2), 3
        ).split()
    return " ".join(words)


def make_near_duplicate_corpus() -> list[str | None]:
    """Generate borderline near-duplicates, a transitive chain, a shared passage, exact duplicates and edge cases."""
    rng = random.Random(1)
    base_texts = [generate_random_text(rng, length) for length in (12, 40, 90, 200)]
    texts = [
        edited(rng, base_text, rng.randrange(1, 2 + len(base_text) // 150))
        for base_text in base_texts
        for _ in range(60)
    ]
    chain_words = generate_random_text(rng, 400).split()
    shared_passage = generate_random_text(rng, 60)
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 7)]
    texts += [
        f"{shared_passage} {generate_random_text(rng, rng.randrange(1, 30))}"
        for _ in range(80)
    ]
    texts += [
        *2 * EDGE_CASE_TEXTS,
        "ONE",
        "a b",
        "A  b\n",
        "b a",
        "É",
        "é",
        *50 * [generate_random_text(rng, 30)],
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    ("width", "percent", "block_tokens"), [(4, 85, 2**17), (5, 80, 2000)]
)
def test_connected_components_match_brute_force(spark, width, percent, block_tokens):
    texts = make_near_duplicate_corpus()
    result = JaccardJoin(width, percent / 100, block_tokens=block_tokens).groups(
        documents(spark, texts)
    )
    assert_rows(
        result.members.drop("copy_of"), brute_force_clusters(texts, width, percent)
    )
    for left, right in to_sorted_tuples(result.links, "left", "right"):
        assert [
            label
            for *_, label in brute_force_clusters(
                [texts[left], texts[right]], width, percent
            )
        ] == [0, 0]


@pytest.mark.parametrize(
    "texts", [make_near_duplicate_corpus(), []], ids=["tangled", "empty"]
)
def test_pairs_and_link_counts_match_brute_force(spark, texts):
    shingle_sets = [build_shingles(text, 5) for text in texts]
    canonical_ids = [
        shingle_sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(shingle_sets)
    ]
    expected_links, link_counts = [], Counter()
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        if (overlap := len(left & right)) and 5 * overlap >= 4 * len(left | right):
            link_counts.update((a, b))
            if (canonical_ids[a], canonical_ids[b]) == (a, b):
                expected_links.append((a, b, overlap, overlap / len(left | right)))
    result = JaccardJoin(block_tokens=8000).pairs(
        with_conflicting_columns(documents(spark, texts), "left", "n_links")
    )
    assert_rows(result.links, expected_links)
    assert_rows(
        result.members,
        [
            (i, len(shingles), canonical_ids[i], link_counts[i])
            for i, shingles in enumerate(shingle_sets)
        ],
    )


def test_deduplicate_uses_inclusive_threshold_and_handles_null_and_duplicate_ids(spark):
    words = [f"w{i}" for i in range(60)]
    docs = [
        (1, words[:20]),
        (2, words[:17]),
        (3, words[30:50]),
        (4, words[30:46]),
        (4, ["less"]),
        (None, words[:20]),
    ]
    df = create_df(
        spark,
        "doc_id bigint, text string",
        [(doc_id, " ".join(doc_words)) for doc_id, doc_words in [*docs, docs[0]]],
    )
    df = with_conflicting_columns(df, "component_id", "fingerprint", "shingles")
    deduplicated_df = JaccardJoin(width=1, threshold=0.85).deduplicate(df)
    assert deduplicated_df.columns == df.columns
    assert to_sorted_tuples(deduplicated_df, "doc_id") == [
        (1,),
        (1,),
        (3,),
        (4,),
        (4,),
        (None,),
    ]


def test_skewed_cluster_needs_one_comparison_per_near_duplicate(
    spark, as_on_a_cluster, monkeypatch
):
    rng = random.Random(2)
    base_text = generate_random_text(rng, 150)
    texts = [
        f"{base_text} n{doc_id}" if doc_id % 3 == 0 else generate_random_text(rng, 40)
        for doc_id in range(3000)
    ]
    comparison_counts = []
    original_compare = JaccardJoin._compare

    def compare_spy(join, pairs, *args):
        comparison_counts.append(pairs.count())
        return original_compare(join, pairs, *args)

    monkeypatch.setattr(JaccardJoin, "_compare", compare_spy)
    members_df = JaccardJoin().groups(documents(spark, texts)).members
    assert_rows(
        members_df.select("doc_id", "component_id"),
        [(doc_id, doc_id % 3 and doc_id) for doc_id in range(3000)],
    )
    assert comparison_counts == [999, 0]


def test_additional_token_orderings_prune_candidates_without_false_negatives():
    rng = np.random.default_rng(3)
    token_sets = np.sort(
        [rng.choice(24, 16, replace=False) for _ in range(150)], axis=1
    )
    block = Block(
        np.arange(150),
        np.arange(150),
        np.full(150, 16),
        np.full(150, 16),
        token_sets.ravel(),
    )
    overlaps = np.array(
        [[len(set(left) & set(right)) for right in token_sets] for left in token_sets]
    )
    is_similar = (overlaps >= 14) & ~np.eye(150, dtype=bool)
    candidate_masks = [
        candidates(block, block, Fraction(14, 18), n_orderings)
        for n_orderings in (1, 2, 3)
    ]
    assert (
        candidate_masks[0].sum() > candidate_masks[1].sum() > candidate_masks[2].sum()
        and candidate_masks[2][is_similar].all()
    )
    links = [link[:2] for link in spanning_links(block, block, Fraction(14, 18), 3)]
    assert all(is_similar[link] for link in links) and set(np.ravel(links)) == set(
        np.flatnonzero(is_similar.any(axis=0))
    )
