import random
from collections import Counter, defaultdict

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    with_conflicting_columns,
    split_words,
)
from tests.support import create_df, to_sorted_tuples
from trastienda.llm.mixing import Mix

SCHEMA = "doc_id bigint, text string, source string"


def redistribute_by_weight(sizes: dict, weights: dict) -> dict:
    """Allocate the total size by weight, capping each source at three times its size and redistributing the excess."""
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(uncapped.values())
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if scale * uncapped[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | {
                source: scale * weight for source, weight in uncapped.items()
            }
        capped |= newly_capped


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    rng = random.Random(1)
    sources = (
        300 * ["hot"]
        + 40 * ["B"]
        + 60 * ["a"]
        + 30 * ["é"]
        + 2 * [""]
        + 50 * [None]
        + 25 * ["😀"]
        + ["ｚ"]
    )
    rows = [("w " * rng.randrange(200), source) for source in sources]
    rows += [(text, "hot") for text in EDGE_CASE_TEXTS] + [(None, "blank")]
    return [(doc_id, *row) for doc_id, row in enumerate(rows)]


@pytest.fixture(scope="module")
def mix(spark, corpus) -> Mix:
    df = create_df(spark, SCHEMA, corpus + corpus[:3])
    return Mix.plan(
        with_conflicting_columns(df, "size", "key", "target", "slot"), block_words=64
    )


def test_each_source_is_sampled_to_its_target_size(corpus, mix):
    sizes = Counter()
    for _, text, source in corpus:
        sizes[source] += len(split_words(text))
    sorted_sources = [*sorted(set(sizes) - {None}), None]
    targets = redistribute_by_weight(
        sizes, {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    )
    rows = index_by_id(mix.taken())
    sampled_words = Counter()
    for doc_id, text, source in corpus:
        row = rows.pop(doc_id)
        assert (row["size"], row["source_size"]) == (
            len(split_words(text)),
            sizes[source],
        )
        assert (
            row["target"] == pytest.approx(targets[source])
            and row["taken"] <= 3 * row["size"]
        )
        sampled_words[source] += row["taken"]
    assert not rows and sampled_words == pytest.approx(targets, abs=0.5)


def test_blocks_have_equal_size_and_sources_are_interleaved_by_weight(mix):
    pieces_by_slot = defaultdict(list)
    for piece in mix.pieces.orderBy("slot", "offset").collect():
        assert piece.offset == sum(
            previous.n_words for previous in pieces_by_slot[piece.slot]
        )
        pieces_by_slot[piece.slot].append(piece)
    schedule = [pieces[0].source for pieces in pieces_by_slot.values()]
    total_counts = Counter(schedule)
    running_counts = Counter()
    for position, (source, pieces) in enumerate(
        zip(schedule, pieces_by_slot.values()), 1
    ):
        running_counts[source] += 1
        assert {piece.source for piece in pieces} == {source}
        assert (
            sum(piece.n_words for piece in pieces) == 64
            or running_counts[source] == total_counts[source]
        )
        assert (
            abs(
                running_counts[source] - position * total_counts[source] / len(schedule)
            )
            < 5
        )


def test_mix_is_independent_of_partitioning(spark, as_on_a_cluster, corpus, mix):
    repartitioned_mix = Mix.plan(
        create_df(spark, SCHEMA, corpus[::-1]).repartition(5), block_words=64
    )
    assert to_sorted_tuples(repartitioned_mix.pieces) == to_sorted_tuples(mix.pieces)


def test_samples_whole_documents_with_custom_weights(spark):
    df = create_df(
        spark, SCHEMA, [(doc_id, "w " * 10, "abbc"[doc_id % 4]) for doc_id in range(12)]
    )
    df = with_conflicting_columns(df, "slot", "row")
    weights_df = create_df(
        spark, "source string, weight double", [("a", 1.0), ("b", 1.0), ("absent", 9.0)]
    )
    mixed_df = Mix.plan(df, weights_df, block_words=10).whole_documents(df)
    sampled_rows = mixed_df.collect()
    assert (
        mixed_df.columns == df.columns
        and len({row.source for row in sampled_rows[:3]}) == 2
    )
    assert Counter(row.doc_id for row in sampled_rows) == {
        n: 1 if n % 4 else 2 for n in range(12) if n % 4 < 3
    }
