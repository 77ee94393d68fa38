import math

import numpy as np
import pytest

from tests.llm.support import read_sample_rows, with_conflicting_columns
from tests.support import assert_rows, create_df, get_sample_dir, to_sorted_tuples
from trastienda.llm.permutations import (
    PermutationIndex,
    Pivots,
    Shard,
    nearest_embeddings,
)

SCHEMA = "vec_id bigint, embedding array<double>"


def recall(
    results: list[tuple], vectors: np.ndarray, query_ids: range, k: int
) -> float:
    """Return recall@k against exact search, and assert that the scores, ranks and row counts are correct."""
    hits = 0
    for query_id in query_ids:
        scores = (vectors * vectors[query_id]).sum(axis=1)
        scores[query_id] = -np.inf
        _, ranks, ids, actual_scores = zip(
            *sorted(row for row in results if row[0] == query_id)
        )
        assert ranks == tuple(range(1, k + 1)) and actual_scores == pytest.approx(
            scores[list(ids)], rel=1e-12
        )
        assert list(ids) == sorted(ids, key=lambda vec_id: (-scores[vec_id], vec_id))
        hits += len(set(ids) & set(np.argsort(-scores, kind="stable")[:k]))
    return hits / len(results)


def test_inverted_index_computes_footrule_distance():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(50, 6))
    pivots = Pivots(rng.normal(size=(20, 6)), prefix=5)
    pivot_ranks = np.argsort(
        np.argsort(-vectors @ pivots.directions.T, axis=1), axis=1
    ).clip(max=5)
    distances = Shard.build(np.arange(50), vectors, pivots).footrule(
        pivots.nearest(vectors)
    )[7]
    assert (
        distances.tolist() == np.abs(pivot_ranks - pivot_ranks[7]).sum(axis=1).tolist()
    )


def test_recall_on_sample_embeddings(spark):
    vectors = np.array(
        [row["embedding"] for row in read_sample_rows("embeddings", "sf0.1")]
    )
    results = to_sorted_tuples(nearest_embeddings(spark, get_sample_dir("sf0.1")))
    assert recall(results, vectors, range(0, len(vectors), 20), 20) >= 0.93


def test_recall_with_varying_norms_and_many_duplicate_vectors(spark, as_on_a_cluster):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(4500, 16)) * rng.lognormal(sigma=0.3, size=(4500, 1))
    vectors[::3] = vectors[0]
    df = create_df(spark, SCHEMA, enumerate(vectors))
    index = PermutationIndex.build(df, shard_components=100_000)
    queries_df = df.filter("vec_id % 20 = 0")
    assert (
        index.shards.count() > 1 and index.effort_for(queries_df, 10, 0.97).depth < 0.5
    )
    assert (
        recall(
            to_sorted_tuples(index.search(queries_df, 10)),
            vectors,
            range(0, 4500, 20),
            10,
        )
        >= 0.93
    )


def test_queries_on_clustered_vectors_probe_few_shards(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(60, 16))[rng.integers(60, size=6000)] + rng.normal(
        0, 0.2, (6000, 16)
    )
    df = create_df(spark, SCHEMA, enumerate(vectors))
    index = PermutationIndex.build(df, 128, 16, shard_components=2000)
    queries_df = df.filter("vec_id % 20 = 0")
    assert index.effort_for(queries_df, 10, 0.97).reach < 10
    assert (
        recall(
            to_sorted_tuples(index.search(queries_df, 10)),
            vectors,
            range(0, 6000, 20),
            10,
        )
        >= 0.93
    )


def test_float_vectors_are_stored_as_float32_and_scored_as_float64(spark):
    invalid_vectors = [[1.0, None], [math.nan, 1.0], [math.inf, 1.0], [0.0, 0.0]]
    vectors = [
        [1.0, 2.0**-20],
        [1.0, 2.0**-21],
        [1.0, 2.0**-20],
        [1.0, 2.0**-21],
        *invalid_vectors,
    ]
    df = create_df(spark, "vec_id int, embedding array<float>", enumerate(vectors))
    index = PermutationIndex.build(df)
    assert Shard.unpack(index.shards.toArrow()["packed"][0]).vectors.dtype == np.float32
    assert sorted(to_sorted_tuples(index.search(df.filter("vec_id = 0"), 2))) == [
        (0, 1, 2, 1 + 2**-40),
        (0, 2, 1, 1 + 2**-41),
    ]


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (1, [-1e-200, 0.0]),
    ]
    df = create_df(
        spark,
        SCHEMA,
        [*valid_rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)],
    )
    df = with_conflicting_columns(df, "shard", "score", "rank")
    result_df = PermutationIndex.build(df).search(
        df.filter("vec_id = 0 OR vec_id >= 10"), 20
    )
    assert_rows(result_df, [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, -1e-200)])
