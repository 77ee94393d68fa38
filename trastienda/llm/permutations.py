"""Approximate nearest neighbour search by inner product, using a permutation index (Amato and Savino, 2008).

Each vector is represented by the ranking of its nearest pivots, and is added to each pivot's posting list with
that pivot's position in the ranking. Similar vectors rank the pivots similarly, so a query scans the posting lists
of its own pivots to compute Spearman footrule distances, and only the top candidates are scored exactly.

The index is range-partitioned by nearest pivot into shards of bounded size; a skewed pivot spans several shards.
A query probes the shards of its nearest pivots. The number of pivots to probe and candidates to score depends on
the data, so both are tuned by first running a brute-force search on a sample of the queries.
"""

import io
import itertools
import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trastienda.llm.corpus import read_corpus
from trastienda.llm.words import to_list_array
from trastienda.operators.keyed import first_by, top_n_per_key
from trastienda.operators.samples import sample_rows
from trastienda.sources.scratch import materialize

SHARD_COMPONENTS = 2**19
QUERY_BLOCK_SIZE = 256
VECTOR_BATCH_SIZE = 1024
QUERY_STRIDE = 20
_SHARD_RESULTS_SCHEMA = (
    "query_id long, found array<struct<vec_id: long, score: double, depth: double>>"
)


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return `vec_id` and `embedding` for rows with a non-null id and a finite, non-zero vector.

    Single-precision vectors are stored and shuffled as floats, and upcast only for arithmetic.
    """
    is_float32 = df.select("embedding").dtypes[0][1] == "array<float>"
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    # Spark orders NaN above all numbers. `array_contains` returns null if there is no match and an element is null.
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector))
    has_no_nulls = ~F.array_contains(vector, F.lit(math.inf).cast("float"))
    df = df.filter(
        F.col("vec_id").isNotNull()
        & has_no_nulls
        & (max_abs > 0)
        & (max_abs < math.inf)
    )
    return df.select(F.col("vec_id").cast("bigint"), vector.alias("embedding"))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def _normalize_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return unit vectors and L2 norms, rescaling first to avoid overflow or underflow when squaring."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True).astype(np.float64)
    scaled_norms = np.linalg.norm(vectors / max_abs, axis=1, keepdims=True)
    return vectors / max_abs / scaled_norms, (max_abs * scaled_norms)[:, 0]


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the top `k` scores in descending score order, breaking ties by lower index."""
    cutoff = -np.partition(-scores, k - 1)[k - 1] if len(scores) > k else -np.inf
    candidates = np.flatnonzero(~(scores < cutoff))
    return candidates[np.argsort(-scores[candidates], kind="stable")[:k]]


def _merge_shard_results(shard_results: DataFrame, k: int) -> DataFrame:
    results = shard_results.select("*", F.inline("found")).drop("found")
    return top_n_per_key(results, ["query_id"], [F.desc("score"), "vec_id"], k, "rank")


class SearchParams(NamedTuple):
    """`reach` is the number of nearest pivots to probe, and `depth` the fraction of each shard to score exactly."""

    reach: float
    depth: float


@dataclass(frozen=True)
class Pivots:
    directions: np.ndarray
    prefix: int

    def nearest(self, vectors: np.ndarray, count: int | None = None) -> np.ndarray:
        """Return each vector's `count` (default `prefix`) nearest pivots in order. Equal vectors get equal results."""
        distinct, inverse = np.unique(vectors, axis=0, return_inverse=True)
        batches = np.array_split(
            _normalize_vectors(distinct)[0],
            math.ceil(len(distinct) / VECTOR_BATCH_SIZE),
        )
        rankings = (
            np.argsort(-(batch @ self.directions.T).astype(np.float32), axis=1)
            for batch in batches
        )
        return np.concatenate(
            [
                ranking[:, : count or self.prefix].astype(np.int32)
                for ranking in rankings
            ]
        )[inverse]

    def column(self, count: int) -> Column:
        """Return an array column with the `count` nearest pivots of `embedding`."""

        @F.arrow_udf("array<int>")
        def nearest_pivots(vectors: pa.Array) -> pa.Array:
            return to_list_array(
                self.nearest(_to_matrix(vectors), count).ravel(),
                np.full(len(vectors), count),
            )

        return nearest_pivots("embedding")


@dataclass(frozen=True)
class Shard:
    """Vectors sorted by id, with concatenated posting lists of (vector row, pivot position) entries."""

    ids: np.ndarray
    vectors: np.ndarray
    earlier_copies: np.ndarray
    file_lengths: np.ndarray
    rows: np.ndarray
    places: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray, pivots: Pivots) -> "Shard":
        vectors, counters = vectors[np.argsort(ids)], defaultdict(itertools.count)
        prior_duplicates = np.array(
            [next(counters[vector.tobytes()]) for vector in vectors]
        )
        pivot_ids = pivots.nearest(vectors).ravel()
        postings = np.divmod(np.argsort(pivot_ids, kind="stable"), pivots.prefix)
        rows, positions = (
            values.astype(np.min_scalar_type(values.max())) for values in postings
        )
        posting_counts = np.bincount(pivot_ids, minlength=len(pivots.directions))
        return cls(
            np.sort(ids), vectors, prior_duplicates, posting_counts, rows, positions
        )

    def pack(self) -> bytes:
        np.savez(buffer := io.BytesIO(), **vars(self))
        return buffer.getvalue()

    @classmethod
    def unpack(cls, packed: pa.BinaryScalar) -> "Shard":
        return cls(**np.load(io.BytesIO(packed.as_py())))

    def _entry_pivots(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.file_lengths)), self.file_lengths)

    def first_pivots(self) -> np.ndarray:
        """Return the pivots that rank first for at least one vector in this shard."""
        return np.unique(self._entry_pivots()[self.places == 0])

    def footrule(self, permutations: np.ndarray) -> np.ndarray:
        """Return the footrule distance from each query to each vector. Pivots outside a prefix rank just after it.

        A pivot's weight is the prefix length minus its position. Each pivot shared by both prefixes reduces the
        maximum distance by twice the smaller of its two weights. Each posting list is expanded once into a dense
        row of weights, and a query sums over the rows of its own pivots.
        """
        prefix = permutations.shape[1]
        max_distance = np.min_scalar_type(prefix * (prefix + 1)).type(
            prefix * (prefix + 1)
        )
        weights = np.arange(prefix, 0, -1).astype(np.min_scalar_type(prefix))
        postings = np.zeros((len(self.file_lengths), len(self.ids)), weights.dtype)
        postings[self._entry_pivots(), self.rows] = weights[self.places]
        query_weights = np.repeat(weights[:, None], len(self.ids), axis=1)
        overlaps = [
            np.minimum(postings[perm], query_weights).sum(
                axis=0, dtype=max_distance.dtype
            )
            for perm in permutations
        ]
        return max_distance - 2 * np.stack(overlaps)

    def search(
        self, queries: pa.StructArray, pivots: Pivots, k: int, depth: float
    ) -> pa.RecordBatch:
        """Return each query's top `k` after exactly scoring the best `depth` fraction of vectors by footrule.

        Permutations ignore magnitude. The square root of the footrule similarity roughly tracks cosine similarity,
        so it is multiplied by the vector's norm. Vectors with more than `k` earlier duplicates cannot be in the
        top `k`. Each result includes a `depth` that would have been sufficient to retrieve it.
        """
        vectors = self.vectors.astype(np.float64)
        query_vectors = _to_matrix(queries.field("embedding")).astype(np.float64)
        norms = _normalize_vectors(vectors)[1]
        eligible = self.earlier_copies <= k
        hits = []
        n_candidates = min(k + 1 + math.ceil(depth * len(vectors)), eligible.sum())
        similarities = pivots.prefix * (pivots.prefix + 1) - self.footrule(
            pivots.nearest(query_vectors)
        )
        for query_id, query_vector, similarity in zip(
            queries.field("vec_id").to_numpy(), query_vectors, similarities
        ):
            estimates = np.where(
                eligible, np.sqrt(similarity, dtype=np.float32) * norms, -1
            )
            rows = np.flatnonzero(
                (estimates >= np.partition(estimates, -n_candidates)[-n_candidates])
                & (self.ids != query_id)
            )
            scores = np.einsum("nd,d->n", vectors.take(rows, axis=0), query_vector)
            top_k = _top_k_indices(scores, k)
            ranks = len(rows) - np.searchsorted(
                np.sort(estimates[rows]), estimates[rows[top_k]], side="right"
            )
            hits.append(
                (
                    self.ids[rows[top_k]],
                    scores[top_k],
                    np.maximum(ranks + 1 - k, 0) / len(estimates),
                )
            )
        results = pa.StructArray.from_arrays(
            list(map(np.concatenate, zip(*hits))), ["vec_id", "score", "depth"]
        )
        counts = [len(ids) for ids, _, _ in hits]
        return pa.record_batch(
            {
                "query_id": queries.field("vec_id"),
                "found": to_list_array(results, counts),
            }
        )


def _make_shard_builder(pivots: Pivots) -> Callable[[pa.Table], pa.Table]:
    def build_shard(table: pa.Table) -> pa.Table:
        shard = Shard.build(
            table["vec_id"].to_numpy(), _to_matrix(table["embedding"]), pivots
        )
        return pa.table({"shard": table["shard"][:1], "packed": [shard.pack()]})

    return build_shard


@dataclass(frozen=True)
class PermutationIndex:
    shards: DataFrame
    homes: DataFrame
    """Routing table from each `pivot` to the `shards` containing vectors that have it as their nearest pivot."""
    pivots: Pivots

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        n_pivots: int = 512,
        prefix: int = 64,
        shard_components: int = SHARD_COMPONENTS,
    ) -> "PermutationIndex":
        """Build an index over `vectors(vec_id, embedding)`, sampling `n_pivots` of them as pivots.

        Vectors are dropped if they are null or zero, contain a null or non-finite value, or do not have the
        most common dimension. Rows are deduplicated by id, keeping the lexicographically smallest vector.
        """
        vectors = filter_valid_vectors(vectors)
        dimension_counts = vectors.groupBy(F.size("embedding").alias("size")).count()
        dimensions, count = dimension_counts.orderBy(
            F.desc("count"), "size"
        ).first() or (1, 0)
        vectors = vectors.filter(F.size("embedding") == dimensions)
        sampled = sample_rows(vectors, n_pivots, F.lit("pivot"), "vec_id").toArrow()[
            "embedding"
        ]
        directions = (
            np.unique(_normalize_vectors(_to_matrix(sampled))[0], axis=0)
            if count
            else np.ones((1, 1))
        )
        pivots = Pivots(directions, min(prefix, len(directions)))

        # Range-partition the vectors by nearest pivot into equal-sized shards. `pivot_ranges` has one row per pivot.
        vectors = materialize(
            first_by(vectors, ["vec_id"], ["embedding"]).withColumn(
                "pivot", pivots.column(1)[0]
            )
        )
        start = (F.sum("count").over(Window.orderBy("pivot")) - F.col("count")).alias(
            "start"
        )
        pivot_ranges = F.broadcast(
            materialize(vectors.groupBy("pivot").count().select("*", start))
        )
        n_shards = math.ceil(count * (dimensions + prefix) / shard_components)

        def shard_at(offset: Column) -> Column:
            return F.floor((F.col("start") + offset) * n_shards / max(count, 1))

        shard_id = shard_at(F.pmod(F.xxhash64("vec_id"), F.col("count")))
        assigned = vectors.join(pivot_ranges, "pivot").select(
            shard_id.alias("shard"), "vec_id", "embedding"
        )
        shards = assigned.groupBy("shard").applyInArrow(
            _make_shard_builder(pivots), "shard long, packed binary"
        )
        routing = pivot_ranges.select(
            "pivot",
            F.sequence(shard_at(F.lit(0)), shard_at(F.col("count") - 1)).alias(
                "shards"
            ),
        )
        return cls(materialize(shards), routing, pivots)

    def _queries(self, df: DataFrame) -> DataFrame:
        df = filter_valid_vectors(df).filter(
            F.size("embedding") == self.pivots.directions.shape[1]
        )
        return first_by(df, ["vec_id"], ["embedding"])

    def _visits(self, queries: DataFrame, n_probes: float) -> DataFrame:
        """Route each query to the shards of its `n_probes` nearest pivots, and batch them into blocks per shard."""
        n_blocks = max(math.ceil(queries.count() / QUERY_BLOCK_SIZE), 1)
        query_pivots = queries.select(
            "vec_id", F.explode(self.pivots.column(math.ceil(n_probes))).alias("pivot")
        )
        probes = (
            query_pivots.join(self.homes, "pivot")
            .select("vec_id", F.explode("shards").alias("shard"))
            .distinct()
        )
        blocks = probes.join(queries, "vec_id").groupBy(
            "shard", F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks))
        )
        return blocks.agg(
            F.collect_list(F.struct("vec_id", "embedding")).alias("block")
        ).select("shard", "block")

    def _search(self, queries: DataFrame, k: int, params: SearchParams) -> DataFrame:
        pivots, depth = self.pivots, params.depth

        def search_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block, packed in zip(*batch.columns):
                    yield Shard.unpack(packed).search(block.values, pivots, k, depth)

        probes = self._visits(queries, params.reach).join(
            self.shards.hint("merge"), "shard"
        )
        return _merge_shard_results(
            probes.select("block", "packed").mapInArrow(
                search_shards, _SHARD_RESULTS_SCHEMA
            ),
            k,
        )

    def effort_for(
        self, queries: DataFrame, k: int, recall: float, sample_size: int = 128
    ) -> SearchParams:
        """Tune the search parameters to achieve the target `recall` on a sample of the queries.

        The allowed recall loss is split evenly between `reach` and `depth`. The sample is sent to the executors
        to avoid shuffling the shards.
        """
        sampled = sample_rows(
            self._queries(queries), sample_size, F.lit("trial"), "vec_id"
        ).toArrow()
        if not sampled.num_rows:
            return SearchParams(1, 0.0)
        pivots = self.pivots
        sample_queries = sampled.to_struct_array().combine_chunks()
        pivot_ranks = np.argsort(
            pivots.nearest(_to_matrix(sampled["embedding"]), len(pivots.directions)),
            axis=1,
        )

        def search_exhaustively(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard in (
                Shard.unpack(packed) for batch in batches for packed in batch["packed"]
            ):
                n_probes = pa.array(
                    pivot_ranks[:, shard.first_pivots()].min(axis=1) + 1
                )
                yield shard.search(sample_queries, pivots, k, depth=1.0).append_column(
                    "reach", n_probes
                )

        exact = _merge_shard_results(
            self.shards.mapInArrow(
                search_exhaustively, f"{_SHARD_RESULTS_SCHEMA}, reach long"
            ),
            k,
        )
        n_probes, depth = exact.agg(
            *(F.percentile(name, (1 + recall) / 2) for name in SearchParams._fields)
        ).first()
        return SearchParams(n_probes or 1, depth or 0.0)

    def search(self, queries: DataFrame, k: int, recall: float = 0.97) -> DataFrame:
        """Return up to `k` approximate nearest neighbours for each row of `queries(vec_id, embedding)`.

        The output has `query_id`, a 1-based `rank`, `vec_id`, and the double-precision inner product as `score`.
        Ties are broken by smaller id, and self-matches are excluded. Queries are filtered like indexed vectors.
        """
        queries = materialize(self._queries(queries))
        neighbours = self._search(queries, k, self.effort_for(queries, k, recall))
        return neighbours.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Search all embeddings for the `k` nearest neighbours of each one whose id is divisible by 20."""
    embeddings = read_corpus(spark, data_dir, "embeddings", widen=False)
    neighbours = PermutationIndex.build(embeddings).search(
        embeddings.filter(F.col("vec_id") % QUERY_STRIDE == 0), k
    )
    return neighbours.sortWithinPartitions("query_id", "rank")
