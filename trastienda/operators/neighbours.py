"""Approximate nearest neighbour search by cosine similarity, calibrated to a target recall.

Uses an inverted file (IVF) index: a sample of the items serves as pivots, and each item is assigned to the cell
of its nearest pivot. A query probes cells in descending order of pivot similarity. The required search depth
depends on the distribution and number of vectors, so every run calibrates it with an exhaustive search on a
sample of the queries.

If the vectors are poorly clustered, most queries probe most cells. To avoid copying vectors for each probe, both
sides are packed into tiles once, and each task holds a query tile in memory while scanning a partition of item tiles.
"""

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trastienda.operators.keyed import first_by, top_n_per_key
from trastienda.operators.rows import empty_table
from trastienda.operators.samples import sample_rows
from trastienda.sources.scratch import materialize, materialize_with_aggregates

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TARGET_RECALL = 0.97
CALIBRATION_QUERIES = 500
CELL_SIZE = 512
TILE_SIZE = 2048
# Slightly below TILE_SIZE to allow for uneven partition sizes.
QUERIES_PER_TASK = 1800
ITEMS_PER_PARTITION = 8 * TILE_SIZE
# Each item partition emits its own top matches per query, so use more only if cores would otherwise be idle.
MIN_SLICES = 4
# Pivots are broadcast: at most 100 MB at 1,536 dimensions. The pivot count affects cost, not recall.
PIVOT_COUNT_RANGE = (8, 2**14)
SIMILARITY_BATCH_SIZE = 2**22


def _unit_vectors(vectors: pa.Array) -> np.ndarray:
    matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1)
    return matrix / np.maximum(
        np.linalg.norm(matrix, axis=1, keepdims=True), np.finfo(np.float32).tiny
    )


def _steps(num_rows: int, num_cells: int) -> Iterator[slice]:
    chunk_size = int(np.clip(SIMILARITY_BATCH_SIZE // num_cells, 1, TILE_SIZE))
    return (
        slice(start, start + chunk_size) for start in range(0, num_rows, chunk_size)
    )


def _nearest_cell(pivots: Broadcast) -> Column:
    @F.arrow_udf("bigint")
    def nearest_cell(vectors: pa.Array) -> pa.Array:
        matrices = (
            _unit_vectors(vectors[chunk])
            for chunk in _steps(len(vectors), len(pivots.value))
        )
        return pa.array(
            np.concatenate(
                [(matrix @ pivots.value.T).argmax(axis=1) for matrix in matrices]
            )
        )

    return nearest_cell("vector")


def _pack_tiles(df: DataFrame, output_col: str) -> DataFrame:
    """Serialize each tile of consecutive rows into one row, as compressed Arrow IPC data in `output_col`."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        for batch in batches:
            for start in range(0, len(batch), TILE_SIZE):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                    writer.write_batch(batch.slice(start, TILE_SIZE))
                yield pa.record_batch({output_col: [sink.getvalue().to_pybytes()]})

    return df.mapInArrow(pack, f"{output_col} binary")


def _unpack_tile(tile: pa.Scalar) -> tuple[pa.Table, np.ndarray]:
    """Deserialize a tile into a table of its non-vector columns and a matrix of unit vectors."""
    table = pa.ipc.open_stream(tile.as_py()).read_all()
    return table.drop_columns("vector"), _unit_vectors(table["vector"].combine_chunks())


def _family_codes(items: pa.Table) -> np.ndarray:
    return (
        items["family"].combine_chunks().dictionary_encode("encode").indices.to_numpy()
    )


def _top_k_distinct_families(
    similarity: np.ndarray, families: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's top `count` similarities, at most one per family."""
    remaining = similarity.copy()
    top_indices = np.zeros(
        (len(similarity), min(count, len(np.unique(families)))), np.int64
    )
    for rank in range(top_indices.shape[1]):
        top_indices[:, rank] = remaining.argmax(axis=1)
        remaining[np.equal.outer(families[top_indices[:, rank]], families)] = -np.inf
    return (
        np.repeat(np.arange(len(top_indices)), top_indices.shape[1]),
        top_indices.ravel(),
    )


class _QueryTile:
    """Search state for a tile of queries, tracking the top `count` matches per query."""

    def __init__(
        self, tile: pa.Scalar, pivots: np.ndarray, cell_sizes: np.ndarray, count: int
    ):
        self.queries, self.vectors = _unpack_tile(tile)
        self.count = count
        self.best: list[pa.Table] = []
        # Minimum similarity a new candidate needs to enter each query's top matches.
        self.floor = np.full(len(self.vectors), -np.inf)
        # Search depth per query and cell: the number of items in nearer cells.
        self.depths = np.empty(
            (len(self.vectors), len(cell_sizes)), np.min_scalar_type(cell_sizes.sum())
        )
        for chunk in _steps(*self.depths.shape):
            order = np.argsort(-self.vectors[chunk] @ pivots.T, axis=1, kind="stable")
            np.put_along_axis(
                self.depths[chunk],
                order,
                np.cumsum(cell_sizes[order], axis=1) - cell_sizes[order],
                axis=1,
            )

    def visit(self, tile: pa.Scalar, depth: int) -> None:
        """Score a tile's items against the queries that probe their cell within `depth`, and update the top matches."""
        items, vectors = _unpack_tile(tile)
        candidates = []
        for cell, start, size in zip(
            *np.unique(items["cell"].to_numpy(), return_index=True, return_counts=True)
        ):
            candidates.append(
                self._matches(
                    items.slice(start, size), vectors[start : start + size], cell, depth
                )
            )
        if any(map(len, candidates)):
            self._keep_best(pa.concat_tables([*self.best, *candidates]))

    def results(self) -> Iterator[pa.RecordBatch]:
        for matches in self.best:
            yield from matches.set_column(
                0, "query", self.queries["query"].take(matches["row"])
            ).to_batches()

    def _matches(
        self, items: pa.Table, vectors: np.ndarray, cell: int, depth: int
    ) -> pa.Table:
        """Return the top matches among one cell's items for the queries that probe it.

        The float32 prefilter prunes a query only if it falls short of `floor` by more than the rounding error.
        """
        query_idx = np.flatnonzero(self.depths[:, cell] <= depth)
        tolerance = vectors.shape[1] * np.finfo(np.float32).eps + 1e-6
        query_idx = query_idx[
            (self.vectors[query_idx] @ vectors.T).max(axis=1)
            >= self.floor[query_idx] - tolerance
        ]
        similarity = np.round(self.vectors[query_idx].astype(np.float64) @ vectors.T, 6)
        row_idx, col_idx = _top_k_distinct_families(
            similarity, _family_codes(items), self.count
        )
        matches = {
            "row": query_idx[row_idx],
            "depth": self.depths[query_idx[row_idx], cell].astype(np.int64),
        }
        matches |= {name: items[name].take(col_idx) for name in ("item", "family")}
        return pa.table({**matches, "similarity": similarity[row_idx, col_idx]})

    def _keep_best(self, matches: pa.Table) -> None:
        matches = matches.sort_by(
            [("row", "ascending"), ("similarity", "descending"), ("item", "ascending")]
        )
        keys = pd.DataFrame(
            {"row": matches["row"].to_numpy(), "family": _family_codes(matches)}
        )
        ranks = keys.drop_duplicates().groupby("row").cumcount() + 1
        self.best = [matches.take(ranks.index[ranks <= self.count].to_numpy())]
        kth_matches = matches.take(ranks.index[ranks == self.count].to_numpy())
        self.floor[kth_matches["row"].to_numpy()] = kth_matches["similarity"].to_numpy()


@dataclass(frozen=True)
class _Cells:
    tiles: DataFrame
    types: dict[str, str]
    pivots: Broadcast
    sizes: np.ndarray

    @classmethod
    def of(cls, items: DataFrame, pivot_count: int) -> "_Cells":
        sc = items.sparkSession.sparkContext
        sample = sample_rows(items, pivot_count, "item").toArrow()
        pivots = sc.broadcast(_unit_vectors(sample["vector"].combine_chunks()))
        items = materialize(items.withColumn("cell", _nearest_cell(pivots)))
        cell_sizes = np.zeros(len(sample), np.int64)
        for cell, size in items.groupBy("cell").count().collect():
            cell_sizes[cell] = size
        min_partitions, max_partitions = (
            math.ceil(cell_sizes.sum() / size)
            for size in (ITEMS_PER_PARTITION, CELL_SIZE)
        )
        partitioned = items.repartitionByRange(
            max(min_partitions, min(sc.defaultParallelism, max_partitions)),
            "cell",
            "item",
        )
        tiles = materialize(
            _pack_tiles(partitioned.sortWithinPartitions("cell", "item"), "items")
        )
        return cls(tiles, dict(items.dtypes), pivots, cell_sizes)

    def search(self, queries: DataFrame, count: int, depth: int) -> DataFrame:
        """Return the top `count` matches per query within the search `depth`.

        Only the queries and their top matches per item partition are shuffled, however many cells are probed.
        """
        queries, stats = materialize_with_aggregates(
            queries.select("query", "vector"), queries=F.count("*")
        )
        num_query_partitions = max(math.ceil(stats["queries"] / QUERIES_PER_TASK), 1)
        query_tiles = _pack_tiles(queries.repartition(num_query_partitions), "queries")
        query_tiles = materialize(
            query_tiles.withColumn("tile", F.monotonically_increasing_id())
        )
        num_item_partitions = max(
            MIN_SLICES,
            queries.sparkSession.sparkContext.defaultParallelism
            // num_query_partitions,
        )
        # With this hint, each task reads one materialized partition per side, avoiding a shuffle or broadcast.
        tile_pairs = self.tiles.coalesce(num_item_partitions).crossJoin(
            query_tiles.hint("shuffle_replicate_nl")
        )
        pivots, cell_sizes = self.pivots, self.sizes

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            states = {}
            for batch in batches:
                for tile_id, query_tile, item_tile in zip(
                    batch["tile"].to_pylist(), batch["queries"], batch["items"]
                ):
                    if tile_id not in states:
                        states[tile_id] = _QueryTile(
                            query_tile, pivots.value, cell_sizes, count
                        )
                    states[tile_id].visit(item_tile, depth)
            for state in states.values():
                yield from state.results()

        dtypes = {
            **dict(queries.dtypes),
            **self.types,
            "depth": "bigint",
            "similarity": "double",
        }
        schema = ", ".join(
            f"{name} {dtypes[name]}"
            for name in ("query", "depth", "item", "family", "similarity")
        )
        matches = tile_pairs.mapInArrow(search_partition, schema)
        order_by = [F.desc("similarity"), "item"]
        return top_n_per_key(
            first_by(matches, ["query", "family"], order_by),
            ["query"],
            order_by,
            count,
            "rank",
        )


def nearest_neighbours(
    queries: DataFrame,
    items: DataFrame,
    count: int,
    recall: float = TARGET_RECALL,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Find the `count` most similar `items(item, family, vector)` for each row of `queries(query, vector)`.

    Returns `query`, `item`, `similarity` and `rank`, with at most one item per family for each query. Ties are
    broken by ascending `item`. `recall` is the target fraction of true neighbours to find, measured on a
    sample of `CALIBRATION_QUERIES` queries.
    """
    items, stats = materialize_with_aggregates(items, items=F.count("*"))
    if not stats["items"]:
        dtypes = {
            "query": dict(queries.dtypes)["query"],
            "item": dict(items.dtypes)["item"],
        }
        return empty_table(
            items.sparkSession, {**dtypes, "similarity": "double", "rank": "int"}
        )
    index = _Cells.of(
        items, int(np.clip(math.ceil(stats["items"] / cell_size), *PIVOT_COUNT_RANGE))
    )
    exact_matches = index.search(
        sample_rows(queries, CALIBRATION_QUERIES, "query"), count, stats["items"]
    )
    depth = math.ceil(exact_matches.agg(F.percentile("depth", recall)).first()[0] or 0)
    return index.search(queries, count, depth).select(
        "query", "item", "similarity", "rank"
    )
