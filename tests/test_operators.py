"""Tests for the generic operators, checked against brute-force Python implementations."""

import random
import tracemalloc
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from functools import cache
from importlib import import_module
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.support import (
    assert_rows,
    create_df,
    get_physical_plan,
    get_sample_dir,
    sum_shuffle_writes,
    collect_task_events,
    to_sorted_tuples,
)
from trastienda.operators import graphs
from trastienda.operators.changes import PullSource, sync_table
from trastienda.operators.embedding import embed_column, hashing_encoder
from trastienda.operators.graphs import (
    all_paths,
    connected_components,
    distances_to_sinks,
    paths_to_sinks,
)
from trastienda.operators.keyed import (
    aggregate_skewed_join,
    append_new_keys,
    join_skewed,
    update_by_key,
)
from trastienda.operators.neighbours import nearest_neighbours
from trastienda.operators.pairs import frequent_pairs
from trastienda.operators.repeats import deduplicate_rows
from trastienda.operators.rows import conform_to_schema, distinct_new_rows
from trastienda.operators.running import running_totals
from trastienda.operators.samples import most_frequent, sample_rows
from trastienda.operators.timeline import with_next_event
from trastienda.sources.scratch import stage
from trastienda.sources.tables import KeyedTable


def test_conform_to_schema_reorders_casts_and_fills_columns(spark):
    df = create_df(spark, "`a.b` int, extra string", [(1, "x")])
    result = conform_to_schema(
        df, {"absent": "date", "a.b": "string", "kind": "string"}, kind="fixed"
    )
    assert result.dtypes == [("absent", "date"), ("a.b", "string"), ("kind", "string")]
    assert to_sorted_tuples(result) == [(None, "1", "fixed")]


def test_distinct_new_rows_treats_nulls_as_equal(spark):
    batch_df = create_df(
        spark,
        "a string, b string",
        [("x", None), ("x", None), (None, "x"), (None, "x"), (None, "")],
    )
    existing_df = create_df(
        spark, "b string, a string, c int", [(None, "x", 1), ("y", "y", 2)]
    )
    assert_rows(distinct_new_rows(batch_df, existing_df), [(None, "x"), (None, "")])


def test_update_by_key_writes_nulls_and_preserves_other_rows_and_columns(spark):
    target_df = create_df(
        spark, "id int, a string, b string", [(1, "a", "b"), (2, "a", "b")]
    )
    updates_df = create_df(
        spark, "id int, a string, b string", [(1, None, "ignored"), (3, "new", "new")]
    )
    assert_rows(
        update_by_key(target_df, updates_df, ["id"], ["a"]),
        [(1, None, "b"), (2, "a", "b")],
    )


def test_append_new_keys_does_not_overwrite_existing_rows(spark):
    history_df = create_df(spark, "id int, a string", [(1, None)])
    batch_df = create_df(spark, "a string, id int", [("again", 1), ("new", 2)])
    assert_rows(append_new_keys(history_df, batch_df, ["id"]), [(1, None), (2, "new")])


def test_skew_join_splits_hot_key_between_two_aggregations(
    spark, as_on_a_cluster, configure
):
    configure(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        }
    )
    facts_df = spark.range(0, 30_000, 1, 8).withColumn(
        "key", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    )
    joined_df = join_skewed(
        facts_df, facts_df.groupBy("key").agg(F.max("id").alias("last")), "key"
    )
    result = aggregate_skewed_join(
        joined_df, ["key"], F.count_if(F.col("id") < F.col("last"))
    )
    assert dict(result.collect())[0] == 9_999
    assert "skew=true" in get_physical_plan(result)


@pytest.mark.parametrize("partition_by", [[], ["part"]])
def test_running_totals_across_partitions(spark, as_on_a_cluster, partition_by):
    rng = random.Random(3)
    partition_keys = ["hot"] * 6 + [None, None, "a", "b"]
    rows = [
        (rng.choice(partition_keys), n, rng.choice([None, -2, 0, 5, 5, 5, n]))
        for n in range(400)
    ]
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: -row[1]):
        groups[row[0] if partition_by else "all"].append(row)
    expected = []
    for group_rows in groups.values():
        values = [value for _, _, value in group_rows if value is not None]
        for index, row in enumerate(group_rows):
            preceding_rows = group_rows[:index]
            preceding_aggs = sum(value or 0 for _, _, value in preceding_rows), max(
                (n for _, n, _ in preceding_rows), default=None
            )
            expected.append(
                (*row, *preceding_aggs, sum(values), group_rows[0][1], index + 1)
            )
    df = create_df(spark, "part string, n int, value int", rows)
    assert_rows(
        running_totals(df, [F.desc("n")], partition_by, sums=["value"], maxima=["n"]),
        expected,
    )


def _brute_force_paths(edges: dict[tuple[int, int], float]) -> list[tuple]:
    children = defaultdict(list)
    for source, target in edges:
        children[source].append(target)

    def compute_shortest_distances(source: int) -> dict[int, int]:
        distances, frontier, depth = {}, set(children[source]), 1
        while frontier:
            distances.update(dict.fromkeys(frontier, depth))
            frontier, depth = {
                child for node in frontier for child in children[node]
            } - set(distances), depth + 1
        return distances

    reachable = {
        node: compute_shortest_distances(node) for pair in edges for node in pair
    }

    @cache
    def compute_weight_and_max_length(source: int, target: int) -> tuple[float, int]:
        if source == target:
            return 1.0, 0
        next_hops = [
            child
            for child in children[source]
            if child == target or target in reachable[child]
        ]
        subpaths = [
            (edges[source, child], *compute_weight_and_max_length(child, target))
            for child in next_hops
        ]
        return sum(
            edge_weight * subpath_weight for edge_weight, subpath_weight, _ in subpaths
        ), 1 + max(length for _, _, length in subpaths)

    rows = []
    for source, targets in reachable.items():
        reaches_cycle = any(node in reachable[node] for node in targets)
        for target, shortest in targets.items():
            weight, longest = (
                (None, None)
                if reaches_cycle
                else compute_weight_and_max_length(source, target)
            )
            rows.append((source, target, weight, shortest, longest))
    return rows


@pytest.mark.parametrize(
    "pairs",
    [
        pytest.param(
            [(n, n + 1) for n in range(70)]
            + [(100, 101), (101, 102), (102, 100), (99, 100)],
            id="deep",
        ),
        pytest.param(
            [*combinations(range(9), 2), (20, 20), (21, 20), (20, 3)],
            id="long paths beside short ones",
        ),
        pytest.param([], id="empty"),
    ],
)
def test_all_paths(spark, pairs):
    rng = random.Random(4)
    edges = {pair: rng.choice([0.5, 1.0, 2.0]) for pair in pairs}
    edges_df = create_df(
        spark,
        "source bigint, target bigint, weight double",
        [(*pair, w) for pair, w in edges.items()],
    )
    paths = _brute_force_paths(edges)
    assert_rows(all_paths(edges_df), paths)

    sources = {source for source, _ in edges}
    edges_df = edges_df.withColumn("finished", ~F.col("target").isin(*sources))
    sink_paths = [path for path in paths if path[1] not in sources]
    acyclic_paths_df, cyclic_sources_df = paths_to_sinks(edges_df)
    assert_rows(acyclic_paths_df, [path for path in sink_paths if path[2] is not None])
    assert_rows(cyclic_sources_df, {path[:1] for path in paths if path[2] is None})
    assert_rows(
        distances_to_sinks(edges_df),
        [(source, target, shortest) for source, target, _, shortest, _ in sink_paths],
    )


def test_paths_to_sinks_stages_one_row_per_node_for_long_chain(spark, monkeypatch):
    staged_dfs = []
    monkeypatch.setattr(
        graphs, "stage", lambda df: staged_dfs.append(stage(df)) or staged_dfs[-1]
    )
    chain = [(n, n + 1, 1.0, n == 999) for n in range(1000)]
    paths_df, _ = paths_to_sinks(
        create_df(
            spark, "source int, target int, weight double, finished boolean", chain
        )
    )
    assert_rows(paths_df, [(n, 1000, 1.0, 1000 - n, 1000 - n) for n in range(1000)])
    assert [df.count() for df in staged_dfs] == 11 * [1000]


def test_connected_components_of_chains_stars_and_self_loops(spark):
    chain = [(n, n + 1) for n in range(300)]
    star = [(2000, n) for n in range(1000, 1200)]
    edges_df = create_df(
        spark, "left int, right int", [*chain, *star, *star, (5000, 5000), (6001, 6000)]
    )
    nodes_by_component = defaultdict(set)
    for node, component in to_sorted_tuples(connected_components(edges_df)):
        nodes_by_component[component].add(node)
    expected = [set(range(301)), {2000, *range(1000, 1200)}, {5000}, {6000, 6001}]
    assert sorted(nodes_by_component.values(), key=min) == expected
    assert all(component in nodes for component, nodes in nodes_by_component.items())


@pytest.mark.parametrize(("min_support", "tile_size"), [(3, 100), (3, 5), (1, 5)])
def test_frequent_pairs_are_exact_with_groups_of_any_size(
    spark, min_support, tile_size
):
    rng = random.Random(5)
    sizes = [60, 60, 30, 12, 9, 7, 6, *(rng.randrange(1, 6) for _ in range(120))]
    groups = [sorted(rng.sample(range(60), size)) for size in sizes]
    counts = Counter(pair for items in groups for pair in combinations(items, 2))
    group_items_df = create_df(
        spark,
        "group int, item int",
        [(n, item) for n, items in enumerate(groups) for item in items],
    )
    expected = [
        (*pair, count) for pair, count in counts.items() if count >= min_support
    ]
    assert_rows(frequent_pairs(group_items_df, min_support, tile_size), expected)


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_deduplicate_rows_keeps_distinct_rows_on_hash_collision(
    spark, configure, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    # Hashing skips nulls, so the first two rows have the same hash.
    rows = [("a", None), (None, "a"), (None, None), ("b", "c"), ("d", "e")]
    assert_rows(
        deduplicate_rows(
            create_df(spark, "count string, other string", rows + 2 * rows[1:4])
        ),
        rows,
    )


def test_frequent_pairs_does_not_explode_large_groups(spark):
    large_groups_df = spark.range(400_000).select(
        (F.col("id") % 2).alias("group"), F.floor(F.col("id") / 2).alias("item")
    )
    group_items_df = large_groups_df.unionByName(
        create_df(spark, "group bigint, item bigint", [(2, 7), (2, 9)])
    )
    assert to_sorted_tuples(frequent_pairs(group_items_df, 3)) == [(7, 9, 3)]


def test_with_next_event_window_bounds_are_inclusive(spark):
    rng = random.Random(6)

    def generate_events(count: int, keys: list) -> list[tuple]:
        return [
            (
                rng.choice(keys),
                datetime(2024, 8, 1) + timedelta(hours=12 * rng.randrange(120)),
            )
            for _ in range(count)
        ]

    starts = generate_events(400, [1, 2, 3, None])
    events = generate_events(14, [1, 2, None])
    expected = []
    for key, start in starts:
        times_in_window = [
            ts
            for event_key, ts in events
            if key and event_key == key and start <= ts <= start + timedelta(days=7)
        ]
        expected.append((key, start, min(times_in_window, default=None)))
    starts_df = create_df(spark, "key int, start timestamp_ntz", starts)
    events_df = create_df(spark, "key int, seen timestamp_ntz", events)
    assert_rows(
        with_next_event(starts_df, events_df, "key", "start", "seen", 7), expected
    )


@pytest.mark.parametrize("pulls_per_sync", [2, 6])
def test_batched_sync_matches_applying_pulls_sequentially(spark, root, pulls_per_sync):
    rng = random.Random(7)
    schema = {
        "id": "int",
        "pulled_at": "int",
        "tracked": "string",
        "fresh": "int",
        "kept": "int",
    }
    rows = [
        (
            key,
            pull,
            rng.choice(["a", "b", "", "nan", None]),
            pull,
            rng.choice([None, pull]),
        )
        for pull in range(6)
        for key in rng.sample(range(80), 40)
    ]
    expected = {}
    for row in rows:
        existing_row = expected.setdefault(row[0], row)
        if row[2] != existing_row[2] and {row[2], existing_row[2]} & {"a", "b"}:
            expected[row[0]] = (*row[:4], existing_row[4])

    table = KeyedTable(spark, root, schema, ["id"])
    for first_pull in range(0, 6, pulls_per_sync):
        batch = [
            row for row in rows if first_pull <= row[1] < first_pull + pulls_per_sync
        ]
        sync_table(
            table,
            PullSource(create_df(spark, schema, batch)),
            ["tracked"],
            ["kept"],
            lambda df: df,
            [],
        )
    full_source = PullSource(create_df(spark, schema, rows))
    assert sync_table(table, full_source, ["tracked"], ["kept"], lambda df: df, []) == (
        0,
        0,
    )
    assert_rows(table.read(), expected.values())

    shuffled_rows = rng.sample(rows, len(rows))
    out_of_order_table = KeyedTable(spark, f"{root}_late", schema, ["id"])
    for landed_count in (100, 200, len(rows)):
        partial_source = PullSource(
            create_df(spark, schema, shuffled_rows[:landed_count])
        )
        sync_table(
            out_of_order_table, partial_source, ["tracked"], ["kept"], lambda df: df, []
        )
    assert_rows(out_of_order_table.read(), expected.values())


def test_embedding_depends_only_on_input_text(spark):
    texts = [
        "Crema Base",
        "crema base 1 kg",
        "Vela",
        "Crema Base",
        "",
        None,
        "🌿",
        *(f"Molde {n}" for n in range(600)),
    ]
    df = create_df(spark, "n int, text string", list(enumerate(texts)))
    vectors = [
        np.array(v)
        for _, v in sorted(
            to_sorted_tuples(embed_column(df.coalesce(1), "text", "v"), "n", "v")
        )
    ]
    repartitioned_vectors = [
        np.array(v)
        for _, v in sorted(
            to_sorted_tuples(embed_column(df.repartition(3), "text", "v"), "n", "v")
        )
    ]
    assert np.array_equal(vectors, repartitioned_vectors) and np.array_equal(
        vectors[0], vectors[3]
    )
    assert np.allclose(np.linalg.norm(vectors, axis=1), 1) and len(vectors[0]) == 1536
    assert vectors[0] @ vectors[1] > 0.5 > vectors[0] @ vectors[2]


def test_embed_column_bounds_worker_memory(spark):
    def make_memory_reporting_encoder():
        # Import pandas before tracing, or Arrow's lazy import of it would count towards peak memory.
        import_module("pandas")
        tracemalloc.start()

        def encode(texts: list[str]) -> np.ndarray:
            vectors = np.full(
                (len(texts), 1536), tracemalloc.get_traced_memory()[1], np.float32
            )
            vectors[:, 0] = list(map(int, texts))
            if "9999" in texts:
                tracemalloc.stop()
            return vectors

        return encode

    df = spark.range(0, 10_000, 1, 1).withColumn("text", F.col("id").cast("string"))
    embedded_df = embed_column(df, "text", "vector", make_memory_reporting_encoder)
    vector_col = F.col("vector")
    aligned_count, peak_bytes = embedded_df.agg(
        F.count_if(vector_col[0] == F.col("id")), F.max(vector_col[1])
    ).first()
    assert aligned_count == 10_000 and 0 < peak_bytes < 40e6


@pytest.mark.parametrize(
    ("vector", "message"),
    [([1.0], "one vector of 2 values"), ([1.0, np.nan], "not finite")],
)
def test_embed_column_rejects_invalid_vectors(spark, vector, message):
    df = create_df(spark, "text string", [("a",)])
    with pytest.raises(PythonException, match=message):
        embed_column(
            df, "text", "vector", lambda: lambda texts: [vector] * len(texts), size=2
        ).collect()


def _compute_recall(
    spark, queries: np.ndarray, items: np.ndarray, k: int, **options
) -> float:
    """Return recall@k against an exact search. Items tied on similarity are interchangeable."""
    queries, items = (
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        for vectors in (queries, items)
    )
    similarity = queries @ items.T
    neighbours_df = nearest_neighbours(
        create_df(spark, "query int, vector array<float>", enumerate(queries)),
        create_df(spark, "item int, vector array<float>", enumerate(items)).withColumn(
            "family", F.col("item")
        ),
        k,
        **options,
    )
    pairs = to_sorted_tuples(neighbours_df, "query", "item")
    thresholds = np.sort(similarity)[:, -k] - 1e-5
    assert len(set(pairs)) == len(queries) * k
    return sum(similarity[pair] >= thresholds[pair[0]] for pair in pairs) / len(pairs)


@pytest.mark.parametrize(("recall", "least_recall"), [(1.0, 1.0), (0.97, 0.95)])
def test_nearest_neighbours_recall_against_brute_force(spark, recall, least_recall):
    rng = np.random.default_rng(8)
    centroids = rng.normal(size=(40, 24))
    queries, items = (
        (
            centroids[rng.integers(40, size=count)]
            + rng.normal(scale=0.6, size=(count, 24))
        ).astype("float32")
        for count in (300, 6000)
    )
    # Duplicate one vector enough times to force its cell to be split into tiles.
    items[:2500] = items[0]
    assert (
        _compute_recall(spark, queries, items, 3, recall=recall, cell_size=50)
        >= least_recall
    )


@pytest.mark.parametrize("pivots", [8, 25, 100])
def test_recall_on_product_name_embeddings_stays_high_with_more_pivots(spark, pivots):
    products = pq.read_table(f"{get_sample_dir('sf0.1')}/erp_products.parquet")
    names = random.Random(9).sample(
        sorted(set(products["name"].drop_null().to_pylist())), 2500
    )
    vectors = hashing_encoder()(names)
    assert (
        _compute_recall(
            spark, vectors[:1000], vectors[1000:], 5, cell_size=1500 // pivots + 1
        )
        >= 0.94
    )


def test_nearest_neighbours_does_not_shuffle_one_row_per_probed_cell(spark, tmp_path):
    queries, items = (
        np.random.default_rng(11).normal(size=(2, 2000, 24)).astype("float32")
    )

    def search_200_cells() -> None:
        assert (
            _compute_recall(spark, queries, items, 1, recall=1.0, cell_size=10) >= 0.99
        )

    assert sum_shuffle_writes(
        collect_task_events(spark, tmp_path / "log", search_200_cells), "Records"
    ) < 20 * len(queries)


def test_nearest_neighbours_deduplicates_families_and_breaks_ties_across_cells_and_tiles(
    spark,
):
    rng = np.random.default_rng(12)
    # Each binary vector has exactly four ones, so similarities are exact and mostly tied.
    queries, items = (
        rng.permuted(np.tile(np.arange(16) < 4, (n, 1)), axis=1) * 1.0
        for n in (40, 3000)
    )
    families = [
        None if family == 0 else int(family)
        for family in rng.integers(30, size=len(items))
    ]
    expected = []
    for query, similarity in enumerate((queries @ items.T / 4).tolist()):
        best_by_family = {}
        for item in sorted(range(len(items)), key=similarity.__getitem__, reverse=True):
            best_by_family.setdefault(families[item], item)
        expected += [
            (query, item, similarity[item], rank)
            for rank, item in zip(range(1, 6), best_by_family.values())
        ]
    items_df = create_df(
        spark,
        "item int, family int, vector array<float>",
        zip(range(len(items)), families, items.tolist()),
    )
    queries_df = create_df(
        spark, "query int, vector array<float>", enumerate(queries.tolist())
    )
    neighbours_df = nearest_neighbours(
        queries_df,
        items_df.withColumn("item", F.struct("item")),
        5,
        recall=1.0,
        cell_size=50,
    )
    assert_rows(neighbours_df.withColumn("item", F.col("item.item")), expected)


def test_sample_rows_and_most_frequent_match_full_sort(spark):
    df = spark.range(0, 50_000, 1, 7)
    assert sample_rows(df, 40, "id").collect() == df.orderBy(F.xxhash64("id")).take(40)
    assert sample_rows(df.limit(3), 40, "id").count() == 3
    counts_df = create_df(
        spark, "name string, count int", [("a", 90), ("b", 5), ("c", 5), ("d", 1)]
    )
    assert [most_frequent(counts_df, limit).count() for limit in range(6)] == [
        0,
        1,
        1,
        3,
        4,
        4,
    ]
