"""Path aggregation and connected components over edge lists, in a logarithmic number of iterations."""

from collections.abc import Iterator
from itertools import count
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trastienda.operators.keyed import join_skewed
from trastienda.sources.scratch import materialize, materialize_with_aggregates, stage


def _materialize_paths(paths: DataFrame) -> tuple[DataFrame, dict[str, Any]]:
    return materialize_with_aggregates(
        paths,
        farthest=F.max("shortest"),
        unfinished=F.count("frontier"),
        on_cycles=F.count_if(F.col("source") == F.col("target")),
    )


def _double_paths(paths: DataFrame, length: int) -> DataFrame:
    """Extend the walks of up to `length` edges to walks of up to `2 * length` edges.

    `frontier` is the total weight of the walks with exactly `length` edges, or null if there are none.
    Every longer walk splits uniquely into such a prefix and a known walk, so none is counted twice.
    """
    prefixes = paths.filter(F.col("frontier").isNotNull()).select(
        "source",
        F.col("target").alias("middle"),
        F.col("frontier").alias("head_weight"),
    )
    extended = prefixes.join(
        paths.withColumnRenamed("source", "middle"), "middle"
    ).select(
        "source",
        "target",
        (F.col("head_weight") * F.col("weight")).alias("weight"),
        (F.col("shortest") + length).alias("shortest"),
        (F.col("longest") + length).alias("longest"),
        (F.col("head_weight") * F.col("frontier")).alias("frontier"),
    )
    walks = extended.unionByName(paths.drop("frontier"), allowMissingColumns=True)
    return walks.groupBy("source", "target").agg(
        F.sum("weight").alias("weight"),
        F.min("shortest").alias("shortest"),
        F.max("longest").alias("longest"),
        F.sum("frontier").alias("frontier"),
    )


def _nullify_cyclic_sources(paths: DataFrame) -> DataFrame:
    """Null out `weight`, `longest` and `frontier` for sources that reach a cycle, as their walks are unbounded."""
    cycle_nodes = paths.filter(F.col("source") == F.col("target")).select("target")
    cyclic_sources = paths.join(cycle_nodes, "target", "left_semi").select(
        "source", F.lit(True).alias("endless")
    )
    flagged = join_skewed(paths, cyclic_sources.distinct(), "source")
    is_acyclic = F.col("endless").isNull()
    masked_cols = {
        name: F.when(is_acyclic, F.col(name))
        for name in ("weight", "longest", "frontier")
    }
    return flagged.withColumns(masked_cols).drop("endless")


def all_paths(edges: DataFrame) -> DataFrame:
    """Compute the transitive closure of `edges(source, target, weight)`, with one row per reachable pair.

    `edges` must be unique on (`source`, `target`). `shortest` and `longest` are path lengths in edges, and
    `weight` is the product of the edge weights, summed over all paths. A node on a cycle reaches itself.
    `weight` and `longest` are null for a source that reaches a cycle. Each iteration doubles the path
    length covered, and there is no depth limit.
    """
    one = F.lit(1)
    paths, stats = _materialize_paths(
        edges.withColumns(
            {"shortest": one, "longest": one, "frontier": F.col("weight")}
        )
    )
    length = 1
    while stats["farthest"] == length:
        paths, stats = _materialize_paths(_double_paths(paths, length))
        length *= 2
    # All reachable pairs are now known, but some may have longer paths that are not yet counted.
    if stats["on_cycles"]:
        paths, stats = _materialize_paths(_nullify_cyclic_sources(paths))
    while stats["unfinished"]:
        paths, stats = _materialize_paths(_double_paths(paths, length))
        length *= 2
    return paths.drop("frontier")


def _extend_walks(walks: DataFrame) -> DataFrame:
    """Extend each unfinished walk with every walk that starts at its target. Finished walks are retained."""
    prefixes = walks.filter(~F.col("finished")).select(
        "source",
        F.col("target").alias("middle"),
        F.col("weight").alias("head_weight"),
        F.col("longest").alias("head"),
    )
    extended = prefixes.join(
        walks.withColumnRenamed("source", "middle"), "middle"
    ).withColumns(
        {
            "weight": F.col("head_weight") * F.col("weight"),
            "shortest": F.col("head") + F.col("shortest"),
            "longest": F.col("head") + F.col("longest"),
        }
    )
    return (
        extended.select(*walks.columns)
        .union(walks.filter("finished"))
        .groupBy("source", "target", "finished")
        .agg(
            F.sum("weight").alias("weight"),
            F.min("shortest").alias("shortest"),
            F.max("longest").alias("longest"),
        )
    )


def _iter_doubled_walks(edges: DataFrame) -> Iterator[tuple[int, DataFrame]]:
    """Yield `(length, walks)` for lengths 1, 2, 4 and so on.

    `walks` holds the finished walks of at most `length` edges and the unfinished walks of exactly `length`.
    Pairs of non-sink nodes are not carried over between iterations, so a chain keeps one row per node.
    """
    walks = edges.withColumns({"shortest": F.lit(1), "longest": F.lit(1)})
    for iteration in count():
        walks = stage(_extend_walks(walks) if iteration else walks)
        yield 2**iteration, walks


def paths_to_sinks(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Aggregate the paths from each source to each sink over `edges(source, target, weight, finished)`.

    An edge is `finished` if its target is a sink, a node with no outgoing edges. `shortest` and `longest` are
    path lengths in edges, and `weight` is the product of the edge weights, summed over all paths. Sources that
    reach a cycle are excluded from the paths and returned in the second DataFrame.
    """
    previous_count = None
    for _, walks in _iter_doubled_walks(edges):
        unfinished_sources = (
            walks.filter(~F.col("finished")).select("source").distinct()
        )
        # An unfinished source of finite depth implies that at least one source finishes in the next
        # iteration, so an unchanged count means that all remaining sources reach a cycle.
        if (unfinished_count := unfinished_sources.count()) in (0, previous_count):
            return (
                join_skewed(walks, unfinished_sources, "source", "left_anti").drop(
                    "finished"
                ),
                unfinished_sources,
            )
        previous_count = unfinished_count


def distances_to_sinks(edges: DataFrame) -> DataFrame:
    """Return the `shortest` path length from each `source` to each reachable sink. Cycles are allowed."""
    for length, walks in _iter_doubled_walks(edges):
        finished_walks = walks.filter("finished")
        if finished_walks.filter(F.col("shortest") == length).isEmpty():
            return finished_walks.select("source", "target", "shortest")


def _select_leaders(links: DataFrame, iteration: int) -> DataFrame:
    """Assign each node a leader: the node with the minimum rank among itself and its neighbours.

    Even iterations rank by node ID, which collapses a star centred on its minimum node in one step. Odd
    iterations rank by hash, which shrinks any graph by a constant factor on average, even a long sorted chain.
    """
    ranked_endpoints = [
        F.struct(
            (F.xxhash64(F.lit(iteration), side) if iteration % 2 else F.lit(0)).alias(
                "rank"
            ),
            F.col(side).alias("id"),
        )
        for side in ("left", "right")
    ]
    candidates = links.select(
        F.explode(F.array("left", "right")).alias("node"),
        F.least(*ranked_endpoints).alias("offer"),
    )
    return candidates.groupBy("node").agg(F.min("offer")["id"].alias("leader"))


def _contract_edges(links: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their leaders, then drop self-loops and duplicate edges."""
    for side in ("left", "right"):
        joined = links.join(leaders.withColumnRenamed("node", side), side)
        links = joined.drop(side).withColumnRenamed("leader", side)
    endpoints = F.least("left", "right").alias("left"), F.greatest(
        "left", "right"
    ).alias("right")
    return links.filter(F.col("left") != F.col("right")).select(*endpoints).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Label each `node` of the undirected graph `links(left, right)` with a `component`, the ID of one member.

    The graph is contracted until no edges remain, so each iteration processes less data than the previous one
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    links = materialize(links)
    leader_mappings = []
    for iteration in count():
        # Stage as a table, since size estimates multiply without bound along a chain of checkpoints.
        leader_mappings.append(stage(_select_leaders(links, iteration)))
        links, stats = materialize_with_aggregates(
            _contract_edges(links, leader_mappings[-1]), remaining=F.count("*")
        )
        if not stats["remaining"]:
            break
    components = leader_mappings.pop().withColumnRenamed("leader", "component")
    for leaders in reversed(leader_mappings):
        joined = leaders.join(
            components.withColumnRenamed("node", "leader"), "leader", "left"
        )
        components = joined.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return components
