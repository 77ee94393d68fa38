"""Exact co-occurrence counts for frequent item pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trastienda.operators.keyed import join_skewed, top_n_per_key
from trastienda.sources.scratch import materialize, materialize_with_aggregates

TILE_SIZE = 256


def _pairs_within_tiles(tiles: DataFrame) -> DataFrame:
    """Generate all pairs within each sorted `items` array."""
    left_items = tiles.select("items", F.posexplode("items").alias("index", "left"))
    right_items = F.slice("items", F.col("index") + 2, F.size("items"))
    return left_items.select("left", F.explode(right_items).alias("right"))


def _pairs_across_tiles(tiles: DataFrame) -> DataFrame:
    """Generate the pairs that span two tiles of a group. Tile pairs are repartitioned before they are exploded."""
    other_tiles = tiles.select(
        "group", F.col("tile").alias("other_tile"), F.col("items").alias("other_items")
    )
    tile_pairs = tiles.join(other_tiles, "group").filter(
        F.col("tile") < F.col("other_tile")
    )
    num_partitions = int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned = tile_pairs.repartition(
        num_partitions, "group", "tile", "other_tile"
    )
    pairs = repartitioned.withColumn("one", F.explode("items")).select(
        "one", F.explode("other_items").alias("other")
    )
    return pairs.select(
        F.least("one", "other").alias("left"), F.greatest("one", "other").alias("right")
    )


def _count_support(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("left", "right").agg(F.count("*").alias("support"))


def _count_support_skewed(
    members: DataFrame, large_groups: DataFrame, min_support: int, tile_size: int
) -> DataFrame:
    """Count support for the pairs that can reach `min_support`, without exploding the largest groups.

    Uses prefix filtering (Chaudhuri, Ganti and Kaushik, 2006): each item is excluded from its
    `min_support - 1` largest groups. A frequent pair still co-occurs in its smallest shared group, and the
    excluded groups are then looked up for each candidate, so counts stay exact. The remaining items of a
    large group are split into tiles so that no task holds the entire group.
    """
    large_members = materialize(members.join(large_groups, "group"))
    excluded_groups = materialize(
        top_n_per_key(
            large_members, ["item"], [F.desc("size"), "group"], min_support - 1, "rank"
        )
        .groupBy("item")
        .agg(F.collect_list("group").alias("sat_out"))
    )
    annotated = members.join(large_groups, "group", "left").join(
        excluded_groups, "item", "left"
    )
    annotated = annotated.withColumn("sat_out", F.coalesce("sat_out", F.array()))
    # The tile ID is null for groups that are too small to need splitting.
    tile_id = F.pmod(F.xxhash64("item"), F.ceil(F.col("size") / tile_size)).alias(
        "tile"
    )
    entry = F.struct("item", F.size("sat_out").alias("uncounted"))
    tiles = materialize(
        annotated.filter(~F.array_contains("sat_out", F.col("group")))
        .groupBy("group", tile_id)
        .agg(F.sort_array(F.collect_list(entry)).alias("items"))
    )
    candidates = materialize(
        _count_support(
            _pairs_within_tiles(tiles).unionByName(_pairs_across_tiles(tiles))
        )
        .filter(
            F.col("support") + F.least("left.uncounted", "right.uncounted")
            >= min_support
        )
        .select(
            F.col("left.item").alias("left"),
            F.col("right.item").alias("right"),
            "support",
        )
    )

    def find_excluded_matches(side: str, other_side: str) -> DataFrame:
        exclusions = excluded_groups.select(
            F.col("item").alias(side), F.explode("sat_out").alias("group")
        )
        memberships = large_members.select(F.col("item").alias(other_side), "group")
        return (
            candidates.join(exclusions, side)
            .join(memberships, [other_side, "group"])
            .select("left", "right", "group")
        )

    uncounted = (
        find_excluded_matches("left", "right")
        .unionByName(find_excluded_matches("right", "left"))
        .distinct()
    )
    joined = join_skewed(
        candidates,
        _count_support(uncounted).withColumnRenamed("support", "missed"),
        ["left", "right"],
    )
    return joined.select(
        "left",
        "right",
        (F.col("support") + F.coalesce("missed", F.lit(0))).alias("support"),
    )


def frequent_pairs(
    members: DataFrame, min_support: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return the item pairs (`left` < `right`) that co-occur in at least `min_support` groups, with their `support`.

    `members(group, item)` must have no duplicates. Groups with more than `tile_size` items get skew handling.
    """
    members = materialize(members)
    group_sizes = members.groupBy("group").agg(F.count("*").alias("size"))
    large_groups, stats = materialize_with_aggregates(
        group_sizes.filter(F.col("size") > tile_size), groups=F.count("*")
    )
    if stats["groups"]:
        pair_counts = _count_support_skewed(
            members, large_groups, min_support, tile_size
        )
    else:
        items_by_group = members.groupBy("group").agg(
            F.sort_array(F.collect_list("item")).alias("items")
        )
        pair_counts = _count_support(_pairs_within_tiles(items_by_group))
    return pair_counts.filter(F.col("support") >= min_support)
