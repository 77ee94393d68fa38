"""Product recommendations for customers and blog posts."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.catalog.posts import get_post_table, read_blog_records, sync_posts
from trastienda.catalog.variants import (
    get_active_variants,
    sync_variants,
    get_variant_table,
)
from trastienda.customers.purchases import read_dated_orders
from trastienda.functions.expressions import sum_or_zero
from trastienda.models.customers import SCORING_DATE
from trastienda.operators.embedding import EncoderFactory, hashing_encoder
from trastienda.operators.keyed import top_n_per_key
from trastienda.operators.neighbours import TARGET_RECALL, nearest_neighbours
from trastienda.operators.running import running_totals
from trastienda.sources.raw import read_raw
from trastienda.sources.scratch import (
    materialize,
    materialize_with_aggregates,
    new_scratch_path,
)

# Weight of the global popularity prior, as an equivalent number of the customer's own purchases.
SHOP_WEIGHT = 4.0
GLOBAL_CATEGORY = 0
CANDIDATES_PER_TASK = 250_000


def _product_popularity(purchased: DataFrame) -> DataFrame:
    """Count `buyers` per product, with one row each for its most common category and the global one (`shelf`)."""
    categories = F.array("category", F.lit(GLOBAL_CATEGORY))
    return (
        purchased.groupBy("product_name", "category")
        .agg(F.count("*").alias("buyers"))
        .groupBy("product_name")
        .agg(
            F.sum("buyers").alias("buyers"),
            F.max(F.struct("buyers", "category"))["category"].alias("category"),
        )
        .select("product_name", "buyers", F.explode(categories).alias("shelf"))
    )


def _rank_tier(position: Column) -> Column:
    """Bucket a rank into tiers: positions 1 to 15 are tier 0, and each power of two from 16 starts a new tier."""
    return F.greatest(F.length(F.bin(position)) - 4, F.lit(0))


def recommend(purchases: DataFrame, count: int) -> DataFrame:
    """Return each customer's top `count` unpurchased products from `purchases(id_customer, product_name, category_name)`.

    Each product belongs to two categories (`shelf`): its own and the global one. Its score in a category
    is the customer's affinity for that category, based on past purchases, times the product's share of
    the category's buyers. The higher of the two scores is used.

    If a customer has bought n products in a category, the best unpurchased ones are in its top n + `count`.
    Only those candidates are scored, which gives the same result as scoring every product. They are joined
    by rank tier, so even a customer who has bought nearly everything needs only a few rows on the probe side.
    """
    category = F.min(F.xxhash64("category_name")).alias("category")
    purchased = materialize(
        purchases.groupBy("id_customer", "product_name").agg(category)
    )
    products = materialize(_product_popularity(purchased))
    ranked = running_totals(
        products,
        [F.desc("buyers"), "product_name"],
        partition_by=["shelf"],
        sums=["buyers"],
    )

    affinities = (
        purchased.join(products, "product_name")
        .groupBy("id_customer", "shelf")
        .agg(F.count("*").alias("owned"))
    )
    max_rank = F.col("owned") + count
    affinities, stats = materialize_with_aggregates(
        affinities, candidates=sum_or_zero(max_rank)
    )
    # Candidates compress so well that partitions sized by shuffle bytes would each hold millions of rows.
    parallelism = purchases.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism, math.ceil(stats["candidates"] / CANDIDATES_PER_TASK)
    )
    weight = F.when(
        F.col("shelf") == GLOBAL_CATEGORY, F.col("owned") + SHOP_WEIGHT
    ).otherwise(F.col("owned"))
    candidates = (
        affinities.withColumn(
            "tier", F.explode(F.sequence(F.lit(0), _rank_tier(max_rank)))
        )
        .join(
            ranked.withColumn("tier", _rank_tier(F.col("position"))), ["shelf", "tier"]
        )
        .filter(F.col("position") <= max_rank)
        .select(
            "id_customer",
            "product_name",
            (weight * F.col("buyers") / F.col("buyers_overall")).alias("score"),
        )
        .repartition(num_partitions, "id_customer", "product_name")
        .groupBy("id_customer", "product_name")
        .agg(F.max("score").alias("score"))
        .join(purchased, ["id_customer", "product_name"], "left_anti")
    )
    top_products = top_n_per_key(
        candidates,
        ["id_customer"],
        [F.desc("score"), "product_name"],
        count,
        "product_rank",
    )
    return top_products.select("id_customer", "product_rank", "product_name")


def product_recommendations(
    spark: SparkSession, data_dir: str, as_of: date = SCORING_DATE, count: int = 10
) -> DataFrame:
    """Recommend to each customer the products that they are most likely to buy for the first time."""
    orders = read_dated_orders(spark, data_dir).filter(
        F.col("date_add").cast("date") < as_of
    )
    carts = read_raw(spark, data_dir, "shop_carts").filter(
        F.col("product_name").isNotNull()
    )
    return recommend(orders.join(carts, "id_order"), count)


def post_product_suggestions(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    count: int = 5,
    make_encoder: EncoderFactory = hashing_encoder,
    recall: float = TARGET_RECALL,
) -> DataFrame:
    """Suggest for each blog post the active products whose embeddings are nearest to its title embedding.

    Both tables are synced first, which embeds only new or changed rows. Results are deduplicated by product,
    keeping the best-matching active variant. The nearest-neighbour search is approximate and targets `recall`.
    """
    root = root or new_scratch_path(spark)
    pulls = read_raw(spark, data_dir, "store_variants")
    variants = get_variant_table(spark, root)
    posts = get_post_table(spark, root)
    sync_variants(variants, pulls, make_encoder)
    sync_posts(posts, read_blog_records(spark, data_dir), make_encoder)

    active_variant_ids = get_active_variants(pulls).select("variant_id")
    products = variants.read().join(active_variant_ids, "variant_id", "left_semi")
    product = F.struct(F.col("id").alias("product_id"), "variant_id", "product_key")
    post = F.struct(F.col("id").alias("post_id"), F.col("title").alias("post_title"))
    neighbours = nearest_neighbours(
        posts.read().select(
            post.alias("query"), F.col("title_embedding").alias("vector")
        ),
        products.select(
            product.alias("item"),
            F.col("id").alias("family"),
            F.col("embedding").alias("vector"),
        ),
        count,
        recall,
    )
    return neighbours.select(
        "query.*", F.col("rank").alias("suggestion_rank"), "item.*", "similarity"
    )
