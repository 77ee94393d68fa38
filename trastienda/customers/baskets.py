"""Market basket analysis: products that are frequently bought together."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.customers.purchases import filter_valid_orders
from trastienda.operators.pairs import frequent_pairs
from trastienda.sources.raw import read_raw
from trastienda.sources.scratch import materialize


def basket_pairs(spark: SparkSession, data_dir: str, min_baskets: int = 3) -> DataFrame:
    """Find product pairs that co-occur in at least `min_baskets` baskets, with their confidence and lift."""
    basket_items = (
        read_raw(spark, data_dir, "shop_carts")
        .select("id_order", "product_name")
        .dropna()
        .distinct()
    )
    orders = filter_valid_orders(read_raw(spark, data_dir, "shop_orders")).select(
        "id_order"
    )
    basket_items = materialize(basket_items.join(orders, "id_order"))
    total_baskets = basket_items.agg(F.count_distinct("id_order")).scalar()

    # Prune products below the minimum support, since they cannot be in a frequent pair.
    # Assign numeric IDs to the rest, which are cheaper to pair than names.
    products = materialize(
        basket_items.groupBy("product_name")
        .agg(F.count("*").alias("baskets"))
        .filter(F.col("baskets") >= min_baskets)
        .withColumn("item", F.monotonically_increasing_id())
    )
    encoded_items = basket_items.join(products, "product_name").select(
        F.col("id_order").alias("group"), "item"
    )
    pairs = frequent_pairs(encoded_items, min_baskets)
    for side in ("left", "right"):
        product = F.struct("product_name", "baskets").alias(f"{side}_product")
        pairs = pairs.join(products.select(F.col("item").alias(side), product), side)

    product_a = F.least("left_product", "right_product")
    product_b = F.greatest("left_product", "right_product")
    confidence = F.col("support") / product_a["baskets"]
    return pairs.select(
        product_a["product_name"].alias("product_a"),
        product_b["product_name"].alias("product_b"),
        F.col("support").alias("baskets_ab"),
        product_a["baskets"].alias("baskets_a"),
        product_b["baskets"].alias("baskets_b"),
        confidence.alias("confidence"),
        (confidence * total_baskets / product_b["baskets"]).alias("lift"),
    )
