"""Daily stock-out rates by warehouse and category."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.catalog.variants import get_active_variants
from trastienda.functions.literals import first_tag, relation_label
from trastienda.inventory.sheets import (
    FAMILIES,
    FINISHED_GOODS,
    MATERIALS,
    StockFamily,
    read_tab,
    to_stock_snapshots,
)
from trastienda.operators.keyed import semi_join, join_skewed
from trastienda.operators.rows import union_by_name
from trastienda.sources.exports import CsvExport
from trastienda.sources.raw import read_raw
from trastienda.sources.scratch import materialize, new_scratch_path

ALL_CATEGORIES = "Global"
STOCKOUT_REPORT_SCHEMA = {
    "stockout_pct": "double",
    "warehouse": "string",
    "date": "date",
    "category": "string",
}


def get_stockout_export(
    spark: SparkSession, root: str, family: StockFamily
) -> CsvExport:
    return CsvExport(
        spark, f"{root}/history/{family.name}_stockouts", STOCKOUT_REPORT_SCHEMA
    )


def _count_products(products: DataFrame, family: StockFamily) -> DataFrame:
    """Count products by `sku`, `category` and `tag_rank`, the position of their first tag in `family.tags`."""
    tag_rank = F.nullif(
        F.array_position(F.lit(list(family.tags)), first_tag("all_product_tag_ids")),
        F.lit(0),
    )
    parsed = products.select(
        F.col("code").alias("sku"),
        relation_label("categ_id").alias("category"),
        tag_rank.alias("tag_rank"),
    )
    return parsed.groupBy(*parsed.columns).agg(F.count("*").alias("products"))


def _find_unlisted_products(products: DataFrame, history: DataFrame) -> DataFrame:
    """Return the family's products that never appear on the tab. A SKU counts only under its lowest `tag_rank`."""
    family_products = products.filter(F.col("tag_rank").isNotNull())
    # Listed SKUs get rank 0, which takes precedence over every tag and so excludes them from the result.
    listed = history.select("sku").distinct().withColumn("tag_rank", F.lit(0))
    sku_ranks = union_by_name(listed, family_products.select("sku", "tag_rank"))
    min_ranks = sku_ranks.groupBy("sku").agg(F.min("tag_rank").alias("first_claim"))
    ranked = join_skewed(family_products, min_ranks, "sku")
    return ranked.filter(
        F.col("sku").isNull() | (F.col("tag_rank") == F.col("first_claim"))
    )


def compute_stockout_rates(
    history: DataFrame,
    products: DataFrame,
    family: StockFamily,
    active_skus: DataFrame | None = None,
) -> DataFrame:
    """Compute the percentage of stock history rows with stock <= 0, per warehouse, date and category.

    Null stock is not a stock-out. Products that the tab never lists count as out of stock on all its
    dates. Rows without a category count only under `ALL_CATEGORIES`. If `active_skus` is given, only the
    SKUs in its `sku` column are included.
    """
    warehouses = list(family.warehouses)
    products = materialize(_count_products(products, family))
    unlisted = _find_unlisted_products(products, history)
    if active_skus is None:
        listed = history.join(products, "sku", "left")
    else:
        unlisted = semi_join(unlisted, active_skus, ["sku"])
        listed = join_skewed(
            history,
            active_skus.distinct().join(products, "sku", "left"),
            "sku",
            "inner",
        )

    # A row counts once per product with its SKU. Weighting by the product count avoids duplicating the row.
    weight = F.coalesce("products", F.lit(1))
    stockout_aggs = (
        F.sum(F.when(F.col(name) <= 0, weight).otherwise(0)).alias(name)
        for name in warehouses
    )
    listed_counts = listed.groupBy("date", "category").agg(
        F.sum(weight).alias("rows"), *stockout_aggs
    )
    # Pre-aggregate unlisted products by category, so that only the counts are exploded across dates.
    unlisted_counts = (
        unlisted.groupBy("category")
        .agg(*(F.sum("products").alias(name) for name in ["rows", *warehouses]))
        .withColumn("dates", history.agg(F.collect_set("date")).scalar())
        .withColumn("date", F.explode("dates"))
        .drop("dates")
    )

    rollup_categories = F.array_distinct(
        F.array_compact(F.array("category", F.lit(ALL_CATEGORIES)))
    )
    rates = (
        listed_counts.unionByName(unlisted_counts)
        .withColumn("category", F.explode(rollup_categories))
        .groupBy("date", "category")
        .agg(
            *(
                (F.sum(name) / F.sum("rows") * 100).alias(label)
                for name, label in family.warehouses.items()
            )
        )
    )
    return rates.unpivot(
        ["date", "category"], None, "warehouse", "stockout_pct"
    ).select(*STOCKOUT_REPORT_SCHEMA)


def read_active_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_active_variants(read_raw(spark, data_dir, "store_variants")).select(
        F.col("variant_sku").alias("sku")
    )


def _publish_report(
    spark: SparkSession,
    data_dir: str,
    root: str | None,
    family: StockFamily,
    active_skus: DataFrame | None = None,
) -> DataFrame:
    history = to_stock_snapshots(read_tab(spark, data_dir, family), family).distinct()
    rates = compute_stockout_rates(
        history, read_raw(spark, data_dir, "erp_products"), family, active_skus
    )
    return get_stockout_export(spark, root or new_scratch_path(spark), family).publish(
        rates
    )


def finished_stockout_report(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish the stock-out rates of the finished goods that are active in the storefront."""
    return _publish_report(
        spark, data_dir, root, FINISHED_GOODS, read_active_skus(spark, data_dir)
    )


def materials_stockout_report(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish the stock-out rates of materials and packaging."""
    return _publish_report(spark, data_dir, root, MATERIALS)


def unlisted_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the products that never appear on their stock tab, which the reports count as out of stock."""
    products = read_raw(spark, data_dir, "erp_products")

    def find_unlisted(family: StockFamily) -> DataFrame:
        unlisted = _find_unlisted_products(
            _count_products(products, family), read_tab(spark, data_dir, family)
        )
        return unlisted.withColumn("tab", F.lit(family.tab))

    all_unlisted = union_by_name(*map(find_unlisted, FAMILIES.values()))
    return all_unlisted.groupBy("tab", "sku", "category").agg(
        F.sum("products").alias("products")
    )
