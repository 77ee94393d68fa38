"""Material requirements planning (MRP) based on sales, stock and bills of materials."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.catalog.products import deduplicate_products_by_code
from trastienda.functions.dates import month_start
from trastienda.functions.expressions import first_match, sum_or_zero
from trastienda.inventory.levels import (
    COVER_DAYS,
    days_of_cover,
    get_latest_stock_date,
    read_recent_sales,
    get_stock_on_hand,
)
from trastienda.manufacturing.structure import (
    component_edges,
    explode_bom,
    compute_bom_levels,
    read_bom,
)
from trastienda.operators.graphs import distances_to_sinks
from trastienda.operators.keyed import aggregate_skewed_join, join_skewed
from trastienda.operators.rows import union_by_name
from trastienda.sales.lines import read_erp_sales
from trastienda.sources.raw import read_raw
from trastienda.sources.scratch import materialize, stage

# Quantities within this factor of each other are treated as equal, to allow for floating-point error.
TIE_TOLERANCE_FACTOR = 1 + 1e-9


def _read_stock_date(spark: SparkSession, data_dir: str) -> date | None:
    return get_latest_stock_date(read_raw(spark, data_dir, "stock_sheets"))


def _read_product_stock(
    spark: SparkSession, data_dir: str, id_column: str, stock_date: date | None = None
) -> DataFrame:
    """Return `on_hand` stock for each product whose code is listed on `stock_date` (default: the latest date)."""
    stock = get_stock_on_hand(
        read_raw(spark, data_dir, "stock_sheets"),
        stock_date or _read_stock_date(spark, data_dir),
    )
    products = join_skewed(
        read_raw(spark, data_dir, "erp_products"),
        stock,
        F.col("code") == F.col("sku"),
        "inner",
    )
    return products.select(F.col("id").alias(id_column), "on_hand")


def _read_recent_demand(
    spark: SparkSession, data_dir: str, stock_date: date | None
) -> DataFrame:
    """Return units sold per product in the four weeks up to the stock date, excluding returns."""
    units_sold = (
        read_recent_sales(spark, data_dir, stock_date)
        .filter(F.col("items_quantity") > 0)
        .groupBy(F.col("items_product_sku").alias("code"))
        .agg(F.sum("items_quantity").alias("demand"))
    )
    products = deduplicate_products_by_code(read_raw(spark, data_dir, "erp_products"))
    return units_sold.join(products, "code").select(
        F.col("id").alias("product_id"), "demand"
    )


def buildable_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's buildable units from the stock of its direct components, and find the limiting one."""
    available = F.greatest("on_hand", F.lit(0.0))
    capacities = materialize(
        component_edges(read_raw(spark, data_dir, "bom_edges"))
        .join(_read_product_stock(spark, data_dir, "target"), "target", "left")
        .select(
            F.col("source").alias("product_id"),
            "target",
            (available / F.col("weight")).alias("units"),
        )
    )
    limits = capacities.groupBy("product_id").agg(
        F.count("*").alias("components"), F.min("units").alias("buildable")
    )
    bottlenecks = join_skewed(capacities, limits, "product_id", "inner").filter(
        F.col("units") <= F.col("buildable") * TIE_TOLERANCE_FACTOR
    )
    return aggregate_skewed_join(
        bottlenecks, limits.columns, F.min("target").alias("limiting_component_id")
    )


def material_requirements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly raw material consumption by exploding sales through all BOM levels."""
    monthly_units = (
        read_erp_sales(spark, data_dir)
        .filter(F.col("items_quantity") > 0)
        .groupBy(
            month_start("day").alias("month"), F.col("items_product_sku").alias("code")
        )
        .agg(F.sum("items_quantity").alias("units"))
    )
    products = deduplicate_products_by_code(read_raw(spark, data_dir, "erp_products"))
    materials = explode_bom(read_bom(spark, data_dir)).materials
    return (
        monthly_units.join(
            products.select("code", F.col("id").alias("product_id")), "code"
        )
        .join(materials, "product_id")
        .groupBy("month", "material_id")
        .agg(
            F.sum(F.col("units") * F.col("quantity")).alias("required"),
            F.count("*").alias("products"),
        )
    )


def material_days_of_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate days of cover for each raw material, at the consumption rate of the last four weeks of sales."""
    stock_date = _read_stock_date(spark, data_dir)
    bom = stage(read_bom(spark, data_dir))
    usage = _read_recent_demand(spark, data_dir, stock_date).join(
        explode_bom(bom).materials, "product_id"
    )
    all_materials = bom.filter("finished").select(F.col("target").alias("material_id"))
    consumption = (
        union_by_name(usage, all_materials)
        .groupBy("material_id")
        .agg(sum_or_zero(F.col("demand") * F.col("quantity")).alias("consumed"))
    )
    skus = (
        read_raw(spark, data_dir, "erp_products")
        .select("id", "code")
        .toDF("material_id", "sku")
    )
    stock = _read_product_stock(spark, data_dir, "material_id", stock_date)
    return (
        consumption.join(skus, "material_id", "left")
        .join(stock, "material_id", "left")
        .select(
            "material_id",
            "sku",
            F.coalesce("on_hand", F.lit(0.0)).alias("on_hand"),
            F.col("consumed").alias(f"consumed_{COVER_DAYS}_days"),
            days_of_cover(F.col("consumed")),
        )
    )


def replenishment_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan what to make and buy for the next four weeks of sales, net of available stock at every BOM level.

    Only a product's shortfall propagates to its components, so levels are processed top-down, one pass
    per level. Sales of products that depend on a circular BOM are ignored.
    """
    stock_date = _read_stock_date(spark, data_dir)
    bom = stage(read_bom(spark, data_dir))
    products = stage(
        compute_bom_levels(bom)
        .join(_read_recent_demand(spark, data_dir, stock_date), "product_id", "full")
        .fillna({"bom_level": 0, "circular": False})
        .filter(~F.col("circular"))
        .join(
            _read_product_stock(spark, data_dir, "product_id", stock_date),
            "product_id",
            "left",
        )
        .withColumn("available", F.greatest("on_hand", F.lit(0.0)))
    )
    plan = products.withColumn("required", F.col("demand"))
    required = F.col("required")
    available = F.col("available")
    shortfall = F.when(
        required > available * TIE_TOLERANCE_FACTOR, required - available
    ).otherwise(0.0)
    for level in range(
        products.filter(F.col("demand").isNotNull()).agg(F.max("bom_level")).first()[0]
        or 0,
        0,
        -1,
    ):
        parents = plan.filter((F.col("bom_level") == level) & required.isNotNull())
        dependent_demand = (
            parents.join(bom, F.col("product_id") == F.col("source"))
            .groupBy("target")
            .agg(F.sum(shortfall * F.col("weight")))
        )
        plan = plan.join(
            dependent_demand.toDF("product_id", "passed_on"), "product_id", "left"
        )
        total_required = F.coalesce(
            required + F.col("passed_on"), required, "passed_on"
        )
        plan = stage(plan.withColumn("required", total_required).drop("passed_on"))
    action = first_match(
        [(shortfall == 0, "none"), (F.col("bom_level") > 0, "make")], "buy"
    )
    return plan.filter(required.isNotNull()).select(
        "product_id",
        F.coalesce("demand", F.lit(0.0)).alias("demand"),
        available,
        required,
        shortfall.alias("shortfall"),
        action.alias("action"),
    )


def shortage_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every product that depends, directly or transitively, on an out-of-stock raw material."""
    bom = read_bom(spark, data_dir).join(
        _read_product_stock(spark, data_dir, "target"), "target", "left"
    )
    return (
        distances_to_sinks(
            bom.filter(~F.col("finished") | (F.col("on_hand") <= 0)).drop("on_hand")
        )
        .groupBy(F.col("source").alias("product_id"))
        .agg(
            F.count("*").alias("short_materials"),
            F.min(F.struct("shortest", "target"))["target"].alias(
                "nearest_material_id"
            ),
            F.min("shortest").alias("distance"),
        )
    )
