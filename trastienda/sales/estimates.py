"""Approximate sales metrics based on sketches. Aggregation state per group is bounded regardless of row count."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.functions.dates import month_start
from trastienda.sales.lines import filter_dated_sales, read_sku_sales
from trastienda.sources.raw import read_raw

# 2^14 HyperLogLog registers give a standard error of about 0.8%.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
TICKET_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Top-k counters per potential heavy hitter. This keeps the estimation error below a fifth of `min_share`.
COUNTERS_PER_HEAVY_SKU = 15
MAX_COUNTERS = 1_000_000
# Per-partition sketches are pre-aggregated into this many groups before the final merge.
MERGE_GROUPS = 256


def _buyer_sketch(customer_col: str) -> Column:
    # Hash the value first because the HLL sketch ignores empty strings.
    return F.hll_sketch_agg(F.xxhash64(customer_col), SKETCH_BITS).alias("sketch")


def _estimate_buyers() -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("buyers")


def approx_sku_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per SKU and year, and merge the yearly sketches for the period 'all'."""
    yearly_sketches = (
        read_sku_sales(spark, data_dir)
        .filter(F.col("customer").isNotNull())
        .groupBy("sku", F.year("day").alias("year"))
        .agg(F.count("*").alias("lines"), _buyer_sketch("customer"))
    )
    periods = yearly_sketches.withColumn(
        "period", F.explode(F.array(F.format_string("%04d", "year"), F.lit("all")))
    )
    return periods.groupBy("sku", "period").agg(
        F.sum("lines").alias("line_count"), _estimate_buyers()
    )


def approx_rolling_buyers(
    spark: SparkSession, data_dir: str, days: int = 30
) -> DataFrame:
    """Estimate distinct buyers per channel over a trailing window, for each day the channel had sales."""
    daily_sketches = (
        filter_dated_sales(read_raw(spark, data_dir, "erp_orders"))
        .filter(F.col("customer_customerid").isNotNull())
        .groupBy("sales_channel", "day")
        .agg(F.count("*").alias("orders"), _buyer_sketch("customer_customerid"))
    )
    # Explode the daily sketches into their windows rather than the individual orders.
    exploded = daily_sketches.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    )
    windows = exploded.groupBy(
        "sales_channel", F.date_add("day", "age").alias("day")
    ).agg(
        F.sum("orders").alias("order_count"),
        _estimate_buyers(),
        F.min("age").alias("idle_days"),
    )
    return windows.filter(F.col("idle_days") == 0).drop("idle_days")


def approx_ticket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and the upper quantiles of order value per month and channel."""
    orders = filter_dated_sales(read_raw(spark, data_dir, "erp_orders")).filter(
        F.col("total_total").isNotNull()
    )
    quantiles = F.percentile_approx(
        "total_total", list(TICKET_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return orders.groupBy(month_start("day").alias("month"), "sales_channel").agg(
        F.count("*").alias("order_count"),
        *(quantiles[index].alias(name) for index, name in enumerate(TICKET_QUANTILES)),
    )


def approx_heavy_skus(
    spark: SparkSession, data_dir: str, min_share: float = 0.0015
) -> DataFrame:
    """Find SKUs with an estimated share of order lines of at least `min_share`, in one pass with no shuffle by SKU."""
    if min_share * MAX_COUNTERS < COUNTERS_PER_HEAVY_SKU:
        raise ValueError(
            f"the sketch cannot tell shares below {COUNTERS_PER_HEAVY_SKU / MAX_COUNTERS}"
        )
    num_counters = math.ceil(COUNTERS_PER_HEAVY_SKU / min_share)
    lines = read_raw(spark, data_dir, "erp_order_lines").filter(
        F.col("items_product_sku").isNotNull()
    )
    sketch = F.expr(f"approx_top_k_accumulate(items_product_sku, {num_counters})")
    sketches = (
        lines.withColumn("merge_group", F.spark_partition_id() % MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(sketch.alias("sketch"), F.count("*").alias("lines"))
    )
    estimates = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {num_counters})"
    )
    # Combining zero sketches fails. Grouping by a constant key skips the aggregation on empty input.
    merged = sketches.groupBy(F.lit("all")).agg(
        estimates.alias("estimates"), F.sum("lines").alias("total_lines")
    )
    frequent_skus = merged.select(
        F.inline("estimates").alias("sku", "line_estimate"), "total_lines"
    )
    return frequent_skus.filter(
        F.col("line_estimate") >= F.col("total_lines") * min_share
    )
