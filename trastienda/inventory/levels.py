"""Stock levels over time and their impact on sales.

The daily level is the minimum across that day's snapshots. Snapshots are aggregated to daily levels
first, so each SKU's window partition has at most one row per day.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trastienda.catalog.variants import get_active_variants
from trastienda.functions.expressions import first_match, literal, sum_or_zero
from trastienda.functions.text import normalize_key
from trastienda.inventory.sheets import (
    FINISHED_GOODS,
    MAIN_WAREHOUSE,
    ONLINE_WAREHOUSE,
    WAREHOUSES,
    read_tab,
)
from trastienda.operators.keyed import join_skewed
from trastienda.operators.rows import latest_snapshot
from trastienda.sales.lines import read_erp_sales
from trastienda.sources.raw import read_raw

COVER_DAYS = 28


def _snapshot_date() -> Column:
    return F.col("read_at").cast("date")


def get_min_levels(sheets: DataFrame, period: Column | str) -> DataFrame:
    """Return the minimum of each warehouse column per SKU and period."""
    grouped = sheets.filter(F.col("sku").isNotNull()).groupBy("sku", period)
    return grouped.agg(*(F.min(name).alias(name) for name in WAREHOUSES))


def get_daily_levels(sheets: DataFrame) -> DataFrame:
    return get_min_levels(sheets, _snapshot_date().alias("date"))


def get_main_warehouse_levels(finished_goods: DataFrame) -> DataFrame:
    """Return `sku, date, level` for each day with a non-null level in the main warehouse."""
    non_null_rows = finished_goods.filter(F.col(MAIN_WAREHOUSE).isNotNull())
    return get_daily_levels(non_null_rows).select(
        "sku", "date", F.col(MAIN_WAREHOUSE).alias("level")
    )


def get_latest_stock_date(sheets: DataFrame) -> date | None:
    return sheets.agg(F.max(_snapshot_date())).first()[0]


def get_levels_on_date(sheets: DataFrame, stock_date: date | None) -> DataFrame:
    """Return the level in each warehouse for every SKU listed on `stock_date`."""
    return get_daily_levels(
        sheets.filter(_snapshot_date() == literal(stock_date))
    ).drop("date")


def get_stock_on_hand(sheets: DataFrame, stock_date: date | None) -> DataFrame:
    """Return `on_hand`, the total level across warehouses, for every SKU listed on `stock_date`."""
    total = sum(F.coalesce(name, F.lit(0.0)) for name in WAREHOUSES)
    return get_levels_on_date(sheets, stock_date).select("sku", total.alias("on_hand"))


def _unpivot_by_warehouse(
    levels: DataFrame, metric_name: str, metrics: dict[str, Column]
) -> DataFrame:
    """Unpivot daily levels to `warehouse` and `level`, adding each warehouse's metric as `metric_name`.

    The metrics are computed before unpivoting, so all warehouses share a single window sort.
    """
    structs = {
        warehouse: F.struct(F.col(warehouse).alias("level"), metric.alias(metric_name))
        for warehouse, metric in metrics.items()
    }
    unpivoted = levels.withColumns(structs).unpivot(
        ["sku", "date"], list(structs), "warehouse", "cell"
    )
    return unpivoted.select("sku", "date", "warehouse", "cell.*").filter(
        F.col("level").isNotNull()
    )


def stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each run of consecutive observed days on which a SKU was out of stock in a warehouse."""
    # Gaps and islands: out-of-stock days belong to the same stockout if they share the next in-stock date.
    lookahead = (
        Window.partitionBy("sku")
        .orderBy(F.desc("date"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    restocks = {
        name: F.min(F.when(F.col(name) > 0, F.col("date"))).over(lookahead)
        for name in WAREHOUSES
    }
    levels = _unpivot_by_warehouse(
        get_daily_levels(read_raw(spark, data_dir, "stock_sheets")),
        "restocked_on",
        restocks,
    )
    stockouts = (
        levels.filter(F.col("level") <= 0)
        .groupBy("sku", "warehouse", "restocked_on")
        .agg(
            F.min("date").alias("first_day"),
            F.max("date").alias("last_day"),
            F.count("*").alias("observed_days"),
        )
    )
    return stockouts.select(
        "sku", "warehouse", "first_day", "last_day", "observed_days", "restocked_on"
    )


def stock_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each warehouse's daily inflow and outflow from consecutive stock levels."""
    lookback = (
        Window.partitionBy("sku")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    changes = {
        name: F.col(name) - F.last(name, ignorenulls=True).over(lookback)
        for name in WAREHOUSES
    }
    levels = _unpivot_by_warehouse(
        get_daily_levels(read_raw(spark, data_dir, "stock_sheets")), "change", changes
    )
    return levels.groupBy("warehouse", "date").agg(
        F.count("*").alias("skus"),
        F.sum("level").alias("on_hand"),
        F.sum(F.greatest(F.col("change"), F.lit(0.0))).alias("inflow"),
        F.sum(F.greatest(-F.col("change"), F.lit(0.0))).alias("outflow"),
    )


def read_recent_sales(
    spark: SparkSession, data_dir: str, stock_date: date | None
) -> DataFrame:
    """Read sales for the `COVER_DAYS` days up to and including `stock_date`."""
    return read_erp_sales(spark, data_dir).filter(
        F.date_diff(literal(stock_date), "day").between(0, COVER_DAYS - 1)
    )


def days_of_cover(units: Column) -> Column:
    """Return how many days `on_hand` lasts at `units` per `COVER_DAYS` days, or null unless `units` is positive."""
    return F.when(
        units > 0, COVER_DAYS * F.greatest("on_hand", F.lit(0.0)) / units
    ).alias("days_of_cover")


def stock_days_of_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many days each SKU's current stock will last at its trailing four-week sales rate."""
    sheets = read_raw(spark, data_dir, "stock_sheets")
    stock_date = get_latest_stock_date(sheets)
    recent_units = (
        read_recent_sales(spark, data_dir, stock_date)
        .groupBy(F.col("items_product_sku").alias("sku"))
        .agg(F.sum("items_quantity").alias("units"))
    )
    units = F.coalesce("units", F.lit(0.0))
    return (
        get_stock_on_hand(sheets, stock_date)
        .join(recent_units, "sku", "left")
        .select(
            "sku",
            "on_hand",
            units.alias(f"units_{COVER_DAYS}_days"),
            days_of_cover(units),
        )
    )


def stockout_lost_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the unit sales each finished good lost to stockouts in the main warehouse."""
    snapshots = read_tab(spark, data_dir, FINISHED_GOODS)
    first_date = snapshots.agg(F.min(_snapshot_date())).scalar()
    daily_units = (
        read_erp_sales(spark, data_dir)
        .filter((F.col("day") >= first_date) & (F.col("items_quantity") > 0))
        .groupBy(F.col("items_product_sku").alias("sku"), F.col("day").alias("date"))
        .agg(F.sum("items_quantity").alias("units"))
    )
    in_stock = F.col("level") > 0
    totals = (
        get_main_warehouse_levels(snapshots)
        .join(daily_units, ["sku", "date"], "left")
        .groupBy("sku")
        .agg(
            F.count_if(in_stock).alias("days_in"),
            F.count_if(~in_stock).alias("days_out"),
            sum_or_zero(F.when(in_stock, F.col("units"))).alias("units_in"),
            sum_or_zero(F.when(~in_stock, F.col("units"))).alias("units_out"),
        )
    )
    shortfall = F.col("units_in") * F.col("days_out") - F.col("units_out") * F.col(
        "days_in"
    )
    lost_units = F.try_divide(F.greatest(shortfall, F.lit(0.0)), F.col("days_in"))
    return totals.filter(F.col("days_out") > 0).withColumn("lost_units", lost_units)


def store_stock_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find active variants that are missing from the stock sheet or whose storefront availability contradicts it."""
    sheet_stock = (
        latest_snapshot(read_tab(spark, data_dir, FINISHED_GOODS), "read_at")
        .groupBy(normalize_key("sku").alias("sheet_sku"))
        .agg(F.min(ONLINE_WAREHOUSE).alias("sheet_quantity"))
    )
    variants = get_active_variants(read_raw(spark, data_dir, "store_variants")).select(
        "variant_id",
        F.col("variant_sku").alias("sku"),
        F.col("variant_inventory_quantity").alias("store_quantity"),
    )
    store_quantity = F.col("store_quantity")
    sheet_quantity = F.col("sheet_quantity")
    issue = first_match(
        [
            (sheet_quantity.isNull(), "not_in_sheet"),
            ((store_quantity > 0) & (sheet_quantity <= 0), "oversold"),
            ((store_quantity <= 0) & (sheet_quantity > 0), "hidden_stock"),
        ]
    )
    joined = join_skewed(
        variants, sheet_stock, normalize_key("sku") == F.col("sheet_sku")
    ).drop("sheet_sku")
    return joined.withColumn("issue", issue).filter(F.col("issue").isNotNull())
