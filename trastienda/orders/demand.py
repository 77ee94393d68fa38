"""SKU demand across the online channels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.functions.dates import leading_date, month_start
from trastienda.functions.expressions import sum_or_zero
from trastienda.functions.text import normalize_key
from trastienda.operators.rows import exclude_values, union_by_name
from trastienda.sources.feeds import read_latest_records
from trastienda.sources.raw import read_raw


def _monthly_item_quantities(
    orders: DataFrame, time_col: str, items_col: str, units_col: str
) -> DataFrame:
    month = month_start(leading_date(time_col, compact=False)).alias("month")
    line_items = orders.select(month, F.explode(items_col).alias("item"))
    return line_items.select(
        "month",
        normalize_key("item.sku").alias("sku"),
        F.col("item.quantity").alias(units_col),
    )


def online_sku_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each SKU's monthly units between the storefront and the marketplace."""
    store_orders = read_raw(spark, data_dir, "store_orders").dropDuplicates(["id"])
    market_orders = read_latest_records(
        read_raw(spark, data_dir, "api_records"), "market_orders"
    )
    line_items = union_by_name(
        _monthly_item_quantities(
            store_orders, "processed_at", "line_items", "store_units"
        ),
        _monthly_item_quantities(
            exclude_values(market_orders, "status", ["cancelled"]),
            "date_created",
            "order_items",
            "market_units",
        ),
    )
    grouped = line_items.dropna(subset=["month", "sku"]).groupBy("month", "sku")
    return grouped.agg(
        *(
            sum_or_zero(units_col).alias(units_col)
            for units_col in ("store_units", "market_units")
        )
    )
