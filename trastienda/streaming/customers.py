"""Streaming aggregation of shop orders by customer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.customers.purchases import (
    INTERNAL_EMAIL,
    exclude_internal_customers,
    filter_valid_orders,
)
from trastienda.functions.money import money_total
from trastienda.sources.raw import FILES_PER_BATCH, read_raw, stream_raw
from trastienda.sources.tables import KeyedTable
from trastienda.streaming.runs import run_foreach_batch


def update_customer_totals(
    spark: SparkSession,
    data_dir: str,
    landing: str,
    root: str,
    excluded_email: str = INTERNAL_EMAIL,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update each customer's order count, total spend, and first and last order timestamps."""
    totals_df = (
        filter_valid_orders(stream_raw(spark, landing, "shop_orders", files_per_batch))
        .groupBy("id_customer")
        .agg(
            F.count("*").alias("num_orders"),
            money_total("total_products").alias("spend"),
            F.min("date_add").alias("first_order_at"),
            F.max("date_add").alias("last_order_at"),
        )
    )
    table = KeyedTable(
        spark,
        f"{root}/current/customer_totals",
        dict(totals_df.dtypes),
        ["id_customer"],
    )
    run_foreach_batch(totals_df, table.path, table.upsert)
    # Filter customers at read time because a customer record may arrive after its orders.
    customers_df = exclude_internal_customers(
        read_raw(spark, data_dir, "shop_customers"), excluded_email
    )
    return table.read().join(customers_df, "id_customer", "left_semi")
