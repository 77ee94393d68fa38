"""Marketplace orders and their shipments."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.functions.dates import month_start
from trastienda.functions.expressions import sum_or_zero
from trastienda.functions.nested import flatten_struct
from trastienda.operators.keyed import first_by, join_skewed
from trastienda.operators.leaves import explode_leaves
from trastienda.operators.rows import pivot_headers
from trastienda.operators.running import running_totals
from trastienda.sources.exports import write_csv
from trastienda.sources.feeds import (
    FEED_SCHEMAS,
    read_latest_records_with_audit,
    read_latest_records,
)
from trastienda.sources.raw import read_raw
from trastienda.sources.scratch import new_scratch_path, stage

DELIVERY_PERCENTILES = (50, 90)
SECONDS_PER_HOUR = 3600


def attach_shipments(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Left join orders to shipments, replacing the `shipping` struct with flattened `shipping_*` columns."""
    details = shipments.select(
        F.col("id").alias("shipment_id"),
        F.struct(*FEED_SCHEMAS["shipments"]).alias("shipping"),
    )
    orders = orders.select(
        *FEED_SCHEMAS["market_orders"], F.col("shipping.id").alias("shipment_id")
    ).drop("shipping")
    return flatten_struct(
        join_skewed(orders, details, "shipment_id").drop("shipment_id"), "shipping"
    )


def marketplace_orders(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Export the latest state of each marketplace order, with its shipment flattened into columns."""
    records = read_raw(spark, data_dir, "api_records")
    orders = attach_shipments(
        read_latest_records_with_audit(records, "market_orders"),
        read_latest_records_with_audit(records, "shipments"),
    )
    return write_csv(
        orders, f"{root or new_scratch_path(spark)}/history/marketplace_orders"
    )


def _explode_shipment_fields(shipments: DataFrame) -> DataFrame:
    """Explode each shipment's `document` into one row per leaf field. If paths collide, keep the smallest value."""
    value = F.col("value")
    value_type = F.schema_of_variant("value")
    is_text = value_type.isin("STRING", "BOOLEAN")
    is_array = value_type.startswith("ARRAY")
    field_values = explode_leaves(
        shipments.select("id", "document").toDF("shipment_id", "value")
    ).select(
        "shipment_id",
        F.concat(F.lit("shipping_"), "path").alias("field"),
        F.when(is_text, value.try_cast("string")).alias("text_value"),
        F.when(~is_text & ~is_array, value.try_cast("double")).alias("number_value"),
        F.when(is_array, value.try_cast("array<string>")).alias("list_value"),
        value.cast("string").alias("cell"),
    )
    return first_by(field_values, ["shipment_id", "field"], ["cell", "text_value"])


def marketplace_shipping_fields(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Export marketplace orders with a column for every shipment field, including those not in the schema.

    Returns the non-null shipping values, one row per order and field.
    """
    records = read_raw(spark, data_dir, "api_records")
    orders = read_latest_records_with_audit(records, "market_orders").withColumn(
        "shipment_id", F.col("shipping.id")
    )
    order_fields = [
        name for name in FEED_SCHEMAS["market_orders"] if name != "shipping"
    ]
    field_values = stage(
        _explode_shipment_fields(
            read_latest_records_with_audit(records, "shipments", F.col("document"))
        )
    )
    headers = pivot_headers(field_values, "field", order_fields)
    shipments = field_values.groupBy("shipment_id").agg(
        F.map_from_entries(F.collect_list(F.struct("field", "cell")))
    )
    shipping_columns = (
        F.col("cells")[field].alias(header) for field, header in headers.items()
    )
    export = join_skewed(
        orders, shipments.toDF("shipment_id", "cells"), "shipment_id"
    ).select(*order_fields, *shipping_columns)
    write_csv(
        export,
        f"{root or new_scratch_path(spark)}/history/marketplace_orders_all_fields",
    )
    order_values = orders.select(F.col("id").alias("order_id"), "shipment_id").join(
        field_values, "shipment_id"
    )
    return order_values.drop("shipment_id", "cell")


def _parse_history_timestamp(field_name: str) -> Column:
    raw_value = F.col("history")[field_name]
    is_well_formed = raw_value.rlike(r"^(?!0000)\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\z")
    return F.when(is_well_formed, raw_value).try_cast("timestamp_ntz")


def delivery_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mean and exact percentiles of delivery time, by shipping month and region.

    Shipments are pre-aggregated by duration, and cumulative counts are computed in parallel even within a large region.
    """
    shipments = read_latest_records(
        read_raw(spark, data_dir, "api_records"), "shipments"
    ).select(
        F.col("destination.region.name").alias("region"),
        _parse_history_timestamp("shipped_at").alias("shipped_at"),
        _parse_history_timestamp("delivered_at").alias("delivered_at"),
    )
    shipped_at = F.col("shipped_at")
    delivered_at = F.col("delivered_at")
    seconds = F.col("seconds")
    duration = F.when(
        delivered_at >= shipped_at, (delivered_at - shipped_at).cast("bigint")
    )
    duration_counts = (
        shipments.filter(shipped_at.isNotNull())
        .withColumn("seconds", duration)
        .groupBy(month_start(shipped_at).alias("month"), "region", "seconds")
        .agg(F.count("*").alias("all_parcels"), F.count(seconds).alias("parcels"))
    )
    duration_counts = running_totals(
        duration_counts, ["seconds"], ["month", "region"], sums=["parcels"]
    )
    cumulative_count = F.col("parcels_before") + F.col("parcels")
    total_count = F.col("parcels_overall")

    def percentile_hours(percent: int) -> Column:
        return (
            F.min(F.when(cumulative_count * 100 >= total_count * percent, seconds))
            / SECONDS_PER_HOUR
        )

    mean_hours = (
        F.try_divide(F.sum(seconds.cast("double") * F.col("parcels")), F.sum("parcels"))
        / SECONDS_PER_HOUR
    )
    return duration_counts.groupBy("month", "region").agg(
        F.sum("all_parcels").alias("shipments"),
        sum_or_zero("parcels").alias("delivered"),
        mean_hours.alias("mean_hours"),
        *(
            percentile_hours(percent).alias(f"p{percent}_hours")
            for percent in DELIVERY_PERCENTILES
        ),
    )
