"""Streaming reconciliation of the marketplace order and shipment feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.functions.expressions import first_match
from trastienda.operators.keyed import first_by, semi_join
from trastienda.operators.rows import union_by_name
from trastienda.operators.timeline import with_next_event
from trastienda.sources.feeds import read_records_with_id
from trastienda.sources.raw import FILES_PER_BATCH, stream_raw
from trastienda.sources.schemas import TIMESTAMP_TYPE
from trastienda.sources.tables import KeyedTable, ParquetTable
from trastienda.streaming.runs import materialize_with_range_filters, run_foreach_batch

FIRST_SEEN_ORDERS_SCHEMA = {
    "order_id": "bigint",
    "first_seen": TIMESTAMP_TYPE,
    "record_id": "bigint",
    "shipping_id": "bigint",
}
DELIVERIES_SCHEMA = {"shipping_id": "bigint", "delivered_seen": TIMESTAMP_TYPE}
OUTCOMES_SCHEMA = {**FIRST_SEEN_ORDERS_SCHEMA, **DELIVERIES_SCHEMA, "outcome": "string"}


def order_outcomes(
    order_events_df: DataFrame, deliveries_df: DataFrame, days: int
) -> DataFrame:
    """Classify each order by whether its shipment was reported delivered within `days` of the order's first event."""
    earliest_df = first_by(order_events_df, ["order_id"], ["first_seen", "record_id"])
    orders_df, range_filters = materialize_with_range_filters(
        earliest_df, "shipping_id"
    )
    pruned_deliveries_df = deliveries_df.filter(range_filters["shipping_id"])
    joined_df = with_next_event(
        orders_df,
        pruned_deliveries_df,
        "shipping_id",
        "first_seen",
        "delivered_seen",
        days,
    )
    outcome_rules = [
        (F.col("shipping_id").isNull(), "no_shipment"),
        (F.col("delivered_seen").isNotNull(), "delivered"),
    ]
    return joined_df.withColumn("outcome", first_match(outcome_rules, "unconfirmed"))


def update_order_outcomes(
    spark: SparkSession,
    landing: str,
    root: str,
    days: int = 7,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally join orders to shipments and flag orders with no delivery reported within `days`.

    Either side may arrive first or arbitrarily late, so both are persisted in tables. Each micro-batch
    recomputes outcomes only for the affected orders.
    """
    outcomes_table = KeyedTable(
        spark, f"{root}/current/order_outcomes", OUTCOMES_SCHEMA, ["order_id"]
    )
    deliveries_table = ParquetTable(
        spark, f"{root}/history/deliveries_seen", DELIVERIES_SCHEMA
    )

    records_df = stream_raw(spark, landing, "api_records", files_per_batch)
    order_stream_df = read_records_with_id(records_df, "market_orders").select(
        F.col("id").alias("order_id"),
        F.col("pulled_at").alias("first_seen"),
        "record_id",
        F.col("shipping.id").alias("shipping_id"),
    )
    delivery_stream_df = (
        read_records_with_id(records_df, "shipments")
        .filter(F.col("status") == "delivered")
        .select(
            F.col("id").alias("shipping_id"), F.col("pulled_at").alias("delivered_seen")
        )
    )

    def write_batch(batch_df: DataFrame) -> None:
        batch_df, range_filters = materialize_with_range_filters(
            batch_df, "order_id", "shipping_id"
        )
        order_events_df = batch_df.filter(F.col("order_id").isNotNull()).select(
            *FIRST_SEEN_ORDERS_SCHEMA
        )
        delivery_events_df = (
            batch_df.filter(F.col("order_id").isNull())
            .select(*DELIVERIES_SCHEMA)
            .distinct()
        )
        # Duplicate deliveries are harmless because only the earliest match is used.
        deliveries_table.append(delivery_events_df)
        existing_orders_df = outcomes_table.read().select(*FIRST_SEEN_ORDERS_SCHEMA)
        affected_orders_df = union_by_name(
            order_events_df,
            semi_join(
                existing_orders_df.filter(range_filters["order_id"]),
                order_events_df,
                ["order_id"],
            ),
            semi_join(
                existing_orders_df.filter(range_filters["shipping_id"]),
                delivery_events_df,
                ["shipping_id"],
            ),
        )
        outcomes_table.upsert(
            order_outcomes(affected_orders_df, deliveries_table.read(), days)
        )

    run_foreach_batch(
        union_by_name(order_stream_df, delivery_stream_df),
        outcomes_table.path,
        write_batch,
    )
    return outcomes_table.read().drop("record_id")
