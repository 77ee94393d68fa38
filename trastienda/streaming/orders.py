"""Streaming ingestion and aggregation of storefront orders."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.functions.dates import leading_date
from trastienda.functions.expressions import sum_or_zero
from trastienda.operators.keyed import anti_join
from trastienda.operators.rows import conform_to_schema
from trastienda.orders.storefront import flatten_orders
from trastienda.sources.raw import (
    FILES_PER_BATCH,
    CORRUPT_RECORD_COLUMN,
    stream_raw,
    stream_json_records,
)
from trastienda.sources.schemas import STORE_ORDERS_SCHEMA
from trastienda.sources.scratch import materialize_with_aggregates
from trastienda.sources.tables import KeyedTable, ParquetTable
from trastienda.streaming.runs import (
    run_available_now,
    materialize_with_range_filters,
    run_foreach_batch,
)

log = logging.getLogger(__name__)

DAILY_SKU_UNITS_SCHEMA = {
    "day": "date",
    "sku": "string",
    "units": "bigint",
    "order_count": "bigint",
    "written_by": "bigint",
}


def ingest_storefront_orders(
    spark: SparkSession,
    landing: str,
    target_path: str,
    since_id: int | None = None,
    pages_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Flatten and append orders from new JSON files, deduplicating by order ID, and return the table.

    Orders with an ID up to and including `since_id` are skipped. Higher IDs are loaded even if they
    arrive out of order. Corrupt records go to a quarantine table next to the target.
    """
    orders_df = flatten_orders(
        stream_json_records(spark, landing, STORE_ORDERS_SCHEMA, pages_per_batch)
    ).drop("date")
    table = ParquetTable(
        spark, target_path, dict(orders_df.drop(CORRUPT_RECORD_COLUMN).dtypes)
    )
    quarantine_table = ParquetTable(
        spark, f"{target_path}_unreadable", {CORRUPT_RECORD_COLUMN: "string"}
    )
    order_id = F.col("order_id")
    is_parsed = F.col(CORRUPT_RECORD_COLUMN).isNull()
    should_ingest = is_parsed & (
        order_id.isNotNull() if since_id is None else order_id > since_id
    )

    def write_batch(batch_df: DataFrame) -> None:
        eligible_id = F.when(should_ingest, order_id)
        batch_df, metrics = materialize_with_aggregates(
            batch_df,
            first=F.min(eligible_id),
            last=F.max(eligible_id),
            unreadable=F.count_if(~is_parsed),
        )
        if metrics["unreadable"]:
            quarantine_table.append_distinct(batch_df.filter(~is_parsed))
            log.warning(
                "%d unreadable lines are set aside in %s",
                metrics["unreadable"],
                quarantine_table.path,
            )
        if metrics["first"] is not None:
            # IDs arrive roughly in order, so pushing down the range filter skips nearly all stored rows.
            existing_df = table.read().filter(
                order_id.between(metrics["first"], metrics["last"])
            )
            incoming_df = batch_df.filter(should_ingest).dropDuplicates(["order_id"])
            log.info(
                "added %d orders",
                table.append(anti_join(incoming_df, existing_df, ["order_id"])),
            )

    run_foreach_batch(orders_df, target_path, write_batch)
    return table.read()


def update_daily_sku_units(
    spark: SparkSession, landing: str, root: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Incrementally update storefront unit and order counts per day and SKU, handling duplicate and late orders.

    Duplicates can arrive at any time, so processed order IDs are tracked in a table rather than in streaming
    state. Both the IDs and the totals record the micro-batch that wrote them, which makes replays idempotent.
    """
    totals_table = KeyedTable(
        spark, f"{root}/current/daily_sku_units", DAILY_SKU_UNITS_SCHEMA, ["day", "sku"]
    )
    processed_ids_table = ParquetTable(
        spark, f"{totals_table.path}_orders", {"id": "bigint", "written_by": "bigint"}
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        orders_df, range_filters = materialize_with_range_filters(
            batch_df.dropDuplicates(["id"]), "id", "day"
        )
        processed_ids_df = processed_ids_table.read().filter(
            range_filters["id"] & (F.col("written_by") < batch_id)
        )
        increments_df = (
            anti_join(orders_df, processed_ids_df, ["id"])
            .select("id", "day", F.inline("line_items"))
            .filter(F.col("sku").isNotNull())
            .groupBy(*totals_table.key)
            .agg(
                sum_or_zero("quantity").alias("new_units"),
                F.count_distinct("id").alias("new_order_count"),
            )
        )
        joined_df = increments_df.join(
            totals_table.read().filter(range_filters["day"]), totals_table.key, "left"
        )
        pending_df = joined_df.fillna(
            {"units": 0, "order_count": 0, "written_by": -1}
        ).filter(F.col("written_by") < batch_id)
        updated_totals = {
            name: F.col(name) + F.col(f"new_{name}")
            for name in ("units", "order_count")
        }
        totals_table.upsert(
            conform_to_schema(
                pending_df, totals_table.schema, **updated_totals, written_by=batch_id
            )
        )
        processed_ids_table.append(
            conform_to_schema(
                orders_df, processed_ids_table.schema, written_by=batch_id
            )
        )

    day = leading_date("processed_at", compact=False).alias("day")
    raw_orders_df = stream_raw(spark, landing, "store_orders", files_per_batch)
    dated_orders_df = raw_orders_df.select("id", day, "line_items").dropna(
        subset=["day"]
    )
    run_available_now(
        dated_orders_df.writeStream.foreachBatch(write_batch), totals_table.path
    )
    return totals_table.read().drop("written_by")
