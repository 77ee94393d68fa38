"""Streaming ingestion of product catalog snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.sources.raw import FILES_PER_BATCH, stream_raw
from trastienda.sources.tables import KeyedTable
from trastienda.streaming.runs import run_foreach_batch

STATE_COLUMNS = (
    "title",
    "variant_sku",
    "status",
    "variant_price",
    "variant_inventory_quantity",
)


def update_catalog_state(
    spark: SparkSession, landing: str, root: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Upsert each variant's latest price, status and stock. Late-arriving snapshots never overwrite newer values."""
    state_df = (
        stream_raw(spark, landing, "store_variants", files_per_batch)
        .groupBy("variant_id")
        .agg(
            F.max_by(F.struct(*STATE_COLUMNS), "pulled_at").alias("newest"),
            F.min("pulled_at").alias("first_seen"),
            F.max("pulled_at").alias("last_seen"),
        )
        .select("variant_id", "newest.*", "first_seen", "last_seen")
    )
    table = KeyedTable(
        spark, f"{root}/current/catalog_state", dict(state_df.dtypes), ["variant_id"]
    )
    run_foreach_batch(state_df, table.path, table.upsert)
    return table.read()
