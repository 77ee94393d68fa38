"""Streaming stockout alerts from incoming stock sheet readings."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trastienda.functions.expressions import literal
from trastienda.inventory.levels import get_min_levels
from trastienda.inventory.sheets import WAREHOUSES
from trastienda.operators.keyed import anti_join
from trastienda.sources.raw import stream_raw
from trastienda.sources.schemas import TIMESTAMP_TYPE, double_fields, texts
from trastienda.sources.scratch import materialize_with_aggregates
from trastienda.sources.tables import KeyedTable, ParquetTable
from trastienda.streaming.runs import run_foreach_batch

LAST_LEVELS_SCHEMA = {
    "sku": "string",
    "read_at": TIMESTAMP_TYPE,
    **double_fields(*WAREHOUSES),
}
ALERT_KEY_FIELDS = {**texts("sku", "warehouse"), "read_at": TIMESTAMP_TYPE}
ALERTS_SCHEMA = {
    **ALERT_KEY_FIELDS,
    "alert": "string",
    **double_fields("previous_level", "level"),
}


def _build_alert_column(warehouse: str) -> Column:
    """Build an alert struct that is null unless the SKU went out of or back in stock in the warehouse."""
    level = F.col(warehouse)
    previous_level = F.col("previous")[warehouse]
    alert = F.struct(
        F.lit(warehouse).alias("warehouse"),
        F.when(level > 0, "back").otherwise("out").alias("alert"),
        previous_level.alias("previous_level"),
        level.alias("level"),
    )
    return F.when((level > 0) != (previous_level > 0), alert)


def track_stock_levels(readings_df: DataFrame, last_levels_df: DataFrame) -> DataFrame:
    """Return each SKU's readings that trigger `alerts`, plus its latest reading (`is_newest`).

    Null stock levels are forward-filled from the last known value. Readings no newer than
    the SKU's row in `last_levels_df` are treated as already processed and ignored.
    """
    state_df = last_levels_df.select(
        "sku", F.struct("read_at", *WAREHOUSES).alias("known")
    )
    is_new = F.col("known").isNull() | (F.col("read_at") > F.col("known.read_at"))
    new_readings_df = (
        get_min_levels(readings_df, "read_at")
        .join(state_df, "sku", "left")
        .filter(is_new)
    )

    sku_window = Window.partitionBy("sku").orderBy("read_at")
    preceding_window = sku_window.rowsBetween(Window.unboundedPreceding, -1)
    previous_levels = (
        F.coalesce(F.last(name, True).over(preceding_window), f"known.{name}").alias(
            name
        )
        for name in WAREHOUSES
    )
    windowed_df = new_readings_df.withColumns(
        {
            "previous": F.struct(*previous_levels),
            "next_at": F.lead("read_at").over(sku_window),
        }
    )
    return windowed_df.select(
        "sku",
        "read_at",
        *(F.coalesce(name, f"previous.{name}").alias(name) for name in WAREHOUSES),
        F.array_compact(F.array(*map(_build_alert_column, WAREHOUSES))).alias("alerts"),
        F.col("next_at").isNull().alias("is_newest"),
    ).filter((F.size("alerts") > 0) | F.col("is_newest"))


def append_stockout_alerts(spark: SparkSession, landing: str, root: str) -> DataFrame:
    """Append an alert whenever a SKU goes out of or back in stock in a warehouse, and return all alerts.

    Readings must arrive in event-time order, and a reading must not be split across micro-batches.
    """
    alerts_table = ParquetTable(spark, f"{root}/history/stockout_alerts", ALERTS_SCHEMA)
    last_levels_table = KeyedTable(
        spark, f"{root}/current/stock_levels", LAST_LEVELS_SCHEMA, ["sku"]
    )

    def process_batch(batch_df: DataFrame) -> None:
        changes_df, aggregates = materialize_with_aggregates(
            track_stock_levels(batch_df, last_levels_table.read()),
            first_alert=F.min(F.when(F.size("alerts") > 0, F.col("read_at"))),
        )
        # Write alerts first: once the levels are upserted, a replayed batch produces no alerts.
        if aggregates["first_alert"]:
            recent_alerts_df = alerts_table.read().filter(
                F.col("read_at") >= literal(aggregates["first_alert"])
            )
            alerts_table.append(
                anti_join(
                    changes_df.select("sku", "read_at", F.inline("alerts")),
                    recent_alerts_df,
                    list(ALERT_KEY_FIELDS),
                )
            )
        last_levels_table.upsert(changes_df.filter("is_newest"))

    run_foreach_batch(
        stream_raw(spark, landing, "stock_sheets"), alerts_table.path, process_batch
    )
    return alerts_table.read()
