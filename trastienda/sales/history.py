"""Invoice line history tables for each ERP, and the merged history of both."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from trastienda.functions.expressions import literal
from trastienda.operators.keyed import semi_join, join_skewed
from trastienda.operators.repeats import deduplicate_rows
from trastienda.operators.rows import union_by_name, distinct_new_rows
from trastienda.sales.audits import SALE_MATCH_KEY
from trastienda.sales.lines import (
    CHANNEL_RULES,
    INVOICE_LINES_SCHEMA,
    ChannelRule,
    build_invoice_lines,
    legacy_invoice_lines,
    sales_channel,
    with_day,
    with_month,
)
from trastienda.sources.exports import CsvExport
from trastienda.sources.raw import read_raw
from trastienda.sources.scratch import new_scratch_path
from trastienda.sources.tables import ParquetTable

log = logging.getLogger(__name__)

PREVIEW_ROWS = 5
DATED_LINES_SCHEMA = {**INVOICE_LINES_SCHEMA, "day": "date", "month": "date"}


def erp_lines_export(spark: SparkSession, root: str) -> CsvExport:
    return CsvExport(spark, f"{root}/history/erp_invoice_lines", INVOICE_LINES_SCHEMA)


def legacy_history(spark: SparkSession, root: str) -> ParquetTable:
    return ParquetTable(
        spark,
        f"{root}/history/legacy_invoice_lines",
        DATED_LINES_SCHEMA,
        partition_by="month",
    )


def merged_history(spark: SparkSession, root: str) -> ParquetTable:
    """Return the history table that the merge of both ERPs overwrites and the daily load appends to."""
    return ParquetTable(
        spark,
        f"{root}/history/merged_invoice_lines",
        DATED_LINES_SCHEMA,
        partition_by="month",
    )


def _read_all_invoice_lines(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    # Force a sort-merge join: both sides are full fact tables, but they compress well enough to trigger a broadcast.
    orders = read_raw(spark, data_dir, "erp_orders").hint("merge")
    if as_of:
        orders = orders.filter(F.col("booked_at") <= literal(as_of))
    return build_invoice_lines(orders, read_raw(spark, data_dir, "erp_order_lines"))


def sales_backfill(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Export all sales from the current ERP as invoice lines, overwriting the previous export."""
    export = erp_lines_export(spark, root or new_scratch_path(spark))
    rows_written = export.replace(_read_all_invoice_lines(spark, data_dir))
    exported = export.read()
    log.info(
        "exported %d invoice lines for %d orders",
        rows_written,
        read_raw(spark, data_dir, "erp_orders").count(),
    )
    for line in exported.take(PREVIEW_ROWS):
        log.info("%s", line)
    return exported


def refresh_legacy_history(
    history: ParquetTable,
    source: DataFrame,
    full_reload: bool = False,
    rules: Sequence[ChannelRule] = CHANNEL_RULES,
) -> int:
    """Append new rows from `source`, or overwrite the history if `full_reload`. Return the number of rows written.

    Rows are compared without their channel, so changing the rules never duplicates a sale. Only the
    month partitions present in `source` are read.
    """
    if full_reload:
        return history.replace(with_month(legacy_invoice_lines(source, rules)))
    if history.exists():
        new_rows = distinct_new_rows(
            source, history.read_partitions_of(with_month(source))
        )
    else:
        new_rows = deduplicate_rows(source)
    return history.append(
        with_month(new_rows).withColumn("sales_channel", sales_channel(rules)),
        regroup=False,
    )


def load_legacy_sales(
    spark: SparkSession, data_dir: str, root: str, full_reload: bool = False
) -> DataFrame:
    """Update the legacy ERP's history with an incremental load or a full reload."""
    history = legacy_history(spark, root)
    rows_written = refresh_legacy_history(
        history, read_raw(spark, data_dir, "legacy_lines"), full_reload
    )
    log.info("stored %d lines of the former ERP", rows_written)
    return history.read().select(*INVOICE_LINES_SCHEMA)


def legacy_sales_refresh(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    reload_before: str = "2023",
) -> DataFrame:
    """Rebuild the legacy ERP's history: fully reload the closed years, then load the rest incrementally."""
    root = root or new_scratch_path(spark)
    closed_year_lines = read_raw(spark, data_dir, "legacy_lines").filter(
        F.col("issueddate") < reload_before
    )
    refresh_legacy_history(
        legacy_history(spark, root), closed_year_lines, full_reload=True
    )
    return load_legacy_sales(spark, data_dir, root)


def merge_histories(
    history: ParquetTable, legacy: DataFrame, current: DataFrame
) -> DataFrame:
    """Overwrite the history with the union of both ERPs' invoice lines. No rows are dropped, modified or shuffled."""
    observation = Observation()
    merged = with_month(
        union_by_name(legacy.withColumn("from_legacy", F.lit(True)), current)
    )
    total_count = history.replace(
        merged.observe(observation, F.count("from_legacy").alias("legacy")),
        regroup=False,
    )
    legacy_count = observation.get["legacy"] if total_count else 0
    log.info(
        "merged %d former and %d current lines into %d",
        legacy_count,
        total_count - legacy_count,
        total_count,
    )
    return history.read().select(*INVOICE_LINES_SCHEMA)


def sales_history(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Merge both ERPs' invoice lines into one history table, limiting current orders to those booked by `as_of`."""
    legacy = legacy_invoice_lines(read_raw(spark, data_dir, "legacy_lines"))
    history = merged_history(spark, root or new_scratch_path(spark))
    return merge_histories(
        history, legacy, _read_all_invoice_lines(spark, data_dir, as_of)
    )


def deduplicated_sales_history(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Merge both ERPs' invoice lines, keeping only the current ERP's version of a sale booked in both.

    A legacy line is dropped if a current order with at least one line has the same day, customer and total.
    """
    order_lines = read_raw(spark, data_dir, "erp_order_lines").withColumnRenamed(
        "sale_order", "docnumber"
    )
    orders = semi_join(
        with_day(read_raw(spark, data_dir, "erp_orders")), order_lines, ["docnumber"]
    )
    erp_keys = orders.select(*SALE_MATCH_KEY, F.lit(True).alias("rebooked")).distinct()
    legacy = join_skewed(
        with_day(legacy_invoice_lines(read_raw(spark, data_dir, "legacy_lines"))),
        erp_keys,
        SALE_MATCH_KEY,
    )
    observation = Observation()
    merged = union_by_name(
        legacy.withColumn("from_legacy", F.lit(True)),
        _read_all_invoice_lines(spark, data_dir),
    )
    merged = merged.observe(
        observation,
        F.count("from_legacy").alias("former"),
        F.count("rebooked").alias("removed"),
    )
    history = ParquetTable(
        spark,
        f"{root or new_scratch_path(spark)}/history/deduplicated_invoice_lines",
        INVOICE_LINES_SCHEMA,
    )
    total_count = history.replace(merged.filter(F.col("rebooked").isNull()))
    legacy_count, duplicate_count = observation.get.values() if total_count else (0, 0)
    current_count = total_count - legacy_count + duplicate_count
    log.info(
        "%d former and %d current lines, less %d booked twice, give %d",
        legacy_count,
        current_count,
        duplicate_count,
        total_count,
    )
    return history.read()
