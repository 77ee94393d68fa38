"""Streaming ingestion of booked sales order headers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.sales.lines import with_day, join_order_lines, prepare_pruned_join
from trastienda.sources.raw import FILES_PER_BATCH, read_raw, stream_raw
from trastienda.sources.tables import ParquetTable
from trastienda.streaming.runs import run_available_now


def _join_booked_lines(headers_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    return join_order_lines(headers_df, lines_df).select(
        "salesinvoiceid",
        "docnumber",
        "day",
        "booked_at",
        F.date_diff(F.col("booked_at").cast("date"), "day").alias("days_late"),
        "sales_channel",
        "items_product_sku",
        "items_quantity",
        "items_unitprice",
    )


def append_booked_lines(
    spark: SparkSession,
    data_dir: str,
    landing: str,
    root: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append the order lines of each new header to the history table, regardless of how late the sale was booked."""
    headers_df = with_day(stream_raw(spark, landing, "erp_orders", files_per_batch))
    lines_df = read_raw(spark, data_dir, "erp_order_lines")
    history_table = ParquetTable(
        spark,
        f"{root}/history/booked_lines",
        dict(_join_booked_lines(headers_df, lines_df).dtypes),
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Avoid duplicates: a micro-batch is replayed if the run stopped before committing its checkpoint.
        if history_table.last_tag("stream_batch") != batch_id:
            history_table.append(
                _join_booked_lines(*prepare_pruned_join(batch_df, lines_df)),
                stream_batch=batch_id,
            )

    run_available_now(
        headers_df.writeStream.foreachBatch(write_batch), history_table.path
    )
    return history_table.read()
