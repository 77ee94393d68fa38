"""Build variant price history and maintain a SQL table of current prices."""

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trastienda.catalog.variants import appearances
from trastienda.functions.money import parse_price
from trastienda.operators.rows import earliest_snapshot, latest_snapshot
from trastienda.sources.raw import read_raw
from trastienda.sources.schemas import texts
from trastienda.sources.scratch import new_scratch_path
from trastienda.sources.sql_tables import SqlTable

PRICE_COLUMNS = ("variant_price", "variant_compare_at_price")


def variant_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history with one row per variant and period of unchanged price and status."""
    offer = F.struct(parse_price("variant_price").alias("price"), "status")
    variant_window = Window.partitionBy("variant_id").orderBy("pulled_at")
    numbered_snapshots = appearances(
        read_raw(spark, data_dir, "store_variants")
    ).select(
        "variant_id",
        "pulled_at",
        offer.alias("offer"),
        F.lag(offer).over(variant_window).alias("previous_offer"),
        F.row_number().over(variant_window).alias("number"),
        F.count("*").over(Window.partitionBy("variant_id")).alias("last_number"),
    )
    period_starts = numbered_snapshots.filter(
        ~F.col("offer").eqNullSafe(F.col("previous_offer"))
    )
    next_start_row = F.coalesce(
        F.lead("number").over(variant_window), F.col("last_number") + 1
    )
    return period_starts.select(
        "variant_id",
        F.col("pulled_at").alias("valid_from"),
        F.lead("pulled_at").over(variant_window).alias("valid_to"),
        "offer.*",
        (next_start_row - F.col("number")).alias("pulls"),
    )


def variant_table_upsert(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    table_name: str | None = None,
) -> DataFrame:
    """Upsert the latest pull into a SQL table of variant prices, seeding it from the earliest pull if empty.

    Existing variants get new prices and status but keep their title. Variants missing from the pull are unchanged.
    The default `table_name` is derived from a hash of the table path, so different roots never share a table.
    """
    path = f"{root or new_scratch_path(spark)}/dim/variant_prices"
    table_name = (
        table_name or f"variant_prices_{hashlib.sha256(path.encode()).hexdigest()[:12]}"
    )
    table = SqlTable(spark, table_name, path)
    variants = read_raw(spark, data_dir, "store_variants")

    table.create(texts("variant_id", "title", *PRICE_COLUMNS))
    if table.read().isEmpty():
        table.insert(appearances(earliest_snapshot(variants, "pulled_at")))
    table.add_columns(texts("status"))
    table.upsert(
        appearances(latest_snapshot(variants, "pulled_at")),
        ["variant_id"],
        [*PRICE_COLUMNS, "status"],
    )
    return table.read()
