"""Current ERP stock by location."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.functions.expressions import quoted
from trastienda.functions.text import replace_all
from trastienda.inventory.levels import get_min_levels
from trastienda.inventory.sheets import FAMILIES, StockFamily, read_tab
from trastienda.operators.rows import (
    latest_snapshot,
    pivot_headers,
    pivot_sums,
    union_by_name,
)
from trastienda.sources.exports import write_csv
from trastienda.sources.feeds import read_feed
from trastienda.sources.raw import read_raw
from trastienda.sources.scratch import materialize, new_scratch_path

# Maps site names to the short codes used in location paths.
SITE_CODES = {"Fundo Verde": "FV", "Jardín Sur": "JS"}
PRODUCT_KEY = ["internal_reference", "product_id", "tags"]


def stock_by_location(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    site_codes: Mapping[str, str] = SITE_CODES,
) -> DataFrame:
    """Write current stock pivoted by location to CSV, and return it with one row per product and location."""
    group_cols = [*PRODUCT_KEY, "location"]
    stock = materialize(
        read_feed(read_raw(spark, data_dir, "api_records"), "stock")
        .dropna(subset=group_cols)
        .withColumn("location", replace_all("location", site_codes))
        .groupBy(*group_cols)
        .agg(F.sum("quantity").alias("quantity"))
    )
    headers = pivot_headers(stock, "location", PRODUCT_KEY)
    pivoted = pivot_sums(stock, PRODUCT_KEY, "location", headers, "quantity")
    write_csv(pivoted, f"{root or new_scratch_path(spark)}/current/stock_by_location")

    locations = F.lit(list(headers)).cast("array<string>")
    quantities = F.array(*map(quoted, headers.values())).cast("array<double>")
    return pivoted.select(
        *PRODUCT_KEY,
        F.inline(F.arrays_zip(locations, quantities)).alias("location", "quantity"),
    )


def _unpivot_latest_snapshot(snapshots: DataFrame, family: StockFamily) -> DataFrame:
    levels = get_min_levels(latest_snapshot(snapshots, "read_at"), "read_at").select(
        "sku", *family.warehouses
    )
    return levels.withColumnsRenamed(dict(family.warehouses)).unpivot(
        "sku", None, "location", "sheet_quantity"
    )


def stock_sheet_discrepancies(
    spark: SparkSession,
    data_dir: str,
    tolerance: float = 0.001,
    site_codes: Mapping[str, str] = SITE_CODES,
) -> DataFrame:
    """Find stock sheet quantities that differ from current ERP stock for the same SKU and location.

    Each tab's latest snapshot is compared with the latest snapshot of the stock feed. Duplicate SKUs in a tab use
    the minimum quantity, and a SKU with no ERP lots in a location counts as 0. Null sheet quantities are skipped.
    """
    tabs = (
        _unpivot_latest_snapshot(read_tab(spark, data_dir, family), family)
        for family in FAMILIES.values()
    )
    sheet_stock = union_by_name(*tabs)
    records = read_raw(spark, data_dir, "api_records").filter(F.col("feed") == "stock")
    erp_stock = (
        read_feed(latest_snapshot(records, "pulled_at"), "stock")
        .groupBy(
            F.col("internal_reference").alias("sku"),
            replace_all("location", site_codes).alias("location"),
        )
        .agg(F.sum("quantity").alias("erp_quantity"))
    )
    joined = sheet_stock.join(erp_stock, ["sku", "location"], "left").fillna(
        {"erp_quantity": 0.0}
    )
    return joined.filter(
        F.abs(F.col("sheet_quantity") - F.col("erp_quantity")) > tolerance
    )
