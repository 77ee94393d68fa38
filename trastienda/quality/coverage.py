"""Date and SKU coverage checks across source systems."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.functions.dates import leading_date
from trastienda.functions.expressions import sum_or_zero
from trastienda.functions.text import normalize_key
from trastienda.inventory.sheets import FAMILIES, read_tab
from trastienda.operators.rows import union_by_name
from trastienda.sources.raw import read_raw

SALES_TABLES = {"legacy": "legacy_lines", "erp": "erp_orders"}

# (system, table, column) for each source of SKUs.
SKU_SOURCES = (
    ("erp", "erp_products", "code"),
    ("store", "store_variants", "variant_sku"),
    ("stock", "stock_sheets", "sku"),
    ("sales", "erp_order_lines", "items_product_sku"),
    ("sales", "legacy_lines", "items_product_sku"),
)


def high_water_mark(df: DataFrame, date_col: Column) -> DataFrame:
    """Return a one-row summary of a dataset's date coverage and the start date of its next load."""
    daily_counts = df.groupBy(date_col.alias("day")).agg(F.count("*").alias("rows"))
    first_day, last_day = F.min("day"), F.max("day")
    return daily_counts.agg(
        sum_or_zero("rows").alias("row_count"),
        sum_or_zero(F.when(F.col("day").isNull(), F.col("rows"))).alias("undated_rows"),
        first_day.alias("first_day"),
        last_day.alias("last_day"),
        F.date_add(last_day, 1).alias("next_day"),
        F.coalesce(
            F.date_diff(last_day, first_day) + 1 - F.count("day"), F.lit(0)
        ).alias("missing_days"),
    )


def load_high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each dataset's high-water mark, next load date and number of missing days."""
    summaries = {
        name: high_water_mark(
            read_raw(spark, data_dir, table), leading_date("issueddate")
        )
        for name, table in SALES_TABLES.items()
    }
    for tab, family in FAMILIES.items():
        summaries[tab] = high_water_mark(
            read_tab(spark, data_dir, family), F.col("read_at").cast("date")
        )
    return union_by_name(
        *(
            summary.select(F.lit(name).alias("dataset"), "*")
            for name, summary in summaries.items()
        )
    )


def sku_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which systems contain each SKU and count its spelling variants, which exact joins would miss."""
    systems = list(dict.fromkeys(system for system, _, _ in SKU_SOURCES))
    source_dfs = (
        read_raw(spark, data_dir, table).select(
            F.col(column).alias("spelling"), F.lit(system).alias("system")
        )
        for system, table, column in SKU_SOURCES
    )
    spellings = union_by_name(*source_dfs).groupBy("spelling")
    spellings = spellings.agg(
        *(F.count_if(F.col("system") == system).alias(system) for system in systems)
    )
    normalized_sku = F.translate(
        normalize_key("spelling"), ascii_lowercase, ascii_uppercase
    )
    # Use explode to drop blank SKUs after aggregation. A filter would be pushed down and run on every source row.
    return (
        spellings.withColumn("sku", F.explode(F.array_compact(F.array(normalized_sku))))
        .groupBy("sku")
        .agg(
            *((F.sum(system) > 0).alias(f"in_{system}") for system in systems),
            F.sum("erp").alias("product_count"),
            F.count("*").alias("spellings"),
        )
    )
