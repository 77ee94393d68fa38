"""Units sold per SKU and year, pivoted to one column per week or month."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.functions.dates import iso_year, leading_date
from trastienda.operators.rows import pivot_sums
from trastienda.sales.lines import filter_dated_sales
from trastienda.sources.exports import CsvExport
from trastienda.sources.raw import read_raw
from trastienda.sources.schemas import LEGACY_LINES_SCHEMA, double_fields
from trastienda.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)

MATRIX_KEY = {"items_product_sku": "string", "year": "int"}
WEEK_COLUMNS = {week: f"w{week}" for week in range(1, 54)}
MONTH_COLUMNS = {month: f"m{month}" for month in range(1, 13)}


def weekly_export(spark: SparkSession, root: str) -> CsvExport:
    return CsvExport(
        spark,
        f"{root}/history/weekly_sales",
        {**MATRIX_KEY, **double_fields(*WEEK_COLUMNS.values())},
    )


def monthly_export(spark: SparkSession, root: str) -> CsvExport:
    schema = {**MATRIX_KEY, **double_fields(*MONTH_COLUMNS.values())}
    return CsvExport(spark, f"{root}/history/monthly_sales", schema)


def _pivot_units(
    lines: DataFrame, year: Column, period: Column, period_columns: dict[int, str]
) -> DataFrame:
    sales = filter_dated_sales(lines).filter(F.col("items_product_sku").isNotNull())
    sales = sales.withColumns({"year": year, "period": period})
    return pivot_sums(
        sales, list(MATRIX_KEY), "period", period_columns, "items_quantity"
    )


def weekly_sales(lines: DataFrame, by_iso_year: bool = False) -> DataFrame:
    """Pivot units sold by ISO week.

    Rows use the calendar year by default so that their totals match the monthly matrix: 2024-12-30 falls in
    week 1 of 2024. With `by_iso_year` it falls in week 1 of 2025.
    """
    year = iso_year("day") if by_iso_year else F.year("day")
    return _pivot_units(lines, year, F.weekofyear("day"), WEEK_COLUMNS)


def monthly_sales(lines: DataFrame) -> DataFrame:
    """Pivot units sold by month."""
    return _pivot_units(lines, F.year("day"), F.month("day"), MONTH_COLUMNS)


def publish_matrix(export: CsvExport, matrix: DataFrame, lines: DataFrame) -> DataFrame:
    """Overwrite a matrix export and quarantine lines without a valid date in a sibling `_undated` export."""
    rejects_export = CsvExport(
        export.spark, f"{export.path}_undated", LEGACY_LINES_SCHEMA
    )
    if undated_count := rejects_export.replace(
        lines.filter(leading_date("issueddate").isNull())
    ):
        log.warning(
            "%d lines have no readable date and are set aside in %s",
            undated_count,
            rejects_export.path,
        )
    return export.publish(matrix)


def weekly_sales_by_sku(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    by_iso_year: bool = False,
) -> DataFrame:
    """Publish the legacy ERP's units sold per SKU and year, with one column per ISO week."""
    lines = read_raw(spark, data_dir, "legacy_lines").distinct()
    export = weekly_export(spark, root or new_scratch_path(spark))
    return publish_matrix(export, weekly_sales(lines, by_iso_year), lines)


def monthly_sales_by_sku(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish the legacy ERP's units sold per SKU and year, with one column per month."""
    lines = read_raw(spark, data_dir, "legacy_lines").distinct()
    return publish_matrix(
        monthly_export(spark, root or new_scratch_path(spark)),
        monthly_sales(lines),
        lines,
    )
