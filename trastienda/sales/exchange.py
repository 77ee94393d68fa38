"""CSV export of invoice lines for external tools."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.operators.rows import exclude_values
from trastienda.sources.exports import append_csv, read_export_or_empty
from trastienda.sources.raw import read_raw
from trastienda.sources.schemas import LEGACY_LINES_SCHEMA
from trastienda.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)

RECEIPT_TYPE = "Boleta"
EXCHANGE_COLUMNS = (
    "salesinvoiceid",
    "docnumber",
    "customer_name",
    "items_product_sku",
    "items_product_description",
    "items_quantity",
    "items_unitprice",
    "issueddate",
)


def sales_csv_exchange(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    columns: Sequence[str] = EXCHANGE_COLUMNS,
) -> DataFrame:
    """Export the legacy ERP's lines in two batches (receipts, then other documents) and read `columns` back."""
    path = f"{root or new_scratch_path(spark)}/exchange/legacy_lines"
    if not read_export_or_empty(spark, path, LEGACY_LINES_SCHEMA, columns).isEmpty():
        log.info("replacing the earlier export in %s", path)
    lines = read_raw(spark, data_dir, "legacy_lines", spread=True)
    append_csv(lines.filter(F.col("doctype_name") == RECEIPT_TYPE), path, reset=True)
    append_csv(exclude_values(lines, "doctype_name", [RECEIPT_TYPE]), path)
    return read_export_or_empty(spark, path, LEGACY_LINES_SCHEMA, columns)
