"""Sales data audits: invalid dates, invoice reconciliation and duplicate sales across ERPs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.functions.dates import leading_date
from trastienda.functions.expressions import first_match, sum_or_zero
from trastienda.functions.money import MONEY_TOTAL, line_amount, money_total
from trastienda.operators.keyed import join_skewed
from trastienda.operators.rows import union_by_name
from trastienda.sales.lines import with_day, join_order_lines
from trastienda.sources.raw import read_raw
from trastienda.sources.scratch import materialize

# The two ERPs number their invoices differently, so sales are matched on this composite key.
SALE_MATCH_KEY = ["day", "customer_customerid", "total_total"]


def invalid_sales_dates(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """List invoices from both ERPs with a missing or unparsable date, and the number of units affected.

    With `strict`, an unparsable date raises `ValueError` instead.
    """
    has_invalid_date = leading_date("issueddate").isNull()
    legacy_lines = (
        read_raw(spark, data_dir, "legacy_lines").filter(has_invalid_date).distinct()
    )
    orders = read_raw(spark, data_dir, "erp_orders").filter(has_invalid_date)
    erp_lines = join_order_lines(orders, read_raw(spark, data_dir, "erp_order_lines"))
    sales = union_by_name(
        legacy_lines.withColumn("source", F.lit("legacy")),
        erp_lines.withColumn("source", F.lit("erp")),
    )

    reason = F.when(F.col("issueddate") != "", "unparsable").otherwise("missing")
    report = sales.groupBy(
        "source", "salesinvoiceid", "issueddate", reason.alias("reason")
    ).agg(
        F.count("*").alias("line_count"), sum_or_zero("items_quantity").alias("units")
    )
    if strict and (
        invalid_row := report.filter(F.col("reason") == "unparsable").first()
    ):
        raise ValueError(
            f"{invalid_row.source} invoice {invalid_row.salesinvoiceid} has the date {invalid_row.issueddate!r}"
        )
    return report


def reconcile_invoices(
    orders: DataFrame, lines: DataFrame, tolerance: int = 1
) -> DataFrame:
    """Return orders whose header and lines do not reconcile, and documents with orphaned lines."""
    headers_and_lines = union_by_name(
        orders.select("docnumber").dropna(),
        lines.select(
            F.col("sale_order").alias("docnumber"),
            line_amount("items_quantity", "items_unitprice").alias("amount"),
        ),
    )
    # Aggregate headers and lines to one row per document first, so duplicate document numbers cause no join fan-out.
    document_totals = materialize(
        headers_and_lines.groupBy("docnumber").agg(
            F.count_if(F.col("amount").isNull()).alias("headers"),
            F.count("amount").alias("line_count"),
            money_total("amount").alias("lines_net"),
        )
    )
    orders_with_totals = orders.select(
        "salesinvoiceid", "docnumber", "totals_net"
    ).join(document_totals, "docnumber", "left")
    candidates = union_by_name(
        orders_with_totals, document_totals.filter(F.col("headers") == 0)
    )

    line_count = F.coalesce("line_count", F.lit(0))
    issue = first_match(
        [
            (F.col("headers") == 0, "no_header"),
            (line_count == 0, "no_lines"),
            (F.col("headers") > 1, "shared_docnumber"),
            (F.col("totals_net").isNull(), "no_total"),
            (F.abs(F.col("totals_net") - F.col("lines_net")) > tolerance, "mismatch"),
        ]
    )
    return candidates.select(
        "salesinvoiceid",
        "docnumber",
        issue.alias("issue"),
        "totals_net",
        F.coalesce("lines_net", F.lit(0)).cast(MONEY_TOTAL).alias("lines_net"),
        line_count.alias("line_count"),
    ).filter(F.col("issue").isNotNull())


def invoice_reconciliation(
    spark: SparkSession, data_dir: str, tolerance: int = 1
) -> DataFrame:
    """Find orders whose net and line totals differ by more than `tolerance`, and unmatched headers or lines."""
    orders = read_raw(spark, data_dir, "erp_orders")
    lines = read_raw(spark, data_dir, "erp_order_lines")
    return reconcile_invoices(orders, lines, tolerance)


def erp_migration_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find legacy invoices that also exist in the current ERP, matching on day, customer and total."""
    legacy_invoices = with_day(read_raw(spark, data_dir, "legacy_lines")).select(
        "salesinvoiceid", *SALE_MATCH_KEY
    )
    erp_matches = (
        with_day(read_raw(spark, data_dir, "erp_orders"))
        .groupBy(*SALE_MATCH_KEY)
        .agg(
            F.count("*").alias("erp_matches"),
            F.min("salesinvoiceid").alias("erp_invoice_id"),
        )
    )
    overlap = join_skewed(
        legacy_invoices.distinct(), erp_matches, SALE_MATCH_KEY, "inner"
    )
    return overlap.select(
        "salesinvoiceid", *SALE_MATCH_KEY, "erp_matches", "erp_invoice_id"
    )
