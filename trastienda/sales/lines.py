"""Normalization of both ERPs' sales to a common invoice line schema."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.functions.dates import leading_date, month_start
from trastienda.functions.expressions import first_match
from trastienda.operators.rows import conform_to_schema, union_by_name
from trastienda.sources.raw import read_raw
from trastienda.sources.schemas import LEGACY_LINES_SCHEMA
from trastienda.sources.scratch import broadcast_if_small_with_aggregates

INVOICE_LINES_SCHEMA = {**LEGACY_LINES_SCHEMA, "sales_channel": "string"}

# The current ERP issues only one document type.
ERP_DOCUMENT_TYPE = "Factura"


class ChannelRule(NamedTuple):
    """A rule that assigns `channel` to lines matching the SQL predicate `condition`."""

    condition: str
    channel: str


# The legacy ERP does not record a channel, so it is derived from the first matching rule.
CHANNEL_RULES = (
    ChannelRule("warehouse_name = 'Marketplace'", "Marketplace"),
    ChannelRule("salesman_name RLIKE '(?i)web'", "E-Commerce"),
    ChannelRule("doctype_name = 'Factura'", "Mayorista"),
)
DEFAULT_CHANNEL = "Tienda"


def sales_channel(
    rules: Sequence[ChannelRule] = CHANNEL_RULES, default: str = DEFAULT_CHANNEL
) -> Column:
    return first_match(
        ((F.expr(rule.condition), rule.channel) for rule in rules), default
    )


def with_day(sales: DataFrame) -> DataFrame:
    """Add `day`, parsed from the date prefix of `issueddate`. It is null if the date is missing or invalid."""
    return sales.withColumn("day", leading_date("issueddate"))


def with_month(sales: DataFrame) -> DataFrame:
    """Add `day` and `month`, the partition column of the history tables."""
    return with_day(sales).withColumn("month", month_start("day"))


def filter_dated_sales(sales: DataFrame) -> DataFrame:
    """Add `day` and drop sales without a valid date."""
    return with_day(sales).filter(F.col("day").isNotNull())


def join_order_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Inner join order headers to their lines on document number."""
    return orders.join(lines, F.col("docnumber") == F.col("sale_order")).drop(
        "sale_order"
    )


def prepare_pruned_join(
    orders: DataFrame, lines: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Prepare a batch of recent orders and the full lines table for a join.

    Lines are filtered to the orders' document number range. Numbers increase over time, so Parquet skips the rest.
    """
    orders, bounds = broadcast_if_small_with_aggregates(
        orders, first=F.min("docnumber"), last=F.max("docnumber")
    )
    return orders, lines.filter(
        F.col("sale_order").between(F.lit(bounds["first"]), F.lit(bounds["last"]))
    )


def build_invoice_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Convert the current ERP's sales to invoice lines. Header totals are repeated on each line."""
    return conform_to_schema(
        join_order_lines(orders, lines),
        INVOICE_LINES_SCHEMA,
        doctype_name=ERP_DOCUMENT_TYPE,
    )


def legacy_invoice_lines(
    legacy: DataFrame, rules: Sequence[ChannelRule] = CHANNEL_RULES
) -> DataFrame:
    """Deduplicate the legacy ERP's lines and add their sales channel. The legacy export contains duplicate rows."""
    return conform_to_schema(
        legacy.distinct(), INVOICE_LINES_SCHEMA, sales_channel=sales_channel(rules)
    )


def read_erp_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current ERP's sales that have a valid date. The date is parsed once per header, not once per line."""
    orders = filter_dated_sales(read_raw(spark, data_dir, "erp_orders"))
    return join_order_lines(orders, read_raw(spark, data_dir, "erp_order_lines"))


def read_sku_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read both ERPs' sales that have a valid date and a SKU, as `day, sku, customer, quantity, unit_price`."""
    columns = [
        "day",
        F.col("items_product_sku").alias("sku"),
        F.col("customer_customerid").alias("customer"),
        F.col("items_quantity").alias("quantity"),
        F.col("items_unitprice").alias("unit_price"),
    ]
    legacy = filter_dated_sales(read_raw(spark, data_dir, "legacy_lines").distinct())
    sales = union_by_name(
        legacy.select(*columns), read_erp_sales(spark, data_dir).select(*columns)
    )
    return sales.filter(F.col("sku").isNotNull())
