"""Per-customer purchase metrics: order count, order value, recency and time between orders.

Cart lines are aggregated to one row per order before joining, to avoid shuffling at line grain.
"""

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trastienda.customers.interests import InterestRule, label_cart_lines
from trastienda.functions.dates import recency_bucket, whole_days_between
from trastienda.functions.expressions import sum_or_zero
from trastienda.functions.money import MONEY_MEAN, money_mean
from trastienda.operators.keyed import join_skewed
from trastienda.operators.rows import exclude_values
from trastienda.operators.running import running_totals
from trastienda.sources.raw import read_raw

# The shop records counter sales under accounts with its own email address. These are not real customers.
INTERNAL_EMAIL = "ventas@tienda.example"
# The end of the last closed reporting period.
AS_OF = datetime(2025, 7, 1)

# Additive order measures that can be pre-aggregated, from which the ticket (order value) averages are derived.
_TICKET_COMPONENTS = (
    "orders",
    "valued_orders",
    "order_value",
    "valued_lines",
    "line_value",
)


class Purchases(NamedTuple):
    """Valid orders that have cart lines, and customer accounts excluding internal ones."""

    orders: DataFrame
    customers: DataFrame


def filter_valid_orders(orders: DataFrame) -> DataFrame:
    return orders.filter(F.col("valid") == 1)


def read_dated_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid orders with a non-null timestamp, including those of internal accounts."""
    return filter_valid_orders(read_raw(spark, data_dir, "shop_orders")).filter(
        F.col("date_add").isNotNull()
    )


def exclude_internal_customers(
    customers: DataFrame, excluded_email: str = INTERNAL_EMAIL
) -> DataFrame:
    return exclude_values(customers, "email", [excluded_email])


def get_orders_with_lines(
    orders: DataFrame, carts: DataFrame, interests: Sequence[InterestRule] = ()
) -> DataFrame:
    """Return valid orders that have cart lines, with their line count (`lines`) and `interest_mask`."""
    lines_by_order = label_cart_lines(carts, interests).groupBy("id_order")
    line_stats = lines_by_order.agg(
        F.count("*").alias("lines"), F.bit_or("interest_mask").alias("interest_mask")
    )
    order_value = F.col("total_products")
    measures = {
        "orders": F.lit(1),
        "valued_orders": F.when(order_value.isNotNull(), 1),
        "order_value": order_value,
        "valued_lines": F.when(order_value.isNotNull(), F.col("lines")),
        "line_value": order_value * F.col("lines"),
    }
    return (
        filter_valid_orders(orders).join(line_stats, "id_order").withColumns(measures)
    )


def read_purchases(
    spark: SparkSession,
    data_dir: str,
    excluded_email: str = INTERNAL_EMAIL,
    interests: Sequence[InterestRule] = (),
) -> Purchases:
    orders = read_raw(spark, data_dir, "shop_orders")
    carts = read_raw(spark, data_dir, "shop_carts")
    customers = exclude_internal_customers(
        read_raw(spark, data_dir, "shop_customers"), excluded_email
    )
    return Purchases(get_orders_with_lines(orders, carts, interests), customers)


def _ticket_aggregates() -> list[Column]:
    """Build the order value aggregates. `avg_ticket` is weighted by line count; `order_ticket` is unweighted."""
    avg_ticket = money_mean(F.sum("line_value"), F.sum("valued_lines"))
    return [
        F.sum("orders").alias("num_orders"),
        avg_ticket.alias("avg_ticket"),
        money_mean(F.sum("order_value"), F.sum("valued_orders")).alias("order_ticket"),
        (avg_ticket * F.sum("orders")).cast(MONEY_MEAN).alias("monetary"),
    ]


def summarize_customers(purchases: Purchases) -> DataFrame:
    """Return one row per purchasing customer: account columns, ticket metrics, `last_order_at` and `interest_mask`."""
    totals = purchases.orders.groupBy("id_customer").agg(
        *_ticket_aggregates(),
        F.max("date_add").alias("last_order_at"),
        F.bit_or("interest_mask").alias("interest_mask"),
    )
    return totals.join(purchases.customers, "id_customer")


def customer_recency(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    excluded_email: str = INTERNAL_EMAIL,
) -> DataFrame:
    """Assign each customer to one of eight recency buckets by time since their last purchase."""
    customers = summarize_customers(read_purchases(spark, data_dir, excluded_email))
    bucket = recency_bucket("last_order_at", as_of)
    return customers.select(
        "id_customer", "last_order_at", bucket.alias("last_purchase")
    )


def customer_order_lines(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    excluded_email: str = INTERNAL_EMAIL,
) -> DataFrame:
    """List the cart lines of valid, non-internal orders with their order, customer and purchase recency."""
    purchases = read_purchases(spark, data_dir, excluded_email)
    customers = summarize_customers(purchases).select(
        "id_customer", "email", "last_order_at"
    )
    orders = join_skewed(purchases.orders, customers, "id_customer", "inner")
    lines = read_raw(spark, data_dir, "shop_carts").join(orders, "id_order")
    return lines.select(
        *(
            "id_customer",
            "email",
            "id_order",
            "date_add",
            "total_products",
            "product_name",
            "category_name",
        ),
        "last_order_at",
        recency_bucket("last_order_at", as_of).alias("last_purchase"),
    )


def order_gaps(
    spark: SparkSession, data_dir: str, excluded_email: str = INTERNAL_EMAIL
) -> DataFrame:
    """Rank each customer's orders chronologically and compute the whole days since the previous order."""
    orders, customers = read_purchases(spark, data_dir, excluded_email)
    dated_orders = (
        orders.select("id_order", "id_customer", "date_add")
        .dropna()
        .join(customers, "id_customer", "left_semi")
    )
    ranked = running_totals(
        dated_orders,
        ["date_add", "id_order"],
        partition_by=["id_customer"],
        maxima=["date_add"],
    )
    return ranked.select(
        "id_order",
        "id_customer",
        "date_add",
        F.col("position").alias("order_rank"),
        F.col("date_add_before").alias("previous_order_date"),
        whole_days_between("date_add_before", "date_add").alias("days_between_orders"),
        F.col("date_add_overall").alias("last_order_at"),
    )


def customer_metrics(
    spark: SparkSession, data_dir: str, excluded_email: str = INTERNAL_EMAIL
) -> DataFrame:
    """Compute each customer's order count, average tickets, monetary value and days between orders.

    Gaps are measured between consecutive cart lines, in whole days. Gaps within a calendar day are always 0,
    so the window only has to sort one row per customer and day, regardless of the number of orders.
    """
    orders, customers = read_purchases(spark, data_dir, excluded_email)
    daily_totals = orders.groupBy(
        "id_customer", F.col("date_add").cast("date").alias("day")
    ).agg(
        *(F.sum(measure).alias(measure) for measure in _TICKET_COMPONENTS),
        F.sum(F.when(F.col("date_add").isNotNull(), F.col("lines"))).alias(
            "dated_lines"
        ),
        F.min("date_add").alias("first_at"),
        F.max("date_add").alias("last_at"),
    )
    previous_order_at = F.lag("last_at").over(
        Window.partitionBy("id_customer").orderBy("day")
    )
    daily_totals = daily_totals.withColumn(
        "gap", whole_days_between(previous_order_at, "first_at")
    )
    same_day_gap = F.max(F.when(F.col("dated_lines") > 1, 0))
    metrics = daily_totals.groupBy("id_customer").agg(
        *_ticket_aggregates(),
        F.try_divide(sum_or_zero("gap"), F.sum("dated_lines") - 1).alias(
            "avg_days_between_orders"
        ),
        F.least(F.min("gap"), same_day_gap).alias("min_days_between_orders"),
        F.greatest(F.max("gap"), same_day_gap).alias("max_days_between_orders"),
    )
    return metrics.join(customers.select("id_customer"), "id_customer")
