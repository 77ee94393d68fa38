"""Customer cohort retention and migration between recency buckets."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trastienda.customers.purchases import AS_OF, read_dated_orders
from trastienda.functions.dates import month_start, recency_bucket
from trastienda.functions.expressions import literal
from trastienda.functions.money import money_total

PRIOR_YEAR_AS_OF = AS_OF.replace(year=AS_OF.year - 1)
NEW_CUSTOMER_BAND = "nuevo"


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and revenue for customer cohorts defined by month of first purchase."""
    active_months = (
        read_dated_orders(spark, data_dir)
        .groupBy("id_customer", month_start("date_add").alias("month"))
        .agg(F.sum("total_products").alias("spend"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("id_customer"))
        )
    )
    month_offset = (
        F.months_between("month", "cohort_month").cast("int").alias("month_offset")
    )
    cohort_activity = active_months.groupBy("cohort_month", month_offset).agg(
        F.count("*").alias("active_customers"), money_total("spend").alias("revenue")
    )
    # Every customer is active in their cohort's first month, so the maximum active count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohort_activity.select(
        "cohort_month",
        "month_offset",
        cohort_size.alias("cohort_size"),
        "active_customers",
        (F.col("active_customers") / cohort_size).alias("retention"),
        "revenue",
    )


def recency_migration(
    spark: SparkSession,
    data_dir: str,
    start: datetime = PRIOR_YEAR_AS_OF,
    end: datetime = AS_OF,
) -> DataFrame:
    """Count customer transitions between recency buckets from `start` to `end`."""

    def last_order_before(cutoff: datetime) -> Column:
        return F.max(F.when(F.col("date_add") < literal(cutoff), F.col("date_add")))

    last_at_start = last_order_before(start)
    last_at_end = last_order_before(end)
    orders = read_dated_orders(spark, data_dir).filter(F.col("date_add") < literal(end))
    transitions = orders.groupBy("id_customer").agg(
        F.when(last_at_start.isNull(), NEW_CUSTOMER_BAND)
        .otherwise(recency_bucket(last_at_start, start))
        .alias("from_band"),
        recency_bucket(last_at_end, end).alias("to_band"),
    )
    return transitions.groupBy("from_band", "to_band").agg(
        F.count("*").alias("customers")
    )
