"""Customer tiers by revenue share and average ticket, and the segment export derived from them."""

import logging
from collections.abc import Sequence
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.customers.interests import (
    INTEREST_RULES,
    InterestRule,
    decode_interest_mask,
)
from trastienda.customers.purchases import (
    AS_OF,
    INTERNAL_EMAIL,
    summarize_customers,
    read_purchases,
)
from trastienda.functions.dates import recency_bucket
from trastienda.functions.money import MONEY_MEAN
from trastienda.operators.running import running_totals
from trastienda.sources.exports import write_csv
from trastienda.sources.scratch import materialize_with_aggregates, new_scratch_path

log = logging.getLogger(__name__)

TOP_SHARE_PCT = 20
HISTOGRAM_BINS = 1024


def rank_by_value(customers: DataFrame) -> DataFrame:
    """Rank by descending `monetary`, then ID, adding `position`, `cumulative_monetary` and `monetary_overall`."""
    ranked = running_totals(
        customers, [F.desc_nulls_last("monetary"), "id_customer"], sums=["monetary"]
    )
    return ranked.withColumn(
        "cumulative_monetary",
        (F.col("monetary_before") + F.col("monetary")).cast(MONEY_MEAN),
    )


def _is_within_top_share(share_pct: Column | int) -> Column:
    return F.col("cumulative_monetary") * 100 <= F.col("monetary_overall") * share_pct


def _monetary_tier(is_high: Column) -> Column:
    return F.when(is_high, "high_monetary").otherwise("low_monetary")


def with_value_tiers(customers: DataFrame, share_pct: int = TOP_SHARE_PCT) -> DataFrame:
    """Add `monetary_classification`, `ticket_classification` and the running total of `monetary`.

    The high monetary tier contains the top customers whose cumulative revenue is within `share_pct` percent
    of the total, so it is empty if the top customer alone exceeds that share. The high ticket tier contains
    customers whose `avg_ticket` is at or above the mean.
    """
    cutoff_row = F.struct("id_customer", "cumulative_monetary")
    cutoff = F.max_by(
        cutoff_row, F.when(_is_within_top_share(share_pct), F.col("position"))
    )
    ranked, stats = materialize_with_aggregates(
        rank_by_value(customers),
        cutoff_customer=cutoff["id_customer"],
        cutoff=cutoff["cumulative_monetary"],
        ticket_total=F.sum("avg_ticket"),
        tickets=F.count("avg_ticket"),
    )
    mean_ticket = stats["ticket_total"] and stats["ticket_total"] / stats["tickets"]
    log.info(
        "cutoff customer: %s, mean ticket: %s", stats["cutoff_customer"], mean_ticket
    )

    is_high_ticket = F.col("avg_ticket") * stats["tickets"] >= F.lit(
        stats["ticket_total"]
    )
    return ranked.withColumns(
        {
            "monetary_classification": _monetary_tier(
                F.col("cumulative_monetary") <= (stats["cutoff"] or 0)
            ),
            "ticket_classification": F.when(is_high_ticket, "high_ticket").otherwise(
                "low_ticket"
            ),
        }
    )


def customer_value_tiers(
    spark: SparkSession,
    data_dir: str,
    share_pct: int = TOP_SHARE_PCT,
    excluded_email: str = INTERNAL_EMAIL,
) -> DataFrame:
    """Rank customers by monetary value with a running total, and tier them by revenue share and average ticket."""
    columns = ["id_customer", "avg_ticket", "monetary"]
    customers = summarize_customers(
        read_purchases(spark, data_dir, excluded_email)
    ).select(*columns)
    tiers = with_value_tiers(customers, share_pct)
    return tiers.select(
        *columns,
        "cumulative_monetary",
        "monetary_classification",
        "ticket_classification",
    )


def pareto_cutoff(
    spark: SparkSession,
    data_dir: str,
    shares_pct: Sequence[int] = (TOP_SHARE_PCT, 50, 80),
    excluded_email: str = INTERNAL_EMAIL,
) -> DataFrame:
    """Find the lowest-ranked customer within each top revenue share, omitting shares that contain no customers."""
    customers = summarize_customers(read_purchases(spark, data_dir, excluded_email))
    ranked = rank_by_value(customers.select("id_customer", "monetary"))
    exploded = ranked.withColumn("share_pct", F.explode(F.lit(list(shares_pct))))
    cutoff_row = F.struct(
        "id_customer",
        F.col("position").alias("customer_rank"),
        "monetary",
        "cumulative_monetary",
    )
    by_share = exploded.filter(_is_within_top_share(F.col("share_pct"))).groupBy(
        "share_pct"
    )
    return by_share.agg(F.max_by(cutoff_row, "position").alias("last")).select(
        "share_pct", "last.*"
    )


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    as_of: datetime = AS_OF,
    excluded_email: str = INTERNAL_EMAIL,
    interests: Sequence[InterestRule] = INTEREST_RULES,
) -> DataFrame:
    """Segment customers by recency, interests, average ticket and revenue share, and export the result to CSV.

    The export omits `id_customer` because the downstream mailing tool identifies customers by email.
    """
    customers = summarize_customers(
        read_purchases(spark, data_dir, excluded_email, interests)
    )
    labels = F.replace(
        F.to_json(decode_interest_mask(interests)), F.lit('","'), F.lit('", "')
    )
    segments = with_value_tiers(customers).select(
        "id_customer",
        "email",
        "firstname",
        "lastname",
        "num_orders",
        labels.alias("labels"),
        recency_bucket("last_order_at", as_of).alias("last_purchase"),
        "ticket_classification",
        "monetary_classification",
    )
    write_csv(
        segments.drop("id_customer"),
        f"{root or new_scratch_path(spark)}/history/customer_segments",
    )
    return segments


def _find_value_threshold(
    values: DataFrame, low: Decimal, high: Decimal, min_sum: Decimal, max_sum: Decimal
) -> Decimal:
    """Find a threshold such that the `monetary` values at or above it sum to between `min_sum` and `max_sum`.

    Each pass builds a log-scale histogram between `low` and `high`. The bin where the cumulative sum reaches
    `min_sum` is refined only if that sum exceeds `max_sum` and the bin has more than one distinct value.
    """
    value = F.col("monetary")
    sum_above = Decimal(0)
    while low < high:
        log_position = F.log1p((value - low).cast("double") / float(low)) / float(
            (high / low).ln()
        )
        histogram = values.filter(value.between(low, high)).groupBy(
            F.floor(log_position * HISTOGRAM_BINS)
        )
        bins = histogram.agg(
            F.min(value).alias("low"),
            F.max(value).alias("high"),
            F.sum(value).alias("mass"),
        )
        for low, high, bin_sum in sorted(
            bins.select("low", "high", "mass").collect(), reverse=True
        ):
            if sum_above + bin_sum >= min_sum:
                break
            sum_above += bin_sum
        if sum_above + bin_sum <= max_sum:
            break
    return low


def approx_pareto_tiers(
    spark: SparkSession,
    data_dir: str,
    share_pct: int = TOP_SHARE_PCT,
    margin_pct: int = 1,
    excluded_email: str = INTERNAL_EMAIL,
) -> DataFrame:
    """Flag the customers who account for the top revenue share, within a tolerance, without a global sort."""
    customers = summarize_customers(read_purchases(spark, data_dir, excluded_email))
    values, stats = materialize_with_aggregates(
        customers.select("id_customer", "monetary").filter(F.col("monetary") > 0),
        low=F.min("monetary"),
        high=F.max("monetary"),
        total=F.sum("monetary"),
    )
    threshold = None
    if total := stats["total"]:
        min_sum = total * share_pct / 100
        max_sum = total * (share_pct + margin_pct) / 100
        threshold = _find_value_threshold(
            values, stats["low"], stats["high"], min_sum, max_sum
        )
    return values.withColumn(
        "monetary_classification", _monetary_tier(F.col("monetary") >= F.lit(threshold))
    )
