"""Stockout risk model."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trastienda.inventory.levels import get_main_warehouse_levels
from trastienda.inventory.sheets import FINISHED_GOODS, read_tab
from trastienda.models.logistic import fit_probability
from trastienda.sources.scratch import materialize

SCORING_DATE = date(2025, 6, 23)
# Added to the daily outflow so that days of cover stay finite for SKUs with no outflow.
MIN_DAILY_OUTFLOW = 0.05


def _build_stock_features(levels: DataFrame, horizon_days: int) -> DataFrame:
    """Build point-in-time features per SKU and in-stock day, labelled by whether it `ran_out` within the horizon."""
    sku_window = Window.partitionBy("sku").orderBy("day_number")
    cumulative_window = sku_window.rangeBetween(Window.unboundedPreceding, 0)
    level = F.col("level")
    day_number = F.col("day_number")
    elapsed_days = F.greatest(
        day_number - F.min(day_number).over(cumulative_window), F.lit(1)
    )
    return (
        levels.withColumn("day_number", F.unix_date("date"))
        .withColumn(
            "outflow", F.greatest(F.lag(level).over(sku_window) - level, F.lit(0.0))
        )
        .select(
            "sku",
            "date",
            "level",
            (F.sum("outflow").over(cumulative_window) / elapsed_days).alias(
                "daily_outflow"
            ),
            F.avg((level <= 0).cast("int")).over(cumulative_window).alias("share_out"),
            F.max(level).over(cumulative_window).alias("peak"),
            F.coalesce(
                F.min(level).over(sku_window.rangeBetween(1, horizon_days)) <= 0,
                F.lit(False),
            ).alias("ran_out"),
        )
        .filter(level > 0)
    )


def stockout_risk(
    spark: SparkSession,
    data_dir: str,
    as_of: date = SCORING_DATE,
    horizon_days: int = 7,
) -> DataFrame:
    """Score each in-stock finished good by its probability of a stockout in the main warehouse.

    The model is trained on all earlier days whose horizon had ended by `as_of`.
    """
    levels = get_main_warehouse_levels(read_tab(spark, data_dir, FINISHED_GOODS))
    level = F.col("level")
    valid_levels = levels.filter(
        (F.col("date") <= as_of) & (F.abs(level) < float("inf"))
    )
    features_df = materialize(_build_stock_features(valid_levels, horizon_days))
    cover_days = level / (F.col("daily_outflow") + MIN_DAILY_OUTFLOW)
    features = [
        F.log1p(level),
        F.log1p(cover_days),
        F.exp(-cover_days / horizon_days),
        level / F.col("peak"),
        F.col("share_out"),
    ]
    training_df = features_df.filter(
        F.col("date") <= as_of - timedelta(days=horizon_days)
    )
    risk = fit_probability(training_df, features, F.col("ran_out"))
    return features_df.filter(F.col("date") == as_of).select(
        "sku", level.alias("on_hand"), risk.alias("risk")
    )
