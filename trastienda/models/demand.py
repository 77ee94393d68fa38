"""Weekly demand forecasts."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.functions.expressions import sum_or_zero
from trastienda.sales.lines import read_sku_sales
from trastienda.sources.scratch import materialize_with_aggregates

FORECAST_START = date(2025, 6, 2)
# Candidate half-lives, in weeks, evaluated in the backtest.
HALF_LIVES = (2, 4, 8, 12)


def _smoothed_units(half_life: int, holdout_weeks: int) -> Column:
    """Return exponentially smoothed weekly units, excluding the most recent `holdout_weeks`.

    The weights over all past weeks sum to 1, so weeks without sales do not need zero-filled rows.
    """
    decay = 0.5 ** (1 / half_life)
    age = F.col("weeks_ago") - holdout_weeks
    return F.greatest(
        F.sum(F.when(age >= 0, F.col("units") * (1 - decay) * F.pow(decay, age))),
        F.lit(0.0),
    )


def forecast_units(sales: DataFrame, start: date, weeks: int) -> DataFrame:
    """Forecast `sales(day, sku, quantity)` for `weeks` weeks from `start`, using simple exponential smoothing.

    A single aggregation computes a forecast and a backtest for every SKU and half-life. The backtest holds
    out the last `weeks` weeks before `start`. The half-life with the lowest holdout error is used for all SKUs.
    """
    history = sales.filter(F.col("day") < start).select(
        "sku",
        F.floor((F.date_diff(F.lit(start), "day") - 1) / 7).alias("weeks_ago"),
        F.when(F.abs("quantity") < float("inf"), F.col("quantity")).alias("units"),
    )
    smoothed = history.groupBy("sku").agg(
        (sum_or_zero(F.when(F.col("weeks_ago") < weeks, F.col("units"))) / weeks).alias(
            "held_out"
        ),
        *(
            _smoothed_units(half_life, weeks).alias(f"backtest_{half_life}")
            for half_life in HALF_LIVES
        ),
        *(
            _smoothed_units(half_life, 0).alias(f"forecast_{half_life}")
            for half_life in HALF_LIVES
        ),
    )
    # Scale errors by volume so that a few best sellers do not dominate model selection.
    volume = 1 + sum(F.col(f"backtest_{half_life}") for half_life in HALF_LIVES) / len(
        HALF_LIVES
    )
    errors = {
        f"forecast_{half_life}": sum_or_zero(
            F.pow(F.col(f"backtest_{half_life}") - F.col("held_out"), 2) / volume
        )
        for half_life in HALF_LIVES
    }
    smoothed, errors = materialize_with_aggregates(smoothed, **errors)
    week_starts = [start + timedelta(weeks=week) for week in range(weeks)]
    best_forecast = F.col(min(errors, key=errors.get))
    return smoothed.select(
        "sku",
        F.explode(F.lit(week_starts)).alias("week_start"),
        best_forecast.alias("forecast_units"),
    )


def demand_forecast(
    spark: SparkSession, data_dir: str, start: date = FORECAST_START, weeks: int = 4
) -> DataFrame:
    """Forecast each SKU's units for the coming weeks from the sales of both ERPs."""
    return forecast_units(read_sku_sales(spark, data_dir), start, weeks)
