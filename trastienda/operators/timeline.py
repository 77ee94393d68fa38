"""Forward as-of join of rows to events with the same key."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trastienda.operators.keyed import join_skewed
from trastienda.operators.rows import union_by_name


def with_next_event(
    df: DataFrame,
    events: DataFrame,
    key_col: str,
    start_col: str,
    event_col: str,
    days: int,
) -> DataFrame:
    """Add `event_col`: the key's first event time from `start_col` through `days` days later, or null.

    Start times and events are unioned and sorted to avoid a range join. Time is divided into buckets of `days`
    days, and each event is also copied to the preceding bucket, so a hot key can be partitioned by time.
    """
    bucket = F.floor(F.unix_date(F.col("time").cast("date")) / days)
    start_times = (
        df.select(key_col, F.col(start_col).alias("time"))
        .dropna()
        .distinct()
        .withColumn("span", bucket)
    )
    event_times = events.select(
        key_col, event_col, F.col(event_col).alias("time")
    ).distinct()
    timeline = union_by_name(
        start_times,
        event_times.withColumn("span", F.explode(F.array(bucket, bucket - 1))),
    )

    lookahead_window = Window.partitionBy(key_col, "span").orderBy(F.desc("time"))
    next_events = timeline.withColumn(
        "upcoming", F.min(event_col).over(lookahead_window)
    )
    is_in_range = F.col("upcoming") <= F.col("time") + F.make_dt_interval(F.lit(days))
    matches = next_events.filter(F.col(event_col).isNull() & is_in_range)
    return join_skewed(
        df,
        matches.select(
            key_col, F.col("time").alias(start_col), F.col("upcoming").alias(event_col)
        ),
        [key_col, start_col],
    )
