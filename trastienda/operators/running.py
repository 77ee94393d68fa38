"""Row numbers and running totals over groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trastienda.sources.scratch import materialize


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0))


def running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    partition_by: Sequence[str] = (),
    sums: Sequence[str] = (),
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Add row numbers and cumulative aggregates within each group.

    Adds a 1-based `position` and, for each column in `sums` and `maxima`, `<name>_before` over the
    preceding rows (0 or null on the first row) and `<name>_overall` over the whole group.
    `order_by` must be unique within a group.

    A plain window sorts an entire group in one task. Instead, the rows are range-partitioned evenly,
    regardless of group boundaries. Each segment (a group's rows within one partition) is accumulated
    independently, then offset by the totals of the preceding segments. Those totals have one row per segment.
    """
    aggregators = {
        "_one": (F.sum, _null_safe_add),
        **dict.fromkeys(sums, (F.sum, _null_safe_add)),
        **dict.fromkeys(maxima, (F.max, F.greatest)),
    }
    # Range boundaries are sampled, so materialize to ensure both consumers below see the same partitions.
    segments = materialize(
        df.repartitionByRange(*partition_by, *order_by).withColumn(
            "_piece", F.struct(*partition_by, F.spark_partition_id().alias("_slice"))
        )
    ).withColumn("_one", F.lit(1))

    group_window = Window.partitionBy(
        *(f"_piece.{name}" for name in partition_by)
    ).orderBy("_piece._slice")
    preceding_segments = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_segments = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = segments.groupBy("_piece").agg(
        *(agg_fn(name).alias(name) for name, (agg_fn, _) in aggregators.items())
    )
    offsets = totals.select(
        "_piece",
        *(
            agg_fn(name).over(preceding_segments).alias(f"{name}_before")
            for name, (agg_fn, _) in aggregators.items()
        ),
        *(
            agg_fn(name).over(all_segments).alias(f"{name}_overall")
            for name, (agg_fn, _) in aggregators.items()
        ),
    )

    preceding_rows = (
        Window.partitionBy("_piece")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local_aggs = {
        f"{name}_within": agg_fn(name).over(preceding_rows)
        for name, (agg_fn, _) in aggregators.items()
    }
    cumulative_aggs = {
        f"{name}_before": combine_fn(F.col(f"{name}_before"), F.col(f"{name}_within"))
        for name, (_, combine_fn) in aggregators.items()
    }
    accumulated = (
        segments.withColumns(local_aggs)
        .join(offsets, "_piece")
        .withColumns(cumulative_aggs)
    )
    numbered = accumulated.withColumn("position", F.col("_one_before") + 1)
    return numbered.drop("_piece", "_one", "_one_before", "_one_overall", *local_aggs)
