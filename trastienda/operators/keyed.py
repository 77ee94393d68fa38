"""Key-based joins, deduplication and updates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `n` rows per key, numbered from 1 in `rank_col`.

    Spark applies the limit within each task before the shuffle, so few rows are shuffled even for a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def first_by(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key in `order_by` order."""
    return top_n_per_key(df, key_cols, order_by, 1, "_position").drop("_position")


def latest_by(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order_by` values for each key."""
    return first_by(df, key_cols, [F.desc(name) for name in order_by])


def join_skewed(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | list[str] | Column,
    how: str = "left",
) -> DataFrame:
    """Join a potentially skewed fact table to a dimension that was just grouped by the join key.

    Adaptive query execution splits a skewed join partition only if both sides come directly from a shuffle.
    The grouped side is already partitioned by the key and would not be shuffled, so it is rebalanced first.
    This also gives Spark its actual size, which determines whether it is broadcast.
    """
    return facts.join(dimension.hint("rebalance"), on, how)


def aggregate_skewed_join(
    joined: DataFrame, group_cols: Sequence[Column | str], *aggregates: Column
) -> DataFrame:
    """Aggregate a join result by columns that include the join key.

    A plain `groupBy` would reuse the join's partitioning, which stops Spark from splitting skewed partitions.
    Grouping by a struct prevents that reuse, at the cost of shuffling the partial aggregates.
    """
    grouped = joined.groupBy(F.struct(*group_cols).alias("_keys")).agg(*aggregates)
    return grouped.select("_keys.*", *grouped.columns[1:])


def semi_join(df: DataFrame, other: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the rows of `df` whose key exists in `other`, which may contain duplicate keys."""
    return join_skewed(
        df, other.select(*key_cols).distinct(), list(key_cols), "left_semi"
    )


def anti_join(
    source: DataFrame, target: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the rows of `source` whose key is not in `target`, which should have few duplicate keys."""
    return source.join(target.select(*key_cols), list(key_cols), "left_anti").select(
        *source.columns
    )


def append_new_keys(
    history: DataFrame, batch: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Append the rows of `batch` whose key is not in `history` (first write wins)."""
    return history.unionByName(anti_join(batch, history, key_cols))


def update_by_key(
    target: DataFrame,
    changes: DataFrame,
    key_cols: Sequence[str],
    update_cols: Sequence[str],
) -> DataFrame:
    """Overwrite `update_cols` with matching values from `changes`, including nulls. `changes` must have unique keys."""
    change = F.col("_change")
    joined = target.join(
        changes.select(*key_cols, F.struct(*update_cols).alias("_change")),
        list(key_cols),
        "left",
    )
    updates = {
        name: F.when(change.isNotNull(), change[name]).otherwise(F.col(name))
        for name in update_cols
    }
    return joined.withColumns(updates).select(*target.columns)
