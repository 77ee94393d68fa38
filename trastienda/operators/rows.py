"""DataFrame helpers for schema alignment, unions, filtering, repartitioning and pivots."""

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.functions.expressions import literal, quoted

MIN_COSTLY_ROWS_PER_TASK = 1_000
MAX_COSTLY_ROWS_PER_TASK = 40_000


def conform_to_schema(
    rows: DataFrame, schema: Mapping[str, str], **values: object
) -> DataFrame:
    """Select, order and cast columns to match `schema`.

    `values` sets a column to a constant or an expression. Columns missing from both `values` and
    `rows` are filled with null.
    """
    source_dtypes = dict(rows.dtypes)

    def conform_column(name: str, dtype: str) -> Column:
        if name in values or name not in source_dtypes:
            return literal(values.get(name)).cast(dtype).alias(name)
        source_col = F.col(quoted(name))
        return (
            source_col
            if source_dtypes[name] == dtype
            else source_col.cast(dtype).alias(name)
        )

    return rows.select(*(conform_column(name, dtype) for name, dtype in schema.items()))


def empty_table(spark: SparkSession, schema: Mapping[str, str]) -> DataFrame:
    return single_row(spark, schema).limit(0)


def single_row(
    spark: SparkSession, schema: Mapping[str, str], **values: object
) -> DataFrame:
    return conform_to_schema(spark.range(0, 1, 1, 1).drop("id"), schema, **values)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null. Duplicates are kept."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def drop_columns(
    rows: DataFrame, names: Sequence[str] = (), suffixes: Sequence[str] = ()
) -> DataFrame:
    """Drop columns by name or suffix, case-insensitively. Missing columns are ignored."""
    lowercase_suffixes = tuple(suffix.lower() for suffix in suffixes)
    return rows.drop(
        *names,
        *(name for name in rows.columns if name.lower().endswith(lowercase_suffixes)),
    )


def exclude_values(rows: DataFrame, column: str, values: Sequence[object]) -> DataFrame:
    """Filter out rows where `column` is in `values`. Rows where it is null are kept."""
    return rows.filter(F.col(column).isNull() | ~F.col(column).isin(list(values)))


def latest_snapshot(rows: DataFrame, column: str) -> DataFrame:
    """Return the rows with the maximum value of `column`."""
    return rows.filter(F.col(column) == rows.agg(F.max(column)).scalar())


def earlier_snapshots(rows: DataFrame, column: str) -> DataFrame:
    """Return the rows that precede the latest snapshot."""
    return rows.filter(F.col(column) < rows.agg(F.max(column)).scalar())


def earliest_snapshot(rows: DataFrame, column: str) -> DataFrame:
    """Return the rows with the minimum value of `column`."""
    return rows.filter(F.col(column) == rows.agg(F.min(column)).scalar())


def distinct_new_rows(batch: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the distinct rows of `batch` not in `existing`, using a null-safe comparison of the batch's columns.

    A single aggregation replaces a DISTINCT and an anti join, and partial aggregation merges duplicates
    before the shuffle.
    """
    columns = [quoted(name) for name in batch.columns]
    combined = batch.withColumn("_stored", F.lit(False)).unionByName(
        existing.select(*columns, F.lit(True).alias("_stored"))
    )
    deduplicated = combined.groupBy(*columns).agg(F.bool_or("_stored").alias("_stored"))
    return deduplicated.filter(~F.col("_stored")).drop("_stored")


def repartition_by_row_count(rows: DataFrame, row_count: int) -> DataFrame:
    """Repartition by row count, for cases where Spark's size-based partitioning would create too few tasks."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    min_partitions, max_partitions = (
        math.ceil(row_count / size)
        for size in (MAX_COSTLY_ROWS_PER_TASK, MIN_COSTLY_ROWS_PER_TASK)
    )
    return rows.repartition(max(1, min_partitions, min(parallelism, max_partitions)))


def pivot_headers(
    rows: DataFrame, column: str, reserved: Sequence[str]
) -> dict[str, str]:
    """Map each distinct string in `column` to a unique pivot column name.

    Underscores are appended to names that are empty, reserved or already in use, ignoring case.
    """
    max_values = int(rows.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    values = sorted(
        value for (value,) in rows.select(column).distinct().take(max_values + 1)
    )
    if len(values) > max_values:
        raise ValueError(
            f"there are over {max_values} {column}s; raise spark.sql.pivotMaxValues to publish them"
        )
    used_names = {"", *(name.lower() for name in reserved)}
    headers = {}
    for value in values:
        header = value
        while header.lower() in used_names:
            header += "_"
        used_names.add(header.lower())
        headers[value] = header
    return headers


def pivot_sums(
    rows: DataFrame,
    group_cols: Sequence[str],
    pivot_col: str,
    headers: Mapping[object, str],
    value_col: str,
) -> DataFrame:
    """Pivot on `pivot_col` and sum `value_col`, with one column per entry in `headers` and nulls filled with 0."""
    output_cols = list(headers.values())
    pivoted = (
        rows.groupBy(*group_cols)
        .pivot(pivot_col, list(headers))
        .sum(value_col)
        .toDF(*group_cols, *output_cols)
    )
    return pivoted.select(
        *group_cols,
        *(F.coalesce(quoted(name), F.lit(0)).alias(name) for name in output_cols),
    )
