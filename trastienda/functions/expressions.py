"""Helpers for writing column expressions."""

from collections.abc import Callable, Iterable
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote a column name that may contain dots, slashes or spaces."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: object) -> Column:
    """Create a literal like `F.lit`, but convert datetimes to `timestamp_ntz` and support dates of any year."""
    if isinstance(value, date):
        return F.lit(value.isoformat()).cast(
            "timestamp_ntz" if isinstance(value, datetime) else "date"
        )
    return F.lit(value)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` once per row however often `func` references it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def with_pushdown_barrier(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column so that downstream filters reuse it instead of recomputing it.

    Predicate pushdown inlines a projected expression into the filter. Spark cannot push a filter
    below the generator that produces its input, so `explode` acts as a barrier.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def first_match(
    rules: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Return the value of the first matching `(condition, value)` rule. Null conditions count as false."""
    return F.coalesce(
        *(F.when(condition, value) for condition, value in rules), F.lit(default)
    )


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))
