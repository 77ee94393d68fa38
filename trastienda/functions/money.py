"""Exact decimal arithmetic for monetary amounts, so aggregates do not depend on row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from trastienda.functions.expressions import as_column, sum_or_zero

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"
MONEY_MEAN = "decimal(28,4)"


def money_total(amount: Column | str) -> Column:
    """Sum monetary amounts, returning 0 if there are none."""
    return sum_or_zero(amount).cast(MONEY_TOTAL)


def money_mean(total: Column, count: Column) -> Column:
    """Return `total / count` rounded half up to four decimal places, or null if `count` is 0.

    Decimal division already rounds its result. To avoid double-rounding errors, the quotient is
    first truncated exactly to five decimal places.
    """
    count = F.nullif(count, F.lit(0))
    scaled = (total * 100_000).cast("decimal(38,0)")
    truncated = ((scaled - scaled % count) / count).cast("decimal(30,0)")
    return (truncated / 100_000).cast(MONEY_MEAN)


def line_amount(quantity: Column | str, unit_price: Column | str) -> Column:
    """Return quantity times unit price, rounded half away from zero to cents, or 0 if either is null.

    An amount that is NaN or overflows `MONEY_TOTAL` fails the job rather than corrupting totals.
    """
    quantity, unit_price = as_column(quantity), as_column(unit_price)
    # A double has 17 significant digits, so a quantity that overflows the first type loses no precision in the second.
    products = (
        F.try_multiply(quantity.try_cast(dtype), unit_price)
        for dtype in ("decimal(28,16)", "decimal(38,6)")
    )
    amount_error = F.raise_error(
        F.format_string("%s units at %s are no amount of money", quantity, unit_price)
    )
    zero_if_null = F.when(
        quantity.isNull() | unit_price.isNull(), F.lit(0).cast(MONEY_TOTAL)
    )
    return F.coalesce(
        zero_if_null,
        *(product.try_cast(MONEY_TOTAL) for product in products),
        amount_error,
    )


def parse_price(text: Column | str) -> Column:
    """Parse an unsigned price with at most two decimal places, returning null for any other format."""
    text = as_column(text)
    return F.when(text.rlike(r"^\d{1,16}(\.\d{1,2})?\z"), text).cast(MONEY)
