"""Date and timestamp helpers. Timestamps are timezone-naive, so results do not depend on the session time zone."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from trastienda.functions.expressions import as_column, first_match, literal

_DASHED_DATE = r"(?!0000)\d{4}-\d{2}-\d{2}"
_COMPACT_DATE = r"(?!0000)\d{8}"
_TIME = r"[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?"
_UTC_OFFSET = r"(?:Z|[+-]\d{2}(?::?\d{2})?)"

# Recency bands as (maximum age in days, label) pairs.
RECENCY_BANDS = (
    (90, "3 meses"),
    (180, "6 meses"),
    (365, "12 meses"),
    (547.5, "18 meses"),
    (730, "24 meses"),
    (1095, "36 meses"),
    (1460, "48 meses"),
)
OLDEST_BAND = "más de 4 años"


def leading_date(text: Column | str, compact: bool = True) -> Column:
    """Parse a yyyy-MM-dd prefix (or yyyyMMdd, if `compact`) as a date, returning null if missing or invalid.

    Trailing characters are ignored, so a time or UTC offset never shifts the date.
    """
    text = as_column(text)
    iso_date = F.when(text.rlike(f"^{_DASHED_DATE}"), text.substr(1, 10))
    if compact:
        parts = text.substr(1, 4), text.substr(5, 2), text.substr(7, 2)
        iso_date = iso_date.when(
            text.rlike(f"^{_COMPACT_DATE}"), F.concat_ws("-", *parts)
        )
    return iso_date.try_cast("date")


def parse_timestamp(text: Column | str, strict: bool = False) -> Column:
    """Parse an ISO 8601 string as `timestamp_ntz`, discarding any UTC offset.

    Malformed input returns null, or fails the query if `strict` is set.
    """
    text = as_column(text)
    normalized = F.regexp_replace(text, r"^(\d{4})(\d{2})(\d{2})", "$1-$2-$3")
    without_offset = F.regexp_extract(
        normalized, rf"^({_DASHED_DATE}(?:{_TIME})?){_UTC_OFFSET}?\z", 1
    )
    parsed = without_offset.try_cast("timestamp_ntz")
    if not strict:
        return parsed
    parse_error = F.raise_error(F.concat(F.lit("unreadable time: "), text))
    return F.coalesce(parsed, F.when(text.isNotNull(), parse_error))


def is_in_date_range(day: Column | str, start: date | None, end: date) -> Column:
    """Check whether a date is within an inclusive range. If `start` is None, there is no lower bound."""
    day = as_column(day)
    return (
        day <= literal(end)
        if start is None
        else day.between(literal(start), literal(end))
    )


def month_start(day: Column | str) -> Column:
    return F.trunc(as_column(day).cast("date"), "month")


def week_start(day: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(as_column(day).cast("date"), "week")


def iso_year(day: Column | str) -> Column:
    """Return the ISO week-numbering year of a date."""
    return F.extract(F.lit("YEAROFWEEK"), as_column(day))


def whole_days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of complete 24-hour periods between two timestamps."""
    return F.extract(F.lit("DAY"), as_column(end) - as_column(start)).cast("bigint")


def recency_bucket(timestamp: Column | str, as_of: datetime) -> Column:
    """Return the recency band for a timestamp's age at `as_of`. Nulls fall into the oldest band."""
    timestamp = as_column(timestamp)
    bands = [
        (timestamp >= literal(as_of - timedelta(days=days)), label)
        for days, label in RECENCY_BANDS
    ]
    return first_match(bands, OLDEST_BAND)
