"""Daily incremental load of the current ERP's sales into the history table."""

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from trastienda.functions.dates import is_in_date_range
from trastienda.functions.expressions import literal
from trastienda.operators.repeats import deduplicate_rows
from trastienda.operators.rows import conform_to_schema, single_row, distinct_new_rows
from trastienda.sales.history import DATED_LINES_SCHEMA, merged_history, sales_history
from trastienda.sales.lines import (
    ERP_DOCUMENT_TYPE,
    INVOICE_LINES_SCHEMA,
    sales_channel,
    join_order_lines,
    with_month,
    prepare_pruned_join,
)
from trastienda.sources.raw import read_raw
from trastienda.sources.schemas import TIMESTAMP_TYPE
from trastienda.sources.scratch import new_scratch_path
from trastienda.sources.tables import ParquetTable

log = logging.getLogger(__name__)

# Default run timestamps to replay when rebuilding the history.
RUN_TIMES = (
    datetime(2024, 6, 30, 12),
    datetime(2025, 1, 15, 12),
    datetime(2025, 6, 29, 12),
    datetime(2025, 6, 30, 12),
)
MERGE_TIME = datetime(2025, 5, 31, 12)

LOAD_AUDIT_SCHEMA = {
    "run_at": TIMESTAMP_TYPE,
    "high_water_mark": "date",
    **dict.fromkeys(
        ["rows_before", "rows_fetched", "rows_added", "late_rows", "rows_after"],
        "bigint",
    ),
}


@dataclass(frozen=True)
class LoadAudit:
    """Audit metrics for one run. `late_rows` counts added rows dated on or before the high-water mark."""

    run_at: datetime
    high_water_mark: date | None
    rows_before: int
    rows_after: int
    rows_fetched: int = 0
    rows_added: int = 0
    late_rows: int = 0


def _truncate_issue_date(lines: DataFrame) -> DataFrame:
    """Truncate `issueddate` to the day, leaving missing or unparsable values unchanged."""
    return with_month(lines).withColumn(
        "issueddate", F.coalesce(F.col("day").cast("string"), "issueddate")
    )


def _get_high_water_mark(history: ParquetTable) -> date | None:
    """Return the latest loaded day from the batch tag, falling back to a scan of the latest month partition."""
    if day_ordinal := history.last_tag("latest_day"):
        return date.fromordinal(day_ordinal)
    months = history.partitions()
    return (
        history.read().filter(F.col("month") == months[-1]).agg(F.max("day")).first()[0]
        if months
        else None
    )


def _filter_visible_orders(
    orders: DataFrame, first_day: date | None, run_at: datetime
) -> DataFrame:
    """Return orders booked by `run_at` and issued from `first_day` through the run date."""
    orders = orders.filter(F.col("booked_at") <= literal(run_at))
    if first_day:
        # In both date formats, this or any later date compares >= as a string, so Parquet can filter without parsing.
        orders = orders.filter(F.col("issueddate") >= first_day.isoformat())
    return _truncate_issue_date(orders).filter(
        is_in_date_range("day", first_day, run_at.date())
    )


def _distinct_invoice_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the deduplicated invoice lines of the given orders.

    Header columns are the same on all lines of an order, so lines are deduplicated before the header join. Every
    step includes the document number in its keys, so the lines are shuffled only once.
    """
    distinct_lines = lines.join(
        orders, F.col("sale_order") == F.col("docnumber"), "left_semi"
    ).distinct()
    return conform_to_schema(
        join_order_lines(orders, distinct_lines),
        DATED_LINES_SCHEMA,
        doctype_name=ERP_DOCUMENT_TYPE,
    )


def load_new_sales(
    history: ParquetTable,
    orders: DataFrame,
    lines: DataFrame,
    run_at: datetime,
    lookback_days: int = 0,
) -> LoadAudit:
    """Append sales dated after the history's high-water mark, up to and including the run date.

    Only orders booked by `run_at` are visible. Late-arriving orders, booked after their day was loaded, are
    missed unless they fall within `lookback_days`. Rows are deduplicated. Each run appends at most one batch,
    so it is idempotent and can be restarted at any point. It reads only the month partitions in the lookback
    window, except after a merge, when it first rewrites the history once to truncate dates and deduplicate.
    """
    high_water_mark = _get_high_water_mark(history)
    rows_before = history.count()
    audit = LoadAudit(run_at, high_water_mark, rows_before, rows_before)
    if high_water_mark and (run_at.date() - high_water_mark).days + lookback_days <= 0:
        return audit
    if rows_before and not history.last_tag("daily"):
        deduplicated = deduplicate_rows(_truncate_issue_date(history.read()))
        audit = replace(
            audit, rows_after=history.replace(deduplicated, regroup=False, daily=1)
        )

    first_day = high_water_mark and high_water_mark + timedelta(days=1 - lookback_days)
    is_late = (
        F.col("day") <= literal(high_water_mark) if high_water_mark else F.lit(False)
    )
    visible_orders, lines = prepare_pruned_join(
        _filter_visible_orders(orders, first_day, run_at), lines
    )
    rows_fetched, latest_day = (
        join_order_lines(visible_orders, lines)
        .agg(F.count("*"), F.max(F.greatest("day", literal(high_water_mark))))
        .first()
    )
    if not rows_fetched:
        return audit

    new_sales = _distinct_invoice_lines(visible_orders.filter(~is_late), lines)
    if high_water_mark and lookback_days:
        lookback_partitions = history.read().filter(
            F.col("month") >= literal(first_day.replace(day=1))
        )
        existing_sales = lookback_partitions.filter(F.col("day") >= literal(first_day))
        new_sales = new_sales.unionByName(
            distinct_new_rows(
                _distinct_invoice_lines(visible_orders.filter(is_late), lines),
                existing_sales,
            )
        )
    observation = Observation()
    new_sales = new_sales.observe(observation, F.count_if(is_late).alias("late"))
    rows_added = history.append(
        new_sales, regroup=False, daily=1, latest_day=latest_day.toordinal()
    )
    late_rows = observation.get["late"] if rows_added else 0
    return LoadAudit(
        run_at,
        high_water_mark,
        rows_before,
        audit.rows_after + rows_added,
        rows_fetched,
        rows_added,
        late_rows,
    )


def load_daily_sales(
    spark: SparkSession,
    data_dir: str,
    root: str,
    run_at: datetime,
    lookback_days: int = 0,
) -> LoadAudit:
    """Run the daily sales load once."""
    orders = read_raw(spark, data_dir, "erp_orders")
    lines = read_raw(spark, data_dir, "erp_order_lines")
    audit = load_new_sales(
        merged_history(spark, root), orders, lines, run_at, lookback_days
    )
    log.info(
        "sales load at %s: %d rows before, %d after",
        run_at,
        audit.rows_before,
        audit.rows_after,
    )
    return audit


def sales_daily_load(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_times: Sequence[datetime] = RUN_TIMES,
) -> DataFrame:
    """Run the daily load for each run time, seeding the history from the legacy ERP if it does not exist."""
    root = root or new_scratch_path(spark)
    history = merged_history(spark, root)
    if not history.exists():
        legacy_lines = deduplicate_rows(
            _truncate_issue_date(read_raw(spark, data_dir, "legacy_lines"))
        )
        history.replace(
            legacy_lines.withColumn("sales_channel", sales_channel()), daily=1
        )
    for run_at in run_times:
        load_daily_sales(spark, data_dir, root, run_at)
    return history.read().select(*INVOICE_LINES_SCHEMA)


def sales_history_catch_up(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    merged_at: datetime = MERGE_TIME,
    run_times: Sequence[datetime] = RUN_TIMES[-2:],
) -> DataFrame:
    """Merge sales from both ERPs into the history table, then catch up with daily incremental loads."""
    root = root or new_scratch_path(spark)
    sales_history(spark, data_dir, root, merged_at)
    return sales_daily_load(spark, data_dir, root, run_times)


def sales_lookback_load(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_times: Sequence[datetime] = RUN_TIMES,
    lookback_days: int = 14,
) -> DataFrame:
    """Run the daily load with a lookback window for late-arriving orders, and return its audit log."""
    root = root or new_scratch_path(spark)
    audit_log = ParquetTable(
        spark, f"{root}/history/daily_load_audit", LOAD_AUDIT_SCHEMA
    )
    for run_at in run_times:
        audit = load_daily_sales(spark, data_dir, root, run_at, lookback_days)
        audit_log.append(single_row(spark, LOAD_AUDIT_SCHEMA, **asdict(audit)))
    return audit_log.read()
