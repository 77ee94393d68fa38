"""Streaming jobs under late, repeated and replayed input. The damaged page is made up for the test."""

import json
from collections.abc import Callable
from datetime import date, datetime
from decimal import Decimal
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from tests.support import (
    assert_rows,
    make_landing_records,
    list_files,
    to_sorted_tuples,
    write_rows,
)
from trastienda import streaming
from trastienda.customers.purchases import INTERNAL_EMAIL
from trastienda.sources.tables import ParquetTable


def june_timestamp(day: int, second: int = 0) -> datetime:
    return datetime(2025, 6, day, 0, 0, second)


@pytest.fixture
def landing(tmp_path: Path) -> str:
    (tmp_path / "landing").mkdir()
    return str(tmp_path / "landing")


def run_with_crash_restarts(job: Callable[[], DataFrame]) -> DataFrame:
    """Stop a job right after its first write, then after its second, and so on until it gets through."""
    append = ParquetTable.append
    for fatal_write in count(1):
        writes = count(1)

        def append_then_crash(table: ParquetTable, rows: DataFrame, **tags: int) -> int:
            written = append(table, rows, **tags)
            if next(writes) == fatal_write:
                raise RuntimeError("crashed")
            return written

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(ParquetTable, "append", append_then_crash)
            try:
                result = job()
            except StreamingQueryException as failure:
                assert "crashed" in str(failure)
            else:
                assert fatal_write > 1
                return result


def ingest_and_run(
    landing: str, table: str, first: list, second: list, job: Callable[[], DataFrame]
) -> DataFrame:
    write_rows(Path(landing) / "first.parquet", table, first)
    job()
    write_rows(Path(landing) / "second.parquet", table, second)
    return run_with_crash_restarts(job)


def test_ingest_neither_loses_nor_repeats_orders(spark, landing, root):
    def ingest() -> DataFrame:
        return streaming.ingest_storefront_orders(
            spark, landing, root, since_id=1, pages_per_batch=1
        )

    def land(page: str, *ids: int, extra: str = "") -> None:
        Path(landing, page).write_text(
            "".join(json.dumps({"id": n}) + "\n" for n in ids) + extra
        )

    land("a.json", 1, 3, 3)
    land("b.json", 5, extra='{"id": 9, "na')
    assert to_sorted_tuples(ingest(), "order_id") == [(3,), (5,)]
    land("c.json", 5, 2, 6)
    assert to_sorted_tuples(run_with_crash_restarts(ingest), "order_id") == [
        (2,),
        (3,),
        (5,),
        (6,),
    ]
    before = list_files(root)
    ingest()
    assert list_files(root) == before
    assert to_sorted_tuples(
        spark.read.parquet(f"{root}_unreadable"), "unreadable_line"
    ) == [('{"id": 9, "na',)]


def test_daily_units_count_a_repeated_order_once_and_a_late_one_too(
    spark, landing, root
):
    def order(number: int, day: str, *items: tuple) -> dict:
        return {
            "id": number,
            "processed_at": day,
            "line_items": [{"sku": s, "quantity": q} for s, q in items],
        }

    first = [
        order(1, "2020-01-01T23:00:00-03:00", ("A", 1), ("A", 2), (None, 5)),
        order(2, "0001-01-01", ("", None)),
    ]
    second = [
        first[0],
        order(3, "2020-01-01", ("A", 4)),
        order(4, "20200101", ("A", 8)),
    ]
    job = streaming.update_daily_sku_units
    totals = ingest_and_run(
        landing, "store_orders", first, second, lambda: job(spark, landing, root)
    )
    assert_rows(totals, [(date(2020, 1, 1), "A", 7, 2), (date.min, "", 0, 1)])


def test_an_old_pull_does_not_overwrite_the_catalog_state(spark, landing, root):
    def pulled(name: str, day: int, price: str | None) -> dict:
        return {
            "variant_id": name,
            "pulled_at": june_timestamp(day),
            "variant_price": price,
        }

    first = [pulled("a", 5, "5"), pulled("b", 5, "5")]
    second = [pulled("a", 1, "1"), pulled("b", 9, None)]
    job = streaming.update_catalog_state
    state = ingest_and_run(
        landing, "store_variants", first, second, lambda: job(spark, landing, root)
    )
    expected = [
        ("a", "5", june_timestamp(1), june_timestamp(5)),
        ("b", None, june_timestamp(5), june_timestamp(9)),
    ]
    assert (
        to_sorted_tuples(
            state, "variant_id", "variant_price", "first_seen", "last_seen"
        )
        == expected
    )


def test_customer_totals_survive_a_replayed_batch(spark, raw, landing, root):
    data_dir = raw(
        shop_customers=[{"id_customer": 1}, {"id_customer": 2, "email": INTERNAL_EMAIL}]
    )
    first = [
        (1, 1, june_timestamp(5), 1, Decimal(10)),
        (2, 2, june_timestamp(5), 1, Decimal(10)),
        (3, 404, june_timestamp(5), 1, Decimal(10)),
    ]
    second = [
        (4, 1, june_timestamp(1), 1, Decimal(1)),
        (5, 1, None, 1, None),
        (6, 1, june_timestamp(9), 0, Decimal(10)),
    ]
    job = streaming.update_customer_totals
    totals = ingest_and_run(
        landing,
        "shop_orders",
        first,
        second,
        lambda: job(spark, data_dir, landing, root),
    )
    assert to_sorted_tuples(totals) == [
        (1, 3, 11, june_timestamp(1), june_timestamp(5))
    ]


def test_alerts_alternate_across_batches_and_are_stored_once(spark, landing, root):
    reads = [
        {"sku": "A", "tab": "PT", "read_at": june_timestamp(day), "fv_stock": stock}
        for day, stock in [(1, 0), (2, 4), (3, None), (4, 7), (4, -1), (5, 0), (6, 2)]
    ]
    job = streaming.append_stockout_alerts
    alerts = ingest_and_run(
        landing, "stock_sheets", reads[:3], reads[3:], lambda: job(spark, landing, root)
    )
    expected = [
        (june_timestamp(2), "back", 0, 4),
        (june_timestamp(4), "out", 4, -1),
        (june_timestamp(6), "back", 0, 2),
    ]
    assert (
        to_sorted_tuples(alerts, "read_at", "alert", "previous_level", "level")
        == expected
    )


def test_orders_and_shipments_match_whichever_lands_first(spark, landing, root):
    def order(number: int, at: datetime, shipment: int | None) -> list[dict]:
        return make_landing_records(
            "market_orders", [{"id": number, "shipping": {"id": shipment}}], at
        )

    def delivery(shipment: int, at: datetime) -> list[dict]:
        return make_landing_records(
            "shipments", [{"id": shipment, "status": "delivered"}], at
        )

    first = (
        order(1, june_timestamp(1), 10)
        + delivery(20, june_timestamp(3))
        + order(3, june_timestamp(9), 30)
        + delivery(30, june_timestamp(8, 1))
    )
    second = (
        delivery(10, june_timestamp(8))
        + order(2, june_timestamp(3), 20)
        + order(3, june_timestamp(1), 30)
        + order(4, june_timestamp(1), None)
    )
    job = streaming.update_order_outcomes
    assert_rows(
        ingest_and_run(
            landing,
            "api_records",
            first + delivery(30, june_timestamp(10)),
            second,
            lambda: job(spark, landing, root),
        ),
        [
            (1, june_timestamp(1), 10, june_timestamp(8), "delivered"),
            (2, june_timestamp(3), 20, june_timestamp(3), "delivered"),
            (3, june_timestamp(1), 30, None, "unconfirmed"),
            (4, june_timestamp(1), None, None, "no_shipment"),
        ],
    )


def test_a_late_booking_gets_its_lines_once(spark, raw, landing, root):
    data_dir = raw(
        erp_order_lines=[
            {"sale_order": number} for number in ("new", "late", "late", "undated")
        ]
    )
    for number, issued in (
        ("new", "2025-06-09"),
        ("late", "2025-04-30"),
        ("undated", None),
        ("no lines", None),
    ):
        header = {
            "salesinvoiceid": number,
            "docnumber": number,
            "issueddate": issued,
            "booked_at": june_timestamp(9),
        }
        write_rows(Path(landing) / f"{number}.parquet", "erp_orders", [header])
        history = streaming.append_booked_lines(spark, data_dir, landing, root)
    assert to_sorted_tuples(history, "docnumber", "days_late") == [
        ("late", 40),
        ("late", 40),
        ("new", 0),
        ("undated", None),
    ]


def test_an_account_that_lands_after_its_order_gets_its_totals(
    spark, raw, landing, root
):
    write_rows(
        Path(landing, "orders.parquet"),
        "shop_orders",
        [(1, 7, june_timestamp(1), 1, Decimal(5))],
    )
    assert streaming.update_customer_totals(spark, raw(), landing, root).isEmpty()
    totals = streaming.update_customer_totals(
        spark, raw(shop_customers=[{"id_customer": 7}]), landing, root
    )
    assert_rows(totals, [(7, 1, 5, june_timestamp(1), june_timestamp(1))])


def test_a_backlog_of_headers_is_booked_once_in_batches_despite_crashes(
    spark, raw, landing, root
):
    data_dir = raw(erp_order_lines=[{"sale_order": number} for number in "1223"])
    for number in "123":
        write_rows(
            Path(landing, f"{number}.parquet"), "erp_orders", [{"docnumber": number}]
        )
    lines = run_with_crash_restarts(
        lambda: streaming.append_booked_lines(
            spark, data_dir, landing, root, files_per_batch=1
        )
    )
    assert to_sorted_tuples(lines, "docnumber") == [("1",), ("2",), ("2",), ("3",)]
