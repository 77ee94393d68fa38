"""Tests for the sales jobs, using small hand-computed cases."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from tests.support import (
    assert_rows,
    make_large_sales_tables,
    create_df,
    get_physical_plan,
    sum_shuffle_writes,
    list_files,
    collect_task_events,
    to_sorted_tuples,
)
from trastienda import sales
from trastienda.sales.history import (
    legacy_history,
    merged_history,
    refresh_legacy_history,
)
from trastienda.sales.lines import ChannelRule, prepare_pruned_join
from trastienda.sales.matrices import weekly_export
from trastienda.sources.exports import read_export_or_empty
from trastienda.sources.raw import read_raw
from trastienda.sources.schemas import LEGACY_LINES_SCHEMA


def make_order(
    number: str,
    issued_date: str | None,
    booked_at: datetime = datetime(2024, 1, 1),
    **overrides,
) -> dict:
    return {
        "salesinvoiceid": number,
        "docnumber": number,
        "issueddate": issued_date,
        "booked_at": booked_at,
        **overrides,
    }


def item(
    sku: str | None = "A", quantity: float | None = 1, price: str | None = "10"
) -> dict:
    return {
        "items_product_sku": sku,
        "items_quantity": quantity,
        "items_unitprice": price and Decimal(price),
    }


def line(number: str, *args) -> dict:
    return {"sale_order": number, **item(*args)}


def make_legacy_line(issued_date: str | None, *args, **overrides) -> dict:
    return {
        "salesinvoiceid": "V1",
        "issueddate": issued_date,
        **item(*args),
        **overrides,
    }


def test_backfill_fans_out_on_duplicate_join_keys_and_is_idempotent(spark, raw, root):
    data_dir = raw(
        erp_orders=[
            make_order("01", "False"),
            make_order("2", None, docnumber="01"),
            make_order("3", None, docnumber=None),
        ],
        erp_order_lines=[line("01", ""), line("01", ""), line("1")],
    )
    for _ in range(2):
        exported_df = sales.sales_backfill(spark, data_dir, root).select(
            "issueddate", "doctype_name", "items_product_sku"
        )
        assert_rows(exported_df, 2 * [("False", "Factura", ""), (None, "Factura", "")])


def test_channel_rules_apply_in_order_and_rule_changes_add_no_duplicates(spark, root):
    rows = [
        make_legacy_line("a", warehouse_name="Marketplace", salesman_name="web"),
        make_legacy_line("b", salesman_name="Sitio WEB", doctype_name="Factura"),
        *2 * [make_legacy_line("c")],
    ]
    history = legacy_history(spark, root)
    source_df = create_df(spark, LEGACY_LINES_SCHEMA, rows)
    assert refresh_legacy_history(history, source_df) == 3
    expected_channels = [("a", "Marketplace"), ("b", "E-Commerce"), ("c", "Tienda")]
    assert (
        to_sorted_tuples(history.read(), "issueddate", "sales_channel")
        == expected_channels
    )

    new_rules = [ChannelRule("true", "Feria")]
    assert refresh_legacy_history(history, source_df, rules=new_rules) == 0
    refresh_legacy_history(history, source_df, full_reload=True, rules=new_rules)
    assert to_sorted_tuples(history.read(), "sales_channel") == 3 * [("Feria",)]


def test_only_lookback_load_captures_late_arriving_orders(spark, raw, root):
    data_dir = raw(
        erp_orders=[
            make_order("on time", "2025-03-10 09:00:00", datetime(2025, 3, 10, 9)),
            make_order("late", "2025-03-10", datetime(2025, 3, 11, 8)),
            make_order("next", "2025-03-11 10:00:00", datetime(2025, 3, 11, 12)),
            make_order("undated", "False"),
            make_order("future", "2025-03-12"),
        ],
        erp_order_lines=map(
            line, ["on time", "late", "next", "next", "undated", "future"]
        ),
    )
    first_run_at = datetime(2025, 3, 10, 12)
    second_run_at = datetime(2025, 3, 11, 12)
    assert sales.load_daily_sales(spark, data_dir, root, first_run_at).rows_after == 1
    audit = sales.load_daily_sales(spark, data_dir, root, second_run_at)
    assert (audit.rows_fetched, audit.rows_added, audit.late_rows) == (2, 1, 0)

    files_before = list_files(root)
    assert sales.load_daily_sales(spark, data_dir, root, second_run_at).rows_added == 0
    assert list_files(root) == files_before

    audits_df = sales.sales_lookback_load(
        spark, data_dir, root, [second_run_at, second_run_at], lookback_days=2
    )
    assert_rows(
        audits_df,
        [
            (second_run_at, date(2025, 3, 11), 2, 4, 1, 1, 3),
            (second_run_at, date(2025, 3, 11), 3, 4, 0, 0, 3),
        ],
    )
    expected = [
        ("late", "2025-03-10"),
        ("next", "2025-03-11"),
        ("on time", "2025-03-10"),
    ]
    assert (
        to_sorted_tuples(merged_history(spark, root).read(), "docnumber", "issueddate")
        == expected
    )


def test_weekly_sales_assigns_late_december_to_iso_week_one(spark, raw, root):
    dated_lines = [
        make_legacy_line("2024-01-02", "A", 2),
        make_legacy_line("2024-01-02", "A", 2),
        make_legacy_line("20241230", "A", 3),
    ]
    data_dir = raw(
        legacy_lines=[
            *dated_lines,
            make_legacy_line("2024-01-02", None),
            make_legacy_line("04/05/2022"),
        ]
    )
    columns = "year", "w1", "w2"
    assert to_sorted_tuples(
        sales.weekly_sales_by_sku(spark, data_dir, root), *columns
    ) == [(2024, 5, 0)]
    iso_year_df = sales.weekly_sales_by_sku(spark, data_dir, root, by_iso_year=True)
    assert to_sorted_tuples(iso_year_df, *columns) == [(2024, 2, 0), (2025, 3, 0)]
    undated_df = read_export_or_empty(
        spark, f"{weekly_export(spark, root).path}_undated", LEGACY_LINES_SCHEMA
    )
    assert to_sorted_tuples(undated_df, "issueddate") == [("04/05/2022",)]


def test_strict_mode_raises_on_unparsable_dates_but_allows_missing_dates(spark, raw):
    missing_dates_df = sales.invalid_sales_dates(
        spark, raw(legacy_lines=[make_legacy_line("", "A", None)]), strict=True
    )
    assert to_sorted_tuples(missing_dates_df) == [("legacy", "V1", "", "missing", 1, 0)]
    with pytest.raises(ValueError, match="2022-02-30"):
        sales.invalid_sales_dates(
            spark, raw(legacy_lines=[make_legacy_line("2022-02-30")]), strict=True
        )


def test_reconciliation_reports_first_matching_issue_per_order(spark, raw):
    data_dir = raw(
        erp_orders=[
            make_order("sound", None, totals_net=Decimal(11)),
            make_order("off", None, totals_net=Decimal("11.01")),
            make_order("blank", None),
            make_order("twin", None),
            make_order("twin 2", None, docnumber="twin"),
            make_order("unnumbered", None, docnumber=None),
        ],
        erp_order_lines=[
            *map(line, ["sound", "off", "blank", "twin"]),
            line("orphan", "A", None),
        ],
    )
    assert_rows(
        sales.invoice_reconciliation(spark, data_dir).select(
            "salesinvoiceid", "issue", "line_count"
        ),
        [
            ("off", "mismatch", 1),
            ("blank", "no_total", 1),
            ("twin", "shared_docnumber", 1),
            ("twin 2", "shared_docnumber", 1),
            ("unnumbered", "no_lines", 0),
            (None, "no_header", 1),
        ],
    )


def test_abc_class_thresholds_are_inclusive(spark, raw, as_on_a_cluster):
    units_by_sku = {"A": 80, "B": 15, "C": 5, "returned": -1}
    data_dir = raw(
        legacy_lines=[
            make_legacy_line("2022-01-01", sku, units)
            for sku, units in units_by_sku.items()
        ]
    )
    classes_df = sales.sku_revenue_classes(spark, data_dir).drop("year", "revenue")
    assert_rows(
        classes_df, [("A", 1, 0.8, "A"), ("B", 2, 0.95, "B"), ("C", 3, 1.0, "C")]
    )


def test_list_price_is_lowest_price_in_latest_pull_as_of_sale_date(spark, raw):
    price_snapshots = [
        (10, 5, "1.00"),
        (10, 23, "20.00"),
        (10, 23, "30.00"),
        (11, 5, "0"),
        (12, 5, "40"),
    ]
    sale_dates = ["2025-03-09", "2025-03-10", "2025-03-11", "2025-03-12"]
    data_dir = raw(
        store_variants=[
            {
                "variant_sku": "A",
                "pulled_at": datetime(2025, 3, day, hour),
                "variant_price": price,
            }
            for day, hour, price in price_snapshots
        ],
        erp_orders=[make_order(day, day) for day in sale_dates],
        erp_order_lines=[line(day, "A", 1, "20") for day in sale_dates],
    )
    assert to_sorted_tuples(sales.discount_to_list_price(spark, data_dir)) == [
        (date(2025, 3, 1), "A", 3, 80, 60, 0.75, 1)
    ]


def test_barcode_entered_as_quantity_is_reported_as_mismatch(spark, raw):
    data_dir = raw(
        erp_orders=[make_order("1", "2025-01-01", totals_net=Decimal(0))],
        erp_order_lines=[line("1", "A", 7801234567890)],
    )
    assert to_sorted_tuples(
        sales.invoice_reconciliation(spark, data_dir), "issue", "lines_net"
    ) == [("mismatch", 78012345678900)]
    assert to_sorted_tuples(sales.sku_revenue_classes(spark, data_dir), "sku") == [
        ("A",)
    ]


def test_daily_load_extends_merged_history_without_reading_old_partitions(
    spark, raw, root
):
    order_dates = {
        "1": datetime(2025, 3, 10),
        "2": datetime(2025, 3, 11),
        "3": datetime(2025, 4, 1),
    }
    data_dir = raw(
        legacy_lines=[
            make_legacy_line("20230105"),
            make_legacy_line("2023-01-05T10:00:00"),
            make_legacy_line("junk"),
        ],
        erp_orders=[
            make_order(number, f"{day:%Y%m%d}", day)
            for number, day in order_dates.items()
        ],
        erp_order_lines=map(line, "1123"),
    )
    assert (
        sales.sales_history_catch_up(
            spark, data_dir, root, order_dates["1"], [order_dates["1"]]
        ).count()
        == 5
    )
    audit = sales.load_daily_sales(spark, data_dir, root, order_dates["2"])
    assert (audit.rows_before, audit.rows_added, audit.rows_after) == (5, 1, 4)
    stored_dates = to_sorted_tuples(merged_history(spark, root).read(), "issueddate")
    assert stored_dates == [
        ("2023-01-05",),
        ("2025-03-10",),
        ("2025-03-11",),
        ("junk",),
    ]

    # Deliberately corrupt an old partition so that the load fails if it reads it.
    old_files = list(Path(root).rglob("month=2023-01-01/*.parquet"))
    for path in old_files:
        path.write_text("not Parquet")
    assert (
        old_files
        and sales.load_daily_sales(
            spark, data_dir, root, order_dates["3"], lookback_days=3
        ).rows_after
        == 5
    )


def test_catch_up_shuffles_each_line_once(spark, raw, root, tmp_path):
    tables, data_size = make_large_sales_tables()
    tasks = collect_task_events(
        spark,
        tmp_path / "log",
        lambda: sales.sales_history_catch_up(spark, raw(**tables), root),
    )
    assert merged_history(spark, root).read().count() == 2400
    assert sum_shuffle_writes(tasks) < 1.25 * 2 * data_size


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_daily_load_shuffles_each_line_once(
    spark, raw, root, tmp_path, configure, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    tables, data_size = make_large_sales_tables()
    run_at = datetime(2025, 6, 30, 12)
    tasks = collect_task_events(
        spark,
        tmp_path / "log",
        lambda: sales.load_daily_sales(spark, raw(**tables), root, run_at),
    )
    assert merged_history(spark, root).read().count() == 1200
    assert sum_shuffle_writes(tasks) < 1.25 * data_size


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_lookback_load_reshuffles_only_days_in_lookback_window(
    spark, raw, root, tmp_path, configure, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    tables, data_size = make_large_sales_tables()
    data_dir = raw(**tables)
    run_at = datetime(2025, 6, 30, 12)
    sales.load_daily_sales(spark, data_dir, root, datetime(2025, 3, 12, 12))

    def run_lookback_load() -> None:
        audits_df = sales.sales_lookback_load(
            spark, data_dir, root, [run_at], lookback_days=5
        )
        assert_rows(audits_df, [(run_at, date(2025, 3, 12), 100, 1174, 1100, 0, 1200)])

    assert (
        sum_shuffle_writes(
            collect_task_events(spark, tmp_path / "log", run_lookback_load)
        )
        < 1.25 * data_size
    )


def test_docnumber_range_filter_is_pushed_down_to_order_lines_scan(spark, raw):
    data_dir = raw(
        erp_orders=[make_order("S5", None), make_order("S7", None)],
        erp_order_lines=map(line, ["S4", "S5", "S7"]),
    )
    _, pruned_lines_df = prepare_pruned_join(
        read_raw(spark, data_dir, "erp_orders"),
        read_raw(spark, data_dir, "erp_order_lines"),
    )
    assert (
        pruned_lines_df.count() == 2
        and "GreaterThanOrEqual(sale_order,S5)" in get_physical_plan(pruned_lines_df)
    )


def test_duplicate_sales_across_erps_are_matched_on_date_customer_and_total(spark, raw):
    def make_sale(customer_id: str | None, total: int = 5) -> dict:
        return {"customer_customerid": customer_id, "total_total": Decimal(total)}

    legacy_sales = {
        "twice": make_sale("1"),
        "no lines": make_sale("2"),
        "dearer": make_sale("1", 6),
        "nobody": make_sale(None),
    }
    erp_sales = {
        "9": make_sale("1"),
        "10": make_sale("1"),
        "11": make_sale("2"),
        "12": make_sale(None),
    }
    data_dir = raw(
        legacy_lines=[
            make_legacy_line("20231220", salesinvoiceid=invoice_id, **values)
            for invoice_id, values in legacy_sales.items()
        ],
        erp_orders=[
            make_order(number, "2023-12-20 18:00:00", **values)
            for number, values in erp_sales.items()
        ],
        erp_order_lines=map(line, ["9", "9", "12"]),
    )
    overlap = to_sorted_tuples(
        sales.erp_migration_overlap(spark, data_dir),
        "salesinvoiceid",
        "erp_matches",
        "erp_invoice_id",
    )
    assert overlap == [("no lines", 1, "11"), ("twice", 2, "10")]
    deduplicated_ids = to_sorted_tuples(
        sales.deduplicated_sales_history(spark, data_dir), "salesinvoiceid"
    )
    assert deduplicated_ids == [
        ("12",),
        ("9",),
        ("9",),
        ("dearer",),
        ("no lines",),
        ("nobody",),
    ]


def test_channel_revenue_counts_invoice_totals_once(spark, raw):
    totals = {
        "totals_net": Decimal(100),
        "totals_vat": Decimal(19),
        "total_total": Decimal(119),
    }
    data_dir = raw(
        legacy_lines=[
            make_legacy_line("20231231", "A", **totals),
            make_legacy_line("20231231", "B", **totals),
            make_legacy_line("", **totals),
        ],
        erp_orders=[
            make_order("V1", "20231231", sales_channel="Tienda", **totals),
            make_order("credit", "2023-12-01", totals_net=Decimal(-30)),
            make_order("no lines", "2023-12-01", **totals),
        ],
        erp_order_lines=map(line, ["V1", "V1", "credit"]),
    )
    month = date(2023, 12, 1)
    expected = [(month, "Tienda", 2, 200, 38, 238), (month, None, 1, -30, 0, 0)]
    assert_rows(sales.channel_revenue_monthly(spark, data_dir), expected)


def test_best_sellers_break_ties_by_sku_and_compute_share_of_whole_category(spark, raw):
    units = {
        "a": 2,
        "B": 2,
        "c": 1,
        "d": 1,
        "e": 1,
        "f": 1,
        "returned": -5,
        "unknown": 3,
    }
    sku_categories = [
        ("a", "Old"),
        *((sku, "Velas") for sku in units if sku != "unknown"),
    ]
    data_dir = raw(
        legacy_lines=[
            make_legacy_line("2023-05-31", sku, quantity)
            for sku, quantity in units.items()
        ],
        erp_products=[
            {"id": n, "code": sku, "categ_id": repr([1, category])}
            for n, (sku, category) in enumerate(sku_categories)
        ],
    )
    expected_candles = [
        ("Velas", rank, sku, units[sku], units[sku] / 8)
        for rank, sku in enumerate("Bacde", 1)
    ]
    assert_rows(
        sales.category_best_sellers(spark, data_dir).drop("month"),
        [*expected_candles, (None, 1, "unknown", 3, 1.0)],
    )


def test_weekly_trend_handles_week_53_and_treats_missing_weeks_as_zero(spark, raw):
    units_by_date = {
        "2019-12-30": 16,
        "2020-12-06": 8,
        "2020-12-07": 4,
        "2021-01-03": 2,
        "2021-01-04": -1,
    }
    data_dir = raw(
        legacy_lines=[
            make_legacy_line(day, "A", quantity)
            for day, quantity in units_by_date.items()
        ]
    )
    assert_rows(
        sales.sku_weekly_trend(spark, data_dir).drop("sku"),
        [
            (date(2019, 12, 30), 2020, 1, 16, 4.0, 0),
            (date(2020, 11, 30), 2020, 49, 8, 2.0, 0),
            (date(2020, 12, 7), 2020, 50, 4, 3.0, 0),
            (date(2020, 12, 28), 2020, 53, 2, 1.5, 16),
            (date(2021, 1, 4), 2021, 1, -1, 0.25, 0),
        ],
    )


def test_utc_offset_does_not_shift_sale_into_next_month(spark, raw):
    lines = [
        make_legacy_line("2022-01-31T23:30:00-03:00", "007", 2),
        make_legacy_line("20221201", "007", -1),
        make_legacy_line("2022-02-30"),
    ]
    monthly_df = sales.monthly_sales_by_sku(
        spark,
        raw(legacy_lines=[*lines, *lines, make_legacy_line("2023-03-01", "7", None)]),
    )
    assert_rows(monthly_df, [("007", 2022, 2, *10 * [0], -1), ("7", 2023, *12 * [0])])
