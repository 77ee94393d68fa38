"""Tests for inventory jobs on small inputs with hand-computed results. The malformed sheet is synthetic."""

from datetime import date, datetime

import pytest

from tests.support import assert_rows, create_df, make_landing_records, to_sorted_tuples
from trastienda import inventory
from trastienda.inventory.sheets import (
    MATERIALS,
    append_sheet_history,
    get_stock_history,
)


def june_date(day: int) -> date:
    return date(2025, 6, day)


def read(
    sku: str | None, day: int, tab: str = "ME-MP", **stock_levels: float | None
) -> dict:
    return {
        "sku": sku,
        "tab": tab,
        "read_at": datetime(2025, 6, day, 7),
        **stock_levels,
    }


def products(*rows: tuple) -> list[dict]:
    return [
        {
            "id": n,
            "code": code,
            "categ_id": repr([1, category]),
            "all_product_tag_ids": repr(tags),
        }
        for n, (code, category, tags) in enumerate(rows)
    ]


def get_stockout_rates(report_df, warehouse: str):
    return report_df.filter(report_df.warehouse == warehouse).select(
        "date", "category", "stockout_pct"
    )


def test_null_stock_counts_only_in_denominator_and_uncategorized_only_in_global_rate(
    spark, raw
):
    stock_by_sku = {"A": 0, "B": -1, "C": 5, "D": None, None: 0, "G": 5}
    data_dir = raw(
        stock_sheets=2
        * [read(sku, 1, fv_materias=stock) for sku, stock in stock_by_sku.items()],
        erp_products=products(
            *((sku, "X", []) for sku in "ABCD"),
            (None, "Y", []),
            *3 * [("G", "Global", [])],
        ),
    )
    report_df = inventory.materials_stockout_report(spark, data_dir)
    assert_rows(
        get_stockout_rates(report_df, "FV/Materias Primas y Envases"),
        [(june_date(1), "X", 50.0), (june_date(1), "Global", 37.5)],
    )


def test_only_never_listed_products_are_imputed_as_out_of_stock(spark, raw):
    data_dir = raw(
        stock_sheets=[
            read("A", 1, fv_materias=1),
            read("A", 2, fv_materias=1),
            read("B", 1, fv_materias=1),
        ],
        erp_products=products(
            *((sku, "X", [2]) for sku in "ABC"),
            ("C", "skipped", [3]),
            (None, "X", [3]),
            ("D", "X", [4, 2]),
        ),
    )
    report_df = inventory.materials_stockout_report(spark, data_dir)
    expected = [
        (june_date(day), name, pct)
        for day, pct in ((1, 50.0), (2, 200 / 3))
        for name in ("X", "Global")
    ]
    assert_rows(get_stockout_rates(report_df, "FV/Materias Primas y Envases"), expected)
    assert_rows(
        inventory.unlisted_products(spark, data_dir),
        [("ME-MP", "C", "X", 1), ("ME-MP", None, "X", 1)],
    )


def test_finished_stockout_report_counts_only_active_products(spark, raw):
    variants = [
        ("A", "active", 2),
        ("B", "active", 1),
        ("B", "draft", 2),
        ("C", "active", 2),
        ("C", "active", 2),
    ]
    data_dir = raw(
        stock_sheets=[read("A", 1, "PT", fv_stock=1), read("B", 2, "PT", fv_stock=1)],
        erp_products=products(*((sku, "X", [1]) for sku in "ABCD")),
        store_variants=[
            {
                "variant_id": str(n),
                "variant_sku": sku,
                "status": status,
                "pulled_at": datetime(2025, month, 1),
            }
            for n, (sku, status, month) in enumerate(variants)
        ],
    )
    expected = [
        (june_date(day), name, pct)
        for day, pct in ((1, 50.0), (2, 100.0))
        for name in ("X", "Global")
    ]
    assert_rows(
        get_stockout_rates(
            inventory.finished_stockout_report(spark, data_dir), "FV/Stock"
        ),
        expected,
    )


def test_stock_history_retains_earlier_days_and_is_unchanged_by_malformed_sheet(
    spark, tmp_path, root
):
    sheet_path = tmp_path / "sheet.csv"
    for day, stock in ((1, 5), (2, 5), (2, 5), (2, 4)):
        sheet_path.write_text(
            f"SKU,Nombre,js_materias,FV/Materias Primas y Envases\n007,Cera,,{stock}\n"
        )
        inventory.load_stock_sheet(
            spark, str(sheet_path), root, "ME-MP", datetime(2025, 6, day, 7)
        )
    sheet_path.write_text("SKU,js_materias,fv_materias\n008,1,1\n009,#REF!,1\n")
    with pytest.raises(Exception, match="#REF!"):
        inventory.load_stock_sheet(
            spark, str(sheet_path), root, "ME-MP", datetime(2025, 6, 3, 7)
        )
    expected = [
        ("007", 5.0, None, june_date(1)),
        ("007", 5.0, None, june_date(2)),
        ("007", 4.0, None, june_date(2)),
    ]
    assert_rows(get_stock_history(spark, root, MATERIALS).read(), expected)


def test_stockout_spells_and_movements_span_missing_days(spark, raw):
    levels = [(1, 0), (2, None), (4, 9), (4, -2), (5, 3), (7, 0)]
    data_dir = raw(
        stock_sheets=[
            *(read("A", day, js_stock=stock) for day, stock in levels),
            read(None, 1, js_stock=0),
        ]
    )
    spells = [
        ("A", "js_stock", june_date(1), june_date(4), 2, june_date(5)),
        ("A", "js_stock", june_date(7), june_date(7), 1, None),
    ]
    assert_rows(inventory.stockout_spells(spark, data_dir), spells)
    movements = [
        (june_date(1), 0, 0),
        (june_date(4), 0, 2),
        (june_date(5), 5, 0),
        (june_date(7), 0, 3),
    ]
    assert (
        to_sorted_tuples(
            inventory.stock_movements(spark, data_dir), "date", "inflow", "outflow"
        )
        == movements
    )


def test_inventory_value_never_overwrites_first_complete_daily_snapshot(
    spark, raw, root, caplog
):
    def make_snapshot(hour: int, *balances: object) -> list[dict]:
        payloads = [
            {"account": account, "balance": b}
            for account, b in zip(("1109001", "1109003"), balances)
        ]
        return make_landing_records("balances", payloads, datetime(2025, 6, 1, hour))

    records = [
        *make_snapshot(6, 99),
        *make_snapshot(7, 99, "99"),
        *make_snapshot(8, 10, 5),
        *make_snapshot(9, 11, 5),
    ]
    assert to_sorted_tuples(
        inventory.load_inventory_value(spark, raw(api_records=records), root)
    ) == [(june_date(1), 10, 5, 15)]
    assert "2 readings lack an account" in caplog.text
    late_data_dir = raw(api_records=make_snapshot(5, 1, 1))
    assert to_sorted_tuples(
        inventory.load_inventory_value(spark, late_data_dir, root)
    ) == [(june_date(1), 10, 5, 15)]


def test_stock_by_location_supports_arbitrary_location_names(spark, raw):
    lots = [
        ("Fundo Verde/A", 2),
        ("FV/A", 3),
        ("fv/a", 4),
        ("", None),
        ("tags", 1),
        ("a.`b`", -1),
    ]
    payloads = [
        {
            "internal_reference": "A",
            "product_id": "1",
            "tags": "",
            "location": location,
            "quantity": quantity,
        }
        for location, quantity in lots
    ]
    data_dir = raw(
        api_records=make_landing_records(
            "stock", [*payloads, {**payloads[0], "tags": None, "location": "dropped"}]
        )
    )
    stock_df = inventory.stock_by_location(spark, data_dir).select(
        "location", "quantity"
    )
    assert_rows(
        stock_df,
        [("FV/A", 5.0), ("fv/a", 4.0), ("", 0.0), ("tags", 1.0), ("a.`b`", -1.0)],
    )


def make_sales_tables(*sales: tuple) -> dict[str, list[dict]]:
    """Build the order and order line tables from (day in June, SKU, quantity) tuples."""
    return {
        "erp_orders": [
            {"docnumber": str(day), "issueddate": str(june_date(day))}
            for day in {sale[0] for sale in sales}
        ],
        "erp_order_lines": [
            {"sale_order": str(day), "items_product_sku": sku, "items_quantity": units}
            for day, sku, units in sales
        ],
    }


def test_discrepancies_compare_latest_snapshot_per_tab_with_latest_api_snapshot(
    spark, raw
):
    lots = [
        {
            "internal_reference": "restocked",
            "location": "Fundo Verde/Stock",
            "quantity": 10,
        },
        {
            "internal_reference": "wax",
            "location": "Fundo Verde/Materias Primas y Envases",
            "quantity": 99,
        },
    ]
    latest_row = {
        **read("restocked", 30, "PT", fv_stock=10),
        "read_at": datetime(2025, 6, 30, 19),
    }
    data_dir = raw(
        stock_sheets=[
            read("restocked", 30, "PT", fv_stock=0),
            latest_row,
            read("wax", 29, fv_materias=5),
        ],
        api_records=make_landing_records("stock", lots, datetime(2025, 6, 29))
        + make_landing_records("stock", lots, datetime(2025, 6, 30)),
    )
    assert_rows(
        inventory.stock_sheet_discrepancies(spark, data_dir),
        [("wax", "FV/Materias Primas y Envases", 5, 99)],
    )


def test_days_of_cover_uses_28_day_window_ending_on_stock_date(spark, raw):
    sheet_rows = [
        read("A", 29, fv_materias=9, js_materias=1),
        read("A", 29, fv_materias=6),
        read("gone", 28),
    ]
    sheet_rows += [read("negative", 29, fv_materias=-2), read("returned", 29)]
    sales = make_sales_tables(
        (1, "A", 100),
        (2, "A", 5),
        (29, "A", -1),
        (30, "A", 100),
        (9, "negative", 1),
        (9, "returned", -1),
    )
    cover_df = inventory.stock_days_of_cover(
        spark, raw(stock_sheets=sheet_rows, **sales)
    )
    assert_rows(
        cover_df,
        [("A", 7, 4, 49.0), ("negative", -2, 1, 0.0), ("returned", 0, -1, None)],
    )


def test_lost_sales_equal_expected_minus_actual_sales_during_stockouts(spark, raw):
    levels = [
        ("A", 1, 5),
        ("A", 2, 5),
        ("A", 3, 5),
        ("A", 3, 0),
        ("A", 4, -1),
        ("A", 5, None),
    ]
    levels += [("B", 1, 0), ("C", 1, 1)]
    sales = make_sales_tables((1, "A", 6), (2, "A", -6), (3, "A", 1), (5, "A", 100))
    data_dir = raw(
        stock_sheets=[
            read(sku, day, "PT", fv_stock=level) for sku, day, level in levels
        ],
        **sales,
    )
    assert_rows(
        inventory.stockout_lost_sales(spark, data_dir),
        [("A", 2, 2, 6, 1, 5.0), ("B", 0, 1, 0, 0, None)],
    )


def test_store_stock_mismatch_flags_oversold_hidden_and_unmatched_variants(spark, raw):
    stock_by_variant = {
        "over": ("\xa0A", 1),
        "hidden": ("B", 0),
        "case": ("b", 1),
        "fine": ("B", 1),
        "uncounted": ("A", None),
    }
    active_fields = {"status": "active", "pulled_at": datetime(2025, 6, 30)}
    variants = [
        {
            "variant_id": variant_id,
            "variant_sku": sku,
            "variant_inventory_quantity": units,
            **active_fields,
        }
        for variant_id, (sku, units) in stock_by_variant.items()
    ]
    sheet_levels = [("A ", 2, 0), ("A", 2, 4), ("B", 2, 3), ("B", 1, 0), ("b", 1, 9)]
    data_dir = raw(
        store_variants=[
            *variants,
            *variants,
            {**active_fields, "variant_id": "draft", "status": "draft"},
        ],
        stock_sheets=[
            read(sku, day, "PT", fv_e_commerce=units)
            for sku, day, units in sheet_levels
        ],
    )
    issues = to_sorted_tuples(
        inventory.store_stock_mismatch(spark, data_dir),
        "variant_id",
        "sheet_quantity",
        "issue",
    )
    assert issues == [
        ("case", None, "not_in_sheet"),
        ("hidden", 3, "hidden_stock"),
        ("over", 0, "oversold"),
    ]


def test_sheet_history_supports_schema_evolution(spark, root):
    def append_snapshot(columns_ddl: str, *rows: tuple):
        snapshot_df = create_df(
            spark, f"read_at timestamp_ntz, sku string, {columns_ddl}", rows
        )
        return append_sheet_history(
            snapshot_df, root, drop=["name", "absent"], drop_suffixes=["_old"]
        )

    append_snapshot("idle double")
    for _ in range(2):
        append_snapshot(
            "Name string, north double, south double",
            (datetime(2025, 6, 1), "007", "x", 1, 2),
        )
        history_df = append_snapshot(
            "`E/1.a` double, NORTH double, north_old double",
            (datetime(2025, 6, 2), None, 3, 4, 5),
        )
    assert history_df.columns == ["sku", "idle", "north", "south", "E/1.a", "date"]
    assert_rows(
        history_df,
        [
            ("007", None, 1, 2, None, june_date(1)),
            (None, None, 4, None, 3, june_date(2)),
        ],
    )


def test_unknown_warehouse_column_is_logged_or_kept(spark, tmp_path, root, caplog):
    sheet_path = tmp_path / "sheet.csv"
    sheet_path.write_text(
        "SKU,Nombre,fv_materias,js_materias,Bodega 3\n007,Cera,1,2,3\n"
    )
    inventory.load_stock_sheet(
        spark, str(sheet_path), root, "ME-MP", datetime(2025, 6, 1)
    )
    assert any(message.endswith("not stored: Bodega 3") for message in caplog.messages)
    history_df = inventory.load_stock_sheet(
        spark,
        str(sheet_path),
        root,
        "ME-MP",
        datetime(2025, 6, 2),
        keep_new_columns=True,
    )
    assert_rows(
        history_df, [("007", 1, 2, None, june_date(1)), ("007", 1, 2, 3, june_date(2))]
    )
