"""Tests for the online order jobs, using small hand-computed cases. Malformed payloads are synthetic."""

import csv
import json
from datetime import date
from pathlib import Path

import pytest

from tests.support import assert_rows, make_landing_records, to_sorted_tuples
from trastienda import orders


def write_page(folder: Path, *lines: dict | str) -> str:
    folder.mkdir(parents=True)
    (folder / "page.json").write_text(
        "\n".join(line if isinstance(line, str) else json.dumps(line) for line in lines)
    )
    return str(folder)


def test_backfill_overwrites_history_and_deduplicates_orders(spark, tmp_path, root):
    notes = [
        {"name": "RUT", "value": "1-9"},
        {"name": "giro", "value": "a"},
        {"name": "giro", "value": "b"},
    ]
    order_with_notes = {
        "id": 2,
        "note_attributes": notes,
        "line_items": [{"sku": "A", "quantity": 2}],
        "shipping_lines": [],
    }
    orders.backfill_storefront_orders(
        spark, [write_page(tmp_path / "old", {"id": 9})], root
    )
    folders = [
        write_page(tmp_path / "1", {"id": 1}, order_with_notes, order_with_notes),
        write_page(tmp_path / "2", order_with_notes, {"id": 3}),
    ]
    history_df = orders.backfill_storefront_orders(spark, folders, root)
    expected = [(1, "", "", 0, "[]"), (2, "", "b", 2, "[{A, 2}]"), (3, "", "", 0, "[]")]
    assert (
        to_sorted_tuples(
            history_df,
            "order_id",
            "invoice_rut",
            "invoice_giro",
            "items_number",
            "cart",
        )
        == expected
    )
    assert all(
        file.read_text().startswith("order_id,") for file in Path(root).rglob("*.csv")
    )

    files_before = set(Path(root).rglob("*.csv"))
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        orders.backfill_storefront_orders(
            spark, [folders[0], write_page(tmp_path / "cut", '{"id": 4, "na')], root
        )
    assert set(Path(root).rglob("*.csv")) == files_before


def test_marketplace_orders_logs_and_skips_invalid_payloads(spark, raw, caplog):
    order_payloads = [
        {"id": 1, "shipping": {"id": 7}},
        {"id": 2, "shipping": {"id": 8}},
        {"id": 3},
        '{"id": 4',
    ]
    shipment_payloads = [
        {"id": 7, "status": "shipped"},
        {"id": 7, "destination": {"city": {"name": ""}}},
        {"error": "timeout"},
    ]
    data_dir = raw(
        api_records=[
            *make_landing_records("market_orders", order_payloads),
            *make_landing_records("shipments", shipment_payloads),
        ]
    )
    exported_df = orders.marketplace_orders(spark, data_dir)
    columns = "id", "shipping_id", "shipping_status", "shipping_destination_city_name"
    assert to_sorted_tuples(exported_df, *columns) == [
        (1, 7, None, ""),
        (2, None, None, None),
        (3, None, None, None),
    ]
    assert (
        "market_orders: skipped 1 unreadable" in caplog.text
        and "and 1 without an id" in caplog.text
    )


def test_delivery_percentiles_are_not_interpolated(spark, raw):
    delivery_times = [
        "02T01:00:00",
        "02T02:00:00",
        "02T02:00:00",
        "02T07:00:00",
        "01T00:00:00",
        "02 09:00:00",
        "32T00:00:00",
    ]
    histories = [
        {"shipped_at": "2025-01-02T00:00:00", "delivered_at": f"2025-01-{time}"}
        for time in delivery_times
    ]
    histories += [
        {"shipped_at": "2025-02-01T00:00:00"},
        {"delivered_at": "2025-03-01T00:00:00"},
    ]
    data_dir = raw(
        api_records=make_landing_records(
            "shipments", [{"id": n, "history": h} for n, h in enumerate(histories)]
        )
    )
    expected = [
        (date(2025, 1, 1), None, 7, 4, 3.0, 2.0, 7.0),
        (date(2025, 2, 1), None, 1, 0, None, None, None),
    ]
    assert_rows(orders.delivery_times(spark, data_dir), expected)


def test_sku_demand_counts_only_latest_version_of_each_order(spark, raw):
    items = [
        {"sku": sku, "quantity": units}
        for sku, units in [("A", 1), ("\xa0A", 2), ("a", None), (" ", 9)]
    ]
    market_order = {
        "date_created": "2025-01-31T23:00:00-03:00",
        "order_items": items[:1],
    }
    data_dir = raw(
        store_orders=2
        * [
            {"id": 1, "processed_at": "2025-01-01", "line_items": items},
            {"id": 2, "line_items": items},
        ],
        api_records=make_landing_records(
            "market_orders",
            [
                {"id": 1, **market_order},
                {"id": 2, **market_order},
                {"id": 2, **market_order, "status": "cancelled"},
            ],
        ),
    )
    january = date(2025, 1, 1)
    assert_rows(
        orders.online_sku_demand(spark, data_dir),
        [(january, "A", 3, 1), (january, "a", 0, 0)],
    )


def test_undeclared_shipment_fields_become_columns(spark, raw, root):
    shipment = {
        "id": 7,
        "box": {"Size": {"cm": 1.5}, "none": {}},
        "zip": "007",
        "ok": False,
        "tags": [],
        "gap": None,
    }
    records = make_landing_records(
        "shipments",
        [
            {"id": 7, "old": 1},
            shipment,
            {"id": 8, "Zip": ["a"]},
            {"error": "not found"},
        ],
    )
    records += make_landing_records(
        "market_orders", [{"id": 1, "shipping": {"id": 7}}, {"id": 2}]
    )
    assert_rows(
        orders.marketplace_shipping_fields(spark, raw(api_records=records), root),
        [
            (1, "shipping_id", None, 7, None),
            (1, "shipping_box.Size.cm", None, 1.5, None),
            (1, "shipping_zip", "007", None, None),
            (1, "shipping_ok", "false", None, None),
            (1, "shipping_tags", None, None, []),
        ],
    )
    exported_rows = [
        row
        for path in Path(root).rglob("*.csv")
        for row in csv.DictReader(path.read_text().splitlines())
    ]
    actual = sorted(
        (row["id"], row["shipping_box.Size.cm"], row["shipping_Zip"])
        for row in exported_rows
    )
    assert actual == [("1", "1.5", ""), ("2", "", "")]
