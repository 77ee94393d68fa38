"""Tests for the data quality jobs, using small hand-computed cases. Malformed payloads are synthetic."""

from datetime import date, datetime

from tests.support import assert_rows, make_landing_records, to_sorted_tuples
from trastienda import quality
from trastienda.quality.landing import QUARANTINE, landing_tables


def test_every_record_is_stored_or_quarantined_exactly_once(spark, raw, root):
    data_dir = raw(
        api_records=[
            *make_landing_records(
                "tags",
                [
                    {"id": 1},
                    {"id": 1},
                    '{"id": 1, "id": 2}',
                    {"ID": 1},
                    {"id": None},
                    '{"id": 1} x',
                ],
            ),
            *make_landing_records("balances", [{"account": "1"}, {"id": 1}, None]),
            *make_landing_records(
                "quarantine", [{"id": "a feed that is not declared"}, "[]"]
            ),
        ]
    )
    for _ in range(2):
        summary_df = quality.landing_validation(spark, data_dir, root)
        assert_rows(
            summary_df,
            [
                ("tags", 6, 3, 1, 2),
                ("balances", 3, 1, 1, 1),
                ("quarantine", 2, 1, 1, 0),
            ],
        )
    tables = landing_tables(spark, root)
    assert to_sorted_tuples(tables["tags"].read(), "id") == [(1,), (1,), (2,)]
    assert ('{"id": 1} x', "unreadable") in to_sorted_tuples(
        tables[QUARANTINE].read(), "payload", "reason"
    )


def test_field_drift_counts_nested_fields_once_per_record(spark, raw):
    payloads = [
        {
            "a.b": 1,
            "a": {"b": 2, "null": None, "empty": {}},
            "list": [{"closed": 1}],
            "text": '{"closed": 1}',
        },
        {"a": {"b": {"c": {"d": {"E": False}}}}, "list": []},
        {},
        {},
        "[1]",
    ]
    drift_df = quality.payload_field_drift(
        spark, raw(api_records=make_landing_records("any", payloads))
    )
    expected = [
        ("a.b", 1, 0.25),
        ("a.b.c.d.E", 1, 0.25),
        ("list", 2, 0.5),
        ("text", 1, 0.25),
    ]
    assert to_sorted_tuples(drift_df, "path", "records", "share") == expected


def test_high_water_marks_include_empty_datasets(spark, raw):
    issued_dates = ["2023-01-01", "20230104", "20230104", None]
    data_dir = raw(
        legacy_lines=[
            {"salesinvoiceid": "1", "issueddate": day} for day in issued_dates
        ],
        erp_orders=[{"salesinvoiceid": "1", "issueddate": "False"}],
        stock_sheets=[{"tab": "pt", "read_at": datetime(2025, 1, 1)}],
    )
    assert_rows(
        quality.load_high_water_marks(spark, data_dir),
        [
            ("legacy", 4, 1, date(2023, 1, 1), date(2023, 1, 4), date(2023, 1, 5), 2),
            ("erp", 1, 1, None, None, None, 0),
            *((tab, 0, 0, None, None, None, 0) for tab in ("PT", "ME-MP")),
        ],
    )


def test_sku_audit_normalizes_only_whitespace_and_ascii_case(spark, raw):
    data_dir = raw(
        erp_products=[
            {"id": n, "code": code}
            for n, code in enumerate(["A1", "a1\xa0", "ñ", " ", None])
        ],
        erp_order_lines=[
            {"sale_order": "1", "items_product_sku": sku} for sku in ("A1", "A1", "Ñ")
        ],
    )
    audit_df = quality.sku_coverage_audit(spark, data_dir).drop("in_store", "in_stock")
    assert_rows(
        audit_df,
        [("A1", True, True, 2, 2), ("ñ", True, False, 1, 1), ("Ñ", False, True, 0, 1)],
    )
