"""Tests for the customer jobs, using small inputs with hand-computed results. All personal data is synthetic."""

import ast
import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pytest

from tests.support import (
    assert_rows,
    make_landing_records,
    run_sql,
    get_sample_dir,
    to_sorted_tuples,
)
from trastienda import customers
from trastienda.customers.purchases import INTERNAL_EMAIL

START = datetime(2025, 6, 1)
EVENING = datetime(2025, 6, 1, 23)
NIGHT = datetime(2025, 6, 2, 1)
LAST = datetime(2025, 6, 4, 0, 59)


def write_one_order_per_customer(raw, amounts: list) -> str:
    return raw(
        shop_customers=[{"id_customer": n} for n in range(len(amounts))],
        shop_orders=[
            (n, n, START, 1, None if amount is None else Decimal(amount))
            for n, amount in enumerate(amounts)
        ],
        shop_carts=[{"id_order": n} for n in range(len(amounts))],
    )


def test_ticket_and_gap_metrics_are_aggregated_over_cart_lines(spark, raw):
    data_dir = raw(
        shop_customers=[{"id_customer": 1}, {"id_customer": 2}],
        shop_orders=[
            (1, 1, START, 1, Decimal(100)),
            (2, 1, START + timedelta(days=10, hours=23), 1, Decimal(200)),
            (3, 2, None, 1, None),
        ],
        shop_carts=[{"id_order": n} for n in (1, 1, 1, 2, 3, 3)],
    )
    expected = [
        (1, 2, 125, 150, 250, 10 / 3, 0, 10),
        (2, 1, None, None, None, None, None, None),
    ]
    assert_rows(customers.customer_metrics(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("values", "high_monetary", "high_ticket"),
    [
        pytest.param(
            [10, 20, 90, None], [], [2], id="the best customer exceeds the share alone"
        ),
        pytest.param([10] * 10, [0, 1], list(range(10)), id="ties go to the lower id"),
        pytest.param([5, -10, -20], [2], [0], id="a negative total is its own cutoff"),
    ],
)
def test_value_tiers(spark, raw, as_on_a_cluster, values, high_monetary, high_ticket):
    tiers = customers.customer_value_tiers(
        spark, write_one_order_per_customer(raw, values)
    ).collect()
    assert (
        sorted(
            row.id_customer
            for row in tiers
            if row.monetary_classification == "high_monetary"
        )
        == high_monetary
    )
    assert (
        sorted(
            row.id_customer
            for row in tiers
            if row.ticket_classification == "high_ticket"
        )
        == high_ticket
    )


def test_pareto_cutoff_omits_share_exceeded_by_top_customer(spark, raw):
    cutoffs_df = customers.pareto_cutoff(
        spark, write_one_order_per_customer(raw, [50, 30, 20, None])
    )
    assert_rows(cutoffs_df, [(50, 0, 1, 50, 50), (80, 1, 2, 30, 80)])


def test_segments_exclude_only_exact_internal_email_and_omit_ids_from_export(
    spark, raw, root
):
    data_dir = raw(
        shop_customers=[
            (1, "A", "a", INTERNAL_EMAIL),
            (2, "B", "b", INTERNAL_EMAIL.upper()),
            (3, "C", "c", None),
        ],
        shop_orders=[
            *((n, n, START, 1, Decimal(5)) for n in (1, 2, 3, 4)),
            (5, 3, START, 0, Decimal(5)),
        ],
        shop_carts=[
            *((n, "Vela de soya", "VELAS") for n in (1, 4, 5)),
            (2, "BASE  DE Jabón", "JABONES"),
            (2, "Ácido Cítrico", None),
            (3, None, "Velas"),
        ],
    )
    segments_df = customers.customer_segments(
        spark, data_dir, root, as_of=START + timedelta(days=100)
    )
    assert to_sorted_tuples(segments_df, "id_customer", "labels", "last_purchase") == [
        (2, '["Bombas Efervecentes", "Jabones", "Productos Terminados"]', "6 meses"),
        (3, "[]", "6 meses"),
    ]
    headers = {file.read_text().splitlines()[0] for file in Path(root).rglob("*.csv")}
    assert headers == {",".join(segments_df.columns[1:])}


def _brute_force_profiles(data_dir: str) -> dict[str, dict]:
    records = run_sql(
        "FROM api_records WHERE feed = 'profiles' ORDER BY pulled_at, record_id",
        data_dir,
    )
    profiles = {}
    for payload in records["payload"].to_pylist():
        try:
            profile = json.loads(payload)
        except (TypeError, ValueError):
            continue
        if not isinstance(profile, dict) or profile.get("id") is None:
            continue
        attributes = profile.get("attributes")
        try:
            email = (
                ast.literal_eval(attributes)
                if isinstance(attributes, str)
                else attributes
            )["email"]
        except (SyntaxError, ValueError, TypeError, KeyError):
            email = None
        fields = {
            name: profile.get(name)
            for name in ("type", "id", "attributes", "relationships", "links")
        }
        profiles[profile["id"]] = {
            "email": email if isinstance(email, str) else "",
            **fields,
        }
    return profiles


@pytest.mark.parametrize("source", ["odd rows", "sample"])
def test_profile_dimension_matches_python_reference(spark, raw, source):
    attributes = [
        {"email": " Ana@Example.com"},
        {"email": 5, "properties": {"email": "inner@example.com"}},
        "{'phone': None, 'email': \"d'ana\\xa0@example.com\", 'vip': True}",
        "{'email': 'cut@example.com', 'properties': {}",
        "{'email': __import__('os').getcwd()}",
        *("", "[]", None, ["list"]),
    ]
    payloads = [
        {"id": str(n), "attributes": value, "links": {"self": "é"}}
        for n, value in enumerate(attributes)
    ]
    edge_case_records = make_landing_records(
        "profiles",
        [
            {"id": "0", "type": "old"},
            *payloads,
            {"type": "keyless"},
            '{"id": "0"',
            None,
        ],
    )
    data_dir = (
        raw(api_records=edge_case_records)
        if source == "odd rows"
        else get_sample_dir("sf0.1")
    )

    expected = _brute_force_profiles(data_dir)
    for row in customers.profile_dimension(spark, data_dir).collect():
        expected_row = expected.pop(row.id)
        decoded = {
            name: json.loads(row[name])
            for name, value in expected_row.items()
            if isinstance(value, dict | list)
        }
        assert {**row.asDict(), **decoded} == expected_row
    assert not expected


def test_identity_resolution_links_emails_transitively_by_phone(spark, raw):
    contacts = [
        ("C@example.com ", "+1 0000-0001"),
        ("b@example.com", "100000001"),
        ("b@example.com", "100000002"),
        ("d@example.com", "1234567"),
        ("e@example.com", "1234567"),
        (" ", "100000001"),
    ]
    data_dir = raw(
        store_orders=[
            {"id": n, "customer": {"email": e, "phone": phone}}
            for n, (e, phone) in enumerate(contacts)
        ],
        api_records=make_landing_records(
            "profiles",
            [
                {
                    "id": "p",
                    "attributes": "{'email': 'a@example.com', 'phone_number': '100000002'}",
                }
            ],
        ),
    )
    linked = [(f"{name}@example.com", "a@example.com", 3) for name in "abc"]
    singletons = [(f"{name}@example.com", f"{name}@example.com", 1) for name in "de"]
    assert_rows(customers.customer_identity(spark, data_dir), linked + singletons)


@pytest.fixture
def purchases(raw) -> str:
    """Write orders for customer 1: two with the same timestamp, one 2h later, one just under 48h after that, one undated."""
    order_times = {5: EVENING, 4: EVENING, 3: NIGHT, 2: LAST, 6: None}
    return raw(
        shop_customers=[
            {"id_customer": 1},
            {"id_customer": 2, "email": INTERNAL_EMAIL},
        ],
        shop_orders=[
            *(
                (order_id, 1, ordered_at, 1, Decimal(10))
                for order_id, ordered_at in order_times.items()
            ),
            (7, 1, LAST + timedelta(days=1), 0, None),
            (8, 1, LAST + timedelta(days=2), 1, None),
            (9, 2, START, 1, None),
            (10, 404, START, 1, None),
        ],
        shop_carts=[
            {"id_order": order_id} for order_id in (2, 3, 3, 4, 5, 6, 7, 9, 10, 404)
        ],
    )


def test_order_gaps_are_whole_days_between_eligible_orders(spark, purchases):
    assert_rows(
        customers.order_gaps(spark, purchases),
        [
            (4, 1, EVENING, 1, None, None, LAST),
            (5, 1, EVENING, 2, EVENING, 0, LAST),
            (3, 1, NIGHT, 3, EVENING, 0, LAST),
            (2, 1, LAST, 4, NIGHT, 1, LAST),
        ],
    )


@pytest.mark.parametrize(("seconds_over", "band"), [(0, "3 meses"), (1, "6 meses")])
def test_eligible_order_lines_include_customer_last_purchase(
    spark, purchases, seconds_over, band
):
    lines_df = customers.customer_order_lines(
        spark, purchases, LAST + timedelta(days=90, seconds=seconds_over)
    )
    expected = [(order_id, LAST, band) for order_id in (2, 3, 3, 4, 5, 6)]
    assert (
        to_sorted_tuples(lines_df, "id_order", "last_order_at", "last_purchase")
        == expected
    )


def test_cohort_retention_uses_calendar_months(spark, raw):
    orders = [
        (1, "2024-12-31", 1, 10),
        (1, "2025-01-01", 1, 5),
        (1, "2025-01-31", 1, 5),
        (2, "2024-11-01", 0, 99),
    ]
    orders += [
        (2, "2024-12-01", 1, 20),
        (2, "2025-03-01", 1, None),
        (3, "2025-01-15", 1, 7),
    ]
    rows = [
        (
            order_id,
            customer_id,
            datetime.fromisoformat(order_date),
            valid,
            amount and Decimal(amount),
        )
        for order_id, (customer_id, order_date, valid, amount) in enumerate(orders)
    ]
    december = date(2024, 12, 1)
    january = date(2025, 1, 1)
    assert_rows(
        customers.cohort_retention(
            spark, raw(shop_orders=[*rows, (99, 4, None, 1, Decimal(1))])
        ),
        [
            (december, 0, 2, 2, 1.0, 30),
            (december, 1, 2, 1, 0.5, 10),
            (december, 3, 2, 1, 0.5, 0),
            (january, 0, 1, 1, 1.0, 7),
        ],
    )


def test_campaign_audience_aggregates_accounts_by_normalized_email(spark, raw):
    profile_emails = {
        "a": " ANA@example.com",
        "b": "ana@example.com",
        "blank": "",
        "stranger": "eva@example.com",
    }
    account_emails = ["ana@example.com\xa0", "Ana@Example.com", "", "ana@example.com"]
    data_dir = raw(
        api_records=make_landing_records(
            "profiles",
            [
                {"id": profile_id, "attributes": {"email": profile_emails[profile_id]}}
                for profile_id in profile_emails
            ],
        ),
        shop_customers=[
            {"id_customer": customer_id, "email": email}
            for customer_id, email in enumerate(account_emails)
        ],
        shop_orders=[
            (0, 0, START, 1, None),
            (1, 1, None, 1, None),
            (2, 2, START, 1, None),
            (3, 3, LAST, 1, None),
        ],
        shop_carts=[
            (0, "Cera de soya", None),
            (0, "Cera de soya", None),
            (1, None, "CREMAS"),
            (2, None, None),
        ],
    )
    expected = [
        (profile_id, "ana@example.com", 2, 2, START, ["Cremas", "Velas"])
        for profile_id in "ab"
    ]
    assert_rows(customers.campaign_audience(spark, data_dir), expected)


def test_basket_pair_confidence_and_lift(spark, raw):
    baskets = ["Bab", "BBa", "Ba", "B", "ab", "a", "c", [None], "Ba"]
    data_dir = raw(
        shop_orders=[
            (order_id, 1, None, int(order_id < 8), None) for order_id in range(9)
        ],
        shop_carts=[
            (order_id, product, None)
            for order_id, products in enumerate(baskets)
            for product in products
        ],
    )
    assert_rows(
        customers.basket_pairs(spark, data_dir),
        [("B", "a", 3, 4, 5, 3 / 4, 3 * 7 / (4 * 5))],
    )
