"""Tests that the approximate jobs stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from datetime import datetime
from decimal import Decimal

import pytest

from tests.support import run_sql, get_sample_dir, to_sorted_tuples
from trastienda import customers, sales
from trastienda.functions.sql import parse_date_sql, month_start_sql
from trastienda.sales.sql import SKU_SALES

DATED_ORDERS = f"(SELECT *, {parse_date_sql('issueddate')} AS day FROM erp_orders WHERE day IS NOT NULL)"


@pytest.fixture(params=["odd rows", "sample"])
def data_dir(request, raw) -> str:
    if request.param == "sample":
        return get_sample_dir("sf0.1")
    orders = [
        {
            "salesinvoiceid": str(n),
            "docnumber": str(n // 2),
            "customer_customerid": [None, "", "1", "1", str(n)][n % 5],
            "issueddate": ["2024-12-31", "2025-01-29 10:00:00", "20250130", "False"][
                n % 4
            ],
            "sales_channel": [None, "", "Tienda"][n % 3],
            "total_total": Decimal(n - 50) if n % 7 else None,
            "booked_at": datetime(2025, 2, 1),
        }
        for n in range(420)
    ]
    lines = [
        {
            "sale_order": str(n % 300),
            "items_product_sku": [None, "", "A", str(n)][n % 4],
        }
        for n in range(4000)
    ]
    return raw(erp_orders=orders, erp_order_lines=lines)


def assert_buyer_counts_close(estimated_df, exact_sql: str, data_dir: str) -> None:
    estimates = {row[:3]: row[3] for row in to_sorted_tuples(estimated_df)}
    exact_counts = {
        row[:3]: row[3] for row in to_sorted_tuples(run_sql(exact_sql, data_dir))
    }
    assert estimates.keys() == exact_counts.keys()
    assert all(
        abs(estimates[key] - buyers) <= max(2, 0.05 * buyers)
        for key, buyers in exact_counts.items()
    )


def test_approx_sku_buyers(spark, data_dir):
    exact_sql = f"""
        SELECT sku, period, count(*) AS lines, count(DISTINCT customer_customerid) AS buyers
        FROM (SELECT *, unnest([strftime(day, '%Y'), 'all']) AS period FROM {SKU_SALES})
        WHERE customer_customerid IS NOT NULL GROUP BY ALL"""
    assert_buyer_counts_close(
        sales.approx_sku_buyers(spark, data_dir), exact_sql, data_dir
    )


def test_approx_rolling_buyers(spark, data_dir):
    exact_sql = f"""
        SELECT DISTINCT sales_channel, day, count(*) OVER recent AS orders,
               count(DISTINCT customer_customerid) OVER recent AS buyers
        FROM {DATED_ORDERS} WHERE customer_customerid IS NOT NULL
        WINDOW recent AS (PARTITION BY sales_channel ORDER BY day RANGE INTERVAL 29 DAYS PRECEDING)"""
    assert_buyer_counts_close(
        sales.approx_rolling_buyers(spark, data_dir), exact_sql, data_dir
    )


def test_approx_ticket_quantiles(spark, data_dir):
    exact_sql = f"""
        SELECT {month_start_sql("day")} AS month, sales_channel, list(total_total ORDER BY total_total) AS totals
        FROM {DATED_ORDERS} WHERE total_total IS NOT NULL GROUP BY ALL"""
    groups = {
        (month, channel): totals
        for month, channel, totals in to_sorted_tuples(run_sql(exact_sql, data_dir))
    }
    for month, channel, count, *estimates in to_sorted_tuples(
        sales.approx_ticket_quantiles(spark, data_dir)
    ):
        totals = groups.pop((month, channel))
        assert count == len(totals) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in totals
            assert bisect_left(totals, estimate) <= (quantile + 0.005) * count + 1
            assert bisect_right(totals, estimate) >= (quantile - 0.005) * count - 1
    assert not groups


def test_approx_heavy_skus(spark, data_dir, as_on_a_cluster):
    exact_sql = "SELECT items_product_sku AS sku, count(*) FROM erp_order_lines WHERE sku IS NOT NULL GROUP BY ALL"
    counts = dict(to_sorted_tuples(run_sql(exact_sql, data_dir)))
    total = sum(counts.values())
    heavy_hitters = to_sorted_tuples(sales.approx_heavy_skus(spark, data_dir))
    assert {sku for sku, count in counts.items() if count >= 0.002 * total} <= {
        sku for sku, _, _ in heavy_hitters
    }
    for sku, estimate, line_count in heavy_hitters:
        assert line_count == total and counts[sku] >= 0.001 * total >= abs(
            estimate - counts[sku]
        )


@pytest.mark.parametrize(
    "values",
    [
        pytest.param([10**6 // n for n in range(50, 900)], id="long tail"),
        pytest.param([1, 0, -5, *range(10**9, 10**9 + 500)], id="all in one bin"),
        pytest.param([7] * 100, id="all equal"),
        pytest.param([1000, 1, 2], id="one giant"),
    ],
)
def test_approx_pareto_tiers(spark, raw, values):
    data_dir = raw(
        shop_customers=[{"id_customer": n} for n in range(len(values))],
        shop_orders=[(n, n, None, 1, Decimal(value)) for n, value in enumerate(values)],
        shop_carts=[{"id_order": n} for n in range(len(values))],
    )
    positive_values = [value for value in values if value > 0]
    tiers = sorted(
        to_sorted_tuples(
            customers.approx_pareto_tiers(spark, data_dir),
            "monetary",
            "monetary_classification",
        )
    )
    assert [value for value, _ in tiers] == sorted(positive_values)
    assert [tier for _, tier in tiers] == sorted(
        (tier for _, tier in tiers), reverse=True
    )
    for value, tier in tiers:
        if sum(other for other in positive_values if other >= value) <= 0.19 * sum(
            positive_values
        ):
            assert tier == "high_monetary"
        if sum(other for other in positive_values if other > value) >= 0.21 * sum(
            positive_values
        ):
            assert tier == "low_monetary"


def test_approx_heavy_skus_sizes_sketch_for_min_share_or_raises(spark, raw):
    data_dir = raw(
        erp_order_lines=[{"items_product_sku": str(n)} for n in range(30_000)]
    )
    assert (
        sales.approx_heavy_skus(spark, data_dir, min_share=1 / 40_000).count() == 30_000
    )
    with pytest.raises(ValueError, match="shares below"):
        sales.approx_heavy_skus(spark, data_dir, min_share=1e-9)
