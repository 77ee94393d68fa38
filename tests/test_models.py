"""Tests for model accuracy on held-out data and model behaviour on small and edge-case inputs."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import islice

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    assert_rows,
    create_df,
    make_landing_records,
    run_sql,
    get_sample_dir,
    collect_task_events,
    to_sorted_tuples,
)
from trastienda import models
from trastienda.catalog.sql import ERP_PRODUCT_ATTRIBUTES_SQL
from trastienda.customers.sql import DATED_ORDERS
from trastienda.inventory.sql import MAIN_LEVELS
from trastienda.models.categories import predict_categories
from trastienda.models.recommendations import SHOP_WEIGHT, recommend
from trastienda.sales.sql import SKU_SALES

# Reference SQL for each job's output columns that do not depend on the fitted model.
FEATURE_SQL_BY_JOB = {
    models.repeat_purchase_scores: f"""
        SELECT id_customer, count(*) AS past_orders FROM {DATED_ORDERS} WHERE date_add < '2025-01-01' GROUP BY ALL""",
    models.customer_clusters: f"""
        SELECT id_customer, DATE '2025-07-01' - CAST(max(date_add) AS DATE) AS recency_days, count(*) AS num_orders,
               coalesce(sum(total_products), 0) AS spend
        FROM {DATED_ORDERS} WHERE date_add < '2025-07-01' GROUP BY ALL""",
    models.stockout_risk: f"SELECT sku, level AS on_hand FROM {MAIN_LEVELS} WHERE day = '2025-06-23' AND level > 0",
    models.product_category_model: f"SELECT id, category FROM ({ERP_PRODUCT_ATTRIBUTES_SQL})",
}


@pytest.fixture
def sample() -> str:
    return get_sample_dir("sf0.1")


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.mark.parametrize("job", FEATURE_SQL_BY_JOB, ids=lambda job: job.__name__)
def test_model_rows_and_features_match_reference_sql(spark, job):
    data_dir = get_sample_dir("sf0.01")
    expected = run_sql(FEATURE_SQL_BY_JOB[job], data_dir)
    assert_rows(
        job(spark, data_dir).select(expected.column_names), to_sorted_tuples(expected)
    )


def test_forecast_beats_naive_baseline(spark, sample):
    weekly_sql = f"""SELECT sku, CAST(date_trunc('week', day) AS DATE) AS week, coalesce(sum(items_quantity), 0) AS units
                 FROM {SKU_SALES} GROUP BY ALL"""
    units_sold = defaultdict(
        float,
        {
            (sku, week): units
            for sku, week, units in to_sorted_tuples(run_sql(weekly_sql, sample))
        },
    )
    forecast = to_sorted_tuples(models.demand_forecast(spark, sample))
    assert len(forecast) == 4 * len(
        {sku for sku, week in units_sold if week < date(2025, 6, 2)}
    )
    actual, naive, predicted = np.array(
        [
            (units_sold[sku, week], units_sold[sku, date(2025, 5, 26)], units)
            for sku, week, units in forecast
        ]
    ).T
    assert predicted.min() >= 0 and predicted.sum() == pytest.approx(
        actual.sum(), rel=0.2
    )
    assert np.abs(predicted - actual).sum() <= 0.95 * np.abs(naive - actual).sum()


def test_forecast_tracks_steady_and_discontinued_skus(spark, raw):
    def make_weekly_sales(sku: str, weeks_ago: range) -> list[dict]:
        days = (date(2025, 6, 1) - timedelta(weeks=week) for week in weeks_ago)
        return [
            {"items_product_sku": sku, "issueddate": str(day), "items_quantity": 10.0}
            for day in days
        ]

    data_dir = raw(
        legacy_lines=2 * make_weekly_sales("steady", range(100))
        + make_weekly_sales("discontinued", range(20, 100))
    )
    forecast = dict(
        to_sorted_tuples(
            models.demand_forecast(spark, data_dir), "sku", "forecast_units"
        )
    )
    assert forecast == pytest.approx({"steady": 10, "discontinued": 0}, abs=0.1)


def test_forecast_ignores_sales_after_cutoff_and_stays_finite(spark, raw):
    past_sales = [
        ("returned", "2025-06-01", -5.0),
        ("blank", "2025-06-01", None),
        ("odd", "2025-06-01", float("nan")),
    ]
    excluded_sales = [
        ("blank", "2025-06-02", 100.0),
        ("launched", "2025-06-02", 1.0),
        (None, "2025-06-01", 1.0),
    ]
    lines = [
        {"items_product_sku": sku, "issueddate": day, "items_quantity": units}
        for sku, day, units in past_sales + excluded_sales
    ]
    forecast_df = models.demand_forecast(spark, raw(legacy_lines=lines), weeks=1)
    assert_rows(forecast_df, [(sku, date(2025, 6, 2), 0.0) for sku, _, _ in past_sales])


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_repeat_purchase_scores_meet_auc_and_calibration_thresholds(spark, scale):
    scores = models.repeat_purchase_scores(spark, get_sample_dir(scale)).toPandas()
    holdout_orders = run_sql(
        f"SELECT id_customer FROM {DATED_ORDERS} WHERE date_add >= '2025-01-01'",
        get_sample_dir(scale),
    )
    repurchased = scores.id_customer.isin(holdout_orders["id_customer"].to_pylist())
    assert area_under_curve(scores.score, repurchased) >= 0.75
    assert (
        scores.score.between(0, 1).all()
        and abs(scores.score.mean() - repurchased.mean()) <= 0.15
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_stockout_risk_meets_auc_threshold(spark, scale):
    risks = models.stockout_risk(spark, get_sample_dir(scale)).toPandas()
    stockouts = run_sql(
        f"SELECT sku FROM {MAIN_LEVELS} WHERE day > '2025-06-23' AND level <= 0",
        get_sample_dir(scale),
    )
    assert (
        area_under_curve(risks.risk, risks.sku.isin(stockouts["sku"].to_pylist()))
        >= 0.75
    )


def test_repeat_buyers_score_above_one_time_buyers(spark, raw):
    repeat_purchases = [
        (n, datetime(2023, 1, 1) + timedelta(days=n + 40 * i))
        for n in range(20)
        for i in range(22)
    ]
    one_time_purchases = [
        (n, datetime(2023, 1, 1) + timedelta(days=9 * n)) for n in range(20, 60)
    ]
    orders = [
        (n, *purchase, 1, Decimal(10) if n % 5 else None)
        for n, purchase in enumerate(repeat_purchases + one_time_purchases)
    ]
    scores = models.repeat_purchase_scores(
        spark, raw(shop_orders=[*orders, (-1, 99, None, 1, None)])
    ).toPandas()
    assert (
        len(scores) == 60 and ((scores.score > 0.5) == (scores.id_customer < 20)).all()
    )


def test_low_stock_skus_have_higher_stockout_risk(spark, raw):
    def get_stock_level(sku: int, days_ago: int) -> int:
        return (sku + days_ago) % 40

    sheet_rows = [
        {
            "sku": str(sku),
            "tab": "PT",
            "read_at": datetime(2025, 6, 23) - timedelta(days=days_ago),
            "fv_stock": stock,
        }
        for sku in range(1, 40)
        for days_ago in range(30)
        for stock in (get_stock_level(sku, days_ago), None)
    ]
    risks = models.stockout_risk(spark, raw(stock_sheets=sheet_rows)).toPandas()
    assert area_under_curve(risks.risk, risks.on_hand <= 7) >= 0.95


def test_customer_clusters_recover_synthetic_segments_ordered_by_spend(spark, raw):
    segment_profiles = [
        (1500, 1, None),
        (10, 1, 50),
        (900, 4, 200),
        (60, 6, 2_000),
        (2, 30, 9_000),
    ]
    orders = [
        (
            100 * segment + n,
            datetime(2025, 6, 30) - timedelta(days=days_ago + n % 2),
            1,
            amount and Decimal(amount + n),
        )
        for segment, (days_ago, num_orders, amount) in enumerate(segment_profiles)
        for n in range(12)
        for _ in range(num_orders)
    ]
    result = models.customer_clusters(
        spark, raw(shop_orders=[(n, *order) for n, order in enumerate(orders)])
    )
    assert all(
        customer // 100 == cluster
        for customer, cluster in to_sorted_tuples(result, "id_customer", "cluster")
    )


def test_models_return_results_with_insufficient_training_data(spark, raw):
    data_dir = raw(
        shop_orders=[
            (1, 1, datetime(2024, 12, 31), 1, None),
            (2, 2, datetime(2025, 1, 1), 1, Decimal(-5)),
        ],
        stock_sheets=[
            {
                "sku": sku,
                "tab": "PT",
                "read_at": datetime(2025, 6, day),
                "fv_stock": stock,
            }
            for sku, day, stock in [
                ("A", 23, 4),
                ("A", 23, 3),
                ("A", 24, 0),
                ("B", 23, 0),
                (None, 23, 1),
            ]
        ],
    )
    assert to_sorted_tuples(models.repeat_purchase_scores(spark, data_dir)) == [
        (1, 1, 0.5)
    ]
    assert to_sorted_tuples(models.stockout_risk(spark, data_dir)) == [("A", 3, 0.5)]
    assert sorted(
        to_sorted_tuples(models.customer_clusters(spark, data_dir), "cluster")
    ) == [(0,), (1,)]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_customer_clusters_have_low_within_cluster_variance(spark, scale):
    result = models.customer_clusters(spark, get_sample_dir(scale)).toPandas()
    features = np.log1p(
        result[["recency_days", "num_orders", "spend"]].astype(float).clip(lower=0)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(result.cluster).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (
        squared_distances[result.index, result.cluster].sum()
        <= 0.45 * (features**2).to_numpy().sum()
    )
    assert (squared_distances.argmin(axis=1) == result.cluster).mean() >= 0.9


def test_recommendations_beat_popularity_baseline(spark, sample):
    purchases_sql = f"""SELECT DISTINCT id_customer, product_name, date_add < '2025-01-01' AS is_past
                    FROM {DATED_ORDERS} JOIN shop_carts USING (id_order) WHERE product_name IS NOT NULL"""
    rows = to_sorted_tuples(run_sql(purchases_sql, sample))
    train, holdout = (
        {row[:2] for row in rows if row[2] == is_past} for is_past in (True, False)
    )
    buyer_counts = Counter(product for _, product in train)
    ranked_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        (customer, product)
        for customer in {customer for customer, _ in train}
        for product in islice(
            (
                product
                for product in ranked_products
                if (customer, product) not in train
            ),
            10,
        )
    }
    recommended = set(
        to_sorted_tuples(
            models.product_recommendations(spark, sample), "id_customer", "product_name"
        )
    )
    assert len(recommended) == len(baseline) and not recommended & train
    assert len(recommended & holdout) > len(baseline & holdout)


def test_recommendations_match_brute_force_scoring(spark, as_on_a_cluster):
    rng = random.Random(10)
    categories = {f"p{n:02}": [None, "X", "Y", "Y"][n % 4] for n in range(90)}
    weights = [1 / rank for rank in range(1, 91)]
    purchased = {
        n: set(rng.choices(list(categories), weights, k=rng.choice([1, 5, 200])))
        for n in range(40)
    }
    buyer_counts = Counter(
        product for products in purchased.values() for product in products
    )

    def score(products: set[str], product: str) -> float:
        same_category = [
            other for other in buyer_counts if categories[other] == categories[product]
        ]
        category_score = (
            len(products.intersection(same_category))
            * buyer_counts[product]
            / sum(buyer_counts[other] for other in same_category)
        )
        return max(
            category_score,
            (len(products) + SHOP_WEIGHT)
            * buyer_counts[product]
            / buyer_counts.total(),
        )

    expected = [
        (customer, *ranked)
        for customer, products in purchased.items()
        for ranked in enumerate(
            sorted(
                set(buyer_counts) - products, key=lambda p: (-score(products, p), p)
            )[:10],
            1,
        )
    ]
    rows = [
        (customer, product, categories[product])
        for customer, products in purchased.items()
        for product in products
    ]
    purchases_df = create_df(
        spark, "id_customer int, product_name string, category_name string", rows
    )
    assert_rows(recommend(purchases_df, 10), expected)


def test_candidates_per_task_are_bounded_with_few_shuffle_partitions(
    spark, configure, monkeypatch, tmp_path
):
    configure({"spark.sql.shuffle.partitions": "2"})
    monkeypatch.setitem(vars(models.recommendations), "CANDIDATES_PER_TASK", 20_000)
    # 30 customers each bought one of 12 products in each of 1,000 categories, giving about 360,000 candidates.
    rows = [
        (customer, f"{category}/{customer % 12}", str(category))
        for customer in range(30)
        for category in range(1000)
    ]
    purchases_df = create_df(
        spark, "id_customer int, product_name string, category_name string", rows
    )

    def run_recommendations() -> None:
        assert len(recommend(purchases_df, 10).toArrow()) == 30 * 10

    tasks = collect_task_events(spark, tmp_path / "log", run_recommendations)
    assert (
        max(
            task["Task Metrics"]["Shuffle Read Metrics"]["Total Records Read"]
            for task in tasks
        )
        < 60_000
    )


def test_recommends_all_unpurchased_products_when_fewer_than_limit(spark, raw):
    carts = {1: "abc", 2: "a", 3: ["d", None], 4: "z"}
    data_dir = raw(
        shop_orders=[
            (n, n, datetime(2025 if n == 4 else 2024, 1, 1), 1, None) for n in carts
        ],
        shop_carts=2
        * [
            (n, name, None if name == "a" else "X")
            for n, names in carts.items()
            for name in names
        ],
    )
    recommendations_df = models.product_recommendations(spark, data_dir)
    expected = {1: "d", 2: "bcd", 3: "abc"}
    assert_rows(
        recommendations_df,
        [
            (n, *ranked)
            for n, names in expected.items()
            for ranked in enumerate(names, 1)
        ],
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_category_model_meets_accuracy_threshold(spark, scale):
    result = models.product_category_model(spark, get_sample_dir(scale)).toPandas()
    labelled = result.dropna(subset="category")
    assert result.predicted_category.isin(labelled.category).all()
    assert (labelled.predicted_category == labelled.category).mean() >= 0.7


def test_category_prediction_has_no_label_leakage(spark):
    def predict(*rows: tuple) -> list[str | None]:
        products_df = create_df(
            spark,
            "id int, name string, category string",
            [(n, *row) for n, row in enumerate(rows)],
        )
        return [
            predicted
            for _, _, predicted in to_sorted_tuples(predict_categories(products_df))
        ]

    other_products = [
        ("Vela roja", "Velas"),
        ("VELA azul", "Moldes"),
        ("Crema", "Cremas"),
        (None, "Cremas"),
        ("", None),
    ]
    assert (
        len(
            {
                predict(("Vela única", label), *other_products)[0]
                for label in ("Velas", "Moldes", "Propia", None)
            }
        )
        == 1
    )
    assert predict(("Vela", "Velas"), (None, None)) == [None, "Velas"]


def test_post_suggestions_rank_mentioned_product_first(spark, raw):
    active_products = [
        ("1", "Cera de Soya", "active"),
        ("1", "Cera de Soya", "active"),
        ("2", "Aceite de Coco", "active"),
    ]
    variants = [
        {
            "variant_id": str(n),
            "id": product_id,
            "title": title,
            "status": status,
            "pulled_at": datetime(2025, 1, 1),
        }
        for n, (product_id, title, status) in enumerate(
            [*active_products, ("3", "Cera de Soya", "archived")]
        )
    ]
    titles = ["Cómo usar cera de soya", "Guía del aceite de coco", None]
    posts = make_landing_records(
        "posts",
        [{"id": n, "blog_id": 1, "title": title} for n, title in enumerate(titles)],
    )
    data_dir = raw(
        store_variants=variants,
        api_records=posts + make_landing_records("blogs", [{"id": 1}]),
    )
    suggestions = to_sorted_tuples(
        models.post_product_suggestions(spark, data_dir),
        "post_id",
        "suggestion_rank",
        "product_id",
    )
    assert (
        suggestions[:4] == [(0, 1, "1"), (0, 2, "2"), (1, 1, "2"), (1, 2, "1")]
        and len(suggestions) == 6
    )


def test_post_suggestions_keep_best_matching_variant_per_product(spark, raw):
    product_fields = {
        "id": "1",
        "title": "Esencia",
        "status": "active",
        "pulled_at": datetime(2025, 1, 1),
    }
    variants = [
        {"variant_id": scent, "variant_title": scent, **product_fields}
        for scent in ("Canela", "Lavanda", "Rosa")
    ]
    records = make_landing_records(
        "posts", [{"id": 1, "blog_id": 1, "title": "Lavanda"}]
    ) + make_landing_records("blogs", [{"id": 1}])
    suggestions_df = models.post_product_suggestions(
        spark, raw(store_variants=variants, api_records=records)
    )
    assert to_sorted_tuples(suggestions_df, "variant_id") == [("Lavanda",)]
