"""Repeat-purchase scoring and customer segmentation based on order history."""

from datetime import date, timedelta

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.customers.purchases import AS_OF, read_dated_orders
from trastienda.functions.money import money_total
from trastienda.models.logistic import fit_probability
from trastienda.sources.scratch import materialize, materialize_with_aggregates

SCORING_DATE = date(2025, 1, 1)
HORIZON_DAYS = 181
CLUSTERING_DATE = AS_OF.date()


def _build_order_features(
    orders: DataFrame, cutoffs: list[date], horizon_days: int
) -> DataFrame:
    """Build point-in-time features per customer and cutoff, labelled by whether they reordered within the horizon."""
    days_ago = F.date_diff("cutoff", F.col("date_add").cast("date"))
    past_order_age = F.when(days_ago > 0, days_ago)
    return (
        orders.withColumn("cutoff", F.explode(F.lit(cutoffs)))
        .groupBy("id_customer", "cutoff")
        .agg(
            F.count(past_order_age).alias("past_orders"),
            F.min(past_order_age).alias("recency"),
            F.max(past_order_age).alias("tenure"),
            F.count_if(past_order_age <= 365).alias("last_year_orders"),
            F.avg(F.when(days_ago > 0, F.col("total_products"))).alias("ticket"),
            F.bool_or(days_ago.between(1 - horizon_days, 0)).alias("came_back"),
        )
        .filter(F.col("past_orders") > 0)
    )


def repeat_purchase_scores(
    spark: SparkSession,
    data_dir: str,
    as_of: date = SCORING_DATE,
    horizon_days: int = HORIZON_DAYS,
    training_periods: int = 2,
) -> DataFrame:
    """Score each customer's probability of reordering within the horizon, to identify churn risk.

    The model is trained on repeat purchases in each of the last `training_periods` horizons, using all
    customers and their full prior order history. More periods add training examples, but older ones.
    """
    orders = read_dated_orders(spark, data_dir).filter(
        F.col("date_add").cast("date") < as_of
    )
    cutoffs = [
        as_of - timedelta(days=horizon_days * period)
        for period in range(training_periods + 1)
    ]
    snapshots = materialize(_build_order_features(orders, cutoffs, horizon_days))
    features = [
        *map(F.log1p, ["past_orders", "recency", "tenure", "last_year_orders"]),
        F.col("recency") / 365,
        F.log1p(F.greatest("ticket", F.lit(0))),
    ]
    score = fit_probability(
        snapshots.filter(F.col("cutoff") < as_of), features, F.col("came_back")
    )
    return snapshots.filter(F.col("cutoff") == as_of).select(
        "id_customer", "past_orders", score.alias("score")
    )


def customer_clusters(
    spark: SparkSession, data_dir: str, as_of: date = CLUSTERING_DATE, clusters: int = 5
) -> DataFrame:
    """Cluster customers with k-means on log-transformed, standardised recency, frequency and spend (RFM).

    Clusters are numbered in ascending order of spend.
    """
    order_date = F.col("date_add").cast("date")
    rfm_metrics = {
        "recency_days": F.date_diff(F.lit(as_of), F.max(order_date)),
        "num_orders": F.count("*"),
        "spend": money_total("total_products"),
    }
    log_features = [F.log1p(F.greatest(name, F.lit(0))) for name in rfm_metrics]
    orders = read_dated_orders(spark, data_dir).filter(order_date < as_of)
    customers, stats = materialize_with_aggregates(
        orders.groupBy("id_customer").agg(
            *(metric.alias(name) for name, metric in rfm_metrics.items())
        ),
        customers=F.count("*"),
        means=F.array(*map(F.avg, log_features)),
        deviations=F.array(*map(F.stddev_pop, log_features)),
    )
    if not stats["customers"]:
        return customers.withColumn("cluster", F.lit(0))

    feature_stats = zip(log_features, stats["means"], stats["deviations"])
    scaled_features = [
        (value - mean) / stddev if stddev else F.lit(0.0)
        for value, mean, stddev in feature_stats
    ]
    features_df = customers.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    # The block solver fails when there are fewer distinct points than clusters.
    model = KMeans(k=clusters, seed=1, maxIter=40, tol=1e-2, solver="row").fit(
        features_df
    )
    centroid_spend = [centroid[-1] for centroid in model.clusterCenters()]
    clusters_by_spend = sorted(
        range(len(centroid_spend)), key=centroid_spend.__getitem__
    )
    cluster = (
        F.array_position(F.lit(clusters_by_spend), F.col("prediction")) - 1
    ).cast("int")
    return model.transform(features_df).select(
        *customers.columns, cluster.alias("cluster")
    )
