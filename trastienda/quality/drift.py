"""Schema drift detection for the JSON feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.operators.keyed import join_skewed
from trastienda.operators.leaves import explode_leaves
from trastienda.sources.feeds import with_parsed_payload
from trastienda.sources.raw import read_raw
from trastienda.sources.scratch import materialize


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed field's frequency and first and last occurrence, to detect added or removed fields.

    Payloads with the same schema have the same field paths, so only one sample per schema is exploded.
    """
    records = read_raw(spark, data_dir, "api_records", spread=True)
    documents = with_parsed_payload(records).filter(F.col("document").isNotNull())
    schema_samples = materialize(
        documents.groupBy(
            "feed", F.sha2(F.schema_of_variant("document"), 256).alias("shape")
        ).agg(
            F.count("*").alias("records"),
            F.min("pulled_at").alias("first_seen"),
            F.max("pulled_at").alias("last_seen"),
            F.any_value("document").alias("value"),
        )
    )
    field_stats = (
        explode_leaves(schema_samples)
        .drop("value")
        .distinct()
        .groupBy("feed", "path")
        .agg(
            F.sum("records").alias("records"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    feed_counts = schema_samples.groupBy("feed").agg(
        F.sum("records").alias("feed_records")
    )
    share = F.col("records") / F.col("feed_records")
    return join_skewed(field_stats, feed_counts, "feed", "inner").select(
        "feed", "path", "records", share.alias("share"), "first_seen", "last_seen"
    )
