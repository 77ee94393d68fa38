"""Audit changes to the storefront catalog and blog between consecutive pulls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.catalog import posts
from trastienda.catalog.variants import (
    TRACKED_COLUMNS,
    clean_markup,
    deduplicate_markup,
    prepare_variant_snapshots,
    with_clean_description,
)
from trastienda.functions.text import blank_nulls
from trastienda.operators.changes import (
    count_changes_per_pull,
    with_previous_values,
    with_table_sizes,
)
from trastienda.operators.keyed import join_skewed
from trastienda.sources.feeds import parse_feed, typed_feed_columns
from trastienda.sources.raw import read_raw
from trastienda.sources.scratch import stage

OUTCOMES = ("inserted", "updated", "unchanged")


def catalog_sync_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inserted, updated, unchanged and absent variants per pull."""
    variants = read_raw(spark, data_dir, "store_variants")
    variants = with_clean_description(
        prepare_variant_snapshots(variants),
        clean_markup(deduplicate_markup(variants)),
        "text_key",
    )
    pull_counts = with_table_sizes(
        count_changes_per_pull(variants, ["variant_id"], TRACKED_COLUMNS)
    )
    incoming = sum(map(F.col, OUTCOMES)).alias("incoming")
    absent = (F.col("rows_after") - incoming).alias("absent")
    return pull_counts.select(
        "pulled_at", "rows_before", incoming, *OUTCOMES, absent, "rows_after"
    )


def blog_sync_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inserted, updated, unchanged and skipped posts per pull, plus records rejected for having no valid ID."""
    records = read_raw(spark, data_dir, "api_records")
    parsed_records = parse_feed(records, "posts").select(
        "pulled_at", *typed_feed_columns("posts")
    )
    rejected_counts = parsed_records.groupBy("pulled_at").agg(
        F.count_if(F.col("id").isNull()).alias("rejected")
    )
    post_snapshots = stage(
        posts.posts_with_blogs(records).select(
            "id", "pulled_at", "skipped", *posts.TRACKED_COLUMNS
        )
    )
    skipped_counts = post_snapshots.groupBy("pulled_at").agg(
        F.count_if("skipped").alias("skipped")
    )
    change_counts = count_changes_per_pull(
        post_snapshots.filter(~F.col("skipped")), ["id"], posts.TRACKED_COLUMNS
    )
    pull_counts = with_table_sizes(
        rejected_counts.join(skipped_counts, "pulled_at", "left")
        .join(change_counts, "pulled_at", "left")
        .fillna(0)
    )
    incoming = sum(map(F.col, [*OUTCOMES, "skipped"])).alias("incoming")
    return pull_counts.select(
        "pulled_at",
        "rows_before",
        incoming,
        *OUTCOMES,
        "skipped",
        "rejected",
        "rows_after"
    )


def _resolve_description_keys(
    changes: DataFrame, column: str, descriptions: DataFrame
) -> DataFrame:
    """Replace description keys in `column` with the corresponding description text."""
    text_lookup = descriptions.select(
        F.lit("body_html").alias("field"), F.col("text_key").alias(column), "body_text"
    )
    joined = join_skewed(changes, text_lookup.distinct(), ["field", column])
    return joined.withColumn(
        column, blank_nulls(F.coalesce("body_text", column))
    ).select(*changes.columns)


def catalog_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new value of each tracked field that changed since the variant's previous snapshot."""
    variants = read_raw(spark, data_dir, "store_variants")
    descriptions = stage(clean_markup(deduplicate_markup(variants)))
    variants = with_clean_description(
        prepare_variant_snapshots(variants), descriptions, "text_key"
    )
    current = F.col("current")
    previous = F.col("previous")
    changed_variants = with_previous_values(
        variants, ["variant_id"], TRACKED_COLUMNS
    ).filter(current != previous)
    field_structs = [
        F.struct(
            F.lit(name).alias("field"),
            previous[name].alias("old_value"),
            current[name].alias("new_value"),
        )
        for name in TRACKED_COLUMNS
    ]
    changes = changed_variants.select(
        "variant_id", "pulled_at", F.inline(F.array(*field_structs))
    )
    changes = changes.filter(F.col("old_value") != F.col("new_value"))
    return _resolve_description_keys(
        _resolve_description_keys(changes, "old_value", descriptions),
        "new_value",
        descriptions,
    )
