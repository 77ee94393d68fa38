"""Extract plain text from product descriptions and blog articles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.catalog.variants import (
    clean_markup,
    deduplicate_markup,
    prepare_variant_snapshots,
    with_clean_description,
)
from trastienda.functions.markup import single_spaced_text
from trastienda.sources.feeds import read_records_with_id
from trastienda.sources.raw import read_raw


def with_article_text(posts: DataFrame) -> DataFrame:
    """Add `body_text` and `summary_text`, extracted from the corresponding HTML columns."""
    return posts.withColumns(
        {
            f"{prefix}_text": single_spaced_text(f"{prefix}_html")
            for prefix in ("body", "summary")
        }
    )


def product_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the HTML description of each variant in each pull to plain text."""
    variants = read_raw(spark, data_dir, "store_variants")
    cleaned_variants = with_clean_description(
        prepare_variant_snapshots(variants), clean_markup(deduplicate_markup(variants))
    )
    return cleaned_variants.select(
        "variant_id", "pulled_at", F.col("body_html").alias("body_text")
    )


def article_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the HTML body and summary of each raw blog post to plain text with normalized whitespace."""
    posts = with_article_text(
        read_records_with_id(
            read_raw(spark, data_dir, "api_records", spread=True), "posts"
        )
    )
    return posts.select(
        "record_id", F.col("id").alias("post_id"), "body_text", "summary_text"
    )
