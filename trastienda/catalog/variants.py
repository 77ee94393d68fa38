"""The storefront variant dimension table, with cleaned descriptions and embeddings."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.functions.expressions import with_pushdown_barrier
from trastienda.functions.markup import plain_text
from trastienda.functions.text import NULL_PLACEHOLDERS, text_fingerprint
from trastienda.operators.changes import PullSource, SyncCounts, sync_table
from trastienda.operators.embedding import EncoderFactory, embed_column, hashing_encoder
from trastienda.operators.keyed import latest_by, join_skewed, anti_join
from trastienda.operators.rows import (
    earlier_snapshots,
    latest_snapshot,
    repartition_by_row_count,
)
from trastienda.sources.exports import CsvExport
from trastienda.sources.raw import read_raw
from trastienda.sources.schemas import STORE_VARIANTS_SCHEMA, texts
from trastienda.sources.scratch import (
    materialize_with_aggregates,
    new_scratch_path,
    stage,
)
from trastienda.sources.tables import KeyedTable, ParquetTable

log = logging.getLogger(__name__)

# Columns compared for change detection. Stock levels are excluded because they change constantly.
TRACKED_COLUMNS = (
    "title",
    "variant_title",
    "status",
    "variant_price",
    "variant_compare_at_price",
    "variant_sku",
    "tags",
    "vendor",
    "product_type",
    "body_html",
)
# Columns that are set on insert and never updated.
INSERT_ONLY_COLUMNS = ("id", "created_at", "handle", "published_at")

# The title the storefront assigns to the only variant of a product without options.
DEFAULT_VARIANT_TITLE = "Default Title"

VARIANT_SCHEMA = {
    **texts("variant_id", "id", "product_key"),
    **STORE_VARIANTS_SCHEMA,
    "embedding": "array<float>",
}
VARIANT_COLUMNS = [
    name for name in VARIANT_SCHEMA if name not in ("pulled_at", "embedding")
]


def get_variant_table(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, f"{root}/dim/variants", VARIANT_SCHEMA, ["variant_id"])


def get_catalog_export(spark: SparkSession, root: str) -> CsvExport:
    schema = {name: VARIANT_SCHEMA[name] for name in [*VARIANT_COLUMNS, "embedding"]}
    return CsvExport(spark, f"{root}/dim/catalog", schema)


def product_key(keep_default_title: bool = False) -> Column:
    """Build the key 'title - variant title', or just the title if the entire variant title is a placeholder."""
    placeholders = (
        NULL_PLACEHOLDERS
        if keep_default_title
        else (*NULL_PLACEHOLDERS, DEFAULT_VARIANT_TITLE)
    )
    variant_title = F.col("variant_title")
    return F.concat_ws(
        " - ", "title", F.when(~variant_title.isin(*placeholders), variant_title)
    )


def appearances(variants: DataFrame) -> DataFrame:
    """Deduplicate to one row per variant and snapshot, since overlapping pages can repeat a row."""
    return variants.dropDuplicates(["variant_id", "pulled_at"])


def get_active_variants(variants: DataFrame) -> DataFrame:
    """Return the active variants in the latest snapshot."""
    return appearances(
        latest_snapshot(variants, "pulled_at").filter(F.col("status") == "active")
    )


def get_latest_variants(variants: DataFrame) -> DataFrame:
    """Return the latest record for each variant across all snapshots."""
    return latest_by(variants, ["variant_id"], ["pulled_at"])


def deduplicate_markup(variants: DataFrame) -> DataFrame:
    """Return each distinct `body_html` with its fingerprint, `markup_key`.

    Most descriptions are duplicated across variants and snapshots.
    """
    html = F.coalesce("body_html", F.lit(""))
    return (
        variants.select(html.alias("body_html"))
        .distinct()
        .withColumn("markup_key", text_fingerprint("body_html"))
    )


def clean_markup(markup: DataFrame) -> DataFrame:
    """Convert each description to plain `body_text`, and add its fingerprint, `text_key`, for comparisons."""
    cleaned = with_pushdown_barrier(markup, "body_text", plain_text("body_html"))
    return cleaned.select(
        "markup_key", "body_text", text_fingerprint("body_text").alias("text_key")
    )


def prepare_variant_snapshots(
    variants: DataFrame, keep_default_title: bool = False
) -> DataFrame:
    """Deduplicate variants within each snapshot, add `product_key` and replace `body_html` with `markup_key`."""
    fingerprinted = variants.withColumn(
        "markup_key", text_fingerprint(F.coalesce("body_html", F.lit("")))
    ).drop("body_html")
    return appearances(fingerprinted).withColumn(
        "product_key", product_key(keep_default_title)
    )


def with_clean_description(
    variants: DataFrame, descriptions: DataFrame, source_column: str = "body_text"
) -> DataFrame:
    """Set `body_html` from the cleaned description's `source_column`, either `body_text` or `text_key`."""
    lookup = descriptions.select("markup_key", F.col(source_column).alias("body_html"))
    return join_skewed(variants.drop("body_html"), lookup, "markup_key")


def get_description_cache(variant_table: KeyedTable) -> ParquetTable:
    """Return the cache of cleaned descriptions, which lets syncs clean each description only once."""
    return ParquetTable(
        variant_table.spark,
        f"{variant_table.path}_descriptions",
        texts("markup_key", "body_text", "text_key"),
    )


def sync_variants(
    table: KeyedTable,
    variants: DataFrame,
    make_encoder: EncoderFactory = hashing_encoder,
    keep_default_title: bool = False,
) -> SyncCounts:
    """Upsert one or more snapshots into the variant table, embedding only the rows that are written."""
    cache = get_description_cache(table)

    def prepare_snapshots(new_rows: DataFrame) -> DataFrame:
        cache.append(
            clean_markup(
                anti_join(deduplicate_markup(new_rows), cache.read(), ["markup_key"])
            )
        )
        return with_clean_description(
            prepare_variant_snapshots(new_rows, keep_default_title),
            cache.read(),
            "text_key",
        )

    counts = sync_table(
        table,
        PullSource(
            variants,
            prepare_snapshots,
            ["body_html"],
            lambda df: with_clean_description(df, cache.read()),
        ),
        TRACKED_COLUMNS,
        INSERT_ONLY_COLUMNS,
        enrich=lambda df: embed_column(df, "product_key", "embedding", make_encoder),
        enriched=["embedding"],
    )
    log.info("variant sync: %d new, %d changed", *counts)
    return counts


def product_catalog_sync(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    make_encoder: EncoderFactory = hashing_encoder,
    keep_default_title: bool = False,
) -> DataFrame:
    """Upsert new and changed variants into the variant table, embedding only those rows.

    Earlier snapshots are backfilled in one batch. The latest is applied separately and logs its own counts.
    """
    table = get_variant_table(spark, root or new_scratch_path(spark))
    variants = read_raw(spark, data_dir, "store_variants")
    for snapshots in (earlier_snapshots(variants, "pulled_at"), variants):
        sync_variants(table, snapshots, make_encoder, keep_default_title)
    return table.read().select(*VARIANT_COLUMNS)


def product_catalog_export(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    make_encoder: EncoderFactory = hashing_encoder,
    keep_default_title: bool = False,
) -> DataFrame:
    """Export the latest snapshot with cleaned descriptions and stored embeddings, even if nothing changed.

    The table is synced first so that every variant has an embedding. The export reuses the stored embeddings.
    """
    root = root or new_scratch_path(spark)
    variants = read_raw(spark, data_dir, "store_variants")
    table = get_variant_table(spark, root)
    sync_variants(table, variants, make_encoder, keep_default_title)
    snapshot = prepare_variant_snapshots(
        latest_snapshot(variants, "pulled_at"), keep_default_title
    )
    embeddings = table.read().select(
        "variant_id", "embedding", F.size("embedding").alias("embedding_size")
    )
    # Force a sort-merge join: embeddings can compress 100x on disk, so file size could wrongly trigger a broadcast.
    catalog = stage(
        with_clean_description(snapshot, get_description_cache(table).read()).join(
            embeddings.hint("merge"), "variant_id"
        )
    )
    get_catalog_export(spark, root).replace(catalog)
    return catalog.select(*VARIANT_COLUMNS, "embedding_size")


def product_embeddings(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    make_encoder: EncoderFactory = hashing_encoder,
) -> DataFrame:
    """Recompute and store the embedding of every variant's product key, for example after an encoder change."""
    variants = get_latest_variants(read_raw(spark, data_dir, "store_variants"))
    keys, stats = materialize_with_aggregates(
        variants.select("variant_id", product_key().alias("product_key")),
        rows=F.count("*"),
    )
    embedded = embed_column(
        repartition_by_row_count(keys, stats["rows"]),
        "product_key",
        "embedding",
        make_encoder,
    )
    path = f"{root or new_scratch_path(spark)}/dim/variant_embeddings"
    return ParquetTable(spark, path, dict(embedded.dtypes)).publish(embedded)
