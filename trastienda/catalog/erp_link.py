"""Link storefront variants to ERP products by SKU."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.catalog.products import deduplicate_products_by_code
from trastienda.catalog.variants import get_variant_table
from trastienda.functions.literals import relation_id
from trastienda.functions.text import normalize_key
from trastienda.operators.keyed import join_skewed
from trastienda.sources.raw import read_raw
from trastienda.sources.schemas import texts
from trastienda.sources.scratch import materialize_with_aggregates
from trastienda.sources.tables import KeyedTable

log = logging.getLogger(__name__)

ERP_COLUMNS = {
    "erp_id": "bigint",
    "erp_parent_id": "bigint",
    **texts("erp_name", "erp_default_code", "erp_code", "erp_barcode"),
    "erp_is_variant": "boolean",
}
SAMPLE_ROWS = 10


def with_erp_columns(variants: DataFrame, products: DataFrame) -> DataFrame:
    """Left join the ERP columns on trimmed `variant_sku` and product code. Unmatched variants get nulls."""
    product_lookup = deduplicate_products_by_code(
        products.withColumn("code", normalize_key("code"))
    ).select(
        F.col("id").alias("erp_id"),
        relation_id("product_tmpl_id").alias("erp_parent_id"),
        *(
            F.col(name).alias(f"erp_{name}")
            for name in ("name", "default_code", "code", "barcode")
        ),
        F.col("is_product_variant").alias("erp_is_variant"),
    )
    return join_skewed(
        variants, product_lookup, normalize_key("variant_sku") == F.col("erp_code")
    )


def refresh_erp_links(table: KeyedTable, products: DataFrame) -> DataFrame:
    """Refresh the variant table's ERP columns, upserting only the rows where they changed."""
    table.add_columns(ERP_COLUMNS)
    stored_variants = table.read()
    old_links = stored_variants.select(
        "variant_id", "variant_sku", F.struct(*ERP_COLUMNS).alias("old_link")
    )
    is_changed = F.col("old_link") != F.struct(*ERP_COLUMNS)
    links, counts = materialize_with_aggregates(
        with_erp_columns(old_links, products).select(
            "variant_id", *ERP_COLUMNS, is_changed.alias("changed")
        ),
        variants=F.count("*"),
        unmatched=F.count_if(F.col("erp_id").isNull()),
        changed=F.count_if("changed"),
    )
    if counts["changed"]:
        # Force a sort-merge join: stored rows may hold embeddings, so file size is a poor estimate of broadcast size.
        table.upsert(
            stored_variants.drop(*ERP_COLUMNS)
            .hint("merge")
            .join(links.filter("changed"), "variant_id")
        )
    log.info(
        "%d variants, %d products, %d unmatched",
        counts["variants"],
        products.count(),
        counts["unmatched"],
    )

    linked_variants = table.read().select("variant_id", "variant_sku", *ERP_COLUMNS)
    for match in (
        linked_variants.filter(F.col("erp_id").isNotNull())
        .orderBy("variant_id")
        .take(SAMPLE_ROWS)
    ):
        log.info(
            "SKU %r is product %d, %s", match.variant_sku, match.erp_id, match.erp_name
        )
    return linked_variants


def catalog_erp_link(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Link the variants stored under `root` by the catalog sync to their ERP products, matching on SKU."""
    return refresh_erp_links(
        get_variant_table(spark, root), read_raw(spark, data_dir, "erp_products")
    )
