"""Bill-of-materials (BOM) dimension."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.catalog.products import get_current_tags, resolve_sku
from trastienda.functions.literals import first_tag
from trastienda.operators.keyed import join_skewed
from trastienda.sources.exports import CsvExport
from trastienda.sources.feeds import FEED_SCHEMAS
from trastienda.sources.raw import read_raw
from trastienda.sources.schemas import BOM_EDGES_SCHEMA, texts
from trastienda.sources.scratch import new_scratch_path

BOM_DIMENSION_SCHEMA = {
    **BOM_EDGES_SCHEMA,
    **texts("manufactured_product_sku", "component_product_sku", "all_product_tag_ids"),
    **FEED_SCHEMAS["tags"],
}


def bom_export(spark: SparkSession, root: str) -> CsvExport:
    return CsvExport(spark, f"{root}/dim/bills_of_materials", BOM_DIMENSION_SCHEMA)


def enrich_bom(edges: DataFrame, products: DataFrame, tags: DataFrame) -> DataFrame:
    """Enrich each edge with the parent and component SKUs, and the `id` and `name` of the component's first tag."""
    parents = products.select(
        F.col("id").alias("manufactured_product_id"),
        resolve_sku().alias("manufactured_product_sku"),
    )
    components = products.select(
        F.col("id").alias("component_product_id"),
        resolve_sku().alias("component_product_sku"),
        first_tag("all_product_tag_ids").alias("first_tag"),
    ).withColumn(
        "all_product_tag_ids", F.coalesce(F.col("first_tag").cast("string"), F.lit(""))
    )
    components = join_skewed(components, tags, F.col("first_tag") == F.col("id"))
    enriched = edges.join(parents, "manufactured_product_id", "left").join(
        components, "component_product_id", "left"
    )
    return enriched.select(*BOM_DIMENSION_SCHEMA)


def bom_dimension(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Export the BOM edges with the parent and component SKUs and the component's first tag."""
    edges = read_raw(spark, data_dir, "bom_edges")
    products = read_raw(spark, data_dir, "erp_products")
    tags = get_current_tags(read_raw(spark, data_dir, "api_records"))
    return bom_export(spark, root or new_scratch_path(spark)).publish(
        enrich_bom(edges, products, tags)
    )
