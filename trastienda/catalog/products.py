"""Build the ERP product and tag dimensions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.functions.literals import (
    first_tag,
    integer_list,
    relation_id,
    relation_label,
)
from trastienda.operators.keyed import latest_by
from trastienda.operators.rows import latest_snapshot
from trastienda.sources.exports import CsvExport, read_export_or_empty
from trastienda.sources.feeds import FEED_SCHEMAS, read_latest_records
from trastienda.sources.raw import read_raw
from trastienda.sources.schemas import ERP_PRODUCTS_SCHEMA
from trastienda.sources.scratch import new_scratch_path


def get_product_export(spark: SparkSession, root: str) -> CsvExport:
    return CsvExport(spark, f"{root}/dim/products", ERP_PRODUCTS_SCHEMA)


def get_product_sheet(spark: SparkSession, root: str) -> CsvExport:
    return CsvExport(spark, f"{root}/sheets/products", ERP_PRODUCTS_SCHEMA)


def get_tag_export(spark: SparkSession, root: str) -> CsvExport:
    return CsvExport(spark, f"{root}/dim/tags", FEED_SCHEMAS["tags"])


def resolve_sku() -> Column:
    """Return the product SKU: `default_code`, falling back to `code` when null."""
    return F.coalesce("default_code", "code")


def deduplicate_products_by_code(products: DataFrame) -> DataFrame:
    """Keep the latest product (highest `id`) for each non-null code."""
    return latest_by(products.filter(F.col("code").isNotNull()), ["code"], ["id"])


def get_current_tags(records: DataFrame) -> DataFrame:
    """Return the tags from the feed's latest full pull."""
    latest_pull = latest_snapshot(records.filter(F.col("feed") == "tags"), "pulled_at")
    return read_latest_records(latest_pull, "tags").select("id", "name")


def erp_product_dimension(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Overwrite the product dimension and its spreadsheet copy, and return the dimension as read back from CSV."""
    root = root or new_scratch_path(spark)
    products = read_raw(spark, data_dir, "erp_products")
    dimension = get_product_export(spark, root)
    dimension.replace(products)
    get_product_sheet(spark, root).replace(products)
    return read_export_or_empty(spark, dimension.path, ERP_PRODUCTS_SCHEMA)


def erp_tag_dimension(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Overwrite the tag dimension with the latest pull so that deletes and renames propagate."""
    export = get_tag_export(spark, root or new_scratch_path(spark))
    return export.publish(get_current_tags(read_raw(spark, data_dir, "api_records")))


def erp_product_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the ERP's string-encoded (id, label) pairs and tag lists into typed product attributes."""
    return read_raw(spark, data_dir, "erp_products").select(
        "id",
        resolve_sku().alias("sku"),
        relation_id("product_tmpl_id").alias("parent_id"),
        relation_label("product_tmpl_id").alias("parent_name"),
        relation_id("categ_id").alias("category_id"),
        relation_label("categ_id").alias("category"),
        integer_list("all_product_tag_ids").alias("tag_ids"),
        first_tag("all_product_tag_ids").alias("first_tag"),
    )
