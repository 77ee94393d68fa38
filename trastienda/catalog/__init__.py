"""Jobs for the ERP product master, storefront variants and blog posts."""

from trastienda.catalog.audits import (
    blog_sync_audit,
    catalog_field_changes,
    catalog_sync_audit,
)
from trastienda.catalog.descriptions import article_text, product_text
from trastienda.catalog.erp_link import catalog_erp_link
from trastienda.catalog.posts import blog_sync
from trastienda.catalog.prices import variant_price_history, variant_table_upsert
from trastienda.catalog.products import (
    erp_product_attributes,
    erp_product_dimension,
    erp_tag_dimension,
)
from trastienda.catalog.variants import (
    product_catalog_export,
    product_catalog_sync,
    product_embeddings,
)

__all__ = [
    "article_text",
    "blog_sync",
    "blog_sync_audit",
    "catalog_erp_link",
    "catalog_field_changes",
    "catalog_sync_audit",
    "erp_product_attributes",
    "erp_product_dimension",
    "erp_tag_dimension",
    "product_catalog_export",
    "product_catalog_sync",
    "product_embeddings",
    "product_text",
    "variant_price_history",
    "variant_table_upsert",
]
