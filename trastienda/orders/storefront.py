"""Flatten and backfill the storefront's nested order documents."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.functions.nested import (
    cart_text,
    item_count,
    get_nested_value,
    get_note_value,
)
from trastienda.operators.keyed import first_by
from trastienda.operators.rows import union_by_name
from trastienda.sources.exports import CsvExport, append_csv
from trastienda.sources.raw import read_json_records
from trastienda.sources.schemas import STORE_ORDERS_SCHEMA
from trastienda.sources.scratch import stage

log = logging.getLogger(__name__)


def flatten_orders(orders: DataFrame) -> DataFrame:
    """Flatten each order document into one row, filling missing strings with ''. Extra columns pass through.

    The checkout has no field for the tax id (RUT), so buyers enter it as the postal code.
    """
    default_address = F.col("customer.default_address")
    # Downstream consumers depend on these column names, including the misspelled `delivery_amout`.
    columns = {
        "order_id": F.col("id"),
        "order_number": get_nested_value("name"),
        "date": get_nested_value("processed_at"),
        "customer_name": get_nested_value("customer", "first_name"),
        "customer_last_name": get_nested_value("customer", "last_name"),
        "email": get_nested_value("customer", "email"),
        "mobile": get_nested_value("customer", "phone"),
        "address": get_nested_value(default_address, "address1"),
        "comuna": get_nested_value(default_address, "city"),
        "region": get_nested_value(default_address, "province"),
        "rut": get_nested_value(default_address, "zip"),
        "document_type": get_note_value("note_attributes", "shoppingcart-tags"),
        "delivery_name": get_nested_value("shipping_lines", 0, "title"),
        "delivery_amout": get_nested_value("shipping_lines", 0, "price"),
        "invoice_address": get_nested_value("billing_address", "address1"),
        "invoice_rut": get_nested_value("billing_address", "zip"),
        "invoice_razon": get_note_value("note_attributes", "razon"),
        "invoice_giro": get_note_value("note_attributes", "giro"),
        "invoice_comuna": get_nested_value("billing_address", "city"),
        "invoice_region": get_nested_value("billing_address", "province"),
        "payment_method": get_nested_value("payment_gateway_names", 0),
        "items_number": item_count("line_items"),
        "cart": cart_text("line_items"),
    }
    passthrough_columns = [
        name for name in orders.columns if name not in STORE_ORDERS_SCHEMA
    ]
    return orders.select(
        *(value.alias(name) for name, value in columns.items()), *passthrough_columns
    )


def backfill_storefront_orders(
    spark: SparkSession, page_folders: Sequence[str], root: str
) -> DataFrame:
    """Rebuild the order history from folders of landed JSON pages, and return it.

    The first folder overwrites the history and each later folder appends a batch. Orders are deduplicated
    by id, keeping the earliest batch. All pages are staged before the overwrite, so a corrupt page leaves
    the existing history intact. The incremental load is not affected.
    """
    if not page_folders:
        raise ValueError("a backfill needs at least one folder of pages")
    batches = (
        read_json_records(spark, folder, STORE_ORDERS_SCHEMA).withColumn(
            "batch", F.lit(batch_id)
        )
        for batch_id, folder in enumerate(page_folders)
    )
    orders = stage(
        flatten_orders(first_by(union_by_name(*batches), ["id"], ["batch"])),
        partition_by=["batch"],
    )
    path = f"{root}/history/storefront_orders"
    for batch_id, folder in enumerate(page_folders):
        rows_written = append_csv(
            orders.filter(F.col("batch") == batch_id).drop("batch"),
            path,
            reset=batch_id == 0,
        )
        log.info("wrote %d orders from %s", rows_written, folder)
    return CsvExport(spark, path, dict(orders.drop("batch").dtypes)).read()
