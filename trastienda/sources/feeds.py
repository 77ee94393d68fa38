"""Readers for the JSON feeds in the landing table, where each record stores one payload as a string."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trastienda.functions.documents import field, parse_json_object
from trastienda.functions.expressions import with_pushdown_barrier
from trastienda.functions.money import MONEY
from trastienda.operators.keyed import latest_by
from trastienda.sources.schemas import texts
from trastienda.sources.scratch import materialize_with_aggregates

log = logging.getLogger(__name__)

FEED_SCHEMAS = {
    "profiles": texts("type", "id", "attributes", "relationships", "links"),
    "market_orders": {
        "id": "bigint",
        **texts("status", "date_created"),
        "total_amount": MONEY,
        "order_items": f"array<struct<sku:string,quantity:int,unit_price:{MONEY}>>",
        "shipping": "struct<id:bigint>",
    },
    "shipments": {
        "id": "bigint",
        "status": "string",
        "history": "struct<shipped_at:string,delivered_at:string>",
        "cost": MONEY,
        "tags": "array<string>",
        "destination": "struct<city:struct<name:string>,region:struct<name:string>>",
    },
    "blogs": {"id": "bigint", **texts("title", "handle")},
    "posts": {
        "id": "bigint",
        "blog_id": "bigint",
        **texts("title", "body_html", "summary_html", "author", "tags", "handle"),
        **texts("created_at", "updated_at", "published_at"),
    },
    "stock": {
        **texts("internal_reference", "product_id", "tags", "location"),
        "quantity": "double",
    },
    "balances": {"account": "string", "balance": MONEY},
    "tags": {"id": "bigint", "name": "string"},
}

INGESTION_ORDER = ["pulled_at", "record_id"]


def with_parsed_payload(records: DataFrame) -> DataFrame:
    """Add `document`, the parsed payload, which is null unless the payload is a single JSON object.

    Objects with duplicate keys only parse if the session allows them, as configured by `get_session`.
    """
    return with_pushdown_barrier(records, "document", parse_json_object("payload"))


def parse_feed(records: DataFrame, feed: str) -> DataFrame:
    return with_parsed_payload(records.filter(F.col("feed") == feed))


def typed_feed_columns(feed: str) -> list[Column]:
    """Return a typed column for each field in the feed's schema, extracted from `document`."""
    return [
        field("document", name, data_type).alias(name)
        for name, data_type in FEED_SCHEMAS[feed].items()
    ]


def read_feed(records: DataFrame, feed: str) -> DataFrame:
    """Return a feed's parseable records, including duplicates, with the fields in its schema."""
    valid_records = parse_feed(records, feed).filter(F.col("document").isNotNull())
    return valid_records.select(*INGESTION_ORDER, *typed_feed_columns(feed))


def read_records_with_id(records: DataFrame, feed: str) -> DataFrame:
    """Return a feed's parseable records that have a non-null id."""
    return read_feed(records, feed).filter(F.col("id").isNotNull())


def read_latest_records(records: DataFrame, feed: str) -> DataFrame:
    """Return the latest parseable record for each id."""
    return latest_by(read_records_with_id(records, feed), ["id"], INGESTION_ORDER)


def read_latest_records_with_audit(
    records: DataFrame, feed: str, *derived_columns: Column
) -> DataFrame:
    """Like `read_latest_records`, but parse the feed eagerly and log the number of skipped records.

    `derived_columns` are additional columns to compute from `document`.
    """
    is_parseable = F.col("readable")
    has_id = F.col("id").isNotNull()
    parsed = parse_feed(records, feed).select(
        F.col("document").isNotNull().alias("readable"),
        *INGESTION_ORDER,
        *typed_feed_columns(feed),
        *derived_columns,
    )
    parsed, skipped_counts = materialize_with_aggregates(
        parsed,
        unreadable=F.count_if(~is_parseable),
        keyless=F.count_if(is_parseable & ~has_id),
    )
    if any(skipped_counts.values()):
        log.warning(
            "%s: skipped %d unreadable payloads and %d without an id, such as failed lookups",
            feed,
            skipped_counts["unreadable"],
            skipped_counts["keyless"],
        )
    return latest_by(parsed.filter(has_id).drop("readable"), ["id"], INGESTION_ORDER)
