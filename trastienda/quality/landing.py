"""Validation of landed JSON records."""

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.functions.documents import field
from trastienda.functions.expressions import first_match
from trastienda.operators.keyed import anti_join
from trastienda.operators.rows import union_by_name
from trastienda.sources.feeds import (
    FEED_SCHEMAS,
    typed_feed_columns,
    with_parsed_payload,
)
from trastienda.sources.raw import read_raw
from trastienda.sources.schemas import API_RECORDS_SCHEMA, TIMESTAMP_TYPE
from trastienda.sources.scratch import new_scratch_path, stage
from trastienda.sources.tables import ParquetTable

log = logging.getLogger(__name__)

METADATA_SCHEMA = {"record_id": "bigint", "feed": "string", "pulled_at": TIMESTAMP_TYPE}
# Key field for the feeds that are not keyed by `id`.
KEY_FIELDS = {"balances": "account", "stock": "product_id"}
VALIDATION_STATUSES = ("accepted", "unreadable", "keyless")

QUARANTINE = "quarantine"
UNDECLARED = "undeclared"


def landing_tables(spark: SparkSession, root: str) -> dict[str, ParquetTable]:
    """Return a typed table per declared feed, a quarantine table, and a raw table for undeclared feeds."""
    schemas = {
        feed: {**METADATA_SCHEMA, **fields} for feed, fields in FEED_SCHEMAS.items()
    }
    schemas[UNDECLARED] = API_RECORDS_SCHEMA
    schemas[QUARANTINE] = {**API_RECORDS_SCHEMA, "reason": "string"}
    return {
        name: ParquetTable(spark, f"{root}/feeds/{name}", schema)
        for name, schema in schemas.items()
    }


def route_records(records: DataFrame) -> DataFrame:
    """Add each record's `destination` table, rejection `reason` and typed feed fields.

    Typed fields go in a struct named after the feed. Only quarantined and undeclared records keep the raw payload.
    """
    feed = F.col("feed")
    destination = F.col("destination")
    key_rules = [
        (feed == name, field("document", key_field, "string"))
        for name, key_field in KEY_FIELDS.items()
    ]
    record_key = first_match(
        [*key_rules, (~feed.isin(*KEY_FIELDS), field("document", "id", "string"))]
    )
    reason = first_match(
        [(F.col("document").isNull(), "unreadable"), (record_key.isNull(), "keyless")]
    )
    routing_rules = [
        (F.col("reason").isNotNull(), QUARANTINE),
        (feed.isin(*FEED_SCHEMAS), feed),
    ]
    feed_structs = {
        name: F.when(destination == name, F.struct(*typed_feed_columns(name)))
        for name in FEED_SCHEMAS
    }
    return (
        with_parsed_payload(records)
        .withColumn("reason", reason)
        .withColumn("destination", first_match(routing_rules, UNDECLARED))
        .withColumns(
            {
                **feed_structs,
                "payload": F.when(~destination.isin(*FEED_SCHEMAS), F.col("payload")),
            }
        )
        .drop("document")
    )


def _read_validation_statuses(tables: dict[str, ParquetTable]) -> DataFrame:
    """Return each stored record's metadata and validation status: "accepted" or the rejection reason."""
    statuses = {
        name: F.col("reason") if name == QUARANTINE else F.lit("accepted")
        for name in tables
    }
    return union_by_name(
        *(
            tables[name].read().select(*METADATA_SCHEMA, status.alias("verdict"))
            for name, status in statuses.items()
        )
    )


def landing_validation(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write valid records to the landing tables and quarantine the rest. Return the stored counts per feed.

    The job is idempotent: records that are already stored are skipped before parsing.
    """
    tables = landing_tables(spark, root or new_scratch_path(spark))
    new_ids = anti_join(
        read_raw(spark, data_dir, "api_records").select("record_id"),
        _read_validation_statuses(tables),
        ["record_id"],
    )
    # Ids increase in landing order, so pushing down the minimum new id lets Parquet skip old payloads.
    is_recent = F.col("record_id") >= F.lit(new_ids.agg(F.min("record_id")).first()[0])
    recent_records = read_raw(spark, data_dir, "api_records", spread=True).filter(
        is_recent
    )
    routed_records = stage(
        route_records(
            anti_join(recent_records, _read_validation_statuses(tables), ["record_id"])
        ),
        partition_by=["destination"],
    )

    @inheritable_thread_target(spark)
    def append_records(destination: str) -> int:
        records = routed_records.filter(F.col("destination") == destination)
        if destination in FEED_SCHEMAS:
            records = records.select(*METADATA_SCHEMA, f"{destination}.*")
        return tables[destination].append(records)

    with ThreadPoolExecutor(len(tables)) as pool:
        log.info("new records: %s", dict(zip(tables, pool.map(append_records, tables))))
    status_counts = (
        F.count_if(F.col("verdict") == status).alias(status)
        for status in VALIDATION_STATUSES
    )
    return (
        _read_validation_statuses(tables)
        .groupBy("feed")
        .agg(F.count("*").alias("records"), *status_counts)
    )
