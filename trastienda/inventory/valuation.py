"""Daily history of the inventory's book value, derived from ledger balances."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.functions.documents import get_number_field, get_string_field
from trastienda.functions.expressions import literal
from trastienda.functions.money import MONEY
from trastienda.operators.keyed import append_new_keys, first_by
from trastienda.operators.rows import conform_to_schema
from trastienda.sources.feeds import parse_feed
from trastienda.sources.raw import read_raw
from trastienda.sources.scratch import materialize_with_aggregates, new_scratch_path
from trastienda.sources.tables import ParquetTable

log = logging.getLogger(__name__)

# The ledger accounts that hold the inventory.
INVENTORY_ACCOUNTS = ("1109001", "1109003")
# Cutoff between the initial load and the incremental load when the history is rebuilt.
FIRST_LOAD_AT = datetime(2025, 6, 10, 12)


def get_value_history(
    spark: SparkSession, root: str, accounts: Sequence[str] = INVENTORY_ACCOUNTS
) -> ParquetTable:
    schema = {
        "fecha": "date",
        **{f"saldo_{account}": MONEY for account in accounts},
        "total": MONEY,
    }
    return ParquetTable(spark, f"{root}/history/inventory_value", schema)


def pivot_ledger_balances(
    records: DataFrame, accounts: Sequence[str] = INVENTORY_ACCOUNTS
) -> DataFrame:
    """Pivot account balances to one row per `pulled_at`. `total` is null if any account is missing."""
    balances = parse_feed(records, "balances").select(
        "pulled_at",
        "record_id",
        get_string_field("document", "account").alias("account"),
        get_number_field("document", "balance", MONEY).alias("balance"),
    )
    ingestion_order = F.when(F.col("balance").isNotNull(), F.col("record_id"))
    latest_balances = {
        f"saldo_{account}": F.max_by(
            "balance", F.when(F.col("account") == account, ingestion_order)
        )
        for account in accounts
    }
    return balances.groupBy("pulled_at").agg(
        *(balance.alias(name) for name, balance in latest_balances.items()),
        sum(latest_balances.values()).alias("total"),
    )


def record_inventory_value(
    history: ParquetTable,
    records: DataFrame,
    accounts: Sequence[str] = INVENTORY_ACCOUNTS,
) -> None:
    """Insert the first complete snapshot of each date missing from the history. Existing rows are never updated."""
    snapshots, metrics = materialize_with_aggregates(
        pivot_ledger_balances(records, accounts).withColumn(
            "fecha", F.col("pulled_at").cast("date")
        ),
        incomplete=F.count_if(F.col("total").isNull()),
        last_incomplete=F.max(F.when(F.col("total").isNull(), F.col("pulled_at"))),
    )
    if metrics["incomplete"]:
        log.warning(
            "%(incomplete)d readings lack an account, the last at %(last_incomplete)s",
            metrics,
        )
    daily_values = conform_to_schema(
        first_by(snapshots.dropna(subset=["total"]), ["fecha"], ["pulled_at"]),
        history.schema,
    )
    # Late-arriving data may backfill an earlier date. With one row per day, a full sorted rewrite is cheap.
    history.replace(
        append_new_keys(history.read(), daily_values, ["fecha"]).orderBy("fecha")
    )


def load_inventory_value(
    spark: SparkSession,
    data_dir: str,
    root: str,
    accounts: Sequence[str] = INVENTORY_ACCOUNTS,
) -> DataFrame:
    """Load the dates that are missing from the inventory value history."""
    history = get_value_history(spark, root, accounts)
    record_inventory_value(history, read_raw(spark, data_dir, "api_records"), accounts)
    return history.read()


def inventory_value_history(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    first_load_at: datetime = FIRST_LOAD_AT,
) -> DataFrame:
    """Rebuild the daily inventory value from ledger balances, with an initial load and an incremental load."""
    root = root or new_scratch_path(spark)
    initial_records = read_raw(spark, data_dir, "api_records").filter(
        F.col("pulled_at") < literal(first_load_at)
    )
    record_inventory_value(get_value_history(spark, root), initial_records)
    return load_inventory_value(spark, data_dir, root)
