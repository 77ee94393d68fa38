"""Change data capture (CDC) across successive full pulls of a source, and incremental table sync."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trastienda.functions.expressions import literal
from trastienda.functions.text import blank_nulls, text_fingerprint
from trastienda.operators.keyed import latest_by, anti_join
from trastienda.operators.rows import repartition_by_row_count
from trastienda.sources.scratch import materialize_with_aggregates
from trastienda.sources.tables import KeyedTable, ParquetTable

PULLED_AT = "pulled_at"


class SyncCounts(NamedTuple):
    inserted: int
    updated: int


def comparison_struct(tracked_columns: Sequence[str]) -> Column:
    """Pack the tracked columns into a struct of strings, normalised so that null and blank values compare equal."""
    return F.struct(*(blank_nulls(name).alias(name) for name in tracked_columns))


def with_previous_values(
    pulls: DataFrame, key: Sequence[str], tracked_columns: Sequence[str]
) -> DataFrame:
    """Add `current` and `previous`: the tracked values of this row and of the key's preceding row.

    `pulls` has one row per key and `pulled_at`, so each window partition is bounded by the number of pulls.
    """
    key_window = Window.partitionBy(*key).orderBy(PULLED_AT)
    with_current = pulls.withColumn("current", comparison_struct(tracked_columns))
    return with_current.withColumn("previous", F.lag("current").over(key_window))


def replay_pulls(
    pulls: DataFrame,
    key: Sequence[str],
    tracked_columns: Sequence[str],
    insert_only_columns: Sequence[str],
) -> DataFrame:
    """Return the result of upserting `pulls` into an empty table in chronological order.

    A row is updated only when a tracked column changes, and `insert_only_columns` keep their initial values.
    After each pull, a row's tracked values match that pull. The final state of a key is therefore its
    latest version that differs from the previous one, which can be found in a single pass.
    """
    key_window = Window.partitionBy(*key).orderBy(PULLED_AT)
    versions = with_previous_values(pulls, key, tracked_columns).withColumns(
        {name: F.first(name).over(key_window) for name in insert_only_columns}
    )
    changes = versions.filter(~F.col("current").eqNullSafe(F.col("previous")))
    return latest_by(changes.select(*pulls.columns), key, [PULLED_AT])


def changed_rows(
    desired: DataFrame, stored: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return rows of `desired` that are new (`is_new`) or differ from `stored`, carrying over stored-only columns."""
    common_values = F.struct(
        *(name for name in stored.columns if name in desired.columns)
    )
    stored_only_columns = [
        name for name in stored.columns if name not in desired.columns
    ]
    joined = desired.join(
        stored.select(*key, *stored_only_columns, common_values.alias("_stored")),
        list(key),
        "left",
    )
    changes = joined.filter(~common_values.eqNullSafe(F.col("_stored")))
    return changes.withColumn("is_new", F.col("_stored").isNull()).drop("_stored")


def _identity(rows: DataFrame) -> DataFrame:
    return rows


class PullSource(NamedTuple):
    """Landed records of full pulls, with hooks for processing them without shuffling large text columns.

    `appearances` reduces the records to one row per key and pull, with `text_fingerprint` applied to the
    `bulky` columns. It may add a `skipped` column to exclude rows. `restore` replaces the fingerprints with
    the original values. `identity` lists the columns that identify a record within a pull (default: the table key).
    """

    records: DataFrame
    appearances: Callable[[DataFrame], DataFrame] = _identity
    bulky: Sequence[str] = ()
    restore: Callable[[DataFrame], DataFrame] = _identity
    identity: Sequence[str] = ()


def _append_to_ledger(table: KeyedTable, snapshots: DataFrame) -> DataFrame:
    """Upsert `snapshots` into the table's ledger (its pull history) and return all ledger rows not marked `skipped`."""
    ledger = KeyedTable(
        table.spark,
        f"{table.path}_ledger",
        dict(snapshots.dtypes),
        [*table.key, PULLED_AT],
    )
    ledger.upsert(snapshots)
    return (
        ledger.read().filter(~F.col("skipped"))
        if "skipped" in snapshots.columns
        else ledger.read()
    )


def sync_table(
    table: KeyedTable,
    source: PullSource,
    tracked_columns: Sequence[str],
    insert_only_columns: Sequence[str],
    enrich: Callable[[DataFrame], DataFrame],
    enriched: Sequence[str],
) -> SyncCounts:
    """Upsert new and changed rows in one atomic batch. Rows are never deleted.

    Late and out-of-order records are supported: the result is the same as a single run over all records.
    Only pulls that received new records since the last sync are processed. They are upserted into a
    ledger, from which each key's history is replayed.

    `enrich` computes the expensive `enriched` columns. It is applied only to the rows being written, and
    the stored values of those columns are never read.
    """
    checksum = F.bit_xor(F.xxhash64(*(source.identity or table.key)))
    pull_stats = source.records.groupBy(PULLED_AT).agg(
        F.count("*").alias("records"), checksum.alias("checksum")
    )
    sync_log = ParquetTable(table.spark, f"{table.path}_pulls", dict(pull_stats.dtypes))
    pending_pulls, summary = materialize_with_aggregates(
        anti_join(pull_stats, sync_log.read(), pull_stats.columns),
        times=F.collect_list(PULLED_AT),
    )
    if not summary["times"]:
        table.create()
        return SyncCounts(0, 0)

    pending_records = source.records.filter(
        F.col(PULLED_AT).isin(*map(literal, summary["times"]))
    )
    desired = replay_pulls(
        _append_to_ledger(table, source.appearances(pending_records)),
        table.key,
        tracked_columns,
        insert_only_columns,
    )
    stored = (
        table.read()
        .drop(*enriched)
        .withColumns({name: text_fingerprint(name) for name in source.bulky})
    )
    changes, counts = materialize_with_aggregates(
        changed_rows(desired, stored, table.key),
        inserted=F.count_if("is_new"),
        updated=F.count_if(~F.col("is_new")),
    )
    if num_changes := sum(counts.values()):
        table.upsert(
            enrich(repartition_by_row_count(source.restore(changes), num_changes))
        )
    table.create()
    sync_log.append(pending_pulls.coalesce(1))
    return SyncCounts(**counts)


def count_changes_per_pull(
    pulls: DataFrame, key: Sequence[str], tracked_columns: Sequence[str]
) -> DataFrame:
    """Count the `inserted`, `updated` and `unchanged` keys in each pull."""
    current = F.col("current")
    previous = F.col("previous")
    return (
        with_previous_values(pulls, key, tracked_columns)
        .groupBy(PULLED_AT)
        .agg(
            F.count_if(previous.isNull()).alias("inserted"),
            F.count_if(current != previous).alias("updated"),
            F.count_if(current == previous).alias("unchanged"),
        )
    )


def with_table_sizes(counts: DataFrame) -> DataFrame:
    """Add `rows_before` and `rows_after`. The unpartitioned window is safe because there is only one row per pull."""
    rows_after = F.sum("inserted").over(Window.orderBy(PULLED_AT))
    return counts.withColumns(
        {"rows_before": rows_after - F.col("inserted"), "rows_after": rows_after}
    )
