"""Deduplication for wide tables with few duplicate rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trastienda.functions.expressions import quoted
from trastienda.sources.scratch import (
    BYTES_PER_CELL,
    materialize_with_aggregates,
    can_broadcast,
)


def deduplicate_rows(df: DataFrame) -> DataFrame:
    """Drop duplicate rows, treating nulls as equal. `df` is scanned three times, so it should be materialized.

    Rows with a unique hash skip the shuffle. The rest are shuffled and compared on all columns, so hash
    collisions never drop distinct rows. Falls back to `distinct()` if there are too many duplicate hashes
    to broadcast.
    """
    row_hash = F.xxhash64(*map(quoted, df.columns))
    hash_counts = df.groupBy(row_hash.alias("_fingerprint")).count()
    duplicate_hashes, stats = materialize_with_aggregates(
        hash_counts.filter(F.col("count") > 1).drop("count"), hashes=F.count("*")
    )
    if not stats["hashes"]:
        return df
    if not can_broadcast(df.sparkSession, stats["hashes"] * BYTES_PER_CELL):
        return df.distinct()
    duplicate_hashes = F.broadcast(duplicate_hashes)
    join_condition = row_hash == F.col("_fingerprint")
    candidates = df.join(duplicate_hashes, join_condition, "left_semi")
    return df.join(duplicate_hashes, join_condition, "left_anti").unionByName(
        candidates.distinct()
    )
