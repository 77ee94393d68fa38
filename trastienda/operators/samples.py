"""Bounded sampling and top-N selection for large tables.

A plain `orderBy(...).limit(n)` sends up to n rows from every partition to a single task. These functions filter
by a threshold first, so that task receives about n rows regardless of the number of partitions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TIERS_PER_DOUBLING = 8


def sample_rows(df: DataFrame, limit: int, *key_cols: Column | str) -> DataFrame:
    """Sample up to `limit` rows with the smallest key hashes. The sampled keys and their order are deterministic."""
    key_hash = F.xxhash64(*key_cols)
    fraction = (2 * limit + 100) / max(df.count(), 1)
    return (
        df.filter(key_hash / 2.0**64 + 0.5 <= fraction).orderBy(key_hash).limit(limit)
    )


def most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Return up to `limit` rows with the highest `count`, keeping or dropping each log-scale bucket as a whole."""
    bucket = F.floor(F.log2("count") * TIERS_PER_DOUBLING)
    for bucket_id, row_count in sorted(
        counts.groupBy(bucket).count().collect(), reverse=True
    ):
        limit -= row_count
        if limit < 0:
            return counts.filter(bucket > bucket_id)
    return counts
