"""Materialization of intermediate results in the shared checkpoint directory, where they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
BROADCAST_THRESHOLD_BYTES = 64 * 2**20
BYTES_PER_CELL = 16


def _get_shared_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="trastienda-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared directory. Jobs write there when no storage root is given."""
    return f"{_get_shared_dir(spark)}/trastienda-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to compute it once and truncate its lineage."""
    _get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_aggregates(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and compute global aggregates in the same pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(expr.alias(name) for name, expr in aggregates.items())
    )
    return materialize(observed_df), observation.get


def can_broadcast(
    spark: SparkSession, size_bytes: int, max_bytes: int = BROADCAST_THRESHOLD_BYTES
) -> bool:
    """Return whether `size_bytes` is at most `max_bytes` and broadcast joins are enabled for the session."""
    return size_bytes <= max_bytes and not spark.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")


def broadcast_if_small_with_aggregates(
    rows: DataFrame, max_bytes: int = BROADCAST_THRESHOLD_BYTES, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `broadcast_if_small`, but also compute global aggregates in the same pass."""
    var_length_cols = [
        name
        for name, dtype in rows.dtypes
        if dtype.startswith(("string", "binary", "array", "struct", "map"))
    ]
    byte_lengths = (
        F.coalesce(F.octet_length(F.col(name).cast("string")), F.lit(0))
        for name in var_length_cols
    )
    estimated_size = F.sum(sum(byte_lengths, F.lit(BYTES_PER_CELL * len(rows.columns))))
    rows, metrics = materialize_with_aggregates(rows, size=estimated_size, **aggregates)
    return (
        F.broadcast(rows)
        if can_broadcast(rows.sparkSession, metrics["size"] or 0, max_bytes)
        else rows
    ), metrics


def broadcast_if_small(
    rows: DataFrame, max_bytes: int = BROADCAST_THRESHOLD_BYTES
) -> DataFrame:
    """Materialize one side of a join and add a broadcast hint if its estimated size is at most `max_bytes`.

    Spark cannot tell at planning time that few rows remain, and would shuffle the other side before
    finding out. No hint is added if broadcast joins are disabled for the session.
    """
    return broadcast_if_small_with_aggregates(rows, max_bytes)[0]


def stage(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize a DataFrame as Parquet to enable column pruning, partition pruning and size statistics."""
    spark = rows.sparkSession
    staging_path = new_scratch_path(spark)
    rows.write.partitionBy(*partition_by).parquet(staging_path)
    return spark.read.schema(rows.schema).parquet(staging_path)
