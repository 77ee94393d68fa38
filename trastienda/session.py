"""SparkSession factory and the default configuration for the jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SPARK_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # JSON allows duplicate keys within an object. The last value is kept.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Let adaptive query execution split skewed join partitions, even if that adds a shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows compress well and are expensive to process, so keep small shuffles parallel across all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Streaming state has one entry per customer, variant or order, so store it off-heap in RocksDB.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Incremental and iterative jobs rerun the same plans and checkpoint frequently.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    app_name: str = "trastienda",
    master: str | None = None,
    extra_config: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. The master, memory and partition counts are left to the deployment."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SPARK_CONFIG, **(extra_config or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
