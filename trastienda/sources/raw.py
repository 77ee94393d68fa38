"""Batch and streaming readers for raw source tables and JSON Lines files."""

from pyspark.sql import DataFrame, SparkSession

from trastienda.sources.schemas import RAW_TABLE_SCHEMAS, Schema, to_ddl

CORRUPT_RECORD_COLUMN = "unreadable_line"
FILES_PER_BATCH = 10_000


def read_raw(
    spark: SparkSession, data_dir: str, table: str, spread: bool = False
) -> DataFrame:
    """Read `<data_dir>/<table>.parquet`, which may be a file or a directory.

    Set `spread` to repartition the input for jobs with expensive per-row work. This only shuffles
    when the table has so few input partitions that most cores would be idle.
    """
    df = spark.read.schema(to_ddl(RAW_TABLE_SCHEMAS[table])).parquet(
        f"{data_dir}/{table}.parquet"
    )
    parallelism = spark.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if spread and 2 * df.rdd.getNumPartitions() < parallelism
        else df
    )


def read_json_records(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read JSON Lines files, failing the job on any record that does not match the schema."""
    return spark.read.schema(to_ddl(schema)).json(
        path, mode="FAILFAST", recursiveFileLookup=True
    )


def stream_json_records(
    spark: SparkSession, landing: str, schema: Schema, files_per_batch: int
) -> DataFrame:
    """Stream JSON Lines files from a landing directory.

    Malformed records are captured in `CORRUPT_RECORD_COLUMN` so they cannot permanently block the stream.
    """
    reader = spark.readStream.schema(
        to_ddl({**schema, CORRUPT_RECORD_COLUMN: "string"})
    )
    reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.json(
        landing,
        columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN,
        recursiveFileLookup=True,
    )


def stream_raw(
    spark: SparkSession, landing: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a raw table's Parquet files. Without `files_per_batch`, a micro-batch includes all unprocessed files."""
    reader = spark.readStream.schema(to_ddl(RAW_TABLE_SCHEMAS[table]))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing, recursiveFileLookup=True)
