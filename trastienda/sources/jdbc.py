"""JDBC access to relational tables, for applications that cannot read Parquet."""

import uuid
from collections.abc import Mapping, Sequence
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

from trastienda.sources.exports import serialize_nested_columns


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


class JdbcDatabase:
    """A database accessed through a JDBC URL. The JDBC driver must be on Spark's classpath.

    `properties` are passed to the driver and include the user and password. Table names are not quoted or escaped.
    """

    def __init__(
        self, spark: SparkSession, url: str, properties: Mapping[str, str] | None = None
    ):
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})

    def scan_table(
        self,
        table: str,
        columns: Sequence[str] | None = None,
        split_by: str | None = None,
        connections: int = 8,
    ) -> DataFrame:
        """Read a table or a subset of its columns. Set `split_by` to an integer column for a partitioned read."""
        partition_options = {}
        if split_by:
            column = _quote_identifier(split_by)
            bounds_query = f"(SELECT MIN({column}) AS low, MAX({column}) AS high FROM {table}) bounds"
            low, high = self.spark.read.jdbc(
                self.url, bounds_query, properties=self.properties
            ).first()
            if low is not None:
                partition_options = {
                    "column": split_by,
                    "lowerBound": low,
                    "upperBound": high,
                    "numPartitions": connections,
                }
        df = self.spark.read.jdbc(
            self.url, table, properties=self.properties, **partition_options
        )
        return df.select(*columns) if columns else df

    def append_table(self, df: DataFrame, table: str) -> None:
        """Append rows, creating the table from their schema if needed. Nested columns are stored as JSON strings."""
        serialize_nested_columns(df).write.jdbc(
            self.url, table, mode="append", properties=self.properties
        )

    def add_columns(self, table: str, fields: Mapping[str, str]) -> None:
        """Add any missing columns as nullable. `fields` maps column names to database-native types."""
        existing_columns = self.scan_table(table).columns
        for name, column_type in fields.items():
            if name not in existing_columns:
                self._execute(
                    f"ALTER TABLE {table} ADD COLUMN {_quote_identifier(name)} {column_type}"
                )

    def update_by_key(
        self,
        updates_df: DataFrame,
        table: str,
        key: Sequence[str],
        columns: Sequence[str],
    ) -> None:
        """Update `columns` from `updates_df`, which must have one row per key. Nulls overwrite existing values.

        Executors write to a staging table, and a single MERGE then applies the updates atomically.
        """
        staging_table = f"staged_{uuid.uuid4().hex}"
        self.append_table(updates_df.select(*key, *columns), staging_table)
        join_condition = " AND ".join(
            f"t.{name} = s.{name}" for name in map(_quote_identifier, key)
        )
        assignments = ", ".join(
            f"{name} = s.{name}" for name in map(_quote_identifier, columns)
        )
        merge_sql = f"MERGE INTO {table} t USING {staging_table} s ON ({join_condition}) WHEN MATCHED THEN UPDATE SET {assignments}"
        try:
            self._execute(merge_sql)
        finally:
            self._execute(f"DROP TABLE {staging_table}")

    def _execute(self, statement: str) -> None:
        java = self.spark._jvm.java
        java_properties = java.util.Properties()
        for name, value in self.properties.items():
            java_properties.setProperty(name, value)
        with closing(
            java.sql.DriverManager.getConnection(self.url, java_properties)
        ) as connection:
            connection.createStatement().executeUpdate(statement)
