"""Keyed tables registered in the Spark SQL catalog, for consumers that query by table name."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from trastienda.functions.expressions import quoted
from trastienda.operators.keyed import anti_join, update_by_key
from trastienda.operators.rows import conform_to_schema
from trastienda.sources import files
from trastienda.sources.schemas import Schema, to_ddl


def _quote_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class SqlTable:
    """An external Parquet table stored in numbered version directories under `path`.

    The latest committed directory holds the current data, so the table survives the loss of an in-memory catalog.
    """

    def __init__(self, spark: SparkSession, name: str, path: str):
        self.spark = spark
        self.name = ".".join(map(quoted, name.split(".")))
        self.path = path

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def create(self, schema: Schema) -> None:
        """Create the table if it does not exist, re-registering any data committed by a previous process."""
        committed_paths = [
            path
            for path in self._locations()
            if files.exists(self.spark, f"{path}/_SUCCESS")
        ]
        if committed_paths:
            schema = {
                **schema,
                **dict(
                    self.spark.read.parquet(
                        committed_paths[-1], mergeSchema=True
                    ).dtypes
                ),
            }
        location = _quote_string_literal(
            committed_paths[-1] if committed_paths else self._new_location()
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({to_ddl(schema)}) USING parquet LOCATION {location}"
        )
        if committed_paths:
            self._point_to(committed_paths[-1])
            self.add_columns(schema)

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def insert(self, df: DataFrame) -> None:
        """Insert rows by column name, filling missing columns with nulls."""
        conform_to_schema(df, dict(self.read().dtypes)).write.insertInto(self.name)

    def add_columns(self, fields: Schema) -> None:
        """Add any missing columns as nullable, without rewriting existing data."""
        existing_columns = self.read().columns
        missing_fields = {
            name: data_type
            for name, data_type in fields.items()
            if name not in existing_columns
        }
        if missing_fields:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({to_ddl(missing_fields)})"
            )

    def upsert(
        self, updates_df: DataFrame, key: Sequence[str], columns: Sequence[str]
    ) -> None:
        """Update `columns` for existing keys, including with nulls, and insert full rows for new keys.

        Parquet tables do not support MERGE, so the result is written to a new version directory and
        the table location is then switched atomically.
        """
        existing_df = self.read()
        inserts_df = conform_to_schema(
            anti_join(updates_df, existing_df, key), dict(existing_df.dtypes)
        )
        location = self._new_location()
        update_by_key(existing_df, updates_df, key, columns).unionByName(
            inserts_df
        ).write.parquet(location)
        self._point_to(location)

    def _point_to(self, location: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.name} SET LOCATION {_quote_string_literal(location)}"
        )
        self.spark.catalog.refreshTable(self.name)

    def _numbers(self) -> list[int]:
        return sorted(
            int(name)
            for name in files.list_dir(self.spark, self.path)
            if name.isdigit()
        )

    def _locations(self) -> list[str]:
        return [f"{self.path}/{version}" for version in self._numbers()]

    def _new_location(self) -> str:
        return f"{self.path}/{max(self._numbers(), default=-1) + 1}"
