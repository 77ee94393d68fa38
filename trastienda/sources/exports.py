"""CSV import and export for spreadsheets and other external tools."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from trastienda.functions.expressions import quoted
from trastienda.sources.schemas import Schema, to_ddl
from trastienda.sources.tables import ParquetTable

# RFC 4180 quoting with a header. Null is written as an empty field and an empty string as "".
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_READ_OPTIONS = {
    **CSV_OPTIONS,
    "multiLine": True,
    "recursiveFileLookup": True,
    # Fail on malformed records or mismatched headers instead of returning nulls.
    "mode": "FAILFAST",
    "enforceSchema": False,
    # Use a Unicode noncharacter as the null marker so that the reader does not turn "" into null.
    "nullValue": chr(0xFFFF),
}
# Multiline CSV files are not splittable, and this is close to the row limit of a spreadsheet.
ROWS_PER_FILE = 1_000_000


def _is_nested(data_type: str) -> bool:
    return data_type.startswith(("array", "struct", "map"))


def serialize_nested_columns(df: DataFrame) -> DataFrame:
    """Serialize array, struct and map columns to JSON strings, for sinks that do not support nested types."""
    return df.withColumns(
        {
            name: F.to_json(quoted(name))
            for name, dtype in df.dtypes
            if _is_nested(dtype)
        }
    )


class CsvExport(ParquetTable):
    """A table stored as CSV files with headers. Nested columns are written as JSON strings."""

    # Disable compaction because downstream tools consume the batches individually.
    MAX_BATCHES = math.inf

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        writer = serialize_nested_columns(df).write.format("csv")
        return writer.options(
            **CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=ROWS_PER_FILE
        )

    def _scan(self, paths: list[str]) -> DataFrame:
        nested_fields = {
            name: dtype for name, dtype in self.schema.items() if _is_nested(dtype)
        }
        csv_schema = {**self.schema, **dict.fromkeys(nested_fields, "string")}
        df = (
            self.spark.read.schema(to_ddl(csv_schema))
            .options(**_READ_OPTIONS, lineSep="\n")
            .csv(paths)
        )
        return df.withColumns(
            {
                name: F.from_json(quoted(name), dtype)
                for name, dtype in nested_fields.items()
            }
        )


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the export at `path` and return its rows. The previous export is preserved if the write fails."""
    return CsvExport(df.sparkSession, path, dict(df.dtypes)).publish(df)


def append_csv(df: DataFrame, path: str, reset: bool = False) -> int:
    """Append a batch to the export at `path`, or overwrite it if `reset`. Return the number of rows written."""
    export = CsvExport(df.sparkSession, path, dict(df.dtypes))
    return export.replace(df) if reset else export.append(df)


def _cast_cell(name: str, data_type: str) -> Column:
    raw_value = F.col(quoted(name))
    if data_type == "string":
        return raw_value
    parsed_value = (
        F.from_json(raw_value, data_type)
        if _is_nested(data_type)
        else raw_value.try_cast(data_type)
    )
    cast_error = F.raise_error(
        F.concat(F.lit(f"column {name} expects {data_type} but holds: "), raw_value)
    )
    return F.coalesce(parsed_value, F.when(F.trim(raw_value) != "", cast_error)).alias(
        name
    )


def read_csv_as_strings(
    spark: SparkSession, path: str | list[str], single_line: bool = False
) -> DataFrame:
    """Read CSV files with every column as a string.

    Each file is read by a single task. Set `single_line` to allow splitting when no field contains a line break.
    """
    return spark.read.options(**_READ_OPTIONS).csv(path, multiLine=not single_line)


def cast_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Cast columns to `schema`, failing on missing columns or invalid values. Blanks cast to null, except as strings."""
    return df.select(
        *(_cast_cell(name, data_type) for name, data_type in schema.items())
    )


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: Schema,
    aliases: Mapping[str, str] | None = None,
    single_line: bool = False,
) -> DataFrame:
    """Read the columns of `schema` by name from CSV files, ignoring column order and extra columns.

    `aliases` maps alternative header names to the column names in `schema`.
    """
    return cast_to_schema(
        read_csv_as_strings(spark, path, single_line).withColumnsRenamed(
            dict(aliases or {})
        ),
        schema,
    )


def read_export_or_empty(
    spark: SparkSession, path: str, schema: Schema, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read the selected columns of an export, treating empty strings as null like a spreadsheet does.

    Return an empty DataFrame with the expected schema if the export does not exist yet.
    """
    df = CsvExport(spark, path, schema).read().select(*map(quoted, columns or schema))
    string_columns = [name for name in df.columns if schema[name] == "string"]
    return df.withColumns(
        {name: F.nullif(F.col(quoted(name)), F.lit("")) for name in string_columns}
    )
