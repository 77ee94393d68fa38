"""Load the two tabs of the stock spreadsheet into their daily history tables."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.functions.expressions import literal, quoted
from trastienda.operators.rows import drop_columns
from trastienda.sources.exports import read_csv_as_strings, cast_to_schema
from trastienda.sources.raw import read_raw
from trastienda.sources.schemas import TIMESTAMP_TYPE, double_fields
from trastienda.sources.tables import ParquetTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StockFamily:
    """Configuration of one tab: its warehouse locations by column name, and the first-tag IDs of its products."""

    name: str
    tab: str
    warehouses: Mapping[str, str]
    tags: tuple[int, ...]


FINISHED_GOODS = StockFamily(
    name="finished",
    tab="PT",
    warehouses={
        "fv_stock": "FV/Stock",
        "melif_stock": "MELIF/Stock",
        "fv_e_commerce": "FV/E-Commerce",
        "fv_ml_stock": "FV/ML/Stock",
        "js_stock": "JS/Stock",
    },
    tags=(1,),
)
MATERIALS = StockFamily(
    name="materials",
    tab="ME-MP",
    warehouses={
        "fv_materias": "FV/Materias Primas y Envases",
        "js_materias": "JS/Materia Prima y Envases",
    },
    tags=(2, 3),
)
FAMILIES = {family.tab: family for family in (FINISHED_GOODS, MATERIALS)}
WAREHOUSES = [*FINISHED_GOODS.warehouses, *MATERIALS.warehouses]
# Sheet columns that hold descriptions and open demand rather than stock quantities.
NON_STOCK_COLUMNS = (
    "tab",
    "nombre",
    "tags",
    "cotizaciones",
    "e_commerce",
    "marketplace",
    "tienda",
)
MAIN_WAREHOUSE = "fv_stock"
ONLINE_WAREHOUSE = "fv_e_commerce"


def read_tab(spark: SparkSession, data_dir: str, family: StockFamily) -> DataFrame:
    return read_raw(spark, data_dir, "stock_sheets").filter(F.col("tab") == family.tab)


def get_stock_history(
    spark: SparkSession, root: str, family: StockFamily
) -> ParquetTable:
    schema = {"sku": "string", **double_fields(*family.warehouses), "date": "date"}
    return ParquetTable(
        spark, f"{root}/history/{family.name}_stock", schema, partition_by="date"
    )


def to_stock_snapshots(sheet_df: DataFrame, family: StockFamily) -> DataFrame:
    """Select a tab's SKU and warehouse columns, with a `date` derived from `read_at`."""
    return sheet_df.select(
        "sku", *family.warehouses, F.col("read_at").cast("date").alias("date")
    )


def append_sheet_history(
    sheet_df: DataFrame,
    path: str,
    drop: Sequence[str] = (),
    drop_suffixes: Sequence[str] = (),
) -> DataFrame:
    """Append sheet rows, without the dropped columns, to the history at `path` and return the history.

    The schema evolves: a new column is added and is null for earlier dates, and a column removed from the
    sheet keeps its earlier values. Reloading the same rows is idempotent.
    """
    df = (
        drop_columns(sheet_df, drop, drop_suffixes)
        .withColumn("date", F.col("read_at").cast("date"))
        .drop("read_at")
    )
    history = ParquetTable(
        sheet_df.sparkSession, path, dict(df.dtypes), partition_by="date"
    )
    stored_schema = history.stored_columns()
    # Column resolution is case-insensitive, so this rename aligns each column's case with the stored schema.
    df = df.withColumnsRenamed({name: name for name in stored_schema})
    merged_schema = {**stored_schema, **dict(df.dtypes), **stored_schema}
    history.schema = {
        **{name: dtype for name, dtype in merged_schema.items() if name != "date"},
        "date": "date",
    }
    log.info("added %d rows to %s", history.append_distinct(df), path)
    return history.read()


def append_stock_history(
    sheet_df: DataFrame,
    root: str,
    family: StockFamily,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Append a tab's warehouse columns and any `extra_columns` to its history.

    A SKU that is read twice in a day has one row if its stock is the same, and two if it changed.
    Deduplication only covers the date partitions being loaded.
    """
    stock_df = sheet_df.select(
        "sku", *family.warehouses, *map(quoted, extra_columns), "read_at"
    )
    return append_sheet_history(
        stock_df, get_stock_history(sheet_df.sparkSession, root, family).path
    )


def load_stock_sheet(
    spark: SparkSession,
    sheet_path: str,
    root: str,
    tab: str,
    read_at: datetime | None = None,
    single_line: bool = False,
    keep_new_columns: bool = False,
    drop: Sequence[str] = NON_STOCK_COLUMNS,
) -> DataFrame:
    """Append the CSV export of a stock tab to its daily history. An unreadable export adds no rows.

    A warehouse column's header may be its name or its location path. Rows are dated by `read_at` if it is
    given, and otherwise by the export's own `read_at` column. An unknown column that is not in `drop` is
    logged, or stored as a new warehouse if `keep_new_columns` is set. Set `single_line` when no cell contains
    a line break, so that a large file can be split across tasks.
    """
    family = FAMILIES[tab]
    aliases = {path: name for name, path in family.warehouses.items()}
    raw_df = read_csv_as_strings(spark, sheet_path, single_line).withColumnsRenamed(
        aliases
    )
    unknown_columns = drop_columns(
        raw_df, ["sku", "read_at", *WAREHOUSES, *drop]
    ).columns
    extra_columns = unknown_columns if keep_new_columns else []
    if unknown_columns != extra_columns:
        log.warning(
            "%s has columns that are not stored: %s",
            sheet_path,
            ", ".join(unknown_columns),
        )
    schema = {"sku": "string", **double_fields(*family.warehouses, *extra_columns)}
    if read_at is None:
        sheet_df = cast_to_schema(raw_df, {**schema, "read_at": TIMESTAMP_TYPE})
    else:
        sheet_df = cast_to_schema(raw_df, schema).withColumn(
            "read_at", literal(read_at)
        )
    return append_stock_history(sheet_df, root, family, extra_columns)
