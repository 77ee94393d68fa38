"""Helpers for building test inputs and comparing results."""

import json
import math
import os
import random
from collections.abc import Callable, Iterable, Mapping
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trastienda.sources.schemas import RAW_TABLE_SCHEMAS, Schema, to_ddl

_RECORD_IDS = count()


def get_sample_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def _to_arrow_table(schema: Schema | str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema if isinstance(schema, str) else to_ddl(schema))
    )
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    assert all(set(record) <= set(arrow_schema.names) for record in records)
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(
    spark: SparkSession, schema: Schema | str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    return spark.createDataFrame(
        _to_arrow_table(schema, rows),
        schema if isinstance(schema, str) else to_ddl(schema),
    )


def make_landing_records(
    feed: str,
    payloads: Iterable[dict | str | None],
    pulled_at: datetime = datetime(2025, 6, 1),
) -> list[dict]:
    """Build landing table records in ingestion order. Dicts are serialized to JSON; strings are used as is."""
    raw_payloads = (
        json.dumps(payload) if isinstance(payload, dict) else payload
        for payload in payloads
    )
    return [
        {
            "record_id": next(_RECORD_IDS),
            "feed": feed,
            "pulled_at": pulled_at,
            "payload": payload,
        }
        for payload in raw_payloads
    ]


def make_large_sales_tables() -> tuple[dict[str, list[dict]], int]:
    """Return raw tables with 1,200 distinct lines and a few duplicates per ERP, and the description bytes per ERP."""
    rng = random.Random(0)
    # Random descriptions are incompressible, so they dominate the shuffle size.
    items = [
        {"items_product_description": rng.randbytes(1000).hex()} for _ in range(1200)
    ]
    days = [datetime(2025, 6, 30) - timedelta(days=n) for n in range(120)]
    orders = [
        {
            "salesinvoiceid": str(n),
            "docnumber": str(n),
            "issueddate": str(day),
            "booked_at": day,
        }
        for n, day in enumerate(days)
    ]
    lines = [{"sale_order": str(n % len(days)), **item} for n, item in enumerate(items)]
    legacy_lines = [
        {"salesinvoiceid": "V1", "issueddate": "20230105", **item} for item in items
    ]
    tables = {
        "erp_orders": orders,
        "erp_order_lines": lines + lines[::50],
        "legacy_lines": legacy_lines + legacy_lines[::50],
    }
    return tables, 2000 * len(items)


def with_task_failure(df: DataFrame) -> DataFrame:
    """Return a DataFrame with the same schema whose tasks fail when it is evaluated."""
    return df.repartition(2).where(
        F.assert_true(F.spark_partition_id() < 0, "stopped").isNull()
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def collect_task_events(
    spark: SparkSession, folder: Path, action: Callable[[], object]
) -> list[dict]:
    """Run `action` and return its task events from a Spark event log written to `folder`."""
    folder.mkdir()
    jvm, sc = spark._jvm, spark._jsc.sc()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        sc.hadoopConfiguration(),
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        action()
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (folder / "events").read_bytes().splitlines())
    return [event for event in events if "Task Metrics" in event]


def sum_shuffle_writes(task_events: Iterable[dict], unit: str = "Bytes") -> int:
    """Sum the shuffle write metric across tasks. `unit` is `Bytes` or `Records`."""
    return sum(
        event["Task Metrics"]["Shuffle Write Metrics"][f"Shuffle {unit} Written"]
        for event in task_events
    )


def list_files(folder: str) -> list[Path]:
    return sorted(Path(folder).rglob("*"))


def write_rows(path: Path, table: str, rows: Iterable[Mapping | tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(RAW_TABLE_SCHEMAS[table], rows), path)


def write_raw(folder: Path, **tables: Iterable[Mapping | tuple]) -> str:
    """Write all raw tables to `folder` as Parquet and return its path. Omitted tables are written empty."""
    for table in {*RAW_TABLE_SCHEMAS, *tables}:
        write_rows(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def _sort_key(row: tuple) -> tuple:
    non_float_key = ["" if isinstance(value, float) else repr(value) for value in row]
    return non_float_key, [value for value in row if isinstance(value, float)]


def to_sorted_tuples(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, optionally selecting only `columns`."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return sort_rows(
        zip(*(table[name].to_pylist() for name in columns or table.column_names))
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=_sort_key)


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_rows(result: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that the result contains exactly the expected rows, ignoring order."""
    actual = to_sorted_tuples(result)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {actual_row}, wanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    with duckdb.connect() as connection:
        relation = connection.from_arrow(table.slice(0, 0))
        return list(zip(relation.columns, map(str, relation.types)))


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the result has the same column names, types and rows as the reference SQL run in DuckDB."""
    actual = result.toArrow()
    expected = run_sql(sql, data_dir)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_rows(actual, to_sorted_tuples(expected))
