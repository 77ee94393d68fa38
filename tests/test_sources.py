"""Tests for table storage, CSV I/O and JDBC. Corrupt files and edge-case strings are synthetic."""

import csv
import random
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_rows,
    with_task_failure,
    create_df,
    make_landing_records,
    to_sorted_tuples,
)
from trastienda.sources.exports import (
    CsvExport,
    append_csv,
    read_csv,
    read_export_or_empty,
    write_csv,
)
from trastienda.sources.feeds import read_feed
from trastienda.sources.jdbc import JdbcDatabase
from trastienda.sources.raw import read_raw
from trastienda.sources.scratch import broadcast_if_small, new_scratch_path
from trastienda.sources.sql_tables import SqlTable
from trastienda.sources.tables import KeyedTable, ParquetTable

SCHEMA = {"id": "int", "name": "string"}


@pytest.mark.parametrize("kind", [ParquetTable, CsvExport])
def test_table_writes_are_atomic(spark, root, kind):
    table = kind(spark, root, SCHEMA)
    assert table.read().dtypes == list(SCHEMA.items()) and table.read().isEmpty()
    assert table.append(create_df(spark, SCHEMA, [(1, "a")])) == 1
    for write in (table.replace, table.append):
        with pytest.raises(Exception, match="stopped"):
            write(
                with_task_failure(create_df(spark, SCHEMA, [(8, "lost"), (9, "lost")]))
            )
        assert to_sorted_tuples(table.read()) == [(1, "a")]

    table.append(create_df(spark, SCHEMA, [(2, "b")]))
    snapshot_df = table.read()
    table.replace(snapshot_df.filter("id = 2"))
    assert to_sorted_tuples(table.read()) == [(2, "b")]
    assert to_sorted_tuples(snapshot_df) == [(1, "a"), (2, "b")]
    assert table.superseded_folders() == [f"{root}/version=0", f"{root}/version=1"]


def test_append_distinct_skips_existing_rows_and_prunes_partitions(spark, root):
    schema = {"id": "int", "name": "string", "day": "date"}
    monday = date(2025, 6, 2)
    tuesday = date(2025, 6, 3)
    table = ParquetTable(spark, root, schema, partition_by="day")
    rows = [(1, None, tuesday), (1, None, tuesday), (2, "b", None)]
    assert (
        table.append_distinct(create_df(spark, schema, [*rows, (1, "a", monday)])) == 3
    )
    for file in Path(root).glob(f"**/day={monday}/*.parquet"):
        file.write_text("must not be opened")
    assert (
        table.append_distinct(create_df(spark, schema, [*rows, (1, "c", tuesday)])) == 1
    )


def test_keyed_table_keeps_latest_row_after_compaction_and_schema_evolution(
    spark, root
):
    table = KeyedTable(spark, root, SCHEMA, ["id"])
    table.MAX_BATCHES = 3
    for batch in ([(1, "a"), (2, "a")], [(1, "b"), (3, "b")], [(1, None)]):
        table.upsert(create_df(spark, SCHEMA, batch))
    assert_rows(table.read(), [(1, None), (2, "a"), (3, "b")])
    table.add_columns({"extra": "bigint"})

    reopened_table = KeyedTable(spark, root, SCHEMA, ["id"])
    reopened_table.MAX_BATCHES = 3
    reopened_table.upsert(
        create_df(spark, {**SCHEMA, "extra": "bigint"}, [(3, "c", 5)])
    )
    assert len(reopened_table.folders()) == 1
    assert_rows(reopened_table.read(), [(1, None, None), (2, "a", None), (3, "c", 5)])


def test_csv_round_trips_arbitrary_strings_and_matches_stdlib_reader(spark, root):
    rng = random.Random(9)
    tokens = [
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "007",
        "ñ🌿",
        "None",
        "name",
        "\xa0",
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(6))) for _ in range(1500)]
    rows = [
        *zip(texts, reversed(texts)),
        (None, None),
        ("first", "second"),
        ("x" * 100_000, None),
    ]
    assert_rows(
        write_csv(
            create_df(spark, "first string, second string", rows).repartition(3), root
        ),
        rows,
    )

    stdlib_rows = []
    for file in Path(root).rglob("*.csv"):
        with file.open(newline="", encoding="utf-8") as csv_file:
            stdlib_rows += [
                (record["first"], record["second"])
                for record in csv.DictReader(csv_file)
            ]
    assert sorted(stdlib_rows) == sorted(
        (first or "", second or "") for first, second in rows
    )


def test_csv_round_trips_typed_and_nested_values(spark, root):
    schema = "`FV/Prod. 1` double, price decimal(18,2), day date, at timestamp_ntz, flag boolean, tags array<string>"
    rows = [
        (
            1 / 3,
            Decimal("-0.10"),
            date(2025, 1, 2),
            datetime(2024, 9, 8, 0, 30, 0, 123456),
            True,
            ['a,"b"', None],
        ),
        (float("-inf"), None, None, None, None, []),
        (None,) * 6,
    ]
    assert_rows(write_csv(create_df(spark, schema, rows), root), rows)


def test_export_supports_reset_append_and_column_selection(spark, root):
    assert read_export_or_empty(spark, root, SCHEMA, ["name"]).dtypes == [
        ("name", "string")
    ]
    append_csv(create_df(spark, SCHEMA, [(0, "old")]), root)
    append_csv(create_df(spark, SCHEMA, [(1, "007")]), root, reset=True)
    append_csv(create_df(spark, SCHEMA, [(2, "")]), root)
    assert_rows(
        read_export_or_empty(spark, root, SCHEMA, ["name"]), [("007",), (None,)]
    )


def test_external_csv_is_read_by_column_name(spark, tmp_path):
    (tmp_path / "good.csv").write_bytes(
        b'note,name,id\r\nx,007,1\r\n"two\nlines",, \r\n'
    )
    assert_rows(
        read_csv(spark, str(tmp_path / "good.csv"), SCHEMA), [(1, "007"), (None, None)]
    )
    (tmp_path / "bad.csv").write_text("id,name\n#REF!,a\n")
    with pytest.raises(Exception, match="column id expects int"):
        read_csv(spark, str(tmp_path / "bad.csv"), SCHEMA).collect()


def test_sql_table_create_add_columns_and_upsert_are_idempotent(spark, root):
    table = SqlTable(spark, "keyed_names", root)
    table.create(SCHEMA)
    table.insert(create_df(spark, "name string, id int", [("a", 1), ("b", 2)]))
    updates_df = create_df(
        spark,
        "id int, name string, status string",
        [(1, "ignored", "on"), (3, "c", None)],
    )
    for _ in range(2):
        table.create(SCHEMA)
        table.add_columns({"status": "string"})
        table.upsert(updates_df, ["id"], ["status"])
        assert_rows(
            spark.table("keyed_names"), [(1, "a", "on"), (2, "b", None), (3, "c", None)]
        )


def test_jdbc_table_supports_append_add_columns_and_update_by_key(spark, tmp_path):
    # Derby runs embedded and in memory, so no database server is needed.
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    database = JdbcDatabase(spark, "jdbc:derby:memory:catalog;create=true")
    df = create_df(
        spark,
        "id bigint, name string, vector array<float>",
        [(1, "a", [0.5]), (2, "b", None)],
    )
    database.append_table(df, "products")
    database.append_table(df.filter("id = 1").withColumn("id", F.lit(30)), "products")
    for _ in range(2):
        database.add_columns("products", {"erp_id": "BIGINT"})
    updates_df = create_df(
        spark,
        "id bigint, name string, erp_id bigint",
        [(1, None, 7), (4, "unknown", 8)],
    )
    database.update_by_key(updates_df, "products", ["id"], ["name", "erp_id"])

    stored_df = database.scan_table("products", split_by="id", connections=3)
    assert stored_df.rdd.getNumPartitions() == 3
    assert_rows(
        stored_df,
        [(1, None, "[0.5]", 7), (2, "b", None, None), (30, "a", "[0.5]", None)],
    )
    assert database.scan_table("products", ["name"]).columns == ["name"]


def test_broadcast_hint_is_added_only_below_size_limit(spark):
    df = spark.range(100).withColumn("text", F.lit("x" * 100))
    plans = [
        broadcast_if_small(df, limit)._jdf.queryExecution().analyzed().toString()
        for limit in (5_000, 50_000)
    ]
    assert ["strategy=broadcast" in plan for plan in plans] == [False, True]


def test_scratch_path_requires_shared_storage_on_cluster():
    def make_cluster_session(conf: dict[str, str]) -> SimpleNamespace:
        context = SimpleNamespace(
            master="yarn", getCheckpointDir=lambda: conf.get("spark.checkpoint.dir")
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert new_scratch_path(
        make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
    ).startswith("hdfs:///shared/")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_cluster_session({}))


def test_compaction_merges_small_batches_and_skips_large_batch(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path / "a table"), SCHEMA, partition_by="name")
    table.MAX_BATCHES = 3
    table.append(
        create_df(spark, SCHEMA, [(row_id, "old") for row_id in range(100)]), delivery=0
    )
    large_batch_dir = table.folders()[0]
    for batch_id in range(1, 6):
        table.append(create_df(spark, SCHEMA, [(-batch_id, None)]), delivery=batch_id)
        assert table.folders()[0] == large_batch_dir and len(table.folders()) <= 3
    assert sorted(to_sorted_tuples(table.read(), "id")) == [
        (row_id,) for row_id in range(-5, 100)
    ]
    assert (table.count(), table.last_tag("delivery"), table.partitions()) == (
        105,
        5,
        ["old"],
    )
    # Three single-row batches are compacted first. The result is larger than the next two, so those compact separately.
    assert len(table.superseded_folders()) == 3 + 2


def test_single_line_csv_is_split_into_multiple_partitions(spark, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": "10000"})
    csv_path = tmp_path / "large.csv"
    csv_path.write_text(
        "name,id\n" + "".join(f'"a, ""b""",{row_id}\n' for row_id in range(5000))
    )
    df = read_csv(spark, str(csv_path), SCHEMA, single_line=True)
    assert df.rdd.getNumPartitions() > 5
    assert_rows(df, [(row_id, 'a, "b"') for row_id in range(5000)])


@pytest.mark.parametrize(("allowed", "ids"), [("true", [(2,)]), ("false", [])])
def test_read_feed_respects_and_preserves_duplicate_json_keys_config(
    spark, configure, raw, allowed, ids
):
    configure({"spark.sql.variant.allowDuplicateKeys": allowed})
    records = read_raw(
        spark,
        raw(api_records=make_landing_records("tags", ['{"id": 1, "id": 2}'])),
        "api_records",
    )
    assert to_sorted_tuples(read_feed(records, "tags"), "id") == ids
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == allowed
