"""Versioned Parquet tables that can be replaced or appended to during concurrent reads.

A table is a directory of standard Spark outputs laid out as `version=<n>/batch=<m>`. A replace creates a
new version, and an append adds a batch to the current one. A batch is committed once Spark writes its
`_SUCCESS` marker, so an interrupted write leaves the table unchanged. Files are never overwritten or
deleted. Only one writer at a time is supported. Batch tags are empty marker files named `_<tag>-<number>`.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from trastienda.functions.expressions import literal, quoted
from trastienda.operators.keyed import latest_by, anti_join
from trastienda.operators.rows import conform_to_schema, empty_table, distinct_new_rows
from trastienda.sources import files
from trastienda.sources.schemas import Schema, to_ddl
from trastienda.sources.scratch import materialize

_MARK_SUCCESS_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# An empty partitioned batch has no data files, so its schema is stored in this hidden directory.
_EMPTY_SCHEMA_PATH = "_blank/columns"
_SUCCESS = "SUCCESS"
_ROWS = "rows"
_MERGED_FROM = "merged_from"


def _parse_batch_number(folder: str) -> int:
    return int(folder.rpartition("=")[2])


class ParquetTable:
    """A Parquet table, optionally partitioned by one low-cardinality column."""

    MAX_BATCHES = 32

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = partition_by

    def folders(self) -> list[str]:
        """Return the directories of the active batches, oldest first."""
        return list(self._live_batches())

    def superseded_folders(self) -> list[str]:
        """Return old versions and compacted batches, which a retention policy may delete once their readers finish."""
        versions = self._versions()
        current_version = self._current_version()
        active_folders = self.folders()
        compacted_folders = [
            folder for folder in self._batches() if folder not in active_folders
        ]
        return (
            [*versions[: versions.index(current_version)], *compacted_folders]
            if current_version
            else []
        )

    def exists(self) -> bool:
        return self._current_version() is not None

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame if the table has never been written."""
        folders = self.folders()
        return self._scan(folders) if folders else empty_table(self.spark, self.schema)

    def stored_columns(self) -> Schema:
        """Return the stored schema of the latest batch, which may differ from the declared schema."""
        if not (folders := self.folders()):
            return {}
        schema_path = f"{folders[-1]}/{_EMPTY_SCHEMA_PATH}"
        return dict(
            self.spark.read.parquet(
                schema_path if files.exists(self.spark, schema_path) else folders[-1]
            ).dtypes
        )

    def count(self) -> int:
        """Return the row count from batch tags. A batch is scanned only if a run stopped before tagging it."""
        return sum(self._batch_sizes().values())

    def last_tag(self, name: str) -> int | None:
        """Return the tag's value from the latest batch that has it, or None."""
        return next(
            (
                tags[name]
                for tags in reversed(self._live_batches().values())
                if name in tags
            ),
            None,
        )

    def partitions(self) -> list[str]:
        """Return the non-null partition values as they appear in directory names."""
        names = (
            name
            for folder in self.folders()
            for name in files.list_dir(self.spark, folder)
        )
        return sorted(
            {name.partition("=")[2] for name in names} - {"", _NULL_PARTITION}
        )

    def read_partitions_of(self, rows: DataFrame) -> DataFrame:
        """Read the partitions that `rows` would be written to, plus the null partition."""
        if self.partition_by is None or not self.exists():
            return self.read()
        partition_col = F.col(self.partition_by)
        partition_values = rows.agg(F.collect_set(partition_col)).first()[0]
        return self.read().filter(
            partition_col.isin(*map(literal, partition_values)) | partition_col.isNull()
        )

    def replace(self, rows: DataFrame, *, regroup: bool = True, **tags: int) -> int:
        """Replace the table contents with `rows` and return the number of rows written.

        By default, rows are rebalanced by the partition column to avoid small files. Setting `regroup=False`
        skips that shuffle, but each task then writes one file for every table partition it has rows for.
        """
        return self._write(
            rows, f"{self._next_folder(self.path, 'version')}/batch=0", tags, regroup
        )

    def publish(self, rows: DataFrame) -> DataFrame:
        """Replace the table contents and read them back from storage."""
        self.replace(rows)
        return self.read()

    def append(self, rows: DataFrame, *, regroup: bool = True, **tags: int) -> int:
        """Append rows and return their count. Tags commit atomically with the rows. See `replace` for `regroup`."""
        row_count = self._add_batch(rows, tags, regroup)
        if len(self.folders()) > self.MAX_BATCHES:
            self._reduce_batches()
        return row_count

    def append_distinct(self, rows: DataFrame) -> int:
        """Deduplicate `rows` and append those not already stored. Only the affected partitions are read."""
        rows = conform_to_schema(rows, self.schema)
        if self.partition_by is not None and self.exists():
            rows = materialize(rows)
        return self.append(distinct_new_rows(rows, self.read_partitions_of(rows)))

    def compact(self) -> None:
        """Compact all batches into a single batch."""
        self.replace(self.read(), **self._own_tags())

    def _add_batch(
        self, rows: DataFrame, tags: Mapping[str, int], regroup: bool = True
    ) -> int:
        if version := self._current_version():
            return self._write(rows, self._next_folder(version, "batch"), tags, regroup)
        return self.replace(rows, regroup=regroup, **tags)

    def _reduce_batches(self) -> None:
        """Compact recent batches. To limit rewrites, skip leading batches larger than all later ones combined."""
        folders, sizes = zip(*self._batch_sizes().items())
        start_index = next(
            (i for i in range(len(sizes) - 1) if sizes[i] <= sum(sizes[i + 1 :])),
            len(sizes) - 2,
        )
        tags = {
            **self._own_tags(),
            _MERGED_FROM: _parse_batch_number(folders[start_index]),
        }
        self._add_batch(self._scan(list(folders[start_index:])), tags)

    def _batches(self) -> dict[str, dict[str, int]]:
        """Return the current version's committed batch directories and their tags, oldest first."""
        version = self._current_version()
        batch_tags = defaultdict(dict)
        for path in (
            files.glob_paths(self.spark, version, "batch=*/_*") if version else ()
        ):
            folder, _, marker_name = path.rpartition("/_")
            tag, _, value = marker_name.partition("-")
            if value.isdigit() or tag == _SUCCESS:
                batch_tags[_parse_batch_number(folder)][tag] = int(value or 0)
        return {
            f"{version}/batch={number}": batch_tags[number]
            for number in sorted(batch_tags)
            if _SUCCESS in batch_tags[number]
        }

    def _live_batches(self) -> dict[str, dict[str, int]]:
        active = {}
        for folder, tags in self._batches().items():
            if _MERGED_FROM in tags:
                active = {
                    path: active[path]
                    for path in active
                    if _parse_batch_number(path) < tags[_MERGED_FROM]
                }
            active[folder] = tags
        return active

    def _own_tags(self) -> dict[str, int]:
        tags = (
            tag
            for batch_tags in self._live_batches().values()
            for tag in batch_tags.items()
        )
        return {
            name: value
            for name, value in tags
            if name not in (_SUCCESS, _ROWS, _MERGED_FROM)
        }

    def _batch_sizes(self) -> dict[str, int]:
        batches = self._live_batches().items()
        return {
            folder: tags[_ROWS] if _ROWS in tags else self._scan([folder]).count()
            for folder, tags in batches
        }

    def _scan(self, folders: list[str]) -> DataFrame:
        return self._scan_batches(folders).select(*map(quoted, self.schema))

    def _scan_batches(self, folders: list[str]) -> DataFrame:
        """Read the given batch directories, including the `batch` partition column."""
        return (
            self.spark.read.schema(to_ddl(self.schema))
            .option("basePath", self.path)
            .parquet(*folders)
        )

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        if self.partition_by is None:
            return rows.write.format("parquet")
        return (
            rows.write.format("parquet")
            .option("compression", "zstd")
            .partitionBy(self.partition_by)
        )

    def _write(
        self,
        rows: DataFrame,
        folder: str,
        tags: Mapping[str, int],
        regroup: bool = True,
    ) -> int:
        for name, value in tags.items():
            files.touch(self.spark, f"{folder}/_{name}-{value}")
        rows = conform_to_schema(rows, self.schema)
        if self.partition_by is not None and regroup:
            # Rebalance to avoid small files while still splitting large partitions across tasks.
            rows = rows.hint("rebalance", self.partition_by)
        observation = Observation()
        writer = self._writer(rows.observe(observation, F.count("*").alias("rows")))
        writer.option(_MARK_SUCCESS_KEY, "true").mode(
            "append" if tags else "errorifexists"
        ).save(folder)
        if self.partition_by is not None and not observation.get["rows"]:
            empty_table(self.spark, self.schema).write.parquet(
                f"{folder}/{_EMPTY_SCHEMA_PATH}"
            )
        files.touch(self.spark, f"{folder}/_{_ROWS}-{observation.get['rows']}")
        return observation.get["rows"]

    def _numbers(self, folder: str, level: str) -> list[int]:
        name_parts = (
            name.partition("=") for name in files.list_dir(self.spark, folder)
        )
        return sorted(
            int(number)
            for prefix, _, number in name_parts
            if prefix == level and number.isdigit()
        )

    def _next_folder(self, parent: str, level: str) -> str:
        return f"{parent}/{level}={max(self._numbers(parent, level), default=-1) + 1}"

    def _versions(self) -> list[str]:
        return [
            f"{self.path}/version={number}"
            for number in self._numbers(self.path, "version")
        ]

    def _current_version(self) -> str | None:
        for version in reversed(self._versions()):
            if files.exists(self.spark, f"{version}/batch=0/_SUCCESS"):
                return version
        return None


class KeyedTable(ParquetTable):
    """A merge-on-read table with one row per non-null key.

    An upsert writes only the incoming rows, and reads resolve each key to its latest batch. The schema
    includes the latest batch's columns, so a column added by one job is preserved by the others.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: Schema, key: Sequence[str]
    ):
        super().__init__(spark, path, schema)
        self.key = list(key)
        self.schema = {**schema, **self.stored_columns()}

    def create(self) -> None:
        """Create an empty table with this schema if it does not exist."""
        if not self.exists():
            self.replace(empty_table(self.spark, self.schema))

    def add_columns(self, fields: Schema) -> None:
        """Add any missing columns as nullable, without rewriting existing data."""
        missing_fields = {
            name: data_type
            for name, data_type in fields.items()
            if name not in self.schema
        }
        if missing_fields:
            self.schema = {**self.schema, **missing_fields}
            self._add_batch(empty_table(self.spark, self.schema), {})

    def upsert(self, rows: DataFrame) -> int:
        """Idempotently insert or overwrite full rows. `rows` must have at most one row per key."""
        return self.append(rows)

    def count(self) -> int:
        return self.read().count()

    def _reduce_batches(self) -> None:
        self.compact()

    def _scan(self, folders: list[str]) -> DataFrame:
        base_df = super()._scan(folders[:1])
        if len(folders) == 1:
            return base_df
        updates_df = self._scan_batches(folders[1:])
        latest_df = latest_by(updates_df, self.key, ["batch"]).select(
            *map(quoted, self.schema)
        )
        return anti_join(base_df, updates_df, self.key).unionByName(latest_df)
