"""Spark source and sink for web archives (WARC). Archives of any size are split and read in parallel.

Executors open the files through PyArrow, so a folder may be local, on HDFS, S3 or Google Cloud Storage.
"""

import base64
import hashlib
import posixpath
import string
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from trastienda.llm.corpus import read_corpus
from trastienda.llm.warc_format import (
    ArchiveReader,
    Record,
    encode_record,
    parse_message,
    encode_message,
)
from trastienda.llm.words import iter_text_chunks
from trastienda.operators.keyed import join_skewed
from trastienda.sources.files import exists, touch
from trastienda.sources.scratch import broadcast_if_small, new_scratch_path, stage

MIN_REVISIT_BYTES = 1000
BATCH_BYTES = 2**23
MIN_RANGE_BYTES, MAX_RANGE_BYTES = 2**17, 2**27
RANGES_PER_CORE = 4
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID_HEADER = "Page-ID"
RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "url": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _encode_uri(url: str | None) -> str:
    """Percent-encode spaces, control characters and non-ASCII characters to prevent header injection."""
    return quote(url, safe=string.punctuation) if url else "about:blank"


def _record_id(page_id: int | None, digest: bytes) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{digest.hex()}').urn}>"


def _encode_page(page: dict, date: str) -> bytes:
    payload, original = page["text"], page["original"]
    digest = hashlib.sha1(payload, usedforsecurity=False).digest()
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page["page_id"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest).decode()}",
        PAGE_ID_HEADER: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers["WARC-Profile"] = REVISIT_PROFILE
        headers["WARC-Refers-To"] = _record_id(original["page_id"], digest)
        headers["WARC-Refers-To-Target-URI"] = _encode_uri(original["url"])
        headers["WARC-Refers-To-Date"] = date
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    return encode_record(
        headers,
        encode_message("HTTP/1.1 200 OK", http_headers, b"" if original else payload),
    )


def _write_partition(
    batches: Iterator[pa.RecordBatch], folder: str, date: str
) -> Iterator[pa.RecordBatch]:
    """Write a partition to a hidden temporary file, then rename it, so task retries leave one complete archive."""
    pages = (page for chunk in iter_text_chunks(batches) for page in chunk.to_pylist())
    if (first_page := next(pages, None)) is None:
        return
    file_system, path = _resolve_filesystem(folder)
    file_system.create_dir(path)
    file_name = f"part-{TaskContext.get().partitionId():06}.warc.gz"
    temp_path = posixpath.join(path, f".{uuid.uuid4().hex}.open")
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as archive:
        n_records = sum(
            archive.write(_encode_page(page, date)) > 0
            for page in chain([first_page], pages)
        )
    file_system.move(temp_path, posixpath.join(path, file_name))
    yield pa.record_batch({"records": [n_records]})


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Find the `original` of each duplicate page. Shuffles digests, not payloads; SHA-1 is too weak a dedup key."""
    digests = stage(
        pages.where(F.length("text") >= min_bytes).select("page_id", "url", "content")
    )
    originals = digests.groupBy("content").agg(
        F.max(F.struct("page_id", "url")).alias("original")
    )
    duplicates = join_skewed(digests, originals, "content").where(
        F.col("page_id") < F.col("original.page_id")
    )
    return duplicates.select("page_id", "content", "original").distinct()


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> int:
    """Write one record per row of `pages(page_id, url, html)` to a new folder and return the record count.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id is written as
    the response and the others as revisit records. A null `html` becomes an empty payload, and a null URL becomes
    `about:blank`. A page with a null id is always a response, and duplicate rows each get a record. A `_SUCCESS`
    marker is written on completion.
    """
    spark = pages.sparkSession
    if exists(spark, folder):
        raise FileExistsError(folder)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select(
        "page_id",
        "url",
        payload.alias("text"),
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    pages = pages.join(
        broadcast_if_small(_find_revisits(pages, min_revisit_bytes)),
        ["page_id", "content"],
        "left",
    )
    date = f"{(captured_at or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    partition_counts = pages.drop("content").mapInArrow(
        partial(_write_partition, folder=folder, date=date), "records long"
    )
    n_records = partition_counts.agg(F.sum("records")).first()[0] or 0
    touch(spark, f"{folder}/_SUCCESS")
    return n_records


def _record_to_row(path: str, record: Record) -> dict:
    headers = record.headers
    is_http = headers.get("content-type", "").startswith("application/http")
    http_headers, payload = (
        parse_message(record.block) if is_http else ({}, record.block)
    )
    warc_fields = (
        headers["warc-type"],
        headers.get("warc-record-id"),
        headers.get("warc-target-uri"),
    )
    return dict(
        zip(
            RECORD_SCHEMA.names,
            (path, record.offset, *warc_fields, headers, http_headers, payload),
        )
    )


def _read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for split in (split for batch in batches for split in batch.to_pylist()):
        file_system, path = _resolve_filesystem(split["uri"])
        rows, buffered_bytes = [], 0
        with file_system.open_input_file(path) as file:
            for record in ArchiveReader(file, file.size()).records(
                split["start"], split["end"]
            ):
                rows.append(_record_to_row(split["uri"], record))
                buffered_bytes += len(record.block) + 1024
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def read_warc(
    spark: SparkSession, path: str, split_bytes: int | None = None
) -> DataFrame:
    """Read all records from the `.warc.gz` files under a path, in splits of `split_bytes`.

    By default, splits are sized to give each core several. The `path` and `offset` columns locate a record.
    Header names are lowercased. The `payload` of an HTTP record is the raw body after its HTTP headers. An empty
    file or folder yields no records, and a corrupt archive fails the job rather than silently dropping records.
    """
    files = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    total_bytes = files.agg(F.sum("length")).first()[0] or 0
    target_split_bytes = total_bytes // (
        RANGES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    split_bytes = split_bytes or min(
        max(target_split_bytes, MIN_RANGE_BYTES), MAX_RANGE_BYTES
    )
    starts = F.explode(
        F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))
    ).alias("start")
    splits = files.where(F.col("length") > 0).select(
        F.col("_metadata.file_path").alias("uri"), starts
    )
    splits = splits.withColumn("end", F.col("start") + split_bytes)
    splits = splits.repartitionByRange(total_bytes // split_bytes + 1, "uri", "start")
    return splits.mapInArrow(_read_ranges, from_arrow_schema(RECORD_SCHEMA))


def describe_pages(records: DataFrame) -> DataFrame:
    """Return the full payload's size and SHA-1 for each response and revisit, or nulls if the response is missing."""
    pages = records.where(F.col("record_type").isin("response", "revisit")).select(
        F.col("headers")[PAGE_ID_HEADER.lower()].try_cast("bigint").alias("page_id"),
        F.length("payload").cast("bigint").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        "record_type",
        F.coalesce(F.col("headers")["warc-refers-to"], "record_id").alias("holder"),
    )
    pages = stage(pages)
    responses = pages.where(F.col("record_type") == "response")
    payloads = responses.select(
        "holder", "payload_bytes", "payload_digest", F.col("page_id").alias("refers_to")
    )
    revisits = pages.where(F.col("record_type") == "revisit").select(
        "page_id", "record_type", "holder"
    )
    revisits = join_skewed(revisits, payloads.distinct(), "holder")
    return responses.unionByName(revisits, allowMissingColumns=True).drop("holder")


def archived_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Archive every page with payload deduplication, then read the archives back and summarise each page."""
    folder = folder or new_scratch_path(spark)
    write_warc(read_corpus(spark, data_dir, "pages"), folder)
    return describe_pages(read_warc(spark, folder))
