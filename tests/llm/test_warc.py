"""Tests for reading and writing WARC files. The pages, injected header and corrupt data are synthetic."""

import gzip
import hashlib
import io
import random
from itertools import accumulate
from pathlib import Path

import pytest

from tests.llm.support import with_conflicting_columns
from tests.support import (
    assert_matches_sql,
    assert_rows,
    create_df,
    get_sample_dir,
    to_sorted_tuples,
)
from trastienda.llm.sql import ARCHIVED_PAGES_SQL
from trastienda.llm.warc import archived_pages, describe_pages, read_warc, write_warc
from trastienda.llm.warc_format import (
    GZIP_MAGIC,
    ArchiveReader,
    CorruptArchiveError,
    encode_record,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"


def member(block: bytes) -> bytes:
    return encode_record({"WARC-Type": "resource"}, block)


def read_in_ranges(archive: bytes, size: int) -> list[tuple[int, bytes]]:
    readers = (
        (ArchiveReader(io.BytesIO(archive), len(archive)), start)
        for start in range(0, len(archive), size)
    )
    return [
        (record.offset, record.block)
        for reader, start in readers
        for record in reader.records(start, start + size)
    ]


@pytest.mark.parametrize("size", [1, 2, 97, 10**6])
def test_record_is_read_by_split_containing_its_start_offset(size):
    blocks = [
        b"",
        b"\r\n\r\nWARC/1.1\r\n",
        random.Random(1).randbytes(300),
        b"z" * 100_000,
    ]
    members = list(map(member, blocks))
    assert read_in_ranges(b"".join(members), size) == list(
        zip(accumulate(map(len, members), initial=0), blocks)
    )


@pytest.mark.parametrize("size", [1000, 8191, 50_000])
def test_magic_bytes_and_nested_archives_in_payload_are_not_record_boundaries(size):
    rng = random.Random(2)
    nested_archive = b"".join(member(rng.randbytes(2000)) for _ in range(80))
    blocks = [
        b"first",
        GZIP_MAGIC * 500 + gzip.compress(b"no record"),
        nested_archive,
        nested_archive[: nested_archive.index(GZIP_MAGIC, 5000)],
    ]
    archive = b"".join(
        gzip.compress(gzip.decompress(member(block)), compresslevel=0)
        for block in blocks
    )
    assert nested_archive[:30_000] in archive
    assert [block for _, block in read_in_ranges(archive, size)] == blocks


@pytest.mark.parametrize("size", [150, 10**6])
def test_corrupt_archive_raises_error(size):
    rng = random.Random(3)
    archive = b"".join(member(rng.randbytes(200)) for _ in range(8))
    for corrupted in (
        archive[:-5],
        archive + b"?",
        *(archive[:offset] + archive[offset + 20 :] for offset in range(0, 2000, 111)),
    ):
        with pytest.raises(CorruptArchiveError):
            read_in_ranges(corrupted, size)


def test_pages_round_trip_with_deduplicated_payloads(spark, as_on_a_cluster, tmp_path):
    large = "é" * 500
    small = "é" * 499 + "e"
    huge = random.Random(4).randbytes(1_500_000).hex()
    htmls = [None, "", small, small, huge, "\r\n\r\n😀", *40 * [large]]
    pages = [
        (page_id, f"https://example.org/{page_id}", html)
        for page_id, html in enumerate(htmls)
    ]
    pages[:2] = [(0, None, None), (1, "x\r\nWARC-Type: forged", "")]
    pages += [pages[-1], pages[-2], (None, None, large)]
    pages_df = with_conflicting_columns(
        create_df(spark, PAGES_SCHEMA, pages), "text", "content", "original"
    )
    output_dir = str(tmp_path / "a folder")
    assert write_warc(pages_df, output_dir) == len(pages)

    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        is_revisit = html == large and page_id not in (45, None)
        type_and_original_id = ("revisit", 45) if is_revisit else ("response", None)
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha1(payload).hexdigest(),
                *type_and_original_id,
            )
        )
    records_df = read_warc(spark, output_dir, split_bytes=300_000)
    assert_rows(describe_pages(records_df), expected)
    assert set(
        to_sorted_tuples(records_df.filter("record_type = 'revisit'"), "payload")
    ) == {(b"",)}
    assert ("x%0D%0AWARC-Type:%20forged",) in to_sorted_tuples(records_df.select("url"))
    decompressed = b"".join(
        gzip.decompress(path.read_bytes())
        for path in Path(output_dir).glob("*.warc.gz")
    )
    assert (
        decompressed.count(b"WARC/1.1\r\n") == len(pages)
        and decompressed.count(large.encode()) == 3
    )
    with pytest.raises(FileExistsError):
        write_warc(pages_df, output_dir)


def test_archived_pages_matches_reference_sql(spark):
    data_dir = get_sample_dir("sf0.01")
    assert_matches_sql(archived_pages(spark, data_dir), ARCHIVED_PAGES_SQL, data_dir)
