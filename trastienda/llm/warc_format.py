"""Encode WARC 1.1 records (ISO 28500), one per gzip member, and read them starting from any byte offset."""

import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_WBITS = 31
COMPRESSION_LEVEL = 3
READ_BYTES = 2**13
BUFFER_BYTES = 2**20
# Upper bound on a deflate stored (uncompressed) block, after which deflate must write a new block header.
STORED_BLOCK_BYTES = 2**16
HEADER_TERMINATOR = b"\r\n\r\n"


class CorruptArchiveError(ValueError):
    pass


class Record(NamedTuple):
    offset: int
    end: int
    headers: dict[str, str]
    block: bytes


def encode_message(
    start_line: str, headers: Mapping[str, object], body: bytes
) -> bytes:
    """Serialise a WARC or HTTP message, omitting headers whose value is None."""
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + HEADER_TERMINATOR + body


def parse_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a message into its headers, keyed by lowercase name, and its body."""
    head, _, body = message.partition(HEADER_TERMINATOR)
    lines = (
        head.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    )
    return {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines[1:])
    }, body


def encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    record = encode_message(
        "WARC/1.1", {**headers, "Content-Length": len(block)}, block + HEADER_TERMINATOR
    )
    return zlib.compress(record, COMPRESSION_LEVEL, GZIP_WBITS)


class ArchiveReader:
    """Reads records from byte ranges of an archive, keeping only one record and a read buffer in memory."""

    def __init__(self, file: BinaryIO, size: int):
        self._file, self._size = file, size
        self._buffer, self._buffer_offset = b"", 0

    def _read(self, offset: int) -> bytes:
        if (
            not self._buffer_offset
            <= offset
            <= self._buffer_offset + len(self._buffer) - READ_BYTES
        ):
            self._file.seek(offset)
            self._buffer, self._buffer_offset = self._file.read(BUFFER_BYTES), offset
        start = offset - self._buffer_offset
        return self._buffer[start : start + READ_BYTES]

    def _record_at(self, offset: int) -> Record:
        """Decode the gzip member at `offset`, failing fast if it does not contain exactly one record."""
        decompressor = zlib.decompressobj(GZIP_WBITS)
        data = bytearray()
        end = offset
        try:
            while (
                not decompressor.eof
                and end < self._size
                and b"WARC/".startswith(data[:5])
            ):
                compressed = self._read(end)
                data += decompressor.decompress(compressed)
                end += len(compressed) - len(decompressor.unused_data)
        except zlib.error as error:
            raise CorruptArchiveError(
                f"no gzip member at byte {offset}: {error}"
            ) from error
        headers, body = parse_message(bytes(data))
        is_complete = (
            decompressor.eof
            and data.startswith(b"WARC/")
            and body.endswith(HEADER_TERMINATOR)
        )
        if (
            not is_complete
            or "warc-type" not in headers
            or headers.get("content-length") != str(len(body) - len(HEADER_TERMINATOR))
        ):
            raise CorruptArchiveError(
                f"the gzip member at byte {offset} is not one whole WARC record"
            )
        return Record(offset, end, headers, body[: -len(HEADER_TERMINATOR)])

    def _chain(self, offset: int, limit: int) -> Iterator[Record]:
        """Yield consecutive records from `offset` that start before `limit`."""
        while offset < min(limit, self._size):
            record = self._record_at(offset)
            yield record
            offset = record.end

    def _confirm(self, offset: int) -> None:
        """Raise `CorruptArchiveError` unless `offset` is a record boundary of this archive.

        A payload may itself be an archive, which deflate stores verbatim. The nested members decode, but their
        sequence breaks within one stored block, whereas a sequence of top-level records never does.
        """
        for _ in self._chain(offset, offset + STORED_BLOCK_BYTES):
            pass

    def _candidates(self, start: int, end: int) -> Iterator[int]:
        while start < min(end, self._size):
            magic_index = self._read(start).find(GZIP_MAGIC)
            if 0 <= magic_index < end - start:
                yield start + magic_index
            start += (
                magic_index + 1
                if magic_index >= 0
                else READ_BYTES - len(GZIP_MAGIC) + 1
            )

    def _first_record(self, start: int, end: int) -> int | None:
        for candidate in self._candidates(start, end):
            try:
                self._confirm(candidate)
            except CorruptArchiveError:
                continue
            return candidate
        return None

    def records(self, start: int, end: int) -> Iterator[Record]:
        """Yield the records that start in the range, even if they end past it. Corruption raises `CorruptArchiveError`."""
        offset = self._first_record(start, end) if start else 0
        if offset is not None:
            for record in self._chain(offset, end):
                yield record
                offset = record.end
            # The next range would treat corruption near its first record as a false boundary and silently skip it.
            self._confirm(offset)
