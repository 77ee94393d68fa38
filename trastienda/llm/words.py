"""Vectorised word tokenisation for batches of texts, using NumPy arrays within a task.

A word is a sequence of characters other than the space and the control characters U+0009 to U+000D.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
CHUNK_BYTES = 2**21


def word_count(text: Column) -> Column:
    """Return the number of words in the text, or 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text` to avoid column name collisions. Null text becomes an empty string."""
    return documents.select(
        F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text")
    )


def split_batch(
    batch: pa.RecordBatch, row_sizes: np.ndarray, max_size: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch on row boundaries. A slice may exceed `max_size`, but by less than the size of its last row."""
    _, starts = np.unique(
        lengths_to_offsets(row_sizes + 1)[:-1] // max_size, return_index=True
    )
    for start, end in zip(starts, [*starts[1:], batch.num_rows]):
        yield batch.slice(start, end - start)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield rows in chunks of about `chunk_bytes` of `text` to bound memory usage. Texts are never split."""
    for batch in batches:
        yield from split_batch(
            batch, pc.binary_length(batch["text"]).fill_null(0).to_numpy(), chunk_bytes
        )
        # Python workers are reused across tasks, and Arrow's allocator would otherwise retain freed memory.
        pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the unsigned 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


@dataclass(frozen=True)
class Words:
    """The flattened words of a batch of texts, dictionary-encoded so string operations run once per distinct word."""

    vocabulary: pa.Array
    codes: np.ndarray
    """The index of each word in `vocabulary`."""
    owners: np.ndarray
    """The index of the text that each word belongs to."""
    counts: np.ndarray
    """The word count of each text."""

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_nonempty = pc.binary_length(tokens).to_numpy() > 0
        text_indices = np.repeat(
            np.arange(len(texts)), pc.list_value_length(token_lists).to_numpy()
        )[is_nonempty]
        encoded = tokens.dictionary_encode()
        codes = encoded.indices.to_numpy()[is_nonempty]
        return cls(
            encoded.dictionary,
            codes,
            text_indices,
            np.bincount(text_indices, minlength=len(texts)),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is deterministic across tasks."""
        return hash_strings(self.vocabulary)[self.codes]

    def positions(self) -> np.ndarray:
        """Return the zero-based position of each word within its text."""
        return np.arange(len(self.codes)) - lengths_to_offsets(self.counts)[self.owners]
