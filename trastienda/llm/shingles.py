"""Build word shingle sets and order the shingles by document frequency.

A shingle is represented by a 64-bit hash. After counting, it is encoded as a *token*, with its frequency tier
in the high bits and the low 56 bits of the hash in the rest. Sorting tokens puts the rarest first.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trastienda.llm.words import (
    Words,
    to_list_array,
    lengths_to_offsets,
    mix64,
    split_batch,
    iter_text_chunks,
)
from trastienda.operators.samples import most_frequent
from trastienda.sources.scratch import stage

HASH_BITS = 56
HOT_SHINGLE_MIN_COUNT = 4
MAX_HOT_SHINGLES = 2**18
HOT_SHINGLE_TIER = 64
SHINGLES_PER_BUCKET = 2**20

Batches = Iterator[pa.RecordBatch]


def _hash_ngrams(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every n-gram of `width` words. A shorter text forms a single n-gram."""
    positions = words.positions()
    remaining = words.counts[words.owners] - positions
    starts = np.flatnonzero((remaining >= width) | (positions == 0))
    word_hashes = words.hashes()
    remaining = remaining[starts]
    ngram_hashes = np.zeros(len(starts), np.uint64)
    for offset in range(width):
        ngram_hashes = mix64(
            ngram_hashes
            + word_hashes.take(starts + offset, mode="clip") * (offset < remaining)
        )
    return words.owners[starts], ngram_hashes.view(np.int64)


def _shingle_chunk(chunk: pa.RecordBatch, width: int) -> pa.RecordBatch:
    text_indices, ngram_hashes = _hash_ngrams(
        Words.of(pc.ascii_lower(chunk["text"])), width
    )
    unique_hashes, codes = np.unique(ngram_hashes, return_inverse=True)
    pair_keys = np.sort(text_indices * len(unique_hashes) + codes)
    text_indices, codes = np.divmod(
        pair_keys[np.diff(pair_keys, prepend=-1) > 0], max(len(unique_hashes), 1)
    )
    shingles = unique_hashes[codes]
    sizes = np.bincount(text_indices, minlength=chunk.num_rows)
    is_hot = np.bincount(codes)[codes] >= HOT_SHINGLE_MIN_COUNT
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "n_shingles": sizes,
            "fingerprint": [
                xxhash.xxh3_128_digest(part)
                for part in np.split(shingles, lengths_to_offsets(sizes)[1:-1])
            ],
            "shingles": to_list_array(shingles, sizes),
            "crowded": to_list_array(
                shingles[is_hot],
                np.bincount(text_indices[is_hot], minlength=chunk.num_rows),
            ),
        }
    )


def build_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    """Return the distinct `shingles` for each row of `texts(doc_id, text)`, after ASCII lowercasing.

    Text must not be null. Equal sets have the same 128-bit `fingerprint`. `crowded` lists the shingles that
    occur in several rows of the same chunk, which detects hot shingles before any shuffle.
    """
    schema = "doc_id long, n_shingles long, fingerprint binary, shingles array<long>, crowded array<long>"
    return texts.mapInArrow(
        lambda batches: (
            _shingle_chunk(chunk, width) for chunk in iter_text_chunks(batches)
        ),
        schema,
    )


def known_sets(batches: Batches, width: int) -> Batches:
    """Compute shingle sets within a task, yielding only those that match their input row's `fingerprint`."""
    for chunk in iter_text_chunks(batches):
        shingle_sets = _shingle_chunk(chunk, width)
        yield shingle_sets.filter(
            pc.equal(shingle_sets["fingerprint"], chunk["fingerprint"])
        )


def _frequency_tier(frequencies: np.ndarray) -> np.ndarray:
    """Map frequencies to log-scale tiers, with two tiers per doubling."""
    return np.minimum(2 * np.log2(frequencies), HOT_SHINGLE_TIER - 1).astype(np.int64)


@dataclass(frozen=True)
class FrequencyOrder:
    """Counts shingles in hash buckets while avoiding skew from hot shingles.

    Up to `MAX_HOT_SHINGLES` of the hottest shingles are identified in advance. They sort after all others, so
    their occurrences need not share a bucket. A hot shingle missing from this list is counted like any other.
    """

    crowded: Broadcast

    @classmethod
    def of(cls, shingle_sets: DataFrame) -> "FrequencyOrder":
        counts = (
            shingle_sets.select(F.explode("crowded").alias("shingle"))
            .groupBy("shingle")
            .count()
        )
        top = most_frequent(stage(counts), MAX_HOT_SHINGLES).toArrow()
        tiers = HOT_SHINGLE_TIER + _frequency_tier(top["count"].to_numpy())
        return cls(
            shingle_sets.sparkSession.sparkContext.broadcast(
                (top["shingle"].to_numpy(), np.append(tiers, 0))
            )
        )

    def _known_tiers(self, shingles: np.ndarray) -> np.ndarray:
        """Look up the tier of each hot shingle, returning 0 for all others."""
        hot_shingles, tiers = self.crowded.value
        return tiers[
            pc.index_in(shingles, pa.array(hot_shingles)).fill_null(-1).to_numpy()
        ]

    def _deal(self, batches: Batches, n_buckets: int) -> Batches:
        """Pack shingles into one row per hash bucket, which halves the shuffle size versus one row per shingle."""
        for batch in batches:
            for chunk in split_batch(
                batch, batch["shingles"].value_lengths().to_numpy(), SHINGLES_PER_BUCKET
            ):
                shingles = chunk["shingles"].flatten().to_numpy()
                doc_ids = np.repeat(
                    chunk["doc_id"].to_numpy(),
                    chunk["shingles"].value_lengths().to_numpy(),
                )
                bucket_ids = (
                    mix64(
                        np.where(
                            self._known_tiers(shingles) > 0, doc_ids, shingles
                        ).view(np.uint64)
                    )
                    % n_buckets
                )
                order = np.argsort(bucket_ids, kind="stable")
                nonempty_buckets, sizes = np.unique(
                    bucket_ids.view(np.int64), return_counts=True
                )
                packed = to_list_array(doc_ids[order], sizes), to_list_array(
                    shingles[order], sizes
                )
                yield pa.record_batch(
                    [nonempty_buckets, *packed], ["bucket", "ids", "shingles"]
                )

    def _count(self, bucket: pa.Table) -> pa.Table:
        doc_ids, shingles = (
            pc.list_flatten(bucket[name]).to_numpy() for name in ("ids", "shingles")
        )
        _, codes, frequencies = np.unique(
            shingles, return_inverse=True, return_counts=True
        )
        tiers = np.maximum(
            self._known_tiers(shingles), _frequency_tier(frequencies)[codes]
        )
        tokens = tiers << HASH_BITS | shingles & (2**HASH_BITS - 1)
        return pa.table({"doc_id": doc_ids[tiers > 0], "token": tokens[tiers > 0]})

    def shared_tokens(
        self,
        df: DataFrame,
        n_shingles: int,
        to_sets: Callable[[Batches], Batches] = iter,
    ) -> DataFrame:
        """Return `doc_id` and `token` for each of the `shingles` in `df`, except those known to occur in only one set.

        `to_sets` optionally builds the sets from the input rows in the same Python worker. `n_shingles` is the
        approximate total shingle count and only affects the number of buckets.
        """
        n_buckets = max(
            n_shingles // SHINGLES_PER_BUCKET,
            8 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        )
        packed = df.mapInArrow(
            lambda batches: self._deal(to_sets(batches), n_buckets),
            "bucket long, ids array<long>, shingles array<long>",
        )
        return packed.groupBy("bucket").applyInArrow(
            lambda bucket: self._count(bucket), "doc_id long, token long"
        )
