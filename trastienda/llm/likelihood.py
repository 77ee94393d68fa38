"""Log-likelihood scoring of texts under a log-bilinear language model trained on the corpus itself.

A text is tokenised into ASCII-lower-cased words followed by an end-of-text token. All training tokens are
counted and trained on. The most frequent tokens get their own symbol in the neural model. The rest share one
symbol per suffix bucket and split its probability in proportion to their counts plus 0.5, together with one
unknown token per bucket. Probabilities therefore sum to one over the whole vocabulary.

Each token is identified by a 64-bit key: the low bits hash its suffix and the high bits hash the whole token.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.llm.bilinear import LogBilinear, ModelShape
from trastienda.llm.corpus import in_fold, read_corpus
from trastienda.llm.words import (
    Words,
    hash_strings,
    select_id_and_text,
    to_list_array,
    lengths_to_offsets,
    iter_text_chunks,
)
from trastienda.operators.samples import most_frequent
from trastienda.sources.scratch import stage

HELD_OUT_FOLD = 1
SMOOTHING = 0.5
NUM_SUFFIX_BUCKETS = 1024
SUFFIX_LENGTH = 3

_PARTIAL_SCORES_SCHEMA = "doc_id long, n_tokens long, n_known long, log_counts double, log_units double, rare array<long>"


@dataclass(frozen=True)
class _Tokens:
    """Flattened, dictionary-encoded tokens of a batch of texts: `codes` index into the distinct `keys`."""

    keys: np.ndarray
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Tokens":
        words = Words.of(pc.ascii_lower(texts))
        suffixes = pc.utf8_slice_codeunits(
            words.vocabulary, -SUFFIX_LENGTH
        ).dictionary_encode()
        suffix_buckets = (hash_strings(suffixes.dictionary) % NUM_SUFFIX_BUCKETS)[
            suffixes.indices.to_numpy()
        ]
        keys = (
            hash_strings(words.vocabulary) // NUM_SUFFIX_BUCKETS * NUM_SUFFIX_BUCKETS
            + suffix_buckets
        ).view(np.int64)
        codes = np.insert(words.codes, lengths_to_offsets(words.counts)[1:], len(keys))
        return cls(np.append(keys, 0), codes, words.counts + 1)

    def examples(
        self, key_symbols: np.ndarray, shape: ModelShape
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's preceding context symbols, nearest first, and its target symbol."""
        symbols = key_symbols[self.codes]
        position = np.arange(len(symbols)) - np.repeat(
            lengths_to_offsets(self.counts)[:-1], self.counts
        )
        lags = range(1, shape.context + 1)
        contexts = [
            np.where(position < lag, shape.symbols, np.roll(symbols, lag))
            for lag in lags
        ]
        return np.stack(contexts), symbols

    def per_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, lengths_to_offsets(self.counts)[:-1])


@dataclass(frozen=True)
class _Lexicon:
    """Bounded lookup table of the most frequent tokens, sorted by key and broadcast to every task."""

    keys: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray
    masses: np.ndarray

    @classmethod
    def of(
        cls, top_tokens: pa.Table, suffix_masses: np.ndarray, shape: ModelShape
    ) -> "_Lexicon":
        """Build the lexicon from the most frequent tokens.

        `suffix_masses` sums the smoothed counts of all tokens per suffix bucket. Symbols below
        `NUM_SUFFIX_BUCKETS` are the shared ones.
        """
        top_tokens = top_tokens.sort_by([("count", "descending"), ("key", "ascending")])
        keys = top_tokens["key"].to_numpy()
        counts = top_tokens["count"].to_numpy()
        dedicated = np.arange(min(len(keys), shape.symbols - NUM_SUFFIX_BUCKETS))
        symbols = keys % NUM_SUFFIX_BUCKETS
        masses = np.zeros(shape.symbols)
        masses[NUM_SUFFIX_BUCKETS + dedicated] = counts[dedicated] + SMOOTHING
        masses[:NUM_SUFFIX_BUCKETS] = (
            suffix_masses
            + SMOOTHING
            - np.bincount(
                symbols[dedicated],
                masses[NUM_SUFFIX_BUCKETS + dedicated],
                NUM_SUFFIX_BUCKETS,
            )
        )
        symbols[dedicated] = NUM_SUFFIX_BUCKETS + dedicated
        order = np.argsort(keys)
        return cls(keys[order], counts[order], symbols[order].astype(np.int32), masses)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up each key's symbol and count. The count is 0 for keys not in the lexicon."""
        symbols = keys % NUM_SUFFIX_BUCKETS
        counts = np.zeros(len(keys), np.int64)
        if len(self.keys):
            order = np.argsort(keys)
            indices = np.searchsorted(self.keys[:-1], keys[order])
            found = self.keys[indices] == keys[order]
            symbols[order[found]], counts[order[found]] = (
                self.symbols[indices[found]],
                self.counts[indices[found]],
            )
        return symbols, counts


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        tokens = _Tokens.of(chunk["text"])
        counts = np.bincount(tokens.codes)
        yield pa.record_batch(
            {"key": tokens.keys[counts > 0], "count": counts[counts > 0]}
        )


def _train_partition(
    batches: Iterator[pa.RecordBatch],
    lexicon: Broadcast,
    shape: ModelShape,
    parameters: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Continue training on one partition. Yield the parameters weighted by the token count, followed by that count."""
    model = LogBilinear(shape, lexicon.value.masses, parameters)
    rng = np.random.default_rng(0)
    n_tokens = 0
    for chunk in iter_text_chunks(batches):
        tokens = _Tokens.of(chunk["text"])
        model.learn(*tokens.examples(lexicon.value.find(tokens.keys)[0], shape), rng)
        n_tokens += len(tokens.codes)
    if n_tokens:
        yield pa.record_batch(
            {
                "weighted": [
                    (
                        np.append(model.parameters.astype(np.float64), 1) * n_tokens
                    ).tobytes()
                ]
            }
        )


def _score_partition(
    batches: Iterator[pa.RecordBatch],
    lexicon: Broadcast,
    shape: ModelShape,
    parameters: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Compute partial scores, treating the counts of `rare` (out-of-lexicon) tokens as 0 until they are joined in.

    A token's probability is its smoothed count times its symbol's probability per unit of count.
    """
    masses = lexicon.value.masses
    model = LogBilinear(shape, masses, parameters)
    for chunk in iter_text_chunks(batches):
        tokens = _Tokens.of(chunk["text"])
        key_symbols, counts = lexicon.value.find(tokens.keys)
        contexts, symbols = tokens.examples(key_symbols, shape)
        unit_log_probs = model.log_probabilities(contexts, symbols) / np.log(
            10
        ) - np.log10(masses[symbols])
        is_rare = (counts == 0)[tokens.codes]
        n_rare = tokens.per_text(is_rare.astype(np.int64))
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_tokens": tokens.counts,
                "n_known": tokens.counts - n_rare,
                "log_counts": tokens.per_text(
                    np.log10(counts + SMOOTHING)[tokens.codes]
                ),
                "log_units": tokens.per_text(unit_log_probs),
                "rare": to_list_array(tokens.keys[tokens.codes[is_rare]], n_rare),
            }
        )


@dataclass(frozen=True)
class LanguageModel:
    counts: DataFrame
    train_tokens: int
    vocabulary_size: int
    lexicon: Broadcast
    shape: ModelShape
    parameters: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        shape: ModelShape = ModelShape(),
        n_rounds: int = 2,
        lexicon_size: int = 2**19,
    ) -> "LanguageModel":
        """Count and train on every token of `documents(doc_id, text)`.

        Documents are hashed into `n_rounds` shards. In each round, tasks train on their partitions of one shard
        and the resulting models are averaged. Training is deterministic for the same rows and partitioning.
        `lexicon_size` limits how many token counts are broadcast; the rest are joined at scoring time.
        """
        texts = select_id_and_text(documents)
        counts = texts.mapInArrow(_count_tokens, "key long, count long")
        counts = stage(counts.groupBy("key").agg(F.sum("count").alias("count")))
        suffix_stats = (
            counts.groupBy(F.pmod("key", F.lit(NUM_SUFFIX_BUCKETS)))
            .agg(F.sum("count"), F.count("*"))
            .toArrow()
        )
        buckets, n_tokens, n_distinct = (
            column.to_numpy() for column in suffix_stats.columns
        )
        top_tokens = most_frequent(counts, lexicon_size).toArrow()
        lexicon = _Lexicon.of(
            top_tokens,
            np.bincount(buckets, n_tokens + SMOOTHING * n_distinct, NUM_SUFFIX_BUCKETS),
            shape,
        )
        lexicon = documents.sparkSession.sparkContext.broadcast(lexicon)

        parameters = shape.initial_parameters()
        for shard_id in range(n_rounds):
            train_fn = partial(
                _train_partition, lexicon=lexicon, shape=shape, parameters=parameters
            )
            shard = texts.filter(
                F.pmod(F.xxhash64("doc_id"), F.lit(n_rounds)) == shard_id
            )
            models = shard.mapInArrow(train_fn, "weighted binary")
            weighted_sum = models.rdd.map(
                lambda row: np.frombuffer(row.weighted)
            ).treeAggregate(np.zeros(1), add, add)
            if weighted_sum[-1]:
                parameters = (
                    (weighted_sum[:-1] / weighted_sum[-1])
                    .reshape(parameters.shape)
                    .astype(np.float32)
                )
        return cls(
            counts,
            int(n_tokens.sum()),
            int(n_distinct.sum()),
            lexicon,
            shape,
            parameters,
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Return the log10 probability of the full text as `score` for each row of `documents(doc_id, text)`.

        `base_score` is the same under a unigram model with add-0.5 smoothing, and `n_known` counts the tokens seen
        in training. A null or blank text contains only the end-of-text token. Duplicate rows are preserved.
        """
        score_fn = partial(
            _score_partition,
            lexicon=self.lexicon,
            shape=self.shape,
            parameters=self.parameters,
        )
        partial_scores = select_id_and_text(documents).mapInArrow(
            score_fn, _PARTIAL_SCORES_SCHEMA
        )
        partial_scores = stage(
            partial_scores.withColumn("row", F.monotonically_increasing_id())
        )
        rare_counts = partial_scores.select("row", F.explode("rare").alias("key")).join(
            self.counts, "key"
        )
        # Sum as decimals so the result does not depend on aggregation order.
        correction = F.log10(1 + F.col("count") / SMOOTHING).cast("decimal(16,13)")
        corrections = rare_counts.groupBy("row").agg(
            F.count("*").alias("found"), F.sum(correction).cast("double").alias("gain")
        )
        log_counts = F.col("log_counts") + F.coalesce("gain", F.lit(0.0))
        log_total = float(
            np.log10(self.train_tokens + SMOOTHING * (self.vocabulary_size + 1))
        )
        return partial_scores.join(corrections, "row", "left").select(
            "doc_id",
            "n_tokens",
            (F.col("n_known") + F.coalesce("found", F.lit(0))).alias("n_known"),
            F.lit(self.train_tokens).cast("bigint").alias("train_tokens"),
            (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
            (log_counts + F.col("log_units")).alias("score"),
        )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model trained on 80% of them. The held-out fold measures generalisation."""
    documents = read_corpus(spark, data_dir, "documents")
    scores = LanguageModel.fit(documents.filter(~in_fold(HELD_OUT_FOLD))).score(
        documents
    )
    perplexity = F.pow(10, -F.col("score") / F.col("n_tokens")).alias("perplexity")
    return scores.select(
        "doc_id",
        in_fold(HELD_OUT_FOLD).alias("held_out"),
        *scores.columns[1:],
        perplexity
    )
