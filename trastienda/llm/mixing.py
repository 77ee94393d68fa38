"""Mix sources to target weights, interleaved so that any contiguous range approximates those weights.

Each source's documents are shuffled, repeated as needed to reach its target, and split into fixed-size blocks.
The unit interval is partitioned among the sources by block count. Slot i is assigned to the source whose range
contains the i-th van der Corput point, and a source's k-th slot holds its k-th block. The first 2^m points hit
each of 2^m equal cells exactly once, so every source gets exactly as many slots as it has blocks.

Only ids and sizes are shuffled. There is no limit on the number of sources or the size of a source.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.llm.corpus import read_corpus
from trastienda.llm.words import word_count
from trastienda.operators.running import running_totals
from trastienda.sources.scratch import broadcast_if_small, stage

CYCLIC_WEIGHTS = (5.0, 2.0, 1.0)
STRIPE_CELLS = 512


def van_der_corput(index: Column, bits: int) -> Column:
    """Return the van der Corput point at `index`, scaled by 2^bits, by reversing the bits of the index."""
    return F.conv(F.reverse(F.lpad(F.bin(index), bits, "0")), 2, 10).cast("bigint")


def _int_div(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _with_weights(
    sources: DataFrame, weights: Sequence[float] | DataFrame
) -> DataFrame:
    if isinstance(weights, DataFrame):
        weights_df = weights.groupBy(F.array("source").alias("key")).agg(
            F.max("weight").alias("weight")
        )
        return sources.join(weights_df, "key", "left").withColumn(
            "weight", F.greatest("weight", F.lit(0.0))
        )
    numbered = running_totals(sources, [F.col("key")[0].asc_nulls_last()])
    weight_index = ((F.col("position") - 1) % len(weights)).cast("int")
    return numbered.withColumn(
        "weight", F.lit(list(map(float, weights)))[weight_index]
    ).drop("position")


def _with_target_sizes(
    sources: DataFrame, budget_ratio: float, max_repeats: int
) -> DataFrame:
    """Allocate the word budget by water-filling: in proportion to weight, up to each source's cap.

    Sources are sorted by the level (words per unit of weight) at which they reach their cap. Capping a source
    raises the level for the rest only if it would exceed its cap, so the final level is the maximum over this order.
    """
    sources = stage(sources.withColumn("cap", F.col("source_size") * max_repeats))
    budget = budget_ratio * (sources.agg(F.sum("source_size")).first()[0] or 0)
    order = [F.col("cap") / F.col("weight"), "key"]
    cumulative = running_totals(
        sources.filter(F.col("weight") > 0), order, sums=["cap", "weight"]
    )
    levels = F.try_divide(
        budget - F.col("cap_before"), F.col("weight_overall") - F.col("weight_before")
    )
    level = cumulative.agg(F.max(levels)).first()[0] or 0.0
    return sources.select(
        "key", "source_size", F.least("cap", level * F.col("weight")).alias("target")
    )


def _split_into_blocks(documents: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Concatenate independently shuffled epochs of each source up to its `quota`, then split them into blocks."""
    epochs = F.sequence(F.lit(0), _int_div(F.col("quota") - 1, F.col("source_size")))
    eligible = documents.filter((F.col("size") > 0) & (F.col("quota") > 0))
    repeated = eligible.select(
        "key", "doc_id", "size", "quota", F.explode(epochs).alias("repeat")
    )
    order = ["repeat", F.xxhash64(F.lit(seed), "repeat", "doc_id"), "doc_id"]
    packed = running_totals(repeated, order, ["key"], sums=["size"]).filter(
        F.col("size_before") < F.col("quota")
    )
    start = F.col("size_before")
    end = F.least(F.col("size_before") + F.col("size"), "quota")
    blocks = F.sequence(_int_div(start, block_words), _int_div(end - 1, block_words))
    block_start = F.col("block") * block_words
    piece_start = F.greatest(start, block_start)
    return packed.withColumn("block", F.explode(blocks)).select(
        "key",
        "block",
        (piece_start - block_start).alias("offset"),
        "doc_id",
        "repeat",
        (piece_start - start).alias("first_word"),
        (F.least(end, block_start + block_words) - piece_start).alias("n_words"),
    )


def _rank_slots(sources: DataFrame, block_words: int) -> DataFrame:
    """Assign each `slot` to a source `key`, with its zero-based rank within that source as `block`."""
    sources = sources.filter(F.col("quota") > 0).select(
        "key", F.ceil(F.col("quota") / block_words).alias("cells")
    )
    bits = max((sources.agg(F.sum("cells")).first()[0] or 0) - 1, 1).bit_length()
    low = F.col("cells_before")
    high = F.col("cells_before") + F.col("cells") - 1
    # Bucket the interval into stripes to turn the range join into an equi-join. This also splits up large sources.
    stripes = F.explode(
        F.sequence(_int_div(low, STRIPE_CELLS), _int_div(high, STRIPE_CELLS))
    )
    ranges = running_totals(sources, ["key"], sums=["cells"]).withColumn(
        "stripe", stripes
    )
    points = (
        sources.sparkSession.range(2**bits)
        .toDF("slot")
        .withColumn("point", van_der_corput(F.col("slot"), bits))
    )
    points = points.withColumn("stripe", _int_div(F.col("point"), STRIPE_CELLS))
    slots = (
        points.join(ranges, "stripe")
        .filter(F.col("point").between(low, high))
        .select("key", "slot")
    )
    return running_totals(slots, ["slot"], ["key"]).select(
        "slot", "key", (F.col("position") - 1).alias("block")
    )


@dataclass(frozen=True)
class Mix:
    documents: DataFrame
    """One row per document: `doc_id`, `source`, its `size` in words, and its source's `source_size` and `target`."""
    pieces: DataFrame
    """Spans of `n_words` words of `doc_id` from `first_word`, in epoch `repeat`. Mix order is `slot`, `offset`."""

    @classmethod
    def plan(
        cls,
        documents: DataFrame,
        weights: Sequence[float] | DataFrame = CYCLIC_WEIGHTS,
        budget_ratio: float = 1.0,
        max_repeats: int = 3,
        block_words: int = 2048,
        seed: int = 0,
    ) -> "Mix":
        """Plan a mix of `documents(doc_id, text, source)` with a budget of `budget_ratio` times their word count.

        `weights` is either a DataFrame of `source` and `weight`, where missing sources get weight 0, or a list
        assigned round-robin to the sources in code point order, nulls last. Each target is capped at `max_repeats`
        times the source's size, and the excess is redistributed by weight. Each source contributes its target
        rounded to the nearest word, so its last block may be partial. Slot numbers can have gaps.

        Null texts have size 0, and documents of size 0 are never sampled. A null source is treated as a regular
        source. Rows are deduplicated by id, including null, keeping the largest. The result is deterministic.
        """
        # Wrap the source in an array to make the join key null-safe.
        metadata = F.struct(
            word_count(F.col("text")).alias("size"), F.array("source").alias("key")
        )
        sized = (
            documents.select("doc_id", metadata.alias("sized"))
            .groupBy("doc_id")
            .agg(F.max("sized").alias("sized"))
        )
        sized = stage(sized.select("doc_id", "sized.*"))
        sources = _with_weights(
            sized.groupBy("key").agg(F.sum("size").alias("source_size")), weights
        )
        sources = stage(
            _with_target_sizes(sources, budget_ratio, max_repeats).withColumn(
                "quota", F.round("target").cast("long")
            )
        )
        sized = sized.join(sources, "key").withColumn("source", F.col("key")[0])
        pieces = _rank_slots(sources, block_words).join(
            _split_into_blocks(sized, block_words, seed), ["key", "block"]
        )
        return cls(
            sized.drop("key", "quota"),
            pieces.withColumn("source", F.col("key")[0]).drop("key", "block"),
        )

    def taken(self) -> DataFrame:
        """Return each document with the number of words sampled from it as `taken`, including repeats."""
        word_counts = self.pieces.groupBy(F.col("doc_id").alias("used")).agg(
            F.sum("n_words").alias("taken")
        )
        joined = self.documents.join(
            word_counts, F.col("doc_id").eqNullSafe(F.col("used")), "left"
        )
        return joined.fillna(0, "taken").select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def whole_documents(self, documents: DataFrame) -> DataFrame:
        """Return the rows of `documents` in mix order, once per epoch that samples at least half of their words.

        Only the last document of a source can be truncated, so each source is within half a document of its target.
        Rows with the same id are adjacent, and rows with a null id are dropped.
        """
        occurrences = self.pieces.groupBy("doc_id", "repeat").agg(
            F.min(F.struct("slot", "offset")).alias("place"),
            F.sum("n_words").alias("taken"),
        )
        occurrences = occurrences.join(self.documents, "doc_id").filter(
            2 * F.col("taken") >= F.col("size")
        )
        rows = documents.select("doc_id", F.struct("*").alias("row"))
        joined = rows.join(
            broadcast_if_small(occurrences.select("doc_id", "place.*")), "doc_id"
        )
        return joined.orderBy("slot", "offset").select("row.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources with round-robin weights of 5, 2 and 1, and report the words sampled from each document."""
    return Mix.plan(read_corpus(spark, data_dir, "documents")).taken()
