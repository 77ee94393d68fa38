"""Exact Jaccard similarity self-join on word shingles, returning connected components or document pairs.

Each step prunes the candidates for the next without losing a link (a pair that meets the threshold):

1. Documents with identical shingle sets are deduplicated to one representative.
2. Documents with too many shingles that occur nowhere else cannot match and are pruned. Counting a quarter of
   the hash range rules out most documents. The rest have all their shingles counted, giving the frequency order.
3. An inverted index is built on the prefix tokens. Each set is compared with one leader of its posting lists,
   which connects a cluster of near-duplicates of any size in linear time.
4. The remaining candidates share a prefix token but are still in different components. They are packed into
   blocks of bounded size, and blocks that share such a token are compared.

When all pairs are requested, the leader comparison in step 3 is skipped and each set is its own component.

Every comparison applies prefix filters under several global orderings before verifying a pair. The join is exact
except for hash collisions, which miscount one shingle in fewer than one in 10^10 pairs of 1,000-word texts.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.functions.expressions import quoted
from trastienda.llm.corpus import read_corpus
from trastienda.llm.prefix_filters import Block, Link, all_links, spanning_links
from trastienda.llm.shingles import FrequencyOrder, known_sets, build_shingle_sets
from trastienda.llm.words import select_id_and_text
from trastienda.operators.graphs import connected_components
from trastienda.operators.keyed import join_skewed
from trastienda.sources.scratch import broadcast_if_small, stage

PREFIX_DIVISOR = 4
MEMBER_WEIGHT = 256


class SpanningPairs(NamedTuple):
    members: DataFrame
    """One row per `doc_id`, with `n_shingles` (set size), `component_id` (smallest id in its connected component)
    and `copy_of` (smallest id with an identical set)."""
    links: DataFrame
    """Pairs of distinct sets (`left`, `right`, `overlap`): a subset of the links that spans every component."""


class SimilarPairs(NamedTuple):
    members: DataFrame
    """One row per `doc_id`, with `n_shingles` (set size), `copy_of` (smallest id with an identical set) and
    `n_links` (number of matching documents, including exact duplicates)."""
    links: DataFrame
    """All links between distinct sets: their `copy_of` ids as `left` < `right`, with `overlap` and `similarity`."""


def _label_components(links: DataFrame) -> DataFrame:
    """Map each linked `node` to a `label`, the smallest id in its connected component."""
    if links.isEmpty():
        return links.select(F.col("left").alias("node"), F.col("right").alias("label"))
    components = stage(connected_components(links.select("left", "right")))
    min_ids = components.groupBy("component").agg(F.min("node").alias("label"))
    return stage(join_skewed(components, min_ids, "component").select("node", "label"))


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    labelled = df.join(labels.withColumnRenamed("node", column), column, "left")
    return labelled.withColumn(column, F.coalesce("label", column)).drop("label")


def _count_shingles(sets: DataFrame) -> int:
    return sets.agg(F.sum("n_shingles")).first()[0] or 0


def _init_components(postings: DataFrame) -> DataFrame:
    return postings.drop("leader").withColumn("component", F.col("doc_id"))


def _member_struct() -> Column:
    return F.struct("doc_id", "component", "n_shingles", "tokens")


@dataclass(frozen=True)
class JaccardJoin:
    """Self-join that links documents whose `width`-word shingle sets have Jaccard similarity >= `threshold`.

    `orders` is the number of prefix filters and `block_tokens` is the target block size. Neither affects
    the result.
    """

    width: int = 5
    threshold: float = 0.8
    orders: int = 3
    block_tokens: int = 2**17

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.width < 1:
            raise ValueError(
                "the threshold must be above 0 and at most 1, and a shingle needs a word"
            )

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def _least_overlap(self) -> Column:
        """Return the minimum number of shingles a set must share with another to meet the threshold."""
        return F.ceil(
            F.col("n_shingles") * self._ratio.numerator / self._ratio.denominator
        )

    def _suffices(self, overlap: Column, size: Column, other_size: Column) -> Column:
        return (
            overlap * self._ratio.denominator
            >= (size + other_size - overlap) * self._ratio.numerator
        )

    def _unrefuted(
        self, profiles: DataFrame, representatives: DataFrame, order: FrequencyOrder
    ) -> DataFrame:
        """Prune representatives whose sample already has too many unshared shingles to meet the threshold."""
        samples = profiles.select("doc_id", "shingles")
        shared = (
            order.shared_tokens(samples, _count_shingles(profiles) // PREFIX_DIVISOR)
            .groupBy("doc_id")
            .count()
        )
        n_unshared = F.col("probed") - F.coalesce("count", F.lit(0))
        return representatives.join(shared, "doc_id", "left").filter(
            F.col("n_shingles") - n_unshared >= self._least_overlap()
        )

    def _ordered_sets(
        self, texts: DataFrame, candidates: DataFrame, order: FrequencyOrder
    ) -> DataFrame:
        """Collect each candidate's shared `tokens`, rarest first, and drop candidates below the minimum overlap."""
        candidates = stage(candidates.select("doc_id", "n_shingles", "fingerprint"))
        texts = texts.join(broadcast_if_small(candidates.drop("n_shingles")), "doc_id")
        shared = order.shared_tokens(
            texts, _count_shingles(candidates), partial(known_sets, width=self.width)
        )
        token_sets = shared.groupBy("doc_id").agg(
            F.array_distinct(F.sort_array(F.collect_list("token"))).alias("tokens")
        )
        return token_sets.join(candidates.drop("fingerprint"), "doc_id").filter(
            F.size("tokens") >= self._least_overlap()
        )

    def _postings(self, sets: DataFrame) -> DataFrame:
        """Build the inverted index on prefix tokens. A token's `leader` is the set in which it ranks earliest.

        `rest` counts the tokens from this position on, so it bounds the overlap of a pair whose first common token
        is this one. Postings whose `rest` is too small even for the smallest set in the posting list are dropped.
        """
        prefix = F.slice(
            "tokens", 1, (F.size("tokens") - self._least_overlap() + 1).cast("int")
        )
        postings = sets.select(
            "doc_id",
            "n_shingles",
            F.size("tokens").alias("shared"),
            F.posexplode(prefix),
        )
        n_remaining = (F.col("shared") - F.col("pos")).cast("bigint")
        postings = postings.select(
            "doc_id",
            "n_shingles",
            F.col("col").alias("token"),
            n_remaining.alias("rest"),
        )
        leader_rank = F.struct(
            (-F.col("rest") / F.col("n_shingles")).alias("delay"),
            "doc_id",
            "n_shingles",
            "rest",
        )
        token_stats = postings.groupBy("token").agg(
            F.min(leader_rank).alias("leader"),
            F.min("n_shingles").alias("smallest"),
            F.count("*").alias("length"),
        )
        joined = join_skewed(
            postings, token_stats.filter(F.col("length") > 1), "token", "inner"
        )
        can_match = self._suffices(
            F.col("rest"), F.col("n_shingles"), F.col("smallest")
        )
        return joined.filter(can_match).drop("smallest", "length")

    def _compare(
        self, pairs: DataFrame, blocks: DataFrame, find_links: Callable[..., list[Link]]
    ) -> DataFrame:
        """Run `find_links` on the members of each pair of `blocks` listed in `pairs(left, right)`."""
        for side in ("left", "right"):
            pairs = join_skewed(
                pairs, blocks.toDF(side, f"{side}_members"), side, "inner"
            )
        threshold, orders = self._ratio, self.orders

        def compare_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                links = []
                for left, right in zip(*batch.columns):
                    links += find_links(
                        Block.of(left.values), Block.of(right.values), threshold, orders
                    )
                yield pa.record_batch(
                    list(np.array(links, np.int64).reshape(-1, 3).T),
                    ["left", "right", "overlap"],
                )

        block_members = pairs.select("left_members", "right_members")
        return block_members.mapInArrow(
            compare_blocks, "left long, right long, overlap long"
        )

    def _links_to_leaders(self, sets: DataFrame, postings: DataFrame) -> DataFrame:
        """Compare each set with the most frequent leader among its postings."""
        can_match = self._suffices(
            F.least("rest", "leader.rest"),
            F.col("n_shingles"),
            F.col("leader.n_shingles"),
        )
        candidates = postings.filter(
            can_match & (F.col("doc_id") != F.col("leader.doc_id"))
        )
        leader_counts = candidates.groupBy(
            "doc_id", F.col("leader.doc_id").alias("partner")
        ).count()
        top_leaders = leader_counts.groupBy("doc_id").agg(
            F.max(F.struct("count", "partner"))["partner"].alias("partner")
        )
        pairs = top_leaders.select(
            F.least("doc_id", "partner"), F.greatest("doc_id", "partner")
        ).toDF("left", "right")
        singleton_blocks = sets.withColumn("component", F.col("doc_id")).select(
            "doc_id", F.array(_member_struct())
        )
        return self._compare(pairs.distinct(), singleton_blocks, spanning_links)

    def _assign_blocks(self, candidates: DataFrame) -> DataFrame:
        """Assign sets to blocks by their longest posting list, separating its main component from the others."""
        anchor = F.max(F.struct("length", "token", "outsider")).alias("anchor")
        anchored = candidates.groupBy("doc_id", "component", "n_shingles").agg(anchor)
        n_blocks = F.ceil(
            F.sum(F.col("n_shingles") + MEMBER_WEIGHT) / self.block_tokens
        ).alias("parts")
        block_id = F.xxhash64(
            "anchor", F.pmod(F.xxhash64("doc_id"), F.col("parts"))
        ).alias("block")
        return join_skewed(
            anchored, anchored.groupBy("anchor").agg(n_blocks), "anchor"
        ).select("doc_id", "component", block_id)

    def _block_pairs(self, candidates: DataFrame, assignments: DataFrame) -> DataFrame:
        """Return the block pairs to compare.

        Every cross-component pair has a set outside the token's main component, so the main component
        never needs to be joined with itself.
        """
        entries = (
            candidates.join(assignments.select("doc_id", "block"), "doc_id")
            .groupBy("token", "block")
            .agg(
                F.max("outsider").alias("outsider"),
                F.when(
                    F.min("component") == F.max("component"), F.min("component")
                ).alias("only"),
                F.max("rest").alias("rest"),
                F.min("n_shingles").alias("smallest"),
            )
        )
        pairs = entries.filter("outsider").alias("a").join(entries.alias("b"), "token")
        cross_component = F.coalesce(F.col("a.only") != F.col("b.only"), F.lit(True))
        pairs = pairs.filter(
            cross_component
            & self._suffices(
                F.least("a.rest", "b.rest"), F.col("a.smallest"), F.col("b.smallest")
            )
        )
        pair_columns = F.least("a.block", "b.block").alias("left"), F.greatest(
            "a.block", "b.block"
        ).alias("right")
        return pairs.select(*pair_columns).distinct()

    def _links_across(
        self,
        sets: DataFrame,
        postings: DataFrame,
        find_links: Callable[..., list[Link]],
    ) -> DataFrame:
        """Find links between components, using the posting lists that span more than one component."""
        token_stats = (
            postings.groupBy("token", "component")
            .count()
            .groupBy("token")
            .agg(
                F.max(F.struct("count", "component")).alias("main"),
                F.sum("count").alias("length"),
            )
        )
        candidates = join_skewed(
            postings,
            token_stats.filter(F.col("main.count") < F.col("length")),
            "token",
            "inner",
        )
        candidates = stage(
            candidates.withColumn(
                "outsider", F.col("component") != F.col("main.component")
            ).drop("main")
        )
        assignments = stage(self._assign_blocks(candidates))
        blocks = (
            assignments.join(sets, "doc_id")
            .groupBy("block")
            .agg(F.collect_list(_member_struct()))
        )
        return self._compare(
            self._block_pairs(candidates, assignments), blocks, find_links
        )

    def _distinct_sets(self, documents: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return each document's `n_shingles` and `copy_of`, and the ordered sets of representatives that may match."""
        texts = select_id_and_text(documents).filter(F.col("doc_id").isNotNull())
        sampled_shingles = F.filter(
            "shingles", lambda shingle: shingle % PREFIX_DIVISOR == 0
        )
        profiles = build_shingle_sets(texts, self.width).withColumn(
            "shingles", sampled_shingles
        )
        profiles = stage(profiles.withColumn("probed", F.size("shingles")))
        members = profiles.groupBy("doc_id").agg(
            F.max(F.struct("n_shingles", "fingerprint", "probed")).alias("set")
        )
        members = members.select("doc_id", "set.*")
        representatives = members.filter(F.col("n_shingles") > 0).groupBy(
            "fingerprint", "n_shingles", "probed"
        )
        representatives = stage(representatives.agg(F.min("doc_id").alias("doc_id")))

        order = FrequencyOrder.of(profiles)
        sets = stage(
            self._ordered_sets(
                texts, self._unrefuted(profiles, representatives, order), order
            )
        )
        copies = members.join(
            representatives.select("fingerprint", F.col("doc_id").alias("copy_of")),
            "fingerprint",
            "left",
        )
        return (
            copies.select(
                "doc_id", "n_shingles", F.coalesce("copy_of", "doc_id").alias("copy_of")
            ),
            sets,
        )

    def groups(self, documents: DataFrame) -> SpanningPairs:
        """Self-join `documents(doc_id, text)` and return the connected components of the similarity graph.

        A text with fewer than `width` words is a single shingle. A null or wordless text has an empty set and
        matches nothing. Rows with a null id are dropped, and for duplicate ids the largest set is used.
        Other columns are ignored, and an empty input returns no rows.
        """
        copies, sets = self._distinct_sets(documents)
        postings = stage(self._postings(sets))
        leader_links = stage(self._links_to_leaders(sets, postings))
        leader_labels = _label_components(leader_links)
        labelled_postings = _relabel(
            _init_components(postings), "component", leader_labels
        )
        block_links = stage(self._links_across(sets, labelled_postings, spanning_links))
        block_labels = _label_components(
            _relabel(
                _relabel(block_links, "left", leader_labels), "right", leader_labels
            )
        )

        copies = copies.withColumn("component_id", F.col("copy_of"))
        members = _relabel(
            _relabel(copies, "component_id", leader_labels),
            "component_id",
            block_labels,
        )
        return SpanningPairs(
            members.select("doc_id", "n_shingles", "component_id", "copy_of"),
            leader_links.union(block_links),
        )

    def pairs(self, documents: DataFrame) -> SimilarPairs:
        """Like `groups`, but return every link. Identical sets are counted rather than paired with each other.

        A cluster of n distinct, mutually similar sets produces n^2 / 2 links. The work is spread across tasks
        by block, but `groups` is far cheaper when only the components are needed.
        """
        copies, sets = self._distinct_sets(documents)
        copies = stage(copies)
        raw_links = self._links_across(
            sets, _init_components(stage(self._postings(sets))), all_links
        )
        links = raw_links.withColumns(
            {"left": F.least("left", "right"), "right": F.greatest("left", "right")}
        )
        copy_counts = stage(copies.groupBy("copy_of", "n_shingles").count())
        for side in ("left", "right"):
            links = links.join(
                copy_counts.toDF(side, f"{side}_size", f"{side}_copies"), side
            )
        links = stage(links)

        link_counts = copy_counts.select(
            "copy_of", (F.col("count") - 1).alias("n_links")
        )
        link_counts = link_counts.union(links.select("left", "right_copies")).union(
            links.select("right", "left_copies")
        )
        members = join_skewed(
            copies,
            link_counts.groupBy("copy_of").agg(F.sum("n_links").alias("n_links")),
            "copy_of",
        )
        similarity = F.col("overlap") / (
            F.col("left_size") + F.col("right_size") - F.col("overlap")
        )
        links = links.select("left", "right", "overlap", similarity.alias("similarity"))
        return SimilarPairs(members.select(*copies.columns, "n_links"), links)

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """Drop rows whose id is not the smallest in their component, preserving all columns."""
        duplicate_ids = (
            self.groups(documents)
            .members.filter(F.col("doc_id") != F.col("component_id"))
            .select("doc_id")
        )
        deduplicated = documents.join(
            broadcast_if_small(duplicate_ids), "doc_id", "left_anti"
        )
        return deduplicated.select(*map(quoted, documents.columns))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents transitively by a Jaccard similarity of at least 0.85 on four-word shingles."""
    return (
        JaccardJoin(width=4, threshold=0.85)
        .groups(read_corpus(spark, data_dir, "documents"))
        .members
    )
