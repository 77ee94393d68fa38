"""Set similarity join of two blocks: prefix filtering under multiple global orderings, then verification.

Two sets with sufficient overlap must share a prefix token under any ordering that both are sorted by.
Each additional ordering is an independent filter that tends to prune dissimilar pairs (Rong et al., "Efficient
and scalable processing of string similarity join", 2013).
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from trastienda.llm.words import lengths_to_offsets, concat_ranges, mix64

TOKENS_PER_MATMUL = 4096

Link = tuple[int, int, int]
"""The ids of two similar sets, and the number of shingles that they share."""


@dataclass(frozen=True)
class Block:
    """A batch of documents as shingle sets. `sizes` counts all shingles, but `tokens` omits those unique to one set."""

    ids: np.ndarray
    components: np.ndarray
    sizes: np.ndarray
    lengths: np.ndarray
    tokens: np.ndarray

    @classmethod
    def of(cls, records: pa.StructArray) -> "Block":
        scalar_columns = (
            records.field(name).to_numpy()
            for name in ("doc_id", "component", "n_shingles")
        )
        tokens = records.field("tokens")
        return cls(
            *scalar_columns,
            tokens.value_lengths().to_numpy(),
            tokens.flatten().to_numpy()
        )

    def cells(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and token of every element of the sets selected by `mask`."""
        lengths = self.lengths * mask
        rows = np.repeat(np.arange(len(lengths)), lengths)
        return (
            rows,
            self.tokens[concat_ranges(lengths_to_offsets(self.lengths)[:-1], lengths)],
        )

    def prefixes(
        self, mask: np.ndarray, order: int, threshold: Fraction
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and token of every prefix element of the sets selected by `mask`.

        Order 0 sorts by frequency, and every other order by a hash seeded with `order`. The omitted shingles
        sort first in every order, so they count towards the prefix length.
        """
        rows, tokens = self.cells(mask)
        if order:
            tokens = tokens[
                np.lexsort((mix64(mix64(tokens.view(np.uint64)) + order), rows))
            ]
        min_overlap = -(-self.sizes * threshold.numerator // threshold.denominator)
        indices = concat_ranges(
            lengths_to_offsets(self.lengths * mask)[:-1],
            (self.lengths - min_overlap + 1).clip(0) * mask,
        )
        return rows[indices], tokens[indices]


def _count_overlaps(
    shape: tuple[int, int], *sides: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    """Count the tokens shared by each pair of left and right sets by multiplying their incidence matrices."""
    _, codes = np.unique(
        np.concatenate([tokens for _, tokens in sides]), return_inverse=True
    )
    left, right = np.split(codes, [len(sides[0][1])])
    is_common = (np.bincount(left, minlength=len(codes)) > 0) & (
        np.bincount(right, minlength=len(codes)) > 0
    )
    columns = np.where(is_common, np.cumsum(is_common) - 1, -1)
    n_columns = is_common.sum()
    overlaps = np.zeros(shape, np.int64)
    for start in range(0, n_columns, TOKENS_PER_MATMUL):
        matrices = [
            np.zeros((n_rows, min(TOKENS_PER_MATMUL, n_columns - start)), np.float32)
            for n_rows in shape
        ]
        for matrix, (rows, _), column in zip(
            matrices, sides, (columns[left], columns[right])
        ):
            in_chunk = (column >= start) & (column < start + TOKENS_PER_MATMUL)
            matrix[rows[in_chunk], column[in_chunk] - start] = 1
        overlaps += (matrices[0] @ matrices[1].T).astype(np.int64)
    return overlaps


def candidates(
    left: Block, right: Block, threshold: Fraction, orders: int
) -> np.ndarray:
    """Return a mask of the pairs in different components that pass the length filter and every prefix filter."""
    min_sizes = np.minimum.outer(left.sizes, right.sizes)
    max_sizes = np.maximum.outer(left.sizes, right.sizes)
    mask = np.not_equal.outer(left.components, right.components)
    mask &= min_sizes * threshold.denominator >= max_sizes * threshold.numerator
    for order in range(orders):
        if mask.any():
            sides = left.prefixes(mask.any(1), order, threshold), right.prefixes(
                mask.any(0), order, threshold
            )
            mask &= _count_overlaps(mask.shape, *sides) > 0
    return mask


def verify_candidate_pairs(
    left: Block, right: Block, threshold: Fraction, orders: int
) -> np.ndarray:
    """Return the shared shingle count for candidate pairs that meet the Jaccard threshold, and 0 for all others."""
    mask = candidates(left, right, threshold, orders)
    if not mask.any():
        return np.zeros(mask.shape, np.int64)
    overlaps = _count_overlaps(
        mask.shape, left.cells(mask.any(1)), right.cells(mask.any(0))
    )
    mask &= (
        overlaps * threshold.denominator
        >= (np.add.outer(left.sizes, right.sizes) - overlaps) * threshold.numerator
    )
    return overlaps * mask


def all_links(
    left: Block, right: Block, threshold: Fraction, orders: int
) -> list[Link]:
    """Return every similar pair exactly once, even when a block is compared with itself."""
    overlaps = verify_candidate_pairs(left, right, threshold, orders)
    if left.ids.min() == right.ids.min():
        overlaps *= np.less.outer(left.ids, right.ids)
    rows, columns = np.nonzero(overlaps)
    return list(zip(left.ids[rows], right.ids[columns], overlaps[rows, columns]))


def spanning_links(
    left: Block, right: Block, threshold: Fraction, orders: int
) -> list[Link]:
    """Return a spanning forest of the similar pairs: a minimal subset with the same connected components."""
    overlaps = verify_candidate_pairs(left, right, threshold, orders)
    labels = np.concatenate([left.components, right.components])
    links = []
    for row in np.flatnonzero(overlaps.any(1)):
        neighbours = np.flatnonzero(
            (overlaps[row] > 0) & (labels[len(left.ids) :] != labels[row])
        )
        merged_labels, first_indices = np.unique(
            labels[len(left.ids) + neighbours], return_index=True
        )
        links += [
            (left.ids[row], right.ids[column], overlaps[row, column])
            for column in neighbours[first_indices]
        ]
        labels[np.isin(labels, merged_labels)] = labels[row]
    return links
