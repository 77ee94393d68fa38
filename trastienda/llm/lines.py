"""Per-line metrics for a batch of texts: repetition, symbol counts and features for boilerplate detection."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trastienda.llm.words import Words

REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"
# Phrases typical of cookie banners, footers and menus.
BOILERPLATE_PATTERN = (
    r"(?i)cookie|privacy policy|terms of (use|service)|all rights reserved|©|subscribe|newsletter|sign (in|up)|"
    r"log ?in|share (this|on)|read more|skip to|enable javascript|lorem ipsum"
)
SENTENCE_END_PATTERN = r"""[^.!?][.!?。]["'”’»)]?\s*$"""

# Initial feature weights, before training. Positive weights indicate boilerplate.
FEATURE_WEIGHTS = {
    "constant": -1.0,
    "brevity": 2.0,
    "ends_sentence": -2.0,
    "symbols_per_word": 6.0,
    "exclamations_per_word": 3.0,
    "capital_share": 3.0,
    "digit_share": 3.0,
    "duplicate_line": 2.0,
    "repeated_passage_share": 2.0,
    "stutter_share": 8.0,
    "page_chrome": 10.0,
}

_OTHER, _SPACE, _CONTINUATION, _SYMBOL, _EXCLAMATION, _CAPITAL, _DIGIT = _KINDS = range(
    7
)
_BYTE_CLASSES = np.full(256, _OTHER, np.uint8)
_BYTE_CLASSES[list(b" \t\n\v\f\r")] = _SPACE
_BYTE_CLASSES[0x80:0xC0] = _CONTINUATION
_BYTE_CLASSES[list(SYMBOLS)] = _SYMBOL
_BYTE_CLASSES[ord("!")] = _EXCLAMATION
_BYTE_CLASSES[ord("A") : ord("Z") + 1] = _CAPITAL
_BYTE_CLASSES[ord("0") : ord("9") + 1] = _DIGIT


def _count_byte_classes(lines: pa.Array) -> np.ndarray:
    """Count the bytes of each class in each line."""
    lengths = pc.binary_length(lines).to_numpy()
    data = np.frombuffer(
        b"".join(lines.cast(pa.large_binary()).to_numpy(zero_copy_only=False)), np.uint8
    )
    flat_indices = (
        np.repeat(np.arange(len(lines)) * len(_KINDS), lengths) + _BYTE_CLASSES[data]
    )
    return np.bincount(flat_indices, minlength=len(lines) * len(_KINDS)).reshape(
        -1, len(_KINDS)
    )


def _factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Encode each distinct (left, right) pair as a dense integer code."""
    return (
        pa.array(left.astype(np.int64) << 32 | right)
        .dictionary_encode()
        .indices.to_numpy()
    )


def _repeated_ngram_mask(codes: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Flag words covered by an n-gram that repeats within its text. N-gram ids use prefix doubling, not hashing."""
    if len(codes) < REPEAT_WINDOW:
        return np.zeros(len(codes), bool)
    ngram_ids, width = codes, 1
    while width < REPEAT_WINDOW:
        ngram_ids = _factorize_pairs(ngram_ids[:-width], ngram_ids[width:])
        width = 2 * width
    starts = np.flatnonzero(text_ids[: len(ngram_ids)] == text_ids[REPEAT_WINDOW - 1 :])
    ngram_ids = _factorize_pairs(text_ids[starts], ngram_ids[starts])
    mask = np.zeros(len(codes), bool)
    mask[
        np.add.outer(
            starts[np.bincount(ngram_ids)[ngram_ids] > 1], np.arange(REPEAT_WINDOW)
        )
    ] = True
    return mask


@dataclass(frozen=True)
class Lines:
    """Metrics and features of the non-blank lines, in order. Every array has one entry per line."""

    owners: np.ndarray
    measures: dict[str, np.ndarray]
    features: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Lines":
        split = pc.split_pattern(texts, "\n")
        has_word = pc.match_substring_regex(split.flatten(), r"[^ \t-\r]")
        lines = split.flatten().filter(has_word)
        text_ids = split.value_parent_indices().filter(has_word).to_numpy()
        words = Words.of(lines)
        byte_counts = _count_byte_classes(lines)

        def count_words(mask: np.ndarray) -> np.ndarray:
            return np.bincount(words.owners[mask], minlength=len(lines))

        def matches(pattern: str) -> np.ndarray:
            return pc.match_substring_regex(lines, pattern).to_numpy(
                zero_copy_only=False
            )

        _, first_indices = np.unique(
            _factorize_pairs(text_ids, lines.dictionary_encode().indices.to_numpy()),
            return_index=True,
        )
        is_duplicate = 1 - np.bincount(first_indices, minlength=len(lines))
        measures = {
            "n_words": words.counts,
            "word_chars": byte_counts.sum(axis=1)
            - byte_counts[:, _SPACE]
            - byte_counts[:, _CONTINUATION],
            "n_symbols": byte_counts[:, _SYMBOL],
            "n_dup_lines": is_duplicate,
            "n_repeat_words": count_words(
                _repeated_ngram_mask(words.codes, text_ids[words.owners])
            ),
        }
        brevity = 1 / np.sqrt(words.counts)
        features = {
            "constant": np.ones(len(lines)),
            "brevity": brevity,
            "ends_sentence": matches(SENTENCE_END_PATTERN),
            "symbols_per_word": np.minimum(byte_counts[:, _SYMBOL] / words.counts, 1),
            "exclamations_per_word": np.minimum(
                byte_counts[:, _EXCLAMATION] / words.counts, 1
            ),
            "capital_share": byte_counts[:, _CAPITAL] / measures["word_chars"],
            "digit_share": byte_counts[:, _DIGIT] / measures["word_chars"],
            "duplicate_line": is_duplicate,
            "repeated_passage_share": measures["n_repeat_words"] / words.counts,
            "stutter_share": count_words(
                np.diff(words.owners << 32 | words.codes, prepend=-1) == 0
            )
            / words.counts,
            "page_chrome": matches(BOILERPLATE_PATTERN) * brevity,
        }
        return cls(
            text_ids,
            measures,
            np.column_stack([features[name] for name in FEATURE_WEIGHTS]),
        )
