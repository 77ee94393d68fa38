"""SentencePiece encoding with streaming Viterbi search, and decoding.

The search consumes one character at a time. It keeps paths only to boundaries from which a piece could still
extend to the next character, so the window never exceeds the longest piece. Once all active paths converge on
a boundary, the ids before it are final and are committed.

A unigram model scores each piece by its log-probability. BPE scores are merge ranks, which cannot be meaningfully
summed. Instead, the BPE encoding is the unique segmentation in which every pair of adjacent pieces is unchanged by
re-running the merges (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023), so a transition has zero
cost if that holds and is disallowed otherwise. Both model types produce the same ids as the SentencePiece library.
"""

import math
import os
import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce
from itertools import chain, count, takewhile
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from trastienda.llm.corpus import read_corpus
from trastienda.llm.words import (
    to_list_array,
    lengths_to_offsets,
    split_batch,
    iter_text_chunks,
)

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARKER = "▁"
REMEMBERED_STEPS = 700_000
MAX_CACHED_LENGTH = 64
CACHE_SIZE = 20_000
IDS_PER_CHUNK = 2**20


class _Path(NamedTuple):
    """A segmentation stored as backpointers. Its `first` piece allows a constant-time convergence check."""

    before: "_Path | None"
    last: str
    first: str

    def then(self, piece: str) -> "_Path":
        return _Path(self, piece, self.first or piece)

    def pieces(self) -> list[str]:
        reversed_pieces, path = [], self
        while path.before is not None:
            reversed_pieces.append(path.last)
            path = path.before
        return reversed_pieces[::-1]


# One (text since the boundary, best path to it, score) entry per active boundary. The last is the current position.
_Window = tuple[tuple[str, _Path, float], ...]
# A state transition: the ids committed by a character, and the text still pending after it.
_Step = tuple[tuple[int, ...], str]
_EMPTY_PATH = _Path(None, "", "")
EMPTY_WINDOW = (("", _EMPTY_PATH, 0.0),)


def _commit_common_prefix(window: _Window) -> tuple[list[str], _Window]:
    """Return the leading pieces common to all paths, and the window with those pieces removed."""
    segmentations = [path.pieces() for _, path, _ in window]
    prefix = [
        column[0]
        for column in takewhile(
            lambda column: len(set(column)) == 1, zip(*segmentations)
        )
    ]
    tails = (
        reduce(_Path.then, pieces[len(prefix) :], _EMPTY_PATH)
        for pieces in segmentations
    )
    return prefix, tuple(
        (suffix, tail, score) for (suffix, _, score), tail in zip(window, tails)
    )


def _is_unigram(processor: SentencePieceProcessor) -> bool:
    """Detect a unigram model by its support for n-best encoding, since the library does not expose the model type."""
    try:
        processor.nbest_encode("a", nbest_size=2)
    except RuntimeError:
        return False
    return True


class PieceModel:
    """A SentencePiece encoder and decoder that uses the library only for pieces, scores and normalisation."""

    def __init__(self, serialized: bytes):
        self._processor = model = SentencePieceProcessor(model_proto=serialized)
        self._ids = {}
        self._scores = {}
        self._byte_ids = {}
        surfaces = []
        for piece_id in range(model.get_piece_size()):
            piece = model.id_to_piece(piece_id).replace(SPACE_MARKER, " ")
            if model.is_byte(piece_id):
                surfaces.append(bytes.fromhex(piece[3:5]))
                self._byte_ids[surfaces[-1][0]] = piece_id
            elif (
                model.is_control(piece_id)
                or model.is_unknown(piece_id)
                or model.is_unused(piece_id)
            ):
                surfaces.append(model.decode([piece_id]).encode())
            else:
                surfaces.append(piece.encode())
                self._ids[piece], self._scores[piece] = piece_id, model.get_score(
                    piece_id
                )
        self._surfaces = pa.array(surfaces, pa.binary())
        self._beginnings = {
            piece[:end] for piece in self._ids for end in range(1, len(piece))
        }
        self._unknown_id, self._unknown_score = (
            model.unk_id(),
            min(self._scores.values()) - 10,
        )
        self._adds_space = model.normalize("a").startswith(SPACE_MARKER)
        self._spans_words = any(" " in piece.lstrip(" ") for piece in self._ids)
        memoize = lru_cache(CACHE_SIZE)
        self._step_score = (
            self._likelihood if _is_unigram(model) else memoize(self._stability)
        )
        self._window_after = memoize(self._replay)
        self._shared = memoize(tuple)
        self._steps: dict[str, dict[str, _Step]] = defaultdict(dict)
        self._searches = count()

    def _likelihood(self, _previous: str, piece: str) -> float:
        return self._scores.get(piece, self._unknown_score)

    def _stability(self, previous: str, piece: str) -> float:
        """Return 0 if applying BPE merges to the characters of both pieces reproduces them, and -inf otherwise."""
        symbols = list(previous + piece)
        while len(symbols) > 1:
            scores = [
                self._scores.get(left + right, -math.inf)
                for left, right in zip(symbols, symbols[1:])
            ]
            best = scores.index(max(scores))
            if scores[best] == -math.inf:
                break
            symbols[best : best + 2] = [symbols[best] + symbols[best + 1]]
        return 0.0 if symbols[-1] == piece else -math.inf

    def _numbers(self, pieces: list[str]) -> tuple[int, ...]:
        ids = []
        for piece in pieces:
            if piece in self._ids or not self._byte_ids:
                ids.append(self._ids.get(piece, self._unknown_id))
            else:
                ids.extend(self._byte_ids[byte] for byte in piece.encode())
        return tuple(ids)

    def advance(
        self, window: _Window, character: str
    ) -> tuple[tuple[int, ...], _Window]:
        """Advance the search by one character, returning the committed ids and the updated window."""
        active, best_path, best_score = [], None, -math.inf
        for suffix, path, score in window:
            suffix += character
            if suffix in self._beginnings:
                active.append((suffix, path, score))
            if suffix in self._ids or len(suffix) == 1:
                score += self._step_score(path.last, suffix)
                if score > best_score:
                    best_path, best_score = path.then(suffix), score
        window = (*active, ("", best_path, best_score))
        if any(path.first != best_path.first for _, path, _ in active):
            return (), window
        pieces, window = _commit_common_prefix(window)
        return self._numbers(pieces), window

    def _replay(self, pending: str) -> _Window:
        """Rebuild the window for `pending` text, none of which has been committed."""
        return (
            self.advance(self._window_after(pending[:-1]), pending[-1])[1]
            if pending
            else EMPTY_WINDOW
        )

    def _finish(self, window: _Window, characters: Iterable[str]) -> tuple[int, ...]:
        """Consume the rest of a word and flush all remaining ids."""
        ids = []
        for character in characters:
            committed, window = self.advance(window, character)
            ids += committed
        return (*ids, *self._numbers(window[-1][1].pieces()))

    def _new_step(
        self, pending: str, character: str, remaining: Iterator[str]
    ) -> _Step:
        """Compute a transition on a cache miss. An empty `character` marks the end of a word."""
        window = self._window_after(pending)
        if len(pending) > MAX_CACHED_LENGTH:
            # Paths may never converge in a periodic word. These transitions do not recur, so finish without caching.
            return self._finish(window, chain(character, *remaining)), ""
        if character:
            committed, window = self.advance(window, character)
        else:
            committed = self._finish(window, "")
            window = EMPTY_WINDOW
        if next(self._searches) % REMEMBERED_STEPS == 0:
            self._steps.clear()
        step = self._shared(committed), sys.intern("".join(window[-1][1].pieces()))
        return self._steps[character].setdefault(pending, self._shared(step))

    def _encode_words(self, words: Iterable[str]) -> pa.ListArray:
        """Encode each word. Transitions depend only on the pending text and next character, so they are cached."""
        ids, offsets, step_cache = [], [0], self._steps
        for word in words:
            pending, characters = "", chain(word, ("",))
            for character in characters:
                step = step_cache[character].get(pending) or self._new_step(
                    pending, character, characters
                )
                committed, pending = step
                ids += committed
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), pa.array(ids, pa.int32())
        )

    def _normalize(self, text: str) -> str:
        """Normalise `text`. Literal space markers, which the library maps to spaces, stay if nothing else changes."""
        normalized = self._processor.normalize(text).replace(SPACE_MARKER, " ")
        if (
            SPACE_MARKER in text
            and normalized == " " * self._adds_space + text.replace(SPACE_MARKER, " ")
        ):
            return " " * self._adds_space + text
        return normalized

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts to ids. Paths converge where a space follows a non-space, so distinct words are encoded once."""
        encoded = [self._normalize(text or "").encode() for text in texts.to_pylist()]
        data = np.frombuffer(b"".join(encoded), np.uint8)
        text_starts = lengths_to_offsets(list(map(len, encoded)))
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[1:-1] = (
            (data[1:] == ord(" ")) & (data[:-1] != ord(" ")) & (not self._spans_words)
        )
        is_word_start[text_starts] = True
        word_starts = np.flatnonzero(is_word_start)
        words = pa.LargeStringArray.from_buffers(
            len(word_starts) - 1, pa.py_buffer(word_starts), pa.py_buffer(data)
        )
        words = words.dictionary_encode()
        # Sort for CPU cache locality: adjacent words share most of their transitions.
        order = pc.sort_indices(words.dictionary)
        ids = self._encode_words(
            words.dictionary.take(order).to_numpy(zero_copy_only=False)
        )
        ids = ids.take(pc.sort_indices(order).take(words.indices))
        offsets = ids.offsets.take(np.searchsorted(word_starts, text_starts))
        return pa.ListArray.from_arrays(offsets, ids.values, mask=texts.is_null())

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        in_vocab = (flat_ids >= 0) & (flat_ids < len(self._surfaces))
        surfaces = self._surfaces.take(np.where(in_vocab, flat_ids, self._unknown_id))
        joined = pc.binary_join(
            to_list_array(surfaces, pc.list_value_length(ids).fill_null(0).to_numpy()),
            b"",
        )
        texts = [
            data.removeprefix(b" " * self._adds_space).decode(errors="replace")
            for data in joined.to_pylist()
        ]
        return pa.array(
            texts, pa.string(), mask=ids.is_null().to_numpy(zero_copy_only=False)
        )


@lru_cache(1)
def _load_model(serialized: bytes) -> PieceModel:
    """Load the model once per Python worker, so that its transition cache is reused across tasks."""
    return PieceModel(serialized)


class PieceTokenizer:
    """Encodes and decodes columns. The driver reads the model file and ships it, so executors need no local copy."""

    def __init__(self, model_path: str | None = None):
        self._serialized = Path(
            model_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        ).read_bytes()

    def encode(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id`, `ids`, `n_tokens` and `round_trip` (whether the ids decode to `text`) for each document.

        Empty text yields no ids, and null text yields null ids and 0 tokens. Duplicate rows and row order are
        preserved. Special tokens such as `<s>` are treated as plain text. An out-of-vocabulary character falls back
        to its UTF-8 bytes, or to one unknown id if the model has no byte pieces. Ties between paths are broken in
        favour of the longer last piece.
        """

        def encode_chunks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            model = _load_model(self._serialized)
            for chunk in iter_text_chunks(batches):
                ids = model.encode(chunk["text"])
                n_tokens = pc.list_value_length(ids).fill_null(0).cast(pa.int64())
                round_trip = pc.equal(model.decode(ids), chunk["text"]).fill_null(True)
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "ids": ids,
                        "n_tokens": n_tokens,
                        "round_trip": round_trip,
                    }
                )

        df = documents.select(F.col("doc_id").cast("bigint"), "text")
        return df.mapInArrow(
            encode_chunks,
            "doc_id bigint, ids array<int>, n_tokens bigint, round_trip boolean",
        )

    def decode(self, ids: Column) -> Column:
        """Decode each array of ids to text, preserving nulls.

        Control ids decode to an empty string, null or out-of-range ids to the unknown piece, and invalid UTF-8
        to U+FFFD.
        """

        @F.arrow_udf("string")
        def piece_text(id_lists: pa.Array) -> pa.Array:
            model = _load_model(self._serialized)
            chunks = split_batch(
                pa.record_batch({"ids": id_lists}),
                id_lists.value_lengths().fill_null(0).to_numpy(),
                IDS_PER_CHUNK,
            )
            return pa.chunked_array(
                [model.decode(chunk["ids"]) for chunk in chunks], pa.string()
            ).combine_chunks()

        return piece_text(ids)


def piece_ids(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode every document into SentencePiece ids, and check that they decode to the same text.

    The default model is `piece_bpe_32k.model` in the directory given by the `TOKENIZER_DIR` environment variable.
    """
    return PieceTokenizer(model_path).encode(read_corpus(spark, data_dir, "documents"))
