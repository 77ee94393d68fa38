"""Batch text embedding with a pluggable encoder."""

import re
import sys
import zlib
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EMBEDDING_SIZE = 1536
TEXTS_PER_CALL = 256
# Spark sizes Arrow batches by the input text. Vectors are much larger, so return them in smaller batches.
VECTORS_PER_BATCH = 1024

# An encoder returns one vector per text. Its factory runs once per task and may load a model.
Encoder = Callable[[list[str]], Sequence[Sequence[float]]]
EncoderFactory = Callable[[], Encoder]


def _extract_features(text: str) -> list[str]:
    words = re.findall(r"\w+", text)
    padded = f" {' '.join(words)} "
    return [
        text,
        *words,
        *(padded[start : start + 4] for start in range(len(padded) - 3)),
    ]


def hashing_encoder() -> Encoder:
    """Create a deterministic, model-free encoder that hashes words and character 4-grams into unit vectors.

    Similarity is lexical rather than semantic: texts that share words get similar vectors.
    """

    def encode(texts: list[str]) -> np.ndarray:
        vectors = np.empty((len(texts), EMBEDDING_SIZE), dtype=np.float32)
        for i, text in enumerate(texts):
            buckets = [
                zlib.crc32(feature.encode()) % EMBEDDING_SIZE
                for feature in _extract_features(text.lower())
            ]
            vectors[i] = np.bincount(buckets, minlength=EMBEDDING_SIZE)
        return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)

    return encode


def _encode_and_validate(encoder: Encoder, texts: list[str], size: int) -> np.ndarray:
    vectors = encoder(texts)
    if len(vectors) != len(texts) or any(len(vector) != size for vector in vectors):
        raise ValueError(
            f"the encoder must return one vector of {size} values for each text"
        )
    vectors = np.asarray(vectors, dtype=np.float32)
    if not np.isfinite(vectors).all():
        raise ValueError("the encoder returned a value that is not finite")
    return vectors


def _embed_batch(encoder: Encoder, texts: pa.Array, size: int) -> pa.Array:
    """Embed a batch of texts, encoding each distinct text only once."""
    dict_array = texts.dictionary_encode()
    unique_texts = dict_array.dictionary.to_pylist()
    vectors = np.empty((len(unique_texts), size), dtype=np.float32)
    for start in range(0, len(unique_texts), TEXTS_PER_CALL):
        chunk = slice(start, start + TEXTS_PER_CALL)
        vectors[chunk] = _encode_and_validate(encoder, unique_texts[chunk], size)
    offsets = np.arange(len(texts) + 1, dtype=np.int32) * size
    return pa.ListArray.from_arrays(
        offsets, vectors[dict_array.indices.to_numpy()].ravel()
    )


def embed_column(
    df: DataFrame,
    text_col: str,
    output_col: str,
    encoder_factory: EncoderFactory = hashing_encoder,
    size: int = EMBEDDING_SIZE,
) -> DataFrame:
    """Add the embedding of `text_col` as `output_col`, treating null as an empty string.

    The job fails if a vector's length differs from `size`. Only the text column is sent to the Python
    workers. Every action recomputes the embeddings, so materialize the result before reusing it.
    """

    @F.arrow_udf("array<float>")
    def embed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = encoder_factory()
        for texts in batches:
            for start in range(0, len(texts), VECTORS_PER_BATCH):
                yield _embed_batch(encoder, texts.slice(start, VECTORS_PER_BATCH), size)

    return df.withColumn(output_col, embed(F.coalesce(text_col, F.lit(""))))
