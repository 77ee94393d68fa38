"""Toxicity scoring with positive-unlabelled (PU) learning.

Moderation confirms toxic text but rarely confirms clean text. Unlabelled text is a mixture of both, so the
risk on clean text is the risk on unlabelled text minus the toxic class's contribution. A flexible model can
drive that difference below zero by overfitting the confirmed texts; the non-negative estimator prevents this
(Kiryo, Niu, du Plessis and Sugiyama, "Positive-unlabeled learning with non-negative risk estimator", 2017).

The classifier is linear in selected terms (`cues`): words and stems overrepresented in confirmed texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.llm.corpus import in_fold, read_corpus, sample_ids, join_sample_texts
from trastienda.llm.fitting import minimize_adam, sigmoid
from trastienda.llm.words import (
    Words,
    select_id_and_text,
    to_list_array,
    iter_text_chunks,
)
from trastienda.operators.keyed import first_by
from trastienda.sources.scratch import broadcast_if_small_with_aggregates, stage

HELD_OUT_FOLD = 0
THRESHOLD = 0.5
STEM_LENGTHS = range(3, 8)
SATURATION_DENSITY = 1.5
MIN_EVIDENCE = 3.0
MIN_ENRICHMENT = 4.0
PENALTY = 0.03
PRIOR_EVIDENCE = 10.0
NUM_SHARED_FEATURES = 1_024


def _extract_terms(vocabulary: pa.Array) -> list[pa.Array]:
    """Return each word's terms: its lowercase form without surrounding punctuation, and its prefix stems.

    A stem is strictly shorter than its word, so a harmless word never matches longer words that it is a prefix of.
    Terms that do not apply to a word are empty strings.
    """
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(vocabulary), r"^[^\pL\pN]+|[^\pL\pN]+$", ""
    )
    lengths = pc.utf8_length(normalized).to_numpy()
    stems = (
        pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(normalized, 0, length), "-", ""
        )
        for length in STEM_LENGTHS
    )
    return [
        normalized,
        *(
            pc.if_else(lengths > length, stem, "")
            for stem, length in zip(stems, STEM_LENGTHS)
        ),
    ]


def _term_density(counts: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Return occurrences per 100 words, smoothed for short texts."""
    return 100 * counts / (n_words + 20)


def _term_presence(counts: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Return a text's contribution, from 0 to 1, to a term's document frequency.

    Long texts contain many rare words by chance, so densities below `SATURATION_DENSITY` count only fractionally.
    """
    presence = np.minimum(_term_density(counts, n_words) / SATURATION_DENSITY, 1)
    # Binary fractions sum exactly, so term selection does not depend on how the texts are partitioned.
    return np.round(presence * 2**20) / 2**20


def _count_term_features(
    words: Words, terms: pa.Array, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a sparse count matrix in COO format (text index, feature index, count), sorted by text."""
    flat_indices = []
    term_indices = (
        pc.index_in(pa.chunked_array(_extract_terms(words.vocabulary)), terms)
        .fill_null(-1)
        .to_numpy()
    )
    for vocab_to_term in np.split(term_indices, 1 + len(STEM_LENGTHS)):
        word_terms = vocab_to_term[words.codes]
        flat_indices.append(
            words.owners[word_terms >= 0] * len(terms)
            + features[word_terms[word_terms >= 0]]
        )
    flat_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    return *np.divmod(flat_indices, max(len(terms), 1)), counts


@dataclass(frozen=True)
class Evidence:
    """The classifier's sparse design matrix for a batch of texts, in COO format.

    The first column is the intercept. Each feature has a count column and a density column: an insult matters
    wherever it occurs, but a word with harmless uses matters only when it is frequent.
    """

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(
        cls,
        n_words: np.ndarray,
        text_indices: np.ndarray,
        features: np.ndarray,
        counts: np.ndarray,
    ) -> "Evidence":
        all_rows = np.arange(len(n_words))
        return cls(
            np.concatenate([all_rows, text_indices, text_indices]),
            np.concatenate(
                [np.zeros_like(all_rows), 2 * features + 1, 2 * features + 2]
            ),
            np.concatenate(
                [
                    np.ones(len(all_rows)),
                    np.log2(1 + counts),
                    np.log2(1 + _term_density(counts, n_words[text_indices])),
                ]
            ),
        )

    def margins(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns])

    def pull_back(self, margin_gradients: np.ndarray, width: int) -> np.ndarray:
        """Backpropagate a gradient from the margins to the weights."""
        return np.bincount(
            self.columns, self.values * margin_gradients[self.rows], width
        )


def risk_gradients(
    margins: np.ndarray,
    is_confirmed: np.ndarray,
    is_unlabelled: np.ndarray,
    prior: float,
) -> np.ndarray:
    """Return the gradient of the non-negative PU risk with respect to each margin, using the sigmoid loss.

    The masks mark which sample each text belongs to; a text may be in both. While the estimated risk on clean
    text is negative, the gradient only pushes that risk back towards zero.
    """
    toxic_weight = prior * is_confirmed / is_confirmed.sum()
    clean_weight = is_unlabelled / is_unlabelled.sum() - toxic_weight
    probs = sigmoid(margins)
    overfitted = (clean_weight * probs).sum() < 0
    return (
        (-clean_weight if overfitted else clean_weight - toxic_weight)
        * probs
        * (1 - probs)
    )


@dataclass(frozen=True)
class ToxicityModel:
    cues: pa.Array
    features: np.ndarray
    """The feature index of each term in `cues`."""
    weights: np.ndarray

    def score_texts(self, texts: pa.Array) -> np.ndarray:
        words = Words.of(texts)
        return sigmoid(
            Evidence.of(
                words.counts, *_count_term_features(words, self.cues, self.features)
            ).margins(self.weights)
        )

    def score(self, text: Column) -> Column:
        """Return each text's toxicity score, from 0 to 1. Null is scored as empty text, which matches no terms."""

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            chunks = iter_text_chunks([pa.record_batch({"text": texts.fill_null("")})])
            return pa.array(
                np.concatenate(
                    [[], *(self.score_texts(chunk["text"]) for chunk in chunks)]
                )
            )

        return toxicity(text)


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the presence-weighted document frequency of each term, per chunk."""
    for chunk in iter_text_chunks(batches):
        words = Words.of(chunk["text"])
        for terms in _extract_terms(words.vocabulary):
            encoded = terms.dictionary_encode()
            n_terms = len(encoded.dictionary)
            flat_indices, counts = np.unique_counts(
                words.owners * n_terms + encoded.indices.to_numpy()[words.codes]
            )
            text_indices, term_indices = np.divmod(flat_indices, n_terms)
            doc_freqs = np.bincount(
                term_indices,
                _term_presence(counts, words.counts[text_indices]),
                n_terms,
            ).astype(np.float64)
            yield pa.record_batch([encoded.dictionary, doc_freqs], ["cue", "texts"])


def _candidates(confirmed: DataFrame) -> tuple[pa.Array, np.ndarray]:
    """Return the terms that occur in multiple confirmed texts, and their document frequencies.

    A term from a single text never qualifies, however small the sample, because the model would memorise that text.
    A text's presence weights sum to a few hundred at most, whatever its length, so the sample size bounds the result.
    """
    counts = (
        confirmed.select("text")
        .mapInArrow(_count_document_frequencies, "cue string, texts double")
        .filter("cue != ''")
    )
    table = (
        counts.groupBy("cue")
        .agg(F.sum("texts").alias("texts"))
        .filter("texts > 1")
        .toArrow()
        .sort_by("cue")
    )
    return table["cue"].combine_chunks(), table["texts"].to_numpy()


def _deduplicate_documents(documents: DataFrame) -> DataFrame:
    """Keep one text per `doc_id`. Only texts with duplicate ids are shuffled, provided those ids can be broadcast."""
    texts = select_id_and_text(documents).filter(F.col("doc_id").isNotNull())
    id_counts = texts.groupBy("doc_id").agg(F.count("*").alias("copies"))
    duplicate_ids, stats = broadcast_if_small_with_aggregates(
        id_counts.filter("copies > 1").select("doc_id"), ids=F.count("*")
    )
    if not stats["ids"]:
        return texts
    deduplicated = first_by(
        texts.join(duplicate_ids, "doc_id", "left_semi"), ["doc_id"], ["text"]
    )
    return texts.join(duplicate_ids, "doc_id", "left_anti").unionByName(deduplicated)


def _corpus_document_frequencies(
    documents: DataFrame, terms: pa.Array
) -> tuple[np.ndarray, float]:
    """Return each term's presence-weighted document frequency in the corpus, and the total document count."""
    n_terms = len(terms)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last element holds the document count.
        totals = np.zeros(n_terms + 1)
        for chunk in iter_text_chunks(batches):
            words = Words.of(chunk["text"])
            text_indices, term_indices, counts = _count_term_features(
                words, terms, np.arange(n_terms)
            )
            totals += np.append(
                np.bincount(
                    term_indices,
                    _term_presence(counts, words.counts[text_indices]),
                    n_terms,
                ),
                chunk.num_rows,
            )
        yield pa.record_batch(
            {"place": np.flatnonzero(totals), "texts": totals[totals > 0]}
        )

    partial_counts = (
        _deduplicate_documents(documents)
        .select("text")
        .mapInArrow(count_partition, "place long, texts double")
    )
    table = partial_counts.groupBy("place").agg(F.sum("texts").alias("texts")).toArrow()
    totals = np.bincount(
        table["place"].to_numpy(), table["texts"].to_numpy(), n_terms + 1
    )
    return totals[:-1], totals[-1]


def _select_terms(
    documents: DataFrame, confirmed: DataFrame, prior: float
) -> tuple[pa.Array, np.ndarray]:
    """Return the terms significantly overrepresented in confirmed texts, and their log-likelihood ratios.

    Terms are sorted by descending ratio. `confirmed` must be a subset of `documents`.
    """
    terms, confirmed_freqs = _candidates(confirmed)
    if not len(terms):
        return terms, np.zeros(0)
    corpus_freqs, n_documents = _corpus_document_frequencies(documents, terms)
    n_confirmed = confirmed.count()
    corpus_rate = corpus_freqs / n_documents
    llrs = sum(
        observed
        * np.log(
            np.divide(
                observed,
                corpus_rate * n_texts,
                out=np.ones(len(observed)),
                where=observed > 0,
            )
        )
        for observed, n_texts in (
            (confirmed_freqs, n_confirmed),
            (corpus_freqs - confirmed_freqs, n_documents - n_confirmed),
        )
    )
    # Unlabelled text includes toxic text, so subtract the toxic contribution to estimate the clean rate.
    toxic_rate = confirmed_freqs / n_confirmed
    clean_rate = np.maximum(0, (corpus_rate - prior * toxic_rate) / (1 - prior))
    # Also require enrichment: in a large corpus, a slight excess of a common word is significant but uninformative.
    selected = np.flatnonzero(
        (toxic_rate > MIN_ENRICHMENT * clean_rate) & (llrs >= MIN_EVIDENCE)
    )
    ranked = selected[np.argsort(-llrs[selected], kind="stable")]
    return terms.take(ranked), llrs[ranked]


def _assign_features(n_terms: int, max_dedicated: int) -> np.ndarray:
    """Map ranked terms to features. The top `max_dedicated` get their own; the rest share `NUM_SHARED_FEATURES`.

    Terms are grouped by adjacent rank, so a possibly spurious term does not get the weight of a far more significant one.
    """
    n_dedicated = min(n_terms, max_dedicated)
    n_shared = n_terms - n_dedicated
    return np.concatenate(
        [
            np.arange(n_dedicated),
            n_dedicated
            + np.arange(n_shared)
            * min(n_shared, NUM_SHARED_FEATURES)
            // max(n_shared, 1),
        ]
    )


def _collect_training_data(
    sample: DataFrame, terms: pa.Array, features: np.ndarray
) -> tuple[Evidence, np.ndarray, np.ndarray]:
    """Collect the sample's design matrix and its confirmed and unlabelled masks. Raw text stays on the executors."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            words = Words.of(chunk["text"])
            text_indices, feature_indices, counts = _count_term_features(
                words, terms, features
            )
            lengths = np.bincount(text_indices, minlength=chunk.num_rows)
            passthrough_columns = {
                name: chunk[name] for name in ("doc_id", "confirmed", "unlabelled")
            }
            list_columns = {
                "cues": to_list_array(feature_indices, lengths),
                "counts": to_list_array(counts, lengths),
            }
            yield pa.record_batch(
                {**passthrough_columns, "n_words": words.counts, **list_columns}
            )

    schema = "doc_id long, confirmed boolean, unlabelled boolean, n_words long, cues array<long>, counts array<long>"
    table = sample.mapInArrow(count_features, schema).toArrow().sort_by("doc_id")
    coo_arrays = (
        pc.list_parent_indices(table["cues"]),
        pc.list_flatten(table["cues"]),
        pc.list_flatten(table["counts"]),
    )
    design_matrix = Evidence.of(
        table["n_words"].to_numpy(), *(column.to_numpy() for column in coo_arrays)
    )
    return design_matrix, table["confirmed"].to_numpy(), table["unlabelled"].to_numpy()


def _sample_training_documents(
    documents: DataFrame, confirmed: DataFrame, max_confirmed: int, max_unlabelled: int
) -> DataFrame:
    confirmed_ids = documents.select("doc_id").join(
        confirmed.select("doc_id"), "doc_id", "left_semi"
    )
    sampled = sample_ids(confirmed_ids, max_confirmed, "confirmed").withColumn(
        "toxic", F.lit(True)
    )
    sampled = sampled.unionByName(
        sample_ids(documents, max_unlabelled, "unlabelled").withColumn(
            "toxic", F.lit(False)
        )
    )
    ids = stage(
        sampled.groupBy("doc_id").agg(
            F.max("toxic").alias("confirmed"), (~F.min("toxic")).alias("unlabelled")
        )
    )
    return stage(join_sample_texts(documents, ids))


def fit_toxicity(
    documents: DataFrame,
    confirmed: DataFrame,
    prior: float,
    max_confirmed: int = 5_000,
    max_unlabelled: int = 20_000,
    max_dedicated_terms: int = 2_000,
) -> ToxicityModel:
    """Train on `documents(doc_id, text)`, using the ids in `confirmed` as positives and all documents as unlabelled.

    `prior` is the fraction of all documents that are toxic. Terms are selected by comparing up to `max_confirmed`
    confirmed texts with the full corpus. The `max_dedicated_terms` most significant terms get their own weights,
    and the rest share weights. The weights are fitted on those confirmed texts and up to `max_unlabelled`
    unlabelled ones. Duplicate rows count once. If there is nothing to learn from, because no document is confirmed
    or the corpus is empty, the model predicts the prior for every text.
    """
    prior = min(max(prior, 1e-6), 1 - 1e-6)
    sample = _sample_training_documents(
        documents, confirmed, max_confirmed, max_unlabelled
    )
    terms, term_llrs = _select_terms(documents, sample.filter("confirmed"), prior)
    features = _assign_features(len(terms), max_dedicated_terms)
    feature_llrs = np.bincount(features, term_llrs) / np.bincount(features)
    initial_weights = np.concatenate(
        [[np.log(prior / (1 - prior))], np.zeros(2 * len(feature_llrs))]
    )
    if not len(terms):
        return ToxicityModel(terms, features, initial_weights)

    design_matrix, is_confirmed, is_unlabelled = _collect_training_data(
        sample, terms, features
    )
    # Regularise less significant terms more strongly, so weight goes to the most significant terms that explain a text.
    penalty = (
        PENALTY
        / is_confirmed.sum()
        / np.concatenate([[PRIOR_EVIDENCE], np.repeat(feature_llrs, 2)])
    )

    def gradient(weights: np.ndarray) -> np.ndarray:
        margin_gradients = risk_gradients(
            design_matrix.margins(weights), is_confirmed, is_unlabelled, prior
        )
        return design_matrix.pull_back(margin_gradients, len(weights)) + penalty * (
            weights - initial_weights
        )

    # Constrain term weights to be non-negative; otherwise adding harmless words could mask a toxic text.
    lower_bounds = np.concatenate([[-np.inf], initial_weights[1:]])
    return ToxicityModel(
        terms,
        features,
        minimize_adam(
            gradient, initial_weights, steps=400, rate=0.05, lowest=lower_bounds
        ),
    )


def fit_on_labels(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on all but the held-out fold. Clean labels are only used to estimate the prior; null labels are ignored."""
    train_labels = labels.filter(~in_fold(HELD_OUT_FOLD))
    prior = train_labels.agg(F.avg((F.col("toxic") == 1).cast("int"))).first()[0] or 0.0
    return fit_toxicity(
        documents.filter(~in_fold(HELD_OUT_FOLD)),
        train_labels.filter(F.col("toxic") == 1),
        prior,
    )


def filter_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the rows whose text scores below the toxicity threshold, preserving all columns."""
    return documents.filter(model.score(F.col("text")) < THRESHOLD)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity. One fifth of the documents are held out of training for evaluation."""
    documents = read_corpus(spark, data_dir, "documents")
    model = fit_on_labels(documents, read_corpus(spark, data_dir, "labels"))
    scored = documents.select(
        "doc_id",
        in_fold(HELD_OUT_FOLD).alias("held_out"),
        model.score(F.col("text")).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
