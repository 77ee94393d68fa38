"""A log-bilinear language model over a fixed vocabulary, trained by noise-contrastive estimation (NCE).

The next token's embedding is predicted as the position-weighted sum of the context embeddings (Mnih and
Teh, 2012). The output layer is a class-factored softmax, which predicts the class and then the token within
it, so exact normalisation takes two small matrix products (Baltescu and Blunsom, 2015).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from trastienda.llm.fitting import sigmoid
from trastienda.llm.words import lengths_to_offsets

NOISE_SAMPLES = 16
TRAINING_BATCH_SIZE = 2**14
SCORING_BATCH_SIZE = 2**15
LEARNING_RATE = 0.25


@dataclass(frozen=True)
class ModelShape:
    classes: int = 32
    class_size: int = 128
    dimensions: int = 16
    context: int = 3

    @property
    def symbols(self) -> int:
        """The vocabulary size, which is also the ID of the left-padding token."""
        return self.classes * self.class_size

    def tables(self, parameters: np.ndarray) -> list[np.ndarray]:
        """Split `parameters` into views of the position weights and the context, class and target embeddings."""
        return np.split(
            parameters, np.cumsum([self.context, self.symbols + 1, self.classes])
        )

    def initial_parameters(self) -> np.ndarray:
        """Initialise the parameters. Output embeddings start at zero, so the untrained model is a unigram model."""
        parameters = np.zeros(
            (self.context + 2 * self.symbols + 1 + self.classes, self.dimensions),
            np.float32,
        )
        position_weights, context_embeddings, *_ = self.tables(parameters)
        position_weights[:] = 1 / self.context
        context_embeddings[:] = np.random.default_rng(0).normal(
            0, 0.3, context_embeddings.shape
        )
        return parameters


def _scatter_add_rows(
    table: np.ndarray, row_indices: np.ndarray, values: np.ndarray
) -> None:
    flat_indices = np.add.outer(row_indices * table.shape[1], np.arange(table.shape[1]))
    np.add.at(table.reshape(-1), flat_indices.reshape(-1), values.reshape(-1))


class _SoftmaxLevel:
    """One level of the class-factored softmax. Each logit is a unigram log-probability plus a dot product."""

    def __init__(self, counts: np.ndarray):
        probs = (counts + 1e-20) / (counts + 1e-20).sum()
        self._shares = probs.astype(np.float32)
        self._cumulative = np.cumsum(probs)[:-1]

    def log_probabilities(
        self, embeddings: np.ndarray, predicted: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        scores = embeddings @ predicted.T
        scores -= scores.max(axis=0)
        target_scores = scores[targets, np.arange(len(targets))]
        return target_scores + np.log(
            self._shares[targets] / (self._shares @ np.exp(scores, out=scores))
        )

    def contrast(
        self,
        embeddings: np.ndarray,
        grads: np.ndarray,
        predicted: np.ndarray,
        targets: np.ndarray,
        offset: float,
    ) -> np.ndarray:
        """Compute NCE gradients, using a systematic sample of unigram noise shared by the whole batch.

        Accumulates the gradient with respect to `embeddings` in `grads`, and returns the gradient with
        respect to `predicted`.
        """
        noise_ids = np.searchsorted(
            self._cumulative,
            (np.arange(NOISE_SAMPLES) + offset) / NOISE_SAMPLES,
            side="right",
        )
        positives = embeddings.take(targets, axis=0)
        negatives = embeddings[noise_ids]
        log_k = np.float32(np.log(NOISE_SAMPLES))
        pos_grad = (
            sigmoid(np.einsum("nd,nd->n", predicted, positives) - log_k)[:, None] - 1
        )
        neg_grad = sigmoid(predicted @ negatives.T - log_k)
        _scatter_add_rows(
            grads,
            np.concatenate([targets, noise_ids]),
            np.concatenate([pos_grad * predicted, neg_grad.T @ predicted]),
        )
        return pos_grad * positives + neg_grad @ negatives


class LogBilinear:
    """A log-bilinear model. `token_counts` holds the unigram counts; a token with a zero count is never predicted."""

    def __init__(
        self, shape: ModelShape, token_counts: np.ndarray, parameters: np.ndarray
    ):
        self.shape = shape
        self.parameters = parameters.astype(np.float32)
        counts_by_class = token_counts.reshape(shape.classes, shape.class_size)
        self._of_class = _SoftmaxLevel(counts_by_class.sum(axis=1))
        self._within = [_SoftmaxLevel(row) for row in counts_by_class]
        self._squared_slopes = np.ones_like(self.parameters)

    def _batches(
        self, tokens: np.ndarray, order: np.ndarray, batch_size: int
    ) -> Iterator[tuple[np.ndarray, list]]:
        """Yield each batch's row indices sorted by class, and a (softmax, vocab slice, batch slice) per class."""
        class_size = self.shape.class_size
        for start in range(0, len(order), batch_size):
            rows = order[start : start + batch_size]
            class_ids = (tokens[rows] // class_size).astype(np.int16)
            offsets = lengths_to_offsets(np.bincount(class_ids))
            class_groups = [
                (
                    self._within[class_id],
                    slice(class_id * class_size, (class_id + 1) * class_size),
                    slice(*offsets[class_id : class_id + 2]),
                )
                for class_id in np.flatnonzero(np.diff(offsets))
            ]
            yield rows[np.argsort(class_ids, kind="stable")], class_groups

    def log_probabilities(self, contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return the normalised natural log-probability of each token, given its column of `contexts`."""
        position_weights, context_embeddings, class_embeddings, target_embeddings = (
            self.shape.tables(self.parameters)
        )
        scaled_embeddings = position_weights[:, None] * context_embeddings
        result = np.zeros(len(tokens))
        for rows, class_groups in self._batches(
            tokens, np.arange(len(tokens)), SCORING_BATCH_SIZE
        ):
            predicted = sum(
                table.take(context_ids[rows], axis=0)
                for table, context_ids in zip(scaled_embeddings, contexts)
            )
            class_ids, member_ids = np.divmod(tokens[rows], self.shape.class_size)
            log_probs = self._of_class.log_probabilities(
                class_embeddings, predicted, class_ids
            )
            for softmax, vocab_slice, batch_slice in class_groups:
                log_probs[batch_slice] += softmax.log_probabilities(
                    target_embeddings[vocab_slice],
                    predicted[batch_slice],
                    member_ids[batch_slice],
                )
            result[rows] = log_probs
        return result

    def learn(
        self, contexts: np.ndarray, tokens: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Train for one epoch with AdaGrad over the shuffled examples."""
        position_weights, context_embeddings, class_embeddings, target_embeddings = (
            self.shape.tables(self.parameters)
        )
        for rows, class_groups in self._batches(
            tokens, rng.permutation(len(tokens)), TRAINING_BATCH_SIZE
        ):
            grads = np.zeros_like(self.parameters)
            position_grads, context_grads, class_grads, target_grads = (
                self.shape.tables(grads)
            )
            batch_contexts = contexts[:, rows]
            batch_embeddings = context_embeddings.take(batch_contexts, axis=0)
            predicted = np.einsum("pnd,pd->nd", batch_embeddings, position_weights)
            class_ids, member_ids = np.divmod(tokens[rows], self.shape.class_size)
            predicted_grads = self._of_class.contrast(
                class_embeddings, class_grads, predicted, class_ids, rng.random()
            )
            for softmax, vocab_slice, batch_slice in class_groups:
                predicted_grads[batch_slice] += softmax.contrast(
                    target_embeddings[vocab_slice],
                    target_grads[vocab_slice],
                    predicted[batch_slice],
                    member_ids[batch_slice],
                    rng.random(),
                )
            position_grads += np.einsum("pnd,nd->pd", batch_embeddings, predicted_grads)
            for context_ids, weights in zip(batch_contexts, position_weights):
                _scatter_add_rows(context_grads, context_ids, predicted_grads * weights)
            self._squared_slopes += grads**2
            self.parameters -= LEARNING_RATE * grads / np.sqrt(self._squared_slopes)
