"""A linear-chain conditional random field with two labels (Lafferty, McCallum and Pereira, 2001)."""

from dataclasses import dataclass

import numpy as np

from trastienda.llm.fitting import minimize_adam


@dataclass(frozen=True)
class ChainCrf:
    """A binary CRF with emission scores `features @ weights` for label 1 and transition scores `transitions[a, b]`."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, sequence_ids: np.ndarray) -> np.ndarray:
        """Return the most likely labels for concatenated sequences, using Viterbi. Ties resolve to label 0."""
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions.tolist()
        start_mask = np.diff(sequence_ids, prepend=-1) != 0
        best_0 = best_1 = 0.0
        backpointers = []
        for score, is_start in zip(
            (features * self.weights).sum(axis=1).tolist(), start_mask.tolist()
        ):
            if is_start:
                backpointers.append((best_1 > best_0,) * 2)
                best_0, best_1 = 0.0, score
            else:
                backpointers.append(
                    (
                        best_1 + trans_10 > best_0 + trans_00,
                        best_1 + trans_11 > best_0 + trans_01,
                    )
                )
                best_0, best_1 = (
                    max(best_0 + trans_00, best_1 + trans_10),
                    max(best_0 + trans_01, best_1 + trans_11) + score,
                )
        labels = [best_1 > best_0]
        for backpointer in reversed(backpointers):
            labels.append(backpointer[labels[-1]])
        return np.array(labels[:-1][::-1], bool)

    def marginals(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each item's probability of label 1 and the expected transition counts, for equal-length sequences."""
        scores = features @ self.weights
        emissions = np.stack([np.zeros_like(scores), scores], axis=-1)
        log_potentials = self.transitions + emissions[:, 1:, None, :]
        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        for t in range(log_potentials.shape[1]):
            forward[:, t + 1] = np.logaddexp.reduce(
                forward[:, t, :, None] + log_potentials[:, t], axis=1
            )
            backward[:, -t - 2] = np.logaddexp.reduce(
                log_potentials[:, -t - 1] + backward[:, -t - 1, None, :], axis=2
            )
        forward -= np.logaddexp.reduce(forward[:, -1], axis=1)[:, None, None]
        pairwise_marginals = np.exp(
            forward[:, :-1, :, None] + log_potentials + backward[:, 1:, None, :]
        )
        return np.exp(forward + backward)[..., 1], pairwise_marginals.sum(axis=(0, 1))

    def trained(
        self, features: np.ndarray, labels: np.ndarray, stiffness: float
    ) -> "ChainCrf":
        """Return the MAP estimate from labelled, equal-length sequences.

        The Gaussian prior is centred on this model's parameters, and `stiffness` is its L2 regularisation strength.
        """
        initial_params = np.concatenate([self.weights, self.transitions.ravel()])
        observed_counts = np.bincount(
            (2 * labels[:, :-1] + labels[:, 1:]).ravel(), minlength=4
        )

        def build_crf(params: np.ndarray) -> ChainCrf:
            return ChainCrf(params[:-4], params[-4:].reshape(2, 2))

        def gradient(params: np.ndarray) -> np.ndarray:
            probs, expected_counts = build_crf(params).marginals(features)
            grads = np.concatenate(
                [
                    np.tensordot(probs - labels, features),
                    expected_counts.ravel() - observed_counts,
                ]
            )
            return grads / labels.size + stiffness * (params - initial_params)

        return build_crf(minimize_adam(gradient, initial_params, steps=150, rate=0.1))
