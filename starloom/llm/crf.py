"""A linear-chain conditional random field (CRF) for binary sequence labelling."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np

from starloom.llm.ragged import Ragged

REGULARISATION = 1e-4
TOLERANCE = 1e-6


@dataclass(frozen=True, eq=False)
class ChainModel:
    """A CRF that scores a label sequence by summing its transitions and its true items' emissions.

    Attributes:
        weights: Emission weights, one per feature.
        transitions: Transition scores, indexed by previous label (row) and next label (column).
    """

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray) -> ChainModel:
        """Fit to equal-length sequences by maximising the L2-regularised log-likelihood with BFGS.

        ``labels`` has one row of booleans per sequence, and ``features`` has one vector per label.
        """
        params = np.zeros(features.shape[-1] + 4)
        identity = inv_hessian = np.eye(len(params))
        objective = partial(_loss_and_gradient, features=features, labels=labels)
        loss, grad = objective(params)
        while np.abs(grad).max() > TOLERANCE:
            step = -inv_hessian @ grad
            while (trial := objective(params + step))[0] > loss + step @ grad / 4:
                step /= 2
            grad_diff = trial[1] - grad
            factor = identity - np.outer(step, grad_diff) / (step @ grad_diff)
            inv_hessian = factor @ inv_hessian @ factor.T + np.outer(step, step) / (
                step @ grad_diff
            )
            params, (loss, grad) = params + step, trial
        return _model_from_params(params)

    def marginals(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each sequence's log partition, per-item P(true) and expected transition counts."""
        emissions = (features @ self.weights)[..., None] * np.arange(2)
        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        for t in range(1, emissions.shape[1]):
            incoming = forward[:, t - 1, :, None] + self.transitions
            forward[:, t] += np.logaddexp.reduce(incoming, axis=1)
            outgoing = self.transitions + (emissions[:, -t] + backward[:, -t])[:, None]
            backward[:, -t - 1] = np.logaddexp.reduce(outgoing, axis=2)
        log_z = np.logaddexp.reduce(forward[:, -1], axis=1)
        forward -= log_z[:, None, None]
        pair_log_probs = (
            forward[:, :-1, :, None]
            + self.transitions
            + (emissions + backward)[:, 1:, None]
        )
        return (
            log_z,
            np.exp(forward + backward)[..., 1],
            np.exp(pair_log_probs).sum(axis=1),
        )

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Viterbi-decode each sequence delimited by ``offsets``. Ties resolve to true."""
        (false_to_false, false_to_true), (true_to_false, true_to_true) = (
            self.transitions.tolist()
        )
        labels: list[bool] = []
        for emissions in Ragged(features @ self.weights, np.unique(offsets)):
            best_true, *scores = emissions.tolist()
            best_false, backpointers = 0.0, []
            for score in scores:
                to_false = best_false + false_to_false, best_true + true_to_false
                to_true = best_false + false_to_true, best_true + true_to_true
                backpointers.append(
                    (to_false[1] >= to_false[0], to_true[1] >= to_true[0])
                )
                best_false = max(to_false)
                best_true = max(to_true) + score
            path = [best_true >= best_false]
            for previous_labels in reversed(backpointers):
                path.append(previous_labels[path[-1]])
            labels += reversed(path)
        return np.array(labels, bool)


def _model_from_params(point: np.ndarray) -> ChainModel:
    return ChainModel(point[:-4], point[-4:].reshape(2, 2))


def _loss_and_gradient(
    point: np.ndarray, features: np.ndarray, labels: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the L2-regularised negative log-likelihood per item and its gradient."""
    log_z, true_probs, expected_transitions = _model_from_params(point).marginals(
        features
    )
    observed_transitions = np.bincount(
        (2 * labels[:, :-1] + labels[:, 1:]).ravel(), minlength=4
    )
    observed = np.append(np.tensordot(labels, features), observed_transitions)
    expected = np.append(
        np.tensordot(true_probs, features), expected_transitions.sum(axis=0)
    )
    loss = (
        log_z.sum() - observed @ point
    ) / labels.size + REGULARISATION * point @ point / 2
    return loss, (expected - observed) / labels.size + REGULARISATION * point
