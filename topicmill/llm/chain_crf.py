"""A binary linear-chain conditional random field (CRF), vectorised across chains.

A label sequence's score is the sum of the unary scores of its lines with label 1, plus ``coupling`` for each
adjacent pair with the same label. A line's unary score is linear in its own features and those of both neighbours.
Chains are concatenated in one array, delimited by ``offsets``, and must be non-empty.
"""

from dataclasses import dataclass

import numpy as np

from topicmill.llm.optimise import minimise, sigmoid

# Prior log odds of label 1. The bias is regularised towards this value and defaults to it without training data.
PRIOR_LOG_ODDS = 2.0


def _lag(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the previous line's value for each line, or 0 at the start of a chain."""
    shifted = np.roll(values, 1)
    shifted[offsets[:-1]] = 0
    return shifted


def _lead(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the next line's value for each line, or 0 at the end of a chain."""
    shifted = np.roll(values, -1)
    shifted[offsets[1:] - 1] = 0
    return shifted


def _propagate_log_odds(
    unary_scores: np.ndarray,
    coupling: float,
    starts: np.ndarray,
    lengths: np.ndarray,
    step: int,
) -> np.ndarray:
    """Compute each line's log odds given the lines from ``starts`` up to itself, advancing all chains together."""
    longest_first = np.argsort(-lengths, kind="stable")
    active_counts = np.searchsorted(
        -lengths[longest_first], -np.arange(1, lengths.max(initial=1))
    )
    log_odds = unary_scores.copy()
    positions = starts[longest_first]
    for n_active in active_counts:
        previous = log_odds[positions[:n_active]]
        positions = positions[:n_active] + step
        log_odds[positions] += np.logaddexp(previous + coupling, 0) - np.logaddexp(
            previous, coupling
        )
    return log_odds


def forward_backward(
    unary_scores: np.ndarray, coupling: float, offsets: np.ndarray
) -> tuple[np.ndarray, float, float]:
    """Return label 1 marginals, the expected number of same-label adjacent pairs, and the log partition function."""
    lengths = np.diff(offsets)
    last_indices = offsets[1:] - 1
    forward = _propagate_log_odds(unary_scores, coupling, offsets[:-1], lengths, 1)
    backward = _propagate_log_odds(unary_scores, coupling, last_indices, lengths, -1)
    left = np.delete(forward, last_indices)
    right = np.delete(backward, offsets[:-1])
    expected_agreements = sigmoid(
        coupling + np.logaddexp(0, left + right) - np.logaddexp(left, right)
    ).sum()
    log_partition = (
        np.logaddexp(left, coupling).sum()
        + np.logaddexp(0, forward[last_indices]).sum()
    )
    return (
        sigmoid(forward + backward - unary_scores),
        expected_agreements,
        log_partition,
    )


@dataclass(frozen=True)
class ChainCrf:
    """A binary linear-chain CRF model.

    ``weights`` has one row per feature and one column each for the current, previous and next line.
    Features are centred on ``centre``, so a missing neighbour is treated as an average line.
    """

    centre: np.ndarray
    weights: np.ndarray
    bias: float
    coupling: float

    def evidence(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute each line's unary score for label 1."""
        as_current, as_previous, as_next = (
            features @ self.weights - self.centre @ self.weights
        ).T
        return (
            self.bias
            + as_current
            + _lag(as_previous, offsets)
            + _lead(as_next, offsets)
        )

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute each line's marginal probability of label 1, given its whole chain."""
        return forward_backward(
            self.evidence(features, offsets), self.coupling, offsets
        )[0]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        offsets: np.ndarray,
        penalty: float = 10.0,
    ) -> "ChainCrf":
        """Fit a model by maximum likelihood with an L2 ``penalty`` on standardised features."""
        n_features = features.shape[1]
        if not len(labels):
            return cls(
                np.zeros(n_features), np.zeros((n_features, 3)), PRIOR_LOG_ODDS, 0.0
            )
        # Clamp the scale so that a feature that is near-constant in the sample cannot dominate where it does vary.
        centre = features.mean(axis=0)
        scale = np.maximum(features.std(axis=0), 0.05)[:, None]
        prior = np.concatenate([np.zeros(3 * n_features), [PRIOR_LOG_ODDS, 0.0]])
        n_agreements = np.count_nonzero(
            np.delete(labels, offsets[:-1]) == np.delete(labels, offsets[1:] - 1)
        )

        def build_model(parameters: np.ndarray) -> ChainCrf:
            return cls(
                centre,
                parameters[:-2].reshape(-1, 3) / scale,
                float(parameters[-2]),
                float(parameters[-1]),
            )

        def compute_loss_and_gradient(
            parameters: np.ndarray,
        ) -> tuple[float, np.ndarray]:
            model = build_model(parameters)
            prior_delta = parameters - prior
            unary_scores = model.evidence(features, offsets)
            marginals, expected_agreements, log_partition = forward_backward(
                unary_scores, model.coupling, offsets
            )
            errors = marginals - labels
            aligned_errors = np.stack(
                [errors, _lead(errors, offsets), _lag(errors, offsets)], axis=1
            )
            weight_gradient = (
                features.T @ aligned_errors
                - np.outer(centre, aligned_errors.sum(axis=0))
            ) / scale
            gradient = np.concatenate(
                [
                    weight_gradient.ravel(),
                    [errors.sum(), expected_agreements - n_agreements],
                ]
            )
            neg_log_likelihood = (
                log_partition - unary_scores @ labels - model.coupling * n_agreements
            )
            return (
                neg_log_likelihood + penalty / 2 * (prior_delta @ prior_delta),
                gradient + penalty * prior_delta,
            )

        return build_model(minimise(compute_loss_and_gradient, prior))
