"""A factorization machine (Rendle 2010) over sparse binary features."""

from dataclasses import dataclass

import numpy as np

from voltlake.llm.batches import lengths_to_offsets, offsets_to_segment_ids

BATCH_SIZE = 256
LEARNING_RATE = 0.2
FACTOR_LEARNING_RATE = 0.03
FACTOR_PENALTY_RATIO = 0.1
FACTOR_INIT_SCALE = 0.05


@dataclass(frozen=True)
class FactorizationMachine:
    """A binary classifier whose log odds sum a bias, feature weights and pairwise interactions.

    Each interaction is the dot product of two features' factors, so it generalizes to pairs that
    never co-occur in training. A row's interaction sum is divided by its feature count, so it
    grows no faster with row length than the linear term does.
    """

    bias: float
    weights: np.ndarray  # shape: (features,)
    factors: np.ndarray  # shape: (rank, features)

    def probabilities(self, offsets: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Return P(label = 1) for rows in CSR format. Features must be distinct within a row."""
        return _sigmoid(self.log_odds(offsets, features)[0])

    def log_odds(
        self, offsets: np.ndarray, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's log odds and the sums of its features' factors."""
        row_ids = offsets_to_segment_ids(offsets)
        row_lengths = np.diff(offsets)

        def sum_by_row(values: np.ndarray) -> np.ndarray:
            return np.bincount(row_ids, values[features], len(row_lengths))

        factor_sums = np.array([sum_by_row(factor) for factor in self.factors]).reshape(
            -1, len(row_lengths)
        )
        interactions = (
            (factor_sums**2).sum(axis=0) - sum_by_row((self.factors**2).sum(axis=0))
        ) / 2
        return (
            self.bias
            + sum_by_row(self.weights)
            + interactions / np.maximum(row_lengths, 1),
            factor_sums,
        )


def fit_factorization_machine(
    offsets: np.ndarray,
    features: np.ndarray,
    labels: np.ndarray,
    penalties: np.ndarray,
    rank: int,
    steps: int,
    seed: int,
) -> FactorizationMachine:
    """Fit a model by minimizing log loss with per-feature L1 penalties on weights and factors.

    The penalties keep most features at exactly zero, so a long benign row does not accumulate a
    high score. Each step is an Adam update on a seeded mini-batch, followed by soft thresholding.
    """
    rng = np.random.default_rng(seed)
    bias = np.array([np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 0.5))])
    weights = np.zeros(len(penalties))
    factors = rng.normal(0, FACTOR_INIT_SCALE, (rank, len(penalties)))
    optimizers = [_Adam(bias), _Adam(weights), _Adam(factors)]
    penalties = penalties / len(labels)
    for step in range(steps):
        batch_indices = rng.choice(
            len(labels), min(BATCH_SIZE, len(labels)), replace=False
        )
        row_lengths = offsets[batch_indices + 1] - offsets[batch_indices]
        batch_offsets = lengths_to_offsets(row_lengths)
        row_ids = offsets_to_segment_ids(batch_offsets)
        batch_features = features[
            np.arange(batch_offsets[-1])
            + (offsets[batch_indices] - batch_offsets[:-1])[row_ids]
        ]
        log_odds, factor_sums = FactorizationMachine(
            bias[0], weights, factors
        ).log_odds(batch_offsets, batch_features)
        errors = (_sigmoid(log_odds) - labels[batch_indices]) / len(batch_indices)

        def sum_by_feature(values: np.ndarray) -> np.ndarray:
            return np.bincount(batch_features, values[row_ids], len(weights))

        scaled_errors = errors / np.maximum(row_lengths, 1)
        factor_gradients = np.reshape(
            [sum_by_feature(scaled_errors * total) for total in factor_sums],
            factors.shape,
        )
        factor_gradients = factor_gradients - factors * sum_by_feature(scaled_errors)
        lr_decay = 1 - step / steps
        optimizers[0].move(errors.sum(), LEARNING_RATE * lr_decay, 0.0)
        optimizers[1].move(sum_by_feature(errors), LEARNING_RATE * lr_decay, penalties)
        optimizers[2].move(
            factor_gradients,
            FACTOR_LEARNING_RATE * lr_decay,
            FACTOR_PENALTY_RATIO * penalties,
        )
    return FactorizationMachine(float(bias[0]), weights, factors)


class _Adam:
    """Adam optimizer (Kingma and Ba 2015) with L1 soft thresholding. Updates its array in place."""

    def __init__(self, values: np.ndarray):
        self.values, self.steps = values, 0
        self.mean = np.zeros_like(values)
        self.square = np.zeros_like(values)

    def move(
        self, gradient: np.ndarray, learning_rate: float, penalty: np.ndarray | float
    ) -> None:
        self.steps += 1
        self.mean += (gradient - self.mean) * max(0.1, 1 / self.steps)
        self.square += (gradient**2 - self.square) * max(0.01, 1 / self.steps)
        step_size = learning_rate / (np.sqrt(self.square) + 1e-8)
        updated = self.values - step_size * self.mean
        self.values[...] = np.sign(updated) * np.maximum(
            np.abs(updated) - step_size * penalty, 0
        )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
