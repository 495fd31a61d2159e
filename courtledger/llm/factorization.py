"""A second-order factorization machine for binary classification on sparse features."""

from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

from courtledger.llm.batches import offsets_to_row_indices


class SparseRows(NamedTuple):
    """A CSR matrix: row ``i`` is the slice ``bounds[i]:bounds[i + 1]`` of ``columns`` and ``values``."""

    columns: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        row_lengths = self.bounds[row_indices + 1] - self.bounds[row_indices]
        offsets = np.concatenate([[0], np.cumsum(row_lengths)])
        value_indices = np.repeat(
            self.bounds[row_indices] - offsets[:-1], row_lengths
        ) + np.arange(offsets[-1])
        return SparseRows(
            self.columns[value_indices].astype(np.intp),
            self.values[value_indices],
            offsets,
        )


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    ``ridge`` is the L2 penalty on the linear weights and is divided by the number of training rows. ``decay`` is
    the L2 penalty on the latent factors.
    """

    rank: int = 4
    steps: int = 400
    batch_rows: int = 256
    rate: float = 0.1
    ridge: float = 1.0
    decay: float = 0.03
    seed: int = 0


@dataclass
class FactorizationMachine:
    """Models log-odds as a bias plus linear terms plus pairwise interactions weighted by factor dot products."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def chances(self, features: SparseRows) -> np.ndarray:
        """Return the predicted probability of class 1 for each row."""
        return self._forward(features)[0]

    @classmethod
    def fit(
        cls,
        features: SparseRows,
        labels: np.ndarray,
        penalty_scales: np.ndarray,
        config: TrainingConfig,
    ) -> Self:
        """Minimise the regularised log loss with mini-batch Adam. With no rows, all predictions are below 0.5.

        ``penalty_scales`` holds a per-feature multiplier for the L2 penalty on the linear weights.
        """
        rng = np.random.default_rng(config.seed)
        n_features = len(penalty_scales)
        prior_log_odds = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 2))
        model = cls(
            np.array([prior_log_odds]),
            np.zeros(n_features),
            rng.normal(0, 0.01, (config.rank, n_features)),
        )
        params = (model.bias, model.weights, model.factors)
        first_moments, second_moments = (
            [np.zeros_like(param) for param in params] for _ in range(2)
        )
        # Adam would update all weights at the same rate, so scale each learning rate by its prior's standard deviation.
        lr_scales = (1, 0.25 / np.sqrt(penalty_scales), 0.2)

        for step in range(1, config.steps + 1) if len(labels) else ():
            batch_indices = rng.choice(
                len(labels), min(config.batch_rows, len(labels)), replace=False
            )
            grads = _, weight_grads, factor_grads = model._gradients(
                features.take(batch_indices), labels[batch_indices]
            )
            weight_grads += config.ridge / len(labels) * penalty_scales * model.weights
            factor_grads += config.decay * model.factors
            lr = config.rate * (1 - step / (config.steps + 1))
            for param, grad, m, v, lr_scale in zip(
                params, grads, first_moments, second_moments, lr_scales
            ):
                m += 0.1 * (grad - m)
                v += 0.01 * (grad**2 - v)
                param -= (
                    lr_scale
                    * lr
                    * m
                    / (1 - 0.9**step)
                    / (np.sqrt(v / (1 - 0.99**step)) + 1e-4)
                )
        return model

    def _forward(self, features: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return the probabilities and per-row factor sums. Squaring the sums gives all interactions in linear time."""
        row_indices = offsets_to_row_indices(features.bounds)
        n_rows = len(features.bounds) - 1
        factor_sums = np.zeros((len(self.factors), n_rows))
        for factor_sum, factor in zip(factor_sums, self.factors):
            factor_sum += np.bincount(
                row_indices, factor[features.columns] * features.values, n_rows
            )
        self_interactions = (
            (self.factors**2).sum(axis=0)[features.columns] * features.values / 2
        )
        unary_terms = np.bincount(
            row_indices,
            (self.weights[features.columns] - self_interactions) * features.values,
            n_rows,
        )
        return (
            1
            + np.tanh((self.bias + unary_terms + (factor_sums**2).sum(axis=0) / 2) / 2)
        ) / 2, factor_sums

    def _gradients(
        self, features: SparseRows, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        probs, factor_sums = self._forward(features)
        errors = (probs - labels) / len(labels)
        row_indices = offsets_to_row_indices(features.bounds)
        n_features = len(self.weights)
        weighted_errors = errors[row_indices] * features.values
        factor_grads = -self.factors * np.bincount(
            features.columns, weighted_errors * features.values, n_features
        )
        for grad, factor_sum in zip(factor_grads, factor_sums):
            grad += np.bincount(
                features.columns, weighted_errors * factor_sum[row_indices], n_features
            )
        return (
            errors.sum(keepdims=True),
            np.bincount(features.columns, weighted_errors, n_features).astype(float),
            factor_grads,
        )
