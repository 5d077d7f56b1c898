"""A second-order factorization machine (Rendle, 2010) for binary classification on binary features."""

from dataclasses import dataclass

import numpy as np

_STEPS, _STEP_SIZE = 300, 0.15
_MOMENTUM_DECAY, _SCALE_DECAY = 0.9, 0.99
# Precisions of the Gaussian priors. The stronger factor prior keeps interactions at zero unless the data support them.
_WEIGHT_PENALTY, _FACTOR_PENALTY = 0.05, 0.5


@dataclass(frozen=True)
class FactorizationMachine:
    """Models log odds as the sum of a bias, the active features' weights and their pairwise factor dot products."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Predict a probability for each row of a 0/1 matrix, summing pairwise terms in time linear in the features."""
        linear_terms = self.weights - (self.factors**2).sum(axis=1) / 2
        log_odds = (
            self.bias
            + feature_matrix @ linear_terms
            + ((feature_matrix @ self.factors) ** 2).sum(axis=1) / 2
        )
        return (1 + np.tanh(log_odds / 2)) / 2

    @classmethod
    def fit(
        cls, feature_matrix: np.ndarray, labels: np.ndarray, rank: int
    ) -> "FactorizationMachine":
        """Minimise the regularised log loss with full-batch Adam from a fixed seed. With no examples, the model predicts 0.

        Each weight's prior is centred on its feature's marginal log-likelihood ratio. Otherwise, correlated
        features would split one weight between them, and each would have little effect on its own.
        """
        features = feature_matrix.astype(np.float32)
        labels = labels.astype(np.float32)
        base_log_odds = (
            np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
            if len(labels)
            else -np.inf
        )
        positive_counts = labels @ features
        base_rate = (labels.sum() + 0.5) / (len(labels) + 1)
        prior_weights = np.log(
            (positive_counts / base_rate + 1)
            / ((features.sum(axis=0) - positive_counts) / (1 - base_rate) + 1)
        )
        initial_factors = np.random.default_rng(0).normal(
            0, 0.01, (features.shape[1], rank)
        )
        parameters = [
            np.array(param, np.float32)
            for param in ([base_log_odds], prior_weights, initial_factors)
        ]
        model = cls(*parameters)
        first_moments, second_moments = (
            [np.zeros_like(param) for param in parameters] for _ in range(2)
        )
        for step in range(1, _STEPS + 1):
            errors = model.probabilities(features) - labels
            feature_errors = errors @ features
            interaction_gradient = features.T @ (
                errors[:, None] * (features @ model.factors)
            )
            gradients = (
                errors.sum(keepdims=True),
                feature_errors + _WEIGHT_PENALTY * (model.weights - prior_weights),
                interaction_gradient
                + (_FACTOR_PENALTY - feature_errors[:, None]) * model.factors,
            )
            learning_rate = (
                _STEP_SIZE
                * (1 - step / _STEPS)
                * (1 - _SCALE_DECAY**step) ** 0.5
                / (1 - _MOMENTUM_DECAY**step)
            )
            for param, gradient, first_moment, second_moment in zip(
                parameters, gradients, first_moments, second_moments
            ):
                first_moment += (1 - _MOMENTUM_DECAY) * (gradient - first_moment)
                second_moment += (1 - _SCALE_DECAY) * (gradient**2 - second_moment)
                param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-4)
        return cls(*(param.astype(np.float64) for param in parameters))
