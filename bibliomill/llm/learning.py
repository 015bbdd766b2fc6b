"""Optimiser and mini-batch utilities shared by both classifiers."""

from collections.abc import Iterator

import numpy as np


class FTRLProximal:
    """FTRL-Proximal with elastic-net penalties (McMahan et al., "Ad click prediction", KDD 2013).

    Uses per-coordinate learning rates. A weight stays exactly zero until the magnitude of its accumulated gradient
    exceeds ``l1``. Features are the last axis of ``shape``.
    """

    def __init__(
        self,
        shape: tuple[int, ...],
        rate: float,
        l1: float,
        l2: float,
        damping: float = 1.0,
    ):
        self._rate = rate
        self._l1 = l1
        self._l2 = l2
        self._damping = damping
        self._pull = np.zeros(shape, np.float32)
        self._squares = np.zeros(shape, np.float32)

    def weights(self, features: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return the weights that minimise the regularised cumulative loss."""
        linear_term = self._pull[..., features]
        squared_grad_sum = self._squares[..., features]
        quadratic_term = (
            self._damping + np.sqrt(squared_grad_sum)
        ) / self._rate + self._l2
        return (
            -np.sign(linear_term)
            * np.maximum(np.abs(linear_term) - self._l1, 0)
            / quadratic_term
        )

    def update(
        self, features: np.ndarray, weights: np.ndarray, gradient: np.ndarray
    ) -> None:
        """Update the accumulators with a gradient evaluated at ``weights``. ``features`` must be distinct."""
        old_squares = self._squares[..., features]
        new_squares = old_squares + gradient**2
        self._pull[..., features] += (
            gradient
            - (np.sqrt(new_squares) - np.sqrt(old_squares)) / self._rate * weights
        )
        self._squares[..., features] = new_squares


def iter_mini_batches(
    num_examples: int, batch_size: int, steps: int, seed: int
) -> Iterator[np.ndarray]:
    """Yield ``steps`` batches of row indices, reshuffling the examples at the start of each epoch."""
    rng = np.random.default_rng(seed)
    remaining = np.empty(0, np.int64)
    for _ in range(steps):
        if not len(remaining):
            remaining = rng.permutation(num_examples)
        batch = remaining[:batch_size]
        remaining = remaining[batch_size:]
        yield batch


def sum_by_feature(
    feature_indices: np.ndarray, values: np.ndarray, num_features: int
) -> np.ndarray:
    """Sum the entries in each row of ``values``, grouped by ``feature_indices``."""
    return np.stack([np.bincount(feature_indices, row, num_features) for row in values])
