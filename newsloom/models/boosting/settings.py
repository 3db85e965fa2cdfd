"""Gradient boosting hyperparameters and the regularised objective they define (Chen and Guestrin, 2016)."""

import math
from dataclasses import dataclass

import numpy as np

BIN_BITS = 8
_MIN_HESSIAN = 1e-16


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for gradient boosting. Each iteration adds one tree per class.

    ``l1`` and ``l2`` regularise leaf values, and each child of a split needs a hessian sum of at least
    ``min_child_weight``. Each tree independently samples a fraction of the rows (``row_share``) and of the terms
    (``term_share``). A term's weights are discretised into at most ``n_bins`` quantile bins.
    """

    iterations: int = 100
    max_depth: int = 6
    learning_rate: float = 0.3
    l1: float = 0.0
    l2: float = 1.0
    min_child_weight: float = 1.0
    row_share: float = 1.0
    term_share: float = 1.0
    seed: int = 42
    n_bins: int = 1 << BIN_BITS

    def __post_init__(self):
        if (
            min(self.iterations, self.max_depth) < 1
            or not 1 <= self.n_bins <= 1 << BIN_BITS
        ):
            raise ValueError(
                f"iterations and max_depth must be positive, and n_bins 1 to {1 << BIN_BITS}."
            )

    def leaf_value(self, gradient: float, hessian: float) -> float:
        """Return the regularised Newton step for these gradient and hessian sums, scaled by the learning rate."""
        step = max(abs(gradient) - self.l1, 0.0) / max(hessian + self.l2, _MIN_HESSIAN)
        return -math.copysign(self.learning_rate * step, gradient) if step else 0.0

    def leaf_worth(self, gradients: np.ndarray, hessians: np.ndarray) -> np.ndarray:
        """Return the leaf score (twice the loss reduction). A split's gain is its children's score minus its node's."""
        soft_thresholded = (
            gradients - np.clip(gradients, -self.l1, self.l1) if self.l1 else gradients
        )
        curvatures = hessians + self.l2
        if self.l2 < _MIN_HESSIAN:
            curvatures = np.maximum(curvatures, _MIN_HESSIAN)
        return soft_thresholded**2 / curvatures


# Presets for the initial classifier, which is trained on hand-labelled data, and for the final classifier.
PLAIN = BoostingSettings()
REGULARIZED = BoostingSettings(
    learning_rate=0.2, l1=5.0, l2=5.0, row_share=0.5, term_share=0.7
)
