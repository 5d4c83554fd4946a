"""A linear support vector machine (SVM) for training sets that fit in memory.

The solver is the dual coordinate descent of Hsieh et al., "A Dual Coordinate Descent Method for
Large-scale Linear SVM" (2008), with the squared hinge loss.
"""

from collections.abc import Sequence

import numpy as np

# An example's feature indices (``slice(None)`` if dense) and feature values.
TrainingExample = tuple[np.ndarray | slice, np.ndarray]

TOLERANCE = 0.05
MAX_EPOCHS = 200

# Shrinking heuristic: examples well outside the margin are revisited only at this epoch interval.
_FULL_EPOCH_INTERVAL = 10


def fit_svm(
    examples: Sequence[TrainingExample],
    is_positive: np.ndarray,
    num_features: int,
    cost: float,
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM to the ``is_positive`` labels and return its weights and bias."""
    signs = np.where(is_positive, 1.0, -1.0).tolist()
    ridge = 0.5 / cost
    hessian_diagonal = [float(values @ values) + 1 + ridge for _, values in examples]
    duals = [0.0] * len(examples)
    weights = np.zeros(num_features, np.float32)
    bias = 0.0
    permute = np.random.default_rng(0).permutation

    converged = False
    for epoch in range(MAX_EPOCHS):
        is_full_epoch = converged or epoch % _FULL_EPOCH_INTERVAL == 0
        max_gradient = 0.0
        for row in permute(
            len(examples) if is_full_epoch else np.flatnonzero(duals)
        ).tolist():
            indices, values = examples[row]
            gradient = (
                signs[row] * (float(weights[indices] @ values) + bias)
                - 1
                + ridge * duals[row]
            )
            step = max(-gradient / hessian_diagonal[row], -duals[row])
            if step:
                max_gradient = max(max_gradient, abs(gradient))
                duals[row] += step
                weights[indices] += step * signs[row] * values
                bias += step * signs[row]
        converged = max_gradient < TOLERANCE
        if converged and is_full_epoch:
            break
    return weights, bias


def margin_to_confidence(margins: np.ndarray) -> np.ndarray:
    """Map margins to (0, 1): 0.5 at the decision boundary and 0.95 at a margin of 1."""
    return 0.5 + 0.5 * np.tanh(1.5 * margins.astype(np.float64))
