"""Numerically stable sigmoid and logistic loss."""

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities."""
    return 0.5 * (1 + np.tanh(logits / 2))


def log_loss(logits: np.ndarray) -> np.ndarray:
    """Return the logistic loss of each logit for label 1. For label 0, pass the negated logits."""
    return np.logaddexp(0, -logits)
