"""Convex optimisation for small models trained on bounded samples."""

from collections import deque
from collections.abc import Callable

import numpy as np

Loss = Callable[[np.ndarray], tuple[float, np.ndarray]]


def minimise(loss: Loss, initial_params: np.ndarray, max_iter: int = 100) -> np.ndarray:
    """Minimise ``loss``, which returns its value and gradient, using L-BFGS."""
    params, (value, gradient) = initial_params, loss(initial_params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=20)
    for _ in range(max_iter):
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := loss(params + step))[0] > value + 1e-4 * (gradient @ step):
            step /= 2
        grad_diff = trial[1] - gradient
        if step @ grad_diff <= 0 or value - trial[0] <= 1e-6 * abs(value):
            return params + step
        history.append((step, grad_diff))
        params, (value, gradient) = params + step, trial
    return params


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
