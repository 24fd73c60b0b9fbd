"""Numerical routines shared by the small classifiers that are fitted on a bounded sample."""

from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def _newton_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian, using the L-BFGS two-loop recursion."""
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += step * (alphas.pop() - grad_diff @ direction / (step @ grad_diff))
    return direction


def minimise(
    objective: Objective,
    start: np.ndarray,
    max_steps: int = 100,
    tolerance: float = 1e-5,
) -> np.ndarray:
    """Find the minimiser of a smooth convex function with L-BFGS. ``objective`` returns its value and gradient."""
    point, (value, gradient), history = start, objective(start), deque(maxlen=20)
    for _ in range(max_steps):
        step = -_newton_direction(gradient, history)
        new_value, new_gradient = objective(point + step)
        while (
            new_value > value + 1e-4 * (gradient @ step) and np.abs(step).max() > 1e-12
        ):
            step /= 2
            new_value, new_gradient = objective(point + step)
        if value - new_value <= tolerance * abs(value):
            break
        history.append((step, new_gradient - gradient))
        point = point + step
        value = new_value
        gradient = new_gradient
    return point
