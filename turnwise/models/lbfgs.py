"""Limited-memory BFGS (Liu and Nocedal 1989) with explicit optimizer state for checkpointing."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

HISTORY_SIZE = 10

# Armijo condition: a step must achieve this fraction of the decrease predicted by the gradient.
_ARMIJO_C1 = 1e-4

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


@dataclass(frozen=True)
class LbfgsState:
    """The best iterate so far, with the recent ``steps`` (s) and their gradient ``changes`` (y)."""

    point: np.ndarray
    value: float
    gradient: np.ndarray
    steps: np.ndarray
    changes: np.ndarray

    @staticmethod
    def start(point: np.ndarray, value: float, gradient: np.ndarray) -> LbfgsState:
        return LbfgsState(point, value, gradient, *np.empty((2, 0, len(point))))

    def direction(
        self, precondition: Callable[[np.ndarray], np.ndarray] = np.copy
    ) -> np.ndarray:
        """Compute the search direction by two-loop recursion. ``precondition`` approximates the inverse Hessian."""
        q, alphas = self.gradient.copy(), []
        for step, grad_diff in zip(self.steps[::-1], self.changes[::-1]):
            alphas.append(step @ q / (step @ grad_diff))
            q -= alphas[-1] * grad_diff
        q = precondition(q)
        if alphas:
            q *= (
                self.steps[-1]
                @ self.changes[-1]
                / (self.changes[-1] @ precondition(self.changes[-1]))
            )
        for step, grad_diff, alpha in zip(self.steps, self.changes, alphas[::-1]):
            q += (alpha - grad_diff @ q / (step @ grad_diff)) * step
        return -q

    def accepts(self, point: np.ndarray, value: float) -> bool:
        return value < self.value + _ARMIJO_C1 * (self.gradient @ (point - self.point))

    def moved(
        self, point: np.ndarray, value: float, gradient: np.ndarray
    ) -> LbfgsState:
        steps, grad_diffs = self.steps, self.changes
        if (step := point - self.point) @ (grad_diff := gradient - self.gradient) > 0:
            steps = np.vstack([steps, step])
            grad_diffs = np.vstack([grad_diffs, grad_diff])
        return LbfgsState(
            point, value, gradient, steps[-HISTORY_SIZE:], grad_diffs[-HISTORY_SIZE:]
        )


def minimize(
    objective: Objective, initial_point: np.ndarray, max_evals: int
) -> np.ndarray:
    """Return the best point found in ``max_evals`` evaluations of an objective that returns (value, gradient)."""
    state = LbfgsState.start(initial_point, *objective(initial_point))
    step_size = 1.0
    for _ in range(max_evals - 1):
        point = state.point + step_size * state.direction()
        value, gradient = objective(point)
        if state.accepts(point, value):
            state = state.moved(point, value, gradient)
            step_size = 1.0
        else:
            step_size /= 4
    return state.point
