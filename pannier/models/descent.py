"""OWL-QN optimizer for a smooth loss plus an L1 penalty, using only the loss and its gradient.

See Andrew and Gao, "Scalable Training of L1-Regularized Log-Linear Models" (2007).
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

#: Number of recent steps used for the curvature estimate and the convergence check, respectively.
HISTORY_SIZE = 10
CONVERGENCE_WINDOW = 20

#: Coefficients of the strong Wolfe conditions used by the line search.
SUFFICIENT_DECREASE_COEF = 1e-4
CURVATURE_COEF = 0.9
MAX_LINE_SEARCH_STEPS = 20


class OptimizerState(NamedTuple):
    """Coefficients ``x`` with their smooth ``loss`` and ``gradient``.

    ``cost`` is the loss plus the L1 penalty, and ``slope`` is its pseudo-gradient.
    """

    x: np.ndarray
    loss: float
    gradient: np.ndarray
    cost: float
    slope: np.ndarray


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    penalty: np.ndarray,
    max_steps: int,
    tol: float,
) -> np.ndarray:
    """Minimize ``objective(x)`` plus ``penalty @ abs(x)``, starting from ``x0``."""

    def evaluate(x: np.ndarray) -> OptimizerState:
        loss, gradient = objective(x)
        l1_grad = np.where(
            x == 0, -np.clip(gradient, -penalty, penalty), np.sign(x) * penalty
        )
        return OptimizerState(
            x, loss, gradient, loss + _dot(penalty, np.abs(x)), gradient + l1_grad
        )

    state = evaluate(x0)
    history = deque(maxlen=HISTORY_SIZE)
    losses = deque(maxlen=CONVERGENCE_WINDOW)
    abs_tol = tol * state.cost
    for step in range(max_steps):
        has_converged = len(losses) > 1 and abs(state.cost - max(losses)) <= abs_tol
        if has_converged or _dot(state.slope, state.slope) <= (tol * state.cost) ** 2:
            break
        next_state = _step(
            evaluate, state, _search_direction(state.slope, history), is_first=not step
        )
        if (
            _dot(
                delta_x := next_state.x - state.x,
                delta_grad := next_state.gradient - state.gradient,
            )
            <= 0
        ):
            break
        history.append((delta_x, delta_grad))
        losses.append(next_state.loss)
        state = next_state
    return state.x


def _search_direction(
    pseudo_grad: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the L-BFGS direction by two-loop recursion, zeroing non-descent coordinates."""
    direction, alphas = -pseudo_grad, []
    for delta_x, delta_grad in reversed(history):
        alphas.append(_dot(delta_x, direction) / _dot(delta_x, delta_grad))
        direction -= alphas[-1] * delta_grad
    if history:
        delta_x, delta_grad = history[-1]
        direction *= _dot(delta_x, delta_grad) / _dot(delta_grad, delta_grad)
    for delta_x, delta_grad in history:
        direction += (
            alphas.pop() - _dot(delta_grad, direction) / _dot(delta_x, delta_grad)
        ) * delta_x
    return np.where(direction * pseudo_grad < 0, direction, 0.0)


def _step(
    evaluate: Callable[[np.ndarray], OptimizerState],
    state: OptimizerState,
    direction: np.ndarray,
    is_first: bool,
) -> OptimizerState:
    """Run a strong Wolfe line search along ``direction``, with no coefficient crossing zero."""
    orthant = np.sign(np.where(state.x == 0, -state.slope, state.x))
    initial_slope = _dot(state.slope, direction)
    step_size, shrink_factor = (
        (0.5 / np.linalg.norm(state.gradient), 0.1) if is_first else (1.0, 0.5)
    )
    for trial in range(MAX_LINE_SEARCH_STEPS):
        x = state.x + step_size * direction
        candidate = evaluate(np.where(np.sign(x) == orthant, x, 0.0))
        slope = _dot(candidate.slope, direction)
        # Once the L1 term is non-zero, the full step is checked on the curvature condition alone.
        sufficient_decrease = (
            candidate.cost if trial else state.loss
        ) <= state.cost + SUFFICIENT_DECREASE_COEF * step_size * initial_slope
        if sufficient_decrease and abs(slope) <= -CURVATURE_COEF * initial_slope:
            break
        step_size *= 2.1 if sufficient_decrease and slope < 0 else shrink_factor
    return candidate


def _dot(a: np.ndarray, b: np.ndarray) -> float:
    """Compute the dot product on a single thread so that it is reproducible across machines."""
    return (a * b).sum()
