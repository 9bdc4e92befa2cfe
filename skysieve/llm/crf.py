"""A binary linear-chain conditional random field (Lafferty, McCallum, Pereira 2001).

Sequences are concatenated into one array, delimited by offsets, and batched at each time step.
The parameters are one weight per feature (label 1 versus 0), followed by four transition scores.
"""

from collections import deque
from collections.abc import Callable

import numpy as np

_LBFGS_HISTORY_SIZE = 10


def marginals(
    params: np.ndarray, features: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the marginal probability of label 1 at each position, given its full sequence."""
    _, forward, backward = _forward_backward(params, features, offsets)
    return _softmax(forward + backward)[:, 1]


def fit(
    features: np.ndarray,
    labels: np.ndarray,
    offsets: np.ndarray,
    l2_penalty: float,
    max_iter: int,
) -> np.ndarray:
    """Fit parameters that maximise the L2-regularised conditional likelihood of ``labels``."""
    initial_params = np.zeros(features.shape[1] + 4)
    return _minimise_lbfgs(
        lambda x: loss(x, features, labels, offsets, l2_penalty),
        initial_params,
        max_iter,
    )


def loss(
    params: np.ndarray,
    features: np.ndarray,
    labels: np.ndarray,
    offsets: np.ndarray,
    l2_penalty: float,
) -> tuple[float, np.ndarray]:
    """Return the negative log-likelihood per position plus an L2 penalty, and its gradient."""
    emissions, forward, backward = _forward_backward(params, features, offsets)
    to_idx = np.delete(np.arange(len(labels)), offsets[:-1])
    pair_scores = (
        forward[to_idx - 1, :, None]
        + params[-4:].reshape(2, 2)
        + (emissions + backward)[to_idx, None, :]
    )
    expected = (
        _softmax(forward + backward)[:, 1] @ features,
        _softmax(pair_scores.reshape(-1, 4)).sum(axis=0),
    )
    observed = labels @ features, np.bincount(
        2 * labels[to_idx - 1] + labels[to_idx], minlength=4
    )
    expected = np.concatenate(expected)
    observed = np.concatenate(observed)
    log_partition = np.logaddexp(*forward[offsets[1:] - 1].T).sum()
    nll = (log_partition - params @ observed) / len(labels)
    gradient = (expected - observed) / len(labels)
    return nll + l2_penalty * params @ params / 2, gradient + l2_penalty * params


def _forward_backward(
    params: np.ndarray, features: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the emission, forward and backward log scores, indexed by position and label."""
    transitions = params[-4:].reshape(2, 2)
    emissions = np.column_stack((np.zeros(len(features)), features @ params[:-4]))
    forward = emissions.copy()
    backward = np.zeros_like(emissions)
    first_idx = offsets[:-1]
    last_idx = offsets[1:] - 1
    for step in range(1, np.diff(offsets).max(initial=0)):
        is_active = last_idx - first_idx >= step
        first_idx = first_idx[is_active]
        last_idx = last_idx[is_active]
        idx = first_idx + step
        incoming = forward[idx - 1, :, None] + transitions
        forward[idx] += np.logaddexp(incoming[:, 0], incoming[:, 1])
        idx = last_idx - step
        outgoing = transitions + (emissions[idx + 1] + backward[idx + 1])[:, None, :]
        backward[idx] = np.logaddexp(outgoing[..., 0], outgoing[..., 1])
    return emissions, forward, backward


def _softmax(scores: np.ndarray) -> np.ndarray:
    weights = np.exp(scores - scores.max(axis=1, keepdims=True))
    return weights / weights.sum(axis=1, keepdims=True)


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Minimise a strictly convex objective using L-BFGS with backtracking line search."""
    value, gradient = objective(params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_iter):
        if np.abs(gradient).max() < 1e-5:
            break
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
        for step, grad_diff in history:
            direction = (
                direction
                + (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
            )
        while (trial := objective(params + direction))[
            0
        ] > value + 1e-4 * gradient @ direction:
            direction = direction / 2
        history.append((direction, trial[1] - gradient))
        params, (value, gradient) = params + direction, trial
    return params
