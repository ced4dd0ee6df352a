"""A binary linear-chain conditional random field that labels lines as good or bad, in NumPy.

A labelling's score is the sum of the unary logits of the lines labelled good, plus a coupling term for
each adjacent pair with the same label. With two labels, each forward or backward message is a single
log-odds value. Chains are batched by concatenation, with ``offsets`` marking where each one starts.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

_LBFGS_HISTORY_SIZE = 10
_CHAINS_ALONE = 8


@dataclass(frozen=True)
class ChainCrf:
    """CRF parameters: weights and bias mapping a line's features to its logit, and the pairwise coupling."""

    weights: np.ndarray
    bias: float
    coupling: float

    def marginals(self, weighted_sums: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each line's marginal probability of being good, given the weighted features of its chain."""
        logits = weighted_sums + self.bias
        forward, backward = _forward_backward(logits, offsets, self.coupling)
        return _sigmoid(logits + forward + backward)

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        offsets: np.ndarray,
        is_good: np.ndarray,
        l2_penalty: float,
        max_iter: int,
    ) -> ChainCrf:
        """Fit the model by maximising the mean log-likelihood per chain with L2 regularisation."""
        if not len(features):
            return cls(np.zeros(features.shape[1]), 0.0, 0.0)
        num_chains = len(offsets) - 1
        mean = features.mean(axis=0)
        std = features.std(axis=0) + 1e-3
        scaled = np.column_stack(
            [(features - mean) / std, np.ones(len(features), features.dtype)]
        )

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            logits = (scaled @ params[:-1].astype(scaled.dtype)).astype(float)
            loss, grad_logits, grad_coupling = negative_log_likelihood(
                logits, offsets, is_good, params[-1]
            )
            gradient = (
                np.append(grad_logits.astype(scaled.dtype) @ scaled, grad_coupling)
                / num_chains
            )
            return (
                loss / num_chains + l2_penalty * params @ params,
                gradient + 2 * l2_penalty * params,
            )

        *weights, bias, coupling = _minimise_lbfgs(
            objective, np.zeros(scaled.shape[1] + 1), max_iter
        )
        weights = np.array(weights) / std
        return cls(weights, bias - weights @ mean, coupling)


def negative_log_likelihood(
    logits: np.ndarray, offsets: np.ndarray, is_good: np.ndarray, coupling: float
) -> tuple[float, np.ndarray, float]:
    """Return the loss of the labelled chains and its gradients with respect to the logits and the coupling."""
    forward, backward = _forward_backward(logits, offsets, coupling)
    forward_belief = logits + forward
    is_last = np.zeros(len(logits), bool)
    is_last[offsets[1:] - 1] = True
    left = np.flatnonzero(~is_last)
    log_partition = (
        np.logaddexp(forward_belief[left], coupling).sum()
        + np.logaddexp(forward_belief[is_last], 0).sum()
    )
    left_belief = forward_belief[left]
    right_belief = (logits + backward)[left + 1]
    agreement_probs = _sigmoid(
        coupling
        + np.logaddexp(left_belief + right_belief, 0)
        - np.logaddexp(left_belief, right_belief)
    )
    num_agreements = np.count_nonzero(is_good[left] == is_good[left + 1])
    loss = log_partition - logits[is_good].sum() - coupling * num_agreements
    return (
        loss,
        _sigmoid(forward_belief + backward) - is_good,
        agreement_probs.sum() - num_agreements,
    )


def _forward_backward(
    logits: np.ndarray, offsets: np.ndarray, coupling: float
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the forward and backward messages into each line, as log-odds."""

    def compute_message(belief: np.ndarray) -> np.ndarray:
        return np.logaddexp(belief + coupling, 0) - np.logaddexp(belief, coupling)

    longest_first = np.argsort(-np.diff(offsets))
    first_lines = offsets[:-1][longest_first]
    last_lines = offsets[1:][longest_first] - 1
    lengths = last_lines - first_lines + 1
    forward = np.zeros(len(logits))
    backward = np.zeros(len(logits))
    # Vectorising only pays off while many chains are active, so the few longest finish in a scalar loop.
    batched_length = max(lengths[_CHAINS_ALONE:].max(initial=0), 1)
    steps = np.arange(1, batched_length)
    for step, num_active in zip(steps, np.searchsorted(-lengths, -steps)):
        forward_idx = first_lines[:num_active] + step
        backward_idx = last_lines[:num_active] - step
        forward[forward_idx] = compute_message(
            logits[forward_idx - 1] + forward[forward_idx - 1]
        )
        backward[backward_idx] = compute_message(
            logits[backward_idx + 1] + backward[backward_idx + 1]
        )
    for first, last in zip(
        first_lines[lengths > batched_length], last_lines[lengths > batched_length]
    ):
        _propagate_messages(
            logits, forward, range(first + batched_length - 1, last + 1), coupling
        )
        _propagate_messages(
            logits, backward, range(last - batched_length + 1, first - 1, -1), coupling
        )
    return forward, backward


def _propagate_messages(
    logits: np.ndarray, messages: np.ndarray, lines: range, coupling: float
) -> None:
    def softplus(value: float) -> float:
        return max(value, 0.0) + math.log1p(math.exp(-abs(value)))

    logits_view = memoryview(logits)
    messages_view = memoryview(messages)
    coupling = float(coupling)
    for line, next_line in pairwise(lines):
        belief = logits_view[line] + messages_view[line]
        messages_view[next_line] = (
            softplus(belief + coupling) - softplus(belief - coupling) - coupling
        )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Minimise a convex objective using L-BFGS with a backtracking line search."""
    value, gradient = objective(params)
    history: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(max_iter):
        direction, alphas = -gradient, []
        for step, grad_delta in reversed(history):
            alphas.append(step @ direction / (step @ grad_delta))
            direction = direction - alphas[-1] * grad_delta
        if history:
            step, grad_delta = history[-1]
            direction = direction * (step @ grad_delta) / (grad_delta @ grad_delta)
        for (step, grad_delta), alpha in zip(history, reversed(alphas)):
            direction = (
                direction
                + (alpha - grad_delta @ direction / (step @ grad_delta)) * step
            )
        for num_backtracks in range(30):
            step = direction / 2**num_backtracks
            new_value, new_gradient = objective(params + step)
            if new_value <= value + 1e-4 * step @ gradient:
                break
        if value - new_value < 1e-7 or step @ (new_gradient - gradient) <= 0:
            break
        history = [*history[1 - _LBFGS_HISTORY_SIZE :], (step, new_gradient - gradient)]
        params = params + step
        value = new_value
        gradient = new_gradient
    return params
