"""A hidden Markov model over integer symbols, using the scaled forward-backward algorithm in NumPy.

Sequences are processed in batches and sorted by descending length, so those still active at any
time step are the leading columns of a matrix with one row per state.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class HiddenMarkovModel(NamedTuple):
    """Probabilities: `start[state]`, `transition[state, next]` and `emission[state, symbol]`."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    def log10_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the exact log10 likelihood of each sequence, summed over all state paths."""
        order, steps = _batch_by_time_step(symbols, offsets)
        log_likelihoods = np.zeros(len(order))
        for _, _, scale in self._forward(steps):
            log_likelihoods[: len(scale)] += np.log10(scale)
        return log_likelihoods[np.argsort(order)]

    def expected_counts(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Run the Baum-Welch E-step. Each state's row has start, transition and emission counts."""
        _, steps = _batch_by_time_step(symbols, offsets)
        steps = list(steps)
        num_states = len(self.start)
        transitions = np.zeros((num_states, num_states))
        posteriors = []
        weighted_beta = np.empty((num_states, 0), self.start.dtype)
        for alpha, emission_probs, scale in reversed(list(self._forward(steps))):
            continuing = slice(weighted_beta.shape[1])
            transitions += alpha[:, continuing] @ weighted_beta.T
            beta = self.transition @ weighted_beta
            alpha[:, continuing] *= beta
            emission_probs[:, continuing] *= beta
            weighted_beta = np.divide(emission_probs, scale, out=emission_probs)
            posteriors.append(alpha)
        observations = np.concatenate(steps[::-1])
        emissions = [
            np.bincount(observations, weights, self.emission.shape[1])
            for weights in np.concatenate(posteriors, axis=1)
        ]
        starts = posteriors[-1].sum(axis=1)
        return np.column_stack([starts, transitions * self.transition, emissions])

    def _forward(self, steps) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each step's scaled forward probabilities, emission probabilities and scale factors."""
        prior = self.start[:, None]
        for observations in steps:
            emission_probs = self.emission.take(observations, axis=1)
            alpha = prior[:, : len(observations)] * emission_probs
            scale = alpha.sum(axis=0)
            alpha /= scale
            prior = self.transition.T @ alpha
            yield alpha, emission_probs, scale


def init_hmm(background: np.ndarray, num_states: int, seed: int) -> HiddenMarkovModel:
    """Initialize with strong self-transitions and randomly perturbed `background` emissions."""
    noise = np.random.default_rng(seed).lognormal(0, 1, (num_states, len(background)))
    transition = 0.95 * np.eye(num_states) + 0.05 / num_states
    return HiddenMarkovModel(
        np.full(num_states, 1 / num_states),
        transition,
        _normalize_counts(noise * background),
    )


def reestimate(counts: np.ndarray, background: np.ndarray) -> HiddenMarkovModel:
    """Run the Baum-Welch M-step on `expected_counts`, with smoothing to avoid zero probabilities.

    Each state gets an average of one pseudocount per symbol, in proportion to `background`.
    """
    starts, transitions, emissions = np.split(counts, [1, 1 + len(counts)], axis=1)
    return HiddenMarkovModel(
        _normalize_counts(starts[:, 0] + 0.1),
        _normalize_counts(transitions + 0.1),
        _normalize_counts(emissions + len(background) * background),
    )


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    return counts / counts.sum(axis=-1, keepdims=True)


def _batch_by_time_step(
    symbols: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, Iterator]:
    """Return sequence indices, longest first, and the active sequences' symbols at each step."""
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    starts = offsets[order]
    active_counts = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    steps = (
        symbols[step:].take(starts[:count]) for step, count in enumerate(active_counts)
    )
    return order, (observations.astype(np.intp) for observations in steps)
