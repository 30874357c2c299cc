"""Hidden Markov model forward-backward algorithm (Rabiner, 1989), vectorized across sequences."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tallyhouse.llm.arrays import sizes_to_bounds, expand_ranges

# Initial self-transition probability. Higher values favour topics and languages, lower word order.
_SELF_TRANSITION_PROB = 0.5

# Interpolation weight of the unigram distribution in each state's emissions. Avoids zero values.
_BACK_OFF = 0.02


def _interleave_by_timestep(
    symbols: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Pack variable-length sequences in time-major order.

    Returns the symbols, the sequence index of each, and the offsets of the timesteps. Sequences are
    sorted longest first, so those still active at a timestep are always the leading ones.
    """
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    timesteps, ranks = expand_ranges(np.zeros_like(batch_sizes), batch_sizes)
    seq_idx = order[ranks]
    return (
        symbols[bounds[seq_idx] + timesteps].astype(np.intp),
        seq_idx,
        sizes_to_bounds(batch_sizes).tolist(),
    )


def _normalize_counts(counts: np.ndarray, axis: int) -> np.ndarray:
    return counts / counts.sum(axis=axis, keepdims=True)


@dataclass(frozen=True)
class HiddenMarkovModel:
    """An HMM with probabilities ``start[s]``, ``transitions[from, to]`` and ``emissions[symbol, s]``.

    Expected counts are packed into one matrix with a column per state: one emission row per symbol,
    one transition row per source state, and a final row of start counts.
    """

    start: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def initial(
        cls, frequencies: np.ndarray, n_states: int, seed: int
    ) -> HiddenMarkovModel:
        """Initialize a model whose emissions are random perturbations of the symbol frequencies."""
        rng = np.random.default_rng(seed)
        noise = rng.lognormal(size=(len(frequencies), n_states))
        sparse_transitions = rng.dirichlet(np.full(n_states, 0.3), n_states)
        transitions = (
            _SELF_TRANSITION_PROB * np.eye(n_states)
            + (1 - _SELF_TRANSITION_PROB) * sparse_transitions
        )
        emissions = _normalize_counts(
            (frequencies[:, None] + 0.1) * _normalize_counts(noise, 1), 0
        )
        return cls(np.full(n_states, 1 / n_states), transitions, emissions)

    @classmethod
    def estimated(cls, counts: np.ndarray) -> HiddenMarkovModel:
        """Estimate a smoothed model from the expected ``counts`` (Baum-Welch M-step)."""
        n_states = counts.shape[1]
        emission_counts = counts[: -n_states - 1]
        transition_counts = counts[-n_states - 1 :]
        unigram_probs = _normalize_counts(
            emission_counts.sum(axis=1, keepdims=True) + 0.1, 0
        )
        emissions = (1 - _BACK_OFF) * _normalize_counts(
            emission_counts + unigram_probs, 0
        ) + _BACK_OFF * unigram_probs
        transition_probs = _normalize_counts(transition_counts + 0.1, 1)
        return cls(transition_probs[-1], transition_probs[:-1], emissions)

    def _forward(
        self, emission_probs: np.ndarray, offsets: list[int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the forward pass, returning filtered state probabilities and scaling factors.

        Each factor is the probability of a symbol given the preceding ones. Dividing by it at every
        timestep prevents underflow for sequences of any length.
        """
        transitions = self.transitions.astype(emission_probs.dtype)
        ones = np.ones(len(self.start), emission_probs.dtype)
        state_probs = np.empty_like(emission_probs)
        scales = np.empty(len(emission_probs), emission_probs.dtype)
        prior = self.start[None].astype(emission_probs.dtype)
        for start, stop in pairwise(offsets):
            alpha = state_probs[start:stop]
            np.multiply(emission_probs[start:stop], prior[: stop - start], out=alpha)
            alpha /= np.dot(alpha, ones, out=scales[start:stop])[:, None]
            prior = alpha @ transitions
        return state_probs, scales

    def log10_likelihoods(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the exact log10 likelihood of each sequence, marginalized over all state paths."""
        symbols, seq_idx, offsets = _interleave_by_timestep(symbols, bounds)
        _, scales = self._forward(self.emissions.take(symbols, axis=0), offsets)
        return np.bincount(seq_idx, np.log10(scales), len(bounds) - 1)

    def expected_counts(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Compute the expected counts in single precision (Baum-Welch E-step)."""
        symbols, _, offsets = _interleave_by_timestep(symbols, bounds)
        emission_probs = self.emissions.astype(np.float32).take(symbols, axis=0)
        state_probs, scales = self._forward(emission_probs, offsets)
        emission_probs /= scales[:, None]
        transitions_t = np.ascontiguousarray(self.transitions.T, np.float32)
        transition_sums = np.zeros(self.transitions.shape)
        for prev_start, start, stop in reversed(
            list(zip(offsets, offsets[1:], offsets[2:]))
        ):
            active = slice(prev_start, prev_start + stop - start)
            transition_sums += state_probs[active].T @ emission_probs[start:stop]
            beta = emission_probs[start:stop] @ transitions_t
            emission_probs[active] *= beta
            state_probs[active] *= beta
        emission_counts = [
            np.bincount(symbols, posterior, len(self.emissions))
            for posterior in state_probs.T
        ]
        start_counts = state_probs[: offsets[1]].sum(axis=0)
        return np.vstack(
            [
                np.transpose(emission_counts),
                transition_sums * self.transitions,
                start_counts,
            ]
        )
