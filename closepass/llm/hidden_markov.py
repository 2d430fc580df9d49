"""A hidden Markov model over integer symbols, using scaled forward-backward recursions (Rabiner, Proc. IEEE, 1989).

Each time step is vectorized across sequences. Normalizing the probabilities at each step prevents underflow,
and the logarithms of the scaling factors sum to the exact log-likelihood.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from closepass.llm.arrays import sizes_to_offsets, expand_counts

# Average pseudocount per symbol added to each state's emission counts, distributed by overall symbol frequency.
PRIOR_TOKENS_PER_SYMBOL = 0.25
_INITIAL_SELF_TRANSITION_PROB = 0.9


@dataclass(frozen=True)
class HiddenMarkovModel:
    # Indexed by [state], [state, next state] and [symbol, state], respectively.
    initial: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def perturbed(
        cls, frequencies: np.ndarray, num_states: int, seed: int
    ) -> "HiddenMarkovModel":
        """Initialize a model with high self-transition probabilities and randomly perturbed emission frequencies."""
        emissions = frequencies[:, None] * np.random.default_rng(seed).lognormal(
            size=(len(frequencies), num_states)
        )
        transitions = (
            _INITIAL_SELF_TRANSITION_PROB * np.eye(num_states)
            + (1 - _INITIAL_SELF_TRANSITION_PROB) / num_states
        )
        return cls(
            np.full(num_states, 1 / num_states),
            transitions,
            emissions / emissions.sum(axis=0),
        )

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, frequencies: np.ndarray
    ) -> "HiddenMarkovModel":
        """Estimate a model from summed :meth:`expected_counts` (M-step), smoothing to avoid zero probabilities."""
        emission_counts = (
            counts[: len(frequencies)]
            + PRIOR_TOKENS_PER_SYMBOL * len(frequencies) * frequencies[:, None]
        )
        transitions = counts[len(frequencies) :] + 1 / counts.shape[1]
        transitions /= transitions.sum(axis=1, keepdims=True)
        return cls(
            transitions[-1],
            transitions[:-1],
            emission_counts / emission_counts.sum(axis=0),
        )

    def log10_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the log10 likelihood, over all state paths, of each sequence concatenated in ``symbols``."""
        order, observations, offsets = _pack_sequences(symbols, lengths)
        log_likelihoods = np.zeros(len(lengths))
        for _, _, scales in self._forward(observations, offsets):
            log_likelihoods[: len(scales)] += np.log10(scales[:, 0])
        return log_likelihoods[order.argsort()]

    def expected_counts(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return Baum-Welch counts with one column per state: emission rows, transition rows, then the initial row."""
        _, observations, offsets = _pack_sequences(symbols, lengths)
        num_symbols, num_states = self.emissions.shape
        steps = []
        for emission_probs, forward, scales in self._forward(observations, offsets):
            emission_probs /= scales
            steps.append((emission_probs, forward))

        posteriors = np.empty((num_states, len(observations)))
        transitions_t = self.transitions.T.copy()
        transition_sums = np.zeros((num_states, num_states))
        message = np.empty((0, num_states))
        for end, start in pairwise(reversed(offsets)):
            emission_probs, forward = steps.pop()
            active_forward = forward[: len(message)]
            active_emissions = emission_probs[: len(message)]
            backward = message.dot(transitions_t)
            transition_sums += active_forward.T.dot(message)
            active_forward *= backward
            active_emissions *= backward
            posteriors[:, start:end], message = forward.T, emission_probs

        emission_counts = np.array(
            [
                np.bincount(observations, posterior, num_symbols)
                for posterior in posteriors
            ]
        ).T
        return np.vstack(
            [
                emission_counts,
                transition_sums * self.transitions,
                posteriors[:, : offsets[1]].sum(axis=1),
            ]
        )

    def _forward(
        self, observations: np.ndarray, offsets: list[int]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each step's emission probabilities, forward probabilities and scales, indexed by [sequence, state].

        Each scale (the symbol's conditional probability) is repeated per state, as NumPy broadcasts short axes slowly.
        """
        predicted = self.initial[None]
        ones = np.ones_like(self.transitions)
        for start, end in pairwise(offsets):
            emission_probs = self.emissions.take(observations[start:end], axis=0)
            forward = emission_probs * predicted[: end - start]
            scales = forward.dot(ones)
            forward /= scales
            yield emission_probs, forward, scales
            predicted = forward.dot(self.transitions)


def _pack_sequences(
    symbols: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Pack sequences time-major, longest first. Return the sort order, packed symbols and time step offsets."""
    order = np.argsort(-lengths, kind="stable")
    batch_sizes = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    steps, ranks = expand_counts(batch_sizes)
    return (
        order,
        symbols.take(sizes_to_offsets(lengths)[order].take(ranks) + steps),
        sizes_to_offsets(batch_sizes).tolist(),
    )
