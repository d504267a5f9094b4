"""The forward-backward algorithm for a hidden Markov model, vectorized across sequences.

The forward variables are scaled to sum to one at each position. The product of the scales is the sequence's exact
probability, which avoids underflow at any length (Rabiner, "A Tutorial on Hidden Markov Models", 1989).

Long sequences are split into segments, each fully summarized by its transfer matrix, the product of its per-token
matrices. Results stay exact, while neither memory use nor the number of steps is driven by the longest sequence.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from hireloom.llm.batches import offsets

SEGMENT_TOKENS = 4096

_TOKENS_PER_BATCH = 2**20


class Chain(NamedTuple):
    """HMM probabilities or expected counts: ``start[state]``, ``moves[state, next]``, ``emissions[symbol, state]``."""

    start: np.ndarray
    moves: np.ndarray
    emissions: np.ndarray

    @classmethod
    def of(cls, stacked: np.ndarray) -> "Chain":
        """Split a vertically stacked matrix into its start, transition and emission parts."""
        n_states = stacked.shape[1]
        return cls(stacked[0], stacked[1 : 1 + n_states], stacked[1 + n_states :])


class _InterleavedSegments:
    """Segments of descending length, one per lane, stored time-major so each position's symbols are contiguous."""

    def __init__(self, segments: Sequence[np.ndarray]):
        lengths = np.array([len(segment) for segment in segments])
        active_lane_counts = len(segments) - np.cumsum(np.bincount(lengths))[:-1]
        bounds = offsets(active_lane_counts)
        self.positions = list(pairwise(bounds.tolist()))
        self.lanes = np.arange(bounds[-1]) - bounds[:-1].repeat(active_lane_counts)
        self.last_tokens = bounds[lengths - 1] + np.arange(len(segments))
        self.symbols = np.empty(bounds[-1], np.intp)
        for lane, segment in enumerate(segments):
            self.symbols[bounds[: len(segment)] + lane] = segment

    def forward(
        self, chain: Chain, initial_probs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the forward pass, returning P(state | tokens so far) and P(token | earlier tokens) for each token."""
        alphas = chain.emissions.take(self.symbols, axis=0)
        scales = np.empty((len(self.symbols), 1))
        predicted_probs = initial_probs
        ones = np.ones((len(chain.start), 1))
        for start, end in self.positions:
            alpha = alphas[start:end]
            alpha *= predicted_probs[: end - start]
            alpha /= alpha.dot(ones, out=scales[start:end])
            predicted_probs = alpha.dot(chain.moves)
        return alphas, scales

    def transfers(self, chain: Chain) -> np.ndarray:
        """Return each lane's transfer matrix, P(tokens, following state | first state), up to a scale factor."""
        products = np.tile(np.eye(len(chain.start)), (len(self.last_tokens), 1, 1))
        for start, end in self.positions:
            weighted = (
                products[: end - start] * chain.emissions[self.symbols[start:end], None]
            )
            products[: end - start] = (
                weighted @ chain.moves / weighted.sum(axis=(1, 2), keepdims=True)
            )
        return products


class _Segments:
    """Sequences split into segments, with each segment's sequence index in ``owners``.

    ``entering`` holds the distribution of a segment's first state given all earlier tokens. ``rest`` is proportional
    to the probability of all later tokens given the state that follows the segment.
    """

    def __init__(self, chain: Chain, sequences: Sequence[np.ndarray]):
        splits = [
            (seq_idx, start)
            for seq_idx, seq in enumerate(sequences)
            for start in range(0, len(seq), SEGMENT_TOKENS)
        ]
        self.symbols = [
            sequences[seq_idx][start : start + SEGMENT_TOKENS]
            for seq_idx, start in splits
        ]
        self.owners = np.array([seq_idx for seq_idx, _ in splits], np.intp)
        self.is_first, self.is_last = (
            np.diff(self.owners, prepend=-1) != 0,
            np.diff(self.owners, append=-1) != 0,
        )
        self.entering = np.tile(chain.start, (len(splits), 1))
        self.rest = np.ones_like(self.entering)

        transfer_matrices = {}
        for indices, batch in self.in_lockstep(
            np.flatnonzero(~(self.is_first & self.is_last))
        ):
            transfer_matrices.update(zip(indices, batch.transfers(chain), strict=True))
        for prev_idx in np.flatnonzero(~self.is_last):
            forward_probs = self.entering[prev_idx] @ transfer_matrices[prev_idx]
            self.entering[prev_idx + 1] = forward_probs / forward_probs.sum()
        for next_idx in np.flatnonzero(~self.is_first)[::-1]:
            backward_probs = transfer_matrices[next_idx] @ self.rest[next_idx]
            self.rest[next_idx - 1] = backward_probs / backward_probs.sum()

    def in_lockstep(
        self, indices: np.ndarray | None = None
    ) -> Iterator[tuple[np.ndarray, _InterleavedSegments]]:
        """Yield the given segments (default: all) with their indices, in size-bounded batches bucketed by length."""
        indices = np.arange(len(self.owners)) if indices is None else indices
        lengths = np.array([len(self.symbols[idx]) for idx in indices], np.int64)
        order = np.argsort(-lengths, kind="stable")
        batch_ids = offsets(lengths[order])[:-1] // _TOKENS_PER_BATCH
        for batch_id in np.unique(batch_ids):
            batch_indices = indices[order[batch_ids == batch_id]]
            yield batch_indices, _InterleavedSegments(
                [self.symbols[idx] for idx in batch_indices]
            )


def log10_likelihoods(chain: Chain, sequences: Sequence[np.ndarray]) -> np.ndarray:
    """Return the log10 probability of each symbol sequence, summed over all state paths."""
    segments = _Segments(chain, sequences)
    log_probs = np.zeros(len(sequences))
    for indices, batch in segments.in_lockstep():
        _, scales = batch.forward(chain, segments.entering[indices])
        np.add.at(
            log_probs,
            segments.owners[indices],
            np.bincount(batch.lanes, np.log10(scales[:, 0])),
        )
    return log_probs


def add_expected_counts(
    counts: Chain, chain: Chain, sequences: Sequence[np.ndarray]
) -> None:
    """Add the sequences' expected start, transition and emission counts under ``chain`` to ``counts`` in place."""
    segments = _Segments(chain, sequences)
    transitions_t = chain.moves.T.copy()
    for indices, batch in segments.in_lockstep():
        posteriors, scales = batch.forward(chain, segments.entering[indices])
        final_alpha = posteriors[batch.last_tokens]
        suffix_probs = segments.rest[indices]
        has_next = ~segments.is_last[indices]
        suffix_probs /= (final_alpha * suffix_probs.dot(transitions_t)).sum(
            axis=1, keepdims=True
        )
        transition_weights = final_alpha[has_next].T.dot(suffix_probs[has_next])
        beta = suffix_probs.dot(transitions_t)
        weighted_beta = suffix_probs[:0]
        for start, end in reversed(batch.positions):
            state_probs = posteriors[start:end]
            n_continuing = len(weighted_beta)
            transition_weights += state_probs[:n_continuing].T.dot(weighted_beta)
            weighted_beta.dot(transitions_t, out=beta[:n_continuing])
            state_probs *= beta[: end - start]
            weighted_beta = chain.emissions.take(batch.symbols[start:end], axis=0)
            weighted_beta *= beta[: end - start]
            weighted_beta /= scales[start:end]
        counts.start[:] += posteriors[: len(indices)][segments.is_first[indices]].sum(
            axis=0
        )
        counts.moves[:] += transition_weights * chain.moves
        for state, weights in enumerate(posteriors.T):
            counts.emissions[:, state] += np.bincount(
                batch.symbols, weights, len(counts.emissions)
            )
