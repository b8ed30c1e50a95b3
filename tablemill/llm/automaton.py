"""A backoff n-gram model represented as a weighted automaton, and its input token streams."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

from tablemill.llm.arrays import sizes_to_offsets, word_hashes
from tablemill.llm.gram_table import distinct_keys, extend_keys, hash_ngrams

# End-of-text sentinel, used in place of a word hash. It is also the history for the next text's first word.
END_TOKEN = 1

PSEUDO_COUNT = 0.5

# Fields stored per n-gram. Its continuations are the n-grams that extend it by one token: ``followers`` is their
# number, ``shorter`` is the summed count of their suffixes, and ``unused`` is the n-gram's count minus theirs.
# Highest-order n-grams store only a count.
VALUE_FIELDS = ("count", "followers", "shorter", "unused")

_LANE_TOKENS = 128


def token_stream(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a stream of word hashes with ``END_TOKEN`` at the start and after each text, and per-text token counts."""
    words, counts = word_hashes(texts)
    return np.insert(words, sizes_to_offsets(counts), END_TOKEN), counts + 1


@dataclass(frozen=True)
class Smoothing:
    """Smoothing parameters for a model trained on ``tokens`` tokens, of which ``vocabulary`` are distinct."""

    tokens: int
    vocabulary: int
    discount: float

    @property
    def total(self) -> float:
        """The unigram denominator: the token count plus a pseudo-count for each word and for the unknown token."""
        return self.tokens + PSEUDO_COUNT * (self.vocabulary + 1)


class Automaton:
    """The subset of a model reachable from one token stream. Each n-gram is an outgoing arc of its history's state.

    An n-gram with continuations is also a state, whose failure arc points to its suffix (the n-gram without its first
    token). Any other arc targets the state of its longest suffix that has one. State i is the n-gram of arc i.
    State -1 is the root, and arc -1 is its self-loop for unknown tokens.
    """

    def __init__(
        self, stream: np.ndarray, values: Sequence[np.ndarray], smoothing: Smoothing
    ):
        """Build the automaton for ``stream``.

        For each n-gram order, ``values`` holds the ``VALUE_FIELDS`` for the ``distinct_keys`` of the stream's n-grams.
        """
        (
            self._keys,
            histories,
            self._failures,
            counts,
            fanout,
            suffix_counts,
            residuals,
        ) = _known_ngrams(stream, values)
        self._arcs = pd.Index(self._keys)

        totals = np.append(counts, smoothing.total)
        states = np.flatnonzero(fanout)
        smoothed = counts + np.where(histories < 0, PSEUDO_COUNT, -smoothing.discount)
        self.weights = np.log10(
            np.append(smoothed / totals[histories], PSEUDO_COUNT / smoothing.total)
        )

        # The backoff weight is the probability mass not assigned to a state's own arcs, divided by the mass
        # not assigned to the same tokens in its suffix state.
        backoff_mass = (
            residuals[states] + smoothing.discount * fanout[states]
        ) / counts[states]
        suffixes = self._failures[states]
        seen_counts = suffix_counts[states] + fanout[states] * np.where(
            suffixes < 0, PSEUDO_COUNT, -smoothing.discount
        )
        self._backoffs = np.zeros(len(counts))
        self._backoffs[states] = np.log10(
            backoff_mass * totals[suffixes] / (totals[suffixes] - seen_counts)
        )

        self._targets = np.append(np.arange(len(counts)), -1)
        is_state = np.append(fanout > 0, True)
        while len(unresolved := np.flatnonzero(~is_state[self._targets])):
            self._targets[unresolved] = self._failures[self._targets[unresolved]]

    def root_arcs(self, tokens: np.ndarray) -> np.ndarray:
        """Look up each token's arc from the root state."""
        return self._arcs.get_indexer(hash_ngrams(tokens[None]))

    def step(
        self, states: np.ndarray, tokens: np.ndarray, root_arcs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one token, following failure arcs until an arc matches. The root always has a match.

        Returns the new states and the log10 probabilities.
        """
        matched_arcs = root_arcs.copy()
        weights = np.zeros(len(states))
        pending = np.flatnonzero(states >= 0)
        states = states[pending]
        while len(pending):
            arcs = self._arcs.get_indexer(
                extend_keys(self._keys[states], tokens[pending])
            )
            hits = np.flatnonzero(arcs >= 0)
            misses = np.flatnonzero(arcs < 0)
            matched_arcs[pending[hits]] = arcs[hits]
            weights[pending[misses]] += self._backoffs[states[misses]]
            suffixes = self._failures[states[misses]]
            pending = pending[misses][suffixes >= 0]
            states = suffixes[suffixes >= 0]
        return self._targets[matched_arcs], weights + self.weights[matched_arcs]

    def traverse(
        self, tokens: np.ndarray, root_arcs: np.ndarray, order: int
    ) -> np.ndarray:
        """Score a stream from left to right, returning the log10 probability of each token after the first.

        The stream is split into lanes that advance in lockstep. A state depends only on the last ``order`` - 1 tokens,
        so each lane starts at the root with that many warm-up tokens and reaches its own segment in the correct state.
        """
        warmup, n_tokens = order - 1, len(tokens) - 1

        def split_into_lanes(stream: np.ndarray) -> np.ndarray:
            padded = np.pad(stream, (warmup, -n_tokens % _LANE_TOKENS), "edge")[1:]
            return np.lib.stride_tricks.sliding_window_view(
                padded, warmup + _LANE_TOKENS
            )[::_LANE_TOKENS].T.copy()

        lane_tokens = split_into_lanes(tokens)
        lane_root_arcs = split_into_lanes(root_arcs)
        states = np.full(lane_tokens.shape[1], -1)
        weights = np.empty(lane_tokens.shape)
        for i in range(len(weights)):
            states, weights[i] = self.step(states, lane_tokens[i], lane_root_arcs[i])
        return weights[warmup:].T.ravel()[:n_tokens]


def _known_ngrams(stream: np.ndarray, values: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Return the keys, history indices, suffix indices and ``VALUE_FIELDS`` of the n-grams with a positive count."""
    keys = np.zeros(len(stream) + 1, np.uint64)
    arc_by_pos = np.full(len(stream) + 1, -1, np.int32)
    arc_offset, levels = 0, []
    for history_len, level in enumerate(values):
        keys = extend_keys(keys[:-1], stream[history_len:])
        (starts, inverse), is_known = distinct_keys(keys), level[0] > 0
        starts = starts.compress(is_known)
        fields = [field.compress(is_known) for field in level]
        fields += [np.zeros_like(fields[0])] * (len(VALUE_FIELDS) - len(fields))
        levels.append(
            (keys[starts], arc_by_pos[starts], arc_by_pos[starts + 1], *fields)
        )
        arc_by_pos = np.where(
            is_known, np.cumsum(is_known, dtype=np.int32) + (arc_offset - 1), -1
        ).take(inverse)
        arc_offset += len(starts)
    return [np.concatenate(parts) for parts in zip(*levels)]
