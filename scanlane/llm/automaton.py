"""An Aho-Corasick automaton over word IDs, stored in flat arrays at 16 bytes per state.

States are numbered in breadth-first order from the root, 0. A state's incoming edge is encoded as
`parent * alphabet + word`, so edges are sorted in state order and a transition is a binary search.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

STATE_BYTES = 16
# Sentinel for an out-of-vocabulary word (one that is in no pattern) and for no matching pattern.
NONE = -1


class Automaton(NamedTuple):
    """Array-backed Aho-Corasick automaton.

    Per state: the incoming edge (`edges`), failure link (`fallback`) and longest pattern ending there (`longest`).
    Per pattern: the length in words (`widths`) and the longest pattern that is a proper suffix of it (`shorter`).
    """

    alphabet: int
    edges: np.ndarray
    fallback: np.ndarray
    longest: np.ndarray
    widths: np.ndarray
    shorter: np.ndarray

    def step(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the next state for each (state, word) pair, following failure links as needed."""
        next_states = np.zeros(len(states), np.int32)
        active = np.flatnonzero(words != NONE)
        states = states[active]
        while len(active):
            edge_keys = states.astype(np.int64) * self.alphabet + words[active]
            targets = np.minimum(
                np.searchsorted(self.edges, edge_keys), len(self.edges) - 1
            )
            found = self.edges[targets] == edge_keys
            next_states[active[found]] = targets[found]
            needs_fallback = ~found & (states != 0)
            active = active[needs_fallback]
            states = self.fallback[states[needs_fallback]]
        return next_states

    def search(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position of the last word and the pattern ID of every match.

        A state depends on at most as many words as the longest pattern has. The text is therefore split into
        chunks that overlap enough to cover that pattern, and all chunks advance together in vectorized steps.
        """
        overlap = int(self.widths.max(initial=1)) - 1
        stride = 16 * (overlap + 1)
        padded = np.pad(
            words, (overlap, stride - len(words) % stride), constant_values=NONE
        )
        chunks = np.lib.stride_tricks.sliding_window_view(padded, overlap + stride)[
            ::stride
        ]
        state_history = [np.zeros(len(chunks), np.int32)]
        for column in chunks.T:
            state_history.append(self.step(state_history[-1], column))
        pattern_ids = self.longest[
            np.column_stack(state_history[overlap + 1 :]).ravel()
        ]
        positions = np.flatnonzero(pattern_ids != NONE)
        matches = [(positions, pattern_ids[positions])]
        while len(matches[-1][0]):
            positions = matches[-1][0]
            pattern_ids = self.shorter[matches[-1][1]]
            matches.append(
                (positions[pattern_ids != NONE], pattern_ids[pattern_ids != NONE])
            )
        return tuple(map(np.concatenate, zip(*matches)))


def build_automaton(
    words: np.ndarray, starts: np.ndarray, widths: np.ndarray, max_bytes: int
) -> tuple[Automaton, np.ndarray]:
    """Return an automaton for the spans of `words` given by `starts` and `widths`, and each span's pattern ID."""
    alphabet_size = int(words.max(initial=0)) + 1
    levels = [np.array([NONE])]
    states = np.zeros(len(starts), np.int64)
    n_states = 1
    for depth in range(widths.max(initial=0)):
        active = np.flatnonzero(widths > depth)
        edges, inverse = np.unique(
            states[active] * alphabet_size + words[starts[active] + depth],
            return_inverse=True,
        )
        states[active], n_states = n_states + inverse, n_states + len(edges)
        if n_states * STATE_BYTES > max_bytes:
            raise ValueError(f"the automaton needs more than {max_bytes} bytes")
        levels.append(edges)
    level_sizes = list(map(len, levels))
    edges = np.concatenate(levels)
    del levels

    final_states, first_spans, pattern_ids = np.unique(
        states, return_index=True, return_inverse=True
    )
    fallback = np.zeros(n_states, np.int32)
    longest = np.full(n_states, NONE, np.int32)
    longest[final_states] = np.arange(len(final_states))
    automaton = Automaton(
        alphabet_size,
        edges,
        fallback,
        longest,
        widths[first_spans].astype(np.int32),
        longest[:0],
    )
    for start, size in zip(np.cumsum(level_sizes)[1:], level_sizes[2:]):
        level = slice(start, start + size)
        parents, edge_words = np.divmod(edges[level], alphabet_size)
        fallback[level] = automaton.step(fallback[parents], edge_words)
        longest[level] = np.where(
            longest[level] == NONE, longest[fallback[level]], longest[level]
        )
    return automaton._replace(shorter=longest[fallback[final_states]]), pattern_ids
