"""Batch byte-pair encoding that reuses work across words with common prefixes.

Dropping the last token of a BPE encoding leaves the encoding of a shorter prefix (van Antwerpen and
Neubeck, "So many tokens, so little time", 2024). Storing one state per prefix, its last token, is
therefore enough to recover every encoding. A depth-first traversal of a trie of the words computes
each node's state once, from the states of its ancestors.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Mapping, Sequence
from math import inf
from os.path import commonprefix

import numpy as np

# The state of the empty prefix.
_START = -1
# Each cached token pair takes about 70 bytes.
_MAX_CACHED_PAIRS = 170_000
# Number of leading symbols per word used in the vectorised prefix comparison.
_HEAD_SYMBOLS = 24


def build_trie(words: Iterable[str]) -> list[tuple[int, str]]:
    """Return a trie as (branch depth, word) pairs in depth-first order.

    Words are inserted in sorted order, so each one branches off the path of the previous word and nodes
    need no pointers. A word's last symbol carries the end-of-word suffix and is always a separate leaf.
    """
    sorted_words = sorted(words)
    prefixes = (
        np.array(sorted_words, f"U{_HEAD_SYMBOLS}")
        .view(np.uint32)
        .reshape(-1, _HEAD_SYMBOLS)
    )
    common_lengths = np.logical_and.accumulate(
        prefixes[1:] == prefixes[:-1], axis=1
    ).sum(axis=1)
    for i in np.flatnonzero(common_lengths == _HEAD_SYMBOLS):
        common_lengths[i] = len(commonprefix(sorted_words[i : i + 2]))
    max_depths = np.fromiter(map(len, sorted_words), np.int64) - 1
    return list(
        zip(
            [
                0,
                *np.minimum.reduce(
                    [common_lengths, max_depths[:-1], max_depths[1:]]
                ).tolist(),
            ],
            sorted_words,
        )
    )


class TrieEncoder:
    """Encodes words using a BPE vocabulary and merge list, where `suffix` marks a word's last token.

    Stores only integers and the vocabulary's single symbols. Token pairs are packed into one integer.
    """

    def __init__(
        self, ids: Mapping[str, int], merges: Sequence[Sequence[str]], suffix: str
    ):
        self._size = size = max(ids.values()) + 1
        self._inner = {
            token: token_id for token, token_id in ids.items() if len(token) == 1
        }
        self._final = {
            token[0]: token_id for token, token_id in ids.items() if token[1:] == suffix
        }
        self._lengths = [1] * size
        transitions = _MergeTransitions(size)
        pending_tokens = {left + right for left, right in merges}
        for rank, (left, right) in enumerate(merges):
            if (
                left in pending_tokens
                or right in pending_tokens
                or left + right not in pending_tokens
            ):
                raise ValueError(
                    f"merge {rank} must make a new token from earlier ones"
                )
            pending_tokens.remove(left + right)
            token = ids[left + right]
            transitions.merged[ids[left] * size + ids[right]] = token
            transitions.ranks[token], transitions.right_halves[token] = rank, ids[right]
            self._lengths[token] = self._lengths[ids[left]] + self._lengths[ids[right]]
        self._grown = transitions.__getitem__

    def encode(self, words: Iterable[str]) -> dict[str, list[int]]:
        """Map each word to its token ids. Words must be distinct and non-empty."""
        get_inner_id = self._inner.__getitem__
        final_ids = self._final
        lengths = self._lengths
        size = self._size
        lookup_merge = self._grown
        # The state (last token) of each node on the current path from the root.
        states, encoded = [_START], {}
        for depth, word in build_trie(words):
            del states[depth + 1 :]
            for token in (*map(get_inner_id, word[depth:-1]), final_ids[word[-1]]):
                merged = lookup_merge(states[-1] * size + token)
                while merged is not None:
                    token = merged
                    merged = lookup_merge(states[-lengths[token]] * size + token)
                states.append(token)
            tokens, end = [], len(word)
            while end:
                tokens.append(token := states[end])
                end -= lengths[token]
            tokens.reverse()
            encoded[word] = tokens
        return encoded


class _MergeTransitions(dict):
    """Memoised map from (last token of the encoded prefix, next token) to what the next token merges into, or None."""

    def __init__(self, size: int):
        self.merged: dict[int, int] = {}
        # For each token, the rank and right operand of the merge that produces it.
        self.ranks = array("i", [0]) * size
        self.right_halves = array("i", [_START]) * size

    def __missing__(self, pair: int) -> int | None:
        """Compute and cache a transition by walking the chain of right halves of the prefix's last token.

        Each of these ended the prefix at some stage of merging. The next token merges with the earliest one
        that has not yet been consumed by another merge. On equal ranks, the leftmost merge applies first.
        """
        size = len(self.ranks)
        (left, token), result, consumed_rank = divmod(pair, size), None, inf
        while left != _START:
            merged = self.merged.get(left * size + token)
            if merged is not None and self.ranks[merged] < consumed_rank:
                result = merged
            consumed_rank = self.ranks[left]
            left = self.right_halves[left]
        if len(self) >= _MAX_CACHED_PAIRS:
            self.clear()
        self[pair] = result
        return result
