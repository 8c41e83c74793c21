"""Linear support vector machines on hashed character n-grams."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# An L2-normalised sparse vector, as (indices, values).
Features = tuple[np.ndarray, np.ndarray]

_DIMENSION_BITS = 15
DIMENSIONS = 2**_DIMENSION_BITS

# The 32-bit golden ratio, for multiplicative hashing.
_GOLDEN_RATIO_32 = np.uint32(0x9E3779B1)
_NON_LETTERS = bytes(code for code in range(128) if not chr(code).isalpha())
_TO_SPACES = bytes.maketrans(_NON_LETTERS, b" " * len(_NON_LETTERS))


def tokenize_words(text: bytes) -> list[bytes]:
    """Split UTF-8 text into lowercase words, dropping ASCII digits and punctuation."""
    return text.decode(errors="replace").lower().encode().translate(_TO_SPACES).split()


def extract_features(words: Sequence[bytes]) -> Features:
    """Return the square roots of the relative frequencies of hashed byte n-grams, for n from 1 to 4."""
    padded = b" %b    " % b" ".join(words)
    four_grams = np.ndarray(len(padded) - 4, "<u4", padded, strides=(1,)).copy()
    counts = np.zeros(DIMENSIONS, np.int64)
    for mask in (0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF):
        counts += np.bincount(
            ((four_grams & mask) * _GOLDEN_RATIO_32) >> (32 - _DIMENSION_BITS),
            minlength=DIMENSIONS,
        )
    indices = np.flatnonzero(counts > 0)
    return indices.astype(np.uint16), np.sqrt(
        counts[indices] / (4 * len(four_grams))
    ).astype(np.float32)


def fit(
    examples: Sequence[Features],
    labels: Sequence[int],
    cost: float = 4.0,
    epochs: int = 8,
) -> np.ndarray:
    """Fit weights that separate examples labelled 1 from those labelled -1, using balanced class weights.

    Minimises the squared hinge loss by dual coordinate descent (Hsieh et al., ICML 2008).
    """
    weights = np.zeros(DIMENSIONS, np.float32)
    duals = [0.0] * len(examples)
    ridge = {label: labels.count(label) / len(labels) / cost for label in (1, -1)}
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        for i in rng.permutation(len(examples)).tolist():
            (indices, values), label = examples[i], labels[i]
            gradient = (
                label * float(weights.take(indices) @ values)
                - 1
                + ridge[label] * duals[i]
            )
            if delta := max(-gradient / (1 + ridge[label]), -duals[i]):
                duals[i] += delta
                weights[indices] += delta * label * values
    return weights
