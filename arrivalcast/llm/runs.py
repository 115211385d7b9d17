"""Exact-match n-gram lookup in a long sequence of values, such as hashed words."""

import numpy as np

from arrivalcast.llm.ragged import concat_ranges

_PREFILTER_BITS = 20


class NgramIndex:
    """An index of the labelled n-grams of size ``length`` that begin at ``starts``. An n-gram may have many labels.

    N-grams are compared by hash: there are no false negatives, but the caller must verify matches.
    """

    def __init__(
        self, values: np.ndarray, starts: np.ndarray, labels: np.ndarray, length: int
    ):
        pairs = np.unique(
            np.column_stack(
                [_ngram_hashes(values, length)[starts], labels.astype(np.uint64)]
            ),
            axis=0,
        )
        self.length = length
        self.hashes = pairs[:, 0].copy()
        self.labels = pairs[:, 1].astype(np.int64)
        self.sieve = np.zeros(2**_PREFILTER_BITS, bool)
        self.sieve[_prefilter_slots(self.hashes)] = True

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ascending start positions and labels of matching n-grams, one entry per position and label."""
        hashes = _ngram_hashes(values, self.length)
        positions = np.flatnonzero(self.sieve.take(_prefilter_slots(hashes)))
        left, right = (
            np.searchsorted(self.hashes, hashes[positions], side)
            for side in ("left", "right")
        )
        return (
            np.repeat(positions, right - left),
            self.labels[concat_ranges(left, right - left)],
        )


def _ngram_hashes(values: np.ndarray, length: int) -> np.ndarray:
    hashes = np.zeros(max(len(values) - length + 1, 0), np.uint64)
    for shift in range(length):
        hashes += values[shift : shift + len(hashes)]
        hashes *= 0x9E3779B97F4A7C15
    return hashes


def _prefilter_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _PREFILTER_BITS)).view(np.int64)
