"""Set similarity search within one tile, using an R-tree over count vectors.

Tokens are hashed into buckets, and each set is represented by its vector of token counts per bucket. The overlap of
two sets is at most the sum of the element-wise minimum of their vectors. The same sum against the upper corner of a
node's bounding box bounds the overlap with every set under that node, so entire subtrees can be pruned.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from arrivalcast.llm.ragged import lengths_to_offsets, concat_ranges, row_sums

FANOUT = 16
_FEWEST_GROUPS, _MOST_GROUPS = 8, 4096


def meets_jaccard_threshold(overlap, size, other_size, threshold: Fraction):
    """Check whether the given overlap and set sizes meet the Jaccard similarity threshold, using exact arithmetic."""
    return (
        overlap * threshold.denominator
        >= (size + other_size - overlap) * threshold.numerator
    )


def count_vectors(tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build a count vector for each set of hashed tokens, with about two tokens per bucket to keep the bound tight."""
    num_sets = len(offsets) - 1
    num_buckets = int(
        np.clip(len(tokens) // (2 * num_sets), _FEWEST_GROUPS, _MOST_GROUPS)
    )
    flat_indices = (
        np.repeat(np.arange(num_sets) * num_buckets, np.diff(offsets))
        + tokens % num_buckets
    )
    return (
        np.bincount(flat_indices, minlength=num_sets * num_buckets)
        .astype(np.int32)
        .reshape(num_sets, num_buckets)
    )


class CountTree:
    """A bulk-loaded R-tree. Each level stores its nodes' upper corners and the min and max set size in each subtree."""

    def __init__(self, points: np.ndarray):
        sizes = points.sum(axis=1)
        self._order = np.concatenate(
            list(
                _partition_into_leaves(
                    np.column_stack([sizes, points]), np.arange(len(points))
                )
            )
        )
        self._levels = [(points[self._order], sizes[self._order], sizes[self._order])]
        while len(self._levels[0][0]) > FANOUT:
            corners, min_sizes, max_sizes = self._levels[0]
            starts = np.arange(0, len(corners), FANOUT)
            reductions = (
                (np.maximum, corners),
                (np.minimum, min_sizes),
                (np.maximum, max_sizes),
            )
            self._levels.insert(
                0, tuple(ufunc.reduceat(values, starts) for ufunc, values in reductions)
            )

    def search(
        self, query: np.ndarray, threshold: Fraction, mask: np.ndarray
    ) -> np.ndarray:
        """Return the indices of points in ``mask`` that could meet the threshold, by descending overlap bound."""
        size, mask = query.sum(), mask[self._order]
        nodes = np.arange(len(self._levels[0][0]))
        for depth, (corners, min_sizes, max_sizes) in enumerate(self._levels):
            if depth:
                nodes = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                nodes = nodes[nodes < len(corners)]
            if depth == len(self._levels) - 1:
                nodes = nodes[mask[nodes]]
            bounds = np.minimum(
                np.minimum(corners[nodes], query).sum(axis=1, dtype=np.int32),
                max_sizes[nodes],
            )
            is_candidate = meets_jaccard_threshold(
                bounds, size, np.maximum(min_sizes[nodes], bounds), threshold
            )
            nodes = nodes[is_candidate]
            bounds = bounds[is_candidate]
        return self._order[nodes[np.argsort(-bounds, kind="stable")]]


def _partition_into_leaves(
    coordinates: np.ndarray, indices: np.ndarray
) -> Iterator[np.ndarray]:
    """Recursively split points along their widest dimension, at a power-of-two index, until each part fits in a leaf."""
    if len(indices) <= FANOUT:
        yield indices
        return
    points = coordinates[indices]
    sorted_indices = indices[
        np.argsort(points[:, np.ptp(points, axis=0).argmax()], kind="stable")
    ]
    for child_indices in np.split(
        sorted_indices, [2 ** ((len(indices) - 1).bit_length() - 1)]
    ):
        yield from _partition_into_leaves(coordinates, child_indices)


def find_similar_sets(
    tokens: np.ndarray,
    offsets: np.ndarray,
    is_probe: np.ndarray,
    threshold: Fraction,
    components: np.ndarray | None = None,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield tuples of a probe set's index, the indices of its verified matches, and their overlap sizes.

    Sets marked by ``is_probe`` are matched against the remaining sets, or against each other if all are probes.
    ``components`` labels sets already known to be connected. If given, only matches that merge two components are
    searched for, so 1,000 near-duplicates need about 1,000 verifications instead of 500,000.
    """
    sizes = np.diff(offsets)
    points = count_vectors(tokens, offsets)
    indexed = np.flatnonzero(
        is_probe if (is_self_join := is_probe.all()) else ~is_probe
    )
    tree = CountTree(points[indexed])
    unique_tokens, codes = np.unique(tokens, return_inverse=True)
    token_in_probe = np.zeros(len(unique_tokens), bool)
    labels = np.arange(len(sizes)) if components is None else components.copy()
    for probe in np.flatnonzero(is_probe).tolist():
        is_eligible = (labels[indexed] != labels[probe]) & (
            indexed > probe if is_self_join else True
        )
        if not is_eligible.any():
            continue
        candidates = indexed[tree.search(points[probe], threshold, is_eligible)]
        probe_codes = codes[offsets[probe] : offsets[probe + 1]]
        token_in_probe[probe_codes], batch_size = True, 4
        while len(candidates):
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            batch_size = batch_size * 4
            overlaps = row_sums(
                token_in_probe[codes[concat_ranges(offsets[batch], sizes[batch])]],
                lengths_to_offsets(sizes[batch]),
            )
            is_match = meets_jaccard_threshold(
                overlaps, sizes[probe], sizes[batch], threshold
            )
            if is_match.any():
                yield probe, batch[is_match], overlaps[is_match]
                if components is not None:
                    labels[np.isin(labels, labels[batch[is_match]])] = labels[probe]
                    candidates = candidates[labels[candidates] != labels[probe]]
        token_in_probe[probe_codes] = False
