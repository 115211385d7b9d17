"""Exchange clustering of words for a class bigram model (Kneser and Ney, 1993; Uszkoreit and Brants, 2008).

As in Brown et al., the objective is to maximize mutual information between the classes of adjacent tokens. In each
pass, Spark counts the classes to the left and right of every vocabulary unit across the corpus. With these context
classes held fixed, each unit is then reassigned to the class that maximizes the likelihood.

Counts are stored with one row per group of units, so no single process holds them all. The first group, which should
contain the most frequent units, is reassigned first to seed the classes. Executors then reassign the other groups.
"""

from collections.abc import Iterable, Iterator
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from arrivalcast.llm.batches import Batches, map_batches, slice_batches, sum_over_tasks
from arrivalcast.llm.ragged import from_strings
from arrivalcast.llm.tables import workspace

# End-of-text unit, which also precedes the next text. It is the only member of the class with the same id.
BOUNDARY = 0
UNIT_TYPE = np.dtype("<u4")

_CONTEXTS_SCHEMA = "first_unit bigint, cells binary, counts binary"
_SLICES_PER_BATCH = 8


class Clustering(NamedTuple):
    """The class assignment of each unit and the class-to-class transition counts."""

    classes: np.ndarray
    transitions: np.ndarray

    @property
    def likelihood(self) -> float:
        """The log-likelihood of the corpus, up to an additive constant shared by all clusterings."""
        return (
            _x_log_x(self.transitions).sum()
            - 2 * _x_log_x(self.transitions.sum(axis=1)).sum()
        )


def cluster_words(
    sequences: DataFrame,
    num_units: int,
    num_classes: int,
    max_passes: int,
    group_size: int,
) -> Clustering:
    """Return the best clustering found within ``max_passes`` passes.

    Each input row holds one text's unit ids as bytes, terminated by ``BOUNDARY``.
    """
    assignments = np.concatenate(
        [[BOUNDARY], 1 + np.arange(num_units - 1) % (num_classes - 1)]
    ).astype(np.int32)
    history = []
    for _ in range(max_passes):
        with workspace(sequences.sparkSession) as save:
            contexts = save(
                _context_counts(sequences, assignments, num_classes, group_size)
            )
            transitions, new_assignments = _run_exchange_pass(
                contexts, assignments, num_classes, group_size
            )
        history.append(Clustering(assignments, transitions))
        if np.array_equal(assignments, assignments := new_assignments):
            break
    else:
        history.append(
            Clustering(
                assignments, count_ngrams(sequences, assignments, num_classes, 2)
            )
        )
    return max(history, key=lambda clustering: clustering.likelihood)


def _run_exchange_pass(
    contexts: DataFrame, assignments: np.ndarray, num_classes: int, group_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run one pass and return the transition counts from before it, along with the updated class assignments."""

    def decode_group(row: dict) -> tuple[np.ndarray, np.ndarray]:
        group_classes = assignments[row["first_unit"] :][:group_size]
        return _decode_to_dense([row], len(group_classes), num_classes), group_classes

    first_group_exprs = (
        f"CASE WHEN first_unit = 0 THEN {name} END AS {name}"
        for name in ("cells", "counts")
    )
    groups = sorted(
        contexts.selectExpr("first_unit", "by_class", *first_group_exprs).collect()
    )
    by_class = sum(
        (np.frombuffer(group.by_class) for group in groups),
        np.zeros(2 * num_classes**2),
    ).reshape(num_classes, -1)
    new_assignments = assignments.copy()
    if not groups:
        return by_class[:, num_classes:], new_assignments
    counts, group_classes = decode_group(groups[0].asDict())
    new_assignments[:group_size] = reassign_units(counts, group_classes, by_class)
    new_by_class = (
        by_class
        - _sum_by_class(counts, group_classes)
        + _sum_by_class(counts, new_assignments[:group_size])
    )

    def reassign_groups(batches: Batches) -> Batches:
        for row in _iter_rows(batches):
            new_classes = reassign_units(*decode_group(row), new_by_class)
            yield pa.record_batch(
                {"first_unit": [row["first_unit"]], "classes": [new_classes.tobytes()]}
            )

    if len(groups) > 1:
        remaining_df = (
            contexts.filter("first_unit > 0")
            .drop("by_class")
            .repartition(len(groups) - 1)
        )
        for first_unit, new_classes in map_batches(
            remaining_df, reassign_groups, "first_unit bigint, classes binary"
        ).collect():
            new_assignments[first_unit : first_unit + group_size] = np.frombuffer(
                new_classes, new_assignments.dtype
            )
    return by_class[:, num_classes:], new_assignments


def reassign_units(
    contexts: np.ndarray, assignments: np.ndarray, by_class: np.ndarray
) -> np.ndarray:
    """Greedily reassign the given units to their best classes, in descending order of frequency.

    ``contexts`` has one row of context counts per unit. ``by_class`` has one row of corpus-wide counts per class.
    """
    assignments, unit_totals = assignments.copy(), contexts.sum(axis=1)
    class_counts = by_class.T.copy()
    terms = _x_log_x(class_counts)
    class_totals = class_counts.sum(axis=0)

    def update_counts(unit: int, sign: int) -> None:
        class_counts[:, assignments[unit]] += sign * contexts[unit]
        terms[:, assignments[unit]] = _x_log_x(class_counts[:, assignments[unit]])
        class_totals[assignments[unit]] += sign * unit_totals[unit]

    for unit in np.argsort(-unit_totals, kind="stable")[
        : np.count_nonzero(unit_totals)
    ].tolist():
        if assignments[unit] != BOUNDARY:
            update_counts(unit, -1)
            nonzero = np.flatnonzero(contexts[unit])
            counts = class_counts[nonzero] + contexts[unit, nonzero, None]
            totals = class_totals + unit_totals[unit]
            gains = (
                (counts * np.log(counts) - terms[nonzero]).sum(axis=0)
                - totals * np.log(totals)
                + _x_log_x(class_totals)
            )
            assignments[unit] = 1 + gains[1:].argmax()
            update_counts(unit, 1)
    return assignments


def count_ngrams(
    sequences: DataFrame, assignments: np.ndarray, num_classes: int, order: int
) -> np.ndarray:
    """Count class n-grams of the given ``order`` in the corpus. The result has one axis per n-gram position."""

    def count_partition(batches: Batches) -> np.ndarray:
        counts = np.zeros(num_classes**order)
        for units in _decode_units(batches):
            counts += np.bincount(
                ngram_indices(assignments[units], num_classes, order),
                minlength=len(counts),
            )
        return counts

    return sum_over_tasks(sequences, count_partition, (num_classes,) * order)


def ngram_indices(sequence: np.ndarray, num_classes: int, order: int) -> np.ndarray:
    """Return the flat index into the ``count_ngrams`` result for the n-gram ending at each position.

    ``sequence`` holds the class ids of complete texts. Histories are padded with ``BOUNDARY`` and never extend into
    the previous text.
    """
    indices = sequence.astype(np.int64)
    previous = np.roll(sequence, 1)
    for lag in range(1, order):
        indices += previous * num_classes**lag
        previous = np.where(previous == BOUNDARY, BOUNDARY, np.roll(sequence, lag + 1))
    return indices


def _decode_units(batches: Batches) -> Iterator[np.ndarray]:
    return (
        from_strings(batch.columns[0])[0].view(UNIT_TYPE).astype(np.int64)
        for batch in slice_batches(batches)
    )


def _context_counts(
    sequences: DataFrame, assignments: np.ndarray, num_classes: int, group_size: int
) -> DataFrame:
    """Count how often each class precedes and follows each unit, storing the preceding counts first.

    Each output row holds the nonzero counts for one group of units, plus their per-class sums in ``by_class``.
    """
    width = 2 * num_classes
    index_dtype = np.min_scalar_type((len(assignments) + group_size) * width)

    def count_partition(batches: Batches) -> Batches:
        unit_classes = assignments.astype(index_dtype)
        first_units = np.arange(0, len(assignments), group_size, dtype=index_dtype)
        for slices in batched(
            (units.astype(index_dtype) for units in _decode_units(batches)),
            _SLICES_PER_BATCH,
        ):
            units = np.concatenate(slices)
            class_ids = unit_classes.take(units)
            offsets = units * width
            indices = np.concatenate(
                [
                    offsets + np.roll(class_ids, 1),
                    offsets + num_classes + np.roll(class_ids, -1),
                ]
            )
            indices, counts = np.unique(indices, return_counts=True)
            bounds = pairwise(
                [*np.searchsorted(indices, first_units * width), len(indices)]
            )
            for first_unit, (start, end) in zip(first_units.tolist(), bounds):
                if start < end:
                    yield pa.record_batch(
                        _encode_sparse(
                            first_unit,
                            indices[start:end] - first_unit * width,
                            counts[start:end],
                        )
                    )

    def merge_counts(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        first_unit = key[0].as_py()
        group_classes = assignments[first_unit : first_unit + group_size]
        counts = _decode_to_dense(_iter_rows(batches), len(group_classes), num_classes)
        indices = np.flatnonzero(counts)
        by_class = _sum_by_class(counts, group_classes).tobytes()
        yield pa.record_batch(
            _encode_sparse(first_unit, indices, counts.take(indices))
            | {"by_class": [by_class]}
        )

    partial_counts = map_batches(sequences, count_partition, _CONTEXTS_SCHEMA)
    return partial_counts.groupBy("first_unit").applyInArrow(
        merge_counts, f"{_CONTEXTS_SCHEMA}, by_class binary"
    )


def _encode_sparse(
    first_unit: int, indices: np.ndarray, counts: np.ndarray
) -> dict[str, list]:
    """Serialize a group's sparse counts, delta-encoding the indices to keep the stored values small."""
    return {
        "first_unit": [first_unit],
        "cells": [_packed(np.diff(indices, prepend=0))],
        "counts": [_packed(counts)],
    }


def _decode_to_dense(
    rows: Iterable[dict], num_units: int, num_classes: int
) -> np.ndarray:
    counts = np.zeros(num_units * 2 * num_classes)
    for row in rows:
        counts[_unpack_integers(row["cells"]).cumsum()] += _unpack_integers(
            row["counts"]
        )
    return counts.reshape(num_units, -1)


def _packed(values: np.ndarray) -> bytes:
    """Pack integers as a length header, one byte per value, then an int64 for each value of 255 or more."""
    clipped = np.minimum(values, 255).astype(np.uint8)
    return (
        len(clipped).to_bytes(8)
        + clipped.tobytes()
        + values[clipped == 255].astype(np.int64).tobytes()
    )


def _unpack_integers(packed: bytes) -> np.ndarray:
    values = np.frombuffer(packed, np.uint8, int.from_bytes(packed[:8]), 8).astype(
        np.int64
    )
    values[values == 255] = np.frombuffer(packed[8 + len(values) :], np.int64)
    return values


def _iter_rows(batches: Batches) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _sum_by_class(contexts: np.ndarray, assignments: np.ndarray) -> np.ndarray:
    by_class = np.zeros((contexts.shape[1] // 2, contexts.shape[1]))
    for column, counts in enumerate(contexts.T):
        by_class[:, column] = np.bincount(assignments, counts, len(by_class))
    return by_class


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
