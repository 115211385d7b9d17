"""Deterministic hash-based samples, splits and folds.

Rows are assigned by a hash of their values, which needs no shuffle and is stable across task retries,
file layouts and cluster sizes. Duplicate rows have the same hash and always get the same assignment,
unless ``with_duplicate_index`` has made them distinct.
"""

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame

from arrivalcast.functions.sql import double, quoted, text
from arrivalcast.operators.joins import deduplicate_with_counts

SEED = 42

_COPIES_PER_RUN = 2**16


def with_duplicate_index(df: DataFrame) -> DataFrame:
    """Add ``copy``, a 0-based index among duplicate rows, so that each one is sampled independently.

    Use this when duplicates are distinct events that happen to match on the selected columns. Rows are deduplicated
    before the shuffle and exploded after it. Heavily duplicated rows are split into chunks that are repartitioned.
    """
    counts_df = deduplicate_with_counts(df, "_copies")
    chunk_size = _COPIES_PER_RUN
    extra_chunks_df = counts_df.filter(f"_copies > {chunk_size}").selectExpr(
        "*", f"explode(sequence({chunk_size}L, _copies - 1, {chunk_size}L))"
    )
    chunks_df = counts_df.selectExpr("*", "0L AS _first").union(
        extra_chunks_df.repartition(*map(quoted, extra_chunks_df.columns))
    )
    index_expr = (
        f"explode(sequence(_first, least(_first + {chunk_size}, _copies) - 1)) AS copy"
    )
    return chunks_df.selectExpr(*map(quoted, df.columns), index_expr)


def sample(
    df: DataFrame, fraction: float, seed: int = SEED, by: Sequence[str] | None = None
) -> DataFrame:
    """Keep each row with probability ``fraction``. Rows equal in ``by`` (default: all columns) are sampled together."""
    if not 0 <= fraction <= 1:
        raise ValueError("the fraction must lie between 0 and 1")
    return df.filter(
        f"{_uniform_hash_expr('sample', seed, by or df.columns)} < {double(fraction)}"
    )


def with_split(
    df: DataFrame,
    fractions: Mapping[str, float],
    seed: int = SEED,
    by: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``split``, assigning each row to a named split with the probabilities in ``fractions``."""
    if (
        len(fractions) < 2
        or min(fractions.values()) < 0
        or not math.isclose(sum(fractions.values()), 1)
    ):
        raise ValueError(
            "a split needs two or more non-negative shares that add up to 1"
        )
    *leading_splits, last_split = fractions
    cases = " ".join(
        f"WHEN _lot < {double(bound)} THEN {text(split)}"
        for split, bound in zip(leading_splits, accumulate(fractions.values()))
    )
    hashed_df = df.selectExpr(
        "*", f"{_uniform_hash_expr('split', seed, by or df.columns)} AS _lot"
    )
    return hashed_df.selectExpr(
        "*", f"CASE {cases} ELSE {text(last_split)} END AS split"
    ).drop("_lot")


def with_fold(
    df: DataFrame, num_folds: int, seed: int = SEED, by: Sequence[str] | None = None
) -> DataFrame:
    """Add ``fold``, an index in ``[0, num_folds)`` assigned independently of any sample or split."""
    if num_folds < 2:
        raise ValueError("cross-validation needs at least two folds")
    return df.selectExpr(
        "*",
        f"int(floor({_uniform_hash_expr('fold', seed, by or df.columns)} * {num_folds})) AS fold",
    )


def _uniform_hash_expr(salt: str, seed: int, columns: Sequence[str]) -> str:
    """Build a hash expression uniform over [0, 1). ``xxhash64`` skips nulls, so their positions are hashed too."""
    hash_args = ", ".join(
        f"{quoted(c)}, if({quoted(c)} IS NULL, {text(c)}, NULL)" for c in columns
    )
    return f"shiftrightunsigned(xxhash64({text(salt)}, {int(seed)}L, {hash_args}), 11) / {double(2**53)}"
