"""Tests that samples, splits and folds are unbiased, deterministic and mutually independent."""

import math

import pytest
from pyspark.sql import functions as F

from arrivalcast.operators.sampling import (
    sample,
    with_duplicate_index,
    with_fold,
    with_split,
)
from arrivalcast.queries.preparation import (
    fold_assignment,
    train_test_split,
    training_sample,
)
from arrivalcast.schema import FLIGHT_COLUMNS
from arrivalcast.sources.tables import load_table
from tests.compare import assert_same_rows


def assert_within_binomial_bounds(successes, trials, probability):
    assert abs(successes - trials * probability) <= 5 * math.sqrt(
        trials * probability * (1 - probability)
    )


@pytest.fixture(scope="module")
def flights(spark, larger_data_dir):
    return load_table(spark, larger_data_dir, "flights")


def test_sample_is_subset_of_expected_size(spark, larger_data_dir, flights):
    sampled_df = training_sample(spark, larger_data_dir)
    assert sampled_df.exceptAll(flights).isEmpty()
    assert_within_binomial_bounds(
        sampled_df.distinct().count(), flights.distinct().count(), 0.2
    )


def test_sample_depends_on_seed_but_not_partitioning(flights):
    assert_same_rows(sample(flights.repartition(5), 0.2), sample(flights, 0.2))
    assert_within_binomial_bounds(
        sample(sample(flights, 0.5, seed=1), 0.5, seed=2).distinct().count(),
        flights.distinct().count(),
        0.25,
    )


@pytest.mark.parametrize(
    "query, column", [(train_test_split, "split"), (fold_assignment, "fold")]
)
def test_all_rows_are_assigned_and_duplicates_share_assignment(
    spark, larger_data_dir, flights, query, column
):
    assigned_df = query(spark, larger_data_dir)
    assert_same_rows(assigned_df.where(f"{column} IS NOT NULL").drop(column), flights)
    assert assigned_df.distinct().count() == flights.distinct().count()


def test_splits_are_proportional_per_month_and_folds_per_split(spark, larger_data_dir):
    assignments = (
        with_fold(train_test_split(spark, larger_data_dir), 3, by=FLIGHT_COLUMNS)
        .distinct()
        .toPandas()
    )
    for _, month_rows in assignments.groupby("Month"):
        assert_within_binomial_bounds(
            (month_rows.split == "test").sum(), len(month_rows), 0.2
        )
    for _, split_rows in assignments.groupby("split"):
        for fold in range(3):
            assert_within_binomial_bounds(
                (split_rows.fold == fold).sum(), len(split_rows), 1 / 3
            )


def test_null_position_affects_fold_assignment(spark):
    left_df = with_fold(
        spark.range(3000).selectExpr("id AS a", "bigint(NULL) AS b"), 2
    ).select("a", "fold")
    right_df = with_fold(
        spark.range(3000).selectExpr("bigint(NULL) AS a", "id AS b"), 2
    ).select("b", "fold")
    assert_within_binomial_bounds(left_df.intersect(right_df).count(), 3000, 0.5)


def test_invalid_parameters_raise_value_error(flights):
    incomplete_fractions = {"a": 0.8, "b": 0.1}
    for invalid_call in (
        lambda: sample(flights, 20),
        lambda: with_fold(flights, 1),
        lambda: with_split(flights, incomplete_fractions),
    ):
        with pytest.raises(ValueError):
            invalid_call()


def test_duplicate_index_is_sequential_for_large_and_small_groups(spark):
    df = spark.range(140_002).selectExpr("if(id < 140000, NULL, 'rare') AS kind")
    index_stats_df = (
        with_duplicate_index(df)
        .groupBy("kind")
        .agg(F.count("*"), F.count_distinct("copy"), F.max("copy"))
    )
    assert_same_rows(
        index_stats_df, [(None, 140_000, 140_000, 139_999), ("rare", 2, 2, 1)]
    )
