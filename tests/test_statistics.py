"""Tests for order statistics, moments, collinearity and outlier detection against NumPy."""

import math
import statistics

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from arrivalcast.errors import SingularCovarianceError
from arrivalcast.operators.categories import build_level_indexes
from arrivalcast.operators.collinearity import check_linear_dependence, prune_correlated
from arrivalcast.operators.moments import (
    compute_complete_case_moments,
    compute_grouped_moments,
    compute_column_stats,
    profile_moments,
)
from arrivalcast.operators.outliers import OutlierModel
from arrivalcast.operators.profiling import profile_cardinality
from arrivalcast.operators.quantiles import (
    box_statistics,
    compute_lower_median,
    summarize_percentiles,
)
from arrivalcast.queries.profiles import category_cardinality
from arrivalcast.sources.tables import load_table, create_stats_table
from tests.compare import assert_same_rows

INTEGER_LISTS = st.lists(
    st.integers(-5, 5) | st.integers(-(2**31), 2**31 - 1) | st.integers(65530, 65540),
    min_size=1,
)
few_examples = settings(max_examples=12, deadline=None, database=None, derandomize=True)
XYZ_COLUMNS = ["x", "y", "z"]


def make_int_column_df(spark, values):
    return create_stats_table(spark, zip([*values, None]), "v int")


def matrix_to_df(spark, matrix):
    return spark.createDataFrame(
        np.asarray(matrix, float).tolist(), "x double, y double, z double"
    )


@pytest.fixture(scope="module")
def points():
    return np.random.default_rng(1).normal(size=(300, 3)) @ np.array(
        [[1, 0.5, 0], [0, 200, 3], [0, 0, 0.01]]
    )


@few_examples
@given(values=INTEGER_LISTS)
def test_lower_median(spark, values):
    assert compute_lower_median(
        make_int_column_df(spark, values), "v"
    ) == statistics.median_low(values)


def test_lower_median_handles_weights_and_all_null_input(spark):
    df = create_stats_table(
        spark, [(10**6 + 1, 1), (10**6 + 2, 1), (10**6 + 3, 5)], "v int, w int"
    )
    assert compute_lower_median(df, "v", weight="w") == 10**6 + 3
    assert compute_lower_median(make_int_column_df(spark, []), "v") is None


@few_examples
@given(values=INTEGER_LISTS)
def test_percentiles_are_exact(spark, values):
    expected = np.percentile(
        values, [0, 1, 25, 50, 75, 95, 99, 100], method="inverted_cdf"
    ).tolist()
    assert_same_rows(
        summarize_percentiles(make_int_column_df(spark, values), ["v"]),
        [("v", len(values), *expected)],
    )


@few_examples
@given(values=INTEGER_LISTS)
def test_box_statistics(spark, values):
    q1, median, q3 = np.percentile(values, [25, 50, 75]).tolist()
    lower_fence = q1 - 1.5 * (q3 - q1)
    upper_fence = q3 + 1.5 * (q3 - q1)
    inliers = [value for value in values if lower_fence <= value <= upper_fence]
    outlier_counts = sum(value < lower_fence for value in values), sum(
        value > upper_fence for value in values
    )
    expected = ("v", q1, median, q3, min(inliers), max(inliers), *outlier_counts)
    assert_same_rows(
        box_statistics(make_int_column_df(spark, values), ["v"]), [expected]
    )


@pytest.mark.parametrize("offset", [0, 2_000_000_000])
def test_offset_changes_only_the_mean(spark, offset):
    profile_df = profile_moments(
        make_int_column_df(spark, [offset + value for value in (1, 2, 4, 9)]), ["v"]
    )
    assert_same_rows(
        profile_df,
        [("v", 4, offset + 4.0, math.sqrt(38 / 3), 22.5 / 9.5**1.5, -1.0)],
        tolerance=1e-12,
    )


def test_partitioned_constant_column_has_undefined_skewness_kurtosis_and_correlation(
    spark,
):
    df = spark.range(1000, numPartitions=7).selectExpr("0.1D AS v", "id")
    assert_same_rows(profile_moments(df, ["v"]), [("v", 1000, 0.1, 0.0, None, None)])
    assert np.isnan(compute_complete_case_moments(df, ["v", "id"]).correlation[0]).all()


def test_moments_are_numerically_stable_with_large_offset(spark, points):
    rounded_points = np.rint(points * 100)
    moments = compute_complete_case_moments(
        matrix_to_df(spark, rounded_points + 1e12), XYZ_COLUMNS
    )
    np.testing.assert_allclose(moments.covariance, np.cov(rounded_points.T), rtol=1e-10)
    np.testing.assert_allclose(
        moments.correlation, np.corrcoef(rounded_points.T), rtol=1e-10
    )


def test_merged_group_moments_match_overall_moments(spark, points):
    group_moments = compute_grouped_moments(
        matrix_to_df(spark, points), XYZ_COLUMNS, "x > 0"
    )
    np.testing.assert_allclose(
        group_moments[True].mean, points[points[:, 0] > 0].mean(axis=0)
    )
    np.testing.assert_allclose(
        (group_moments[True] + group_moments[False]).covariance, np.cov(points.T)
    )


def test_column_stats_use_available_values_for_means_and_complete_cases_for_correlations(
    spark, points
):
    points_with_nans = points.copy()
    points_with_nans[:40, 0] = points_with_nans[30:90, 1] = np.nan
    stats = compute_column_stats(matrix_to_df(spark, points_with_nans), XYZ_COLUMNS)
    np.testing.assert_allclose(stats.mean, np.nanmean(points_with_nans, axis=0))
    np.testing.assert_allclose(
        stats.deviation, np.nanstd(points_with_nans, axis=0, ddof=1)
    )
    np.testing.assert_allclose(stats.complete.correlation, np.corrcoef(points[90:].T))


def test_mahalanobis_distances_match_numpy(spark, points):
    model = OutlierModel.fit(matrix_to_df(spark, points), XYZ_COLUMNS)
    test_points = np.vstack([points[:5], [50, 0, 0]])
    centered = test_points - points.mean(axis=0)
    squared_distances = np.einsum(
        "ij,jk,ik->i", centered, np.linalg.inv(np.cov(points.T)), centered
    ).tolist()
    tagged_df = model.tag(matrix_to_df(spark, [*test_points, [np.nan, 0, 0]])).select(
        "distance_sq", "is_outlier"
    )
    assert_same_rows(
        tagged_df,
        [*((d, d > 16.266236) for d in squared_distances), (None, None)],
        tolerance=1e-7,
    )


@pytest.mark.parametrize(
    "third, condition, reason",
    [
        ("2 * x - y + 5", "true", "singular.*: z"),
        ("7D", "true", "singular.*: z"),
        ("if(x > 0, z, double('inf'))", "true", "undefined.* z"),
        ("z", "false", "undefined"),
    ],
)
def test_non_invertible_covariance_raises_descriptive_error(
    spark, points, third, condition, reason
):
    df = (
        matrix_to_df(spark, points)
        .where(condition)
        .selectExpr("x", "y", f"{third} AS z")
    )
    with pytest.raises(SingularCovarianceError, match=reason):
        OutlierModel.fit(df, XYZ_COLUMNS)


def test_constant_and_collinear_columns_do_not_affect_later_columns(spark, points):
    df = matrix_to_df(spark, points).selectExpr(
        "1 AS flat", "x", "3 - 2 * x AS mirror", "y"
    )
    moments = compute_complete_case_moments(df, df.columns)
    r = np.corrcoef(points.T)[0, 1].item()
    assert_same_rows(
        check_linear_dependence(moments),
        [
            ("flat", 0.0, True),
            ("x", 1.0, False),
            ("mirror", 0.0, True),
            ("y", 1 - r * r, False),
        ],
    )
    assert_same_rows(
        prune_correlated(moments),
        [
            ("flat", None, None, False),
            ("x", None, None, True),
            ("mirror", "x", -1.0, False),
            ("y", "x", r, True),
        ],
    )


def test_levels_with_common_prefix_are_sorted_by_full_value(spark):
    values = ["same-b", "same-a", "sam", "Z", "last", "last", None]
    indexes_df = build_level_indexes(
        create_stats_table(spark, zip(values), "s string"), ["s"]
    ).select("level", "level_index")
    assert_same_rows(
        indexes_df, zip(["last", "Z", "sam", "same-a", "same-b", None], range(6))
    )


def test_cardinalities_are_within_tolerance_and_null_counts_are_exact(
    spark, larger_data_dir
):
    flights = load_table(spark, larger_data_dir, "flights").toPandas()
    profile = category_cardinality(spark, larger_data_dir).collect()
    assert len(profile) == 9
    for feature, cardinality, null_count in profile:
        assert cardinality == pytest.approx(flights[feature].nunique(), rel=0.2, abs=2)
        assert null_count == flights[feature].isna().sum()


def test_duplicates_do_not_change_cardinality(spark):
    df = spark.range(5000)
    assert_same_rows(
        profile_cardinality(df.union(df).repartition(3), ["id"]),
        profile_cardinality(df, ["id"]),
    )


@pytest.mark.parametrize(
    "sql_type, values",
    [
        ("double", [0.2, 0.9, 0.5]),
        ("double", [-math.inf, -1e-300, 0.0, 5e-324, 2.5]),
        ("bigint", [2**62 + 1, 2**62, -3]),
    ],
)
def test_order_statistics_support_doubles_and_bigints(spark, sql_type, values):
    df = create_stats_table(spark, zip([*values, None]), f"x {sql_type}")
    sorted_values = sorted(values)
    assert compute_lower_median(df, "x") == statistics.median_low(values)
    summary = summarize_percentiles(df, ["x"], [50]).first()
    assert summary[1:] == (
        len(values),
        sorted_values[0],
        statistics.median_low(values),
        sorted_values[-1],
    )
