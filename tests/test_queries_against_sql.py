"""Tests that every query expressible in SQL returns the same result in Spark and DuckDB."""

import pytest

from arrivalcast.errors import JobError
from arrivalcast.queries import (
    deliveries,
    deliveries_sql,
    lookups,
    lookups_sql,
    modelling,
    modelling_sql,
    preparation,
    preparation_sql,
    profiles,
    profiles_sql,
    scoring,
    scoring_sql,
    training,
    training_sql,
)
from tests.awkward import DEGENERATE_TRANSFORMS
from tests.compare import assert_matches_sql

REFERENCE_SQL = {
    training.training_table_job: training_sql.TRAINING_TABLE,
    training.completed_flights_checkpoint: training_sql.COMPLETED_FLIGHTS,
    training.enriched_flights_checkpoint: training_sql.ENRICHED_FLIGHTS,
    training.refined_flights_table: training_sql.REFINED_FLIGHTS,
    training.outlier_tagged_table: training_sql.TAGGED_FLIGHTS,
    training.outlier_summary: training_sql.OUTLIER_SUMMARY,
    training.outlier_causes: training_sql.OUTLIERS_BY_CAUSE,
    training.numeric_exploration_report: training_sql.MOMENTS_AND_CORRELATIONS,
    training.category_exploration_report: training_sql.CATEGORY_STRENGTH,
    training.plane_age_outlier_effect: training_sql.AGES_BEFORE_AND_AFTER,
    training.collinear_feature_pruning: training_sql.REDUNDANT_PREDICTORS,
    training.training_stage_counts: training_sql.STAGE_COUNTS,
    deliveries.csv_schema_inference: deliveries_sql.INFERRED_TYPES,
    deliveries.incoming_csv_typed_scan: deliveries_sql.TYPED_DELIVERIES,
    deliveries.schema_contract_check: deliveries_sql.SCHEMA_CHECK,
    deliveries.value_conformance_audit: deliveries_sql.INVALID_INTEGERS,
    deliveries.sanitize_and_recast: deliveries_sql.RESCUED_DELIVERIES,
    lookups.plane_lookup_exact: lookups_sql.PLANES_BY_EXACT_KEY,
    lookups.plane_lookup_normalized: lookups_sql.PLANES_BY_NORMALIZED_KEY,
    lookups.airport_role_lookup: lookups_sql.ORIGIN_AND_DEST_AIRPORTS,
    lookups.join_coverage_audit: lookups_sql.LOOKUP_COVERAGE,
    lookups.lookup_loss_by_carrier: lookups_sql.LOSSES_BY_CARRIER,
    lookups.unmatched_lookup_keys: lookups_sql.UNMATCHED_KEYS,
    lookups.repeated_lookup_keys: lookups_sql.DUPLICATE_KEYS,
    lookups.train_score_lookup_parity: lookups_sql.LOOKUP_PARITY,
    lookups.frequent_plane_ages: lookups_sql.FREQUENT_AGES,
    lookups.median_age_fill: lookups_sql.MEDIAN_FILLED_AGES,
    preparation.flight_preview: preparation_sql.FIRST_FLIGHTS,
    preparation.route_slice: preparation_sql.ROUTE_SCHEDULE,
    preparation.distinct_flights: preparation_sql.DISTINCT_FLIGHTS,
    preparation.dedupe_loss_audit: preparation_sql.DUPLICATES_WITHOUT_IDENTIFIERS,
    preparation.route_mean_elapsed: preparation_sql.FLIGHTS_WITH_ROUTE_MEAN,
    preparation.duration_gap_routes: preparation_sql.ROUTES_WITH_MISSING_DURATIONS,
    preparation.constant_fill: preparation_sql.FILLED_WITH_CONSTANTS,
    preparation.schedule_features: preparation_sql.SCHEDULE_FEATURES,
    preparation.standardize_numerics: preparation_sql.STANDARDIZED_INPUTS,
    preparation.category_index: preparation_sql.LEVEL_INDEXES,
    preparation.one_hot_encode: preparation_sql.ONE_HOT_POSITIONS,
    profiles.table_null_profile: profiles_sql.NULL_PROFILE,
    profiles.missing_target_causes: profiles_sql.MISSING_DELAYS_BY_DIVERSION,
    profiles.numeric_moments: profiles_sql.MOMENTS,
    profiles.numeric_percentiles: profiles_sql.PERCENTILES,
    profiles.boxplot_statistics: profiles_sql.BOX_PLOTS,
    profiles.level_mean_delay: profiles_sql.LEVEL_MEANS,
    profiles.category_discrimination: profiles_sql.SPREAD_OF_LEVEL_MEANS,
    profiles.scoring_input_drift: profiles_sql.INPUT_DRIFT,
    profiles.correlation_matrix: profiles_sql.CORRELATIONS,
    profiles.covariance_matrix: profiles_sql.COVARIANCES,
    profiles.singular_covariance_check: profiles_sql.LINEAR_DEPENDENCE,
    profiles.scoring_outlier_screen: profiles_sql.SCREENED_FLIGHTS,
    modelling.feature_vectors: modelling_sql.FEATURE_VECTORS,
    modelling.least_squares_baseline: modelling_sql.LEAST_SQUARES,
    scoring.scoring_table_job: scoring_sql.SCORING_TABLE,
    scoring.scoring_row_guard: scoring_sql.STAGE_COUNTS,
    scoring.scoring_fill_report: scoring_sql.FILLED_COUNTS,
    scoring.unseen_category_report: scoring_sql.UNSEEN_LEVELS,
    scoring.fill_values_fit: scoring_sql.FILL_VALUES,
    scoring.fill_values_apply: scoring_sql.FILLED_WITH_LEARNED_VALUES,
    scoring.baseline_error_metrics: scoring_sql.BASELINE_ERRORS,
}

# One representative query per lookup join pattern.
JOIN_QUERIES = (
    training.refined_flights_table,
    deliveries.incoming_csv_typed_scan,
    lookups.airport_role_lookup,
    lookups.median_age_fill,
    preparation.route_mean_elapsed,
    preparation.one_hot_encode,
    scoring.scoring_table_job,
)

# These queries require an invertible covariance matrix, which none of the degenerate datasets has.
QUERIES_REQUIRING_VARIANCE = (
    training.training_table_job,
    training.outlier_tagged_table,
    training.outlier_summary,
    training.outlier_causes,
    training.category_exploration_report,
    training.plane_age_outlier_effect,
    training.training_stage_counts,
    profiles.scoring_outlier_screen,
    modelling.feature_vectors,
    scoring.unseen_category_report,
    scoring.fill_values_fit,
    scoring.fill_values_apply,
)
EXPECTED_ERRORS = {
    **{
        (query, kind): "covariance is undefined"
        for query in QUERIES_REQUIRING_VARIANCE
        for kind in DEGENERATE_TRANSFORMS
    },
    (modelling.least_squares_baseline, "empty"): "no rows to fit",
    (modelling.least_squares_baseline, "hollow"): "no rows to fit",
    (scoring.scoring_table_job, "empty"): "no completed flight",
}


@pytest.mark.side_by_side
@pytest.mark.parametrize("kind", ["shared", "awkward", *DEGENERATE_TRANSFORMS])
@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_matches_reference_sql_or_raises_expected_error(spark, data_dirs, query, kind):
    if (query, kind) in EXPECTED_ERRORS:
        with pytest.raises(JobError, match=EXPECTED_ERRORS[query, kind]):
            query(spark, data_dirs[kind])
    else:
        assert_matches_sql(
            query(spark, data_dirs[kind]), REFERENCE_SQL[query], data_dirs[kind]
        )


@pytest.mark.parametrize("query", JOIN_QUERIES)
def test_matches_reference_sql_without_broadcast_joins(
    spark, awkward_dir, without_broadcast, query
):
    assert_matches_sql(query(spark, awkward_dir), REFERENCE_SQL[query], awkward_dir)
