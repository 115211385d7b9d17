"""Build the training table for the delay models.

Flights are scanned twice (once with column pruning, for route means) and shuffled once to deduplicate.
The deduplicated rows are then materialized, because the median age and the outlier statistics must be
computed before the final step can run.
"""

import logging
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from arrivalcast.errors import VerificationError
from arrivalcast.functions.sql import to_aliased_columns
from arrivalcast.jobs.ingest import stored_flights
from arrivalcast.operators.cleaning import sanitize
from arrivalcast.operators.imputation import fill_constants
from arrivalcast.operators.outliers import OutlierModel
from arrivalcast.operators.quantiles import compute_lower_median
from arrivalcast.plans import training
from arrivalcast.plans.flights import IS_COMPLETED
from arrivalcast.reporting import NullCountMetrics, Tally, format_count_with_percent
from arrivalcast.schema import (
    ENRICHED_COLUMNS,
    LABEL,
    MODEL_TABLE_COLUMNS,
    OUTLIER_MEASURES,
    ROUTE,
)
from arrivalcast.session import run_concurrently
from arrivalcast.sources.inputs import read_airports, read_planes
from arrivalcast.sources.scratch import temporary_folder
from arrivalcast.sources.stages import StageStore
from arrivalcast.sources.storage import Location
from arrivalcast.sources.tables import create_stats_table, write_table

log = logging.getLogger(__name__)

STAGES = ("completed", "enriched", "training")

_REQUIRED_TRAINING_COLUMNS = tuple(
    dict.fromkeys(MODEL_TABLE_COLUMNS + OUTLIER_MEASURES)
)


class StageReport(NamedTuple):
    """Summary of a finished stage: whether it was ``built`` or ``reused``, and control totals for its output."""

    stage: str
    action: str
    row_count: int
    arr_delay_sum: int


class _LookupCoverage(Tally):
    """Counts flights with missing lookup data before they are filtered out."""

    def __init__(self, joined_df: DataFrame):
        missing_exprs = {
            name: f"sum(if({condition}, {training.JOIN_MULTIPLICITY}, 0))"
            for name, condition in training.MISSING_LOOKUP_CONDITIONS.items()
        }
        super().__init__(
            joined_df, {"total": f"sum({training.JOIN_MULTIPLICITY})", **missing_exprs}
        )

    def report(self) -> None:
        counts = {name: count or 0 for name, count in self.result().items()}
        total = counts.pop("total")
        missing_summary = ", ".join(
            f"{name} {format_count_with_percent(count, total)}"
            for name, count in counts.items()
        )
        log.info(
            "%s rows after the lookups; lacking data: %s", f"{total:,}", missing_summary
        )


def save_completed(flights: DataFrame, output_path: str) -> DataFrame:
    """Save completed flights with the features known at take-off, and verify that all have a scheduled duration."""
    saved_df, null_counts = _save_with_null_counts(
        training.prepare_completed_flights(flights), output_path, "completed flights"
    )
    if null_counts["CRSElapsedTime"]:
        raise VerificationError(
            f"{null_counts['CRSElapsedTime']:,} flights still lack a scheduled duration"
        )
    return saved_df


def save_enriched(
    completed_df: DataFrame, planes: DataFrame, airports: DataFrame, output_path: str
) -> DataFrame:
    """Save the completed flights that have aircraft and airport data, with the derived features."""
    coverage = _LookupCoverage(training.attach_lookups(completed_df, planes, airports))
    saved_df, _ = _save_with_null_counts(
        training.build_enriched_table(coverage.rows), output_path, "enriched flights"
    )
    coverage.report()
    return saved_df


def refine(
    enriched_df: DataFrame, folder: str, columns: Sequence[str] = ENRICHED_COLUMNS
) -> DataFrame:
    """Clean and deduplicate the enriched flights, write ``columns`` to ``folder``, and impute missing ages."""
    return _save_and_impute_ages(
        training.clean_and_deduplicate(enriched_df), folder, columns
    )


def refine_flights(
    flights: DataFrame,
    planes: DataFrame,
    airports: DataFrame,
    folder: str,
    columns: Sequence[str] = ENRICHED_COLUMNS,
) -> DataFrame:
    """Enrich and refine raw flights without persisting the intermediate stages; see ``refine``."""
    enrichment = training.CompactEnrichment(
        training.prepare_completed_flights(flights), planes, airports
    )
    coverage = _LookupCoverage(enrichment.attached)
    cleaned_df = training.clean_and_deduplicate(
        enrichment.matched(coverage.rows).drop("copies")
    )
    refined_df = _save_and_impute_ages(enrichment.expand(cleaned_df), folder, columns)
    coverage.report()
    return refined_df


def _save_and_impute_ages(
    cleaned_df: DataFrame, folder: str, columns: Sequence[str]
) -> DataFrame:
    """Save the rows, then impute missing ages with the median, which is robust to outliers from malformed years."""
    null_metrics = NullCountMetrics(cleaned_df)
    saved_df = write_table(null_metrics.rows.selectExpr(*columns), folder)
    total, null_counts = null_metrics.counts()
    _log_null_counts("cleaned flights", total, null_counts)
    median = compute_lower_median(saved_df, "PlaneAge")
    if median is not None:
        null_counts["PlaneAge"] = 0
    _log_null_counts(f"after filling in the median age, {median}", total, null_counts)
    return fill_constants(saved_df, {"PlaneAge": median})


def fit_outlier_model(refined_df: DataFrame) -> OutlierModel:
    """Fit a Mahalanobis outlier model on the refined flights. Raises if the covariance matrix is singular."""
    model = OutlierModel.fit(refined_df, OUTLIER_MEASURES)
    log.info(
        "outliers lie beyond a squared Mahalanobis distance of %s", model.threshold
    )
    return model


def save_training_table(refined_df: DataFrame, output_path: str) -> DataFrame:
    """Save the predictors and label of the refined flights, excluding incomplete rows and outliers."""
    inliers = fit_outlier_model(refined_df).inliers(refined_df)
    return _save_with_null_counts(
        training.select_model_columns(inliers), output_path, "training table"
    )[0]


def build_training_table(
    flights: DataFrame, planes: DataFrame, airports: DataFrame, output_path: str
) -> DataFrame:
    """Build the training table at ``output_path``, overwriting existing output, and return the saved table."""
    with temporary_folder(flights.sparkSession) as folder:
        return save_training_table(
            refine_flights(
                flights, planes, airports, folder, _REQUIRED_TRAINING_COLUMNS
            ),
            output_path,
        )


def build_from_files(
    spark: SparkSession,
    flight_paths: Sequence[str],
    planes_path: str,
    airports_path: str,
    output_path: str,
) -> DataFrame:
    """Build the training table from paths to CSV files or Parquet tables."""
    planes = read_planes(spark, planes_path)
    airports = read_airports(spark, airports_path)
    with stored_flights(spark, flight_paths) as flights:
        return build_training_table(flights, planes, airports, output_path)


def build_in_stages(
    store: StageStore, flight_paths: Sequence[str], planes_path: str, airports_path: str
) -> Iterator[StageReport]:
    """Build the training table in checkpointed stages, resuming from the last finished stage.

    Stages run lazily as the reports are consumed, and an input is read only if a stage needs it.
    A stage is rebuilt if its input paths or their file listings have changed since it was saved.
    """
    spark = store.spark

    def build_completed(output_path: str) -> DataFrame:
        with stored_flights(spark, flight_paths) as flights:
            return save_completed(flights, output_path)

    def build_enriched(output_path: str) -> DataFrame:
        planes = read_planes(spark, planes_path)
        airports = read_airports(spark, airports_path)
        return save_enriched(store.read("completed"), planes, airports, output_path)

    def build_training(output_path: str) -> DataFrame:
        with temporary_folder(spark) as folder:
            return save_training_table(
                refine(store.read("enriched"), folder, _REQUIRED_TRAINING_COLUMNS),
                output_path,
            )

    def report_stage(stage: str, action: str) -> StageReport:
        totals = (
            store.read(stage)
            .selectExpr("count(*)", f"coalesce(sum(bigint({LABEL})), 0)")
            .first()
        )
        log.info("%s the %s stage: %s rows", action, stage, f"{totals[0]:,}")
        return StageReport(stage, action, *totals)

    digests = {
        path: Location(spark, path).listing_digest()
        for path in (*flight_paths, planes_path, airports_path)
    }
    stage_inputs = [{path: digests[path] for path in flight_paths}, digests, digests]
    if store.is_finished(STAGES[0], stage_inputs[0]):
        # The flight files may have been deleted, so use the digests recorded by the stage built from them.
        digests |= store.receipt(STAGES[0])["inputs"]
    finished = list(map(store.is_finished, STAGES, stage_inputs))
    for step, (stage, build) in enumerate(
        zip(STAGES, (build_completed, build_enriched, build_training))
    ):
        if finished[step]:
            yield report_stage(stage, "reused")
        elif not any(finished[step:]):
            store.finish(stage, build(store.path(stage)), inputs=stage_inputs[step])
            yield report_stage(stage, "built")


def count_rows_by_stage(
    flights: DataFrame, planes: DataFrame, airports: DataFrame
) -> DataFrame:
    """Return the exact ``row_count`` and ``row_change`` for each stage, at roughly the cost of one build."""
    spark = flights.sparkSession
    pre_join_counts, post_join_counts = run_concurrently(
        spark,
        [
            lambda: _count_pre_join_stages(flights),
            lambda: _count_post_join_stages(flights, planes, airports),
        ],
    )
    records, previous_count = [], None
    for step, (stage, count) in enumerate(
        (pre_join_counts | post_join_counts).items(), 1
    ):
        count = count or 0
        records.append(
            (
                step,
                stage,
                count,
                None if previous_count is None else count - previous_count,
            )
        )
        previous_count = count
    return create_stats_table(
        spark, records, "step int, stage string, row_count bigint, row_change bigint"
    )


def _count_pre_join_stages(flights: DataFrame) -> dict[str, int | None]:
    route_exprs = {
        "raw": "count(*)",
        "completed": f"count_if({IS_COMPLETED})",
        "timed": f"count_if({IS_COMPLETED} AND CRSElapsedTime IS NOT NULL)",
    }
    total_exprs = {
        "raw": "sum(raw)",
        "completed": "sum(completed)",
        "duration_filled": "sum(if(timed > 0, completed, 0))",
    }
    return (
        flights.groupBy(*ROUTE)
        .agg(*to_aliased_columns(route_exprs))
        .agg(*to_aliased_columns(total_exprs))
        .first()
        .asDict()
    )


def _count_post_join_stages(
    flights: DataFrame, planes: DataFrame, airports: DataFrame
) -> dict[str, int | None]:
    """Count all post-join stages from one table, where rows are flagged instead of dropped and keep duplicate counts."""
    enrichment = training.CompactEnrichment(
        training.prepare_completed_flights(flights), planes, airports
    )
    enriched_df = sanitize(enrichment.matched(enrichment.attached))
    deduplicated_df = enriched_df.groupBy(*enriched_df.drop("copies").columns).agg(
        *to_aliased_columns({"copies": "sum(copies)"})
    )
    columns = *OUTLIER_MEASURES, "copies", f"{training.IS_VALID} AS plausible"
    total_exprs = {
        "enriched": "sum(copies)",
        "deduplicated": "count(*)",
        "refined": "count_if(plausible)",
        "complete": "count_if(plausible AND is_outlier IS NOT NULL)",
        "training": "count_if(plausible AND NOT is_outlier)",
    }
    with temporary_folder(flights.sparkSession) as folder:
        saved_df = write_table(
            enrichment.expand(deduplicated_df, "copies").selectExpr(*columns), folder
        )
        imputed_df = fill_constants(
            saved_df,
            {
                "PlaneAge": compute_lower_median(
                    saved_df.filter("plausible"), "PlaneAge"
                )
            },
        )
        return (
            fit_outlier_model(imputed_df.filter("plausible"))
            .tag(imputed_df)
            .agg(*to_aliased_columns(total_exprs))
            .first()
            .asDict()
        )


def _save_with_null_counts(
    df: DataFrame, output_path: str, description: str
) -> tuple[DataFrame, dict[str, int]]:
    null_metrics = NullCountMetrics(df)
    saved_df = write_table(null_metrics.rows, output_path)
    total, null_counts = null_metrics.counts()
    _log_null_counts(description, total, null_counts)
    return saved_df, null_counts


def _log_null_counts(description: str, total: int, null_counts: dict[str, int]) -> None:
    null_summary = ", ".join(
        f"{column} {count:,}" for column, count in null_counts.items() if count
    )
    log.info(
        "%s: %s rows; nulls: %s",
        description,
        f"{total:,}",
        f"{null_summary}, none elsewhere" if null_summary else "none",
    )
