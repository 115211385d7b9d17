"""Individual preprocessing steps for raw flights: filtering, imputation, encoding and splitting."""

from pyspark.sql import DataFrame, SparkSession

from arrivalcast.jobs.model_training import NUM_FOLDS, SPLIT_FRACTIONS
from arrivalcast.models.encoding import fit_scales
from arrivalcast.operators import sampling
from arrivalcast.operators.categories import build_level_indexes, with_one_hot_positions
from arrivalcast.operators.cleaning import trim_columns
from arrivalcast.operators.imputation import fill_constants, with_group_mean
from arrivalcast.operators.joins import deduplicate_with_counts
from arrivalcast.operators.moments import is_complete_expr
from arrivalcast.operators.ranking import preview
from arrivalcast.plans.audits import (
    count_duplicates_without_identifiers,
    find_routes_with_missing_durations,
)
from arrivalcast.plans.flights import completed, filter_by_route, with_schedule_features
from arrivalcast.plans.scoring import TYPICAL_VALUES
from arrivalcast.schema import (
    CODE_COLUMNS,
    FLIGHT_DATE,
    FLIGHT_KEY,
    RECORD_INPUTS,
    ROUTE,
)
from arrivalcast.sources.tables import load_table, load_tables


def flight_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five flight records, sorted so the preview is deterministic."""
    return preview(load_table(spark, data_dir, "flights"), leading=len(FLIGHT_DATE))


def route_slice(
    spark: SparkSession, data_dir: str, origin: str = "Q1H", dest: str = "A4N"
) -> DataFrame:
    """Return the schedule of all completed flights on the given route."""
    flights = filter_by_route(
        completed(load_table(spark, data_dir, "flights")), origin, dest
    )
    return flights.select(
        *FLIGHT_KEY, *ROUTE, "CRSDepTime", "CRSArrTime", "CRSElapsedTime"
    )


def distinct_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate flight records and add each record's occurrence count as ``copies``."""
    return deduplicate_with_counts(load_table(spark, data_dir, "flights"))


def dedupe_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct flights lost by deduplicating after the identifier columns are dropped."""
    return count_duplicates_without_identifiers(load_table(spark, data_dir, "flights"))


def route_mean_elapsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the route's mean scheduled duration to each completed flight."""
    flights = completed(load_table(spark, data_dir, "flights")).select(
        *FLIGHT_KEY, *ROUTE, "CRSElapsedTime"
    )
    return with_group_mean(flights, "CRSElapsedTime", ROUTE, "route_mean")


def duration_gap_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List routes with missing scheduled durations, showing what training imputes or drops."""
    return find_routes_with_missing_durations(load_table(spark, data_dir, "flights"))


def constant_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill nulls in the new flights with typical values, skipping feature columns that are absent."""
    return fill_constants(load_table(spark, data_dir, "new_flights"), TYPICAL_VALUES)


def schedule_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim the code columns and add the scheduled departure hour and a weekend flag to each flight."""
    flights = with_schedule_features(
        trim_columns(load_table(spark, data_dir, "flights"), CODE_COLUMNS)
    )
    return flights.select(
        *FLIGHT_KEY, *ROUTE, "DayOfWeek", "CRSDepTime", "DepHour", "IsWeekend"
    )


def standardize_numerics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the numeric features of new flights using the training means and standard deviations."""
    training_flights, new_flights = (
        with_schedule_features(completed(df))
        for df in load_tables(spark, data_dir, "flights", "new_flights")
    )
    scales = fit_scales(training_flights, RECORD_INPUTS)
    z_score_exprs = (
        f"{scale.of(column)} AS z_{column}" for column, scale in scales.items()
    )
    return new_flights.filter(is_complete_expr(new_flights, RECORD_INPUTS)).selectExpr(
        *FLIGHT_KEY, *z_score_exprs
    )


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index carriers, origins and destinations by frequency, reserving one index per column for unseen values."""
    return build_level_indexes(
        trim_columns(completed(load_table(spark, data_dir, "flights")), CODE_COLUMNS),
        CODE_COLUMNS,
    )


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the code columns of new flights as sparse vector positions, using the training levels."""
    new_flights = completed(load_table(spark, data_dir, "new_flights")).select(
        *FLIGHT_KEY, *ROUTE
    )
    return with_one_hot_positions(
        new_flights,
        category_index(spark, data_dir),
        {column: f"trim({column})" for column in CODE_COLUMNS},
    )


def training_sample(
    spark: SparkSession, data_dir: str, fraction: float = 0.2, seed: int = sampling.SEED
) -> DataFrame:
    """Return a reproducible random sample of flights for cheaper experiments."""
    return sampling.sample(load_table(spark, data_dir, "flights"), fraction, seed)


def train_test_split(
    spark: SparkSession, data_dir: str, seed: int = sampling.SEED
) -> DataFrame:
    """Assign each flight to the train or test set using a reproducible 80/20 split."""
    return sampling.with_split(
        load_table(spark, data_dir, "flights"), SPLIT_FRACTIONS, seed
    )


def fold_assignment(
    spark: SparkSession, data_dir: str, seed: int = sampling.SEED
) -> DataFrame:
    """Assign each flight to a cross-validation fold."""
    return sampling.with_fold(load_table(spark, data_dir, "flights"), NUM_FOLDS, seed)
