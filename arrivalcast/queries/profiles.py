"""Statistical profiles of the raw tables, before any cleaning."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrivalcast.jobs.exploration import missing_delays_by_diversion
from arrivalcast.operators import moments, profiling, quantiles
from arrivalcast.operators.collinearity import check_linear_dependence
from arrivalcast.operators.outliers import OutlierModel
from arrivalcast.plans.flights import completed, with_schedule_features
from arrivalcast.schema import CODE_COLUMNS, FLIGHT_KEY, LABEL, ROUTE
from arrivalcast.sources.tables import load_table, load_tables, create_stats_table

TABLES = ("flights", "new_flights", "planes", "airports", "carriers")
CALENDAR = ("Year", "Month", "DayofMonth", "DayOfWeek")
MEASURES = ("Distance", "CRSElapsedTime", "DepDelay", "TaxiOut", "ArrDelay", "DepHour")
CATEGORIES = (*CALENDAR, "IsWeekend", "DepHour", *CODE_COLUMNS)
CATEGORIES_AND_IDENTIFIERS = (
    *CALENDAR,
    "UniqueCarrier",
    "FlightNum",
    "TailNum",
    *ROUTE,
)

# Flight duration components and related measures, some of which are sums of others.
DURATIONS = (
    "Distance",
    "CRSElapsedTime",
    "DepDelay",
    "TaxiOut",
    "AirTime",
    "TaxiIn",
    "ActualElapsedTime",
    "ArrDelay",
)

# Outlier detection features that are available before a new flight's arrival delay is known.
SCREENED_INPUTS = ("Distance", "DepDelay", "TaxiOut", "DepHour")


def table_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and null count of each column in the flight and lookup tables."""
    tables = zip(TABLES, load_tables(spark, data_dir, *TABLES))
    profiles = (
        profiling.null_profile(table).select(F.lit(name).alias("table_name"), "*")
        for name, table in tables
    )
    return reduce(DataFrame.union, profiles)


def missing_target_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing arrival delays by diversion status, excluding cancelled flights."""
    missing_counts = missing_delays_by_diversion(load_table(spark, data_dir, "flights"))
    return missing_counts.withColumnRenamed("row_count", "flight_count")


def numeric_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation, skewness and kurtosis of each numeric measure for completed flights."""
    return moments.profile_moments(_load_completed_flights(spark, data_dir), MEASURES)


def numeric_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum, maximum, quartiles and tail percentiles of each numeric measure."""
    return quantiles.summarize_percentiles(
        _load_completed_flights(spark, data_dir), MEASURES
    )


def boxplot_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for each numeric measure over all completed flights."""
    return quantiles.box_statistics(_load_completed_flights(spark, data_dir), MEASURES)


def category_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of categorical and identifier columns to find those too large to encode."""
    return profiling.profile_cardinality(
        load_table(spark, data_dir, "flights"), CATEGORIES_AND_IDENTIFIERS
    )


def level_mean_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean arrival delay for each category level with more than ``MIN_SUPPORT`` flights."""
    means = profiling.compute_level_means(
        _load_labelled_flights(spark, data_dir), CATEGORIES, LABEL
    )
    return means.filter(f"row_count > {profiling.MIN_SUPPORT}").toDF(
        "feature", "level", "flight_count", "mean_delay"
    )


def category_discrimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much the mean arrival delay varies across the levels of each categorical feature."""
    return profiling.category_strength(
        _load_labelled_flights(spark, data_dir), CATEGORIES, LABEL
    ).drop("cardinality", "null_count")


def scoring_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the drift in each numeric measure between the training years and the new flights."""
    return profiling.compute_numeric_drift(
        _load_completed_flights(spark, data_dir),
        _load_completed_flights(spark, data_dir, "new_flights"),
        MEASURES,
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation of each pair of numeric measures, using complete cases only."""
    complete_moments = moments.compute_complete_case_moments(
        _load_completed_flights(spark, data_dir), MEASURES
    )
    cells = [
        (x, y, complete_moments.count, r)
        for x, y, r in moments.iter_matrix_cells(MEASURES, complete_moments.correlation)
    ]
    return create_stats_table(
        spark,
        cells,
        "feature_x string, feature_y string, row_count bigint, correlation double",
    )


def covariance_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete-case covariances of the numeric measures and those reconstructed for outlier detection."""
    stats = moments.compute_column_stats(
        _load_completed_flights(spark, data_dir), MEASURES
    )
    cells = moments.iter_matrix_cells(
        MEASURES, stats.complete.covariance, stats.covariance
    )
    return create_stats_table(
        spark,
        cells,
        "feature_x string, feature_y string, covariance double, rebuilt_covariance double",
    )


def singular_covariance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag columns that are linear combinations of earlier ones and would make the covariance matrix singular."""
    results = check_linear_dependence(
        moments.compute_complete_case_moments(
            _load_completed_flights(spark, data_dir), DURATIONS
        )
    )
    return create_stats_table(
        spark, results, "feature string, unexplained_share double, dependent boolean"
    )


def scoring_outlier_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag new flights whose features are outliers relative to the training years."""
    model = OutlierModel.fit(
        _load_completed_flights(spark, data_dir), SCREENED_INPUTS, complete_only=True
    )
    return model.tag(
        _load_completed_flights(spark, data_dir, "new_flights").select(
            *FLIGHT_KEY, *SCREENED_INPUTS
        )
    )


def _load_completed_flights(
    spark: SparkSession, data_dir: str, table: str = "flights"
) -> DataFrame:
    return with_schedule_features(completed(load_table(spark, data_dir, table)))


def _load_labelled_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_completed_flights(spark, data_dir).filter(f"{LABEL} IS NOT NULL")
