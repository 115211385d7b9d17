"""Exploratory data analysis for feature selection, with results as tables rather than plots."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType, StructField

from arrivalcast.functions.sql import to_aliased_columns, quoted, records, text
from arrivalcast.jobs.training_table import fit_outlier_model, refine_flights
from arrivalcast.operators.collinearity import prune_correlated
from arrivalcast.operators.moments import (
    compute_complete_case_moments,
    iter_matrix_cells,
    profile_moments,
)
from arrivalcast.operators.profiling import (
    category_strength,
    null_profile,
    count_nulls_by_cause,
)
from arrivalcast.operators.quantiles import box_statistics, summarize_percentiles
from arrivalcast.operators.ranking import most_frequent, preview
from arrivalcast.operators.reshape import summarize_each
from arrivalcast.plans.audits import lookup_coverage
from arrivalcast.schema import (
    CANDIDATE_CATEGORIES,
    FLIGHT_DATE,
    LABEL,
    OUTLIER_MEASURES,
)
from arrivalcast.session import run_concurrently
from arrivalcast.sources.scratch import temporary_folder
from arrivalcast.sources.tables import create_stats_table, write_table

# Maps each section title to a function returning a DataFrame whose first column identifies the row's subject.
Sections = Mapping[str, Callable[[], DataFrame]]

_MOMENTS = ["mean", "std", "skewness", "kurtosis"]
_OUTLIER_STATUS_FILTERS = {
    "inlier": "NOT is_outlier",
    "outlier": "is_outlier",
    "incomplete": "is_outlier IS NULL",
}


def numeric_report(
    rows: DataFrame, columns: Sequence[str] = OUTLIER_MEASURES
) -> DataFrame:
    """Return one ``value`` per ``feature`` and ``statistic``: four moments and all correlations (``corr:<column>``)."""
    moments = profile_moments(rows, columns).unpivot(
        "feature", _MOMENTS, "statistic", "value"
    )
    cells = iter_matrix_cells(
        columns, compute_complete_case_moments(rows, columns).correlation
    )
    correlations = [
        (feature, f"corr:{other_feature}", value)
        for feature, other_feature, value in cells
    ]
    return moments.union(
        create_stats_table(
            rows.sparkSession,
            correlations,
            "feature string, statistic string, value double",
        )
    )


def redundant_predictors(refined: DataFrame, limit: float = 0.9) -> DataFrame:
    """Report which numeric predictors to keep and which are highly correlated with an earlier one."""
    moments = compute_complete_case_moments(
        refined, [measure for measure in OUTLIER_MEASURES if measure != LABEL]
    )
    schema = "feature string, closest string, correlation double, kept boolean"
    return create_stats_table(
        refined.sparkSession, prune_correlated(moments, limit), schema
    )


def outlier_verdicts(tagged: DataFrame) -> DataFrame:
    """Summarize row counts and arrival delays for inliers, outliers and incomplete records."""

    def build_aggregations(status: str) -> dict[str, str]:
        filter_clause = f"FILTER (WHERE {_OUTLIER_STATUS_FILTERS[status]})"
        return {
            "row_count": f"count(*) {filter_clause}",
            "share": f"try_divide(count(*) {filter_clause}, count(*))",
            "mean_arr_delay": f"avg({LABEL}) {filter_clause}",
            "max_arr_delay": f"max({LABEL}) {filter_clause}",
        }

    return summarize_each(
        tagged, list(_OUTLIER_STATUS_FILTERS), build_aggregations, name="verdict"
    )


def outliers_by_cause(refined: DataFrame) -> DataFrame:
    """Group outliers by their most extreme ``measure``. Its range helps distinguish data errors from real delays."""
    model = fit_outlier_model(refined)
    outliers = model.with_most_extreme(model.tag(refined).filter("is_outlier <=> true"))
    aggregations = {
        "row_count": "count(*)",
        "min_value": "min(value)",
        "max_value": "max(value)",
        "mean_arr_delay": f"avg({LABEL})",
    }
    return outliers.groupBy("measure").agg(*to_aliased_columns(aggregations))


def age_before_and_after(tagged: DataFrame) -> DataFrame:
    """Compute percentiles, skewness and kurtosis of aircraft age ``before`` and ``after`` outlier removal."""
    ages = tagged.selectExpr(
        "PlaneAge AS before", "if(NOT is_outlier, PlaneAge, NULL) AS after"
    )
    moments = profile_moments(ages, ages.columns).select(
        "feature", "skewness", "kurtosis"
    )
    summary = summarize_percentiles(ages, ages.columns).join(moments, "feature")
    return summary.withColumnsRenamed(
        {"feature": "stage", "min_value": "min_age", "max_value": "max_age"}
    )


def missing_delays_by_diversion(flights: DataFrame) -> DataFrame:
    """Report whether diversions account for the null arrival delays of non-cancelled flights."""
    return count_nulls_by_cause(flights.filter("Cancelled = 0"), LABEL, "Diverted")


def explore(
    flights: DataFrame,
    planes: DataFrame,
    airports: DataFrame,
    carriers: DataFrame,
    output_path: str,
) -> DataFrame:
    """Run the full analysis and save it as one long-format table.

    Each row holds one ``statistic`` for one ``subject`` in a ``section``, with numbers in ``value`` and
    other types in ``text``. The flights are refined once, concurrently with profiling the raw tables.
    """
    spark = flights.sparkSession
    with temporary_folder(spark) as temp_dir:

        def profile_raw() -> DataFrame:
            return _run_sections(
                spark,
                _raw_sections(flights, planes, airports, carriers),
                f"{temp_dir}/raw",
            )

        def profile_refined() -> DataFrame:
            refined = refine_flights(flights, planes, airports, f"{temp_dir}/flights")
            return _run_sections(
                spark, _refined_sections(refined), f"{temp_dir}/refined"
            )

        raw_stats, refined_stats = run_concurrently(
            spark, [profile_raw, profile_refined]
        )
        return write_table(
            raw_stats.union(refined_stats).hint("rebalance"), output_path
        )


def _raw_sections(
    flights: DataFrame, planes: DataFrame, airports: DataFrame, carriers: DataFrame
) -> Sections:
    lookups = {"planes": planes, "airports": airports, "carriers": carriers}
    return {
        "columns of flights": partial(null_profile, flights),
        "preview of flights": partial(preview, flights, leading=len(FLIGHT_DATE)),
        **{
            f"columns of {name}": partial(null_profile, df)
            for name, df in lookups.items()
        },
        **{f"preview of {name}": partial(preview, df) for name, df in lookups.items()},
        "missing delays by diversion": partial(missing_delays_by_diversion, flights),
        "lookup coverage": partial(lookup_coverage, flights, planes, airports),
    }


def _refined_sections(refined: DataFrame) -> Sections:
    model = fit_outlier_model(refined)
    tagged = model.tag(refined)
    inliers = model.inliers(refined)
    return {
        "columns of refined flights": partial(null_profile, refined),
        "moments and correlations": partial(numeric_report, refined),
        "redundant predictors": partial(redundant_predictors, refined),
        "outliers": partial(outlier_verdicts, tagged),
        "age distribution": partial(age_before_and_after, tagged),
        "age box plot": partial(box_statistics, inliers, ["PlaneAge"]),
        "frequent ages": partial(most_frequent, inliers, "PlaneAge"),
        "category strength": partial(
            category_strength, inliers, CANDIDATE_CATEGORIES, LABEL
        ),
    }


def _run_sections(
    spark: SparkSession, sections: Sections, output_dir: str
) -> DataFrame:
    """Run sections as separate jobs and union the results. A single query would be replanned after every stage."""

    def write_section(index: int, title: str) -> DataFrame:
        return write_table(
            _to_long_format(title, sections[title]()), f"{output_dir}/{index}"
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, [partial(write_section, *section) for section in enumerate(sections)]
        ),
    )


def _to_long_format(title: str, df: DataFrame) -> DataFrame:
    subject_field, *stat_fields = df.schema
    key_exprs = (
        f"{text(title)} AS section",
        f"string({quoted(subject_field.name)}) AS subject",
    )
    if "statistic" in df.columns:
        return df.selectExpr(*key_exprs, "statistic", "value", "string(NULL) AS text")
    return df.selectExpr(*key_exprs, records(map(_statistic_fields, stat_fields)))


def _statistic_fields(field: StructField) -> dict[str, str]:
    column = quoted(field.name)
    numeric_expr, text_expr = (
        (column, "NULL")
        if isinstance(field.dataType, NumericType)
        else ("NULL", column)
    )
    return {
        "statistic": text(field.name),
        "value": f"double({numeric_expr})",
        "text": f"string({text_expr})",
    }
