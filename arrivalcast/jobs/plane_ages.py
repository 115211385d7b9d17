"""Profile and impute aircraft ages for all completed flights, before any other cleaning."""

import logging

from pyspark.sql import DataFrame

from arrivalcast.operators.imputation import fill_constants
from arrivalcast.operators.joins import join_lookups, deduplicate_with_counts
from arrivalcast.operators.quantiles import compute_lower_median
from arrivalcast.operators.ranking import most_frequent
from arrivalcast.plans.flights import completed
from arrivalcast.plans.lookups import build_plane_lookup, with_plane_age
from arrivalcast.plans.training import HAS_VALID_AGE
from arrivalcast.reporting import Tally

log = logging.getLogger(__name__)


def get_most_frequent_ages(
    flights: DataFrame, planes: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the most frequent ages with their ``flight_count``, including null, negative and implausible ages."""
    ranked_df = most_frequent(
        _weighted_ages(flights, planes), "PlaneAge", top_n, weight="matches"
    )
    return ranked_df.withColumnRenamed("row_count", "flight_count")


def impute_median_age(flights: DataFrame, planes: DataFrame) -> DataFrame:
    """Drop flights with invalid ages and impute ``PlaneAge`` with the median, keeping the original in ``known_age``."""
    ages_df = _weighted_ages(flights, planes).filter(HAS_VALID_AGE)
    null_metrics = Tally(
        ages_df, {"unknown": "coalesce(sum(if(PlaneAge IS NULL, matches, 0)), 0)"}
    )
    median = compute_lower_median(null_metrics.rows, "PlaneAge", weight="matches")
    null_count = null_metrics.result()["unknown"]
    log.info(
        "median aircraft age: %s; null ages left: %d of %d",
        median,
        null_count if median is None else 0,
        null_count,
    )

    joined_df = with_plane_age(
        join_lookups(completed(flights), [build_plane_lookup(planes)], "inner")
    )
    valid_df = joined_df.filter(HAS_VALID_AGE).selectExpr("*", "PlaneAge AS known_age")
    return fill_constants(valid_df, {"PlaneAge": median})


def _weighted_ages(flights: DataFrame, planes: DataFrame) -> DataFrame:
    """Return ages weighted by their join ``matches``. Both sides are pre-aggregated to avoid skew on tail number."""
    flight_counts = deduplicate_with_counts(
        completed(flights).select("TailNum", "Year"), "flights"
    )
    plane_counts = deduplicate_with_counts(
        build_plane_lookup(planes).table.select("TailNum", "BuildYear"), "entries"
    )
    return with_plane_age(flight_counts.join(plane_counts, "TailNum")).selectExpr(
        "PlaneAge", "flights * entries AS matches"
    )
