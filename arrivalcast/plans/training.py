"""Transformations from raw flights to the training table, in the order they are applied."""

from pyspark.sql import DataFrame

from arrivalcast.functions.sql import all_not_null, with_columns
from arrivalcast.operators.cleaning import sanitize
from arrivalcast.operators.imputation import fill_from_group_mean
from arrivalcast.operators.joins import join_lookups
from arrivalcast.operators.validation import conform_to_schema
from arrivalcast.plans.flights import select_known_at_takeoff, with_schedule_features
from arrivalcast.plans.lookups import (
    LOOKUP_NAMES,
    AirportSurrogateKeys,
    build_airport_lookup,
    counted,
    get_match_count_column,
    one_by_one,
    build_plane_lookup,
    with_plane_age,
)
from arrivalcast.schema import (
    ENRICHED_COLUMNS,
    LABEL,
    PREDICTORS,
    ROUTE,
    STORED_FLIGHT_TYPES,
)

_MATCH_COUNT_COLUMNS = {
    LOOKUP_NAMES[key]: get_match_count_column(key) for key in ("TailNum", *ROUTE)
}

# SQL expressions for use after the lookup joins: the number of match combinations a row represents,
# and the condition under which each lookup is unmatched.
JOIN_MULTIPLICITY = " * ".join(
    f"coalesce({column}, 1)" for column in _MATCH_COUNT_COLUMNS.values()
)
MISSING_LOOKUP_CONDITIONS = {
    name: f"{column} IS NULL" for name, column in _MATCH_COUNT_COLUMNS.items()
} | {"any": f"NOT ({all_not_null(_MATCH_COUNT_COLUMNS.values())})"}

# A null age is allowed and imputed later; a negative age indicates a bad record in the planes table.
HAS_VALID_AGE = "(PlaneAge IS NULL OR PlaneAge >= 0)"
IS_VALID = f"{LABEL} IS NOT NULL AND {HAS_VALID_AGE}"


def prepare_completed_flights(flights: DataFrame) -> DataFrame:
    """Return completed flights as known at take-off, imputing missing scheduled durations with the route mean.

    The duration cannot be derived from the scheduled times, because they are local to different time zones.
    """
    takeoff_df = select_known_at_takeoff(
        conform_to_schema(flights, STORED_FLIGHT_TYPES, "the flights table")
    )
    return fill_from_group_mean(takeoff_df, "CRSElapsedTime", ROUTE)


def attach_lookups(
    completed: DataFrame, planes: DataFrame, airports: DataFrame
) -> DataFrame:
    """Left join the plane lookup and both airport lookups on exact keys, keeping unmatched flights."""
    lookups = [
        build_plane_lookup(planes),
        *(build_airport_lookup(airports, role) for role in ROUTE),
    ]
    return join_lookups(completed.drop("FlightNum"), list(map(one_by_one, lookups)))


def build_enriched_table(joined_df: DataFrame) -> DataFrame:
    """Keep the flights that matched all three lookups and add the derived features."""
    return with_schedule_features(
        with_plane_age(joined_df.filter(f"NOT {MISSING_LOOKUP_CONDITIONS['any']}"))
    ).selectExpr(*ENRICHED_COLUMNS)


def clean_and_deduplicate(enriched_df: DataFrame) -> DataFrame:
    """Sanitise string columns, deduplicate, lower-case the manufacturer and drop invalid rows."""
    distinct_df = sanitize(enriched_df).distinct()
    return with_columns(
        distinct_df, {"PlaneManufacturer": "lower(PlaneManufacturer)"}
    ).filter(IS_VALID)


class CompactEnrichment:
    """A compact form of the enriched flights that is cheap to deduplicate, for jobs that do not write them out.

    Deduplication is the only step that shuffles every flight. To shrink that shuffle, airports are replaced by
    surrogate keys, derived columns are deferred, and duplicate lookup rows are counted instead of fanning out.
    """

    def __init__(self, completed: DataFrame, planes: DataFrame, airports: DataFrame):
        self._places = AirportSurrogateKeys(airports)
        lookups = [
            counted(build_plane_lookup(planes), "BuildYear", "PlaneManufacturer"),
            *map(self._places.lookup, ROUTE),
        ]
        self.attached = join_lookups(completed, lookups).drop(
            "FlightNum", "TailNum", *ROUTE
        )

    @staticmethod
    def matched(joined_df: DataFrame) -> DataFrame:
        """Keep rows that matched all three lookups and add ``copies``, the number of enriched rows each represents."""
        matched_df = with_plane_age(
            joined_df.filter(f"NOT {MISSING_LOOKUP_CONDITIONS['any']}")
        )
        return matched_df.selectExpr("*", f"{JOIN_MULTIPLICITY} AS copies").drop(
            *_MATCH_COUNT_COLUMNS.values()
        )

    def expand(self, compact_df: DataFrame, *keep: str) -> DataFrame:
        """Expand compact rows to the enriched table's columns, followed by the ``keep`` columns."""
        return with_schedule_features(self._places.describe(compact_df)).selectExpr(
            *ENRICHED_COLUMNS, *keep
        )


def select_model_columns(df: DataFrame) -> DataFrame:
    """Select the predictors and the label, casting the label to double."""
    return df.selectExpr(*PREDICTORS, f"double({LABEL}) AS {LABEL}")
