"""Transformations from new flights to model inputs, for both batch and streaming DataFrames.

Unlike training, scoring keeps flights with unmatched aircraft or missing values, and does not remove outliers.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from arrivalcast.functions.sql import text, with_columns
from arrivalcast.functions.text import NULL_PLACEHOLDER, null_if_any
from arrivalcast.operators.cleaning import trim_columns
from arrivalcast.operators.imputation import FillValues, fill_constants
from arrivalcast.operators.joins import Lookup
from arrivalcast.operators.validation import conform_to_schema
from arrivalcast.plans.flights import select_known_at_takeoff, with_schedule_features
from arrivalcast.plans.lookups import with_normalized_plane_lookup
from arrivalcast.plans.training import HAS_VALID_AGE, IS_VALID
from arrivalcast.schema import (
    CATEGORICAL_INPUTS,
    CODE_COLUMNS,
    MODEL_TABLE_COLUMNS,
    PREDICTORS,
    STORED_FLIGHT_TYPES,
)

# Typical predictor values in the training years, used to impute missing values.
TYPICAL_VALUES = {
    "Month": 7,
    "DayOfWeek": 4,
    "DepHour": 13,
    "UniqueCarrier": "WN",
    "Origin": "ATL",
    "Dest": "ATL",
    "PlaneManufacturer": "boeing",
    "DepDelay": 9,
    "TaxiOut": 16,
    "Distance": 690,
    "PlaneAge": 10,
    "CRSDepTime": 1324,
    "CRSArrTime": 1491,
}

# Impute a missing aircraft age with the median rather than the mean, to match training.
DEFAULT_FILL_VALUES = TYPICAL_VALUES | {"PlaneAge": 7}

# Imputation strategy per predictor, for learning fill values from a training table instead.
FILL_STRATEGIES = (
    dict.fromkeys(PREDICTORS, "mean")
    | dict.fromkeys(CATEGORICAL_INPUTS, "mode")
    | {"PlaneAge": "median"}
)


def validate_flights(flights: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the ``keep`` columns and the flight schema's columns, or raise ``SchemaError`` listing every mismatch."""
    return conform_to_schema(
        flights, STORED_FLIGHT_TYPES, "the table of flights to score", keep
    )


def select_records_to_score(flights: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return completed flights with the ``keep`` columns, flight-level predictors, label and plane lookup inputs."""
    takeoff_df = with_schedule_features(
        trim_columns(
            select_known_at_takeoff(validate_flights(flights, keep)), CODE_COLUMNS
        )
    )
    return takeoff_df.selectExpr(
        *keep,
        "Year",
        "TailNum",
        *(name for name in MODEL_TABLE_COLUMNS if name in takeoff_df.columns),
    )


def with_plane_features(
    flights: DataFrame, planes: DataFrame | Lookup, keep: Sequence[str] = ()
) -> DataFrame:
    """Join the plane lookup and select the ``keep`` columns, three flags, all predictors and the label.

    The flags are ``matched`` (the aircraft was found), ``possible`` (its age is null or non-negative)
    and ``scorable`` (``possible``, and the label is not null).
    """
    flag_exprs = "matched", f"{HAS_VALID_AGE} AS possible", f"{IS_VALID} AS scorable"
    return with_normalized_plane_lookup(flights, planes).selectExpr(
        *keep, *flag_exprs, *MODEL_TABLE_COLUMNS
    )


def fill_defaults(df: DataFrame) -> DataFrame:
    """Fill missing predictor values with the fixed defaults."""
    return fill_constants(df, DEFAULT_FILL_VALUES)


def build_flagged_inputs(
    flights: DataFrame,
    planes: DataFrame,
    *,
    keep: Sequence[str] = (),
    learned: FillValues | None = None,
) -> DataFrame:
    """Return all completed flights with the ``with_plane_features`` columns and missing predictors imputed.

    Uses the fixed defaults unless ``learned`` fill values are given, in which case empty and
    placeholder categories are also treated as missing.
    """
    records_df = select_records_to_score(flights, keep)
    if learned is None:
        return fill_defaults(with_plane_features(records_df, planes, keep))
    # Replace the placeholder with an empty string, not null, so the aircraft still matches and provides its age.
    planes = with_columns(
        planes,
        {
            "manufacturer": f"if(trim(manufacturer) = {text(NULL_PLACEHOLDER)}, '', manufacturer)"
        },
    )
    nullify_exprs = {
        column: null_if_any(column, ("", NULL_PLACEHOLDER))
        for column in CATEGORICAL_INPUTS
    }
    return fill_constants(
        with_columns(with_plane_features(records_df, planes, keep), nullify_exprs),
        learned,
    )


def accepted(flagged_df: DataFrame, *, labelled_only: bool = True) -> DataFrame:
    """Filter the output of ``build_flagged_inputs`` to valid model inputs and drop the flag columns.

    Flights without an arrival delay cannot be evaluated; they are kept only if ``labelled_only`` is False.
    """
    return flagged_df.filter("scorable" if labelled_only else "possible").drop(
        "matched", "possible", "scorable"
    )


def build_scoring_table(
    flights: DataFrame,
    planes: DataFrame,
    *,
    keep: Sequence[str] = (),
    learned: FillValues | None = None,
) -> DataFrame:
    """Build the table of flights on which a model can be run and evaluated."""
    return accepted(build_flagged_inputs(flights, planes, keep=keep, learned=learned))
