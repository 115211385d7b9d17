"""Row-level filters and derived features for flight records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrivalcast.functions.schedule import hour_of, weekend_flag
from arrivalcast.functions.sql import with_columns
from arrivalcast.operators.validation import drop_and_verify_columns
from arrivalcast.schema import POST_LANDING_COLUMNS

# A flight with a null status is not considered completed.
IS_COMPLETED = "Cancelled = 0 AND Diverted = 0"


def completed(flights: DataFrame) -> DataFrame:
    """Return the flights that were neither cancelled nor diverted."""
    return flights.filter(IS_COMPLETED)


def select_known_at_takeoff(flights: DataFrame) -> DataFrame:
    """Return completed flights without the status and post-landing columns."""
    return drop_and_verify_columns(
        completed(flights), (*POST_LANDING_COLUMNS, "Cancelled", "CancellationCode")
    )


def filter_by_route(flights: DataFrame, origin: str, dest: str) -> DataFrame:
    """Return the flights from ``origin`` to ``dest``, matching both airport codes exactly."""
    return flights.filter((F.col("Origin") == origin) & (F.col("Dest") == dest))


def with_schedule_features(flights: DataFrame) -> DataFrame:
    """Add the scheduled departure hour and the weekend flag."""
    return with_columns(
        flights,
        {"DepHour": hour_of("CRSDepTime"), "IsWeekend": weekend_flag("DayOfWeek")},
    )
