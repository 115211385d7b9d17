"""DuckDB SQL for individual preprocessing steps."""

from arrivalcast.queries.common_sql import (
    IS_COMPLETED,
    DEP_HOUR,
    FLIGHT_KEY,
    IS_WEEKEND,
    completed_flights_sql,
    union_over_columns,
    is_complete_sql,
)
from arrivalcast.schema import CODE_COLUMNS, FLIGHT_COLUMNS, RECORD_INPUTS

FIRST_FLIGHTS = f"""
SELECT row_number() OVER (ORDER BY {", ".join(f"{c} NULLS LAST" for c in FLIGHT_COLUMNS)})::INT AS position, *
FROM flights QUALIFY position <= 5"""

ROUTE_SCHEDULE = f"""
SELECT {FLIGHT_KEY}, Origin, Dest, CRSDepTime, CRSArrTime, CRSElapsedTime
FROM flights WHERE {IS_COMPLETED} AND Origin = 'Q1H' AND Dest = 'A4N'"""

DISTINCT_FLIGHTS = "SELECT *, count(*) AS copies FROM flights GROUP BY ALL"

_NON_IDENTIFIER_COLUMNS = """Year, Month, DayofMonth, DayOfWeek, DepTime, CRSDepTime, CRSArrTime, CRSElapsedTime,
           ArrDelay, DepDelay, Origin, Dest, Distance, TaxiOut"""
DUPLICATES_WITHOUT_IDENTIFIERS = f"""
SELECT UniqueCarrier, count(*) AS record_count, count(DISTINCT row({_NON_IDENTIFIER_COLUMNS}, FlightNum, TailNum)) AS distinct_with_ids,
       count(DISTINCT row({_NON_IDENTIFIER_COLUMNS})) AS distinct_without_ids, distinct_with_ids - distinct_without_ids AS merged_flights
FROM flights WHERE {IS_COMPLETED} GROUP BY UniqueCarrier"""

FLIGHTS_WITH_ROUTE_MEAN = f"""
SELECT {FLIGHT_KEY}, Origin, Dest, CRSElapsedTime,
       round(avg(CRSElapsedTime) OVER (PARTITION BY Origin, Dest))::INT AS route_mean
FROM flights WHERE {IS_COMPLETED}"""

FILLED_WITH_CONSTANTS = """
SELECT * REPLACE (
    coalesce(Month, 7) AS Month, coalesce(DayOfWeek, 4) AS DayOfWeek, coalesce(CRSDepTime, 1324) AS CRSDepTime,
    coalesce(CRSArrTime, 1491) AS CRSArrTime, coalesce(UniqueCarrier, 'WN') AS UniqueCarrier,
    coalesce(DepDelay, 9) AS DepDelay, coalesce(Origin, 'ATL') AS Origin, coalesce(Dest, 'ATL') AS Dest,
    coalesce(Distance, 690) AS Distance, coalesce(TaxiOut, 16) AS TaxiOut)
FROM new_flights"""

_TRIMMED = (
    "* REPLACE (" + ", ".join(f"trim({c}, ' ') AS {c}" for c in CODE_COLUMNS) + ")"
)

SCHEDULE_FEATURES = f"""
SELECT {FLIGHT_KEY}, Origin, Dest, DayOfWeek, CRSDepTime, {DEP_HOUR} AS DepHour, {IS_WEEKEND} AS IsWeekend
FROM (SELECT {_TRIMMED} FROM flights)"""


def z_score_sql(column: str, table: str) -> str:
    """Build a z-score expression using statistics from ``table``; it yields 0 if the column is constant there."""
    stddev_expr = f"(SELECT nullif(stddev_samp({column}), 0) FROM {table})"
    return (
        f"coalesce(({column} - (SELECT avg({column}) FROM {table})) / {stddev_expr}, 0)"
    )


STANDARDIZED_INPUTS = f"""
WITH past AS (SELECT * FROM {completed_flights_sql()} WHERE {is_complete_sql(RECORD_INPUTS)})
SELECT {FLIGHT_KEY}, {", ".join(f"{z_score_sql(c, 'past')} AS z_{c}" for c in RECORD_INPUTS)}
FROM {completed_flights_sql("new_flights")} WHERE {is_complete_sql(RECORD_INPUTS)}"""


def levels(columns: tuple[str, ...], table: str) -> str:
    """Build a subquery of non-null category levels with their per-column index and overall vector position."""
    counts_sql = union_over_columns(
        columns,
        f"SELECT '@' AS feature, @ AS level, count(*) AS row_count FROM {table} GROUP BY @",
    )
    return f"""(
    SELECT feature, level,
           row_number() OVER (PARTITION BY feature ORDER BY row_count DESC, level)::INT - 1 AS level_index,
           row_count,
           row_number() OVER (ORDER BY list_position({list(columns)}, feature), row_count DESC, level)::INT - 1 AS place
    FROM ({counts_sql}) WHERE level IS NOT NULL)"""


def one_hot_positions_sql(columns: tuple[str, ...], offset: int = 0) -> str:
    """Build an expression that looks up a row's one-hot vector positions in the ``levels`` table."""
    position_exprs = (
        f"(SELECT place FROM levels WHERE feature = '{c}' AND level = trim({c}, ' '))"
        for c in columns
    )
    return f"[place + {offset} FOR place IN [{', '.join(position_exprs)}] IF place IS NOT NULL]"


_WITH_LEVELS = f"WITH past AS (SELECT {_TRIMMED} FROM flights WHERE {IS_COMPLETED}), levels AS {levels(CODE_COLUMNS, 'past')}"

LEVEL_INDEXES = f"""{_WITH_LEVELS}
SELECT feature, level, level_index, row_count FROM levels
UNION ALL {union_over_columns(CODE_COLUMNS, "SELECT '@', NULL, count(DISTINCT @)::INT, count(*) - count(@) FROM past")}"""

ONE_HOT_POSITIONS = f"""{_WITH_LEVELS}
SELECT {FLIGHT_KEY}, Origin, Dest, (SELECT count(*)::INT FROM levels) AS width, {one_hot_positions_sql(CODE_COLUMNS)} AS ones
FROM new_flights WHERE {IS_COMPLETED}"""

ROUTES_WITH_MISSING_DURATIONS = f"""
SELECT Origin, Dest, count(*) AS flight_count, count(*) FILTER (CRSElapsedTime IS NULL) AS missing_count,
       round(avg(CRSElapsedTime))::INT AS fill_minutes, stddev_samp(CRSElapsedTime) AS std_minutes
FROM flights WHERE {IS_COMPLETED} GROUP BY Origin, Dest HAVING missing_count > 0"""
