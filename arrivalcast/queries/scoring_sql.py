"""DuckDB SQL that prepares new flights for scoring."""

from arrivalcast.queries.common_sql import (
    IS_COMPLETED,
    DEP_HOUR,
    PLANE_AGE,
    USABLE_PLANES,
    union_over_columns,
    lower_median_sql,
)
from arrivalcast.queries.training_sql import WITH_STAGES
from arrivalcast.schema import CATEGORICAL_INPUTS, PREDICTORS

_PREPARATION_CTES = f"""
looked_up AS (
    SELECT Month, DayOfWeek, {DEP_HOUR} AS DepHour, trim(UniqueCarrier, ' ') AS UniqueCarrier,
           trim(Origin, ' ') AS Origin, trim(Dest, ' ') AS Dest, trim(manufacturer, ' ') AS PlaneManufacturer,
           DepDelay, TaxiOut, Distance, {PLANE_AGE} AS PlaneAge, CRSDepTime, CRSArrTime, ArrDelay
    FROM new_flights LEFT JOIN {USABLE_PLANES} ON upper(trim(TailNum, ' ')) = upper(trim(plane_key, ' '))
    WHERE {IS_COMPLETED}),
scorable AS (SELECT * FROM looked_up WHERE ArrDelay IS NOT NULL AND coalesce(PlaneAge, 0) >= 0),
scoring AS (
    SELECT coalesce(Month, 7) AS Month, coalesce(DayOfWeek, 4) AS DayOfWeek, coalesce(DepHour, 13) AS DepHour,
           coalesce(UniqueCarrier, 'WN') AS UniqueCarrier, coalesce(Origin, 'ATL') AS Origin,
           coalesce(Dest, 'ATL') AS Dest, coalesce(lower(PlaneManufacturer), 'boeing') AS PlaneManufacturer,
           coalesce(DepDelay, 9) AS DepDelay, coalesce(TaxiOut, 16) AS TaxiOut, coalesce(Distance, 690) AS Distance,
           coalesce(PlaneAge, 7) AS PlaneAge, coalesce(CRSDepTime, 1324) AS CRSDepTime,
           coalesce(CRSArrTime, 1491) AS CRSArrTime, ArrDelay
    FROM scorable)"""

SCORING_TABLE = f"WITH {_PREPARATION_CTES} SELECT * FROM scoring"

STAGE_COUNTS = f"""WITH {_PREPARATION_CTES}
SELECT *, row_count > 0 AS ok FROM (
    SELECT 1 AS step, 'read' AS stage, count(*) AS row_count FROM new_flights
    UNION ALL SELECT 2, 'completed', count(*) FROM new_flights WHERE {IS_COMPLETED}
    UNION ALL SELECT 3, 'looked_up', count(*) FROM looked_up
    UNION ALL SELECT 4, 'scorable', count(*) FROM scorable)"""

_DEFAULTS = """{'Month': 7, 'DayOfWeek': 4, 'DepHour': 13, 'UniqueCarrier': 'WN', 'Origin': 'ATL', 'Dest': 'ATL',
    'PlaneManufacturer': 'boeing', 'DepDelay': 9, 'TaxiOut': 16, 'Distance': 690, 'PlaneAge': 7,
    'CRSDepTime': 1324, 'CRSArrTime': 1491}"""
_FILLED = f"""
SELECT '@' AS column_name, ({_DEFAULTS})['@']::VARCHAR AS default_value, count(*) AS row_count,
       count(*) FILTER (@ IS NULL) AS filled_count, avg((@ IS NULL)::INT) AS filled_share FROM scorable"""
FILLED_COUNTS = f"WITH {_PREPARATION_CTES} {union_over_columns(PREDICTORS, _FILLED)}"

_UNSEEN = """
SELECT '@' AS feature, @ AS level, count(*) AS row_count, count(*) / (SELECT count(*) FROM scoring) AS share
FROM scoring ANTI JOIN training USING (@) GROUP BY @"""
UNSEEN_LEVELS = f"{WITH_STAGES}, {_PREPARATION_CTES} {union_over_columns(CATEGORICAL_INPUTS, _UNSEEN)}"

_MEAN_FILLED_COLUMNS = [
    column for column in PREDICTORS if column not in (*CATEGORICAL_INPUTS, "PlaneAge")
]
_MODE = "(SELECT @ FROM training WHERE @ IS NOT NULL GROUP BY @ ORDER BY count(*) DESC, @ LIMIT 1)"
_WITH_FILLS = f"""{WITH_STAGES},
fills(column_name, strategy, int_value, text_value) AS MATERIALIZED (
    SELECT 'PlaneAge', 'median', {lower_median_sql("PlaneAge", "training")}, NULL::VARCHAR
    UNION ALL {union_over_columns(_MEAN_FILLED_COLUMNS, "SELECT '@', 'mean', round(avg(@))::INT, NULL FROM training")}
    UNION ALL {union_over_columns(CATEGORICAL_INPUTS, f"SELECT '@', 'mode', NULL, {_MODE}")})"""

FILL_VALUES = f"{_WITH_FILLS} SELECT * FROM fills"


def _fill_column_sql(column: str) -> str:
    value_expr, fill_column = column, "int_value"
    if column in CATEGORICAL_INPUTS:
        value_expr = f"nullif(nullif({column}, ''), 'None')"
        fill_column = "text_value"
    if column == "PlaneManufacturer":
        value_expr = f"lower({value_expr})"
    return f"coalesce({value_expr}, (SELECT {fill_column} FROM fills WHERE column_name = '{column}')) AS {column}"


FILLED_WITH_LEARNED_VALUES = f"""{_WITH_FILLS}, {_PREPARATION_CTES}
SELECT {", ".join(map(_fill_column_sql, PREDICTORS))}, ArrDelay FROM scorable"""

_HAS_KNOWN_DELAYS = f"{IS_COMPLETED} AND ArrDelay IS NOT NULL AND DepDelay IS NOT NULL"
_ERRORS = """
SELECT '@' AS predictor, count(*) AS row_count, sqrt(avg((@ - ArrDelay) ^ 2)) AS rmse,
       1 - avg((@ - ArrDelay) ^ 2) / nullif(var_pop(ArrDelay), 0) AS r2 FROM forecasts"""
BASELINE_ERRORS = f"""
WITH forecasts AS (
    SELECT ArrDelay, (SELECT avg(ArrDelay) FROM flights WHERE {_HAS_KNOWN_DELAYS}) AS training_mean,
           DepDelay::DOUBLE AS departure_delay
    FROM new_flights WHERE {_HAS_KNOWN_DELAYS})
{union_over_columns(["training_mean", "departure_delay"], _ERRORS)}"""
