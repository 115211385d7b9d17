"""DuckDB SQL for the stages of the training table."""

from arrivalcast.queries.common_sql import (
    IS_COMPLETED,
    DEP_HOUR,
    IS_WEEKEND,
    PLANE_AGE,
    USABLE_AIRPORTS,
    USABLE_PLANES,
    correlations_sql,
    union_over_columns,
    is_complete_sql,
    lower_median_sql,
    percentiles_sql,
    shape,
)
from arrivalcast.schema import CANDIDATE_CATEGORIES, OUTLIER_MEASURES, PREDICTORS

_TEXT_COLUMNS = "UniqueCarrier PlaneManufacturer Origin Origin_City Origin_State Dest Dest_City Dest_State".split()
_Z_SCORES = ", ".join(
    f"""coalesce(({c} - avg({c}) FILTER ({is_complete_sql([c])}) OVER ())
                 / stddev_samp({c}) FILTER ({is_complete_sql([c])}) OVER (), 0)"""
    for c in OUTLIER_MEASURES
)
_MEASURE_COUNT = len(OUTLIER_MEASURES)
_MAHALANOBIS_DISTANCE_SQ = " + ".join(
    f"z[{i}] * list_dot_product(z, (SELECT list(r ORDER BY j) FROM inverse WHERE i = {i}))"
    for i in range(1, _MEASURE_COUNT + 1)
)


def stages(flights_table: str = "flights") -> str:
    """Build the CTEs for all stages. The correlation matrix is inverted by Gauss-Jordan elimination."""
    return f"""
completed AS (
    SELECT Year, Month, DayofMonth, DayOfWeek, DepTime, CRSDepTime, CRSArrTime, UniqueCarrier, FlightNum, TailNum,
           coalesce(CRSElapsedTime, round(avg(CRSElapsedTime) OVER route)::INT) AS CRSElapsedTime,
           ArrDelay, DepDelay, Origin, Dest, Distance, TaxiOut
    FROM {flights_table} WHERE {IS_COMPLETED} WINDOW route AS (PARTITION BY Origin, Dest)),
duration_filled AS (SELECT * FROM completed WHERE CRSElapsedTime IS NOT NULL),
enriched AS (
    SELECT Year, Month, DayofMonth, DayOfWeek, {IS_WEEKEND} AS IsWeekend, {DEP_HOUR} AS DepHour,
           UniqueCarrier, Distance, manufacturer AS PlaneManufacturer, {PLANE_AGE} AS PlaneAge,
           CRSDepTime, CRSArrTime, CRSElapsedTime,
           Origin, o.city AS Origin_City, o.state AS Origin_State, o.lat AS Origin_Lat, o.long AS Origin_Long,
           Dest, d.city AS Dest_City, d.state AS Dest_State, d.lat AS Dest_Lat, d.long AS Dest_Long,
           DepTime, DepDelay, TaxiOut, ArrDelay
    FROM duration_filled JOIN {USABLE_PLANES} ON TailNum = plane_key
    JOIN {USABLE_AIRPORTS} o ON Origin = o.iata JOIN {USABLE_AIRPORTS} d ON Dest = d.iata),
deduplicated AS (
    SELECT DISTINCT * REPLACE ({", ".join(f"nullif(trim({c}, ' '), 'None') AS {c}" for c in _TEXT_COLUMNS)}) FROM enriched),
plausible AS MATERIALIZED (
    SELECT * REPLACE (lower(PlaneManufacturer) AS PlaneManufacturer)
    FROM deduplicated WHERE ArrDelay IS NOT NULL AND coalesce(PlaneAge, 0) >= 0),
refined AS MATERIALIZED (
    SELECT * REPLACE (coalesce(PlaneAge, {lower_median_sql("PlaneAge", "plausible")}) AS PlaneAge) FROM plausible),
elimination AS (
    SELECT 0 AS done, i, j, r FROM {correlations_sql(OUTLIER_MEASURES, "refined")}
    UNION ALL
    SELECT k, i, j, CASE WHEN i = k AND j = k THEN 1 / kk WHEN i = k THEN r / kk WHEN j = k THEN -r / kk
                         ELSE r - ik * kj / kk END
    FROM (SELECT done + 1 AS k, i, j, r,
                 sum(r) FILTER (i = done + 1 AND j = done + 1) OVER () AS kk,
                 sum(r) FILTER (j = done + 1) OVER (PARTITION BY i) AS ik,
                 sum(r) FILTER (i = done + 1) OVER (PARTITION BY j) AS kj
          FROM elimination WHERE done < {_MEASURE_COUNT})),
inverse AS MATERIALIZED (SELECT * FROM elimination WHERE done = {_MEASURE_COUNT}),
measured AS (
    SELECT *, CASE WHEN {is_complete_sql(OUTLIER_MEASURES)} THEN {_MAHALANOBIS_DISTANCE_SQ} END AS distance_sq
    FROM (SELECT *, [{_Z_SCORES}] AS z FROM refined)),
judged AS MATERIALIZED (SELECT * EXCLUDE (z), distance_sq > 31.264134 AS is_outlier FROM measured),
complete AS (SELECT * FROM judged WHERE is_outlier IS NOT NULL),
inliers AS (SELECT * FROM judged WHERE NOT is_outlier),
training AS MATERIALIZED (SELECT {", ".join(PREDICTORS)}, ArrDelay::DOUBLE AS ArrDelay FROM inliers)"""


WITH_STAGES = f"WITH RECURSIVE {stages()}"

COMPLETED_FLIGHTS = f"{WITH_STAGES} SELECT * FROM duration_filled"
ENRICHED_FLIGHTS = f"{WITH_STAGES} SELECT * FROM enriched"
REFINED_FLIGHTS = f"{WITH_STAGES} SELECT * FROM refined"
TAGGED_FLIGHTS = f"{WITH_STAGES} SELECT * FROM complete"
TRAINING_TABLE = f"{WITH_STAGES} SELECT * FROM training"

OUTLIER_SUMMARY = f"""{WITH_STAGES}
SELECT verdict, count(ArrDelay) AS row_count, count(ArrDelay) / (SELECT count(*) FROM judged) AS share,
       avg(ArrDelay) AS mean_arr_delay, max(ArrDelay) AS max_arr_delay
FROM (VALUES ('inlier', false), ('outlier', true), ('incomplete', NULL)) verdicts(verdict, flag)
LEFT JOIN judged ON flag IS NOT DISTINCT FROM is_outlier GROUP BY verdict"""

OUTLIERS_BY_CAUSE = f"""{WITH_STAGES}
SELECT {list(OUTLIER_MEASURES)}[place] AS measure, count(*) AS row_count, min(numbers[place]) AS min_value,
       max(numbers[place]) AS max_value, avg(ArrDelay) AS mean_arr_delay
FROM (SELECT ArrDelay, [{", ".join(OUTLIER_MEASURES)}] AS numbers, [abs(score) FOR score IN z] AS sizes,
             list_position(sizes, list_max(sizes)) AS place
      FROM measured WHERE distance_sq > 31.264134)
GROUP BY place"""

MOMENTS_AND_CORRELATIONS = f"""{WITH_STAGES}
SELECT feature, unnest(['mean', 'std', 'skewness', 'kurtosis']) AS statistic,
       unnest([mean, std, skewness, kurtosis]) AS value
FROM ({union_over_columns(OUTLIER_MEASURES, f"SELECT '@' AS feature, * FROM ({shape('(SELECT @ AS v FROM refined)')})")})
UNION ALL SELECT x, 'corr:' || y, r FROM {correlations_sql(OUTLIER_MEASURES, "refined")}"""

_STRENGTH = """
SELECT '@' AS feature, count(@) AS cardinality, coalesce(sum(n) FILTER (@ IS NULL), 0)::BIGINT AS null_count,
       coalesce(stddev_samp(delay), 0) AS std_of_means, coalesce(max(delay) - min(delay), 0) AS range_of_means
FROM (SELECT @, count(*) AS n, CASE WHEN count(*) > 50 THEN avg(ArrDelay) END AS delay FROM inliers GROUP BY @)"""
CATEGORY_STRENGTH = (
    f"{WITH_STAGES} {union_over_columns(CANDIDATE_CATEGORIES, _STRENGTH)}"
)

_AGES = f"""
SELECT if('@' = 'refined', 'before', 'after') AS stage, value_count, order_statistics.*, skewness, kurtosis
FROM (SELECT min(PlaneAge) AS min_age, {percentiles_sql("PlaneAge")}, max(PlaneAge) AS max_age FROM @) order_statistics
POSITIONAL JOIN ({shape("(SELECT PlaneAge AS v FROM @)")})"""
AGES_BEFORE_AND_AFTER = (
    f"{WITH_STAGES} {union_over_columns(['refined', 'inliers'], _AGES)}"
)

_PREDICTOR_MEASURES = [measure for measure in OUTLIER_MEASURES if measure != "ArrDelay"]
REDUNDANT_PREDICTORS = f"""{WITH_STAGES},
pairs AS MATERIALIZED {correlations_sql(_PREDICTOR_MEASURES, "refined")},
decided AS (
    SELECT 0 AS step, []::INT[] AS survivors, '' AS feature, '' AS closest, 0::DOUBLE AS correlation, true AS kept
    UNION ALL
    SELECT i, if(keep, list_append(survivors, i), survivors), x, best.y, best.r, keep
    FROM (SELECT i, x, survivors,
                 first({{'y': y, 'r': r}} ORDER BY abs(r) DESC, j) FILTER (j IN survivors AND r IS NOT NULL) AS best,
                 count(r) > 0 AND coalesce(max(abs(r)) FILTER (j IN survivors), 0) <= 0.9 AS keep
          FROM decided JOIN pairs ON i = step + 1 GROUP BY i, x, survivors))
SELECT feature, closest, correlation, kept FROM decided WHERE step > 0"""

_STAGE_NAMES = [
    "raw",
    "completed",
    "duration_filled",
    "enriched",
    "deduplicated",
    "refined",
    "complete",
    "training",
]
_STAGE_COUNT = f"SELECT list_position({_STAGE_NAMES}, '@') AS step, '@' AS stage, count(*) AS row_count FROM @"
STAGE_COUNTS = f"""{WITH_STAGES}, raw AS (SELECT * FROM flights)
SELECT *, row_count - lag(row_count) OVER (ORDER BY step) AS row_change FROM ({union_over_columns(_STAGE_NAMES, _STAGE_COUNT)})"""
