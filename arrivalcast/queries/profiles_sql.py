"""DuckDB SQL for profiling the raw tables."""

from arrivalcast.queries.common_sql import (
    FLIGHT_KEY,
    completed_flights_sql,
    correlations_sql,
    union_over_columns,
    is_complete_sql,
    percentiles_sql,
    shape,
)
from arrivalcast.queries.profiles import (
    CATEGORIES,
    DURATIONS,
    MEASURES,
    SCREENED_INPUTS,
    TABLES,
)

_WITH_COMPLETED = f"WITH RECURSIVE flown AS MATERIALIZED {completed_flights_sql()}"

_NULLS = """
SELECT '@' AS table_name, column_name, ordinal_position::INT AS position,
       CASE data_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string' ELSE lower(data_type) END AS data_type,
       (SELECT count(*) FROM @) AS row_count, (SELECT count(*) FROM @) - present AS null_count
FROM (SELECT * FROM information_schema.columns WHERE table_name = '@')
JOIN (UNPIVOT (SELECT count(COLUMNS(*)) FROM @) ON COLUMNS(*) INTO NAME column_name VALUE present)
     USING (column_name)"""
NULL_PROFILE = union_over_columns(TABLES, _NULLS)

MISSING_DELAYS_BY_DIVERSION = """
SELECT *, missing_count / nullif(sum(missing_count) OVER (), 0) AS share_of_missing
FROM (SELECT Diverted, count(*) AS flight_count, count(*) - count(ArrDelay) AS missing_count
      FROM flights WHERE Cancelled = 0 GROUP BY Diverted)"""

MOMENTS = _WITH_COMPLETED + union_over_columns(
    MEASURES, f"SELECT '@' AS feature, * FROM ({shape('(SELECT @ AS v FROM flown)')})"
)

PERCENTILES = _WITH_COMPLETED + union_over_columns(
    MEASURES,
    f"""SELECT '@' AS feature, count(@) AS value_count, min(@) AS min_value, {percentiles_sql("@")}, max(@) AS max_value
        FROM flown""",
)

_BOX = """
SELECT '@' AS feature, min(q[1]) AS q1, min(q[2]) AS median, min(q[3]) AS q3,
       min(@) FILTER (@ BETWEEN low AND high) AS low_whisker, max(@) FILTER (@ BETWEEN low AND high) AS high_whisker,
       count(*) FILTER (@ < low) AS low_outliers, count(*) FILTER (@ > high) AS high_outliers
FROM (SELECT *, q[1] - 1.5 * (q[3] - q[1]) AS low, q[3] + 1.5 * (q[3] - q[1]) AS high
      FROM (SELECT @, (SELECT quantile_cont(@::DOUBLE, [0.25, 0.5, 0.75]) FROM flown) AS q FROM flown))"""
BOX_PLOTS = _WITH_COMPLETED + union_over_columns(MEASURES, _BOX)

_LEVEL_MEANS = """
SELECT '@' AS feature, @::VARCHAR AS level, count(*) AS flight_count, avg(ArrDelay) AS mean_delay
FROM flown WHERE ArrDelay IS NOT NULL GROUP BY @ HAVING count(*) > 50"""
LEVEL_MEANS = _WITH_COMPLETED + union_over_columns(CATEGORIES, _LEVEL_MEANS)

_SPREAD = f"""
SELECT '@' AS feature, count(*) AS supported_levels, coalesce(stddev_samp(mean_delay), 0) AS std_of_means,
       coalesce(max(mean_delay) - min(mean_delay), 0) AS range_of_means FROM ({_LEVEL_MEANS})"""
SPREAD_OF_LEVEL_MEANS = _WITH_COMPLETED + union_over_columns(CATEGORIES, _SPREAD)

_DRIFT_STATS = (
    "SELECT avg((@ IS NULL)::INT) AS nulls, avg(@) AS mean, stddev_samp(@) AS std FROM"
)
_DRIFT = f"""
SELECT '@' AS feature, t.nulls AS train_null_share, s.nulls AS score_null_share, t.mean AS train_mean,
       s.mean AS score_mean, t.std AS train_std, s.std AS score_std, (s.mean - t.mean) / nullif(t.std, 0) AS mean_shift
FROM ({_DRIFT_STATS} flown) t POSITIONAL JOIN ({_DRIFT_STATS} {completed_flights_sql("new_flights")}) s"""
INPUT_DRIFT = _WITH_COMPLETED + union_over_columns(MEASURES, _DRIFT)

CORRELATIONS = f"""{_WITH_COMPLETED}
SELECT x AS feature_x, y AS feature_y, n AS row_count, r AS correlation FROM {correlations_sql(MEASURES, "flown")}"""

COVARIANCES = f"""{_WITH_COMPLETED},
deviations AS ({union_over_columns(MEASURES, "SELECT '@' AS feature, stddev_samp(@) AS std FROM flown")})
SELECT x AS feature_x, y AS feature_y, covariance, r * a.std * b.std AS rebuilt_covariance
FROM {correlations_sql(MEASURES, "flown")} JOIN deviations a ON a.feature = x JOIN deviations b ON b.feature = y"""

LINEAR_DEPENDENCE = f"""{_WITH_COMPLETED},
residual AS (
    SELECT 1 AS k, i, j, x, coalesce(r, 0) AS r FROM {correlations_sql(DURATIONS, "flown")}
    UNION ALL
    SELECT k + 1, i, j, x, if(kk < 1e-8, r, r - ik * kj / kk)
    FROM (SELECT *, sum(r) FILTER (i = k AND j = k) OVER () AS kk, sum(r) FILTER (j = k) OVER (PARTITION BY i) AS ik,
                 sum(r) FILTER (i = k) OVER (PARTITION BY j) AS kj
          FROM residual WHERE k < {len(DURATIONS)}))
SELECT x AS feature, if(r < 1e-8, 0, r) AS unexplained_share, r < 1e-8 AS dependent
FROM residual WHERE i = k AND j = k"""


def _orthogonalize_sql(columns: tuple[str, ...], relation: str) -> str:
    """Accumulate the squared Mahalanobis distance in ``distance_sq``, using Gram-Schmidt fitted on training rows."""
    for i, column in enumerate(columns):
        training_window = "FILTER (is_past) OVER ()"
        squared_z_score = f"(e_{column} - avg(e_{column}) {training_window}) ^ 2 / var_samp(e_{column}) {training_window}"
        residual_exprs = [
            f"e_{c} - regr_slope(e_{c}, e_{column}) {training_window} * e_{column} AS e_{c}"
            for c in columns[i + 1 :]
        ]
        relation = f"(SELECT * REPLACE ({', '.join([f'distance_sq + {squared_z_score} AS distance_sq', *residual_exprs])}) FROM {relation})"
    return relation


SCREENED_FLIGHTS = f"""{_WITH_COMPLETED},
stacked AS (
    SELECT *, {", ".join(f"{c}::DOUBLE AS e_{c}" for c in SCREENED_INPUTS)}, 0::DOUBLE AS distance_sq
    FROM (SELECT *, true AS is_past FROM flown WHERE {is_complete_sql(SCREENED_INPUTS)}
          UNION ALL SELECT *, false FROM {completed_flights_sql("new_flights")}))
SELECT {FLIGHT_KEY}, {", ".join(SCREENED_INPUTS)}, distance_sq, distance_sq > 18.466827 AS is_outlier
FROM {_orthogonalize_sql(SCREENED_INPUTS, "stacked")} WHERE NOT is_past"""
