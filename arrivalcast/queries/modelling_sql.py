"""DuckDB SQL for feature vectors and the least-squares baseline."""

from arrivalcast.queries.common_sql import (
    completed_flights_sql,
    correlations_sql,
    union_over_columns,
    is_complete_sql,
)
from arrivalcast.queries.preparation_sql import (
    levels,
    one_hot_positions_sql,
    z_score_sql,
)
from arrivalcast.queries.training_sql import WITH_STAGES
from arrivalcast.schema import CATEGORICAL_INPUTS, LABEL, NUMERIC_INPUTS, RECORD_INPUTS

FEATURE_VECTORS = f"""{WITH_STAGES},
usable AS MATERIALIZED (SELECT * FROM training WHERE {is_complete_sql(NUMERIC_INPUTS)}),
levels AS MATERIALIZED {levels(CATEGORICAL_INPUTS, "usable")}
SELECT *, {", ".join(f"{z_score_sql(c, 'usable')} AS x{i}" for i, c in enumerate(NUMERIC_INPUTS))},
       {one_hot_positions_sql(CATEGORICAL_INPUTS, len(NUMERIC_INPUTS))} AS ones,
       (SELECT count(*)::INT + {len(NUMERIC_INPUTS)} FROM levels) AS width
FROM usable"""

_FITTED = (*RECORD_INPUTS, LABEL)
LEAST_SQUARES = f"""
WITH RECURSIVE usable AS MATERIALIZED (SELECT * FROM {completed_flights_sql()} WHERE {is_complete_sql(_FITTED)}),
elimination AS (
    SELECT 1 AS k, i, j, x, coalesce(covariance, 0) AS c FROM {correlations_sql(_FITTED, "usable")} WHERE x != '{LABEL}'
    UNION ALL
    SELECT k + 1, i, j, x, CASE WHEN kk = 0 THEN c WHEN i = k THEN c / kk ELSE c - ik * kj / kk END
    FROM (SELECT *, sum(c) FILTER (i = k AND j = k) OVER () AS kk, sum(c) FILTER (j = k) OVER (PARTITION BY i) AS ik,
                 sum(c) FILTER (i = k) OVER (PARTITION BY j) AS kj
          FROM elimination WHERE k < {len(_FITTED)})),
weights AS (SELECT x AS feature, c AS coefficient FROM elimination WHERE k = {len(_FITTED)} AND j = k),
means AS ({union_over_columns(RECORD_INPUTS, "SELECT '@' AS feature, avg(@) AS mean FROM usable")})
SELECT * FROM weights
UNION ALL
SELECT 'intercept', (SELECT avg({LABEL}) FROM usable) - sum(coefficient * mean)
FROM weights JOIN means USING (feature)"""
