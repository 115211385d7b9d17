"""Shared SQL fragments and builders for the DuckDB queries."""

from collections.abc import Iterable

IS_COMPLETED = "Cancelled = 0 AND Diverted = 0"
FLIGHT_KEY = "Year, Month, DayofMonth, UniqueCarrier, FlightNum"
DEP_HOUR = "floor(CRSDepTime / 100.0)::INT"
IS_WEEKEND = "(DayOfWeek > 5)::INT"

USABLE_PLANES = r"""(
    SELECT tailnum AS plane_key, year AS plane_year, manufacturer,
           CASE WHEN regexp_full_match(year, '\s*[+-]?[0-9]+\s*') THEN try_cast(year AS INT) END AS built
    FROM planes WHERE year IS NOT NULL AND manufacturer IS NOT NULL)"""
PLANE_AGE = "try_cast(Year::BIGINT - built AS INT)"
USABLE_AIRPORTS = (
    "(SELECT * FROM airports WHERE city IS NOT NULL AND state IS NOT NULL)"
)


def completed_flights_sql(table: str = "flights") -> str:
    """Build a subquery that selects completed flights and adds schedule features."""
    return f"(SELECT *, {DEP_HOUR} AS DepHour, {IS_WEEKEND} AS IsWeekend FROM {table} WHERE {IS_COMPLETED})"


def union_over_columns(columns: Iterable[str], template: str) -> str:
    """Substitute each column name for ``@`` in the template and combine the queries with UNION ALL."""
    return "\nUNION ALL ".join(
        f"({template.replace('@', column)})" for column in columns
    )


def is_complete_sql(columns: Iterable[str]) -> str:
    """Build a predicate that is true when none of the columns is null or NaN."""
    return " AND ".join(
        f"coalesce(NOT isnan({column}::DOUBLE), false)" for column in columns
    )


def lower_median_sql(column: str, table: str) -> str:
    """Build a scalar subquery for the lower median of a column's non-null values."""
    return f"""(SELECT min({column}) FROM (
        SELECT {column}, cume_dist() OVER (ORDER BY {column}) AS reached FROM {table} WHERE {column} IS NOT NULL)
        WHERE reached >= 0.5)"""


def correlations_sql(columns: Iterable[str], table: str) -> str:
    """Build a subquery with the 1-based indexes, names, covariance and correlation ``r`` of each ordered column pair."""
    indexed_columns = list(enumerate(columns, 1))
    cells = ", ".join(
        f"{{'i': {i}, 'j': {j}, 'x': '{x}', 'y': '{y}', 'n': count(*), 'covariance': covar_samp({x}, {y}), "
        f"'r': CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END}}"
        for i, x in indexed_columns
        for j, y in indexed_columns
    )
    return f"(SELECT unnest([{cells}], recursive := true) FROM {table} WHERE {is_complete_sql(c for _, c in indexed_columns)})"


def shape(relation: str) -> str:
    """Build a query for the count, mean, standard deviation, skewness and excess kurtosis of column ``v``."""
    return f"""SELECT count(v) AS value_count, avg(v) AS mean, stddev_samp(v) AS std,
        CASE WHEN min(v) < max(v) THEN avg(d ^ 3) / avg(d ^ 2) ^ 1.5 END AS skewness,
        CASE WHEN min(v) < max(v) THEN avg(d ^ 4) / avg(d ^ 2) ^ 2 - 3 END AS kurtosis
        FROM (SELECT v, v - avg(v) OVER () AS d FROM {relation} WHERE {is_complete_sql("v")})"""


def percentiles_sql(column: str) -> str:
    """Build select expressions for the discrete (non-interpolated) percentiles used in reports."""
    return ", ".join(
        f"quantile_disc({column}, {p / 100}) AS p{p}" for p in (1, 25, 50, 75, 95, 99)
    )
