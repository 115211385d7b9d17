"""Streaming monitors for daily model error, aircraft data coverage and mean route duration."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from arrivalcast.functions.aggregates import rounded_mean
from arrivalcast.functions.schedule import calendar_date
from arrivalcast.functions.text import normalize_join_key
from arrivalcast.models.data import PREDICTION
from arrivalcast.models.store import load_model
from arrivalcast.operators.joins import join_lookup, with_size_stats
from arrivalcast.plans.flights import completed
from arrivalcast.plans.lookups import PLANES, materialize_plane_lookup
from arrivalcast.plans.scoring import (
    accepted,
    select_records_to_score,
    validate_flights,
    with_plane_features,
    fill_defaults,
)
from arrivalcast.schema import FLIGHT_DATE, LABEL, ROUTE
from arrivalcast.streaming.runner import StreamTarget
from arrivalcast.streaming.totals import RunningTotals


class DailyErrorMonitor:
    """Tracks the model's bias and RMSE per flight date. Records without a valid date are grouped under null."""

    _KEYS = ("flight_date",)

    def __init__(self, target: StreamTarget):
        error = f"({PREDICTION} - {LABEL})"
        agg_exprs = {
            "row_count": "count(*)",
            "error": f"sum({error})",
            "squared_error": f"sum({error} * {error})",
        }
        self._totals = RunningTotals(target, self._KEYS, agg_exprs)

    def start(
        self, flights_df: DataFrame, planes_df: DataFrame, model_dir: str
    ) -> StreamingQuery:
        """Start evaluating the model saved in ``model_dir`` on a stream of flights."""
        model = load_model(flights_df.sparkSession, model_dir)
        plane_lookup = materialize_plane_lookup(planes_df)
        dated_df = validate_flights(flights_df).selectExpr(
            "*", f"{calendar_date(*FLIGHT_DATE)} AS flight_date"
        )

        def predict(batch_df: DataFrame) -> DataFrame:
            return model.predict(
                accepted(
                    fill_defaults(
                        with_plane_features(batch_df, plane_lookup, self._KEYS)
                    )
                )
            )

        return self._totals.follow(
            select_records_to_score(dated_df, self._KEYS), predict
        )

    def read(self) -> DataFrame:
        """Return the row count, bias and RMSE per ``flight_date`` for the records received so far."""
        return self._totals.read().selectExpr(
            *self._KEYS,
            "row_count",
            "error / row_count AS bias",
            "sqrt(squared_error / row_count) AS rmse",
        )


class PlaneCoverageMonitor:
    """Counts the completed flights per month and carrier that lack aircraft data and fall back to defaults."""

    _KEYS = ("Year", "Month", "UniqueCarrier")

    def __init__(self, target: StreamTarget):
        agg_exprs = {
            "flight_count": "count(*)",
            "without_plane": "count_if(covered IS NULL)",
        }
        self._totals = RunningTotals(target, self._KEYS, agg_exprs)

    def start(self, flights_df: DataFrame, planes_df: DataFrame) -> StreamingQuery:
        """Start counting a stream of flights. Each flight counts once, even if it matches multiple aircraft."""
        join_key_expr = f"{normalize_join_key('TailNum')} AS TailNum"
        lookup_df = with_size_stats(
            planes_df.filter(PLANES.is_usable)
            .selectExpr(join_key_expr, "true AS covered")
            .distinct()
        )
        keyed_df = completed(flights_df).selectExpr(
            "Year", "Month", "trim(UniqueCarrier) AS UniqueCarrier", join_key_expr
        )
        return self._totals.follow(
            keyed_df, lambda batch_df: join_lookup(batch_df, lookup_df, "TailNum")
        )

    def read(self) -> DataFrame:
        """Return the current counts and ``missing_share``, the fraction of flights without aircraft data."""
        return self._totals.read().selectExpr(
            "*", "without_plane / flight_count AS missing_share"
        )


class RouteMeanMonitor:
    """Tracks the mean scheduled duration per route across historical and streamed flights."""

    def __init__(self, target: StreamTarget):
        agg_exprs = {
            "flight_count": "count(*)",
            "timed_count": "count(CRSElapsedTime)",
            "minutes": "sum(CRSElapsedTime)",
        }
        self._totals = RunningTotals(target, ROUTE, agg_exprs)

    def start(self, flights_df: DataFrame, history_df: DataFrame) -> StreamingQuery:
        """Start merging a stream of flights into the table. ``history_df`` is read only on the first start."""
        projected_df = flights_df.select(
            *ROUTE, "CRSElapsedTime", "Cancelled", "Diverted"
        )
        return self._totals.follow(projected_df, completed, history_df)

    def read(self) -> DataFrame:
        """Return one row per route, with its counts and its ``route_mean`` in whole minutes."""
        mean_expr = rounded_mean("minutes", "timed_count")
        return self._totals.read().selectExpr(
            *ROUTE, "flight_count", "timed_count", f"{mean_expr} AS route_mean"
        )
