"""Data quality audits for lookup keys, duplicate records and missing values.

One side of each join is aggregated by key first, so no join here fans out.
"""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrivalcast.functions.aggregates import rounded_mean
from arrivalcast.functions.sql import to_aliased_columns, quoted, records, text
from arrivalcast.functions.text import normalize_join_key
from arrivalcast.operators.joins import join_lookups
from arrivalcast.operators.reshape import summarize_each
from arrivalcast.operators.skew import build_skew_condition
from arrivalcast.plans.flights import completed, select_known_at_takeoff
from arrivalcast.plans.lookups import (
    LOOKUP_NAMES,
    PLANES,
    LookupSpec,
    build_airport_lookup,
    counted,
    build_plane_lookup,
)
from arrivalcast.plans.training import JOIN_MULTIPLICITY, MISSING_LOOKUP_CONDITIONS
from arrivalcast.schema import LABEL, ROUTE


def lookup_coverage(
    flights: DataFrame, planes: DataFrame, airports: DataFrame
) -> DataFrame:
    """Count the joined rows of completed flights that have no match, per ``lookup`` and for ``any`` lookup."""

    def build_agg_exprs(lookup_name: str) -> dict[str, str]:
        return {
            "total_rows": f"coalesce(sum({JOIN_MULTIPLICITY}), 0)",
            "missing_rows": f"coalesce(sum({JOIN_MULTIPLICITY}) FILTER (WHERE {MISSING_LOOKUP_CONDITIONS[lookup_name]}), 0)",
        }

    coverage_df = summarize_each(
        _with_match_counts(flights, planes, airports),
        list(MISSING_LOOKUP_CONDITIONS),
        build_agg_exprs,
        name="lookup",
    )
    return coverage_df.selectExpr(
        "*", "try_divide(missing_rows, total_rows) AS missing_share"
    )


def summarize_lookup_losses(
    flights: DataFrame, planes: DataFrame, airports: DataFrame, by: str
) -> DataFrame:
    """Count completed flights missing a lookup match per ``by`` group, and compare their mean delay with the rest."""
    is_unmatched = MISSING_LOOKUP_CONDITIONS["any"]
    agg_exprs = {
        "flight_count": "count(*)",
        "lost_count": f"count_if({is_unmatched})",
        "lost_share": f"count_if({is_unmatched}) / count(*)",
        "kept_mean_delay": f"avg({LABEL}) FILTER (WHERE NOT {is_unmatched})",
        "lost_mean_delay": f"avg({LABEL}) FILTER (WHERE {is_unmatched})",
    }
    return (
        _with_match_counts(flights, planes, airports)
        .groupBy(by)
        .agg(*to_aliased_columns(agg_exprs))
    )


def find_routes_with_missing_durations(flights: DataFrame) -> DataFrame:
    """Return routes whose completed flights lack scheduled durations, with the fill value and standard deviation.

    If ``fill_minutes`` is null, the route's flights are dropped from training.
    """
    agg_exprs = {
        "flight_count": "count(*)",
        "missing_count": "count(*) - count(CRSElapsedTime)",
        "fill_minutes": rounded_mean("sum(CRSElapsedTime)", "count(CRSElapsedTime)"),
        "std_minutes": "stddev_samp(CRSElapsedTime)",
    }
    return (
        completed(flights)
        .groupBy(*ROUTE)
        .agg(*to_aliased_columns(agg_exprs))
        .filter("missing_count > 0")
    )


def find_unmatched_keys(
    flights: DataFrame, lookup_tables: Mapping[LookupSpec, DataFrame]
) -> DataFrame:
    """Return the join keys of completed flights that match no usable lookup row, with a flight count and reason.

    The reason is ``null_key``, ``incomplete`` (only unusable rows have the key), ``spelling`` (a
    usable row's key differs only in case or padding) or ``absent``.
    """
    lookup_names = {
        key: LOOKUP_NAMES[key] for spec in lookup_tables for key in spec.serves
    }
    normalized_key_expr = f"{normalize_join_key('key_value')} AS spelling"
    references_df = _count_key_references(
        completed(flights), lookup_names, "lookup"
    ).selectExpr("*", normalized_key_expr)
    lookup_keys_df = _union_by_name(
        lookup_df.selectExpr(
            f"explode(array({', '.join(text(lookup_names[key]) for key in spec.serves)})) AS lookup",
            f"{spec.key} AS key_value",
            f"{spec.is_usable} AS usable",
        )
        for spec, lookup_df in lookup_tables.items()
    )
    exact_keys_df = lookup_keys_df.groupBy("lookup", "key_value").agg(
        *to_aliased_columns({"usable": "max(usable)"})
    )
    normalized_keys_df = lookup_keys_df.filter("usable").selectExpr(
        "lookup", normalized_key_expr, "true AS similar"
    )
    unmatched_df = references_df.join(
        exact_keys_df, ["lookup", "key_value"], "left"
    ).filter("usable IS NOT TRUE")
    return unmatched_df.join(
        normalized_keys_df.distinct(), ["lookup", "spelling"], "left"
    ).selectExpr(
        "lookup",
        "key_value",
        """CASE WHEN key_value IS NULL THEN 'null_key'
                WHEN NOT usable THEN 'incomplete'
                WHEN similar THEN 'spelling'
                ELSE 'absent' END AS reason""",
        "uses AS flight_count",
    )


def find_duplicate_keys(
    flights: DataFrame, lookup_tables: Mapping[LookupSpec, DataFrame]
) -> DataFrame:
    """Return duplicate normalised lookup keys with their counts of rows, distinct variants and flight references."""
    group_columns = ["table_name", "key_value"]

    def count_rows_per_variant(spec: LookupSpec, lookup_df: DataFrame) -> DataFrame:
        attributes = [
            quoted(column) for column in lookup_df.columns if column != spec.key
        ]
        normalized_df = lookup_df.filter(f"{spec.key} IS NOT NULL").selectExpr(
            f"{normalize_join_key(spec.key)} AS key_value", *attributes
        )
        counts_df = normalized_df.groupBy("key_value", *attributes).agg(
            *to_aliased_columns({"_copies": "count(*)"})
        )
        return counts_df.selectExpr(
            f"{text(spec.name)} AS table_name", "key_value", "_copies", "0L AS uses"
        )

    table_names = {key: spec.name for spec in lookup_tables for key in spec.serves}
    references_df = _count_key_references(
        flights, table_names, "table_name"
    ).selectExpr(
        "table_name",
        f"{normalize_join_key('key_value')} AS key_value",
        "0L AS _copies",
        "uses",
    )
    agg_exprs = {
        "lookup_rows": "sum(_copies)",
        "variants": "count_if(_copies > 0)",
        "flight_uses": "sum(uses)",
    }
    combined_df = _union_by_name(
        [
            references_df,
            *(
                count_rows_per_variant(spec, lookup_df)
                for spec, lookup_df in lookup_tables.items()
            ),
        ]
    )
    return (
        combined_df.groupBy(*group_columns)
        .agg(*to_aliased_columns(agg_exprs))
        .filter("lookup_rows > 1")
    )


def compare_plane_lookups(flights: DataFrame, planes: DataFrame) -> DataFrame:
    """Group completed flights by their number of aircraft matches on the exact and the normalised join key."""
    tail_stats_df = (
        completed(flights)
        .groupBy("TailNum")
        .agg(
            *to_aliased_columns(
                {
                    "flights": "count(*)",
                    "delay_sum": f"sum({LABEL})",
                    "delay_count": f"count({LABEL})",
                }
            )
        )
    )
    normalized_key_expr = f"{normalize_join_key('TailNum')} AS spelling"
    plane_keys_df = planes.filter(PLANES.is_usable).selectExpr(
        "tailnum AS TailNum", normalized_key_expr
    )
    joined_df = (
        tail_stats_df.selectExpr("*", normalized_key_expr)
        .join(
            plane_keys_df.groupBy("TailNum").agg(
                *to_aliased_columns({"exact_matches": "count(*)"})
            ),
            "TailNum",
            "left",
        )
        .join(
            plane_keys_df.groupBy("spelling").agg(
                *to_aliased_columns({"normalized_matches": "count(*)"})
            ),
            "spelling",
            "left",
        )
    )
    match_columns = ["exact_matches", "normalized_matches"]
    agg_exprs = {
        "flight_count": "sum(flights)",
        "tail_count": "count(TailNum)",
        "mean_arr_delay": "try_divide(sum(delay_sum), sum(delay_count))",
    }
    return (
        joined_df.fillna(0, match_columns)
        .groupBy(*match_columns)
        .agg(*to_aliased_columns(agg_exprs))
    )


def count_duplicates_without_identifiers(flights: DataFrame) -> DataFrame:
    """Count, per carrier, the distinct completed flights that become duplicates without flight and tail number.

    When duplicates are rare, grouping with and then without the identifiers would shuffle nearly every row twice,
    so one window finds both kinds of duplicate. Skewed keys use groupBy, which pre-aggregates them before the shuffle.
    """
    takeoff_df = select_known_at_takeoff(flights)
    id_columns = ("FlightNum", "TailNum")
    non_id_columns = [
        column for column in takeoff_df.columns if column not in id_columns
    ]
    is_skewed = build_skew_condition(takeoff_df, non_id_columns)

    window = Window.partitionBy(*non_id_columns).orderBy(*id_columns)
    ranked_df = takeoff_df.filter(~is_skewed).select(
        "UniqueCarrier",
        F.row_number().over(window).alias("position"),
        F.rank().over(window).alias("first_copy"),
    )
    unskewed_counts_df = ranked_df.selectExpr(
        "UniqueCarrier",
        "1L AS records",
        "bigint(position = first_copy) AS flights",
        "position = 1 AS kept",
    )

    distinct_df = (
        takeoff_df.filter(is_skewed)
        .groupBy(*takeoff_df.columns)
        .agg(*to_aliased_columns({"records": "count(*)"}))
    )
    aggregated_df = distinct_df.groupBy(*non_id_columns).agg(
        *to_aliased_columns({"records": "sum(records)", "flights": "count(*)"})
    )
    skewed_counts_df = aggregated_df.selectExpr(
        "UniqueCarrier", "records", "flights", "true AS kept"
    )

    agg_exprs = {
        "record_count": "sum(records)",
        "distinct_with_ids": "sum(flights)",
        "distinct_without_ids": "count_if(kept)",
        "merged_flights": "sum(flights) - count_if(kept)",
    }
    return (
        _union_by_name([unskewed_counts_df, skewed_counts_df])
        .groupBy("UniqueCarrier")
        .agg(*to_aliased_columns(agg_exprs))
    )


def _with_match_counts(
    flights: DataFrame, planes: DataFrame, airports: DataFrame
) -> DataFrame:
    lookups = [
        build_plane_lookup(planes),
        *(build_airport_lookup(airports, role) for role in ROUTE),
    ]
    return join_lookups(completed(flights), list(map(counted, lookups)))


def _count_key_references(
    flights: DataFrame, labels: Mapping[str, str], label_column: str
) -> DataFrame:
    """Count occurrences of each ``key_value`` in the flight columns listed in ``labels``, in a single scan."""
    unpivot_expr = records(
        {label_column: text(label), "key_value": key} for key, label in labels.items()
    )
    return (
        flights.selectExpr(unpivot_expr)
        .groupBy(label_column, "key_value")
        .agg(*to_aliased_columns({"uses": "count(*)"}))
    )


def _union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
