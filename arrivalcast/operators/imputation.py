"""Null imputation using group means, constants or values learned from training data."""

from collections import ChainMap, defaultdict
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from arrivalcast.functions.aggregates import rounded_mean
from arrivalcast.functions.sql import to_ddl, to_aliased_columns, quoted, with_columns
from arrivalcast.operators.categories import get_most_frequent_levels
from arrivalcast.operators.joins import join_lookup, with_size_stats
from arrivalcast.operators.quantiles import compute_lower_median
from arrivalcast.operators.validation import require_columns
from arrivalcast.session import run_concurrently
from arrivalcast.sources.tables import read_table, create_stats_table

FillValues = Mapping[str, int | float | str | None]

_FILL_TABLE_TYPES = {
    "column_name": "string",
    "strategy": "string",
    "int_value": "int",
    "text_value": "string",
}


def with_group_mean(
    rows: DataFrame, column: str, keys: Sequence[str], alias: str
) -> DataFrame:
    """Add each row's group mean, rounded to an integer, as column ``alias``. Null keys also form a group.

    The means are aggregated and joined back, because a window would shuffle every row and process
    the largest group in a single task.
    """
    return _join_group_mean(rows, column, keys, alias, wanted="true")


def fill_from_group_mean(
    rows: DataFrame, column: str, keys: Sequence[str]
) -> DataFrame:
    """Impute nulls in an integer column with the group mean, dropping rows whose group has only nulls."""
    col_expr = quoted(column)
    joined_df = _join_group_mean(
        rows, column, keys, "_mean", wanted=f"{col_expr} IS NULL"
    )
    return (
        with_columns(joined_df, {column: f"coalesce({col_expr}, _mean)"})
        .drop("_mean")
        .filter(f"{col_expr} IS NOT NULL")
    )


def _join_group_mean(
    rows: DataFrame, column: str, keys: Sequence[str], alias: str, wanted: str
) -> DataFrame:
    """Join group means onto rows matching the ``wanted`` predicate, limiting the lookup to their groups."""
    join_key = f"struct({', '.join(map(quoted, keys))})"
    mean_expr = rounded_mean(f"sum({quoted(column)})", f"count({quoted(column)})")
    means_df = (
        rows.groupBy(*map(quoted, keys))
        .agg(*to_aliased_columns({alias: mean_expr, "_wanted": f"any({wanted})"}))
        .filter("_wanted")
    )
    lookup_df = with_size_stats(
        means_df.selectExpr(f"{join_key} AS _group", quoted(alias))
    )
    return join_lookup(
        rows.selectExpr("*", f"if({wanted}, {join_key}, NULL) AS _group"),
        lookup_df,
        "_group",
    ).drop("_group")


def fill_constants(rows: DataFrame, values: FillValues) -> DataFrame:
    """Replace nulls with constants, skipping missing columns and fill values of None.

    Column types are preserved, so a fractional fill value is truncated in an integer column.
    """
    fill_values = {
        column: value
        for column, value in values.items()
        if column in rows.columns and value is not None
    }
    return rows.fillna(fill_values) if fill_values else rows


def learn_fill_values(rows: DataFrame, strategies: Mapping[str, str]) -> DataFrame:
    """Compute each column's fill value by strategy: ``mean`` or ``median`` for integers, ``mode`` for strings."""
    strategy_funcs = {
        "mean": _compute_means,
        "median": _compute_medians,
        "mode": _compute_modes,
    }
    if unknown := set(strategies.values()) - set(strategy_funcs):
        raise ValueError(f"unknown fill strategies: {', '.join(sorted(unknown))}")
    columns_by_strategy = defaultdict(list)
    for column, strategy in strategies.items():
        columns_by_strategy[strategy].append(column)
    jobs = [
        partial(strategy_funcs[strategy], rows, columns)
        for strategy, columns in columns_by_strategy.items()
    ]
    fill_values = ChainMap(*run_concurrently(rows.sparkSession, jobs))
    records = []
    for column, strategy in strategies.items():
        value = fill_values.get(column)
        records.append(
            (column, strategy, None, value)
            if strategy == "mode"
            else (column, strategy, value, None)
        )
    return create_stats_table(
        rows.sparkSession, records, to_ddl(_FILL_TABLE_TYPES)
    ).coalesce(1)


def load_fill_values(spark: SparkSession, path: str) -> FillValues:
    """Load the saved output of ``learn_fill_values`` as a mapping for ``fill_constants``."""
    df = read_table(spark, path)
    require_columns(df, _FILL_TABLE_TYPES, f"the table of fill values at {path}")
    return {
        row.column_name: row.text_value if row.strategy == "mode" else row.int_value
        for row in df.collect()
    }


def _compute_means(rows: DataFrame, columns: Sequence[str]) -> FillValues:
    mean_exprs = {
        column: rounded_mean(f"sum({quoted(column)})", f"count({quoted(column)})")
        for column in columns
    }
    return rows.agg(*to_aliased_columns(mean_exprs)).first().asDict()


def _compute_medians(rows: DataFrame, columns: Sequence[str]) -> FillValues:
    return {column: compute_lower_median(rows, column) for column in columns}


def _compute_modes(rows: DataFrame, columns: Sequence[str]) -> FillValues:
    return dict(get_most_frequent_levels(rows, columns).collect())
