"""Level counts, indexing, one-hot encoding and unseen-level detection for categorical columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrivalcast.functions.sql import to_aliased_columns, text, with_columns
from arrivalcast.operators.joins import Lookup, join_lookups
from arrivalcast.operators.ranking import with_running_total
from arrivalcast.operators.reshape import aggregate_levels, add_missing_features
from arrivalcast.sources.scratch import materialize


def count_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``row_count`` per ``feature`` and ``level``, including null levels."""
    return aggregate_levels(df, columns, {"row_count": "count(*)"})


def get_most_frequent_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the most frequent non-null ``level`` of each ``feature``, if any, preferring the smallest on ties."""
    counts_df = count_levels(df, columns).filter("level IS NOT NULL")
    return counts_df.groupBy("feature").agg(
        F.expr("min_by(level, struct(-row_count, level)) AS level")
    )


def build_level_indexes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Index each column's levels from 0, ordered by descending frequency and then by code point.

    Each column gets an extra row with a null level. Its index follows the last level and is reserved
    for null and unseen values, and its ``row_count`` is the column's null count.
    """
    counts_df = count_levels(df, columns)
    # Partition equally frequent levels by prefix to spread them across tasks, then sort by the full value.
    bucket_expr = "struct(level IS NULL, -row_count, left(level, 2))"
    indexed_df = with_running_total(
        counts_df, "feature", bucket_expr, "level", "1"
    ).filter("level IS NOT NULL")
    aggs = {
        "preceding": "count(level)",
        "row_count": "sum(row_count) FILTER (WHERE level IS NULL)",
    }
    unseen_df = add_missing_features(
        counts_df.groupBy("feature").agg(*to_aliased_columns(aggs)),
        columns,
        zero=list(aggs),
    )
    combined_df = indexed_df.unionByName(unseen_df, allowMissingColumns=True)
    return combined_df.selectExpr(
        "feature", "level", "int(preceding) AS level_index", "row_count"
    )


def with_one_hot_positions(
    df: DataFrame, index_df: DataFrame, exprs: Mapping[str, str], start: int = 0
) -> DataFrame:
    """Add a sparse one-hot encoding of the levels in ``index_df``: its size ``width`` and active indices ``ones``.

    ``exprs`` maps each feature, in vector order, to the SQL expression for its level. Null and unseen
    levels have no active index. Levels are looked up with a join, so cardinality is not limited.
    Indices begin at ``start``, which leaves room for other vector entries.
    """
    index_df = materialize(index_df)
    cardinalities = dict(
        index_df.filter("level IS NULL").select("feature", "level_index").collect()
    )
    join_keys = {feature: f"_level_{i}" for i, feature in enumerate(exprs)}
    lookups, width = [], start
    for feature, key in join_keys.items():
        levels_df = index_df.filter(f"feature = {text(feature)}")
        lookups.append(
            Lookup(
                levels_df.selectExpr(
                    f"level AS {key}", f"level_index + {width} AS {key}_at"
                ),
                key,
            )
        )
        width += cardinalities[feature]
    joined_df = join_lookups(
        with_columns(df, {join_keys[feature]: expr for feature, expr in exprs.items()}),
        lookups,
    )
    active_indices = F.array_except(
        F.array(*(f"{key}_at" for key in join_keys.values())),
        F.expr("array(int(NULL))"),
    )
    return joined_df.select(
        *df.columns, F.lit(width).alias("width"), active_indices.alias("ones")
    )


def find_unseen_levels(
    training_df: DataFrame, scoring_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the levels in ``scoring_df`` absent from ``training_df``, with their count and share of scoring rows."""
    counts_df = materialize(count_levels(scoring_df, columns))
    total_rows = counts_df.agg(F.sum("row_count") / len(columns)).scalar()
    unseen_df = counts_df.join(
        count_levels(training_df, columns), ["feature", "level"], "anti"
    )
    return unseen_df.withColumn("share", F.col("row_count") / total_rows)
