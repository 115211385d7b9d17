"""Skew-tolerant joins between a large table and lookup tables of any size."""

import math
from collections.abc import Sequence
from statistics import median
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrivalcast.functions.sql import quoted
from arrivalcast.sources.scratch import materialize

# Target uncompressed bytes aggregated per task. Uncompressed rows are roughly 16x their on-disk size.
MERGED_BYTES_PER_TASK = 128 * 2**20
_DECOMPRESSION_FACTOR = 16
_HASH_RANGES = 4096


class Lookup(NamedTuple):
    """A lookup table and its join key, which must have the same column name on both sides."""

    table: DataFrame
    key: str


def fits_broadcast(table: DataFrame) -> bool:
    """Whether the table lies within ``spark.sql.autoBroadcastJoinThreshold``, and so does all that it reads.

    Spark's estimate alone is no bound: it takes every text column of a file to be equally large.
    """
    return (
        _estimate_size_bytes(table)
        <= table.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def _estimate_size_bytes(table: DataFrame) -> int:
    def get_plan_size(plan) -> int:
        return int(str(plan.stats().sizeInBytes()))

    plan = table._jdf.queryExecution().optimizedPlan()
    leaves = plan.collectLeaves()
    return max(
        get_plan_size(plan),
        sum(get_plan_size(leaves.apply(i)) for i in range(leaves.size())),
    )


def with_size_stats(table: DataFrame) -> DataFrame:
    """Materialize an aggregated lookup to get accurate size statistics, unless it can already be broadcast.

    Until it is materialized, its size is bounded only by its input, so a huge table would be
    shuffled just to join it to a few thousand groups.
    """
    return table if fits_broadcast(table) else materialize(table)


def deduplicate_with_counts(table: DataFrame, count_col: str = "copies") -> DataFrame:
    """Deduplicate rows, treating nulls as equal, and add each row's occurrence count.

    Map-side aggregation makes a task hold every distinct row in its split. Large tables are therefore first counted
    by hash bucket and, if they have many distinct rows, split into partitions of bounded size before aggregating.
    Skewed buckets still use map-side aggregation, so a heavily duplicated row does not create a hot partition.
    """
    columns = list(map(quoted, table.columns))

    def deduplicate(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*columns).agg(F.expr(f"count(*) AS {quoted(count_col)}"))

    if (
        table.isStreaming
        or _estimate_size_bytes(table) * _DECOMPRESSION_FACTOR <= MERGED_BYTES_PER_TASK
    ):
        return deduplicate(table)
    rows_per_task = MERGED_BYTES_PER_TASK // (64 + 8 * len(columns))
    row_hash = F.xxhash64(*columns)
    buckets = table.select(row_hash.alias("digest")).groupBy(
        F.pmod("digest", F.lit(_HASH_RANGES))
    )
    buckets = buckets.agg(F.count("*"), F.min("digest") / 2.0**64 + 0.5).collect()
    # Estimate the distinct count: the minimum of n distinct hashes, scaled to [0, 1], is about 1 / (n + 1).
    if len(buckets) ** 2 <= (rows_per_task + len(buckets)) * sum(
        min_hash for _, _, min_hash in buckets
    ):
        return deduplicate(table)
    skew_threshold = median(count for _, count, _ in buckets) + rows_per_task
    num_partitions = math.ceil(
        sum(count for _, count, _ in buckets if count <= skew_threshold) / rows_per_task
    )
    num_partitions = max(
        num_partitions, table.sparkSession.sparkContext.defaultParallelism
    )
    if not (
        skewed_buckets := [
            bucket_id for bucket_id, count, _ in buckets if count > skew_threshold
        ]
    ):
        return deduplicate(table.repartition(num_partitions, *columns))
    is_skewed = F.pmod(row_hash, F.lit(_HASH_RANGES)).isin(skewed_buckets)
    return deduplicate(
        table.filter(~is_skewed).repartition(num_partitions, *columns)
    ).union(deduplicate(table.filter(is_skewed)))


def join_lookup(
    rows: DataFrame, table: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join one lookup table; see ``join_lookups``."""
    return join_lookups(rows, [Lookup(table, key)], how)


def join_lookups(
    rows: DataFrame, lookups: Sequence[Lookup], how: str = "left"
) -> DataFrame:
    """Join lookup tables to ``rows``. Null keys never match, and duplicate lookup keys fan out rows.

    ``how`` is left, inner, semi or anti. Lookups within the broadcast threshold are broadcast to avoid
    a shuffle. Larger ones use a shuffle join, with hot keys salted across several tasks.
    Streaming keys cannot be counted up front, so their skew is left to adaptive query execution.
    """
    can_broadcast = [fits_broadcast(table) for table, _ in lookups]
    shuffle_keys = list(
        dict.fromkeys(
            key for (_, key), broadcast in zip(lookups, can_broadcast) if not broadcast
        )
    )
    hot_keys = (
        find_hot_keys(rows, shuffle_keys)
        if shuffle_keys and not rows.isStreaming
        else {}
    )
    joined_df = rows
    for (table, key), broadcast in zip(lookups, can_broadcast):
        if broadcast:
            joined_df = joined_df.join(F.broadcast(table), key, how)
        elif key in hot_keys:
            joined_df = _salted_join(joined_df, table, key, how, hot_keys[key])
        else:
            joined_df = joined_df.join(table, key, how)
    return joined_df


def find_hot_keys(rows: DataFrame, columns: Sequence[str]) -> dict[str, DataFrame]:
    """Return the hot keys of each skewed column, with the number of salt buckets each key needs.

    A key is hot if it has more rows than the average shuffle partition, so a column always has fewer hot keys
    than there are shuffle partitions. All columns are counted in one pass.
    """
    spark = rows.sparkSession
    aliases = [f"_key_{i}" for i in range(len(columns))]
    total_partitions = int(spark.conf.get("spark.sql.shuffle.partitions")) * len(
        columns
    )
    grouped = (
        rows.select(*map(quoted, columns))
        .toDF(*aliases)
        .groupingSets([[alias] for alias in aliases], *aliases)
    )
    counts_df = grouped.agg(
        F.count("*").alias("count"),
        *((F.grouping(alias) == 0).alias(f"by{alias}") for alias in aliases),
    )
    rows_per_partition = counts_df.agg(F.sum("count") / total_partitions).scalar()
    hot_keys = (
        counts_df.withColumn(
            "_slices", F.ceil(F.col("count") / rows_per_partition).cast("int")
        )
        .filter("_slices > 1")
        .toArrow()
    )
    by_column = {
        column: hot_keys.filter(hot_keys[f"by{alias}"]).select([alias, "_slices"])
        for column, alias in zip(columns, aliases)
    }
    return {
        column: spark.createDataFrame(keys).toDF("_hot_key", "_slices")
        for column, keys in by_column.items()
        if len(keys)
    }


def _salted_join(
    rows: DataFrame, table: DataFrame, key: str, how: str, hot_keys_df: DataFrame
) -> DataFrame:
    """Join with each hot key's rows spread across salt buckets and its lookup rows replicated per bucket.

    The salt is derived from the input partition ID rather than a random number, so a retried task
    sends every row to the same shuffle partition.
    """

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        tagged_df = df.join(
            F.broadcast(hot_keys_df), F.expr(f"{quoted(key)} <=> _hot_key"), "left"
        )
        return tagged_df.selectExpr("*", f"{salt_expr} AS _salt").drop(
            "_hot_key", "_slices"
        )

    salted_df = add_salt(rows, "pmod(spark_partition_id(), coalesce(_slices, 1))")
    replicated_df = add_salt(table, "explode(sequence(0, coalesce(_slices, 1) - 1))")
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")
