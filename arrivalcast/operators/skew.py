"""Detect skewed keys whose rows should be pre-aggregated before a shuffle."""

from collections.abc import Sequence
from statistics import median

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrivalcast.functions.sql import quoted

_HASH_RANGES = 512

# Close to 1 because a task must hold every unaggregated duplicate, but well above the 5% distinct count error.
_MAX_ROWS_PER_KEY = 1.25

# Rows a bucket may hold above the median, regardless of table size: about 10 MB of flights.
_MAX_EXTRA_ROWS = 50_000


def build_skew_condition(rows: DataFrame, key: Sequence[str]) -> Column:
    """Build a non-null condition matching the rows that should be pre-aggregated before a shuffle on ``key``.

    One pass counts rows and distinct keys in a fixed number of hash buckets. A bucket is skewed if it has many
    duplicates or too many rows. Equal keys hash to the same bucket, so the condition never splits a group.
    If most buckets are skewed, all rows are treated as skewed, which saves a separate scan for the rest.
    """
    key_hash = F.xxhash64(*map(quoted, key))
    buckets = rows.select(key_hash.alias("digest")).groupBy(
        F.pmod("digest", F.lit(_HASH_RANGES))
    )
    bucket_stats = buckets.agg(
        F.count("*"), F.approx_count_distinct("digest")
    ).collect()
    if not bucket_stats:
        return F.lit(False)
    max_rows = median(row_count for _, row_count, _ in bucket_stats) + _MAX_EXTRA_ROWS
    skewed_buckets = [
        bucket
        for bucket, row_count, key_count in bucket_stats
        if row_count > _MAX_ROWS_PER_KEY * key_count or row_count > max_rows
    ]
    if len(skewed_buckets) > len(bucket_stats) / 2:
        return F.lit(True)
    return F.pmod(key_hash, F.lit(_HASH_RANGES)).isin(skewed_buckets)
