"""Test that lookup joins match a plain join regardless of the join strategy."""

import pytest
from pyspark.sql import functions as F

from arrivalcast.operators import joins
from arrivalcast.operators.joins import (
    fits_broadcast,
    find_hot_keys,
    join_lookup,
    deduplicate_with_counts,
    with_size_stats,
)
from arrivalcast.sources.scratch import materialize
from arrivalcast.sources.tables import create_stats_table
from tests.compare import assert_same_rows


@pytest.fixture
def skewed(spark):
    key_expr = (
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN NULL ELSE string(id % 500) END"
    )
    return spark.range(9000, numPartitions=9).selectExpr(f"{key_expr} AS k", "id")


@pytest.fixture
def lookup(spark):
    rows = [("hot", 1), ("hot", 1), ("hot", 2), ("2", 3), (None, 4), ("unused", 5)]
    return create_stats_table(spark, rows, "k string, v int")


@pytest.mark.parametrize("threshold", [-1, 10_000_000])
@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_join_lookup_matches_plain_join(configure, skewed, lookup, how, threshold):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert_same_rows(
        join_lookup(skewed, lookup, "k", how), skewed.join(lookup, "k", how)
    )


def test_find_hot_keys_returns_keys_exceeding_one_partition(spark, skewed):
    hot_keys = find_hot_keys(
        skewed.selectExpr("*", "least(id, 4500) AS n"), ["k", "id", "n"]
    )
    assert hot_keys.keys() == {"k", "n"}
    assert_same_rows(hot_keys["k"], [("hot", 3), (None, 3)])
    assert_same_rows(hot_keys["n"], [(4500, 4)])
    assert (
        find_hot_keys(spark.range(100), ["id"])
        == find_hot_keys(spark.range(0), ["id"])
        == {}
    )


def test_join_spreads_hot_key_across_partitions(
    configure, without_broadcast, skewed, lookup
):
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.shuffle.partitions", 32)
    joined_df = join_lookup(skewed, lookup.filter("v = 2"), "k").filter("k = 'hot'")
    max_partition_rows = (
        joined_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    )
    assert max_partition_rows <= 1000


def test_size_stats_allow_broadcast_of_small_aggregate(spark):
    counts_df = spark.range(5_000_000).groupBy(F.expr("id % 3").alias("k")).count()
    assert not fits_broadcast(counts_df) and fits_broadcast(with_size_stats(counts_df))


def test_large_column_of_wide_table_does_not_fit_broadcast(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", 100_000)
    wide_df = spark.range(5000).selectExpr(
        "sha2(string(id), 256) AS k", *(f"'' AS blank_{i}" for i in range(20))
    )
    assert not fits_broadcast(materialize(wide_df).select("k"))


def test_deduplicate_with_counts_treats_nulls_as_equal(lookup):
    assert_same_rows(
        deduplicate_with_counts(lookup.union(lookup).select("k")),
        [("hot", 6), ("2", 2), (None, 2), ("unused", 2)],
    )


@pytest.mark.parametrize("repeats", [0, 30_000])
def test_high_cardinality_deduplication_bounds_partition_size(
    spark, monkeypatch, capsys, repeats
):
    monkeypatch.setattr(joins, "MERGED_BYTES_PER_TASK", 80_000, raising=False)
    keys_df = spark.range(25_000 + repeats, numPartitions=1).selectExpr(
        "if(id < 25000, id % 20000, NULL) AS k"
    )
    df = keys_df.selectExpr("k", "nullif(string(k % 3), '0') AS `a.b`")
    deduplicated_df = deduplicate_with_counts(df)
    assert_same_rows(deduplicated_df, df.groupBy("k", "`a.b`").count())
    assert (
        deduplicated_df.groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 1200
    )
    deduplicated_df.explain()
    assert ("Union" in capsys.readouterr().out) == bool(repeats)
