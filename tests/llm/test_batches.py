"""Tests for the helpers shared by the text operators."""

import tracemalloc
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from arrivalcast.llm import tables
from arrivalcast.llm.arrays import prefix_sums
from arrivalcast.llm.batches import map_texts, slice_batches, sum_over_tasks
from arrivalcast.sources.tables import create_stats_table
from tests.compare import assert_same_rows


def test_slice_batches_preserves_rows_and_limits_size():
    texts = ["x" * length for length in (0, 4, 4, 4, 50, 0, 1, 1)]
    slices = [
        batch["text"].to_pylist()
        for batch in slice_batches([pa.record_batch({"text": texts})], 8)
    ]
    assert sum(slices, []) == texts and all(
        len("".join(slice_texts[:-1])) < 8 for slice_texts in slices
    )


def test_map_texts_decodes_invalid_utf8_as_replacement_characters(spark):
    # The invalid UTF-8 is synthetic test data.
    df = spark.sql("SELECT string(X'61FF') AS text")
    assert_same_rows(
        map_texts(df, "text", [], "seen string", lambda texts: [texts.to_pylist()]),
        [("a�",)],
    )


def test_sum_over_tasks_handles_more_tasks_than_aggregation_fan_in(spark):
    def count_ids(batches):
        return np.bincount(
            np.concatenate([batch["id"].to_numpy() for batch in batches]) * 500,
            minlength=70_000,
        )

    total = sum_over_tasks(spark.range(140, numPartitions=140), count_ids, (7, 10_000))
    assert (
        np.flatnonzero(total).tolist() == list(range(0, 70_000, 500))
        and total.sum() == 140
    )


def test_prefix_sums_handles_varying_array_lengths(spark):
    df = create_stats_table(
        spark,
        [(list(range(3, 3 + length)),) for length in range(35)],
        "values array<int>",
    )
    expected = [(list(accumulate(range(3, 3 + length))),) for length in range(35)]
    assert_same_rows(df.select(prefix_sums(F.col("values"))), expected)


@pytest.mark.parametrize("limit, join", [(10, "Broadcast"), (2, "SortMerge")])
def test_filter_by_ids_respects_broadcast_threshold(
    spark, without_broadcast, monkeypatch, limit, join
):
    monkeypatch.setattr(tables, "BROADCAST_IDS", limit)
    filtered_df = tables.filter_by_ids(spark.range(5), "id", spark.range(3), "anti")
    assert_same_rows(filtered_df, [(3,), (4,)])
    assert join in filtered_df._jdf.queryExecution().executedPlan().toString()


def test_hash_sample_selects_distinct_rows_with_lowest_hashes_regardless_of_partitioning(
    spark,
):
    df = spark.range(9000).select(F.least("id", F.lit(6000)).alias("id"))
    expected_df = (
        df.distinct().orderBy(F.shiftrightunsigned(F.xxhash64("id"), 11)).limit(300)
    )
    assert_same_rows(
        tables.hash_sample(df.repartition(5), F.col("id"), 300).drop("position"),
        expected_df,
    )


def test_sum_over_tasks_does_not_copy_large_result_on_driver(spark):
    def compute_partial_sum(batches):
        return np.full(2**22, sum(map(len, batches)) / 10, np.float32)

    tracemalloc.start()
    try:
        total = sum_over_tasks(
            spark.range(3, numPartitions=3), compute_partial_sum, (2**22,)
        )
        current_bytes, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (total == 3 * float(np.float32(0.1))).all()
    assert peak_bytes - current_bytes < total.nbytes / 4


def test_arrow_uses_system_allocator_in_workers(spark):
    def get_allocator_names(texts):
        return [[pa.default_memory_pool().backend_name] * len(texts)]

    assert_same_rows(
        map_texts(
            spark.sql("SELECT '' AS text"),
            "text",
            [],
            "name string",
            get_allocator_names,
        ),
        [("system",)],
    )
