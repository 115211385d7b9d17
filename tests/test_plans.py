"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from arrivalcast.queries import (
    deliveries,
    lookups,
    preparation,
    profiles,
    scoring,
    training,
)
from arrivalcast.session import tune_shuffle_partitions

# The JVM does not JIT-compile methods whose bytecode exceeds this many bytes.
JIT_METHOD_SIZE_LIMIT = 8000


@pytest.fixture
def explained(spark, awkward_dir, capsys, configure):
    def explain(query, mode="simple"):
        configure("spark.sql.maxMetadataStringLength", 1000)
        configure("spark.sql.adaptive.enabled", False)
        query(spark, awkward_dir).explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        lookups.plane_lookup_normalized,
        lookups.airport_role_lookup,
        preparation.one_hot_encode,
        preparation.train_test_split,
        profiles.scoring_outlier_screen,
        deliveries.incoming_csv_typed_scan,
        scoring.scoring_table_job,
    ],
)
def test_row_level_queries_avoid_shuffles_and_python_udfs(explained, query):
    assert not re.search(r"\bExchange|Python|NestedLoop|Cartesian", explained(query))


def test_scan_uses_predicate_pushdown_and_column_pruning(explained):
    pushed_filters, read_schema = re.search(
        r"PushedFilters: (.*), ReadSchema: (.*)", explained(preparation.route_slice)
    ).groups()
    assert all(
        f"EqualTo({operands})" in pushed_filters
        for operands in ("Cancelled,0", "Diverted,0", "Origin,Q1H", "Dest,A4N")
    )
    assert "ArrDelay" not in read_schema


@pytest.mark.parametrize(
    "query",
    [
        profiles.numeric_moments,
        profiles.category_discrimination,
        lookups.unmatched_lookup_keys,
    ],
)
def test_multiple_columns_are_profiled_in_one_scan(explained, query):
    assert explained(query).count("/flights.parquet") == 1


def test_lookup_above_broadcast_threshold_uses_salted_join(
    explained, without_broadcast
):
    assert re.search(
        r"SortMergeJoin \[TailNum#\d+, _salt", explained(lookups.plane_lookup_exact)
    )


@pytest.mark.parametrize(
    "query",
    [
        training.outlier_tagged_table,
        deliveries.sanitize_and_recast,
        preparation.fold_assignment,
    ],
)
def test_wide_projections_stay_within_jit_method_size_limit(explained, query):
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", explained(query, "codegen"))
    assert max(map(int, method_sizes)) <= JIT_METHOD_SIZE_LIMIT


def test_shuffle_partitions_scale_with_input_size_unless_set_explicitly(spark):
    session = spark.newSession()
    key = "spark.sql.shuffle.partitions"
    session.conf.set(key, 8)
    tune_shuffle_partitions(session, 2**40)
    assert session.conf.get(key) == "8"
    session.conf.unset(key)
    tune_shuffle_partitions(session, 2**20)
    assert session.conf.get(key) == "200"
    tune_shuffle_partitions(session, 2**40)
    assert session.conf.get(key) == "32768"
