"""Test the audit of flights that become duplicates once their identifiers are dropped. All flights are synthetic."""

import pytest
from pyspark.sql import functions as F

from arrivalcast.functions.sql import to_ddl
from arrivalcast.operators import skew
from arrivalcast.plans.audits import count_duplicates_without_identifiers
from arrivalcast.schema import FLIGHT_COLUMNS, STORED_FLIGHT_TYPES
from tests.awkward import make_flight
from tests.compare import assert_same_rows

# Enough distinct flights that a few duplicates do not count as skew.
LARGE_ROW_COUNT = 50_000


def run_audit(spark, flights, num_filler_rows=0):
    """Run the audit on ``flights`` plus ``num_filler_rows`` distinct flights of carrier C1."""
    default_columns = {
        column: F.lit(value).cast(STORED_FLIGHT_TYPES[column])
        for column, value in make_flight().items()
    }
    filler_df = (
        spark.range(num_filler_rows)
        .withColumns(default_columns | {"DepTime": F.col("id").cast("int")})
        .drop("id")
    )
    return count_duplicates_without_identifiers(
        spark.createDataFrame(flights, to_ddl(STORED_FLIGHT_TYPES)).unionByName(
            filler_df
        )
    )


def test_mostly_distinct_flights_are_shuffled_once(spark, capsys):
    run_audit(
        spark, [make_flight(), make_flight(), make_flight(FlightNum=2)], LARGE_ROW_COUNT
    ).explain()
    plan_lines = capsys.readouterr().out.splitlines()
    assert sum("Exchange" in line and "DepTime" in line for line in plan_lines) == 1


def test_mostly_duplicate_flights_are_aggregated_without_sorting(spark, capsys):
    run_audit(
        spark, [make_flight(DepTime=dep_time) for dep_time in range(90)], 100
    ).explain()
    assert "Sort" not in capsys.readouterr().out


@pytest.mark.parametrize("others", [1, LARGE_ROW_COUNT])
def test_counts_nulls_and_duplicates_consistently_across_input_sizes(spark, others):
    null_flight = dict.fromkeys(FLIGHT_COLUMNS) | {"Cancelled": 0, "Diverted": 0}
    override_pairs = {
        "copy": ({}, {}),
        "corrected": ({"ArrTime": 1100}, {"ArrTime": 1105}),
        "number": ({}, {"FlightNum": 2**40}),
        "no number": ({}, {"FlightNum": None}),
        "no tail": ({"TailNum": ""}, {"TailNum": None}),
        "padded": ({}, {"Origin": "A0 "}),
        "moved null": (
            {"ArrDelay": 5, "DepDelay": None},
            {"ArrDelay": None, "DepDelay": 5},
        ),
        "not flown": ({"Cancelled": 1}, {"Diverted": None}),
    }
    flights = [
        make_flight(UniqueCarrier=carrier, **overrides)
        for carrier, pair in override_pairs.items()
        for overrides in pair
    ]
    expected = [
        ("C1", others, others, others, 0),
        *((carrier, 4, 1, 1, 0) for carrier in (None, "copy", "corrected")),
        *((carrier, 4, 2, 1, 1) for carrier in ("number", "no number", "no tail")),
        *((carrier, 4, 2, 2, 0) for carrier in ("padded", "moved null")),
    ]
    assert_same_rows(
        run_audit(spark, [*flights, null_flight, null_flight] * 2, others), expected
    )


def test_carrier_counts_include_skewed_and_non_skewed_records(spark):
    non_skewed_flights = [make_flight(DepTime=0), make_flight(DepTime=1, TailNum="T2")]
    exact_duplicates = [make_flight(Origin="A2")] * 500
    near_duplicates = [
        make_flight(Origin="A3", FlightNum=number) for number in range(500)
    ]
    expected = (
        "C1",
        LARGE_ROW_COUNT + 1002,
        LARGE_ROW_COUNT + 502,
        LARGE_ROW_COUNT + 2,
        500,
    )
    assert_same_rows(
        run_audit(
            spark,
            non_skewed_flights + exact_duplicates + near_duplicates,
            LARGE_ROW_COUNT,
        ),
        [expected],
    )


@pytest.mark.parametrize("flights", [[], [make_flight(Cancelled=1)]])
def test_audit_is_empty_without_completed_flights(spark, flights):
    assert_same_rows(run_audit(spark, flights), [])


@pytest.mark.parametrize("hot", ["-1", "NULL"])
def test_skew_condition_matches_all_hot_key_rows_with_few_false_positives(spark, hot):
    df = spark.range(50_000).selectExpr(f"if(id % 5 = 0, {hot}, id) AS key")
    non_skewed_df = df.filter(~skew.build_skew_condition(df, ["key"]))
    assert non_skewed_df.filter(f"key <=> {hot}").isEmpty()
    assert non_skewed_df.count() > 39_800


def test_skew_condition_detects_hot_key_when_other_keys_dominate_its_hash_range(
    spark, monkeypatch
):
    # Use few hash ranges so that each holds as many rows as it would in a very large table.
    monkeypatch.setattr(skew, "_HASH_RANGES", 4)
    df = spark.range(4_000_000).selectExpr("if(id < 60000, -1, id) AS key")
    non_skewed_df = df.filter(~skew.build_skew_condition(df, ["key"]))
    assert non_skewed_df.filter("key = -1").isEmpty()
    assert non_skewed_df.count() > 2_900_000
