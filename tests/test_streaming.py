"""Tests that streaming jobs match batch results regardless of batching, arrival order or crashes."""

import os
from collections import defaultdict
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from arrivalcast.errors import MissingInputError, StorageError
from arrivalcast.queries.deliveries_sql import TYPED_DELIVERIES
from arrivalcast.queries.scoring_sql import SCORING_TABLE
from arrivalcast.schema import LABEL
from arrivalcast.sources.tables import load_table, get_table_path
from arrivalcast.streaming.deliveries import DeliveredFlights
from arrivalcast.streaming.distinct import FlightDeduplicator
from arrivalcast.streaming.monitors import (
    DailyErrorMonitor,
    PlaneCoverageMonitor,
    RouteMeanMonitor,
)
from arrivalcast.streaming.predictions import StreamingPredictor
from arrivalcast.streaming.runner import StreamTarget, read_flight_stream
from arrivalcast.streaming.totals import RunningTotals
from tests import awkward
from tests.brute_force import query_pandas, add_predictions, rmse, to_tuples
from tests.compare import assert_matches_sql, assert_same_rows

OLD_TIMESTAMP = 10**9


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


@pytest.fixture
def target(spark, tmp_path):
    return StreamTarget(spark, str(tmp_path / "job"))


@pytest.fixture
def planes(spark, awkward_dir):
    return load_table(spark, awkward_dir, "planes")


@pytest.fixture
def arrivals(awkward_dir):
    return pq.read_table(get_table_path(awkward_dir, "new_flights")).to_pylist()


@pytest.fixture
def replay(spark, landing, target):
    """Stream records as three files plus an empty one, simulating a crash midway and backdating the later files."""

    def run(records, start_query):
        pq.write_table(awkward.make_arrow_table(records[0::3]), landing / "0.parquet")
        pq.write_table(awkward.make_arrow_table(records[1::3]), landing / "1.parquet")
        start_query(
            read_flight_stream(spark, str(landing), files_per_batch=1)
        ).awaitTermination()
        delete_last_commit(target)
        for name, chunk in (("2.parquet", records[2::3]), ("empty.parquet", [])):
            pq.write_table(awkward.make_arrow_table(chunk), landing / name)
            os.utime(landing / name, (OLD_TIMESTAMP, OLD_TIMESTAMP))
        start_query(
            read_flight_stream(spark, str(landing), files_per_batch=1)
        ).awaitTermination()

    return run


def delete_last_commit(target):
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    last_commit = max(Path(target.folder, "checkpoint", "commits").glob("[0-9]*"))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def filter_completed_flights(records):
    return [
        record for record in records if record["Cancelled"] == record["Diverted"] == 0
    ]


def test_deduplicator_emits_each_record_once(target, arrivals, replay):
    # These two records differ only in which column is null.
    arrivals += [
        awkward.make_flight(CarrierDelay=9),
        awkward.make_flight(WeatherDelay=9),
    ]
    job = FlightDeduplicator(target)
    replay(arrivals, job.start)
    assert_same_rows(job.read(), {tuple(record.values()) for record in arrivals})


def test_deduplicator_reads_and_compacts_only_affected_day_partitions(
    spark, target, landing
):
    job = FlightDeduplicator(target)
    index_dir = Path(target.folder, "index")

    def ingest_batches(batches):
        for name, records in batches.items():
            pq.write_table(
                awkward.make_arrow_table(records), landing / f"{name}.parquet"
            )
        job.start(
            read_flight_stream(spark, str(landing), files_per_batch=1)
        ).awaitTermination()

    ingest_batches({"first": [awkward.make_flight(DayofMonth=1)]})
    # Corrupt the first day's index file so that any batch reading it would fail.
    (first_day_file,) = index_dir.rglob("*.parquet")
    first_day_file.write_text("garbled")
    ingest_batches(
        {
            n: [awkward.make_flight(FlightNum=n), awkward.make_flight(FlightNum=n + 1)]
            for n in range(6)
        }
    )
    assert job.read().count() == 1 + 7
    assert len(list(index_dir.rglob("*.parquet"))) == 1 + 2


def test_skewed_tail_number_is_distributed_across_tasks(
    spark, target, landing, planes, model_folder, configure
):
    # The model's category levels fit under this broadcast threshold, but the padded planes table does not.
    configure("spark.sql.autoBroadcastJoinThreshold", "64k")
    configure("spark.sql.adaptive.enabled", False)
    padding_df = spark.range(50_000).selectExpr(
        "md5(string(id)) AS tailnum", "'1990' AS year", "'m' AS manufacturer"
    )
    for i in range(8):
        pq.write_table(
            awkward.make_arrow_table([awkward.make_flight(TailNum="0")] * 50),
            landing / f"{i}.parquet",
        )
    lookup_df = planes.select(padding_df.columns).union(padding_df)
    StreamingPredictor(target).start(
        read_flight_stream(spark, str(landing)), lookup_df, model_folder
    ).awaitTermination()
    rows_per_task = [
        pq.read_metadata(file).num_rows
        for file in Path(target.table).rglob("*.parquet")
    ]
    assert sum(rows_per_task) == 400 and max(rows_per_task) <= 200


def test_predictor_scores_labelled_and_unlabelled_flights(
    target, awkward_dir, arrivals, planes, model_folder, dense_ridge, replay
):
    job = StreamingPredictor(target)
    assert job.read().isEmpty()
    replay(arrivals, lambda flights: job.start(flights, planes, model_folder))
    labelled_sql = (
        f"SELECT * REPLACE (coalesce({LABEL}, 99999) AS {LABEL}) FROM main.new_flights"
    )
    scoring_pdf = query_pandas(
        f"WITH new_flights AS ({labelled_sql}) FROM ({SCORING_TABLE})", awkward_dir
    )
    scoring_pdf[LABEL] = (
        scoring_pdf[LABEL]
        .astype("Int64")
        .mask(scoring_pdf[LABEL] == 99999)
        .to_numpy(object, na_value=None)
    )
    assert scoring_pdf[LABEL].isna().any()
    assert_same_rows(
        job.read(), to_tuples(add_predictions(dense_ridge, scoring_pdf)), tolerance=1e-7
    )


def test_late_records_are_aggregated_by_event_date(
    target, awkward_dir, planes, model_folder, dense_ridge, replay
):
    date_cases = {
        date(2008, 2, 29): [(2008, 2, 29)] * 4,
        date(1, 1, 1): [(1, 1, 1)],
        date(9999, 12, 31): [(9999, 12, 31)],
        None: [(2007, 2, 29), (2008, None, 3), (10000, 1, 1), (0, 1, 1)],
    }
    records = [
        awkward.make_flight(
            Year=year,
            Month=month,
            DayofMonth=day,
            TailNum="UNLISTED",
            ArrDelay=7 * delay,
        )
        for dates in date_cases.values()
        for delay, (year, month, day) in enumerate(dates)
    ]
    job = DailyErrorMonitor(target)
    replay(
        [*records, awkward.make_flight(ArrDelay=None)],
        lambda flights: job.start(flights, planes, model_folder),
    )

    input_pdf = awkward.make_arrow_table(records).to_pandas().fillna({"Month": 7})
    scored_pdf = add_predictions(
        dense_ridge, input_pdf.assign(DepHour=9, PlaneAge=7, PlaneManufacturer="boeing")
    )
    event_dates = [day for day, dates in date_cases.items() for _ in dates]
    expected = []
    for day in date_cases:
        day_pdf = scored_pdf[[event_date == day for event_date in event_dates]]
        bias = float((day_pdf["prediction"] - day_pdf[LABEL]).mean())
        expected.append(
            (day, len(day_pdf), bias, rmse(day_pdf["prediction"], day_pdf[LABEL]))
        )
    assert_same_rows(job.read(), expected, tolerance=1e-7)


def test_coverage_counts_each_flight_once(target, arrivals, planes, replay):
    job = PlaneCoverageMonitor(target)
    replay(arrivals, lambda flights: job.start(flights, planes))
    known_tails = {
        plane["tailnum"].strip(" ").upper()
        for plane in awkward.planes()
        if None not in plane.values()
    }
    unmatched_flags = defaultdict(list)
    for record in filter_completed_flights(arrivals):
        carrier, tail = (
            record[column] and record[column].strip(" ")
            for column in ("UniqueCarrier", "TailNum")
        )
        unmatched_flags[record["Year"], record["Month"], carrier].append(
            tail is None or tail.upper() not in known_tails
        )
    expected = [
        (*key, len(flags), sum(flags), sum(flags) / len(flags))
        for key, flags in unmatched_flags.items()
    ]
    assert_same_rows(job.read(), expected)


def test_route_means_match_batch_aggregation(
    spark, target, awkward_dir, arrivals, replay
):
    job = RouteMeanMonitor(target)
    replay(
        arrivals,
        lambda flights: job.start(flights, load_table(spark, awkward_dir, "flights")),
    )
    expected_sql = """
        SELECT Origin, Dest, count(*) AS flight_count, count(CRSElapsedTime) AS timed_count,
               round(avg(CRSElapsedTime))::INT AS route_mean
        FROM (FROM flights UNION ALL FROM new_flights) WHERE Cancelled = 0 AND Diverted = 0 GROUP BY ALL"""
    assert_matches_sql(job.read(), expected_sql, awkward_dir)


def test_each_delivered_file_is_loaded_once(target, awkward_dir, landing, reports):
    job = DeliveredFlights(target)
    files = list(awkward.make_delivery_files().items())
    awkward.write_files(landing, dict(files[:5]))
    awkward.write_truncated_file(landing / "cut.csv.bz2")
    job.start(str(landing), files_per_batch=3).awaitTermination()
    delete_last_commit(target)
    awkward.write_files(landing, dict(files[5:]))
    job.start(str(landing)).awaitTermination()
    assert_matches_sql(job.read(), TYPED_DELIVERIES, awkward_dir)
    assert "lacking.csv, which lacks the columns Origin, Dest, TaxiOut" in reports.text
    assert "cut.csv.bz2, which is unreadable" in reports.text


def test_running_query_ingests_backdated_file(
    spark, tmp_path, landing, planes, without_broadcast
):
    job = PlaneCoverageMonitor(
        StreamTarget(spark, str(tmp_path / "job"), interval="100 milliseconds")
    )
    pq.write_table(
        awkward.make_arrow_table([awkward.make_flight()]), landing / "recent.parquet"
    )
    query = job.start(read_flight_stream(spark, str(landing)), planes)
    try:
        query.processAllAvailable()
        pq.write_table(
            awkward.make_arrow_table([awkward.make_flight(TailNum=None)]),
            tmp_path / "old.parquet",
        )
        os.utime(tmp_path / "old.parquet", (OLD_TIMESTAMP, OLD_TIMESTAMP))
        (tmp_path / "old.parquet").rename(landing / "old.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(job.read(), [(2008, 3, "C1", 2, 1, 0.5)])


def test_running_totals_reject_mismatched_checkpoint(spark, target, landing):
    totals = RunningTotals(target, ["Year"], {"flights": "count(*)"})
    with pytest.raises(MissingInputError):
        totals.read()
    totals.follow(
        read_flight_stream(spark, str(landing)), lambda batch: batch
    ).awaitTermination()
    assert totals.read().isEmpty()
    with pytest.raises(
        StorageError, match="holds 0 batches, but the checkpoint is at 5"
    ):
        totals.add(spark.range(1).toDF("Year"), 5)
