"""Tests for direct and staged training table builds and the exploration report."""

import bz2
import shutil
from pathlib import Path

import pytest

from arrivalcast.errors import SingularCovarianceError
from arrivalcast.jobs.training_table import (
    STAGES,
    build_from_files,
    build_in_stages,
    build_training_table,
)
from arrivalcast.queries.lookups_sql import LOOKUP_COVERAGE
from arrivalcast.queries.training import full_exploration_report
from arrivalcast.queries.training_sql import (
    COMPLETED_FLIGHTS,
    MOMENTS_AND_CORRELATIONS,
    TRAINING_TABLE,
)
from arrivalcast.schema import CODE_COLUMNS
from arrivalcast.sources.stages import StageStore
from arrivalcast.sources.tables import load_tables, get_table_path, write_table
from tests import awkward
from tests.brute_force import query_pandas
from tests.compare import assert_matches_sql, connect


@pytest.fixture(scope="module")
def lookups(awkward_dir):
    return get_table_path(awkward_dir, "planes"), get_table_path(
        awkward_dir, "airports"
    )


def get_stage_actions(stage_reports):
    return [report.action for report in stage_reports]


def test_build_from_compressed_files_is_deterministic(
    spark, awkward_dir, lookups, tmp_path, reports
):
    # Empty CSV fields are read as null, so empty strings do not round-trip.
    nullif_exprs = ", ".join(
        f"nullif({column}, '') AS {column}" for column in ("TailNum", *CODE_COLUMNS)
    )
    flights_sql = f"SELECT * REPLACE ({nullif_exprs}) FROM main.flights"
    with connect(awkward_dir) as connection:
        flights = connection.sql(flights_sql)
        lines = [
            awkward.csv_line(dict(zip(flights.columns, row)))
            for row in flights.fetchall()
        ]
    files = [tmp_path / f"{i}.csv.bz2" for i in range(3)]
    for i, file in enumerate(files):
        file.write_bytes(
            bz2.compress("\n".join([awkward.CSV_HEADER, *lines[i::3]]).encode())
        )
    for paths in (files, files[::-1]):
        training_df = build_from_files(
            spark, list(map(str, paths)), *lookups, str(tmp_path / "table")
        )
        assert_matches_sql(
            training_df,
            f"WITH flights AS ({flights_sql}) FROM ({TRAINING_TABLE})",
            awkward_dir,
        )

    assert f"loaded {len(lines):,} flights" in reports.text
    assert f"training table: {training_df.count():,} rows" in reports.text
    completed_sql = f"WITH flights AS ({flights_sql}) SELECT *, 0 Cancelled, 0 Diverted FROM ({COMPLETED_FLIGHTS})"
    coverage = query_pandas(
        f"WITH flights AS ({completed_sql}) FROM ({LOOKUP_COVERAGE})", awkward_dir
    )
    for lookup, _, missing_count, missing_rate in coverage.itertuples(index=False):
        assert f"{lookup} {missing_count:,} ({missing_rate:.2%})" in reports.text


def test_interrupted_build_resumes_without_source_flights(
    spark, awkward_dir, lookups, tmp_path
):
    flights_path = Path(shutil.copy(get_table_path(awkward_dir, "flights"), tmp_path))
    store = StageStore(spark, str(tmp_path / "stages"))
    first_report = next(build_in_stages(store, [str(flights_path)], *lookups))
    # Simulate an interrupted save, which leaves data files without a completion marker.
    write_table(spark.range(5), store.path("enriched"))
    flights_path.unlink()

    second_run = list(build_in_stages(store, [str(flights_path)], *lookups))
    assert get_stage_actions([first_report, *second_run]) == [
        "built",
        "reused",
        "built",
        "built",
    ]
    assert_matches_sql(store.read("training"), TRAINING_TABLE, awkward_dir)
    expected = query_pandas(TRAINING_TABLE, awkward_dir)
    assert second_run[-1] == (
        "training",
        "built",
        len(expected),
        expected["ArrDelay"].sum(),
    )
    assert list(build_in_stages(store, [str(flights_path)], *lookups)) == [
        r._replace(action="reused") for r in second_run
    ]


def test_stages_built_from_different_inputs_are_not_reused(
    spark, awkward_dir, lookups, tmp_path
):
    store = StageStore(spark, str(tmp_path))
    for stage in STAGES:
        store.save(
            stage, spark.range(1), inputs=dict.fromkeys(["other flights", *lookups])
        )
    assert (
        get_stage_actions(
            build_in_stages(store, [get_table_path(awkward_dir, "flights")], *lookups)
        )
        == ["built"] * 3
    )


def test_new_input_file_rebuilds_dependent_stages(
    spark, awkward_dir, lookups, tmp_path
):
    store = StageStore(spark, str(tmp_path / "stages"))

    def add_files_and_build(filename, *tables):
        for table in tables:
            (tmp_path / table).mkdir(exist_ok=True)
            shutil.copy(get_table_path(awkward_dir, table), tmp_path / table / filename)
        return list(
            build_in_stages(
                store, [str(tmp_path / "flights")], str(tmp_path / "planes"), lookups[1]
            )
        )

    first_run = add_files_and_build("1.parquet", "flights", "planes")
    second_run = add_files_and_build("2.parquet", "flights")
    assert (
        get_stage_actions(second_run) == ["built"] * 3
        and second_run[0].row_count == 2 * first_run[0].row_count
    )
    assert get_stage_actions(add_files_and_build("2.parquet", "planes")) == [
        "reused",
        "built",
        "built",
    ]


def test_singular_covariance_fails_build_before_overwriting_output(
    spark, awkward_dir, tmp_path
):
    flights, planes, airports = load_tables(
        spark, awkward_dir, "flights", "planes", "airports"
    )
    existing_df = write_table(spark.range(3), str(tmp_path))
    with pytest.raises(SingularCovarianceError, match="ArrDelay"):
        build_training_table(
            flights.withColumn("ArrDelay", flights.DepDelay + 4),
            planes,
            airports,
            str(tmp_path),
        )
    assert existing_df.count() == 3


@pytest.mark.side_by_side
def test_exploration_report_has_all_sections_and_matches_individual_reports(
    spark, awkward_dir
):
    report_df = full_exploration_report(spark, awkward_dir)
    values_by_key = {row[:3]: row[3:] for row in report_df.collect()}
    assert len(values_by_key) == report_df.count()
    assert len({section for section, _, _ in values_by_key}) == 18
    assert values_by_key["columns of flights", "FlightNum", "data_type"] == (
        None,
        "bigint",
    )
    assert values_by_key["outliers", "inlier", "row_count"] == (
        len(query_pandas(TRAINING_TABLE, awkward_dir)),
        None,
    )
    moments = report_df.where("section = 'moments and correlations'").selectExpr(
        "subject AS feature", "statistic", "value"
    )
    assert_matches_sql(moments, MOMENTS_AND_CORRELATIONS, awkward_dir)
