"""Test the CLI end to end, from raw inputs to predictions, including exit codes."""

import bz2
import shutil

import pytest

from arrivalcast.cli import main
from arrivalcast.queries.catalog import QUERIES
from arrivalcast.queries.profiles_sql import MOMENTS
from arrivalcast.queries.scoring_sql import FILLED_WITH_LEARNED_VALUES
from arrivalcast.sources.tables import read_table, get_table_path, write_table
from tests import awkward
from tests.compare import assert_matches_sql, assert_same_rows


@pytest.fixture
def run(spark):
    def run_command(name, /, **options):
        return main(
            [
                name,
                *(
                    f"--{option.replace('_', '-')}={value}"
                    for option, value in options.items()
                ),
            ]
        )

    return run_command


@pytest.fixture
def paths(awkward_dir):
    return {
        name: get_table_path(awkward_dir, name)
        for name in ("flights", "planes", "airports")
    }


@pytest.fixture
def delivered(tmp_path):
    (tmp_path / "delivered").mkdir()
    awkward.write_files(tmp_path / "delivered", awkward.make_delivery_files())
    return tmp_path / "delivered"


def test_pipeline_from_raw_flights_to_predictions(
    spark, run, paths, awkward_dir, tmp_path, capsys
):
    table_dir, model_dir, fill_values_dir, output_dir = (
        tmp_path / name for name in ("table", "model", "fills", "predictions")
    )
    assert run("build-table", **paths, output=table_dir) == 0
    assert run("learn-fill", table=table_dir, output=fill_values_dir) == 0
    assert run("train", table=table_dir, model=model_dir, candidate="tree_5") == 0
    assert run("explain-model", model=model_dir, output=tmp_path / "own") == 0
    assert "importance" in capsys.readouterr().out
    assert run("export-model", model=model_dir, export=tmp_path / "export") == 0
    assert (
        run("explain-model", model=tmp_path / "export", output=tmp_path / "exported")
        == 0
    )
    assert_same_rows(
        *(read_table(spark, str(tmp_path / name)) for name in ("exported", "own"))
    )

    flights_path = get_table_path(awkward_dir, "new_flights")
    assert (
        run(
            "score",
            flights=flights_path,
            planes=paths["planes"],
            model=model_dir,
            fill_values=fill_values_dir,
            output=output_dir,
        )
        == 0
    )
    predictions_df = read_table(spark, str(output_dir)).filter(
        "model = 'tree_5' AND prediction IS NOT NULL"
    )
    assert_matches_sql(
        predictions_df.drop("model", "prediction"),
        FILLED_WITH_LEARNED_VALUES,
        awkward_dir,
    )


@pytest.mark.parametrize(
    "file, status",
    [("regular.csv", 0), ("lacking.csv", 1), ("cancelled.csv", 1), ("absent", 1)],
)
def test_score_returns_expected_exit_code(
    run, paths, model_folder, delivered, file, status
):
    assert (
        run(
            "score",
            flights=delivered / file,
            planes=paths["planes"],
            model=model_folder,
        )
        == status
    )


def test_invalid_file_can_be_audited_and_rescued(
    spark, run, delivered, tmp_path, capsys
):
    assert run("check-files", files=delivered / "wide.csv") == 0
    assert run("check-files", files=delivered / "numbers.csv") == 1
    assert run("audit-values", files=delivered / "numbers.csv") == 0
    assert "padded_count" in capsys.readouterr().out
    assert (
        run(
            "rescue-files", files=delivered / "numbers.csv", output=tmp_path / "rescued"
        )
        == 0
    )
    assert (
        read_table(spark, str(tmp_path / "rescued")).filter("DepDelay = 12").count()
        == 1
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    "line, result, column",
    [
        ("load-history --files {csv} --output {out}", "", "TailNum"),
        ("infer-schema --files {csv} --output {out}", "", "inferred_type"),
        (
            "explore --flights {flights} {lookups} --carriers {carriers} --output {out}",
            "",
            "section",
        ),
        (
            "build-stages --flights {flights} {lookups} --stages {out}",
            "training",
            "PlaneAge",
        ),
        (
            "run-all --flights {flights} --new-flights {landing} {lookups} --folder {out}",
            "predictions",
            "model",
        ),
        (
            "search-grid --table {table} --model {out}/m --depths --folds 2 --output {out}/s",
            "s",
            "l1_share",
        ),
        (
            "backtest --flights {flights} {lookups} --year 2007 --output {out}",
            "",
            "bias",
        ),
        ("stream-ingest --landing {csv} --folder {out}", "table", "file_name"),
        ("stream-distinct --landing {landing} --folder {out}", "table", "TailNum"),
        (
            "stream-score --landing {landing} --planes {planes} --model {model} --folder {out}",
            "table",
            "prediction",
        ),
        (
            "stream-errors --landing {landing} --planes {planes} --model {model} --folder {out}",
            "table/odd",
            "error",
        ),
        (
            "stream-coverage --landing {landing} --planes {planes} --folder {out}",
            "table/odd",
            "without_plane",
        ),
        (
            "stream-routes --landing {landing} --flights {flights} --folder {out}",
            "table/odd",
            "minutes",
        ),
    ],
    ids=lambda value: value.partition(" ")[0],
)
def test_command_writes_output_table(
    spark,
    awkward_dir,
    table_folder,
    model_folder,
    tmp_path_factory,
    line,
    result,
    column,
):
    temp_dirs = {
        name: tmp_path_factory.mktemp(f"{line.split()[0]}-{name}")
        for name in ("csv", "landing", "out")
    }
    table_paths = {
        name: get_table_path(awkward_dir, name)
        for name in ("flights", "planes", "airports", "carriers")
    }
    awkward.write_files(
        temp_dirs["csv"], {"regular.csv": awkward.make_delivery_files()["regular.csv"]}
    )
    shutil.copy(get_table_path(awkward_dir, "new_flights"), temp_dirs["landing"])
    args = line.replace("{lookups}", "--planes {planes} --airports {airports}").split()
    assert (
        main(
            [
                arg.format(
                    **temp_dirs, **table_paths, table=table_folder, model=model_folder
                )
                for arg in args
            ]
        )
        == 0
    )
    assert (
        not read_table(spark, str(temp_dirs["out"] / result)).select(column).isEmpty()
    )


def test_queries_run_by_name(spark, run, awkward_dir, tmp_path, capsys):
    assert run("list-queries") == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
    assert run("query", name="numeric_moments", data=awkward_dir, output=tmp_path) == 0
    assert_matches_sql(read_table(spark, str(tmp_path)), MOMENTS, awkward_dir)


def test_output_cannot_overwrite_input(spark, run, table_folder, model_folder, reports):
    assert run("learn-fill", table=table_folder, output=f"{table_folder}/") == 1
    assert run("train", table=table_folder, model=table_folder, candidate="ridge") == 1
    assert run("explain-model", model=model_folder, output=model_folder) == 1
    assert reports.text.count("both reading and writing") == 3


@pytest.mark.parametrize(
    "spelling",
    ["file:{}/raw/fl", "{}/x/../raw/./fl/", "{}/raw", "{}/raw/fl/in", "{}/link/fl"],
)
def test_detects_input_output_overlap_after_resolving_paths(
    spark, run, paths, tmp_path, reports, spelling
):
    raw_df = write_table(
        read_table(spark, paths["flights"]), str(tmp_path / "raw" / "fl")
    )
    (tmp_path / "link").symlink_to(tmp_path / "raw")
    assert (
        run(
            "build-table",
            **paths | {"flights": tmp_path / "raw" / "f?"},
            output=spelling.format(tmp_path),
        )
        == 1
    )
    assert "both reading and writing" in reports.text and not raw_df.isEmpty()


def test_large_delivery_report_is_not_truncated(
    spark, run, paths, model_folder, delivered, tmp_path
):
    files = {
        f"{number}.csv": [awkward.CSV_HEADER, awkward.csv_line(awkward.make_flight())]
        for number in range(150)
    }
    awkward.write_files(delivered, files)
    assert (
        run(
            "score",
            flights=delivered,
            planes=paths["planes"],
            model=model_folder,
            report=tmp_path / "report",
        )
        == 1
    )
    assert read_table(spark, str(tmp_path / "report")).count() == 150 + len(
        awkward.make_delivery_files()
    )


def test_run_all_accepts_compressed_deliveries(spark, run, paths, delivered, tmp_path):
    (delivered / "packed.csv.bz2").write_bytes(
        bz2.compress((delivered / "regular.csv").read_bytes())
    )
    assert run("run-all", **paths, new_flights=delivered, folder=tmp_path / "work") == 0
    predictions_df = read_table(spark, str(tmp_path / "work" / "predictions")).drop(
        "file_path"
    )
    file_names = "packed.csv.bz2", "regular.csv"
    compressed_df, uncompressed_df = (
        predictions_df.filter(f"file_name = '{name}'").drop("file_name")
        for name in file_names
    )
    assert not compressed_df.isEmpty()
    assert_same_rows(compressed_df, uncompressed_df)
