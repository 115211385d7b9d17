"""Tests for table I/O, scratch storage and persisted stages."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from arrivalcast.errors import MissingInputError, StorageError
from arrivalcast.reporting import NullCountMetrics, Tally
from arrivalcast.sources.inputs import is_parquet
from arrivalcast.sources.scratch import (
    materialize,
    get_checkpoint_dir,
    temporary_folder,
)
from arrivalcast.sources.stages import COMPLETION_MARKER, StageStore
from arrivalcast.sources.storage import Location
from arrivalcast.sources.tables import read_table, create_stats_table, write_table
from tests.compare import assert_same_rows


def test_write_table_overwrites_existing_output(spark, tmp_path):
    write_table(spark.range(10), str(tmp_path))
    write_table(spark.range(3), str(tmp_path))
    assert read_table(spark, str(tmp_path)).count() == 3


@pytest.mark.parametrize("name", ["notes.txt", "_notes.txt", "part-list.csv"])
def test_write_table_rejects_path_with_unrelated_files(spark, tmp_path, name):
    (tmp_path / name).write_text("keep me")
    for path in (tmp_path, tmp_path / name):
        with pytest.raises(StorageError):
            write_table(spark.range(1), str(path))
    assert (tmp_path / name).read_text() == "keep me"


def test_output_path_is_not_treated_as_glob(spark, tmp_path):
    assert write_table(spark.range(4), str(tmp_path / "run [1]")).count() == 4


def test_is_parquet_distinguishes_partitioned_parquet_from_csv(spark, tmp_path):
    df = spark.range(2).selectExpr("id", "id AS year")
    df.write.partitionBy("year").parquet(str(tmp_path / "table"))
    df.write.partitionBy("year").csv(str(tmp_path / "files"))
    assert is_parquet(
        spark, [str(tmp_path / "table"), str(tmp_path / "table" / "year=*")]
    )
    assert not is_parquet(spark, [str(tmp_path / "files")])


def test_missing_table_error_includes_path(spark, tmp_path):
    with pytest.raises(MissingInputError, match="nowhere"):
        read_table(spark, str(tmp_path / "nowhere"))


def test_stats_table_converts_nan_to_null_and_allows_empty_input(spark):
    assert_same_rows(
        create_stats_table(spark, [("a", float("nan"))], "k string, v double"),
        [("a", None)],
    )
    assert create_stats_table(spark, [], "k string, v double").count() == 0


def test_materialize_writes_to_checkpoint_dir(spark):
    (file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert get_checkpoint_dir(spark).removeprefix("file:") in file


def test_temporary_folder_cleanup_preserves_checkpoint_dir(spark):
    with temporary_folder(spark) as folder:
        write_table(spark.range(1), folder)
    assert (
        not Location(spark, folder).exists()
        and Location(spark, get_checkpoint_dir(spark)).exists()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(StorageError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_stage_completion_requires_marker_and_all_files(spark, tmp_path):
    store = StageStore(spark, str(tmp_path))
    saved_df = write_table(spark.range(8, numPartitions=2), store.path("first"))
    assert not store.is_finished("first")
    store.finish("first", saved_df, note=3)
    assert store.read("first").count() == 8 and store.receipt("first")["note"] == 3
    next(Path(store.path("first")).glob("part-*")).unlink()
    with pytest.raises(MissingInputError):
        store.read("first")


def test_stage_with_truncated_completion_marker_is_unfinished(spark, tmp_path):
    store = StageStore(spark, str(tmp_path))
    store.save("first", spark.range(1))
    # Simulate a partially written completion marker.
    (tmp_path / "first" / COMPLETION_MARKER).write_text('{"files"')
    assert not store.is_finished("first")


def test_null_counts_are_collected_during_write(spark, tmp_path):
    metrics = NullCountMetrics(
        spark.range(10).selectExpr("id", "nullif(id % 5, 0) AS gappy")
    )
    write_table(metrics.rows, str(tmp_path))
    assert metrics.counts() == (10, {"id": 0, "gappy": 2})


def test_observed_metrics_are_available_when_output_is_empty(spark, tmp_path):
    metrics = Tally(spark.range(10).selectExpr("id % 3 AS k"), {"rows": "count(*)"})
    write_table(metrics.rows.filter("k > 5").distinct(), str(tmp_path))
    assert metrics.result() == {"rows": 10}
