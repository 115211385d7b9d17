"""Persisted stages of a long-running job, with completion markers to detect partial writes."""

import json
from collections.abc import Mapping
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from arrivalcast.errors import MissingInputError
from arrivalcast.sources.storage import Location
from arrivalcast.sources.tables import (
    SIDECAR_FILE_PREFIX,
    read_with_schema,
    write_table,
)

COMPLETION_MARKER = f"{SIDECAR_FILE_PREFIX}finished.json"


class StageStore:
    """A directory with one Parquet table per stage.

    A stage is complete when its completion marker exists and the recorded file count matches the part files.
    The marker is written last, so a failure at any earlier point leaves the stage incomplete.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._root = Location(spark, folder)

    def path(self, stage: str) -> str:
        return (self._root / stage).path

    def save(self, stage: str, df: DataFrame, **metadata: Any) -> DataFrame:
        """Write a stage and mark it complete."""
        return self.finish(stage, write_table(df, self.path(stage)), **metadata)

    def finish(self, stage: str, saved_df: DataFrame, **metadata: Any) -> DataFrame:
        """Write the completion marker for ``saved_df``, which must already be stored at the stage's path."""
        marker = {
            "files": self._file_count(stage),
            "schema": saved_df.schema.jsonValue(),
            **metadata,
        }
        (self._root / stage / COMPLETION_MARKER).write_text(json.dumps(marker))
        return saved_df

    def receipt(self, stage: str) -> dict[str, Any] | None:
        """Return the parsed completion marker with its metadata, or None if the stage is incomplete."""
        marker_file = self._root / stage / COMPLETION_MARKER
        if not marker_file.exists():
            return None
        try:
            marker = json.loads(marker_file.read_text())
        except (ValueError, Py4JJavaError):
            return None
        return marker if marker["files"] == self._file_count(stage) else None

    def is_finished(
        self, stage: str, inputs: Mapping[str, str | None] | None = None
    ) -> bool:
        """Return whether the stage is complete and, if ``inputs`` is given, was saved with the same inputs.

        ``inputs`` maps paths to content digests. None marks an input that no longer exists and matches any digest.
        """
        marker = self.receipt(stage)
        if marker is None or inputs is None:
            return marker is not None
        recorded_inputs = marker.get("inputs")
        if (
            not isinstance(recorded_inputs, dict)
            or recorded_inputs.keys() != inputs.keys()
        ):
            return False
        return all(
            digest in (None, recorded_inputs[path]) for path, digest in inputs.items()
        )

    def read(self, stage: str) -> DataFrame:
        """Read the output of a completed stage."""
        marker = self.receipt(stage)
        if marker is None:
            raise MissingInputError(f"no finished stage at {self.path(stage)}")
        return read_with_schema(
            self.spark, self.path(stage), StructType.fromJson(marker["schema"])
        )

    def _file_count(self, stage: str) -> int:
        return (self._root / stage).entry_count("part-*")
