"""Scratch directories and intermediate tables on shared storage, which survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from arrivalcast.errors import StorageError
from arrivalcast.sources.storage import Location
from arrivalcast.sources.tables import write_table


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a single-machine session may go without."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise StorageError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


@dataclass(frozen=True)
class _ScratchFolder(Location):
    """A uniquely named directory that this application owns and can safely delete."""

    @classmethod
    def create(cls, spark: SparkSession) -> "_ScratchFolder":
        scratch_dir = cls(
            spark,
            f"{get_checkpoint_dir(spark).rstrip('/')}/arrivalcast-{uuid.uuid4().hex}",
        )
        fs, path = scratch_dir.resolve()
        fs.mkdirs(path)
        fs.deleteOnExit(path)
        return scratch_dir

    def remove(self) -> None:
        fs, path = self.resolve()
        fs.cancelDeleteOnExit(path)
        fs.delete(path, True)


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory that is deleted when the application exits."""
    return _ScratchFolder.create(spark).path


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a new, empty directory that is deleted when the context exits."""
    scratch_dir = _ScratchFolder.create(spark)
    try:
        yield scratch_dir.path
    finally:
        scratch_dir.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to scratch storage and read it back, truncating its lineage to avoid recomputation."""
    return write_table(df, create_scratch_dir(df.sparkSession))
