"""Streaming ingestion of CSV deliveries from a landing directory into one typed table."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from arrivalcast.jobs.ingest import read_deliveries
from arrivalcast.schema import FLIGHT_TYPES
from arrivalcast.sources.csv_files import CsvFiles
from arrivalcast.sources.scratch import temporary_folder
from arrivalcast.sources.storage import escape_glob
from arrivalcast.sources.tables import write_table
from arrivalcast.streaming.runner import (
    FILES_PER_BATCH,
    StreamTarget,
    create_file_stream_reader,
)

_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


class DeliveredFlights:
    """Ingests delivered files as typed records. Unreadable files and those missing flight columns are reported.

    The stream carries only the paths of new files. Their contents are read as in a batch job, so
    each file has its own header and large files are split across tasks. Each micro-batch writes its own
    table partition, which is overwritten on replay. For ``parts_as_one`` see ``CsvFiles.read``.
    """

    def __init__(self, target: StreamTarget, *, parts_as_one: bool = False):
        self._target = target
        self._parts_as_one = parts_as_one

    def start(
        self, landing_dir: str, files_per_batch: int = FILES_PER_BATCH
    ) -> StreamingQuery:
        """Start ingesting the files that arrive in ``landing_dir`` or its subdirectories."""
        files_df = create_file_stream_reader(self._target.spark, files_per_batch).load(
            landing_dir, "binaryFile", _FILE_SCHEMA
        )
        return self._target.start(
            files_df.select("path").writeStream.foreachBatch(self.add)
        )

    def add(self, paths_df: DataFrame, batch_id: int) -> None:
        """Ingest the files of one micro-batch. ``maxFilesPerTrigger`` bounds the number of paths collected."""
        spark = self._target.spark
        if paths := [escape_glob(row.path) for row in paths_df.collect()]:
            with temporary_folder(spark) as temp_dir:
                csv_files = CsvFiles.read(
                    spark,
                    paths,
                    temp_dir,
                    parts_as_one=self._parts_as_one,
                    skip_unreadable=True,
                )
                write_table(
                    read_deliveries(csv_files), f"{self._target.table}/batch={batch_id}"
                )

    def read(self) -> DataFrame:
        """Return all records ingested so far, each with its source ``file_name``."""
        return self._target.read({"file_name": "string", **FLIGHT_TYPES})
