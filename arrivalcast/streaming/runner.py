"""Helpers for reading file streams and starting checkpointed streaming queries."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from arrivalcast.functions.sql import to_ddl
from arrivalcast.schema import STORED_FLIGHT_TYPES
from arrivalcast.sources.storage import Location
from arrivalcast.sources.tables import read_with_schema, create_stats_table

# Maximum files per micro-batch. A larger backlog is spread over several batches; no file is skipped.
FILES_PER_BATCH = 1000

# By default Spark ignores files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class StreamTarget:
    """The output directory and trigger interval of a streaming job.

    ``interval`` is a duration such as ``5 minutes``. If omitted, the job processes all available
    input and then stops (``availableNow``), which suits scheduled runs.
    """

    spark: SparkSession
    folder: str
    interval: str | None = None

    @property
    def table(self) -> str:
        """The path of the job's output table."""
        return f"{self.folder}/table"

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start the query, resuming from its checkpoint if one exists."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def read(self, column_types: Mapping[str, str]) -> DataFrame:
        """Read the given columns from the output table, or return an empty DataFrame if it does not exist yet."""
        if not Location(self.spark, self.table).exists():
            return create_stats_table(self.spark, [], to_ddl(column_types))
        return read_with_schema(
            self.spark, self.table, to_ddl(column_types)
        ).selectExpr(*column_types)


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int = FILES_PER_BATCH
) -> DataStreamReader:
    """Create a stream reader that discovers files recursively and reads each once, regardless of its age."""
    options = {
        "maxFilesPerTrigger": files_per_batch,
        "maxFileAge": _MAX_FILE_AGE,
        "recursiveFileLookup": True,
    }
    return spark.readStream.options(**options)


def read_flight_stream(
    spark: SparkSession, landing_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream flight records from the Parquet files in ``landing_dir``, using the declared schema."""
    return (
        create_file_stream_reader(spark, files_per_batch)
        .schema(to_ddl(STORED_FLIGHT_TYPES))
        .parquet(landing_dir)
    )
