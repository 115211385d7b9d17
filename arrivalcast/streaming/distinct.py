"""Streaming deduplication of flight records, regardless of how late duplicates arrive."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from arrivalcast.operators.validation import conform_to_schema
from arrivalcast.schema import FLIGHT_COLUMNS, STORED_FLIGHT_TYPES
from arrivalcast.sources.scratch import temporary_folder
from arrivalcast.sources.storage import escape_glob
from arrivalcast.sources.tables import create_stats_table, write_table
from arrivalcast.streaming.runner import StreamTarget
from arrivalcast.streaming.totals import RunningTotals

# Flight date as yyyymmdd, or 0 if missing or out of range. This keeps the cardinality below 75,000.
_DAY = """if(Year BETWEEN 1900 AND 2099 AND Month BETWEEN 1 AND 12 AND DayofMonth BETWEEN 1 AND 31,
             Year * 10000 + Month * 100 + DayofMonth, 0)"""
_DIGEST_EXPR = f"unhex(sha2(to_json(struct({', '.join(FLIGHT_COLUMNS)})), 256))"
_INDEX_SCHEMA = "day int, digest binary"


class FlightDeduplicator:
    """Maintains a deduplicated table and an index of its records' SHA-256 digests, partitioned by flight day.

    No watermark could safely evict a record from a state store, so executors would have to hold all
    history. Duplicates share a flight day, so each micro-batch reads only the index partitions for the days
    it contains, then rewrites them compacted. Its cost scales with the size of those partitions,
    not the number of earlier batches.

    Each day alternates between two partitions. The number of batches that have updated the day selects the
    current one and is incremented last, so a replayed batch starts from the same index.
    """

    def __init__(self, target: StreamTarget):
        self._target = target
        self._index = f"{target.folder}/index"
        self._touches = RunningTotals(
            replace(target, folder=f"{target.folder}/days"),
            ["day"],
            {"touches": "count(*)"},
        )

    def start(self, flights_df: DataFrame) -> StreamingQuery:
        """Start deduplicating a stream of flights, keeping the first occurrence of each record."""
        conformed_df = conform_to_schema(
            flights_df, STORED_FLIGHT_TYPES, "the stream of flights"
        )
        self._touches.begin(create_stats_table(self._target.spark, [], "day int"))
        return self._target.start(conformed_df.writeStream.foreachBatch(self.add))

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append the records not seen in earlier batches. A replay overwrites the batch's previous output."""
        spark = self._target.spark
        if self._touches.holds(batch_id):
            return
        with temporary_folder(spark) as temp_dir:
            staged_df = write_table(
                batch_df.distinct().selectExpr(
                    "*", f"{_DAY} AS day", f"{_DIGEST_EXPR} AS digest"
                ),
                temp_dir,
            )
            day_versions_df = (
                staged_df.select("day")
                .distinct()
                .join(self._touches.read(), "day", "left")
            )
            day_versions = dict(day_versions_df.fillna(0).collect())
            seen_df = self._seen(day_versions)
            new_df = write_table(
                staged_df.join(seen_df, "digest", "anti"),
                f"{self._target.table}/batch={batch_id}",
            )
        next_partitions = [
            (day, _index_partition_name(day, version + 1))
            for day, version in day_versions.items()
        ]
        days_df = create_stats_table(spark, next_partitions, "day int, turn string")
        index_df = (
            seen_df.union(new_df.select(seen_df.columns))
            .join(F.broadcast(days_df), "day")
            .hint("rebalance", "turn")
        )
        writer = index_df.write.partitionBy("turn").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").parquet(self._index)
        self._touches.add(days_df, batch_id)

    def read(self) -> DataFrame:
        """Return all distinct records received so far."""
        return self._target.read(STORED_FLIGHT_TYPES)

    def _seen(self, day_versions: Mapping[int, int]) -> DataFrame:
        """Read the digests already indexed for the given days. No other partition is listed or read."""
        paths = [
            escape_glob(f"{self._index}/turn={_index_partition_name(day, version)}")
            for day, version in day_versions.items()
            if version
        ]
        return self._target.spark.read.schema(_INDEX_SCHEMA).parquet(*paths)


def _index_partition_name(day: int, version: int) -> str:
    return f"{day}-{version % 2}"
