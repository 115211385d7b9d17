"""Helpers for materializing intermediate results, building literal tables, sampling and filtering by id."""

import json
import threading
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from arrivalcast.functions.sql import quoted
from arrivalcast.operators.ranking import get_top_rows
from arrivalcast.sources.scratch import create_scratch_dir, temporary_folder
from arrivalcast.sources.tables import read_with_schema

SaveFn = Callable[[DataFrame], DataFrame]

# Maximum number of ids to broadcast. A hash table of this many 64-bit ids takes tens of megabytes.
BROADCAST_IDS = 1_000_000

_SHUFFLE_CLEANUP_CONF_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_CONF_LOCK = threading.Lock()


def saved(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so the result survives executor loss.

    Upstream shuffle files are no longer needed after the write, so Spark is configured to remove them immediately.
    """
    spark = rows.sparkSession
    path = path or f"{create_scratch_dir(spark)}/table"
    with _CONF_LOCK:
        cleanup_was_disabled = spark.conf.get(_SHUFFLE_CLEANUP_CONF_KEY) != "true"
        spark.conf.set(_SHUFFLE_CLEANUP_CONF_KEY, "true")
    try:
        rows.write.parquet(path)
    finally:
        if cleanup_was_disabled:
            with _CONF_LOCK:
                spark.conf.set(_SHUFFLE_CLEANUP_CONF_KEY, "false")
    return read_with_schema(spark, path, rows.schema)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[SaveFn]:
    """Yield a function like ``saved`` whose output is deleted when the context exits."""
    with temporary_folder(spark) as temp_dir:
        table_ids = count()
        yield lambda rows: saved(rows, f"{temp_dir}/{next(table_ids)}")


def literal_table(
    spark: SparkSession, records: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a small DataFrame from records entirely in the JVM, without a Python worker."""
    struct_type = StructType.fromDDL(schema)
    payload = json.dumps(
        [dict(zip(struct_type.names, record, strict=True)) for record in records]
    )
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(payload), ArrayType(struct_type)))
    )


def hash_sample(rows: DataFrame, by: Column, size: int) -> DataFrame:
    """Sample up to ``size`` distinct rows with the lowest hashes of ``by``, adding a 1-based ``position`` column.

    A pre-filter keeps about ``2 * size`` rows, so the input to the final task does not grow with the task count.
    """
    hash_fraction = F.shiftrightunsigned(F.xxhash64(by), 11) / 2.0**53
    return get_top_rows(
        rows.filter(hash_fraction * rows.count() < 2 * size).distinct(),
        [hash_fraction, by],
        size,
    )


def filter_by_ids(
    rows: DataFrame, key: str, ids: DataFrame, how: str = "semi"
) -> DataFrame:
    """Semi-join or anti-join ``rows`` on ``key`` against the single integer column of ``ids``.

    The ids are counted first. Small sets are broadcast to avoid shuffling ``rows``; larger ones use a shuffle join.
    """
    lookup_df = ids.toDF("listed").alias("ids")
    if ids.count() <= BROADCAST_IDS:
        lookup_df = F.broadcast(lookup_df)
    return rows.alias("rows").join(
        lookup_df, F.col(f"rows.{quoted(key)}") == F.col("ids.listed"), how
    )
