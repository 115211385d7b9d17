"""Spark session setup and concurrent job submission."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# These only affect performance: the library gives the same results in any session.
SESSION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Stored flight data expands about tenfold when decompressed, so each task processes a few hundred megabytes.
_STORED_BYTES_PER_PARTITION = 32 * 2**20
_MAX_PARTITIONS = 200_000
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def start_session(
    app_name: str = "arrivalcast", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults, which ``settings`` extends or overrides."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SESSION_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def tune_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Increase the number of shuffle partitions to match the input size, unless the user has set it.

    Adaptive query execution coalesces small partitions, but cannot split large ones in an aggregation.
    """
    target_partitions = min(input_bytes // _STORED_BYTES_PER_PARTITION, _MAX_PARTITIONS)
    if spark.conf.get(
        _SHUFFLE_PARTITIONS_KEY, None
    ) is None and target_partitions > int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)):
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, target_partitions)


def run_concurrently(
    spark: SparkSession, funcs: Iterable[Callable[[], T]], parallelism: int = 8
) -> list[T]:
    """Run functions that submit Spark jobs in a thread pool, so straggler tasks do not leave the cluster idle.

    Results are returned in the order of ``funcs``. The jobs inherit the caller's job group and tags.
    """
    with ThreadPoolExecutor(parallelism) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func)) for func in funcs
        ]
        return [future.result() for future in futures]
