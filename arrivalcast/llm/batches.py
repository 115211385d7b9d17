"""Utilities for running NumPy code on Arrow batches of text in Spark tasks, with bounded memory."""

import io
import math
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from importlib import resources
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from arrivalcast.functions.sql import quoted
from arrivalcast.sources.scratch import create_scratch_dir
from arrivalcast.sources.storage import Location

Batches = Iterator[pa.RecordBatch]

# Intermediate arrays can be up to 80x the size of the input text, so limit how much a task processes at once.
SLICE_BYTES = 2**20
BATCH_BYTES = 2 * SLICE_BYTES

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_CELLS_PER_SLOT = 2**16
_ARRAYS_PER_SUM = 128
_SLOTS_PER_FETCH = 8
_CONTEXTS_WITH_LIBRARY = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Distribute this library to the executors and cap the Arrow batch size unless it is already configured.

    Executors hold several off-heap copies of each batch, which is costly at Spark's default of 64 MB.
    Workers default to the system allocator that NumPy uses, because Arrow's own pool retains much of its freed memory.
    """
    spark.sparkContext.environment.setdefault("ARROW_DEFAULT_MEMORY_POOL", "system")
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)
    if spark.sparkContext not in _CONTEXTS_WITH_LIBRARY:
        _distribute_library(spark)
        _CONTEXTS_WITH_LIBRARY.add(spark.sparkContext)


def _distribute_library(spark: SparkSession) -> None:
    def add_to_archive(directory, prefix: str) -> None:
        for entry in directory.iterdir():
            if entry.is_dir():
                add_to_archive(entry, f"{prefix}/{entry.name}")
            elif entry.name.endswith(".py"):
                archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())

    package = __package__.partition(".")[0]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        add_to_archive(resources.files(package), package)
    fs, path = (
        Location(spark, create_scratch_dir(spark)) / f"{package}-{uuid.uuid4().hex}.zip"
    ).resolve()
    stream = fs.create(path, False)
    try:
        stream.write(buffer.getvalue())
    finally:
        stream.close()
    spark.sparkContext.addPyFile(fs.makeQualified(path).toString())


def to_valid_utf8(column: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(
        F.make_valid_utf8(F.col(quoted(column)).cast("string")), F.lit("")
    )


def map_batches(
    rows: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` with this library available on the workers."""
    prepare_workers(rows.sparkSession)

    def process_partition(batches: Batches) -> Batches:
        yield from func(batches)
        release_memory()

    return rows.mapInArrow(process_partition, schema)


def release_memory() -> None:
    """Return memory freed by Arrow and NumPy to the OS, so long-lived workers and the driver do not retain it."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
):
    """Run ``applyInArrow`` with this library available on the workers. The caller must bound the group size."""
    prepare_workers(rows.sparkSession)

    def process_group(group: pa.Table) -> pa.Table:
        return func(group)

    return rows.groupBy(*keys).applyInArrow(process_group, schema)


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Batches:
    """Split batches into row slices with about ``target_bytes`` in the last column, which must be string or binary."""
    for batch in batches:
        lengths = pc.binary_length(batch.columns[-1]).to_numpy().astype(np.int64)
        starts = np.flatnonzero(
            np.diff((np.cumsum(lengths) - lengths) // target_bytes, prepend=-1)
        ).tolist()
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def map_texts(
    rows: DataFrame,
    text_col: str,
    keep_cols: Sequence[str],
    schema: str,
    compute: Callable[[pa.Array], Sequence],
) -> DataFrame:
    """Apply ``compute`` to a text column and return ``keep_cols`` followed by the computed columns in ``schema``.

    The output has one row per input row. A computed column replaces a passthrough column with the same name.
    """
    computed_schema = StructType.fromDDL(schema)
    keep_cols = [
        name
        for name in keep_cols
        if name.lower() not in map(str.lower, computed_schema.names)
    ]
    input_df = _with_positional_names(
        rows.select(*map(quoted, keep_cols), to_valid_utf8(text_col))
    )
    output_schema = StructType([*input_df.schema.fields[:-1], *computed_schema.fields])
    names = output_schema.names
    types = to_arrow_schema(computed_schema).types

    def process_partition(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            arrays = (
                as_arrow(column, dtype)
                for column, dtype in zip(compute(batch.columns[-1]), types, strict=True)
            )
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *arrays], names)

    return map_batches(input_df, process_partition, output_schema).toDF(
        *keep_cols, *computed_schema.names
    )


def filter_texts(
    rows: DataFrame, text_col: str, predicate: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Return the rows whose text satisfies ``predicate``, with all columns unchanged."""

    def filter_partition(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            yield batch.remove_column(batch.num_columns - 1).filter(
                pa.array(predicate(batch.columns[-1]), pa.bool_())
            )

    input_df = _with_positional_names(rows.select("*", to_valid_utf8(text_col)))
    return map_batches(
        input_df, filter_partition, StructType(input_df.schema.fields[:-1])
    ).toDF(*rows.columns)


def _with_positional_names(rows: DataFrame) -> DataFrame:
    """Rename columns by position for the Python workers, since the original names may be duplicated or contain dots."""
    return rows.toDF(*(f"column_{i}" for i in range(len(rows.columns))))


def as_arrow(values, dtype: pa.DataType) -> pa.Array:
    """Convert an Arrow array, NumPy array or list to an Arrow array of the given type."""
    return (
        values.cast(dtype) if isinstance(values, pa.Array) else pa.array(values, dtype)
    )


def sum_over_tasks(
    rows: DataFrame, compute: Callable[[Batches], np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """Compute one fixed-shape array per task and return their element-wise sum.

    Arrays are split into fixed-size slots and summed with a two-level tree aggregation, so no task holds many of
    them and the driver fetches only the total, a few megabytes at a time. Partial results in float32 are shuffled
    without upcasting, but all sums use float64.
    """
    schema = "slot int, bundle int, kind string, cells binary"

    def compute_partial_sums(batches: Batches) -> Batches:
        values = np.ravel(compute(batches))
        values = (
            values if values.dtype == np.float32 else np.asarray(values, np.float64)
        )
        bundle_id = TaskContext.get().partitionId() // _ARRAYS_PER_SUM
        for slot, start in enumerate(range(0, len(values), _CELLS_PER_SLOT)):
            if (chunk := values[start : start + _CELLS_PER_SLOT]).any():
                yield _build_slot_batch(slot, bundle_id, chunk)

    def merge_sums(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        serialized = (
            pair
            for batch in batches
            for pair in zip(batch["kind"].to_pylist(), batch["cells"])
        )
        arrays = (
            np.frombuffer(payload.as_buffer(), dtype) for dtype, payload in serialized
        )
        yield _build_slot_batch(key[0].as_py(), 0, sum(arrays, np.float64(0)))

    sums_df = (
        map_batches(rows, compute_partial_sums, schema)
        .groupBy("slot", "bundle")
        .applyInArrow(merge_sums, schema)
    )
    total = np.zeros(math.prod(shape))
    partitioned_df = sums_df.repartitionById(
        math.ceil(total.size / (_CELLS_PER_SLOT * _SLOTS_PER_FETCH)) or 1, "slot"
    )
    for slot, _, _, payload in (
        partitioned_df.groupBy("slot")
        .applyInArrow(merge_sums, schema)
        .toLocalIterator()
    ):
        total[slot * _CELLS_PER_SLOT : (slot + 1) * _CELLS_PER_SLOT] = np.frombuffer(
            payload
        )
    release_memory()
    return total.reshape(shape)


def _build_slot_batch(slot: int, bundle_id: int, values: np.ndarray) -> pa.RecordBatch:
    keys = {"slot": np.int32([slot]), "bundle": np.int32([bundle_id])}
    return pa.record_batch(
        {**keys, "kind": [values.dtype.str], "cells": [values.tobytes()]}
    )
