"""Running totals by key, updated exactly once per micro-batch."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from arrivalcast.errors import MissingInputError, StorageError
from arrivalcast.functions.sql import to_aliased_columns, quoted
from arrivalcast.sources.stages import StageStore
from arrivalcast.sources.tables import create_stats_table
from arrivalcast.streaming.runner import StreamTarget

_SNAPSHOT_SLOTS = ("even", "odd")


class RunningTotals:
    """Running totals by key, stored as two Parquet snapshots that are overwritten alternately.

    Version n is the table after n batches. Batch n reads version n and writes version n + 1 to
    the other slot, so a complete snapshot always exists and a replayed batch starts from the same
    totals. Batches are pre-aggregated before the shuffle, and the table size depends only on key cardinality.
    """

    def __init__(
        self, target: StreamTarget, keys: Sequence[str], sums: Mapping[str, str]
    ):
        """``sums`` maps output column names to additive aggregate expressions, such as counts and sums."""
        self._store = StageStore(target.spark, target.table)
        self._target = target
        self._keys = list(map(quoted, keys))
        self._sums = sums

    @property
    def version(self) -> int | None:
        """The number of committed batches, or None if the table does not exist yet."""
        markers = filter(None, map(self._store.receipt, _SNAPSHOT_SLOTS))
        return max((marker["version"] for marker in markers), default=None)

    def read(self) -> DataFrame:
        """Return the current totals. The snapshot stays readable until it is overwritten two batches later."""
        version = self.version
        if version is None:
            raise MissingInputError(
                f"no job has been started at {self._target.folder} yet"
            )
        return self._store.read(_get_snapshot_slot(version))

    def follow(
        self,
        stream_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        history_df: DataFrame | None = None,
    ) -> StreamingQuery:
        """Start a query that applies ``transform`` to each micro-batch and merges the result into the totals.

        On the first start, the table is initialized from ``history_df``, or empty if none is given.
        """
        if self.version is None:
            self.begin(
                transform(
                    create_stats_table(self._target.spark, [], stream_df.schema)
                    if history_df is None
                    else history_df
                )
            )
        return self._target.start(
            stream_df.writeStream.foreachBatch(
                lambda df, batch_id: self.add(transform(df), batch_id)
            )
        )

    def begin(self, initial_df: DataFrame) -> None:
        """Initialize the table with the totals of ``initial_df``, unless it already exists."""
        if self.version is None:
            self._store.save(_get_snapshot_slot(0), self._summed(initial_df), version=0)

    def holds(self, batch_id: int) -> bool:
        """Return True for the last committed batch and False for the next one. Raise for any other batch."""
        if (version := self.version) not in (batch_id, batch_id + 1):
            raise StorageError(
                f"{self._target.table} holds {version} batches, but the checkpoint is at {batch_id}"
            )
        return version > batch_id

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch into the totals. Replaying the last committed batch is a no-op."""
        if self.holds(batch_id):
            return
        combined_df = self._summed(batch_df).unionByName(
            self._store.read(_get_snapshot_slot(batch_id))
        )
        totals_df = combined_df.groupBy(*self._keys).agg(
            *to_aliased_columns({name: f"sum({quoted(name)})" for name in self._sums})
        )
        self._store.save(
            _get_snapshot_slot(batch_id + 1), totals_df, version=batch_id + 1
        )

    def _summed(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self._keys).agg(*to_aliased_columns(self._sums))


def _get_snapshot_slot(version: int) -> str:
    return _SNAPSHOT_SLOTS[version % 2]
