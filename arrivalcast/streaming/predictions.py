"""Streaming prediction of arrival delays."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from arrivalcast.models.data import PREDICTION
from arrivalcast.models.store import load_model
from arrivalcast.plans.lookups import materialize_plane_lookup
from arrivalcast.plans.scoring import (
    accepted,
    select_records_to_score,
    with_plane_features,
    fill_defaults,
)
from arrivalcast.schema import CATEGORICAL_INPUTS, MODEL_TABLE_COLUMNS
from arrivalcast.sources.tables import write_table
from arrivalcast.streaming.runner import StreamTarget

_INPUT_TYPES = {
    column: "string" if column in CATEGORICAL_INPUTS else "int"
    for column in MODEL_TABLE_COLUMNS
}


class StreamingPredictor:
    """Writes a table of predictions, including for unlabelled flights whose actual delay is not yet known.

    The job is stateless. The aircraft lookup is materialized once and joined per micro-batch, so that
    skewed tail numbers can still be salted when the lookup is too large to broadcast. Each micro-batch
    writes its own table partition, which is overwritten on replay.
    """

    def __init__(self, target: StreamTarget):
        self._target = target

    def start(
        self, flights_df: DataFrame, planes_df: DataFrame, model_dir: str
    ) -> StreamingQuery:
        """Start scoring a stream of flights with the model saved in ``model_dir``."""
        model = load_model(self._target.spark, model_dir)
        plane_lookup = materialize_plane_lookup(planes_df)

        def score_batch(batch_df: DataFrame, batch_id: int) -> None:
            features_df = accepted(
                fill_defaults(with_plane_features(batch_df, plane_lookup)),
                labelled_only=False,
            )
            write_table(
                model.predict(features_df), f"{self._target.table}/batch={batch_id}"
            )

        return self._target.start(
            select_records_to_score(flights_df).writeStream.foreachBatch(score_batch)
        )

    def read(self) -> DataFrame:
        """Return the model inputs and prediction for every flight scored so far."""
        return self._target.read({**_INPUT_TYPES, PREDICTION: "double"})
