"""Training data and preprocessing shared across learners."""

import threading
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache
from typing import Protocol, TypeVar

from pyspark.sql import DataFrame

from arrivalcast.models.encoding import Encoding
from arrivalcast.operators.moments import is_complete_expr
from arrivalcast.schema import CATEGORICAL_INPUTS, LABEL, NUMERIC_INPUTS

T = TypeVar("T")

PREDICTION = "prediction"


@dataclass(frozen=True)
class Inputs:
    """The feature and label column names of a model."""

    numeric: tuple[str, ...]
    categorical: tuple[str, ...]
    label: str

    def usable(self, rows: DataFrame) -> DataFrame:
        """Drop rows missing the label or any numeric feature. Categorical features may be null."""
        return rows.filter(is_complete_expr(rows, (*self.numeric, self.label)))

    def without(self, column: str) -> "Inputs":
        """Return a copy without the given feature column."""
        numeric, categorical = (
            tuple(c for c in cols if c != column)
            for cols in (self.numeric, self.categorical)
        )
        return Inputs(numeric, categorical, self.label)


DELAY_INPUTS = Inputs(NUMERIC_INPUTS, CATEGORICAL_INPUTS, LABEL)


class Model(Protocol):
    def predict(self, rows: DataFrame) -> DataFrame:
        """Add a ``prediction`` column to a batch or streaming DataFrame."""


def lazy_once(compute: Callable[[], T]) -> Callable[[], T]:
    """Return a thread-safe function that runs ``compute`` on first use and caches the result."""
    lock = threading.Lock()
    cached_compute = cache(compute)

    def get_result() -> T:
        with lock:
            return cached_compute()

    return get_result


class TrainingSet:
    """The valid training rows of a DataFrame, with lazily computed statistics shared across learners."""

    def __init__(self, rows: DataFrame, inputs: Inputs = DELAY_INPUTS):
        self.rows = inputs.usable(rows)
        self.inputs = inputs
        self._encoding = lazy_once(
            lambda: Encoding.by_effect(
                self.rows, inputs.numeric, inputs.categorical, inputs.label
            )
        )

    @property
    def encoding(self) -> Encoding:
        """The feature encoding used by tree models."""
        return self._encoding()
