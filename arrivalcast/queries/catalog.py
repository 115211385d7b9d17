"""Registry of the predefined queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from arrivalcast.queries import (
    deliveries,
    lookups,
    modelling,
    preparation,
    profiles,
    scoring,
    training,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        deliveries,
        lookups,
        preparation,
        profiles,
        training,
        modelling,
        scoring,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and not name.startswith("_")
    and inspect.signature(function).return_annotation is DataFrame
}
