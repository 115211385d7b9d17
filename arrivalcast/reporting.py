"""Job reporting utilities: logging, observed metrics and text formatting of small tables."""

import logging
from collections.abc import Mapping
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation

from arrivalcast.functions.sql import to_aliased_columns, quoted


def log_to_stderr(level: int = logging.INFO) -> None:
    """Send the library's logs to stderr without affecting the application's other loggers."""
    logger = logging.getLogger(__package__)
    if not logger.handlers:
        handler = logging.StreamHandler()
        handler.setFormatter(logging.Formatter("%(asctime)s %(levelname)s %(message)s"))
        logger.addHandler(handler)
    logger.setLevel(level)


class Tally:
    """Aggregate metrics collected during the next action on ``rows``, avoiding an extra scan.

    A recomputed shuffle stage can double-count rows, so use these metrics only for reporting and
    zero/non-zero checks, never in query results.
    """

    def __init__(self, rows: DataFrame, metric_exprs: Mapping[str, str]):
        self._source = rows
        self._measures = to_aliased_columns(metric_exprs)
        self._observation = Observation()
        self.rows = rows.observe(self._observation, *self._measures)

    def result(self) -> dict[str, Any]:
        """Return the metrics by name. Call this after an action has consumed all of ``rows``."""
        try:
            return self._observation.get
        except Py4JJavaError:
            # Adaptive query execution prunes empty plan branches along with their metrics, so recompute them.
            return self._source.agg(*self._measures).first().asDict()


class NullCountMetrics(Tally):
    """Observed row count and per-column null counts."""

    _ROWS = "all rows"

    def __init__(self, rows: DataFrame):
        count_exprs = {column: f"count({quoted(column)})" for column in rows.columns}
        super().__init__(rows, {self._ROWS: "count(*)", **count_exprs})

    def counts(self) -> tuple[int, dict[str, int]]:
        """Return the row count and the null count of each column."""
        non_null_counts = self.result()
        total = non_null_counts.pop(self._ROWS)
        return total, {
            column: total - count for column, count in non_null_counts.items()
        }


def format_count_with_percent(count: int, total: int) -> str:
    """Format a count with its percentage of the total, such as ``1,200 (4.80%)``."""
    return f"{count:,} ({count / total:.2%})" if total else f"{count:,}"


def format_table(rows: DataFrame, max_rows: int = 5) -> str:
    """Format the first ``max_rows`` rows as an aligned text table."""
    lines = [
        rows.columns,
        *([_format_cell(value) for value in row] for row in rows.take(max_rows)),
    ]
    widths = [max(map(len, column)) for column in zip(*lines)]
    return "\n".join("  ".join(map(str.rjust, line, widths)) for line in lines)


def _format_cell(value: Any) -> str:
    if value is None:
        return "null"
    return f"{value:.4f}" if isinstance(value, float) else str(value)
