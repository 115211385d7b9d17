"""Top-N rankings and running totals that avoid sorting all rows in a single partition."""

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrivalcast.functions.sql import quoted


def get_top_rows(rows: DataFrame, order_by: Sequence[Column], count: int) -> DataFrame:
    """Return the first ``count`` rows in the given order, with a 1-based ``position`` column.

    Each task keeps only its local top rows, so only those are shuffled.
    """
    top_df = rows.orderBy(*order_by).limit(count)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("position"), "*"
    )


def preview(rows: DataFrame, count: int = 5, leading: int = 0) -> DataFrame:
    """Return the first rows sorted by all columns, nulls last, independent of the storage layout.

    The first ``leading`` columns are scanned separately to build a filter. If the table is partitioned
    or clustered by them (by date, for example), the scan of all columns can then skip nearly every file.
    """
    columns = [F.col(quoted(column)) for column in rows.columns]
    order_by = [column.asc_nulls_last() for column in columns]
    if leading:
        prefixes = set(
            rows.select(*columns[:leading]).orderBy(*order_by[:leading]).take(count)
        )
        conditions = (
            reduce(and_, (column.eqNullSafe(v) for column, v in zip(columns, prefix)))
            for prefix in prefixes
        )
        rows = rows.filter(reduce(or_, conditions, F.lit(False)))
    return get_top_rows(rows, order_by, count)


def most_frequent(
    rows: DataFrame, column: str, count: int = 10, weight: str = "1"
) -> DataFrame:
    """Return a column's most frequent values with their ``row_count``. Ties sort by ascending value, nulls last."""
    counts_df = rows.groupBy(quoted(column)).agg(F.expr(f"sum({weight}) AS row_count"))
    return get_top_rows(
        counts_df, [F.desc("row_count"), F.col(quoted(column)).asc_nulls_last()], count
    )


def with_running_total(
    rows: DataFrame, group_column: str, bucket_expr: str, order_by: str, weight: str
) -> DataFrame:
    """Add ``preceding``, the summed weight of the group's earlier rows, and ``total``, the group's total weight.

    Rows are ordered by ``bucket_expr``, then ``order_by``. A plain window would send a whole group to
    one task. Instead, each bucket is summed separately and only the bucket totals are combined.
    """
    bucketed_df = rows.selectExpr("*", f"{bucket_expr} AS _block")
    offsets_df = (
        bucketed_df.groupBy(group_column, "_block")
        .agg(F.expr(f"sum({weight}) AS _weight"))
        .selectExpr(
            group_column,
            "_block",
            f"sum(_weight) OVER (PARTITION BY {group_column} ORDER BY _block) - _weight AS _offset",
            f"sum(_weight) OVER (PARTITION BY {group_column}) AS total",
        )
    )
    bucket_running_sum = f"sum({weight}) OVER (PARTITION BY {group_column}, _block ORDER BY {order_by} ROWS UNBOUNDED PRECEDING)"
    return (
        bucketed_df.join(offsets_df, [group_column, "_block"], "left")
        .selectExpr("*", f"_offset + {bucket_running_sum} - {weight} AS preceding")
        .drop("_block", "_offset")
    )
