"""Helpers for reading and writing Parquet tables and creating small statistics tables."""

from collections.abc import Iterable, Sequence
from functools import partial

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from arrivalcast.errors import MissingInputError, StorageError
from arrivalcast.session import run_concurrently
from arrivalcast.sources.storage import Location, escape_glob

# Prefix for sidecar files stored alongside a table. Spark's readers skip them because of the leading underscore.
SIDECAR_FILE_PREFIX = "_arrivalcast_"

_OUTPUT_FILE_PATTERNS = (
    "part-*.parquet",
    "_SUCCESS",
    "_temporary",
    f"{SIDECAR_FILE_PREFIX}*",
)


def read_table(spark: SparkSession, *paths: str) -> DataFrame:
    """Read Parquet files or directories as one table."""
    try:
        return spark.read.parquet(*paths)
    except AnalysisException as error:
        raise MissingInputError(
            f"no readable table at {', '.join(paths)}: {error.getMessage()}"
        ) from error


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load the named table from ``data_dir``."""
    return read_table(spark, get_table_path(data_dir, name))


def load_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Load several tables from ``data_dir``, listing their files concurrently."""
    return run_concurrently(
        spark, [partial(load_table, spark, data_dir, name) for name in names]
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write the DataFrame as Parquet, overwriting previous output, and read it back.

    A path that contains anything other than Spark part files and markers is rejected, so a mistyped
    output path cannot cause data loss.
    """
    spark = df.sparkSession
    require_replaceable(Location(spark, path), _OUTPUT_FILE_PATTERNS)
    df.write.mode("overwrite").parquet(path)
    return read_with_schema(spark, path, df.schema)


def read_with_schema(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read Parquet with an explicit schema to skip schema inference. The path is literal, not a glob."""
    return spark.read.schema(schema).parquet(escape_glob(path))


def require_replaceable(target: Location, patterns: Sequence[str]) -> None:
    """Raise if the target is a file, or a directory with an entry that matches none of the glob patterns."""
    entry_count = target.entry_count()
    if target.is_file() or (
        entry_count and entry_count > target.entry_count("{" + ",".join(patterns) + "}")
    ):
        raise StorageError(
            f"{target.path} holds something other than earlier output; choose another path"
        )


def create_stats_table(
    spark: SparkSession, records: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame of fitted statistics, converting NaN (an undefined value) to null."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)
    columns = list(zip(*records)) or [()] * len(arrow_schema)
    arrays = [
        pa.array(col, field.type, from_pandas=True)
        for col, field in zip(columns, arrow_schema, strict=True)
    ]
    return spark.createDataFrame(
        pa.Table.from_arrays(arrays, schema=arrow_schema), spark_schema
    )
