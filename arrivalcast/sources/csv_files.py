"""Read plain or compressed CSV files, resolving columns by position or by each file's header.

Fields are comma-separated and may be double-quoted, with inner quotes escaped by doubling. Multiline
fields are not supported, so a large file can be split across tasks. ``NA``, empty and missing fields are
read as null, any extra fields are ignored, and lines that are empty or contain only spaces are skipped.

Files are decompressed once into a staging table of lines, which goes through the same parser as
caller-supplied tables of lines.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrivalcast.errors import MissingInputError
from arrivalcast.functions.sql import (
    split_codegen_methods,
    to_aliased_columns,
    string_array,
)
from arrivalcast.functions.text import (
    cast_or_null,
    is_plain,
    null_if_any,
    parse_plain_integer,
    sanitize_text,
)
from arrivalcast.operators.joins import join_lookup
from arrivalcast.operators.validation import INTEGER_TYPES
from arrivalcast.sources.scratch import create_scratch_dir
from arrivalcast.sources.storage import Location
from arrivalcast.sources.tables import create_stats_table, write_table

NULL_MARKERS = ("NA", "")

# Split ``line`` into fields. Only lines with quotes need the regex; fields with malformed quoting are left unchanged.
_FIELDS = """if(
    contains(line, '"'),
    transform(
        regexp_extract_all(concat(line, ','), '("(?:[^"]++|"")*+"|[^,]*+),', 1),
        field -> if(field LIKE '"%"', replace(substr(field, 2, length(field) - 2), '""', '"'), field)),
    split(line, ','))"""

# Only lines in a file's first split are numbered, which is enough to distinguish the header from the records.
_LINE_NO = (
    f"if(_metadata.file_block_start = 0, monotonically_increasing_id(), {2**63 - 1}L)"
)


def read_by_position(
    spark: SparkSession,
    paths: Sequence[str],
    schema: Mapping[str, str],
    staging_dir: str | None = None,
) -> DataFrame:
    """Read UTF-8 files into one DataFrame, applying ``schema`` by position and ignoring header names."""
    field_exprs = {
        name: _value(str(index), sql_type)
        for index, (name, sql_type) in enumerate(schema.items())
    }
    return CsvFiles.read(spark, paths, staging_dir).records.select(
        *to_aliased_columns(split_codegen_methods(field_exprs))
    )


def require_files(spark: SparkSession, paths: Sequence[str]) -> None:
    """Raise a single ``MissingInputError`` listing every path or glob pattern with no matches."""
    if missing_paths := [
        path for path in paths if not Location(spark, path).match_count()
    ]:
        raise MissingInputError(f"input not found: {', '.join(missing_paths)}")


@dataclass(frozen=True)
class CsvFiles:
    """A collection of CSV files whose headers may differ, processed in one job rather than one per file.

    ``headers`` has one row per file: ``file_no``, ``file_path``, ``file_name``, a ``readable`` flag and the
    ``header`` as an array of column names. ``records`` has one row per record: ``file_no``, the ``fields`` as
    strings, and whether all of them are ``plain``, which is computed once per record to avoid per-field checks.
    """

    headers: DataFrame
    records: DataFrame

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        paths: Sequence[str],
        staging_dir: str | None = None,
        *,
        parts_as_one: bool = False,
        skip_unreadable: bool = False,
    ) -> "CsvFiles":
        """Read the given paths recursively, staging their lines in ``staging_dir`` or a scratch directory.

        With ``parts_as_one``, Spark or Hadoop part files are reported under their parent directory's name.
        A file that cannot be read completely raises an error that names it. With ``skip_unreadable`` it is
        marked as unreadable instead and yields no records, at the cost of restarting the scan.
        """
        require_files(spark, paths)
        staging_dir = staging_dir or create_scratch_dir(spark)
        lines_df, unreadable_uris = _stage_lines(
            spark, paths, staging_dir, skip_unreadable
        )

        def build_path_expr(uri_expr: str) -> str:
            encoded_path = (
                rf"regexp_replace({uri_expr}, r'/part-\d{{5}}[^/]*$', '')"
                if parts_as_one
                else uri_expr
            )
            return f"url_decode(replace({encoded_path}, '+', '%2B'))"

        path_expr = build_path_expr("source")
        readable_expr = (
            f"NOT exists({string_array(unreadable_uris)}, bad -> {build_path_expr('bad')} = {path_expr})"
            if unreadable_uris
            else "true"
        )
        return cls._parse(
            lines_df,
            f"{staging_dir}/headers",
            path_expr,
            f"substring_index({path_expr}, '/', -1)",
            readable_expr,
        )

    @classmethod
    def from_lines(cls, lines_df: DataFrame) -> "CsvFiles":
        """Parse a DataFrame of ``file_name``, ``line_no`` and ``line``; each file's lowest-numbered line is its header."""
        renamed_df = lines_df.selectExpr("file_name AS source", "line_no", "line")
        return cls._parse(
            renamed_df,
            create_scratch_dir(lines_df.sparkSession),
            "source",
            "source",
            "true",
        )

    @classmethod
    def _parse(
        cls,
        lines_df: DataFrame,
        headers_dir: str,
        path_expr: str,
        name_expr: str,
        readable_expr: str,
    ) -> "CsvFiles":
        # Find header candidates by line number alone to avoid reading and sorting most other lines.
        max_header_line_no = (
            lines_df.groupBy("source")
            .agg(F.min("line_no").alias("first"))
            .agg(F.max("first"))
            .scalar()
        )
        header_candidates = lines_df.filter(
            F.col("line_no").isNull() | (F.col("line_no") <= max_header_line_no)
        ).groupBy("source")
        headers_df = header_candidates.agg(
            *to_aliased_columns(
                {"header_line_no": "min(line_no)", "line": "min_by(line, line_no)"}
            )
        )
        headers_df = write_table(
            headers_df.withColumn("file_no", F.monotonically_increasing_id()),
            headers_dir,
        )
        header_expr = f"coalesce({_FIELDS}, array())"
        metadata_exprs = {
            "file_path": path_expr,
            "file_name": name_expr,
            "readable": readable_expr,
            "header": header_expr,
        }
        header_positions_df = headers_df.filter(readable_expr).select(
            "source", "file_no", "header_line_no"
        )
        records_df = join_lookup(
            lines_df, header_positions_df, "source", "inner"
        ).filter("line_no > header_line_no AND trim(line) != ''")
        parsed_columns = to_aliased_columns(
            {"fields": _FIELDS, "plain": is_plain("line")}
        )
        return cls(
            headers_df.select("file_no", *to_aliased_columns(metadata_exprs)),
            records_df.select("file_no", *parsed_columns),
        )

    def with_missing(self, columns: Sequence[str]) -> DataFrame:
        """Return the headers with a ``missing`` array of the given columns that each file lacks."""
        return self.headers.selectExpr(
            "*", f"array_except({string_array(columns)}, header) AS missing"
        )

    def having(self, columns: Sequence[str]) -> "CsvFiles":
        """Filter to the files whose header contains all the given columns."""
        return CsvFiles(
            self.with_missing(columns).filter("size(missing) = 0").drop("missing"),
            self.records,
        )

    def typed(
        self,
        schema: Mapping[str, str],
        keep: Sequence[str] = ("file_name",),
        *,
        tidy: bool = False,
    ) -> DataFrame:
        """Return one row per record: its file's ``keep`` columns, then the ``schema`` columns cast to their types.

        Columns are matched by exact name, using the first of any duplicates, and are null if missing. With
        ``tidy``, values are trimmed and placeholders are replaced with null before casting.
        """
        indices_expr = f"transform({string_array(schema)}, name -> int(array_position(header, name)) - 1) AS places"
        records_df = join_lookup(
            self.records,
            self.headers.selectExpr("file_no", *keep, indices_expr),
            "file_no",
            "inner",
        )
        field_exprs = {
            name: _value(f"places[{i}]", sql_type, tidy)
            for i, (name, sql_type) in enumerate(schema.items())
        }
        return records_df.select(
            *keep, *to_aliased_columns(split_codegen_methods(field_exprs))
        )

    def cells(self) -> DataFrame:
        """Unpivot to one row per record and header column, keyed by the value of the record's first column."""
        records_df = join_lookup(self.records, self.headers, "file_no", "inner")
        cells_df = records_df.selectExpr(
            "file_name", "fields", "posexplode(header) AS (place, column_name)"
        )
        return cells_df.selectExpr(
            "file_name",
            f"{_value('0')} AS record_key",
            "column_name",
            f"{_value('place')} AS value",
        )


def _value(index_expr: str, sql_type: str = "string", tidy: bool = False) -> str:
    """Build SQL that casts the field at ``index_expr`` to ``sql_type``. Null markers never parse as numbers."""
    field_expr = f"get(fields, {index_expr})"
    if sql_type == "string":
        value_expr = null_if_any(field_expr, NULL_MARKERS)
        return sanitize_text(value_expr) if tidy else value_expr
    cast_expr = cast_or_null(f"trim({field_expr})" if tidy else field_expr, sql_type)
    return (
        f"if(plain, {parse_plain_integer(field_expr, sql_type)}, {cast_expr})"
        if sql_type in INTEGER_TYPES
        else cast_expr
    )


def _stage_lines(
    spark: SparkSession, paths: Sequence[str], staging_dir: str, skip_unreadable: bool
) -> tuple[DataFrame, list[str]]:
    """Stage all lines with their ``source``, adding a placeholder row per file so that empty files are included.

    Also return the URIs of unreadable files. Spark's ``ignoreCorruptFiles`` would keep partial data from them.
    """
    raw_df = spark.read.options(
        recursiveFileLookup=True, ignoreCorruptFiles=False
    ).text(list(paths))
    sources_df = create_stats_table(
        spark, ([_normalize_uri(uri)] for uri in raw_df.inputFiles()), "source string"
    )
    columns = to_aliased_columns(
        {
            "source": "_metadata.file_path",
            "line_no": _LINE_NO,
            "line": "make_valid_utf8(value)",
        }
    )
    unreadable_uris = []
    while True:
        lines_df = raw_df.filter(
            ~F.col("_metadata.file_path").isin(unreadable_uris)
        ).select(*columns)
        try:
            staged_df = write_table(
                lines_df, f"{staging_dir}/lines-{len(unreadable_uris)}"
            )
            return (
                staged_df.unionByName(sources_df, allowMissingColumns=True),
                unreadable_uris,
            )
        except Py4JJavaError as error:
            error_match = re.search(
                r"\[FAILED_READ_FILE[^]]*] [^:]*? (\w+:\S+)\. ",
                str(error.java_exception),
            )
            if (
                not error_match
                or (failed_uri := _normalize_uri(error_match[1])) in unreadable_uris
            ):
                raise
            if not skip_unreadable:
                raise MissingInputError(f"unreadable input: {failed_uri}") from error
            unreadable_uris.append(failed_uri)


def _normalize_uri(uri: str) -> str:
    """Normalize ``:///`` to ``:/``, since Spark uses both forms for URIs without an authority."""
    return uri.replace(":///", ":/", 1)
