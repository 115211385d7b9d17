"""DuckDB SQL for parsing and validating CSV lines."""

from arrivalcast.schema import FLIGHT_COLUMNS, INTEGER_COLUMNS

_NAMES = list(FLIGHT_COLUMNS)
_INTEGERS = list(INTEGER_COLUMNS)


def parse_integer_sql(expr: str, sql_type: str = "INT") -> str:
    """Build an expression that parses an optionally signed integer, yielding null if malformed or out of range."""
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN try_cast({expr} AS {sql_type}) END"


def parse_csv_ctes(lines_table: str) -> str:
    """Build CTEs that parse a table of CSV lines into ``headers``, ``records`` and ``cells``."""
    return f"""
split AS MATERIALIZED (
    SELECT file_name, line, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
           [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS fields
    FROM {lines_table}),
headers AS (SELECT file_name, fields AS header FROM split WHERE is_header),
records AS (
    SELECT file_name, header, [nullif(nullif(field, 'NA'), '') FOR field IN fields] AS fields
    FROM split JOIN headers USING (file_name) WHERE NOT is_header AND trim(line, ' ') != ''),
header_columns AS (
    SELECT file_name, header, unnest(header) AS column_name, generate_subscripts(header, 1)::INT AS position
    FROM headers),
cells AS (
    SELECT file_name, position, column_name, list_position(c.header, column_name) = position AS is_first,
           fields[1] AS record_key, fields[position] AS value, fields IS NOT NULL AS is_record
    FROM header_columns c LEFT JOIN records USING (file_name))"""


def typed_columns_sql(field_template: str) -> str:
    """Build a select list of typed flight columns from a raw-text expression, with ``@`` as the column name."""
    field_exprs = {
        column: field_template.replace("@", column) for column in FLIGHT_COLUMNS
    }
    return ", ".join(
        f"{parse_integer_sql(expr) if c in _INTEGERS else expr} AS {c}"
        for c, expr in field_exprs.items()
    )


_COUNTS = "count(*) FILTER (is_record) AS record_count, count(*) FILTER (is_record) - count(value) AS null_count"
_ALL_INT = f"count({parse_integer_sql('value')}) = count(value)"
_ALL_BIGINT = f"count({parse_integer_sql('value', 'BIGINT')}) = count(value)"
_FIELD_BY_NAME = "fields[list_position(header, '@')]"

INFERRED_TYPES = " UNION ALL ".join(
    rf"""(WITH {parse_csv_ctes(source)}
SELECT '{source}' AS source, file_name, position, column_name,
       CASE WHEN count(value) = 0 THEN 'string' WHEN {_ALL_INT} THEN 'int' WHEN {_ALL_BIGINT} THEN 'bigint'
            WHEN bool_and(regexp_full_match(value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) THEN 'double'
            ELSE 'string' END AS inferred_type, {_COUNTS}
FROM cells GROUP BY file_name, position, column_name)"""
    for source in ("history_csv", "lookup_csv")
)

TYPED_DELIVERIES = f"""WITH {parse_csv_ctes("incoming_csv")}
SELECT file_name, {typed_columns_sql(_FIELD_BY_NAME)} FROM records WHERE list_has_all(header, {_NAMES})"""

RESCUED_DELIVERIES = f"""WITH {parse_csv_ctes("incoming_csv")}
SELECT file_name, {typed_columns_sql(f"nullif(trim({_FIELD_BY_NAME}, ' '), 'None')")} FROM records"""

SCHEMA_CHECK = f"""WITH {parse_csv_ctes("incoming_csv")},
statuses AS (
    SELECT file_name, column_name,
           CASE WHEN column_name NOT IN {_NAMES} THEN 'extra'
                WHEN column_name NOT IN {_INTEGERS} OR {_ALL_INT} THEN 'ok'
                WHEN {_ALL_BIGINT} THEN 'widened' ELSE 'mismatch' END AS status
    FROM cells WHERE is_first GROUP BY file_name, column_name
    UNION ALL
    SELECT file_name, unnest([name FOR name IN {_NAMES} IF name NOT IN header]), 'missing' FROM headers)
SELECT *, bool_and(status NOT IN ('missing', 'mismatch')) OVER (PARTITION BY file_name) AS file_passes
FROM statuses"""

INVALID_INTEGERS = f"""WITH {parse_csv_ctes("incoming_csv")}
SELECT file_name, column_name, {_COUNTS}, count(value) - count({parse_integer_sql("value")}) AS bad_count,
       count({parse_integer_sql("trim(value, ' ')")}) - count({parse_integer_sql("value")}) AS padded_count
FROM cells WHERE is_first AND column_name IN {_INTEGERS} GROUP BY file_name, column_name"""
