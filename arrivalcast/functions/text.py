"""String cleaning and numeric parsing expressions. Trimming removes spaces only, not other whitespace."""

from collections.abc import Iterable

from arrivalcast.functions.sql import text

# Sentinel that upstream exports write for missing values.
NULL_PLACEHOLDER = "None"


def null_if_any(value: str, null_markers: Iterable[str]) -> str:
    """Replace values that match any of ``null_markers`` with null."""
    return f"CASE WHEN {value} NOT IN ({', '.join(map(text, null_markers))}) THEN {value} END"


def sanitize_text(value: str) -> str:
    """Trim a string and replace ``NULL_PLACEHOLDER`` with null. Empty strings are preserved."""
    return null_if_any(f"trim({value})", [NULL_PLACEHOLDER])


def normalize_join_key(value: str) -> str:
    """Trim and uppercase a join key so that matching ignores case and padding."""
    return f"upper(trim({value}))"


def normalize_name(value: str) -> str:
    """Trim and lowercase a name to the canonical form used by the models."""
    return f"lower(trim({value}))"


def parse_strict_integer(value: str, sql_type: str = "int") -> str:
    """Parse an optional sign followed by ASCII digits, returning null for other input or on overflow."""
    return rf"CASE WHEN {value} RLIKE r'\A[+-]?[0-9]+\z' THEN try_cast({value} AS {sql_type}) END"


def is_plain(value: str) -> str:
    """Check for only ASCII digits, uppercase letters, commas and minus signs. Most flight CSV lines match."""
    return rf"{value} RLIKE r'\A[0-9A-Z,-]*\z'"


def parse_plain_integer(value: str, sql_type: str = "int") -> str:
    """Parse like ``parse_strict_integer`` at half the cost. Requires ``is_plain`` input, as casts accept padding."""
    return f"CASE WHEN {value} > '' AND {value} < 'A' THEN try_cast({value} AS {sql_type}) END"


def parse_padded_integer(value: str) -> str:
    """Parse like ``parse_strict_integer``, but allow leading and trailing whitespace."""
    return rf"CASE WHEN {value} RLIKE r'\A\s*[+-]?[0-9]+\s*\z' THEN try_cast({value} AS int) END"


def cast_or_null(value: str, sql_type: str) -> str:
    """Cast a string to ``sql_type``, returning null on failure. Integers are parsed strictly."""
    return (
        parse_strict_integer(value, sql_type)
        if sql_type in ("int", "bigint")
        else f"try_cast({value} AS {sql_type})"
    )


def is_decimal(value: str) -> str:
    """Check whether a string is a decimal number with optional sign, fraction and exponent."""
    return rf"{value} RLIKE r'\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z'"
