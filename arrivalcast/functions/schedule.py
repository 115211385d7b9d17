"""Feature expressions for calendar fields and hhmm times. Null inputs produce null."""


def hour_of(hhmm: str) -> str:
    """Extract the hour from an hhmm time, without wrapping: 2400 returns 24."""
    return f"CAST(floor({hhmm} / 100) AS int)"


def weekend_flag(day_of_week: str) -> str:
    """Return 1 for Saturday and Sunday, otherwise 0. Monday is day 1."""
    return f"CAST({day_of_week} > 5 AS int)"


def years_since(start_year: str, year: str) -> str:
    """Return ``year - start_year``, or null if a malformed year causes an overflow."""
    return f"try_subtract({year}, {start_year})"


def calendar_date(year: str, month: str, day: str) -> str:
    """Build a date, returning null if it is invalid or outside the years 1 to 9999."""
    timestamp_expr = f"try_make_timestamp_ntz({year}, {month}, {day}, 0, 0, 0)"
    return (
        f"CASE WHEN {year} BETWEEN 1 AND 9999 THEN CAST({timestamp_expr} AS date) END"
    )
