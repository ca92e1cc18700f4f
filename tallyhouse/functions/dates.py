"""Date and duration expressions for TIMESTAMP_NTZ values, independent of the session time zone."""

from datetime import date, datetime, timedelta

from tallyhouse.functions.expressions import literal


def month_start(timestamp: str) -> str:
    """Return the first day of the month."""
    return f"trunc(CAST({timestamp} AS DATE), 'month')"


def year_start(timestamp: str) -> str:
    """Return the first day of the year."""
    return f"trunc(CAST({timestamp} AS DATE), 'year')"


def day_of(timestamp: str) -> str:
    """Return the local date of ``timestamp``."""
    return f"CAST({timestamp} AS DATE)"


def month_label(date_expr: str) -> str:
    """Format a date as a chart label such as 'Mar 25'."""
    return f"date_format({date_expr}, 'MMM yy')"


def months_before(today: date, months: int) -> str:
    """Subtract ``months`` from ``today``, clamping to the last day of a shorter month."""
    return f"add_months({literal(today)}, {-months})"


def is_on_or_after(timestamp: str, start: datetime | None) -> str:
    """Match non-null timestamps at or after ``start``, or every row if ``start`` is None."""
    return f"{timestamp} >= {literal(start)}" if start else "true"


def elapsed_time(start: str, end: str, unit: timedelta) -> str:
    """Return the time from ``start`` to ``end`` as a fractional multiple of ``unit``, rounding only once."""
    microseconds = f"CAST(CAST({end} - {start} AS DECIMAL(18,6)) * 1000000 AS BIGINT)"
    return f"{microseconds} / {unit // timedelta(microseconds=1)}"


def minutes_between(start: str, end: str) -> str:
    """Return the fractional minutes from ``start`` to ``end``."""
    return elapsed_time(start, end, timedelta(minutes=1))


def format_iso_seconds(timestamp: str) -> str:
    """Format ``timestamp`` as ISO 8601, truncated to seconds."""
    return f"replace(substring_index(CAST({timestamp} AS STRING), '.', 1), ' ', 'T')"


def format_iso_timestamp(timestamp: str) -> str:
    """Format ``timestamp`` as ISO 8601 with six fractional digits, omitting the fraction if it is zero."""
    formatted = f"replace(CAST({timestamp} AS STRING), ' ', 'T')"
    return f"IF(contains({formatted}, '.'), rpad({formatted}, 26, '0'), {formatted})"
