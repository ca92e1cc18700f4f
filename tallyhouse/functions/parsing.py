"""Parse exported strings into typed values. Invalid input becomes null instead of raising an error.

Spark's casts are more lenient than the source formats (they accept '2024' as a timestamp and ' 1e3'
as a number), so each parser validates the format before casting.
"""

from tallyhouse.functions.text import null_if_sentinel

TEXT = "string"
BOOLEAN = "boolean"
INT = "int"
BIGINT = "bigint"
DOUBLE = "double"
MONEY = "decimal(18,2)"
FRACTION = "decimal(38,18)"
TIME = "timestamp_ntz"

_TIMESTAMP_PATTERN = (
    r"^(\d{4}-\d\d-\d\d(?:\z|[T ]\d\d:\d\d:\d\d(?:\.\d+)?))(?:Z|[+-]\d\d:\d\d)?\z"
)
_NUMBER_PATTERN = r"^-?\d+(?:\.\d+)?\z"
_INTEGER_PATTERN = r"^-?\d+(?:\.0+)?\z"
# Also matches the scientific notation that Spark uses for very small or very large JSON numbers.
_FLOAT_PATTERN = r"^-?\d+(?:\.\d+(?:E-?\d+)?)?\z"


def parse_time(text: str) -> str:
    """Parse an ISO date or timestamp as local time. Any UTC offset is dropped, not applied."""
    return f"try_cast(get(regexp_extract_all({text}, r'{_TIMESTAMP_PATTERN}', 1), 0) AS {TIME})"


def parse_money(text: str) -> str:
    """Parse a monetary amount, rounding half away from zero to two decimal places."""
    return parse_as(text, MONEY)


def parse_as(text: str, data_type: str) -> str:
    """Parse ``text`` as ``data_type``. Missing-value sentinels become null for every type."""
    if data_type == TEXT:
        return null_if_sentinel(text)
    if data_type == TIME:
        return parse_time(text)
    if data_type == BOOLEAN:
        return f"CASE {text} WHEN 'true' THEN true WHEN 'false' THEN false END"
    if data_type in (INT, BIGINT):
        integer_part = f"try_cast(substring_index({text}, '.', 1) AS {data_type})"
        return f"IF({text} RLIKE r'{_INTEGER_PATTERN}', {integer_part}, NULL)"
    pattern = _FLOAT_PATTERN if data_type == DOUBLE else _NUMBER_PATTERN
    return f"IF({text} RLIKE r'{pattern}', try_cast({text} AS {data_type}), NULL)"


def serialise_value(value: str, data_type: str) -> str:
    """Serialise ``value`` to a string that ``parse_as`` can read back. Nested values become JSON."""
    if data_type == TEXT:
        return value
    if data_type == FRACTION:
        return rf"regexp_replace(try_cast({value} AS STRING), r'\.?0+\z', '')"
    if data_type == DOUBLE:
        # Doubles of 1e7 and above are formatted in scientific notation, which would not parse as money.
        fixed_point = serialise_value(f"CAST({value} AS {FRACTION})", FRACTION)
        return f"IF(abs({value}) BETWEEN 1e7 AND 1e19, {fixed_point}, CAST({value} AS STRING))"
    if data_type.startswith(("array", "struct", "map")):
        return f"to_json({value})"
    return f"CAST({value} AS STRING)"
