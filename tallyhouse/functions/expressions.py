"""Helpers for safe SQL quoting and for building columns from expression strings."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def literal(value: str | int | date | None) -> str:
    """Render ``value`` as a SQL literal. Datetimes use TIMESTAMP_NTZ, so the session time zone has no effect."""
    if value is None:
        return "NULL"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat()}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, int):
        return str(value)
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def identifier(name: str) -> str:
    """Quote a column name so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def unique_column_name(base_name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``dfs``, ignoring case."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def named(**expressions: str) -> list[Column]:
    """Build one aliased column per keyword argument, for ``select``, ``groupBy`` and ``agg``."""
    return [expr(aliased_expr) for aliased_expr in alias_expressions(expressions)]


def alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    """Alias each expression for ``selectExpr``, the fastest way to build a wide projection."""
    return [f"{sql} AS {identifier(name)}" for name, sql in expressions.items()]


def is_in(expression: str, values: Iterable[str]) -> str:
    """Build an IN predicate, which is null for null input. Return false if ``values`` is empty."""
    values_sql = ", ".join(map(literal, values))
    return f"{expression} IN ({values_sql})" if values_sql else "false"


def case_condition(expression: str, conditions: Mapping[str, str]) -> str:
    """Apply the condition mapped to the value of ``expression``, returning false for unmapped values."""
    clauses = (
        f"({expression} = {literal(value)} AND {condition})"
        for value, condition in conditions.items()
    )
    return " OR ".join(clauses) or "false"


def map_lookup(key: str, mapping: Mapping[str, str]) -> str:
    """Look up the value of ``key`` in ``mapping``, returning null if it is missing."""
    entries = ", ".join(literal(text) for entry in mapping.items() for text in entry)
    return f"CAST(map({entries}) AS map<string, string>)[{key}]"


def label_by_value(
    expression: str, labels: Mapping[str, Iterable[str]], default: str | None = None
) -> str:
    """Return the first label whose values include the value of ``expression``, or ``default``."""
    return _case_when(
        {label: is_in(expression, values) for label, values in labels.items()}, default
    )


def label_by_substring(
    text: str, labels: Mapping[str, Iterable[str]], default: str
) -> str:
    """Return the first label with a substring that occurs in ``text``, or ``default``."""
    conditions = {
        label: " OR ".join(
            f"contains({text}, {literal(substring)})" for substring in substrings
        )
        for label, substrings in labels.items()
    }
    return _case_when(conditions, default)


def _case_when(conditions: Mapping[str, str], default: str | None) -> str:
    branches = " ".join(
        f"WHEN {condition} THEN {literal(label)}"
        for label, condition in conditions.items()
    )
    return f"CASE {branches} ELSE {literal(default)} END"
