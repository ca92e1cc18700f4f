"""Declarative definition of a business vault table."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from tallyhouse.functions.expressions import alias_expressions, literal
from tallyhouse.functions.parsing import BIGINT, TIME
from tallyhouse.operators.projection import Field, typed_field_exprs

# Raw vault audit columns, propagated by every table that has them.
AUDIT_COLUMNS = ("id_hash_key", "record_load_date")

DOCUMENT_FIELDS = (
    Field("created_at", "createdAt", TIME),
    Field("updated_at", "updatedAt", TIME),
    Field("document_version", "__v", BIGINT),
)


@dataclass(frozen=True)
class Entity:
    """A projection of one raw table. Columns are allowlisted so that secrets cannot leak by accident.

    ``copied`` columns pass through unchanged, ``fields`` are typed columns extracted from JSON keys, and
    ``derived`` columns are expressions over those, the raw columns and the intermediate ``parsed`` columns.

    ``checked`` maps raw columns to their parse expressions. The ``unreadable`` column lists each row's
    parse failures: the columns whose raw value is non-null but whose parsed value is null.
    """

    copied: Sequence[str] = ()
    fields: Sequence[Field] = ()
    parsed: Mapping[str, str] = field(default_factory=dict)
    derived: Mapping[str, str] = field(default_factory=dict)
    checked: Mapping[str, str] = field(default_factory=dict)

    def build(self, df: DataFrame, *, keep: Sequence[str] = ()) -> DataFrame:
        """Build the typed table from a raw table, appending its audit columns and ``keep`` columns."""
        passthrough_columns = [
            *(name for name in AUDIT_COLUMNS if name in df.columns),
            *keep,
        ]
        if self.fields:
            df = df.selectExpr(
                *alias_expressions(typed_field_exprs(df, self.fields)),
                *passthrough_columns,
            )
        if self.parsed:
            df = df.selectExpr("*", *alias_expressions(self.parsed))
        typed_columns = [field.column for field in self.fields]
        derived_exprs = dict(self.derived)
        if self.checked:
            failure_exprs = (
                f"IF({column} IS NOT NULL AND {parse_expr} IS NULL, {literal(column)}, NULL)"
                for column, parse_expr in self.checked.items()
            )
            derived_exprs["unreadable"] = (
                f"nullif(concat_ws(',', {', '.join(failure_exprs)}), '')"
            )
        return df.selectExpr(
            *self.copied,
            *typed_columns,
            *alias_expressions(derived_exprs),
            *passthrough_columns,
        )


def count_parse_failures(typed_df: DataFrame) -> DataFrame:
    """Count the values that failed to parse in each checked column."""
    return (
        typed_df.selectExpr("explode(split(unreadable, ',')) AS column_name")
        .groupBy("column_name")
        .count()
    )
