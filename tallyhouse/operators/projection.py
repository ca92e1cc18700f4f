"""Mappings from JSON keys to typed columns."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tallyhouse.functions.expressions import identifier, literal
from tallyhouse.functions.parsing import BOOLEAN, TEXT, serialise_value, parse_as

# Column metadata entry that holds a raw column's source JSON key.
JSON_KEY = "json_key"

# Lists the keys whose booleans were quoted: true and "true" are identical once a raw column is widened to string.
QUOTED_BOOLEANS = "quoted_booleans"


class Field(NamedTuple):
    """A mapping from a top-level JSON key to a column name and type."""

    column: str
    key: str
    type: str = TEXT
    is_id: bool = False

    def parse(self, text_expr: str) -> str:
        """Build SQL to parse the field from text. String ids are preserved even if they look like sentinels."""
        return (
            text_expr
            if self.is_id and self.type == TEXT
            else parse_as(text_expr, self.type)
        )


def get_stored_fields(schema: StructType) -> list[Field]:
    """Return the fields of a raw table that were extracted from JSON keys."""
    return [
        Field(column.name, column.metadata[JSON_KEY], column.dataType.simpleString())
        for column in schema
        if JSON_KEY in column.metadata
    ]


def stored_text_expr(schema: StructType, key: str) -> str:
    """Build SQL to read a JSON key's raw column as a string, regardless of its stored type; null if absent."""
    for field in get_stored_fields(schema):
        if field.key == key:
            return serialise_value(identifier(field.column), field.type)
    return "CAST(NULL AS STRING)"


def typed_field_exprs(raw_df: DataFrame, fields: Iterable[Field]) -> dict[str, str]:
    """Return SQL expressions that parse ``fields`` from a raw table, keyed by column name."""
    exprs = {}
    for field in fields:
        expr = field.parse(stored_text_expr(raw_df.schema, field.key))
        if field.type == BOOLEAN and QUOTED_BOOLEANS in raw_df.columns:
            expr = f"IF(array_contains({QUOTED_BOOLEANS}, {literal(field.key)}), NULL, {expr})"
        exprs[field.column] = expr
    return exprs
