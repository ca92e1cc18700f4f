"""Schema evolution for batches whose schema has drifted from the stored table's."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from tallyhouse.functions.expressions import alias_expressions, identifier
from tallyhouse.functions.parsing import (
    BIGINT,
    DOUBLE,
    FRACTION,
    INT,
    TEXT,
    serialise_value,
)

# Numeric types in widening order.
NUMBER_TYPES = (INT, BIGINT, FRACTION, DOUBLE)


def find_common_type(*types: str) -> str:
    """Return the narrowest common type of ``types``, widening numeric types or falling back to string."""
    distinct_types = set(types)
    if len(distinct_types) == 1:
        return distinct_types.pop()
    if distinct_types and distinct_types.issubset(NUMBER_TYPES):
        return max(distinct_types, key=NUMBER_TYPES.index)
    return TEXT


def merge_schemas(stored: StructType, incoming: StructType) -> StructType:
    """Widen the stored columns as needed to fit ``incoming``, and append its new columns."""
    fields = {field.name: field for field in stored}
    for field in incoming:
        existing = fields.setdefault(field.name, field)
        candidates = {
            dtype.simpleString(): dtype for dtype in (field.dataType, existing.dataType)
        }
        widened_type = candidates.get(find_common_type(*candidates), StringType())
        fields[field.name] = StructField(
            existing.name, widened_type, True, field.metadata | existing.metadata
        )
    return StructType(list(fields.values()))


def has_type_changes(stored: StructType, merged: StructType) -> bool:
    """Return whether a stored column was widened, making existing files incompatible with the merged schema."""
    return any(
        old.dataType.simpleString() != new.dataType.simpleString()
        for old, new in zip(stored, merged)
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match ``schema`` exactly, filling missing columns with null."""
    source_types = dict(df.dtypes)
    if list(source_types.items()) == [
        (field.name, field.dataType.simpleString()) for field in schema
    ]:
        return df
    columns = {}
    for field in schema:
        column = identifier(field.name)
        target_type = field.dataType.simpleString()
        if field.name not in source_types:
            column = f"CAST(NULL AS {target_type})"
        elif target_type == TEXT:
            column = serialise_value(column, source_types[field.name])
        elif target_type != source_types[field.name]:
            column = f"CAST({column} AS {target_type})"
        columns[field.name] = column
    return df.selectExpr(*alias_expressions(columns))
