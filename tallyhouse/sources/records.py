"""Convert parsed JSON objects into tables with one column per top-level key.

Documents and API records are both held in a variant column named ``record``. Jobs with a known
schema extract their keys with ``declared_columns``. Jobs that must preserve every key pack each
record into a map, infer the schema across all maps, and then unpack them into columns.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, inline, struct

from tallyhouse.functions.expressions import literal, named, is_in
from tallyhouse.functions.json_text import get_field, get_field_if_type
from tallyhouse.functions.parsing import BIGINT, BOOLEAN, DOUBLE, FRACTION, TEXT
from tallyhouse.functions.text import SENTINELS
from tallyhouse.operators.evolution import find_common_type
from tallyhouse.operators.projection import (
    JSON_KEY,
    QUOTED_BOOLEANS,
    Field,
    get_stored_fields,
)
from tallyhouse.sources.schemas import FETCH_COLUMNS
from tallyhouse.sources.tables import PARTITION_COLUMNS, Table

# Columns added during ingestion. Columns derived from JSON keys must not use these names.
RESERVED_COLUMNS = (
    *FETCH_COLUMNS,
    *PARTITION_COLUMNS,
    QUOTED_BOOLEANS,
    "export_load_seq",
    "page_position",
    "id_hash_key",
    "record_load_date",
)


def declared_columns(
    fields: Iterable[Field], transform: Callable[[str], str] = str
) -> list[Column]:
    """Extract the raw columns for ``fields``, named by JSON key.

    Booleans keep their type. All other values are read as strings and passed through ``transform``.
    """
    types_by_key = {field.key: field.type for field in fields}
    exprs_by_key = {
        key: (
            get_field_if_type("record", key, BOOLEAN)
            if dtype == BOOLEAN
            else transform(get_field("record", key))
        )
        for key, dtype in types_by_key.items()
    }
    return [
        expr(sql).alias(key, metadata={JSON_KEY: key})
        for key, sql in exprs_by_key.items()
    ]


def packed_values(transform: Callable[[str], str] | None = None) -> Column:
    """Map each key of ``record`` to its string value, applying ``transform`` if given. Nested values are JSON."""
    map_expr = "try_variant_get(record, '$', 'map<string, string>')"
    if transform:
        map_expr = f"transform_values({map_expr}, (key, value) -> {transform('value')})"
    return expr(f"{map_expr} AS key_values")


def quoted_booleans() -> Column:
    """Return the keys of a packed record whose value is the string "true" or "false". Requires ``key_kinds``."""
    keys_expr = "map_keys(map_filter(key_values, (key, value) -> value IN ('true', 'false') AND key_kinds[key] = 'STRING'))"
    return expr(keys_expr).alias(QUOTED_BOOLEANS)


def packed_value(key: str) -> str:
    """Return a SQL expression for the string value of ``key`` in a packed record."""
    return f"key_values[{literal(key)}]"


def packed_value_types() -> Column:
    """Map each key of ``record`` to the variant type of its value, such as BIGINT or OBJECT."""
    map_expr = "try_variant_get(record, '$', 'map<string, variant>')"
    type_expr = "substring_index(schema_of_variant(value), '<', 1)"
    return expr(
        f"transform_values({map_expr}, (key, value) -> {type_expr}) AS key_kinds"
    )


def discover(packed: DataFrame, table_column: str) -> dict[str, dict[str, str | None]]:
    """Infer each table's keys and storage types. Keys with only null or sentinel values map to None.

    Without a ``key_kinds`` column, all values are treated as strings.
    """
    value_types = (
        "map_values(key_kinds)"
        if "key_kinds" in packed.columns
        else "array_repeat('STRING', size(key_values))"
    )
    entries_expr = f"inline(arrays_zip(map_keys(key_values), map_values(key_values), {value_types})) AS (key, value, kind)"
    key_types_df = (
        packed.selectExpr(table_column, entries_expr)
        .select(
            table_column,
            "key",
            *named(kind=f"IF(NOT {is_in('value', SENTINELS)}, kind, NULL)"),
        )
        .groupBy(table_column, "key")
        .agg(*named(kinds="collect_set(kind)"))
    )
    schemas = defaultdict(dict)
    for table, key, value_types in sorted(key_types_df.collect()):
        schemas[table][key] = (
            find_common_type(*map(_storage_type, value_types)) if value_types else None
        )
    return schemas


def get_table_fields(table: Table) -> list[Field]:
    """Return a raw table's existing fields for JSON keys, or an empty list if the table does not exist."""
    version = table.version()
    return get_stored_fields(version.schema) if version else []


def plan_fields(
    known_fields: Sequence[Field], inferred_types: Mapping[str, str | None]
) -> list[Field]:
    """Return ``known_fields`` followed by a field for each new key in ``inferred_types``.

    Columns are named after their keys. Spark column names are case-insensitive but JSON keys are not,
    so colliding names get a numeric suffix.
    """
    fields = {field.key: field for field in known_fields}
    used_names = {
        *RESERVED_COLUMNS,
        "",
        *(field.column.lower() for field in known_fields),
    }
    for key, dtype in inferred_types.items():
        if key not in fields:
            candidates = (key if n == 1 else f"{key}_{n}" for n in count(1))
            name = next(name for name in candidates if name.lower() not in used_names)
            used_names.add(name.lower())
            fields[key] = Field(name, key, dtype or TEXT)
    return list(fields.values())


def unpacked_columns(fields: Iterable[Field]) -> Column:
    """Unpack a record into one typed column per field. Sentinel values and missing keys become null.

    Uses a single generator because planning time grows quadratically with the width of a projection.
    """
    columns = (
        expr(field.parse(packed_value(field.key))).alias(
            field.column, metadata={JSON_KEY: field.key}
        )
        for field in fields
    )
    return inline(array(struct(*columns)))


def _storage_type(kind: str) -> str:
    if kind.startswith("DECIMAL"):
        precision, scale = map(
            int, kind.removeprefix("DECIMAL(").removesuffix(")").split(",")
        )
        return FRACTION if scale <= 18 and precision - scale <= 20 else DOUBLE
    return {"BOOLEAN": BOOLEAN, "BIGINT": BIGINT, "DOUBLE": DOUBLE}.get(kind, TEXT)
