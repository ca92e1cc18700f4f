"""Column-level data profiling."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from tallyhouse.functions.expressions import identifier, literal, named
from tallyhouse.operators.projection import JSON_KEY


def profile_columns(
    table_name: str, df: DataFrame, *, skip: Collection[str] = ()
) -> DataFrame:
    """Return one row per column with its data type, total row count and non-null count.

    Columns extracted from JSON are reported under their source key.
    """
    profiles = ", ".join(
        f"struct({literal(column.metadata.get(JSON_KEY, column.name))}, "
        f"{literal(column.dataType.simpleString())}, count(*), count({identifier(column.name)}))"
        for column in df.schema
        if column.name not in skip
    )
    return df.agg(
        *named(table_name=literal(table_name), profiles=f"array({profiles})")
    ).selectExpr(
        "table_name",
        "inline(profiles) AS (column_name, data_type, row_count, filled_count)",
    )
