"""SQL expressions for text and words, and helpers for adding columns without name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode

from tallyhouse.functions.expressions import identifier, literal, unique_column_name

# In Spark regexes, whitespace is only space, tab, line feed, vertical tab, form feed and carriage return.
WORD_PATTERN = literal(r"\S+")


def text_or_empty(column: str) -> str:
    """Return a SQL expression for ``column`` with nulls replaced by empty strings."""
    return f"coalesce({identifier(column)}, '')"


def word_count(text_expr: str) -> str:
    return f"CAST(regexp_count({text_expr}, {WORD_PATTERN}) AS BIGINT)"


def remove_whitespace(text_expr: str) -> str:
    # Nearly all whitespace is spaces, which a literal replace removes faster than a regex.
    return f"regexp_replace(replace({text_expr}, ' '), {literal(r'[\x09-\x0D]+')}, '')"


def flatten_struct(df: DataFrame, column: str) -> DataFrame:
    """Replace the struct ``column`` with its fields, overwriting existing columns of the same name."""
    field_names = df.schema[column].dataType.names
    return df.drop(*field_names).select("*", f"{column}.*").drop(column)


def evaluation_barrier(value: Column) -> Column:
    """Wrap ``value`` in a generator so that Spark does not re-evaluate it at each downstream reference."""
    return explode(array(value))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` to ``df`` as a top-level column."""
    temp_column = unique_column_name("fields", df)
    return flatten_struct(
        df.withColumn(temp_column, evaluation_barrier(struct)), temp_column
    )
