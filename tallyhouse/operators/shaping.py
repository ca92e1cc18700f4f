"""Helpers to create, union and clean DataFrames. Only summary rows are ever shuffled."""

from collections.abc import Collection, Iterable, Sequence
from datetime import datetime
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    StringType,
    StructType,
)

from tallyhouse.functions.expressions import (
    alias_expressions,
    identifier,
    literal,
    named,
)
from tallyhouse.functions.parsing import TIME
from tallyhouse.functions.text import null_if_nan, null_if_sentinel


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small single-partition DataFrame, such as a run log, that needs no Python worker to read."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    ).coalesce(1)


def evaluate_once(rows: DataFrame, **expressions: str) -> DataFrame:
    """Add expensive columns, such as parsed JSON, so that downstream filters do not re-evaluate them.

    Predicate pushdown inlines a projection's expression into the filter, which would reparse the text
    for every reference. Spark does not push these filters through a generator.
    """
    fields = ", ".join(f"{literal(name)}, {sql}" for name, sql in expressions.items())
    return rows.selectExpr("*", f"inline(array(named_struct({fields})))")


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def listing(spark: SparkSession, schema: str, dfs: Iterable[DataFrame]) -> DataFrame:
    """Union zero or more DataFrames and select the columns of ``schema``, filling missing ones with null."""
    empty_df = create_small_df(spark, [], schema)
    return union_by_name(empty_df, *dfs).select(*empty_df.columns)


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine the columns of ``summaries``, each with at most one row, into a single row."""
    combined_df = union_by_name(*summaries)
    return combined_df.agg(
        *named(**{name: f"max({identifier(name)})" for name in combined_df.columns})
    )


def nullify_sentinels(rows: DataFrame, *, keep: Collection[str] = ()) -> DataFrame:
    """Replace sentinel strings and NaN values with null, except in the ``keep`` columns."""
    columns = {}
    for field in rows.schema:
        column = identifier(field.name)
        if field.name not in keep and isinstance(field.dataType, StringType):
            column = null_if_sentinel(column)
        elif field.name not in keep and isinstance(
            field.dataType, (DoubleType, FloatType)
        ):
            column = null_if_nan(column)
        columns[field.name] = column
    return rows.selectExpr(*alias_expressions(columns))


def fill_missing_times(rows: DataFrame, default: datetime | None) -> DataFrame:
    """Fill nulls in timestamp columns with ``default``, or leave them unchanged if it is None."""
    if default is None:
        return rows
    columns = {
        name: (
            f"coalesce({identifier(name)}, {literal(default)})"
            if dtype == TIME
            else identifier(name)
        )
        for name, dtype in rows.dtypes
    }
    return rows.selectExpr(*alias_expressions(columns))


def nested_to_json(rows: DataFrame) -> DataFrame:
    """Serialise array and struct columns to JSON. NaN becomes null because JSON cannot represent it."""
    columns = {}
    for field in rows.schema:
        column = identifier(field.name)
        if isinstance(field.dataType, (ArrayType, StructType)):
            column = f"to_json({_nullify_nan(column, field.dataType)}, map('ignoreNullFields', 'false'))"
        columns[field.name] = column
    return rows.selectExpr(*alias_expressions(columns))


def _nullify_nan(expr: str, dtype: DataType) -> str:
    """Recursively replace NaN with null in ``expr``, rebuilding only arrays and structs that contain floats."""
    if isinstance(dtype, (DoubleType, FloatType)):
        return null_if_nan(expr)
    if isinstance(dtype, ArrayType):
        item_expr = _nullify_nan("item", dtype.elementType)
        return (
            expr if item_expr == "item" else f"transform({expr}, item -> {item_expr})"
        )
    if isinstance(dtype, StructType):
        field_exprs = {
            field.name: f"{expr}.{identifier(field.name)}" for field in dtype
        }
        cleaned_exprs = {
            field.name: _nullify_nan(field_exprs[field.name], field.dataType)
            for field in dtype
        }
        if cleaned_exprs != field_exprs:
            struct_args = ", ".join(
                f"{literal(name)}, {sql}" for name, sql in cleaned_exprs.items()
            )
            return f"IF({expr} IS NULL, NULL, named_struct({struct_args}))"
    return expr
