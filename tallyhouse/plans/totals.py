"""Row counts and control totals for reconciling a run with downstream systems."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tallyhouse.functions.amounts import cast_to_total, total
from tallyhouse.functions.expressions import literal, named
from tallyhouse.operators.shaping import create_small_df, union_by_name


def compute_control_totals(
    tables: Mapping[str, DataFrame], amount_columns: Mapping[str, str]
) -> DataFrame:
    """Return each table's ``name``, ``row_count`` and ``total`` (the sum of its amount column, or NULL if none)."""
    amount_dfs = [
        df.select(
            *named(
                name=literal(name),
                counted="1",
                amount=cast_to_total(amount_columns.get(name, "NULL")),
            )
        )
        for name, df in tables.items()
    ]
    # Add a placeholder row per table so that empty tables still appear in the result.
    placeholder_rows = [(name, name in amount_columns) for name in tables]
    placeholder_df = create_small_df(
        amount_dfs[0].sparkSession, placeholder_rows, "name string, has_total boolean"
    )
    agg_exprs = named(
        row_count="count(counted)", total=f"IF(any(has_total), {total('amount')}, NULL)"
    )
    return union_by_name(*amount_dfs, placeholder_df).groupBy("name").agg(*agg_exprs)
