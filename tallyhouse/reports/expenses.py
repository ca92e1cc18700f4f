"""Expense reports."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, desc

from tallyhouse.functions.amounts import (
    percent_change,
    to_millions,
    percent,
    percent_of_total,
    total,
)
from tallyhouse.functions.dates import month_label
from tallyhouse.functions.expressions import named, is_in
from tallyhouse.operators.ranking import top_n
from tallyhouse.operators.shaping import combine_summaries
from tallyhouse.reports.periods import Period

DETAIL_ROWS = 500

_FIXED_TOTAL = total("amount", "expense_type = 'Fixed'")
_VARIABLE_TOTAL = total("amount", "expense_type = 'Variable'")
_AMOUNT_AND_COUNT = {"amount": total("amount"), "txn_count": "count(*)"}


def kpis(expenses: DataFrame, revenue: DataFrame, period: Period) -> DataFrame:
    """Return one row of total, fixed and variable expenses, compared with the previous period and revenue."""
    in_period = period.covers("expense_date")
    expense_totals = expenses.filter(period.with_previous.covers("expense_date")).agg(
        *named(
            total=total("amount", in_period),
            fixed_total=total("amount", f"{in_period} AND expense_type = 'Fixed'"),
            variable_total=total(
                "amount", f"{in_period} AND expense_type = 'Variable'"
            ),
            prev_total=total("amount", period.previous.covers("expense_date")),
            txn_count=f"count_if({in_period})",
        )
    )
    revenue_total = revenue.filter(period.covers("order_date")).agg(
        *named(revenue=total("revenue"))
    )
    return combine_summaries(expense_totals, revenue_total).select(
        "total",
        "fixed_total",
        "variable_total",
        "prev_total",
        "revenue",
        "txn_count",
        *named(
            expense_ratio_pct=percent("total", "revenue"),
            fixed_pct=percent("fixed_total", "total"),
            change_pct=percent_change("total", "prev_total"),
        ),
    )


def by_group(expenses: DataFrame, period: Period) -> DataFrame:
    """Aggregate expenses by group and type, with subtotals for each dimension."""
    group_cols = ["expense_group", "expense_type"]
    level_expr = """CASE
        WHEN expense_type IS NULL THEN 'group'
        WHEN expense_group IS NULL THEN 'type'
        ELSE 'group_type'
    END"""
    return (
        expenses.filter(period.covers("expense_date"))
        .groupingSets([group_cols, ["expense_group"], ["expense_type"]], *group_cols)
        .agg(*named(**_AMOUNT_AND_COUNT))
        .select(*named(level=level_expr), "*")
    )


def by_category(expenses: DataFrame, period: Period) -> DataFrame:
    """Aggregate expenses by category, with each category's group and share of the total."""
    return (
        expenses.filter(period.covers("expense_date"))
        .groupBy("category", "expense_group")
        .agg(*named(**_AMOUNT_AND_COUNT))
        .select("*", *named(share_pct=percent_of_total("amount")))
    )


def monthly_by_group(expenses: DataFrame, period: Period) -> DataFrame:
    """Aggregate expenses by month and group, in millions, split into fixed and variable."""
    return (
        expenses.filter(period.covers("expense_date"))
        .groupBy(*named(month_start="expense_month"), "expense_group")
        .agg(
            *named(
                label=month_label("expense_month"),
                amount_m=to_millions(total("amount")),
                fixed_m=to_millions(_FIXED_TOTAL),
                variable_m=to_millions(_VARIABLE_TOTAL),
            )
        )
    )


def detail(
    expenses: DataFrame,
    period: Period,
    groups: Collection[str] = (),
    types: Collection[str] = (),
) -> DataFrame:
    """Return the period's latest expenses. The ``groups`` and ``types`` filters apply after the row limit."""
    period_expenses = expenses.filter(period.covers("expense_date"))
    latest_expenses = top_n(
        period_expenses, [desc("expense_date"), asc("txn_id")], DETAIL_ROWS
    )
    for column, allowed_values in (("expense_group", groups), ("expense_type", types)):
        if allowed_values:
            latest_expenses = latest_expenses.filter(is_in(column, allowed_values))
    return latest_expenses.select(
        "txn_id",
        "rank_no",
        "expense_date",
        "category",
        "expense_group",
        "expense_type",
        "narration",
        "amount",
    )
