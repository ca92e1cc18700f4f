"""Executive overview reports.

Every settled debit is an expense, so reports that only need total expenses read them from the daily cash
position, which avoids categorising narrations.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame

from tallyhouse.functions.amounts import (
    cast_to_total,
    percent_change,
    to_millions,
    percent,
    ratio,
    total,
)
from tallyhouse.functions.dates import month_label
from tallyhouse.functions.expressions import literal, named
from tallyhouse.operators.shaping import combine_summaries, union_by_name
from tallyhouse.reports.cash import average_burn_expr, with_burn_months
from tallyhouse.reports.periods import Period
from tallyhouse.sources.registry import SERVICE_LINES


def kpis(
    profitability: DataFrame,
    cash_position: DataFrame,
    receivables: DataFrame,
    period: Period,
    today: date,
) -> DataFrame:
    """Return one row of current and previous period KPIs, with cash, receivables, burn rate and runway."""
    in_period = period.covers("order_date")
    in_prev_period = period.previous.covers("order_date")
    amount_aggs = {
        "revenue": total("revenue", in_period),
        "prev_revenue": total("revenue", in_prev_period),
        "cogs": total("cogs", in_period),
        "gross_profit": total("gross_profit", in_period),
        "prev_gross_profit": total("gross_profit", in_prev_period),
    }
    count_aggs = {
        "orders": f"count_if({in_period})",
        "prev_orders": f"count_if({in_prev_period})",
    }
    for line in SERVICE_LINES:
        count_aggs[f"{line}_orders"] = (
            f"count_if({in_period} AND service_line = {literal(line)})"
        )
        count_aggs[f"prev_{line}_orders"] = (
            f"count_if({in_prev_period} AND service_line = {literal(line)})"
        )
    sales = profitability.filter(period.with_previous.covers("order_date"))
    cash_aggs = named(
        expenses=total("outflow", period.covers("position_date")),
        prev_expenses=total("outflow", period.previous.covers("position_date")),
        cash_balance=total("net_movement"),
        avg_burn=average_burn_expr(),
    )
    summary = combine_summaries(
        sales.agg(*named(**amount_aggs, **count_aggs)),
        with_burn_months(cash_position, today).agg(*cash_aggs),
        receivables.agg(*named(ar_total=total("amount"), ar_invoices="count(*)")),
    )
    return summary.select(
        *amount_aggs,
        "expenses",
        "prev_expenses",
        *count_aggs,
        "cash_balance",
        "ar_total",
        "ar_invoices",
        "avg_burn",
        *named(runway_months=ratio("cash_balance", "avg_burn", otherwise="NULL")),
    )


def changes_by_period(
    profitability: DataFrame, cash_position: DataFrame, periods: Mapping[str, Period]
) -> DataFrame:
    """Return KPIs and period-over-period changes for each of ``periods``.

    The facts are scanned once and pre-aggregated by day, so only daily rows are replicated per period.
    """
    daily_sales = profitability.groupBy(*named(day="order_date")).agg(
        *named(
            revenue="sum(revenue)", gross_profit="sum(gross_profit)", orders="count(*)"
        )
    )
    daily_expenses = cash_position.select(
        *named(day="position_date", expenses="outflow")
    )
    # A null-date placeholder matches no period, but ensures each has an output row even with empty input.
    placeholder_df = profitability.sparkSession.sql("SELECT CAST(NULL AS DATE) AS day")

    period_cols = ("period_kind", "start_date", "end_date", "prev_start", "prev_end")
    period_rows = (
        map(
            literal,
            (
                kind,
                period.start,
                period.end,
                period.previous.start,
                period.previous.end,
            ),
        )
        for kind, period in periods.items()
    )
    structs = ", ".join(f"struct({', '.join(row)})" for row in period_rows)
    explode_periods_expr = f"inline(array({structs})) AS ({', '.join(period_cols)})"

    aggs = {}
    for prefix, date_range in (
        ("", "start_date AND end_date"),
        ("prev_", "prev_start AND prev_end"),
    ):
        for amount_col in ("revenue", "gross_profit", "expenses"):
            aggs[prefix + amount_col] = total(amount_col, f"day BETWEEN {date_range}")
        aggs[prefix + "orders"] = (
            f"coalesce(sum(orders) FILTER (WHERE day BETWEEN {date_range}), 0)"
        )
    daily_by_period = union_by_name(
        daily_sales, daily_expenses, placeholder_df
    ).selectExpr("*", explode_periods_expr)

    margin = percent("gross_profit", "revenue")
    previous_margin = percent("prev_gross_profit", "prev_revenue")
    change_exprs = {
        f"{metric}_change_pct": percent_change(metric, f"prev_{metric}")
        for metric in ("revenue", "gross_profit", "orders", "expenses")
    }
    return (
        daily_by_period.groupBy(*period_cols)
        .agg(*named(**aggs))
        .select(
            *period_cols,
            "revenue",
            "gross_profit",
            "expenses",
            "orders",
            *named(
                avg_order_value=ratio("revenue", "orders"),
                margin_pct=margin,
                **change_exprs,
            ),
            *named(margin_change_pp=f"{margin} - nullif({previous_margin}, 0)"),
        )
    )


def revenue_vs_expenses(
    revenue: DataFrame, expenses: DataFrame, period: Period
) -> DataFrame:
    """Aggregate revenue and expenses by month, in millions."""
    period_revenue = revenue.filter(period.covers("order_date"))
    period_expenses = expenses.filter(period.covers("expense_date"))
    combined = union_by_name(
        period_revenue.select(*named(month_start="order_month", earned="revenue")),
        period_expenses.select(*named(month_start="expense_month", spent="amount")),
    )
    return combined.groupBy("month_start").agg(
        *named(
            label=month_label("month_start"),
            revenue_m=to_millions(total("earned")),
            expenses_m=to_millions(total("spent")),
        )
    )


def revenue_by_service(revenue: DataFrame, period: Period) -> DataFrame:
    """Return monthly revenue per service line in millions, with each line's share of the period total."""
    revenue_aggs = {
        line: total("revenue", f"service_line = {literal(line)}")
        for line in SERVICE_LINES
    }
    monthly_revenue = (
        revenue.filter(period.covers("order_date"))
        .groupBy(*named(month_start="order_month"))
        .agg(*named(**revenue_aggs, all_lines=total("revenue")))
    )
    period_total = "CAST(nullif(sum(all_lines) OVER (), 0) AS DOUBLE)"
    share_exprs = {
        f"{line}_share_pct": f"100 * CAST(sum({line}) OVER () AS DOUBLE) / {period_total}"
        for line in SERVICE_LINES
    }
    amount_exprs = {f"{line}_m": to_millions(line) for line in SERVICE_LINES}
    return monthly_revenue.select(
        "month_start",
        *named(label=month_label("month_start"), **amount_exprs, **share_exprs),
    )


def pnl_bridge(
    profitability: DataFrame, cash_position: DataFrame, period: Period
) -> DataFrame:
    """Build the five-step P&L bridge from revenue to net position.

    Gross profit does not equal revenue minus COGS, because the marketplace earns only its service charge.
    """
    sales_totals = profitability.filter(period.covers("order_date")).agg(
        *named(
            revenue=total("revenue"),
            cogs=total("cogs"),
            gross_profit=total("gross_profit"),
        )
    )
    opex_total = cash_position.filter(period.covers("position_date")).agg(
        *named(opex=total("outflow"))
    )
    steps = {
        "Revenue": "revenue",
        "COGS": "-cogs",
        "Gross Profit": "gross_profit",
        "OpEx": "-opex",
        "Net Position": "gross_profit - opex",
    }
    stack_args = ", ".join(
        f"{step_no}, {literal(step)}, {cast_to_total(amount)}"
        for step_no, (step, amount) in enumerate(steps.items(), 1)
    )
    unpivot_expr = f"stack({len(steps)}, {stack_args}) AS (step_no, step, amount)"
    return combine_summaries(sales_totals, opex_total).selectExpr(unpivot_expr)
