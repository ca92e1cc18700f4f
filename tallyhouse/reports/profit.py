"""Revenue and profitability reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, desc, expr

from tallyhouse.functions.amounts import (
    percent_change,
    to_millions,
    ratio,
    rounded_margin,
    rounded_percent,
    total,
)
from tallyhouse.functions.dates import month_label
from tallyhouse.functions.expressions import literal, named
from tallyhouse.operators.ranking import top_n
from tallyhouse.operators.shaping import union_by_name
from tallyhouse.reports.periods import Period
from tallyhouse.sources.registry import SERVICE_LINES

TOP_CUSTOMERS = 20

CUSTOMER_LABEL = "coalesce(nullif(trim(customer_name), ''), 'Unknown')"


def by_service(profitability: DataFrame, period: Period) -> DataFrame:
    """Return revenue, COGS, profit and margin per service line and in total, versus the previous period."""
    aggs = {}
    for prefix, date_range in (("", period), ("prev_", period.previous)):
        in_range = date_range.covers("order_date")
        sum_exprs = {
            metric: total(metric, in_range)
            for metric in ("revenue", "cogs", "gross_profit")
        }
        aggs |= {prefix + metric: sum_expr for metric, sum_expr in sum_exprs.items()}
        aggs[prefix + "orders"] = f"count_if({in_range})"
        aggs[prefix + "margin_pct"] = rounded_margin(
            sum_exprs["gross_profit"], sum_exprs["revenue"]
        )
    all_service_lines = profitability.sparkSession.sql(
        f"SELECT explode(array({', '.join(map(literal, SERVICE_LINES))})) AS service_line"
    )
    sales = union_by_name(
        profitability.filter(period.with_previous.covers("order_date")),
        all_service_lines,
    )
    return (
        sales.rollup("service_line")
        .agg(*named(**aggs))
        .select(
            *named(service_line="coalesce(service_line, 'total')"),
            *aggs,
            *named(
                avg_order_value=ratio("revenue", "orders"),
                revenue_change_pct=percent_change("revenue", "prev_revenue"),
                gross_profit_change_pct=percent_change(
                    "gross_profit", "prev_gross_profit"
                ),
            ),
        )
    )


def monthly(profitability: DataFrame, period: Period) -> DataFrame:
    """Return revenue, profit and margin by month and service line, with the unweighted average margin."""
    revenue_expr = total("revenue")
    profit_expr = total("gross_profit")
    monthly_totals = (
        profitability.filter(period.covers("order_date"))
        .groupBy(*named(month_start="order_month"), "service_line")
        .agg(
            *named(
                label=month_label("order_month"),
                revenue_m=to_millions(revenue_expr),
                gross_profit_m=to_millions(profit_expr),
                margin_pct=rounded_margin(profit_expr, revenue_expr),
            )
        )
    )
    avg_margin_expr = "CAST(sum(margin_pct) OVER () AS DOUBLE) / count(*) OVER ()"
    return monthly_totals.select("*", *named(avg_margin_pct=avg_margin_expr))


def growth(revenue: DataFrame, period: Period) -> DataFrame:
    """Compute month-over-month revenue growth within the period, skipping months with no sales."""
    monthly_revenue = (
        revenue.filter(period.covers("order_date"))
        .groupBy(*named(month_start="order_month"))
        .agg(*named(earned=total("revenue")))
        .select("*", *named(earned_before="lag(earned) OVER (ORDER BY month_start)"))
    )
    return monthly_revenue.select(
        "month_start",
        *named(
            label=month_label("month_start"),
            revenue_m=to_millions("earned"),
            prev_revenue_m=to_millions("earned_before"),
            growth_pct=rounded_margin("earned - earned_before", "earned_before"),
        ),
    )


def top_customers(profitability: DataFrame, period: Period) -> DataFrame:
    """Return the top customers by revenue, grouped by service line and name, with their share of total revenue.

    The grand total is aggregated in the same pass and sorted first, so the top-N step retains it as one
    extra row.
    """
    is_total = "service_line IS NULL"
    totals = (
        profitability.filter(period.covers("order_date"))
        .groupingSets(
            [["service_line", "customer_name"], []], "service_line", "customer_name"
        )
        .agg(
            *named(
                revenue=total("revenue"),
                gross_profit=total("gross_profit"),
                orders="count(*)",
            )
        )
        .filter(f"{is_total} OR customer_name IS NOT NULL")
    )
    order_by = [
        expr(is_total).desc(),
        desc("revenue"),
        asc("customer_name"),
        asc("service_line"),
    ]
    return (
        top_n(totals, order_by, TOP_CUSTOMERS + 1)
        .select("*", *named(all_revenue=f"max(IF({is_total}, revenue, NULL)) OVER ()"))
        .filter(f"NOT {is_total}")
        .select(
            *named(rank_no="rank_no - 1", customer=CUSTOMER_LABEL),
            "service_line",
            "revenue",
            "gross_profit",
            "orders",
            *named(
                margin_pct=rounded_percent("gross_profit", "revenue"),
                share_pct=rounded_percent("revenue", "all_revenue"),
            ),
        )
    )
