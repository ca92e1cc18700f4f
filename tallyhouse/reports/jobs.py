"""Standalone entry points for each report.

If ``gold_dir`` (the warehouse directory) is set, a report reads only the months it needs from the fact tables.
Otherwise, it is computed from the exports in ``data_dir``.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.defaults import TODAY
from tallyhouse.reports import cash, expenses, overview, profit, receivables
from tallyhouse.reports import service_lines as by_line
from tallyhouse.reports.facts import load_facts
from tallyhouse.reports.periods import (
    CUSTOM_RANGE,
    Period,
    last_quarter_end,
    filter_service_lines,
    past_year_onwards,
    comparison_span,
    standard_periods,
    year_to_date,
)
from tallyhouse.sources.csv_files import export_csv, new_download_folder
from tallyhouse.sources.registry import MARKETPLACE, PROCUREMENT
from tallyhouse.sources.tables import TableStore

THIS_YEAR = year_to_date(TODAY)


def kpi_overview(
    spark: SparkSession,
    data_dir: str,
    *,
    gold_dir: str | None = None,
    period: Period | None = None,
    today: date = TODAY,
) -> DataFrame:
    """Return revenue, orders, profit and expenses versus the previous period, with cash and runway."""
    period = period or year_to_date(today)
    facts = load_facts(spark, data_dir, gold_dir, period.with_previous, today)
    return overview.kpis(
        facts.profitability(), facts.cash_position(), facts.receivables(), period, today
    )


def kpi_changes_by_period(
    spark: SparkSession,
    data_dir: str,
    *,
    gold_dir: str | None = None,
    today: date = TODAY,
    custom_range: Period | None = None,
) -> DataFrame:
    """Return KPIs and period-over-period changes for each standard period and one custom range.

    ``custom_range`` defaults to the last day of the previous quarter.
    """
    periods = {
        **standard_periods(today),
        CUSTOM_RANGE: custom_range or last_quarter_end(today),
    }
    facts = load_facts(spark, data_dir, gold_dir, comparison_span(periods.values()))
    return overview.changes_by_period(
        facts.profitability(), facts.cash_position(), periods
    )


def monthly_revenue_vs_expenses(
    spark: SparkSession,
    data_dir: str,
    *,
    gold_dir: str | None = None,
    period: Period = THIS_YEAR,
) -> DataFrame:
    """Return monthly revenue and expenses, in millions."""
    facts = load_facts(spark, data_dir, gold_dir, period)
    expenses_df = facts.expenses(with_categories=False)
    return overview.revenue_vs_expenses(facts.revenue(), expenses_df, period)


def monthly_revenue_by_service(
    spark: SparkSession,
    data_dir: str,
    *,
    gold_dir: str | None = None,
    period: Period = THIS_YEAR,
) -> DataFrame:
    """Return monthly revenue per service line, with each line's share of the period total."""
    return overview.revenue_by_service(
        load_facts(spark, data_dir, gold_dir, period).revenue(), period
    )


def pnl_bridge(
    spark: SparkSession,
    data_dir: str,
    *,
    gold_dir: str | None = None,
    period: Period = THIS_YEAR,
) -> DataFrame:
    """Return the P&L bridge from revenue through COGS and operating expenses to net position."""
    facts = load_facts(spark, data_dir, gold_dir, period)
    return overview.pnl_bridge(facts.profitability(), facts.cash_position(), period)


def cash_kpi(
    spark: SparkSession,
    data_dir: str,
    *,
    gold_dir: str | None = None,
    period: Period | None = None,
    today: date = TODAY,
) -> DataFrame:
    """Return opening and closing bank balances, cash flows, average burn rate and runway in days."""
    facts = load_facts(spark, data_dir, gold_dir)
    return cash.kpis(
        facts.cash_position(), facts.accounts(), period or year_to_date(today), today
    )


def cash_flow_trend(
    spark: SparkSession,
    data_dir: str,
    *,
    gold_dir: str | None = None,
    period: Period = THIS_YEAR,
) -> DataFrame:
    """Return inflow, outflow and net movement at daily and monthly grain."""
    return cash.trend(
        load_facts(spark, data_dir, gold_dir, period).cash_position(), period
    )


def inflow_by_source(
    spark: SparkSession,
    data_dir: str,
    *,
    gold_dir: str | None = None,
    period: Period = THIS_YEAR,
) -> DataFrame:
    """Return the period's inflows by source, inferred from bank narrations."""
    cash_flow = load_facts(spark, data_dir, gold_dir, period).cash_flow(
        with_categories=False
    )
    return cash.inflow_by_source(cash_flow, period)


def outflow_by_category(
    spark: SparkSession,
    data_dir: str,
    *,
    gold_dir: str | None = None,
    period: Period = THIS_YEAR,
) -> DataFrame:
    """Return the period's outflows by spend category."""
    return cash.outflow_by_category(
        load_facts(spark, data_dir, gold_dir, period).cash_flow(), period
    )


def top_cash_narrations(
    spark: SparkSession,
    data_dir: str,
    *,
    gold_dir: str | None = None,
    period: Period = THIS_YEAR,
) -> DataFrame:
    """Return the top 10 inflows and top 15 outflows, grouped by narration."""
    return cash.top_narrations(
        load_facts(spark, data_dir, gold_dir, period).cash_flow(), period
    )


def profit_by_service(
    spark: SparkSession,
    data_dir: str,
    *,
    gold_dir: str | None = None,
    period: Period = THIS_YEAR,
    service_lines: Collection[str] = (),
) -> DataFrame:
    """Return revenue, COGS, profit and margin per service line and in total, versus the previous period."""
    sales = filter_service_lines(
        load_facts(spark, data_dir, gold_dir, period.with_previous).profitability(),
        service_lines,
    )
    return profit.by_service(sales, period)


def monthly_pnl(
    spark: SparkSession,
    data_dir: str,
    *,
    gold_dir: str | None = None,
    period: Period = THIS_YEAR,
    service_lines: Collection[str] = (),
) -> DataFrame:
    """Return monthly revenue, gross profit and margin per service line, with the average margin."""
    sales = filter_service_lines(
        load_facts(spark, data_dir, gold_dir, period).profitability(), service_lines
    )
    return profit.monthly(sales, period)


def mom_growth(
    spark: SparkSession,
    data_dir: str,
    *,
    gold_dir: str | None = None,
    period: Period = THIS_YEAR,
    service_lines: Collection[str] = (),
) -> DataFrame:
    """Return month-over-month revenue growth within the period."""
    sales = filter_service_lines(
        load_facts(spark, data_dir, gold_dir, period).revenue(), service_lines
    )
    return profit.growth(sales, period)


def top_customers_profit(
    spark: SparkSession,
    data_dir: str,
    *,
    gold_dir: str | None = None,
    period: Period = THIS_YEAR,
    service_lines: Collection[str] = (),
) -> DataFrame:
    """Return the top 20 customers by revenue, with profit, margin and share of total revenue."""
    sales = load_facts(spark, data_dir, gold_dir, period).profitability(with_names=True)
    return profit.top_customers(filter_service_lines(sales, service_lines), period)


def expense_kpi(
    spark: SparkSession,
    data_dir: str,
    *,
    gold_dir: str | None = None,
    period: Period = THIS_YEAR,
) -> DataFrame:
    """Return total, fixed and variable expenses, compared with the previous period and revenue."""
    facts = load_facts(spark, data_dir, gold_dir, period.with_previous)
    return expenses.kpis(facts.expenses(), facts.revenue(), period)


def expenses_by_group(
    spark: SparkSession,
    data_dir: str,
    *,
    gold_dir: str | None = None,
    period: Period = THIS_YEAR,
) -> DataFrame:
    """Return expenses by group and type, with subtotals per group and per type."""
    return expenses.by_group(
        load_facts(spark, data_dir, gold_dir, period).expenses(), period
    )


def expenses_by_category(
    spark: SparkSession,
    data_dir: str,
    *,
    gold_dir: str | None = None,
    period: Period = THIS_YEAR,
) -> DataFrame:
    """Return expenses by category, with each category's group and share of the total."""
    return expenses.by_category(
        load_facts(spark, data_dir, gold_dir, period).expenses(), period
    )


def monthly_expenses_by_group(
    spark: SparkSession,
    data_dir: str,
    *,
    gold_dir: str | None = None,
    period: Period = THIS_YEAR,
) -> DataFrame:
    """Return monthly expenses per group in millions, split into fixed and variable."""
    return expenses.monthly_by_group(
        load_facts(spark, data_dir, gold_dir, period).expenses(), period
    )


def expense_detail(
    spark: SparkSession,
    data_dir: str,
    *,
    gold_dir: str | None = None,
    period: Period = THIS_YEAR,
    expense_groups: Collection[str] = (),
    expense_types: Collection[str] = (),
) -> DataFrame:
    """Select the period's 500 latest expenses, then optionally filter them by group and type."""
    expenses_df = load_facts(spark, data_dir, gold_dir, period).expenses()
    return expenses.detail(expenses_df, period, expense_groups, expense_types)


def ar_kpi(
    spark: SparkSession,
    data_dir: str,
    *,
    gold_dir: str | None = None,
    today: date = TODAY,
) -> DataFrame:
    """Return one row of total receivables, invoice age, days sales outstanding and overdue alert level."""
    facts = load_facts(spark, data_dir, gold_dir, past_year_onwards(today), today)
    return receivables.kpis(facts.receivables(), facts.revenue(), today)


def ar_by_bucket(
    spark: SparkSession,
    data_dir: str,
    *,
    gold_dir: str | None = None,
    today: date = TODAY,
) -> DataFrame:
    """Return receivables per aging bucket, with invoice and customer counts and share of the total."""
    return receivables.by_bucket(
        load_facts(spark, data_dir, gold_dir, aged_at=today).receivables()
    )


def ar_top_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    gold_dir: str | None = None,
    today: date = TODAY,
) -> DataFrame:
    """Return the top 20 customers by outstanding balance, with their oldest invoice and overdue amount."""
    return receivables.top_debtors(
        load_facts(spark, data_dir, gold_dir, aged_at=today).receivables()
    )


def ar_detail(
    spark: SparkSession,
    data_dir: str,
    *,
    gold_dir: str | None = None,
    today: date = TODAY,
) -> DataFrame:
    """Return all open invoices with days outstanding and aging bucket, oldest first."""
    return receivables.detail(
        load_facts(spark, data_dir, gold_dir, aged_at=today).receivables()
    )


def ar_overdue_export(
    spark: SparkSession,
    data_dir: str,
    *,
    gold_dir: str | None = None,
    out_dir: str | None = None,
    today: date = TODAY,
) -> DataFrame:
    """Export invoices more than 90 days old to CSV and return the rows from the written files."""
    overdue = receivables.overdue(
        load_facts(spark, data_dir, gold_dir, aged_at=today).receivables()
    )
    return export_csv(
        overdue, f"{new_download_folder(TableStore(spark, out_dir))}/ar_overdue_export"
    )


def marketplace_kpi(
    spark: SparkSession,
    data_dir: str,
    *,
    gold_dir: str | None = None,
    period: Period = THIS_YEAR,
) -> DataFrame:
    """Return marketplace KPIs, split into aggregator and direct sales."""
    sales = load_facts(spark, data_dir, gold_dir, period.with_previous).profitability(
        MARKETPLACE
    )
    return by_line.marketplace_kpis(sales, period)


def marketplace_monthly(
    spark: SparkSession,
    data_dir: str,
    *,
    gold_dir: str | None = None,
    period: Period = THIS_YEAR,
) -> DataFrame:
    """Return monthly marketplace orders, revenue, order value and profit by sales channel."""
    sales = load_facts(spark, data_dir, gold_dir, period).profitability(MARKETPLACE)
    return by_line.monthly(sales, MARKETPLACE, period)


def procurement_kpi(
    spark: SparkSession,
    data_dir: str,
    *,
    gold_dir: str | None = None,
    period: Period | None = None,
    today: date = TODAY,
) -> DataFrame:
    """Return procurement KPIs, split into credit and upfront sales, with receivables."""
    period = period or year_to_date(today)
    facts = load_facts(spark, data_dir, gold_dir, period.with_previous, today)
    sales = facts.profitability(PROCUREMENT)
    return by_line.procurement_kpis(sales, facts.receivables(), period)


def procurement_monthly(
    spark: SparkSession,
    data_dir: str,
    *,
    gold_dir: str | None = None,
    period: Period = THIS_YEAR,
) -> DataFrame:
    """Return monthly procurement orders, revenue, order value and profit by payment terms."""
    sales = load_facts(spark, data_dir, gold_dir, period).profitability(PROCUREMENT)
    return by_line.monthly(sales, PROCUREMENT, period)


def payment_mix(
    spark: SparkSession,
    data_dir: str,
    *,
    gold_dir: str | None = None,
    period: Period = THIS_YEAR,
) -> DataFrame:
    """Return orders and revenue by service line and payment channel."""
    return by_line.payment_mix(
        load_facts(spark, data_dir, gold_dir, period).revenue(), period
    )


def top_customers_by_line(
    spark: SparkSession,
    data_dir: str,
    *,
    gold_dir: str | None = None,
    period: Period = THIS_YEAR,
) -> DataFrame:
    """Return the top 15 customers per service line, with their order value."""
    return by_line.top_customers(
        load_facts(spark, data_dir, gold_dir, period).revenue(with_names=True), period
    )
