"""Builds the finance dashboard reports from six fact tables that are materialised once."""

from collections.abc import Callable, Collection, Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from tallyhouse.gold.views import write_gold
from tallyhouse.plans.totals import compute_control_totals
from tallyhouse.reports import cash, expenses, overview, profit, receivables
from tallyhouse.reports import service_lines as by_line
from tallyhouse.reports.periods import (
    CUSTOM_RANGE,
    Period,
    filter_service_lines,
    past_year_onwards,
    comparison_span,
    standard_periods,
)
from tallyhouse.sources.csv_files import export_csv, new_download_folder
from tallyhouse.sources.registry import GOLD, MARKETPLACE, PROCUREMENT, REPORTS
from tallyhouse.sources.tables import TableStore
from tallyhouse.steps import run_steps
from tallyhouse.vault.business import Vault

FINANCE_FACTS = (
    "fact_revenue",
    "fact_profitability",
    "fact_expenses",
    "fact_cash_flow",
    "fact_cash_position",
    "fact_ar_aging",
)


class CsvDownload(NamedTuple):
    """CSV export settings for a report: the control total column and the sort order."""

    amount: str
    order: Sequence[str]
    ascending: bool = True


DOWNLOADS = {
    "daily_cash": CsvDownload("net_movement", ["position_date"]),
    "top_customers_profit": CsvDownload("revenue", ["rank_no"]),
    "expenses_by_category": CsvDownload(
        "amount", ["amount", "category"], ascending=False
    ),
    "expense_detail": CsvDownload("amount", ["rank_no"]),
    "ar_top_customers": CsvDownload("outstanding", ["rank_no"]),
    "ar_overdue_export": CsvDownload("amount", receivables.OLDEST_FIRST),
    "ar_detail": CsvDownload("amount", receivables.OLDEST_FIRST),
}


def write_finance_facts(vault: Vault, store: TableStore, today: date) -> None:
    """Build and write the dashboard's fact tables directly from the exports."""
    run_steps(
        store.spark,
        {
            name: partial(write_gold, vault, store, name, today)
            for name in FINANCE_FACTS
        },
    )


def refresh_dashboard(
    store: TableStore,
    accounts: DataFrame,
    today: date,
    period: Period,
    service_lines: Collection[str],
) -> DataFrame:
    """Write all reports and CSV downloads from the stored fact tables and return the downloads' control totals."""
    report_builders = _get_report_builders(
        store, accounts, today, period, service_lines
    )
    download_dir = new_download_folder(store)

    def write_report(name: str) -> DataFrame:
        report_df = store.table(REPORTS, name).replace(report_builders[name]()).read()
        if download := DOWNLOADS.get(name):
            sorted_df = report_df.orderBy(*download.order, ascending=download.ascending)
            return export_csv(sorted_df, f"{download_dir}/{name}")
        return report_df

    report_dfs = run_steps(
        store.spark, {name: partial(write_report, name) for name in report_builders}
    )
    amount_columns = {name: download.amount for name, download in DOWNLOADS.items()}
    return compute_control_totals(
        {name: report_dfs[name] for name in DOWNLOADS}, amount_columns
    )


def _get_report_builders(
    store: TableStore,
    accounts: DataFrame,
    today: date,
    period: Period,
    service_lines: Collection[str],
) -> dict[str, Callable[[], DataFrame]]:
    def read_fact(name: str, date_range: Period = period.with_previous) -> DataFrame:
        return store.table(GOLD, name).read_months(date_range.start, date_range.end)

    revenue_df, sales_df, expenses_df, cash_flow_df, cash_position_df, ar_aging_df = (
        map(read_fact, FINANCE_FACTS)
    )
    # The service line filter applies only to the profitability page.
    filtered_sales_df = filter_service_lines(sales_df, service_lines)
    periods = {**standard_periods(today), CUSTOM_RANGE: period}
    comparison_sales_df = read_fact(
        "fact_profitability", comparison_span(periods.values())
    )
    trailing_year_revenue_df = read_fact("fact_revenue", past_year_onwards(today))
    return {
        "kpi_overview": lambda: overview.kpis(
            sales_df, cash_position_df, ar_aging_df, period, today
        ),
        "kpi_changes_by_period": lambda: overview.changes_by_period(
            comparison_sales_df, cash_position_df, periods
        ),
        "monthly_revenue_vs_expenses": lambda: overview.revenue_vs_expenses(
            revenue_df, expenses_df, period
        ),
        "monthly_revenue_by_service": lambda: overview.revenue_by_service(
            revenue_df, period
        ),
        "pnl_bridge": lambda: overview.pnl_bridge(sales_df, cash_position_df, period),
        "cash_kpi": lambda: cash.kpis(cash_position_df, accounts, period, today),
        "daily_cash": lambda: cash.daily(cash_position_df, period),
        "cash_flow_trend": lambda: cash.trend(cash_position_df, period),
        "inflow_by_source": lambda: cash.inflow_by_source(cash_flow_df, period),
        "outflow_by_category": lambda: cash.outflow_by_category(cash_flow_df, period),
        "top_cash_narrations": lambda: cash.top_narrations(cash_flow_df, period),
        "profit_by_service": lambda: profit.by_service(filtered_sales_df, period),
        "monthly_pnl": lambda: profit.monthly(filtered_sales_df, period),
        "mom_growth": lambda: profit.growth(filtered_sales_df, period),
        "top_customers_profit": lambda: profit.top_customers(filtered_sales_df, period),
        "expense_kpi": lambda: expenses.kpis(expenses_df, revenue_df, period),
        "expenses_by_group": lambda: expenses.by_group(expenses_df, period),
        "expenses_by_category": lambda: expenses.by_category(expenses_df, period),
        "monthly_expenses_by_group": lambda: expenses.monthly_by_group(
            expenses_df, period
        ),
        "expense_detail": lambda: expenses.detail(expenses_df, period),
        "ar_kpi": lambda: receivables.kpis(
            ar_aging_df, trailing_year_revenue_df, today
        ),
        "ar_by_bucket": lambda: receivables.by_bucket(ar_aging_df),
        "ar_top_customers": lambda: receivables.top_debtors(ar_aging_df),
        "ar_overdue_export": lambda: receivables.overdue(ar_aging_df),
        "ar_detail": lambda: receivables.detail(ar_aging_df),
        "marketplace_kpi": lambda: by_line.marketplace_kpis(sales_df, period),
        "marketplace_monthly": lambda: by_line.monthly(sales_df, MARKETPLACE, period),
        "procurement_kpi": lambda: by_line.procurement_kpis(
            sales_df, ar_aging_df, period
        ),
        "procurement_monthly": lambda: by_line.monthly(sales_df, PROCUREMENT, period),
        "payment_mix": lambda: by_line.payment_mix(revenue_df, period),
        "top_customers_by_line": lambda: by_line.top_customers(revenue_df, period),
    }
