"""Tests for report parameters, the dashboard refresh and the CLI."""

import csv
import inspect
import re
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from tallyhouse import cli
from tallyhouse.plans.jobs import dashboard_refresh
from tallyhouse.reports import jobs, sql
from tallyhouse.reports.periods import Period, last_quarter_end, standard_periods
from tallyhouse.sources.registry import REPORTS
from tallyhouse.sources.tables import Table
from tests.support import (
    assert_matches_sql,
    inject_write_failure,
    collect_sorted_rows,
    write_exports,
)


def test_previous_period_is_adjacent_and_has_same_length():
    assert Period(date(2024, 3, 1), date(2024, 3, 10)).previous == Period(
        date(2024, 2, 20), date(2024, 2, 29)
    )
    assert Period(date(2024, 3, 1), date(2024, 3, 1)).previous == Period(
        date(2024, 2, 28), date(2024, 2, 29)
    )
    assert standard_periods(date(2024, 3, 1))["Last 12 Months"].start == date(
        2023, 3, 2
    )
    assert last_quarter_end(date(2024, 1, 1)).end == date(2023, 12, 31)
    with pytest.raises(ValueError):
        Period(date(2024, 3, 2), date(2024, 3, 1))


def test_invoice_aging_bucket_depends_on_report_date(spark, tmp_path):
    invoice = {
        "order_id": "a",
        "load_seq": 1,
        "payment_method": "Credit",
        "order_status": "delivered",
    }
    invoice |= {"delivered_at": datetime(2025, 1, 1, 23), "total_price": Decimal(10)}
    data_dir = write_exports(tmp_path, procure_orders=[invoice])
    for today, bucket in {
        date(2024, 12, 31): "Unknown",
        date(2025, 1, 31): "0-30 days",
        date(2025, 2, 1): "31-60 days",
        date(2025, 4, 1): "61-90 days",
        date(2025, 4, 2): "90+ days",
    }.items():
        assert collect_sorted_rows(
            jobs.ar_by_bucket(spark, data_dir, today=today), "bucket", "share_pct"
        ) == [(bucket, 100)]


def test_opening_balance_equals_previous_closing_balance(spark, sample_dir):
    spring = Period(date(2024, 3, 1), date(2024, 5, 31))
    current, previous = (
        jobs.cash_kpi(spark, sample_dir, period=period).first()
        for period in (spring, spring.previous)
    )
    assert (
        current.opening_balance == previous.closing_balance != current.closing_balance
    )
    assert (current.prev_inflow, current.prev_outflow) == (
        previous.inflow,
        previous.outflow,
    )


def test_empty_service_line_filter_selects_all_lines(spark, sample_dir):
    def get_revenue(*lines):
        return dict(
            collect_sorted_rows(
                jobs.profit_by_service(spark, sample_dir, service_lines=lines),
                "service_line",
                "revenue",
            )
        )

    unfiltered = get_revenue()
    assert unfiltered == get_revenue("marketplace", "procurement")
    assert get_revenue("procurement") == {
        "marketplace": 0,
        **dict.fromkeys(["procurement", "total"], unfiltered["procurement"]),
    }
    with pytest.raises(ValueError, match="catering"):
        get_revenue("catering")


def test_expense_filters_apply_after_row_limit(spark, sample_dir):
    all_time = Period(date(2020, 1, 1), date(2026, 1, 1))
    latest_df = jobs.expense_detail(spark, sample_dir, period=all_time)
    fixed_df = jobs.expense_detail(
        spark, sample_dir, period=all_time, expense_types=["Fixed"]
    )
    assert latest_df.count() == 500 and collect_sorted_rows(
        fixed_df
    ) == collect_sorted_rows(latest_df.filter("expense_type = 'Fixed'"))


def test_dashboard_refresh_writes_all_reports_and_sorts_downloads(
    spark, store, awkward_dir
):
    dashboard_refresh(spark, awkward_dir, out_dir=store.folder)
    for name, job in cli.jobs().items():
        if job.__module__ == jobs.__name__ and name != "kpi_changes_by_period":
            assert_matches_sql(
                store.table(REPORTS, name).read(),
                getattr(sql, name.upper()),
                awkward_dir,
            )
    assert store.table(REPORTS, "kpi_changes_by_period").read().count() == 7

    invoice_dates = []
    for path in sorted(Path(store.folder).glob("downloads/*/ar_overdue_export/*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            invoice_dates += [row["invoice_date"] for row in csv.DictReader(file)]
    assert invoice_dates and invoice_dates == sorted(invoice_dates)


@pytest.fixture
def command(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda app_name: spark)
    return lambda *args: cli.main(args)


def test_every_job_parameter_has_a_cli_option():
    parameters = {
        name
        for job in cli.jobs().values()
        for name in inspect.signature(job).parameters
    }
    assert parameters == {"spark", *cli.OPTIONS}
    assert "warehouse_build" in cli.build_parser().format_help()


def test_every_job_is_documented():
    job_docs = Path(__file__).parents[1].joinpath("docs", "jobs.md").read_text("utf-8")
    assert set(re.findall(r"^\| `(\w+)`", job_docs, re.MULTILINE)) == set(cli.jobs())


def test_cli_resolves_periods_relative_to_today_option(command, sample_dir, tmp_path):
    args = (
        "--data-dir",
        sample_dir,
        "--today",
        "2024-02-15",
        "--csv",
        f"{tmp_path}/out",
    )
    assert command("mom_growth", *args) == 0
    (path,) = tmp_path.glob("out/*.csv")
    assert [row["label"] for row in csv.DictReader(path.read_text().splitlines())] == [
        "Jan 24",
        "Feb 24",
    ]


def test_cli_rejects_unknown_period(command, capsys):
    with pytest.raises(SystemExit):
        command("cash_kpi", "--data-dir", "anywhere", "--period", "Last Century")
    assert "Last 90 Days" in capsys.readouterr().err


def test_cli_returns_nonzero_exit_code_on_failure(
    command, awkward_dir, store, tmp_path
):
    with inject_write_failure(Table, "replace", "procurement.lines"):
        assert (
            command(
                "procurement_full_load",
                "--data-dir",
                awkward_dir,
                "--out-dir",
                store.folder,
            )
            == 1
        )
    assert command("scheduled_landing_run", "--data-dir", str(tmp_path)) == 1
