"""Test catch-up runs for late-arriving rows and end-to-end pipeline cycles, using synthetic exports."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest

from tallyhouse.narrations.jobs import category_backfill
from tallyhouse.plans.jobs import (
    landing_catch_up,
    landing_to_dashboard,
    scheduled_landing_run,
)
from tallyhouse.reports.jobs import cash_kpi
from tallyhouse.sources.registry import BUSINESS_VAULT, GOLD, LOGS, RAW, RAW_VAULT
from tallyhouse.sources.tables import Table
from tallyhouse.steps import StepsFailed
from tests.support import inject_write_failure, collect_sorted_rows, write_exports
from tests.test_deployment import balance, make_receipt
from tests.test_landing import APRIL, MARCH, MAY, order, page

JANUARY = datetime(2025, 1, 10)


def debit(txn_id, load_seq, txn_date, narration, status="successful"):
    details = dict(
        txn_type="debit", txn_status=status, amount="30", narration=narration
    )
    return dict(
        txn_id=txn_id,
        load_seq=load_seq,
        initiated_at=txn_date,
        completed_at=txn_date,
        **details
    )


def rule(rule_no, category, pattern):
    return dict(
        rule_no=rule_no,
        category=category,
        priority=1,
        match_regex=pattern,
        credit_only=False,
    )


def test_catch_up_after_backfill_recovers_late_rows_without_overwriting_newer_fetches(
    spark, store, tmp_path
):
    orders = [
        order("edited late", 1, MARCH, MARCH, order_status="delivered"),
        order("edited late", 2, APRIL, JANUARY, order_status="new"),
        order("a year behind", 3, APRIL, datetime(2024, 5, 10)),
        order("further behind", 4, APRIL, datetime(2024, 5, 9, 23, 59, 59)),
        order("on time", 5, MAY, MAY, order_status="new"),
        order("on time", 6, MAY, MAY, order_status="delivered"),
    ]
    pages = [
        page(
            1,
            [{"transactionId": "w1", "status": "ok", "transactionDate": "2025-03-10"}],
            "wallet",
            fetched_at=MARCH,
        ),
        page(
            2,
            [{"transactionId": "w2", "status": "NaN", "transactionDate": "2025-01-10"}],
            "wallet",
        ),
        page(
            3,
            [{"id": "settled", "status": "successful", "initiatedAt": "2025-02-01"}],
            "bank",
        ),
    ]
    transactions = [
        debit("settled", 900, "2025-02-01", "fuel", "pending"),
        debit("newest", 901, "2025-05-01", "fuel"),
    ]
    data_dir = write_exports(
        tmp_path,
        market_orders=orders * 2,
        api_pages=pages * 2,
        bank_transactions=transactions,
    )

    for job in (scheduled_landing_run, category_backfill):
        job(spark, data_dir, out_dir=store.folder)
    assert collect_sorted_rows(
        landing_catch_up(spark, data_dir, out_dir=store.folder)
    ) == [
        ("bank", "newest", 901, "successful", "kept"),
        ("bank", "settled", 3, "successful", "updated"),
        ("marketplace", "a year behind", 3, None, "inserted"),
        ("marketplace", "edited late", 2, "new", "updated"),
        ("marketplace", "on time", 6, "delivered", "kept"),
        ("wallet_gateway", "w1", 1, "ok", "kept"),
        ("wallet_gateway", "w2", 2, None, "inserted"),
    ]
    assert store.table(LOGS, "landing_runs").version().rows == 3 * 5


def test_each_cycle_reports_data_landed_so_far(spark, store, tmp_path):
    def make_sale(order_id, load_seq, fetched_at, timestamp):
        prices = dict(total_price=Decimal(100), service_charge=Decimal(5))
        return order(
            order_id,
            load_seq,
            fetched_at,
            timestamp,
            created_at=timestamp,
            order_status="delivered",
            **prices
        )

    timestamps = {"initiatedAt": "2025-05-09", "completedAt": "2025-05-09"}
    salary_txn = {
        "id": "t2",
        "type": "debit",
        "status": "successful",
        "amount": 60,
        "narration": "May salary",
        **timestamps,
    }
    data_dir = write_exports(
        tmp_path,
        market_orders=[
            make_sale("history", 1, MARCH, MARCH),
            make_sale("before the lookback", 2, APRIL, JANUARY),
            make_sale("before the vault's mark", 3, APRIL, datetime(2025, 3, 9)),
            make_sale("new", 4, MAY, MAY),
        ],
        procure_orders=[
            make_receipt("a", 1, MARCH, "rice", "oil", "salt"),
            make_receipt("a", 2, APRIL, "oil"),
        ],
        bank_transactions=[debit("t1", 1, "2025-03-01", "salary")],
        bank_accounts=[{"account_id": "exported only", "current_balance": Decimal(1)}],
        narration_rules=[rule(1, "Salaries", "salary")],
        api_pages=[
            balance(1, 600),
            page(2, [salary_txn], "bank"),
            page(3, [{"id": "r"}], "bank") | {"feed": "recipients"},
        ],
    )
    with inject_write_failure(Table, "replace", "procurement.timelines"), pytest.raises(
        StepsFailed
    ):
        landing_to_dashboard(spark, data_dir, out_dir=store.folder)
    assert not Path(store.folder, RAW_VAULT).exists()

    cycles_df = landing_to_dashboard(spark, data_dir, out_dir=store.folder)
    assert collect_sorted_rows(
        cycles_df,
        "cycle_no",
        "orders",
        "revenue",
        "gross_profit",
        "fixed_expenses",
        "product_lines",
    ) == [
        (1, 1, 100, 5, 30, 3),
        (2, 2, 200, 10, 90, 1),
    ]
    assert collect_sorted_rows(
        cycles_df, "current_balance", "opening_balance", "runway_days"
    ) == [(0, 30, None), (600, 690, 300)]
    assert store.table(RAW, "marketplace.orders").version().rows == 3
    assert store.table(BUSINESS_VAULT, "bank.recipients").version().rows == 0
    assert len(store.tables(GOLD)) == 25
    assert len(list(Path(store.folder, "downloads").glob("*/*"))) == 2 * 7

    gold_only_df = cash_kpi(spark, str(tmp_path / "no exports"), gold_dir=store.folder)
    assert collect_sorted_rows(gold_only_df, "current_balance", "opening_balance") == [
        (600, 690)
    ]


def test_backfill_rerun_rewrites_only_partitions_with_changed_categories(
    spark, store, tmp_path
):
    transactions = [
        debit("a", 1, "2025-02-01", "salary"),
        debit("b", 2, "2025-03-01", "diesel"),
    ]
    rules = [rule(1, "Salaries", "salary"), rule(2, "Fuel", "diesel")]
    table = store.table(RAW, "bank.transactions")

    def run_backfill(narration_rules):
        data_dir = write_exports(
            tmp_path, bank_transactions=transactions, narration_rules=narration_rules
        )
        category_backfill(spark, data_dir, out_dir=store.folder)
        return set(table.version().paths)

    initial_paths = run_backfill(rules[:1])
    assert run_backfill(rules[:1]) == initial_paths
    assert [
        path.rpartition("=")[2] for path in run_backfill(rules) & initial_paths
    ] == ["2025-02-01"]
    assert collect_sorted_rows(table.read(), "txn_id", "amount", "category") == [
        ("a", "30", "Salaries"),
        ("b", "30", "Fuel"),
    ]
