"""Test two runs of the four deployment commands on one directory, and reports built from the stored fact tables."""

from datetime import date, datetime
from decimal import Decimal
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhouse.gold.jobs import dim_branches, fact_wallet_balances
from tallyhouse.narrations.jobs import category_backfill
from tallyhouse.plans.jobs import (
    dashboard_refresh,
    scheduled_landing_run,
    warehouse_incremental_refresh,
)
from tallyhouse.reports import jobs as reports
from tallyhouse.sources.registry import BUSINESS_VAULT, GOLD, RAW_VAULT, REPORTS
from tallyhouse.sources.tables import TableStore
from tallyhouse.steps import run_steps
from tallyhouse.vault.jobs import raw_vault_build
from tests.support import (
    assert_matches_sql,
    get_physical_plan,
    collect_sorted_rows,
    write_exports,
)
from tests.test_against_sql import get_reference_sql
from tests.test_landing import APRIL, MARCH, MAY, document, order, page
from tests.test_plans import REPORTS as REPORT_NAMES


def make_receipt(order_id, load_seq, timestamp, *products):
    lines = [
        {"cart_product_id": name, "product": {"product_id": name}} for name in products
    ]
    return order(
        order_id, load_seq, timestamp, timestamp, created_at=MARCH, products=lines
    )


def balance(load_seq, amount):
    return page(load_seq, [{"id": "main", "currentBalance": amount}], "bank") | {
        "feed": "accounts"
    }


def test_outputs_match_sources_after_two_cycles(spark, store, tmp_path):
    creation_fields = {"createdAt": "2025-03-01"}
    exports = {
        "bank_transactions": [
            {"txn_id": "first", "load_seq": 1, "initiated_at": "2025-03-01"}
        ],
        "bank_accounts": [{"account_id": "main", "current_balance": Decimal(1)}],
        "api_pages": [balance(1, 500)],
        "procure_orders": [make_receipt("a", 1, MARCH, "rice", "oil")],
        "store_documents": [
            document(
                1, MARCH, "branches", _id="b1", isActive=True, updatedAt="2025-03-10"
            ),
            document(
                2,
                MARCH,
                "wallets",
                _id="w1",
                balance=1,
                **creation_fields,
                updatedAt="2025-03-10"
            ),
        ],
    }
    credit = {
        "id": "t",
        "type": "credit",
        "status": "successful",
        "amount": 200,
        "completedAt": "2025-05-09",
    }
    new_rows = {
        "api_pages": [
            balance(2, 700),
            page(3, [credit | {"initiatedAt": "2025-05-09"}], "bank"),
        ],
        "procure_orders": [
            make_receipt("a", 2, APRIL, "oil"),
            make_receipt("b", 3, MAY, "salt"),
        ],
        "store_documents": [
            document(
                3, MAY, "branches", _id="b2", isActive="true", updatedAt="2025-05-10"
            ),
            document(
                4,
                MAY,
                "wallets",
                _id="w2",
                balance=2,
                active="true",
                **creation_fields,
                updatedAt="2025-05-10"
            ),
        ],
    }
    for cycle_exports in (
        exports,
        {name: rows + new_rows.get(name, []) for name, rows in exports.items()},
    ):
        data_dir = write_exports(tmp_path, **cycle_exports)
        landing_log_df = scheduled_landing_run(
            spark, data_dir, out_dir=store.folder, cutover=None
        )
        assert landing_log_df.filter("status = 'failed'").isEmpty()
        category_backfill(spark, data_dir, out_dir=store.folder)
        warehouse_incremental_refresh(
            spark, data_dir, out_dir=store.folder, from_landed=True
        )
        dashboard_refresh(spark, data_dir, out_dir=store.folder, from_gold=True)

    lines_df = store.table(BUSINESS_VAULT, "procurement.lines").read()
    assert (
        collect_sorted_rows(lines_df, "delivered_date", "cancelled_date")
        == [(None, None)] * 2
    )
    revenue_df = store.table(GOLD, "fact_products_revenue").read()
    assert collect_sorted_rows(revenue_df, "order_id", "line_no", "product_id") == [
        ("a", 1, "oil"),
        ("b", 1, "salt"),
    ]

    for cash_df in (
        store.table(REPORTS, "cash_kpi").read(),
        reports.cash_kpi(spark, data_dir, gold_dir=store.folder),
    ):
        assert collect_sorted_rows(cash_df, "opening_balance", "closing_balance") == [
            (500, 700)
        ]

    branches_df, wallets_df = (
        store.table(GOLD, name).read()
        for name in ("dim_branches", "fact_wallet_balances")
    )
    assert collect_sorted_rows(branches_df, "branch_id", "is_active") == [
        ("b1", True),
        ("b2", None),
    ]
    assert collect_sorted_rows(branches_df) == collect_sorted_rows(
        dim_branches(spark, data_dir)
    )
    assert collect_sorted_rows(wallets_df, "is_active", "total_balance") == [(None, 3)]
    assert collect_sorted_rows(wallets_df.drop("updated_at")) == collect_sorted_rows(
        fact_wallet_balances(spark, data_dir)
    )


def test_raw_vault_preserves_new_export_columns(spark, store, tmp_path):
    data_dir = write_exports(tmp_path)
    pq.write_table(
        pa.Table.from_pylist([order("a", 1, MAY, MAY, rating=5)]),
        tmp_path / "market_orders.parquet",
    )
    raw_vault_build(spark, data_dir, out_dir=store.folder)
    assert collect_sorted_rows(
        store.table(RAW_VAULT, "marketplace.orders").read(), "order_id", "rating"
    ) == [("a", "5")]


@pytest.fixture(scope="module")
def gold_dir(spark, sample_dir, tmp_path_factory):
    out_dir = str(tmp_path_factory.mktemp("gold"))
    dashboard_refresh(spark, sample_dir, out_dir=out_dir)
    return out_dir


def test_reports_from_stored_fact_tables_match_reference_sql(
    spark, sample_dir, gold_dir
):
    def compare(name):
        assert_matches_sql(
            getattr(reports, name)(spark, sample_dir, gold_dir=gold_dir),
            get_reference_sql(name),
            sample_dir,
        )
        # The dashboard uses its own period as the custom range, which the reference SQL does not include.
        if name != "kpi_changes_by_period":
            assert_matches_sql(
                TableStore(spark, gold_dir).table(REPORTS, name).read(),
                get_reference_sql(name),
                sample_dir,
            )

    run_steps(spark, {name: partial(compare, name) for name in REPORT_NAMES})


@pytest.mark.parametrize(
    "name", ["payment_mix", "monthly_pnl", "expenses_by_group", "inflow_by_source"]
)
def test_report_prunes_partitions_outside_period(spark, sample_dir, gold_dir, name):
    plan = get_physical_plan(
        getattr(reports, name)(spark, sample_dir, gold_dir=gold_dir)
    )
    partition_filters = plan.partition("PartitionFilters: [")[2].partition("]")[0]
    assert ">= 2025-01-01" in partition_filters and "<= 2025-06-30" in partition_filters


def test_excludes_orders_whose_latest_record_is_outside_period(spark, tmp_path):
    sale_fields = {"order_status": "delivered", "total_price": Decimal(10)}
    last_year = datetime(2024, 12, 31, 23, 59, 59)
    versions = [("left", MAY), ("left", last_year), ("undated", MAY), ("undated", None)]
    versions += [("came", last_year), ("came", MAY)]
    orders = [
        order(order_id, seq, MAY, MAY, created_at=created_at, **sale_fields)
        for seq, (order_id, created_at) in enumerate(versions)
    ]
    monthly_df = reports.marketplace_monthly(
        spark, write_exports(tmp_path, market_orders=orders)
    )
    assert collect_sorted_rows(monthly_df, "month_start", "orders") == [
        (date(2025, 5, 1), 1)
    ]
