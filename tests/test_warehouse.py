"""Tests for warehouse builds and incremental refreshes."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest

from tallyhouse.defaults import TODAY
from tallyhouse.gold import jobs as gold_jobs
from tallyhouse.gold import sql as gold_sql
from tallyhouse.gold.models import gold_models
from tallyhouse.plans import jobs
from tallyhouse.plans.warehouse import Model, build_models
from tallyhouse.refresh import jobs as refresh_jobs
from tallyhouse.refresh import sql as refresh_sql
from tallyhouse.sources.registry import BUSINESS_VAULT, GOLD, LOGS, RAW_VAULT
from tallyhouse.sources.tables import Table
from tallyhouse.steps import StepsFailed
from tallyhouse.vault import jobs as vault_jobs
from tallyhouse.vault.sql import RAW_VAULT_KEYS
from tests.support import (
    assert_matches_sql,
    inject_write_failure,
    collect_sorted_rows,
    run_sql,
    write_exports,
)
from tests.test_landing import APRIL, MARCH, document


def test_warehouse_build_gold_tables_match_reference_sql(spark, store, awkward_dir):
    jobs.warehouse_build(spark, awkward_dir, out_dir=store.folder, side_feeds=["bills"])
    for name, model in gold_models(TODAY).items():
        gold_df = store.table(GOLD, name).read().drop(*model.bookkeeping)
        assert_matches_sql(gold_df, getattr(gold_sql, name.upper()), awkward_dir)
    assert store.table(BUSINESS_VAULT, "bank.bills").exists()
    assert not store.table(BUSINESS_VAULT, "bank.pos_terminals").exists()


def test_model_failure_skips_only_downstream_models(spark, store):
    models = [
        Model("b", "child", lambda df: df, ["a/good"]),
        Model("b", "orphan", lambda df: df, ["a/bad"]),
        Model("c", "grandchild", lambda *dfs: dfs[0], ["b/child", "b/orphan"]),
        Model("a", "good", lambda: spark.range(2)),
        Model("a", "bad", lambda: spark.sql("SELECT missing")),
    ]
    with pytest.raises(StepsFailed, match="a/bad"):
        build_models(store, models, incrementally=False)
    assert collect_sorted_rows(
        store.table(LOGS, "builds").read(), "table_name", "status", "row_count"
    ) == [
        ("bad", "failed", None),
        ("child", "rebuilt", 2),
        ("good", "rebuilt", 2),
        ("grandchild", "skipped", None),
        ("orphan", "skipped", None),
    ]


def test_incremental_refresh_updates_17_tables_and_rebuilds_the_rest(
    spark, store, awkward_dir
):
    report_df = jobs.warehouse_incremental_refresh(
        spark, awkward_dir, out_dir=store.folder
    )
    assert report_df.filter("status = 'refreshed'").count() == 17
    assert report_df.filter("status NOT IN ('refreshed', 'rebuilt')").isEmpty()
    for layer, name, query in (
        (BUSINESS_VAULT, "marketplace.orders", refresh_sql.REFRESH_MARKETPLACE_ORDERS),
        (BUSINESS_VAULT, "procurement.lines", refresh_sql.REFRESH_PROCUREMENT_LINES),
        (BUSINESS_VAULT, "bank.transactions", refresh_sql.REFRESH_BANK_TRANSACTIONS),
    ):
        query = f"SELECT * EXCLUDE (refreshed) FROM ({query})"
        stored_df = (
            store.table(layer, name).read().select(*run_sql(query, awkward_dir).columns)
        )
        assert_matches_sql(stored_df, query, awkward_dir)
        assert collect_sorted_rows(
            report_df.filter(f"layer = '{layer}' AND table_name = '{name}'"),
            "row_count",
        ) == [(stored_df.count(),)]
    fees_df = store.table(GOLD, "fact_platform_fee").read().select("fee_date", "amount")
    assert_matches_sql(
        fees_df,
        f"SELECT fee_date, amount FROM ({refresh_sql.REFRESH_PLATFORM_FEE})",
        awkward_dir,
    )


def test_no_model_is_built_if_landing_fails(spark, store, awkward_dir):
    with inject_write_failure(Table, "replace", "procurement.timelines"), pytest.raises(
        StepsFailed
    ):
        jobs.procurement_land_and_build(spark, awkward_dir, out_dir=store.folder)
    assert not Path(store.folder, RAW_VAULT).exists()


@pytest.mark.parametrize(
    "job",
    [
        refresh_jobs.refresh_marketplace_orders,
        refresh_jobs.refresh_procurement_lines,
        refresh_jobs.refresh_bank_transactions,
        refresh_jobs.refresh_order_line_items,
        refresh_jobs.refresh_platform_fee,
    ],
)
def test_refresh_is_idempotent(spark, store, awkward_dir, job):
    first_df, second_df = (
        job(spark, awkward_dir, out_dir=store.folder) for _ in range(2)
    )
    assert not first_df.filter("refreshed").isEmpty()
    assert collect_sorted_rows(
        first_df.drop("refreshed", "changed_amount")
    ) == collect_sorted_rows(second_df.drop("refreshed", "changed_amount"))


def test_wallet_update_recomputes_full_aggregate_for_its_key(spark, store, tmp_path):
    common_fields = {
        "createdAt": "2025-03-01",
        "updatedAt": "2025-03-01",
        "customer": "c",
    }
    wallets = [
        document(1, MARCH, "wallets", _id="a", balance=1, active=True, **common_fields),
        document(
            2, MARCH, "wallets", _id="b", balance=10, active=True, **common_fields
        ),
        document(
            3,
            APRIL,
            "wallets",
            _id="b",
            balance=20,
            active=False,
            **common_fields | {"updatedAt": "2025-04-09"},
        ),
    ]
    refresh_jobs.refresh_platform_fee(
        spark, write_exports(tmp_path, store_documents=wallets), out_dir=store.folder
    )
    balances_df = store.table(GOLD, "fact_wallet_balances").read()
    assert collect_sorted_rows(balances_df, "is_active", "total_balance") == [
        (False, Decimal(20)),
        (True, Decimal(1)),
    ]


def test_incremental_dimension_run_loads_only_rows_after_watermark(
    spark, store, tmp_path
):
    def make_branch(load_seq, branch_id, name, day):
        return document(
            load_seq,
            MARCH,
            "branches",
            _id=branch_id,
            name=name,
            updatedAt=f"2025-03-0{day}",
        )

    branches = [make_branch(1, "a", "old", 1), make_branch(2, "b", "old", 5)]
    gold_jobs.dim_branches(
        spark, write_exports(tmp_path, store_documents=branches), out_dir=store.folder
    )
    branches += [make_branch(3, "a", "late", 2), make_branch(4, "b", "new", 6)]
    refreshed_df = gold_jobs.dim_branches(
        spark, write_exports(tmp_path, store_documents=branches), out_dir=store.folder
    )
    assert collect_sorted_rows(refreshed_df, "branch_id", "branch_name") == [
        ("a", "old"),
        ("b", "new"),
    ]


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_raw_vault_uses_single_load_timestamp_except_for_procurement(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    keys_df = vault_jobs.raw_vault_build(spark, data_dir)
    assert_matches_sql(keys_df.drop("record_load_date"), RAW_VAULT_KEYS, data_dir)
    load_timestamps = collect_sorted_rows(
        keys_df.selectExpr("id_hash_key IS NOT NULL", "record_load_date").distinct()
    )
    assert [
        (has_hash_key, type(loaded_at)) for has_hash_key, loaded_at in load_timestamps
    ] == [(False, type(None)), (True, datetime)]


def test_business_vault_excludes_secrets(spark, store, awkward_dir):
    columns = vault_jobs.business_vault_build(
        spark, awkward_dir, out_dir=store.folder
    ).collect()
    row_counts = {column.table_name: column.row_count for column in columns}
    assert len(row_counts) == 24
    assert {
        column.data_type for column in columns if column.column_name == "amount"
    } == {"decimal(18,2)"}
    assert [folder.name for folder in Path(store.folder).iterdir()] == [BUSINESS_VAULT]
    for name, row_count in row_counts.items():
        rows = store.table(BUSINESS_VAULT, name).read().collect()
        assert len(rows) == row_count > 0
        assert "made-up-secret" not in str(rows)


def test_malformed_card_json_is_counted_per_column(spark, store, tmp_path):
    # Synthetic records with deliberately malformed JSON.
    payments = [
        {"txn_id": 1, "load_seq": 1, "customer_json": '{"id": 1', "source_json": "{}"},
        {"txn_id": 2, "load_seq": 2, "customer_json": "", "metadata_json": "{"},
    ]
    data_dir = write_exports(tmp_path, card_transactions=payments)
    vault_jobs.vault_card_transactions(spark, data_dir, out_dir=store.folder)
    report_df = store.table(LOGS, "card.transactions.unreadable").read()
    assert collect_sorted_rows(report_df) == [
        ("customer_json", 2),
        ("metadata_json", 1),
    ]
