"""Tests for load behaviour across reruns, interruptions and failures. The malformed payloads are synthetic."""

import json
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhouse.defaults import CUTOVER
from tallyhouse.gold.jobs import dim_branches
from tallyhouse.landing import jobs, sql
from tallyhouse.landing.loads import IncrementalRun
from tallyhouse.landing.marketplace import raw_orders
from tallyhouse.narrations.jobs import category_backfill
from tallyhouse.plans.jobs import scheduled_landing_run
from tallyhouse.sources.exports import Exports
from tallyhouse.sources.registry import LOGS, RAW, STAGING
from tallyhouse.sources.tables import Table
from tallyhouse.steps import StepsFailed
from tallyhouse.streaming.jobs import stream_api_landing
from tests.support import (
    assert_matches_sql,
    inject_write_failure,
    collect_sorted_rows,
    write_export,
    write_exports,
)

MARCH, APRIL, MAY = (datetime(2025, month, 10) for month in (3, 4, 5))


def order(order_id, load_seq, fetched_at, updated_at, **columns):
    return dict(
        order_id=order_id,
        load_seq=load_seq,
        fetched_at=fetched_at,
        updated_at=updated_at,
        **columns,
    )


def document(load_seq, fetched_at, collection="users", **fields):
    return dict(
        load_seq=load_seq,
        fetched_at=fetched_at,
        collection_name=collection,
        doc=json.dumps(fields),
    )


def page(load_seq, payload, provider="card", http_status=200, fetched_at=APRIL):
    body = payload if isinstance(payload, str) else json.dumps({"data": payload})
    metadata = dict(
        load_seq=load_seq,
        fetched_at=fetched_at,
        provider=provider,
        feed="transactions",
        page_no=1,
    )
    return dict(metadata, http_status=http_status, payload=body)


def read_load_log(store, *columns):
    return collect_sorted_rows(store.table(LOGS, "loads").read(), *columns)


def test_lookback_starts_exactly_two_days_before_watermark(spark, store, tmp_path):
    orders = [
        order("stored", 1, MARCH, MARCH, order_status="new"),
        order("on the edge", 2, APRIL, datetime(2025, 3, 8)),
        order("too late", 3, APRIL, datetime(2025, 3, 7, 23, 59, 59)),
        order("untimed", 4, APRIL, None),
        order("stored", 5, APRIL, datetime(2025, 3, 9), order_status="NaN"),
    ]
    loaded_df = jobs.marketplace_incremental_load(
        spark, write_exports(tmp_path, market_orders=orders), out_dir=store.folder
    )
    assert collect_sorted_rows(loaded_df, "order_id", "order_status", "action") == [
        ("on the edge", None, "inserted"),
        ("stored", None, "updated"),
    ]


def test_rerun_does_not_restore_stale_records(spark, store, tmp_path):
    orders = [
        order("a", 1, MARCH, MARCH),
        order("a", 2, MAY, MAY),
        order("a", 3, MAY, APRIL),
        order("b", 4, MAY, MAY),
    ]
    data_dir = write_exports(tmp_path, procure_orders=orders)
    receipts, lines = (
        store.table(RAW, f"procurement.{name}") for name in ("receipts", "lines")
    )
    for _ in range(2):
        jobs.procurement_incremental_load(
            spark, data_dir, out_dir=store.folder, default_missing_times=False
        )
        assert collect_sorted_rows(receipts.read(), "order_id", "load_seq") == [
            ("a", 3),
            ("b", 4),
        ]
        assert collect_sorted_rows(lines.read(), "load_seq", "delivered_at") == [
            (1, None),
            (3, None),
            (4, None),
        ]

    write_export(
        tmp_path / "procure_orders.parquet",
        "procure_orders",
        [*orders, order("a", 5, MAY, MAY)],
    )
    jobs.procurement_incremental_load(spark, data_dir, out_dir=store.folder)
    assert collect_sorted_rows(receipts.read(), "order_id", "load_seq") == [
        ("a", 5),
        ("b", 4),
    ]


def test_late_file_is_loaded_and_longer_lookback_recovers_missed_rows(
    spark, store, tmp_path
):
    def run_load(records, **options):
        orders = [order(key, *metadata) for key, metadata in records.items()]
        users = [
            document(seq, fetched, _id=key, updatedAt=str(ts))
            for key, (seq, fetched, ts) in records.items()
        ]
        data_dir = write_exports(tmp_path, market_orders=orders, store_documents=users)
        result_df = jobs.marketplace_incremental_load(
            spark, data_dir, out_dir=store.folder, **options
        )
        loaded_keys = collect_sorted_rows(result_df, "order_id")
        assert loaded_keys == collect_sorted_rows(
            store.table(RAW, "marketplace.users").read(), "_id"
        )
        return [key for (key,) in loaded_keys]

    records = {
        "history": (1, MARCH, MARCH),
        "missed": (2, APRIL, datetime(2025, 1, 1)),
        "new": (5, MAY, MAY),
    }
    assert run_load(records) == ["history", "new"]
    assert run_load(records | {"late": (4, MAY, MAY)}) == ["history", "late", "new"]
    assert run_load(records, lookback_days=365) == ["history", "late", "missed", "new"]


def test_load_after_backfill_does_not_restore_stale_status(spark, store, tmp_path):
    exported = [
        {
            "txn_id": "a",
            "load_seq": 900,
            "txn_status": "new",
            "initiated_at": "2025-03-01",
        }
    ]
    pages = [
        page(
            1, [{"id": "a", "status": "pending", "initiatedAt": "2025-05-01"}], "bank"
        ),
        page(
            2,
            [{"id": "a", "status": "successful", "initiatedAt": "2025-04-01"}],
            "bank",
        ),
        page(3, [{"id": "b", "status": "failed", "initiatedAt": "2025-05-01"}], "bank"),
    ]
    data_dir = write_exports(tmp_path, bank_transactions=exported, api_pages=pages)
    for job in (
        jobs.bank_incremental_load,
        category_backfill,
        jobs.bank_incremental_load,
    ):
        job(spark, data_dir, out_dir=store.folder)
        stored_df = store.table(RAW, "bank.transactions").read()
        assert collect_sorted_rows(stored_df, "txn_id", "txn_status") == [
            ("a", "successful"),
            ("b", "failed"),
        ]


def test_long_lookback_rewrites_only_changed_partitions(spark, store, tmp_path):
    payments = [
        {"id": month, "status": "ongoing", "created_at": f"2025-0{month}-01"}
        for month in (1, 2, 3)
    ]
    pages = [page(1, [*payments, {"status": "without an id"}])]
    table = store.table(RAW, "card.transactions")
    rejects = store.table(LOGS, "card.rejects")
    jobs.card_gateway_incremental_load(
        spark, write_exports(tmp_path, api_pages=pages), out_dir=store.folder
    )
    initial_paths = set(table.version().paths)
    rejects_version = rejects.version()

    pages += [
        page(
            2,
            [
                payments[1] | {"status": "success"},
                {"id": 9, "created_at": "2023-01-01", "retired": 1},
            ],
        )
    ]
    data_dir = write_exports(tmp_path, api_pages=pages)
    loaded_df = jobs.card_gateway_incremental_load(
        spark, data_dir, out_dir=store.folder, lookback_days=365
    )
    assert collect_sorted_rows(loaded_df, "txn_id", "action") == [
        (1, "kept"),
        (2, "updated"),
        (3, "kept"),
    ]
    assert [
        path.rpartition("=")[2]
        for path in initial_paths.difference(table.version().paths)
    ] == ["2025-02-01"]
    assert table.version().rows == 3 and "retired" not in table.read().columns
    assert rejects.version() == rejects_version


def test_resumed_full_load_includes_late_arriving_pages(spark, store, tmp_path):
    pages = [page(load_seq, [{"id": load_seq}]) for load_seq in (5, 2)]
    with inject_write_failure(Table, "upsert", "card.transactions"), pytest.raises(
        StepsFailed
    ):
        jobs.card_gateway_full_load(
            spark, write_exports(tmp_path, api_pages=pages[:1]), out_dir=store.folder
        )
    loaded_df = jobs.card_gateway_full_load(
        spark, write_exports(tmp_path, api_pages=pages), out_dir=store.folder
    )
    assert collect_sorted_rows(loaded_df, "txn_id") == [(2,), (5,)]


@pytest.mark.parametrize("job", [jobs.wallet_gateway_full_load, stream_api_landing])
def test_wide_record_is_loaded_with_all_fields(spark, store, tmp_path, job):
    records = [
        {"transactionId": "narrow"},
        {"transactionId": "wide", **{f"k{n}": n for n in range(5001)}},
    ]
    data_dir = write_exports(tmp_path, api_pages=[page(1, records, "wallet")])
    assert job(spark, data_dir, out_dir=store.folder).count() == 2
    stored_df = store.table(RAW, "wallet.transactions").read()
    assert collect_sorted_rows(stored_df, "transactionId", "k0", "k5000") == [
        ("narrow", None, None),
        ("wide", "0", "5000"),
    ]


def test_json_parsing_is_consistent_with_default_session_config(spark, tmp_path):
    docs = [
        '{"_id":"b1","name":"old","name":"new"}',
        '{"_id":"b3","name":"junk"},"x":1',
        '{"_id":"b5"}}] trailing',
    ]
    docs += ['{"_id":"b6"},{"_id":"b7"}', '{"_id":"b8"},"x"]', ' {"_id":"b9"}\n']
    branches = [
        document(load_seq, MARCH, "branches") | {"doc": doc}
        for load_seq, doc in enumerate(docs)
    ]
    pages = [
        page(
            1,
            '{"data": [{"id": "a", "status": "old", "status": "new"}, {"id": "b"}]}',
            "bank",
        )
    ]
    data_dir = write_exports(tmp_path, store_documents=branches, api_pages=pages)
    branches_df = dim_branches(spark.newSession(), data_dir)
    assert collect_sorted_rows(branches_df, "branch_id", "branch_name") == [
        ("b1", "new"),
        ("b9", None),
    ]
    loaded_df = jobs.bank_full_load(spark.newSession(), data_dir)
    assert collect_sorted_rows(loaded_df, "record_id", "status") == [
        ("a", "new"),
        ("b", None),
    ]


def test_nested_bank_fields_preserve_json_numbers(spark, store, tmp_path):
    payload = '{"data": [{"id": "a", "fee": 1.10, "details": {"amount":5.50, "list": [{"fee": "2.0"}]}}]}'
    jobs.bank_full_load(
        spark,
        write_exports(tmp_path, api_pages=[page(1, payload, "bank")]),
        out_dir=store.folder,
    )
    stored_df = store.table(RAW, "bank.transactions").read()
    assert collect_sorted_rows(stored_df, "fee", "details") == [
        ("1.10", '{"amount":5.50,"list":[{"fee":"2.0"}]}')
    ]


def test_schema_drift_preserves_existing_values(spark, store, tmp_path):
    documents = [
        document(1, MARCH, _id="a", limit=5, rate=0.5, on=True, plan={"tier": [1]}),
        document(2, APRIL, _id="b", limit="none", rate=2, on=1, Limit=3),
    ]
    data_dir = write_exports(tmp_path, store_documents=documents)
    changes_df = jobs.schema_evolution(spark, data_dir, out_dir=store.folder)
    assert collect_sorted_rows(
        changes_df.filter("change != 'kept'"), "column_name", "stored_type", "change"
    ) == [
        ("Limit", None, "added"),
        ("limit", "number", "widened"),
        ("on", "boolean", "widened"),
    ]
    users_df = store.table(RAW, "marketplace.users").read()
    assert collect_sorted_rows(
        users_df, "_id", "limit", "rate", "on", "plan", "Limit_2"
    ) == [
        ("a", "5", 0.5, "true", '{"tier":[1]}', None),
        ("b", "none", 2, "1", None, "3"),
    ]


def test_new_order_export_columns_are_added_as_strings(spark, store, tmp_path):
    export_dir = tmp_path / "market_orders.parquet"
    run = IncrementalRun(Exports(spark, str(tmp_path)), store, CUTOVER, lookback_days=2)
    write_export(
        export_dir / "1.parquet", "market_orders", [order("a", 1, MARCH, MARCH)]
    )
    run.update_orders("orders", "market_orders", "order_id", raw_orders)
    pq.write_table(
        pa.Table.from_pylist([order("b", 2, MAY, MAY, rating=5, gift={"to": "x"})]),
        export_dir / "2.parquet",
    )
    loaded_df = run.update_orders(
        "orders", "market_orders", "order_id", raw_orders
    ).change.read()
    assert collect_sorted_rows(loaded_df, "order_id", "rating", "gift") == [
        ("a", None, None),
        ("b", "5", '{"to":"x"}'),
    ]


def test_full_load_supports_overwrite_and_append(spark, store, tmp_path):
    exports = {
        "market_orders": [order("a", 1, MARCH, MARCH)],
        "store_documents": [document(1, MARCH, _id="u")],
    }
    data_dir = write_exports(tmp_path, **exports)
    for if_exists, expected in (("append", 1), ("append", 2), ("overwrite", 1)):
        counts_df = jobs.marketplace_full_load(
            spark, data_dir, out_dir=store.folder, if_exists=if_exists
        )
        assert set(collect_sorted_rows(counts_df, "table_name", "row_count")) == {
            ("orders", expected),
            ("users", expected),
        }


def test_repair_deduplicates_appended_lines(spark, store, awkward_dir):
    for _ in range(2):
        appended_df = jobs.procurement_full_load(
            spark, awkward_dir, out_dir=store.folder, if_exists="append"
        )
    removed_counts = [
        count
        for (count,) in collect_sorted_rows(
            jobs.repair_stored_lines(spark, out_dir=store.folder), "removed_count"
        )
    ]
    assert (
        sum(removed_counts) > 0
        and len(removed_counts) + sum(removed_counts) == appended_df.count()
    )
    rerun_df = jobs.repair_stored_lines(spark, out_dir=store.folder)
    assert collect_sorted_rows(rerun_df, "removed_count") == [(0,)] * len(
        removed_counts
    )


def test_failed_collection_does_not_block_other_collections(spark, store, awkward_dir):
    with inject_write_failure(Table, "replace", "marketplace.users"), pytest.raises(
        StepsFailed, match="marketplace.users"
    ):
        jobs.marketplace_full_load(spark, awkward_dir, out_dir=store.folder)
    assert read_load_log(store, "table_name", "status", "error") == [
        ("marketplace.orders", "success", None),
        ("marketplace.subscriptions", "success", None),
        ("marketplace.users", "failed", "OSError: stopped by the test"),
    ]


def test_interrupted_full_load_resumes_from_checkpoint(spark, store, awkward_dir):
    def run_load():
        return jobs.bank_full_load(
            spark, awkward_dir, out_dir=store.folder, pages_per_step=100
        )

    staging = store.table(STAGING, "bank")
    with inject_write_failure(Table, "append", "staging/bank", after=1), pytest.raises(
        StepsFailed
    ):
        run_load()
    assert read_load_log(store, "table_name", "status") == [("bank", "failed")]
    first_version = staging.version()
    assert first_version.rows > 0

    with inject_write_failure(Table, "upsert", "bank.bills"), pytest.raises(
        StepsFailed, match="bank.bills"
    ):
        run_load()
    assert staging.version().paths[0] == first_version.paths[0]
    assert store.table(RAW, "bank.recipients").exists()

    assert_matches_sql(run_load(), sql.BANK_FULL_LOAD, awkward_dir)
    assert staging.version().rows == 0
    assert_matches_sql(run_load(), sql.BANK_FULL_LOAD, awkward_dir)


def test_invalid_pages_and_records_are_quarantined_with_reason(spark, store, tmp_path):
    valid_page = page(
        1, [{"id": 1, "amount": 500, "extra": {"a": 1}}, {"id": "x"}, {"amount": 1}]
    )
    pages = [
        valid_page,
        valid_page,
        page(2, '{"data": [{"id": 2}'),
        page(3, [{"id": 3}], http_status=429),
    ]
    data_dir = write_exports(
        tmp_path, api_pages=[*pages, page(4, "", http_status=None)]
    )
    jobs.card_gateway_full_load(spark, data_dir, out_dir=store.folder)
    assert collect_sorted_rows(
        store.table(RAW, "card.transactions").read(), "txn_id", "amount", "extra"
    ) == [(1, 500, '{"a":1}')]
    assert collect_sorted_rows(
        store.table(LOGS, "card.rejects").read(), "load_seq", "rejection"
    ) == [
        (1, "no id"),
        (1, "unusable id"),
        (2, "invalid payload"),
        (3, "status 429"),
        (4, "no response"),
    ]
    assert read_load_log(store, "rows_fetched", "failed_pages", "rejected_records") == [
        (1, 3, 2)
    ]


def test_unquoted_bank_amounts_are_loaded_verbatim(spark, tmp_path):
    payload = r'{"data": [{"id": "a", "amount": 10.50, "status": "\"amount\": 1.0,"}, {"id": "b", "amount":1e3}]}'
    data_dir = write_exports(tmp_path, api_pages=[page(1, payload, "bank")])
    assert collect_sorted_rows(
        jobs.bank_full_load(spark, data_dir), "amount", "status"
    ) == [
        ("10.50", '"amount": 1.0,'),
        ("1e3", None),
    ]


def test_incremental_load_falls_back_to_full_when_table_is_missing(
    spark, store, tmp_path
):
    write_export(
        tmp_path / "api_pages.parquet",
        "api_pages",
        [page(1, [{"id": 1, "created_at": "soon"}])],
    )
    loaded_df = jobs.card_gateway_incremental_load(
        spark, str(tmp_path), out_dir=store.folder
    )
    assert collect_sorted_rows(loaded_df, "txn_id", "action") == [(1, "inserted")]
    assert read_load_log(store, "mode") == [("full",)]


def test_each_wallet_run_is_logged_with_its_mode(spark, store, awkward_dir):
    for _ in range(2):
        jobs.wallet_gateway_incremental_load(spark, awkward_dir, out_dir=store.folder)
    runs = [row[1:] for row in read_load_log(store, "run_at", "mode", "status")]
    assert runs == [
        ("full", "success"),
        ("incremental", "success"),
        ("incremental", "empty"),
    ]


def test_failed_source_recovers_on_next_scheduled_run(spark, store, awkward_dir):
    with inject_write_failure(Table, "upsert", "procurement.receipts"):
        first_run_df = scheduled_landing_run(spark, awkward_dir, out_dir=store.folder)
    assert collect_sorted_rows(
        first_run_df.filter("status != 'success'"), "source", "status", "rows_total"
    ) == [("procurement", "failed", None)]
    second_run_df = scheduled_landing_run(spark, awkward_dir, out_dir=store.folder)
    assert collect_sorted_rows(
        second_run_df.filter("status != 'empty'"), "source", "status"
    ) == [("procurement", "success")]
    assert (
        store.table(LOGS, "landing_runs").read().filter("duration_seconds > 0").count()
        == 10
    )

    for name, table in store.tables(RAW).items():
        df = table.read()
        keys = collect_sorted_rows(
            df, "line_key" if "line_key" in df.columns else df.columns[0]
        )
        assert len(keys) == len(set(keys)) > 0, name


def test_fetched_from_skips_earlier_fetch_log_rows(spark, store, tmp_path):
    data_dir = write_exports(
        tmp_path, market_orders=[order("a", 1, APRIL, APRIL), order("b", 2, MAY, MAY)]
    )
    for cutover in (None, CUTOVER):
        run = IncrementalRun(
            Exports(spark, data_dir, fetched_from=MAY), store, cutover, lookback_days=2
        )
        assert collect_sorted_rows(run.news.read("market_orders"), "order_id") == [
            ("b",)
        ]
