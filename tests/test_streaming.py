"""Tests that streaming results match batch results regardless of file splits, arrival order, replays or failures."""

import os
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.landing.jobs import card_gateway_full_load
from tallyhouse.sources.registry import LOGS, RAW
from tallyhouse.sources.tables import Table
from tallyhouse.streaming import jobs, sql
from tests.support import (
    assert_matches_sql,
    inject_write_failure,
    collect_sorted_rows,
    write_export,
)

# Maps each stream to its source export and the last table a micro-batch writes, where the failure is injected.
STREAMS = {
    "stream_order_upsert": ("market_orders", "marketplace.orders"),
    "stream_api_landing": ("api_pages", "bank.bills"),
    "stream_cash_position": ("bank_transactions", "cash_transactions"),
    "stream_monthly_expenses": ("bank_transactions", "categorised_transactions"),
    "stream_order_milestones": ("procure_timelines", "order_milestones"),
}


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_reference_sql_after_crash_and_replay(
    spark, store, awkward_dir, tmp_path, name
):
    export, last_table = STREAMS[name]
    shutil.copy(Path(awkward_dir, "narration_rules.parquet"), tmp_path)
    source_dir = tmp_path / f"{export}.parquet"
    source_dir.mkdir()
    rows = pq.read_table(Path(awkward_dir, source_dir.name))

    def write_split(offset, file_stem):
        pq.write_table(
            rows.take(list(range(offset, len(rows), 3))),
            source_dir / f"{file_stem}.parquet",
        )

    def run_and_verify():
        result_df = getattr(jobs, name)(
            spark, str(tmp_path), out_dir=store.folder, files_per_batch=1
        )
        assert_matches_sql(result_df, getattr(sql, name.upper()), str(tmp_path))

    write_split(2, "first")
    run_and_verify()

    write_split(0, "second")
    with inject_write_failure(Table, "_commit", last_table), pytest.raises(
        StreamingQueryException
    ):
        run_and_verify()

    write_split(1, "third")
    if "load_seq" in rows.column_names:
        write_split(2, "first again")
    run_and_verify()


@pytest.mark.parametrize("name", STREAMS)
def test_stream_starts_with_empty_source_directory(spark, awkward_dir, tmp_path, name):
    shutil.copy(Path(awkward_dir, "narration_rules.parquet"), tmp_path)
    (tmp_path / f"{STREAMS[name][0]}.parquet").mkdir()
    assert getattr(jobs, name)(spark, str(tmp_path)).isEmpty()


@pytest.mark.parametrize("name", ["stream_order_milestones", "stream_cash_position"])
def test_replaying_uncheckpointed_batch_is_idempotent(spark, store, awkward_dir, name):
    def upsert_then_fail(*args, **kwargs):
        original_upsert(*args, **kwargs)
        raise OSError("stopped by the test")

    original_upsert = Table.upsert
    job = getattr(jobs, name)
    with patch.object(Table, "upsert", upsert_then_fail), pytest.raises(
        StreamingQueryException
    ):
        job(spark, awkward_dir, out_dir=store.folder)
    assert_matches_sql(
        job(spark, awkward_dir, out_dir=store.folder),
        getattr(sql, name.upper()),
        awkward_dir,
    )


def test_stream_reads_file_with_old_modification_time(spark, store, tmp_path):
    for seq, mtime in ((1, time.time()), (2, time.time() - 400 * 86_400)):
        path = tmp_path / "market_orders.parquet" / f"{seq}.parquet"
        write_export(path, "market_orders", [{"order_id": str(seq), "load_seq": seq}])
        os.utime(path, (mtime, mtime))
        assert (
            jobs.stream_order_upsert(spark, str(tmp_path), out_dir=store.folder).count()
            == seq
        )


def test_stream_with_trigger_interval_processes_files_until_stopped(
    spark, store, tmp_path
):
    source_dir = tmp_path / "market_orders.parquet"
    table = store.table(RAW, "marketplace.orders")
    source_dir.mkdir()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            jobs.stream_order_upsert,
            spark,
            str(tmp_path),
            out_dir=store.folder,
            every="1 second",
        )
        try:
            for seq in (1, 2):
                write_export(
                    tmp_path / "draft",
                    "market_orders",
                    [{"order_id": str(seq), "load_seq": seq}],
                )
                (tmp_path / "draft").rename(source_dir / f"{seq}.parquet")
                deadline = time.monotonic() + 60
                while not (table.exists() and table.version().rows == seq):
                    assert time.monotonic() < deadline and not future.done()
                    time.sleep(0.2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert collect_sorted_rows(future.result(), "order_id") == [("1",), ("2",)]


def test_stream_upserts_into_typed_table_from_full_load(spark, store, awkward_dir):
    card_gateway_full_load(spark, awkward_dir, out_dir=store.folder)
    # Exclude amount: the full load has already nulled card amounts that are not a whole number of minor units.
    loaded_df = jobs.stream_api_landing(spark, awkward_dir, out_dir=store.folder).drop(
        "amount"
    )
    assert_matches_sql(
        loaded_df,
        f"SELECT * EXCLUDE (amount) FROM ({sql.STREAM_API_LANDING})",
        awkward_dir,
    )


def test_stream_quarantines_invalid_pages_with_reason(spark, store, awkward_dir):
    loaded_df = jobs.stream_api_landing(spark, awkward_dir, out_dir=store.folder)
    reasons = collect_sorted_rows(
        store.table(LOGS, "stream.rejects").read().select("rejection").distinct()
    )
    assert reasons == [
        ("invalid payload",),
        ("no id",),
        ("no response",),
        ("status 429",),
    ]
    batches_df = store.table(LOGS, "stream.batches").read()
    assert collect_sorted_rows(batches_df.groupBy("status").sum("rows_fetched")) == [
        ("success", loaded_df.count())
    ]
