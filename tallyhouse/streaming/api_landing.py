"""Streaming ingestion of API response pages from all providers."""

from pyspark.sql import DataFrame

from tallyhouse.functions.parsing import MONEY
from tallyhouse.landing.feeds import land_feeds, partition_time, read_stored_records
from tallyhouse.landing.loads import Load, raise_if_failed, upsert_newer
from tallyhouse.operators.projection import Field
from tallyhouse.operators.shaping import listing, create_small_df
from tallyhouse.sources.api_pages import Feed, get_feed
from tallyhouse.sources.folders import materialise, scratch_folder
from tallyhouse.sources.records import get_table_fields
from tallyhouse.sources.registry import LOGS
from tallyhouse.sources.staged_pages import StagedPages, explode_page_entries
from tallyhouse.sources.tables import TableStore, Table
from tallyhouse.steps import utc_now

BATCH_LOG = "stream.batches"
_BATCH_LOG_SCHEMA = """
    batch_id bigint, provider string, feed string, rows_fetched bigint, failed_pages bigint,
    rejected_records bigint, status string, error string, run_at timestamp_ntz
"""
_LISTING_SCHEMA = """
    provider string, feed string, record_id string, load_seq bigint, fetched_at timestamp_ntz,
    status string, amount decimal(18,2)
"""


def land_pages(store: TableStore, pages: DataFrame, batch_id: int) -> None:
    """Upsert a batch's records as strings, quarantine its rejects and log the batch.

    A failed feed fails the batch, so that the checkpoint does not advance past its pages.
    """
    with scratch_folder(store.spark) as scratch:
        staged = StagedPages(
            materialise(explode_page_entries(pages, typed_feeds=()), scratch)
        )

        def upsert_feed(feed: Feed, table: Table) -> Load:
            records_df = staged.table(feed, get_table_fields(table))
            change = upsert_newer(
                table,
                records_df,
                feed.id_field.column,
                partition_time(feed, records_df),
            )
            return Load(feed.table, change, set_aside=staged.set_aside(feed))

        feeds = [feed.untyped() for feed in staged.feeds]
        loads = land_feeds(staged, store, "stream", feeds, upsert_feed)

    log_rows, run_at = [], utc_now()
    for feed in feeds:
        load = loads[feed.table]
        counts = (load.rows_fetched, *load.set_aside)
        log_rows.append(
            (
                batch_id,
                feed.provider,
                feed.name,
                *counts,
                load.status,
                load.error,
                run_at,
            )
        )
    log_df = create_small_df(store.spark, log_rows, _BATCH_LOG_SCHEMA)
    store.table(LOGS, BATCH_LOG).upsert(
        log_df, ["batch_id", "provider", "feed"], dated_by="run_at"
    )
    raise_if_failed(loads)


def read_landed_records(store: TableStore) -> DataFrame:
    """Return the ID, fetch metadata, status and amount of every record in the feeds the stream has processed."""
    logged_feeds = (
        store.table(LOGS, BATCH_LOG)
        .read()
        .select("provider", "feed")
        .distinct()
        .collect()
    )
    fields = [Field("status", "status"), Field("amount", "amount", MONEY)]
    return listing(
        store.spark,
        _LISTING_SCHEMA,
        (read_stored_records(store, get_feed(*row), fields) for row in logged_feeds),
    )
