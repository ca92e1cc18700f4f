"""Ingest the bank and payment gateway feeds from their API response pages."""

from collections.abc import Callable, Iterable, Sequence
from datetime import datetime
from functools import partial
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyhouse.functions.expressions import identifier, literal, named
from tallyhouse.functions.parsing import parse_time
from tallyhouse.landing.loads import (
    IncrementalRun,
    Load,
    Loads,
    failed_loads,
    run_loads,
    upsert_newer,
)
from tallyhouse.operators.projection import Field, stored_text_expr, typed_field_exprs
from tallyhouse.operators.shaping import nullify_sentinels
from tallyhouse.sources.api_pages import RECORD_ORDER, Feed
from tallyhouse.sources.folders import materialise, scratch_folder
from tallyhouse.sources.records import get_table_fields
from tallyhouse.sources.registry import EXPORTED_TABLES, LOGS, RAW, STAGING
from tallyhouse.sources.schemas import FETCH_COLUMNS, VERSIONED_BY
from tallyhouse.sources.staged_pages import StagedPages, explode_page_entries
from tallyhouse.sources.tables import TableStore, Table
from tallyhouse.steps import try_run_steps

# Approximate number of pages a full load processes between checkpoints.
PAGES_PER_CHECKPOINT = 500_000


def stage_pages(
    pages: DataFrame, store: TableStore, provider: str, pages_per_batch: int
) -> StagedPages:
    """Parse all of a provider's ``pages`` into its staging table (phase one of a full load).

    Each batch is checkpointed, so an interrupted run resumes with the pages that are not yet staged.
    """
    staging_table = store.table(STAGING, provider)
    pending_pages = pages
    if staging_table.exists() and staging_table.version().rows:
        pending_pages = pages.join(
            staging_table.read().filter("page_position <= 0"), "load_seq", "left_anti"
        )
    is_unstaged = "true"
    for batch_end in _checkpoint_boundaries(pending_pages, pages_per_batch):
        staging_table.append(
            explode_page_entries(
                pending_pages.filter(f"{is_unstaged} AND load_seq <= {batch_end}")
            )
        )
        is_unstaged = f"load_seq > {batch_end}"
    return StagedPages(
        staging_table.read() if staging_table.exists() else explode_page_entries(pages)
    )


def load_staged(
    staged: StagedPages, store: TableStore, provider: str, feeds: Iterable[Feed]
) -> Loads:
    """Upsert ``feeds`` and clear the staging table if all succeed (phase two of a full load)."""

    def upsert_feed(feed: Feed, table: Table) -> Load:
        df = staged.table(feed, get_table_fields(table))
        change = table.upsert(
            df, [feed.id_field.column], dated_by=partition_time(feed, df)
        )
        return Load(feed.table, change, set_aside=staged.set_aside(feed))

    loads = land_feeds(staged, store, provider, feeds, upsert_feed)
    if not any(load.error for load in loads.values()):
        store.table(STAGING, provider).clear()
    return loads


def seed_feed(run: IncrementalRun, feed: Feed) -> Loads:
    """Backfill a feed's missing raw table from its exported fetch log, if it has one."""
    export = EXPORTED_TABLES.get(feed.table)
    if (
        export not in VERSIONED_BY
        or run.store.table(RAW, feed.table).exists()
        or not run.exports.has(export)
    ):
        return {}
    df = to_backfill_rows(
        nullify_sentinels(
            run.exports.current(export, whole_rows=True), keep=[feed.id_field.column]
        )
    )
    return run.land_history(feed.table, export, df, partition_time(feed, df))


def update_feeds(
    run: IncrementalRun,
    pages: DataFrame,
    feeds: Sequence[Feed],
    enrich: Callable[[Feed, DataFrame], DataFrame] = lambda feed, df: df,
    cutover: datetime | None = None,
) -> Loads:
    """Upsert one provider's records since each feed's watermark, or all records if a feed has none.

    Stored records from pages fetched before ``cutover`` are treated as historical data.
    """

    def seed_and_get_start_time(feed: Feed) -> datetime | None:
        seed_feed(run, feed)
        table = run.store.table(RAW, feed.table)
        return (
            run.fetch_from(table, partition_time(feed, table.read()))
            if feed.time_key and table.exists()
            else None
        )

    results, errors = try_run_steps(
        run.store.spark, {f.table: partial(seed_and_get_start_time, f) for f in feeds}
    )
    ready_feeds = [feed for feed in feeds if feed.table in results]
    start_times = {
        feed: results[feed.table] for feed in ready_feeds if results[feed.table]
    }
    with scratch_folder(run.store.spark) as scratch_dir:
        staged = StagedPages(
            materialise(explode_page_entries(pages, starts=start_times), scratch_dir)
        )

        def upsert_feed(feed: Feed, table: Table) -> Load:
            df = enrich(feed, staged.table(feed, get_table_fields(table)))
            change = upsert_newer(
                table, df, feed.id_field.column, partition_time(feed, df), cutover
            )
            return Load(
                feed.table, change, start_times.get(feed), staged.set_aside(feed)
            )

        return failed_loads(errors) | land_feeds(
            staged, run.store, feeds[0].provider, ready_feeds, upsert_feed
        )


def land_feeds(
    staged: StagedPages,
    store: TableStore,
    source: str,
    feeds: Iterable[Feed],
    load_feed: Callable[[Feed, Table], Load],
) -> Loads:
    """Load each feed into its raw table with ``load_feed`` and log rejects to ``<source>.rejects``."""
    rejects_table_name = f"{source}.rejects"

    def write_rejects() -> Loads:
        # Every run sees earlier rejects again. Write only new ones to avoid rewriting other month partitions.
        log_table = store.table(LOGS, rejects_table_name)
        rejects = staged.rejected
        rejects = (
            rejects.join(log_table.read(), [*RECORD_ORDER], "left_anti")
            if log_table.exists()
            else rejects
        )
        log_table.upsert(rejects, RECORD_ORDER, dated_by="fetched_at")
        return {}

    steps = {
        feed.table: partial(load_feed, feed, store.table(RAW, feed.table))
        for feed in feeds
    }
    return run_loads(store.spark, {**steps, rejects_table_name: write_rejects})


def read_stored_records(
    store: TableStore, feed: Feed, fields: Iterable[Field]
) -> DataFrame:
    """Read ``fields`` from a feed's raw table, along with the provider, feed, ``record_id`` and fetch columns."""
    df = store.table(RAW, feed.table).read()
    field_exprs = typed_field_exprs(
        df, [Field("record_id", feed.id_field.key, is_id=True), *fields]
    )
    return df.select(
        *named(provider=literal(feed.provider), feed=literal(feed.name), **field_exprs),
        *FETCH_COLUMNS,
    )


def partition_time(feed: Feed, df: DataFrame) -> str:
    """Return a feed's partition timestamp expression: its watermark field, or ``fetched_at`` if it has none."""
    if not feed.time_key:
        return "fetched_at"
    declared_columns = [
        identifier(field.column) for field in feed.fields if field.key == feed.time_key
    ]
    return parse_time(
        declared_columns[0]
        if declared_columns
        else stored_text_expr(df.schema, feed.time_key)
    )


def to_backfill_rows(export_df: DataFrame) -> DataFrame:
    """Move ``load_seq`` to ``export_load_seq``, since backfilled rows are not part of the feed's page sequence."""
    return export_df.withColumns(
        {"export_load_seq": col("load_seq"), "load_seq": lit(None).cast("bigint")}
    )


def source_load_seq(df: DataFrame) -> str:
    """Return an expression for each row's ``load_seq`` in its source log (API pages or the earlier export)."""
    return (
        "coalesce(load_seq, export_load_seq)"
        if "export_load_seq" in df.columns
        else "load_seq"
    )


def _checkpoint_boundaries(pages: DataFrame, pages_per_batch: int) -> list[int]:
    """Return the inclusive upper ``load_seq`` bound of each batch, in ascending order."""
    page_count, max_load_seq = pages.agg(
        *named(pages="count(*)", last="max(load_seq)")
    ).first()
    if page_count <= pages_per_batch:
        return [max_load_seq] if page_count else []
    batch_count = ceil(page_count / pages_per_batch)
    split_points = pages.approxQuantile(
        "load_seq", [i / batch_count for i in range(1, batch_count)], 0.1 / batch_count
    )
    return sorted(
        {
            *(min(int(batch_end), max_load_seq) for batch_end in split_points),
            max_load_seq,
        }
    )
