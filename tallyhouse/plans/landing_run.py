"""Orchestrates the five incremental loads. Intended to be scheduled a few times a day."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from time import monotonic
from typing import NamedTuple

from pyspark.sql import DataFrame

from tallyhouse.functions.expressions import literal, named
from tallyhouse.landing import marketplace, payments, procurement
from tallyhouse.landing.feeds import source_load_seq, seed_feed
from tallyhouse.landing.loads import (
    LOOKBACK_DAYS,
    IncrementalRun,
    Load,
    Loads,
    raise_if_failed,
    run_loads,
    run_logged,
)
from tallyhouse.operators.projection import stored_text_expr
from tallyhouse.operators.shaping import create_small_df, union_by_name
from tallyhouse.sources.api_pages import (
    BANK_TRANSACTIONS,
    CARD_TRANSACTIONS,
    WALLET_ID,
    WALLET_TRANSACTIONS,
)
from tallyhouse.sources.exports import Exports
from tallyhouse.sources.procurement import DEFAULT_TIME
from tallyhouse.sources.registry import LOGS
from tallyhouse.sources.tables import TableChange, TableStore
from tallyhouse.steps import format_error, utc_now

log = logging.getLogger(__name__)

RUN_LOG = "landing_runs"
_RUN_LOG_SCHEMA = """
    source string, run_order int, mode string, fetch_from timestamp_ntz, rows_inserted bigint,
    rows_updated bigint, rows_total bigint, status string, error string, run_at timestamp_ntz,
    duration_seconds double
"""


class MainTable(NamedTuple):
    """A source's raw orders or payments table. If ``status`` is None, the JSON status field is used."""

    name: str
    key: str
    status: str | None = None


# Sources are loaded in this order.
MAIN_TABLES = {
    "marketplace": MainTable(marketplace.ORDERS, "order_id", "order_status"),
    "procurement": MainTable(procurement.RECEIPTS, "order_id", "order_status"),
    "bank": MainTable(BANK_TRANSACTIONS.table, "txn_id", "txn_status"),
    "card_gateway": MainTable(CARD_TRANSACTIONS.table, "txn_id", "txn_status"),
    "wallet_gateway": MainTable(WALLET_TRANSACTIONS.table, WALLET_ID.column),
}


@dataclass(frozen=True)
class LandingRun:
    """Result of a landing run: its run log rows and the load result for each source's main table."""

    summary: DataFrame
    loads: Loads

    def records(self) -> DataFrame:
        """Return all orders and payments after the run, with the action applied to each. Raises if a source failed."""
        raise_if_failed(self.loads)
        return union_by_name(
            *(
                _select_changed_records(source, load.change)
                for source, load in self.loads.items()
            )
        )


def seed_all_sources(
    exports: Exports, store: TableStore, cutover: datetime | None
) -> Loads:
    """Load the initial snapshots and history, without an incremental batch. Raises if any load fails."""
    seed_fns: dict[str, Callable[[IncrementalRun], Loads]] = {
        "marketplace": marketplace.seed,
        "procurement": procurement.seed,
        "bank": partial(seed_feed, feed=BANK_TRANSACTIONS),
        "card_gateway": partial(seed_feed, feed=CARD_TRANSACTIONS),
        "wallet_gateway": payments.seed_wallet_gateway,
    }
    run = IncrementalRun(exports, store, cutover, lookback_days=None)
    steps = {source: partial(seed_fn, run) for source, seed_fn in seed_fns.items()}
    return run_logged(store, "history", partial(run_loads, store.spark, steps))


def land_all_sources(
    exports: Exports,
    store: TableStore,
    cutover: datetime | None,
    *,
    lookback_days: int | None = None,
    default_time: datetime | None = DEFAULT_TIME,
) -> LandingRun:
    """Load the sources sequentially, continuing after failures, and write a summary to the run log.

    ``lookback_days`` overrides each source's default lookback window.
    """
    update_fns: dict[str, Callable[[IncrementalRun], Loads]] = {
        "marketplace": marketplace.update,
        "procurement": partial(procurement.update, default_time=default_time),
        "bank": payments.update_bank,
        "card_gateway": payments.update_card_gateway,
        "wallet_gateway": payments.update_wallet_gateway,
    }
    log_rows, loads = [], {}
    for run_order, (source, main_table) in enumerate(MAIN_TABLES.items(), 1):
        run_at, start_time = utc_now(), monotonic()
        run = IncrementalRun(
            exports,
            store,
            cutover,
            LOOKBACK_DAYS[source] if lookback_days is None else lookback_days,
        )
        try:
            load = run_logged(store, source, partial(update_fns[source], run))[
                main_table.name
            ]
        except Exception as error:
            log.exception("Landing %s failed", source)
            load = Load(main_table.name, error=format_error(error))
        loads[source] = load
        outcome = (
            load.mode,
            load.fetch_from,
            *_get_row_counts(load),
            load.status,
            load.error,
        )
        log_rows.append((source, run_order, *outcome, run_at, monotonic() - start_time))
    summary_df = create_small_df(store.spark, log_rows, _RUN_LOG_SCHEMA)
    log_change = store.table(LOGS, RUN_LOG).upsert(
        summary_df, ["run_at", "source"], dated_by="run_at"
    )
    return LandingRun(log_change.written(), loads)


def _get_row_counts(load: Load) -> tuple[int | None, int | None, int | None]:
    """Return the inserted, updated and total row counts for a load."""
    if load.change is None:
        return None, None, None
    rows_updated = load.change.rows_replaced
    return load.change.rows_written - rows_updated, rows_updated, load.change.after.rows


def _select_changed_records(source: str, change: TableChange) -> DataFrame:
    main_table = MAIN_TABLES[source]
    records_df = change.with_action(main_table.key)
    output_columns = named(
        source=literal(source),
        record_id=f"CAST({main_table.key} AS STRING)",
        load_seq=source_load_seq(records_df),
        status=main_table.status or stored_text_expr(change.after.schema, "status"),
    )
    return records_df.select(*output_columns, "action")
