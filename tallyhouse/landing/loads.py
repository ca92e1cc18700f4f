"""Shared load utilities: load results, the load log and incremental load windows."""

import logging
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import is_on_or_after
from tallyhouse.functions.expressions import named, unique_column_name
from tallyhouse.operators.joins import is_large
from tallyhouse.operators.shaping import create_small_df
from tallyhouse.sources.exports import Exports
from tallyhouse.sources.fetches import get_latest_fetches
from tallyhouse.sources.registry import LOGS, RAW
from tallyhouse.sources.schemas import VERSIONED_BY
from tallyhouse.sources.staged_pages import RejectionCounts
from tallyhouse.sources.tables import TableChange, TableStore, Table
from tallyhouse.steps import StepsFailed, try_run_steps, utc_now

log = logging.getLogger(__name__)

IfExists = Literal["overwrite", "append"]

# Days to re-read before each source's high-water mark, to pick up late-arriving rows.
LOOKBACK_DAYS = {
    "marketplace": 2,
    "procurement": 7,
    "bank": 1,
    "card_gateway": 3,
    "wallet_gateway": 3,
}

# Timestamp column used to partition the raw order tables and compute their high-water marks.
ORDER_TIME = "updated_at"

LOAD_LOG = "loads"
_LOAD_LOG_SCHEMA = """
    table_name string, mode string, fetch_from timestamp_ntz, rows_fetched bigint,
    failed_pages bigint, rejected_records bigint, status string, error string, run_at timestamp_ntz
"""


@dataclass(frozen=True)
class Load:
    """The result of loading one raw table: either a ``change`` or an ``error``."""

    table: str
    change: TableChange | None = None
    fetch_from: datetime | None = None
    set_aside: RejectionCounts = RejectionCounts()
    error: str | None = None

    @property
    def mode(self) -> str | None:
        if self.error:
            return None
        return "incremental" if self.fetch_from else "full"

    @property
    def rows_fetched(self) -> int | None:
        return self.change.rows_written if self.change else None

    @property
    def status(self) -> str:
        if self.error:
            return "failed"
        return "success" if self.rows_fetched else "empty"


Loads = dict[str, Load]


def run_loads(
    spark: SparkSession, steps: Mapping[str, Callable[[], Load | Loads]]
) -> Loads:
    """Run steps that each load one or more tables. A step that raises is recorded as a failed load."""
    results, errors = try_run_steps(spark, steps)
    loads = failed_loads(errors)
    for result in results.values():
        loads |= {result.table: result} if isinstance(result, Load) else result
    return loads


def failed_loads(errors: Mapping[str, str]) -> Loads:
    """Return a failed ``Load`` for each table in ``errors``."""
    return {table: Load(table, error=error) for table, error in errors.items()}


def run_logged(
    store: TableStore, source: str, step: Callable[[], Load | Loads]
) -> Loads:
    """Run the loads for ``source``, write their results to the load log, then raise if any failed."""
    loads = run_loads(store.spark, {source: step})
    if loads:
        log_df = _build_log_rows(store.spark, loads.values())
        store.table(LOGS, LOAD_LOG).upsert(
            log_df, ["run_at", "table_name"], dated_by="run_at"
        )
    raise_if_failed(loads)
    return loads


def raise_if_failed(loads: Loads) -> None:
    """Raise ``StepsFailed`` with the errors of all failed loads, if there are any."""
    if errors := {table: load.error for table, load in loads.items() if load.error}:
        raise StepsFailed(errors)


def _build_log_rows(spark: SparkSession, loads: Iterable[Load]) -> DataFrame:
    run_at, rows = utc_now(), []
    for load in loads:
        log.info("%s: %s, %s rows fetched", load.table, load.status, load.rows_fetched)
        counts = (load.rows_fetched, *load.set_aside)
        rows.append(
            (
                load.table,
                load.mode,
                load.fetch_from,
                *counts,
                load.status,
                load.error,
                run_at,
            )
        )
    return create_small_df(spark, rows, _LOAD_LOG_SCHEMA)


def load_full_table(
    store: TableStore,
    table_name: str,
    rows: DataFrame,
    if_exists: IfExists = "overwrite",
    *,
    dated_by: str | None = None,
) -> Load:
    """Write ``rows`` to a raw table, overwriting or appending according to ``if_exists``."""
    table = store.table(RAW, table_name)
    write = {"overwrite": table.replace, "append": table.append}[if_exists]
    return Load(table_name, write(rows, dated_by=dated_by))


def fetched_later(
    rows: DataFrame, stored: DataFrame, key: str, cutover: datetime | None = None
) -> DataFrame:
    """Return the ``rows`` with a higher ``load_seq`` than every ``stored`` row with the same ``key``.

    Stored rows that have a null ``load_seq`` or were fetched before ``cutover`` are always superseded.
    """
    seq_column = unique_column_name("stored_seq", rows)
    max_seqs = (
        stored.filter(is_on_or_after("fetched_at", cutover))
        .groupBy(key)
        .agg(*named(**{seq_column: "max(load_seq)"}))
    )
    return (
        rows.join(max_seqs, key, "left")
        .filter(f"{seq_column} IS NULL OR load_seq > {seq_column}")
        .drop(seq_column)
    )


def upsert_newer(
    table: Table,
    rows: DataFrame,
    key: str,
    dated_by: str,
    cutover: datetime | None = None,
) -> TableChange:
    """Upsert rows from a fetch log, one per key, without overwriting more recently fetched rows."""
    return table.upsert(
        rows,
        [key],
        dated_by=dated_by,
        resolve=partial(fetched_later, key=key, cutover=cutover),
    )


@dataclass(frozen=True)
class IncrementalRun:
    """An incremental run over the rows fetched on or after ``cutover``.

    A missing raw table is first backfilled with the rows fetched before the cutover, or with all rows
    if there is no cutover. If ``lookback_days`` is None, new rows are loaded regardless of age.

    Every run reprocesses its entire window to pick up late-arriving files. A row loaded by an earlier
    run is only replaced by a later fetch, so reruns are idempotent.
    """

    exports: Exports
    store: TableStore
    cutover: datetime | None
    lookback_days: int | None

    @property
    def history(self) -> Exports:
        return self.exports.before(self.cutover)

    @property
    def news(self) -> Exports:
        return self.exports.since(self.cutover)

    def seed_orders(
        self, table_name: str, export: str, transform: Callable[[DataFrame], DataFrame]
    ) -> Loads:
        """Backfill a raw table from an export's history, unless the table already exists."""
        if self.store.table(RAW, table_name).exists():
            return {}
        history = transform(
            self.history.with_all_columns().current(export, whole_rows=True)
        )
        return self.land_history(table_name, export, history, ORDER_TIME)

    def land_history(
        self, table_name: str, export: str, rows: DataFrame, dated_by: str
    ) -> Loads:
        """Overwrite a raw table with ``rows`` derived from ``export``."""
        table = self.store.table(RAW, table_name)
        rebalance = not is_large(self.exports.read(export))
        return {
            table_name: Load(
                table_name, table.replace(rows, dated_by=dated_by, rebalance=rebalance)
            )
        }

    def update_orders(
        self,
        table_name: str,
        export: str,
        key: str,
        transform: Callable[[DataFrame], DataFrame],
        transform_batch: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> Load:
        """Upsert an export's orders updated since the raw table's high-water mark minus the lookback.

        ``transform`` converts orders to table rows; ``transform_batch`` is then applied to the new batch only.
        New export columns are added as strings. Orders superseded by stored rows are filtered out
        first, so even a wide window only transforms and writes changed rows.
        """
        self.seed_orders(table_name, export, transform)
        table = self.store.table(RAW, table_name)
        window_start = self.fetch_from(table, ORDER_TIME)
        order_key = VERSIONED_BY[export]
        changed_orders = self.news.with_all_columns().read(
            export, is_on_or_after(ORDER_TIME, window_start)
        )
        filter_newer = partial(
            fetched_later, stored=table.read(), key=order_key, cutover=self.cutover
        )
        batch = transform_batch(
            transform(get_latest_fetches(changed_orders, order_key, filter_newer))
        )
        return Load(
            table_name, table.upsert(batch, [key], dated_by=ORDER_TIME), window_start
        )

    def fetch_from(self, table: Table, time_column: str) -> datetime | None:
        """Return the table's high-water mark minus the lookback, or None if either is missing."""
        if self.lookback_days is None or not table.exists():
            return None
        high_water_mark = table.greatest(time_column)
        return (
            high_water_mark - timedelta(days=self.lookback_days)
            if high_water_mark
            else None
        )
