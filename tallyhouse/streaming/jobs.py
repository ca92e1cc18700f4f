"""Streaming job entry points. Each reads an export's new files and updates tables under ``out_dir``.

A job stops after processing all available files, unless ``every`` sets a trigger interval.
When restarted with the same ``out_dir``, it resumes from its checkpoint.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.landing.loads import ORDER_TIME, upsert_newer
from tallyhouse.landing.marketplace import ORDERS, raw_orders
from tallyhouse.narrations.rules import RuleSet
from tallyhouse.operators.ranking import latest_per_key
from tallyhouse.sources.exports import Exports
from tallyhouse.sources.registry import LIVE, LOGS, RAW
from tallyhouse.sources.tables import TableStore
from tallyhouse.streaming import api_landing, bank
from tallyhouse.streaming.milestones import track_milestones
from tallyhouse.streaming.runner import run_stream

# Process a backlog in micro-batches of this size, so that an interruption loses little work.
FILES_PER_BATCH = 5000


def stream_order_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Upsert raw marketplace orders; a late or duplicate row never overwrites a newer one."""
    table = TableStore(spark, out_dir).table(RAW, ORDERS)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        upsert_newer(
            table,
            raw_orders(latest_per_key(batch_df, ["order_id"])),
            "order_id",
            ORDER_TIME,
        )

    orders_df = Exports(spark, data_dir).stream("market_orders", files_per_batch)
    return run_stream(orders_df, table, upsert_batch, every).select(
        "order_id",
        "load_seq",
        "fetched_at",
        "customer_id",
        "order_status",
        "payment_status",
        "total_price",
        "customer_note",
        "updated_at",
    )


def stream_api_landing(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Ingest API pages from the bank and both gateways, quarantining invalid pages and records."""
    store = TableStore(spark, out_dir)
    pages_df = Exports(spark, data_dir).stream("api_pages", files_per_batch)
    log_table = store.table(LOGS, api_landing.BATCH_LOG)
    run_stream(pages_df, log_table, partial(api_landing.land_pages, store), every)
    return api_landing.read_landed_records(store)


def stream_cash_position(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Maintain each account's daily cash position; a later reversal retracts the original amount."""
    positions = bank.build_account_positions(TableStore(spark, out_dir))

    def update_positions(batch_df: DataFrame, batch_id: int) -> None:
        positions.apply(
            bank.get_latest_transactions(batch_df).select(*bank.POSITION_COLUMNS)
        )

    transactions_df = Exports(spark, data_dir).stream(
        "bank_transactions", files_per_batch
    )
    return run_stream(transactions_df, positions.totals, update_positions, every)


def stream_monthly_expenses(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Categorise bank transactions as they arrive, and maintain monthly spend per category."""
    exports = Exports(spark, data_dir)
    rules = RuleSet.read(exports)
    expenses = bank.monthly_expenses(TableStore(spark, out_dir))

    def update_expenses(batch_df: DataFrame, batch_id: int) -> None:
        expenses.apply(rules.categorise(bank.get_latest_transactions(batch_df)))

    transactions_df = exports.stream("bank_transactions", files_per_batch)
    monthly_df = run_stream(transactions_df, expenses.totals, update_expenses, every)
    return monthly_df.select(*expenses.keys, "txn_count", *expenses.amounts)


def stream_order_milestones(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Track each procurement order's milestones and current stage, allowing out-of-order events."""
    table = TableStore(spark, out_dir).table(LIVE, "order_milestones")
    events_df = Exports(spark, data_dir).stream("procure_timelines", files_per_batch)
    return run_stream(events_df, table, partial(track_milestones, table), every).drop(
        "last_event"
    )
