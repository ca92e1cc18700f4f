"""Landing jobs. Each writes raw tables under ``out_dir`` and returns a view of the loaded data.

Every table load is attempted and logged. If any of them failed, the job then raises ``StepsFailed``.
"""

from collections.abc import Collection
from datetime import datetime
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.defaults import CUTOVER
from tallyhouse.functions.dates import format_iso_seconds
from tallyhouse.functions.expressions import named
from tallyhouse.functions.json_text import parse_json, string_struct_type
from tallyhouse.functions.parsing import MONEY, TIME
from tallyhouse.landing import feeds, marketplace, marks, payments, procurement
from tallyhouse.landing.api_runs import api_runs
from tallyhouse.landing.collections import summarise_schema_changes, update_collections
from tallyhouse.landing.loads import (
    LOOKBACK_DAYS,
    ORDER_TIME,
    IfExists,
    IncrementalRun,
    Load,
    Loads,
    load_full_table,
    run_logged,
)
from tallyhouse.operators.profiling import profile_columns
from tallyhouse.operators.projection import Field, typed_field_exprs
from tallyhouse.operators.shaping import listing, union_by_name
from tallyhouse.sources import procurement as flatten
from tallyhouse.sources.api_pages import (
    BANK_TRANSACTIONS,
    CARD_TRANSACTIONS,
    WALLET_TRANSACTIONS,
    Feed,
    read_pages,
)
from tallyhouse.sources.documents import ADDED_COLUMNS
from tallyhouse.sources.exports import Exports
from tallyhouse.sources.registry import LOGS, ORDER_LINES, RAW, collection_table
from tallyhouse.sources.staged_pages import StagedPages
from tallyhouse.sources.tables import TableStore

_WALLET_ID = Field("txn_id", "transactionId", is_id=True)


def marketplace_full_load(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    collections: Collection[str] = ("users", "subscriptions"),
    if_exists: IfExists = "overwrite",
) -> DataFrame:
    """Run a full load of marketplace orders and the given collections; return per-column non-null counts."""
    exports = Exports(spark, data_dir)
    store = TableStore(spark, out_dir)
    loads = run_logged(
        store,
        "marketplace",
        lambda: marketplace.load(exports, store, collections, if_exists),
    )

    def profile_table(name: str, table: str) -> DataFrame:
        return profile_columns(
            name, loads[table].change.read(), skip=ADDED_COLUMNS
        ).drop("data_type")

    collection_profiles = (
        profile_table(name, collection_table(name)).filter("row_count > 0")
        for name in collections
    )
    return union_by_name(
        profile_table("orders", marketplace.ORDERS), *collection_profiles
    )


def marketplace_incremental_load(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    cutover: datetime | None = CUTOVER,
    lookback_days: int = LOOKBACK_DAYS["marketplace"],
) -> DataFrame:
    """Incrementally load the raw marketplace tables; return each order with its upsert action."""
    run = IncrementalRun(
        Exports(spark, data_dir), TableStore(spark, out_dir), cutover, lookback_days
    )
    orders_load = run_logged(run.store, "marketplace", lambda: marketplace.update(run))[
        marketplace.ORDERS
    ]
    return orders_load.change.with_action("order_id").select(
        "order_id",
        "load_seq",
        "order_status",
        "payment_status",
        "total_price",
        "address",
        "customer_note",
        "updated_at",
        "action",
    )


def procurement_full_load(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    if_exists: IfExists = "overwrite",
) -> DataFrame:
    """Load all procurement orders into a flat table with one row per order line."""
    store = TableStore(spark, out_dir)

    def load_lines() -> Load:
        orders = Exports(spark, data_dir).with_all_columns().current("procure_orders")
        return load_full_table(
            store,
            ORDER_LINES,
            procurement.build_raw_lines(orders),
            if_exists,
            dated_by=ORDER_TIME,
        )

    lines_load = run_logged(store, ORDER_LINES, load_lines)[ORDER_LINES]
    return lines_load.change.read().select(
        "order_id",
        "line_no",
        "order_status",
        "coupon",
        "total_price",
        "total_quantity",
        *named(
            created_at=format_iso_seconds("created_at"),
            delivered_at=format_iso_seconds("delivered_at"),
        ),
        "cart_product_id",
        "product_id",
        "quantity",
        "unit",
        "catalog_id",
        "title",
        "brand",
        "actual_price",
    )


def procurement_incremental_load(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    cutover: datetime | None = CUTOVER,
    lookback_days: int = LOOKBACK_DAYS["procurement"],
    default_missing_times: bool = True,
) -> DataFrame:
    """Incrementally load the raw procurement tables; return the order lines."""
    run = IncrementalRun(
        Exports(spark, data_dir), TableStore(spark, out_dir), cutover, lookback_days
    )
    default_time = flatten.DEFAULT_TIME if default_missing_times else None
    lines_load = run_logged(
        run.store, "procurement", lambda: procurement.update(run, default_time)
    )[ORDER_LINES]
    return lines_load.change.flagged("from_batch").select(
        "order_id",
        "from_batch",
        "line_no",
        "cart_product_id",
        "catalog_id",
        "quantity",
        "order_status",
        "updated_at",
        "delivered_at",
    )


def bank_full_load(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    pages_per_step: int = feeds.PAGES_PER_CHECKPOINT,
) -> DataFrame:
    """Load every bank feed, resuming an interrupted run; return the records with their occurrence counts."""
    store = TableStore(spark, out_dir)
    staged = _load_provider(Exports(spark, data_dir), store, "bank", pages_per_step)
    output_fields = [Field(key, key) for key in ("status", "amount", "currency")]
    schema = "feed string, record_id string, load_seq bigint, status string, amount string, currency string"
    records = listing(
        spark,
        schema,
        (
            feeds.read_stored_records(store, feed, output_fields)
            for feed in staged.feeds
        ),
    )
    times_seen = named(times_seen="count(DISTINCT load_seq, page_position)")
    occurrence_counts = staged.accepted.groupBy("feed", "record_id").agg(*times_seen)
    return records.join(occurrence_counts, ["feed", "record_id"]).select(
        "feed", "record_id", "load_seq", "times_seen", "status", "amount", "currency"
    )


def bank_incremental_load(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    lookback_days: int = LOOKBACK_DAYS["bank"],
) -> DataFrame:
    """Incrementally load the raw bank tables; return the transactions, with newly loaded ones categorised."""
    run = IncrementalRun(
        Exports(spark, data_dir), TableStore(spark, out_dir), CUTOVER, lookback_days
    )
    transactions_load = run_logged(
        run.store, "bank", lambda: payments.update_bank(run)
    )[BANK_TRANSACTIONS.table]
    # The table has no category column until a batch contains a transaction.
    schema = """txn_id string, txn_status string, amount string, narration string, initiated_at string,
        completed_at string, action string, category string"""
    return listing(spark, schema, [transactions_load.change.with_action("txn_id")])


def card_gateway_full_load(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    pages_per_step: int = feeds.PAGES_PER_CHECKPOINT,
) -> DataFrame:
    """Load all card gateway payments from API pages, resuming an interrupted run."""
    return _load_feed(
        spark, data_dir, out_dir, CARD_TRANSACTIONS, pages_per_step
    ).select(
        "txn_id",
        "load_seq",
        "txn_status",
        "txn_ref",
        "amount",
        "fees",
        "gateway_response",
        "paid_at",
        "created_at",
        "customer_json",
        "metadata_json",
    )


def card_gateway_incremental_load(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    lookback_days: int = LOOKBACK_DAYS["card_gateway"],
) -> DataFrame:
    """Incrementally load the raw card payments; return each payment with its upsert action."""
    run = IncrementalRun(
        Exports(spark, data_dir), TableStore(spark, out_dir), CUTOVER, lookback_days
    )
    transactions_load = run_logged(
        run.store, "card", lambda: payments.update_card_gateway(run)
    )[CARD_TRANSACTIONS.table]
    return transactions_load.change.with_action("txn_id").select(
        "txn_id",
        "txn_status",
        "txn_ref",
        "amount",
        "fees",
        "paid_at",
        "created_at",
        "action",
    )


def wallet_gateway_full_load(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    pages_per_step: int = feeds.PAGES_PER_CHECKPOINT,
) -> DataFrame:
    """Load all wallet gateway transactions from API pages, resuming an interrupted run."""
    raw_df = _load_feed(spark, data_dir, out_dir, WALLET_TRANSACTIONS, pages_per_step)
    output_fields = (
        Field("txn_ref", "transactionReference"),
        Field("account_number", "accountNumber"),
        Field("txn_type", "transactionType"),
        Field("txn_status", "status"),
        Field("amount", "amount", MONEY),
        Field("transaction_date", "transactionDate"),
    )
    return raw_df.select(
        *named(txn_id=_WALLET_ID.key),
        "load_seq",
        *named(**typed_field_exprs(raw_df, output_fields)),
    )


def wallet_gateway_incremental_load(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    cutover: datetime | None = CUTOVER,
    lookback_days: int = LOOKBACK_DAYS["wallet_gateway"],
) -> DataFrame:
    """Incrementally load the raw wallet transactions; ``last_run`` is 2 for rows written by this run."""
    run = IncrementalRun(
        Exports(spark, data_dir), TableStore(spark, out_dir), cutover, lookback_days
    )
    transactions_load = run_logged(
        run.store, "wallet", lambda: payments.update_wallet_gateway(run)
    )[WALLET_TRANSACTIONS.table]
    raw_df = transactions_load.change.flagged("is_new")
    output_fields = (
        _WALLET_ID,
        Field("txn_status", "status"),
        Field("amount", "amount", MONEY),
        Field("transaction_at", "transactionDate", TIME),
    )
    typed_df = raw_df.select(
        *named(
            **typed_field_exprs(raw_df, [*output_fields, Field("sender", "sender")])
        ),
        "is_new",
    )
    bank_code = f"{parse_json('sender', string_struct_type(['bankCode']))}.bankCode"
    return typed_df.select(
        *(field.column for field in output_fields),
        *named(sender_bank_code=bank_code, last_run="IF(is_new, 2, 1)"),
    )


def schema_evolution(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    cutover: datetime | None = CUTOVER,
) -> DataFrame:
    """Merge all newly fetched documents into their tables; report added and widened columns."""
    run = IncrementalRun(
        Exports(spark, data_dir),
        TableStore(spark, out_dir),
        cutover,
        lookback_days=None,
    )
    names_df = run.exports.read("store_documents").select("collection_name").distinct()
    collections = sorted(name for (name,) in names_df.collect())
    loads = run_logged(
        run.store, "documents", lambda: update_collections(run, collections)
    )
    schema = """collection_name string, column_name string, stored_type string, change string,
        final_type string, filled_count bigint"""
    changes = [
        summarise_schema_changes(name, loads[collection_table(name)].change)
        for name in collections
    ]
    return listing(spark, schema, changes)


def catalog_standardise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the procurement catalog with parsed names and units, one row per product."""
    return flatten.standardise_catalog(
        Exports(spark, data_dir).read("procure_products")
    ).select(
        "product_id",
        "product_name",
        "product_detail",
        "unit_key",
        "unit_value",
        "special_customer_id",
        "special_price",
        "image_id",
        "created_at",
        "updated_at",
    )


def catalog_expand_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the procurement catalog into one row per combination of special price and image."""
    return flatten.explode_catalog_variants(
        Exports(spark, data_dir).read("procure_products")
    )


def receipts_serialise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialise each procurement order to a flat row, with nested values as JSON and timestamps as ISO 8601."""
    orders = Exports(spark, data_dir).current("procure_orders")
    orders_with_counts = orders.select("*", *named(line_count="array_size(products)"))
    return flatten.format_timestamps_as_iso(
        flatten.flat_receipts(orders_with_counts)
    ).select(
        "order_id",
        "business_name",
        "coupon",
        "created_at",
        "updated_at",
        "delivered_at",
        "cancelled_at",
        *named(products_json="products", phone_numbers_json="phone_numbers"),
        "line_count",
    )


def high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's high-water mark and the start of its next incremental load window."""
    return marks.compute_high_water_marks(Exports(spark, data_dir))


def api_run_log(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the API run log from the responses, with each run's status and page, failure and record counts."""
    runs = api_runs(Exports(spark, data_dir).read("api_pages"))
    return TableStore(spark, out_dir).table(LOGS, "api_runs").replace(runs).read()


def repair_stored_lines(spark: SparkSession, *, out_dir: str) -> DataFrame:
    """Remove duplicate raw order lines created by full loads in append mode."""
    return procurement.repair_lines(TableStore(spark, out_dir).table(RAW, ORDER_LINES))


def _load_provider(
    exports: Exports,
    store: TableStore,
    provider: str,
    pages_per_step: int,
    only: Feed | None = None,
) -> StagedPages:
    @cache
    def get_staged_pages() -> StagedPages:
        pages = read_pages(exports, provider, [only.name] if only else None)
        return feeds.stage_pages(pages, store, provider, pages_per_step)

    def load_feeds() -> Loads:
        return feeds.load_staged(
            get_staged_pages(),
            store,
            provider,
            [only] if only else get_staged_pages().feeds,
        )

    run_logged(store, provider, load_feeds)
    return get_staged_pages()


def _load_feed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    feed: Feed,
    pages_per_step: int,
) -> DataFrame:
    store = TableStore(spark, out_dir)
    _load_provider(
        Exports(spark, data_dir), store, feed.provider, pages_per_step, only=feed
    )
    return store.table(RAW, feed.table).read()
