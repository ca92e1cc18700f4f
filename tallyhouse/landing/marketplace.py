"""Marketplace loads: orders, restaurants and eight document collections."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from tallyhouse.landing.collections import (
    load_collections,
    seed_collections,
    update_collections,
)
from tallyhouse.landing.loads import (
    ORDER_TIME,
    IfExists,
    IncrementalRun,
    Load,
    Loads,
    load_full_table,
    run_loads,
)
from tallyhouse.operators.shaping import nullify_sentinels
from tallyhouse.sources.exports import Exports
from tallyhouse.sources.registry import MARKETPLACE_COLLECTIONS
from tallyhouse.sources.tables import TableStore

ORDERS = "marketplace.orders"
CUSTOMERS = "marketplace.customers"
DOCUMENTS = "marketplace documents"


def raw_orders(orders: DataFrame) -> DataFrame:
    """Prepare ``orders`` for the raw table by replacing sentinel values with null."""
    return nullify_sentinels(orders, keep=["order_id"])


def load(
    exports: Exports,
    store: TableStore,
    collections: Collection[str],
    if_exists: IfExists,
) -> Loads:
    """Run a full load of the orders and the given ``collections``."""

    def load_orders() -> Load:
        orders = exports.with_all_columns().current("market_orders")
        return load_full_table(
            store, ORDERS, raw_orders(orders), if_exists, dated_by=ORDER_TIME
        )

    steps = {
        ORDERS: load_orders,
        DOCUMENTS: lambda: load_collections(exports, store, collections, if_exists),
    }
    return run_loads(store.spark, steps)


def seed(run: IncrementalRun) -> Loads:
    """Backfill the history needed by the first ``update`` and load the restaurant snapshot."""
    steps = {
        ORDERS: lambda: run.seed_orders(ORDERS, "market_orders", raw_orders),
        DOCUMENTS: lambda: seed_collections(run, MARKETPLACE_COLLECTIONS),
        CUSTOMERS: lambda: _load_customers(run),
    }
    return run_loads(run.store.spark, steps)


def update(run: IncrementalRun) -> Loads:
    """Upsert changed orders and documents. Restaurants are a snapshot, so they are fully reloaded."""
    steps = {
        ORDERS: lambda: run.update_orders(
            ORDERS, "market_orders", "order_id", raw_orders
        ),
        DOCUMENTS: lambda: update_collections(run, MARKETPLACE_COLLECTIONS),
        CUSTOMERS: lambda: _load_customers(run),
    }
    return run_loads(run.store.spark, steps)


def _load_customers(run: IncrementalRun) -> Load:
    customers = run.exports.with_all_columns().read("market_customers")
    return load_full_table(
        run.store, CUSTOMERS, nullify_sentinels(customers, keep=["customer_id"])
    )
