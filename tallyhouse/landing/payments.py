"""Incremental loads for the bank and the two payment gateways."""

from pyspark.sql import DataFrame

from tallyhouse.landing.feeds import update_feeds
from tallyhouse.landing.loads import IncrementalRun, Loads, run_logged
from tallyhouse.narrations.rules import RuleSet
from tallyhouse.sources.api_pages import (
    BANK_TRANSACTIONS,
    CARD_TRANSACTIONS,
    WALLET_TRANSACTIONS,
    Feed,
    get_feed,
    read_pages,
)
from tallyhouse.sources.exports import Exports
from tallyhouse.sources.registry import RAW

# Recipients, bills and terminal payments are only ingested by the full load.
ROUTINE_BANK_FEEDS = (
    "accounts",
    "transactions",
    "virtual_accounts",
    "virtual_account_transactions",
    "pos_terminals",
)


def update_bank(run: IncrementalRun) -> Loads:
    """Upsert the bank's routine feeds, categorising transactions before they are written."""

    def categorise(feed: Feed, df: DataFrame) -> DataFrame:
        return (
            RuleSet.read(run.exports).categorise(df)
            if feed == BANK_TRANSACTIONS
            else df
        )

    feeds = [get_feed("bank", name) for name in ROUTINE_BANK_FEEDS]
    pages = read_pages(run.exports, "bank", ROUTINE_BANK_FEEDS)
    return update_feeds(run, pages, feeds, categorise)


def update_card_gateway(run: IncrementalRun) -> Loads:
    """Upsert the card gateway's payments."""
    pages = read_pages(run.exports, "card", [CARD_TRANSACTIONS.name])
    return update_feeds(run, pages, [CARD_TRANSACTIONS])


def seed_wallet_gateway(run: IncrementalRun) -> Loads:
    """Backfill the wallet table with an initial run over the historical pages, unless it already exists."""
    if run.store.table(RAW, WALLET_TRANSACTIONS.table).exists():
        return {}
    return _land_wallet_pages(run, run.history)


def update_wallet_gateway(run: IncrementalRun) -> Loads:
    """Upsert the wallet gateway's transactions. The backfill is logged as a separate run."""
    run_logged(run.store, "wallet", lambda: seed_wallet_gateway(run))
    return _land_wallet_pages(run, run.news)


def _land_wallet_pages(run: IncrementalRun, exports: Exports) -> Loads:
    pages = read_pages(exports, "wallet", [WALLET_TRANSACTIONS.name])
    return update_feeds(run, pages, [WALLET_TRANSACTIONS], cutover=run.cutover)
