"""Entity registry, refresh rules and views for the business vault."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.narrations.rules import RuleSet
from tallyhouse.sources.api_pages import read_latest_records
from tallyhouse.sources.documents import get_latest_documents, read_documents
from tallyhouse.sources.exports import Exports
from tallyhouse.sources.incremental import IncrementalSpec
from tallyhouse.sources.procurement import order_lines
from tallyhouse.sources.registry import (
    COLLECTION_TABLES,
    EXPORTED_TABLES,
    FEED_TABLES,
    ORDER_LINES,
)
from tallyhouse.steps import utc_now
from tallyhouse.vault import bank, card, marketplace, procurement
from tallyhouse.vault.raw import add_audit_columns

ENTITIES = {
    "marketplace.orders": marketplace.ORDERS,
    "marketplace.customers": marketplace.RESTAURANTS,
    "marketplace.branches": marketplace.BRANCHES,
    "marketplace.menucategories": marketplace.MENU_CATEGORIES,
    "marketplace.products": marketplace.DISHES,
    "marketplace.users": marketplace.DINERS,
    "marketplace.discounts": marketplace.DISCOUNTS,
    "marketplace.wallets": marketplace.WALLETS,
    "marketplace.revenueledgers": marketplace.LEDGER_ENTRIES,
    "procurement.receipts": procurement.RECEIPTS,
    "procurement.lines": procurement.LINES,
    "procurement.timelines": procurement.TIMELINES,
    "procurement.customers": procurement.BUYERS,
    "procurement.products": procurement.PRODUCTS,
    "procurement.categories": procurement.CATEGORIES,
    "bank.transactions": bank.TRANSACTIONS,
    "bank.accounts": bank.ACCOUNTS,
    "bank.recipients": bank.RECIPIENTS,
    "bank.bills": bank.BILLS,
    "bank.pos_terminals": bank.POS_TERMINALS,
    "bank.pos_transactions": bank.POS_TRANSACTIONS,
    "bank.virtual_accounts": bank.VIRTUAL_ACCOUNTS,
    "bank.virtual_account_transactions": bank.VIRTUAL_ACCOUNT_TRANSACTIONS,
    "card.transactions": card.TRANSACTIONS,
}

# Tables that are refreshed incrementally. Each loads only rows newer than its high-water mark.
REFRESH_RULES = {
    "marketplace.orders": IncrementalSpec(["order_id"]),
    "procurement.receipts": IncrementalSpec(["order_id"], "updated_date"),
    "procurement.lines": IncrementalSpec(["order_id"], "updated_date"),
    "bank.transactions": IncrementalSpec(["txn_id"], "initiated_at"),
}


class Vault:
    """Business vault views defined directly over the exports.

    Nothing is materialised, so a single fact or report reads only the columns and JSON keys it uses.
    """

    def __init__(self, exports: Exports):
        self.exports = exports
        self._load_time = utc_now()

    @classmethod
    def over(cls, spark: SparkSession, data_dir: str) -> "Vault":
        """Create a vault over all exports in ``data_dir``."""
        return cls(Exports(spark, data_dir))

    def __getitem__(self, table: str) -> DataFrame:
        return ENTITIES[table].build(self._raw(table))

    @cached_property
    def categorised_transactions(self) -> DataFrame:
        """Bank transactions with a ``category`` column."""
        return RuleSet.read(self.exports).categorise(self["bank.transactions"])

    def as_stored(self, table: str) -> DataFrame:
        """Return a table with its full warehouse schema, including audit columns and categories."""
        df = (
            self.categorised_transactions
            if table == "bank.transactions"
            else self[table]
        )
        return add_audit_columns(table, df, self._load_time)

    def _raw(self, table: str) -> DataFrame:
        fields = ENTITIES[table].fields
        if table in COLLECTION_TABLES:
            return get_latest_documents(
                read_documents(self.exports, [COLLECTION_TABLES[table]]), fields
            )
        if table in FEED_TABLES:
            return read_latest_records(self.exports, FEED_TABLES[table], fields)
        if table == ORDER_LINES:
            return order_lines(self._raw("procurement.receipts"))
        return self.exports.current(EXPORTED_TABLES[table])
