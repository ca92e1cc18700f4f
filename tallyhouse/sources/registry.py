"""Registry of logical table names (``<system>.<entity>``) and their source exports.

A table has the same name in the raw, raw vault and business vault layers.
"""

from tallyhouse.sources.api_pages import get_feed

MARKETPLACE = "marketplace"
PROCUREMENT = "procurement"
SERVICE_LINES = (MARKETPLACE, PROCUREMENT)

# Storage layers.
STAGING = "staging"
RAW = "raw"
RAW_VAULT = "raw_vault"
BUSINESS_VAULT = "business_vault"
GOLD = "gold"
REPORTS = "reports"
LIVE = "live"
MODELS = "models"
LOGS = "logs"

EXPORTED_TABLES = {
    "marketplace.orders": "market_orders",
    "marketplace.customers": "market_customers",
    "procurement.receipts": "procure_orders",
    "procurement.timelines": "procure_timelines",
    "procurement.customers": "procure_customers",
    "procurement.products": "procure_products",
    "bank.transactions": "bank_transactions",
    "bank.accounts": "bank_accounts",
    "card.transactions": "card_transactions",
}

# Receipts exploded to one row per line item.
ORDER_LINES = "procurement.lines"

MARKETPLACE_COLLECTIONS = (
    "branches",
    "menucategories",
    "products",
    "users",
    "subscriptions",
    "discounts",
    "wallets",
    "revenueledgers",
)
PROCUREMENT_COLLECTIONS = ("categories",)

# Optional bank feeds. They are not available for every account and can be disabled.
SIDE_FEEDS = (
    "bills",
    "pos_terminals",
    "pos_transactions",
    "virtual_accounts",
    "virtual_account_transactions",
)


def get_source_system(table_name: str) -> str:
    """Return the source system of a logical table."""
    return table_name.partition(".")[0]


def collection_table(collection: str) -> str:
    """Return the logical table name for a document collection, even if no model reads it yet."""
    if collection in PROCUREMENT_COLLECTIONS:
        return f"{PROCUREMENT}.{collection}"
    table_name = f"{MARKETPLACE}.{collection}"
    return f"{table_name}.documents" if table_name in EXPORTED_TABLES else table_name


COLLECTION_TABLES = {
    collection_table(name): name
    for name in (*MARKETPLACE_COLLECTIONS, *PROCUREMENT_COLLECTIONS)
}

FEED_TABLES = {
    f"bank.{name}": get_feed("bank", name) for name in ("recipients", *SIDE_FEEDS)
}
