"""Read the API response log and extract records from its pages."""

from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from tallyhouse.functions.expressions import label_by_value, literal, named, is_in
from tallyhouse.functions.json_text import (
    is_object,
    get_field,
    parse_json,
    quote_numbers,
    restore_numbers,
)
from tallyhouse.functions.parsing import BIGINT, MONEY, TEXT, TIME
from tallyhouse.operators.projection import Field
from tallyhouse.operators.ranking import latest_per_key
from tallyhouse.operators.shaping import evaluate_once
from tallyhouse.sources.exports import Exports
from tallyhouse.sources.records import declared_columns

# Deduplication order: the latest page takes precedence, then the last position within the page.
RECORD_ORDER = ("load_seq", "page_position")

# When ``data`` is an object, records are nested under the feed name or one of these keys.
LIST_KEYS = {
    "virtualAccounts": ("virtual_accounts",),
    "terminals": ("pos_terminals",),
    "transactions": ("virtual_account_transactions", "pos_transactions"),
}


@dataclass(frozen=True)
class Feed:
    """A provider's API endpoint.

    ``fields`` lists the JSON keys with an explicit column name or type, ID first. Other keys are
    loaded as strings under their original names. ``time_key`` is the timestamp key for incremental loads.
    """

    provider: str
    name: str
    fields: tuple[Field, ...] = (Field("id", "id", is_id=True),)
    time_key: str | None = None

    @property
    def table(self) -> str:
        return f"{self.provider}.{self.name}"

    @property
    def id_field(self) -> Field:
        return self.fields[0]

    def untyped(self) -> "Feed":
        """Return a copy of this feed with every field typed as a string."""
        return replace(
            self, fields=tuple(field._replace(type=TEXT) for field in self.fields)
        )


WALLET_ID = Field("transactionId", "transactionId", is_id=True)

# The next three feeds extend exported tables, so they use the same columns.
BANK_TRANSACTIONS = Feed(
    "bank",
    "transactions",
    (
        Field("txn_id", "id", is_id=True),
        Field("account_id", "accountId"),
        Field("txn_type", "type"),
        Field("txn_status", "status"),
        Field("amount", "amount"),
        Field("fee", "fee"),
        Field("narration", "narration"),
        Field("txn_ref", "transactionReference"),
        Field("initiated_at", "initiatedAt"),
        Field("completed_at", "completedAt"),
    ),
    time_key="initiatedAt",
)
BANK_ACCOUNTS = Feed(
    "bank",
    "accounts",
    (
        Field("account_id", "id", is_id=True),
        Field("account_name", "name"),
        Field("currency", "currency"),
        Field("account_type", "type"),
        Field("account_status", "status"),
        Field("available_balance", "availableBalance", MONEY),
        Field("current_balance", "currentBalance", MONEY),
        Field("bank_account", "bankAccount"),
        Field("created_at", "createdAt", TIME),
    ),
)
CARD_TRANSACTIONS = Feed(
    "card",
    "transactions",
    (
        Field("txn_id", "id", BIGINT, is_id=True),
        Field("txn_status", "status"),
        Field("txn_ref", "reference"),
        Field("amount", "amount", BIGINT),
        Field("fees", "fees", BIGINT),
        Field("requested_amount", "requested_amount", BIGINT),
        Field("currency", "currency"),
        Field("channel", "channel"),
        Field("gateway_response", "gateway_response"),
        Field("ip_address", "ip_address"),
        Field("customer_json", "customer"),
        Field("authorization_json", "authorization"),
        Field("source_json", "source"),
        Field("metadata_json", "metadata"),
        Field("paid_at", "paid_at"),
        Field("created_at", "created_at"),
    ),
    time_key="created_at",
)
VIRTUAL_ACCOUNT_TRANSACTIONS = Feed(
    "bank", "virtual_account_transactions", time_key="datetime"
)
WALLET_TRANSACTIONS = Feed(
    "wallet", "transactions", (WALLET_ID,), time_key="transactionDate"
)

_DECLARED_FEEDS = {
    (feed.provider, feed.name): feed
    for feed in (
        BANK_TRANSACTIONS,
        BANK_ACCOUNTS,
        VIRTUAL_ACCOUNT_TRANSACTIONS,
        CARD_TRANSACTIONS,
        WALLET_TRANSACTIONS,
    )
}


def get_feed(provider: str, name: str) -> Feed:
    """Look up a declared feed, falling back to one that loads every key as a string."""
    default_feed = (
        Feed(provider, name, (WALLET_ID,))
        if provider == "wallet"
        else Feed(provider, name)
    )
    return _DECLARED_FEEDS.get((provider, name), default_feed)


def read_pages(
    exports: Exports, provider: str, feeds: Iterable[str] | None = None
) -> DataFrame:
    """Read a provider's response pages, optionally filtered to ``feeds``."""
    pages = exports.read("api_pages").filter(f"provider = {literal(provider)}")
    return pages if feeds is None else pages.filter(is_in("feed", feeds))


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add a ``records`` array of parsed objects and a nullable ``failure`` reason to each page.

    A page is valid if its HTTP status is 200 and its payload is a valid JSON object. Strings extracted
    from a record must be passed through ``restore_numbers``.
    """
    # Bank amounts are loaded as strings and must keep the formatting used on bank statements.
    payload = (
        f"IF(provider = 'bank', {quote_numbers('payload', ('amount', 'fee'))}, payload)"
    )
    body = parse_json(
        f"IF(http_status = 200, {payload}, NULL)", "struct<data: variant>"
    )
    list_key = f"coalesce({label_by_value('feed', LIST_KEYS)}, feed)"
    items = f"""coalesce(
        try_variant_get(body.data, '$', 'array<variant>'),
        try_variant_get(body.data, '$', 'map<string, array<variant>>')[{list_key}]
    )"""
    failure_reason = """CASE
        WHEN http_status IS NULL THEN 'no response'
        WHEN http_status != 200 THEN concat('status ', http_status)
        WHEN body IS NULL THEN 'invalid payload'
    END"""
    parsed = evaluate_once(
        evaluate_once(pages, body=body),
        records=f"filter({items}, item -> {is_object('item')})",
        failure=failure_reason,
    )
    return parsed.drop("body")


def record_id(record: str) -> str:
    """Return a SQL expression for a parsed record's ID as a string. Requires the ``provider`` column."""
    return f"IF(provider = 'wallet', {get_field(record, WALLET_ID.key)}, {get_field(record, 'id')})"


def read_latest_records(
    exports: Exports, feed: Feed, fields: Iterable[Field]
) -> DataFrame:
    """Read the latest record per ID in a feed, with the raw source columns for ``fields``."""
    parsed = parse_pages(read_pages(exports, feed.provider, [feed.name]))
    projected = parsed.selectExpr(
        "load_seq", "posexplode(records) AS (page_position, record)"
    ).select(
        *RECORD_ORDER,
        *named(record_id=get_field("record", feed.id_field.key)),
        *declared_columns(fields, restore_numbers),
    )
    return latest_per_key(
        projected.filter("record_id IS NOT NULL"), ["record_id"], RECORD_ORDER
    )
