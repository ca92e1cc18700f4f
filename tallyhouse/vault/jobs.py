"""Jobs that write vault tables under ``out_dir`` and return a view of what they wrote."""

from collections.abc import Callable, Collection, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.expressions import identifier, literal, named
from tallyhouse.operators.profiling import profile_columns
from tallyhouse.operators.shaping import listing, union_by_name
from tallyhouse.sources.exports import Exports
from tallyhouse.sources.folders import scratch_folder
from tallyhouse.sources.registry import (
    BUSINESS_VAULT,
    EXPORTED_TABLES,
    LOGS,
    RAW_VAULT,
    SIDE_FEEDS,
    collection_table,
)
from tallyhouse.sources.tables import TableChange, TableStore
from tallyhouse.steps import run_steps, utc_now
from tallyhouse.vault import card
from tallyhouse.vault.business import ENTITIES, Vault
from tallyhouse.vault.entity import AUDIT_COLUMNS, count_parse_failures
from tallyhouse.vault.raw import RawSources, add_audit_columns

# The reference column and event timestamp column of each side feed.
_SIDE_FEED_LINK_COLUMNS = {
    "bills": ("provider", "initiated_at"),
    "pos_terminals": ("terminal_id", "assigned_at"),
    "pos_transactions": ("terminal_id", "transacted_at"),
    "virtual_accounts": ("tracking_ref", "created_at"),
    "virtual_account_transactions": ("account_ref", "transacted_at"),
}

_PARTY_TABLES = {
    "restaurant": ("marketplace.customers", "customer_id"),
    "diner": ("marketplace.users", "user_id"),
    "buyer": ("procurement.customers", "customer_id"),
}


def raw_vault_build(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Load every exported table and collection into the raw vault; return each row's ID and audit columns."""
    store = TableStore(spark, out_dir)
    load_time = utc_now()

    def load_table(table: str, read_source: Callable[[], DataFrame]) -> DataFrame:
        return (
            store.table(RAW_VAULT, table)
            .replace(add_audit_columns(table, read_source(), load_time))
            .read()
        )

    with scratch_folder(spark) as staging_dir:
        sources = RawSources(Exports(spark, data_dir), staging_dir)
        steps = {
            export: partial(load_table, table, partial(sources.read, table))
            for table, export in EXPORTED_TABLES.items()
        }
        documents = sources.documents()
        for name in documents.collections:
            steps[name] = partial(
                load_table, collection_table(name), partial(documents.table, name)
            )
        tables = run_steps(spark, steps)

    audit_dfs = (
        df.select(
            *named(
                source_table=literal(source),
                source_id=f"CAST({identifier(df.columns[0])} AS STRING)",
            ),
            *(
                name
                for name in ("load_seq", "id_hash_key", "record_load_date")
                if name in df.columns
            ),
        )
        for source, df in tables.items()
    )
    return union_by_name(*audit_dfs)


def business_vault_build(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write every business vault table; return a profile with each column's type and value count."""
    changes = _write(Vault.over(spark, data_dir), TableStore(spark, out_dir), ENTITIES)
    return union_by_name(
        *(profile_columns(table, change.read()) for table, change in changes.items())
    )


def vault_card_transactions(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write the card payments with payer, card, source and order details; log parse failure counts."""
    store = TableStore(spark, out_dir)
    table = "card.transactions"
    payments_df = _write(Vault.over(spark, data_dir), store, [table])[table].read()
    store.table(LOGS, f"{table}.unreadable").replace(count_parse_failures(payments_df))
    return payments_df.select(
        "txn_id", "txn_status", "txn_ref", *card.TRANSACTIONS.derived
    )


def vault_bank_recipients(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write the saved transfer recipients, with their bank account details flattened into columns."""
    (change,) = _write(
        Vault.over(spark, data_dir), TableStore(spark, out_dir), ["bank.recipients"]
    ).values()
    return change.read().drop("bank_account", *AUDIT_COLUMNS)


def vault_bank_side_feeds(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    side_feeds: Collection[str] = SIDE_FEEDS,
) -> DataFrame:
    """Write a typed table for each selected bank side feed; return the union of their records."""
    feed_by_table = {f"bank.{feed}": feed for feed in side_feeds}
    feed_dfs = []
    for table, change in _write(
        Vault.over(spark, data_dir), TableStore(spark, out_dir), feed_by_table
    ).items():
        link_column, time_column = _SIDE_FEED_LINK_COLUMNS[feed_by_table[table]]
        common_columns = named(
            feed=literal(feed_by_table[table]),
            link_ref=link_column,
            event_at=time_column,
        )
        feed_dfs.append(change.read().select("*", *common_columns))
    schema = """feed string, record_id string, link_ref string, event_at timestamp_ntz,
        status string, currency string, narration string, amount decimal(18,2)"""
    return listing(spark, schema, feed_dfs)


def vault_parties(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write the restaurant, diner and buyer tables without credentials; return their union."""
    tables = [table for table, _ in _PARTY_TABLES.values()]
    changes = _write(Vault.over(spark, data_dir), TableStore(spark, out_dir), tables)
    party_dfs = [
        changes[table]
        .read()
        .select("*", *named(party_type=literal(party_type), party_id=id_column))
        for party_type, (table, id_column) in _PARTY_TABLES.items()
    ]
    schema = """party_type string, party_id string, business_name string, first_name string,
        last_name string, email string, phone_number string, is_active boolean, is_verified boolean,
        can_buy_on_credit boolean, credit_account decimal(18,2), created_at timestamp_ntz"""
    return listing(spark, schema, party_dfs)


def _write(
    vault: Vault, store: TableStore, tables: Iterable[str]
) -> dict[str, TableChange]:
    def write_table(table: str) -> TableChange:
        return store.table(BUSINESS_VAULT, table).replace(vault.as_stored(table))

    return run_steps(
        store.spark, {table: partial(write_table, table) for table in tables}
    )
