"""The raw vault: every source with all of its columns."""

from collections.abc import Callable
from datetime import datetime
from functools import cache
from threading import Lock
from typing import TypeVar

from pyspark.sql import DataFrame

from tallyhouse.functions.expressions import identifier, literal, named
from tallyhouse.operators.shaping import create_small_df
from tallyhouse.sources.api_pages import read_pages
from tallyhouse.sources.documents import ID_FIELD, StagedDocuments, read_documents
from tallyhouse.sources.exports import Exports
from tallyhouse.sources.folders import materialise
from tallyhouse.sources.procurement import nest_receipt_lines, order_lines
from tallyhouse.sources.registry import (
    COLLECTION_TABLES,
    EXPORTED_TABLES,
    FEED_TABLES,
    ORDER_LINES,
    PROCUREMENT,
    RAW,
    get_source_system,
)
from tallyhouse.sources.schemas import SCHEMAS
from tallyhouse.sources.staged_pages import StagedPages, explode_page_entries
from tallyhouse.sources.tables import TableStore

T = TypeVar("T")

SOURCE_TABLES = (*EXPORTED_TABLES, ORDER_LINES, *COLLECTION_TABLES, *FEED_TABLES)


def add_audit_columns(table: str, df: DataFrame, load_time: datetime) -> DataFrame:
    """Add an MD5 hash key of the ID (the first column) and the load time. Procurement tables are skipped."""
    if get_source_system(table) == PROCUREMENT:
        return df
    hash_key = f"md5(CAST({identifier(df.columns[0])} AS STRING))"
    return df.select(
        "*", *named(id_hash_key=hash_key, record_load_date=literal(load_time))
    )


def landed_source(store: TableStore, table: str) -> DataFrame:
    """Read a landed source table from ``store``, or return an empty DataFrame if it was never loaded."""
    if table == ORDER_LINES:
        # The landed line table retains lines deleted from their order and may contain placeholder timestamps.
        return order_lines(landed_source(store, "procurement.receipts"))
    raw_table = store.table(RAW, table)
    if not raw_table.exists():
        return create_small_df(store.spark, [], _get_declared_schema(table))
    return (
        nest_receipt_lines(raw_table.read())
        if table == "procurement.receipts"
        else raw_table.read()
    )


class RawSources:
    """Reads the current rows of each source from the exports, by logical table name.

    Documents and API pages are parsed once and staged in ``staging_dir`` for reuse across their tables.
    """

    def __init__(self, exports: Exports, staging_dir: str):
        self._exports = exports
        feeds = [feed.name for feed in FEED_TABLES.values()]
        self.documents = _memoize(
            lambda: StagedDocuments(read_documents(exports), staging_dir)
        )
        self._pages = _memoize(
            lambda: StagedPages(
                materialise(
                    explode_page_entries(read_pages(exports, "bank", feeds)),
                    staging_dir,
                )
            )
        )

    def read(self, table: str) -> DataFrame:
        if table == ORDER_LINES:
            return order_lines(self.read("procurement.receipts"))
        if table in COLLECTION_TABLES:
            return self.documents().table(COLLECTION_TABLES[table])
        if table in FEED_TABLES:
            return self._pages().table(FEED_TABLES[table])
        return self._exports.with_all_columns().current(
            EXPORTED_TABLES[table], whole_rows=True
        )


def _get_declared_schema(table: str) -> str:
    """Return a source's static schema as DDL. Documents and API records guarantee only an ID column."""
    if table in EXPORTED_TABLES:
        return SCHEMAS[EXPORTED_TABLES[table]]
    id_field = FEED_TABLES[table].id_field if table in FEED_TABLES else ID_FIELD
    return f"{identifier(id_field.column)} {id_field.type}"


def _memoize(func: Callable[[], T]) -> Callable[[], T]:
    """Wrap ``func`` in a thread-safe cache: the first caller computes the result while the others block."""
    lock, cached_func = Lock(), cache(func)

    def wrapper() -> T:
        with lock:
            return cached_func()

    return wrapper
