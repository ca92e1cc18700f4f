"""Backfill rule-based categories into the raw bank transactions table."""

from pyspark.sql import DataFrame

from tallyhouse.functions.expressions import unique_column_name
from tallyhouse.landing.feeds import to_backfill_rows, partition_time
from tallyhouse.narrations.review import compute_category_shares
from tallyhouse.narrations.rules import RuleSet
from tallyhouse.operators.joins import is_large
from tallyhouse.sources.api_pages import BANK_TRANSACTIONS
from tallyhouse.sources.exports import Exports
from tallyhouse.sources.registry import RAW, REPORTS
from tallyhouse.sources.tables import TableChange, TableStore, Table


def backfill_categories(exports: Exports, store: TableStore) -> DataFrame:
    """Recategorise all raw transactions, write the category breakdown, and return the transactions.

    If the raw table does not exist, the transactions are read from their export.
    """
    table = store.table(RAW, BANK_TRANSACTIONS.table)
    rules = RuleSet.read(exports)
    if table.exists():
        change = _recategorise(table, rules)
    else:
        history_df = to_backfill_rows(exports.current("bank_transactions"))
        change = table.replace(
            rules.categorise(history_df),
            dated_by=partition_time(BANK_TRANSACTIONS, history_df),
        )
    store.table(REPORTS, "category_breakdown").replace(
        compute_category_shares(change.read())
    )
    return change.read()


def _recategorise(table: Table, rules: RuleSet) -> TableChange:
    """Reapply the rules, rewriting only changed months if the table is partitioned and already categorised."""
    stored_df = table.read()
    dated_by = table.version().dated_by
    if not dated_by or "category" not in stored_df.columns:
        return table.replace(
            rules.categorise(stored_df),
            dated_by=dated_by,
            rebalance=not is_large(stored_df),
        )
    previous_col = unique_column_name("previous", stored_df)
    categorised_df = rules.categorise(
        stored_df.withColumnRenamed("category", previous_col)
    )
    changed_df = categorised_df.filter(
        f"category IS DISTINCT FROM {previous_col}"
    ).drop(previous_col)
    return table.upsert(changed_df, [BANK_TRANSACTIONS.id_field.column])
