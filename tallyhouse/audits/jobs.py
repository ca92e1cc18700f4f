"""Audit jobs that run on the exports in ``data_dir``."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.audits import freshness, links, reconciliation
from tallyhouse.defaults import CUTOVER
from tallyhouse.sources.exports import Exports
from tallyhouse.vault.business import Vault


def refresh_drift_audit(
    spark: SparkSession, data_dir: str, *, cutover: datetime = CUTOVER
) -> DataFrame:
    """List the rows that an incremental refresh misses or leaves stale compared with a full rebuild."""
    return freshness.find_refresh_drift(Exports(spark, data_dir), cutover)


def lookback_miss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that each source's lookback window would have missed, by month."""
    return freshness.count_lookback_misses(Exports(spark, data_dir))


def card_order_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile marketplace orders with card payments, flagging unmatched records and amount mismatches."""
    vault = Vault.over(spark, data_dir)
    orders_df = vault["marketplace.orders"]
    payments_df = vault["card.transactions"]
    return reconciliation.reconcile_orders_with_payments(orders_df, payments_df)


def platform_fee_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose service charge does not match the revenue ledger."""
    vault = Vault.over(spark, data_dir)
    orders_df = vault["marketplace.orders"]
    ledger_df = vault["marketplace.revenueledgers"]
    return reconciliation.reconcile_charges_with_ledger(orders_df, ledger_df)


def broken_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned rows that reference a missing restaurant, branch, diner, buyer, order, category or account."""
    return links.check_referential_integrity(Vault.over(spark, data_dir))
