"""Jobs that incrementally refresh one table in ``out_dir`` and return it with upserted rows flagged ``refreshed``.

A missing table is first built from the rows fetched before ``cutover``, or from the
full source if ``cutover`` is None.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.defaults import CUTOVER, TODAY
from tallyhouse.functions.expressions import named
from tallyhouse.gold.marketplace import platform_fees
from tallyhouse.refresh.single import SingleTableRefresh
from tallyhouse.sources.exports import Exports
from tallyhouse.sources.registry import LOGS
from tallyhouse.sources.tables import TableStore
from tallyhouse.steps import run_steps
from tallyhouse.vault import bank
from tallyhouse.vault.business import Vault
from tallyhouse.vault.entity import count_parse_failures


def refresh_marketplace_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    cutover: datetime | None = CUTOVER,
) -> DataFrame:
    """Refresh the vault's marketplace orders, upserting those updated after the table's watermark."""
    refresher = SingleTableRefresh(
        Exports(spark, data_dir), TableStore(spark, out_dir), cutover
    )
    orders_df = refresher.vault_table("marketplace.orders")
    return orders_df.select(
        "order_id",
        "customer_id",
        "order_status",
        "payment_status",
        "total_price",
        "created_at",
        "updated_at",
        "refreshed",
    )


def refresh_procurement_lines(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    cutover: datetime | None = CUTOVER,
) -> DataFrame:
    """Refresh the vault's procurement lines and receipts, replacing all rows of each changed order."""
    refresher = SingleTableRefresh(
        Exports(spark, data_dir), TableStore(spark, out_dir), cutover
    )
    steps = {
        "lines": lambda: refresher.vault_table("procurement.lines"),
        "receipts": lambda: refresher.vault_table("procurement.receipts"),
    }
    lines_df = run_steps(spark, steps)["lines"]
    return lines_df.select(
        "order_id",
        "line_no",
        "customer_id",
        "product_id",
        "quantity",
        "payment_status",
        "total_price",
        "updated_date",
        "refreshed",
    )


def refresh_bank_transactions(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    cutover: datetime | None = CUTOVER,
) -> DataFrame:
    """Refresh the vault's bank transactions using initiation time as the watermark, and log parse failure counts."""
    refresher = SingleTableRefresh(
        Exports(spark, data_dir), TableStore(spark, out_dir), cutover
    )
    transactions_df = refresher.vault_table("bank.transactions")
    refresher.store.table(LOGS, "bank.transactions.unreadable").replace(
        count_parse_failures(transactions_df)
    )
    return transactions_df.select(
        "txn_id",
        "account_id",
        "txn_type",
        "txn_status",
        *bank.TRANSACTIONS.derived,
        "refreshed",
    )


def refresh_order_line_items(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    cutover: datetime | None = CUTOVER,
    today: date = TODAY,
) -> DataFrame:
    """Upsert the line item report by order reference and product. Products removed from an order are not deleted."""
    refresher = SingleTableRefresh(
        Exports(spark, data_dir), TableStore(spark, out_dir), cutover
    )
    lines_df = refresher.gold_table("order_line_items_report", today)
    return lines_df.select(
        "order_id",
        "refreshed",
        "line_no",
        "order_ref",
        "product_id",
        "quantity",
        "price",
        "order_status",
        "updated_at",
    )


def refresh_platform_fee(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    cutover: datetime | None = CUTOVER,
) -> DataFrame:
    """Refresh daily fees and wallet balances, recomputing every affected total in full.

    ``changed_amount`` is the sum of only the changed ledger entries for each day.
    """
    refresher = SingleTableRefresh(
        Exports(spark, data_dir), TableStore(spark, out_dir), cutover
    )

    def build_daily_fees(vault: Vault, is_changed: str) -> DataFrame:
        changed_amount = f"sum(amount) FILTER (WHERE {is_changed})"
        return platform_fees(
            vault["marketplace.revenueledgers"], changed_amount=changed_amount
        )

    steps = {
        "fees": lambda: refresher.gold_table(
            "fact_platform_fee", view=build_daily_fees
        ),
        "wallets": lambda: refresher.gold_table("fact_wallet_balances"),
    }
    fees_df = run_steps(spark, steps)["fees"]
    return fees_df.select(
        "fee_date",
        "amount",
        "refreshed",
        *named(changed_amount="IF(refreshed, changed_amount, NULL)"),
    )
