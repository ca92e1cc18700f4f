"""Finance facts for a single report, read from the warehouse or computed from the exports.

In both cases, sales and bank transactions are pruned to ``span``, the date range the report needs. Rows outside
that range may remain, so reports must still apply their own date filter. The cash position is never pruned.
"""

from dataclasses import dataclass
from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.expressions import named
from tallyhouse.gold import cash, sales
from tallyhouse.narrations.rules import RuleSet
from tallyhouse.operators.ranking import filter_latest_per_key
from tallyhouse.operators.shaping import union_by_name
from tallyhouse.reports.periods import Period
from tallyhouse.sources.registry import (
    BUSINESS_VAULT,
    GOLD,
    MARKETPLACE,
    PROCUREMENT,
    SERVICE_LINES,
)
from tallyhouse.sources.tables import TableStore
from tallyhouse.vault import bank, marketplace, procurement
from tallyhouse.vault.business import Vault

# Procurement order columns required by reports that use both sales and receivables.
_SALES_AND_INVOICE_COLUMNS = (
    "customer_id",
    "order_status",
    "payment_method",
    "payment_status",
    "created_at",
    "delivered_date",
    "total_price",
    "delivery_fee",
    "service_charge",
    "cost_of_goods",
)


@dataclass(frozen=True)
class StoredFacts:
    """Facts read from gold tables, pruned to the months in ``span``. Invoice aging is as of the last build."""

    store: TableStore
    vault: Vault
    span: Period | None

    def revenue(self, *, with_names: bool = False) -> DataFrame:
        return self._within_span("fact_revenue")

    def profitability(self, *service_lines: str, with_names: bool = False) -> DataFrame:
        return self._within_span("fact_profitability")

    def receivables(self) -> DataFrame:
        return self.store.table(GOLD, "fact_ar_aging").read()

    def expenses(self, *, with_categories: bool = True) -> DataFrame:
        return self._within_span("fact_expenses")

    def cash_flow(self, *, with_categories: bool = True) -> DataFrame:
        return self._within_span("fact_cash_flow")

    def cash_position(self) -> DataFrame:
        return self.store.table(GOLD, "fact_cash_position").read()

    def accounts(self) -> DataFrame:
        return read_stored_accounts(self.store, self.vault)

    def _within_span(self, table_name: str) -> DataFrame:
        return self.store.table(GOLD, table_name).read_months(
            self.span.start, self.span.end
        )


@dataclass(frozen=True)
class LiveFacts:
    """Facts as views over the exports. Service lines, customer names and categories are computed on demand.

    Source rows outside ``span`` are shuffled with only their key, so they still supersede older versions
    inside it during deduplication.
    """

    vault: Vault
    span: Period | None
    aged_at: date | None

    def revenue(self, *, with_names: bool = False) -> DataFrame:
        return sales.revenue(self._earned(SERVICE_LINES, with_names))

    def profitability(self, *service_lines: str, with_names: bool = False) -> DataFrame:
        return sales.profitability(
            self._earned(service_lines or SERVICE_LINES, with_names)
        )

    def receivables(self) -> DataFrame:
        return sales.receivables(self._receipts, self.aged_at)

    def expenses(self, *, with_categories: bool = True) -> DataFrame:
        return cash.expenses(self._transactions(with_categories))

    def cash_flow(self, *, with_categories: bool = True) -> DataFrame:
        return cash.cash_flow(self._transactions(with_categories))

    def cash_position(self) -> DataFrame:
        return cash.cash_position(self.vault["bank.transactions"])

    def accounts(self) -> DataFrame:
        return self.vault["bank.accounts"]

    def _earned(self, service_lines: tuple[str, ...], with_names: bool) -> DataFrame:
        order_dfs = []
        if MARKETPLACE in service_lines:
            raw_df = self.vault.exports.read("market_orders")
            orders = marketplace.ORDERS.build(
                filter_latest_per_key(raw_df, ["order_id"], self._in_span("created_at"))
            )
            customers = self.vault["marketplace.customers"] if with_names else None
            order_dfs.append(sales.marketplace_revenue_orders(orders, customers))
        if PROCUREMENT in service_lines:
            order_dfs.append(sales.procurement_revenue_orders(self._receipts))
        return union_by_name(*order_dfs)

    @cached_property
    def _receipts(self) -> DataFrame:
        """Procurement orders for both sales and receivables, deduplicated in a single shuffle."""
        predicates = [self._in_span("created_at")] if self.span else []
        predicates += [sales.IS_ON_CREDIT] if self.aged_at else []
        typed_df = procurement.RECEIPTS.build(
            self.vault.exports.read("procure_orders"), keep=["load_seq"]
        )
        payload_cols = _SALES_AND_INVOICE_COLUMNS if self.span and self.aged_at else ()
        return filter_latest_per_key(
            typed_df, ["order_id"], " OR ".join(predicates), carry=payload_cols
        )

    def _transactions(self, with_categories: bool) -> DataFrame:
        raw_df = self.vault.exports.read("bank_transactions")
        typed_df = bank.TRANSACTIONS.build(
            filter_latest_per_key(raw_df, ["txn_id"], self._in_span("completed_at"))
        )
        if with_categories:
            return RuleSet.read(self.vault.exports).categorise(typed_df)
        return typed_df.select("*", *named(category="CAST(NULL AS STRING)"))

    def _in_span(self, timestamp_col: str) -> str:
        """Return a pushdown predicate for ``span``, valid for timestamps and date-prefixed timestamp strings."""
        return f"({timestamp_col} >= '{self.span.start}' AND {timestamp_col} < '{self.span.end + timedelta(days=1)}')"


def load_facts(
    spark: SparkSession,
    data_dir: str,
    gold_dir: str | None,
    span: Period | None = None,
    aged_at: date | None = None,
) -> StoredFacts | LiveFacts:
    """Load facts for sales and bank transactions in ``span`` and for invoices open as of ``aged_at``."""
    vault = Vault.over(spark, data_dir)
    return (
        StoredFacts(TableStore(spark, gold_dir), vault, span)
        if gold_dir
        else LiveFacts(vault, span, aged_at)
    )


def read_stored_accounts(store: TableStore, vault: Vault) -> DataFrame:
    """Read bank balances from the warehouse, falling back to the export if the vault table was not built."""
    table = store.table(BUSINESS_VAULT, "bank.accounts")
    return table.read() if table.exists() else vault["bank.accounts"]
