"""Gold table definitions: the input tables and refresh strategy for each model."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from tallyhouse.gold import cash, dimensions, marketplace, procurement, sales
from tallyhouse.sources.incremental import IncrementalSpec

ORDERS = "marketplace.orders"
RESTAURANTS = "marketplace.customers"
BRANCHES = "marketplace.branches"
RECEIPTS = "procurement.receipts"
BUYERS = "procurement.customers"
TRANSACTIONS = "bank.transactions"


@dataclass(frozen=True)
class GoldModel:
    """A gold table definition. ``build`` takes the business vault or gold tables listed in ``reads``.

    A table without an ``incremental`` spec is fully rebuilt on every refresh. ``bookkeeping`` lists
    internal columns that are stored for incremental loads or reports but excluded from the published
    table. ``reported_by`` is the date column that reports use to filter by period.
    """

    build: Callable[..., DataFrame]
    reads: Sequence[str]
    incremental: IncrementalSpec | None = None
    bookkeeping: Sequence[str] = ()
    needs_categories: bool = False
    reported_by: str | None = None

    @property
    def dated_by(self) -> str | None:
        """The date column used to partition the table by month, or ``None`` if unpartitioned."""
        return self.incremental.dated_by if self.incremental else self.reported_by


def gold_models(today: date) -> dict[str, GoldModel]:
    """Return the gold models as of ``today``, keyed by table name."""
    return {
        "dim_customers_unified": GoldModel(
            dimensions.unified_customers, [RESTAURANTS, BUYERS]
        ),
        "dim_marketplace_customers": GoldModel(
            dimensions.marketplace_customers,
            [RESTAURANTS],
            IncrementalSpec(["customer_id"]),
        ),
        "dim_procurement_customers": GoldModel(
            dimensions.procurement_customers, [BUYERS]
        ),
        "dim_procurement_products": GoldModel(
            dimensions.procurement_products,
            ["procurement.products", "procurement.categories"],
        ),
        "dim_marketplace_products": GoldModel(
            dimensions.marketplace_products,
            ["marketplace.products"],
            IncrementalSpec(["product_id"]),
        ),
        "dim_branches": GoldModel(
            dimensions.branches, [BRANCHES], IncrementalSpec(["branch_id"])
        ),
        "dim_discounts": GoldModel(
            dimensions.discounts,
            ["marketplace.discounts"],
            IncrementalSpec(["discount_id"]),
        ),
        "fact_revenue": GoldModel(
            lambda *tables: sales.revenue(sales.all_revenue_orders(*tables)),
            [ORDERS, RESTAURANTS, RECEIPTS],
            reported_by="order_date",
        ),
        "fact_profitability": GoldModel(
            lambda *tables: sales.profitability(sales.all_revenue_orders(*tables)),
            [ORDERS, RESTAURANTS, RECEIPTS],
            bookkeeping=["payment_method"],
            reported_by="order_date",
        ),
        "fact_ar_aging": GoldModel(partial(sales.receivables, today=today), [RECEIPTS]),
        "fact_expenses": GoldModel(
            cash.expenses,
            [TRANSACTIONS],
            needs_categories=True,
            reported_by="expense_date",
        ),
        "fact_cash_flow": GoldModel(
            cash.cash_flow,
            [TRANSACTIONS],
            needs_categories=True,
            reported_by="txn_date",
        ),
        "fact_cash_position": GoldModel(cash.cash_position, [TRANSACTIONS]),
        "fact_marketplace_orders": GoldModel(
            marketplace.orders,
            [ORDERS, RESTAURANTS, BRANCHES],
            IncrementalSpec(["order_id"], mark="order_at"),
            bookkeeping=["updated_at"],
        ),
        "fact_order_product_details": GoldModel(
            marketplace.product_details,
            [ORDERS, "marketplace.menucategories"],
            IncrementalSpec(["order_id"]),
        ),
        "order_line_items_report": GoldModel(
            partial(marketplace.line_items, today=today),
            [ORDERS, RESTAURANTS, "marketplace.users"],
            IncrementalSpec(["order_ref", "product_id"]),
        ),
        "fact_marketplace_timeline": GoldModel(
            marketplace.timeline,
            [ORDERS, RESTAURANTS, BRANCHES],
            IncrementalSpec(["order_id"]),
            bookkeeping=["updated_at"],
        ),
        "fact_platform_fee": GoldModel(
            marketplace.platform_fees,
            ["marketplace.revenueledgers"],
            IncrementalSpec(["fee_date"], mark="fee_date", totals=True),
            bookkeeping=["updated_at", "changed_amount"],
        ),
        "fact_wallet_balances": GoldModel(
            marketplace.wallet_balances,
            ["marketplace.wallets", RESTAURANTS, BRANCHES],
            IncrementalSpec(
                ["customer_id", "branch_id", "created_date"],
                mark="created_date",
                totals=True,
            ),
            bookkeeping=["updated_at"],
        ),
        "fact_products_revenue": GoldModel(
            procurement.products_revenue,
            ["procurement.lines"],
            IncrementalSpec(["order_id"], "updated_date"),
        ),
        "fact_receipts_revenue": GoldModel(
            procurement.receipts_revenue,
            [RECEIPTS, BUYERS],
            IncrementalSpec(["order_id"], "updated_date"),
        ),
        "fact_procurement_timelines": GoldModel(
            procurement.timelines,
            [RECEIPTS, "procurement.timelines"],
            IncrementalSpec(["order_id"], "updated_date"),
            bookkeeping=["updated_date"],
        ),
        "fact_fulfillment_summary": GoldModel(
            procurement.fulfillment_summary, ["fact_procurement_timelines"]
        ),
        "fact_customer_activity": GoldModel(
            partial(procurement.customer_activity, today=today), [RECEIPTS, BUYERS]
        ),
        "fact_last_order": GoldModel(
            partial(procurement.last_order, today=today), [RECEIPTS, BUYERS]
        ),
    }
