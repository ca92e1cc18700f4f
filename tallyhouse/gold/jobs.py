"""Jobs that each build a gold table from the exports, write it under ``out_dir`` and read it back.

To build many tables, ``warehouse_build`` is cheaper: it prepares each source only once.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.defaults import TODAY
from tallyhouse.gold.models import gold_models
from tallyhouse.gold.views import gold_view, write_gold
from tallyhouse.sources.registry import GOLD
from tallyhouse.sources.tables import TableStore
from tallyhouse.steps import run_steps
from tallyhouse.vault.business import Vault


def dim_customers_unified(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the unified and per-service-line customer dimensions, and return the unified one."""
    rebuild_table = partial(
        _rebuild, spark, data_dir, TableStore(spark, out_dir).folder
    )
    table_names = (
        "dim_customers_unified",
        "dim_marketplace_customers",
        "dim_procurement_customers",
    )
    return run_steps(
        spark, {name: partial(rebuild_table, name) for name in table_names}
    )[table_names[0]]


def dim_marketplace_customers(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Upsert restaurants updated since the last run into the marketplace customer dimension."""
    return _refresh(spark, data_dir, out_dir, "dim_marketplace_customers")


def dim_procurement_customers(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the procurement customer (buyer) dimension."""
    return _rebuild(spark, data_dir, out_dir, "dim_procurement_customers")


def dim_procurement_products(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the dimension of categorised procurement products, with cleaned brand and display label."""
    return _rebuild(spark, data_dir, out_dir, "dim_procurement_products")


def dim_marketplace_products(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Upsert new and changed dishes, with price, restaurant and branch."""
    return _refresh(spark, data_dir, out_dir, "dim_marketplace_products")


def dim_branches(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Upsert new and changed branches, with location and status."""
    return _refresh(spark, data_dir, out_dir, "dim_branches")


def dim_discounts(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Upsert new and changed discounts, with total redeemed value."""
    return _refresh(spark, data_dir, out_dir, "dim_discounts")


def fact_revenue(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the revenue table: one row per revenue-generating order across both service lines."""
    return _rebuild(spark, data_dir, out_dir, "fact_revenue")


def fact_profitability(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Rebuild cost of goods, gross profit and margin per revenue-generating order."""
    return _rebuild(spark, data_dir, out_dir, "fact_profitability")


def fact_ar_aging(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    today: date = TODAY
) -> DataFrame:
    """Rebuild accounts receivable aging: unpaid procurement credit orders, aged from delivery."""
    return _rebuild(spark, data_dir, out_dir, "fact_ar_aging", today)


def fact_expenses(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Rebuild expenses: settled bank debits with category, group and fixed or variable cost type."""
    return _rebuild(spark, data_dir, out_dir, "fact_expenses")


def fact_cash_flow(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Rebuild cash flow: settled bank transactions with signed amount, category and inflow source."""
    return _rebuild(spark, data_dir, out_dir, "fact_cash_flow")


def fact_cash_position(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Rebuild daily inflow, outflow and cumulative net cash position across all accounts."""
    return _rebuild(spark, data_dir, out_dir, "fact_cash_position")


def fact_marketplace_orders(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the marketplace orders table with restaurant, branch and delivery area."""
    return _rebuild(spark, data_dir, out_dir, "fact_marketplace_orders")


def fact_order_product_details(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Rebuild quantity and sales totals per marketplace order and dish."""
    return _rebuild(spark, data_dir, out_dir, "fact_order_product_details")


def order_line_items_report(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    today: date = TODAY
) -> DataFrame:
    """Rebuild the marketplace line item report with diner, restaurant, date label and amount."""
    return _rebuild(spark, data_dir, out_dir, "order_line_items_report", today)


def fact_marketplace_timeline(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Rebuild marketplace order timelines with milestone timestamps and fulfilment minutes."""
    return _rebuild(spark, data_dir, out_dir, "fact_marketplace_timeline")


def fact_platform_fee(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Rebuild daily platform fee totals from the revenue ledger."""
    return _rebuild(spark, data_dir, out_dir, "fact_platform_fee")


def fact_wallet_balances(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Rebuild wallet balances per restaurant, branch, active flag and creation date."""
    return _rebuild(spark, data_dir, out_dir, "fact_wallet_balances")


def fact_products_revenue(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the procurement order lines table with prices and calendar fields."""
    return _rebuild(spark, data_dir, out_dir, "fact_products_revenue")


def fact_receipts_revenue(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the procurement orders table with each buyer's registered name."""
    return _rebuild(spark, data_dir, out_dir, "fact_receipts_revenue")


def fact_procurement_timelines(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Rebuild milestones, fulfilment time, and on-time and cancelled flags per procurement order."""
    return _rebuild(spark, data_dir, out_dir, "fact_procurement_timelines")


def fact_fulfillment_summary(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Rebuild procurement fulfilment time, on-time rate and cancellation rate by cancellation reason."""
    return _rebuild(spark, data_dir, out_dir, "fact_fulfillment_summary")


def fact_customer_activity(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    today: date = TODAY
) -> DataFrame:
    """Rebuild activity metrics per procurement buyer and order timestamp."""
    return _rebuild(spark, data_dir, out_dir, "fact_customer_activity", today)


def fact_last_order(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    today: date = TODAY
) -> DataFrame:
    """Rebuild order counts, latest delivered order timestamp and active flag per procurement buyer."""
    return _rebuild(spark, data_dir, out_dir, "fact_last_order", today)


def _rebuild(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    name: str,
    today: date = TODAY,
) -> DataFrame:
    table = write_gold(
        Vault.over(spark, data_dir), TableStore(spark, out_dir), name, today
    )
    return table.read().drop(*gold_models(today)[name].bookkeeping)


def _refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None, name: str
) -> DataFrame:
    source_df = gold_view(Vault.over(spark, data_dir), name)
    incremental_spec = gold_models(TODAY)[name].incremental
    return incremental_spec.refresh(
        TableStore(spark, out_dir).table(GOLD, name), source_df
    ).read()
