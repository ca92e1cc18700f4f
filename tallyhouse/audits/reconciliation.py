"""Reconcile orders with the amounts recorded in other systems.

Both sides are unioned and aggregated by reference instead of joined, so references that repeat
on both sides do not cause many-to-many fan-out.
"""

from pyspark.sql import DataFrame

from tallyhouse.functions.amounts import cast_to_total, total
from tallyhouse.functions.expressions import named
from tallyhouse.gold.sales import IS_DELIVERED
from tallyhouse.operators.shaping import union_by_name


def reconcile_orders_with_payments(
    orders_df: DataFrame, payments_df: DataFrame
) -> DataFrame:
    """Reconcile marketplace orders with successful card payments, returning one row per gateway reference."""
    combined_df = union_by_name(
        orders_df.selectExpr("gateway_ref AS payment_ref", "order_id", "total_price"),
        payments_df.filter("txn_status = 'success'").selectExpr(
            "txn_ref AS payment_ref", "txn_id", "amount", "fees"
        ),
    )
    metrics = named(
        orders="count(order_id)",
        payments="count(txn_id)",
        order_total=total("total_price"),
        paid_total=total("amount"),
        fee_total=total("fees"),
    )
    outcome_expr = """CASE
        WHEN orders = 0 THEN 'no_order'
        WHEN payments = 0 THEN 'no_payment'
        WHEN orders > 1 OR payments > 1 THEN 'multiple'
        WHEN order_total != paid_total THEN 'amount_differs'
        ELSE 'matched'
    END"""
    totals_df = (
        combined_df.filter("payment_ref IS NOT NULL")
        .groupBy("payment_ref")
        .agg(*metrics)
    )
    return totals_df.select("*", *named(outcome=outcome_expr))


def reconcile_charges_with_ledger(
    orders_df: DataFrame, ledger_df: DataFrame
) -> DataFrame:
    """Return order references where the service charge on delivered orders differs from the revenue ledger."""
    combined_df = union_by_name(
        orders_df.filter(IS_DELIVERED).select(
            "order_ref", "order_id", "service_charge"
        ),
        ledger_df.select("order_ref", "entry_id", "amount"),
    )
    metrics = named(
        orders="count(order_id)",
        ledger_entries="count(entry_id)",
        service_charge=total("service_charge"),
        ledger_amount=total("amount"),
    )
    issue_expr = """CASE
        WHEN ledger_entries = 0 THEN 'no_ledger_entry'
        WHEN orders = 0 THEN 'no_delivered_order'
        ELSE 'amount_differs'
    END"""
    return (
        combined_df.filter("order_ref IS NOT NULL")
        .groupBy("order_ref")
        .agg(*metrics)
        .filter("ledger_amount != service_charge")
        .select(
            "*",
            *named(
                difference=cast_to_total("ledger_amount - service_charge"),
                issue=issue_expr,
            )
        )
    )
