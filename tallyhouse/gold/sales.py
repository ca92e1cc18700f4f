"""Revenue, profit and receivables across both service lines."""

from datetime import date

from pyspark.sql import DataFrame

from tallyhouse.functions.amounts import cast_to_total, rounded_margin
from tallyhouse.functions.dates import day_of, month_start, year_start
from tallyhouse.functions.expressions import literal, named
from tallyhouse.gold.dimensions import RESTAURANT_NAME
from tallyhouse.operators.joins import join_dimensions
from tallyhouse.operators.shaping import union_by_name
from tallyhouse.sources.registry import MARKETPLACE, PROCUREMENT

IS_DELIVERED = "lower(order_status) = 'delivered'"
IS_PAID = "lower(payment_status) <=> 'paid'"
IS_ON_CREDIT = "lower(payment_method) = 'credit'"

# Aging buckets in report order, each mapped to its condition on days outstanding.
OVERDUE_BUCKET = "90+ days"
AGING_BUCKETS = {
    "0-30 days": "BETWEEN 0 AND 30",
    "31-60 days": "BETWEEN 31 AND 60",
    "61-90 days": "BETWEEN 61 AND 90",
    OVERDUE_BUCKET: "> 90",
    "Unknown": "< 0",
}

_ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "order_status",
    "payment_method",
    "payment_status",
    "created_at",
    "subtotal",
    "delivery_fee",
    "service_charge",
    "discount",
    "total_price",
)


def marketplace_revenue_orders(
    orders: DataFrame, restaurants: DataFrame | None
) -> DataFrame:
    """Return delivered orders. Food sales belong to the restaurant, so gross profit is the service charge.

    Pass ``None`` for ``restaurants`` to skip the join when customer names are not needed.
    """
    delivered_df = orders.filter(IS_DELIVERED).select(
        *_ORDER_COLUMNS,
        *named(
            service_line=literal(MARKETPLACE),
            order_reference="gateway_ref",
            delivered_date="CAST(NULL AS DATE)",
            cogs=cast_to_total("0"),
            gross_profit=cast_to_total("coalesce(service_charge, 0)"),
        ),
    )
    if restaurants is None:
        return delivered_df.select("*", *named(customer_name="CAST(NULL AS STRING)"))
    customer_names_df = restaurants.select(
        "customer_id", *named(customer_name=RESTAURANT_NAME)
    )
    return join_dimensions(delivered_df, {"customer_id": customer_names_df})


def procurement_revenue_orders(receipts: DataFrame) -> DataFrame:
    """Return delivered, paid orders. Gross profit is the total price minus the cost of goods."""
    return receipts.filter(f"{IS_DELIVERED} AND {IS_PAID}").select(
        *_ORDER_COLUMNS,
        "delivered_date",
        *named(
            service_line=literal(PROCUREMENT),
            order_reference="order_ref",
            customer_name="business_name",
            cogs="cost_of_goods",
            gross_profit=cast_to_total("coalesce(total_price, 0) - cost_of_goods"),
        ),
    )


def all_revenue_orders(
    orders: DataFrame, restaurants: DataFrame | None, receipts: DataFrame
) -> DataFrame:
    """Union the revenue-generating orders of both service lines."""
    return union_by_name(
        marketplace_revenue_orders(orders, restaurants),
        procurement_revenue_orders(receipts),
    )


def revenue(revenue_orders: DataFrame) -> DataFrame:
    """Return one row per revenue-generating order, with its source amounts unchanged."""
    return revenue_orders.select(
        "service_line",
        "order_id",
        *named(revenue_id="md5(concat(service_line, order_id))"),
        "order_reference",
        "customer_id",
        "customer_name",
        "order_status",
        "payment_method",
        "payment_status",
        *named(order_date=day_of("created_at")),
        "delivered_date",
        *named(
            order_month=month_start("created_at"), order_year=year_start("created_at")
        ),
        "subtotal",
        "delivery_fee",
        "service_charge",
        "discount",
        *named(revenue="total_price"),
    )


def profitability(revenue_orders: DataFrame) -> DataFrame:
    """Return cost, gross profit and margin per revenue-generating order. Null amounts default to 0."""
    return revenue_orders.select(
        "service_line",
        "order_id",
        "customer_id",
        "customer_name",
        *named(
            order_date=day_of("created_at"),
            order_month=month_start("created_at"),
            revenue="coalesce(total_price, 0)",
            delivery_fee="coalesce(delivery_fee, 0)",
            service_charge="coalesce(service_charge, 0)",
            discount="coalesce(discount, 0)",
        ),
        "cogs",
        "gross_profit",
        *named(
            margin_pct=rounded_margin(
                "gross_profit", "total_price", digits=2, precision=28
            )
        ),
        "payment_method",
    )


def receivables(receipts: DataFrame, today: date) -> DataFrame:
    """Return unpaid credit orders, aged from their delivery date to ``today``."""
    is_outstanding = f"{IS_ON_CREDIT} AND {IS_DELIVERED} AND NOT {IS_PAID} AND delivered_date IS NOT NULL"
    days_expr = f"datediff({literal(today)}, delivered_date)"
    when_clauses = " ".join(
        f"WHEN {days_expr} {condition} THEN {rank}"
        for rank, condition in enumerate(AGING_BUCKETS.values(), 1)
    )
    rank = f"CASE {when_clauses} END"
    return receipts.filter(is_outstanding).select(
        "order_id",
        "order_ref",
        "customer_id",
        *named(customer_name="business_name"),
        "payment_status",
        *named(
            order_date="created_date",
            invoice_date="delivered_date",
            days_outstanding=days_expr,
            bucket=f"elt({rank}, {', '.join(map(literal, AGING_BUCKETS))})",
            bucket_sort=rank,
            amount="total_price",
        ),
    )
