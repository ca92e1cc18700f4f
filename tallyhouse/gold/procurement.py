"""Procurement fact tables: revenue by line and order, fulfilment, and buyer activity."""

from collections.abc import Mapping
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame

from tallyhouse.functions.dates import minutes_between, month_start, months_before
from tallyhouse.functions.expressions import literal, named, is_in
from tallyhouse.operators.joins import join_dimensions

# An order is on time if it is delivered within 24 hours of being placed.
ON_TIME_MINUTES = 24 * 60

# A buyer is active for this long after placing an order that was delivered.
ACTIVE_WINDOW = timedelta(weeks=6)

# Status values matched (case-sensitively) by the activity metrics.
DELIVERED_STATUSES = ("delivered", "DELIVERED")
CANCELLED_STATUSES = ("cancelled", "CANCELLED")

# Aggregate expressions that derive milestone timestamps from an order's status events.
MILESTONES = {
    "accepted_at": "min(created_at) FILTER (WHERE title = 'accepted')",
    "delivered_at": "max(created_at) FILTER (WHERE title = 'delivered')",
    "cancelled_at": "max(created_at) FILTER (WHERE title = 'cancelled')",
}


def products_revenue(lines: DataFrame) -> DataFrame:
    """Return one row per order line. Order-level amounts repeat on each line and must not be summed."""
    return lines.select(
        "order_id",
        "line_no",
        "product_id",
        "customer_id",
        *named(order_date="created_date"),
        "updated_date",
        *named(
            year_no="year(created_date)",
            month_no="month(created_date)",
            day_no="day(created_date)",
            weekday="rpad(date_format(created_date, 'EEEE'), 9, ' ')",
            revenue="total_price",
        ),
        "service_charge",
        "delivery_fee",
        "discount_price",
        "actual_price",
        "quantity",
        "order_status",
    )


def receipts_revenue(receipts: DataFrame, buyers: DataFrame) -> DataFrame:
    """Return one row per order, using the buyer's registered name rather than the name on the order."""
    return join_dimensions(receipts, _buyer_names(buyers)).select(
        "order_id",
        "customer_id",
        "customer_name",
        "order_status",
        "coupon",
        "subtotal",
        "delivery_fee",
        "service_charge",
        "total_price",
        "created_at",
        "created_date",
        "updated_date",
        "delivered_date",
    )


def timelines(receipts: DataFrame, events: DataFrame) -> DataFrame:
    """Return one row per order with its milestones, fulfilment time, and on-time and cancelled flags."""
    reason_expr = "max(description) FILTER (WHERE title = 'cancelled')"
    milestones_df = (
        events.filter(is_in("title", ("accepted", "delivered", "cancelled")))
        .groupBy("order_id")
        .agg(*named(**MILESTONES, cancelled_reason=reason_expr))
    )
    minutes_expr = minutes_between("created_at", "delivered_at")
    # Both sides have one row per order, so this join cannot be skewed.
    return receipts.join(milestones_df, "order_id", "left").select(
        "order_id",
        "created_at",
        *MILESTONES,
        "cancelled_reason",
        *named(
            fulfillment_minutes=minutes_expr,
            delivered_on_time=f"IF({minutes_expr} <= {ON_TIME_MINUTES}, 1, 0)",
            is_cancelled="IF(cancelled_at IS NULL, 0, 1)",
        ),
        "updated_date",
    )


def fulfillment_summary(order_timelines: DataFrame) -> DataFrame:
    """Aggregate fulfilment metrics by cancellation reason. Undelivered orders count as late."""
    return order_timelines.groupBy("cancelled_reason").agg(
        *named(
            total_orders="count(*)",
            avg_fulfillment_minutes="avg(fulfillment_minutes)",
            on_time_pct="100 * sum(delivered_on_time) / count(*)",
            cancelled_pct="100 * sum(is_cancelled) / count(*)",
        )
    )


def customer_activity(receipts: DataFrame, buyers: DataFrame, today: date) -> DataFrame:
    """Aggregate activity metrics by buyer and order timestamp."""
    return _aggregate_buyer_activity(
        receipts,
        buyers,
        today,
        {"customer_id": "customer_id", "order_at": "created_at"},
    )


def last_order(receipts: DataFrame, buyers: DataFrame, today: date) -> DataFrame:
    """Return each buyer's order counts, active flag and the creation time of their latest delivered order."""
    return _aggregate_buyer_activity(
        receipts, buyers, today, {"customer_id": "customer_id"}
    )


def _aggregate_buyer_activity(
    receipts: DataFrame, buyers: DataFrame, today: date, grain: Mapping[str, str]
) -> DataFrame:
    order_month_expr = month_start("created_at")
    is_delivered = is_in("order_status", DELIVERED_STATUSES)
    last_order_at_expr = f"max(IF({is_delivered}, created_at, NULL))"
    active_cutoff = datetime.combine(today - ACTIVE_WINDOW, time.min)

    def count_orders_in_month(months_ago: int) -> str:
        return f"count_if({order_month_expr} = {month_start(months_before(today, months_ago))})"

    agg_exprs = {
        "total_orders": "count(*)",
        "repeat_orders": f"count(*) - count(DISTINCT {order_month_expr})",
        "orders_delivered": f"count_if({is_delivered})",
        "orders_cancelled": f"count_if({is_in('order_status', CANCELLED_STATUSES)})",
        "last_order_at": last_order_at_expr,
        "is_active": f"coalesce({last_order_at_expr} >= {literal(active_cutoff)}, false)",
        "orders_last_month": count_orders_in_month(1),
        "orders_two_months_ago": count_orders_in_month(2),
        "orders_three_months_ago": count_orders_in_month(3),
    }
    activity_df = receipts.groupBy(*named(**grain)).agg(*named(**agg_exprs))
    joined_df = join_dimensions(activity_df, _buyer_names(buyers))
    return joined_df.select(*grain, "customer_name", *agg_exprs)


def _buyer_names(buyers: DataFrame) -> dict[str, DataFrame]:
    return {
        "customer_id": buyers.select(
            "customer_id", *named(customer_name="business_name")
        )
    }
