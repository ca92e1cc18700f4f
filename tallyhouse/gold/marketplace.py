"""Marketplace fact tables: orders, order lines, milestones, fees and wallets."""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from tallyhouse.functions.amounts import cast_to_total
from tallyhouse.functions.dates import day_of, minutes_between
from tallyhouse.functions.expressions import literal, named
from tallyhouse.functions.json_text import (
    bare_nan_to_null,
    parse_json,
    parse_string_objects,
    string_struct_type,
)
from tallyhouse.functions.parsing import INT, parse_as, parse_money, parse_time
from tallyhouse.functions.text import full_name
from tallyhouse.operators.joins import join_dimensions
from tallyhouse.operators.shaping import evaluate_once

# Each JSON field adds parsing cost, so product details and line items use separate, minimal schemas.
_DISH_TYPE = string_struct_type(("name", "category", "branch", "customer", "unit"))
_LINE_TYPE = string_struct_type(
    ("product", "quantity", "price", "unit"), productDetails=_DISH_TYPE
)
_ITEM_TYPE = string_struct_type(
    ("product", "quantity", "price"),
    productDetails=string_struct_type(("name", "discounts")),
)
_STEP_KEYS = ("title", "createdAt", "updatedAt")

# Maps each milestone's step title in the order timeline to the timestamp field to read.
MILESTONES = {
    "accepted": "createdAt",
    "preparing": "updatedAt",
    "ready": "updatedAt",
    "shipped": "updatedAt",
    "delivered": "updatedAt",
}


def orders(
    vault_orders: DataFrame, restaurants: DataFrame, branches: DataFrame
) -> DataFrame:
    """Return one row per order, with restaurant, branch and delivery area."""
    area_expr = parse_json(
        bare_nan_to_null("address"), string_struct_type(("lga", "state"))
    )
    with_area_df = vault_orders.select("*", *named(area=area_expr))
    return _with_names(with_area_df, restaurants, branches).select(
        "order_id",
        *named(order_date=day_of("created_at"), order_at="created_at"),
        "customer_id",
        "customer_name",
        "branch_id",
        "branch_name",
        "order_type",
        "delivery_type",
        "order_status",
        "channel",
        "area.lga",
        "area.state",
        "payment_method",
        "payment_status",
        *named(
            total_orders="1L",
            total_sales="total_price",
            total_discount="discount",
            total_delivery_fee="delivery_fee",
            total_service_charge="service_charge",
            total_subtotal="subtotal",
        ),
        "updated_at",
    )


def explode_order_lines(vault_orders: DataFrame) -> DataFrame:
    """Explode ``products`` into one row per order line, with the order's columns and a ``dish`` struct."""
    return _explode_lines(
        _with_parsed_lines(vault_orders, _LINE_TYPE),
        unit="coalesce(line.unit, line.productDetails.unit)",
    )


def product_details(vault_orders: DataFrame, menu_categories: DataFrame) -> DataFrame:
    """Aggregate quantities and sales by order and dish, and join the menu category."""
    product_columns = {
        "order_id": "order_id",
        "product_id": "product_id",
        "product_name": "dish.name",
        "category_id": "dish.category",
        "product_branch_id": "dish.branch",
        "product_customer_id": "dish.customer",
        "unit": "unit",
    }
    order_columns = ("customer_id", "branch_id", "updated_at")
    agg_exprs = {
        "total_quantity": "sum(quantity)",
        "total_unit_price": "sum(price)",
        "total_price": cast_to_total("sum(price * quantity)"),
    }
    totals_df = (
        explode_order_lines(vault_orders)
        .groupBy(*named(**product_columns), *order_columns)
        .agg(*named(**agg_exprs))
    )
    category_names_df = menu_categories.select("category_id", "category_name")
    joined_df = join_dimensions(totals_df, {"category_id": category_names_df})
    return joined_df.select(
        *product_columns, "category_name", *order_columns, *agg_exprs
    )


def line_items(
    vault_orders: DataFrame, restaurants: DataFrame, diners: DataFrame, today: date
) -> DataFrame:
    """Return one row per order line, with diner, restaurant, date label and amount.

    Dimensions are joined before the explode, so the join runs once per order, and after parsing, so it
    never shuffles the raw JSON.
    """
    dimensions = {
        "customer_id": restaurants.select("customer_id", "business_name"),
        "user_id": diners.select(
            "user_id", *named(diner=full_name("first_name", "last_name"))
        ),
    }
    order_date_expr = day_of("created_at")
    date_label_expr = f"""CASE {order_date_expr}
        WHEN {literal(today)} THEN 'Today'
        WHEN {literal(today - timedelta(days=1))} THEN 'Yesterday'
        ELSE date_format({order_date_expr}, 'MMM dd, yyyy')
    END"""
    return _explode_lines(
        join_dimensions(_with_parsed_lines(vault_orders, _ITEM_TYPE), dimensions)
    ).select(
        "order_id",
        "line_no",
        "order_ref",
        "customer_id",
        "business_name",
        *named(diner_name="coalesce(diner, 'Guest')"),
        "order_status",
        "payment_status",
        "payment_method",
        *named(channel="order_type"),
        "delivery_type",
        *named(created_label=date_label_expr),
        "updated_at",
        "product_id",
        *named(product_name="dish.name"),
        "quantity",
        "price",
        *named(amount=cast_to_total("price * quantity"), discounts="dish.discounts"),
    )


def with_milestones(vault_orders: DataFrame) -> DataFrame:
    """Add fulfilment minutes and each milestone's timestamp, taken from the first matching timeline step."""
    step_columns = named(steps=parse_string_objects("timeline", _STEP_KEYS))
    milestone_exprs = {
        f"{title}_at": parse_time(
            f"get(steps, CAST(array_position(steps.title, {literal(title)}) AS INT) - 1).{timestamp_field}"
        )
        for title, timestamp_field in MILESTONES.items()
    }
    duration_columns = named(
        fulfillment_minutes=minutes_between("accepted_at", "delivered_at")
    )
    milestones_df = vault_orders.select("*", *step_columns).select(
        "*", *named(**milestone_exprs)
    )
    return milestones_df.select("*", *duration_columns).drop("steps")


def timeline(
    vault_orders: DataFrame, restaurants: DataFrame, branches: DataFrame
) -> DataFrame:
    """Return one row per order with its milestone timestamps and fulfilment time."""
    milestones_df = with_milestones(vault_orders)
    return _with_names(milestones_df, restaurants, branches).select(
        "order_id",
        "customer_id",
        "customer_name",
        "branch_id",
        "branch_name",
        "user_id",
        "order_status",
        "delivery_type",
        "duration_min",
        "created_at",
        *(f"{title}_at" for title in MILESTONES),
        "fulfillment_minutes",
        "updated_at",
    )


def platform_fees(ledger: DataFrame, **more_figures: str) -> DataFrame:
    """Sum fees by day, with the latest ``updated_at`` and any extra aggregates in ``more_figures``."""
    return ledger.groupBy(*named(fee_date=day_of("created_at"))).agg(
        *named(amount="sum(amount)", updated_at="max(updated_at)", **more_figures)
    )


def wallet_balances(
    wallets: DataFrame, restaurants: DataFrame, branches: DataFrame
) -> DataFrame:
    """Sum wallet balances by restaurant, branch, active flag and creation date."""
    group_columns = ("customer_id", "branch_id", "is_active")
    agg_exprs = {
        "total_balance": "sum(balance)",
        "total_current_balance": "sum(current_balance)",
        "total_temp_balance": "sum(temp_balance)",
        "updated_at": "max(updated_at)",
    }
    totals_df = wallets.groupBy(
        *group_columns, *named(created_date=day_of("created_at"))
    ).agg(*named(**agg_exprs))
    joined_df = _with_names(totals_df, restaurants, branches)
    return joined_df.select(
        *group_columns, "created_date", "customer_name", "branch_name", *agg_exprs
    )


def _with_parsed_lines(vault_orders: DataFrame, line_schema: str) -> DataFrame:
    return evaluate_once(
        vault_orders, lines=parse_json("products", f"array<{line_schema}>")
    ).drop("products")


def _explode_lines(parsed_orders: DataFrame, **extra_columns: str) -> DataFrame:
    exploded_df = parsed_orders.selectExpr(
        "*", "posexplode(lines) AS (line_index, line)"
    )
    line_columns = named(
        line_no="line_index + 1",
        product_id="line.product",
        quantity=parse_as("line.quantity", INT),
        price=parse_money("line.price"),
        **extra_columns,
        dish="line.productDetails",
    )
    return exploded_df.select("*", *line_columns).drop("lines", "line_index", "line")


def _with_names(
    df: DataFrame, restaurants: DataFrame, branches: DataFrame
) -> DataFrame:
    dimensions = {
        "customer_id": restaurants.select(
            "customer_id", *named(customer_name="business_name")
        ),
        "branch_id": branches.select("branch_id", "branch_name"),
    }
    return join_dimensions(df, dimensions)
