"""Business vault table definitions for procurement."""

from tallyhouse.functions.amounts import cast_to_total
from tallyhouse.functions.dates import day_of
from tallyhouse.functions.parsing import MONEY
from tallyhouse.functions.text import null_if_nan
from tallyhouse.operators.projection import Field
from tallyhouse.sources.procurement import TITLE_BEFORE_BRACKET, UNIT_KEY, UNIT_VALUE
from tallyhouse.vault.entity import DOCUMENT_FIELDS, Entity

_ORDER_COLUMNS = (
    "order_id",
    "order_ref",
    "business_name",
    "payment_method",
    "payment_status",
    "order_status",
    "coupon",
    "cancellation_reason",
    "subtotal",
    "delivery_fee",
    "service_charge",
    "discount",
    "total_price",
    "created_at",
)

_BUYER_AND_DATE_COLUMNS = {
    "customer_id": "coalesce(customer_id, business_id)",
    "created_date": day_of("created_at"),
    "updated_date": day_of("updated_at"),
    "shipped_date": day_of("shipped_at"),
    "delivered_date": day_of("delivered_at"),
    "cancelled_date": day_of("cancelled_at"),
}

# Costs are aggregated within each order row, so computing profit avoids reading and shuffling the line
# table. Selecting only the two nested fields enables nested schema pruning. A null quantity defaults to 1.
_LINE_COSTS = f"""zip_with(
    products.product.actual_price,
    products.quantity,
    (price, units) -> coalesce(try_cast(price AS {MONEY}), 0) * coalesce(units, 1)
)"""
_COST_OF_GOODS = f"aggregate({_LINE_COSTS}, {cast_to_total('0')}, (cost, line) -> {cast_to_total('cost + line')})"

RECEIPTS = Entity(
    copied=_ORDER_COLUMNS,
    derived={
        **_BUYER_AND_DATE_COLUMNS,
        "total_quantity": "quantity",
        "cost_of_goods": f"coalesce({_COST_OF_GOODS}, 0)",
    },
)

LINES = Entity(
    copied=(
        *_ORDER_COLUMNS,
        "total_quantity",
        "line_no",
        "title",
        "brand",
        "category_id",
        "unit",
        "quantity",
    ),
    derived={
        **_BUYER_AND_DATE_COLUMNS,
        "product_id": "coalesce(product_id, catalog_id)",
        "actual_price": null_if_nan("actual_price"),
        "discount_price": null_if_nan("discount_price"),
    },
)

TIMELINES = Entity(
    copied=("event_id", "order_id", "title", "description", "created_at", "updated_at")
)

BUYERS = Entity(
    copied=(
        "customer_id",
        "business_name",
        "can_buy_on_credit",
        "is_verified",
        "created_at",
        "updated_at",
    ),
    derived={"credit_account": f"try_cast(credit_account AS {MONEY})"},
)

PRODUCTS = Entity(
    copied=("product_id", "brand", "category_id"),
    derived={
        "product_name": TITLE_BEFORE_BRACKET,
        "unit_key": UNIT_KEY,
        "unit_value": UNIT_VALUE,
        "actual_price": null_if_nan("actual_price"),
        "discount_price": null_if_nan("discount_price"),
    },
)

CATEGORIES = Entity(
    fields=(
        Field("category_id", "_id", is_id=True),
        Field("category_name", "name"),
        *DOCUMENT_FIELDS,
    )
)
