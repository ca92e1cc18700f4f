"""Business vault table definitions for the marketplace."""

from tallyhouse.functions.parsing import BIGINT, BOOLEAN, DOUBLE, MONEY, TIME
from tallyhouse.operators.projection import Field
from tallyhouse.vault.entity import DOCUMENT_FIELDS, Entity

ORDERS = Entity(
    copied=(
        "order_id",
        "order_ref",
        "gateway_ref",
        "customer_id",
        "branch_id",
        "user_id",
        "order_status",
        "payment_method",
        "payment_status",
        "channel",
        "order_type",
        "delivery_type",
        "subtotal",
        "delivery_fee",
        "service_charge",
        "discount",
        "tax",
        "total_price",
        "products",
        "timeline",
        "address",
        "customer_note",
        "duration_min",
        "created_at",
        "updated_at",
    )
)

RESTAURANTS = Entity(
    copied=(
        "customer_id",
        "business_name",
        "first_name",
        "last_name",
        "email",
        "phone_number",
        "business_type",
        "is_active",
        "is_verified",
        "created_at",
        "updated_at",
    )
)

BRANCHES = Entity(
    fields=(
        Field("branch_id", "_id", is_id=True),
        Field("branch_name", "name"),
        Field("address", "address"),
        Field("state", "state"),
        Field("lga", "lga"),
        Field("latitude", "lat", DOUBLE),
        Field("longitude", "lng", DOUBLE),
        Field("longest_distance", "longestDistance", DOUBLE),
        Field("customer_id", "customerId"),
        Field("is_headquarters", "isHeadquarters", BOOLEAN),
        Field("is_active", "isActive", BOOLEAN),
        Field("is_private", "private", BOOLEAN),
        *DOCUMENT_FIELDS,
    )
)

MENU_CATEGORIES = Entity(
    fields=(
        Field("category_id", "_id", is_id=True),
        Field("category_name", "name"),
        Field("slug", "slug"),
        Field("description", "description"),
        Field("customer_id", "customer"),
        Field("branch_id", "branch"),
        *DOCUMENT_FIELDS,
    )
)

DISHES = Entity(
    fields=(
        Field("product_id", "_id", is_id=True),
        Field("product_name", "name"),
        Field("description", "description"),
        Field("slug", "slug"),
        Field("image", "image"),
        Field("unit_price", "unitPrice", MONEY),
        Field("stock_value", "totalPrice", MONEY),
        Field("unit", "unit"),
        Field("quantity", "quantity", BIGINT),
        Field("new_quantity", "newQuantity", BIGINT),
        Field("low_stock_level", "lowStockLevel", BIGINT),
        Field("stock_history", "timeline"),
        Field("is_in_stock", "inStock", BOOLEAN),
        Field("is_low_stock", "isLowStock", BOOLEAN),
        Field("is_active", "active", BOOLEAN),
        Field("customer_id", "customer"),
        Field("branch_id", "branch"),
        *DOCUMENT_FIELDS,
    )
)

DINERS = Entity(
    fields=(
        Field("user_id", "_id", is_id=True),
        Field("first_name", "firstName"),
        Field("last_name", "lastName"),
        Field("email", "email"),
        Field("phone_number", "phoneNumber"),
        Field("born_at", "dateOfBirth", TIME),
        Field("profile_photo", "profilePhoto"),
        Field("customer_id", "customer"),
        Field("channel", "channel"),
        Field("is_active", "active", BOOLEAN),
        Field("is_unsubscribed", "unsubscribed", BOOLEAN),
        *DOCUMENT_FIELDS,
    )
)

DISCOUNTS = Entity(
    fields=(
        Field("discount_id", "_id", is_id=True),
        Field("title", "title"),
        Field("discount_type", "type"),
        Field("target", "target"),
        Field("channel", "channel"),
        Field("category", "category"),
        Field("code", "code"),
        Field("discount_value", "value", MONEY),
        Field("minimum_order_amount", "minimumOrderAmount", MONEY),
        Field("start_at", "startDate", TIME),
        Field("end_at", "endDate", TIME),
        Field("usage_limit", "usageLimit", BIGINT),
        Field("usage_count", "usageCount", BIGINT),
        Field("applicable_items", "applicableItems"),
        Field("minimum_item_quantity", "minQuantityPerItem", BIGINT),
        Field("combo_items", "comboItems"),
        Field("allows_partial_combo", "partialComboAllowed", BOOLEAN),
        Field("partial_combo_threshold", "partialComboThreshold", DOUBLE),
        Field("is_for_first_orders", "isFirstTimeUserOnly", BOOLEAN),
        Field("is_active", "active", BOOLEAN),
        Field("customer_id", "customer"),
        *DOCUMENT_FIELDS,
    )
)

WALLETS = Entity(
    fields=(
        Field("wallet_id", "_id", is_id=True),
        Field("customer_id", "customer"),
        Field("branch_id", "branch"),
        Field("is_active", "active", BOOLEAN),
        Field("wallet_ref", "reference"),
        Field("account", "account"),
        Field("balance", "balance", MONEY),
        Field("current_balance", "currentBalance", MONEY),
        Field("temp_balance", "tempBalance", MONEY),
        *DOCUMENT_FIELDS,
    )
)

LEDGER_ENTRIES = Entity(
    fields=(
        Field("entry_id", "_id", is_id=True),
        Field("amount", "amount", MONEY),
        Field("entry_type", "type"),
        Field("revenue_account", "revenueAccount"),
        Field("description", "description"),
        Field("order_ref", "reference"),
        *DOCUMENT_FIELDS,
    )
)
