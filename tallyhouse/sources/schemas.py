"""Explicit schemas for the source exports, to avoid schema inference on read."""

FETCH_COLUMNS = ("load_seq", "fetched_at")

ORDER_PRODUCTS = """array<struct<
    cart_product_id: string, product_id: string, quantity: int, unit: string,
    product: struct<
        product_id: string, title: string, brand: string, category_id: string,
        actual_price: double, discount_price: double, slug: string, images: array<string>>>>"""

SCHEMAS = {
    "market_orders": """
        order_id string, load_seq bigint, fetched_at timestamp_ntz, order_ref string,
        gateway_ref string, customer_id string, branch_id string, user_id string,
        order_status string, payment_method string, payment_status string, channel string,
        order_type string, delivery_type string, subtotal decimal(18,2), delivery_fee decimal(18,2),
        service_charge decimal(18,2), discount decimal(18,2), tax decimal(18,2),
        total_price decimal(18,2), products string, timeline string, address string,
        customer_note string, duration_min int, created_at timestamp_ntz, updated_at timestamp_ntz
    """,
    "market_customers": """
        customer_id string, business_name string, first_name string, last_name string, email string,
        phone_number string, business_type string, password_hash string, is_active boolean,
        is_verified boolean, created_at timestamp_ntz, updated_at timestamp_ntz
    """,
    "store_documents": """
        load_seq bigint, fetched_at timestamp_ntz, collection_name string, doc string
    """,
    "procure_orders": f"""
        order_id string, load_seq bigint, fetched_at timestamp_ntz, order_ref string,
        customer_id string, business_id string, business_name string, payment_method string,
        payment_status string, order_status string, coupon string, cancellation_reason string,
        quantity int, subtotal decimal(18,2), delivery_fee decimal(18,2),
        service_charge decimal(18,2), discount decimal(18,2), total_price decimal(18,2),
        products {ORDER_PRODUCTS}, address string, phone_numbers array<string>,
        created_at timestamp_ntz, updated_at timestamp_ntz, shipped_at timestamp_ntz,
        delivered_at timestamp_ntz, cancelled_at timestamp_ntz
    """,
    "procure_timelines": """
        event_id string, order_id string, title string, description string,
        created_at timestamp_ntz, updated_at timestamp_ntz
    """,
    "procure_customers": """
        customer_id string, business_name string, can_buy_on_credit boolean, is_verified boolean,
        credit_account double, created_at timestamp_ntz, updated_at timestamp_ntz
    """,
    "procure_products": """
        product_id string, title string, brand string, category_id string, unit string,
        actual_price double, discount_price double,
        special_prices array<struct<customer_id: string, price: double>>,
        images array<struct<image_id: string, url: string>>,
        created_at timestamp_ntz, updated_at timestamp_ntz
    """,
    "bank_transactions": """
        txn_id string, load_seq bigint, fetched_at timestamp_ntz, account_id string,
        txn_type string, txn_status string, amount string, fee string, narration string,
        txn_ref string, initiated_at string, completed_at string
    """,
    "bank_accounts": """
        account_id string, account_name string, currency string, account_type string,
        account_status string, available_balance decimal(18,2), current_balance decimal(18,2),
        bank_account string, created_at timestamp_ntz
    """,
    "narration_rules": """
        rule_no bigint, category string, priority int, match_regex string, veto_regex string,
        credit_only boolean
    """,
    "card_transactions": """
        txn_id bigint, load_seq bigint, fetched_at timestamp_ntz, txn_status string, txn_ref string,
        amount bigint, fees bigint, requested_amount bigint, currency string, channel string,
        gateway_response string, ip_address string, customer_json string, authorization_json string,
        source_json string, metadata_json string, paid_at string, created_at string
    """,
    "api_pages": """
        load_seq bigint, fetched_at timestamp_ntz, provider string, feed string, page_no int,
        http_status int, payload string
    """,
}

# ID column of each versioned export, where every fetch of a record adds another row with the same ID.
VERSIONED_BY = {
    "market_orders": "order_id",
    "procure_orders": "order_id",
    "bank_transactions": "txn_id",
    "card_transactions": "txn_id",
}

FETCH_LOGS = frozenset({*VERSIONED_BY, "store_documents", "api_pages"})
