"""DuckDB reference queries for the gold tables, used as expected results in tests."""

from tallyhouse.landing.sql import UNIT_COLUMNS
from tallyhouse.narrations.sql import CATEGORISED
from tallyhouse.sources.sql import (
    BANK_TRANSACTIONS,
    MARKET_ORDERS,
    PROCURE_ORDERS,
    TODAY,
    round_to_cents,
    latest_documents_sql,
    order_dishes_sql,
    field,
    flag,
    valid_json_or_null,
    order_lines_sql,
    money,
    money_field,
    number,
    rounded_ratio,
    sort_json_keys,
    text_field,
    time_field,
    total,
    local_timestamp,
    whole,
)

_TIMES = (
    f"{time_field('createdAt')} AS created_at, {time_field('updatedAt')} AS updated_at"
)
_BUYER = "coalesce(customer_id, business_id)"

_WITH_NAMES = f"""
LEFT JOIN (SELECT customer_id, business_name AS customer_name FROM market_customers) USING (customer_id)
LEFT JOIN (SELECT id AS branch_id, {text_field('name')} AS branch_name FROM {latest_documents_sql('branches')})
    USING (branch_id)"""


def _category_names(name: str) -> str:
    return f"(SELECT id AS category_id, {text_field('name')} AS category_name FROM {latest_documents_sql(name)})"


DIM_CUSTOMERS_UNIFIED = """
SELECT 'marketplace' AS service_line, customer_id,
    coalesce(nullif(trim(business_name, ' '), ''), nullif(trim(concat(first_name, ' ', last_name), ' '), ''))
        AS customer_name,
    email, phone_number, business_type, is_active::VARCHAR AS active, created_at::DATE AS created_date
FROM market_customers
UNION ALL
SELECT 'procurement', customer_id, business_name, NULL, NULL, NULL, is_verified::VARCHAR, NULL
FROM procure_customers
"""

DIM_MARKETPLACE_CUSTOMERS = """
SELECT customer_id, business_name, is_active, business_type, created_at, updated_at FROM market_customers
"""

DIM_PROCUREMENT_CUSTOMERS = "SELECT customer_id, business_name FROM procure_customers"

DIM_PROCUREMENT_PRODUCTS = f"""
SELECT *, CASE WHEN brand IS NULL THEN product_name
    ELSE product_name || ' (' || brand || ' ' || unit_key || ')' END AS product_label
FROM (
    SELECT product_id, split_part(title, '(', 1) AS product_name,
        nullif(nullif(brand, 'Generic'), 'Market') AS brand, category_id, category_name, {UNIT_COLUMNS}
    FROM procure_products JOIN {_category_names('categories')} USING (category_id))
"""


def _double_field(key: str) -> str:
    is_number = rf"json_type(j, '$.{key}') = 'DOUBLE' OR regexp_full_match({field(key)}, '-?\d+(\.\d+)?')"
    return f"CASE WHEN {is_number} THEN {field(key)}::DOUBLE END"


DIM_BRANCHES = f"""
SELECT id AS branch_id, {text_field('name')} AS branch_name, {text_field('address')} AS address,
    {text_field('state')} AS state, {text_field('lga')} AS lga, {_double_field('lat')} AS latitude,
    {_double_field('lng')} AS longitude, {flag('j', 'isHeadquarters')} AS is_headquarters,
    {flag('j', 'isActive')} AS is_active, {_TIMES}
FROM {latest_documents_sql('branches')}
"""

DIM_DISCOUNTS = f"""
SELECT id AS discount_id, {text_field('title')} AS title, {text_field('type')} AS discount_type,
    {text_field('target')} AS target, {text_field('channel')} AS channel,
    {text_field('category')} AS category, {money_field('value')} AS discount_value,
    {whole(field('usageLimit'))} AS usage_limit, {whole(field('usageCount'))} AS usage_count,
    {time_field('startDate')} AS start_at, {time_field('endDate')} AS end_at,
    {time_field('updatedAt')} AS updated_at,
    try_cast(discount_value::DECIMAL(38,2) * usage_count AS DECIMAL(28,2)) AS total_discount_value,
    strftime(start_at, '%b %-d') || ' - ' || strftime(end_at, '%b %-d') AS date_range
FROM {latest_documents_sql('discounts')}
"""

DIM_MARKETPLACE_PRODUCTS = f"""
SELECT id AS product_id, {text_field('name')} AS product_name, {text_field('description')} AS description,
    {text_field('customer')} AS customer_id, {text_field('branch')} AS branch_id,
    {money_field('unitPrice')} AS unit_price, {flag('j', 'active')} AS is_active, {_TIMES}
FROM {latest_documents_sql('products')}
"""

_LINE_COST = f"coalesce({round_to_cents('line.product.actual_price')}, 0)::DECIMAL(28,2) * coalesce(line.quantity, 1)"

# Orders with recognised revenue, with the columns needed by both the revenue and profitability facts.
SALES = f"""(
    SELECT *, created_at::DATE AS order_date, date_trunc('month', created_at)::DATE AS order_month,
        coalesce(total_price, 0) AS revenue,
        (CASE service_line WHEN 'marketplace' THEN coalesce(service_charge, 0) ELSE revenue - cogs END)
            ::DECIMAL(28,2) AS gross_profit
    FROM (
        SELECT * EXCLUDE (products), 'marketplace' AS service_line, gateway_ref AS order_reference,
            0::DECIMAL(28,2) AS cogs
        FROM {MARKET_ORDERS} LEFT JOIN (
            SELECT customer_id, customer_name FROM ({DIM_CUSTOMERS_UNIFIED}) WHERE service_line = 'marketplace'
        ) USING (customer_id)
        UNION ALL BY NAME
        SELECT * EXCLUDE (products) REPLACE ({_BUYER} AS customer_id), 'procurement' AS service_line,
            order_ref AS order_reference, business_name AS customer_name,
            coalesce(list_sum([{_LINE_COST} FOR line IN products]), 0)::DECIMAL(28,2) AS cogs
        FROM {PROCURE_ORDERS} WHERE lower(payment_status) = 'paid')
    WHERE lower(order_status) = 'delivered')"""

FACT_REVENUE = f"""
SELECT service_line, order_id, md5(service_line || order_id) AS revenue_id, order_reference, customer_id,
    customer_name, order_status, payment_method, payment_status, order_date,
    delivered_at::DATE AS delivered_date, order_month, date_trunc('year', order_date)::DATE AS order_year,
    subtotal, delivery_fee, service_charge, discount, total_price AS revenue
FROM {SALES}
"""

FACT_PROFITABILITY = f"""
SELECT service_line, order_id, customer_id, customer_name, order_date, order_month, revenue,
    coalesce(delivery_fee, 0) AS delivery_fee, coalesce(service_charge, 0) AS service_charge,
    coalesce(discount, 0) AS discount, cogs, gross_profit,
    CASE WHEN revenue > 0 THEN {rounded_ratio('gross_profit', 'revenue', 2, precision=28)} ELSE 0 END AS margin_pct
FROM {SALES}
"""


def settled(transactions: str) -> str:
    """Return a subquery of successful, completed ``transactions`` with typed amounts, date and month."""
    return f"""(
    SELECT * REPLACE ({money('amount')} AS amount, {money('fee')} AS fee),
        {local_timestamp('completed_at')}::DATE AS txn_date, date_trunc('month', txn_date)::DATE AS txn_month
    FROM {transactions}
    WHERE txn_status = 'successful' AND txn_date IS NOT NULL)"""


FACT_EXPENSES = f"""
SELECT txn_id, txn_date AS expense_date, txn_month AS expense_month,
    date_trunc('year', txn_date)::DATE AS expense_year, category,
    CASE
        WHEN category IN ('Salaries', 'Staff Welfare', 'Rider Commission') THEN 'People & Payroll'
        WHEN category IN ('Fuel & Diesel', 'Transport') THEN 'Logistics & Fuel'
        WHEN category IN ('Repairs & Maintenance', 'Utilities') THEN 'Operations & Maintenance'
        WHEN category IN ('Data & Calls', 'Docs & Compliance') THEN 'Admin & Compliance'
        WHEN category IN ('Bank Charges', 'Inward Transfer') THEN 'Bank & Finance'
        WHEN category IN ('Supplies & Procurement', 'Marketing') THEN category
        ELSE 'Uncategorized' END AS expense_group,
    CASE WHEN category = 'Salaries' OR expense_group IN ('Operations & Maintenance', 'Admin & Compliance')
        THEN 'Fixed' ELSE 'Variable' END AS expense_type,
    narration, txn_ref, account_id, amount, fee
FROM {settled(CATEGORISED)}
WHERE txn_type = 'debit'
"""

FACT_CASH_FLOW = f"""
SELECT txn_id, txn_date, txn_month, txn_type, narration, account_id, category,
    CASE txn_type WHEN 'credit' THEN amount ELSE 0 END AS inflow,
    CASE txn_type WHEN 'debit' THEN amount ELSE 0 END AS outflow,
    CASE txn_type WHEN 'credit' THEN amount ELSE -amount END AS net_movement, fee,
    CASE txn_type WHEN 'credit' THEN 'Inflow' WHEN 'debit' THEN 'Outflow' END AS direction,
    CASE WHEN txn_type = 'credit' THEN CASE
        WHEN narration ILIKE '%drucard%' THEN 'Drucard Settlement'
        WHEN narration ILIKE '%ula%' THEN 'ULA Transfer'
        WHEN narration ILIKE '%inward%' THEN 'Inward Transfer'
        ELSE 'Other Inflow' END END AS inflow_source
FROM {settled(CATEGORISED)}
"""

FLOWS = f"""{total('amount', "txn_type = 'credit'")} AS inflow,
    {total('amount', "txn_type = 'debit'")} AS outflow"""

FACT_CASH_POSITION = f"""
SELECT txn_date AS position_date, txn_month AS position_month,
    date_trunc('year', txn_date)::DATE AS position_year, inflow, outflow,
    (inflow - outflow)::DECIMAL(28,2) AS net_movement,
    (sum(inflow - outflow) OVER (ORDER BY txn_date))::DECIMAL(28,2) AS cumulative_net, txn_count
FROM (SELECT txn_date, txn_month, {FLOWS}, count(*) AS txn_count FROM {settled(BANK_TRANSACTIONS)} GROUP BY ALL)
"""

FACT_AR_AGING = f"""
SELECT order_id, order_ref, {_BUYER} AS customer_id, business_name AS customer_name, payment_status,
    created_at::DATE AS order_date, delivered_at::DATE AS invoice_date, days AS days_outstanding,
    ['0-30 days', '31-60 days', '61-90 days', '90+ days', 'Unknown'][bucket_sort] AS bucket, bucket_sort,
    total_price AS amount
FROM (
    SELECT *, ({TODAY} - delivered_at::DATE)::INT AS days,
        CASE WHEN days < 0 THEN 5 WHEN days <= 30 THEN 1 WHEN days <= 60 THEN 2 WHEN days <= 90 THEN 3
            ELSE 4 END AS bucket_sort
    FROM {PROCURE_ORDERS})
WHERE lower(payment_method) = 'credit' AND lower(order_status) = 'delivered'
    AND lower(payment_status) IS DISTINCT FROM 'paid' AND delivered_at IS NOT NULL
"""


def _address(key: str) -> str:
    """Extract an address field. DuckDB parses unquoted NaN as a number, distinguishing it from the string."""
    address = valid_json_or_null("address", "OBJECT")
    return f"CASE WHEN ({address}->'{key}')::VARCHAR != 'NaN' THEN {address}->>'{key}' END AS {key}"


FACT_MARKETPLACE_ORDERS = f"""
SELECT order_id, created_at::DATE AS order_date, created_at AS order_at, customer_id, customer_name,
    branch_id, branch_name, order_type, delivery_type, order_status, channel,
    {_address('lga')}, {_address('state')}, payment_method, payment_status, 1::BIGINT AS total_orders,
    total_price AS total_sales, discount AS total_discount, delivery_fee AS total_delivery_fee,
    service_charge AS total_service_charge, subtotal AS total_subtotal
FROM {MARKET_ORDERS} {_WITH_NAMES}
"""

FACT_ORDER_PRODUCT_DETAILS = f"""
SELECT order_id, product_id, {field('productDetails.name')} AS product_name, category_id,
    {field('productDetails.branch')} AS product_branch_id,
    {field('productDetails.customer')} AS product_customer_id,
    coalesce({field('unit')}, {field('productDetails.unit')}) AS unit,
    category_name, customer_id, branch_id, updated_at, sum(quantity)::BIGINT AS total_quantity,
    sum(price)::DECIMAL(28,2) AS total_unit_price,
    sum(price::DECIMAL(28,2) * quantity)::DECIMAL(28,2) AS total_price
FROM (SELECT *, {field('productDetails.category')} AS category_id FROM {order_dishes_sql(MARKET_ORDERS)})
LEFT JOIN {_category_names('menucategories')} USING (category_id)
GROUP BY ALL
"""

ORDER_LINE_ITEMS_REPORT = f"""
SELECT order_id, line_no, order_ref, customer_id, business_name,
    coalesce(nullif(trim(diner, ' '), ''), 'Guest') AS diner_name, order_status, payment_status,
    payment_method, order_type AS channel, delivery_type,
    CASE {TODAY} - created_at::DATE WHEN 0 THEN 'Today' WHEN 1 THEN 'Yesterday'
        ELSE strftime(created_at, '%b %d, %Y') END AS created_label,
    updated_at, product_id, {field('productDetails.name')} AS product_name, quantity, price,
    (price::DECIMAL(28,2) * quantity)::DECIMAL(28,2) AS amount,
    {sort_json_keys(field('productDetails.discounts'))} AS discounts
FROM {order_dishes_sql(MARKET_ORDERS)}
LEFT JOIN (SELECT customer_id, business_name FROM market_customers) USING (customer_id)
LEFT JOIN (
    SELECT id AS user_id, concat({text_field('firstName')}, ' ', {text_field('lastName')}) AS diner
    FROM {latest_documents_sql('users')}) USING (user_id)
"""


def _step_time(title: str, key: str) -> str:
    first_match = f"([step FOR step IN steps IF json_extract_string(step, '$.title') = '{title}'][1]->>'{key}')"
    return f"{local_timestamp(first_match)} AS {title}_at"


FACT_MARKETPLACE_TIMELINE = f"""
SELECT order_id, customer_id, customer_name, branch_id, branch_name, user_id, order_status, delivery_type,
    duration_min, created_at, {_step_time('accepted', 'createdAt')},
    {_step_time('preparing', 'updatedAt')}, {_step_time('ready', 'updatedAt')},
    {_step_time('shipped', 'updatedAt')}, {_step_time('delivered', 'updatedAt')},
    (epoch_us(delivered_at) - epoch_us(accepted_at)) / 6e7 AS fulfillment_minutes
FROM (SELECT *, json_extract({valid_json_or_null('timeline', 'ARRAY')}, '$[*]') AS steps FROM {MARKET_ORDERS})
{_WITH_NAMES}
"""

FACT_PLATFORM_FEE = f"""
SELECT {time_field('createdAt')}::DATE AS fee_date, sum({money_field('amount')})::DECIMAL(28,2) AS amount
FROM {latest_documents_sql('revenueledgers')}
GROUP BY ALL
"""

FACT_WALLET_BALANCES = f"""
SELECT customer_id, branch_id, {flag('j', 'active')} AS is_active,
    {time_field('createdAt')}::DATE AS created_date, customer_name, branch_name,
    sum({money_field('balance')})::DECIMAL(28,2) AS total_balance,
    sum({money_field('currentBalance')})::DECIMAL(28,2) AS total_current_balance,
    sum({money_field('tempBalance')})::DECIMAL(28,2) AS total_temp_balance
FROM (
    SELECT j, {text_field('customer')} AS customer_id, {text_field('branch')} AS branch_id
    FROM {latest_documents_sql('wallets')}) {_WITH_NAMES}
GROUP BY ALL
"""

FACT_PRODUCTS_REVENUE = f"""
SELECT order_id, line_no, coalesce(line.product_id, catalog_id) AS product_id, {_BUYER} AS customer_id,
    created_at::DATE AS order_date, updated_at::DATE AS updated_date, year(created_at)::INT AS year_no,
    month(created_at)::INT AS month_no, day(created_at)::INT AS day_no,
    rpad(dayname(created_at), 9, ' ') AS weekday, total_price AS revenue, service_charge, delivery_fee,
    {number('line.product.discount_price')} AS discount_price,
    {number('line.product.actual_price')} AS actual_price, quantity, order_status
FROM {order_lines_sql(PROCURE_ORDERS)}
"""

_NAMED_RECEIPTS = f"""(SELECT * REPLACE ({_BUYER} AS customer_id) FROM {PROCURE_ORDERS})
LEFT JOIN (SELECT customer_id, business_name AS customer_name FROM procure_customers) USING (customer_id)"""

FACT_RECEIPTS_REVENUE = f"""
SELECT order_id, customer_id, customer_name, order_status, coupon, subtotal, delivery_fee, service_charge,
    total_price, created_at, created_at::DATE AS created_date, updated_at::DATE AS updated_date,
    delivered_at::DATE AS delivered_date
FROM {_NAMED_RECEIPTS}
"""


def timelines_query(orders: str) -> str:
    """Build the query for the milestone timestamps of procurement ``orders``."""
    return f"""
SELECT *, (epoch_us(delivered_at) - epoch_us(created_at)) / 6e7 AS fulfillment_minutes,
    coalesce(fulfillment_minutes <= 1440, false)::INT AS delivered_on_time,
    (cancelled_at IS NOT NULL)::INT AS is_cancelled
FROM (
    SELECT order_id, o.created_at, min(e.created_at) FILTER (title = 'accepted') AS accepted_at,
        max(e.created_at) FILTER (title = 'delivered') AS delivered_at,
        max(e.created_at) FILTER (title = 'cancelled') AS cancelled_at,
        max(description) FILTER (title = 'cancelled') AS cancelled_reason
    FROM {orders} o LEFT JOIN procure_timelines e USING (order_id)
    GROUP BY ALL)
"""


FACT_PROCUREMENT_TIMELINES = timelines_query(PROCURE_ORDERS)

FACT_FULFILLMENT_SUMMARY = f"""
SELECT cancelled_reason, count(*) AS total_orders, avg(fulfillment_minutes) AS avg_fulfillment_minutes,
    100 * avg(delivered_on_time) AS on_time_pct, 100 * avg(is_cancelled) AS cancelled_pct
FROM ({FACT_PROCUREMENT_TIMELINES})
GROUP BY ALL
"""


def _activity_query(grain: str) -> str:
    is_delivered = "order_status IN ('delivered', 'DELIVERED')"
    month = "strftime(created_at, '%Y-%m')"
    return f"""
SELECT {grain}, customer_name, count(*) AS total_orders, count(*) - count(DISTINCT {month}) AS repeat_orders,
    count(*) FILTER ({is_delivered}) AS orders_delivered,
    count(*) FILTER (order_status IN ('cancelled', 'CANCELLED')) AS orders_cancelled,
    max(created_at) FILTER ({is_delivered}) AS last_order_at,
    count(*) FILTER ({is_delivered} AND created_at >= TIMESTAMP '2025-05-19') > 0 AS is_active,
    count(*) FILTER ({month} = '2025-05') AS orders_last_month,
    count(*) FILTER ({month} = '2025-04') AS orders_two_months_ago,
    count(*) FILTER ({month} = '2025-03') AS orders_three_months_ago
FROM {_NAMED_RECEIPTS}
GROUP BY ALL
"""


FACT_CUSTOMER_ACTIVITY = _activity_query("customer_id, created_at AS order_at")

FACT_LAST_ORDER = _activity_query("customer_id")
