"""DuckDB reference queries that give the expected results of the streaming jobs in tests."""

from tallyhouse.gold.sql import FACT_EXPENSES, FLOWS, settled
from tallyhouse.sources.sql import (
    BANK_TRANSACTIONS,
    MARKET_ORDERS,
    money_field,
    records,
    text,
    text_field,
    total,
)

STREAM_ORDER_UPSERT = f"""
SELECT order_id, load_seq, fetched_at, {text('customer_id')} AS customer_id,
    {text('order_status')} AS order_status, {text('payment_status')} AS payment_status, total_price,
    {text('customer_note')} AS customer_note, updated_at
FROM {MARKET_ORDERS}
"""

STREAM_API_LANDING = f"""
SELECT provider, feed, id AS record_id, load_seq, fetched_at, {text_field('status')} AS status,
    {money_field('amount')} AS amount
FROM {records('true')}
"""

STREAM_CASH_POSITION = f"""
SELECT *, (sum(inflow - outflow) OVER (PARTITION BY account_id ORDER BY position_date))::DECIMAL(28,2)
    AS cumulative_net
FROM (
    SELECT account_id, txn_date AS position_date, {FLOWS}, count(*) AS txn_count
    FROM {settled(BANK_TRANSACTIONS)} GROUP BY ALL)
"""

STREAM_MONTHLY_EXPENSES = f"""
SELECT expense_month, category, count(*) AS txn_count, {total('amount')} AS amount, {total('fee')} AS fees
FROM ({FACT_EXPENSES})
GROUP BY ALL
"""

STREAM_ORDER_MILESTONES = """
SELECT order_id, count(*) AS event_count, min(created_at) AS first_event_at,
    min(created_at) FILTER (title = 'accepted') AS accepted_at,
    max(created_at) FILTER (title = 'delivered') AS delivered_at,
    max(created_at) FILTER (title = 'cancelled') AS cancelled_at,
    last(title ORDER BY created_at, event_id) FILTER (created_at IS NOT NULL) AS last_title
FROM procure_timelines
WHERE order_id IS NOT NULL
GROUP BY order_id
"""
