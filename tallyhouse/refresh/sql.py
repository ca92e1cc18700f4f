"""DuckDB reference queries that the tests use to verify the incrementally refreshed tables."""

from tallyhouse.sources.sql import (
    CUTOVER,
    MARKET_ORDERS,
    latest_documents_sql,
    order_dishes_sql,
    latest,
    order_lines_sql,
    money,
    money_field,
    time_field,
    local_timestamp,
)

_IS_HISTORY = f"fetched_at < {CUTOVER}"


def refresh_ctes(fetch_log: str, key: str, watermark_expr: str) -> str:
    """Return the ``built``, ``rebuilt``, ``changes`` and ``refreshed_rows`` CTEs for one incremental refresh."""
    return f"""
    built AS {latest(fetch_log, key, _IS_HISTORY)}, rebuilt AS {latest(fetch_log, key)},
    changes AS (FROM rebuilt WHERE {watermark_expr} > (SELECT max({watermark_expr}) FROM built)),
    refreshed_rows AS (
        SELECT *, true AS refreshed FROM changes
        UNION ALL SELECT *, false FROM built ANTI JOIN changes USING ({key}))"""


REFRESH_MARKETPLACE_ORDERS = f"""
WITH {refresh_ctes('market_orders', 'order_id', 'updated_at')}
SELECT order_id, customer_id, order_status, payment_status, total_price, created_at, updated_at, refreshed
FROM refreshed_rows
"""

REFRESH_PROCUREMENT_LINES = f"""
WITH {refresh_ctes('procure_orders', 'order_id', 'updated_at::DATE')}
SELECT order_id, line_no, coalesce(customer_id, business_id) AS customer_id,
    coalesce(line.product_id, catalog_id) AS product_id, quantity, payment_status, total_price,
    updated_at::DATE AS updated_date, refreshed
FROM {order_lines_sql('refreshed_rows')}
"""

REFRESH_BANK_TRANSACTIONS = f"""
WITH {refresh_ctes('bank_transactions', 'txn_id', local_timestamp('initiated_at'))}
SELECT txn_id, account_id, txn_type, txn_status, {money('amount')} AS amount, {money('fee')} AS fee,
    {local_timestamp('initiated_at')} AS initiated_at, {local_timestamp('completed_at')} AS completed_at, refreshed
FROM refreshed_rows
"""

REFRESH_ORDER_LINE_ITEMS = f"""
WITH built AS {order_dishes_sql(latest('market_orders', 'order_id', _IS_HISTORY))},
changes AS (FROM {order_dishes_sql(MARKET_ORDERS)} WHERE updated_at > (SELECT max(updated_at) FROM built))
SELECT order_id, refreshed, line_no, order_ref, product_id, quantity, price, order_status, updated_at
FROM (
    SELECT *, true AS refreshed FROM changes
    UNION ALL SELECT *, false FROM built ANTI JOIN changes USING (order_ref, product_id))
"""


def _fee_entries_sql(predicate: str) -> str:
    return f"""(
    SELECT {time_field('createdAt')}::DATE AS fee_date, {money_field('amount')} AS entry,
        {time_field('updatedAt')} AS updated_at
    FROM {latest_documents_sql('revenueledgers', predicate)})"""


REFRESH_PLATFORM_FEE = f"""
WITH built AS (SELECT fee_date, sum(entry)::DECIMAL(28,2) AS amount FROM {_fee_entries_sql(_IS_HISTORY)} GROUP BY ALL),
recomputed AS (
    SELECT fee_date, sum(entry)::DECIMAL(28,2) AS amount, true AS refreshed,
        (sum(entry) FILTER (changed))::DECIMAL(28,2) AS changed_amount
    FROM (SELECT *, updated_at > (SELECT max(fee_date)::TIMESTAMP FROM built) AS changed FROM {_fee_entries_sql('true')})
    GROUP BY fee_date HAVING bool_or(changed))
FROM recomputed
UNION ALL
SELECT *, false, NULL FROM built ANTI JOIN recomputed r ON built.fee_date IS NOT DISTINCT FROM r.fee_date
"""
