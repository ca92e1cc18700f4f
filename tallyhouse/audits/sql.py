"""DuckDB reference queries that provide expected results for the audit tests."""

from tallyhouse.refresh.sql import refresh_ctes
from tallyhouse.sources.sql import (
    BANK_TRANSACTIONS,
    CARD_TRANSACTIONS,
    MARKET_ORDERS,
    PROCURE_ORDERS,
    latest_documents_sql,
    money_field,
    rounded_ratio,
    text_field,
    total,
    local_timestamp,
)


def _drift_query(
    log_table: str, key: str, time_expr: str, status_column: str, *detail_columns: str
) -> str:
    is_changed = " OR ".join(
        f"b.{column} IS DISTINCT FROM r.{column}"
        for column in (status_column, *detail_columns)
    )
    return f"""(
    WITH {refresh_ctes(log_table, key, time_expr)}
    SELECT '{log_table}' AS source_table, r.{key} AS record_id,
        CASE WHEN b.{key} IS NULL THEN 'missing' ELSE 'stale' END AS drift,
        b.{status_column} AS stored_status, r.{status_column} AS current_status
    FROM (FROM rebuilt ANTI JOIN changes USING ({key})) r LEFT JOIN built b ON b.{key} = r.{key}
    WHERE b.{key} IS NULL OR {is_changed})"""


_ORDER_STATE_COLUMNS = ("order_status", "payment_status", "total_price")

REFRESH_DRIFT_AUDIT = " UNION ALL ".join(
    (
        _drift_query("market_orders", "order_id", "updated_at", *_ORDER_STATE_COLUMNS),
        _drift_query(
            "procure_orders", "order_id", "updated_at::DATE", *_ORDER_STATE_COLUMNS
        ),
        _drift_query(
            "bank_transactions",
            "txn_id",
            local_timestamp("initiated_at"),
            "txn_status",
            "amount",
            "completed_at",
        ),
    )
)

LOOKBACK_MISS_AUDIT = f"""
WITH fetched (source_table, load_seq, fetched_at, id, time, days) AS (
    SELECT 'market_orders', load_seq, fetched_at, order_id, updated_at, 2 FROM market_orders
    UNION SELECT 'procure_orders', load_seq, fetched_at, order_id, updated_at, 7 FROM procure_orders
    UNION SELECT 'bank_transactions', load_seq, fetched_at, txn_id, {local_timestamp('initiated_at')}, 1
        FROM bank_transactions
    UNION SELECT 'card_transactions', load_seq, fetched_at, txn_id::VARCHAR, {local_timestamp('created_at')}, 3
        FROM card_transactions),
marked AS (
    SELECT *, max(time) OVER (PARTITION BY source_table ORDER BY fetched_at
        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP) AS mark
    FROM fetched)
SELECT source_table, date_trunc('month', fetched_at)::DATE AS fetch_month, count(*) AS rows_fetched,
    count(*) - count(time) AS rows_untimed, count(*) FILTER (missed) AS rows_missed,
    count(DISTINCT id) FILTER (missed) AS ids_missed,
    max(epoch_us(mark) - epoch_us(time)) FILTER (missed) / 864e8 AS max_days_behind
FROM (SELECT *, time < mark - to_days(days) AS missed FROM marked)
GROUP BY ALL
"""

CARD_ORDER_RECONCILIATION = f"""
SELECT payment_ref, coalesce(o.n, 0) AS orders, coalesce(p.n, 0) AS payments,
    coalesce(ordered, 0) AS order_total, coalesce(paid, 0) AS paid_total, coalesce(charged, 0) AS fee_total,
    CASE WHEN o.n IS NULL THEN 'no_order' WHEN p.n IS NULL THEN 'no_payment'
        WHEN o.n + p.n > 2 THEN 'multiple' WHEN ordered != paid THEN 'amount_differs'
        ELSE 'matched' END AS outcome
FROM (
    SELECT gateway_ref AS payment_ref, count(*) AS n, {total('total_price')} AS ordered
    FROM {MARKET_ORDERS} WHERE gateway_ref IS NOT NULL GROUP BY ALL) o
FULL JOIN (
    SELECT txn_ref AS payment_ref, count(*) AS n, {total('amount * 0.01')} AS paid,
        {total('fees * 0.01')} AS charged
    FROM {CARD_TRANSACTIONS} WHERE txn_status = 'success' AND txn_ref IS NOT NULL GROUP BY ALL) p
USING (payment_ref)
"""

PLATFORM_FEE_RECONCILIATION = f"""
SELECT order_ref, coalesce(o.n, 0) AS orders, coalesce(l.n, 0) AS ledger_entries,
    coalesce(charged, 0) AS service_charge, coalesce(booked, 0) AS ledger_amount,
    (ledger_amount - service_charge)::DECIMAL(28,2) AS difference,
    CASE WHEN l.n IS NULL THEN 'no_ledger_entry' WHEN o.n IS NULL THEN 'no_delivered_order'
        ELSE 'amount_differs' END AS issue
FROM (
    SELECT order_ref, count(*) AS n, {total('service_charge')} AS charged
    FROM {MARKET_ORDERS} WHERE lower(order_status) = 'delivered' GROUP BY ALL) o
FULL JOIN (
    SELECT {text_field('reference')} AS order_ref, count(*) AS n, {total(money_field('amount'))} AS booked
    FROM {latest_documents_sql('revenueledgers')} GROUP BY ALL) l
USING (order_ref)
WHERE order_ref IS NOT NULL AND difference != 0
"""


def _foreign_key_query(
    table: str, column: str, target_table: str, fk_sql: str, pk_sql: str
) -> str:
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, '{target_table}' AS target_table, count(*) AS linked_rows,
    count(*) FILTER (broken) AS broken_rows, count(DISTINCT id) FILTER (broken) AS broken_ids,
    {rounded_ratio('broken_rows', 'linked_rows')} AS broken_pct
FROM (SELECT id, id NOT IN (SELECT {pk_sql}) AS broken FROM (SELECT {fk_sql}) uses (id) WHERE id IS NOT NULL)
HAVING count(*) > 0
"""


_RESTAURANT_IDS = "customer_id FROM market_customers"
_BRANCH_IDS = f"id FROM {latest_documents_sql('branches')}"
_WALLETS = latest_documents_sql("wallets")

BROKEN_LINK_AUDIT = "UNION ALL".join(
    _foreign_key_query(*fk_spec.split(), *sql_fragments)
    for fk_spec, sql_fragments in {
        "marketplace.orders customer_id marketplace.customers": (
            f"customer_id FROM {MARKET_ORDERS}",
            _RESTAURANT_IDS,
        ),
        "marketplace.orders branch_id marketplace.branches": (
            f"branch_id FROM {MARKET_ORDERS}",
            _BRANCH_IDS,
        ),
        "marketplace.orders user_id marketplace.users": (
            f"user_id FROM {MARKET_ORDERS}",
            f"id FROM {latest_documents_sql('users')}",
        ),
        "marketplace.wallets customer_id marketplace.customers": (
            f"{text_field('customer')} FROM {_WALLETS}",
            _RESTAURANT_IDS,
        ),
        "marketplace.wallets branch_id marketplace.branches": (
            f"{text_field('branch')} FROM {_WALLETS}",
            _BRANCH_IDS,
        ),
        "procurement.receipts customer_id procurement.customers": (
            f"coalesce(customer_id, business_id) FROM {PROCURE_ORDERS}",
            "customer_id FROM procure_customers",
        ),
        "procurement.timelines order_id procurement.receipts": (
            "order_id FROM procure_timelines",
            "order_id FROM procure_orders",
        ),
        "procurement.products category_id procurement.categories": (
            "category_id FROM procure_products",
            f"id FROM {latest_documents_sql('categories')}",
        ),
        "bank.transactions account_id bank.accounts": (
            f"account_id FROM {BANK_TRANSACTIONS}",
            "account_id FROM bank_accounts",
        ),
    }.items()
)
