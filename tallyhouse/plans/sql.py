"""DuckDB reference queries that the tests use to verify the pipeline job summaries."""

from tallyhouse.gold import sql as gold
from tallyhouse.landing.sql import (
    BANK_RUN,
    CARD_ID,
    CARD_RUN,
    WALLET_RUN,
    order_run_ctes,
)
from tallyhouse.reports import sql as reports
from tallyhouse.sources.sql import (
    BANK_TRANSACTIONS,
    MARKET_ORDERS,
    PROCURE_ORDERS,
    RECORDS,
    latest,
    money_field,
    records,
    text,
    text_field,
    time_field,
    total,
    local_timestamp,
)


def _source_summary(
    run_order: int, source: str, run_ctes: str, stored_id: str, batch_id: str
) -> str:
    return f"""(
    WITH {run_ctes}
    SELECT '{source}' AS source, {run_order} AS run_order,
        CASE WHEN (FROM start) IS NULL THEN 'full' ELSE 'incremental' END AS mode, (FROM start) AS fetch_from,
        count(*) FILTER (NOT known) AS rows_inserted, count(*) FILTER (known) AS rows_updated,
        (SELECT count(*) FROM stored) + rows_inserted AS rows_total,
        CASE count(*) WHEN 0 THEN 'empty' ELSE 'success' END AS status
    FROM (SELECT {batch_id} IN (SELECT {stored_id} FROM stored) AS known FROM batch))"""


SCHEDULED_LANDING_RUN = " UNION ALL ".join(
    (
        _source_summary(
            1, "marketplace", order_run_ctes("market_orders", 2), "order_id", "order_id"
        ),
        _source_summary(
            2,
            "procurement",
            order_run_ctes("procure_orders", 7),
            "order_id",
            "order_id",
        ),
        _source_summary(3, "bank", BANK_RUN, "txn_id", "id"),
        _source_summary(4, "card_gateway", CARD_RUN, "txn_id", CARD_ID),
        _source_summary(5, "wallet_gateway", WALLET_RUN, "id", "id"),
    )
)


def _catch_up_sql(
    source: str,
    first_run_ctes: str,
    stored_columns: str,
    fetched_columns: str,
    fetch_log: str,
) -> str:
    """Build the query for a source's records after a catch-up run over its entire ``fetch_log``.

    Both column lists must select the record ID, load_seq, place, status and event time, in that order.
    """
    columns = "record_id, load_seq, place, status, happened_at"
    in_window = "record_id IS NOT NULL AND ((FROM wider) IS NULL OR happened_at >= (FROM wider))"
    return f"""(
    WITH {first_run_ctes},
    seeded ({columns}) AS (SELECT {stored_columns} FROM stored),
    first_batch ({columns}) AS (SELECT {fetched_columns} FROM batch),
    fetches ({columns}) AS (SELECT {fetched_columns} FROM {fetch_log}),
    held AS (FROM first_batch UNION ALL FROM seeded ANTI JOIN first_batch USING (record_id)),
    wider AS (SELECT max(happened_at) - INTERVAL 365 DAY FROM held),
    winners AS (
        SELECT again.*, CASE WHEN held.record_id IS NULL THEN 'inserted' ELSE 'updated' END AS action
        FROM {latest('fetches', 'record_id', in_window, 'load_seq DESC, place DESC')} again
        LEFT JOIN held ON held.record_id = again.record_id
        WHERE held.place IS NULL OR again.load_seq > held.load_seq)
    SELECT '{source}' AS source, record_id::VARCHAR AS record_id, load_seq, status, action
    FROM (FROM winners UNION ALL SELECT *, 'kept' FROM held ANTI JOIN winners USING (record_id)))"""


def _exported_payment_columns(time_column: str) -> str:
    """Build an exported payment's select list. Its page position is NULL, so any fetched record overwrites it."""
    return f"txn_id, load_seq, NULL::BIGINT, {text('txn_status')}, {local_timestamp(time_column)}"


def _payment_columns(record_id: str, time_key: str) -> str:
    return (
        f"{record_id}, load_seq, place, {text_field('status')}, {time_field(time_key)}"
    )


def _provider_payments_sql(provider: str) -> str:
    return f"(FROM {RECORDS} WHERE provider = '{provider}' AND feed = 'transactions')"


_ORDER_COLUMNS = f"order_id, load_seq, 0, {text('order_status')}, updated_at"
_BANK_PAYMENT_COLUMNS = _payment_columns("id", "initiatedAt")
_CARD_PAYMENT_COLUMNS = _payment_columns(CARD_ID, "created_at")
_WALLET_PAYMENT_COLUMNS = _payment_columns("id", "transactionDate")

LANDING_CATCH_UP = " UNION ALL ".join(
    (
        _catch_up_sql(
            "marketplace",
            order_run_ctes("market_orders", 2),
            _ORDER_COLUMNS,
            _ORDER_COLUMNS,
            "market_orders",
        ),
        _catch_up_sql(
            "procurement",
            order_run_ctes("procure_orders", 7),
            _ORDER_COLUMNS,
            _ORDER_COLUMNS,
            "procure_orders",
        ),
        _catch_up_sql(
            "bank",
            BANK_RUN,
            _exported_payment_columns("initiated_at"),
            _BANK_PAYMENT_COLUMNS,
            _provider_payments_sql("bank"),
        ),
        _catch_up_sql(
            "card_gateway",
            CARD_RUN,
            _exported_payment_columns("created_at"),
            _CARD_PAYMENT_COLUMNS,
            _provider_payments_sql("card"),
        ),
        _catch_up_sql(
            "wallet_gateway",
            WALLET_RUN,
            _WALLET_PAYMENT_COLUMNS,
            _WALLET_PAYMENT_COLUMNS,
            _provider_payments_sql("wallet"),
        ),
    )
)


def _vault_rows(
    run_ctes: str, key: str, watermark_expr: str, is_refreshed: bool
) -> str:
    """Build the query for a landing run's initial rows, upserting those past the watermark if ``is_refreshed``."""
    return f"""(
    WITH {run_ctes}, changes AS (FROM landed WHERE {is_refreshed} AND {watermark_expr} > (SELECT max({watermark_expr}) FROM stored))
    FROM changes UNION ALL BY NAME FROM stored ANTI JOIN changes USING ({key}))"""


_BANK_KEYS = {
    "account_id": "accountId",
    "txn_type": "type",
    "txn_status": "status",
    "amount": "amount",
    "narration": "narration",
    "initiated_at": "initiatedAt",
    "completed_at": "completedAt",
}
_BANK_LANDING = f"""{BANK_RUN}, landed AS (
    SELECT id AS txn_id, {', '.join(f'{text_field(key)} AS {name}' for name, key in _BANK_KEYS.items())} FROM batch)"""

_HEADLINE_METRICS = f"""
    overview.orders, overview.revenue, overview.cogs, overview.gross_profit, overview.expenses,
    spent.fixed_total AS fixed_expenses, owed.total_ar, owed.oldest_days, owed.dso_days,
    cash.current_balance, cash.closing_balance, cash.opening_balance, cash.runway_days,
    (SELECT count(*) FROM ({gold.FACT_PRODUCTS_REVENUE})) AS product_lines
FROM ({reports.KPI_OVERVIEW}) overview, ({reports.EXPENSE_KPI}) spent, ({reports.AR_KPI}) owed,
    ({reports.CASH_KPI}) cash"""


def _cycle_sql(cycle_no: int) -> str:
    """Build a cycle's headline metrics query, pointing the report queries at its vault instead of the exports."""
    has_landed = cycle_no > 1
    accounts_sql = records(f"provider = 'bank' AND feed = 'accounts' AND {has_landed}")
    vault_queries = {
        MARKET_ORDERS: _vault_rows(
            order_run_ctes("market_orders", 2), "order_id", "updated_at", has_landed
        ),
        PROCURE_ORDERS: _vault_rows(
            order_run_ctes("procure_orders", 7),
            "order_id",
            "updated_at::DATE",
            has_landed,
        ),
        BANK_TRANSACTIONS: _vault_rows(
            _BANK_LANDING, "txn_id", local_timestamp("initiated_at"), has_landed
        ),
        "bank_accounts": f"(SELECT id AS account_id, {money_field('currentBalance')} current_balance FROM {accounts_sql})",
    }
    ctes, metrics_sql = [], _HEADLINE_METRICS
    for i, (export_sql, vault_sql) in enumerate(vault_queries.items()):
        ctes.append(f"vault_{i} AS MATERIALIZED {vault_sql}")
        metrics_sql = metrics_sql.replace(export_sql, f"(FROM vault_{i})")
    return f"(WITH {', '.join(ctes)} SELECT {cycle_no} AS cycle_no, {metrics_sql})"


LANDING_TO_DASHBOARD = f"{_cycle_sql(1)} UNION ALL {_cycle_sql(2)}"


def _control_totals_sql(tables: dict[str, tuple[str, str | None]], columns: str) -> str:
    selects = (
        f"SELECT '{name}', count(*), {total(amount_column) if amount_column else 'NULL::DECIMAL(28,2)'} FROM ({query})"
        for name, (query, amount_column) in tables.items()
    )
    return f"FROM ({' UNION ALL '.join(selects)}) totals ({columns})"


_GOLD_CONTROL_COLUMNS = {
    "dim_customers_unified": None,
    "dim_marketplace_customers": None,
    "dim_procurement_customers": None,
    "dim_procurement_products": None,
    "dim_marketplace_products": None,
    "dim_branches": None,
    "dim_discounts": None,
    "fact_revenue": "revenue",
    "fact_profitability": "gross_profit",
    "fact_ar_aging": "amount",
    "fact_expenses": "amount",
    "fact_cash_flow": "net_movement",
    "fact_cash_position": "net_movement",
    "fact_marketplace_orders": "total_sales",
    "fact_order_product_details": None,
    "order_line_items_report": None,
    "fact_marketplace_timeline": None,
    "fact_platform_fee": "amount",
    "fact_wallet_balances": None,
    "fact_products_revenue": None,
    "fact_receipts_revenue": None,
    "fact_procurement_timelines": None,
    "fact_fulfillment_summary": None,
    "fact_customer_activity": None,
    "fact_last_order": None,
}

WAREHOUSE_BUILD = _control_totals_sql(
    {
        name: (getattr(gold, name.upper()), amount_column)
        for name, amount_column in _GOLD_CONTROL_COLUMNS.items()
    },
    "table_name, row_count, control_total",
)

_DAILY_CASH = f"FROM ({gold.FACT_CASH_POSITION}) WHERE position_date BETWEEN '2025-01-01' AND '2025-06-30'"

DASHBOARD_REFRESH = _control_totals_sql(
    {
        "daily_cash": (_DAILY_CASH, "net_movement"),
        "top_customers_profit": (reports.TOP_CUSTOMERS_PROFIT, "revenue"),
        "expenses_by_category": (reports.EXPENSES_BY_CATEGORY, "amount"),
        "expense_detail": (reports.EXPENSE_DETAIL, "amount"),
        "ar_top_customers": (reports.AR_TOP_CUSTOMERS, "outstanding"),
        "ar_overdue_export": (reports.AR_OVERDUE_EXPORT, "amount"),
        "ar_detail": (reports.AR_DETAIL, "amount"),
    },
    "export_name, row_count, amount_total",
)

MARKETPLACE_LAND_AND_BUILD = f"""
WITH {order_run_ctes('market_orders', 1)}
SELECT created_at::DATE AS order_date, order_status, count(*) AS orders,
    count(DISTINCT customer_id) FILTER (customer_id IN (SELECT customer_id FROM market_customers))
        AS restaurants,
    {total('total_price')} AS total_sales, {total('service_charge')} AS service_charge
FROM landed
GROUP BY order_date, order_status
"""

PROCUREMENT_LAND_AND_BUILD = f"""
WITH {order_run_ctes('procure_orders', 1)}
SELECT date_trunc('month', landed.created_at)::DATE AS order_month, count(*) AS orders,
    {total('total_price')} AS total_price, sum(delivered_on_time)::BIGINT AS on_time_orders,
    sum(is_cancelled)::BIGINT AS cancelled_orders
FROM landed JOIN ({gold.timelines_query('landed')}) USING (order_id)
GROUP BY ALL
"""
