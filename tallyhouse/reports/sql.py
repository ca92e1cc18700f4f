"""DuckDB SQL reference implementations of the reports, used for expected results in tests."""

from tallyhouse.gold.sql import (
    FACT_AR_AGING,
    FACT_CASH_POSITION,
    FACT_EXPENSES,
    FLOWS,
    SALES,
    settled,
)
from tallyhouse.narrations.sql import CATEGORISED
from tallyhouse.sources.sql import BANK_TRANSACTIONS, rounded_ratio, total


def _with_period_flags(rows: str, day: str) -> str:
    """Add current and previous period flags (``now``, ``prev``) and month columns to ``rows``."""
    return f"""(
    SELECT *, {day} BETWEEN '2025-01-01' AND '2025-06-30' AS now,
        {day} BETWEEN '2024-07-04' AND '2024-12-31' AS prev,
        date_trunc('month', {day})::DATE AS month_start, strftime({day}, '%b %y') AS label
    FROM {rows})"""


def _safe_divide(part: str, whole: str, otherwise: str = "0") -> str:
    return f"CASE WHEN {whole} > 0 THEN ({part})::DOUBLE / ({whole})::DOUBLE ELSE {otherwise} END"


def _pct_change(name: str) -> str:
    return _safe_divide(f"100 * ({name} - prev_{name})", f"prev_{name}", "NULL")


def _margin(profit: str, revenue: str) -> str:
    return f"CASE WHEN {revenue} > 0 THEN {rounded_ratio(profit, revenue)} ELSE 0 END"


def _millions(value: str, where: str = "true") -> str:
    return f"{total(value, where)}::DOUBLE / 1e6"


_SALES = _with_period_flags(SALES, "order_date")
_EXPENSES = _with_period_flags(f"({FACT_EXPENSES})", "expense_date")
_DAYS = _with_period_flags(f"({FACT_CASH_POSITION})", "position_date")
_MOVEMENTS = _with_period_flags(settled(BANK_TRANSACTIONS), "txn_date")
_INVOICES = f"({FACT_AR_AGING})"

_MARKETPLACE = "service_line = 'marketplace'"
_PROCUREMENT = "service_line = 'procurement'"
_AGGREGATED = "lower(payment_method) IN ('mealjor', 'zimbite')"
_ON_CREDIT = "lower(payment_method) = 'credit'"
_CUSTOMER = "coalesce(nullif(trim(customer_name, ' '), ''), 'Unknown')"
_SHARE = rounded_ratio("amount", "coalesce(nullif(sum(amount) OVER (), 0), 1)")

_BURN = f"""(
    SELECT coalesce(avg(spent), 0)::DOUBLE FROM (
        SELECT sum(outflow) AS spent FROM {_DAYS} WHERE position_date >= '2025-03-30'
        GROUP BY month_start ORDER BY month_start DESC LIMIT 3))"""

KPI_OVERVIEW = f"""
WITH spending AS {_EXPENSES}
SELECT *, {_safe_divide('cash_balance', 'avg_burn', 'NULL')} AS runway_months
FROM (
    SELECT {total('revenue', 'now')} AS revenue, {total('revenue', 'prev')} AS prev_revenue,
        {total('cogs', 'now')} AS cogs, {total('gross_profit', 'now')} AS gross_profit,
        {total('gross_profit', 'prev')} AS prev_gross_profit,
        (SELECT {total('amount', 'now')} FROM spending) AS expenses,
        (SELECT {total('amount', 'prev')} FROM spending) AS prev_expenses,
        count(*) FILTER (now) AS orders, count(*) FILTER (prev) AS prev_orders,
        count(*) FILTER (now AND {_MARKETPLACE}) AS marketplace_orders,
        count(*) FILTER (prev AND {_MARKETPLACE}) AS prev_marketplace_orders,
        count(*) FILTER (now AND {_PROCUREMENT}) AS procurement_orders,
        count(*) FILTER (prev AND {_PROCUREMENT}) AS prev_procurement_orders,
        (SELECT coalesce(arg_max(cumulative_net, position_date), 0) FROM {_DAYS}) AS cash_balance,
        (SELECT {total('amount')} FROM {_INVOICES}) AS ar_total,
        (SELECT count(*) FROM {_INVOICES}) AS ar_invoices, {_BURN} AS avg_burn
    FROM {_SALES})
"""

_NOW = "day BETWEEN start_date AND end_date"
_PREV = "day BETWEEN prev_start AND prev_end"

KPI_CHANGES_BY_PERIOD = f"""
WITH periods AS (
    SELECT period_kind, first_day::DATE AS start_date, last_day::DATE AS end_date,
        start_date - 1 - greatest(end_date - start_date, 1)::INT AS prev_start, start_date - 1 AS prev_end
    FROM (VALUES
        ('Month to Date', '2025-06-01', '2025-06-30'), ('Last 30 Days', '2025-05-31', '2025-06-30'),
        ('Last 90 Days', '2025-04-01', '2025-06-30'), ('This Year', '2025-01-01', '2025-06-30'),
        ('Last 12 Months', '2024-06-30', '2025-06-30'), ('All Time', '2020-01-01', '2025-06-30'),
        ('Custom Range', '2025-03-31', '2025-03-31')) bounds (period_kind, first_day, last_day)),
entries AS (
    SELECT order_date AS day, order_id, revenue AS earned, gross_profit AS profit FROM {SALES}
    UNION ALL BY NAME SELECT expense_date AS day, amount AS spent FROM ({FACT_EXPENSES})),
sums AS (
    SELECT periods.*, {total('earned', _NOW)} AS revenue, {total('earned', _PREV)} AS prev_revenue,
        {total('profit', _NOW)} AS gross_profit, {total('profit', _PREV)} AS prev_gross_profit,
        {total('spent', _NOW)} AS expenses, {total('spent', _PREV)} AS prev_expenses,
        count(order_id) FILTER ({_NOW}) AS orders, count(order_id) FILTER ({_PREV}) AS prev_orders
    FROM periods LEFT JOIN entries ON day BETWEEN prev_start AND end_date
    GROUP BY ALL)
SELECT period_kind, start_date, end_date, prev_start, prev_end, revenue, gross_profit, expenses, orders,
    {_safe_divide('revenue', 'orders')} AS avg_order_value, {_safe_divide('100 * gross_profit', 'revenue')} AS margin_pct,
    {_pct_change('revenue')} AS revenue_change_pct, {_pct_change('gross_profit')} AS gross_profit_change_pct,
    {_pct_change('orders')} AS orders_change_pct, {_pct_change('expenses')} AS expenses_change_pct,
    margin_pct - nullif({_safe_divide('100 * prev_gross_profit', 'prev_revenue')}, 0) AS margin_change_pp
FROM sums
"""

MONTHLY_REVENUE_VS_EXPENSES = f"""
SELECT month_start, label, {_millions('revenue')} AS revenue_m, {_millions('amount')} AS expenses_m
FROM (FROM {_SALES} UNION ALL BY NAME FROM {_EXPENSES})
WHERE now GROUP BY ALL
"""

MONTHLY_REVENUE_BY_SERVICE = f"""
SELECT *,
    100 * sum(marketplace_m) OVER () / nullif(sum(marketplace_m + procurement_m) OVER (), 0)
        AS marketplace_share_pct,
    100 * sum(procurement_m) OVER () / nullif(sum(marketplace_m + procurement_m) OVER (), 0)
        AS procurement_share_pct
FROM (
    SELECT month_start, label, {_millions('revenue', _MARKETPLACE)} AS marketplace_m,
        {_millions('revenue', _PROCUREMENT)} AS procurement_m
    FROM {_SALES} WHERE now GROUP BY ALL)
"""

PNL_BRIDGE = f"""
SELECT unnest([1, 2, 3, 4, 5]) AS step_no,
    unnest(['Revenue', 'COGS', 'Gross Profit', 'OpEx', 'Net Position']) AS step,
    unnest([earned, -cost, profit, -spent, profit - spent])::DECIMAL(28,2) AS amount
FROM (
    SELECT {total('revenue')} AS earned, {total('cogs')} AS cost, {total('gross_profit')} AS profit,
        (SELECT {total('amount', 'now')} FROM {_EXPENSES}) AS spent
    FROM {_SALES} WHERE now)
"""

CASH_KPI = f"""
SELECT live AS current_balance, (live - later)::DECIMAL(28,2) AS closing_balance,
    (live - later - net_movement)::DECIMAL(28,2) AS opening_balance, * EXCLUDE (live, later),
    {_safe_divide('live', 'avg_burn / 30', 'NULL')} AS runway_days
FROM (
    SELECT coalesce((SELECT current_balance FROM bank_accounts ORDER BY account_id LIMIT 1), 0)
            ::DECIMAL(28,2) AS live,
        {total('net_movement', "position_date > '2025-06-30'")} AS later,
        {total('inflow', 'now')} AS inflow, {total('outflow', 'now')} AS outflow,
        {total('net_movement', 'now')} AS net_movement, {total('inflow', 'prev')} AS prev_inflow,
        {total('outflow', 'prev')} AS prev_outflow, {_BURN} AS avg_burn
    FROM {_DAYS})
"""

CASH_FLOW_TREND = f"""
SELECT *, (inflow - outflow)::DECIMAL(28,2) AS net_movement
FROM (
    SELECT 'day' AS grain, txn_date AS period_start, {FLOWS} FROM {_MOVEMENTS} WHERE now GROUP BY ALL
    UNION ALL SELECT 'month', month_start, {FLOWS} FROM {_MOVEMENTS} WHERE now GROUP BY ALL)
"""

INFLOW_BY_SOURCE = f"""
SELECT CASE
        WHEN narration ILIKE '%drucard%' THEN 'Drucard (marketplace)'
        WHEN narration ILIKE '%sefwallet%' THEN 'Sefwallet (procurement)'
        WHEN narration ILIKE '%interest capitalised%' THEN 'Bank Interest'
        WHEN narration ILIKE '%fee cashback%' OR narration ILIKE '%sms charges cashback%' THEN 'Fee Rebate'
        WHEN narration ILIKE '%transfer between customers%' THEN 'Internal Transfer'
        WHEN narration ILIKE '%inward%' THEN 'Inward Transfer'
        WHEN narration ILIKE '%ula%' THEN 'ULA Transfer'
        WHEN narration ILIKE '%account transfer%' OR narration ILIKE '%mob:%' THEN 'Mobile/Bank Transfer'
        ELSE 'Other' END AS source,
    {total('amount')} AS amount, count(*) AS txn_count
FROM {_MOVEMENTS} WHERE now AND txn_type = 'credit' GROUP BY ALL
"""

OUTFLOW_BY_CATEGORY = f"""
SELECT category, {total('amount')} AS amount, count(*) AS txn_count FROM {_EXPENSES} WHERE now GROUP BY ALL
"""

TOP_CASH_NARRATIONS = f"""
SELECT CASE txn_type WHEN 'credit' THEN 'Inflow' ELSE 'Outflow' END AS direction,
    (row_number() OVER (PARTITION BY txn_type ORDER BY amount DESC, narration NULLS LAST))::INT AS rank_no,
    coalesce(nullif(left(trim(narration, ' '), 60), ''), 'No description') AS label,
    CASE txn_type WHEN 'debit' THEN category END AS category, amount, txn_count
FROM (
    SELECT txn_type, narration, category, {total('amount')} AS amount, count(*) AS txn_count
    FROM {_with_period_flags(settled(CATEGORISED), 'txn_date')}
    WHERE now AND txn_type IN ('credit', 'debit') GROUP BY ALL)
QUALIFY rank_no <= CASE txn_type WHEN 'credit' THEN 10 ELSE 15 END
"""


def _profit_sums(prefix: str, where: str) -> str:
    sums = (
        f"{total(name, where)} AS {prefix}{name}"
        for name in ("revenue", "cogs", "gross_profit")
    )
    margin = _margin(total("gross_profit", where), total("revenue", where))
    return f"{', '.join(sums)}, count(*) FILTER ({where}) AS {prefix}orders, {margin} AS {prefix}margin_pct"


PROFIT_BY_SERVICE = f"""
SELECT *, {_safe_divide('revenue', 'orders')} AS avg_order_value, {_pct_change('revenue')} AS revenue_change_pct,
    {_pct_change('gross_profit')} AS gross_profit_change_pct
FROM (
    SELECT line AS service_line, {_profit_sums('', 'now')}, {_profit_sums('prev_', 'prev')}
    FROM (VALUES ('marketplace'), ('procurement'), ('total')) lines (line)
    LEFT JOIN {_SALES} ON line IN (service_line, 'total')
    GROUP BY line)
"""

MONTHLY_PNL = f"""
SELECT *, avg(margin_pct) OVER () AS avg_margin_pct
FROM (
    SELECT month_start, service_line, label, {_millions('revenue')} AS revenue_m,
        {_millions('gross_profit')} AS gross_profit_m,
        {_margin('sum(gross_profit)', 'sum(revenue)')} AS margin_pct
    FROM {_SALES} WHERE now GROUP BY ALL)
"""

MOM_GROWTH = f"""
SELECT month_start, label, earned::DOUBLE / 1e6 AS revenue_m, earlier::DOUBLE / 1e6 AS prev_revenue_m,
    {_margin('earned - earlier', 'earlier')} AS growth_pct
FROM (
    SELECT month_start, label, sum(revenue) AS earned, lag(sum(revenue)) OVER (ORDER BY month_start) AS earlier
    FROM {_SALES} WHERE now GROUP BY month_start, label)
"""

TOP_CUSTOMERS_PROFIT = f"""
SELECT (row_number() OVER (ORDER BY revenue DESC, customer_name, service_line))::INT AS rank_no,
    {_CUSTOMER} AS customer, service_line, revenue, gross_profit, orders,
    {rounded_ratio('gross_profit', 'revenue')} AS margin_pct, {rounded_ratio('revenue', 'all_revenue')} AS share_pct
FROM (
    SELECT service_line, customer_name, {total('revenue')} AS revenue,
        {total('gross_profit')} AS gross_profit, count(*) AS orders, sum(sum(revenue)) OVER () AS all_revenue
    FROM {_SALES} WHERE now GROUP BY service_line, customer_name)
WHERE customer_name IS NOT NULL
QUALIFY rank_no <= 20
"""

EXPENSE_KPI = f"""
SELECT *, {_safe_divide('100 * total', 'revenue')} AS expense_ratio_pct,
    {_safe_divide('100 * fixed_total', 'total')} AS fixed_pct, {_pct_change('total')} AS change_pct
FROM (
    SELECT {total('amount', 'now')} AS total,
        {total('amount', "now AND expense_type = 'Fixed'")} AS fixed_total,
        {total('amount', "now AND expense_type = 'Variable'")} AS variable_total,
        {total('amount', 'prev')} AS prev_total, (SELECT {total('revenue', 'now')} FROM {_SALES}) AS revenue,
        count(*) FILTER (now) AS txn_count
    FROM {_EXPENSES})
"""

EXPENSES_BY_GROUP = f"""
SELECT ['group_type', 'group', 'type'][1 + grouping(expense_group, expense_type)] AS level,
    expense_group, expense_type, {total('amount')} AS amount, count(*) AS txn_count
FROM {_EXPENSES} WHERE now
GROUP BY GROUPING SETS ((expense_group, expense_type), (expense_group), (expense_type))
"""

EXPENSES_BY_CATEGORY = f"""
SELECT *, {_SHARE} AS share_pct
FROM (
    SELECT category, expense_group, {total('amount')} AS amount, count(*) AS txn_count
    FROM {_EXPENSES} WHERE now GROUP BY ALL)
"""

MONTHLY_EXPENSES_BY_GROUP = f"""
SELECT month_start, expense_group, label, {_millions('amount')} AS amount_m,
    {_millions('amount', "expense_type = 'Fixed'")} AS fixed_m,
    {_millions('amount', "expense_type = 'Variable'")} AS variable_m
FROM {_EXPENSES} WHERE now GROUP BY ALL
"""

EXPENSE_DETAIL = f"""
SELECT txn_id, (row_number() OVER (ORDER BY expense_date DESC, txn_id))::INT AS rank_no, expense_date,
    category, expense_group, expense_type, narration, amount
FROM {_EXPENSES} WHERE now
QUALIFY rank_no <= 500
"""

_OVERDUE = total("amount", "days_outstanding > 90")

AR_KPI = f"""
SELECT total_ar, invoices, customers, oldest_days, avg_days,
    coalesce({rounded_ratio('total_ar', 'earned', digits=0, times=365)}, 0)::BIGINT AS dso_days, overdue_90,
    {_safe_divide('100 * overdue_90', 'total_ar')} AS overdue_90_pct,
    CASE WHEN overdue_90_pct > 30 THEN 'error' WHEN overdue_90_pct > 15 THEN 'warning' ELSE 'none' END
        AS alert
FROM (
    SELECT {total('amount')} AS total_ar, count(*) AS invoices, count(DISTINCT customer_id) AS customers,
        coalesce(max(days_outstanding), 0) AS oldest_days, coalesce(avg(days_outstanding), 0) AS avg_days,
        {_OVERDUE} AS overdue_90,
        (SELECT {total('revenue', "order_date >= '2024-06-30'")} FROM {SALES}) AS earned
    FROM {_INVOICES})
"""

AR_BY_BUCKET = f"""
SELECT *, {_SHARE} AS share_pct
FROM (
    SELECT bucket, bucket_sort, count(*) AS invoices, count(DISTINCT customer_id) AS customers,
        {total('amount')} AS amount
    FROM {_INVOICES} GROUP BY ALL)
"""

AR_TOP_CUSTOMERS = f"""
SELECT (row_number() OVER (ORDER BY outstanding DESC, customer_name NULLS LAST))::INT AS rank_no, *
FROM (
    SELECT customer_name, count(*) AS invoices, {total('amount')} AS outstanding, {_OVERDUE} AS overdue_90,
        max(days_outstanding) AS max_days, min(invoice_date) AS oldest_invoice
    FROM {_INVOICES} GROUP BY ALL)
QUALIFY rank_no <= 20
"""

AR_DETAIL = f"""
SELECT order_id, order_ref, customer_name, invoice_date, days_outstanding, bucket, amount FROM {_INVOICES}
"""

AR_OVERDUE_EXPORT = (
    f"SELECT * EXCLUDE (bucket) FROM ({AR_DETAIL}) WHERE days_outstanding > 90"
)


def _service_line_kpis_sql(segment: str, other_segment: str, condition: str) -> str:
    return f"""{total('gross_profit', 'now')} AS gross_profit,
        count(*) FILTER (now AND {condition}) AS {segment}_orders,
        count(*) FILTER (now AND NOT {condition}) AS {other_segment}_orders,
        {total('revenue', f'now AND {condition}')} AS {segment}_revenue,
        {total('revenue', f'now AND NOT {condition}')} AS {other_segment}_revenue,
        count(*) FILTER (prev) AS prev_orders, {total('revenue', 'prev')} AS prev_revenue,
        {total('gross_profit', 'prev')} AS prev_gross_profit"""


_LINE_RATIOS = f"""{_safe_divide('revenue', 'orders')} AS avg_order_value,
    {_safe_divide('100 * gross_profit', 'revenue')} AS margin_pct"""

MARKETPLACE_KPI = f"""
SELECT *, {_LINE_RATIOS}, {_safe_divide('100 * aggregator_orders', 'orders')} AS aggregator_pct
FROM (
    SELECT count(*) FILTER (now) AS orders, {total('revenue', 'now')} AS revenue,
        {total('delivery_fee', 'now')} AS delivery_fee, {_service_line_kpis_sql('aggregator', 'direct', _AGGREGATED)}
    FROM {_SALES} WHERE {_MARKETPLACE})
"""

PROCUREMENT_KPI = f"""
SELECT *, (SELECT {total('amount')} FROM {_INVOICES}) AS ar_total,
    (SELECT count(*) FROM {_INVOICES}) AS ar_invoices,
    (SELECT count(DISTINCT customer_id) FROM {_INVOICES}) AS ar_customers,
    {_LINE_RATIOS}, {_safe_divide('100 * credit_orders', 'orders')} AS credit_pct
FROM (
    SELECT count(*) FILTER (now) AS orders, {total('revenue', 'now')} AS revenue,
        {total('service_charge', 'now')} AS service_charge, {total('delivery_fee', 'now')} AS delivery_fee,
        {_service_line_kpis_sql('credit', 'upfront', _ON_CREDIT)}
    FROM {_SALES} WHERE {_PROCUREMENT})
"""


def _service_line_monthly_sql(
    line_filter: str, segment: str, other_segment: str, condition: str
) -> str:
    return f"""
SELECT month_start, label, count(*) AS orders, {_millions('revenue')} AS revenue_m,
    {_millions('gross_profit')} AS gross_profit_m, avg(revenue)::DOUBLE AS avg_order_value,
    {_millions('revenue', condition)} AS {segment}_m, {_millions('revenue', f'NOT {condition}')} AS {other_segment}_m
FROM {_SALES} WHERE now AND {line_filter} GROUP BY ALL
"""


MARKETPLACE_MONTHLY = _service_line_monthly_sql(
    _MARKETPLACE, "aggregator", "direct", _AGGREGATED
)

PROCUREMENT_MONTHLY = _service_line_monthly_sql(
    _PROCUREMENT, "credit", "upfront", _ON_CREDIT
)

PAYMENT_MIX = f"""
SELECT service_line,
    CASE WHEN {_MARKETPLACE} THEN CASE lower(payment_method)
        WHEN 'mealjor' THEN 'Mealjor' WHEN 'zimbite' THEN 'Zimbite' WHEN 'transfer' THEN 'Transfer'
        WHEN 'bank transfer' THEN 'Transfer' WHEN 'card' THEN 'Card' WHEN 'cash' THEN 'Cash' ELSE 'Other' END
    ELSE CASE lower(payment_method)
        WHEN 'credit' THEN 'Credit (Paid)' WHEN 'drucard' THEN 'Drucard' WHEN 'wallet' THEN 'Wallet'
        ELSE 'Transfer' END
    END AS channel,
    count(*) AS orders, {_millions('revenue')} AS revenue_m
FROM {_SALES} WHERE now GROUP BY 1, 2
"""

TOP_CUSTOMERS_BY_LINE = f"""
SELECT service_line,
    (row_number() OVER (PARTITION BY service_line ORDER BY sum(revenue) DESC, customer_name NULLS LAST))::INT
        AS rank_no,
    {_CUSTOMER} AS customer, count(*) AS orders, {_millions('revenue')} AS revenue_m,
    avg(revenue)::DOUBLE AS avg_order_value,
    CASE WHEN {_PROCUREMENT} THEN {_millions('revenue', _ON_CREDIT)} END AS credit_m,
    CASE WHEN {_PROCUREMENT} THEN {_millions('revenue', f'NOT {_ON_CREDIT}')} END AS upfront_m
FROM {_SALES} WHERE now GROUP BY service_line, customer_name
QUALIFY rank_no <= 15
"""
