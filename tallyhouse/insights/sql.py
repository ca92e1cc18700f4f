"""DuckDB reference queries for tests: payer clusters and exact values of the approximate metrics."""

from tallyhouse.gold.sql import FACT_MARKETPLACE_TIMELINE, FACT_PROCUREMENT_TIMELINES
from tallyhouse.sources.sql import MARKET_ORDERS
from tallyhouse.vault.sql import VAULT_CARD_TRANSACTIONS

PAYER_IDENTITY_CLUSTERS = f"""
WITH RECURSIVE payments AS (
    SELECT payer_customer_code AS customer_code, txn_status,
        ['email ' || nullif(trim(lower(payer_email), ' '), ''), 'phone ' || nullif(trim(payer_phone, ' '), ''),
            'card ' || nullif(trim(card_authorization_code, ' '), '')] AS identifiers
    FROM ({VAULT_CARD_TRANSACTIONS}) WHERE payer_customer_code != ''),
held AS (SELECT DISTINCT customer_code, unnest(identifiers) AS identifier FROM payments),
to_first AS (
    SELECT customer_code AS a, min(customer_code) OVER (PARTITION BY identifier) AS b
    FROM held WHERE identifier IS NOT NULL),
links AS (SELECT a, b FROM to_first UNION SELECT b, a FROM to_first),
reached (customer_code, origin) AS (
    SELECT customer_code, customer_code FROM payments ANTI JOIN links ON a = customer_code AND b < a
    UNION SELECT b, origin FROM reached JOIN links ON a = customer_code AND b > origin)
SELECT customer_code, cluster_id, count(*) OVER cluster AS cluster_size,
    (sum(successes) OVER cluster)::BIGINT AS cluster_payments
FROM (SELECT customer_code, min(origin) AS cluster_id FROM reached GROUP BY ALL)
JOIN (SELECT customer_code, count(*) FILTER (txn_status = 'success') AS successes FROM payments GROUP BY ALL)
    USING (customer_code)
WINDOW cluster AS (PARTITION BY cluster_id)
"""

EXACT_MONTHLY_DINERS = f"""
SELECT customer_id, date_trunc('month', created_at)::DATE AS month_start, count(*) AS orders,
    count(DISTINCT user_id) AS diners
FROM {MARKET_ORDERS}
WHERE lower(order_status) = 'delivered'
    AND customer_id IS NOT NULL AND user_id IS NOT NULL AND created_at IS NOT NULL
GROUP BY ROLLUP (month_start, customer_id)
HAVING count(*) > 0
"""

SORTED_FULFILLMENT_MINUTES = f"""
SELECT service_line, date_trunc('month', created_at)::DATE AS month_start,
    list(fulfillment_minutes ORDER BY fulfillment_minutes) AS minutes
FROM (
    SELECT 'marketplace' AS service_line, created_at, fulfillment_minutes FROM ({FACT_MARKETPLACE_TIMELINE})
    UNION ALL SELECT 'procurement', created_at, fulfillment_minutes FROM ({FACT_PROCUREMENT_TIMELINES}))
WHERE fulfillment_minutes IS NOT NULL
GROUP BY ALL
"""
