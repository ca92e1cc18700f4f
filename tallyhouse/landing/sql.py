"""DuckDB reference queries that produce the expected results for the landing job tests."""

from tallyhouse.narrations.sql import categorised_sql
from tallyhouse.sources.sql import (
    BANK_TRANSACTIONS,
    CARD_TRANSACTIONS,
    CUTOVER,
    MARKET_ORDERS,
    PAGES,
    PROCURE_ORDERS,
    RECORDS,
    documents,
    field,
    valid_json_or_null,
    latest,
    order_lines_sql,
    money_field,
    number,
    records,
    sort_json_keys,
    strip_whitespace,
    text,
    text_field,
    time_field,
    local_timestamp,
    whole,
)


def _incremental_run_ctes(
    stored: str, watermark_expr: str, lookback_days: int, batch: str
) -> str:
    """Build the ``stored``, ``start`` (a single ``fetch_from`` row) and ``batch`` CTEs for an incremental run."""
    return f"""
    stored AS {stored},
    start AS (SELECT max({watermark_expr}) - INTERVAL {lookback_days} DAY AS fetch_from FROM stored),
    batch AS {batch}"""


def _in_fetch_window(time_expr: str) -> str:
    return f"((FROM start) IS NULL OR {time_expr} >= (FROM start))"


def order_run_ctes(fetch_log: str, lookback_days: int) -> str:
    """Build the CTEs for an incremental run over an order fetch log; ``landed`` is the resulting table."""
    stored = latest(fetch_log, "order_id", f"fetched_at < {CUTOVER}")
    batch = latest(
        fetch_log,
        "order_id",
        f"fetched_at >= {CUTOVER} AND {_in_fetch_window('updated_at')}",
    )
    return f"""{_incremental_run_ctes(stored, 'updated_at', lookback_days, batch)},
    landed AS (FROM batch UNION ALL FROM stored ANTI JOIN batch USING (order_id))"""


def _upsert_action(key: str, value: str) -> str:
    return f"CASE WHEN {value} IN (SELECT {key} FROM stored) THEN 'updated' ELSE 'inserted' END"


def _text_columns(*columns: str) -> str:
    return ", ".join(f"{text(column)} AS {column}" for column in columns)


_BANK = "provider = 'bank' AND feed = 'transactions'"
_CARD = "provider = 'card' AND feed = 'transactions'"
_WALLET = "provider = 'wallet' AND feed = 'transactions'"
CARD_ID = whole("id")

BANK_RUN = _incremental_run_ctes(
    BANK_TRANSACTIONS,
    local_timestamp("initiated_at"),
    1,
    records(f"{_BANK} AND {_in_fetch_window(time_field('initiatedAt'))}"),
)
CARD_RUN = _incremental_run_ctes(
    CARD_TRANSACTIONS,
    local_timestamp("created_at"),
    3,
    records(f"{_CARD} AND {_in_fetch_window(time_field('created_at'))}", CARD_ID),
)
WALLET_RUN = _incremental_run_ctes(
    records(f"{_WALLET} AND fetched_at < {CUTOVER}"),
    time_field("transactionDate"),
    3,
    records(
        f"{_WALLET} AND fetched_at >= {CUTOVER} AND {_in_fetch_window(time_field('transactionDate'))}"
    ),
)

_ORDER_COLUMNS = (
    """order_id order_ref gateway_ref customer_id branch_id user_id order_status
    payment_method payment_status channel order_type delivery_type subtotal delivery_fee
    service_charge discount tax total_price products timeline address customer_note duration_min
    created_at updated_at""".split()
)

_JSON_POINTER = "'/' || replace(replace(key, '~', '~0'), '/', '~1')"


def _document_fields_query(predicate: str) -> str:
    """Build a query with one row per top-level key of the latest documents; ``kind`` is null for missing values."""
    value = text(f"json_extract_string(j, {_JSON_POINTER})")
    return f"""(
    SELECT collection_name, id, key, CASE
        WHEN {value} IS NULL THEN NULL
        WHEN json_type(j, {_JSON_POINTER}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        WHEN json_type(j, {_JSON_POINTER}) = 'BOOLEAN' THEN 'boolean'
        ELSE 'text' END AS kind
    FROM (SELECT *, unnest(json_keys(j)) AS key FROM {documents(predicate)}))"""


MARKETPLACE_FULL_LOAD = f"""
SELECT 'orders' AS table_name, unnest({_ORDER_COLUMNS}) AS column_name, count(*) AS row_count,
    unnest([{', '.join(f"count({text(column + '::VARCHAR')})" for column in _ORDER_COLUMNS)}]) AS filled_count
FROM {MARKET_ORDERS}
UNION ALL
SELECT collection_name, key, max(count(*)) OVER (PARTITION BY collection_name), count(kind)
FROM {_document_fields_query("collection_name IN ('users', 'subscriptions')")}
GROUP BY collection_name, key
"""

MARKETPLACE_INCREMENTAL_LOAD = f"""
WITH {order_run_ctes('market_orders', 2)}
SELECT order_id, load_seq, {_text_columns('order_status', 'payment_status')}, total_price,
    {_text_columns('address', 'customer_note')}, updated_at,
    CASE WHEN fetched_at < {CUTOVER} THEN 'kept' ELSE {_upsert_action('order_id', 'order_id')} END AS action
FROM landed
"""

PROCUREMENT_FULL_LOAD = f"""
SELECT order_id, line_no, {_text_columns('order_status', 'coupon')}, total_price, total_quantity,
    strftime(created_at, '%Y-%m-%dT%H:%M:%S') AS created_at,
    strftime(delivered_at, '%Y-%m-%dT%H:%M:%S') AS delivered_at,
    {_text_columns('cart_product_id')}, {text('line.product_id')} AS product_id, quantity,
    {text('line.unit')} AS unit, {_text_columns('catalog_id')}, {text('line.product.title')} AS title,
    {text('line.product.brand')} AS brand, {number('line.product.actual_price')} AS actual_price
FROM {order_lines_sql(PROCURE_ORDERS)}
"""


def _deduplicate_lines(orders: str) -> str:
    return f"""(
    FROM {order_lines_sql(orders)}
    QUALIFY cart_product_id IS NULL OR catalog_id IS NULL
        OR line_no = max(line_no) OVER (PARTITION BY order_id, cart_product_id, catalog_id))"""


PROCUREMENT_INCREMENTAL_LOAD = f"""
WITH {order_run_ctes('procure_orders', 7)}, new_lines AS {_deduplicate_lines('batch')}
SELECT order_id, true AS from_batch, line_no, cart_product_id, catalog_id, quantity, order_status,
    coalesce(updated_at, TIMESTAMP '2020-01-01') AS updated_at,
    coalesce(delivered_at, TIMESTAMP '2020-01-01') AS delivered_at
FROM new_lines
UNION ALL
SELECT order_id, false, line_no, cart_product_id, catalog_id, quantity, order_status, updated_at, delivered_at
FROM {_deduplicate_lines('stored')} ANTI JOIN new_lines USING (order_id, cart_product_id, catalog_id)
"""

BANK_FULL_LOAD = f"""
SELECT feed, id AS record_id, load_seq, times_seen, {text_field('status')} AS status,
    {text_field('amount')} AS amount, {text_field('currency')} AS currency
FROM {records("provider = 'bank'")}
JOIN (SELECT provider, feed, id, count(*) AS times_seen FROM {RECORDS} GROUP BY ALL)
    USING (provider, feed, id)
"""

BANK_INCREMENTAL_LOAD = f"""
WITH {BANK_RUN}, fetched AS (
    SELECT id AS txn_id, {text_field('status')} AS txn_status, {text_field('amount')} AS amount,
        {text_field('narration')} AS narration, {text_field('initiatedAt')} AS initiated_at,
        {text_field('completedAt')} AS completed_at, {_upsert_action('txn_id', 'id')} AS action,
        {field('type')} AS txn_type
    FROM batch)
SELECT * EXCLUDE (txn_type) FROM {categorised_sql('fetched')}
UNION ALL
SELECT txn_id, {_text_columns('txn_status', 'amount', 'narration', 'initiated_at', 'completed_at')}, 'kept', NULL
FROM stored ANTI JOIN fetched USING (txn_id)
"""

_CARD_PAYMENT = f"""{text_field('status')} AS txn_status, {text_field('reference')} AS txn_ref,
    {whole(field('amount'))} AS amount, {whole(field('fees'))} AS fees"""
_CARD_TIMES = (
    f"{text_field('paid_at')} AS paid_at, {text_field('created_at')} AS created_at"
)

CARD_GATEWAY_FULL_LOAD = f"""
SELECT {CARD_ID} AS txn_id, load_seq, {_CARD_PAYMENT},
    {text_field('gateway_response')} AS gateway_response, {_CARD_TIMES},
    {sort_json_keys(text_field('customer'))} AS customer_json,
    {sort_json_keys(text_field('metadata'))} AS metadata_json
FROM {records(_CARD, CARD_ID)}
"""

CARD_GATEWAY_INCREMENTAL_LOAD = f"""
WITH {CARD_RUN}, fetched AS (
    SELECT {CARD_ID} AS txn_id, {_CARD_PAYMENT}, {_CARD_TIMES}, {_upsert_action('txn_id', CARD_ID)} AS action
    FROM batch)
FROM fetched
UNION ALL
SELECT txn_id, {_text_columns('txn_status', 'txn_ref')}, amount, fees, {_text_columns('paid_at', 'created_at')}, 'kept'
FROM stored ANTI JOIN fetched USING (txn_id)
"""

WALLET_GATEWAY_FULL_LOAD = f"""
SELECT id AS txn_id, load_seq, {text_field('transactionReference')} AS txn_ref,
    {text_field('accountNumber')} AS account_number, {text_field('transactionType')} AS txn_type,
    {text_field('status')} AS txn_status, {money_field('amount')} AS amount,
    {text_field('transactionDate')} AS transaction_date
FROM {records(_WALLET)}
"""

WALLET_GATEWAY_INCREMENTAL_LOAD = f"""
WITH {WALLET_RUN}
SELECT id AS txn_id, {text_field('status')} AS txn_status, {money_field('amount')} AS amount,
    {time_field('transactionDate')} AS transaction_at, {field('sender.bankCode')} AS sender_bank_code,
    CASE WHEN fetched_at < {CUTOVER} THEN 1 ELSE 2 END AS last_run
FROM (FROM batch UNION ALL FROM stored ANTI JOIN batch USING (id))
"""

SCHEMA_EVOLUTION = f"""
WITH stored AS {_document_fields_query(f'fetched_at < {CUTOVER}')}, batch AS {_document_fields_query(f'fetched_at >= {CUTOVER}')},
stored_types AS (
    SELECT collection_name, key,
        CASE WHEN count(DISTINCT kind) = 1 THEN max(kind) ELSE 'text' END AS stored_type
    FROM stored GROUP BY ALL),
batch_kinds AS (SELECT collection_name, key, min(kind) AS low, max(kind) AS high FROM batch GROUP BY ALL),
filled AS (
    SELECT collection_name, key, count(kind) AS filled_count
    FROM (FROM batch UNION ALL FROM stored ANTI JOIN batch USING (collection_name, id))
    GROUP BY ALL)
SELECT collection_name, key AS column_name, stored_type,
    CASE WHEN stored_type IS NULL THEN 'added'
        WHEN stored_type != 'text' AND (low != stored_type OR high != stored_type) THEN 'widened'
        ELSE 'kept' END AS change,
    CASE change WHEN 'kept' THEN stored_type ELSE 'text' END AS final_type,
    coalesce(filled_count, 0) AS filled_count
FROM stored_types
FULL JOIN batch_kinds USING (collection_name, key)
LEFT JOIN filled USING (collection_name, key)
"""

_UNIT = valid_json_or_null("""replace(unit, '''', '"')""", "OBJECT")
_NAME = strip_whitespace("split_part(title, '(', 1)")

# Extract the unit's first key-value pair. Numbers are read from the raw text to preserve their formatting.
UNIT_COLUMNS = rf"""json_keys({_UNIT})[1] AS unit_key,
    CASE WHEN unit_key IS NOT NULL THEN coalesce(
        nullif(regexp_extract(unit, '^\s*\{{\s*["''][^"'']*["'']\s*:\s*(-?\d[^,}}\s]*)', 1), ''),
        json_extract_string({_UNIT}, '$.*')[1]) END AS unit_value"""

CATALOG_STANDARDISE = rf"""
SELECT product_id, {_NAME} AS product_name,
    regexp_extract_all(title, '\(([^)\n]*)\)', 1)[1] AS product_detail, {UNIT_COLUMNS},
    special_prices[1].customer_id AS special_customer_id,
    {number('special_prices[1].price')} AS special_price, images[1].image_id AS image_id,
    coalesce(created_at, TIMESTAMP '2020-01-01') AS created_at,
    coalesce(updated_at, TIMESTAMP '2020-01-01') AS updated_at
FROM procure_products
"""


def _unnest_positions(array: str) -> str:
    return f"unnest(CASE WHEN len({array}) > 0 THEN range(1, len({array}) + 1) ELSE [0] END)::INT"


CATALOG_EXPAND_VARIANTS = f"""
SELECT product_id, price_no, image_no, {_NAME} AS product_name,
    special_prices[price_no].customer_id AS special_customer_id,
    {number('special_prices[price_no].price')} AS special_price,
    images[image_no].image_id AS image_id, images[image_no].url AS image_url
FROM (
    SELECT *, {_unnest_positions('images')} AS image_no
    FROM (SELECT *, {_unnest_positions('special_prices')} AS price_no FROM procure_products))
"""

HIGH_WATER_MARKS = f"""
WITH times AS (
    SELECT 'market_orders' AS source_table, updated_at AS time FROM {MARKET_ORDERS}
    UNION ALL SELECT 'procure_orders', updated_at FROM {PROCURE_ORDERS}
    UNION ALL SELECT 'bank_transactions', {local_timestamp('initiated_at')} FROM {BANK_TRANSACTIONS}
    UNION ALL SELECT 'card_transactions', {local_timestamp('created_at')} FROM {CARD_TRANSACTIONS}
    UNION ALL SELECT collection_name, {time_field('updatedAt')} FROM {documents()}),
lookbacks (source_table, lookback_days) AS (
    VALUES ('market_orders', 2), ('procure_orders', 7), ('bank_transactions', 1), ('card_transactions', 3)
    UNION SELECT collection_name, CASE collection_name WHEN 'categories' THEN 7 ELSE 2 END FROM {documents()})
SELECT source_table, lookback_days, count(times.source_table) AS row_count,
    row_count - count(time) AS unusable_count, max(time) AS high_water_mark,
    max(time) - to_days(lookback_days) AS fetch_from
FROM lookbacks LEFT JOIN times USING (source_table)
GROUP BY source_table, lookback_days
"""


def _iso_columns(*columns: str) -> str:
    return ", ".join(
        f"replace(strftime({c}, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS {c}"
        for c in columns
    )


RECEIPTS_SERIALISE = rf"""
SELECT order_id, {_text_columns('business_name', 'coupon')},
    {_iso_columns('created_at', 'updated_at', 'delivered_at', 'cancelled_at')},
    regexp_replace(
        replace(to_json(products)::VARCHAR, '_price":NaN', '_price":null'),
        '_price":(-?Infinity)', '_price":"\1"', 'g') AS products_json,
    to_json(phone_numbers)::VARCHAR AS phone_numbers_json, len(products)::INT AS line_count
FROM {PROCURE_ORDERS}
"""

API_RUN_LOG = f"""
WITH pages AS (
    SELECT provider, feed, fetched_at, count(*) AS pages, count(*) FILTER (NOT good) AS failed_pages,
        coalesce(max(page_no) FILTER (good) + 1, 1) AS next_page
    FROM {PAGES} GROUP BY ALL),
fetched AS (
    SELECT provider, feed, fetched_at, count(*) AS records, count(DISTINCT id) AS ids
    FROM {RECORDS} GROUP BY ALL)
SELECT provider, feed, fetched_at AS run_at, pages, failed_pages, coalesce(records, 0) AS rows_fetched,
    coalesce(ids, 0) AS distinct_ids, next_page,
    CASE WHEN pages = failed_pages THEN 'failed' WHEN records IS NULL THEN 'empty' ELSE 'success' END
        AS status
FROM pages LEFT JOIN fetched USING (provider, feed, fetched_at)
"""
