"""DuckDB reference queries that the tests use to verify the vault jobs' results."""

import re

from tallyhouse.sources.sql import (
    BANK_TRANSACTIONS,
    CARD_TRANSACTIONS,
    MARKET_ORDERS,
    PROCURE_ORDERS,
    round_to_cents,
    latest_documents_sql,
    documents,
    field,
    flag,
    valid_json_or_null,
    money_field,
    records,
    text,
    text_field,
    time_field,
    local_timestamp,
)

# Excludes the load time, which differs from run to run.
RAW_VAULT_KEYS = f"""
SELECT *, CASE WHEN NOT starts_with(source_table, 'procure_') AND source_table != 'categories'
    THEN md5(source_id) END AS id_hash_key
FROM (
    SELECT 'market_orders' AS source_table, order_id AS source_id, load_seq FROM {MARKET_ORDERS}
    UNION ALL SELECT 'procure_orders', order_id, load_seq FROM {PROCURE_ORDERS}
    UNION ALL SELECT 'bank_transactions', txn_id, load_seq FROM {BANK_TRANSACTIONS}
    UNION ALL SELECT 'card_transactions', txn_id::VARCHAR, load_seq FROM {CARD_TRANSACTIONS}
    UNION ALL SELECT collection_name, id, load_seq FROM {documents()}
    UNION ALL SELECT 'market_customers', customer_id, NULL FROM market_customers
    UNION ALL SELECT 'procure_customers', customer_id, NULL FROM procure_customers
    UNION ALL SELECT 'procure_products', product_id, NULL FROM procure_products
    UNION ALL SELECT 'procure_timelines', event_id, NULL FROM procure_timelines
    UNION ALL SELECT 'bank_accounts', account_id, NULL FROM bank_accounts)
"""


def _flatten_fields_sql(prefix: str, column: str, path: str, keys: str) -> str:
    snake_case_names = {
        key: re.sub("(?=[A-Z])", "_", key).lower() for key in keys.split()
    }
    json_expr = valid_json_or_null(column, "OBJECT")
    return ",\n    ".join(
        f"{json_expr}->>'{path}.{key}' AS {prefix}_{name}"
        for key, name in snake_case_names.items()
    )


_CARD_KEYS = """authorization_code bin last4 exp_month exp_year card_type bank country_code brand reusable
    account_name"""
_ORDER_KEYS = "branch customer paymentMethod deliveryType orderType channel phoneNumber"

VAULT_CARD_TRANSACTIONS = f"""
SELECT txn_id, txn_status, txn_ref, {round_to_cents('amount * 0.01')} AS amount, {round_to_cents('fees * 0.01')} AS fees,
    {round_to_cents('requested_amount * 0.01')} AS requested_amount,
    {local_timestamp('paid_at')} AS paid_at, {local_timestamp('created_at')} AS created_at,
    {_flatten_fields_sql('payer', 'customer_json', '$', 'id email first_name last_name phone customer_code risk_action')},
    {_flatten_fields_sql('card', 'authorization_json', '$', _CARD_KEYS)},
    {_flatten_fields_sql('source', 'source_json', '$', 'source type entry_point')},
    {_flatten_fields_sql('meta', 'metadata_json', '$', 'userId paymentReference referrer')},
    {_flatten_fields_sql('order', 'metadata_json', '$.order', _ORDER_KEYS)},
    {_flatten_fields_sql('address', 'metadata_json', '$.order.address', 'streetAddress state lga')},
    {_flatten_fields_sql('schedule', 'metadata_json', '$.order.scheduleDetails', 'date time')},
    {_flatten_fields_sql('order', 'metadata_json', '$.order', 'products')}
FROM {CARD_TRANSACTIONS}
"""

VAULT_BANK_RECIPIENTS = f"""
SELECT id AS recipient_id, {text_field('name')} AS recipient_name, {text_field('currency')} AS currency,
    {field('bankAccount.accountName')} AS account_name,
    {field('bankAccount.accountNumber')} AS account_number, {field('bankAccount.bankCode')} AS bank_code,
    {field('bankAccount.bankName')} AS bank_name, {field('bankAccount.type')} AS account_type
FROM {records("provider = 'bank' AND feed = 'recipients'")}
"""

VAULT_BANK_SIDE_FEEDS = f"""
SELECT feed, id AS record_id, {text('(j->>link_key)')} AS link_ref,
    {local_timestamp('(j->>time_key)')} AS event_at, {text_field('status')} AS status,
    {text_field('currency')} AS currency, {text_field('narration')} AS narration,
    {money_field('amount')} AS amount
FROM {records("provider = 'bank'")}
JOIN (VALUES
    ('bills', 'provider', 'initiatedAt'),
    ('pos_terminals', 'terminalId', 'assignedAt'),
    ('pos_transactions', 'terminalId', 'datetime'),
    ('virtual_accounts', 'trackingReference', 'createdAt'),
    ('virtual_account_transactions', 'accountReference', 'datetime')
) keys (feed, link_key, time_key) USING (feed)
"""

VAULT_PARTIES = f"""
SELECT party_type, party_id, business_name, first_name, last_name, email, phone_number, is_active,
    is_verified, can_buy_on_credit, credit_account, created_at
FROM (
    SELECT 'restaurant' AS party_type, customer_id AS party_id, * FROM market_customers
    UNION ALL BY NAME
    SELECT 'buyer' AS party_type, customer_id AS party_id,
        * REPLACE ({round_to_cents('credit_account')} AS credit_account)
    FROM procure_customers
    UNION ALL BY NAME
    SELECT 'diner' AS party_type, id AS party_id, {text_field('firstName')} AS first_name,
        {text_field('lastName')} AS last_name, {text_field('email')} AS email,
        {text_field('phoneNumber')} AS phone_number, {flag('j', 'active')} AS is_active,
        {time_field('createdAt')} AS created_at
    FROM {latest_documents_sql('users')})
"""
