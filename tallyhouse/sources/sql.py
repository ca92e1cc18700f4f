"""DuckDB SQL builders for reading the exports, shared by every package's ``sql`` module.

Those modules provide a reference implementation of each job, independent of the Spark code, and the
tests compare the results. The queries assume views named after the exports and the default dates.
"""

CUTOVER = "TIMESTAMP '2025-04-01'"
TODAY = "DATE '2025-06-30'"

WHITE_SPACE = r"[\t-\r\x1c-\x1f\x85\p{Z}]"


def latest(
    relation: str, key: str, where: str = "true", order_by: str = "load_seq DESC"
) -> str:
    """Select the most recently fetched row per key among the rows matching ``where``."""
    return f"(FROM {relation} WHERE {where} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) = 1)"


def text(expr: str) -> str:
    """Replace sentinel strings with null."""
    return f"nullif(nullif(nullif({expr}, 'NaN'), 'nan'), 'NaT')"


def number(expr: str) -> str:
    """Replace floating-point NaN with null."""
    return f"CASE WHEN NOT isnan({expr}) THEN {expr} END"


def strip_whitespace(expr: str) -> str:
    """Strip leading and trailing whitespace."""
    return f"regexp_replace({expr}, '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g')"


def local_timestamp(expr: str) -> str:
    """Parse a timestamp string as local time, ignoring its UTC offset."""
    pattern = r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?"
    without_offset = rf"regexp_replace({expr}, '(Z|[+-]\d\d:\d\d)$', '')"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({without_offset} AS TIMESTAMP) END"


def money(expr: str) -> str:
    """Parse a numeric string as a monetary amount rounded to two decimal places."""
    return rf"CASE WHEN regexp_full_match({expr}, '-?\d+(\.\d+)?') THEN {round_to_cents(expr)} END"


def round_to_cents(expr: str) -> str:
    """Round a number to two decimal places using its string representation."""
    return f"try_cast(({expr})::VARCHAR AS DECIMAL(18,2))"


def whole(expr: str, dtype: str = "BIGINT") -> str:
    """Parse a numeric string as an integer, yielding null if it has a nonzero fractional part."""
    return rf"CASE WHEN regexp_full_match({expr}, '-?\d+(\.0+)?') THEN try_cast({expr} AS {dtype}) END"


def flag(json_expr: str, key: str) -> str:
    """Extract the JSON boolean at ``key``, yielding null for any other type."""
    return f"CASE WHEN json_type({json_expr}, '$.{key}') = 'BOOLEAN' THEN ({json_expr}->>'{key}') = 'true' END"


def valid_json_or_null(expr: str, json_type: str) -> str:
    """Parse a JSON string, yielding null if it is invalid or not of ``json_type`` (OBJECT or ARRAY)."""
    return f"CASE WHEN json_type(try_cast({expr} AS JSON)) = '{json_type}' THEN try_cast({expr} AS JSON) END"


def sort_json_keys(expr: str) -> str:
    """Sort the keys within a JSON object or array to match Spark's output. Other strings are unchanged."""
    json_expr = f"coalesce({valid_json_or_null(expr, 'OBJECT')}, {valid_json_or_null(expr, 'ARRAY')})"
    return f"coalesce(json_normalize({json_expr})::VARCHAR, {expr})"


def total(expr: str, where: str = "true") -> str:
    """Sum the monetary amounts matching ``where``, defaulting to 0."""
    return f"coalesce(sum({expr}) FILTER ({where}), 0)::DECIMAL(28,2)"


def rounded_ratio(
    numerator: str,
    denominator: str,
    digits: int = 1,
    times: int = 100,
    precision: int = 18,
) -> str:
    """Compute ``times * numerator / denominator`` in integer arithmetic, rounding half away from zero."""
    dividend = f"(({numerator})::DECIMAL(30,2) * 100)::HUGEINT * {times * 10**digits}"
    divisor = f"nullif((({denominator})::DECIMAL(30,2) * 100)::HUGEINT, 0)"
    quotient = f"sign({dividend}) * sign({divisor}) * ((2 * abs({dividend}) + abs({divisor})) // (2 * abs({divisor})))"
    return f"(({quotient})::DECIMAL(30,0) * {10**-digits:.{digits}f})::DECIMAL({precision},{digits})"


def documents(where: str = "true") -> str:
    """Select the latest document per collection and ID among those matching ``where``."""
    parsed_sql = f"(SELECT *, {valid_json_or_null('doc', 'OBJECT')} AS j, j->>'_id' AS id FROM store_documents)"
    return latest(
        parsed_sql,
        "collection_name, id",
        f"json_type(j, '$._id') = 'VARCHAR' AND {where}",
    )


def latest_documents_sql(collection: str, where: str = "true") -> str:
    """Select the latest version of each document in ``collection``."""
    return documents(f"collection_name = '{collection}' AND {where}")


def field(key: str) -> str:
    """Extract ``key`` from the JSON column ``j`` as a string."""
    return f"(j->>'$.{key}')"


def text_field(key: str) -> str:
    """Extract ``key`` from ``j`` as a string, replacing sentinel values with null."""
    return text(field(key))


def time_field(key: str) -> str:
    """Extract ``key`` from ``j`` as a local timestamp."""
    return local_timestamp(field(key))


def money_field(key: str) -> str:
    """Extract ``key`` from ``j`` as a monetary amount."""
    return money(field(key))


def order_lines_sql(orders: str) -> str:
    """Unnest procurement ``orders`` into one row per line item. Orders without lines get ``line_no`` 0."""
    return f"""(
    SELECT * EXCLUDE (quantity), quantity AS total_quantity, products[line_no] AS line,
        products[line_no].cart_product_id AS cart_product_id,
        products[line_no].product.product_id AS catalog_id, products[line_no].quantity AS quantity
    FROM (
        SELECT *, unnest(CASE WHEN len(products) > 0 THEN range(1, len(products) + 1) ELSE [0] END)::INT
            AS line_no
        FROM {orders}
    ))"""


def order_dishes_sql(orders: str) -> str:
    """Unnest the products of marketplace ``orders`` into one row per element, exposed as ``j``."""
    return f"""(
    SELECT *, {field('product')} AS product_id, {whole(field('quantity'), 'INT')} AS quantity,
        {money_field('price')} AS price
    FROM (
        SELECT *, unnest(items) AS j, unnest(range(1, len(items) + 1))::INT AS line_no
        FROM (SELECT *, json_extract({valid_json_or_null('products', 'ARRAY')}, '$[*]') AS items FROM {orders})
    ))"""


MARKET_ORDERS = latest("market_orders", "order_id")
PROCURE_ORDERS = latest("procure_orders", "order_id")
BANK_TRANSACTIONS = latest("bank_transactions", "txn_id")
CARD_TRANSACTIONS = latest("card_transactions", "txn_id")

PAGES = f"""(
    SELECT *, body IS NOT NULL AS good,
        CASE json_type(body, '$.data')
            WHEN 'ARRAY' THEN body->'data'
            WHEN 'OBJECT' THEN json_extract(body->'data', '/' || CASE feed
                WHEN 'virtual_accounts' THEN 'virtualAccounts'
                WHEN 'pos_terminals' THEN 'terminals'
                WHEN 'virtual_account_transactions' THEN 'transactions'
                WHEN 'pos_transactions' THEN 'transactions'
                ELSE replace(replace(feed, '~', '~0'), '/', '~1') END)
        END AS listed,
        json_extract(listed, '$[*]') AS items
    FROM (
        SELECT DISTINCT *, CASE WHEN http_status = 200 THEN {valid_json_or_null('payload', 'OBJECT')} END AS body
        FROM api_pages
    ))"""

RECORDS = f"""(
    SELECT *, CASE provider WHEN 'wallet' THEN {field('transactionId')} ELSE {field('id')} END AS id
    FROM (
        SELECT provider, feed, load_seq, fetched_at, unnest(items) AS j, unnest(range(len(items))) AS place
        FROM {PAGES}
    )
    WHERE json_type(j) = 'OBJECT')"""


def records(where: str, key: str = "id") -> str:
    """Select the latest API record per provider, feed and ``key`` among those matching ``where``."""
    order_by = "load_seq DESC, place DESC"
    return latest(
        RECORDS, f"provider, feed, {key}", f"{key} IS NOT NULL AND {where}", order_by
    )
