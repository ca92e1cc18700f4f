"""DuckDB reference queries that produce the expected categorisation results for tests."""

from tallyhouse.sources.sql import (
    BANK_TRANSACTIONS,
    money,
    rounded_ratio,
    strip_whitespace,
    total,
)

# DuckDB's regex word classes are ASCII-only, so replace non-ASCII letters and digits with '_'.
_TEXT = r"regexp_replace(lower(coalesce(narration, 'none')), '[^\x00-\x7f\PL]|[^\x00-\x7f\PN]', '_', 'g')"

# DuckDB recompiles a pattern read from a column for every row. Extract each pattern's required
# literal prefix so that rows without it can skip the regex.
_RULES = r"""(
    SELECT *, regexp_extract(match_regex, '^(?:\\b)?([a-z]+)[a-z][^|]*$', 1) AS stem FROM narration_rules)"""


def matching_rules_sql(transactions: str) -> str:
    """Build a subquery joining each transaction to its matching rules; ``place`` 1 is the winning rule."""
    return f"""(
    SELECT txn_id, amount, rule_no, r.category,
        row_number() OVER by_priority AS place, first(r.category) OVER by_priority AS winning_category
    FROM (SELECT *, {_TEXT} AS words FROM {transactions}) JOIN {_RULES} r
        ON CASE WHEN NOT contains(words, stem) THEN false
            WHEN regexp_matches(words, match_regex) THEN NOT coalesce(regexp_matches(words, veto_regex), false) END
        AND (NOT credit_only OR txn_type = 'credit')
    WINDOW by_priority AS (PARTITION BY txn_id ORDER BY priority, rule_no))"""


def categorised_sql(transactions: str) -> str:
    """Build a subquery that adds a ``category`` column to ``transactions``."""
    parties = f"""[
        piece FOR piece IN string_split(lower(coalesce(narration, 'none')), '/')
        IF length({strip_whitespace('piece')}) > 2]"""
    return f"""(
    SELECT t.*, coalesce(winner.category, CASE
        WHEN txn_type = 'credit' AND len({parties}) <= 1 THEN 'Inward Transfer'
        ELSE 'Uncategorized' END) AS category
    FROM {transactions} t
    LEFT JOIN (SELECT txn_id, category FROM {matching_rules_sql(transactions)} WHERE place = 1) winner
        USING (txn_id))"""


CATEGORISED = categorised_sql(BANK_TRANSACTIONS)

CATEGORY_BACKFILL = f"SELECT txn_id, txn_type, narration, category FROM {CATEGORISED}"

CATEGORY_BREAKDOWN = f"""
SELECT category, txn_count, {rounded_ratio('txn_count', 'sum(txn_count) OVER ()')} AS share_pct
FROM (SELECT category, count(*) AS txn_count FROM {CATEGORISED} GROUP BY ALL)
"""

UNCATEGORIZED_REPORT = f"""
SELECT
    CASE WHEN len(string_split(narration, '/')) >= 3 THEN {strip_whitespace("split_part(narration, '/', 2)")}
        ELSE left({strip_whitespace('narration')}, 80) END AS phrase,
    count(*) AS txn_count
FROM {CATEGORISED}
WHERE category = 'Uncategorized' AND narration IS NOT NULL
GROUP BY ALL
"""

NARRATION_RULE_COVERAGE = f"""
SELECT rule_no, r.category, count(txn_id) AS applies_count, count(*) FILTER (place = 1) AS wins_count,
    count(*) FILTER (winning_category != r.category) AS lost_count,
    {total(money('amount'), 'place = 1')} AS won_amount
FROM narration_rules r LEFT JOIN {matching_rules_sql(BANK_TRANSACTIONS)} USING (rule_no)
GROUP BY ALL
"""
