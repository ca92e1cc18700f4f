"""Reports for maintaining the categorisation rules."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from tallyhouse.functions.amounts import rounded_percent, total
from tallyhouse.functions.expressions import literal, named
from tallyhouse.functions.text import strip_whitespace
from tallyhouse.narrations.rules import UNCATEGORIZED, RuleSet
from tallyhouse.operators.shaping import create_small_df, union_by_name

# A narration without a purpose field is truncated to this many characters to form its phrase.
PHRASE_LENGTH = 80


def compute_category_shares(categorised_df: DataFrame) -> DataFrame:
    """Compute each category's transaction count and percentage of the total."""
    counts_df = categorised_df.groupBy("category").agg(*named(txn_count="count(*)"))
    share = rounded_percent("txn_count", "sum(txn_count) OVER ()")
    return counts_df.select("*", *named(share_pct=share)).orderBy(
        desc("txn_count"), "category"
    )


def count_uncategorized_phrases(categorised_df: DataFrame) -> DataFrame:
    """Count uncategorized transactions by phrase. For 'payee/purpose/reference', the phrase is the purpose."""
    parts = "split(narration, '/')"
    purpose = strip_whitespace(f"get({parts}, 1)")
    phrase = f"IF(size({parts}) >= 3, {purpose}, left({strip_whitespace('narration')}, {PHRASE_LENGTH}))"
    return (
        categorised_df.filter(
            f"narration IS NOT NULL AND category = {literal(UNCATEGORIZED)}"
        )
        .groupBy(*named(phrase=phrase))
        .agg(*named(txn_count="count(*)"))
    )


def compute_rule_coverage(df: DataFrame, rule_set: RuleSet) -> DataFrame:
    """Count how often each rule matches, wins, and is overridden by a rule of another category."""
    matches_df = rule_set.with_applying_rules(df).selectExpr(
        "amount", "get(rules, 0) AS winner", "inline(rules)"
    )
    all_rules_df = create_small_df(
        df.sparkSession,
        [(rule.rule_no, rule.category) for rule in rule_set.rules],
        "rule_no bigint, category string",
    )
    is_winner = "rule_no = winner.rule_no"
    metrics = named(
        applies_count="count(winner)",
        wins_count=f"count_if({is_winner})",
        lost_count="count_if(category != winner.category)",
        won_amount=total("amount", is_winner),
    )
    return (
        union_by_name(matches_df, all_rules_df)
        .groupBy("rule_no", "category")
        .agg(*metrics)
    )
