"""A classifier trained on rule-labelled narrations to suggest a category when no rule matches.

The model is a decision list (Yarowsky, ACL 1994): a table of unigrams and bigrams, each with a
predicted category and a confidence. A narration gets the category of its highest-confidence term.
Most of a narration is an uninformative payee name, so the single strongest term predicts better
than a sum over all terms. The table also serves as a list of candidates for new rules.
"""

from pyspark.sql import DataFrame

from tallyhouse.functions.amounts import rounded_percent
from tallyhouse.functions.expressions import named
from tallyhouse.operators.joins import skew_aware_join

# Added to each term's total count so that rare terms get lower confidence than common ones.
SMOOTHING = 2


def train(labelled_df: DataFrame) -> DataFrame:
    """Train on narrations with a ``category``, returning each ``term`` with its category, confidence and support."""
    counts_df = (
        _extract_terms(labelled_df, "category").groupBy("term", "category").count()
    )
    return counts_df.groupBy("term").agg(
        *named(
            predicted_category="max_by(category, struct(count, category))",
            confidence=f"max(count) / (sum(count) + {SMOOTHING})",
            support="sum(count)",
        )
    )


def predict(
    transactions_df: DataFrame, model_df: DataFrame, *keep_cols: str
) -> DataFrame:
    """Return each ``txn_id`` with its ``keep_cols``, ``predicted_category`` and ``confidence``.

    The prediction and confidence are null only if the model is empty.
    """
    terms_df = _extract_terms(transactions_df, "txn_id", *keep_cols)
    scored_df = skew_aware_join(
        terms_df, model_df, ["term"], "left", spread_by=["txn_id"]
    )
    best_category = (
        "max_by(predicted_category, struct(confidence, support, predicted_category))"
    )
    return scored_df.groupBy("txn_id", *keep_cols).agg(
        *named(predicted_category=best_category, confidence="max(confidence)")
    )


def compute_rule_agreement(predictions_df: DataFrame) -> DataFrame:
    """Compute how often the model agrees with the rules for each ``rule_category``."""
    agreed_count = "count_if(predicted_category = rule_category)"
    return predictions_df.groupBy("rule_category").agg(
        *named(
            txn_count="count(*)",
            agreed=agreed_count,
            agreement_pct=rounded_percent(agreed_count, "count(*)"),
        )
    )


def _extract_terms(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode each narration into distinct unigrams and bigrams, case-folded and with plural "s" stripped.

    Every narration also yields the empty term, which lets the model fall back to the most frequent
    category.
    """
    stemmed = r"regexp_replace(lower(upper(narration)), r'(?<=\p{L}{3})s(?!\p{L})', '')"
    words = rf"coalesce(regexp_extract_all({stemmed}, r'\p{{L}}+', 0), array())"
    bigrams = "transform(words, (word, n) -> concat_ws(' ', word, get(words, n + 1)))"
    term_expr = f"explode(array_distinct(concat(array(''), words, {bigrams})))"
    return df.select(*keep_cols, *named(words=words)).select(
        *keep_cols, *named(term=term_expr)
    )
