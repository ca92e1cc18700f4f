"""Jobs that categorise bank transactions and report on categorisation quality."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.defaults import TODAY
from tallyhouse.functions.expressions import literal
from tallyhouse.narrations import model, review
from tallyhouse.narrations.backfill import backfill_categories
from tallyhouse.narrations.rules import UNCATEGORIZED, RuleSet
from tallyhouse.sources.exports import Exports
from tallyhouse.sources.folders import materialise, scratch_folder
from tallyhouse.sources.registry import MODELS, REPORTS
from tallyhouse.sources.tables import TableStore
from tallyhouse.vault.business import Vault


def category_backfill(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Recategorise all stored bank transactions, write them back, and report each category's share.

    If the table does not exist, the transactions are read from their export.
    """
    categorised_df = backfill_categories(
        Exports(spark, data_dir), TableStore(spark, out_dir)
    )
    return categorised_df.select("txn_id", "txn_type", "narration", "category")


def category_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of bank transactions per category."""
    return review.compute_category_shares(
        Vault.over(spark, data_dir).categorised_transactions
    )


def uncategorized_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the phrases that no rule matched, to identify keywords missing from the rule set."""
    return review.count_uncategorized_phrases(
        Vault.over(spark, data_dir).categorised_transactions
    )


def narration_rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each rule matches, wins and is overridden, to find unused and shadowed rules."""
    vault = Vault.over(spark, data_dir)
    return review.compute_rule_coverage(
        vault["bank.transactions"], RuleSet.read(vault.exports)
    )


def learned_narration_category(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    today: date = TODAY,
) -> DataFrame:
    """Train on debits from previous years and predict a category for each of this year's debits.

    The model and a report of its agreement with the rules are written under ``out_dir``.
    """
    store = TableStore(spark, out_dir)
    year_start = literal(datetime.combine(today.replace(month=1, day=1), time.min))
    debits_df = Vault.over(spark, data_dir).categorised_transactions.filter(
        "txn_type = 'debit' AND narration IS NOT NULL AND initiated_at IS NOT NULL"
    )
    with scratch_folder(spark) as scratch_dir:
        debits_df = materialise(
            debits_df.select("txn_id", "narration", "category", "initiated_at"),
            scratch_dir,
        )
        train_df = debits_df.filter(
            f"initiated_at < {year_start} AND category != {literal(UNCATEGORIZED)}"
        )
        model_df = (
            store.table(MODELS, "narration_terms").replace(model.train(train_df)).read()
        )
        recent_df = debits_df.filter(f"initiated_at >= {year_start}").withColumnRenamed(
            "category", "rule_category"
        )
        predictions_df = model.predict(recent_df, model_df, "rule_category")
        suggestions_df = (
            store.table(REPORTS, "suggested_categories").replace(predictions_df).read()
        )
    store.table(REPORTS, "suggestion_agreement").replace(
        model.compute_rule_agreement(suggestions_df)
    )
    return suggestions_df
