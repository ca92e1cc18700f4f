"""Tests for the rule set against Python's `re` module, and for the model on held-out narrations."""

import os
import re
from itertools import product

import pytest

from tallyhouse.narrations import jobs, model
from tallyhouse.narrations.rules import Rule, RuleSet
from tallyhouse.operators.shaping import create_small_df
from tallyhouse.sources.registry import MODELS, RAW, REPORTS
from tests.support import collect_sorted_rows

PATTERNS = r"""\bfuel\b \bvans?\b colou?r ab*c ab{0,2}d ^pay pay$ \bcafé\b a.c (?:x|y)z\b \bx|yz \w\s+fee #po-\d+
    \b(?:in)?ward s?he \bo'clock\b fee+s""".split()
WORDS = [
    "Fuel",
    "éfuel",
    "van",
    "vans",
    "color",
    "ac",
    "ad",
    "a\nc",
    "pay",
    "CAFÉ",
    "yz",
    "#PO-1",
    "ward",
    "he",
]
WORDS += ["o'clock", "fees", "fee", "", "\n", "x" * 5000]


def test_compiled_rule_set_matches_individual_regexes(spark):
    rules = [
        Rule(n, f"group {n // 6}", 1, pattern) for n, pattern in enumerate(PATTERNS)
    ]
    narrations = [" ".join(words) for words in product(WORDS, repeat=2)]
    df = create_small_df(
        spark,
        [(text, "debit") for text in narrations],
        "narration string, txn_type string",
    )
    rule_set = RuleSet(reversed(rules))
    for row in rule_set.categorise(rule_set.with_applying_rules(df)).collect():
        expected = [
            rule for rule in rules if re.search(rule.match_regex, row.narration.lower())
        ]
        assert [match.rule_no for match in row.rules] == [
            rule.rule_no for rule in expected
        ], row.narration
        assert row.category == (expected[0].category if expected else "Uncategorized")


def test_large_rule_set_compiles(spark):
    rule_set = RuleSet(
        Rule(n, f"group {n // 100}", 1, rf"\bword{n}s?\b") for n in range(1500)
    )
    df = spark.range(0, 1500, 499).selectExpr(
        "concat('Word', id) AS narration", "'debit' AS txn_type"
    )
    assert [row.category for row in rule_set.categorise(df).collect()] == [
        f"group {n}" for n in (0, 4, 9, 14)
    ]


def test_backfill_updates_only_category_column(spark, store, awkward_dir):
    table = store.table(RAW, "bank.transactions")
    existing_rows = [
        ("a", "debit", "Diesel", "wrong", "NaN"),
        ("b", "credit", "A Payer", None, "5"),
    ]
    schema = "txn_id string, txn_type string, narration string, category string, amount string"
    table.replace(create_small_df(spark, existing_rows, schema))
    for _ in range(2):
        jobs.category_backfill(spark, awkward_dir, out_dir=store.folder)
        assert collect_sorted_rows(table.read()) == [
            ("a", "debit", "Diesel", "NaN", "Fuel & Diesel"),
            ("b", "credit", "A Payer", "5", "Inward Transfer"),
        ]
    assert collect_sorted_rows(
        store.table(REPORTS, "category_breakdown").read(), "share_pct"
    ) == [(50,), (50,)]


@pytest.mark.parametrize(("scale", "accuracy"), [("sf0.01", 0.85), ("sf0.1", 0.95)])
def test_model_agrees_with_rules_on_held_out_debits(spark, store, scale, accuracy):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    predictions = jobs.learned_narration_category(
        spark, data_dir, out_dir=store.folder
    ).collect()
    assert all(
        row.predicted_category not in (None, "Uncategorized") and 0 < row.confidence < 1
        for row in predictions
    )
    matches = [
        row.predicted_category == row.rule_category
        for row in predictions
        if row.rule_category != "Uncategorized"
    ]
    assert len(predictions) > len(matches) and sum(matches) >= accuracy * len(matches)
    agreement_df = store.table(REPORTS, "suggestion_agreement").read()
    assert sum(row.agreed for row in agreement_df.collect()) == sum(matches)

    unseen_rows = [
        ("a", "Someone New/diesel/T1"),
        ("b", "SOMEONE NEW/DIESEL/t1"),
        ("c", ""),
        ("d", "🍲"),
    ]
    unseen_df = create_small_df(spark, unseen_rows, "txn_id string, narration string")
    a, b, c, d = collect_sorted_rows(
        model.predict(unseen_df, store.table(MODELS, "narration_terms").read())
    )
    assert a[1] == "Fuel & Diesel" and a[1:] == b[1:] and c[1:] == d[1:] and c[2] < a[2]


def test_empty_training_set_yields_null_predictions(spark):
    df = create_small_df(
        spark,
        [("a", "diesel", "x")],
        "txn_id string, narration string, category string",
    )
    assert collect_sorted_rows(model.predict(df, model.train(df.limit(0)))) == [
        ("a", None, None)
    ]
