"""Categorisation rules: prioritised regular expressions compiled into a single column expression."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame

from tallyhouse.functions.expressions import literal, named
from tallyhouse.functions.text import strip_whitespace
from tallyhouse.operators.shaping import evaluate_once
from tallyhouse.sources.exports import Exports

UNCATEGORIZED = "Uncategorized"
INWARD_TRANSFER = "Inward Transfer"

# Maximum number of patterns combined into one regex.
_RULES_PER_GROUP = 12

# Word characters include all Unicode letters and digits, and only a line feed ends a line.
_REGEX_FLAGS = "(?Ud)"

# Temporary column for the lower-cased narration, so that it is computed once for all patterns.
_TEXT = "_narration_text"


class Rule(NamedTuple):
    """A rule that applies when the narration matches ``match_regex`` but not ``veto_regex``."""

    rule_no: int
    category: str
    priority: int
    match_regex: str
    veto_regex: str | None = None
    credit_only: bool = False


class RuleSet:
    """Rules in evaluation order: by priority, then by rule number."""

    def __init__(self, rules: Iterable[Rule]):
        self.rules = sorted(rules, key=lambda rule: (rule.priority, rule.rule_no))
        # Group consecutive rules that differ only in their pattern, to match them in one pass over the text.
        grouped = groupby(
            self.rules, lambda rule: (rule.category, rule.veto_regex, rule.credit_only)
        )
        groups = [list(group) for _, group in grouped]
        self._runs = [
            g[i : i + _RULES_PER_GROUP]
            for g in groups
            for i in range(0, len(g), _RULES_PER_GROUP)
        ]

    @classmethod
    def read(cls, exports: Exports) -> RuleSet:
        """Load the rule set from the ``narration_rules`` export."""
        return cls(
            Rule(*row)
            for row in exports.read("narration_rules").select(*Rule._fields).collect()
        )

    def categorise(
        self,
        df: DataFrame,
        *,
        narration_col: str = "narration",
        txn_type_col: str = "txn_type",
        output_col: str = "category",
    ) -> DataFrame:
        """Add or replace ``output_col`` with the category of the first matching rule.

        If no rule matches, a credit that names at most one party is an inward transfer, and anything
        else is uncategorized.
        """
        parties = f"filter(split({_TEXT}, '/'), piece -> length({strip_whitespace('piece')}) > 2)"
        branches = [
            (_rule_group_predicate(group, txn_type_col), group[0].category)
            for group in self._runs
        ]
        branches.append(
            (f"{txn_type_col} = 'credit' AND size({parties}) <= 1", INWARD_TRANSFER)
        )
        cases = " ".join(
            f"WHEN {condition} THEN {literal(label)}" for condition, label in branches
        )
        category = named(
            **{output_col: f"CASE {cases} ELSE {literal(UNCATEGORIZED)} END"}
        )
        return (
            _add_normalised_text(df.drop(output_col), narration_col)
            .select("*", *category)
            .drop(_TEXT)
        )

    def with_applying_rules(self, df: DataFrame) -> DataFrame:
        """Add a ``rules`` array with the number and category of every matching rule, in evaluation order."""
        empty_array = (
            "CAST(array() AS array<struct<rule_no: bigint, category: string>>)"
        )
        group_exprs = [empty_array]
        for group in self._runs:
            matches = ", ".join(
                f"IF({_rule_group_predicate([rule], 'txn_type')}, "
                f"named_struct('rule_no', {rule.rule_no}L, 'category', {literal(rule.category)}), NULL)"
                for rule in group
            )
            group_exprs.append(
                f"IF({_rule_group_predicate(group, 'txn_type')}, array({matches}), {empty_array})"
            )
        rules_expr = f"array_compact(concat({', '.join(group_exprs)}))"
        return evaluate_once(
            _add_normalised_text(df, "narration"), rules=rules_expr
        ).drop(_TEXT)


def _add_normalised_text(df: DataFrame, narration_col: str) -> DataFrame:
    return evaluate_once(df, **{_TEXT: f"coalesce(lower({narration_col}), 'none')"})


def _rule_group_predicate(group: Sequence[Rule], txn_type_col: str) -> str:
    """Build the SQL predicate for a rule group, with the cheapest conditions first."""
    patterns = [rule.match_regex for rule in group]
    prefixes = dict.fromkeys(map(_extract_required_literal, patterns))
    conditions = [f"{txn_type_col} = 'credit'"] if group[0].credit_only else []
    if all(prefixes):
        conditions.append(
            "("
            + " OR ".join(
                f"contains({_TEXT}, {literal(prefix)})" for prefix in prefixes
            )
            + ")"
        )
    conditions.append(_regex_predicate(_combine_patterns(patterns)))
    if group[0].veto_regex is not None:
        conditions.append(f"NOT {_regex_predicate(group[0].veto_regex)}")
    return " AND ".join(conditions)


def _extract_required_literal(pattern: str) -> str:
    """Return a literal prefix that every match of ``pattern`` must contain, or '' if none is found.

    A substring check is much cheaper than the regex and filters out nearly every narration.
    """
    prefix_match = re.match(r"(?:\\b|\^)?([\w#&/ -]+)(?![?*{])", pattern)
    return prefix_match[1] if prefix_match and "|" not in pattern else ""


def _regex_predicate(pattern: str) -> str:
    return f"{_TEXT} RLIKE {literal(_REGEX_FLAGS + pattern)}"


def _combine_patterns(patterns: Sequence[str]) -> str:
    """Combine patterns into one alternation, factoring out the leading word boundary where possible."""
    word_patterns = [
        pattern for pattern in patterns if re.fullmatch(r"\\b\w[^|]*", pattern)
    ]
    alternatives = [
        f"(?:{pattern})" for pattern in patterns if pattern not in word_patterns
    ]
    if word_patterns:
        alternatives.append(
            r"\b(?:"
            + "|".join(pattern.removeprefix(r"\b") for pattern in word_patterns)
            + ")"
        )
    return "|".join(alternatives)
