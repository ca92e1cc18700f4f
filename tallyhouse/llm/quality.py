"""Line-level quality filtering: remove lines that fail a rule, and reject documents that lose too much text.

All checks are row-level Spark SQL expressions, so there is no shuffle and no Python on the executors.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.functions.expressions import identifier, literal, unique_column_name
from tallyhouse.llm.columns import WORD_PATTERN, text_or_empty, flatten_struct

SYMBOLS = "#*$%&|<>"
SENTENCE_ENDS = ".!?…。！？؟।"

# Menu and breadcrumb separators, and labels that count as navigation when they make up a whole line.
MENU_SEPARATORS = "|>»›·•"
MENU_LABELS = (
    "back to top",
    "click here",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
)

# Phrases that mark a short line as a legal, consent or placeholder notice.
NOTICE_PHRASES = (
    "©",
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "released under the",
    "subscribe to our",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)

# Enough bits for any array index.
_POSITION_BITS = 31


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level quality checks."""

    # A line with two or more separators is a menu if its entries are no longer than this on average.
    max_menu_entry_chars: int = 30
    # Longer lines containing a notice phrase are treated as prose about the topic, not boilerplate.
    max_notice_chars: int = 200
    # Symbols and repeated ! or ? as a percentage of line length. Two are always allowed.
    max_noise_percent: int = 8
    max_lost_percent: int = 35
    min_words: int = 50
    max_repeat_percent: int = 50

    def line_tests(self, line: str) -> dict[str, str]:
        """Map each line rule to a SQL predicate that is true if ``line`` fails it, in evaluation order."""
        separator_count = f"regexp_count({line}, {literal(f'[{MENU_SEPARATORS}]')})"
        label_pattern = literal(
            rf"(?i)^[\s\p{{P}}\p{{S}}]*+(?:{'|'.join(MENU_LABELS)})[\s\p{{P}}\p{{S}}]*+$"
        )
        has_notice = " OR ".join(
            f"contains(folded, {literal(phrase)})" for phrase in NOTICE_PHRASES
        )
        noise_count = f"regexp_count({line}, {literal(f'[{SYMBOLS}!?](?<![^!?][!?])')})"
        return {
            "navigation": f"{separator_count} >= greatest(2, length({line}) / {self.max_menu_entry_chars} - 1)"
            f" OR {line} RLIKE {label_pattern}",
            "boilerplate": f"length({line}) <= {self.max_notice_chars}"
            f" AND exists(array(lower({line})), folded -> {has_notice})",
            "punctuation": f"{line} NOT RLIKE {literal(rf'[{SENTENCE_ENDS}](?![a-z0-9])|:\s*$')}"
            f" OR 100L * {noise_count} > greatest(200, {self.max_noise_percent}L * length({line}))",
        }


def assess_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), *, text_column: str = "text"
) -> DataFrame:
    """Add the cleaned text, quality metrics for the original text and a pass/fail flag to every row.

    - ``n_words``, ``word_chars`` and ``n_symbols`` count words, code points in words, and symbols.
    - ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts the words
      covered by any word trigram that occurs more than once.
    - ``base_failed`` is true if the text is too short or too repetitive, regardless of the line rules.
    - ``clean_text`` is the text without the lines that fail a rule; blank lines are preserved. Each removed line
      is counted in ``navigation_lines``, ``boilerplate_lines`` or ``punctuation_lines``, under the first rule
      it fails, and its length in code points is added to ``lost_chars``.
    - ``kept`` is true unless the base checks failed or too much text was removed.

    Null text is treated as empty and is rejected. Rows are evaluated independently, so duplicates get equal results.
    """
    report_col = unique_column_name("report", docs)
    return flatten_struct(
        _add_quality_report(docs, report_col, rules, text_column), report_col
    )


def clean_documents(
    docs: DataFrame, rules: QualityRules = QualityRules(), *, text_column: str = "text"
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with the cleaned text in place of the original."""
    report_col = unique_column_name("report", docs)
    valid_docs = _add_quality_report(docs, report_col, rules, text_column).filter(
        f"{report_col}.kept"
    )
    return valid_docs.withColumn(text_column, col(f"{report_col}.clean_text")).drop(
        report_col
    )


def _add_quality_report(
    docs: DataFrame, report_col: str, rules: QualityRules, text_column: str
) -> DataFrame:
    text = text_or_empty(text_column)
    predicates = rules.line_tests("line")
    words, keys, trigrams, n_repeated, lines = (
        unique_column_name(prefix, docs)
        for prefix in ("words", "keys", "runs", "covered", "lines")
    )
    when_clauses = " ".join(
        f"WHEN {predicate} THEN {literal(rule)}"
        for rule, predicate in predicates.items()
    )
    verdict = f"CASE WHEN line NOT RLIKE {WORD_PATTERN} THEN 'blank' {when_clauses} ELSE 'prose' END"
    keep_line = "line.verdict IN ('prose', 'blank')"
    non_blank_lines = f"filter({lines}, line -> line.verdict != 'blank').text"
    lost_chars = f"aggregate({lines}, 0L, (chars, line) -> chars + IF({keep_line}, 0, length(line.text)))"
    base_failed = f"size({words}) < {rules.min_words} OR 100L * {n_repeated} > {rules.max_repeat_percent}L * size({words})"
    counts = {
        "n_words": f"size({words})",
        "word_chars": f"length(concat_ws('', {words}))",
        "n_symbols": f"regexp_count({text}, {literal(f'[{SYMBOLS}]')})",
        "n_dup_lines": f"size({non_blank_lines}) - size(array_distinct({non_blank_lines}))",
        "n_repeat_words": n_repeated,
        **{
            f"{rule}_lines": f"size(filter({lines}, line -> line.verdict = {literal(rule)}))"
            for rule in predicates
        },
        "lost_chars": lost_chars,
    }
    fields = {
        **{name: f"CAST({count} AS BIGINT)" for name, count in counts.items()},
        "base_failed": base_failed,
        "kept": f"NOT ({base_failed}) AND 100 * {lost_chars} <= {rules.max_lost_percent}L * length({text})",
        "clean_text": f"array_join(filter({lines}, line -> {keep_line}).text, '\\n')",
    }
    steps = {
        words: f"regexp_extract_all({text}, {WORD_PATTERN}, 0)",
        keys: _sorted_trigram_keys(words),
        trigrams: _candidate_repeated_trigrams(words, keys),
        n_repeated: _count_words_in_repeats(trigrams),
        lines: f"transform(split({text}, '\\n'), line -> struct(line AS text, {verdict} AS verdict))",
        report_col: f"named_struct({', '.join(f'{literal(name)}, {expr}' for name, expr in fields.items())})",
    }
    # Wrap each step in a generator (explode). Otherwise Spark would collapse the projections and recompute
    # each array for every element of the next one.
    assessed = docs
    for name, expr in steps.items():
        assessed = assessed.selectExpr("*", f"explode(array({expr})) AS {name}")
    return assessed.select(*map(identifier, docs.columns), report_col)


def _sorted_trigram_keys(words: str) -> str:
    """Build SQL that packs each trigram's hash (high bits) and position (low bits) into a key, sorted by hash."""
    key = f"shiftleft(xxhash64({words}[at], {words}[at + 1], {words}[at + 2]), {_POSITION_BITS}) + at"
    return f"sort_array(IF(size({words}) < 3, array(), transform(sequence(0, size({words}) - 3), at -> {key})))"


def _candidate_repeated_trigrams(words: str, keys: str) -> str:
    """Build SQL for the trigrams that share a hash, sorted by text so that hash collisions can be ruled out."""
    same_hash = " OR ".join(
        f"shiftright(key ^ get({keys}, i {sign} 1), {_POSITION_BITS}) = 0"
        for sign in "-+"
    )
    starts = f"transform(filter({keys}, (key, i) -> {same_hash}), key -> CAST(pmod(key, {1 << _POSITION_BITS}) AS INT))"
    trigram = f"concat_ws(' ', {words}[at], {words}[at + 1], {words}[at + 2])"
    return (
        f"sort_array(transform({starts}, at -> struct({trigram} AS words, at AS at)))"
    )


def _count_words_in_repeats(trigrams: str) -> str:
    is_repeat = " OR ".join(
        f"run.words = get({trigrams}, i {sign} 1).words" for sign in "-+"
    )
    starts = f"filter({trigrams}, (run, i) -> {is_repeat}).at"
    return f"size(array_distinct(flatten(transform({starts}, at -> array(at, at + 1, at + 2)))))"
