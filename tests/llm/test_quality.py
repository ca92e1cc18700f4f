"""Test line filters and document quality metrics. The low-quality lines are synthetic."""

import random
import re
from collections import Counter

from tallyhouse.llm.jobs import document_quality
from tallyhouse.llm.quality import assess_quality, clean_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    prose,
    add_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows

LINE_CASES = {
    "Home | News | Sport | Contact us.": "navigation",
    "Shop » Garden » Tools": "navigation",
    "  Read more...": "navigation",
    "All rights reserved.": "boilerplate",
    "This site USES COOKIES.": "boilerplate",
    "cheap shoes cheap bags best price": "punctuation",
    "BUY!! THIS!! NOW!!": "punctuation",
    "win$$$ big### today.": "punctuation",
    "Prices rose by 5% to $3.": None,
    'She asked, "Is it far?"': None,
    "A full sentence. And the start of another": None,
    "You will need:": None,
    "これは文です。": None,
    "": None,
}


def compute_expected_metrics(text: str) -> tuple[int, ...]:
    words = re.findall(r"\S+", text, re.ASCII)
    lines = [line for line in text.split("\n") if re.search(r"\S", line, re.ASCII)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbols = re.findall("[#*$%&|<>]", text)
    return (
        len(words),
        len("".join(words)),
        len(symbols),
        len(lines) - len({*lines}),
        len(repeated_positions),
    )


def test_metrics_match_python_reference(spark):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices("ab#é🙂 \n\r\t", k=size)) for size in range(200)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "a a a",
        "a a a a",
        prose(1, 150_000) + " go on" * 50_000,
    ]
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    expected = [
        (doc_id, *compute_expected_metrics(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    assert (
        collect_sorted_rows(assess_quality(documents(spark, texts)), *columns)
        == expected
    )


def test_lines_are_removed_by_expected_rule(spark):
    before, after = prose(1, 40), prose(2, 40)
    assessed_df = assess_quality(
        documents(spark, [f"{before}\n{line}\n{after}" for line in LINE_CASES])
    )
    for row, rule in zip(assessed_df.orderBy("doc_id").collect(), LINE_CASES.values()):
        violated_rules = [
            name
            for name in ("navigation", "boilerplate", "punctuation")
            if row[f"{name}_lines"]
        ]
        assert (violated_rules, row.clean_text) == (
            ([rule], f"{before}\n{after}") if rule else ([], row.text)
        ), row.text
        assert row.kept


def test_rejects_documents_just_beyond_each_threshold(spark):
    body = prose(1, 200)[:648] + "."
    repeated_passage = prose(2, 25)
    texts = [prose(3, 50), prose(3, 49), f"{body}\n{'x' * 350}", f"{body}\n{'x' * 351}"]
    texts += [
        f"{repeated_passage} {prose(4, 50)} {repeated_passage}",
        f"{repeated_passage} {prose(4, 49)} {repeated_passage}",
        None,
    ]
    cleaned_rows = collect_sorted_rows(
        clean_documents(documents(spark, texts)), "doc_id", "text"
    )
    assert cleaned_rows == [(0, texts[0]), (2, body), (4, texts[4])]


def test_cleaning_preserves_columns_and_avoids_shuffles_and_python_udfs(spark):
    docs_df = add_conflicting_columns(documents(spark, [prose(1, 60)] * 2))
    cleaned_df = clean_documents(docs_df)
    assert cleaned_df.columns == docs_df.columns and cleaned_df.count() == 2
    assert_conflicting_columns_preserved(cleaned_df)
    assert not re.search("Exchange|Python", get_physical_plan(cleaned_df))


def test_quality_filter_matches_sample_labels(spark, sample_dir):
    labelled_df = document_quality(spark, sample_dir).join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )
    assert (
        labelled_df.filter("n_words >= 50")
        .selectExpr("avg(int(kept = (quality = 1)))")
        .first()[0]
        >= 0.99
    )
