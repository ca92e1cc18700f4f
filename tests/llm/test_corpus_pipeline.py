"""Test the corpus pipeline stages end to end and in isolation."""

from collections import Counter

import pytest

import corpus_pipeline
from tallyhouse.llm.bpe import decode_ids
from tallyhouse.llm.recipe import BYTE_RANKS
from tallyhouse.llm.vocabulary import get_tokenizer_path
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    prose,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_texts = [prose(seed, 100 + seed) for seed in range(30)]
    # Synthetic low-quality text, then duplicates detectable only by cleaning, whitespace removal and shingle overlap.
    dirty_texts = [
        *EDGE_CASE_TEXTS,
        prose(40, 90).replace(" ", " | "),
        f"{clean_texts[0]}\nAll rights reserved.",
    ]
    dirty_texts += [clean_texts[1].replace(". ", ".", 1), f"{clean_texts[2]} One more."]
    documents(spark, clean_texts + dirty_texts).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    tokens_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")

    cleaned_df, exact_deduped_df, near_deduped_df, mixed_df = (
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    )
    assert all(
        df.dtypes == documents(spark, []).dtypes
        for df in (cleaned_df, exact_deduped_df, near_deduped_df, mixed_df)
    )
    assert (cleaned_df.count(), exact_deduped_df.count()) == (
        33,
        31,
    ) and cleaned_df.filter("n_chars != length(text)").isEmpty()
    assert collect_sorted_rows(near_deduped_df, "doc_id", "text") == list(
        enumerate(clean_texts)
    )
    sampled_rows = collect_sorted_rows(mixed_df, "doc_id", "text")
    assert max(Counter(sampled_rows).values()) == 2
    assert sum(100 + doc_id for doc_id, _ in sampled_rows) == pytest.approx(
        1.5 * sum(range(100, 130)), rel=0.03
    )
    assert (
        collect_sorted_rows(
            decode_ids(tokens_df, get_tokenizer_path(BYTE_RANKS)), "doc_id", "decoded"
        )
        == sampled_rows
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_case_rows_and_empty_input(spark, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    nulls_df = spark.createDataFrame(
        [(None, prose(1, 80), None, None, None), (None,) * 5] * 2, DOCUMENTS_SCHEMA
    )
    docs_df = add_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, prose(2, 30_000)]).union(nulls_df)
    ).coalesce(2)
    assert_conflicting_columns_preserved(stage(spark, docs_df, ""))
    assert stage(spark, docs_df.limit(0), "").collect() == []
