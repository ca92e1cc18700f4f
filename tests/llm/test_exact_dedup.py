"""Test exact deduplication, including survivor selection and hash collisions."""

import pytest

from tallyhouse.llm import selection
from tallyhouse.llm.exact_dedup import (
    drop_exact_duplicates,
    mark_exact_duplicates,
    md5_of,
)
from tallyhouse.llm.recipe import EXACT_DEDUP_EXPRS
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    prose,
    add_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows, settings

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


@pytest.mark.parametrize(
    "hash_of",
    [md5_of, lambda content: f"length({content}) % 2"],
    ids=["md5", "colliding"],
)
def test_groups_only_byte_identical_texts(spark, hash_of):
    long_text = prose(0, 200_000)
    docs_df = documents(
        spark,
        [
            "ab",
            "ba",
            "ab",
            None,
            "",
            f"{long_text}a",
            f"{long_text}b",
            f"{long_text}a",
            "AB",
        ],
    )
    group_assignments = [
        row[1:3]
        for row in collect_sorted_rows(
            mark_exact_duplicates(docs_df, hash_of=hash_of), *RESULT_COLUMNS
        )
    ]
    assert group_assignments == [
        (0, 2),
        (1, 1),
        (0, 2),
        (3, 2),
        (3, 2),
        (5, 2),
        (6, 1),
        (5, 2),
        (8, 1),
    ]


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    docs_df = documents(spark, ["ab", "a\x0b b", "a\r\nb", "a\xa0b", None, " "])
    assert collect_sorted_rows(
        mark_exact_duplicates(docs_df, **EXACT_DEDUP_EXPRS), *RESULT_COLUMNS
    ) == [
        (0, 1, 3, False),
        (1, 1, 3, True),
        (2, 1, 3, False),
        (3, 3, 1, True),
        (4, 5, 2, False),
        (5, 5, 2, True),
    ]


def test_deduplicates_identical_rows_and_prefers_non_null_ids(spark):
    rows = [(1, "a"), (1, "a"), (1, "b"), (None, "c"), (5, "c"), (None, "d")]
    docs_df = add_conflicting_columns(
        spark.createDataFrame(rows, "doc_id bigint, text string")
    ).selectExpr("*", "7 AS kept")
    deduped_df = drop_exact_duplicates(docs_df)
    assert collect_sorted_rows(deduped_df, "doc_id", "text", "kept") == [
        (None, "d", 7),
        (1, "a", 7),
        (1, "b", 7),
        (5, "c", 7),
    ]
    assert_conflicting_columns_preserved(deduped_df)
    assert mark_exact_duplicates(docs_df).filter("kept").count() == 4


def test_handles_skewed_group_without_broadcast(spark, monkeypatch):
    docs_df = spark.range(3000).selectExpr(
        "id AS doc_id", "IF(id % 3 = 1, 'same', string(id)) AS text"
    )
    monkeypatch.setattr(selection, "MAX_BROADCAST_BYTES", 0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        marked_df = mark_exact_duplicates(docs_df)
        assert "Broadcast" not in get_physical_plan(marked_df)
        counts = collect_sorted_rows(marked_df.groupBy("group_size", "kept").count())
    assert counts == [(1, True, 2000), (1000, False, 999), (1000, True, 1)]
