"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tallyhouse.llm.jaccard import Similarity, drop_near_duplicates, jaccard_components
from tallyhouse.llm.prefixes import choose_matches, compute_intersection_sizes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    prose,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows, settings


def brute_force_clusters(
    texts: list[str | None], shingle_size: int, threshold: Fraction
) -> list[tuple]:
    shingle_sets = []
    for text in texts:
        words = re.findall(rb"\S+", (text or "").encode().lower())
        shingle_sets.append(
            {
                tuple(words[i : i + shingle_size])
                for i in range(max(len(words) - shingle_size + 1, bool(words)))
            }
        )
    component_ids, link_counts = list(range(len(texts))), [0] * len(texts)
    for a, b in combinations(range(len(texts)), 2):
        if shingle_sets[a] and len(
            shingle_sets[a] & shingle_sets[b]
        ) >= threshold * len(shingle_sets[a] | shingle_sets[b]):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            min_id, max_id = sorted((component_ids[a], component_ids[b]))
            component_ids = [
                min_id if label == max_id else label for label in component_ids
            ]
    return [
        (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id], link_counts[doc_id])
        for doc_id in range(len(texts))
    ]


def make_near_duplicate_corpus(seed: int) -> list[str | None]:
    """Generate chains and clusters of edited copies above and below each threshold, many sharing a common passage."""
    rng = random.Random(seed)
    shared_passage = prose(0, 40).split()
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE", "two\nWORDS"]
    for group_id in range(1, 25):
        variants = [
            prose(group_id, rng.choice([3, 8, 20, 60, 200])).split()
            + shared_passage * (group_id % 3 == 0)
        ]
        for _ in range(60 if group_id < 3 else rng.randrange(10)):
            words = list(rng.choice(variants))
            offset = rng.randrange(len(words) + 1)
            words[offset : offset + rng.randrange(3)] = rng.choices(
                shared_passage, k=rng.randrange(3)
            )
            variants.append(words)
        texts += map(" ".join, variants)
    # Templated texts: long variants match directly; short ones connect only via the empty-suffix variant, if at all.
    for words in range(6, 26):
        texts += [
            f"{prose(words + 100, words)} {suffix}"
            for suffix in (*"abbc", "" if words % 2 else "d")
        ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "similarity",
    [
        Similarity(),
        Similarity(3, 0.9, block_sets=7),
        Similarity(1, 0.5, block_shingles=900),
        Similarity(2, 1.0),
    ],
    ids=str,
)
def test_components_and_link_counts_match_brute_force(spark, similarity):
    texts = make_near_duplicate_corpus(similarity.words)
    with settings(
        spark,
        {"spark.sql.autoBroadcastJoinThreshold": "-1"} if similarity.words == 3 else {},
    ):
        actual = collect_sorted_rows(
            jaccard_components(documents(spark, texts), similarity)
        )
    assert actual == brute_force_clusters(texts, similarity.words, similarity.ratio)


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    words = prose(1, 12).split()
    long_text = prose(2, 100_000)
    texts = [
        " ".join(words),
        " ".join(words[:-1]),
        long_text,
        f"{long_text} tail",
        f"{long_text} {prose(3, 12_000)}",
    ]
    components_df = jaccard_components(documents(spark, texts), Similarity(3, 0.9))
    assert collect_sorted_rows(components_df, "doc_id", "component_id") == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 2),
        (4, 4),
    ]


def test_large_template_cluster_avoids_pairwise_comparison(spark):
    text_expr = f"IF(id % 3 = 1, concat('{prose(0, 40)} ', id), concat_ws(' ', id, id + 1, id + 2, id + 3))"
    components_df = jaccard_components(
        spark.range(150_000).selectExpr("id AS doc_id", f"{text_expr} AS text")
    )
    assert collect_sorted_rows(
        components_df.filter("n_links > 0").groupBy("component_id", "n_links").count()
    ) == [(1, 49_999, 50_000)]


def test_keeps_one_row_per_cluster_with_duplicate_and_null_ids(spark):
    a, b, c, d = (prose(seed, 200) for seed in range(4))
    rows = [
        (1, a),
        (1, a),
        (2, a + " more"),
        (2, b),
        (None, c),
        (None, c + " more"),
        (None, d),
        (7, None),
        (7, None),
    ]
    docs_df = add_conflicting_columns(
        spark.createDataFrame(rows, "doc_id bigint, text string")
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_conflicting_columns_preserved(deduped_df)
    text_prefixes = [
        (doc_id, text and text[:30])
        for doc_id, text in collect_sorted_rows(deduped_df, "doc_id", "text")
    ]
    assert text_prefixes == [
        *sorted([(None, c[:30]), (None, d[:30])]),
        (1, a[:30]),
        (2, b[:30]),
        (7, None),
        (7, None),
    ]


def test_prefix_extends_over_rare_shingles_and_stops_before_frequent_ones():
    assert (
        choose_matches(np.array([1, 1, 2, 2, 2, 2, 2, 900, 900]), reach=5, size=400)
        == 3
    )
    assert choose_matches(np.array([1, 1, 5000, 5000]), reach=2, size=400) == 1


def test_bitmap_intersection_sizes_match_python_sets():
    rng = np.random.default_rng(0)
    sets = [
        np.unique(rng.integers(-150, 150, size)) for size in rng.integers(1, 200, 20)
    ]
    left, right = np.triu_indices(len(sets), 1)
    assert compute_intersection_sizes(sets, left, right).tolist() == [
        len({*sets[a]} & {*sets[b]}) for a, b in zip(left, right)
    ]
