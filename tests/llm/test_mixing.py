"""Test source mixing: target allocation, optimality conditions and rounding."""

import math
import random
from collections import defaultdict
from dataclasses import replace

import pytest
from pyspark.sql.functions import lit

from tallyhouse.llm.jobs import source_mix
from tallyhouse.llm.mixing import MixConfig, sample_mix, mix_sources, allocate_targets
from tallyhouse.llm.recipe import MIX
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows, settings


def group_by_source(rows) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[row.source].append(row)
    return groups


def compute_expected_targets(
    sizes: dict, weights: dict, total: float, cap: int
) -> dict:
    """Allocate targets by weight, redistributing the excess until no source exceeds its cap."""
    scale = total / sum(weights.values())
    capped = {
        source: cap * size
        for source, size in sizes.items()
        if scale * weights[source] > cap * size
    }
    if not capped:
        return {source: scale * weight for source, weight in weights.items()}
    uncapped = [source for source in sizes if source not in capped]
    return capped | compute_expected_targets(
        {s: sizes[s] for s in uncapped},
        {s: weights[s] for s in uncapped},
        total - sum(capped.values()),
        cap,
    )


def test_redistributes_excess_from_capped_sources(spark):
    rows = [("a", 10, 3), ("b", 90, 2), ("c", 300, 1), ("d", 0, 5), ("e", 0, None)]
    sources_df = spark.createDataFrame(
        rows, "source string, source_size bigint, weight int"
    )
    targets = dict(
        collect_sorted_rows(allocate_targets(sources_df, 1.5, 2), "source", "target")
    )
    assert targets == {"a": 20, "b": 180, "c": 400, "d": 0, "e": 0}
    assert collect_sorted_rows(allocate_targets(sources_df, 5, 2), "target") == [
        (0,),
        (0,),
        (20,),
        (180,),
        (600,),
    ]


def test_sample_meets_targets_with_exponentially_tilted_rates(spark, sample_dir):
    rows_by_source = dict(
        sorted(group_by_source(source_mix(spark, sample_dir).collect()).items())
    )
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    targets = compute_expected_targets(
        sizes, dict(zip(sizes, [3, 1, 2] * len(sizes))), 1.5 * sum(sizes.values()), 2
    )
    for source, rows in rows_by_source.items():
        assert (rows[0].source_size, rows[0].target) == (
            sizes[source],
            pytest.approx(targets[source], rel=1e-12),
        )
        assert sum(row.size * row.rate for row in rows) == pytest.approx(
            targets[source], rel=1e-5
        )
        assert (
            abs(sum(row.taken for row in rows) - targets[source])
            <= max(row.size for row in rows) / 2
        )
        assert all(
            math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 2
            for row in rows
        )
        tilts = [math.log(row.rate) / row.size for row in rows if row.rate < 2]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))


@pytest.mark.parametrize("length_power", [0.0, 1.0])
def test_extreme_targets_converge(spark, length_power):
    rng = random.Random(0)
    shares = {"tiny": 1e-4, "level": 1.0, "brim": 3.999, "none": 0.0}
    sizes = [int(rng.lognormvariate(5, 2)) for _ in range(300)]
    docs_df = spark.createDataFrame(
        [
            (doc_id, source, size)
            for source in shares
            for doc_id, size in enumerate(sizes)
        ],
        "doc_id int, source string, n int",
    )
    weights_df = spark.createDataFrame(shares.items(), "source string, weight double")
    config = MixConfig(
        lambda sources_df: sources_df.join(weights_df, "source"),
        sum(shares.values()) / 4,
        length_power=length_power,
    )
    for source, rows in group_by_source(
        mix_sources(docs_df, config, size="n").collect()
    ).items():
        assert sum(row.size * row.rate for row in rows) == pytest.approx(
            shares[source] * sum(sizes), rel=1e-5
        )
        assert length_power or len({row.rate for row in rows}) == 1


def test_sampling_is_deterministic_across_plans_and_varies_by_seed(spark):
    source_expr = "IF(id % 3 = 0, NULL, string(id % 7)) AS source"
    docs_df = spark.range(3000).selectExpr("id AS doc_id", source_expr, "id % 50 AS n")
    sampled_rows = collect_sorted_rows(sample_mix(docs_df, MIX, size="n"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            collect_sorted_rows(sample_mix(docs_df.repartition(5), MIX, size="n"))
            == sampled_rows
        )
    assert (
        collect_sorted_rows(sample_mix(docs_df, replace(MIX, seed=1), size="n"))
        != sampled_rows
    )
    assert sum(n for *_, n in sampled_rows) == pytest.approx(
        1.5 * 60 * sum(range(50)), rel=1e-3
    )


def test_short_documents_offset_rounding_error_from_long_documents(spark):
    docs_df = spark.range(1200).selectExpr(
        "id AS doc_id", "id % 20 AS source", "1 + id DIV 20 * (id DIV 20) AS n"
    )
    config = MixConfig(
        lambda sources_df: sources_df.withColumn("weight", lit(1)), total_share=1.4
    )
    for rows in group_by_source(
        mix_sources(docs_df, config, size="n").collect()
    ).values():
        assert (
            abs(sum(row.size * row.copies for row in rows) - rows[0].target)
            < max(row.size for row in rows) / 50
        )
        assert all(
            math.floor(row.rate) <= row.copies <= math.ceil(row.rate) for row in rows
        )


def test_allocates_full_budget_across_100k_sources(spark):
    sources_df = spark.range(100_000).selectExpr(
        "id AS source", "id % 97 AS source_size", "1 + id % 3 AS weight"
    )
    total_target, total_size = (
        allocate_targets(sources_df, 1.5, 2)
        .selectExpr("sum(target)", "sum(source_size)")
        .first()
    )
    assert total_target == pytest.approx(1.5 * total_size)


def test_handles_nulls_empty_documents_and_missing_weights(spark):
    rows = [
        (1, "a", "x y"),
        (1, "a", "x y"),
        (None, None, "x " * 50_000),
        (3, "blank", None),
        (4, "unlisted", "x"),
    ]
    docs_df = add_conflicting_columns(
        spark.createDataFrame(rows, "doc_id int, source string, text string")
    )
    config = MixConfig(
        lambda sources_df: sources_df.filter("NOT source <=> 'unlisted'").withColumn(
            "weight", lit(1)
        ),
        2,
        2,
    )
    mixed_df = mix_sources(docs_df.withColumn("size", lit("replaced")), config)
    assert collect_sorted_rows(mixed_df, "source", "size", "target", "copies") == [
        (None, 50_000, 100_000, 2),
        ("a", 2, 8, 2),
        ("a", 2, 8, 2),
        ("blank", 0, 0, 0),
        ("unlisted", 1, 0, 0),
    ]
    assert_conflicting_columns_preserved(mixed_df)
