"""Tests for the generic operators against plain joins and brute-force reference implementations."""

from random import Random

import pytest
from pyspark.sql.functions import spark_partition_id

from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import skew_aware_join, hot_keys
from tallyhouse.operators.ranking import (
    deduplicate_by_key,
    latest_per_key,
    filter_latest_per_key,
)
from tallyhouse.operators.shaping import combine_summaries, create_small_df
from tests.support import get_physical_plan, collect_sorted_rows, settings

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0 and another third have a null key."""
    return spark.range(9000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )


@pytest.fixture
def dimension(spark):
    return spark.range(-1, 5000).selectExpr("nullif(id, -1) AS key", "id * 2 AS value")


def test_only_hot_keys_are_salted_and_buckets_scale_with_partitions(spark, skewed):
    assert list(hot_keys(skewed, ["key"]).values()) == [32, 32]
    assert hot_keys(skewed, ["id"]) == hot_keys(skewed.limit(0), ["key"]) == {}
    with settings(spark, {"spark.sql.shuffle.partitions": "512"}):
        assert list(hot_keys(skewed, ["key"]).values()) == [2048, 2048]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_salted_join_matches_plain_join(spark, skewed, dimension, how, nulls_match):
    join_condition = (
        skewed.key.eqNullSafe(dimension.key)
        if nulls_match
        else skewed.key == dimension.key
    )
    expected = collect_sorted_rows(
        skewed.join(dimension, join_condition, how).drop(dimension.key)
    )
    with settings(spark, NO_BROADCAST_CONF):
        joined_df = skew_aware_join(
            skewed, dimension, ["key"], how, spread_by=["id"], nulls_match=nulls_match
        )
        assert "_salt" in get_physical_plan(joined_df)
        assert collect_sorted_rows(joined_df) == expected


def test_salted_join_distributes_hot_keys_across_partitions(spark, skewed, dimension):
    with settings(spark, NO_BROADCAST_CONF):
        joined_df = skew_aware_join(
            skewed, dimension, ["key"], "left", spread_by=["id"]
        )
        partition_sizes_df = (
            joined_df.select("value", spark_partition_id().alias("task"))
            .groupBy("task")
            .count()
        )
        assert max(size for _, size in partition_sizes_df.collect()) < 9000 / 4


def test_small_dimension_is_broadcast_without_salting(skewed, dimension):
    plan = get_physical_plan(
        skew_aware_join(skewed, dimension, ["key"], "left", spread_by=["id"])
    )
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


def test_latest_per_key_prunes_versions_before_shuffle(spark):
    versions_df = spark.range(100).selectExpr("id % 3 AS key", "id AS load_seq")
    latest_df = latest_per_key(versions_df, ["key"])
    assert collect_sorted_rows(latest_df) == [(0, 99), (1, 97), (2, 98)]
    assert "Partial" in get_physical_plan(latest_df).partition("Exchange")[2]


def test_filter_latest_per_key_does_not_fall_back_to_older_rows(spark):
    versions = [
        ("a", 1, 9),
        ("a", 2, 1),
        ("b", 1, 1),
        ("b", 2, 9),
        ("c", 1, 9),
        ("c", 2, None),
    ]
    df = create_small_df(spark, versions, "key string, load_seq int, value int")
    assert collect_sorted_rows(filter_latest_per_key(df, ["key"], "value > 5")) == [
        ("b", 2, 9)
    ]


def test_rows_with_null_key_columns_are_not_deduplicated(spark):
    rows = [("a", "x", 1), ("a", "x", 3), ("a", "x", 3), ("a", None, 1), ("a", None, 1)]
    df = create_small_df(spark, rows, "first string, second string, seq int")
    deduplicated_df = deduplicate_by_key(df, ["first", "second"], ["seq"])
    assert collect_sorted_rows(deduplicated_df) == [
        ("a", None, 1, 0),
        ("a", None, 1, 0),
        ("a", "x", 3, 2),
    ]


def test_combine_summaries_fills_empty_summary_with_nulls(spark):
    assert collect_sorted_rows(
        combine_summaries(
            spark.sql("SELECT 1 AS a"), spark.sql("SELECT 2 AS b").limit(0)
        )
    ) == [(1, None)]


def compute_expected_components(edges):
    component = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = component[a] | component[b]
        component.update(dict.fromkeys(merged, merged))
    return sorted(
        (node, min(nodes)) for node, nodes in component.items() if node != min(nodes)
    )


@pytest.mark.parametrize("links_per_batch", [3, 10_000])
def test_connected_components_handles_chains_stars_and_cycles(
    spark, tmp_path, links_per_batch
):
    rng = Random(3)
    nodes = [f"{rng.choice('aé🍲￮')}{n}" for n in range(900)]
    rng.shuffle(nodes)
    chain_edges = list(zip(nodes[:300], nodes[1:300]))
    star_edges = [(max(nodes[300:600]), node) for node in nodes[300:600]]
    random_edges = [
        (rng.choice(nodes[600:]), rng.choice(nodes[600:])) for _ in range(200)
    ]
    edges = chain_edges + star_edges + random_edges + random_edges
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(links_per_batch)}
    ):
        components_df = connected_components(
            create_small_df(spark, edges, "a string, b string"), str(tmp_path)
        )
    assert collect_sorted_rows(components_df) == compute_expected_components(edges)
