"""Tests for the physical plan properties that determine how queries scale."""

import re
from collections import Counter

import pytest

from tallyhouse import cli
from tallyhouse.defaults import TODAY
from tallyhouse.gold.models import gold_models
from tallyhouse.gold.views import gold_view
from tallyhouse.operators import joins
from tallyhouse.reports import jobs as reports
from tallyhouse.sources.exports import Exports
from tallyhouse.vault.business import Vault
from tests.support import (
    get_physical_plan,
    collect_sorted_rows,
    settings,
    write_exports,
)

REPORTS = [
    name for name, job in cli.jobs().items() if job.__module__ == reports.__name__
]


def assert_scalable_plan(plan):
    assert not re.search("Cartesian|NestedLoop|Python", plan)


@pytest.mark.parametrize("name", gold_models(TODAY))
def test_gold_tables_avoid_cross_joins_and_python_udfs(spark, sample_dir, name):
    assert_scalable_plan(
        get_physical_plan(gold_view(Vault.over(spark, sample_dir), name))
    )


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_cross_joins_and_python_udfs(spark, sample_dir, name):
    assert_scalable_plan(get_physical_plan(getattr(reports, name)(spark, sample_dir)))


def test_profit_query_prunes_nested_product_fields(spark, sample_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        plan = get_physical_plan(reports.procurement_monthly(spark, sample_dir))
    assert (
        "products:array<struct<quantity:int,product:struct<actual_price:double>>>"
        in plan
    )
    assert "business_name" not in plan and "Join" not in plan


@pytest.mark.parametrize(
    ("name", "json_columns"),
    [("dim_discounts", 1), ("fact_marketplace_timeline", 2), ("fact_platform_fee", 1)],
)
def test_each_json_column_is_parsed_once(spark, sample_dir, name, json_columns):
    with settings(spark, {"spark.sql.debug.maxToStringFields": "1000"}):
        assert (
            get_physical_plan(gold_view(Vault.over(spark, sample_dir), name)).count(
                "parseJson"
            )
            == json_columns
        )


@pytest.mark.parametrize("name", gold_models(TODAY))
def test_large_dimensions_do_not_trigger_extra_fact_scans(
    spark, sample_dir, monkeypatch, name
):
    monkeypatch.setattr(
        joins, "hot_keys", lambda *args: pytest.fail("The keys were counted.")
    )
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.debug.maxToStringFields": "1000",
        },
    ):
        plan = get_physical_plan(gold_view(Vault.over(spark, sample_dir), name))
    assert plan.count("concat([, products#") == (
        name in ("fact_order_product_details", "order_line_items_report")
    )


def test_skewed_customer_orders_are_distributed_across_tasks(spark, tmp_path):
    data_dir = write_exports(
        tmp_path, market_customers=[{"customer_id": str(n)} for n in range(100)]
    )
    orders_df = spark.range(30_000).selectExpr(
        "md5(string(id)) AS order_id",
        "id AS load_seq",
        "string(IF(id % 2 = 0, 0, id)) AS customer_id",
        "'delivered' AS order_status",
    )
    orders_df.write.mode("overwrite").parquet(f"{data_dir}/market_orders.parquet")
    low_threshold_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    }
    with settings(spark, low_threshold_conf):
        revenue_df = gold_view(Vault.over(spark, data_dir), "fact_revenue")
        task_sizes = Counter(
            row.task
            for row in revenue_df.selectExpr(
                "*", "spark_partition_id() AS task"
            ).collect()
        )
    assert task_sizes.total() == 30_000 and max(task_sizes.values()) < 30_000 / 6


def test_period_filter_is_pushed_down_to_scan(spark, sample_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        assert "GreaterThanOrEqual(created_at,2025-01-01" in get_physical_plan(
            reports.marketplace_monthly(spark, sample_dir)
        )
        assert "GreaterThanOrEqual(completed_at,2025-01-01" in get_physical_plan(
            reports.expenses_by_group(spark, sample_dir)
        )


@pytest.mark.parametrize(
    "report", [reports.kpi_overview, reports.ar_kpi, reports.procurement_kpi]
)
def test_sales_and_receivables_reuse_orders_shuffle(spark, sample_dir, report):
    report_df = report(spark, sample_dir)
    report_df.collect()
    assert "ReusedExchange" in get_physical_plan(report_df)


def test_filtered_fetch_log_read_pushes_down_load_seq_bound(spark, sample_dir):
    exports = Exports(spark, sample_dir)
    predicate = "updated_at >= '2025-06-01'"
    filtered_df = exports.read("market_orders", predicate)
    expected_df = exports.read("market_orders").filter(predicate)
    load_seqs = collect_sorted_rows(filtered_df, "load_seq")
    assert load_seqs == collect_sorted_rows(expected_df, "load_seq")
    with settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        assert f"GreaterThanOrEqual(load_seq,{load_seqs[0][0]})" in get_physical_plan(
            filtered_df
        )
