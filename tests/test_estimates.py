"""Check that sketch-based estimates are within tolerance of the exact values."""

import math

import pytest

from tallyhouse.insights import estimates, jobs, sql
from tests.support import run_sql

DATA_FIXTURES = ("sample_dir", "awkward_dir", "empty_dir")


@pytest.mark.parametrize("data", DATA_FIXTURES)
def test_diner_estimates_are_within_tolerance(spark, request, data):
    data_dir = request.getfixturevalue(data)
    exact_counts = {
        tuple(row[:2]): row[2:]
        for row in run_sql(sql.EXACT_MONTHLY_DINERS, data_dir).fetchall()
    }
    actual = jobs.approx_monthly_buyers(spark, data_dir).collect()
    assert len(actual) == len(exact_counts)
    for row in actual:
        orders, diners = exact_counts[row.customer_id, row.month_start]
        assert row.level == (
            "restaurant_month"
            if row.customer_id
            else "month" if row.month_start else "all"
        )
        assert row.orders == orders and abs(row.diners - diners) <= max(
            1, 0.03 * diners
        )


def test_large_group_diner_estimates_are_within_three_percent(spark):
    orders_df = spark.range(600_000).selectExpr(
        "'delivered' AS order_status",
        "CAST(least(id % 3, 1) AS STRING) AS customer_id",
        "CAST(id % 200000 AS STRING) AS user_id",
        "TIMESTAMP_NTZ '2025-01-01' AS created_at",
    )
    assert all(
        abs(row.diners - 200_000) < 6000
        for row in estimates.estimate_monthly_diners(orders_df).collect()
    )


def assert_percentiles_within_tolerance(row, sorted_values):
    assert row.orders == len(sorted_values)
    for quantile, estimate in zip(
        (0.5, 0.9, 0.99), (row.p50_minutes, row.p90_minutes, row.p99_minutes)
    ):
        min_rank = max(math.floor((quantile - 0.002) * len(sorted_values)), 1)
        max_rank = min(
            math.ceil((quantile + 0.002) * len(sorted_values)) + 1, len(sorted_values)
        )
        assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


@pytest.mark.parametrize("data", DATA_FIXTURES)
def test_percentiles_are_within_rank_tolerance(spark, request, data):
    data_dir = request.getfixturevalue(data)
    minutes_by_group = {
        tuple(row[:2]): row[2]
        for row in run_sql(sql.SORTED_FULFILLMENT_MINUTES, data_dir).fetchall()
    }
    actual = jobs.approx_fulfillment_percentiles(spark, data_dir).collect()
    assert len(actual) == len(minutes_by_group)
    for row in actual:
        assert_percentiles_within_tolerance(
            row, minutes_by_group[row.service_line, row.month_start]
        )


def test_large_group_percentiles_are_within_rank_tolerance(spark):
    timelines_df = spark.range(0, 500_000, 1, 16).selectExpr(
        "'marketplace' AS service_line",
        "TIMESTAMP_NTZ '2025-01-01' AS created_at",
        "CAST(id * 7919 % 500000 AS DOUBLE) AS fulfillment_minutes",
    )
    assert_percentiles_within_tolerance(
        estimates.estimate_fulfillment_percentiles(timelines_df).first(), range(500_000)
    )
