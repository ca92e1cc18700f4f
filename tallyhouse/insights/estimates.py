"""Approximate distinct counts and quantiles, using sketches whose size is independent of group size."""

from pyspark.sql import DataFrame

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.expressions import named
from tallyhouse.gold.sales import IS_DELIVERED

# 2^14 HyperLogLog registers give a standard error of 0.8% and near-exact counts for small groups.
SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
PERCENTILES = (50, 90, 99)


def estimate_monthly_diners(orders: DataFrame) -> DataFrame:
    """Count delivered orders and estimate distinct diners per restaurant and month, per month, and overall.

    Sketches are built once at the finest grain, then merged for the two rollup levels.
    """
    group_keys = ["customer_id", "month_start"]
    sketches = (
        orders.filter(IS_DELIVERED)
        .dropna(subset=["customer_id", "user_id", "created_at"])
        .groupBy("customer_id", *named(month_start=month_start("created_at")))
        # Hash the id first because the sketch ignores empty strings.
        .agg(
            *named(
                orders="count(*)",
                sketch=f"hll_sketch_agg(xxhash64(user_id), {SKETCH_BITS})",
            )
        )
    )
    level = """CASE
        WHEN month_start IS NULL THEN 'all'
        WHEN customer_id IS NULL THEN 'month'
        ELSE 'restaurant_month'
    END"""
    return (
        sketches.groupingSets([group_keys, ["month_start"], []], *group_keys)
        .agg(
            *named(
                orders="sum(orders)",
                diners="hll_sketch_estimate(hll_union_agg(sketch))",
            )
        )
        .select(*named(level=level), "*")
    )


def estimate_fulfillment_percentiles(timelines: DataFrame) -> DataFrame:
    """Estimate median and tail fulfilment minutes per ``service_line`` and order month."""
    fractions = ", ".join(str(percentile / 100) for percentile in PERCENTILES)
    quantiles = f"approx_percentile(fulfillment_minutes, array({fractions}), {QUANTILE_ACCURACY})"
    columns = {
        f"p{percentile}_minutes": f"quantiles[{i}]"
        for i, percentile in enumerate(PERCENTILES)
    }
    return (
        timelines.groupBy("service_line", *named(month_start=month_start("created_at")))
        .agg(*named(orders="count(fulfillment_minutes)", quantiles=quantiles))
        .filter("orders > 0")
        .select("service_line", "month_start", "orders", *named(**columns))
    )
