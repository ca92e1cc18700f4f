"""Accounts receivable balance and aging reports."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc

from tallyhouse.functions.amounts import (
    percent,
    rounded_quotient,
    percent_of_total,
    total,
)
from tallyhouse.functions.dates import months_before
from tallyhouse.functions.expressions import literal, named
from tallyhouse.gold.sales import OVERDUE_BUCKET
from tallyhouse.operators.ranking import top_n
from tallyhouse.operators.shaping import combine_summaries

TOP_DEBTORS = 20
DAYS_PER_YEAR = 365

# Each alert applies when the overdue percentage of receivables exceeds its threshold. Most severe first.
ALERT_LEVELS = {"error": 30, "warning": 15}

# Sorting by order_id as well lets Spark split a skewed invoice date across partitions.
OLDEST_FIRST = ("invoice_date", "order_id")

_IS_OVERDUE = f"bucket = {literal(OVERDUE_BUCKET)}"
_COUNTS = {"invoices": "count(*)", "customers": "count(DISTINCT customer_id)"}


def kpis(receivables: DataFrame, revenue: DataFrame, today: date) -> DataFrame:
    """Return one row of total receivables, invoice age, days sales outstanding and overdue alert level."""
    ar_aggs = {
        "total_ar": total("amount"),
        **_COUNTS,
        "oldest_days": "coalesce(max(days_outstanding), 0)",
        "avg_days": "coalesce(avg(days_outstanding), 0)",
    }
    trailing_year_revenue = revenue.filter(f"order_date >= {months_before(today, 12)}")
    summary = combine_summaries(
        receivables.agg(*named(**ar_aggs, overdue_90=total("amount", _IS_OVERDUE))),
        trailing_year_revenue.agg(*named(yearly_revenue=total("revenue"))),
    )
    dso = rounded_quotient("total_ar", "yearly_revenue", times=DAYS_PER_YEAR, digits=0)
    alert_clauses = " ".join(
        f"WHEN total_ar > 0 AND 100 * overdue_90 > {threshold_pct} * total_ar THEN {literal(level)}"
        for level, threshold_pct in ALERT_LEVELS.items()
    )
    return summary.select(
        *ar_aggs,
        *named(dso_days=f"CAST(coalesce({dso}, 0) AS BIGINT)"),
        "overdue_90",
        *named(
            overdue_90_pct=percent("overdue_90", "total_ar"),
            alert=f"CASE {alert_clauses} ELSE 'none' END",
        ),
    )


def by_bucket(receivables: DataFrame) -> DataFrame:
    """Return invoice count, customer count, amount and share of the total per aging bucket."""
    buckets = receivables.groupBy("bucket", "bucket_sort").agg(
        *named(**_COUNTS, amount=total("amount"))
    )
    return buckets.select("*", *named(share_pct=percent_of_total("amount"))).orderBy(
        "bucket_sort"
    )


def top_debtors(receivables: DataFrame) -> DataFrame:
    """Return the top customers by outstanding balance, grouped by the customer name on their orders."""
    aggs = {
        "invoices": "count(*)",
        "outstanding": total("amount"),
        "overdue_90": total("amount", _IS_OVERDUE),
        "max_days": "max(days_outstanding)",
        "oldest_invoice": "min(invoice_date)",
    }
    debtors = receivables.groupBy("customer_name").agg(*named(**aggs))
    ranked_debtors = top_n(
        debtors, [desc("outstanding"), asc_nulls_last("customer_name")], TOP_DEBTORS
    )
    return ranked_debtors.select("rank_no", "customer_name", *aggs)


def detail(receivables: DataFrame) -> DataFrame:
    """Return all open invoices, oldest first."""
    return receivables.select(
        "order_id",
        "order_ref",
        "customer_name",
        "invoice_date",
        "days_outstanding",
        "bucket",
        "amount",
    ).orderBy(*OLDEST_FIRST)


def overdue(receivables: DataFrame) -> DataFrame:
    """Return invoices more than 90 days old for collections, oldest first."""
    return detail(receivables.filter(_IS_OVERDUE)).drop("bucket")
