"""Tests against values calculated by hand from the metric definitions, as of 30 June 2025."""

from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from tallyhouse.gold.jobs import fact_procurement_timelines, fact_profitability
from tallyhouse.reports.jobs import (
    ar_kpi,
    ar_top_customers,
    cash_kpi,
    top_customers_profit,
)
from tests.support import collect_sorted_rows, write_exports

JUNE = datetime(2025, 6, 1)


def make_sale(order_id, amount, created_at=JUNE, **overrides):
    base_fields = dict(
        order_id=order_id,
        load_seq=1,
        created_at=created_at,
        total_price=amount and Decimal(amount),
    )
    return (
        dict(base_fields, order_status="Delivered", payment_status="PAID") | overrides
    )


def make_invoice(order_id, amount, days_old, **overrides):
    delivered_at = datetime(2025, 6, 30, 23) - timedelta(days=days_old)
    return make_sale(
        order_id,
        amount,
        payment_method="credit",
        payment_status=None,
        delivered_at=delivered_at,
        **overrides,
    )


def lines(*costs_and_quantities):
    return [
        {"product": {"actual_price": cost}, "quantity": quantity}
        for cost, quantity in costs_and_quantities
    ]


def test_cogs_gross_profit_and_margin(spark, tmp_path):
    orders = [
        # COGS is 0.13 x 3 + 10.00 x 1; lines with a NaN, infinite or null cost contribute nothing.
        make_sale(
            "mixed",
            "40",
            products=lines(
                (0.125, 3),
                (10.0, None),
                (float("nan"), 2),
                (float("inf"), 1),
                (None, 4),
            ),
        ),
        # The margin is exactly -0.125% before rounding.
        make_sale("loss", "800", products=lines((400.5, 1), (400.5, 1))),
        make_sale("no lines", "5"),
        make_sale("no price", None, products=lines((2.0, 2))),
        make_sale("unpaid", "9", payment_status="pending"),
    ]
    market_orders = [
        make_sale("meal", "30", service_charge=Decimal("2"), payment_status=None)
    ]
    profit_df = fact_profitability(
        spark,
        write_exports(tmp_path, procure_orders=orders, market_orders=market_orders),
    )
    assert [
        tuple(map(str, row))
        for row in collect_sorted_rows(
            profit_df, "order_id", "cogs", "gross_profit", "margin_pct"
        )
    ] == [
        ("loss", "801.00", "-1.00", "-0.13"),
        ("meal", "0.00", "2.00", "6.67"),
        ("mixed", "10.39", "29.61", "74.03"),
        ("no lines", "0.00", "5.00", "100.00"),
        ("no price", "4.00", "-4.00", "0.00"),
    ]


@pytest.mark.parametrize(
    ("debits", "burn", "runway_days"),
    [
        # The lookback window starts on 30 March, and months without transactions are excluded.
        ({"2025-03-29": 999, "2025-03-30": 100, "2025-06-02": 500}, 300, 90),
        # Four months have transactions, so the oldest is excluded from the average.
        (
            {"2025-03-31": 999, "2025-04-01": 30, "2025-06-30": 60, "2025-07-05": 180},
            90,
            300,
        ),
        ({"2025-03-29": 999}, 0, None),
    ],
)
def test_burn_and_runway(spark, tmp_path, debits, burn, runway_days):
    settled_debit = {"load_seq": 1, "txn_type": "debit", "txn_status": "successful"}
    transactions = [
        dict(settled_debit, txn_id=day, completed_at=day, amount=str(amount))
        for day, amount in debits.items()
    ]
    accounts = [
        dict(account_id=account_id, current_balance=Decimal(balance))
        for account_id, balance in (("b", 1), ("a", 900))
    ]
    kpi_df = cash_kpi(
        spark,
        write_exports(tmp_path, bank_transactions=transactions, bank_accounts=accounts),
    )
    assert collect_sorted_rows(kpi_df, "avg_burn", "runway_days") == [
        (burn, runway_days)
    ]


@pytest.mark.parametrize(
    ("overdue", "alert"),
    [("15", "none"), ("15.01", "warning"), ("30", "warning"), ("30.01", "error")],
)
def test_days_sales_outstanding_and_overdue_alert_thresholds(
    spark, tmp_path, overdue, alert
):
    receivables = [
        make_invoice("late", overdue, 91),
        make_invoice("just in time", 100 - Decimal(overdue), 90),
    ]
    # DSO is 365 x 100 / 1000 = 36.5, which rounds up to 37.
    sales = [
        make_sale("first day", "400", datetime(2024, 6, 30)),
        make_sale("to come", "600", datetime(2031, 1, 1)),
    ]
    sales.append(make_sale("too old", "5000", datetime(2024, 6, 29, 23, 59, 59)))
    kpi_df = ar_kpi(
        spark, write_exports(tmp_path, procure_orders=receivables, market_orders=sales)
    )
    assert collect_sorted_rows(kpi_df, "total_ar", "avg_days", "dso_days", "alert") == [
        (100, 90.5, 37, alert)
    ]


def test_order_is_on_time_only_if_delivered_within_24_hours(spark, tmp_path):
    lead_times = {
        "a day": timedelta(1),
        "a moment more": timedelta(1, microseconds=1),
        "before": -timedelta(hours=1),
    }
    events = [
        dict(order_id=order_id, title="delivered", created_at=JUNE + lead_time)
        for order_id, lead_time in lead_times.items()
    ]
    orders = [make_sale(order_id, "1") for order_id in (*lead_times, "never")]
    data_dir = write_exports(tmp_path, procure_orders=orders, procure_timelines=events)
    on_time = dict(
        collect_sorted_rows(
            fact_procurement_timelines(spark, data_dir), "order_id", "delivered_on_time"
        )
    )
    assert on_time == {"a day": 1, "a moment more": 0, "before": 1, "never": 0}


def test_top_n_breaks_ties_at_cutoff_by_code_point_order(spark, tmp_path):
    names = [*(f"large {n}" for n in range(17)), None, "émile", "adam", "Zoe", "Bea"]
    amounts = {
        name: "20" if name and name.startswith("large") else "10" for name in names
    }
    orders = [
        make_sale(f"paid {name}", amount, business_name=name)
        for name, amount in amounts.items()
    ]
    orders += [
        make_invoice(f"open {name}", amount, 5, business_name=name)
        for name, amount in amounts.items()
    ]
    data_dir = write_exports(tmp_path, procure_orders=orders)
    expected_tail = [(18, "Bea"), (19, "Zoe"), (20, "adam")]
    assert (
        collect_sorted_rows(
            ar_top_customers(spark, data_dir), "rank_no", "customer_name"
        )[17:]
        == expected_tail
    )
    # Each share is 10 / 390; the total includes the order with a null customer name.
    ranked_rows = collect_sorted_rows(
        top_customers_profit(spark, data_dir), "rank_no", "customer", "share_pct"
    )
    assert ranked_rows[17:] == [(*row, Decimal("2.6")) for row in expected_tail]
