"""Cash position, inflow and outflow reports."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc

from tallyhouse.functions.amounts import cast_to_total, ratio, total
from tallyhouse.functions.dates import months_before
from tallyhouse.functions.expressions import label_by_substring, literal, named
from tallyhouse.functions.text import null_if_blank
from tallyhouse.operators.ranking import top_n_per_group
from tallyhouse.operators.shaping import combine_summaries
from tallyhouse.reports.periods import Period

BURN_MONTHS = 3
DAYS_PER_MONTH = 30

TOP_INFLOWS = 10
TOP_OUTFLOWS = 15
LABEL_LENGTH = 60

# Narration substrings that identify the source of a credit. The first match takes precedence.
DETAILED_INFLOW_SOURCES = {
    "Drucard (marketplace)": ("drucard",),
    "Sefwallet (procurement)": ("sefwallet",),
    "Bank Interest": ("interest capitalised",),
    "Fee Rebate": ("fee cashback", "sms charges cashback"),
    "Internal Transfer": ("transfer between customers",),
    "Inward Transfer": ("inward",),
    "ULA Transfer": ("ula",),
    "Mobile/Bank Transfer": ("account transfer", "mob:"),
}

_FLOWS = ("inflow", "outflow", "net_movement")


def with_burn_months(cash_position: DataFrame, today: date) -> DataFrame:
    """Add ``burn_month``: the month for rows in the burn rate lookback window, otherwise null."""
    is_in_lookback = f"position_date >= {months_before(today, BURN_MONTHS)}"
    is_in_latest_months = (
        f"dense_rank() OVER (ORDER BY position_month DESC) <= {BURN_MONTHS}"
    )
    burn_month_expr = (
        f"IF({is_in_lookback} AND {is_in_latest_months}, position_month, NULL)"
    )
    return cash_position.select("*", *named(burn_month=burn_month_expr))


def average_burn_expr() -> str:
    """Return an aggregate expression for average monthly outflow. Requires the ``burn_month`` column."""
    return ratio(
        total("outflow", "burn_month IS NOT NULL"), "count(DISTINCT burn_month)"
    )


def kpis(
    cash_position: DataFrame, accounts: DataFrame, period: Period, today: date
) -> DataFrame:
    """Return one row of balances, cash flows, burn rate and runway.

    Opening and closing balances are back-calculated from the first account's current balance.
    """
    in_period = period.covers("position_date")
    in_prev_period = period.previous.covers("position_date")
    flow_aggs = {
        **{flow: total(flow, in_period) for flow in _FLOWS},
        "prev_inflow": total("inflow", in_prev_period),
        "prev_outflow": total("outflow", in_prev_period),
        "avg_burn": average_burn_expr(),
    }
    movement_after_period = total(
        "net_movement", f"position_date > {literal(period.end)}"
    )
    current_balance = cast_to_total("coalesce(min_by(current_balance, account_id), 0)")
    summary = combine_summaries(
        with_burn_months(cash_position, today).agg(
            *named(**flow_aggs, moved_since=movement_after_period)
        ),
        accounts.agg(*named(current_balance=current_balance)),
    )
    return summary.select(
        "current_balance",
        *named(
            closing_balance=cast_to_total("current_balance - moved_since"),
            opening_balance=cast_to_total(
                "current_balance - moved_since - net_movement"
            ),
        ),
        *flow_aggs,
        *named(
            runway_days=ratio("current_balance", f"avg_burn / {DAYS_PER_MONTH}", "NULL")
        ),
    )


def daily(cash_position: DataFrame, period: Period) -> DataFrame:
    """Filter the daily cash position to the period."""
    return cash_position.filter(period.covers("position_date"))


def trend(cash_position: DataFrame, period: Period) -> DataFrame:
    """Aggregate inflow, outflow and net movement at daily and monthly grain."""
    grains_expr = "stack(2, 'day', position_date, 'month', position_month) AS (grain, period_start)"
    return (
        daily(cash_position, period)
        .selectExpr(grains_expr, *_FLOWS)
        .groupBy("grain", "period_start")
        .agg(*named(**{flow: total(flow) for flow in _FLOWS}))
    )


def inflow_by_source(cash_flow: DataFrame, period: Period) -> DataFrame:
    """Aggregate inflows by source, inferred from the transaction narration."""
    source_expr = label_by_substring("text", DETAILED_INFLOW_SOURCES, "Other")
    return (
        cash_flow.filter(f"txn_type = 'credit' AND {period.covers('txn_date')}")
        .select("inflow", *named(text="lower(narration)"))
        .groupBy(*named(source=source_expr))
        .agg(*named(amount=total("inflow"), txn_count="count(*)"))
    )


def outflow_by_category(cash_flow: DataFrame, period: Period) -> DataFrame:
    """Aggregate outflows by spend category."""
    return (
        cash_flow.filter(f"txn_type = 'debit' AND {period.covers('txn_date')}")
        .groupBy("category")
        .agg(*named(amount=total("outflow"), txn_count="count(*)"))
    )


def top_narrations(cash_flow: DataFrame, period: Period) -> DataFrame:
    """Return the largest inflows and outflows, grouped by full narration."""
    is_inflow = "direction = 'Inflow'"
    totals = (
        cash_flow.filter(f"direction IS NOT NULL AND {period.covers('txn_date')}")
        .groupBy(
            "direction",
            "narration",
            *named(category=f"IF({is_inflow}, NULL, category)"),
        )
        .agg(
            *named(
                amount=total(f"IF({is_inflow}, inflow, outflow)"), txn_count="count(*)"
            )
        )
    )
    order_by = [desc("amount"), asc_nulls_last("narration")]
    label_expr = f"coalesce(left({null_if_blank('narration')}, {LABEL_LENGTH}), 'No description')"
    return (
        top_n_per_group(totals, ["direction"], order_by, max(TOP_INFLOWS, TOP_OUTFLOWS))
        .filter(f"rank_no <= IF({is_inflow}, {TOP_INFLOWS}, {TOP_OUTFLOWS})")
        .select(
            "direction",
            "rank_no",
            *named(label=label_expr),
            "category",
            "amount",
            "txn_count",
        )
    )
