"""Per-service-line reports: marketplace by sales channel, procurement by payment terms.

Sales with a null payment method are excluded from both segments of a split.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc

from tallyhouse.functions.amounts import to_millions, percent, ratio, total
from tallyhouse.functions.dates import month_label
from tallyhouse.functions.expressions import label_by_value, literal, named, is_in
from tallyhouse.gold.sales import IS_ON_CREDIT
from tallyhouse.operators.ranking import top_n_per_group
from tallyhouse.operators.shaping import combine_summaries
from tallyhouse.reports.periods import Period, filter_service_lines
from tallyhouse.reports.profit import CUSTOMER_LABEL
from tallyhouse.sources.registry import MARKETPLACE, PROCUREMENT

TOP_CUSTOMERS = 15

# Lowercase payment methods that identify delivery aggregators.
AGGREGATORS = ("mealjor", "zimbite")

# Maps each payment channel to its lowercase payment methods.
MARKETPLACE_CHANNELS = {
    **{aggregator.title(): (aggregator,) for aggregator in AGGREGATORS},
    "Transfer": ("transfer", "bank transfer"),
    "Card": ("card",),
    "Cash": ("cash",),
}
PROCUREMENT_CHANNELS = {
    "Credit (Paid)": ("credit",),
    "Drucard": ("drucard",),
    "Wallet": ("wallet",),
}

_METHOD = "lower(payment_method)"
_IS_AGGREGATOR_SALE = is_in(_METHOD, AGGREGATORS)

_SPLITS = {
    MARKETPLACE: {
        "aggregator": _IS_AGGREGATOR_SALE,
        "direct": f"NOT {_IS_AGGREGATOR_SALE}",
    },
    PROCUREMENT: {"credit": IS_ON_CREDIT, "upfront": f"NOT {IS_ON_CREDIT}"},
}


def marketplace_kpis(profitability: DataFrame, period: Period) -> DataFrame:
    """Return one row of marketplace KPIs, split into aggregator and direct sales."""
    kpis = _aggregate_kpis(profitability, MARKETPLACE, period, ("delivery_fee",))
    return _with_ratios(kpis, "aggregator")


def procurement_kpis(
    profitability: DataFrame, receivables: DataFrame, period: Period
) -> DataFrame:
    """Return one row of procurement KPIs, split into credit and upfront sales, with all open receivables."""
    kpis = _aggregate_kpis(
        profitability, PROCUREMENT, period, ("service_charge", "delivery_fee")
    )
    ar_metrics = named(
        ar_total=total("amount"),
        ar_invoices="count(*)",
        ar_customers="count(DISTINCT customer_id)",
    )
    return _with_ratios(combine_summaries(kpis, receivables.agg(*ar_metrics)), "credit")


def monthly(profitability: DataFrame, service_line: str, period: Period) -> DataFrame:
    """Aggregate a service line's orders, revenue, profit, average order value and segment revenue by month."""
    metrics = named(
        label=month_label("order_month"),
        orders="count(*)",
        revenue_m=to_millions(total("revenue")),
        gross_profit_m=to_millions(total("gross_profit")),
        avg_order_value=ratio(total("revenue"), "count(*)"),
        **_split_in_millions(service_line),
    )
    sales = filter_service_lines(profitability, [service_line]).filter(
        period.covers("order_date")
    )
    return sales.groupBy(*named(month_start="order_month")).agg(*metrics)


def payment_mix(revenue: DataFrame, period: Period) -> DataFrame:
    """Aggregate orders and revenue by service line and payment channel."""
    channel = f"""IF(
        service_line = {literal(MARKETPLACE)},
        {label_by_value("method", MARKETPLACE_CHANNELS, "Other")},
        {label_by_value("method", PROCUREMENT_CHANNELS, "Transfer")}
    )"""
    return (
        revenue.filter(period.covers("order_date"))
        .select("service_line", "revenue", *named(method=_METHOD))
        .groupBy("service_line", *named(channel=channel))
        .agg(*named(orders="count(*)", revenue_m=to_millions(total("revenue"))))
    )


def top_customers(revenue: DataFrame, period: Period) -> DataFrame:
    """Return each service line's top customers by revenue, grouped by customer name.

    The credit and upfront split is populated for procurement only.
    """
    metrics = {
        "orders": "count(*)",
        "revenue_m": to_millions(total("revenue")),
        "avg_order_value": ratio(total("revenue"), "count(*)"),
        **{
            name: f"IF(service_line = {literal(PROCUREMENT)}, {amount}, NULL)"
            for name, amount in _split_in_millions(PROCUREMENT).items()
        },
    }
    customers = (
        revenue.filter(period.covers("order_date"))
        .groupBy("service_line", "customer_name")
        .agg(*named(earned=total("revenue"), **metrics))
    )
    order_by = [desc("earned"), asc_nulls_last("customer_name")]
    ranked = top_n_per_group(customers, ["service_line"], order_by, TOP_CUSTOMERS)
    return ranked.select(
        "service_line", "rank_no", *named(customer=CUSTOMER_LABEL), *metrics
    )


def _aggregate_kpis(
    profitability: DataFrame,
    service_line: str,
    period: Period,
    charge_columns: tuple[str, ...],
) -> DataFrame:
    is_current = period.covers("order_date")
    is_previous = period.previous.covers("order_date")
    segments = _SPLITS[service_line].items()
    metrics = named(
        orders=f"count_if({is_current})",
        **{
            column: total(column, is_current)
            for column in ("revenue", *charge_columns, "gross_profit")
        },
        **{
            f"{segment}_orders": f"count_if({is_current} AND {condition})"
            for segment, condition in segments
        },
        **{
            f"{segment}_revenue": total("revenue", f"{is_current} AND {condition}")
            for segment, condition in segments
        },
        prev_orders=f"count_if({is_previous})",
        prev_revenue=total("revenue", is_previous),
        prev_gross_profit=total("gross_profit", is_previous),
    )
    sales = filter_service_lines(profitability, [service_line])
    return sales.filter(period.with_previous.covers("order_date")).agg(*metrics)


def _with_ratios(kpis: DataFrame, segment: str) -> DataFrame:
    ratios = {
        "avg_order_value": ratio("revenue", "orders"),
        "margin_pct": percent("gross_profit", "revenue"),
        f"{segment}_pct": percent(f"{segment}_orders", "orders"),
    }
    return kpis.select("*", *named(**ratios))


def _split_in_millions(service_line: str) -> dict[str, str]:
    segments = _SPLITS[service_line].items()
    return {
        f"{segment}_m": to_millions(total("revenue", condition))
        for segment, condition in segments
    }
