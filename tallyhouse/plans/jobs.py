"""Scheduler entry points for the landing, build, refresh and reporting jobs, which share one ``out_dir``."""

from collections.abc import Collection
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.defaults import CUTOVER, TODAY
from tallyhouse.functions.amounts import total
from tallyhouse.functions.dates import month_start
from tallyhouse.functions.expressions import named
from tallyhouse.gold.models import gold_models
from tallyhouse.landing import marketplace, procurement
from tallyhouse.landing.loads import IncrementalRun, run_logged
from tallyhouse.operators.joins import join_dimensions
from tallyhouse.operators.shaping import union_by_name
from tallyhouse.plans.cycle import PipelineCycle
from tallyhouse.plans.dashboard import refresh_dashboard, write_finance_facts
from tallyhouse.plans.landing_run import land_all_sources
from tallyhouse.plans.totals import compute_control_totals
from tallyhouse.plans.warehouse import BUILD_LOG, build_warehouse
from tallyhouse.reports.facts import read_stored_accounts
from tallyhouse.reports.periods import Period, year_to_date
from tallyhouse.sources.exports import Exports
from tallyhouse.sources.procurement import DEFAULT_TIME
from tallyhouse.sources.registry import (
    GOLD,
    LOGS,
    MARKETPLACE,
    PROCUREMENT,
    SIDE_FEEDS,
    get_source_system,
)
from tallyhouse.sources.tables import TableStore
from tallyhouse.vault.business import Vault
from tallyhouse.vault.raw import SOURCE_TABLES

# Standalone service line jobs run more often, so they use a shorter lookback window.
STAND_ALONE_LOOKBACK_DAYS = 1

# Some records arrive months late.
CATCH_UP_LOOKBACK_DAYS = 365

CONTROL_COLUMNS = {
    "fact_revenue": "revenue",
    "fact_profitability": "gross_profit",
    "fact_cash_flow": "net_movement",
    "fact_cash_position": "net_movement",
    "fact_expenses": "amount",
    "fact_ar_aging": "amount",
    "fact_platform_fee": "amount",
    "fact_marketplace_orders": "total_sales",
}


def scheduled_landing_run(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    cutover: datetime | None = CUTOVER,
    fetched_from: datetime | None = None,
    lookback_days: int | None = None,
    default_missing_times: bool = True,
) -> DataFrame:
    """Run all five incremental loads in order. A failed load is reported and does not stop the others.

    ``fetched_from`` skips earlier fetches when reading the logs; set it only once they are all known to have landed.
    ``lookback_days`` overrides each source's default lookback window.
    """
    exports = Exports(spark, data_dir, fetched_from)
    store = TableStore(spark, out_dir)
    default_time = DEFAULT_TIME if default_missing_times else None
    run = land_all_sources(
        exports, store, cutover, lookback_days=lookback_days, default_time=default_time
    )
    return run.summary.drop("error", "run_at", "duration_seconds").orderBy("run_order")


def landing_catch_up(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    cutover: datetime | None = CUTOVER,
    lookback_days: int = CATCH_UP_LOOKBACK_DAYS,
    default_missing_times: bool = True,
) -> DataFrame:
    """Backfill late-arriving orders and payments missed by the default lookbacks, without overwriting newer fetches.

    Runs a regular load, then a second load with a ``lookback_days`` window over all fetches, regardless of age.
    Returns every order and payment from the five sources with the second load's ``action``: inserted, updated or kept.
    """
    default_time = DEFAULT_TIME if default_missing_times else None
    land = partial(
        land_all_sources,
        Exports(spark, data_dir),
        TableStore(spark, out_dir),
        default_time=default_time,
    )
    land(cutover)
    return land(cutover=None, lookback_days=lookback_days).records()


def landing_to_dashboard(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    cutover: datetime | None = CUTOVER,
    today: date = TODAY,
    period: Period | None = None,
    service_lines: Collection[str] = (),
) -> DataFrame:
    """Run one end-to-end cycle: land, categorise, refresh the warehouse and build the dashboard reports.

    If ``out_dir`` has no completed cycle, an initial cycle first runs on only the history up to ``cutover``.
    Returns the headline metrics of every cycle so far. Nothing is built if a source fails to land.
    """
    exports = Exports(spark, data_dir)
    store = TableStore(spark, out_dir)
    cycle = PipelineCycle(
        exports, store, cutover, today, period or year_to_date(today), service_lines
    )
    if not cycle.completed:
        cycle.run()
    return cycle.run().drop("run_at").orderBy("cycle_no")


def warehouse_build(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    today: date = TODAY,
    from_landed: bool = False,
    side_feeds: Collection[str] = SIDE_FEEDS,
) -> DataFrame:
    """Fully rebuild both vaults and all gold tables, and return each gold table's row count and control total.

    ``from_landed`` reads the landed raw tables in ``out_dir`` instead of the exports, treating missing ones as empty.
    """
    store = TableStore(spark, out_dir)
    sources = _get_enabled_sources(side_feeds)
    build_warehouse(
        Exports(spark, data_dir), store, today, sources=sources, from_landed=from_landed
    )
    gold_dfs = {name: store.table(GOLD, name).read() for name in gold_models(today)}
    return compute_control_totals(gold_dfs, CONTROL_COLUMNS).toDF(
        "table_name", "row_count", "control_total"
    )


def warehouse_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    today: date = TODAY,
    cutover: datetime | None = CUTOVER,
    from_landed: bool = False,
    side_feeds: Collection[str] = SIDE_FEEDS,
) -> DataFrame:
    """Upsert the seventeen incremental tables, rebuild the rest and return the per-table build log.

    If ``out_dir`` has no warehouse yet, one is first built as of ``cutover``. Without a cutover,
    or with ``from_landed``, missing tables get a full load instead.
    """
    exports = Exports(spark, data_dir)
    store = TableStore(spark, out_dir)
    sources = _get_enabled_sources(side_feeds)
    if cutover and not from_landed and not store.table(LOGS, BUILD_LOG).exists():
        build_warehouse(exports.before(cutover), store, today, sources=sources)
    log_df = build_warehouse(
        exports,
        store,
        today,
        sources=sources,
        from_landed=from_landed,
        incrementally=True,
    )
    return log_df.drop("error", "run_at")


def marketplace_land_and_build(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    today: date = TODAY,
    cutover: datetime | None = CUTOVER,
    lookback_days: int = STAND_ALONE_LOOKBACK_DAYS,
) -> DataFrame:
    """Land marketplace data, rebuild its models on success and return order totals by day and status."""
    run = IncrementalRun(
        Exports(spark, data_dir), TableStore(spark, out_dir), cutover, lookback_days
    )
    run_logged(run.store, MARKETPLACE, lambda: marketplace.update(run))
    _rebuild_service_line(run, MARKETPLACE, today)

    orders_df = run.store.table(GOLD, "fact_marketplace_orders").read()
    restaurants_df = run.store.table(GOLD, "dim_marketplace_customers").read()
    dimensions = {
        "customer_id": restaurants_df.select(
            "customer_id", *named(restaurant="customer_id")
        )
    }
    agg_exprs = named(
        orders="count(*)",
        restaurants="count(DISTINCT restaurant)",
        total_sales=total("total_sales"),
        service_charge=total("total_service_charge"),
    )
    return (
        join_dimensions(orders_df, dimensions)
        .groupBy("order_date", "order_status")
        .agg(*agg_exprs)
    )


def procurement_land_and_build(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    today: date = TODAY,
    cutover: datetime | None = CUTOVER,
    lookback_days: int = STAND_ALONE_LOOKBACK_DAYS,
) -> DataFrame:
    """Land procurement data, rebuild its models on success and return order totals by month."""
    run = IncrementalRun(
        Exports(spark, data_dir), TableStore(spark, out_dir), cutover, lookback_days
    )
    run_logged(
        run.store, PROCUREMENT, lambda: procurement.update(run, default_time=None)
    )
    _rebuild_service_line(run, PROCUREMENT, today)

    receipts_df = run.store.table(GOLD, "fact_receipts_revenue").read()
    timelines_df = run.store.table(GOLD, "fact_procurement_timelines").read()
    # An order has the same created_at in both fact tables, so union and aggregate them to avoid a join.
    combined_df = union_by_name(
        receipts_df.select("created_at", "order_id", "total_price"),
        timelines_df.select("created_at", "delivered_on_time", "is_cancelled"),
    )
    agg_exprs = named(
        orders="count(order_id)",
        total_price=total("total_price"),
        on_time_orders="count_if(delivered_on_time = 1)",
        cancelled_orders="count_if(is_cancelled = 1)",
    )
    return combined_df.groupBy(*named(order_month=month_start("created_at"))).agg(
        *agg_exprs
    )


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    today: date = TODAY,
    period: Period | None = None,
    service_lines: Collection[str] = (),
    from_gold: bool = False,
) -> DataFrame:
    """Write all dashboard reports, export seven as CSV and return each export's row count and control total.

    The six finance fact tables are written first. With ``from_gold``, the existing fact tables
    and the landed bank balance are read from ``out_dir`` instead.
    """
    vault = Vault.over(spark, data_dir)
    store = TableStore(spark, out_dir)
    if not from_gold:
        write_finance_facts(vault, store, today)
    accounts_df = (
        read_stored_accounts(store, vault) if from_gold else vault["bank.accounts"]
    )
    totals_df = refresh_dashboard(
        store, accounts_df, today, period or year_to_date(today), service_lines
    )
    return totals_df.toDF("export_name", "row_count", "amount_total")


def _get_enabled_sources(side_feeds: Collection[str]) -> list[str]:
    disabled_tables = {f"bank.{feed}" for feed in SIDE_FEEDS if feed not in side_feeds}
    return [table for table in SOURCE_TABLES if table not in disabled_tables]


def _rebuild_service_line(run: IncrementalRun, service_line: str, today: date) -> None:
    sources = [
        table for table in SOURCE_TABLES if get_source_system(table) == service_line
    ]
    build_warehouse(run.exports, run.store, today, sources=sources, from_landed=True)
