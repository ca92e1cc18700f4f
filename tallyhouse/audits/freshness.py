"""Audit the fetch logs for records that incremental loads and refreshes miss."""

from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tallyhouse.functions.dates import day_of, elapsed_time, month_start
from tallyhouse.functions.expressions import literal, named
from tallyhouse.functions.parsing import TIME, parse_time
from tallyhouse.landing.marks import WATERMARK_SPECS
from tallyhouse.operators.joins import skew_aware_join, fits_broadcast, hot_keys
from tallyhouse.operators.shaping import union_by_name
from tallyhouse.sources.exports import Exports
from tallyhouse.sources.folders import materialise
from tallyhouse.sources.schemas import VERSIONED_BY


class FreshnessSpec(NamedTuple):
    """A source's refresh watermark expression and the columns to check for stale values."""

    time: str
    status: str
    details: tuple[str, ...]


_ORDER_DETAIL_COLUMNS = ("payment_status", "CAST(total_price AS STRING)")

FRESHNESS_SPECS = {
    "market_orders": FreshnessSpec("updated_at", "order_status", _ORDER_DETAIL_COLUMNS),
    "procure_orders": FreshnessSpec(
        f"CAST({day_of('updated_at')} AS {TIME})", "order_status", _ORDER_DETAIL_COLUMNS
    ),
    "bank_transactions": FreshnessSpec(
        parse_time("initiated_at"), "txn_status", ("amount", "completed_at")
    ),
}


def find_refresh_drift(exports: Exports, cutover: datetime) -> DataFrame:
    """Return records that would be missing or stale after refreshing a table built before ``cutover``."""
    state_aggs = named(
        built=f"max_by(state, load_seq) FILTER (WHERE fetched_at < {literal(cutover)})",
        latest="max_by(state, load_seq)",
    )
    versions_df = union_by_name(
        *(_read_tracked_columns(exports, source) for source in FRESHNESS_SPECS)
    )
    records_df = versions_df.groupBy("source_table", "record_id").agg(*state_aggs)

    # Unchanged records are only needed for the watermark, so collapse them into one row per source.
    is_unchanged = "built.status <=> latest.status AND built.details <=> latest.details"
    drift_exprs = {
        "record_id": "record_id",
        "drift": "IF(built IS NULL, 'missing', 'stale')",
        "stored_status": "built.status",
        "current_status": "latest.status",
    }
    change_exprs = {
        name: f"IF({is_unchanged}, NULL, {expr})"
        for name, expr in {**drift_exprs, "changed_at": "latest.time"}.items()
    }
    changes_df = materialise(
        records_df.groupBy("source_table", *named(**change_exprs)).agg(
            *named(built_at="max(built.time)")
        )
    )
    # Safe to broadcast: one row per audited source.
    watermarks_df = broadcast(
        changes_df.groupBy("source_table").agg(*named(mark="max(built_at)"))
    )
    missed_df = changes_df.join(watermarks_df, "source_table").filter(
        "drift IS NOT NULL AND (changed_at > mark) IS NOT TRUE"
    )
    return missed_df.select("source_table", *drift_exprs)


def count_lookback_misses(exports: Exports) -> DataFrame:
    """Count late-arriving rows that fall outside the lookback window, by source and fetch month."""
    fetched_df = union_by_name(
        *(
            exports.read(source).select(
                "load_seq",
                "fetched_at",
                *named(
                    source_table=literal(source),
                    record_id=f"CAST({VERSIONED_BY[source]} AS STRING)",
                    time=spec.time,
                    lookback=f"make_dt_interval({spec.lookback_days})",
                ),
            )
            for source, spec in WATERMARK_SPECS.items()
        )
    )
    # Aggregate to one row per landing run first, so the running maximum does not process every fetched row.
    prior_runs_window = """PARTITION BY source_table ORDER BY fetched_at
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"""
    run_keys = ["source_table", "fetched_at"]
    runs_df = fetched_df.groupBy(*run_keys).agg(
        *named(newest="max(time)", run_rows="count(*)")
    )
    watermarks_df = materialise(
        runs_df.select(
            *run_keys,
            "run_rows",
            *named(mark=f"max(newest) OVER ({prior_runs_window})"),
        )
    )

    is_missed = "time < mark - lookback"
    skewed_keys = (
        {}
        if fits_broadcast(watermarks_df)
        else hot_keys(watermarks_df, run_keys, weight="run_rows")
    )
    flagged_df = skew_aware_join(
        fetched_df.distinct(),
        watermarks_df,
        run_keys,
        "inner",
        spread_by=["load_seq"],
        hot=skewed_keys,
    ).select(
        "source_table",
        *named(
            fetch_month=month_start("fetched_at"),
            is_untimed="time IS NULL",
            missed_id=f"IF({is_missed}, record_id, NULL)",
            days_behind=f"IF({is_missed}, {elapsed_time('time', 'mark', timedelta(days=1))}, NULL)",
        ),
    )
    metrics = named(
        rows_fetched="count(*)",
        rows_untimed="count_if(is_untimed)",
        rows_missed="count(missed_id)",
        ids_missed="count(DISTINCT missed_id)",
        max_days_behind="max(days_behind)",
    )
    return flagged_df.groupBy("source_table", "fetch_month").agg(*metrics)


def _read_tracked_columns(exports: Exports, source: str) -> DataFrame:
    time, status, details = FRESHNESS_SPECS[source]
    state_expr = f"struct({time} AS time, {status} AS status, array({', '.join(details)}) AS details)"
    columns = named(
        source_table=literal(source), record_id=VERSIONED_BY[source], state=state_expr
    )
    return exports.read(source).select("load_seq", "fetched_at", *columns)
