"""The end-to-end pipeline cycle, in which each stage reads only the previous stage's persisted output."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame

from tallyhouse.functions.expressions import named
from tallyhouse.landing.loads import raise_if_failed
from tallyhouse.narrations.backfill import backfill_categories
from tallyhouse.operators.shaping import combine_summaries, create_small_df
from tallyhouse.plans.dashboard import refresh_dashboard
from tallyhouse.plans.landing_run import land_all_sources, seed_all_sources
from tallyhouse.plans.warehouse import build_warehouse
from tallyhouse.reports.periods import Period
from tallyhouse.sources.exports import Exports
from tallyhouse.sources.registry import BUSINESS_VAULT, GOLD, LOGS, REPORTS
from tallyhouse.sources.tables import TableStore
from tallyhouse.steps import utc_now

CYCLE_LOG = "cycles"


@dataclass(frozen=True)
class PipelineCycle:
    """Runs ingestion, categorisation, warehouse refresh and reporting on the tables in ``store``.

    The first cycle loads the snapshots and the history up to ``cutover``, then builds the warehouse. Later cycles
    ingest a scheduled run's batches and refresh incrementally, so records missed by a lookback window or watermark
    stay missing or stale. A cycle is logged only after all stages succeed; a failed cycle can simply be rerun.
    """

    exports: Exports
    store: TableStore
    cutover: datetime | None
    today: date
    period: Period
    service_lines: Collection[str] = ()

    @property
    def completed(self) -> int:
        """The number of completed cycles for this store."""
        version = self.store.table(LOGS, CYCLE_LOG).version()
        return version.rows if version else 0

    def run(self) -> DataFrame:
        """Run the next cycle and return the log of headline metrics for all cycles."""
        cycle_no, run_at = self.completed + 1, utc_now()
        if cycle_no == 1:
            seed_all_sources(self.exports, self.store, self.cutover)
        else:
            raise_if_failed(
                land_all_sources(self.exports, self.store, self.cutover).loads
            )
        backfill_categories(self.exports, self.store)
        build_warehouse(
            self.exports,
            self.store,
            self.today,
            from_landed=True,
            incrementally=cycle_no > 1,
        )
        accounts_df = self.store.table(BUSINESS_VAULT, "bank.accounts").read()
        refresh_dashboard(
            self.store, accounts_df, self.today, self.period, self.service_lines
        )

        log_entry_df = create_small_df(
            self.store.spark, [(cycle_no, run_at)], "cycle_no int, run_at timestamp_ntz"
        )
        metrics_df = combine_summaries(
            log_entry_df, *_read_headline_metrics(self.store)
        )
        return (
            self.store.table(LOGS, CYCLE_LOG)
            .upsert(metrics_df, ["cycle_no"], dated_by="run_at")
            .read()
        )


def _read_headline_metrics(store: TableStore) -> list[DataFrame]:
    """Read the metrics tracked across cycles, as one single-row DataFrame per stored report."""

    def read_report(name: str) -> DataFrame:
        return store.table(REPORTS, name).read()

    return [
        read_report("kpi_overview").select(
            "orders", "revenue", "cogs", "gross_profit", "expenses"
        ),
        read_report("expense_kpi").select(*named(fixed_expenses="fixed_total")),
        read_report("ar_kpi").select("total_ar", "oldest_days", "dso_days"),
        read_report("cash_kpi").select(
            "current_balance", "closing_balance", "opening_balance", "runway_days"
        ),
        store.table(GOLD, "fact_products_revenue")
        .read()
        .agg(*named(product_lines="count(*)")),
    ]
