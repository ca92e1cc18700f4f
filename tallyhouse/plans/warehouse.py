"""Builds the raw vault, business vault and gold tables in dependency order."""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from graphlib import TopologicalSorter
from threading import Event

from pyspark.sql import DataFrame

from tallyhouse.gold.models import RECEIPTS, gold_models
from tallyhouse.narrations.rules import RuleSet
from tallyhouse.operators.joins import is_large
from tallyhouse.operators.shaping import create_small_df
from tallyhouse.sources.exports import Exports
from tallyhouse.sources.folders import scratch_folder
from tallyhouse.sources.incremental import IncrementalSpec
from tallyhouse.sources.procurement import order_lines
from tallyhouse.sources.registry import (
    BUSINESS_VAULT,
    GOLD,
    LOGS,
    ORDER_LINES,
    RAW_VAULT,
)
from tallyhouse.sources.tables import TableChange, TableStore
from tallyhouse.steps import StepsFailed, try_run_steps, utc_now
from tallyhouse.vault.business import ENTITIES, REFRESH_RULES
from tallyhouse.vault.raw import (
    SOURCE_TABLES,
    RawSources,
    landed_source,
    add_audit_columns,
)

BUILD_LOG = "builds"
_BUILD_LOG_SCHEMA = """
    layer string, table_name string, status string, rows_before bigint, rows_written bigint,
    rows_replaced bigint, row_count bigint, error string, run_at timestamp_ntz
"""


@dataclass(frozen=True)
class Model:
    """A table definition. ``build`` receives one DataFrame for each upstream table path in ``reads``."""

    layer: str
    name: str
    build: Callable[..., DataFrame]
    reads: Sequence[str] = ()
    incremental: IncrementalSpec | None = None
    dated_by: str | None = None

    @property
    def path(self) -> str:
        return f"{self.layer}/{self.name}"


def build_warehouse(
    exports: Exports,
    store: TableStore,
    today: date,
    *,
    sources: Collection[str] = SOURCE_TABLES,
    from_landed: bool = False,
    incrementally: bool = False,
) -> DataFrame:
    """Build every table that depends only on the given ``sources`` and return the build log.

    ``from_landed`` reads the store's raw tables instead of the exports, treating missing ones as
    empty. ``incrementally`` refreshes the tables that have an incremental spec; all others are rebuilt.

    A failed table keeps its previous version, and only its downstream tables are skipped.
    ``StepsFailed`` is raised after the remaining tables are built and the log is written.
    """
    with scratch_folder(store.spark) as scratch_dir:
        read_source = (
            partial(landed_source, store)
            if from_landed
            else RawSources(exports, scratch_dir).read
        )
        models = _define_models(
            read_source,
            partial(_build_business_vault_table, exports, from_landed),
            today,
            sources,
        )
        return build_models(store, models, incrementally=incrementally)


def build_models(
    store: TableStore, models: Sequence[Model], *, incrementally: bool
) -> DataFrame:
    """Write ``models`` in dependency order, starting each as soon as its upstream tables are written."""
    models_by_path = {model.path: model for model in models}
    changes: dict[str, TableChange] = {}
    done_events = {path: Event() for path in models_by_path}

    def write_model(model: Model) -> TableChange:
        table = store.table(model.layer, model.name)
        input_dfs = [changes[path].read() for path in model.reads]
        df = model.build(*input_dfs)
        if incrementally and model.incremental:
            return model.incremental.refresh(table, df)
        dated_by = model.incremental.dated_by if model.incremental else model.dated_by
        return table.replace(
            df, dated_by=dated_by, rebalance=not any(map(is_large, input_dfs))
        )

    def write_when_ready(model: Model) -> None:
        try:
            for path in model.reads:
                done_events[path].wait()
            if all(path in changes for path in model.reads):
                changes[model.path] = write_model(model)
        finally:
            done_events[model.path].set()

    # Start steps in topological order to avoid deadlock: a waiting step never blocks its dependencies from starting.
    order = TopologicalSorter(
        {model.path: model.reads for model in models}
    ).static_order()
    _, errors = try_run_steps(
        store.spark,
        {path: partial(write_when_ready, models_by_path[path]) for path in order},
    )

    log_df = _build_log(store, models, changes, errors, incrementally)
    log_change = store.table(LOGS, BUILD_LOG).upsert(
        log_df, ["run_at", "layer", "table_name"], dated_by="run_at"
    )
    if errors:
        raise StepsFailed(errors)
    return log_change.written()


def _build_business_vault_table(
    exports: Exports, from_landed: bool, table: str, rows: DataFrame
) -> DataFrame:
    """Build a business vault table. Bank transactions keep their landed categories only if none are null."""
    if table != "bank.transactions":
        return ENTITIES[table].build(rows)
    if (
        from_landed
        and "category" in rows.columns
        and rows.filter("category IS NULL").isEmpty()
    ):
        return ENTITIES[table].build(rows, keep=["category"])
    return RuleSet.read(exports).categorise(ENTITIES[table].build(rows))


def _define_models(
    read_source: Callable[[str], DataFrame],
    build_entity: Callable[[str, DataFrame], DataFrame],
    today: date,
    sources: Collection[str],
) -> list[Model]:
    load_time = utc_now()

    def build_raw_table(table: str) -> DataFrame:
        return add_audit_columns(table, read_source(table), load_time)

    def define_raw_model(table: str) -> Model:
        if table == ORDER_LINES and RECEIPTS in sources:
            # Reuse the raw vault receipts, which are already up to date and parsed.
            return Model(RAW_VAULT, table, order_lines, [f"{RAW_VAULT}/{RECEIPTS}"])
        return Model(RAW_VAULT, table, partial(build_raw_table, table))

    models = [define_raw_model(table) for table in sources]
    models += [
        Model(
            BUSINESS_VAULT,
            m.name,
            partial(build_entity, m.name),
            [m.path],
            REFRESH_RULES.get(m.name),
        )
        for m in models
        if m.name in ENTITIES
    ]
    paths_by_name = {
        model.name: model.path for model in models if model.layer == BUSINESS_VAULT
    }
    for name, gold_model in gold_models(today).items():
        if all(table in paths_by_name for table in gold_model.reads):
            input_paths = [paths_by_name[table] for table in gold_model.reads]
            models.append(
                Model(
                    GOLD,
                    name,
                    gold_model.build,
                    input_paths,
                    gold_model.incremental,
                    gold_model.dated_by,
                )
            )
            paths_by_name[name] = models[-1].path
    return models


def _build_log(
    store: TableStore,
    models: Sequence[Model],
    changes: Mapping[str, TableChange],
    errors: Mapping[str, str],
    incrementally: bool,
) -> DataFrame:
    run_at, rows = utc_now(), []
    for model in models:
        if change := changes.get(model.path):
            status = (
                "refreshed"
                if incrementally and model.incremental and change.before
                else "rebuilt"
            )
            counts = (
                change.rows_before,
                change.rows_written,
                change.rows_replaced,
                change.after.rows,
            )
        else:
            status = "failed" if model.path in errors else "skipped"
            counts = (None,) * 4
        rows.append(
            (model.layer, model.name, status, *counts, errors.get(model.path), run_at)
        )
    return create_small_df(store.spark, rows, _BUILD_LOG_SCHEMA)
