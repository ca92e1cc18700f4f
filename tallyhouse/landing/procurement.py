"""Procurement loads. Orders are stored at two grains: one row per order (receipts) and one per order line."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from tallyhouse.functions.expressions import named
from tallyhouse.landing.collections import seed_collections, update_collections
from tallyhouse.landing.loads import (
    IncrementalRun,
    Load,
    Loads,
    load_full_table,
    run_loads,
)
from tallyhouse.operators.ranking import (
    deduplicate_by_key,
    all_keys_not_null,
    latest_per_key,
)
from tallyhouse.operators.shaping import nullify_sentinels, fill_missing_times
from tallyhouse.sources.procurement import (
    DEFAULT_TIME,
    LINE_KEY,
    flat_receipts,
    order_lines,
    standardise_catalog,
)
from tallyhouse.sources.registry import (
    EXPORTED_TABLES,
    ORDER_LINES,
    PROCUREMENT_COLLECTIONS,
)
from tallyhouse.sources.tables import Table

RECEIPTS = "procurement.receipts"
PRODUCTS = "procurement.products"
DOCUMENTS = "procurement documents"
SNAPSHOTS = ("procurement.timelines", "procurement.customers", PRODUCTS)


def build_raw_lines(orders: DataFrame) -> DataFrame:
    """Explode ``orders`` into lines, replace sentinel values with null and add the upsert key ``line_key``.

    A line with a null key column never matches another line. It is keyed by its position in the
    fetched row instead, so reloading the same row does not create duplicates.
    """
    lines = nullify_sentinels(order_lines(orders), keep=["order_id"])
    fallback_key = "order_id, NULL, CAST(load_seq AS STRING), CAST(line_no AS STRING)"
    key_parts = f"IF({all_keys_not_null(LINE_KEY)}, array({', '.join(LINE_KEY)}), array({fallback_key}))"
    return lines.select("*", *named(line_key=f"to_json({key_parts})"))


def seed(run: IncrementalRun, default_time: datetime | None = DEFAULT_TIME) -> Loads:
    """Backfill the history needed by the first ``update`` and load the snapshots."""
    steps = {
        ORDER_LINES: lambda: run.seed_orders(
            ORDER_LINES, "procure_orders", _deduplicate_lines
        ),
        RECEIPTS: lambda: run.seed_orders(RECEIPTS, "procure_orders", flat_receipts),
        DOCUMENTS: lambda: seed_collections(run, PROCUREMENT_COLLECTIONS),
        **{
            name: partial(_load_snapshot, run, name, default_time) for name in SNAPSHOTS
        },
    }
    return run_loads(run.store.spark, steps)


def update(run: IncrementalRun, default_time: datetime | None = DEFAULT_TIME) -> Loads:
    """Upsert changed receipts, lines and categories, and fully reload the snapshots.

    ``default_time`` fills missing timestamps in new lines and in the catalog; None leaves them null.
    """

    def update_lines() -> Load:
        fill_timestamps = partial(fill_missing_times, default=default_time)
        return run.update_orders(
            ORDER_LINES,
            "procure_orders",
            "line_key",
            _deduplicate_lines,
            fill_timestamps,
        )

    steps = {
        ORDER_LINES: update_lines,
        RECEIPTS: lambda: run.update_orders(
            RECEIPTS, "procure_orders", "order_id", flat_receipts
        ),
        DOCUMENTS: lambda: update_collections(run, PROCUREMENT_COLLECTIONS),
        **{
            name: partial(_load_snapshot, run, name, default_time) for name in SNAPSHOTS
        },
    }
    return run_loads(run.store.spark, steps)


def repair_lines(table: Table) -> DataFrame:
    """Remove duplicate order lines created by append-mode loads and return the remaining rows."""
    lines = deduplicate_by_key(
        table.read().drop("removed_count"), LINE_KEY, ["load_seq", "line_no"]
    )
    repaired_lines = table.replace(lines, dated_by=table.version().dated_by).read()
    duplicate_keys = (
        repaired_lines.filter(all_keys_not_null(LINE_KEY))
        .groupBy(*LINE_KEY)
        .count()
        .filter("count > 1")
    )
    if not duplicate_keys.isEmpty():
        raise RuntimeError(f"{table.folder} still holds a line key more than once")
    return repaired_lines


def _load_snapshot(
    run: IncrementalRun, name: str, default_time: datetime | None
) -> Load:
    df = run.exports.with_all_columns().read(EXPORTED_TABLES[name])
    df = standardise_catalog(df, default_time) if name == PRODUCTS else df
    return load_full_table(run.store, name, nullify_sentinels(df, keep=df.columns[:1]))


def _deduplicate_lines(orders: DataFrame) -> DataFrame:
    # Including order_id in the key avoids a second shuffle when the orders are already partitioned by it.
    return latest_per_key(
        build_raw_lines(orders), ["order_id", "line_key"], ["line_no"]
    )
