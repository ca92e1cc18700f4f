"""Procurement order milestones, updated incrementally from status events.

Orders never expire, so their state is stored in the table rather than in executor memory. Every aggregate
is a count, a minimum or a maximum, so batches can be merged in any order.
"""

from pyspark.sql import DataFrame

from tallyhouse.functions.expressions import named
from tallyhouse.gold.procurement import MILESTONES
from tallyhouse.operators.shaping import union_by_name
from tallyhouse.sources.tables import Table

_EVENT_AGGREGATIONS = {
    "event_count": "count(*)",
    "first_event_at": "min(created_at)",
    **MILESTONES,
    "last_event": "max(struct(created_at, event_id, title)) FILTER (WHERE created_at IS NOT NULL)",
}

_MERGE_AGGREGATIONS = {
    "event_count": "sum(event_count)",
    "first_event_at": "min(first_event_at)",
    "accepted_at": "min(accepted_at)",
    "delivered_at": "max(delivered_at)",
    "cancelled_at": "max(cancelled_at)",
    "last_event": "max(last_event)",
}


def track_milestones(table: Table, events: DataFrame, batch_id: int) -> None:
    """Merge a batch of events into the milestones table, skipping a replay of the last committed batch."""
    version = table.version()
    if version and version.progress == batch_id:
        return
    orders = _aggregate_by_order(
        events.filter("order_id IS NOT NULL"), _EVENT_AGGREGATIONS
    )
    table.upsert(
        orders,
        ["order_id"],
        dated_by="first_event_at",
        resolve=_merged,
        progress=batch_id,
    )


def _merged(orders: DataFrame, stored: DataFrame) -> DataFrame:
    return _aggregate_by_order(union_by_name(orders, stored), _MERGE_AGGREGATIONS)


def _aggregate_by_order(df: DataFrame, aggregations: dict[str, str]) -> DataFrame:
    return (
        df.groupBy("order_id")
        .agg(*named(**aggregations))
        .select("*", *named(last_title="last_event.title"))
    )
