"""High-water marks and the start of each source's next incremental load window."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from tallyhouse.functions.expressions import literal, named, is_in
from tallyhouse.functions.parsing import TIME, parse_time
from tallyhouse.landing.collections import UPDATED_KEY
from tallyhouse.landing.loads import LOOKBACK_DAYS
from tallyhouse.operators.projection import Field
from tallyhouse.operators.shaping import union_by_name
from tallyhouse.sources.documents import get_latest_documents, read_documents
from tallyhouse.sources.exports import Exports
from tallyhouse.sources.registry import PROCUREMENT_COLLECTIONS


class WatermarkSpec(NamedTuple):
    """The timestamp expression and lookback used to load a fetch log incrementally."""

    time: str
    lookback_days: int


WATERMARK_SPECS = {
    "market_orders": WatermarkSpec("updated_at", LOOKBACK_DAYS["marketplace"]),
    "procure_orders": WatermarkSpec("updated_at", LOOKBACK_DAYS["procurement"]),
    "bank_transactions": WatermarkSpec(
        parse_time("initiated_at"), LOOKBACK_DAYS["bank"]
    ),
    "card_transactions": WatermarkSpec(
        parse_time("created_at"), LOOKBACK_DAYS["card_gateway"]
    ),
}


def compute_high_water_marks(exports: Exports) -> DataFrame:
    """Compute each fetch log's and collection's high-water mark from its current rows, ignoring invalid timestamps."""
    aggregations = named(
        row_count="count(*)",
        unusable_count="count(*) - count(time)",
        high_water_mark="max(time)",
    )
    log_watermarks = [
        exports.current(name)
        .select(*named(time=spec.time))
        .agg(
            *named(
                source_table=literal(name), lookback_days=literal(spec.lookback_days)
            ),
            *aggregations,
        )
        for name, spec in WATERMARK_SPECS.items()
    ]
    is_procurement = is_in("collection_name", PROCUREMENT_COLLECTIONS)
    lookback_expr = f"IF({is_procurement}, {LOOKBACK_DAYS['procurement']}, {LOOKBACK_DAYS['marketplace']})"
    collection_watermarks = (
        get_latest_documents(
            read_documents(exports), [Field("time", UPDATED_KEY, TIME)]
        )
        .select("collection_name", *named(time=parse_time(UPDATED_KEY)))
        .groupBy(*named(source_table="collection_name", lookback_days=lookback_expr))
        .agg(*aggregations)
    )
    fetch_from = named(fetch_from="high_water_mark - make_dt_interval(lookback_days)")
    return union_by_name(*log_watermarks, collection_watermarks).select(
        "*", *fetch_from
    )
