"""Parse API pages once and stage them as packed records shared by all feeds."""

from collections.abc import Iterable, Mapping
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from tallyhouse.functions.dates import is_on_or_after
from tallyhouse.functions.expressions import case_condition, literal, named, is_in
from tallyhouse.functions.json_text import get_field, restore_numbers
from tallyhouse.functions.parsing import parse_time
from tallyhouse.operators.projection import Field
from tallyhouse.operators.ranking import latest_per_key
from tallyhouse.sources import api_pages, records
from tallyhouse.sources.api_pages import CARD_TRANSACTIONS, RECORD_ORDER, Feed
from tallyhouse.sources.schemas import FETCH_COLUMNS
from tallyhouse.steps import run_steps


class RejectionCounts(NamedTuple):
    """Counts of a feed's pages and records that could not be ingested."""

    failed_pages: int = 0
    rejected_records: int = 0


def explode_page_entries(
    pages_df: DataFrame,
    typed_feeds: Iterable[Feed] = (CARD_TRANSACTIONS,),
    starts: Mapping[Feed, datetime] | None = None,
) -> DataFrame:
    """Explode pages into one packed row per record. A page without records yields one row at position -1.

    ``rejection`` holds the reason a page or record cannot be ingested. For ``typed_feeds``, the ID must also
    parse as its declared type. Only failed pages retain their payload. Feeds in ``starts`` keep only rejections
    and records dated on or after their start time, which avoids packing and writing older records.
    """
    # Cluster rows by feed in the output files so that reading one feed can skip the others.
    parsed_df = api_pages.parse_pages(pages_df.sortWithinPartitions("provider", "feed"))
    page_columns = ("provider", "feed", *FETCH_COLUMNS, "page_no")
    entries = parsed_df.selectExpr(
        *page_columns,
        "concat(provider, '.', feed) AS table_name",
        "failure",
        "IF(failure IS NULL, NULL, payload) AS payload",
        "posexplode_outer(records) AS (page_position, record)",
    ).select("*", *named(record_id=api_pages.record_id("record")))

    invalid_id_predicates = {
        feed.table: f"{feed.id_field.parse('record_id')} IS NULL"
        for feed in typed_feeds
    }
    rejection_expr = f"""CASE
        WHEN record IS NULL THEN failure
        WHEN record_id IS NULL THEN 'no id'
        WHEN {case_condition('table_name', invalid_id_predicates)} THEN 'unusable id'
    END"""
    if starts:
        start_predicates = {
            f.table: is_on_or_after(parse_time(get_field("record", f.time_key)), start)
            for f, start in starts.items()
        }
        is_in_range = f"NOT {is_in('table_name', start_predicates)} OR {case_condition('table_name', start_predicates)}"
        entries = entries.filter(f"{is_in_range} OR {rejection_expr} IS NOT NULL")
    derived_columns = named(
        page_position="coalesce(page_position, -1)", rejection=rejection_expr
    )
    return entries.select(
        "table_name",
        *page_columns,
        "payload",
        "record_id",
        *derived_columns,
        records.packed_values(restore_numbers),
    )


class StagedPages:
    """Materialised page entries, along with the feeds and JSON keys discovered in them."""

    def __init__(self, entries: DataFrame):
        self.accepted = entries.filter("page_position >= 0 AND rejection IS NULL")
        self.rejected = latest_per_key(
            entries.filter("rejection IS NOT NULL"), RECORD_ORDER
        )
        scans = {
            "feeds": partial(_count_rejections_by_feed, entries),
            "keys": partial(records.discover, self.accepted, "table_name"),
        }
        scan_results = run_steps(entries.sparkSession, scans)
        self._set_aside = scan_results["feeds"]
        self._keys = scan_results["keys"]

    @property
    def feeds(self) -> list[Feed]:
        """The feeds with at least one staged page."""
        return [
            api_pages.get_feed(provider, name)
            for provider, name in sorted(self._set_aside)
        ]

    def set_aside(self, feed: Feed) -> RejectionCounts:
        return self._set_aside.get((feed.provider, feed.name), RejectionCounts())

    def table(self, feed: Feed, stored: Iterable[Field] = ()) -> DataFrame:
        """Return the feed's latest record per ID, with a column for every JSON key.

        Keys in ``stored`` keep their existing columns.
        """
        declared_keys = {field.key for field in feed.fields}
        known_fields = [
            *feed.fields,
            *(field for field in stored if field.key not in declared_keys),
        ]
        fields = records.plan_fields(known_fields, self._keys.get(feed.table, {}))
        packed_df = self.accepted.filter(f"table_name = {literal(feed.table)}")
        unpacked_df = packed_df.select(
            records.unpacked_columns(fields), *FETCH_COLUMNS, "page_position"
        )
        return latest_per_key(unpacked_df, [feed.id_field.column], RECORD_ORDER).drop(
            "page_position"
        )


def _count_rejections_by_feed(
    entries: DataFrame,
) -> dict[tuple[str, str], RejectionCounts]:
    # Duplicate pages share a fetch log position, so deduplicate on it to count each rejection once.
    position_exprs = {
        name: f"IF(rejection IS NULL, NULL, {name})" for name in RECORD_ORDER
    }
    positions_df = entries.select(
        "provider", "feed", *named(**position_exprs)
    ).distinct()
    count_columns = named(
        pages="count_if(page_position < 0)", records="count_if(page_position >= 0)"
    )
    counts_df = positions_df.groupBy("provider", "feed").agg(*count_columns)
    return {
        (row.provider, row.feed): RejectionCounts(row.pages, row.records)
        for row in counts_df.collect()
    }
