"""Deduplicate a fetch log to the latest row per ID without shuffling the full log.

Rows are selected using only the ID and ``load_seq``. The selected log positions are stored as bitmaps, in 64-bit
words, and broadcast so that each task can filter its own partition.
"""

from collections.abc import Callable
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.functions.expressions import identifier, named, unique_column_name
from tallyhouse.operators.joins import is_large
from tallyhouse.operators.ranking import latest_per_key
from tallyhouse.operators.shaping import union_by_name
from tallyhouse.sources.folders import materialise

# Maximum number of bitmap words to broadcast (about 64 MB). Logs that need more fall back to a shuffle.
MAX_WORDS = 1_000_000

# Only duplicated rows are shuffled. Coalesce them to avoid writing many small files.
_COPIED_PER_TASK = 50_000

_WORD = "shiftright(load_seq, 6)"
_BIT = "shiftleft(1L, CAST(load_seq & 63 AS INT))"

# A filter applied to the latest row per ID. It may reference only the ID and ``load_seq`` columns.
RowFilter = Callable[[DataFrame], DataFrame]


def get_latest_fetches(
    df: DataFrame, key: str, keep: RowFilter = lambda latest: latest
) -> DataFrame:
    """Return the rows of ``keep(latest_per_key(df, [key]))``, optimised for callers that read all columns."""
    if is_large(df):
        bitmaps = materialise(
            _build_position_bitmaps(df.select(key, "load_seq"), key, keep)
        )
        word_count, is_ambiguous, duplicate_count = bitmaps.selectExpr(
            "count(*)", "any(ambiguous)", "sum(bit_count(copied))"
        ).first()
        if word_count <= MAX_WORDS and not is_ambiguous:
            unique_rows = _filter_by_bitmap(df, bitmaps, "single")
            if not duplicate_count:
                return unique_rows
            deduplicated = latest_per_key(
                _filter_by_bitmap(df, bitmaps, "copied"), [key]
            )
            return union_by_name(
                unique_rows,
                deduplicated.coalesce(ceil(duplicate_count / _COPIED_PER_TASK)),
            )
    return keep(latest_per_key(df, [key]))


def _build_position_bitmaps(ids: DataFrame, key: str, keep: RowFilter) -> DataFrame:
    """Build per-``word`` bitmaps of the selected rows that are unique (``single``) or duplicated (``copied``).

    A position is ``ambiguous`` if it cannot identify a row: its ``load_seq`` is null or shared by multiple IDs.
    """
    selected = keep(ids.groupBy(key).agg(*named(load_seq="max(load_seq)"))).select(
        "load_seq", *named(chosen="true")
    )
    hashed_ids = ids.select("load_seq", *named(id=f"xxhash64({identifier(key)})"))
    position_aggs = named(
        chosen="any(chosen)",
        copies="count(id)",
        ambiguous="load_seq IS NULL OR min(id) != max(id)",
    )
    positions = (
        union_by_name(hashed_ids, selected)
        .groupBy("load_seq")
        .agg(*position_aggs)
        .filter("chosen")
    )
    bitmap_aggs = named(
        single=f"bit_or(IF(copies = 1, {_BIT}, 0))",
        copied=f"bit_or(IF(copies > 1, {_BIT}, 0))",
    )
    return positions.groupBy(*named(word=_WORD)).agg(
        *bitmap_aggs, *named(ambiguous="any(ambiguous)")
    )


def _filter_by_bitmap(df: DataFrame, bitmaps: DataFrame, column: str) -> DataFrame:
    word = unique_column_name("word", df)
    bits = unique_column_name("bits", df)
    bitmap = bitmaps.filter(f"{column} != 0").select("word", column).toDF(word, bits)
    return df.join(
        bitmap.hint("broadcast"),
        expr(f"{_WORD} = {word} AND ({bits} & {_BIT}) != 0"),
        "left_semi",
    )
