"""Joins that handle skewed join keys.

Adaptive query execution splits a skewed join at no extra cost, but only if both sides come directly from a
shuffle. That holds for lookups, but not when one side was just grouped by the join key, so
``skew_aware_join`` salts hot keys explicitly.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from math import ceil, log2

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from tallyhouse.functions.expressions import identifier, named, unique_column_name

# Salt buckets hash to arbitrary partitions, so they must be much smaller than a partition.
_PIECES_PER_PARTITION = 8

# Above this size, avoiding a table shuffle is worth extra files or an additional small job.
LARGE_BYTES = 32 << 20

# Maps each hot key's hash to its number of salt buckets.
HotKeys = Mapping[int, int]


def join_dimensions(rows: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Left-join ``dimensions``, a mapping of join key to dimension table, computing ``rows`` once.

    Spark broadcasts dimensions within the broadcast threshold, and otherwise splits skewed partitions.
    """
    for key, dimension_df in dimensions.items():
        rows = rows.join(dimension_df, key, "left")
    return rows


def skew_aware_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    spread_by: Sequence[str],
    nulls_match: bool = False,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting hot keys. ``other`` should have few rows per key.

    ``spread_by`` lists columns that vary within a hot key, such as a row id. Hot keys are detected by counting
    the keys of ``rows``, unless ``other`` will be broadcast or the caller provides ``hot``.
    """
    if hot is None:
        hot = {} if fits_broadcast(other) else hot_keys(rows, keys)
    if not hot:
        return join_on(rows, other, keys, how, nulls_match=nulls_match)
    # Use a hash rather than a random salt so that task retries are deterministic.
    salt_col = unique_column_name("salt", rows, other)
    num_buckets = _pieces(keys, hot)
    rows = rows.selectExpr(
        "*", f"CAST(pmod({_hash_expr(spread_by)}, {num_buckets}) AS INT) AS {salt_col}"
    )
    other = other.selectExpr(
        "*", f"explode(sequence(0, {num_buckets} - 1)) AS {salt_col}"
    )
    return join_on(rows, other, [*keys, salt_col], how, nulls_match=nulls_match).drop(
        salt_col
    )


def join_on(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    nulls_match: bool,
) -> DataFrame:
    """Equi-join on ``keys``, preserving the column order of ``rows``."""
    key_aliases = {
        key: unique_column_name(f"other_{i}", rows, other) for i, key in enumerate(keys)
    }
    equality_op = "<=>" if nulls_match else "="
    join_condition = " AND ".join(
        f"{identifier(key)} {equality_op} {alias}" for key, alias in key_aliases.items()
    )
    return rows.join(
        other.withColumnsRenamed(key_aliases), expr(join_condition), how
    ).drop(*key_aliases.values())


def fits_broadcast(frame: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the session's auto-broadcast threshold."""
    return (
        _estimate_size_bytes(frame) <= _get_sql_conf(frame).autoBroadcastJoinThreshold()
    )


def is_large(frame: DataFrame) -> bool:
    """Return whether Spark's size estimate (the total file size, for a scan) exceeds ``LARGE_BYTES``."""
    return _estimate_size_bytes(frame) > LARGE_BYTES


def hot_keys(
    rows: DataFrame, keys: Sequence[str], *, weight: str = "1"
) -> dict[int, int]:
    """Return salt bucket counts by key hash for keys, including null, that exceed the target bucket size.

    Each row counts ``weight`` times. The number of shuffle partitions determines the bucket size and also
    bounds the number of hot keys.
    """
    num_buckets = _PIECES_PER_PARTITION * _get_sql_conf(rows).numShufflePartitions()
    hashed_df = rows.select(*named(key_hash=_hash_expr(keys), weight=weight))
    counts_df = hashed_df.rollup("key_hash").agg(*named(size="sum(weight)"))
    sizes = counts_df.orderBy(desc("size")).limit(num_buckets + 1).collect()
    bucket_size = max(max((size for _, size in sizes), default=0) / num_buckets, 1)
    return {
        key: 2 ** ceil(log2(size / bucket_size))
        for key, size in sizes
        if key is not None and size > bucket_size
    }


def _estimate_size_bytes(frame: DataFrame) -> int:
    return int(str(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _get_sql_conf(frame: DataFrame) -> JavaObject:
    """Return the session's JVM ``SQLConf``, which resolves units and fallback values."""
    return frame.sparkSession._jsparkSession.sessionState().conf()


def _hash_expr(columns: Sequence[str]) -> str:
    return f"xxhash64({', '.join(map(identifier, columns))})"


def _pieces(keys: Sequence[str], hot: HotKeys) -> str:
    """Build SQL for a key's salt bucket count. Counts are powers of two, so only a few set lookups are needed."""
    by_count = defaultdict(list)
    for key_hash, num_buckets in hot.items():
        by_count[num_buckets].append(f"{key_hash}L")
    cases = (
        f"WHEN {_hash_expr(keys)} IN ({', '.join(hashes)}) THEN {count}"
        for count, hashes in by_count.items()
    )
    return f"CASE {' '.join(cases)} ELSE 1 END"
