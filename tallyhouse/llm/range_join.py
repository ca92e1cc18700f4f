"""A sort-merge range join that matches keys to their prefixes.

The keys that start with a prefix form an interval in sort order, and any two such intervals are disjoint or
nested. Keys and interval endpoints are therefore sorted together and scanned in one sweep-line pass. A prefix is
pushed onto a stack at its interval's start and popped at its end, so the stack at a key holds all its prefixes.
With window functions, the stack depth is a running sum, and each level holds the last value pushed to it.

The key space is range-partitioned and scanned in parallel. An interval is replicated to every range it overlaps,
which adds at most one stack per range. Neither side is broadcast, so both can be of any size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.expressions import named

# A byte that never occurs in UTF-8. The suffix after it distinguishes keys but cannot be matched by a text prefix.
SEPARATOR = "X'FE'"
_UPPER_BOUND_BYTE = "X'FF'"

# Range bounds come from the leading bytes of sampled keys. They affect only load balancing, not the result.
_SAMPLES_PER_RANGE = 20
_SAMPLE_BYTES = 128


def join_matching_prefixes(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Add ``stack`` to ``points``: the ``value`` of every prefix that matches the row's ``key``, shortest first.

    Both tables have a binary ``key``, which must be unique in ``prefixes``. Keys are UTF-8 text, and those in
    ``points`` may have a suffix after a ``SEPARATOR``.
    """
    bounds = _sample_range_bounds(points.select("key").union(prefixes.select("key")))
    end_key = f"concat(key, {_UPPER_BOUND_BYTE})"
    overlapping_ranges = f"explode(sequence({_range_index_expr('key', bounds)}, {_range_index_expr(end_key, bounds)}))"
    endpoints = prefixes.select("*", *named(range=overlapping_ranges)).selectExpr(
        "range", "value", f"stack(2, key, 1, {end_key}, -1) AS (key, push)"
    )
    # Sort an interval's start before an equal key so that exact matches are included.
    window = (
        "OVER (PARTITION BY range ORDER BY key, push DESC ROWS UNBOUNDED PRECEDING)"
    )
    depth = named(height=f"CAST(sum(push) {window} AS INT)")
    max_depth = endpoints.select(*depth).agg(F.max("height")).first()[0] or 1

    point_events = points.select(
        "key",
        *named(range=_range_index_expr("key", bounds), push="0", point="struct(*)"),
    )
    events = endpoints.unionByName(point_events, allowMissingColumns=True).select(
        "*", *depth
    )
    last_pushed = (
        f"last(IF(push = 1 AND height = {i + 1}, value, NULL), true) {window}"
        for i in range(max_depth)
    )
    stack = f"slice(array({', '.join(last_pushed)}), 1, height)"
    return (
        events.select("push", "point", *named(stack=stack))
        .filter("push = 0")
        .select("point.*", "stack")
    )


def _sample_range_bounds(keys: DataFrame) -> list[bytes]:
    n_ranges = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fraction = min(1.0, n_ranges * _SAMPLES_PER_RANGE / max(keys.count(), 1))
    sample = (
        keys.sample(fraction, seed=0)
        .selectExpr(f"substring(key, 1, {_SAMPLE_BYTES})")
        .collect()
    )
    prefixes = sorted(bytes(prefix) for (prefix,) in sample)
    return sorted(set(prefixes[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]))


def _range_index_expr(key: str, bounds: Sequence[bytes]) -> str:
    """Build SQL that counts the ``bounds`` less than or equal to ``key`` using binary search."""
    if not bounds:
        return "0"
    bounds_array = f"array({', '.join(f"X'{bound.hex()}'" for bound in bounds)})"
    strides = ", ".join(
        str(1 << bit) for bit in reversed(range(len(bounds).bit_length()))
    )
    next_index = f"IF(get({bounds_array}, at + stride - 1) <= {key}, at + stride, at)"
    return f"aggregate(array({strides}), 0, (at, stride) -> {next_index})"
