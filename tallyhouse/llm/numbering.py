"""Row numbering within groups that may be too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from tallyhouse.functions.expressions import unique_column_name
from tallyhouse.operators.joins import join_on
from tallyhouse.sources.folders import materialise


def add_group_positions(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Add a zero-based ``position`` within each ``keys`` group, sorted by ``order_by``. Null keys compare equal.

    Rows are range-partitioned, so a group can span partitions. Row ids are materialised so that task retries cannot
    change them, and each group's window processes only one count per partition.
    """
    row_id_col, partition_col, offset_col = (
        unique_column_name(stem, df) for stem in ("row", "shard", "shift")
    )
    id_cols = {
        row_id_col: monotonically_increasing_id(),
        partition_col: spark_partition_id(),
    }
    ordered = materialise(df.orderBy(*keys, *order_by).withColumns(id_cols))

    preceding_count = F.sum(count("*")).over(
        Window.partitionBy(*keys).orderBy(partition_col)
    ) - count("*")
    offsets = ordered.groupBy(*keys, partition_col).agg(
        (preceding_count - F.min(row_id_col)).alias(offset_col)
    )
    with_offsets = join_on(
        ordered, offsets, [*keys, partition_col], "inner", nulls_match=True
    )
    return with_offsets.withColumn("position", col(row_id_col) + col(offset_col)).drop(
        row_id_col, partition_col, offset_col
    )
