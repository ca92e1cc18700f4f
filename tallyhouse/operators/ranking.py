"""Top-N selection and deduplication.

Spark also applies a ``row_number`` filter on the map side, so each task shuffles at most the top N
rows per group and even a key with billions of versions does not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import row_number

from tallyhouse.functions.expressions import identifier, named


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per group, ranked from 1 in ``rank_no``."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank_no", rank).filter(f"rank_no <= {limit}")


def top_n(df: DataFrame, order_by: Sequence[Column], limit: int) -> DataFrame:
    """Return the top ``limit`` rows, ranked from 1 in ``rank_no`` after the limit is applied."""
    rank = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(limit).withColumn("rank_no", rank)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], sequence_cols: Sequence[str] = ("load_seq",)
) -> DataFrame:
    """Return the latest row for each key, as ordered by ``sequence_cols``."""
    order_by = ", ".join(f"{identifier(name)} DESC" for name in sequence_cols)
    rank = f"row_number() OVER (PARTITION BY {', '.join(map(identifier, keys))} ORDER BY {order_by})"
    return df.selectExpr("*", f"{rank} AS _rank").filter("_rank = 1").drop("_rank")


def filter_latest_per_key(
    df: DataFrame, keys: Sequence[str], condition: str, *, carry: Sequence[str] = ()
) -> DataFrame:
    """Return the latest row for each key if that row satisfies ``condition``.

    Filtering first could return a superseded row. Non-matching rows are needed only for ranking,
    so just their keys and ``load_seq`` are read and shuffled.

    The ``carry`` columns are shuffled even if unused. Query branches that need no other columns
    then have identical shuffles, which lets Spark reuse the exchange.
    """
    matching_df = df.filter(condition).selectExpr("*", "true AS _wanted")
    non_matching_df = df.filter(f"({condition}) IS NOT TRUE").select(*keys, "load_seq")
    combined_df = matching_df.unionByName(non_matching_df, allowMissingColumns=True)
    return (
        latest_per_key(combined_df, keys, ["load_seq", *carry])
        .filter("_wanted")
        .drop("_wanted")
    )


def all_keys_not_null(keys: Sequence[str]) -> str:
    """Build a SQL predicate that checks that every key column is non-null."""
    return " AND ".join(f"{identifier(key)} IS NOT NULL" for key in keys)


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], sequence_cols: Sequence[str]
) -> DataFrame:
    """Keep the latest row for each key and record the number of dropped duplicates in ``removed_count``.

    Rows with a null in any key column never count as duplicates, so they are all kept and bypass the shuffle.
    """
    value_cols = ", ".join(identifier(name) for name in df.columns if name not in keys)
    order_by = ", ".join(map(identifier, sequence_cols))
    deduplicated_df = (
        df.filter(all_keys_not_null(keys))
        .groupBy(*keys)
        .agg(
            *named(
                last=f"max_by(struct({value_cols}), struct({order_by}))",
                removed_count="count(*) - 1",
            )
        )
        .select(*keys, "last.*", "removed_count")
    )
    null_key_df = df.filter(f"NOT ({all_keys_not_null(keys)})").selectExpr(
        "*", "0L AS removed_count"
    )
    return null_key_df.unionByName(deduplicated_df)
