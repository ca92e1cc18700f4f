"""Filter documents against a table of ids."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.functions.expressions import identifier, unique_column_name

# Broadcast the ids if their estimated hash table size is within this limit, to avoid shuffling the documents.
MAX_BROADCAST_BYTES = 64 << 20
_BYTES_PER_ENTRY = 56


def split_by_ids(
    docs: DataFrame, id_column: str, ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into (matched, unmatched) by a null-safe join to the materialised one-column table ``ids``."""
    join_key = unique_column_name("listed", docs)
    ids = ids.toDF(join_key)
    size = ids.selectExpr(
        f"sum(coalesce(octet_length(CAST({join_key} AS STRING)), 0) + {_BYTES_PER_ENTRY})"
    ).first()[0]
    ids = ids.hint("broadcast" if (size or 0) <= MAX_BROADCAST_BYTES else "merge")
    join_condition = expr(f"{identifier(id_column)} <=> {join_key}")
    return docs.join(ids, join_condition, "left_semi"), docs.join(
        ids, join_condition, "left_anti"
    )
