"""Exact deduplication: group documents by a 128-bit content hash, then verify matches byte by byte.

Only ids and hashes are shuffled to find candidate groups. Content is compared only for documents that share
a hash. The comparison uses map-side partial aggregation, so each task contributes one copy of a group's
content regardless of the group's size.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyhouse.functions.expressions import (
    alias_expressions,
    identifier,
    named,
    unique_column_name,
)
from tallyhouse.llm.columns import text_or_empty, flatten_struct
from tallyhouse.llm.selection import split_by_ids
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.sources.folders import materialise, scratch_folder


def md5_of(content: str) -> str:
    return f"unhex(md5({content}))"


def mark_exact_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    content: str = text_or_empty("text"),
    rank: str = "0",
    hash_of: Callable[[str], str] = md5_of,
) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to every row.

    Rows are duplicates if the SQL expression ``content`` evaluates to the same bytes; null is treated as empty.
    Each group keeps the row with the lowest value of the optional ``rank`` expression, then the lowest id, with
    null ids last. Exactly one row per group is marked ``kept``, even when rows are fully identical.
    """
    info_column = unique_column_name("verdict", docs)
    return flatten_struct(
        _with_duplicate_info(docs, info_column, id_column, content, rank, hash_of),
        info_column,
    )


def drop_exact_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    content: str = text_or_empty("text"),
    rank: str = "0",
) -> DataFrame:
    """Return the rows that ``mark_exact_duplicates`` marks as kept, with their original columns."""
    info_column = unique_column_name("verdict", docs)
    return (
        _with_duplicate_info(docs, info_column, id_column, content, rank, md5_of)
        .filter(f"{info_column}.kept")
        .drop(info_column)
    )


def _with_duplicate_info(
    docs: DataFrame,
    info_column: str,
    id_column: str,
    content: str,
    rank: str,
    hash_of: Callable[[str], str],
) -> DataFrame:
    doc_id = identifier(id_column)
    content = f"coalesce(CAST({content} AS BINARY), X'')"
    candidates, unique_docs = split_by_ids(
        docs, id_column, _find_duplicate_candidates(docs, doc_id, hash_of(content))
    )

    # Materialising freezes the generated row ids, giving identical rows a stable tiebreaker.
    sort_key, digest, data, group = (
        unique_column_name(name, docs) for name in ("place", "digest", "data", "group")
    )
    sort_expr = f"struct({rank} AS rank, {doc_id} IS NULL AS no_id, {doc_id} AS id, monotonically_increasing_id() AS row)"
    candidates = materialise(
        candidates.selectExpr(
            "*", *alias_expressions({sort_key: sort_expr, digest: hash_of(content)})
        )
    )
    candidates = candidates.selectExpr("*", f"{content} AS {data}")

    groups = candidates.groupBy(digest, data).agg(
        *named(**{group: f"struct(min({sort_key}) AS first, count(*) AS size)"})
    )
    joined = skew_aware_join(
        candidates, groups, [digest, data], "inner", spread_by=[sort_key]
    )

    def with_info_column(
        df: DataFrame, keep_id: str, group_size: str, is_kept: str
    ) -> DataFrame:
        info_expr = f"struct({keep_id} AS keep_id, {group_size} AS group_size, {is_kept} AS kept) AS {info_column}"
        return df.selectExpr(*map(identifier, docs.columns), info_expr)

    marked = with_info_column(
        joined,
        f"{group}.first.id",
        f"{group}.size",
        f"{sort_key}.row = {group}.first.row",
    )
    return with_info_column(unique_docs, doc_id, "1L", "true").union(marked)


def _find_duplicate_candidates(
    docs: DataFrame, doc_id: str, hash_expr: str
) -> DataFrame:
    with scratch_folder(docs.sparkSession) as folder:
        hashes = materialise(docs.select(*named(id=doc_id, digest=hash_expr)), folder)
        duplicates = (
            hashes.groupBy("digest").count().filter("count > 1").select("digest")
        )
        return materialise(
            skew_aware_join(
                hashes, duplicates, ["digest"], "left_semi", spread_by=["id"]
            ).select("id")
        )
