"""API run history derived from the response pages."""

from pyspark.sql import DataFrame

from tallyhouse.functions.expressions import named
from tallyhouse.operators.ranking import latest_per_key
from tallyhouse.sources.api_pages import parse_pages, record_id


def api_runs(pages: DataFrame) -> DataFrame:
    """Return page, failure and record counts and the status of each feed run. Duplicate pages count once."""
    summary_columns = named(
        run_at="fetched_at",
        is_good="failure IS NULL",
        ids=f"transform(records, item -> {record_id('item')})",
    )
    page_summaries = parse_pages(pages).select(
        "provider", "feed", "load_seq", "page_no", *summary_columns
    )
    explode_expr = "posexplode_outer(ids) AS (page_position, record_id)"
    record_ids = latest_per_key(page_summaries, ["load_seq"]).selectExpr(
        "*", explode_expr
    )

    is_first_in_page = "coalesce(page_position, 0) = 0"
    metrics = named(
        pages=f"count_if({is_first_in_page})",
        failed_pages=f"count_if({is_first_in_page} AND NOT is_good)",
        rows_fetched="count(page_position)",
        distinct_ids="count(DISTINCT record_id)",
        next_page="coalesce(max(IF(is_good, page_no, NULL)) + 1, 1)",
    )
    status = "CASE WHEN failed_pages = pages THEN 'failed' WHEN rows_fetched = 0 THEN 'empty' ELSE 'success' END"
    return (
        record_ids.groupBy("provider", "feed", "run_at")
        .agg(*metrics)
        .select("*", *named(status=status))
    )
