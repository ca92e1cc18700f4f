"""Test row numbering within groups that span multiple range partitions."""

from pyspark.sql.functions import col, desc

from tallyhouse.llm.numbering import add_group_positions
from tests.support import collect_sorted_rows, settings


def test_positions_match_window_row_number_with_skewed_key(spark):
    skewed_df = spark.range(3000).selectExpr(
        "IF(id % 2 = 0, NULL, id % 7) AS key", "hash(id) AS value", "id AS _row"
    )
    expected_df = skewed_df.selectExpr(
        "*", "row_number() OVER (PARTITION BY key ORDER BY value DESC) - 1 AS position"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert collect_sorted_rows(
            add_group_positions(skewed_df, ["key"], [desc("value")])
        ) == collect_sorted_rows(expected_df)
        assert (
            add_group_positions(skewed_df, [], [col("_row")])
            .filter("position = _row")
            .count()
            == 3000
        )
