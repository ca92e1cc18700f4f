"""Check that large tables incur no unnecessary shuffles or writes. All test data is synthetic."""

from datetime import datetime
from threading import Event

import pyarrow.parquet as pq
import pytest

from tallyhouse.defaults import TODAY
from tallyhouse.functions.json_text import parse_json, parse_string_objects
from tallyhouse.gold.marketplace import line_items
from tallyhouse.landing.loads import IncrementalRun
from tallyhouse.operators import joins
from tallyhouse.operators.ranking import latest_per_key
from tallyhouse.operators.shaping import create_small_df
from tallyhouse.plans import jobs, sql
from tallyhouse.plans.warehouse import Model, build_models
from tallyhouse.sources import fetches, tables
from tallyhouse.sources.exports import Exports
from tallyhouse.sources.folders import materialise
from tallyhouse.vault.raw import RawSources
from tests.support import (
    assert_matches_sql,
    get_physical_plan,
    collect_sorted_rows,
    settings,
    write_exports,
)


@pytest.fixture
def all_large(monkeypatch):
    """Treat every table with at least one file as large."""
    monkeypatch.setattr(joins, "LARGE_BYTES", 0)


def read_first_row_group_metadata(df):
    return pq.read_metadata(df.inputFiles()[0]).row_group(0)


def test_model_with_large_input_is_partitioned_by_month_without_shuffle(
    spark, store, all_large
):
    days_df = spark.range(0, 100, 1, 2).selectExpr(
        "id", "make_date(2025, int(id % 2) + 1, 9) AS day"
    )
    models = [
        Model("a", "days", lambda: days_df),
        Model(
            "b",
            "dated",
            lambda df: df.selectExpr("*", "spark_partition_id() AS task"),
            ["a/days"],
            None,
            "day",
        ),
    ]
    build_models(store, models, incrementally=False)
    stored_df = store.table("b", "dated").read()
    assert collect_sorted_rows(stored_df, "id", "day") == collect_sorted_rows(days_df)
    assert (
        len(stored_df.inputFiles())
        == stored_df.select("task", "day").distinct().count()
        == 4
    )


def test_slow_model_blocks_only_downstream_models(spark, store):
    child_started = Event()

    def build_slow():
        assert child_started.wait(60)
        return spark.range(1)

    def build_child(df):
        child_started.set()
        return df

    models = [
        Model("a", "slow", build_slow),
        Model("a", "fast", lambda: spark.range(2)),
        Model("b", "c", build_child, ["a/fast"]),
    ]
    log_df = build_models(store, models, incrementally=False)
    assert collect_sorted_rows(log_df, "table_name", "row_count") == [
        ("c", 2),
        ("fast", 2),
        ("slow", 1),
    ]


def test_raw_vault_selects_latest_orders_without_shuffle(spark, tmp_path, all_large):
    orders = [{"order_id": str(n % 3), "load_seq": n * 40} for n in range(7)]
    exports = Exports(spark, write_exports(tmp_path, market_orders=orders))
    latest_df = RawSources(exports, str(tmp_path / "scratch")).read(
        "marketplace.orders"
    )
    assert collect_sorted_rows(latest_df, "order_id", "load_seq") == [
        ("0", 240),
        ("1", 160),
        ("2", 200),
    ]
    assert "hashpartitioning" not in get_physical_plan(latest_df)


@pytest.mark.parametrize(
    ("more", "max_words"),
    [
        ([], 100),
        ([], 1),
        ([("e", 1)], 100),
        ([("e", None), ("a", None)], 100),
        ([("a", None)], 100),
    ],
)
def test_latest_fetches_handles_duplicates_nulls_and_shared_load_seq(
    spark, monkeypatch, all_large, more, max_words
):
    monkeypatch.setattr(fetches, "MAX_WORDS", max_words)
    rows = [
        ("a", 1),
        ("a", 1),
        ("a", 63),
        *[("b", 64)] * 3,
        ("c", -1),
        ("c", -65),
        ("d", 2**63 - 1),
        (None, 5),
    ]
    log_df = create_small_df(
        spark, [*rows, (None, 0), *more], "key string, load_seq bigint"
    )
    assert collect_sorted_rows(
        fetches.get_latest_fetches(log_df, "key")
    ) == collect_sorted_rows(latest_per_key(log_df, ["key"]))


@pytest.mark.parametrize("large_bytes", [0, 1 << 30])
def test_long_lookback_does_not_reprocess_stored_orders(
    spark, store, tmp_path, monkeypatch, large_bytes
):
    monkeypatch.setattr(joins, "LARGE_BYTES", large_bytes)

    def load_orders(ids, note_expr):
        orders = [
            dict(order_id=key, load_seq=n, updated_at=datetime(2025, 5, 9 - n))
            for n, key in enumerate(ids)
        ]
        run = IncrementalRun(
            Exports(spark, write_exports(tmp_path, market_orders=orders)),
            store,
            None,
            365,
        )
        return run.update_orders(
            "orders",
            "market_orders",
            "order_id",
            lambda df: df.selectExpr("*", note_expr),
        ).change

    load_orders("ab", "'first' AS note")
    change = load_orders(
        "abbc", "IF(load_seq < 2, raise_error('shaped again'), 'late') AS note"
    )
    actual = collect_sorted_rows(
        change.with_action("order_id"), "order_id", "note", "action"
    )
    assert actual == [
        ("a", "first", "kept"),
        ("b", "late", "updated"),
        ("c", "late", "inserted"),
    ]


def test_catch_up_on_large_logs_matches_reference_sql(spark, awkward_dir, all_large):
    assert_matches_sql(
        jobs.landing_catch_up(spark, awkward_dir), sql.LANDING_CATCH_UP, awkward_dir
    )


def test_tables_and_intermediate_results_use_zstd_compression(spark, store):
    df = spark.range(0, 10, 1, 1).selectExpr("DATE '2025-01-09' AS day")
    table = store.table("layer", "days")
    for written_df in (
        table.replace(df).read(),
        table.replace(df, dated_by="day").read(),
        materialise(df),
    ):
        assert read_first_row_group_metadata(written_df).column(0).compression == "ZSTD"


def test_batch_too_large_to_broadcast_replaces_matching_keys(
    spark, store, monkeypatch, all_large
):
    monkeypatch.setattr(tables, "MAX_BROADCAST_ROWS", 1)
    table = store.table("layer", "numbers")
    table.replace(
        spark.range(3).selectExpr("id", "1 AS month"),
        dated_by="make_date(2025, month, 9)",
    )
    table.upsert(spark.range(1, 4).selectExpr("id", "2 AS month"), ["id"])
    table.replace_keys(spark.range(3, 5).selectExpr("id", "3 AS month"), ["id"])
    assert collect_sorted_rows(table.read()) == [(0, 1), (1, 2), (2, 2), (3, 3), (4, 3)]


def test_warehouse_build_on_large_tables_matches_reference_sql(
    spark, awkward_dir, all_large
):
    assert_matches_sql(
        jobs.warehouse_build(spark, awkward_dir), sql.WAREHOUSE_BUILD, awkward_dir
    )


def test_line_items_are_parsed_before_name_lookup_join(spark, awkward_dir):
    exports = Exports(spark, awkward_dir)
    diners_df = create_small_df(
        spark, [("u", "A", "B")], "user_id string, first_name string, last_name string"
    )
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.debug.maxToStringFields": "1000",
        },
    ):
        plan = get_physical_plan(
            line_items(
                exports.read("market_orders"),
                exports.read("market_customers"),
                diners_df,
                TODAY,
            )
        )
    after_shuffle, before_shuffle = plan.split(
        "Exchange hashpartitioning(customer_id", 1
    )
    assert "products#" in before_shuffle and "products#" not in after_shuffle


def test_parse_string_objects_is_as_strict_as_variant_parsing(spark):
    # Synthetic edge-case and malformed JSON.
    valid = '[{"a": "x", "b": "y"}]'
    texts = [
        valid,
        None,
        "",
        " ",
        "[]",
        "null",
        "5",
        '"x"',
        valid[1:-1],
        valid[:-1],
        f"[{valid}]",
        valid.replace('"', "'"),
    ]
    texts += [
        valid + suffix
        for suffix in (" ", " x", "]", "]}", ",", f",{valid}", f'],"v":[{valid}')
    ]
    texts += [
        f'[{first}, {{"a": "x"}}]'
        for first in ("null", "1", '""', '"x"', "[]", "{}", '{"A": "y"}')
    ]
    values = (
        "NaN",
        "-Infinity",
        "01",
        "+1",
        '"\t"',
        r'"\q"',
        "[1,]",
        '{"a": "z"}',
        "1e999",
    )
    texts += [f'[{{"a": "x", "other": {value}}}]' for value in values]
    texts += [
        f'[{{"a": "x", "a": {value}}}]'
        for value in ("null", '"y"', '""', "true", "7", r'"é\ud83c"')
    ]
    df = create_small_df(spark, [(text,) for text in texts], "text string")
    reference_expr = parse_json("text", "array<struct<a: string, b: string>>")
    for text, actual, expected in df.selectExpr(
        "text", parse_string_objects("text", ["a", "b"]), reference_expr
    ).collect():
        assert actual == expected, text
