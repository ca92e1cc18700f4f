"""Tests for versioned tables, exports and CSV files."""

from collections import defaultdict
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark import TaskContext

from tallyhouse.operators.shaping import create_small_df
from tallyhouse.sources.csv_files import export_csv
from tallyhouse.sources.exports import Exports
from tallyhouse.sources.folders import materialise, new_scratch_folder, scratch_folder
from tallyhouse.sources.incremental import IncrementalSpec
from tallyhouse.sources.tables import TableStore, Table
from tests.support import inject_write_failure, get_physical_plan, collect_sorted_rows

DATED_SCHEMA = "key string, day date"


@pytest.fixture
def table(store):
    return store.table("layer", "a name/with oddities")


@pytest.fixture
def frame(spark):
    return lambda *rows: create_small_df(spark, rows, "key string, value int")


def test_upsert_updates_and_inserts_idempotently(table, frame):
    table.replace(frame(("a", 1), ("b", 1)))
    change = table.upsert(frame(("b", None), ("c", 2)), ["key"])
    assert (change.rows_written, change.rows_replaced, change.after.rows) == (2, 1, 3)
    assert collect_sorted_rows(change.with_action("key")) == [
        ("a", 1, "kept"),
        ("b", None, "updated"),
        ("c", 2, "inserted"),
    ]
    assert collect_sorted_rows(
        table.upsert(frame(("b", None), ("c", 2)), ["key"]).read()
    ) == collect_sorted_rows(change.read())


def test_upsert_of_empty_batch_is_noop(table, frame):
    table.replace(frame(("a", 1)))
    assert collect_sorted_rows(table.upsert(frame(), ["key"]).flagged("new")) == [
        ("a", 1, False)
    ]
    assert table.version().number == 1


@pytest.mark.parametrize(
    ("nulls_match", "old_nulls"), [(False, [(None, 1)]), (True, [])]
)
def test_replace_keys_overwrites_all_matching_rows(
    table, frame, nulls_match, old_nulls
):
    table.replace(frame(("a", 1), ("a", 2), ("b", 1), (None, 1)))
    table.replace_keys(
        frame(("a", 5), ("a", 5), (None, 5)), ["key"], nulls_match=nulls_match
    )
    assert collect_sorted_rows(table.read()) == [
        *old_nulls,
        (None, 5),
        ("a", 5),
        ("a", 5),
        ("b", 1),
    ]


def test_failed_write_preserves_previous_version(spark, table, frame):
    snapshot_df = table.replace(frame(("a", 1))).read()
    failing_df = spark.range(0, 8, 1, 4).selectExpr(
        "'a' AS key", "IF(id = 7, raise_error('stop'), 2) AS value"
    )
    with pytest.raises(Exception, match="stop"):
        table.upsert(failing_df, ["key"])
    assert collect_sorted_rows(table.read()) == [("a", 1)]
    table.replace(frame(("z", 9)))
    assert collect_sorted_rows(snapshot_df) == [("a", 1)]
    assert len(table.expired_paths()) == 3


def test_retried_task_writes_and_counts_rows_exactly_once(spark, table):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost by the test")

    change = table.replace(
        spark.range(0, 50_000, 1, 2).mapInArrow(fail_first_attempt, "id bigint")
    )
    assert change.rows_written == table.read().count() == 50_000


def test_schema_evolution_adds_columns_and_widens_types(spark, table):
    table.replace(
        create_small_df(
            spark, [("a", 5, 7, True)], "key string, n bigint, m bigint, flag boolean"
        )
    )
    evolved_schema = "key string, n string, m decimal(38,18), extra string"
    table.append(
        create_small_df(spark, [("b", "many", Decimal("0.5"), "x")], evolved_schema)
    )
    assert collect_sorted_rows(table.read()) == [
        ("a", "5", 7, True, None),
        ("b", "many", Decimal("0.5"), None, "x"),
    ]


@pytest.fixture
def dated(spark):
    """Return a factory that builds a DataFrame from ``key=month_number`` arguments."""

    def make_df(**months):
        return create_small_df(
            spark,
            [(key, month and date(2025, month, 9)) for key, month in months.items()],
            DATED_SCHEMA,
        )

    return make_df


def list_files_by_month(table):
    files = defaultdict(set)
    for file in table.read().inputFiles():
        files[Path(file).parent.name[7:14]].add(file)
    return files


@pytest.mark.parametrize("method", ["upsert", "replace_keys"])
def test_batch_rewrites_only_affected_month_partitions(table, dated, method):
    table.replace(dated(a=1, b=2, c=2, d=3, e=4, f=None), dated_by="day")
    before = list_files_by_month(table)
    change = getattr(table, method)(dated(b=4, g=5), ["key"])
    after = list_files_by_month(table)
    assert [month for month in sorted(before) if before[month] == after[month]] == [
        "2025-01",
        "2025-03",
        "__HIVE_",
    ]
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        dated(a=1, b=4, c=2, d=3, e=4, f=None, g=5)
    )
    assert (change.rows_replaced, change.after.rows) == (1, 7)
    assert collect_sorted_rows(change.replaced("key")) == collect_sorted_rows(
        dated(b=2)
    )


def test_upsert_failure_before_commit_leaves_table_unchanged(table, dated):
    table.replace(dated(a=1, b=1), dated_by="day")
    with inject_write_failure(Table, "_commit", "oddities"), pytest.raises(OSError):
        table.upsert(dated(a=2), ["key"])
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(dated(a=1, b=1))


def test_watermark_and_date_range_reads_use_month_partitions(table, dated):
    table.replace(dated(a=1, b=2, c=3, d=None))
    change = table.upsert(dated(c=1), ["key"], dated_by="day")
    assert collect_sorted_rows(change.replaced("key")) == collect_sorted_rows(
        dated(c=3)
    )
    assert table.greatest("day") == date(2025, 2, 9)
    february_df = table.read_months(date(2025, 2, 20), date(2025, 3, 1))
    assert collect_sorted_rows(february_df) == collect_sorted_rows(
        dated(b=2)
    ) and "PartitionFilters: [isnotnull(_month" in get_physical_plan(february_df)


def test_writer_expires_only_its_own_versions(spark, table, dated):
    initial_df = table.replace(dated(a=1, b=2), dated_by="day").read()
    writer = Table(spark, table.folder, kept_versions=2)
    for key in "cdefg":
        previous_df = writer.read()
        change = writer.upsert(dated(**{key: 2}), ["key"])
        assert len(change.after.paths) == 3
    assert [
        path.stem[-1] for path in sorted(Path(table.folder, "versions").glob("*.json"))
    ] == ["1", "5", "6"]
    assert len(list(Path(table.folder, "data").iterdir())) == 5
    assert (initial_df.count(), previous_df.count(), table.read().count()) == (2, 6, 7)

    expired = table.expired_paths(kept_versions=2)
    assert [Path(path).name for path in expired] == [
        "000000000001.json",
        "_month=2025-02-01",
    ]


def test_refresh_loads_only_rows_strictly_after_watermark(spark, table):
    def make_orders_df(*rows):
        return create_small_df(spark, rows, "key string, updated_at date")

    spec = IncrementalSpec(["key"])
    days = [date(2025, 1, day) for day in (1, 2, 3)]
    spec.refresh(table, make_orders_df(("a", days[1]), ("b", None)))
    source_df = make_orders_df(
        ("a", days[2]), ("b", days[0]), ("same day", days[1]), ("untimed", None)
    )
    assert collect_sorted_rows(spec.refresh(table, source_df).read()) == [
        ("a", days[2]),
        ("b", None),
    ]
    assert spec.refresh(table, source_df).rows_written == 0


def test_registered_layer_views_can_be_queried_with_sql(spark, store, table, frame):
    table.replace(frame(("a", 1), ("b", 2)))
    store.register_views("layer")
    assert (
        spark.sql("SELECT sum(value) FROM layer_a_name_with_oddities").first()[0] == 3
    )


def test_output_and_scratch_folders_default_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert TableStore(spark).folder.startswith(checkpoint_dir) and new_scratch_folder(
        spark
    ) != new_scratch_folder(spark)
    with scratch_folder(spark) as scratch_dir:
        assert (
            scratch_dir.startswith(checkpoint_dir)
            and materialise(spark.range(3), scratch_dir).count() == 3
        )
    assert not Path(scratch_dir).exists() and Path(checkpoint_dir).exists()


@pytest.mark.parametrize("file_format", ["json", "orc"])
def test_exports_support_json_and_orc(spark, awkward_dir, tmp_path, file_format):
    original_df = Exports(spark, awkward_dir).read("procure_orders")
    original_df.write.format(file_format).option(
        "timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    ).save(f"{tmp_path}/procure_orders.{file_format}")
    reloaded_df = (
        Exports(spark, str(tmp_path))
        .before(datetime(2030, 1, 1))
        .read("procure_orders")
    )
    assert (
        reloaded_df.exceptAll(original_df).isEmpty()
        and reloaded_df.count() == original_df.count()
    )


def test_csv_round_trip_preserves_values(spark, tmp_path):
    texts = [
        None,
        "",
        " padded ",
        'a "quote", b',
        "two\nlines",
        "cr\rand\r\nlf",
        "#first",
        "back\\",
        "🍲",
        '""',
    ]
    df = create_small_df(
        spark, [(text, n) for n, text in enumerate(texts)], "text string, n int"
    )
    assert collect_sorted_rows(
        export_csv(df.coalesce(1), f"{tmp_path}/out")
    ) == collect_sorted_rows(df)
    (file,) = tmp_path.glob("out/*.csv")
    assert file.read_text("utf-8").startswith('text,n\n,0\n"",1\n')
