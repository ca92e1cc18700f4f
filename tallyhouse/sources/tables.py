"""Versioned Parquet tables that support overwrites and upserts with concurrent readers.

A table with a time expression is partitioned by month. A write never modifies existing files: it adds
partitions in a new folder, then commits a small version file that lists the table's current partitions. Until
the commit, readers see the previous version, so a job that fails midway leaves the table unchanged.

An upsert scans the stored keys once, and rewrites only the affected months. A table supports only one writer
at a time.
"""

from __future__ import annotations

import json
import re
import uuid
from collections import deque
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import DateType, StringType, StructField, StructType

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.expressions import literal, named, unique_column_name
from tallyhouse.operators.evolution import (
    has_type_changes,
    conform_to_schema,
    merge_schemas,
)
from tallyhouse.operators.joins import is_large, join_on
from tallyhouse.sources.folders import SharedPath, new_scratch_folder, parquet_writer

# The two partition levels under a table's data folder, and Spark's partition name for a null month.
PARTITION_COLUMNS = WRITE, MONTH = "_write", "_month"
_NO_MONTH = "__HIVE_DEFAULT_PARTITION__"

# A long-running writer, such as a stream, retains this many of its own versions and expires the older ones.
KEPT_VERSIONS = 100

# Never broadcast the keys of a larger batch. Spark estimates from compressed size, a fraction of in-memory size.
MAX_BROADCAST_ROWS = 500_000

# Takes a batch and the matching stored rows, and returns the rows to write. Their keys must come from the batch.
ConflictResolver = Callable[[DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True)
class TableVersion:
    """Metadata for one snapshot of a table.

    ``dated_by`` is the SQL time expression used for monthly partitioning, if any. ``progress`` is
    a writer-defined marker, such as a batch ID, committed atomically with the rows.
    """

    number: int
    schema: StructType
    paths: Sequence[str]
    rows: int
    dated_by: str | None = None
    progress: int | None = None


class Table:
    """A versioned Parquet table in one folder."""

    def __init__(
        self, spark: SparkSession, folder: str, kept_versions: int = KEPT_VERSIONS
    ):
        self.spark = spark
        self.folder = folder
        self._kept_versions = kept_versions
        self._own_versions: deque[TableVersion] = deque()
        self._own_paths: set[str] = set()

    def version(self) -> TableVersion | None:
        """Return the current version, or None if the table was never written."""
        text = SharedPath(
            self.spark, f"{self.folder}/versions/*.json"
        ).read_last_match()
        return None if text is None else _parse_version(text)

    def exists(self) -> bool:
        """Return whether the table has a committed version, even an empty one."""
        return self.version() is not None

    def read(self) -> DataFrame:
        """Read the current version. Later writes do not affect the returned DataFrame."""
        version = self._current()
        return self.scan(version.schema, version.paths)

    def read_months(self, start_date: date, end_date: date) -> DataFrame:
        """Read the months that overlap a date range, pruning other partitions. May include rows outside the range."""
        version = self._current()
        month_filter = f"{MONTH} BETWEEN {literal(start_date.replace(day=1))} AND {literal(end_date)}"
        df = self._partitions(version.schema, version.paths)
        return (df.filter(month_filter) if version.dated_by else df).drop(
            *PARTITION_COLUMNS
        )

    def greatest(self, time: str) -> date | None:
        """Return the maximum of a time expression, scanning only the latest month if the table is partitioned by it."""
        version = self._current()
        latest_month = sorted(
            {_get_partition_month(path) for path in version.paths} - {_NO_MONTH}
        )[-1:]
        paths = (
            _filter_paths_by_month(version.paths, latest_month)
            if version.dated_by == time
            else version.paths
        )
        return self.scan(version.schema, paths).agg(F.max(expr(time))).first()[0]

    def scan(self, schema: StructType, paths: Iterable[str]) -> DataFrame:
        """Read the given partitions. Columns added after a partition was written are null."""
        return self._partitions(schema, paths).drop(*PARTITION_COLUMNS)

    def replace(
        self,
        rows: DataFrame,
        *,
        dated_by: str | None = None,
        progress: int | None = None,
        rebalance: bool = True,
    ) -> TableChange:
        """Overwrite the table with ``rows``.

        Without ``rebalance`` the rows are not shuffled by month, and each task writes a file for every month it holds.
        """
        return self._commit(
            self._replacement(self.version(), rows, dated_by, progress, rebalance)
        )

    def append(self, rows: DataFrame, *, dated_by: str | None = None) -> TableChange:
        """Append ``rows``, creating the table or evolving its schema as needed."""
        return self._commit(self._merge(rows, None, dated_by, None))

    def upsert(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        *,
        dated_by: str | None = None,
        resolve: ConflictResolver | None = None,
        group_key: str | None = None,
        progress: int | None = None,
        before_commit: Callable[[TableChange], object] = lambda change: None,
    ) -> TableChange:
        """Upsert ``rows`` by ``keys``, which must be unique in both the batch and the table.

        ``resolve`` reconciles the batch with the stored rows that match on ``keys`` or, if the keys belong to
        larger groups, on ``group_key``. ``before_commit`` is called with the change before it is visible to readers.
        """
        change = self._merge(
            rows, _MergeCondition(keys, resolve, group_key), dated_by, progress
        )
        before_commit(change)
        return self._commit(change)

    def replace_keys(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        *,
        dated_by: str | None = None,
        nulls_match: bool = False,
    ) -> TableChange:
        """Delete all stored rows whose key occurs in ``rows``, then insert all of ``rows``.

        Unlike in an upsert, duplicate keys are allowed on either side.
        """
        condition = _MergeCondition(keys, keys_repeat=True, nulls_match=nulls_match)
        return self._commit(self._merge(rows, condition, dated_by, None))

    def clear(self) -> None:
        """Truncate the table by committing an empty version."""
        if old := self.version():
            self._commit(
                TableChange(
                    self,
                    old,
                    TableVersion(old.number + 1, old.schema, [], 0, old.dated_by),
                )
            )

    def expired_paths(self, kept_versions: int = 1) -> list[str]:
        """Return the files and folders not referenced by the latest ``kept_versions`` versions.

        The caller can safely delete them while no job is writing the table or still reading an earlier version.
        """
        versions = [
            f"versions/{name}"
            for name in self._path("versions/*.json").matching_names()
        ]
        retained = [
            _parse_version(self._path(file).read_last_match())
            for file in versions[-kept_versions:]
        ]
        used = {path for version in retained for path in version.paths}
        unused = []
        for write_dir in self._path("data/*").matching_names():
            month_paths = self._months_written(write_dir)
            unused += (
                sorted(set(month_paths) - used)
                if used.intersection(month_paths)
                else [write_dir]
            )
        return [
            f"{self.folder}/{path}"
            for path in (
                *versions[:-kept_versions],
                *(f"data/{path}" for path in unused),
            )
        ]

    def _replacement(
        self,
        old: TableVersion | None,
        rows: DataFrame,
        dated_by: str | None,
        progress: int | None,
        rebalance: bool = True,
    ) -> TableChange:
        batch = self._write(rows, dated_by, rebalance)
        return TableChange(
            self,
            old,
            TableVersion(
                old.number + 1 if old else 1, rows.schema, *batch, dated_by, progress
            ),
            *batch,
        )

    def _merge(
        self,
        rows: DataFrame,
        condition: _MergeCondition | None,
        dated_by: str | None,
        progress: int | None,
    ) -> TableChange:
        old = self.version()
        if old is None:
            return self._replacement(old, rows, dated_by, progress)

        schema = merge_schemas(old.schema, rows.schema)
        dated_by = dated_by or old.dated_by
        # A batch that needs conflict resolution is staged unpartitioned, and partitioned once resolved.
        batch = self._write(
            conform_to_schema(rows, schema),
            None if condition and condition.resolve else dated_by,
        )
        stored = _WriteResult(old.paths, old.rows)
        stale_paths = []
        needs_full_rewrite = (
            has_type_changes(old.schema, schema) or dated_by != old.dated_by
        )
        if batch.rows and needs_full_rewrite:
            stored = self._write(
                conform_to_schema(self.scan(old.schema, old.paths), schema), dated_by
            )
        if batch.rows and condition:
            stored, batch, stale_paths = self._make_way(
                stored, batch, condition, schema, dated_by
            )
        if not batch.rows:
            return TableChange(self, old, old)
        paths = [*stored.paths, *batch.paths]
        row_count = stored.rows + batch.rows
        new = TableVersion(old.number + 1, schema, paths, row_count, dated_by, progress)
        return TableChange(
            self, old, new, *batch, old.paths if needs_full_rewrite else stale_paths
        )

    def _make_way(
        self,
        stored: _WriteResult,
        batch: _WriteResult,
        condition: _MergeCondition,
        schema: StructType,
        dated_by: str | None,
    ) -> tuple[_WriteResult, _WriteResult, list[str]]:
        """Rewrite affected months without the replaced rows; return retained rows, resolved batch and stale paths."""
        incoming_df = self._for_joining(schema, batch)
        group_condition = condition.of_groups()
        row_counts, matched_months = group_condition.look_up(
            self._partitions(schema, stored.paths), incoming_df
        )
        if condition.resolve:
            candidates_df = self._partitions(
                schema, _filter_paths_by_month(stored.paths, matched_months)
            )
            incoming_count = batch.rows
            conflicts_df = group_condition.join(
                candidates_df.drop(*PARTITION_COLUMNS), incoming_df, "left_semi"
            )
            batch = self._write(
                conform_to_schema(condition.resolve(incoming_df, conflicts_df), schema),
                dated_by,
            )
            if 0 < batch.rows < incoming_count and matched_months.difference(
                map(_get_partition_month, batch.paths)
            ):
                # Reloading a wide window matches many months but changes few, so match again on the resolved batch.
                _, matched_months = condition.look_up(
                    candidates_df, self._for_joining(schema, batch)
                )
        # Rewrite insert-only months too, so that no month becomes fragmented across many folders.
        affected_months = matched_months.union(map(_get_partition_month, batch.paths))
        stale_paths = _filter_paths_by_month(stored.paths, affected_months)
        unchanged_months = row_counts.keys() - affected_months
        if not (batch.rows and stale_paths):
            return stored, batch, []
        stale_df = self.scan(schema, stale_paths)
        retained_df = condition.join(
            stale_df, self._for_joining(schema, batch), "left_anti"
        )
        rewritten = self._write(
            conform_to_schema(retained_df, schema),
            dated_by,
            rebalance=not is_large(stale_df),
        )
        paths = [
            *_filter_paths_by_month(stored.paths, unchanged_months),
            *rewritten.paths,
        ]
        return (
            _WriteResult(
                paths, sum(map(row_counts.get, unchanged_months)) + rewritten.rows
            ),
            batch,
            stale_paths,
        )

    def _for_joining(self, schema: StructType, batch: _WriteResult) -> DataFrame:
        df = self.scan(schema, batch.paths)
        return df.hint("merge") if batch.rows > MAX_BROADCAST_ROWS else df

    def _current(self) -> TableVersion:
        version = self.version()
        if version is None:
            raise FileNotFoundError(f"No table has been written to {self.folder}")
        return version

    def _path(self, relative_path: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.folder}/{relative_path}")

    def _partitions(self, schema: StructType, paths: Iterable[str]) -> DataFrame:
        folders = [f"{self.folder}/data/{path}" for path in paths]
        schema = StructType(
            [*schema, StructField(WRITE, StringType()), StructField(MONTH, DateType())]
        )
        options = {"basePath": f"{self.folder}/data"} if folders else {}
        return self.spark.read.schema(schema).options(**options).parquet(*folders)

    def _months_written(self, write_dir: str) -> list[str]:
        return [
            f"{write_dir}/{name}"
            for name in self._path(f"data/{write_dir}/{MONTH}=*").matching_names()
        ]

    def _write(
        self, rows: DataFrame, dated_by: str | None, rebalance: bool = True
    ) -> _WriteResult:
        write_dir = f"{WRITE}={uuid.uuid4().hex}"
        observation = Observation()
        folder, (count_expr,) = f"{self.folder}/data/{write_dir}", named(
            rows="count(1)"
        )
        if dated_by:
            with_month_df = rows.withColumn(MONTH, expr(month_start(dated_by)))
            # Rebalancing produces well-sized files for each month, however many tasks it takes to write them.
            output_df = (
                with_month_df.hint("rebalance", MONTH) if rebalance else with_month_df
            )
            parquet_writer(output_df.observe(observation, count_expr)).partitionBy(
                MONTH
            ).parquet(folder)
        else:
            parquet_writer(rows.observe(observation, count_expr)).parquet(
                f"{folder}/{MONTH}={_NO_MONTH}"
            )
        paths = self._months_written(write_dir)
        self._own_paths.update(paths)
        if not paths:
            self._path(f"data/{write_dir}").delete()
        return _WriteResult(paths, observation.get["rows"])

    def _commit(self, change: TableChange) -> TableChange:
        new = change.after
        if new is not change.before:
            self._version_file(new).create(
                json.dumps({**vars(new), "schema": new.schema.jsonValue()})
            )
            self._own_versions.append(new)
        self._expire()
        return change

    def _version_file(self, version: TableVersion) -> SharedPath:
        return self._path(f"versions/{version.number:012}.json")

    def _expire(self) -> None:
        """Delete this instance's expired versions, and any data it wrote that its retained versions do not use."""
        while len(self._own_versions) > self._kept_versions:
            self._version_file(self._own_versions.popleft()).delete()
        used = {path for version in self._own_versions for path in version.paths}
        used_dirs = {_get_write_dir(path) for path in used}
        for path in {
            path if _get_write_dir(path) in used_dirs else _get_write_dir(path)
            for path in self._own_paths - used
        }:
            self._path(f"data/{path}").delete()
        self._own_paths &= used


class _MergeCondition(NamedTuple):
    """Join keys and options for matching a batch to the stored rows that it replaces."""

    keys: Sequence[str]
    resolve: ConflictResolver | None = None
    group_key: str | None = None
    keys_repeat: bool = False
    nulls_match: bool = False

    def of_groups(self) -> _MergeCondition:
        """Return the condition that selects the stored rows passed to ``resolve``, using ``group_key`` if set."""
        return (
            _MergeCondition([self.group_key], keys_repeat=True)
            if self.group_key
            else self
        )

    def join(
        self, stored: DataFrame, batch: DataFrame, how: str, **added: str
    ) -> DataFrame:
        keys_df = batch.select(*self.keys, *named(**added))
        if not self.keys_repeat:
            return stored.join(keys_df, [*self.keys], how)
        # AQE splits skewed join keys, provided that both sides come from a plain shuffle.
        return join_on(
            stored,
            keys_df.distinct().hint("rebalance"),
            self.keys,
            how,
            nulls_match=self.nulls_match,
        )

    def look_up(
        self, stored: DataFrame, batch: DataFrame
    ) -> tuple[dict[str, int], set[str]]:
        """Return the row count per stored month and the months that match a batch key, reading only key columns."""
        match_column = unique_column_name("found", stored)
        months = self.join(stored, batch, "left", **{match_column: "true"}).groupBy(
            MONTH
        )
        name_expr = f"coalesce(string({MONTH}), '{_NO_MONTH}')"
        months = months.agg(
            *named(name=name_expr, rows="count(*)", hits=f"count({match_column})")
        )
        months = months.drop(MONTH).collect()
        return {month.name: month.rows for month in months}, {
            month.name for month in months if month.hits
        }


class _WriteResult(NamedTuple):
    paths: Sequence[str]
    rows: int


def _parse_version(version_text: str) -> TableVersion:
    metadata = json.loads(version_text)
    return TableVersion(
        **{**metadata, "schema": StructType.fromJson(metadata["schema"])}
    )


def _get_write_dir(path: str) -> str:
    return path.partition("/")[0]


def _get_partition_month(path: str) -> str:
    return path.rpartition("=")[2]


def _filter_paths_by_month(paths: Iterable[str], months: Collection[str]) -> list[str]:
    return [path for path in paths if _get_partition_month(path) in months]


@dataclass(frozen=True)
class TableChange:
    """The changes that a single write made to a table."""

    table: Table
    before: TableVersion | None
    after: TableVersion
    batch_paths: Sequence[str] = ()
    rows_written: int = 0
    stale_paths: Sequence[str] = ()

    @property
    def rows_before(self) -> int:
        return self.before.rows if self.before else 0

    @property
    def rows_replaced(self) -> int:
        return self.rows_before + self.rows_written - self.after.rows

    def read(self) -> DataFrame:
        """Read the table snapshot produced by this write."""
        return self.table.scan(self.after.schema, self.after.paths)

    def flagged(self, column: str) -> DataFrame:
        """Return the table with a boolean ``column`` that marks the rows this write inserted or updated."""
        written_df = self.written().withColumn(column, lit(True))
        return self._kept().withColumn(column, lit(False)).unionByName(written_df)

    def with_action(self, key: str) -> DataFrame:
        """Return the table with an ``action`` column of 'inserted', 'updated' or 'kept'."""
        joined_df = self.written().join(
            self._stale().selectExpr(key, "true AS _known"), key, "left"
        )
        written_df = joined_df.withColumn(
            "action", expr("IF(_known, 'updated', 'inserted')")
        ).drop("_known")
        return self._kept().withColumn("action", lit("kept")).unionByName(written_df)

    def written(self) -> DataFrame:
        """Return the rows that this write inserted or updated."""
        return self.table.scan(self.after.schema, self.batch_paths)

    def replaced(self, key: str) -> DataFrame:
        """Return the previously stored rows that this write replaced."""
        return self._stale().join(self.written(), key, "left_semi")

    def _stale(self) -> DataFrame:
        return conform_to_schema(
            self.table.scan((self.before or self.after).schema, self.stale_paths),
            self.after.schema,
        )

    def _kept(self) -> DataFrame:
        return self.table.scan(
            self.after.schema,
            [path for path in self.after.paths if path not in self.batch_paths],
        )


class TableStore:
    """The root folder of a deployment's tables, laid out as ``<layer>/<name>``.

    ``folder`` defaults to a new folder under ``spark.checkpoint.dir``.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/") if folder else new_scratch_folder(spark)
        self._tables: dict[str, Table] = {}

    def table(self, layer: str, name: str) -> Table:
        """Return the named table, which need not exist yet. Names are URL-encoded, so data-derived ones are safe."""
        folder = f"{self.folder}/{layer}/{quote(name, safe='')}"
        return self._tables.setdefault(folder, Table(self.spark, folder))

    def tables(self, layer: str) -> dict[str, Table]:
        """Return a layer's existing tables, keyed by name."""
        names = map(
            unquote, SharedPath(self.spark, f"{self.folder}/{layer}/*").matching_names()
        )
        return {
            name: table for name in names if (table := self.table(layer, name)).exists()
        }

    def register_views(self, layer: str) -> None:
        """Register a layer's current tables as temporary views named ``<layer>_<name>``."""
        for name, table in self.tables(layer).items():
            table.read().createOrReplaceTempView(re.sub(r"\W", "_", f"{layer}_{name}"))
