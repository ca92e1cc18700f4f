"""Read the data that operational systems export to the landing folder."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.functions.expressions import identifier, literal, named
from tallyhouse.functions.parsing import serialise_value
from tallyhouse.operators.ranking import latest_per_key, filter_latest_per_key
from tallyhouse.sources.fetches import get_latest_fetches
from tallyhouse.sources.folders import SharedPath
from tallyhouse.sources.schemas import FETCH_LOGS, SCHEMAS, VERSIONED_BY

FILE_FORMATS = ("parquet", "orc", "json")


@dataclass(frozen=True)
class Exports:
    """Reader for the exports in ``folder``, each a file or folder named ``<export>.<format>``.

    Fetch logs can be filtered to a ``fetched_at`` range; other exports are snapshots and are
    always read in full.
    """

    spark: SparkSession
    folder: str
    fetched_from: datetime | None = None
    fetched_before: datetime | None = None
    orders_updated_after: date | None = None
    all_columns: bool = False

    def __post_init__(self) -> None:
        # Duplicate keys are valid JSON, and the last value is used. This can only be enabled at session level.
        self.spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")

    def before(self, end_time: datetime | None) -> Exports:
        """Return a copy limited to fetches before ``end_time``. None removes the upper bound."""
        return replace(self, fetched_before=end_time)

    def since(self, start_time: datetime | None) -> Exports:
        """Return a copy further limited to fetches at or after ``start_time``. None keeps the existing bound."""
        return replace(
            self,
            fetched_from=max(
                filter(None, (start_time, self.fetched_from)), default=None
            ),
        )

    def changed_after(self, watermark: date | None) -> Exports:
        """Return a copy in which only orders last updated after ``watermark`` count as current."""
        return replace(self, orders_updated_after=watermark)

    def with_all_columns(self) -> Exports:
        """Return a copy that also reads columns missing from the declared schemas, as strings."""
        return replace(self, all_columns=True)

    def has(self, name: str) -> bool:
        """Return whether the named export exists."""
        return any(self._exists(name, file_format) for file_format in FILE_FORMATS)

    def read(self, name: str, where: str | None = None) -> DataFrame:
        """Read an export. Fetch logs can be filtered with the SQL predicate ``where``."""
        df = self._load(name, SCHEMAS[name])
        df = self._narrowed(
            name, self._with_undeclared(name, df) if self.all_columns else df
        )
        if where or (self.fetched_from and name in FETCH_LOGS):
            return df.filter(_to_pushdown_predicate(df, where or "true"))
        return df

    def current(self, name: str, *, whole_rows: bool = False) -> DataFrame:
        """Read an export, deduplicating versioned exports to the latest fetched row per ID.

        Set ``whole_rows`` when reading all columns: an extra pass over the IDs avoids shuffling the other columns.
        """
        df = self.read(name)
        if name not in VERSIONED_BY:
            return df
        if self.orders_updated_after and "updated_at" in df.columns:
            is_updated = f"updated_at > CAST({literal(self.orders_updated_after)} AS TIMESTAMP_NTZ)"
            return filter_latest_per_key(
                df, [VERSIONED_BY[name]], _to_pushdown_predicate(df, is_updated)
            )
        return (
            get_latest_fetches(df, VERSIONED_BY[name])
            if whole_rows
            else latest_per_key(df, [VERSIONED_BY[name]])
        )

    def stream(self, name: str, files_per_batch: int) -> DataFrame:
        """Read an export as a streaming file source."""
        file_format = self._format_of(name)
        # By default, Spark ignores files more than a week older than the newest file it has seen.
        reader = self.spark.readStream.options(
            mode="FAILFAST", maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
        )
        # A plain streaming path must be a folder, whereas a glob pattern can also match a single file.
        pattern = f"{self.folder}/{{{name}.{file_format}}}"
        return self._narrowed(name, reader.load(pattern, file_format, SCHEMAS[name]))

    def _load(self, name: str, schema: StructType | str | None) -> DataFrame:
        file_format = self._format_of(name)
        path = f"{self.folder}/{name}.{file_format}"
        return self.spark.read.load(
            path, file_format, schema, mode="FAILFAST", mergeSchema=True
        )

    def _with_undeclared(self, name: str, df: DataFrame) -> DataFrame:
        inferred_schema = self._load(name, None).schema if df.inputFiles() else ()
        extra = [
            field for field in inferred_schema if field.name.lower() not in df.columns
        ]
        if not extra:
            return df
        casts = {
            field.name: serialise_value(
                identifier(field.name), field.dataType.simpleString()
            )
            for field in extra
        }
        return self._load(name, StructType([*df.schema, *extra])).select(
            *df.columns, *named(**casts)
        )

    def _exists(self, name: str, file_format: str) -> bool:
        return SharedPath(self.spark, f"{self.folder}/{name}.{file_format}").exists()

    def _format_of(self, name: str) -> str:
        for file_format in FILE_FORMATS:
            if self._exists(name, file_format):
                return file_format
        raise FileNotFoundError(f"{self.folder} holds no export named {name}")

    def _narrowed(self, name: str, df: DataFrame) -> DataFrame:
        if name in FETCH_LOGS and self.fetched_from:
            df = df.filter(f"fetched_at >= {literal(self.fetched_from)}")
        if name in FETCH_LOGS and self.fetched_before:
            df = df.filter(f"fetched_at < {literal(self.fetched_before)}")
        return df


def _to_pushdown_predicate(fetch_log: DataFrame, condition: str) -> str:
    """Add a ``load_seq`` lower bound to a timestamp predicate so scans can skip older fetches.

    Spark can prune Parquet row groups on ``load_seq`` but not on TIMESTAMP_NTZ columns. A scan of just these
    columns finds the lowest ``load_seq`` that matches the condition.
    """
    (min_load_seq,) = fetch_log.filter(condition).selectExpr("min(load_seq)").first()
    return (
        f"({condition}) AND (load_seq >= {literal(min_load_seq)} OR load_seq IS NULL)"
    )
