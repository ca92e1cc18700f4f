"""Shared file system utilities and scratch storage for intermediate results."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    # Keep row groups small: each is read by a single task, and JSON decompresses to 10x its stored size.
    "parquet.block.size": 16 << 20,
    # Every file tries dictionary encoding per column. A small limit makes IDs and JSON fall back early.
    "parquet.dictionary.page.size": 64 << 10,
}


class SharedPath:
    """A file or directory on any file system accessible through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def matching_names(self) -> list[str]:
        """Return the sorted names of the files and directories matching this glob pattern."""
        return [
            status.getPath().getName()
            for status in self._files.globStatus(self._path) or ()
        ]

    def read_last_match(self) -> str | None:
        """Read the last file, by name, matching this glob pattern. Return None if nothing matches."""
        matches = self._files.globStatus(self._path)
        if not matches:
            return None
        stream = self._files.open(matches[len(matches) - 1].getPath())
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, text: str) -> None:
        """Atomically create the file with ``text``. Raise FileExistsError if it already exists."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(self._path.toString())

    def delete(self) -> None:
        """Recursively delete the path. Use only for paths created by the current run."""
        self._files.delete(self._path, True)

    def delete_on_exit(self) -> None:
        """Delete the path when the application exits. Use only for paths created by the current run."""
        self._files.deleteOnExit(self._path)


def new_scratch_folder(spark: SparkSession) -> str:
    """An unused folder name under ``spark.checkpoint.dir``, which outlives any executor."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir and sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return f"{(checkpoint_dir or _local_temp_folder()).rstrip('/')}/tallyhouse-{uuid.uuid4().hex}"


@cache
def _local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="tallyhouse-")


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a new scratch directory path and delete the directory when the ``with`` block exits."""
    scratch_dir = new_scratch_folder(spark)
    try:
        yield scratch_dir
    finally:
        SharedPath(spark, scratch_dir).delete()


def parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer with the Parquet options used for all tables and intermediate results."""
    return df.write.options(**_PARQUET_OPTIONS)


def materialise(df: DataFrame, scratch_dir: str | None = None) -> DataFrame:
    """Write ``df`` to Parquet and read it back to truncate its lineage and give Spark size statistics.

    If ``scratch_dir`` is omitted, the files are deleted when the application exits.
    """
    spark = df.sparkSession
    path = (
        f"{scratch_dir}/{uuid.uuid4().hex}"
        if scratch_dir
        else new_scratch_folder(spark)
    )
    parquet_writer(df).parquet(path)
    if not scratch_dir:
        SharedPath(spark, path).delete_on_exit()
    return spark.read.schema(df.schema).parquet(path)
