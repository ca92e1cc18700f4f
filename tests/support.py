"""Test helpers for comparing Spark results with DuckDB and writing small exports."""

import io
import itertools
import json
import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager, redirect_stdout
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources.schemas import SCHEMAS

# JSON string columns, compared by their parsed content.
JSON_COLUMNS = {
    "customer_json",
    "metadata_json",
    "products_json",
    "phone_numbers_json",
    "order_products",
    "discounts",
}

DUCKDB_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def run_sql(query: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    """Run ``query`` in DuckDB against views of the exports in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        if path.stem in SCHEMAS:
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
    return connection.sql(query)


def assert_matches_sql(result_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that ``result_df`` has the same schema and rows as ``query``, ignoring row order."""
    expected = run_sql(query, data_dir)
    types = [str(dtype).lower() for dtype in expected.types]
    assert result_df.dtypes == [
        (name, DUCKDB_TYPES.get(dtype, dtype))
        for name, dtype in zip(expected.columns, types)
    ]
    assert_same_rows(result_df.collect(), expected.fetchall(), result_df.columns)


def assert_same_rows(
    actual: Iterable[tuple], expected: Iterable[tuple], columns: list[str]
) -> None:
    actual, expected = (
        sorted(
            (tuple(map(_normalize_value, columns, row)) for row in rows), key=_sort_key
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        mismatches = {
            name: (a, b)
            for name, a, b in zip(columns, actual_row, expected_row)
            if not _values_equal(a, b)
        }
        assert not mismatches, f"{mismatches} in the row {actual_row}"
    assert len(actual) == len(expected)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark configuration values, restoring them on exit."""
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def inject_write_failure(
    table_class: type, method: str, table_name: str, *, after: int = 0
) -> AbstractContextManager:
    """Temporarily patch ``method`` so that writes to ``table_name`` fail once ``after`` writes have succeeded."""
    original = getattr(table_class, method)
    call_counter = itertools.count()

    def write_or_fail(table, *args, **kwargs):
        if table.folder.endswith(table_name) and next(call_counter) >= after:
            raise OSError("stopped by the test")
        return original(table, *args, **kwargs)

    return patch.object(table_class, method, write_or_fail)


def write_export(path: Path, name: str, rows: Iterable[Mapping]) -> None:
    """Write ``rows`` to the Parquet file ``path`` using the named export's schema; missing columns are null."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    rows = list(rows)
    assert {column for row in rows for column in row} <= set(schema.names)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_exports(data_dir: Path, **exports: Iterable[Mapping]) -> str:
    """Write every export to ``data_dir`` and return its path; unspecified exports are written empty."""
    for name in SCHEMAS:
        write_export(data_dir / f"{name}.parquet", name, exports.get(name, ()))
    return str(data_dir)


def _normalize_value(column: str, value: object) -> object:
    if column in JSON_COLUMNS and value and value[0] in "[{":
        without_nulls = json.loads(
            value,
            parse_int=float,
            object_hook=lambda members: {
                k: v for k, v in members.items() if v is not None
            },
        )
        return json.dumps(without_nulls, sort_keys=True)
    return value


def _sort_key(row: tuple) -> list[str]:
    return [repr(value) for value in row if not isinstance(value, float)]


def _values_equal(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-11, abs_tol=1e-11)
    return a == b
