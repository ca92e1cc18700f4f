"""Ingest document collections, whose schemas are inferred and may drift between runs."""

from collections.abc import Collection, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from tallyhouse.functions.dates import is_on_or_after
from tallyhouse.functions.expressions import case_condition, named, map_lookup
from tallyhouse.functions.json_text import get_field
from tallyhouse.functions.parsing import BOOLEAN, TEXT, parse_time
from tallyhouse.landing.loads import (
    IfExists,
    IncrementalRun,
    Load,
    Loads,
    failed_loads,
    load_full_table,
    run_loads,
    upsert_newer,
)
from tallyhouse.operators.evolution import NUMBER_TYPES, find_common_type
from tallyhouse.operators.profiling import profile_columns
from tallyhouse.operators.projection import Field, get_stored_fields, stored_text_expr
from tallyhouse.sources.documents import (
    ADDED_COLUMNS,
    ID_FIELD,
    StagedDocuments,
    read_documents,
)
from tallyhouse.sources.exports import Exports
from tallyhouse.sources.folders import scratch_folder
from tallyhouse.sources.records import get_table_fields, plan_fields
from tallyhouse.sources.registry import RAW, collection_table
from tallyhouse.sources.tables import TableChange, TableStore, Table
from tallyhouse.steps import try_run_steps

UPDATED_KEY = "updatedAt"


def load_collections(
    exports: Exports,
    store: TableStore,
    collections: Collection[str],
    if_exists: IfExists = "overwrite",
) -> Loads:
    """Load the latest version of every document, inferring column types per collection."""
    with scratch_folder(store.spark) as scratch_dir:
        staged = StagedDocuments(read_documents(exports, collections), scratch_dir)

        def load_collection(collection: str) -> Load:
            table_name = collection_table(collection)
            inferred_types = staged.types(collection)
            stored_fields = (
                get_table_fields(store.table(RAW, table_name))
                if if_exists == "append"
                else []
            )
            fields = plan_fields(
                _widen_field_types(stored_fields or [ID_FIELD], inferred_types),
                inferred_types,
            )
            df = staged.table(collection, fields)
            return load_full_table(
                store, table_name, df, if_exists, dated_by=_updated_at(df)
            )

        return run_loads(
            store.spark,
            {collection_table(c): partial(load_collection, c) for c in collections},
        )


def seed_collections(run: IncrementalRun, collections: Collection[str]) -> Loads:
    """Backfill historical documents for the ``collections`` that have no raw table yet."""
    missing = [
        c for c in collections if not run.store.table(RAW, collection_table(c)).exists()
    ]
    return load_collections(run.history, run.store, missing) if missing else {}


def update_collections(run: IncrementalRun, collections: Collection[str]) -> Loads:
    """Upsert the documents updated since each collection's watermark. New columns are added as strings.

    The log is read and parsed once for all collections, each filtered by its own watermark.
    """
    spark = run.store.spark
    tables = {c: run.store.table(RAW, collection_table(c)) for c in collections}
    failures = {
        name: load
        for name, load in seed_collections(run, collections).items()
        if load.error
    }

    def get_start_time(table: Table) -> datetime | None:
        return run.fetch_from(table, _updated_at(table.read()))

    ready_tables = {
        c: table for c, table in tables.items() if collection_table(c) not in failures
    }
    start_times, errors = try_run_steps(
        spark, {c: partial(get_start_time, table) for c, table in ready_tables.items()}
    )
    failures |= failed_loads(
        {collection_table(c): error for c, error in errors.items()}
    )

    updated_at = parse_time(get_field("record", UPDATED_KEY))
    is_recent = case_condition(
        "collection_name",
        {c: is_on_or_after(updated_at, ts) for c, ts in start_times.items()},
    )
    with scratch_folder(spark) as scratch_dir:
        staged = StagedDocuments(
            read_documents(run.news, start_times).filter(is_recent), scratch_dir
        )

        def upsert_collection(collection: str) -> Load:
            table = tables[collection]
            inferred = staged.types(collection)
            fields = plan_fields(
                _widen_field_types(get_table_fields(table), inferred),
                dict.fromkeys(inferred, TEXT),
            )
            df = staged.table(collection, fields)
            change = upsert_newer(
                table, df, ID_FIELD.column, _updated_at(df), run.cutover
            )
            return Load(collection_table(collection), change, start_times[collection])

        return failures | run_loads(
            spark,
            {collection_table(c): partial(upsert_collection, c) for c in start_times},
        )


def summarise_schema_changes(collection: str, change: TableChange) -> DataFrame:
    """Report each column's type change and number of populated values after an upsert."""
    stored_fields = (
        get_stored_fields(change.before.schema) if change.rows_before else []
    )
    types_before = {field.key: _type_category(field) for field in stored_fields}
    types_after = {
        field.key: _type_category(field)
        for field in get_stored_fields(change.after.schema)
    }
    old_type, new_type = (
        map_lookup("column_name", types) for types in (types_before, types_after)
    )
    change_expr = f"CASE WHEN {old_type} IS NULL THEN 'added' WHEN {old_type} = {new_type} THEN 'kept' ELSE 'widened' END"
    profile = profile_columns(collection, change.read(), skip=ADDED_COLUMNS).filter(
        "row_count > 0"
    )
    return profile.select(
        *named(collection_name="table_name"),
        "column_name",
        *named(stored_type=old_type, change=change_expr, final_type=new_type),
        "filled_count",
    )


def _updated_at(documents: DataFrame) -> str:
    return parse_time(stored_text_expr(documents.schema, UPDATED_KEY))


def _type_category(field: Field) -> str:
    if field.type in NUMBER_TYPES:
        return "number"
    return "boolean" if field.type == BOOLEAN else "text"


def _widen_field_types(
    fields: list[Field], inferred_types: Mapping[str, str | None]
) -> list[Field]:
    """Widen each field to a type compatible with both its current and inferred types."""
    return [
        f._replace(type=find_common_type(f.type, inferred_types.get(f.key) or f.type))
        for f in fields
    ]
