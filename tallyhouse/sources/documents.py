"""Read the document export log. A document is a valid JSON object with a string ``_id``."""

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame

from tallyhouse.functions.expressions import is_in
from tallyhouse.functions.json_text import get_field_if_type, parse_json
from tallyhouse.functions.parsing import TEXT
from tallyhouse.operators.projection import QUOTED_BOOLEANS, Field
from tallyhouse.operators.ranking import latest_per_key
from tallyhouse.operators.shaping import evaluate_once
from tallyhouse.sources import records
from tallyhouse.sources.exports import Exports
from tallyhouse.sources.folders import materialise
from tallyhouse.sources.schemas import FETCH_COLUMNS

ID_FIELD = Field("_id", "_id", is_id=True)

DOCUMENT_KEY = ("collection_name", "document_id")

# Metadata columns added to a loaded collection alongside its document fields.
ADDED_COLUMNS = (*FETCH_COLUMNS, QUOTED_BOOLEANS)


def read_documents(
    exports: Exports, collections: Collection[str] | None = None
) -> DataFrame:
    """Read every fetched document version, parsed into ``record``, optionally filtered to ``collections``."""
    fetch_log = exports.read("store_documents")
    if collections is not None:
        fetch_log = fetch_log.filter(is_in("collection_name", collections))
    parsed = evaluate_once(fetch_log, record=parse_json("doc")).drop("doc")
    with_ids = evaluate_once(
        parsed, document_id=get_field_if_type("record", "_id", TEXT)
    )
    return with_ids.filter("document_id IS NOT NULL")


def get_latest_documents(documents: DataFrame, fields: Iterable[Field]) -> DataFrame:
    """Return the latest version of each document, with the raw source columns for ``fields``.

    Fields are extracted before deduplication to avoid shuffling whole documents.
    """
    projected = documents.select(
        *DOCUMENT_KEY, "load_seq", *records.declared_columns(fields)
    )
    return latest_per_key(projected, DOCUMENT_KEY)


class StagedDocuments:
    """The latest documents from multiple collections, parsed once and materialised in ``folder``."""

    def __init__(self, documents: DataFrame, folder: str):
        # The window leaves each file sorted by collection, so reading one skips the others' Parquet pages.
        packed = latest_per_key(documents, DOCUMENT_KEY).select(
            "collection_name",
            *FETCH_COLUMNS,
            records.packed_values(),
            records.packed_value_types()
        )
        self._packed = materialise(packed, folder)
        self._types = records.discover(self._packed, "collection_name")

    @property
    def collections(self) -> list[str]:
        """Names of the non-empty collections."""
        return list(self._types)

    def types(self, collection: str) -> dict[str, str | None]:
        """Return the inferred type of each key in a collection, or None for keys with no values."""
        return self._types.get(collection, {})

    def table(
        self, collection: str, fields: Iterable[Field] | None = None
    ) -> DataFrame:
        """Return a collection with ``fields`` as its columns, defaulting to one column per document key."""
        if fields is None:
            fields = records.plan_fields([ID_FIELD], self.types(collection))
        packed = self._packed.filter(is_in("collection_name", [collection]))
        return packed.select(
            records.unpacked_columns(fields), *FETCH_COLUMNS, records.quoted_booleans()
        )
