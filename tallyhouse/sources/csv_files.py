"""Write CSV downloads that round-trip losslessly."""

import uuid

from pyspark.sql import DataFrame

from tallyhouse.sources.tables import TableStore
from tallyhouse.steps import utc_now

# Use RFC 4180 quoting, which spreadsheets expect, and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def new_download_folder(store: TableStore) -> str:
    """Return a timestamped folder path for this run's downloads, alongside those of earlier runs."""
    return f"{store.folder}/downloads/{utc_now():%Y%m%dT%H%M%S.%fZ}"


def export_csv(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as CSV to a new ``folder``, preserving row order, and return the data read back.

    Nulls are written as empty fields, and empty strings as a pair of quotes.
    """
    df.write.options(**_CSV_OPTIONS).csv(folder)
    # Without a unique nullValue sentinel, the reader also parses empty strings as null.
    reader = df.sparkSession.read.options(
        **_CSV_OPTIONS, multiLine=True, nullValue=uuid.uuid4().hex
    )
    return reader.schema(df.schema).csv(folder)
