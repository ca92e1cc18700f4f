"""Run a streaming query that writes to a table."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyhouse.sources.tables import Table

BatchWriter = Callable[[DataFrame, int], object]


def run_stream(
    stream_df: DataFrame,
    table: Table,
    write_batch: BatchWriter,
    every: str | None = None,
) -> DataFrame:
    """Write all unprocessed micro-batches, then stop and return the contents of ``table``.

    If ``every`` is a trigger interval such as '1 minute', poll for new files until stopped.
    The checkpoint is stored in the table's folder, so the two can only be moved or dropped together.
    """
    writer = stream_df.writeStream.option(
        "checkpointLocation", f"{table.folder}/checkpoint"
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    writer.foreachBatch(write_batch).start().awaitTermination()
    if not table.exists():
        # No files have arrived yet. Initialise the schema with an empty batch whose ID precedes the first real one.
        write_batch(table.scan(stream_df.schema, []), -1)
    return table.read()
