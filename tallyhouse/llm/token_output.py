"""Write a tokenized corpus to Arrow files and read it back.

Each task encodes one range of document ids and streams it to its own shard file. A file is part of the output
only if the manifest lists it. Spark commits the manifest with one row per successful task, and every attempt
uses a unique file name, so lost executors and speculative tasks cannot corrupt the output.
"""

import uuid
from collections.abc import Iterator
from contextlib import closing
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, xxhash64

from tallyhouse.functions.expressions import identifier, literal, named
from tallyhouse.llm.batches import (
    pack_token_ids,
    prepare_workers,
    iter_slices,
    sanitize_text,
)
from tallyhouse.llm.sequence_files import SequenceFile, SequenceWriter
from tallyhouse.llm.vocabulary import broadcast_file
from tallyhouse.llm.word_encoder import load_encoder

_MANIFEST = (
    "shard bigint, file string, n_documents bigint, n_tokens bigint, n_sequences bigint"
)


def write_sequences(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    *,
    end_id: int,
    length: int = 2048,
    pad_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``end_id``, write the documents in integer id order, and return the manifest.

    ``folder`` must be new and accessible from all executors. One file is written per non-empty shuffle partition.
    Null or empty text produces only ``end_id``. Rows with duplicate ids are all written, ordered by a hash of
    their text, and rows with a null id come last. Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    tokenizer_broadcast = broadcast_file(spark, tokenizer_path)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        encoder = load_encoder(tokenizer_broadcast.value)
        shard = TaskContext.get().partitionId()
        name = f"shards/{shard:06}-{uuid.uuid4().hex}.arrow"
        with closing(
            SequenceWriter(
                f"{folder}/{name}", length, max(encoder.largest_id, end_id), pad_id
            )
        ) as writer:
            for doc_ids, texts in (
                batch.columns for batch in chain([first_batch], batches)
            ):
                for chunk in iter_slices(texts):
                    writer.append(doc_ids[: len(chunk)], encoder.encode(chunk), end_id)
                    doc_ids = doc_ids[len(chunk) :]
        counts = {
            field: getattr(writer, field)
            for field in ("n_documents", "n_tokens", "n_sequences")
        }
        yield pa.RecordBatch.from_pylist([{"shard": shard, "file": name, **counts}])

    prepare_workers(spark)
    doc_id = col(identifier(id_column)).cast("bigint")
    texts = docs.select(
        doc_id.alias("doc_id"), sanitize_text(text_column).alias("text")
    )
    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    sorted_docs = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    sorted_docs.mapInArrow(write_shard, _MANIFEST).write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per shard file with its ``path``, counts, and global token and sequence offsets."""
    window = "OVER (ORDER BY shard ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    location_cols = named(
        path=f"concat({literal(folder)}, '/', file)",
        first_token=f"coalesce(sum(n_tokens) {window}, 0)",
        first_sequence=f"coalesce(sum(n_sequences) {window}, 0)",
    )
    return (
        spark.read.schema(_MANIFEST)
        .parquet(f"{folder}/manifest")
        .select("*", *location_cols)
        .drop("file")
    )


def read_documents(
    spark: SparkSession, folder: str, *, as_bytes: bool = False
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``start`` (its global token offset) and ``token_ids``.

    ``token_ids`` includes the end id. It is an array, or packed little-endian uint32 values if ``as_bytes`` is set.
    """

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (row for batch in batches for row in batch.to_pylist()):
            for doc_ids, positions, ids in SequenceFile(shard["path"]).documents():
                columns = [
                    doc_ids,
                    shard["first_token"] + positions,
                    pack_token_ids(ids) if as_bytes else ids,
                ]
                yield pa.record_batch(columns, ["doc_id", "start", "token_ids"])

    prepare_workers(spark)
    shards = read_manifest(spark, folder).select("shard", "path", "first_token")
    schema = f"doc_id bigint, start bigint, token_ids {'binary' if as_bytes else 'array<int>'}"
    return shards.repartitionByRange(max(shards.count(), 1), "shard").mapInArrow(
        read_shards, schema
    )
