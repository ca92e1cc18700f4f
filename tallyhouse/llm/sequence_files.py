"""Arrow IPC files of fixed-length token sequences.

Documents are concatenated and split into fixed-length rows; only the last row of a file is padded.

- ``input_ids``: a fixed-size list of unsigned integers, 16-bit if all ids fit and 32-bit otherwise.
- ``attention_mask``: a fixed-size list of booleans, false for padding.
- ``documents``: the ``doc_id``, ``offset`` in the row and total ``length`` of each document that starts in the row.

All record batches except the last have the same number of rows. The file footer therefore allows random access
to any row, and reads from a memory-mapped file are zero-copy.
"""

import os
from collections.abc import Iterator
from functools import lru_cache
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs

from tallyhouse.llm.batches import to_list_array, flatten_lists, sizes_to_offsets

IDS_PER_BATCH = 1 << 20
MAX_OPEN_FILES = 256

_DOC_START_TYPE = pa.struct(
    [("doc_id", pa.int64()), ("offset", pa.int64()), ("length", pa.int64())]
)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    scheme = urlsplit(path).scheme
    if scheme in ("", "file"):
        return fs.LocalFileSystem(use_mmap=True), os.path.abspath(
            path.removeprefix("file://").removeprefix("file:")
        )
    return fs.FileSystem.from_uri(
        "s3" + path.removeprefix(scheme) if scheme == "s3a" else path
    )


class SequenceWriter:
    """Packs documents into a new file, buffering less than one batch of ids between calls."""

    def __init__(self, path: str, length: int, largest_id: int, pad_id: int):
        self.n_documents = self.n_tokens = self.n_sequences = 0
        self._length, self._pad_id = length, pad_id
        self._batch_ids = max(IDS_PER_BATCH // length, 1) * length
        self._ids = np.zeros(
            0, np.uint16 if max(largest_id, pad_id) < 1 << 16 else np.uint32
        )
        # The documents that start in the buffered ids, with offsets relative to the start of the file.
        self._starts = pa.array([], _DOC_START_TYPE)
        self._schema = pa.schema(
            {
                "input_ids": pa.list_(pa.from_numpy_dtype(self._ids.dtype), length),
                "attention_mask": pa.list_(pa.bool_(), length),
                "documents": pa.list_(_DOC_START_TYPE),
            }
        )
        filesystem, path = _resolve_filesystem(path)
        filesystem.create_dir(path.rpartition("/")[0])
        self._sink = filesystem.open_output_stream(path)
        self._writer = pa.ipc.new_file(self._sink, self._schema)

    def append(self, doc_ids: pa.Array, token_ids: pa.ListArray, end_id: int) -> None:
        """Append documents, each followed by ``end_id``."""
        values, offsets = flatten_lists(token_ids)
        ids = np.insert(values.astype(self._ids.dtype), offsets[1:], end_id)
        lengths = np.diff(offsets) + 1
        starts = [doc_ids, self.n_tokens + sizes_to_offsets(lengths)[:-1], lengths]
        self._starts = pa.concat_arrays(
            [
                self._starts,
                pa.StructArray.from_arrays(starts, fields=list(_DOC_START_TYPE)),
            ]
        )
        self._ids = np.concatenate([self._ids, ids])
        self.n_documents += len(lengths)
        self.n_tokens += len(ids)
        while len(self._ids) >= self._batch_ids:
            self._write(self._batch_ids)

    def close(self) -> None:
        if len(self._ids):
            self._write(len(self._ids))
        self._writer.close()
        self._sink.close()

    def _write(self, n_ids: int) -> None:
        n_rows = -(-n_ids // self._length)
        ids = np.full(n_rows * self._length, self._pad_id, self._ids.dtype)
        mask = np.zeros(n_rows * self._length, bool)
        ids[:n_ids], mask[:n_ids] = self._ids[:n_ids], True
        doc_ids, positions, lengths = self._starts.flatten()
        rows, offsets = np.divmod(positions.to_numpy(), self._length)
        list_offsets = np.searchsorted(rows, self.n_sequences + np.arange(n_rows + 1))
        starts = pa.StructArray.from_arrays(
            [doc_ids, offsets, lengths], fields=list(_DOC_START_TYPE)
        )
        columns = [
            pa.FixedSizeListArray.from_arrays(pa.array(values), self._length)
            for values in (ids, mask)
        ]
        self._writer.write_batch(
            pa.record_batch(
                [*columns, to_list_array(starts, list_offsets)], schema=self._schema
            )
        )
        self._ids, self._starts = self._ids[n_ids:], self._starts[list_offsets[-1] :]
        self.n_sequences += n_rows


class SequenceFile:
    """Random access to the rows of one file, which is memory-mapped if it is local."""

    def __init__(self, path: str):
        filesystem, path = _resolve_filesystem(path)
        self._reader = pa.ipc.open_file(filesystem.open_input_file(path))
        self.length = self._reader.schema.field("input_ids").type.list_size
        self._batches = self._reader.num_record_batches
        self._batch_rows = self._reader.get_batch(0).num_rows
        self._rows = (self._batches - 1) * self._batch_rows + self._reader.get_batch(
            self._batches - 1
        ).num_rows

    def __len__(self) -> int:
        return self._rows

    def __getitem__(self, row: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask as zero-copy views."""
        batch_index, row = divmod(range(self._rows)[row], self._batch_rows)
        ids, mask, _ = self._reader.get_batch(batch_index).columns
        return ids[row].values.to_numpy(zero_copy_only=True), mask[row].values

    def documents(self) -> Iterator[tuple[pa.Array, np.ndarray, pa.ListArray]]:
        """Yield the ids, positions in the file and token ids of the documents that start in each batch."""
        for batch_index in range(self._batches):
            starts = self._reader.get_batch(batch_index).column("documents")
            doc_ids, offsets, lengths = starts.flatten().flatten()
            if len(doc_ids):
                rows = (
                    batch_index * self._batch_rows
                    + starts.value_parent_indices().to_numpy()
                )
                positions = rows * self.length + offsets.to_numpy()
                bounds = sizes_to_offsets(lengths.to_numpy())
                yield doc_ids, positions, to_list_array(
                    self._ids_between(positions[0], positions[0] + bounds[-1]), bounds
                )

    def _ids_between(self, start: int, end: int) -> np.ndarray:
        ids_per_batch = self._batch_rows * self.length
        chunks = []
        for batch_index in range(start // ids_per_batch, -(-end // ids_per_batch)):
            ids = (
                self._reader.get_batch(batch_index)
                .column("input_ids")
                .values.to_numpy()
            )
            chunks.append(
                ids[
                    max(start - batch_index * ids_per_batch, 0) : end
                    - batch_index * ids_per_batch
                ]
            )
        return np.concatenate(chunks, dtype=np.int32, casting="unsafe")


class SequenceDataset:
    """A map-style training dataset over the sequences of all files listed in a folder's manifest.

    It needs no Spark session and can be pickled for data loader workers, each of which opens the files it reads.
    """

    def __init__(self, folder: str):
        filesystem, path = _resolve_filesystem(folder)
        manifest = pq.read_table(f"{path}/manifest", filesystem=filesystem).sort_by(
            "shard"
        )
        self._paths = [f"{folder}/{name}" for name in manifest["file"].to_pylist()]
        self._starts = sizes_to_offsets(manifest["n_sequences"].to_numpy())

    def __len__(self) -> int:
        return int(self._starts[-1])

    def __getitem__(self, row: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask as zero-copy views."""
        row = range(len(self))[row]
        file_index = self._starts.searchsorted(row, "right") - 1
        return _open_sequence_file(self._paths[file_index])[
            row - self._starts[file_index]
        ]


@lru_cache(maxsize=MAX_OPEN_FILES)
def _open_sequence_file(path: str) -> SequenceFile:
    return SequenceFile(path)
