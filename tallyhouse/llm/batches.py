"""Running Python over Arrow batches of text in bounded memory."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, expr, make_valid_utf8

from tallyhouse.llm.columns import text_or_empty
from tallyhouse.session import add_package_to_worker_path

# Bytes of text, or elements of lists, that are worked on at one time. Working arrays are many times as large.
SLICE_SIZE = 2 << 20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Let workers import the package, and lower the session's limit for Arrow batches to two slices.

    Spark's default is made for narrow rows. With it, every worker holds several copies of tens of megabytes.
    """
    add_package_to_worker_path(spark)
    if (
        not 0
        < spark._jsparkSession.sessionState().conf().arrowMaxBytesPerBatch()
        <= 2 * SLICE_SIZE
    ):
        spark.conf.set(_BATCH_SETTING, str(2 * SLICE_SIZE))


def sanitize_text(column: str) -> Column:
    """The text in ``column`` as Python can read it: empty for null, and with U+FFFD for invalid bytes."""
    return make_valid_utf8(expr(text_or_empty(column)))


def iter_slices(values: pa.Array) -> Iterator[pa.Array]:
    """Consecutive runs of whole texts or lists, each of at most ``SLICE_SIZE`` beyond its first value."""
    is_list = isinstance(values, (pa.ListArray, pa.LargeListArray))
    sizes = (
        (pc.list_value_length if is_list else pc.binary_length)(values)
        .fill_null(0)
        .to_numpy()
    )
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // SLICE_SIZE)) + 1
    for start, end in zip([0, *cuts], [*cuts, len(values)]):
        yield values[start:end]


def sliced_udf(
    spark: SparkSession, function: Callable[[pa.Array], pa.Array], returns: str
) -> Callable[..., Column]:
    """``function`` as a function of one column, which is given one slice of a batch at a time."""

    def over_slices(values: pa.Array) -> pa.Array:
        return pa.concat_arrays([function(piece) for piece in iter_slices(values)])

    prepare_workers(spark)
    over_slices.__name__ = function.__name__
    return arrow_udf(over_slices, returns)


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where each of several runs starts when they are laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(
    data: np.ndarray | pa.Buffer, offsets: np.ndarray
) -> pa.BinaryArray:
    """The bytes of ``data`` between each two neighbouring ``offsets``, without a copy."""
    bounds = pa.array(offsets, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, bounds, pa.py_buffer(data)]
    )


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all ``lists`` end to end, and each list's offsets. A null list is empty, a null number -1."""
    return lists.flatten().fill_null(-1).to_numpy(), sizes_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def to_row_views(lists: pa.ListArray) -> list[np.ndarray]:
    """Each list of numbers as a view of its own."""
    values, offsets = flatten_lists(lists)
    return [values[start:end] for start, end in zip(offsets, offsets[1:])]


def pack_token_ids(ids: pa.ListArray) -> pa.BinaryArray:
    """Each list of token ids as unsigned little-endian 32-bit integers."""
    values, offsets = flatten_lists(ids)
    return to_binary_array(values.astype("<u4"), 4 * offsets)


def gather_token_ids(
    encoded: Sequence[bytes], choices: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """The token ids of texts that are made of known parts.

    ``encoded`` has the ids of each distinct part as 32-bit integers. Text ``i`` is made of the parts that
    are numbered in ``choices[offsets[i]:offsets[i + 1]]``.
    """
    sizes = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
    parts = to_list_array(
        np.frombuffer(b"".join(encoded), np.int32), sizes_to_offsets(sizes)
    ).take(choices)
    return to_list_array(parts.values, parts.offsets.to_numpy()[offsets])
