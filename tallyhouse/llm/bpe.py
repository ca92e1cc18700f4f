"""Byte-level BPE: encoding with a finite-state transducer, and streaming decoding.

Both directions work row by row, without a shuffle. Each Python worker keeps the arcs that it has compiled.
"""

import base64
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cached_property, lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.functions.expressions import identifier
from tallyhouse.llm.batches import (
    pack_token_ids,
    sizes_to_offsets,
    to_row_views,
    sliced_udf,
    gather_token_ids,
    sanitize_text,
)
from tallyhouse.llm.columns import evaluation_barrier, with_struct_fields
from tallyhouse.llm.transducer import Transducer
from tallyhouse.llm.utf8 import Utf8StreamDecoder
from tallyhouse.llm.vocabulary import EncodingCache, broadcast_file

# The pieces that are encoded separately: contractions, letters, digits, other marks and white space.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_PIECE_CACHE_SIZE = 200_000
_IDS_PER_CHUNK = 4096


def encode_texts(
    docs: DataFrame,
    ranks_file: str,
    *,
    text_column: str = "text",
    ids_column: str = "token_ids",
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Add the token ids of each whole text, by a file with a base64 token and its rank on each line.

    There are no special tokens. A null or empty text has no ids, and repeated rows stay repeated.
    """
    ranks = broadcast_file(docs.sparkSession, ranks_file)

    def encode(texts: pa.Array) -> pa.ListArray:
        return load_codec(ranks.value, pattern).encode(texts.to_pylist())

    ids = sliced_udf(docs.sparkSession, encode, "array<int>")(
        sanitize_text(text_column)
    )
    return docs.withColumn(ids_column, evaluation_barrier(ids))


def decode_ids(
    rows: DataFrame,
    ranks_file: str,
    *,
    ids_column: str = "token_ids",
    text_column: str = "decoded",
) -> DataFrame:
    """Add the text that each list of token ids spells.

    A null or empty list is the empty text. Bytes that are not UTF-8, and ids that are null or not in the
    vocabulary, become U+FFFD.
    """
    ranks = broadcast_file(rows.sparkSession, ranks_file)

    def decode(lists: pa.ListArray) -> pa.Array:
        return load_codec(ranks.value, SPLIT_PATTERN).decode(lists)

    ids = col(identifier(ids_column))
    return rows.withColumn(
        text_column, sliced_udf(rows.sparkSession, decode, "string")(ids)
    )


def round_trip_texts(
    docs: DataFrame,
    ranks_file: str,
    *,
    text_column: str = "text",
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Encode and decode each text within one worker, to check a vocabulary against a corpus.

    This adds ``token_bytes``, the ids as unsigned little-endian 32-bit integers, and the text ``decoded`` from
    them. Both are empty for a null or empty text.
    """
    ranks = broadcast_file(docs.sparkSession, ranks_file)

    def encode_and_decode(texts: pa.Array) -> pa.StructArray:
        codec = load_codec(ranks.value, pattern)
        ids = codec.encode(texts.to_pylist())
        return pa.StructArray.from_arrays(
            [pack_token_ids(ids), codec.decode(ids)], ["token_bytes", "decoded"]
        )

    both = sliced_udf(
        docs.sparkSession, encode_and_decode, "token_bytes binary, decoded string"
    )
    return with_struct_fields(docs, both(sanitize_text(text_column)))


class Codec:
    """One vocabulary, for use within a task or wherever generated ids are turned back into text."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        self._ranks = ranks
        self._split = regex.compile(pattern).findall

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        """The ids of each text. The transducer reads each distinct piece once."""
        numbers: dict[str, int] = defaultdict(count().__next__)
        choices = [
            np.fromiter(map(numbers.__getitem__, self._split(text)), np.int32)
            for text in texts
        ]
        offsets = sizes_to_offsets([len(chosen) for chosen in choices])
        return gather_token_ids(
            self._pieces.encode(list(numbers)),
            np.concatenate([np.zeros(0, np.int32), *choices]),
            offsets,
        )

    def decode(self, lists: pa.ListArray) -> pa.StringArray:
        """The text of each list of ids, which is streamed in chunks."""
        chunked = (
            np.split(ids, range(_IDS_PER_CHUNK, len(ids), _IDS_PER_CHUNK))
            for ids in to_row_views(lists)
        )
        return pa.array(
            ["".join(self.decode_stream(chunks)) for chunks in chunked], pa.string()
        )

    def decode_stream(self, chunks: Iterable[Sequence[int]]) -> Iterator[str]:
        """For each chunk of ids, the characters that it completes; then what is left at the end."""
        stream = Utf8StreamDecoder()
        unknown = len(self._tokens) - 1
        for ids in chunks:
            # Both ends of the range select the table's last entry.
            known = np.minimum(np.maximum(np.asarray(ids, np.int64), -1), unknown)
            yield stream.feed(b"".join(self._tokens[known].tolist()))
        yield stream.close()

    @cached_property
    def _pieces(self) -> EncodingCache:
        transduce = Transducer(self._ranks).encode
        return EncodingCache(
            lambda pieces: [transduce(piece.encode()) for piece in pieces],
            _PIECE_CACHE_SIZE,
        )

    @cached_property
    def _tokens(self) -> np.ndarray:
        """The bytes of each id, followed by those for an unknown one."""
        tokens = np.array(["�".encode()] * (max(self._ranks.values()) + 2), object)
        for token, rank in self._ranks.items():
            tokens[rank] = token
        return tokens


def parse_ranks(content: bytes) -> dict[bytes, int]:
    return {
        base64.b64decode(token): int(rank)
        for token, rank in filter(None, map(bytes.split, content.splitlines()))
    }


@lru_cache(maxsize=2)
def load_codec(ranks_content: bytes, pattern: str) -> Codec:
    """The codec of a ranks file, kept for the life of the process so that later tasks find its arcs compiled."""
    return Codec(parse_ranks(ranks_content), pattern)
