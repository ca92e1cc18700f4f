"""Tokenizer files, which the driver reads once and broadcasts to the executors."""

import os
from collections.abc import Callable, Sequence
from itertools import islice
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession

# Caps the broadcast size. Published vocabularies are a few tens of megabytes at most.
MAX_FILE_BYTES = 256 << 20


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_file(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the contents of a local file, so it only needs to exist on the driver."""
    if os.path.getsize(path) > MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large to be a tokenizer's file.")
    return spark.sparkContext.broadcast(Path(path).read_bytes())


class EncodingCache:
    """A bounded cache for the encodings of short strings.

    When full, it keeps the older half and evicts the rest, because frequent strings tend to appear first.
    """

    _MAX_CHARS = 32

    def __init__(self, encode: Callable[[list[str]], list[bytes]], capacity: int):
        self._encode, self._capacity = encode, capacity
        self._known: dict[str, bytes] = {}

    def encode(self, distinct_strings: Sequence[str]) -> list[bytes]:
        if len(self._known) > self._capacity:
            self._known = dict(islice(self._known.items(), self._capacity // 2))
        encoded = list(map(self._known.get, distinct_strings))
        miss_indices = [i for i, ids in enumerate(encoded) if ids is None]
        for i, ids in zip(
            miss_indices, self._encode([distinct_strings[i] for i in miss_indices])
        ):
            encoded[i] = ids
            if len(distinct_strings[i]) <= self._MAX_CHARS:
                self._known[distinct_strings[i]] = ids
        return encoded
