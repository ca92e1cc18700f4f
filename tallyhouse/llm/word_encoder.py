"""Batch text tokenization with the ``tokenizers`` library."""

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallyhouse.llm.batches import gather_token_ids
from tallyhouse.llm.vocabulary import EncodingCache

_WORD_CACHE_SIZE = 1_000_000
_WORDS_PER_CALL = 256

# A rare character inserted between words so that many words can be encoded as a single text.
_WORD_SEPARATOR = "\x01"

# Used to detect whether whitespace or neighbouring words affect how a word is tokenized.
_PROBE_TEXT = " It's  a\ttest,\r\nof New York 12 34 e ́ \x0b\x0c ?\n"


class WordEncoder:
    """Encoder that produces the same token ids as encoding full texts without added special tokens.

    A tokenizer that drops whitespace encodes each word independently. In that case, encodings are cached
    per word and only cache misses are tokenized, which is much faster.
    """

    def __init__(self, definition: bytes):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.largest_id = max(self._tokenizer.get_vocab().values())
        self._divider_ids, text_ids, *word_ids = self._whole_texts(
            [_WORD_SEPARATOR, _PROBE_TEXT, *_PROBE_TEXT.split()]
        )
        self.drops_white_space = text_ids == [
            token_id for ids in word_ids for token_id in ids
        ]
        self._words = EncodingCache(self._new_words, _WORD_CACHE_SIZE)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if not self.drops_white_space:
            return pa.array(self._whole_texts(texts.to_pylist()), pa.list_(pa.int32()))
        words = pc.ascii_split_whitespace(texts)
        indexed_words = words.flatten().dictionary_encode()
        encoded = self._words.encode(
            indexed_words.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        return gather_token_ids(
            encoded, indexed_words.indices, words.offsets.to_numpy()
        )

    def _whole_texts(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _new_words(self, words: list[str]) -> list[bytes]:
        batch_starts = range(0, len(words), _WORDS_PER_CALL)
        return [
            ids
            for start in batch_starts
            for ids in self._in_one_call(words[start : start + _WORDS_PER_CALL])
        ]

    def _in_one_call(self, words: list[str]) -> list[bytes]:
        ids = np.array(
            self._whole_texts([f" {_WORD_SEPARATOR} ".join(words)])[0], np.int32
        )
        sep_offsets = (4 * np.flatnonzero(np.isin(ids, self._divider_ids))).tolist()
        if len(self._divider_ids) != 1 or len(sep_offsets) != len(words) - 1:
            # Encode each word separately if the separator has no dedicated token id or also occurs in a word.
            return [
                np.array(word_ids, np.int32).tobytes()
                for word_ids in self._whole_texts(words)
            ]
        data = ids.tobytes()
        return [
            data[start + 4 : end]
            for start, end in zip([-4, *sep_offsets], [*sep_offsets, len(data)])
        ]


@lru_cache(maxsize=1)
def load_encoder(definition: bytes) -> WordEncoder:
    """Load the encoder for a tokenizer file. The encoder and its word cache are reused within the process."""
    return WordEncoder(definition)
