"""Convert texts to sets of word shingles, each represented by a 64-bit hash."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyhouse.llm.batches import sizes_to_offsets


def build_shingle_sets(texts: pa.Array, ngram_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct word n-gram hashes of each text, after ASCII lowercasing.

    A text with fewer than ``ngram_size`` words produces a single shingle, and one with no words produces none.
    """
    word_hashes, offsets = _hash_words(texts)
    # N-grams that span a text boundary are also hashed, but never used.
    ngram_hashes = _hash_ngrams(word_hashes, ngram_size)
    shingle_sets = []
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        if end - start >= ngram_size:
            sorted_hashes = np.sort(ngram_hashes[start : end - ngram_size + 1])
            shingle_sets.append(
                sorted_hashes[
                    np.concatenate([[True], sorted_hashes[1:] != sorted_hashes[:-1]])
                ]
            )
        else:
            shingle_sets.append(
                _hash_ngrams(word_hashes[start:end], max(end - start, 1))
            )
    return shingle_sets


def fingerprint(shingles: np.ndarray) -> bytes:
    """Return a 128-bit digest of a shingle set."""
    return xxhash.xxh3_128_digest(shingles)


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes and each text's offset into it."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten().cast(pa.binary())
    # Leading or trailing whitespace produces an empty word.
    non_empty = pc.binary_length(words).to_numpy() > 0
    encoded = words.dictionary_encode()
    distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )
    return (
        hashes[encoded.indices.to_numpy()[non_empty]],
        sizes_to_offsets(non_empty)[word_lists.offsets.to_numpy()],
    )


def _hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every word n-gram, mixing in one word hash at a time with the SplitMix64 finaliser."""
    hashes = np.zeros(max(len(word_hashes) - ngram_size + 1, 0), np.uint64)
    for offset in range(ngram_size):
        hashes += word_hashes[offset : offset + len(hashes)]
        for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            hashes ^= hashes >> shift
            hashes *= multiplier
        hashes ^= hashes >> 31
    return hashes.view(np.int64)
