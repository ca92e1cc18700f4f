"""Adaptive prefix filtering for shingle sets, and pairwise comparison of two blocks of bounded size.

Shingles are globally ordered by ascending frequency. If a set of n shingles meets threshold t with another set,
at most ``n - ceil(t * n)`` of its shingles are missing from the other; this is its slack. The first ``slack + m``
shingles of both sets then have at least m in common. The standard prefix filter uses m = 1. A longer prefix costs
more index entries but yields fewer false positives, so m is chosen per set, and a pair's prefix overlap must be at
least the smaller of its two values (Wang, Li and Feng, "Can we beat the prefix filtering?", SIGMOD 2012).
"""

from collections.abc import Sequence
from fractions import Fraction

import numpy as np

from tallyhouse.llm.batches import sizes_to_offsets

MAX_MATCHES = 8

# Shuffling and comparing this many shingles of a candidate costs about as much as joining one index entry.
_SHINGLES_PER_ENTRY = 8
_BITMAP_WORDS_PER_CHUNK = 1 << 20


def choose_matches(partners: np.ndarray, reach: int, size: int) -> int:
    """Return the number of required prefix matches m that minimises a set's estimated cost.

    ``partners`` counts the other sets containing each of this set's shared shingles, rarest first. The standard
    prefix covers the first ``reach`` of these. The cost is the number of index entries the prefix matches plus
    candidate verification. Each candidate needs m matching entries, so there are at most entries / m candidates.
    """
    entries = np.cumsum(partners[: reach + MAX_MATCHES - 1], dtype=float)[reach - 1 :]
    matches = np.arange(1, len(entries) + 1)
    return int(matches[np.argmin(entries * (1 + size / _SHINGLES_PER_ENTRY / matches))])


def find_similar_pairs(
    sets: Sequence[np.ndarray],
    prefixes: Sequence[np.ndarray],
    required_matches: np.ndarray,
    pair_mask: np.ndarray,
    threshold: Fraction,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the pairs in the square matrix ``pair_mask`` that meet the Jaccard ``threshold``.

    A pair is verified only if it passes both the length filter and the prefix filter.
    """
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    length_mask = threshold.denominator * sizes[:, None] >= threshold.numerator * sizes
    left, right = np.nonzero(pair_mask & length_mask & length_mask.T)
    is_candidate = compute_intersection_sizes(prefixes, left, right) >= np.minimum(
        required_matches[left], required_matches[right]
    )
    left = left[is_candidate]
    right = right[is_candidate]
    overlap = compute_intersection_sizes(sets, left, right)
    is_similar = threshold.denominator * overlap >= threshold.numerator * (
        sizes[left] + sizes[right] - overlap
    )
    return left[is_similar], right[is_similar]


def compute_intersection_sizes(
    sets: Sequence[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return each pair's intersection size, using bitmaps of the shared shingles when pairs outnumber sets."""
    if len(left) <= len(sets):
        sizes = (
            len(np.intersect1d(sets[a], sets[b], assume_unique=True))
            for a, b in zip(left, right)
        )
        return np.fromiter(sizes, np.int64, len(left))
    _, shingle_ids, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = (counts > 1)[shingle_ids]
    set_indices = np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])[
        is_shared
    ]
    word, bit = np.divmod(sizes_to_offsets(counts > 1)[shingle_ids[is_shared]], 64)
    bitmaps = np.zeros((len(sets), word.max(initial=0) + 1), np.uint64)
    np.bitwise_or.at(
        bitmaps, (set_indices, word), np.uint64(1) << bit.astype(np.uint64)
    )
    chunk_size = max(_BITMAP_WORDS_PER_CHUNK // bitmaps.shape[1], 1)
    intersections = (
        bitmaps[left[i : i + chunk_size]] & bitmaps[right[i : i + chunk_size]]
        for i in range(0, len(left), chunk_size)
    )
    return np.concatenate(
        [np.bitwise_count(words).sum(axis=1, dtype=np.int64) for words in intersections]
    )
