"""Sets of word shingles of Arrow batches of texts, as sorted 64-bit fingerprints."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

from bytemeter.llm.words import split_words


def shingle_sets(texts: pa.Array, width: int = 3) -> list[np.ndarray]:
    """The distinct ``width``-word shingles of each text, A to Z lower-cased first.

    A text of fewer words has its whole sequence as its one shingle, and a
    null or blank text has none.  Two shingles of a pair of texts share a
    fingerprint by chance about once in 10^19 comparisons.
    """
    starts, codes, words = split_words(texts, lower=True)
    names = np.fromiter((xxhash.xxh3_64_intdigest(word.encode()) for word in words.to_pylist()),
                        dtype=np.uint64, count=len(words))
    hashes = names[codes]
    factors = np.array([xxhash.xxh3_64_intdigest(b"place %d" % place) | 1 for place in range(width)], dtype=np.uint64)
    rolling = np.zeros(max(0, len(hashes) - width + 1), dtype=np.uint64)
    for place, factor in enumerate(factors):
        rolling += hashes[place:place + len(rolling)] * factor
    sets = []
    for first, last in zip(starts[:-1], starts[1:]):
        if last - first >= width:
            ordered = np.sort(rolling[first:last - width + 1])
            sets.append(ordered[np.concatenate(([True], ordered[1:] != ordered[:-1]))])
        else:
            short = hashes[first:last] * factors[:last - first]
            sets.append(short.sum(keepdims=True, dtype=np.uint64) + np.uint64(last - first) if len(short) else short)
    return sets
