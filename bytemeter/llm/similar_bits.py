"""Near duplicates by SimHash: vantage-point trees find the fingerprints that differ in few bits.

Two fingerprints that differ in at most 4 of 64 bits differ in at most one bit
within one of three parts.  Each part has a tree that halves the fingerprints,
level by level, by their Hamming distance from a vantage point, counted within
the part.  By the triangle inequality two fingerprints one bit apart have
distances that differ by one at most, so only fingerprints at the boundary
distance itself belong to both halves, and each such pair shares a leaf.  The
leaves are searched exactly, on whole fingerprints.

All nodes of one level share a pseudorandom vantage point, so a tree is a short
list of numbers however many leaves it has.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from bytemeter.llm.components import components
from bytemeter.llm.staging import Staging
from bytemeter.llm.words import text_slices

SEED = 42
PIECE_BYTES = 1 << 20  # of a long text read at a time
SPACE = re.compile(rb"[\x20\x09-\x0D]")
LEAF = 4000  # fingerprints that a leaf holds on average
BLOCK = 16_384  # most fingerprints on either side of one search; larger leaves are searched in blocks
HALF = 0.584  # share of a node's fingerprints in either half, the boundary being in both


def _word_lists(text: bytes, width: int) -> Iterator[list[bytes]]:
    """The words of a text in parts, each beginning with the ``width - 1`` words before it."""
    before, at = [], 0
    while at < len(text):
        end = SPACE.search(text, at + PIECE_BYTES)
        end = end.start() if end else len(text)
        words = before + text[at:end].lower().split()
        yield words
        before, at = words[1 - width:] if width > 1 else [], end


def simhash(text: bytes | None, width: int = 4) -> int:
    """The 64 bits that are set in over half the hashes of a text's shingles, repeats counted.

    A to Z are lower-cased first.  A text of fewer words has its whole
    sequence as its one shingle; one without words has no bit set.
    """
    ones, shingles, short = np.zeros(64, dtype=np.int64), 0, []
    for words in _word_lists(text or b"", width):
        if len(words) < width:
            short = words
            continue
        joined = b" ".join(words)
        ends = list(accumulate(map(len, words), lambda end, size: end + size + 1))
        hashes = np.fromiter((xxh64_intdigest(joined[start:end], SEED)
                              for start, end in zip([0, *[end + 1 for end in ends]], ends[width - 1:])),
                             dtype="<u8", count=len(words) - width + 1)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        shingles += len(hashes)
    if not shingles:
        return xxh64_intdigest(b" ".join(short), SEED) if short else 0
    return int(np.packbits(2 * ones > shingles, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, width: int = 4) -> DataFrame:
    """(row, doc_id, fingerprint) of rows (row, doc_id, text); the 64 bits as a signed number."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in text_slices(batch, 2)):
            texts = part.column(2).cast(pa.large_binary())
            found = np.fromiter((simhash(text.as_py(), width) for text in texts), dtype=np.uint64, count=len(texts))
            yield pa.RecordBatch.from_arrays([*part.columns[:2], pa.array(found.view(np.int64))],
                                             ["row", "doc_id", "fingerprint"])

    return docs.mapInArrow(sign, "row long, doc_id long, fingerprint long")


def tree_parts(distance: int) -> list[tuple[int, int]]:
    """First bit and width of each tree's part: of that many parts, one differs in a single bit at most."""
    count = distance // 2 + 1
    cuts = [64 * i // count for i in range(count + 1)]
    return [(low, high - low) for low, high in zip(cuts[:-1], cuts[1:])]


def tree_leaves(values: np.ndarray, tree: int, part: tuple[int, int], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """(place in ``values``, leaf) of every leaf of one tree that a fingerprint belongs to."""
    first, width = part
    vantage = np.random.default_rng([SEED, tree]).integers(0, 2**64, 64, dtype=np.uint64)
    mask = np.uint64(((1 << width) - 1) << first)
    place, leaf = np.arange(len(values)), np.full(len(values), tree, dtype=np.int64)
    for level in range(depth):
        away = np.bitwise_count((values[place] ^ vantage[level]) & mask)
        boundary = away == width // 2
        leaf = np.concatenate([2 * leaf + (away > width // 2), 2 * leaf[boundary] + 1])
        place = np.concatenate([place, place[boundary]])
    return place, leaf


def close_links(values: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same distinct fingerprints as all pairs within ``distance`` do.

    A group grows from one fingerprint, and what has joined it is not compared
    again, so a dense group costs little and no group's pairs are listed.
    """
    rest, found = values, []
    grown = values[:0]
    while len(rest):
        if not len(grown):
            grown, rest = rest[:1], rest[1:]
        some, grown = grown[:64], grown[64:]
        near = np.bitwise_count(some[:, None] ^ rest) <= distance
        joins = near.any(axis=0)
        if joins.any():
            found.append((some[near.argmax(axis=0)[joins]], rest[joins]))
            grown, rest = np.concatenate([grown, rest[joins]]), rest[~joins]
    one, other = zip(*found) if found else ([values[:0]], [values[:0]])
    return np.concatenate(one), np.concatenate(other)


def _search_leaf(distance: int):
    def search(leaf: pa.Table) -> pa.Table:
        values = leaf.column("fingerprint").to_numpy().view(np.uint64)
        one, other = close_links(values, distance)
        return pa.table({"u": one.view(np.int64), "v": other.view(np.int64)})
    return search


def fingerprint_links(distinct: DataFrame, staging: Staging, distance: int = 4) -> DataFrame:
    """Links (u, v) that connect all of the distinct fingerprints that differ in ``distance`` bits or fewer."""
    count = distinct.count()
    depth = min(60, max(0, math.ceil(math.log(max(1, count / LEAF)) / -math.log(HALF))))
    parts = tree_parts(distance)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.asarray(batch.column(0)).view(np.uint64)
            for tree, part in enumerate(parts, start=len(parts)):
                places, leaves = tree_leaves(values, tree, part, depth)
                yield pa.RecordBatch.from_arrays([pa.array(leaves), pa.array(values[places].view(np.int64))],
                                                 ["leaf", "fingerprint"])

    members = staging.write(distinct.select("fingerprint").mapInArrow(place, "leaf long, fingerprint long"), "members")
    large = staging.write(members.groupBy("leaf").count().where(F.col("count") > BLOCK)
                          .select("leaf", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")), "large")
    own = F.pmod(F.xxhash64("fingerprint"), F.coalesce("blocks", F.lit(1))).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1))
    searched = (members.join(large, "leaf", "left").select("leaf", "fingerprint", own.alias("own"), every.alias("other"))
                .select("leaf", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "fingerprint"))
    return staging.write(searched.groupBy("leaf", "low", "high").applyInArrow(_search_leaf(distance), "u long, v long"), "close")


def similar_fingerprints(docs: DataFrame, staging: Staging, distance: int = 4, width: int = 4, doc_id: str = "doc_id",
                         text: str = "text", row: str | None = None) -> DataFrame:
    """Group documents whose fingerprints differ in ``distance`` bits or fewer, directly or in steps.

    One row per input row: ``row, doc_id, fingerprint`` (16 hexadecimal
    digits), ``component_id`` (the smallest ``doc_id`` of the group) and
    ``kept``, which marks the one row of each group that stays.  Null and blank
    texts have fingerprint zero and are grouped like any others.  Repeated
    rows are copies; null ids come last.  ``row`` names a column of unique row
    numbers; without it, rows are numbered here.
    """
    number = F.col(row) if row else F.monotonically_increasing_id()
    signed = staging.write(fingerprints(docs.select(number.alias("row"), F.col(doc_id).cast("long").alias("doc_id"),
                                                    F.col(text).alias("text")), width), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "row"))
    distinct = staging.write(signed.groupBy("fingerprint").agg(first.alias("first")), "distinct")
    roots = components(fingerprint_links(distinct, staging, distance), staging)
    rooted = staging.write(distinct.join(roots, F.col("fingerprint") == F.col("node"), "left")
                           .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")), "rooted")
    groups = staging.write(rooted.groupBy("root").agg(F.min("first").alias("keep")), "groups")
    named = staging.write(rooted.join(groups, "root").select("fingerprint", "keep"), "named")
    return signed.join(named, "fingerprint").select(
        "row", "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("keep.doc_id").alias("component_id"), (F.col("keep.row") == F.col("row")).alias("kept"))
