"""Near duplicates: MinHash bands propose links, whole shingle sets confirm them.

Documents with equal shingle sets become one node.  Nodes that agree in a band
of minima share a bucket, and each is first compared with the bucket's smallest
node.  Members that are then still in different components are compared with
each other in blocks, so every pair of a bucket is either compared or already
connected, and no group's pairs are listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bytemeter.llm.components import components
from bytemeter.llm.shingles import shingle_sets
from bytemeter.llm.staging import Staging
from bytemeter.llm.words import text_slices

BANDS, ROWS = 24, 5  # two documents of similarity 0.85 share no band once in 1.3 million pairs
HASHES = BANDS * ROWS
MARGIN = 0.15  # of the signature's estimate: 4.6 standard deviations at similarity 0.85
BLOCK = 512  # nodes on either side of one block comparison


def _hash_functions() -> tuple[np.ndarray, np.ndarray]:
    """Factors (odd) and offsets of the universal hash functions ``a * x + b`` modulo 2^64."""
    draw = np.random.default_rng(20).integers(0, 2**64, (2, HASHES), dtype=np.uint64)
    return draw[0] | np.uint64(1), draw[1]


def minima(shingles: np.ndarray, factors: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The smallest value of every hash function over a non-empty set."""
    lowest = np.full(len(factors), 2**64 - 1, dtype=np.uint64)
    for first in range(0, len(shingles), 512):
        values = np.multiply.outer(factors, shingles[first:first + 512])
        values += offsets[:, None]
        np.minimum(lowest, values.min(axis=1), out=lowest)
    return lowest


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets share at least ``percent`` % of their union."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    joined = np.sort(np.concatenate((a, b)), kind="stable")
    shared = int(np.count_nonzero(joined[1:] == joined[:-1]))
    return 100 * shared >= percent * (len(joined) - shared)


def signatures(docs: DataFrame, width: int = 3) -> DataFrame:
    """(row, doc_id, text_key, n_shingles, set_id, bands, signature) of rows (row, doc_id, text_key, text).

    ``set_id`` is a 128-bit fingerprint of the shingle set, null if that is
    empty; ``signature`` keeps one byte of each minimum.
    """
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors, offsets = _hash_functions()
        weights = np.random.default_rng(21).integers(0, 2**64, HASHES, dtype=np.uint64) | np.uint64(1)
        for batch in (part for batch in batches for part in text_slices(batch, 3)):
            sets = shingle_sets(batch.column(3), width)
            lows = np.array([minima(s, factors, offsets) if len(s) else offsets for s in sets],
                            dtype=np.uint64).reshape(len(sets), HASHES)
            bands = (lows * weights).reshape(-1, BANDS, ROWS).sum(axis=2, dtype=np.uint64)
            bands = (bands ^ (bands >> np.uint64(29))) * weights[:BANDS]
            yield pa.RecordBatch.from_arrays([
                *batch.columns[:3],
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * BANDS,
                                         pa.array(bands.view(np.int64).ravel())),
                pa.array([row.tobytes() for row in (lows >> np.uint64(56)).astype(np.uint8)], pa.binary()),
            ], ["row", "doc_id", "text_key", "n_shingles", "set_id", "bands", "signature"])

    return docs.mapInArrow(sign, "row long, doc_id long, text_key long, n_shingles long, set_id binary, "
                                 "bands array<long>, signature binary")


def _fetch_sets(docs: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """(node, signature, shingles) of ``nodes``, from the text of one document of each."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for batch in batches for part in text_slices(batch, 2)):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1),
                 pa.array([s.tobytes() for s in shingle_sets(batch.column(2), width)], pa.binary())],
                ["node", "signature", "shingles"])

    wanted = nodes.select("node", "signature", F.col("first.doc_id").alias("id"), F.col("first.text_key").alias("key"))
    return (docs.select("doc_id", "text_key", "text")
            .join(wanted, (F.col("text_key") == F.col("key")) & F.col("doc_id").eqNullSafe(F.col("id")))
            .select("node", "signature", "text")
            .mapInArrow(sets, "node long, signature binary, shingles binary"))


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (u, v) whose whole sets are similar."""
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [similar(np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64), percent)
                    for a, b in zip(batch.column(2), batch.column(3))]
            yield batch.select([0, 1]).filter(pa.array(kept, pa.bool_()))

    one = sets.select(F.col("node").alias("u"), F.col("shingles").alias("a"))
    other = sets.select(F.col("node").alias("v"), F.col("shingles").alias("b"))
    return pairs.join(one, "u").join(other, "v").select("u", "v", "a", "b").mapInArrow(confirm, "u long, v long")


def _estimate(a: str, b: str):
    """Share of equal signature bytes."""
    return F.expr(f"aggregate(sequence(1, {HASHES}), 0, "
                  f"(n, i) -> n + int(substring({a}, i, 1) = substring({b}, i, 1)))") / HASHES


def _compare_blocks(percent: int):
    """Links between the outsiders and the members of one block pair that are in different components."""
    def compare(block: pd.DataFrame) -> pd.DataFrame:
        block = block.reset_index(drop=True)
        bytes_of = np.frombuffer(b"".join(block.signature), np.uint8).reshape(-1, HASHES)
        sets = [np.frombuffer(s, np.uint64) for s in block.shingles]
        labels, nodes = block.label.to_numpy().copy(), block.node.to_numpy()
        members, found = np.flatnonzero(~block.outsider), []
        for i in np.flatnonzero(block.outsider):
            close = (bytes_of[members] == bytes_of[i]).mean(axis=1) >= percent / 100 - MARGIN
            for j in members[close]:
                if labels[i] != labels[j] and similar(sets[i], sets[j], percent):
                    found.append((nodes[i], nodes[j]))
                    labels[labels == labels[i]] = labels[j]
        return pd.DataFrame(found, columns=["u", "v"], dtype="int64")
    return compare


def _rest_of_buckets(members: DataFrame, roots: DataFrame, fetch, percent: int, staging: Staging) -> DataFrame:
    """Links that the comparison with each bucket's centre has left open."""
    labelled = members.join(roots, "node", "left").withColumn("label", F.coalesce("root", "node")).drop("root")
    split = (labelled.where("node != centre").groupBy("bucket")
             .agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low != high").select("bucket"))
    split_members = staging.write(labelled.join(split, "bucket"), "split")
    families = components(split_members.select("node", "centre"), staging)
    nodes = (split_members.select("node", "label").distinct().join(families, "node", "left")
             .select("node", "label", F.coalesce("root", "node").alias("family")))
    sizes = (nodes.groupBy("family", "label").count().groupBy("family")
             .agg(F.max_by("label", F.struct("count", "label")).alias("main"), F.sum("count").alias("all"),
                  (F.sum("count") - F.max("count")).alias("outside")))
    blocks = lambda count: F.ceil(F.col(count) / BLOCK).cast("int")
    placed = staging.write(
        nodes.join(sizes, "family")
        .select("node", "label", "family", (F.col("label") != F.col("main")).alias("outside_main"),
                blocks("outside").alias("rows"), blocks("all").alias("columns"), F.xxhash64("node").alias("hash")),
        "placed")
    sets = fetch(placed.select("node"))
    row, column = F.pmod("hash", "rows"), F.pmod("hash", "columns")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    sides = (placed.where("outside_main").select("node", "label", "family", F.lit(True).alias("outsider"),
                                                 row.cast("int").alias("row"), every("columns").alias("column"))
             .union(placed.select("node", "label", "family", F.lit(False).alias("outsider"),
                                  every("rows").alias("row"), column.cast("int").alias("column"))))
    return (sides.join(sets, "node").groupBy("family", "row", "column")
            .applyInPandas(_compare_blocks(percent), "u long, v long"))


def near_duplicates(docs: DataFrame, staging: Staging, percent: int = 85, width: int = 3,
                    doc_id: str = "doc_id", text: str = "text", row: str | None = None) -> DataFrame:
    """Group documents whose shingle sets share at least ``percent`` % of their union, directly or in steps.

    One row per input row: ``row, doc_id, n_shingles, component_id, kept``.
    ``component_id`` is the smallest ``doc_id`` of the group, and ``kept``
    marks its one row that stays.  A null or blank text has no shingles and is
    linked with nothing.  Repeated rows are grouped like any copies, of which
    one stays; null ids come last.  ``row`` names a column of unique row
    numbers; without it, rows are numbered here.

    The one miss that the method allows is a pair that shares no band.
    """
    number = F.col(row) if row else F.monotonically_increasing_id()
    docs = docs.select(number.alias("row"), F.col(doc_id).cast("long").alias("doc_id"),
                       F.xxhash64(text).alias("text_key"), F.col(text).alias("text"))
    signed = staging.write(signatures(docs, width), "signatures")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "row", "text_key"))
    nodes = staging.write(
        signed.where("set_id is not null").groupBy("set_id")
        .agg(first.alias("first"), F.first("bands").alias("bands"), F.first("signature").alias("signature"))
        .withColumn("node", F.monotonically_increasing_id()), "nodes")

    banded = nodes.select("node", F.explode("bands").alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.min("node").alias("centre"), F.count("*").alias("n")).where("n > 1")
    members = staging.write(banded.join(shared.drop("n"), "bucket"), "members")
    marks = nodes.select("node", "signature")
    pairs = staging.write(
        members.where("node != centre").select(F.col("node").alias("u"), F.col("centre").alias("v")).distinct()
        .join(marks.toDF("u", "a"), "u").join(marks.toDF("v", "b"), "v")
        .where(_estimate("a", "b") >= percent / 100 - MARGIN).select("u", "v"), "pairs")

    def fetch(wanted: DataFrame) -> DataFrame:
        return staging.write(_fetch_sets(docs, nodes.join(wanted.distinct(), "node"), width), "sets")

    links = staging.write(_confirm(pairs, fetch(pairs.select(F.explode(F.array("u", "v")).alias("node"))), percent),
                          "confirmed")
    more = staging.write(_rest_of_buckets(members, components(links, staging), fetch, percent, staging), "confirmed")
    roots = components(links.union(more), staging)

    rooted = nodes.join(roots, "node", "left").select("set_id", "first", F.coalesce("root", "node").alias("root"))
    groups = rooted.groupBy("root").agg(F.min("first").alias("keep"))
    named = staging.write(rooted.join(groups, "root").select("set_id", "keep"), "named")
    linked = F.col("keep").isNotNull()
    return signed.join(named, "set_id", "left").select(
        "row", "doc_id", "n_shingles",
        F.when(linked, F.col("keep.doc_id")).otherwise(F.col("doc_id")).alias("component_id"),
        F.when(linked, F.col("keep.row") == F.col("row")).otherwise(F.lit(True)).alias("kept"))
