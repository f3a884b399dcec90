"""Approximate nearest neighbours: a neighbour graph by NN-descent, and greedy search on it.

Equal vectors are one node of the graph.  Every node first meets nodes on the
same side of random hyperplanes.  Then the neighbours of each node are
introduced to each other, round after round, and each keeps its nearest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bytemeter.llm.staging import Staging

DEGREE = 30  # neighbours that a node keeps; with 20, graphs of 50,000 random directions lost one neighbour in eight
BLOCK = 256  # nodes that meet at the start
EDGE = "node long, other long, near float"


def _matrix(column: pa.Array) -> np.ndarray:
    """List or nested list column of equal-length vectors as rows."""
    while pa.types.is_list(column.type):
        column = column.flatten()
    return np.asarray(column)


def _edges(node: np.ndarray, other: np.ndarray, near: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(node, pa.int64()), pa.array(other, pa.int64()),
                                       pa.array(near, pa.float32())], ["node", "other", "near"])


def _nearest_of(ids: np.ndarray, vectors: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``keep`` nearest others of each row of a small set."""
    near = vectors @ vectors.T
    near[ids[:, None] == ids[None, :]] = -2
    keep = min(keep, len(ids) - 1)
    if keep < 1:
        return ids[:0], ids[:0], near[:0, 0]
    best = np.argpartition(-near, keep - 1, axis=1)[:, :keep]
    values = np.take_along_axis(near, best, axis=1).ravel()
    real = values > -2
    return np.repeat(ids, keep)[real], ids[best].ravel()[real], values[real]


def _keep_nearest(edges: DataFrame, keep: int, by: str = "node") -> DataFrame:
    order = Window.partitionBy(by).orderBy(F.desc("near"), "other")
    return edges.withColumn("place", F.row_number().over(order)).where(F.col("place") <= keep).drop("place")


def first_meetings(nodes: DataFrame, size: int, seed: int) -> DataFrame:
    """Edges among nodes that lie on the same sides of random hyperplanes."""
    planes = np.random.default_rng(seed).standard_normal((16, size)).astype(np.float32)

    def side(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signs = _matrix(batch.column(1)).reshape(len(batch), size) @ planes.T > 0
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(signs @ (1 << np.arange(16)), pa.int64())],
                                             ["node", "unit", "side"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, vectors = np.asarray(batch.column(0)), _matrix(batch.column(1)).reshape(len(batch), size)
            for first in range(0, len(ids), BLOCK):
                yield _edges(*_nearest_of(ids[first:first + BLOCK], vectors[first:first + BLOCK], DEGREE // 2))

    return (nodes.mapInArrow(side, "node long, unit array<float>, side long")
            .repartitionByRange("side", "node").sortWithinPartitions("side", "node")
            .select("node", "unit").mapInArrow(meet, EDGE))


def introduce(graph: DataFrame, nodes: DataFrame, size: int) -> DataFrame:
    """New edges from each neighbour of a node, in either direction, to the 3 nearest others of them."""
    back = _keep_nearest(graph.select(F.col("other").alias("node"), F.col("node").alias("other"), "near"), DEGREE)
    around = graph.select("node", "other").union(back.select("node", "other")).distinct()
    groups = (around.join(nodes.withColumnRenamed("node", "other"), "other")
              .groupBy("node").agg(F.collect_list(F.struct("other", "unit")).alias("group")).select("group"))

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column(0).flatten()
            ids, vectors = np.asarray(members.field(0)), _matrix(members.field(1)).reshape(-1, size)
            ends = np.cumsum(np.asarray(batch.column(0).value_lengths()))
            found = [_nearest_of(ids[a:b], vectors[a:b], 3) for a, b in zip([0, *ends[:-1]], ends)]
            yield _edges(*map(np.concatenate, zip(*found)))

    return groups.mapInArrow(meet, EDGE)


def build_graph(nodes: DataFrame, size: int, staging: Staging, rounds: int = 3, starts: int = 4) -> DataFrame:
    """(node, other, near): the ``DEGREE`` nearest others found for each of the rows (node, unit)."""
    graph = None
    for seed in range(starts):
        met = first_meetings(nodes, size, seed)
        graph = met if graph is None else graph.union(met)
    graph = staging.write(_keep_nearest(graph.distinct(), DEGREE), "graph")
    for _ in range(rounds):
        graph = staging.write(_keep_nearest(graph.union(introduce(graph, nodes, size)).distinct(), DEGREE), "graph")
        staging.drop("graph", keep_last=1)
    return graph


def _dot(a: str, b: str) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y), F.lit(0.0), lambda s, x: s + x)


def _measured(pairs: DataFrame, size: int) -> DataFrame:
    """(query, other, near) of rows (query, other, of, unit), the last two their unit vectors."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (_matrix(batch.column(i)).reshape(len(batch), size) for i in (2, 3))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(np.einsum("ij,ij->i", a, b), pa.float32())],
                                             ["query", "other", "near"])

    return pairs.select("query", "other", "of", "unit").mapInArrow(measure, "query long, other long, near float")


def search(graph: DataFrame, nodes: DataFrame, queries: DataFrame, size: int, staging: Staging, beam: int = 256,
           steps: int = 5) -> DataFrame:
    """(query, other, near): what a greedy search from each query node finds, its ``beam`` nearest.

    Each step reads the neighbours of all found nodes that it has not read yet.
    """
    asked = queries.join(nodes, "node").select(F.col("node").alias("query"), F.col("unit").alias("of"))
    found = asked.select("query", F.col("query").alias("other"), F.lit(2.0).cast("float").alias("near"), F.lit(False).alias("read"))
    links = graph.select(F.col("node").alias("other"), F.col("other").alias("next"))
    for _ in range(steps):
        fresh = (found.where("not read").join(links, "other").select("query", F.col("next").alias("other")).distinct()
                 .join(found.select("query", "other"), ["query", "other"], "left_anti")
                 .join(nodes.withColumnRenamed("node", "other"), "other").join(asked, "query"))
        fresh = _measured(fresh, size).withColumn("read", F.lit(False))
        found = staging.write(_keep_nearest(found.withColumn("read", F.lit(True)).union(fresh), beam, "query"), "found")
        staging.drop("found", keep_last=1)
    return found.select("query", "other", "near")


def nearest_neighbours(vectors: DataFrame, wanted: Column, staging: Staging, count: int = 5, vec_id: str = "vec_id",
                       embedding: str = "embedding") -> DataFrame:
    """The ``count`` nearest other rows by cosine of every row for which ``wanted`` holds.

    One row per query row and rank: ``query_id, rank, vec_id, score``, ties to
    the smaller id.  Vectors that are null, zero, of another length than most,
    or hold a null or non-finite component take no part, nor do null ids; a
    repeated id counts once, with its first vector in order.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).cast("array<double>").alias("vector"),
                           F.coalesce(wanted, F.lit(False)).alias("wanted"))
            .where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
            .groupBy("vec_id").agg(F.min("vector").alias("vector"), F.max("wanted").alias("wanted")))
    rows = staging.write(rows, "rows")
    length = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = length[0] if length else 1
    rows = rows.where(F.size("vector") == size)

    nodes = staging.write(rows.groupBy("vector").agg(F.min("vec_id").alias("node"), F.max("wanted").alias("wanted"))
                          .withColumn("top", F.array_max(F.transform("vector", F.abs)))
                          .withColumn("scaled", F.transform("vector", lambda x: x / F.col("top")))
                          .withColumn("norm", F.sqrt(_dot("scaled", "scaled")))
                          .select("node", "vector", "wanted", "scaled", "norm",
                                  F.transform("scaled", lambda x: (x / F.col("norm")).cast("float")).alias("unit")), "nodes")
    units = nodes.select("node", "unit")
    found = search(build_graph(units, size, staging), units, nodes.where("wanted").select("node"), size, staging)

    exact = nodes.select("node", "scaled", "norm")
    scored = (found.select("query", "other")
              .join(exact.toDF("query", "a", "a_norm"), "query").join(exact.toDF("other", "b", "b_norm"), "other")
              .select("query", "other", (_dot("a", "b") / (F.col("a_norm") * F.col("b_norm"))).alias("near")))
    member = Window.partitionBy("node").orderBy("vec_id")
    members = (rows.join(nodes.select("node", "vector"), "vector").select("node", "vec_id", "wanted")
               .withColumn("place", F.row_number().over(member)))
    few = members.where(F.col("place") <= count + 1).select(F.col("node").alias("other"), "vec_id")
    order = Window.partitionBy("query").orderBy(F.desc("near"), "vec_id")
    lists = staging.write(scored.join(few, "other").withColumn("place", F.row_number().over(order))
                          .where(F.col("place") <= count + 1).select("query", "vec_id", "near", "place"), "lists")
    asked = rows.where("wanted").join(nodes.select("node", "vector"), "vector").select(
        F.col("vec_id").alias("query_id"), F.col("node").alias("query"))
    ranked = Window.partitionBy("query_id").orderBy("place")
    return (asked.join(lists, "query").where("vec_id != query_id")
            .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", F.col("near").alias("score")))
