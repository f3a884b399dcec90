"""Hard negatives for contrastive training, by Fagin's threshold algorithm.

For each anchor, its positives are the nearest rows of its own label, and the
hard negatives of a positive are the nearest rows of other labels whose score
lies in a window below the positive's.  The rows are dealt out in blocks, each
with one list per dimension in order of that component.  An anchor reads the
lists from the end that its component's sign favours and scores what it meets.
The components last read bound the score of everything unread, so it stops once
that bound is strictly below all that can still enter its results.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bytemeter.llm.staging import Staging

LARGEST = 2.0 ** 26  # integer components beyond it count as it
BLOCK = 4096  # rows of a block on average
ANCHORS = 4096  # anchors that are searched for together, on average
FIRST_READ = 32  # entries of each list that are read at once, at the start; each further read doubles the depth
LOWEST, HIGHEST = -2**63, 2**63 - 1


class SortedLists:
    """Integer vectors with one list per dimension, in order of that component."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        rising = np.argsort(vectors, axis=0, kind="stable").T
        self.lists = np.stack([rising, rising[:, ::-1]])
        self.dimensions = np.arange(vectors.shape[1])
        self.largest = int(np.abs(vectors).max(initial=0))
        self.floats = vectors.astype(np.float64)

    def nearest(self, anchor: np.ndarray, allowed: np.ndarray, windows: list[tuple[int, int]],
                count: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per window (low, high): places and scores of the ``count`` best allowed rows with a score in it.

        Higher scores come first, ties by smaller id.
        """
        exact = self.largest * int(np.abs(anchor).max(initial=0)) * len(anchor) < 2**53
        vectors, weights = (self.floats, anchor.astype(np.float64)) if exact else (self.vectors, anchor)
        side, size = (anchor > 0).astype(np.intp), len(self.ids)
        seen, scores, depth = np.zeros(size, dtype=bool), np.zeros(size, dtype=np.int64), 0
        met = seen.copy()
        while depth < size:
            upto = min(size, max(FIRST_READ, 2 * depth))
            seen[self.lists[side, self.dimensions, depth:upto]] = True
            depth = upto
            fresh = np.flatnonzero(seen & ~met)
            scores[fresh] = vectors[fresh] @ weights
            met[fresh] = True
            bound = int(vectors[self.lists[side, self.dimensions, depth - 1], self.dimensions] @ weights)
            if all(self._complete(scores[met & allowed], bound, window, count) for window in windows):
                break
        found = []
        for low, high in windows:
            places = np.flatnonzero(met & allowed & (scores >= low) & (scores <= high))
            best = places[np.lexsort((self.ids[places], -scores[places]))[:count]]
            found.append((best, scores[best]))
        return found

    @staticmethod
    def _complete(scores: np.ndarray, bound: int, window: tuple[int, int], count: int) -> bool:
        """Whether no row with a score of ``bound`` or less can change a window's best ones."""
        low, high = window
        if bound < low or low > high:
            return True
        inside = scores[(scores >= low) & (scores <= high)]
        return len(inside) >= count and bound < np.partition(inside, -count)[-count]


def _search(asked: DataFrame, rows: DataFrame, blocks: int, groups: int, same_label: bool, count: int) -> DataFrame:
    """(anchor_id, window, vec_id, score): the best of every block of ``rows`` for each window of ``asked``.

    Every group of anchors meets every block once.
    """
    def matrix(table: pa.Table) -> np.ndarray:
        return np.asarray(table.column("vector").combine_chunks().flatten(), dtype=np.int64).reshape(len(table), -1)

    def search(anchors: pa.Table, block: pa.Table) -> pa.Table:
        out = [[np.zeros(0, dtype=np.int64)] for _ in range(4)]
        if len(anchors) and len(block):  # a side without rows has no columns either
            ids = block.column("vec_id").to_numpy()
            lists = SortedLists(ids, block.column("label").to_numpy(), matrix(block))
            for own, label, vector, windows in zip(anchors.column("anchor_id").to_pylist(), anchors.column("own_label").to_pylist(),
                                                   matrix(anchors), anchors.column("windows").to_pylist()):
                allowed = (lists.labels == label) & (ids != own) if same_label else lists.labels != label
                found = lists.nearest(vector, allowed, [(w["low"], w["high"]) for w in windows], count)
                for i, (places, scores) in enumerate(found):
                    for column, values in zip(out, (np.full(len(places), own), np.full(len(places), i), ids[places], scores)):
                        column.append(values)
        return pa.table(dict(zip(("anchor_id", "window", "vec_id", "score"), map(np.concatenate, out))))

    place = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    left = (asked.select("vec_id", "label", "vector", "windows", place(groups), every(blocks))
            .toDF("anchor_id", "own_label", "vector", "windows", "group", "of"))
    right = rows.select("vec_id", "label", "vector", every(groups).alias("one"), place(blocks).alias("other"))
    return (left.groupBy("group", "of").cogroup(right.groupBy("one", "other"))
            .applyInArrow(search, "anchor_id long, window long, vec_id long, score long"))


def _first(found: DataFrame, count: int, *by: str) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def integer_vectors(vectors: DataFrame, scale: int, vec_id: str, label: str, embedding: str, anchors: Column) -> DataFrame:
    """(vec_id, label, vector, anchor) of the rows that take part, components as ``floor(scale * x)``."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    value = lambda x: F.floor(F.greatest(F.least(x * scale, F.lit(LARGEST)), F.lit(-LARGEST))).cast("int")
    return (vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(label).cast("long").alias("label"),
                           F.col(embedding).cast("array<double>").alias("vector"), F.coalesce(anchors, F.lit(False)).alias("anchor"))
            .where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & (F.size("vector") > 0))
            .select("vec_id", F.struct(F.transform("vector", value).alias("vector"), "label").alias("row"), "anchor")
            .groupBy("vec_id").agg(F.min("row").alias("row"), F.max("anchor").alias("anchor"))
            .select("vec_id", "row.label", "row.vector", "anchor"))


def mine_hard_negatives(vectors: DataFrame, anchors: Column, staging: Staging, positives: int = 5, negatives: int = 10,
                        low_percent: int = 30, high_percent: int = 90, scale: int = 256, vec_id: str = "vec_id",
                        label: str = "label", embedding: str = "embedding") -> DataFrame:
    """The hard negatives of every anchor and positive; ``anchors`` says which rows are anchors.

    A score is the integer inner product of two vectors scaled by ``scale`` and
    rounded down.  An anchor's positives are the best ``positives`` other rows
    of its label.  For each, the result has the best ``negatives`` rows of
    other labels that score between ``low_percent`` and ``high_percent`` of
    the positive: ``anchor_id, positive_id, rank`` (from 1), ``negative_id,
    positive_score, negative_score``.  Higher scores come first, ties by
    smaller id.

    Rows with a null id or label take no part, nor do vectors that are null,
    empty, of another length than most, or hold a null or non-finite
    component.  A repeated id counts once, with its first vector in order.
    """
    rows = staging.write(integer_vectors(vectors, scale, vec_id, label, embedding, anchors), "rows")
    lengths = rows.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"), F.count_if("anchor").alias("anchors"))
    most = lengths.orderBy(F.desc("n"), "size").first()
    size, count, asked = most or (1, 0, 0)
    rows = rows.where(F.size("vector") == size)
    blocks, groups = max(1, -(-count // BLOCK)), max(1, -(-asked // ANCHORS))

    window = lambda low, high: F.struct(low.cast("long").alias("low"), high.cast("long").alias("high"))
    all_scores = F.array(window(F.lit(LOWEST), F.lit(HIGHEST)))
    anchor_rows = rows.where("anchor")
    nearest = _search(anchor_rows.withColumn("windows", all_scores), rows, blocks, groups, True, positives)
    chosen = staging.write(
        _first(nearest, positives, "anchor_id").groupBy("anchor_id")
        .agg(F.sort_array(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("positives")), "positives")

    ceiling = lambda value: -F.floor(-value / 100)
    exact = lambda p, percent: p["score"].cast("decimal(20,0)") * percent
    limits = F.transform("positives", lambda p: window(ceiling(exact(p, low_percent)), F.floor(exact(p, high_percent) / 100)))
    asked_rows = anchor_rows.join(chosen, F.col("vec_id") == F.col("anchor_id")).withColumn("windows", limits)
    found = _search(asked_rows, rows, blocks, groups, False, negatives)
    positive = F.get("positives", F.col("window").cast("int"))
    return (_first(found, negatives, "anchor_id", "window").join(chosen, "anchor_id")
            .select("anchor_id", positive["vec_id"].alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"),
                    positive["score"].alias("positive_score"), F.col("score").alias("negative_score")))
