"""Mixing sources to target weights: fixed-length blocks drawn by shard and read in pseudorandom order.

Each source's words, document after document, are cut into blocks of equal
length.  Every output shard draws how many of its slots each source fills, the
slots of a source are mapped through a pseudorandom permutation of its blocks
(the last and maybe short one comes first), and slots and blocks meet in a join on the block's index.
"""

from __future__ import annotations

from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from bytemeter.llm.staging import Staging

WEIGHTS = (5, 2, 1)
STREAMS = 1024  # parts in which a source's documents are put in order
SLOTS_PER_TASK = 1 << 17
WORDS = r"[^\x20\x09-\x0D]+"


def targets(sizes: list[int], weights: list[float], total: float, most: float) -> list[float]:
    """Shares of ``total`` by weight, none above ``most`` times its size; the excess is shared again."""
    limits = [most * size for size in sizes]
    share, open_, rest = [0.0] * len(sizes), set(range(len(sizes))), min(total, sum(limits))
    while open_:
        unit = rest / sum(weights[i] for i in open_)
        full = {i for i in open_ if weights[i] * unit >= limits[i]}
        for i in full or open_:
            share[i] = min(limits[i], weights[i] * unit)
        if not full:
            break
        rest -= sum(limits[i] for i in full)
        open_ -= full
    return share


def slots_for(target: float, size: int, block_words: int) -> int:
    """How many blocks of a source come nearest to ``target`` words; at least one if it is positive.

    Every reading of the source begins with its last block, which may be short.
    """
    if target <= 0:
        return 0
    blocks, passes = -(-size // block_words), int(target // size)
    short, rest = size - (blocks - 1) * block_words, target - passes * size
    more = round((rest - short) / block_words) + 1 if rest > short else int(rest > short / 2)
    return max(1, passes * blocks + more)


def draw_shards(slots: list[int], shard_slots: int, seed: int) -> list[list[int]]:
    """Per shard, how many slots each source fills: multinomial over what the sources have left.

    Draws beyond a source's rest go to the sources with most left, so the
    shards together fill each source's slots exactly.
    """
    rng, left, shards = np.random.default_rng(seed), np.array(slots, dtype=np.int64), []
    while left.sum():
        size = min(shard_slots, int(left.sum()))
        drawn = np.minimum(rng.multinomial(size, left / left.sum()), left)
        while (short := size - int(drawn.sum())) > 0:
            i = int(np.argmax(left - drawn))
            drawn[i] += min(short, int((left - drawn)[i]))
        left -= drawn
        shards.append(drawn.tolist())
    return shards


def permuted(index: Column, count: Column, key: Column, rounds: int = 12) -> Column:
    """A pseudorandom permutation of 0 to ``count`` - 1, another for each ``key``.

    Each round pairs every index with a partner and swaps the two or not, by a
    hash that both share.
    """
    def swap_or_not(x: Column, turn: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, turn), count) - x, count)
        return F.when(F.xxhash64(key, turn, F.greatest(x, partner)) % 2 == 0, partner).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), index, swap_or_not)


def _in_order(sized: DataFrame, sources: DataFrame) -> DataFrame:
    """``sized`` with each document's first word in its source's stream of words (``begin``)."""
    own = sized.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    before = Window.partitionBy("source_no", "stream").orderBy("doc_id", "text_key", "row")
    streams = own.groupBy("source_no", "stream").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source_no").orderBy("stream")
    starts = streams.select("source_no", "stream", (F.sum("words").over(earlier) - F.col("words")).alias("first"))
    return (own.withColumn("within", F.sum("size").over(before) - F.col("size"))
            .join(starts, ["source_no", "stream"])
            .withColumn("begin", F.col("first") + F.col("within")).drop("first", "within", "stream", "text_key"))


def _slots(spark, shards: list[list[int]], blocks: list[int], seed: int) -> DataFrame:
    """(source_no, block, pass, shard) of every output slot."""
    rows, used = [], [0] * len(blocks)
    for shard, drawn in enumerate(shards):
        for source, count in enumerate(drawn):
            if count:
                rows.append((shard, source, used[source], used[source] + count, blocks[source]))
                used[source] += count
    schema = "shard long, source_no long, low long, high long, blocks long"
    step = 1 << 14
    chunk = F.explode(F.sequence("low", F.col("high") - 1, F.lit(step).cast("long")))
    each = F.explode(F.sequence("chunk", F.least(F.col("high"), F.col("chunk") + step) - 1))
    # Each task makes its own slots: a given count of tasks, which adaptive execution does not merge.
    slots = (spark.createDataFrame(rows, schema).withColumn("chunk", chunk)
             .repartition(1 + sum(used) // SLOTS_PER_TASK, "source_no", "chunk").withColumn("slot", each))
    place, full = F.col("slot") % F.col("blocks"), F.col("blocks") - 1
    block = F.when(place == 0, full).otherwise(
        permuted(place - 1, F.greatest(full, F.lit(1)), F.xxhash64(F.lit(seed), "source_no")))
    # Never null, so the join need not work it out once more to filter nulls.
    return slots.select("source_no", F.coalesce(block, F.lit(-1)).alias("block"),
                        (F.col("slot") / F.col("blocks")).cast("long").alias("pass"), "shard")


def mix_sources(docs: DataFrame, staging: Staging, share: float = 1.5, most: float = 2.0,
                weights: tuple[float, ...] = WEIGHTS, block_words: int = 64, shards: int = 256, seed: int = 7,
                doc_id: str = "doc_id", text: str = "text", source: str = "source",
                row: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Choose the words of a training mix; returns (documents, pieces).

    Sources in code point order, null last, take ``weights`` in turn.  They
    share ``share`` times all words, none more than ``most`` (a whole number)
    times its own.  ``documents`` has one row per input row: ``row, doc_id,
    source_no, size, source_size, target``.  ``pieces`` has one row per block
    that a document's words fill and slot that takes it: ``row, shard, pass,
    first, length`` with ``first`` counted in the document's words and
    ``pass`` 0 for the source's first reading.

    A null or blank text has no words and is not taken.  Repeated rows each
    count.  The same rows give the same mix.  Only the sources and their
    draws pass through the driver.
    """
    spark = docs.sparkSession
    number = F.col(row) if row else F.monotonically_increasing_id()
    sized = staging.write(docs.select(
        number.alias("row"), F.col(doc_id).cast("long").alias("doc_id"), F.col(source).alias("source"),
        F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(text).alias("text_key")), "sized").withColumn(
        "stream", F.pmod(F.xxhash64("doc_id", "text_key"), F.lit(STREAMS)))

    totals = sized.groupBy("source").agg(F.sum("size")).collect()
    totals.sort(key=lambda r: (r[0] is None, r[0] or ""))
    sizes = [r[1] for r in totals]
    wanted = targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], share * sum(sizes), most)
    blocks = [-(-size // block_words) for size in sizes]
    counts = [slots_for(target, size, block_words) for target, size in zip(wanted, sizes)]
    drawn = draw_shards(counts, max(1, -(-sum(counts) // shards)), seed)

    sources = spark.createDataFrame([(r[0], i, r[1], wanted[i]) for i, r in enumerate(totals)],
                                    "name string, source_no long, source_size long, target double")
    documents = staging.write(_in_order(sized, sources), "documents")
    staging.drop("sized")
    block = F.explode(F.sequence((F.col("begin") / block_words).cast("long"),
                                 ((F.col("begin") + F.col("size") - 1) / block_words).cast("long")))
    low = F.greatest("begin", F.col("block") * block_words)
    high = F.least(F.col("begin") + F.col("size"), (F.col("block") + 1) * block_words)
    pieces = (documents.where("size > 0").select("row", "source_no", "begin", "size", block.alias("block"))
              .select("row", "source_no", "block", (low - F.col("begin")).alias("first"), (high - low).alias("length"))
              # Spark sees the slots' size before they are made and would broadcast them; there is one for every block used.
              .join(_slots(spark, drawn, blocks, seed).hint("merge"), ["source_no", "block"])
              .select("row", "shard", "pass", "first", "length"))
    return documents.drop("begin", "source"), pieces


def words_taken(documents: DataFrame, pieces: DataFrame) -> DataFrame:
    """``documents`` with ``taken``: how many of its words the mix holds, repeats counted."""
    taken = pieces.groupBy("row").agg(F.sum("length").alias("taken"))
    return documents.join(taken, "row", "left").withColumn("taken", F.coalesce("taken", F.lit(0).cast("long")))


def mixed_texts(docs: DataFrame, pieces: DataFrame, row: str, text: str = "text") -> DataFrame:
    """``docs`` as the mix reads them: once per pass, with the words that the pass takes.

    Words keep the white space before them, and a text taken whole stays as it is.
    """
    own = next(name for i in count() if not {name := f"mix_{i}", f"{name}_words"} & set(docs.columns))
    spans = (pieces.groupBy(F.col("row").alias(row), "pass")
             .agg(F.struct(F.sort_array(F.collect_list(F.struct("first", "length"))).alias("spans"),
                           F.sum("length").alias("taken")).alias(own)).drop("pass"))
    words = F.split(text, r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D]+[^\x20\x09-\x0D])")
    cut = F.array_join(F.flatten(F.transform(f"{own}.spans", lambda s: F.slice(
        f"{own}_words", (s["first"] + 1).cast("int"), s["length"].cast("int")))), "")
    return (docs.join(spans, row).withColumn(f"{own}_words", words)
            .withColumn(text, F.when(F.size(f"{own}_words") == F.col(f"{own}.taken"), F.col(text)).otherwise(cut))
            .drop(own, f"{own}_words"))
