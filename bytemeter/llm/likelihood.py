"""How likely a text is: the marginal probability of its words over all their segmentations into pieces.

The pieces are those of a vocabulary file and the most frequent training words,
with probabilities fitted to the training texts.

Documents are read once into chunks that hold their words as codes.  The
words of all chunks are counted, each distinct word gets its probability once,
and each chunk looks its own distinct words up in a join.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bytemeter.llm.lattice import Lattice, Pieces, normalised, vocabulary_pieces, with_words
from bytemeter.llm.staging import Staging
from bytemeter.llm.words import split_words, text_slices

END = ""  # the token that ends a document; no word is empty
WORD_PIECES = 30_000  # most frequent training words that are pieces of their own


def read_chunks(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, training, text) in chunks of two kinds of rows.

    One row holds the chunk's ids, word bounds and word codes; the others,
    with a ``code``, its distinct words and their training counts.
    """
    schema = pa.schema([("chunk", pa.int64()), ("code", pa.int64()), ("word", pa.string()), ("count", pa.int64()),
                        ("ids", pa.list_(pa.int64())), ("training", pa.list_(pa.bool_())),
                        ("starts", pa.binary()), ("codes", pa.binary())])

    def table(rows: int, **columns) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(rows, f.type) for f in schema],
            schema=schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in text_slices(batch, 2):
                starts, codes, words = split_words(part.column(2), lower=True)
                training = np.asarray(part.column(1))
                counts = np.bincount(codes[np.repeat(training, np.diff(starts))], minlength=len(words))
                yield table(len(words), chunk=np.full(len(words), chunk), code=np.arange(len(words)),
                            word=words.cast(pa.string()), count=counts)
                yield table(1, chunk=[chunk], ids=[part.column(0).to_pylist()], training=[training.tolist()],
                            starts=[starts.astype(np.int64).tobytes()], codes=[codes.astype(np.int32).tobytes()])
                chunk += 1

    return docs.mapInArrow(read, "chunk long, code long, word string, count long, ids array<long>, "
                                 "training array<boolean>, starts binary, codes binary")


def refine_pieces(words: DataFrame, pieces: Pieces) -> Pieces:
    """Piece probabilities after one step of expectation maximisation over rows (word, count)."""
    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(pieces)
        for batch in batches:
            sums: dict[tuple[bool, str], float] = defaultdict(float)
            for word, count in zip(*(column.to_pylist() for column in batch.columns)):
                for is_first, piece, share in lattice.expected_pieces(word):
                    sums[is_first, piece] += share * count
            yield pa.RecordBatch.from_arrays([pa.array([k[0] for k in sums], pa.bool_()),
                                              pa.array([k[1] for k in sums], pa.string()),
                                              pa.array(list(sums.values()), pa.float64())], ["is_first", "piece", "n"])

    counted = (words.mapInArrow(expect, "is_first boolean, piece string, n double")
               .groupBy("is_first", "piece").agg(F.sum("n").alias("n")))
    trained = words.agg(F.sum("count")).first()[0] or 0
    before = 10 + trained / 1000  # how many words the probabilities so far count as
    first, later = ({piece: before * math.exp(p) for piece, p in part.items()} for part in pieces[:2])
    known = counted.join(F.broadcast(counted.sparkSession.createDataFrame(
        [(True, p) for p in first] + [(False, p) for p in later], "is_first boolean, piece string")), ["is_first", "piece"])
    for is_first, piece, n in known.collect():
        (first if is_first else later)[piece] += n
    return normalised(first, later, trained + before * math.exp(pieces[2]))


def _with_lattice(words: DataFrame, pieces: Pieces) -> DataFrame:
    """Rows (word, count) with ``log10``: that of the word's marginal probability."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(pieces)
        for batch in batches:
            values = [lattice.log_probability(word) / math.log(10) for word in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(values, pa.float64())], ["word", "count", "log10"])

    return words.mapInArrow(add, "word string, count long, log10 double")


def score_texts(docs: DataFrame, training: Column, staging: Staging, doc_id: str = "doc_id", text: str = "text",
                vocabulary: str | None = None, steps: int = 1) -> DataFrame:
    """Log10 probability of every text under a model of the texts for which ``training`` holds.

    One row per input row: ``doc_id, training, n_tokens, n_known,
    train_tokens, base_score, score``.  Tokens are the words, A to Z
    lower-cased, and one end.  ``base_score`` adds one to every count.  In
    ``score`` a token is the end or a word, which has its marginal probability
    over all its segmentations into the pieces of ``vocabulary`` and frequent
    training words; the probabilities of all possible tokens add up to at most
    one.  A null or blank text is its end alone.  Repeated rows count, and are
    scored, each.
    """
    chunks = staging.write(read_chunks(docs.select(
        F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(training, F.lit(False)).alias("training"), text)), "chunks")
    entries = chunks.where("code is not null").select("chunk", "code", "word", "count")
    chunks = chunks.where("code is null").select("chunk", "ids", "training", "starts", "codes")
    counts = staging.write(entries.groupBy("word").agg(F.sum("count").alias("count")), "counts")
    ends = chunks.agg(F.sum(F.size(F.filter("training", lambda t: t)))).first()[0] or 0
    seen, kinds = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count_if(F.col("count") > 0)).first()
    tokens, kinds = seen + ends, kinds + (ends > 0)

    trained = counts.where("count > 0")
    # Gathered in a task: collecting the limit itself would send so many words of every partition to the driver.
    frequent = dict(trained.orderBy(F.desc("count"), "word").limit(WORD_PIECES)
                    .agg(F.collect_list(F.struct("word", "count"))).first()[0])
    pieces = vocabulary_pieces(vocabulary)
    if frequent:
        pieces = with_words(pieces, frequent)
    for _ in range(steps):
        pieces = refine_pieces(trained, pieces)
    words = staging.write(_with_lattice(counts, pieces), "words")
    staging.drop("counts")
    looked_up = (entries.drop("count").join(words, "word")
                 .select(F.col("chunk").alias("of"), F.col("code").cast("int").alias("code"), "count", "log10"))
    rest = tokens + kinds + 1
    end_score, word_score = math.log10((ends + 1) / (tokens + 2)), math.log10((tokens - ends + 1) / (tokens + 2))

    def score(chunk: pa.Table, found: pa.Table) -> pa.Table:
        row = {name: chunk.column(name)[0] for name in ("ids", "training", "starts", "codes")}
        starts = np.frombuffer(row["starts"].as_buffer(), np.int64)
        codes = np.frombuffer(row["codes"].as_buffer(), np.int32)
        place = found.column("code").to_numpy()
        count, log10 = np.zeros((2, len(place)))
        for values, name in ((count, "count"), (log10, "log10")):
            values[place] = found.column(name).to_numpy()

        def total(of_words: np.ndarray) -> np.ndarray:
            nonempty, out = np.diff(starts) > 0, np.zeros(len(starts) - 1)
            if len(codes):
                out[nonempty] = np.add.reduceat(of_words[codes], starts[:-1][nonempty])
            return out

        size = np.diff(starts)
        base = total(np.log10(count + 1)) + math.log10(ends + 1) - (size + 1) * math.log10(rest)
        return pa.table({
            "doc_id": row["ids"].values, "training": row["training"].values, "n_tokens": size + 1,
            "n_known": total(count > 0).astype(np.int64) + int(ends > 0),
            "train_tokens": np.full(len(size), tokens, np.int64), "base_score": base,
            "score": total(log10) + size * word_score + end_score})

    return (chunks.groupBy("chunk")
            .cogroup(looked_up.groupBy("of"))
            .applyInArrow(score, "doc_id long, training boolean, n_tokens long, n_known long, train_tokens long, "
                                 "base_score double, score double"))
