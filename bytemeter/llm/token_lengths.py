"""Totals of encoded documents for every context limit, from one exact length histogram."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bytemeter.llm.words import split_words, word_encoder


def length_histogram(docs: DataFrame, text: str = "text", vocabulary: str | None = None) -> DataFrame:
    """(tokens, documents): how many documents encode to each length.

    A null or blank text has length 0.  Every text is encoded whole; each
    batch sends on one row per length.
    """
    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(vocabulary)
        for batch in batches:
            starts, codes, words = split_words(batch.column(0))
            _, bounds = encoder.encode(words.to_pylist())
            before = np.concatenate([[0], np.cumsum(np.diff(bounds)[codes])])
            sizes, documents = np.unique(np.diff(before[starts]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(sizes, pa.int64()), pa.array(documents, pa.int64())],
                                             ["tokens", "documents"])

    return (docs.select(text).mapInArrow(lengths, "tokens long, documents long")
            .groupBy("tokens").agg(F.sum("documents").alias("documents")))


def context_limit_totals(histogram: DataFrame) -> DataFrame:
    """What a context limit of 0 and of each occurring length keeps; one row per limit.

    ``documents_over`` and ``tokens_over`` are the suffix sums: documents
    longer than the limit and all their tokens.  ``kept_tokens`` is the total
    when every document is cut at the limit, and ``share_within`` the share
    of documents that need no cut, so the smallest limit with a share of at
    least ``q`` is the ``q`` quantile of the lengths.  For a limit between
    two rows, take the lower row's ``kept_tokens`` and add its
    ``documents_over`` for each further token.

    The window runs over one row per distinct length, not over documents.
    Without documents there is the row of limit 0 alone, and its share is 1.
    """
    nothing = histogram.sparkSession.range(1).select(F.lit(0).cast("long").alias("tokens"), F.lit(0).cast("long").alias("documents"))
    histogram = histogram.union(nothing).groupBy("tokens").agg(F.sum("documents").alias("documents"))
    down = Window.orderBy(F.desc("tokens")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = histogram.select(
        "tokens", "documents", (F.sum("documents").over(down) - F.col("documents")).alias("documents_over"),
        (F.sum(F.col("tokens") * F.col("documents")).over(down)
         - F.col("tokens") * F.col("documents")).alias("tokens_over"))
    every = histogram.agg(F.sum("documents").alias("all_documents"),
                          F.sum(F.col("tokens") * F.col("documents")).alias("all_tokens"))
    return sums.join(F.broadcast(every)).select(
        F.col("tokens").alias("context_limit"), "documents", "documents_over", "tokens_over",
        (F.col("all_tokens") - F.col("tokens_over") + F.col("tokens") * F.col("documents_over")).alias("kept_tokens"),
        (1 - F.coalesce(F.try_divide("documents_over", "all_documents"), F.lit(0.0))).alias("share_within"))
