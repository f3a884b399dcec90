"""Exact duplicates by naming blocks: equal texts, and only they, end in equal integer names.

A text is cut into fixed-size blocks.  The distinct blocks are sorted and
numbered, then adjacent numbers are paired and the distinct pairs numbered in
turn, until each document has one number left.  No hash stands for a text: the
fingerprints that carry blocks to their numbers are checked to be one-to-one.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bytemeter.llm.staging import Staging

NO_PARTNER = -1


def single_spaced(text: Column) -> Column:
    """The text with every run of white space (space, ``\\t`` to ``\\r``) as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"\x20[\x20\x09-\x0D]+|[\x09-\x0D][\x20\x09-\x0D]*", " ")


def block_fingerprint(block: Column, attempt: int) -> Column:
    """128 bits that carry a block to its number; another ``attempt`` gives another function."""
    return F.struct(F.xxhash64(block, F.lit(2 * attempt)).alias("a"), F.xxhash64(block, F.lit(2 * attempt + 1)).alias("b"))


def _cut(text: Column, size: int) -> Column:
    """The UTF-8 bytes of a text in blocks of ``size``; an empty text is one empty block."""
    whole = text.cast("binary")
    last = F.greatest(F.lit(0), F.ceil(F.octet_length(text) / size).cast("int") - 1)
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.substring(whole, i * size + 1, F.lit(size)))


def _numbered(distinct: DataFrame, *order: str) -> DataFrame:
    """Distinct rows sorted into integer names; to be written before it is used, so the numbers stay."""
    return distinct.sortWithinPartitions(*order).withColumn("name", F.monotonically_increasing_id())


def _first_names(docs: DataFrame, size: int, fingerprint: Callable[[Column, int], Column],
                 staging: Staging) -> tuple[DataFrame, DataFrame]:
    """Every row with its blocks' fingerprints, and the number of each distinct block."""
    attempt = 0
    while True:
        keys = staging.write(docs.select(
            "row", "doc_id", F.sha2("text", 256).alias("text_sha256"),
            F.transform(_cut(F.col("text"), size), lambda b: fingerprint(b, attempt)).alias("blocks")), "keys")
        blocks = docs.select(F.explode(_cut(F.col("text"), size)).alias("block"))
        names = staging.write(_numbered(
            blocks.groupBy(fingerprint(F.col("block"), attempt).alias("block_key"))
            .agg(F.min("block").alias("block"), F.max("block").alias("other")), "block", "block_key")
            .select("block_key", "name", (F.col("block") != F.col("other")).alias("shared")), "names")
        if names.where("shared").isEmpty():
            return keys, names.select("block_key", "name")
        attempt += 1


def exact_duplicates(docs: DataFrame, staging: Staging, doc_id: str = "doc_id", text: str = "text",
                     row: str | None = None, block_bytes: int = 4096,
                     fingerprint: Callable[[Column, int], Column] = block_fingerprint) -> DataFrame:
    """Group rows whose texts are equal once white space is single-spaced.

    One row per input row: ``row, doc_id, keep_id, group_size, kept,
    text_sha256``.  ``keep_id`` is the group's smallest ``doc_id`` and ``kept``
    marks the one row that stays, also among rows that repeat that id; null
    ids come last.  A null text counts as empty.  ``row`` names a column of
    unique row numbers; without it, rows are numbered here.
    """
    number = F.col(row) if row else F.monotonically_increasing_id()
    docs = docs.select(number.alias("row"), F.col(doc_id).cast("long").alias("doc_id"),
                       single_spaced(F.col(text)).alias("text"))
    keys, names = _first_names(docs, block_bytes, fingerprint, staging)

    most = keys.agg(F.max(F.size("blocks"))).first()[0] or 0
    level = staging.write(
        keys.select("row", F.size("blocks").alias("left"), F.posexplode("blocks").alias("place", "block_key"))
        .join(names, "block_key").select("row", "left", "place", "name"), "level")
    named, depth = [], 0
    while True:
        named.append(level.where("left = 1").select("row", F.lit(depth).alias("depth"), "name"))
        if most <= 1:
            break
        of = lambda side: F.max(F.when(F.col("place") % 2 == side, F.col("name")))
        pairs = (level.where("left > 1")
                 .groupBy("row", ((F.col("left") + 1) / 2).cast("int").alias("left"), (F.col("place") / 2).cast("int").alias("place"))
                 .agg(of(0).alias("one"), F.coalesce(of(1), F.lit(NO_PARTNER)).alias("two")))
        names = staging.write(_numbered(pairs.select("one", "two").distinct(), "one", "two"), "names")
        level = staging.write(pairs.join(names, ["one", "two"]).select("row", "left", "place", "name"), "level")
        most, depth = (most + 1) // 2, depth + 1

    rows = keys.drop("blocks").join(reduce(DataFrame.union, named), "row")
    groups = staging.write(
        rows.groupBy("depth", "name").agg(
            F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "row")).alias("keep"),
            F.count("*").alias("group_size")), "groups")
    return rows.join(groups, ["depth", "name"]).select(
        "row", "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
        (F.col("keep.row") == F.col("row")).alias("kept"), "text_sha256")
