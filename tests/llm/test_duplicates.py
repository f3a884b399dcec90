"""Exact and near duplicates against plain Python on small made-up rows."""

import re

from pyspark.sql import functions as F

from bytemeter.llm.components import components
from bytemeter.llm.exact_duplicates import exact_duplicates
from bytemeter.llm.near_duplicates import near_duplicates
from bytemeter.llm.staging import Staging

SCHEMA = "doc_id long, text string, row string, keep string"  # two columns clash with result names
LONG = " ".join(f"w{i % 977}" for i in range(30_000))
ROWS = [(1, "a  b\n c"), (2, " a b c"), (3, "a b c"), (4, None), (5, ""), (6, LONG), (7, LONG + " x"),
        (8, LONG.replace(" ", "\t")), (9, "é" * 5000), (9, "é" * 5000), (None, "a b c"), (None, "alone")]


def _docs(spark, rows=ROWS):
    return spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)


def _groups(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(doc_id)
    return groups


def test_exact_groups_match_plain_comparison(spark):
    weak = lambda block, attempt: F.struct((F.xxhash64(block) % (3 if attempt == 0 else 2**62)).alias("a"), F.lit(0).alias("b"))
    for options in ({}, {"block_bytes": 64, "fingerprint": weak}):
        found = exact_duplicates(_docs(spark), Staging(spark, "test"), **options).collect()
        assert len(found) == len(ROWS)
        expected = sorted((min((i for i in ids if i is not None), default=None) or 0, len(ids))
                          for ids in _groups(ROWS).values())
        assert sorted((r.keep_id or 0, r.group_size) for r in found if r.kept) == expected


def test_near_groups(spark):
    words = [f"n{i}" for i in range(400)]
    edited = [*words[:200], "changed", *words[201:]]
    rows = [(11, " ".join(words)), (12, " ".join(edited)), (13, " ".join(words[:200] + [f"o{i}" for i in range(200)])),
            (14, "Two Words"), (15, "two words"), (16, "two  other"), (17, None), (18, " "), (19, " ".join(words)), (19, " ".join(words))]
    found = near_duplicates(_docs(spark, rows), Staging(spark, "test")).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [
        (11, 11), (12, 11), (13, 13), (14, 14), (15, 14), (16, 16), (17, 17), (18, 18), (19, 11), (19, 11)]
    assert sum(r.kept for r in found) == 6
    assert {r.doc_id: r.n_shingles for r in found}[11] == 398 and {r.doc_id: r.n_shingles for r in found}[17] == 0


def test_empty_tables(spark):
    assert exact_duplicates(_docs(spark, []), Staging(spark, "test")).count() == 0
    assert near_duplicates(_docs(spark, []), Staging(spark, "test")).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    roots = dict(components(spark.createDataFrame(links, "a long, b long"), Staging(spark, "test")).collect())
    assert roots == {i: 0 for i in range(1, 51)} | {i: 100 for i in range(101, 160)}
