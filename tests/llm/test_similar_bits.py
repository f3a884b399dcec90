"""SimHash fingerprints and their groups against plain Python."""

import re

import numpy as np
import xxhash

from bytemeter.llm import similar_bits
from bytemeter.llm.staging import Staging

SCHEMA = "doc_id long, text string, row string, fingerprint string, leaf string"  # the last three clash with the operator's own


def _fingerprint(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _roots(values, distance):
    roots = list(range(len(values)))
    for i, a in enumerate(values):
        for j, b in enumerate(values[:i]):
            if (a ^ b).bit_count() <= distance:
                roots = [roots[j] if r == roots[i] else r for r in roots]
    return roots


def test_fingerprints_of_odd_and_long_texts(monkeypatch):
    monkeypatch.setattr(similar_bits, "PIECE_BYTES", 50)  # so that long texts are read in parts
    texts = [None, "", " \n", "One", "a b\tc", "ÀB c\x0bD e", "same same same same same", " ".join(f"W{i % 90}" for i in range(700)),
             "x" * 200 + " y z", "one two three four five"]
    for text in texts:
        assert similar_bits.simhash(None if text is None else text.encode()) == _fingerprint(text), text


def test_groups_match_brute_force_in_deep_trees_and_small_blocks(spark, monkeypatch):
    rng = np.random.default_rng(8)
    values = rng.integers(0, 2**64, 500, dtype=np.uint64)
    for size in (300, 300):  # a dense group, and chains of it
        base = values[rng.integers(0, len(values), size)]
        for _ in range(4):
            base = base ^ (np.uint64(1) << rng.integers(0, 64, size, dtype=np.uint64))
        values = np.concatenate([values, base])
    flips = rng.integers(0, 64, (400, 3), dtype=np.uint64)
    values = np.unique(np.concatenate([values, values[0] ^ np.bitwise_xor.reduce(np.uint64(1) << flips, axis=1)]))
    for leaf, block in ((4000, 16_384), (20, 50)):
        monkeypatch.setattr(similar_bits, "LEAF", leaf)
        monkeypatch.setattr(similar_bits, "BLOCK", block)
        table = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint long")
        links = similar_bits.fingerprint_links(table, Staging(spark, "test")).collect()
        place = {int(v): i for i, v in enumerate(values.view(np.int64))}
        own = list(range(len(values)))
        for u, v in links:
            assert int(values[place[u]] ^ values[place[v]]).bit_count() <= 4
            a, b = own[place[u]], own[place[v]]
            own = [a if r == b else r for r in own]
        expected = _roots([int(v) for v in values], 4)
        assert len(set(zip(own, expected))) == len(set(own)) == len(set(expected))


def test_documents_are_grouped_with_their_smallest_id(spark):
    long = [f"w{i}" for i in range(3000)]
    rows = [(5, " ".join(long)), (3, " ".join(long[:-1])), (9, " ".join(long[::-1])), (9, " ".join(long[::-1])), (8, None), (7, " "),
            (None, "alone here"), (None, " ".join(long))]
    docs = spark.createDataFrame([(*r, "x", "y", "z") for r in rows], SCHEMA)
    found = similar_bits.similar_fingerprints(docs, Staging(spark, "test")).collect()
    prints = {i: f"{_fingerprint(text):016x}" for i, text in rows if i}
    assert all(r.fingerprint == prints[r.doc_id] for r in found if r.doc_id)
    assert (int(prints[5], 16) ^ int(prints[3], 16)).bit_count() <= 4
    key = lambda pair: tuple(-1 if v is None else v for v in pair)
    assert sorted(((r.doc_id, r.component_id) for r in found), key=key) == [
        (None, None), (None, 3), (3, 3), (5, 3), (7, 7), (8, 7), (9, 9), (9, 9)]
    assert sum(r.kept for r in found) == 4
    assert similar_bits.similar_fingerprints(docs.limit(0), Staging(spark, "test")).count() == 0
