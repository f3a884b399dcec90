"""Packing, mixing, scoring and searching on small made-up rows."""

import math
import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bytemeter.llm import lattice, mixing, neighbours, packing, secrets, toxicity
from bytemeter.llm.likelihood import score_texts
from bytemeter.llm.staging import Staging

SCHEMA = "doc_id long, text string, source string"
TEXTS = ["Hello, World! ΟΔΟΣ", None, " ", "don't <|endoftext|> stop\0 here", "naïve é 12345  x", "word " * 5000]


def test_packed_ids_are_the_tokenizers_and_fill_sequences(spark):
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(TEXTS)], SCHEMA)
    rows = packing.pack_documents(docs, with_ids=True).orderBy("doc_id", "start").collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for i, text in enumerate(TEXTS):
        own = [r for r in rows if r.doc_id == i]
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in own]).tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert all(zlib.crc32(r.ids) == r.ids_crc32 for r in own)
    for sequence in {r.sequence_id for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 2048 and at & (at - 1) == 0


def test_packing_cuts_only_to_fill_gaps_and_never_leaves_an_end_alone():
    rng = np.random.default_rng(5)
    for capacity, most in ((2, 9), (8, 5), (64, 3), (64, 200), (2048, 5000)):
        for documents in (1, 2, 7, 1500):
            sizes = rng.integers(2, most, documents, endpoint=True).tolist()
            bins = packing.HarmonicBins(capacity, 0)
            rows = [row for i, n in enumerate(sizes) for row in bins.add((i, n), np.arange(n))] + bins.finish()
            ids = [[] for _ in sizes]
            lengths = {}
            for (i, n), start, part, sequence, offset in sorted(rows, key=lambda r: (r[3], r[4])):
                assert part.tolist() == list(range(start, start + len(part))) and part.tolist() != [n - 1]
                assert offset == lengths.get(sequence, 0)
                lengths[sequence] = offset + len(part)
                ids[i] += part.tolist()
            assert [sorted(own) for own in ids] == [list(range(n)) for n in sizes]
            assert sum(length < capacity for length in lengths.values()) < capacity.bit_length()
            assert all(length <= capacity and length & length - 1 == 0 for length in lengths.values())
            assert len(rows) <= sum(-(-n // capacity) for n in sizes) + 2 * len(lengths)


def test_small_sources_keep_their_share_of_the_mix(spark):
    rows = [(i, "word " * 100, "a") for i in range(50)] + [(50, "word " * 10, "b"), (51, "word " * 70, "c")]
    mix = mixing.mix_sources(spark.createDataFrame(rows, SCHEMA), Staging(spark, "test"))
    taken = {r.doc_id: (r.taken, r.target) for r in mixing.words_taken(*mix).collect()}
    assert taken[50] == (20, 20) and taken[51] == (140, 140)
    assert abs(sum(taken[i][0] for i in range(50)) - taken[0][1]) <= 32


def test_mix_meets_targets_and_texts_hold_the_words_taken(spark):
    rows = [(i, " ".join(f"w{i}.{j}" for j in range(i % 90)), "abc"[i % 3] if i % 7 else None) for i in range(600)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("n", F.monotonically_increasing_id())
    docs = Staging(spark, "test").write(docs, "docs")
    documents, pieces = mixing.mix_sources(docs, Staging(spark, "test"), block_words=16, row="n")
    taken = mixing.words_taken(documents, pieces).collect()
    for source in {r.source_no for r in taken}:
        own = [r for r in taken if r.source_no == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 64
    assert all(r.taken <= 2 * r.size for r in taken)
    words = [w for r in mixing.mixed_texts(docs, pieces, "n").collect() for w in r.text.split()]
    assert len(words) == sum(r.taken for r in taken) and set(words) <= {w for r in rows for w in r[1].split()}


def test_permutation_is_one_to_one(spark):
    for n in (1, 2, 7, 100):
        got = spark.range(n).select(mixing.permuted(F.col("id"), F.lit(n).cast("long"), F.lit(5))).collect()
        assert sorted(r[0] for r in got) == list(range(n))


def test_lattice_sums_all_segmentations():
    pieces = lattice.normalised({"": 1.0, "a": 2.0, "ab": 1.0}, {"a": 1.0, "b": 3.0, "ab": 2.0}, 2.0)
    first, later, end = pieces
    total = math.exp(first["ab"]) + math.exp(first["a"] + later["b"]) + math.exp(first[""]) * (
        math.exp(later["ab"]) + math.exp(later["a"] + later["b"]))
    model = lattice.Lattice(pieces)
    assert math.isclose(model.log_probability("ab"), math.log(total) + end)
    assert math.isclose(sum(n for is_first, _, n in model.expected_pieces("ab") if is_first), 1)
    assert math.isfinite(model.log_probability("一" * 3000))


def test_likelihood_base_matches_plain_counts(spark):
    texts = ["The the cat", "the dog", None, "zebra the"]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], SCHEMA)
    rows = {r.doc_id: r for r in score_texts(docs, F.col("doc_id") < 3, Staging(spark, "test")).collect()}
    count = {"the": 3, "cat": 1, "dog": 1, "": 3}
    for i, text in enumerate(texts):
        tokens = (text or "").lower().split() + [""]
        assert math.isclose(rows[i].base_score, sum(math.log10((count.get(t, 0) + 1) / (8 + 5)) for t in tokens))
        assert rows[i].n_known == sum(t in count for t in tokens) and rows[i].score < 0


def test_longer_unseen_words_are_less_likely(spark):
    docs = spark.createDataFrame([(0, "the cat", "s"), (1, "一" * 100, "s"), (2, "一" * 200, "s")], SCHEMA)
    rows = score_texts(docs, F.col("doc_id") < 1, Staging(spark, "test")).collect()
    score = {r.doc_id: r.score for r in rows}
    assert 1.9 < score[2] / score[1] < 2.1


def test_next_token_probabilities_add_up_to_at_most_one(spark):
    words = ["hello", *"abcdefghijklmnopqrstuvwxyz", "the", "hell", "hello!", "o"]
    docs = spark.createDataFrame([(-1 - i, "hello", "s") for i in range(50)] + [(0, None, "s")] + [
        (i, word, "s") for i, word in enumerate(words, 1)], SCHEMA)
    score = {r.doc_id: 10 ** r.score for r in score_texts(docs, F.col("doc_id") < 0, Staging(spark, "test")).collect()}
    end = score[0]
    assert 0.4 < end < 0.6 and 0.9 < end + sum(score[i] / end for i in range(1, len(words) + 1)) <= 1


def test_random_strings_are_found_beside_known_forms(spark):
    # The credentials are made up for this test.
    ordinary = [("_".join(["user", "account", w]), False) for w in ("table", "reader", "settings", "number")] * 5
    mixed = [(f"q{i}Zx{i * 7919 % 1000}Kf{i * 31 % 97}Wv{i}Jp", True) for i in range(40)]
    ratios = secrets.train(spark.createDataFrame(ordinary + mixed, "value string, secret boolean"))
    text = "é password = 'abcdefgh12345' q7Zx93Kf21Wv8Jp55Zx user_account_number_1 token=short"
    found = secrets.find_secrets(spark.createDataFrame([(text,), (None,)], "text string"), ratios).select(
        secrets.written(F.col("found"))).collect()
    start = text.index("q7Zx")
    assert [r[0] for r in found] == [f"assign:2:{text.index('12345') + 5},random:{start}:{start + 19}", ""]


def test_random_strings_are_found_within_paths_and_after_names(spark):
    # The credentials are made up for this test.
    words = ("example", "services", "incoming", "hooks", "storage", "account", "credential", "reader", "settings")
    ordinary = [(mark.join((a, b, c)), False) for mark in "_/" for a in words for b in words for c in words]
    ordinary += [(value.upper(), False) for value, _ in ordinary] + [(f"{i}/{i * 7}", False) for i in range(1000)]
    rng = np.random.default_rng(3)
    letters = list("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789")
    mixed = [("".join(rng.choice(letters, 24)), True) for _ in range(2000)]
    ratios = secrets.train(spark.createDataFrame(ordinary + mixed, "value string, secret boolean"))
    one, two = "q7Zx93KfT21Wv8Jp55ZxLm4R", "Hy6Gt0PqXw82NbVc3ZsKd9Uj"
    texts = [f"https://example.com/services/incoming/hooks/{one}", f"storage_account_credential={one}",
             f"/hooks/{one}/incoming/services/account/{two}/settings", f"{'0123456789abcdef' * 2}/{one}",
             "https://example.com/services/incoming/hooks/reader_settings", "qZxKfTWvJpZxLmRHyGtPqXwN", "-" * 40 + "reader"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i long, text string")
    found = {r.i: [r.text[s.start:s.end] for s in r.found if s.kind == 3]
             for r in secrets.find_secrets(docs, ratios).collect()}
    assert [len(found[i]) for i in range(7)] == [1, 1, 2, 1, 0, 1, 0]
    assert all(one in found[i][0] and "services" not in found[i][0] for i in range(4)) and two in found[2][1]


def test_toxicity_folds_lookalikes_and_honours_exceptions():
    automaton = toxicity.Lexicon({"idiot": 2.0}, ("idiot proof",)).matcher()
    count = lambda text: len(toxicity.hits(automaton, toxicity.fold(text)))
    assert [count(t) for t in ("1d10t!", "an ІDIOTS", "xidiot", "idiot proof", "")] == [1, 1, 0, 0, 0]


def test_neighbours_with_copies_and_odd_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((400, 8)).round(3).tolist()
    rows = [(i, v) for i, v in enumerate(vectors)] + [(400 + i, vectors[0]) for i in range(20)]
    odd = [(500, None), (550, [0.0] * 8), (600, [float("nan")] * 8), (650, [1.0, None] * 4)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, F.col("vec_id") % 50 == 0, Staging(spark, "test")).collect()
    ids, unit = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 401, 50):
        near = unit @ unit[query]
        best = [i for i in np.lexsort((ids, -near.round(12))) if i != query][:5]
        got = [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == query]
        hits += len(set(got) & set(best))
    assert hits >= 0.9 * 45 and len(found) == 45


def test_mixing_joins_slots_by_a_shuffle_and_keeps_columns_of_any_name(spark):
    docs = spark.createDataFrame([(i, f"a{i} b  c\nd" * (i + 1), "s", i, "x", "y") for i in range(30)],
                                 SCHEMA + ", taken int, words string, pass string")
    staging = Staging(spark, "test")
    docs = staging.write(docs.withColumn("n", F.monotonically_increasing_id()), "docs")
    _, pieces = mixing.mix_sources(docs, staging, row="n")
    plan = pieces._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    mixed = mixing.mixed_texts(docs, pieces, "n")
    assert sorted(mixed.columns) == sorted(docs.columns)
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert all(r.text in texts[r.doc_id] and (r.taken, r.words, r["pass"]) == (r.doc_id, "x", "y") for r in mixed.collect())


def test_expected_pieces_of_short_and_long_words_follow_one_rule():
    pieces = lattice.normalised({"": 1.0, "a": 2.0, "ab": 1.0}, {"a": 1.0, "b": 3.0, "ab": 2.0, "bab": 1.0}, 2.0)
    model = lattice.Lattice(pieces)
    for word in ("ab", "xab", "é", "ababab?bab", "ab" * lattice.SHORT):
        short, long = (sorted(found) for found in (model._expected_short(word), model._expected_long(word)))
        assert [p[:2] for p in short] == [p[:2] for p in long]
        assert [p[2] for p in short] == pytest.approx([p[2] for p in long])
        assert sum(len(piece) * share for _, piece, share in short) == pytest.approx(len(word))
