"""Scores learned from labelled texts, and token totals, on small made-up rows."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bytemeter.llm import quality, token_lengths, toxicity
from bytemeter.llm.staging import Staging

SCHEMA = "doc_id long, text string, words string, label string, score string"
LABELS = "doc_id long, toxic int, quality int"
ODD = [None, "", " \n\t", "long " * 20_000, "\0 é 一"]


def _docs(spark, texts):
    """Texts numbered from 0, beside columns whose names clash with the operators' own."""
    return spark.createDataFrame([(i, text, "a", "b", "c") for i, text in enumerate(texts)], SCHEMA)


def _sentences(count, rng):
    plain = "river stone garden window letter morning bridge paper winter music table road".split()
    return [" ".join(rng.choice(plain, 12)).capitalize() + "." for _ in range(count)]


def test_a_learned_lexicon_finds_insults_in_held_out_texts(spark):
    # The insult is a word made up for this test.
    rng = np.random.default_rng(1)
    texts = _sentences(400, rng)
    toxic = [i % 4 == 0 for i in range(400)]
    forms = ("grumblort", "GRUMBLORTS", "grumb1ort", "gruмblоrt")
    texts = [f"{text} You {forms[i // 4 % 4]} {text}" if bad else text for i, (text, bad) in enumerate(zip(texts, toxic))]
    texts = [f"{text} The grumblort beetle sleeps." if i % 8 == 1 else text for i, text in enumerate(texts)]
    docs = _docs(spark, texts + ODD)
    labels = spark.createDataFrame([(i, int(bad), None) for i, bad in enumerate(toxic) if i < 300]
                                   + [(None, 1, None), (0, 1, None), (350, None, None), (9999, 1, None)], LABELS)
    lexicon = toxicity.learn_lexicon(docs, labels, Staging(spark, "test"))
    rows = toxicity.score_toxicity(docs, lexicon).orderBy("doc_id").collect()
    assert len(rows) == len(texts) + len(ODD) and all(0 <= r.score <= 1 for r in rows)
    assert [r.score >= 0.3 for r in rows[300:400]] == toxic[300:]
    assert all(r.score < 0.3 and (r.words, r.label) == ("a", "b") for r in rows[400:])


def test_toxicity_counts_words_at_any_white_space():
    automaton = toxicity.Lexicon({"idiot": 2.0}).matcher()
    words = ["idiot"] + ["word"] * 99
    seen = {toxicity.measures(automaton, mark.join(words)) for mark in (" ", "\n", "\t", "\r\n", "   ")}
    assert len(seen) == 1


@pytest.mark.parametrize("labels", [[], [(0, 1, 1)], [(0, 0, 0), (1, 0, 0)]])
def test_without_labels_of_both_kinds_every_text_scores_the_same(spark, labels):
    docs, labels = _docs(spark, ["a river", "a stone", None]), spark.createDataFrame(labels, LABELS)
    lexicon = toxicity.learn_lexicon(docs, labels, Staging(spark, "test"))
    ensemble = quality.learn_quality(docs, labels, Staging(spark, "test"))
    for scored in (toxicity.score_toxicity(docs, lexicon), quality.with_statistics(docs).select(ensemble.score().alias("score"))):
        scores = [r.score for r in scored.collect()]
        assert len(scores) == 3 and len(set(scores)) == 1 and 0 < scores[0] < 1
    empty = docs.where("false")
    assert toxicity.score_toxicity(empty, lexicon).count() == 0 and quality.with_statistics(empty).count() == 0


def test_learned_rules_tell_prose_from_junk_in_held_out_texts(spark):
    rng = np.random.default_rng(2)
    junk = [" ".join(f"{a}{b}||" for a, b in zip(rng.choice(["BUY", "WIN", "TOP"], 12), rng.integers(0, 99, 12)))
            for _ in range(150)]
    texts = [text for pair in zip(_sentences(150, rng), junk) for text in pair]
    docs = _docs(spark, texts + ODD)
    labels = spark.createDataFrame([(i, None, 1 - i % 2) for i in range(200)] + [(None, None, 1), (250, None, None)], LABELS)
    ensemble = quality.learn_quality(docs, labels, Staging(spark, "test"))
    rows = (quality.with_statistics(docs).select("doc_id", "label", "words", ensemble.score().alias("quality"))
            .orderBy("doc_id").collect())
    assert len(rows) == len(texts) + len(ODD) and all(0 <= r.quality <= 1 and r.label == "b" for r in rows)
    assert [r.quality >= 0.5 for r in rows[200:300]] == [True, False] * 50
    assert [round(float(np.expm1(r.words))) for r in rows[300:]] == [0, 0, 0, 20_000, 3]


def test_token_totals_match_every_limit_applied_to_every_text(spark):
    texts = [*_sentences(40, np.random.default_rng(3)), "don't  stop", "a", "a", *ODD]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for kept in (texts, ["a river", "two  stones here"], [None], []):
        lengths = [len(tokenizer.encode(text or "", add_special_tokens=False).ids) for text in kept]
        rows = token_lengths.context_limit_totals(token_lengths.length_histogram(_docs(spark, kept))).collect()
        assert sorted(r.context_limit for r in rows) == sorted({0, *lengths})
        for r in rows:
            over = [n for n in lengths if n > r.context_limit]
            assert (r.documents, r.documents_over, r.tokens_over) == (lengths.count(r.context_limit), len(over), sum(over))
            assert r.kept_tokens == sum(min(n, r.context_limit) for n in lengths)
            assert r.share_within == pytest.approx(1 - len(over) / max(1, len(lengths)))
