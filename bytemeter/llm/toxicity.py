"""Toxicity by a weighted lexicon that is learned from labelled documents.

Texts are lower-cased and look-alike letters and digits folded, then an
Aho-Corasick automaton finds all terms in one pass.  A term is the beginning
of a word.  Terms inside an exception phrase do not count.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bytemeter.llm.labelled import labelled_sample, logistic_fit
from bytemeter.llm.staging import Staging

# Letters and digits on the left are read as the Latin letter on the right.
LOOKALIKES = str.maketrans({
    **dict(zip("авеікмнорстухѕјԁӏґ", "abeikmhopctyxsjdlr")),  # Cyrillic
    **dict(zip("αβεικνορτυχ", "abeiknoptux")),  # Greek
    **{chr(0xFF41 + i): chr(97 + i) for i in range(26)},  # full width
    **dict(zip("013457@$", "oieastas")),
})
WORD = re.compile(r"[^\x20\x09-\x0D]+")
SHORTEST, LONGEST = 4, 10  # letters of a term
EVIDENCE = 20.0  # least likelihood ratio statistic of a term or phrase


def fold(text: str) -> str:
    return text.lower().translate(LOOKALIKES)


@dataclass(frozen=True)
class Lexicon:
    """Terms with weights, phrases that excuse them, and the logistic curve of the score."""

    terms: dict[str, float]
    exceptions: tuple[str, ...] = ()
    curve: tuple[float, ...] = (-3.0, 1.0, 1.0)

    def matcher(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for phrase in self.exceptions:
            automaton.add_word(phrase, (len(phrase), None))
        for term, weight in self.terms.items():
            automaton.add_word(term, (len(term), weight))
        if len(automaton):
            automaton.make_automaton()
        return automaton


def hits(automaton: ahocorasick.Automaton, folded: str) -> list[tuple[int, int, float]]:
    """(start, end, weight) of the terms that begin a word and lie in no exception phrase."""
    if not len(automaton):
        return []
    found, excused = [], []
    for last, (length, weight) in automaton.iter(folded):
        start = last + 1 - length
        if start == 0 or not folded[start - 1].isalnum():
            (excused if weight is None else found).append((start, last + 1, weight))
    return [h for h in found if not any(a <= h[0] and h[1] <= b for a, b, _ in excused)]


def measures(automaton: ahocorasick.Automaton, text: str) -> tuple[float, float]:
    """Weight of all hits on a log scale: in all, and per hundred words."""
    folded = fold(text)
    total = sum(weight for _, _, weight in hits(automaton, folded))
    return math.log1p(total), math.log1p(100 * total / len(WORD.findall(folded))) if total else 0.0


def _statistic(a: float, b: float, all_a: int, all_b: int) -> float:
    """Likelihood ratio statistic of ``a`` in ``all_a`` against ``b`` in ``all_b`` documents."""
    both = (a + b) / (all_a + all_b)
    part = lambda k, n: (k * math.log(k / (n * both)) if k else 0) + (
        (n - k) * math.log((n - k) / (n * (1 - both))) if n > k and both < 1 else 0)
    return 2 * (part(a, all_a) + part(b, all_b))


def _beginnings(folded: str) -> set[str]:
    words = {w for w in "".join(c if c.isalnum() else " " for c in folded).split() if len(w) >= SHORTEST}
    return {word[:n] for word in words for n in range(SHORTEST, min(LONGEST, len(word)) + 1)}


def _phrases(automaton: ahocorasick.Automaton, folded: str) -> set[str]:
    """Each hit's whole word with the word before it and with the word after it."""
    phrases = set()
    for start, end, _ in hits(automaton, folded):
        before, after = folded[max(0, start - 40):start].split(" "), folded[start:end + 80].split(" ")
        if len(before) > 1 and before[-2]:
            phrases.add(f"{before[-2]} {after[0]}")
        if len(after) > 2 and after[1]:
            phrases.add(f"{after[0]} {after[1]}")
    return phrases


def _document_counts(sample: DataFrame, parts_of) -> DataFrame:
    """(part, documents) over the sample, summed in each batch first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = parts_of()
        for batch in batches:
            counts = Counter(part for text in batch.column(0).to_pylist() for part in find(fold(text)))
            yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()),
                                              pa.array(list(counts.values()), pa.int64())], ["part", "documents"])

    return (sample.select("text").mapInArrow(count, "part string, documents long")
            .groupBy("part").agg(F.sum("documents").alias("documents")))


def _contrast(sample: DataFrame, label: int, parts_of, least: int = 3) -> dict[str, tuple[int, int]]:
    """Parts found in ``least`` documents with ``label``: their documents with it and without it."""
    own = dict(_document_counts(sample.where(F.col("label") == label), parts_of)
               .where(F.col("documents") >= least).toLocalIterator())
    wanted = lambda: (lambda find: lambda folded: find(folded) & own.keys())(parts_of())
    other = dict(_document_counts(sample.where(F.col("label") != label), wanted).toLocalIterator())
    return {part: (n, other.get(part, 0)) for part, n in own.items()}


def learn_lexicon(docs: DataFrame, labels: DataFrame, staging: Staging, label: str = "toxic",
                  rows: int = 20_000, exceptions: tuple[str, ...] = ()) -> Lexicon:
    """A lexicon from at most ``rows`` labelled documents.

    Terms are word beginnings that mark toxic documents beyond chance; of
    beginnings of each other, the one with the largest weight stays.  Phrases
    around a term that are found in clean documents only are added to
    ``exceptions``.  Without labels of both kinds the lexicon is empty.
    """
    sample = labelled_sample(docs, labels, label, rows, staging)
    sizes = dict(sample.groupBy("label").count().collect())
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        share = (toxic + 0.5) / (toxic + clean + 5)
        return Lexicon({}, exceptions, (math.log(share / (1 - share)), 0.0, 0.0))

    weights = {}
    for term, (a, b) in _contrast(sample, 1, lambda: _beginnings).items():
        weight = math.log((a + 0.5) / (toxic - a + 0.5)) - math.log((b + 0.5) / (clean - b + 0.5))
        if weight > 1 and _statistic(a, b, toxic, clean) >= EVIDENCE:
            weights[term] = round(weight, 6)
    terms: dict[str, float] = {}
    for term in sorted(weights, key=lambda t: (-weights[t], len(t), t)):
        if not any(term.startswith(other) or other.startswith(term) for other in terms):
            terms[term] = weights[term]
    lexicon = Lexicon(terms, tuple(map(fold, exceptions)))

    around = lambda: (lambda automaton: lambda folded: _phrases(automaton, folded))(lexicon.matcher())
    harmless = tuple(sorted(phrase for phrase, (a, b) in _contrast(sample, 0, around).items()
                            if b == 0 and a >= 3))
    lexicon = replace(lexicon, exceptions=lexicon.exceptions + harmless)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = lexicon.matcher()
        for batch in batches:
            rows = [measures(automaton, text) for text in batch.text]
            yield pd.DataFrame(rows, columns=["total", "density"]).assign(label=batch.label.to_numpy())

    seen = sample.mapInPandas(measure, "total double, density double, label int").toPandas()
    seen = seen.sort_values(["total", "density", "label"])
    curve = logistic_fit(seen[["total", "density"]].to_numpy(), seen.label.to_numpy())
    return replace(lexicon, curve=tuple(curve.tolist()))


def score_toxicity(docs: DataFrame, lexicon: Lexicon, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with ``score``: from 0 to 1, the likelihood that a text is toxic.

    Null and empty texts have no hits and get the score of a clean text.
    """
    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = lexicon.matcher()
        base, total, density = lexicon.curve
        for batch in batches:
            seen = np.array([measures(automaton, t or "") for t in batch]).reshape(-1, 2)
            yield pd.Series(1 / (1 + np.exp(-(base + seen @ np.array([total, density])))))

    return docs.withColumn(score, scores(F.coalesce(text, F.lit(""))))
