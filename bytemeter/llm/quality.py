"""Text quality by a sparse rule ensemble over statistics of a text.

Shallow trees propose conjunctive rules, a lasso logistic regression keeps and
weighs the useful ones, and the kept rules become one Spark column expression.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bytemeter.llm.labelled import labelled_sample
from bytemeter.llm.staging import Staging
from bytemeter.llm.words import split_words

# Share of a text's words that match each pattern.
WORD_KINDS = {"no_letter": r"^[^\pL]+$", "with_digit": r"\pN", "upper": r"^[^\p{Ll}]*\p{Lu}[^\p{Ll}]*\p{Lu}[^\p{Ll}]*$",
              "capital": r"^\p{Lu}\p{Ll}", "marks": r"[^\pL\pN]{2}", "ends_sentence": r"[.!?]$", "long": r".{25}"}
STATISTICS = ("words", "word_length", "distinct", "repeated", "line_words", *WORD_KINDS)


def measure(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` for each text; a text without words has zeros."""
    starts, codes, words = split_words(texts)
    count = np.diff(starts)
    some = np.maximum(count, 1)

    def share(of_words: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0.0], np.cumsum(of_words, dtype=np.float64)])[starts]) / some

    again = np.concatenate([[False], codes[1:] == codes[:-1]])[:len(codes)]
    owner = np.repeat(np.arange(len(count)), count)
    seen = np.sort(owner * np.int64(max(1, len(words))) + codes)
    new = np.concatenate([[True], seen[1:] != seen[:-1]])[:len(seen)]
    lines = np.asarray(pc.fill_null(pc.count_substring(texts, "\n"), 0)) + 1
    kinds = [share(np.asarray(pc.match_substring_regex(words, pattern))[codes]) for pattern in WORD_KINDS.values()]
    return np.column_stack([np.log1p(count), share(np.asarray(pc.utf8_length(words))[codes]), share(new), share(again),
                            np.log1p(count / lines), *kinds])


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the statistics in place of the text and of columns that have their names."""
    others = [name for name in docs.columns if name != text and name.lower() not in STATISTICS]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = measure(batch.column(len(others))).T
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *map(pa.array, values)], [*others, *STATISTICS])

    kept = docs.select(*others)
    schema = reduce(lambda s, name: s.add(name, "double"), STATISTICS, kept.schema)
    return docs.select(*others, text).mapInArrow(add, schema)


@dataclass(frozen=True)
class Rule:
    """All of ``(statistic, above, threshold)`` hold."""

    conditions: tuple[tuple[str, bool, float], ...]

    def column(self) -> Column:
        return reduce(Column.__and__, [F.col(name) > limit if above else F.col(name) <= limit
                                       for name, above, limit in self.conditions])


def tree_rules(description: str) -> set[Rule]:
    """The path to every node of the trees that Spark prints as nested ``If`` and ``Else`` lines."""
    rules, path = set(), []
    for line in description.splitlines():
        if found := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            depth = len(found[1])
            path = [p for p in path if p[0] < depth] + [(depth, (STATISTICS[int(found[2])], found[3] == ">", float(found[4])))]
            rules.add(Rule(tuple(condition for _, condition in path)))
    return rules


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules and their intercept on the logistic scale."""

    intercept: float
    rules: tuple[tuple[float, Rule], ...]

    def score(self) -> Column:
        """The likelihood of the label, from 0 to 1, over the statistics' columns."""
        total = reduce(Column.__add__, [F.when(rule.column(), weight).otherwise(0.0) for weight, rule in self.rules],
                       F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def learn_quality(docs: DataFrame, labels: DataFrame, staging: Staging, label: str = "quality",
                  rows: int = 20_000, trees: int = 30, depth: int = 3, penalty: float = 0.001) -> RuleEnsemble:
    """Rules and weights from at most ``rows`` labelled documents.

    With labels of one kind only, or none, every text scores their share.
    """
    sample = staging.write(with_statistics(labelled_sample(docs, labels, label, rows, staging)), "measured")
    good, count = sample.agg(F.coalesce(F.sum("label"), F.lit(0)), F.count("*")).first()
    if good in (0, count):
        share = (good + 0.5) / (count + 1)
        return RuleEnsemble(float(np.log(share / (1 - share))), ())
    measured = VectorAssembler(inputCols=list(STATISTICS), outputCol="statistics").transform(sample)
    forest = RandomForestClassifier(labelCol="label", featuresCol="statistics", numTrees=trees, maxDepth=depth,
                                    maxBins=64, seed=3).fit(measured)
    rules = sorted(tree_rules(forest.toDebugString), key=lambda rule: rule.conditions)
    as_array = F.array(*[rule.column().cast("double") for rule in rules])
    fit = LogisticRegression(labelCol="label", featuresCol="rules", elasticNetParam=1.0, regParam=penalty,
                             standardization=False).fit(sample.select("label", array_to_vector(as_array).alias("rules")))
    weights = fit.coefficients.toArray().tolist()
    return RuleEnsemble(float(fit.intercept), tuple((w, rule) for w, rule in zip(weights, rules) if w))
