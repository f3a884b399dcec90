r"""Secrets in texts: known forms by pattern, others by how random their characters are.

Two Markov models of character pairs, one of random strings and one of
ordinary identifiers, are trained from labelled strings.  A stretch of 16 or
more characters whose log-likelihood ratio favours the random model counts as
a secret too, also within a path or after a name.  Everything is a Spark
column expression.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bytemeter.llm.staging import Staging

RUN = "[A-Za-z0-9+/_=-]"
ALPHABET = string.ascii_letters + string.digits + "+/_=-"
STATES = len(ALPHABET) + 1  # 0: before the first character
SPANS = "array<struct<start:int,end:int,kind:int>>"
KINDS = ("assign", "access", "hex", "random")
LEAST = 16  # characters of a random string
FALL = 10.0  # a random string's ratios hardly ever add up to less than minus this

# Of each known form: the pattern, the group that holds its value, the value's least length.
FORMS = (
    (r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 4, 12),
    (r"AKIA[A-Z0-9]{14,}", 2, 18),
    (r"[0-9a-f]{16,}", 2, 16),
)
# A whole run with a letter.
CANDIDATE = rf"(?<!{RUN})(?=[0-9+/_=-]*[A-Za-z]){RUN}{{16,}}"


def find_spans(text: Column, pattern: str, kind: int, value_group: int = 2, least: int = 1) -> Column:
    """Leftmost matches that don't overlap, with a value of ``least`` characters, as code point spans.

    Each match is read with the text before it, so the lengths add up to positions.
    """
    read = rf"(?s)(.*?)(?:({pattern})|\z)"
    part = lambda group: F.regexp_extract_all(text, F.lit(read), F.lit(group))
    parts = F.arrays_zip(part(1).alias("before"), part(2).alias("match"), part(value_group).alias("value"))

    def add(state: Column, p: Column) -> Column:
        start = state["at"] + F.length(p["before"])
        end = start + F.length(p["match"])
        span = F.array(F.struct(start.alias("start"), end.alias("end"), F.lit(kind).alias("kind")))
        return F.struct(end.alias("at"), F.when(F.length(p["value"]) >= least, F.concat(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    none = F.array().cast(SPANS)
    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda state: state["spans"])
    return F.when(F.regexp_like(text, F.lit(pattern)), found).otherwise(none)


def _cut(text: Column, span: Column) -> Column:
    return F.substring(text, span["start"] + 1, span["end"] - span["start"])


def train(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of each character pair, from rows (value, secret).

    The pair of states (a, b) is at ``a * STATES + b``.  Counts start at one,
    so a model without samples is neutral.  So are pairs of two marks, which
    rules and borders of text consist of.
    """
    states = F.transform(F.split("value", ""), lambda c: F.instr(F.lit(ALPHABET), c))
    pairs = F.arrays_zip(F.concat(F.array(F.lit(0)), states).alias("a"), states.alias("b"))
    counted = (samples.where("value != ''").select("secret", F.explode(pairs).alias("pair"))
               .where("pair.b > 0").groupBy("secret", "pair.a", "pair.b").count().collect())
    counts = {(row[0], row[1], row[2]): row[3] + 1 for row in counted}
    total = {(secret, a): sum(counts.get((secret, a, b), 1) for b in range(1, STATES))
             for secret in (True, False) for a in range(STATES)}
    log = lambda secret, a, b: math.log(counts.get((secret, a, b), 1) / total[secret, a])
    marks = range(STATES - len("+/_=-"), STATES)
    return [log(True, a, b) - log(False, a, b) if b and not (a in marks and b in marks) else 0.0
            for a in range(STATES) for b in range(STATES)]


def random_stretches(value: Column, ratios: list[float], threshold: float) -> Column:
    """Spans of a string, ``LEAST`` characters or longer, whose mean log-likelihood ratio exceeds ``threshold``.

    A stretch starts where the sum of the ratios above the threshold leaves 0,
    and ends where it was highest before it fell back to 0 or by ``FALL``.  It
    is then widened to whole words, as a secret's ends may look ordinary.
    """
    table = F.split(F.lit(",".join(f"{r:.4f}" for r in ratios)), ",").cast("array<double>")
    states = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(ALPHABET), c))
    # The last pair has no second character, and its missing ratio ends the last stretch.
    gains = F.zip_with(F.concat(F.array(F.lit(0)), states), states,
                       lambda a, b: F.coalesce(F.get(table, a * STATES + b) - threshold, F.lit(-math.inf)))
    none = F.array().cast("array<struct<start:int,end:int>>")

    def state(at: Column, start: Column, total: Column, top: Column, end: Column, spans: Column) -> Column:
        return F.struct(at.alias("at"), start.alias("start"), total.alias("sum"), top.alias("top"), end.alias("end"),
                        spans.alias("spans"))

    def step(s: Column, gain: Column) -> Column:
        at, total = s["at"] + 1, s["sum"] + gain
        higher = (at - s["start"] >= LEAST) & (total > s["top"])
        ended = F.when(s["top"] > 0, F.concat(s["spans"], F.array(F.struct(s["start"], s["end"])))).otherwise(s["spans"])
        return F.when((total <= 0) | (total < s["top"] - FALL), state(at, at, F.lit(0.0), F.lit(0.0), at, ended)).otherwise(
            state(at, s["start"], total, F.when(higher, total).otherwise(s["top"]),
                  F.when(higher, at).otherwise(s["end"]), s["spans"]))

    def widened(s: Column) -> Column:
        head, tail = F.substring(value, F.lit(1), s["start"] + 1), F.substring(value, s["end"], F.length(value))
        before = F.length(F.regexp_extract(head, "([A-Za-z0-9]*)[A-Za-z0-9]$", 1))
        after = F.length(F.regexp_extract(tail, "^[A-Za-z0-9]([A-Za-z0-9]*)", 1))
        mark = F.regexp_like(head, F.lit("[A-Za-z0-9][^A-Za-z0-9]$")).cast("int")  # it ends the word before
        return F.struct((s["start"] - before + mark).alias("start"), (s["end"] + after).alias("end"))

    zero = F.lit(0)
    found = F.aggregate(gains, state(zero, zero, F.lit(0.0), F.lit(0.0), zero, none), step, lambda s: s["spans"])
    return F.array_distinct(F.transform(found, widened))


def labelled_strings(docs: DataFrame, text: str = "text", per_document: int = 4) -> DataFrame:
    """(value, secret): values of known forms in ``docs``, and ordinary identifiers made of their words.

    Identifiers join words that follow each other as code, paths and addresses
    do; numbers with separators count as ordinary as well.
    """
    forms = F.concat(*[F.transform(find_spans(F.col(text), pattern, kind, group, least), lambda s: _cut(F.col(text), s))
                       for kind, (pattern, group, least) in enumerate(FORMS)])
    secrets = F.transform(forms, lambda v: F.regexp_extract(v, rf"{RUN}+$", 0))
    phrases = F.slice(F.regexp_extract_all(text, F.lit(r"[A-Za-z]+ [A-Za-z]+ [A-Za-z]+"), F.lit(0)), 1, per_document)
    numbers = F.slice(F.regexp_extract_all(text, F.lit(r"[0-9]+(?:[/_-][0-9]+)+"), F.lit(0)), 1, per_document)
    join = lambda mark: F.transform(phrases, lambda p: F.translate(p, " ", mark))
    joined = [join(mark) for mark in ("_", "-", "/", "")]
    joined += [F.transform(join("_"), F.upper), F.transform(phrases, lambda p: F.translate(F.initcap(p), " ", ""))]
    rows = lambda values, secret: docs.select(F.explode(values).alias("value"), F.lit(secret).alias("secret"))
    return rows(secrets, True).where("value rlike '[A-Za-z]'").union(rows(F.concat(numbers, *joined), False))


def find_secrets(docs: DataFrame, ratios: list[float], text: str = "text", threshold: float = 0.7) -> DataFrame:
    """``docs`` with ``base`` and ``found``: spans (start, end, kind) of the known forms, and of all secrets.

    Spans count code points, the end exclusive, and are ordered by start, then
    kind.  Random strings that known forms cover, but for fewer than ``LEAST``
    characters in a row, are not repeated.  A null or empty text has none.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    known = F.array_sort(F.concat(*[find_spans(whole, pattern, kind, group, least)
                                    for kind, (pattern, group, least) in enumerate(FORMS)]), _by_start)
    runs = docs.withColumns({"base": known, "found": find_spans(whole, CANDIDATE, len(FORMS))})

    def stretches(run: Column) -> Column:
        return F.transform(random_stretches(_cut(whole, run), ratios, threshold), lambda s: F.struct(
            (run["start"] + s["start"]).alias("start"), (run["start"] + s["end"]).alias("end"), run["kind"].alias("kind")))

    def is_new(s: Column) -> Column:
        """Whether the known forms leave enough of the span free."""
        free = lambda state, end: F.greatest(state["free"], F.least(end, s["end"]) - state["at"])
        longest = F.aggregate("base", F.struct(s["start"].alias("at"), F.lit(0).alias("free")), lambda state, b: F.struct(
            F.greatest(state["at"], b["end"]).alias("at"), free(state, b["start"]).alias("free")),
            lambda state: free(state, s["end"]))
        return (longest >= LEAST) & F.regexp_like(_cut(whole, s), F.lit("[A-Za-z]"))

    random = F.filter(F.flatten(F.transform("found", stretches)), is_new)
    return runs.withColumn("found", F.array_sort(F.concat("base", random), _by_start))


def _by_start(a: Column, b: Column) -> Column:
    key = lambda s: s["start"].cast("long") * len(KINDS) + s["kind"]
    return F.signum(key(a) - key(b)).cast("int")


def written(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    name = lambda s: F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1)
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s), s["start"], s["end"])), ",")


def sample_documents(docs: DataFrame, rows: int, staging: Staging) -> DataFrame:
    """The texts of at most ``rows`` documents, chosen by a hash of their ids."""
    chosen = docs.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return staging.write(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text"), "sample")
