"""Unigram piece lattice of a word: the probability of a word over all its segmentations."""

from __future__ import annotations

import math
import os
from collections import defaultdict

WORD_START = "▁"
UNKNOWN = math.log(1e-6 / 0x110000)  # any one character that is no piece
SHORT = 20  # characters of a word whose every probability fits a float without logarithms

Pieces = tuple[dict[str, float], dict[str, float], float]


def vocabulary_pieces(path: str | None = None) -> Pieces:
    """First pieces, later pieces and word end with the log weights that a vocabulary file's scores give.

    ``path`` is a ``sentencepiece`` model, by default the 32,000 pieces in
    ``TOKENIZER_DIR``.  Its scores fall by one for each rank, and frequency is
    taken to fall as one over the rank.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    first, later = {}, {}
    for i in range(model.get_piece_size()):
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)):
            piece, weight = model.id_to_piece(i), 1 / (10 - model.get_score(i))
            if piece.startswith(WORD_START):
                first[piece[1:]] = weight
            elif WORD_START not in piece:
                later[piece] = weight
    return normalised(first, later, sum(later.values()) / 2)


def normalised(first: dict[str, float], later: dict[str, float], end: float) -> Pieces:
    """Log probabilities from weights: the first piece's sum to one, as do the later pieces' and the end's."""
    all_first, all_later = sum(first.values()), (sum(later.values()) + end) * (1 + 1e-6)
    return ({p: math.log(w / all_first) for p, w in first.items()},
            {p: math.log(w / all_later) for p, w in later.items()}, math.log(end / all_later))


def with_words(pieces: Pieces, words: dict[str, int]) -> Pieces:
    """The pieces with whole words as first pieces too, which hold half of all first pieces' weight by their counts."""
    total = sum(words.values())
    weights = {piece: math.exp(p) for piece, p in pieces[0].items()}
    for word, count in words.items():
        weights[word] = weights.get(word, 0.0) + count / total
    scale = sum(weights.values())
    return {piece: math.log(w / scale) for piece, w in weights.items()}, *pieces[1:]


def _log_sum(values: list[float]) -> float:
    if len(values) == 1:
        return values[0]
    top = max(values)
    if len(values) == 2:
        return top + math.log1p(math.exp(min(values) - top))
    return top + math.log(sum([math.exp(v - top) for v in values]))


class Lattice:
    """All ways to write a word in pieces, each piece drawn by its own probability."""

    def __init__(self, pieces: Pieces):
        self.first, self.later, self.end = pieces
        self.longest_first, self.longest = (max(map(len, pieces), default=1) for pieces in (self.first, self.later))
        self.plain = [{piece: math.exp(p) for piece, p in part.items()} for part in (self.first, self.later)]

    def _forward(self, word: str) -> tuple[list[float | None], list[tuple]]:
        """Log probability of each beginning of the word, and the arcs (from, to, piece, log probability)."""
        size, longest, later = len(word), self.longest, self.later
        reached: list[list[float]] = [[] for _ in range(size + 1)]
        arcs, sums = [], [None] * (size + 1)
        for stop in range(min(size, self.longest_first) + 1):
            if (p := self.first.get(word[:stop])) is not None:
                reached[stop].append(p)
                arcs.append((-1, stop, word[:stop], p))
        for start in range(size):
            if not reached[start]:
                continue
            sums[start] = before = _log_sum(reached[start])
            for stop in range(start + 1, min(size, start + longest) + 1):
                p = later.get(word[start:stop])
                if p is None:
                    if stop > start + 1:
                        continue
                    p = UNKNOWN
                reached[stop].append(before + p)
                arcs.append((start, stop, word[start:stop], p))
        sums[size] = _log_sum(reached[size])
        return sums, arcs

    def log_probability(self, word: str) -> float:
        return self._forward(word)[0][-1] + self.end

    def expected_pieces(self, word: str) -> list[tuple[bool, str, float]]:
        """(is first, piece, expected count) over all segmentations."""
        return self._expected_short(word) if len(word) <= SHORT else self._expected_long(word)

    def _expected_short(self, word: str) -> list[tuple[bool, str, float]]:
        """The same without logarithms, several times as fast."""
        (first, later), size, unknown = self.plain, len(word), math.exp(UNKNOWN)
        before, begins, arcs = [0.0] * (size + 1), [], []
        for stop in range(min(size, self.longest_first) + 1):
            if p := first.get(word[:stop]):
                before[stop] = p
                begins.append((stop, p))
        for start in range(size):
            if not (reached := before[start]):
                continue
            for stop in range(start + 1, min(size, start + self.longest) + 1):
                piece = word[start:stop]
                p = later.get(piece) or (unknown if stop == start + 1 else 0.0)
                if p:
                    before[stop] += reached * p
                    arcs.append((start, stop, piece, p))
        after = [0.0] * size + [1 / before[size]]
        expected = []
        for start, stop, piece, p in reversed(arcs):
            if rest := p * after[stop]:
                after[start] += rest
                expected.append((False, piece, before[start] * rest))
        return expected + [(True, word[:stop], p * after[stop]) for stop, p in begins if after[stop]]

    def _expected_long(self, word: str) -> list[tuple[bool, str, float]]:
        sums, arcs = self._forward(word)
        after: dict[int, list[float]] = defaultdict(list)
        after[len(word)] = [0.0]
        rests: dict[int, float] = {}
        expected = []
        for start, stop, piece, p in sorted(arcs, key=lambda arc: -arc[0]):
            if stop not in rests:
                if not after[stop]:
                    continue
                rests[stop] = _log_sum(after[stop])
            after[start].append(p + rests[stop])
            before = 0.0 if start < 0 else sums[start]
            expected.append((start < 0, piece, math.exp(before + p + rests[stop] - sums[-1])))
        return expected
