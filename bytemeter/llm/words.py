"""Splitting Arrow batches of texts into words, and encoding words as token ids.

A word is a run of characters other than space and ``\\t`` to ``\\r``.
Both steps work on the distinct words of a batch, which are a small part of
its words, and return codes that NumPy can gather by.
"""

from __future__ import annotations

import os
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 16 << 20


def split_words(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """(words before each text and in all, code of each word, distinct words) of a batch.

    The words of text ``i`` are ``codes[starts[i]:starts[i + 1]]``.  A null
    text has none.  ``lower`` lower-cases A to Z first and no other letters.
    """
    if texts.offset:  # ascii_lower misreads a slice
        texts = texts.take(pa.array(np.arange(len(texts))))
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    words = lists.flatten()
    real = pc.greater(pc.binary_length(words), 0)  # white space at either end leaves an empty string
    before = np.concatenate([[0], np.cumsum(np.asarray(real), dtype=np.int64)])
    offsets = np.asarray(lists.offsets)
    encoded = words.filter(real).dictionary_encode()
    return before[offsets - offsets[0]], np.asarray(encoded.indices), encoded.dictionary


def text_slices(batch: pa.RecordBatch, text: int) -> Iterator[pa.RecordBatch]:
    """The batch in parts of about ``SLICE_BYTES`` of the text column, or one longer text."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(text)), 0), dtype=np.int64)
    part = np.cumsum(sizes) // SLICE_BYTES
    bounds = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1).tolist(), len(part)]
    return (batch.slice(a, b - a) for a, b in zip(bounds[:-1], bounds[1:]) if b > a)


class WordEncoder:
    """Token ids of words under a BPE vocabulary with word ends (``tokenizers`` JSON).

    The vocabulary splits texts at white space and never joins across it, so
    a text's ids are those of its words in order.  Words go through the same
    merges by rank, with a byte that marks the end of a word; words that hold
    that byte or look like a special token are left to ``tokenizers`` itself.
    """

    END = "\0"

    def __init__(self, path: str):
        import regex
        import tiktoken
        from tokenizers import Tokenizer

        self.slow = Tokenizer.from_file(path)
        vocabulary = sorted((i, piece) for piece, i in self.slow.get_vocab(with_added_tokens=False).items())
        special = {token.content for token in self.slow.get_added_tokens_decoder().values()}
        ranks, ids = {}, []
        for i, piece in vocabulary:
            if piece not in special:
                ranks[self._bytes(piece)] = len(ids)
                ids.append(i)
        self.newline = ranks[b"\n"]
        self.ids = np.array(ids, dtype=np.int64)
        self.fast = tiktoken.Encoding("words", pat_str=r"\n|\S+", mergeable_ranks=ranks, special_tokens={})
        self.parts = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
        self.odd = re.compile("|".join(map(re.escape, [self.END, *special])))

    @staticmethod
    @lru_cache(1)
    def _byte_of() -> dict[str, int]:
        """The printable character that byte-level vocabularies write for each byte."""
        plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        rest = [b for b in range(256) if b not in plain]
        return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}

    def _bytes(self, piece: str) -> bytes:
        stem = piece.removesuffix("</w>")
        return bytes(map(self._byte_of().__getitem__, stem)) + self.END.encode() * (stem != piece)

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all words in order, ids before each word and in all)."""
        odd = [i for i, word in enumerate(words) if self.odd.search(word)] if self.odd.search("\n".join(words)) else []
        plain = list(words)
        for i in odd:
            plain[i] = ""
        # Lower case letter by letter: a capital sigma at a word's end is no exception.
        text = unicodedata.normalize("NFC", "\n".join(plain)).replace("Σ", "σ").lower()
        ranks = np.asarray(self.fast.encode_ordinary(self.parts.sub(rf"\g<0>{self.END} ", text)), dtype=np.int64)
        ends = np.flatnonzero(ranks == self.newline)
        pieces = np.delete(ranks, ends)
        starts = np.concatenate([[0], ends - np.arange(len(ends)), [len(pieces)]])[:len(words) + 1]
        ids = self.ids[pieces]
        for i in reversed(odd):
            own = self.slow.encode(words[i], add_special_tokens=False).ids
            ids = np.insert(ids, starts[i], own)
            starts[i + 1:] += len(own)
        return ids, starts


@lru_cache(2)
def word_encoder(path: str | None = None) -> WordEncoder:
    """This process's encoder for ``path``, by default the word vocabulary in ``TOKENIZER_DIR``."""
    return WordEncoder(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
