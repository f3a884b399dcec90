"""Packing token sequences without padding: harmonic classes, and cuts only where a gap is left."""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from bytemeter.llm.words import split_words, word_encoder

END_OF_DOCUMENT = 1
SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")


class HarmonicBins:
    """Rests of documents that wait in one worker for a sequence, in classes by their share of it.

    Class ``k`` holds rests of up to ``1 / k`` of the capacity that are longer
    than ``1 / (k + 1)`` of it, and ``k`` of them begin a sequence.  The largest
    rests that fit fill it up, and a part of another one closes the last gap.
    No cut leaves the end of a document alone.
    """

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.next = capacity, first_sequence
        self.lengths: list[int] = []  # ascending, of the rests
        self.rests: list[tuple] = []  # (document, start, ids)
        self.total = 0

    def _put(self, document: tuple, start: int, ids: np.ndarray) -> None:
        at = bisect_left(self.lengths, len(ids))
        self.lengths.insert(at, len(ids))
        self.rests.insert(at, (document, start, ids))
        self.total += len(ids)

    def _close(self, pieces: list[tuple]) -> list[tuple]:
        """(document, start, ids, sequence, offset) of each piece."""
        sequence, self.next, offset, rows = self.next, self.next + 1, 0, []
        for piece in pieces:
            rows.append((*piece, sequence, offset))
            offset += len(piece[2])
        return rows

    def _fill(self, pieces: list[tuple], size: int) -> list[tuple]:
        """Close a sequence of ``size`` tokens that begins with ``pieces``; the rests must suffice."""
        free = size - sum(len(ids) for _, _, ids in pieces)
        while free:
            at = bisect_right(self.lengths, free) - 1
            if at < 0:
                at = min(bisect_left(self.lengths, free + 2), len(self.lengths) - 1)
            length = self.lengths.pop(at)
            document, start, ids = self.rests.pop(at)
            self.total -= length
            if length > free + 1:
                self._put(document, start + free, ids[free:])
                ids = ids[:free]
            elif length > free > 1:
                self._put(document, start, ids[:1])
                start, ids = start + 1, ids[1:]
            elif length > free:  # Two tokens for one place: an odd piece gives up its first.
                odd = next(i for i, piece in enumerate(pieces) if len(piece[2]) % 2)
                other, first, others = pieces.pop(odd)
                self._put(other, first, others[:1])
                if len(others) > 1:
                    pieces.append((other, first + 1, others[1:]))
                free += 1
            pieces.append((document, start, ids))
            free -= len(ids)
        return self._close(pieces)

    def add(self, document: tuple, ids: np.ndarray) -> list[tuple]:
        """Put a document's first tokens in their class and the others in whole sequences; rows of what is full."""
        rest, rows = len(ids) % self.capacity, []
        for start in range(rest, len(ids), self.capacity):
            rows += self._close([(document, start, ids[start:start + self.capacity])])
        if rest:
            self._put(document, 0, ids[:rest].copy())
            count = self.capacity // rest
            first = bisect_right(self.lengths, self.capacity // (count + 1))
            last = bisect_right(self.lengths, self.capacity // count)
            if last - first >= count and self.total >= self.capacity:
                own = slice(last - count, last)
                pieces = self.rests[own]
                self.total -= sum(self.lengths[own])
                del self.rests[own], self.lengths[own]
                rows += self._fill(pieces, self.capacity)
        return rows

    def finish(self) -> list[tuple]:
        """Close what is left: sequences whose lengths are powers of two, the shortest first."""
        full, rest = divmod(self.total, self.capacity)
        sizes = [1 << bit for bit in range(rest.bit_length()) if rest >> bit & 1] + [self.capacity] * full
        return [row for size in sizes for row in self._fill([], size)]


def pack_documents(docs: DataFrame, capacity: int = 2048, doc_id: str = "doc_id", text: str = "text",
                   vocabulary: str | None = None, with_ids: bool = False) -> DataFrame:
    """Encode every document, end it with id 1, and pack all ids into sequences of ``capacity``.

    One row per piece: the document's ids from ``start`` on lie in sequence
    ``sequence_id`` from ``offset`` on.  A null or blank text packs its end
    id alone; a null ``doc_id`` stays null; repeated rows are packed each.
    No sequence needs padding, as all are full or a power of two long.
    ``with_ids`` adds the piece's ids as little-endian 32-bit integers.

    Each task fills sequences of its own, so nothing is shuffled.
    ``capacity`` must be a power of two.
    """
    if capacity < 1 or capacity & capacity - 1:
        raise ValueError("capacity must be a power of two")
    schema = pa.schema([(name, pa.int64()) for name in
                        ("doc_id", "start", "length", "ids_crc32", "doc_tokens")]
                       + [("ids", pa.binary())] * with_ids + [("sequence_id", pa.int64()), ("offset", pa.int64())])

    def table(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [[] for _ in schema]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    def row(document: tuple, start: int, ids: np.ndarray, sequence: int, offset: int) -> tuple:
        key, tokens = document
        part = ids.tobytes()
        return (key, start, len(ids), zlib.crc32(part), tokens, *[part] * with_ids, sequence, offset)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(vocabulary)
        bins = HarmonicBins(capacity, TaskContext.get().partitionId() << 36)
        for batch in batches:
            starts, codes, words = split_words(batch.column(1))
            vocabulary_ids, bounds = encoder.encode(words.to_pylist())
            vocabulary_ids, sizes = vocabulary_ids.astype("<u4"), np.diff(bounds)
            rows = []
            for key, first, last in zip(batch.column(0).to_pylist(), starts[:-1], starts[1:]):
                own = codes[first:last]
                ids = _gather(vocabulary_ids, bounds[own], sizes[own])
                rows += [row(*piece) for piece in bins.add((key, len(ids)), ids)]
                if len(rows) >= 50_000:
                    yield table(rows)
                    rows = []
            yield table(rows)
        yield table([row(*piece) for piece in bins.finish()])

    columns = SCHEMA.replace(", sequence_id", ", ids binary, sequence_id") if with_ids else SCHEMA
    return docs.select(docs[doc_id].cast("long"), text).mapInArrow(pack, columns)


def _gather(ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``ids[start:start + size]`` for each word in order, then the end of the document."""
    out = np.full(int(sizes.sum()) + 1, END_OF_DOCUMENT, dtype=ids.dtype)
    before = np.cumsum(sizes) - sizes
    out[:-1] = ids[np.repeat(starts - before, sizes) + np.arange(len(out) - 1)]
    return out
