"""Pack tokenised documents into fixed-length training sequences by large-item matching.

Documents above a third of the capacity fit at most twice into a sequence, so they are matched
greedily into pairs, the longest with the longest partner that still fits. Smaller ones then go,
longest first, where the smallest sufficient gap is left.

Only the number of pieces of each length matters for that, never which documents they are. So the
plan is made from a histogram with at most ``capacity`` rows, whatever the corpus, and each piece
finds its place from its number among the pieces of its length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoscope.llm import text_arrays as ta
from thermoscope.llm.bpe import encoder
from thermoscope.llm.numbering import numbered

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class PackingPlan:
    """Where the r-th piece of each length goes; built from counts by length.

    Sequences filled alike form one group, so the plan has a few entries for each length.
    """

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity = capacity
        self.sequences = 0
        self.placed: dict[int, int] = defaultdict(int)
        self.entries: dict[int, list[tuple[int, int, int, int]]] = defaultdict(list)
        self.gaps: list[int] = []
        self.groups: dict[int, list[tuple[int, int]]] = {}
        large = {n: c for n, c in counts.items() if 3 * n > capacity and c}
        self._match(large)
        for length in sorted((n for n, c in counts.items() if 3 * n <= capacity and c), reverse=True):
            self._fill(length, counts[length])

    def _put(self, length: int, first: int, bins: int, each: int, offset: int, count: int) -> None:
        """``each`` pieces of ``length`` go from ``offset`` into each sequence from ``first`` on."""
        self.entries[length].append((self.placed[length], first, each, offset))
        self.placed[length] += count

    def _open(self, bins: int) -> int:
        self.sequences += bins
        return self.sequences - bins

    def _leave(self, gap: int, first: int, bins: int) -> None:
        if gap and bins:
            if gap not in self.groups:
                insort(self.gaps, gap)
                self.groups[gap] = []
            self.groups[gap].append((first, bins))

    def _match(self, left: dict[int, int]) -> None:
        lengths = sorted(left)
        while lengths:
            longest = lengths[-1]
            if longest * 2 <= self.capacity and left[longest] > 1:
                partner, bins = longest, left[longest] // 2
            else:
                at = bisect_right(lengths, self.capacity - longest, hi=len(lengths) - 1) - 1
                partner = lengths[at] if at >= 0 else 0
                bins = min(left[longest], left[partner]) if partner else left[longest]
            first = self._open(bins)
            if partner == longest:
                self._put(longest, first, bins, 2, 0, 2 * bins)
            else:
                self._put(longest, first, bins, 1, 0, bins)
                if partner:
                    self._put(partner, first, bins, 1, longest, bins)
            self._leave(self.capacity - longest - partner, first, bins)
            for n in (longest, partner):
                if n:
                    left[n] -= bins
            for n in {longest, partner} - {0}:
                if not left[n]:
                    lengths.pop(bisect_left(lengths, n))

    def _fill(self, length: int, count: int) -> None:
        while count:
            at = bisect_left(self.gaps, length)
            if at < len(self.gaps):
                gap = self.gaps[at]
                first, bins = self.groups[gap].pop()
                if not self.groups[gap]:
                    del self.groups[gap]
                    self.gaps.pop(at)
            else:
                gap, bins = self.capacity, -(-count // (self.capacity // length))
                first = self._open(bins)
            each = gap // length
            full = min(bins, count // each)
            if full:
                self._put(length, first, full, each, self.capacity - gap, full * each)
                self._leave(gap - each * length, first, full)
                count -= full * each
            if full < bins and count and count < each:
                self._put(length, first + full, 1, count, self.capacity - gap, count)
                self._leave(gap - count * length, first + full, 1)
                full, count = full + 1, 0
            self._leave(gap, first + full, bins - full)

    def arrays(self) -> dict[int, np.ndarray]:
        return {n: np.array(rows, np.int64).T for n, rows in self.entries.items()}


def pieces(docs: DataFrame, definition: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Token pieces of every document: its ids and ``end_id``, cut only where longer than ``capacity``."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(shared.value)
        for part in ta.slices(batches):
            ids, first = coder.encode(part["text"])
            sizes = np.diff(first) + 1
            cuts = -(-sizes // capacity)
            of = np.repeat(np.arange(len(sizes)), cuts)
            piece = ta.ragged(np.zeros(len(cuts), np.int64), cuts)
            length = np.minimum(sizes[of] - piece * capacity, capacity)
            source, tail = memoryview(ids.astype("<u4").tobytes()), np.array([end_id], "<u4").tobytes()
            begin = first[:-1][of] + piece * capacity
            last = piece == cuts[of] - 1
            crc = [zlib.crc32(tail, zlib.crc32(source[4 * b : 4 * (b + n - 1)])) if z else zlib.crc32(source[4 * b : 4 * (b + n)]) for b, n, z in zip(begin.tolist(), length.tolist(), last.tolist())]
            yield pa.record_batch([part["doc_id"].take(pa.array(of)), pa.array(piece, pa.int32()), pa.array(piece * capacity), pa.array(length), pa.array(crc, pa.int64())], names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, PIECES)


def pack(docs: DataFrame, definition: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Place every document's pieces into sequences of at most ``capacity`` tokens.

    One row per piece: the columns of ``pieces`` with ``sequence_id`` and ``offset``; the pieces of a
    sequence follow each other without gaps from offset 0. A null or empty text is one piece that
    holds only ``end_id``; repeated rows are packed as often as they occur; no documents, no rows.
    Which of several equally long pieces goes where is open.
    """
    cut = pieces(docs, definition, capacity, end_id).checkpoint()
    counts = {r["length"]: r["n"] for r in cut.groupBy("length").agg(F.count("*").alias("n")).collect()}  # at most `capacity` rows
    plan = docs.sparkSession.sparkContext.broadcast(PackingPlan(counts, capacity).arrays())

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["rank"].to_numpy()
            sequence, offset = np.zeros(len(length), np.int64), np.zeros(len(length), np.int64)
            order = np.argsort(length, kind="stable")
            for own in np.split(order, np.flatnonzero(np.diff(length[order])) + 1) if len(order) else []:
                size = int(length[own[0]])
                start, first, each, at = plan.value[size]
                entry = np.searchsorted(start, rank[own], side="right") - 1
                nth = rank[own] - start[entry]
                sequence[own] = first[entry] + nth // each[entry]
                offset[own] = at[entry] + nth % each[entry] * size
            yield pa.record_batch([*batch.columns[:-1], pa.array(sequence), pa.array(offset)], names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    return numbered(cut, "length", "rank").mapInArrow(place, f"{PIECES}, sequence_id long, offset long")
