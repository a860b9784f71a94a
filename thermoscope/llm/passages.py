"""Remove passages of words that occur earlier in the corpus, found by fixed-block anchors.

Every document is cut into reference blocks that don't overlap, half as long as the shortest
passage to remove: wherever such a passage lies, it holds a whole block. The blocks are the index;
every rolling window of a block's length probes it. Around each hit, the passage is extended to
all full-length windows, and of equal windows all but the earliest are removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoscope.llm import repeats
from thermoscope.llm import text_arrays as ta
from thermoscope.llm.names import unused


SMALL_BUCKETS = 256  # at least so many, which keeps a bucket's windows a small part of a task's memory


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal sorted values starts, and the run of each value."""
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    return np.flatnonzero(new), np.cumsum(new) - 1


def _anchored(texts: DataFrame, block: int, buckets: int) -> DataFrame:
    """Word positions from which a block's length of words also occurs elsewhere, as a block on either side."""

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in ta.slices(batches):
            found = ta.words(part["text"])
            hashes, half = ta.ngrams(found.hashes(), block), (block + 1) // 2
            route = repeats.least_within(ta.ngrams(found.hashes(), half), block - half + 1)
            start = np.flatnonzero(found.doc[: len(hashes)] == found.doc[block - 1 :]) if len(hashes) else np.zeros(0, np.int64)
            at = start - found.first[found.doc[start]]
            hashes = hashes[start] & ~np.uint64(1) | (at % block == 0).astype(np.uint64)  # the last bit marks a reference block
            order = np.argsort(hashes)
            first, run = _runs(hashes[order] >> np.uint64(1))
            last = np.append(first[1:], len(order))[: len(first)] - 1
            again = (last > first)[run] if len(first) else np.zeros(0, bool)
            yield from repeats.known(part, found.doc[start[order[again]]], at[order[again]], buckets)
            one = np.sort(order[last])
            short = (hashes[one] >> np.uint64(32) << np.uint64(1) | hashes[one] & np.uint64(1)).astype(np.uint32)  # enough for candidates
            yield from repeats.pack(part, found.doc[start[one]], at[one], short, route[start[one]], buckets, ids=False)

    def meet(held: pa.Table) -> pa.Table:
        entries = repeats.Unpacked(held, np.uint32)
        ordered = np.sort(entries.hashes[~entries.settled])
        first, _ = _runs(ordered >> np.uint32(1))
        last = np.append(first[1:], len(ordered))[: len(first)] - 1
        hits = ordered[last[(last > first) & (ordered[last] & np.uint32(1) == 1)]] >> np.uint32(1)
        seen = np.zeros(1 << 20, bool)
        seen[hits & np.uint32((1 << 20) - 1)] = True
        values = entries.hashes >> np.uint32(1)
        chosen = seen[values & np.uint32((1 << 20) - 1)]
        chosen[chosen] = np.isin(values[chosen], hits)
        return entries.reply(chosen | entries.settled)

    return texts.select("doc_id", "key", "text").mapInArrow(probe, repeats.PACKED).groupBy("bucket").applyInArrow(meet, repeats.PLACES)


def _later(candidates: DataFrame, window: int, block: int, buckets: int) -> DataFrame:
    """Word positions where a window starts that also starts earlier in the corpus."""

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in ta.slices(batches):
            found = ta.words(part["text"])
            doc, at = repeats.places_of(part)
            edge = np.zeros(len(found.start) + 2, np.int64)  # a window holds the anchor if it starts up to window - block words before
            np.add.at(edge, found.first[doc] + np.maximum(at - (window - block), 0), 1)
            np.add.at(edge, found.first[doc] + at + 1, -1)
            hashes = ta.ngrams(found.hashes(), window)
            route = repeats.least_within(ta.ngrams(found.hashes(), block), window - block + 1)
            start = np.flatnonzero((np.cumsum(edge)[: len(hashes)] > 0) & (found.doc[: len(hashes)] == found.doc[window - 1 :])) if len(hashes) else np.zeros(0, np.int64)
            doc, hashes = found.doc[start], hashes[start]
            at = start - found.first[doc]
            ids = part["doc_id"].fill_null(np.iinfo(np.int64).min).to_numpy()
            rank = np.unique(np.stack([ids, part["key"].to_numpy()], axis=1), axis=0, return_inverse=True)[1].reshape(-1)[doc]
            order = np.lexsort((at, rank, hashes))
            first, run = _runs(hashes[order])
            lead = order[first][run] if len(first) else order
            later = order[(rank[order] != rank[lead]) | (at[order] != at[lead])]
            yield from repeats.known(part, doc[later], at[later], buckets)
            one = np.sort(order[first])
            yield from repeats.pack(part, doc[one], at[one], hashes[one], route[start[one]], buckets)

    def settle(held: pa.Table) -> pa.Table:
        e = repeats.Unpacked(held)
        order = np.lexsort((e.at, e.keys, e.ids, e.hashes))
        order = order[~e.settled[order]]
        first, run = _runs(e.hashes[order])
        lead = order[first][run] if len(first) else order
        later = e.settled.copy()
        later[order] = (e.ids[order] != e.ids[lead]) | (e.keys[order] != e.keys[lead]) | (e.at[order] != e.at[lead])
        return e.reply(later)

    return candidates.mapInArrow(extend, repeats.PACKED).groupBy("bucket").applyInArrow(settle, repeats.PLACES)


def repeated(docs: DataFrame, window: int = 50) -> DataFrame:
    """doc_id, key, text and ``places``: the words at which a window starts that also starts earlier.

    Earlier means a smaller doc_id, or an earlier word of the same document. Rows with the same
    doc_id and text are one document; a null doc_id comes before all others. Documents shorter than
    a window have no places; null texts count as empty.
    """
    texts, block = repeats.keyed(docs), (window + 1) // 2
    buckets = repeats.bucket_count(docs)
    candidates = repeats.with_places(texts, _anchored(texts, block, buckets), "inner")
    return repeats.with_places(texts, _later(candidates, window, block, max(buckets, SMALL_BUCKETS)), "left")


def _removed(part: pa.RecordBatch, found: ta.Words, window: int) -> np.ndarray:
    doc, at = repeats.places_of(part)
    edge = np.zeros(len(found.start) + 1, np.int64)
    np.add.at(edge, found.first[doc] + at, 1)
    np.add.at(edge, found.first[doc] + at + window, -1)
    return np.cumsum(edge)[:-1] > 0


def removal_digests(docs: DataFrame, window: int = 20) -> DataFrame:
    """doc_id, n_words, n_removed and the digest of the kept words, joined by one space."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in ta.slices(batches):
            found = ta.words(part["text"])
            kept = ~_removed(part, found, window)
            start, length = found.start[kept], (found.end - found.start)[kept] + 1
            ends = np.concatenate([[0], np.cumsum(length)])
            source = np.append(found.data, np.uint8(32))[ta.ragged(start, length)]
            source[ends[1:] - 1] = 32
            source, first = memoryview(source.tobytes()), ends[np.searchsorted(np.flatnonzero(kept), found.first)]
            count = np.diff(found.first)
            yield pa.record_batch({
                "doc_id": part["doc_id"],
                "n_words": count,
                "n_removed": count - np.bincount(found.doc[kept], minlength=part.num_rows),
                "kept_sha256": [hashlib.sha256(source[a : max(a, b - 1)]).hexdigest() for a, b in zip(first[:-1].tolist(), first[1:].tolist())],
            })

    return repeated(docs, window).mapInArrow(run, "doc_id long, n_words long, n_removed long, kept_sha256 string")


def without_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``; all other columns stay.

    Each cut takes the white space after its words along. Other texts stay as they are, byte for byte.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in ta.slices(batches):
            found = ta.words(part["text"])
            gone, texts, offsets = _removed(part, found, window), part["text"].to_pylist(), ta.text_bytes(part["text"])[1]
            for d in np.unique(found.doc[gone]):
                s, e = found.first[d], found.first[d + 1]
                source, marks = texts[d].encode(), gone[s:e]
                begin = found.start[s:e] - offsets[d]
                stop = np.append(begin[1:], len(source))
                texts[d] = (source[: begin[0]] + b"".join(source[a:b] for a, b in zip(begin[~marks], stop[~marks]))).decode()
            yield pa.record_batch({"key": part["key"], "text": pa.array(texts, pa.string())})

    of, cut = unused(docs, "cut_of"), unused(docs, "cut_text")
    changed = repeated(docs, window).where("places is not null").dropDuplicates(["key"]).mapInArrow(run, "key long, text string").toDF(of, cut)
    joined = docs.join(changed, repeats.document_key() == F.col(of), "left")
    return joined.withColumn("text", F.coalesce(cut, "text")).drop(of, cut)
