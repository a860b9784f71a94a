"""Finding what occurs more than once in a corpus, with entries packed for the shuffle.

Tasks send hashes with the places they come from, many to a row, to buckets of hashes. What
repeats within a slice is settled in the slice and sent once, so a passage that a third of all
documents share costs its bucket one entry for each slice and not one for each document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PACKED = "bucket int, ids binary, keys binary, counts binary, at binary, hashes binary"
PLACES = "key long, at binary"
BUCKET_TEXT = 32 << 20


def text_size(docs: DataFrame) -> int:
    """Bytes of all texts."""
    return docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0


def bucket_count(docs: DataFrame, size: int | None = None) -> int:
    """How many buckets to deal entries to: one for each ``BUCKET_TEXT`` bytes of text, so that none outgrows a task.

    There are never fewer than shuffle partitions. ``size``: :func:`text_size`, if it is known.
    """
    size = text_size(docs) if size is None else size
    return max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // BUCKET_TEXT))


def keyed(docs: DataFrame) -> DataFrame:
    """doc_id, text (null: empty) and a key; rows that agree in both columns are one document."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long"), text.alias("text"), document_key().alias("key"))


def document_key() -> Column:
    return F.xxhash64(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")))


def pack(part: pa.RecordBatch, doc: np.ndarray, at: np.ndarray, hashes: np.ndarray, route: np.ndarray, buckets: int, ids: bool = True) -> Iterator[pa.RecordBatch]:
    """Entries by bucket: for each document with any, how many, where, and the hashes.

    ``route`` picks the bucket; equal hashes must have equal routes. ``ids``: whether the buckets
    need to know which document comes first.
    """
    bucket = (route % np.uint64(buckets)).astype(np.uint16 if buckets < 65536 else np.int64)
    order = np.argsort(bucket, kind="stable")
    yield from _rows(part, bucket[order], doc[order], at[order], hashes[order], ids)


def least_within(hashes: np.ndarray, n: int) -> np.ndarray:
    """The smallest of every ``n`` consecutive hashes.

    Windows that overlap mostly have the same smallest part, so as a route it keeps them together.
    """
    have = 1
    while have < n and len(hashes):
        step = min(have, n - have)
        hashes = np.minimum(hashes[:-step], hashes[step:]) if len(hashes) > step else hashes[:0]
        have += step
    return hashes


def known(part: pa.RecordBatch, doc: np.ndarray, at: np.ndarray, buckets: int) -> Iterator[pa.RecordBatch]:
    """Places that need no other document to be settled; they pass through a bucket as they are."""
    order = np.lexsort((at, doc))
    yield from _rows(part, np.full(len(doc), hash(part["key"][0].as_py()) % buckets if len(doc) else 0), doc[order], at[order], None, False)


def _rows(part, bucket, doc, at, hashes, with_ids) -> Iterator[pa.RecordBatch]:
    if not len(bucket):
        return
    ids, keys = part["doc_id"].fill_null(np.iinfo(np.int64).min).to_numpy(), part["key"].to_numpy()
    rows: list[tuple] = []
    cut = np.flatnonzero(np.diff(bucket.astype(np.int64), prepend=-1))
    for s, e in zip(cut, np.append(cut[1:], len(bucket))):
        first = np.flatnonzero(np.diff(doc[s:e], prepend=-1))
        docs, places = doc[s:e][first], at[s:e]
        short = np.uint16 if places.max() < 65536 else np.uint32
        rows.append((int(bucket[s]), ids[docs].tobytes() if with_ids else b"", keys[docs].tobytes(), np.diff(np.append(first, e - s)).astype(np.uint32).tobytes(), places.astype(short).tobytes(), b"" if hashes is None else hashes[s:e].tobytes()))
    columns = list(zip(*rows))
    yield pa.record_batch([pa.array(columns[0], pa.int32()), *(pa.array(c, pa.binary()) for c in columns[1:])], names=["bucket", "ids", "keys", "counts", "at", "hashes"])


class Unpacked:
    """All entries of a bucket: hash, doc_id, key and place of each; settled ones apart."""

    def __init__(self, held: pa.Table, width=np.uint64):
        rows = [x.to_pylist() for x in held.select(["ids", "keys", "counts", "at", "hashes"]).columns]
        ids, keys, places, hashes, settled = [], [], [], [], []
        for i, k, c, a, h in zip(*rows):
            counts = np.frombuffer(c, np.uint32)
            ids.append(np.repeat(np.frombuffer(i, np.int64), counts) if i else np.zeros(counts.sum(), np.int64))
            keys.append(np.repeat(np.frombuffer(k, np.int64), counts))
            n = len(keys[-1])
            places.append(np.frombuffer(a, np.uint16 if len(a) == 2 * n else np.uint32).astype(np.uint32))
            hashes.append(np.frombuffer(h, width) if h else np.zeros(n, width))
            settled.append(np.full(n, not h))
        self.ids, self.keys, self.at, self.hashes, self.settled = (np.concatenate(x) for x in (ids, keys, places, hashes, settled))

    def reply(self, chosen: np.ndarray) -> pa.Table:
        """The chosen places, a row for each document."""
        chosen = np.flatnonzero(chosen)
        chosen = chosen[np.argsort(self.keys[chosen], kind="stable")]
        keys, at = self.keys[chosen], self.at[chosen]
        cut = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
        return pa.table({"key": keys[cut], "at": pa.array([at[s:e].tobytes() for s, e in zip(cut, np.append(cut[1:], len(keys)))], pa.binary())})


def with_places(texts: DataFrame, places: DataFrame, how: str) -> DataFrame:
    """Join documents with all places found for them, as a list of packed arrays."""
    found = places.groupBy("key").agg(F.collect_list("at").alias("places"))
    return texts.join(found, "key", how).select("doc_id", "key", "text", "places")


def places_of(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Document and place of every entry of the ``places`` column."""
    found = [np.frombuffer(b"".join(x or []), np.uint32) for x in part["places"].to_pylist()]
    return np.repeat(np.arange(len(found)), [len(x) for x in found]), np.concatenate([*found, np.zeros(0, np.uint32)]).astype(np.int64)
