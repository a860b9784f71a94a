"""Hard negatives: rows of another label that score nearly as high for an anchor as its positives.

Vectors are whole numbers, and all scores exact. A candidate's components are stored as bit planes,
eight dimensions to a byte. For each anchor and each eight dimensions a table holds the sums of all
256 subsets of the anchor's components. One look-up per byte then adds eight dimensions, and the
planes are shifted and added into the whole inner product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 8192
TILE = 512
LARGEST = 1 << 24
NEVER = -(1 << 63)


def pack_planes(numbers: np.ndarray, planes: int) -> np.ndarray:
    """Rows of whole numbers as (row, plane, byte), two's complement, lowest plane and dimension first."""
    bits = (numbers[:, None, :] >> np.arange(planes)[None, :, None]) & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little")


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For each eight dimensions and each byte the sum of the components it marks: (group, byte, anchor)."""
    groups = -(-anchors.shape[1] // 8)
    padded = np.zeros((groups * 8, len(anchors)), np.int64)
    padded[: anchors.shape[1]] = anchors.T
    tables = np.zeros((groups, 256, len(anchors)), np.int64)
    for bit in range(8):
        tables[:, 1 << bit : 2 << bit] = tables[:, : 1 << bit] + padded[bit::8][:, None]
    return tables


def scores(packed: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """Inner products of all candidates with all anchors of the tables."""
    total = np.zeros((len(packed), tables.shape[2]), np.int64)
    found = np.empty_like(total)
    for plane in reversed(range(packed.shape[1])):
        total <<= 1
        for group, table in enumerate(tables):
            np.take(table, packed[:, plane, group], axis=0, out=found, mode="clip")
            if plane == packed.shape[1] - 1:  # the sign's plane
                total -= found
            else:
                total += found
    return total


def _first(key: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of each key's ``k`` largest scores; equal scores go to the smaller id."""
    order = np.lexsort((ids, -score, key))
    begin = np.searchsorted(key[order], key[order])
    return order[np.arange(len(order)) - begin < k]


def search(asked: pa.Table, held: pa.Table, same_label: bool, k: int) -> pa.Table:
    """For every anchor and each score range it asks for, the ``k`` first candidates in the range."""
    ranges = asked["ranges"].combine_chunks()
    owner, wanted = ranges.value_parent_indices().to_numpy(), ranges.flatten()
    found = [np.zeros((3, 0), np.int64)]
    if len(wanted) and held.num_rows:
        low, high = wanted.field("low").to_numpy(), wanted.field("high").to_numpy()
        ids, names = held["vec_id"].to_numpy(), asked["anchor_id"].to_numpy()
        both = pa.chunked_array([*asked["label"].chunks, *held["label"].chunks]).combine_chunks().dictionary_encode().indices.to_numpy()
        label, other = both[: len(asked)], both[len(asked) :]
        packed = np.stack([np.frombuffer(x, np.uint8) for x in held["packed"].to_pylist()])
        vectors = asked["vector"].combine_chunks()
        vectors = vectors.flatten().to_numpy().reshape(len(asked), -1)
        groups = -(-vectors.shape[1] // 8)
        packed = packed.reshape(len(packed), -1, groups)
        for a in range(0, len(asked), TILE):
            tables = subset_sums(vectors[a : a + TILE])
            own = np.flatnonzero((owner >= a) & (owner < a + TILE))
            for c in range(0, len(held), TILE):
                score = scores(packed[c : c + TILE], tables)
                may = ((other[c : c + TILE, None] == label[a : a + TILE]) == same_label) & (ids[c : c + TILE, None] != names[a : a + TILE])
                score = np.where(may, score, NEVER).T[owner[own] - a]
                score[(score < low[own][:, None]) | (score > high[own][:, None])] = NEVER
                at = max(0, score.shape[1] - k)
                least = np.partition(score, at, axis=1)[:, at]
                one, candidate = np.nonzero((score >= least[:, None]) & (score > NEVER))
                tile = np.stack([own[one], ids[c + candidate], score[one, candidate]])
                found.append(tile[:, _first(tile[0], tile[2], tile[1], k)])
    key, ids, score = np.concatenate(found, axis=1)
    keep = _first(key, score, ids, k)
    wanted = wanted.take(pa.array(key[keep]))
    return pa.table({
        "anchor_id": asked["anchor_id"].combine_chunks().take(pa.array(owner[key[keep]])),
        "positive_id": wanted.field("positive_id"), "positive_score": wanted.field("high"),
        "vec_id": ids[keep], "score": score[keep],
    })


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    """Lists of numbers as rows of ``size``; shorter ones end in zeros."""
    rows = np.zeros((len(column), size), np.int64)
    rows[np.arange(size) < column.value_lengths().to_numpy()[:, None]] = column.flatten().to_numpy()
    return rows


def _whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """vec_id, label and vector, floor(scale * x) of each component, of the rows that take part."""
    x = F.col("embedding").cast("array<double>")
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("string"), x.alias("x"))
    finite = F.forall("x", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    bound = F.lit(float(LARGEST))
    whole = F.transform("x", lambda v: F.floor(F.greatest(-bound, F.least(bound, v * scale))))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False))
    rows = rows.where(usable).select("vec_id", F.struct("label", whole.alias("vector")).alias("r"))
    return rows.groupBy("vec_id").agg(F.max("r").alias("r")).select("vec_id", "r.*")


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80, scale: int = 256) -> DataFrame:
    """For each anchor and each of its positives, the highest rows of another label in reach.

    ``vectors`` has vec_id, label and embedding; ``is_anchor`` is a condition on vec_id. Components
    count as floor(``scale`` * x), held within 2**24 of zero. An anchor's positives are the
    ``positives`` other rows of its label with the largest inner product. A negative scores at most as
    high as the positive and at least ``percent`` of that. Equal scores go by smaller vec_id.

    Rows with a null vec_id, label, vector or component, or a non-finite component, take no part. Of
    rows with one vec_id the largest by label and vector counts. A shorter vector counts as if it ended
    in zeros. Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score; positives without such negatives have no rows. Every anchor meets every row, in
    blocks of bounded size, so the work grows with the number of anchors times that of rows.
    """
    rows = _whole_vectors(vectors, scale).checkpoint()
    most = rows.agg(F.max(F.size("vector")), F.max(F.array_max(F.transform("vector", F.abs)))).first()
    size, planes = max(1, most[0] or 0), int(most[1] or 0).bit_length() + 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = _matrix(batch["vector"], size)
            packed = pack_planes(numbers, planes).reshape(len(numbers), -1)
            full = pa.ListArray.from_arrays(np.arange(len(numbers) + 1, dtype=np.int32) * size, numbers.ravel())
            yield pa.record_batch([batch["vec_id"], batch["label"], full, pa.array([x.tobytes() for x in packed], pa.binary())], names=["vec_id", "label", "vector", "packed"])

    stored = rows.mapInArrow(pack, "vec_id long, label string, vector array<long>, packed binary")
    stored = stored.withColumn("asks", F.coalesce(is_anchor, F.lit(False))).withColumn("vector", F.when(F.col("asks"), F.col("vector"))).checkpoint()

    def blocks(by: Column) -> DataFrame:
        """Each row's family, within which anchors and candidates meet, and how many blocks it fills."""
        counts = stored.groupBy(by.alias("family")).agg(F.count("*").alias("n"), F.count_if("asks").alias("m"))
        counts = counts.select("family", *[F.greatest(F.lit(1), F.ceil(F.col(n) / BLOCK_ROWS)).alias(a) for n, a in (("n", "row_blocks"), ("m", "anchor_blocks"))])
        return stored.withColumn("family", by).join(counts, "family")

    def meet(rows: DataFrame, ranges: DataFrame | Column, same_label: bool, k: int) -> DataFrame:
        keys = ["family", "anchor_block", "row_block"]
        asked = rows.where("asks").withColumnRenamed("vec_id", "anchor_id")
        asked = asked.withColumn("ranges", ranges) if isinstance(ranges, Column) else asked.join(ranges, "anchor_id")
        every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
        asked = asked.withColumn("anchor_block", F.pmod(F.xxhash64("anchor_id"), F.col("anchor_blocks"))).withColumn("row_block", every("row_blocks"))
        held = rows.withColumn("row_block", F.pmod(F.xxhash64("vec_id"), F.col("row_blocks"))).withColumn("anchor_block", every("anchor_blocks"))
        own = lambda frame, *names: frame.select(*[F.col(c).alias(c) for c in (*keys, *names)]).groupBy(*keys)
        found = own(asked, "anchor_id", "label", "vector", "ranges").cogroup(own(held, "vec_id", "label", "packed")).applyInArrow(
            lambda a, b: search(a, b, same_label, k), "anchor_id long, positive_id long, positive_score long, vec_id long, score long")
        order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    anything = F.array(F.struct(F.lit(-1).cast("long").alias("positive_id"), F.lit(NEVER + 1).alias("low"), F.lit(-NEVER - 1).alias("high")))
    best = meet(blocks(F.col("label")), anything, True, positives).where("score >= 0")
    reach = F.struct(F.col("vec_id").alias("positive_id"), F.call_function("div", F.col("score") * percent + 99, F.lit(100).cast("long")).alias("low"), F.col("score").alias("high"))
    ranges = best.groupBy("anchor_id").agg(F.collect_list(reach).alias("ranges"))
    found = meet(blocks(F.lit("")), ranges, False, negatives)
    return found.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
