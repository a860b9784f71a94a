"""Exact Jaccard join of documents' word shingles, as a metric-space join.

The Jaccard distance is a metric, so a pivot divides the documents into regions, and the triangle
inequality tells which documents near a border must be in several regions to miss no link.

1. The first pivots are sets of a single shingle. A document lies in the region of its first
   shingle in a fixed order, rare shingles before frequent ones. Two linked sets differ in few
   shingles, so it is enough to copy a document into the regions of its next few shingles. Whole
   documents as first pivots would be no use: unrelated texts are all at distance 1.
2. In a region of few documents, those whose sizes lie in each other's window and that meet in
   enough regions are compared exactly.
3. A crowded region takes documents as pivots (see ``voronoi``): whatever is linked to the same
   pivot is one group and needs no further comparison, and the triangle inequality tells which
   others may be linked to the group. So its work grows with its members, not with their pairs.
4. A region too large for one task does the same in rounds over all tasks: the documents outside
   its largest group choose pivots of their own, until few enough are left there to be compared
   with the whole region.

Equal texts share one node, so copies cost one comparison. Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoscope.llm import text_arrays as ta
from thermoscope.llm.components import components
from thermoscope.llm.exact_dedup import normalised
from thermoscope.llm.repeats import bucket_count
from thermoscope.llm.voronoi import Region

FREQUENT = 500_000
CLASSES = 128
MEETINGS = 5
_ENTRIES = "bucket int, nodes binary, sizes binary, counts binary, hashes binary"


@dataclass(frozen=True)
class Rule:
    """Sets of ``words``-word shingles are linked from a similarity of ``percent`` / 100."""

    words: int = 5
    percent: int = 80
    crowded: int = 256  # members from which a region takes documents as pivots
    huge: int = 20_000  # members from which a region is spread over tasks
    few: int = 256  # members that are compared with their whole huge region at once

    def shared(self, size: np.ndarray) -> np.ndarray:
        """How many shingles a set of this size has in common with any set it is linked to, at least."""
        return -(-size * self.percent // 100)

    def linked(self, a: np.ndarray, b: np.ndarray) -> bool:
        both = len(np.intersect1d(a, b, assume_unique=True))
        return 100 * both >= self.percent * (len(a) + len(b) - both)


def shingle_sets(column: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: hashes sorted within each text, their text, and where texts start.

    A text with fewer words is one shingle as a whole; one without words has none.
    """
    found = ta.words(column, lower=True)
    keys, first = found.hashes(), found.first
    grams = ta.ngrams(keys, words)
    at = np.flatnonzero(found.doc[: len(grams)] == found.doc[words - 1 :]) if len(grams) else np.zeros(0, np.int64)
    counts = np.diff(first)
    short = np.flatnonzero((counts > 0) & (counts < words))
    whole = np.array([ta.mix(ta.ngrams(keys[first[d] : first[d + 1]], int(counts[d])) + np.uint64(counts[d]))[0] for d in short], np.uint64)
    values, doc = np.concatenate([grams[at], whole]), np.concatenate([found.doc[at], short])
    order = np.argsort(values)
    order = order[np.argsort(doc[order].astype(np.uint16 if len(column) < 65536 else np.int64), kind="stable")]
    values, doc = values[order], doc[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (doc[1:] != doc[:-1])
    values, doc = values[new], doc[new]
    return values, doc, np.searchsorted(doc, np.arange(len(column) + 1))


def _frequent(texts: DataFrame, rule: Rule) -> np.ndarray:
    """The most frequent shingles, by how often each occurs in the slices where it repeats.

    They only go last in the order of shingles: which ones are listed changes no result.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in ta.slices(batches):
            keys, times = np.unique(shingle_sets(part["text"], rule.words)[0], return_counts=True)
            often = times > 1
            yield pa.record_batch({"shingle": keys[often].view(np.int64), "times": times[often].astype(np.int64)})

    counts = texts.select("text").mapInArrow(count, "shingle long, times long").groupBy("shingle").agg(F.sum("times").alias("times"))
    listed = counts.where("times >= 20").orderBy(F.desc("times")).limit(FREQUENT).select("shingle").toArrow()
    return np.sort(listed["shingle"].to_numpy().view(np.uint64))


def _entries(texts: DataFrame, rule: Rule, frequent: np.ndarray, buckets: int) -> DataFrame:
    """Each document in the regions of its first shingles, packed by bucket of regions."""
    shared = texts.sparkSession.sparkContext.broadcast(frequent)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        late = shared.value
        for part in ta.slices(batches):
            values, doc, first = shingle_sets(part["text"], rule.words)
            sizes = np.diff(first)
            if len(late) and len(values):
                common = late[np.minimum(np.searchsorted(late, values), len(late) - 1)] == values
                order = np.argsort(doc * 2 + common, kind="stable")
                values = values[order]
            least = rule.shared(sizes)
            own = ta.ragged(first[:-1], sizes - least + np.minimum(MEETINGS, least))
            values, doc = values[own], doc[own]
            bucket = (values % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(bucket.astype(np.uint16) if buckets < 65536 else bucket, kind="stable")
            values, doc, bucket = values[order], doc[order], bucket[order]
            nodes, rows = part["node"].to_numpy(), {n: [] for n in ("bucket", "nodes", "sizes", "counts", "hashes")}
            for s, e in zip(cut := np.flatnonzero(np.diff(bucket, prepend=-1)), np.append(cut[1:], len(bucket))):
                docs, counts = np.unique(doc[s:e], return_counts=True)
                rows["bucket"].append(int(bucket[s]))
                rows["nodes"].append(nodes[docs].tobytes())
                rows["sizes"].append(sizes[docs].astype(np.uint32).tobytes())
                rows["counts"].append(counts.astype(np.uint32).tobytes())
                rows["hashes"].append((values[s:e] >> np.uint64(32)).astype(np.uint32).tobytes())
            if rows["bucket"]:
                yield pa.record_batch([pa.array(rows["bucket"], pa.int32()), *(pa.array(rows[n], pa.binary()) for n in ("nodes", "sizes", "counts", "hashes"))], names=list(rows))

    return texts.mapInArrow(place, _ENTRIES)


def _joined(column: pa.ChunkedArray, kind) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _meetings(entries: DataFrame, rule: Rule) -> DataFrame:
    """Pairs that meet in a region, once for each, and the members of crowded regions.

    a, b: two nodes, or a crowded region's smallest node and a member. least: in how many regions
    they must meet to be linked.
    """

    def meet(held: pa.Table) -> pa.Table:
        counts = _joined(held["counts"], np.uint32)
        node = np.repeat(_joined(held["nodes"], np.int64), counts)
        size = np.repeat(_joined(held["sizes"], np.uint32).astype(np.int64), counts)
        key = _joined(held["hashes"], np.uint32)
        order = np.lexsort((node, key))
        key, node, size = key[order], node[order], size[order]
        new = np.ones(len(key), bool)
        new[1:] = (key[1:] != key[:-1]) | (node[1:] != node[:-1])
        key, node, size = key[new], node[new], size[new]
        start = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.zeros(0, np.int64)
        members = np.diff(np.append(start, len(key)))
        end = np.repeat(start + members, members)
        many = np.repeat(members > rule.crowded, members)
        out = [(np.repeat(node[start], members)[many], node[many], np.zeros(many.sum(), np.int32))]
        left = np.flatnonzero(~many & (end - np.arange(len(key)) > 1))
        step = 1
        while len(left):
            other = left + step
            small, large = np.minimum(size[left], size[other]), np.maximum(size[left], size[other])
            near = 100 * small >= rule.percent * large
            out.append((node[left[near]], node[other[near]], np.minimum(MEETINGS, rule.shared(small[near])).astype(np.int32)))
            step += 1
            left = left[left + step < end[left]]
        a, b, least = (np.concatenate(x) for x in zip(*out))
        return pa.table({"a": a, "b": b, "least": least})

    return entries.groupBy("bucket").applyInArrow(meet, "a long, b long, least int")


def _compared(pairs: DataFrame, sets: DataFrame, rule: Rule) -> DataFrame:
    """The pairs (a, b) that are linked, by their exact similarity.

    How many shingles of a set fall into each of some classes is its distance to as many fixed
    pivots. By the triangle inequality, linked sets can't differ more there than in all their
    shingles, so most pairs go without their sets being moved.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = [rule.linked(np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)) for x, y in zip(batch["x"], batch["y"])]
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint8).reshape(-1, CLASSES).astype(np.int16) for c in ("x", "y"))
            apart, both = np.abs(x - y).sum(axis=1), (batch["m"].to_numpy() + batch["n"].to_numpy())
            yield batch.select(["a", "b"]).filter(pa.array(apart * (100 + rule.percent) <= both * (100 - rule.percent)))

    small = sets.select("node", "size", "classes")
    x, y = small.toDF("a", "m", "x"), small.toDF("b", "n", "y")
    sized = pairs.join(x, "a").join(y, "b").where(F.least("m", "n") * 100 >= F.greatest("m", "n") * rule.percent)
    close = sized.select("a", "b", "m", "n", "x", "y").mapInArrow(near, "a long, b long")
    whole = sets.select("node", "shingles")
    return close.join(whole.toDF("a", "x"), "a").join(whole.toDF("b", "y"), "b").select("a", "b", "x", "y").mapInArrow(compare, "a long, b long")


def _region_links(crowds: DataFrame, sets: DataFrame, rule: Rule) -> DataFrame:
    """Links that connect whatever is linked within crowded regions (region, node), each region in one task."""

    def connect(held: pa.Table) -> pa.Table:
        node, sizes = held["node"].to_numpy(), held["size"].to_numpy()
        values = np.frombuffer(b"".join(held["shingles"].to_pylist()), np.uint64)
        label = Region(values, np.concatenate([[0], np.cumsum(sizes)]), rule.percent).connected()
        other = label != np.arange(len(label))
        return pa.table({"a": node[label[other]], "b": node[other]})

    return crowds.join(sets.select("node", "size", "shingles"), "node").groupBy("region").applyInArrow(connect, "a long, b long")


def _huge_links(crowds: DataFrame, links: DataFrame, sets: DataFrame, rule: Rule) -> DataFrame:
    """``links``, and those that connect whatever is linked within huge regions (region, node)."""
    pivots, rest, apart = 8, crowds, crowds  # rest: members not yet compared with their whole region
    while True:
        chosen = apart.groupBy("region").agg(F.array(*[F.min_by("node", F.xxhash64("node", F.lit(k))) for k in range(pivots)]).alias("pivots"))
        chosen = chosen.select("region", F.explode(F.array_distinct("pivots")).alias("a")).checkpoint()
        labels = components(links.union(_against_region(chosen, crowds, sets, rule)))
        links = labels.where("node != label").select(F.col("label").alias("a"), F.col("node").alias("b"))  # one link a node says as much
        # A pivot's links are all known now. Of the rest, one group may stay uncompared: the largest of
        # this round, whichever was largest before, as links between two such groups would be missed.
        rest = rest.join(chosen.withColumnRenamed("a", "node"), ["region", "node"], "left_anti")
        labelled = rest.join(labels, "node", "left").select("region", "node", F.coalesce("label", "node").alias("label")).checkpoint()
        sizes = labelled.groupBy("region", "label").agg(F.count("*").alias("n"))
        main = sizes.groupBy("region").agg(F.max_by("label", F.struct("n", "label")).alias("main"), (F.sum("n") - F.max("n")).alias("left"))
        apart = labelled.join(main, "region").where("label != main").select("region", "node", "left").checkpoint()
        few = apart.where(F.col("left") <= rule.few).select("region", F.col("node").alias("a"))
        links = links.union(_against_region(few, crowds, sets, rule))
        apart = apart.where(F.col("left") > rule.few).select("region", "node")
        if apart.isEmpty():
            return links
        rest = labelled.select("region", "node").join(apart.select("region").distinct(), "region", "left_semi")
        pivots = min(2 * pivots, 128)


def _against_region(some: DataFrame, crowds: DataFrame, sets: DataFrame, rule: Rule) -> DataFrame:
    """Links between some nodes (region, a) and all members of their region."""
    pairs = crowds.join(some, "region").where("node != a").select(F.least("a", "node").alias("a"), F.greatest("a", "node").alias("b"))
    return _compared(pairs.distinct(), sets, rule)


def groups(docs: DataFrame, rule: Rule = Rule()) -> DataFrame:
    """doc_id, n_shingles and component_id for every row of ``docs``.

    component_id is the smallest doc_id that can be reached over links, the document's own included.
    Documents without words are linked with nothing; null texts have none. Rows that share a doc_id
    are separate documents; repeated ones share a component as equal texts do. ``docs`` may have
    any other columns.
    """
    texts = docs.select(F.col("text").cast("string"), F.xxhash64(normalised(F.col("text"))).alias("node"), F.col("doc_id").cast("long"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in ta.slices(batches):
            yield pa.record_batch([part["doc_id"], part["node"], pa.array(np.diff(shingle_sets(part["text"], rule.words)[2]), pa.int64())], names=["doc_id", "node", "n_shingles"])

    def keep_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in ta.slices(batches):
            values, _, first = shingle_sets(part["text"], rule.words)
            of = np.repeat(np.arange(part.num_rows), np.diff(first)) * CLASSES + (values % np.uint64(CLASSES)).astype(np.int64)
            classes = np.minimum(np.bincount(of, minlength=part.num_rows * CLASSES), 255).astype(np.uint8).reshape(-1, CLASSES)
            yield pa.record_batch({"node": part["node"], "size": np.diff(first), "classes": pa.array([x.tobytes() for x in classes], pa.binary()), "shingles": pa.array([values[s:e].tobytes() for s, e in zip(first[:-1], first[1:])], pa.binary())})

    met = _meetings(_entries(texts.select("text", "node"), rule, _frequent(texts, rule), bucket_count(docs)), rule)
    met = met.groupBy("a", "b").agg(F.count("*").alias("times"), F.min("least").alias("least")).where("times >= least").checkpoint()
    wanted = met.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    sets = texts.join(wanted, "node", "left_semi").dropDuplicates(["node"]).select("node", "text").mapInArrow(keep_sets, "node long, size long, classes binary, shingles binary").checkpoint()
    links = _compared(met.where("least > 0").select("a", "b"), sets, rule)
    crowds = met.where("least = 0").select(F.col("a").alias("region"), F.col("b").alias("node")).checkpoint()
    huge = crowds.groupBy("region").count().where(F.col("count") > rule.huge).select("region").checkpoint()
    links = links.union(_region_links(crowds.join(huge, "region", "left_anti"), sets, rule))
    if not huge.isEmpty():
        links = _huge_links(crowds.join(huge, "region", "left_semi"), links, sets, rule)
    measured = texts.mapInArrow(measure, "doc_id long, node long, n_shingles long").join(components(links), "node", "left")
    measured = measured.withColumn("label", F.coalesce("label", "node")).checkpoint()
    smallest = measured.where("n_shingles > 0").groupBy("label").agg(F.min("doc_id").alias("component_id"))
    joined = measured.join(smallest, "label", "left")
    return joined.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def without_near_copies(docs: DataFrame, rule: Rule = Rule()) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns: of each group the smallest doc_id.

    Documents without words stay, and so does every row with a null doc_id.
    """
    gone = groups(docs, rule).where("doc_id != component_id").select(F.col("doc_id").alias("_gone")).distinct()
    return docs.join(gone, docs["doc_id"] == gone["_gone"], "left_anti")
