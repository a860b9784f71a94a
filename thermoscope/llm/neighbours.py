"""Approximate nearest neighbours by largest inner product, with a hierarchical k-means tree.

The tree is fitted on a bounded sample; every row is then indexed by its leaf. A query walks the
tree best bin first: a priority queue always opens the node whose centre promises the largest
inner product. How many leaves to visit is widened until the true neighbours of sample queries are
reached with the wanted recall. Scores are exact inner products of the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 8192
QUERY_ROWS = 16384


class KMeansTree:
    """Nodes are numbered; ``children`` of a leaf is None and ``leaf_of`` gives its number."""

    def __init__(self, rows: np.ndarray, leaf_rows: int, branches: int = 8, rounds: int = 8, seed: int = 5):
        self.random = np.random.default_rng(seed)
        self.branches, self.rounds, self.leaf_rows = branches, rounds, leaf_rows
        self.centres: list[np.ndarray | None] = []
        self.children: list[np.ndarray | None] = []
        self.leaf_of: list[int] = []
        self.leaves = 0
        self._grow(rows)

    def _grow(self, rows: np.ndarray) -> int:
        node = len(self.children)
        self.centres.append(None)
        self.children.append(None)
        self.leaf_of.append(-1)
        if len(rows) > self.leaf_rows:
            centres, which = self._split(rows)
            used = np.unique(which)
            if len(used) > 1:
                self.centres[node] = centres[used]
                self.children[node] = np.array([self._grow(rows[which == k]) for k in used])
                return node
        self.leaf_of[node] = self.leaves
        self.leaves += 1
        return node

    def _split(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        centres = rows[self.random.choice(len(rows), min(self.branches, len(rows)), replace=False)]
        for _ in range(self.rounds):
            which = _nearest(rows, centres)
            centres = np.stack([rows[which == k].mean(axis=0) if (which == k).any() else centres[k] for k in range(len(centres))])
        return centres, _nearest(rows, centres)

    def assign(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of each row: at every level the nearest centre."""
        leaf, todo = np.zeros(len(rows), np.int32), [(0, np.arange(len(rows)))]
        while todo:
            node, own = todo.pop()
            if self.children[node] is None:
                leaf[own] = self.leaf_of[node]
            elif len(own):
                which = _nearest(rows[own], self.centres[node])
                todo += [(child, own[which == k]) for k, child in enumerate(self.children[node])]
        return leaf

    def visit(self, query: np.ndarray, leaves: int) -> list[int]:
        """The first ``leaves`` leaves, best bin first."""
        queue, found = [(0.0, 0)], []
        while queue and len(found) < leaves:
            _, node = heappop(queue)
            if self.children[node] is None:
                found.append(self.leaf_of[node])
            else:
                for reach, child in zip((-(self.centres[node] @ query)).tolist(), self.children[node].tolist()):
                    heappush(queue, (reach, child))
        return found

    def visits_for(self, rows: np.ndarray, k: int, recall: float, queries: int = 300) -> int:
        """The fewest leaves that hold ``recall`` of the true ``k`` nearest among ``rows``."""
        asked = self.random.choice(len(rows), min(queries, len(rows)), replace=False)
        score = rows[asked] @ rows.T
        score[np.arange(len(asked)), asked] = -np.inf
        k = min(k, len(rows) - 1)
        if k < 1:
            return self.leaves
        true = np.argpartition(-score, k - 1, axis=1)[:, :k]
        leaf, place = self.assign(rows), np.zeros(self.leaves, np.int64)
        needed = []
        for q, near in zip(asked, true):
            place[self.visit(rows[q], self.leaves)] = np.arange(self.leaves)
            needed.append(place[leaf[near]])
        needed = np.sort(np.concatenate(needed))
        return int(needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))) - 1)]) + 1


def _nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * rows @ centres.T).argmin(axis=1)


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _best(query: np.ndarray, other: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Rows of each query's ``k`` largest scores; equal scores go to the smaller id."""
    order = np.lexsort((other, -score, query))
    first = np.searchsorted(query[order], query[order])
    return order[np.arange(len(order)) - first < k]


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and vector of the rows that take part: not null, not zero, every component finite."""
    v = F.col("embedding").cast("array<double>")
    rows = vectors.select(F.col("vec_id").cast("long"), v.alias("vector")).where(F.col("vec_id").isNotNull())
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("vector").isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists("vector", lambda x: x != 0))


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, recall: float = 0.97, sample: int = 20_000, leaf_rows: int = 1000) -> DataFrame:
    """The ``k`` rows with the largest inner product for each row for which ``is_query`` holds.

    ``vectors`` has vec_id and embedding. Returns query_id, rank (from 1), vec_id, score; ties go to
    the smaller vec_id, and a query with fewer candidates gets all of them. Rows with the query's
    vec_id are its own and no candidates. Null, zero and non-finite vectors take no part, nor do
    those of another length than most of the sample. ``sample`` bounds the rows the tree is fitted on.
    """
    spark, rows = vectors.sparkSession, usable(vectors)
    total = rows.count()
    share = min(1.0, sample / max(total, 1))
    fitted = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_003)) < int(share * 1_000_003) + 1).select("vector", F.size("vector").alias("n")).toArrow()
    if not fitted.num_rows:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sizes, times = np.unique(fitted["n"].to_numpy(), return_counts=True)
    length = int(sizes[times.argmax()])
    points = _matrix(fitted.filter(pa.array(fitted["n"].to_numpy() == length))["vector"])
    tree = KMeansTree(points, max(8, int(leaf_rows * share)))
    visits = tree.visits_for(points, k, recall)
    shared = spark.sparkContext.broadcast(tree)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.record_batch([*batch.columns, pa.array(shared.value.assign(_matrix(batch["vector"])))], names=["vec_id", "vector", "leaf"])

    same = rows.where(F.size("vector") == length)
    indexed = same.mapInArrow(index, "vec_id long, vector array<double>, leaf int")
    # Leaves in tree order fill blocks of bounded size; a leaf larger than a block is dealt over several.
    filled = {r["leaf"]: r["n"] for r in indexed.groupBy("leaf").agg(F.count("*").alias("n")).collect()}  # one row per leaf
    first, parts, block, used = np.zeros(tree.leaves, np.int64), np.ones(tree.leaves, np.int64), 0, 0
    for leaf in range(tree.leaves):
        n = filled.get(leaf, 0)
        if used and used + n > BLOCK_ROWS:
            block, used = block + 1, 0
        first[leaf], parts[leaf] = block, max(1, -(-n // BLOCK_ROWS))
        block, used = block + int(parts[leaf]) - 1, used + n if parts[leaf] == 1 else BLOCK_ROWS

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, query in enumerate(_matrix(batch["vector"]) if batch.num_rows else []):
                leaves = np.array(shared.value.visit(query, visits))
                of = np.repeat(leaves, parts[leaves])
                blocks = np.concatenate([first[x] + np.arange(parts[x]) for x in leaves])
                order = np.argsort(blocks, kind="stable")
                cut = np.flatnonzero(np.diff(blocks[order], prepend=-1))
                groups = pa.ListArray.from_arrays(np.append(cut, len(order)).astype(np.int32), pa.array(of[order], pa.int32()))
                n = len(groups)
                yield pa.record_batch([pa.repeat(batch["vec_id"][at], n), pa.array([query] * n, pa.list_(pa.float64())), groups, pa.array(blocks[order][cut])], names=["vec_id", "vector", "leaves", "block"])

    asking = same.where(is_query).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    queries = asking.mapInArrow(walk, "vec_id long, vector array<double>, leaves array<int>, block long")
    # A block that very many queries ask is searched in parts, each with a copy of its vectors.
    crowded = spark.createDataFrame([], "block long, parts long")
    if asking.count() > QUERY_ROWS:
        crowded = queries.groupBy("block").agg(F.ceil(F.count("*") / QUERY_ROWS).alias("parts")).where("parts > 1").checkpoint()

    def with_parts(rows: DataFrame) -> DataFrame:
        return rows.join(F.broadcast(crowded), "block", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))  # a row a block at most

    queries = with_parts(queries).withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts")).drop("parts")
    place = F.element_at(F.lit(first.tolist()), F.col("leaf") + 1) + F.pmod(F.xxhash64("vec_id"), F.element_at(F.lit(parts.tolist()), F.col("leaf") + 1))
    stored = with_parts(indexed.withColumn("block", place.cast("long")))
    stored = stored.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).drop("parts")

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        ids = np.zeros((2, 0), np.int64)
        if asked.num_rows and held.num_rows:
            q, x = _matrix(asked["vector"]), _matrix(held["vector"])
            q_id, x_id, leaf = asked["vec_id"].to_numpy(), held["vec_id"].to_numpy(), held["leaf"].to_numpy()
            leaves = asked["leaves"].combine_chunks()
            of, want = leaves.value_parent_indices().to_numpy(), leaves.flatten().to_numpy()
            scores = [np.zeros(0)]
            for one in np.unique(want):
                own, callers = np.flatnonzero(leaf == one), of[want == one]
                for some in np.array_split(callers, -(-len(callers) * max(1, len(own)) // 4_000_000)):
                    if len(own):
                        s = q[some] @ x[own].T
                        s[q_id[some][:, None] == x_id[own]] = -np.inf
                        least = -np.partition(-s, min(k, len(own)) - 1, axis=1)[:, min(k, len(own)) - 1]
                        a, b = np.nonzero((s >= least[:, None]) & (s > -np.inf))
                        keep = _best(some[a], x_id[own][b], s[a, b], k)
                        ids = np.concatenate([ids, [q_id[some][a[keep]], x_id[own][b[keep]]]], axis=1)
                        scores.append(s[a, b][keep])
            out = np.concatenate(scores)
            keep = _best(ids[0], ids[1], out, k)
            ids, out = ids[:, keep], out[keep]
        else:
            out = np.zeros(0)
        return pa.table({"query_id": ids[0], "vec_id": ids[1], "score": out})

    found = queries.groupBy("block", "part").cogroup(stored.groupBy("block", "part")).applyInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
