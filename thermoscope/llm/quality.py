"""Quality scores learned from trusted good documents and unlabelled text (non-negative PU learning).

Good documents have labels that can be trusted; web text has none. The classifier minimises the
non-negative unbiased risk: the loss of good documents taken as good, weighted by the estimated
share of good text, plus the loss of unlabelled text taken as bad less what good text adds to it,
which is kept from falling below zero.

Features describe form, not topic: how character classes follow each other, how often words and
word triples repeat, and how long words and lines are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoscope.llm import text_arrays as ta
from thermoscope.llm.folds import bounded_sample, held_out

GOOD_FROM = 0.7
_CLASSES = 16
_CLASS = np.full(256, 15, np.uint8)
_CLASS[0x80:] = 0
_CLASS[0x61:0x7B], _CLASS[0x41:0x5B], _CLASS[0x30:0x3A], _CLASS[0x20] = 0, 1, 2, 3
_CLASS[[0x0A, 0x0D]] = 4
for _k, _c in enumerate((".", ",;:", "!?", "'\"", "()[]{}<>", "|/\\", "#*", "$%&@", "-_=+~^`"), 5):
    _CLASS[[ord(x) for x in _c]] = _k
FEATURES = _CLASSES * _CLASSES + 8


def _distinct_share(doc: np.ndarray, keys: np.ndarray, docs: int) -> np.ndarray:
    """Distinct keys of each document by all its keys; 1 where it has none."""
    total = np.bincount(doc, minlength=docs)
    order = np.lexsort((keys, doc))
    d, k = doc[order], keys[order]
    new = np.ones(len(d), bool)
    new[1:] = (d[1:] != d[:-1]) | (k[1:] != k[:-1])
    return np.where(total, np.bincount(d[new], minlength=docs) / np.maximum(total, 1), 1.0)


def features(column: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` numbers for each whole text."""
    found = ta.words(column)
    _, offsets = ta.text_bytes(column)
    docs, sizes = len(column), np.diff(offsets)
    kind = _CLASS[found.data].astype(np.int64)
    of = np.repeat(np.arange(docs), sizes)
    out = np.zeros((docs, FEATURES), np.float32)
    if len(kind) > 1:
        same = of[1:] == of[:-1]
        pairs = np.bincount((of[1:] * _CLASSES**2 + kind[:-1] * _CLASSES + kind[1:])[same], minlength=docs * _CLASSES**2)
        out[:, :-8] = np.sqrt(pairs.reshape(docs, -1) / np.maximum(sizes - 1, 1)[:, None])
    n = np.diff(found.first)
    keys = found.hashes()
    triples = ta.ngrams(keys, 3)
    whole = found.doc[: len(triples)] == found.doc[2:] if len(triples) else np.zeros(0, bool)
    lengths = found.end - found.start
    lines = np.bincount(of[kind == 4], minlength=docs) + 1
    again = np.bincount(found.doc[1:][(keys[1:] == keys[:-1]) & (found.doc[1:] == found.doc[:-1])], minlength=docs)
    out[:, -8:] = np.stack([
        _distinct_share(found.doc, keys, docs),
        _distinct_share(found.doc[: len(triples)][whole], triples[whole], docs),
        again / np.maximum(n, 1),
        np.log1p(n) / 10,
        np.bincount(found.doc, lengths, minlength=docs) / np.maximum(n, 1) / 10,
        np.log1p(n / lines) / 5,
        n == 0,
        np.ones(docs),
    ], axis=1)
    return out


@dataclass
class QualityModel:
    """A linear score; the last weight is the constant term's."""

    weights: np.ndarray
    mean: np.ndarray
    scale: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        margin = ((rows - self.mean) / self.scale).astype(np.float64) @ self.weights
        return 1 / (1 + np.exp(-np.clip(margin, -500, 500)))


def fit_pu(good: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 400, rate: float = 0.05, decay: float = 1e-4) -> QualityModel:
    """Minimise the non-negative PU risk of a linear classifier with logistic loss.

    ``prior``: the share of good documents in unlabelled text.
    """
    mean, scale = unlabelled.mean(axis=0), unlabelled.std(axis=0) + 1e-3
    mean[-1], scale[-1] = 0, 1
    p, u = ((good - mean) / scale).astype(np.float32), ((unlabelled - mean) / scale).astype(np.float32)
    w, first, second = np.zeros(p.shape[1], np.float32), 0.0, 0.0
    for step in range(1, steps + 1):
        a, b = p @ w, u @ w
        up_p, up_u = 1 / (1 + np.exp(-np.clip(a, -50, 50))), 1 / (1 + np.exp(-np.clip(b, -50, 50)))
        as_bad = np.logaddexp(0, b).mean() - prior * np.logaddexp(0, a).mean()
        bad = u.T @ up_u / len(u) - prior * (p.T @ up_p) / len(p)
        gradient = prior * (p.T @ (up_p - 1)) / len(p) + bad if as_bad >= 0 else -bad  # climb back to zero
        gradient = gradient + decay * w
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient**2
        w = w - rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return QualityModel(w, mean, scale)


def _feature_rows(docs: DataFrame) -> np.ndarray:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in ta.slices(batches):
            yield pa.record_batch({"f": pa.array([x.tobytes() for x in features(part["text"])], pa.binary())})

    rows = docs.select(F.col("text").cast("string")).mapInArrow(run, "f binary").toArrow()["f"].to_pylist()
    return np.frombuffer(b"".join(rows), np.float32).reshape(-1, FEATURES)


def learn(docs: DataFrame, labels: DataFrame, sample: int = 8_000) -> QualityModel | None:
    """Learn from rows that aren't held out.

    ``sample`` bounds each of the two sets that are read: documents labelled good, and documents of
    any kind with their labels unseen. The share of good text is estimated from all labels outside
    the held-out rows. None if nothing is labelled good.
    """
    open_labels = labels.select("doc_id", "quality").where(F.col("quality").isNotNull() & ~held_out())
    prior = open_labels.agg(F.avg("quality")).first()[0]
    trusted = bounded_sample(open_labels.where("quality = 1").select("doc_id").distinct(), sample)
    if not prior:
        return None
    good = _feature_rows(docs.join(F.broadcast(trusted), "doc_id", "left_semi"))  # at most about `sample` ids
    unlabelled = _feature_rows(bounded_sample(docs.where(~held_out()), sample))
    return fit_pu(good, unlabelled, min(prior, 0.99)) if len(good) else None


def score(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from a score of 0.7) for every row of ``docs``.

    Null texts count as empty, and empty texts are scored like others. Without a model every score
    is 0.5.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in ta.slices(batches):
            value = np.full(part.num_rows, 0.5) if shared.value is None else shared.value.score(features(part["text"]))
            yield pa.record_batch({"doc_id": part["doc_id"], "held_out": part["held_out"], "score": value, "predicted": (value >= GOOD_FROM).astype(np.int32)})

    slim = docs.select(F.col("doc_id").cast("long"), held_out().alias("held_out"), F.col("text").cast("string"))
    return slim.mapInArrow(run, "doc_id long, held_out boolean, score double, predicted int")
