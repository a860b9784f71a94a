"""Language identification by words first, then by ever shorter character n-grams.

A word seen in training scores its log frequency in each language. An unseen word scores the mean
log frequency of its known character n-grams of the greatest length that has any. The language
with the highest sum wins; the score is its share of the likelihood.

The model is learned from a bounded sample of labelled documents and holds a bounded number of
features, so it fits into every task. Prediction reads whole texts and nothing but the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoscope.llm import text_arrays as ta
from thermoscope.llm.folds import bounded_sample, held_out

LONGEST = 5
UNDETERMINED = "und"
_BREAKS = np.zeros(256, bool)
_BREAKS[:0x41] = _BREAKS[0x5B:0x61] = _BREAKS[0x7B:0x80] = True


def _distinct_words(column: pa.Array) -> tuple[ta.Words, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased words of a slice; their distinct hashes, one example of each, and which each word is."""
    found = ta.words(pc.utf8_lower(pc.fill_null(column, "")), breaks=_BREAKS)
    return found, *np.unique(found.hashes(), return_index=True, return_inverse=True)


def _grams(found: ta.Words, which: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Character n-grams of some words, longest first: n, each gram's hash, and the word it is of.

    A word's first and last gram hold a mark for its edge.
    """
    source = found.data.tobytes()
    text = " " + "  ".join(source[s:e].decode() for s, e in zip(found.start[which].tolist(), found.end[which].tolist())) + " "
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    space = codes == 32
    word = np.concatenate([[0], np.cumsum(space[1:] & space[:-1])])
    codes = ta.mix(codes.astype(np.uint64))
    for n in range(LONGEST, 0, -1):
        if len(codes) >= n:
            inside = (word[: len(word) - n + 1] == word[n - 1 :]) & (~space if n == 1 else True)
            yield n, ta.mix(ta.ngrams(codes, n)[inside] + np.uint64(n)), word[: len(word) - n + 1][inside]


@dataclass
class LanguageModel:
    """Log frequencies of words and n-grams, by hash, in each language."""

    languages: list[str]
    keys: np.ndarray
    logs: np.ndarray

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """Each key's row, or -1."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, at, -1)

    def _word_scores(self, found: ta.Words, keys: np.ndarray, example: np.ndarray) -> np.ndarray:
        scores = np.zeros((len(keys), len(self.languages)))
        at = self._find(keys)
        scores[at >= 0] = self.logs[at[at >= 0]]
        unseen = np.flatnonzero(at < 0)
        if len(unseen):
            open_ = np.ones(len(unseen), bool)
            for _, grams, word in _grams(found, example[unseen]):
                rows = self._find(grams)
                use = (rows >= 0) & open_[word]
                seen = np.bincount(word[use], minlength=len(unseen))
                done = seen > 0
                for k in range(len(self.languages)):
                    sums = np.bincount(word[use], self.logs[rows[use], k], minlength=len(unseen))
                    scores[unseen[done], k] = sums[done] / seen[done]
                open_ &= ~done
        return scores

    def predict(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Language and score of each text."""
        found, keys, example, which = _distinct_words(column)
        scores = self._word_scores(found, keys, example)[which]
        sums = np.stack([np.bincount(found.doc, scores[:, k], minlength=len(column)) for k in range(len(self.languages))], axis=1)
        share = ta.softmax(sums)
        best = share.argmax(axis=1)
        return np.array(self.languages, dtype=object)[best], share[np.arange(len(best)), best]


def learn(docs: DataFrame, sample: int = 10_000, features: int = 200_000) -> LanguageModel | None:
    """Learn from ``docs`` (doc_id, text, lang): rows not held out and with a language.

    ``sample`` bounds the labelled documents that are read, ``features`` the words and n-grams that
    are kept, first those that make up most of any one language, so that rare languages keep theirs.
    Of languages that score the same for a text, the first by name is told. None if no row is labelled.
    """
    labelled = docs.select("doc_id", F.col("text").cast("string"), F.col("lang").cast("string")).where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out())
    chosen = bounded_sample(labelled, sample)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in ta.slices(batches):
            for language in part["lang"].unique():
                own = part.filter(pc.equal(part["lang"], language))
                found, keys, example, which = _distinct_words(own["text"])
                if not len(keys):
                    continue
                times = np.bincount(which)
                sets = [(keys, times, 0)]
                for n, grams, word in _grams(found, example):
                    distinct, at = np.unique(grams, return_inverse=True)
                    sets.append((distinct, np.bincount(at, times[word]).astype(np.int64), n))
                for k, c, n in sets:
                    yield pa.record_batch({"lang": pa.repeat(language, len(k)), "n": pa.repeat(pa.scalar(n, pa.int32()), len(k)), "key": k.view(np.int64), "times": c.astype(np.int64)})

    counts = chosen.select("text", "lang").mapInArrow(count, "lang string, n int, key long, times long").checkpoint()
    totals = {(r["lang"], r["n"]): r["t"] for r in counts.groupBy("lang", "n").agg(F.sum("times").alias("t")).collect()}  # languages x n
    languages = sorted({lang for lang, _ in totals})
    if not languages:
        return None
    each = [F.sum(F.when(F.col("lang") == lang, F.col("times")).otherwise(0)).alias(f"c{k}") for k, lang in enumerate(languages)]
    whole = [sum(t for (lang, _), t in totals.items() if lang == one) for one in languages]
    weight = F.array_max(F.array(*[F.col(f"c{k}") / t for k, t in enumerate(whole)]))
    frequent = counts.groupBy("n", "key").agg(F.sum("times").alias("all"), *each).where("all > 1").orderBy(weight.desc(), "n", "key").limit(features).toArrow()
    keys = frequent["key"].to_numpy().view(np.uint64)
    n = frequent["n"].to_numpy()
    logs = np.stack([np.log((frequent[f"c{k}"].to_numpy() + 0.1) / (np.array([totals.get((lang, i), 0) for i in range(LONGEST + 1)])[n] + 1.0)) for k, lang in enumerate(languages)], axis=1)
    order = np.argsort(keys)
    return LanguageModel(languages, keys[order], logs[order])


def predict(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """doc_id, held_out, lang_pred, score for every row of ``docs``.

    A text that is null or has no letter gets ``und`` and score 0, as does every text if the model
    learned no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in ta.slices(batches):
            letters = pc.fill_null(pc.match_substring_regex(part["text"], r"\p{L}"), False)
            if shared.value is None:
                letters = pa.array(np.zeros(part.num_rows, bool))
                names, score = np.full(part.num_rows, UNDETERMINED, dtype=object), np.zeros(part.num_rows)
            else:
                names, score = shared.value.predict(part["text"])
            yield pa.record_batch({
                "doc_id": part["doc_id"],
                "held_out": part["held_out"],
                "lang_pred": pc.if_else(letters, pa.array(names, pa.string()), UNDETERMINED),
                "score": pc.if_else(letters, pa.array(score), 0.0),
            })

    slim = docs.select(F.col("doc_id").cast("long"), held_out().alias("held_out"), F.col("text").cast("string"))
    return slim.mapInArrow(run, "doc_id long, held_out boolean, lang_pred string, score double")


def keep_identified(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """The rows of ``docs`` whose text has a language, with all their columns.

    Every text with a letter has one. Without a model no language can be told, and those rows stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in ta.slices(batches):
            keep = pc.fill_null(pc.match_substring_regex(part["text"], r"\p{L}"), False)
            if shared.value is not None:
                names, _ = shared.value.predict(part["text"])
                keep = pc.and_(keep, pc.not_equal(pa.array(names, pa.string()), UNDETERMINED))
            yield part.filter(keep)

    plain = docs.toDF(*[name if name == "text" else f"column{k}" for k, name in enumerate(docs.columns)])  # mapInArrow takes no dots
    return plain.mapInArrow(run, plain.schema).toDF(*docs.columns)
