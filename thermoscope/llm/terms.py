"""Term counts of whole texts, with every distinct text of a language read once.

A term is a run of letters: A-Z, lower-cased, a-z, and every character beyond ASCII.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoscope.llm.text_arrays import ragged, slices, words

_BREAKS = np.ones(256, bool)
_BREAKS[0x41:0x5B] = _BREAKS[0x61:0x7B] = _BREAKS[0x80:] = False


def tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Of every term in reading order its text's place and its number; and the numbered terms."""
    found = words(texts, lower=True, breaks=_BREAKS)
    letters = found.data[~_BREAKS[found.data]]
    width, kind = (np.int32, pa.string()) if len(letters) < 2**31 else (np.int64, pa.large_string())
    ends = np.concatenate([[0], np.cumsum(found.end - found.start)]).astype(width)
    column = pa.Array.from_buffers(kind, len(found.start), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(letters))])
    numbered = column.dictionary_encode()
    return found.doc, numbered.indices.to_numpy(), numbered.dictionary


def distinct_texts(docs: DataFrame, group: str, member: str, text: str = "text") -> DataFrame:
    """One row per ``group`` and different text, with how many rows each ``member`` has of it.

    Null counts as ''. Returns grp, text and copies, an array of (member, n). Texts with the same
    SHA-256 digest are one; only digests are counted, so copies of a text are merged before they move.
    """
    rows = docs.select(
        F.coalesce(F.col(group).cast("string"), F.lit("")).alias("grp"),
        F.coalesce(F.col(member).cast("string"), F.lit("")).alias("member"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    ).withColumn("digest", F.unhex(F.sha2("text", 256)))
    texts = rows.groupBy("grp", "digest").agg(F.first("text").alias("text"))
    held = rows.groupBy("grp", "digest", "member").agg(F.count("*").alias("n"))
    copies = held.groupBy("grp", "digest").agg(F.collect_list(F.struct("member", "n")).alias("copies"))
    return texts.join(copies, ["grp", "digest"]).select("grp", "text", "copies")


def count_terms(texts: DataFrame) -> DataFrame:
    """Per grp, member and term of :func:`distinct_texts`: ``n`` occurrences in ``docs`` documents, copies counted."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            doc, term, names = tokenize(batch["text"])
            if not len(names):
                continue
            pair, times = np.unique(doc * len(names) + term, return_counts=True)
            doc, term = np.divmod(pair, len(names))
            copies = batch["copies"]
            first = np.concatenate([[0], np.cumsum(copies.value_lengths().to_numpy())])
            entries = copies.flatten()
            group = batch["grp"].take(pa.array(np.repeat(np.arange(len(batch)), np.diff(first)))).dictionary_encode()
            member = entries.field("member").dictionary_encode()
            owners, place = np.unique(group.indices.to_numpy().astype(np.int64) * len(member.dictionary) + member.indices.to_numpy(), return_inverse=True)
            lengths = np.diff(first)[doc]
            entry = ragged(first[:-1][doc], lengths)
            weight = entries.field("n").to_numpy()[entry]
            key = place[entry] * len(names) + np.repeat(term, lengths)
            order = np.argsort(key, kind="stable")
            cut = np.flatnonzero(np.diff(key[order], prepend=-1))
            owner, what = np.divmod(key[order][cut], len(names))
            group_no, member_no = np.divmod(owners[owner], len(member.dictionary))
            yield pa.record_batch(
                [
                    group.dictionary.take(pa.array(group_no)),
                    member.dictionary.take(pa.array(member_no)),
                    names.take(pa.array(what)).cast(pa.string()),
                    pa.array(np.add.reduceat((np.repeat(times, lengths) * weight)[order], cut)),
                    pa.array(np.add.reduceat(weight[order], cut)),
                ],
                names=["grp", "member", "term", "n", "docs"],
            )

    rows = texts.mapInArrow(count, "grp string, member string, term string, n long, docs long")
    return rows.groupBy("grp", "member", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
