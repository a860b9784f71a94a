"""Secrets in texts: known forms, and strings in a sensitive context that nothing around them explains.

A string's novelty is what zstandard needs to add it to the text around it, in bytes per byte of the
string. The compressor knows the corpus's most widespread words beforehand, so that a name made of
known parts costs little, and a random key nearly its whole length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoscope.llm.terms import count_terms
from thermoscope.llm.text_arrays import slices

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ["assign", "access", "hex", "novel"]

SENSITIVE = r"pass(word|wd|phrase)|secret|token|api.?key|(access|private|signing).?key|credential|authorization|bearer"
CONTEXT = re.compile(SENSITIVE, re.IGNORECASE | re.ASCII)
STRING = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
MAY_HOLD = rf"(?i:{SENSITIVE})|AKIA[A-Z0-9]{{14}}|[0-9a-f]{{16}}"
REACH = 64
AROUND = 1024

SPANS = "array<struct<kind: string, start: int, end: int, novelty: double>>"


def known_forms(text: str) -> list[tuple]:
    """(kind, start, end) of assignments of 12 characters or more, access keys and long hex strings."""
    found = [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    return found + [(kind, m.start(), m.end()) for kind, form in (("access", ACCESS), ("hex", HEX)) for m in form.finditer(text)]


class Novelty:
    """Finds strings near a sensitive word that the text around them and the ``known`` words don't explain."""

    def __init__(self, known: str, least: float):
        words = zstandard.ZstdCompressionDict(known.encode().ljust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.compressor = zstandard.ZstdCompressor(level=3, dict_data=words, write_content_size=False)
        self.least = least

    def of(self, text: str, start: int, end: int) -> float:
        string = text[start:end]
        around = (text[max(0, start - AROUND) : start] + text[end : end + AROUND]).replace(string, "").encode()
        return (len(self.compressor.compress(around + string.encode())) - len(self.compressor.compress(around))) / len(string)

    def find(self, text: str, taken: list[tuple]) -> list[tuple]:
        """(kind, start, end, novelty) of strings with a digit that overlap none of ``taken``."""
        found = []
        for m in STRING.finditer(text):
            start, end = m.span()
            if not any(c.isdigit() for c in m[0]) or any(a < end and start < b for _, a, b in taken):
                continue
            if CONTEXT.search(text, max(0, start - REACH), end):
                novelty = self.of(text, start, end)
                if novelty >= self.least:
                    found.append(("novel", start, end, novelty))
        return found


def widespread_words(docs: DataFrame, size: int) -> str:
    """The words in most documents, up to ``size`` characters, the most widespread last."""
    one = F.array(F.struct(F.lit("").alias("member"), F.lit(1).cast("long").alias("n")))
    counts = count_terms(docs.select(F.lit("").alias("grp"), "text", one.alias("copies")))
    words = counts.where(F.length("term").between(3, 32)).orderBy(F.desc("docs"), "term").limit(size // 4).select("term")
    text = " ".join(r["term"] for r in words.collect())
    return " ".join(reversed(text[:size].split(" ")))


def find_secrets(docs: DataFrame, dictionary_size: int = 32_768, least_novelty: float = 0.6) -> DataFrame:
    """doc_id and ``spans`` of every row of ``docs`` (doc_id, text): kind, start, end and novelty.

    Places are code points, ends exclusive; spans come by start, then kind. Kinds ``assign``,
    ``access`` and ``hex`` are known forms and have no novelty; they may overlap. ``novel`` are strings
    of 16 characters or more with a digit, no further than 64 characters after a sensitive word, with a
    novelty of ``least_novelty`` or more. A null or empty text has no spans; repeated rows stay.
    """
    known = widespread_words(docs, dictionary_size)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        novelty = Novelty(known, least_novelty)
        for batch in slices(batches):
            texts = batch["text"]
            spans = [[]] * len(texts)
            for at in pc.indices_nonzero(pc.fill_null(pc.match_substring_regex(texts, MAY_HOLD), False)).to_pylist():
                text = texts[at].as_py()
                base = known_forms(text)
                both = [(*s, None) for s in base] + novelty.find(text, base)
                both.sort(key=lambda s: (s[1], KINDS.index(s[0])))
                spans[at] = [dict(zip(("kind", "start", "end", "novelty"), s)) for s in both]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("novelty", pa.float64())]))
            yield pa.record_batch([batch["doc_id"], pa.array(spans, kind)], names=["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, spans {SPANS}")


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def span_digests(found: DataFrame) -> DataFrame:
    """Counts of the known forms, their digest, and all spans as text, from :func:`find_secrets`."""
    kinds = F.col("spans.kind")
    count = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS[:3]]
    base = _joined(F.filter("spans", lambda s: s.kind != "novel"))
    return found.select("doc_id", *count, F.sha2(base, 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))
