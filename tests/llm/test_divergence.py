"""Distances and telling terms of sources, against counting every document by itself."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

from thermoscope.llm import divergence

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = {i: i + 32 for i in range(65, 91)}
SCHEMA = "text string, lang string, source string, grp int, term string"  # two columns with names used inside


def expected(rows, min_docs, top):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source, *_ in rows:
        found = TERM.findall((text or "").translate(LOWER))
        counts[lang or "", source or ""].update(found)
        docs[lang or ""].update(set(found))
    out = set()
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= min_docs]
        sources = [s for one, s in counts if one == lang]

        def shares(count, kept=kept):
            total = sum(count[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 5) // total for t in kept}

        whole = shares(sum((counts[lang, s] for s in sources), Counter()))
        own = {s: shares(counts[lang, s]) for s in sources}
        for s in sources:
            far = [(-sum(abs(own[s][t] - own[o][t]) for t in kept), o.encode()) for o in sources if o != s]
            more = [(whole[t] - own[s][t], t.encode()) for t in kept if counts[lang, s][t] and own[s][t] > whole[t]]
            for part, items in (("pair", sorted(far)), ("term", sorted(more)[:top])):
                out |= {(lang, s, part, item.decode(), -value, k + 1) for k, (value, item) in enumerate(items)}
    return out


def made_up_rows():
    texts = [" ".join(f"{'ABcdé'[(i * k) % 5]}{'xyzü'[(i + k) % 4]}" for k in range(1 + i % 9)) for i in range(40)]
    rows = [(t, "en" if i % 3 else "de", f"s{i % 4}", i, "x") for i, t in enumerate(texts)]
    rows += [(texts[0], "en", f"s{i % 3}", i, "y") for i in range(15)]  # copies within and across sources
    return [*rows, (None, "en", "empty", 0, ""), ("12 !?", "fr", None, 0, ""), ("", "fr", "s1", 0, ""), ("cx cx", None, None, 0, ""), ("cx", None, "b", 0, "")]


def test_equals_plain_counting(spark, monkeypatch):
    rows = made_up_rows()
    monkeypatch.setattr(divergence, "PART_ENTRIES", 7)  # many parts, small chunks
    monkeypatch.setattr(divergence, "CHUNK_CELLS", 8)
    for min_docs, top in ((2, 3), (1, 50), (1000, 50)):
        got = divergence.audit(spark.createDataFrame(rows, SCHEMA), min_docs, top).select("lang", "source", "part", "item", "value", "rank").collect()
        assert {tuple(r) for r in got} == expected(rows, min_docs, top) and len(got) == len(expected(rows, min_docs, top))


def test_empty_table(spark):
    assert divergence.audit(spark.createDataFrame([], SCHEMA)).count() == 0
