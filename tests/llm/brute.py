"""Plain single-machine versions of the operators, and small documents made up for the tests."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {i: i + 32 for i in range(65, 91)}
SCHEMA = "doc_id long, text string, key string, bucket int"  # two columns whose names operators also use inside


def made_up_documents() -> list[tuple]:
    """Copies, near copies, a shared passage, repeats within a text, and odd rows."""
    prose = [" ".join(f"w{(i * 37 + k * k * (i + 3)) % 997}" for k in range(150)) for i in range(12)]
    passage = " ".join(f"p{k}" for k in range(70))
    texts = [*prose, prose[0], prose[0].upper(), prose[1] + " tail", prose[2].replace(" w", "\nw", 5), passage, f"{prose[3]} {passage} end", f"start {passage}", "ab " * 300, None, "", "  \t\n ", "one two", "ONE two", "x", "é " * 30, "!!! 123"]
    rows = [(i, t, f"k{i % 3}", i % 2) for i, t in enumerate(texts)]
    return [*rows, rows[5], (None, "no id", "k", 0)]


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def jaccard_groups(rows: list[tuple], n: int, percent: int) -> list[tuple]:
    sets = []
    for row in rows:
        w = words((row[1] or "").translate(LOWER))
        sets.append({tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if len(w) >= n else {tuple(w)} - {()})
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return [(r[0], len(s), min(q[0] for q, g in zip(rows, group) if g == group[k])) for k, (r, s) in enumerate(zip(rows, sets))]


def passages_removed(rows: list[tuple], window: int) -> list[tuple]:
    first, out = {}, []
    for doc, text in sorted({r[:2] for r in rows}, key=lambda r: r[0]):
        w = words(text)
        gone = [False] * len(w)
        for k in range(len(w) - window + 1):
            if first.setdefault(tuple(w[k : k + window]), (doc, k)) != (doc, k):
                gone[k : k + window] = [True] * window
        out.append((doc, len(w), sum(gone), hashlib.sha256(" ".join(x for x, g in zip(w, gone) if not g).encode()).hexdigest()))
    return out


def bytes_removed(rows: list[tuple], width: int) -> list[tuple]:
    texts = [(r[0], (r[1] or "").encode()) for r in rows]
    seen = Counter(t[k : k + width] for _, t in texts for k in range(len(t) - width + 1))
    out = []
    for doc, text in texts:
        gone = [False] * len(text)
        for k in range(len(text) - width + 1):
            if seen[text[k : k + width]] > 1:
                gone[k : k + width] = [True] * width
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out.append((doc, len(text), sum(gone), spans, hashlib.sha256(bytes(b for b, g in zip(text, gone) if not g)).hexdigest()))
    return out
