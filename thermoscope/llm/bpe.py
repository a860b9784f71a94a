"""BPE encoding by forced boundaries: cut where no token can reach across, encode the fragments.

A byte pair that occurs inside no vocabulary token can't be merged over, so a text may be cut
there and the fragments encoded on their own; joined, their ids are those of the whole text.
Texts repeat few fragments very often, so each task encodes a fragment once and then copies its
ids. The result equals the tokenizers library's ``encode(text, add_special_tokens=False)``.

Supported are lower-casing BPE vocabularies with a word-end suffix that drop white space. A cut
is made at white space, and between letters, digits and punctuation where the vocabulary has no
such pair inside a token; apostrophes (contractions) and characters outside Latin-1 stay uncut
inside their fragment, which the library then encodes.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoscope.llm import text_arrays as ta

CACHED_FRAGMENTS = 1_000_000
_SPACE, _LETTER, _DIGIT, _PUNCT, _OTHER = range(5)
_KIND = np.full(256, _OTHER, np.uint8)
_KIND[[0x20, *range(0x09, 0x0E)]] = _SPACE
_KIND[0x21:0x7F] = _PUNCT
_KIND[0x30:0x3A] = _DIGIT
_KIND[0x41:0x5B] = _KIND[0x61:0x7B] = _LETTER
_KIND[0x27] = _OTHER


def tokenizer_text(path: str) -> str:
    """The tokenizer file's text, read once by the caller and sent to the tasks (a few MB at most)."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def word_tokenizer_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _byte_alphabet() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(rest)) for b in range(256)]


class FragmentEncoder:
    """Encodes slices of a text column; keeps the ids of the fragments it has seen."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
        from tokenizers import Tokenizer

        plain = json.loads(definition)
        self.suffix = plain["model"].get("end_of_word_suffix")
        if plain["model"]["type"] != "BPE" or not self.suffix:
            raise ValueError("a BPE vocabulary with a word-end suffix is needed")
        self.whole = Tokenizer.from_str(definition)
        self.whole.no_truncation()
        self.whole.no_padding()
        self.decodes_plainly = plain.get("decoder") is None
        special = [t["content"].encode() for t in plain["added_tokens"]]
        plain |= {"normalizer": None, "pre_tokenizer": {"type": "WhitespaceSplit"}, "added_tokens": [], "truncation": None, "padding": None}
        self.words = Tokenizer.from_str(json.dumps(plain))
        alphabet = _byte_alphabet()
        self.letters = {b: c for b, c in enumerate(alphabet) if chr(b) != c and b != 0x20}
        vocabulary = self.whole.get_vocab()
        names = [""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            names[i] = token
        self.names = np.array([x.encode() for x in names], dtype=object)
        self.ends_word = np.array([x.endswith(self.suffix) for x in names])
        self.joins = self._pairs_inside_tokens(names, {c: b for b, c in enumerate(alphabet)}, special)
        self._forget()

    def _pairs_inside_tokens(self, names: list[str], byte_of: dict[str, int], special: list[bytes]) -> np.ndarray:
        inside = np.zeros((256, 256), bool)
        tokens = [bytes(byte_of[c] for c in x.removesuffix(self.suffix) if c in byte_of) for x in names]
        for token in [*tokens, *special]:
            values = np.frombuffer(token, np.uint8)
            inside[values[:-1], values[1:]] = True
        return inside

    def _forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.at = np.zeros(0, np.int64)
        self.size = np.zeros(0, np.int64)
        self.pool = np.zeros(0, np.uint32)

    def _kinds(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What each byte is, with the accented letters U+00C0-U+00FF as letters; and the bytes in lower case."""
        kind, low = _KIND[data], ta.lower_ascii(data)
        lead = np.flatnonzero(data[:-1] == 0xC3)
        follow = data[lead + 1]
        lead = lead[(follow != 0x97) & (follow != 0xB7)]  # the signs for times and divided by
        kind[lead] = kind[lead + 1] = _LETTER
        upper = lead[data[lead + 1] < 0x9F] + 1
        low[upper] += 0x20
        return kind, low

    def _fragments(self, column: pa.Array) -> tuple[np.ndarray, ...]:
        data, offsets = ta.text_bytes(column)
        kind, low = self._kinds(data)
        a, b = kind[:-1], kind[1:]
        certain = (a != b) & (a != _OTHER) & (b != _OTHER) | (a == _DIGIT) & (b == _DIGIT)
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = (a == _SPACE) | (b == _SPACE) | certain & ~self.joins[low[:-1], low[1:]]
        cut[offsets] = True
        edges = np.flatnonzero(cut)
        start, end = edges[:-1], edges[1:]
        solid = kind[start] != _SPACE if len(start) else np.zeros(0, bool)
        start, end = start[solid], end[solid]
        breaks = np.zeros(len(data) + 1, np.int32)  # counts what keeps a fragment from being one plain word
        np.cumsum((a != b) | (a == _OTHER) | (a == _DIGIT), out=breaks[1 : len(data)])
        mixed = (breaks[end - 1] > breaks[start]) | (kind[start] == _OTHER)
        keys = ta.RangeHash(low).of(start, end)
        if mixed.any():
            keys[mixed] = ta.mix(ta.RangeHash(data).of(start[mixed], end[mixed]) + np.uint64(1))
        return data, low, start, end, mixed, keys, np.searchsorted(start, offsets)

    def _learn(self, data, low, start, end, mixed, keys) -> None:
        """Encode new fragments and keep their ids; keys: sorted, all new."""
        sizes, parts = np.zeros(len(keys), np.int64), []
        plain = np.flatnonzero(~mixed)
        if len(plain):
            source = low.tobytes()
            text = b" ".join([source[s:e] for s, e in zip(start[plain].tolist(), end[plain].tolist())])
            found = np.array(self.words.encode_batch_fast([text.decode("latin-1").translate(self.letters)], add_special_tokens=False)[0].ids, np.uint32)
            stops = np.flatnonzero(self.ends_word[found]) + 1
            sizes[plain] = np.diff(stops, prepend=0)
            parts.append(found)
        rest = np.flatnonzero(mixed)
        if len(rest):
            texts = [data[s:e].tobytes().decode() for s, e in zip(start[rest], end[rest])]
            found = [x.ids for x in self.whole.encode_batch_fast(texts, add_special_tokens=False)]
            sizes[rest] = [len(x) for x in found]
            parts.append(np.array([i for x in found for i in x], np.uint32))
        order = np.concatenate([plain, rest])
        at = np.zeros(len(keys), np.int64)
        at[order] = len(self.pool) + np.cumsum(sizes[order]) - sizes[order]
        self.pool = np.concatenate([self.pool, *parts])
        place = np.searchsorted(self.keys, keys)
        self.keys, self.at, self.size = np.insert(self.keys, place, keys), np.insert(self.at, place, at), np.insert(self.size, place, sizes)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and where each text's ids start (one more entry at the end)."""
        data, low, start, end, mixed, keys, first = self._fragments(column)
        distinct, sample, which = np.unique(keys, return_index=True, return_inverse=True)
        if len(self.keys) > CACHED_FRAGMENTS:
            self._forget()
        place = np.searchsorted(self.keys, distinct)
        known = np.zeros(len(distinct), bool)
        inner = place < len(self.keys)
        known[inner] = self.keys[place[inner]] == distinct[inner]
        if not known.all():
            new = sample[~known]
            self._learn(data, low, start[new], end[new], mixed[new], distinct[~known])
            place = np.searchsorted(self.keys, distinct)
        place = place[which]
        sizes = self.size[place]
        ids = self.pool[ta.ragged(self.at[place], sizes)]
        return ids, np.concatenate([[0], np.cumsum(sizes)])[first]

    def decode(self, ids: np.ndarray) -> bytes:
        """UTF-8 of the library's ``decode(ids, skip_special_tokens=False)``."""
        if self.decodes_plainly:
            return b" ".join(self.names[ids])
        return self.whole.decode(ids.tolist(), skip_special_tokens=False).encode()


_encoders: dict[str, FragmentEncoder] = {}


def encoder(definition: str) -> FragmentEncoder:
    """One encoder for each tokenizer and worker process."""
    key = hashlib.md5(definition.encode()).hexdigest()
    if key not in _encoders:
        _encoders[key] = FragmentEncoder(definition)
    return _encoders[key]


def token_digests(docs: DataFrame, definition: str) -> DataFrame:
    """Encode and decode every whole text: token count and digests of ids and decoded text.

    One row per row of ``docs`` (doc_id, text), repeated rows and null ids included. A null or
    empty text, or one of white space only, has no ids. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(shared.value)
        for part in ta.slices(batches):
            ids, first = coder.encode(part["text"])
            rows = [ids[a:b] for a, b in zip(first[:-1], first[1:])]
            yield pa.record_batch({
                "doc_id": part["doc_id"],
                "n_tokens": pa.array(np.diff(first), pa.int64()),
                "ids_sha256": [hashlib.sha256(x.astype("<u4").tobytes()).hexdigest() for x in rows],
                "decoded_sha256": [hashlib.sha256(coder.decode(x)).hexdigest() for x in rows],
            })

    slim = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return slim.mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
