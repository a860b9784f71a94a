"""Each stage of the corpus pipeline, and all of them in a row, over small made-up documents."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline
from tests.llm import brute
from thermoscope.llm import bpe, stages

# Columns whose names operators might use inside; the last needs quotes.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _kept string, _text string, stays int, cut_text int, key int, `a.b` int"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(doc, text, "en", "web", len(text or ""), "k", "t", 1, 2, 3, 4) for doc, text, *_ in brute.made_up_documents()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    return folder


@pytest.fixture(scope="module")
def docs(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def test_every_text_with_a_letter_goes_on(spark, docs, folder):
    kept = stages.drop_undetermined(spark, docs, folder)
    assert kept.schema == docs.schema
    assert sorted(r["text"] for r in kept.collect()) == sorted(r["text"] for r in docs.collect() if any(c.isalpha() for c in r["text"] or ""))


def test_one_document_of_each_text_goes_on(spark, docs, folder):
    kept = stages.drop_copies(spark, docs, folder)
    assert kept.schema == docs.schema
    texts = [(r["text"] or "").translate(brute.LOWER) for r in kept.collect()]
    assert sorted(texts) == sorted({(r["text"] or "").translate(brute.LOWER) for r in docs.collect()})


def test_one_document_of_each_near_group_goes_on(spark, docs, folder):
    kept = stages.drop_near_copies(spark, docs, folder)
    assert kept.schema == docs.schema
    rows = [(r["doc_id"], r["text"]) for r in docs.collect() if r["doc_id"] is not None]
    stays = [doc for doc, shingles, group in brute.jaccard_groups(rows, 5, 80) if doc == group or not shingles]
    assert sorted(r["doc_id"] for r in kept.collect() if r["doc_id"] is not None) == sorted(stays)


def test_passages_are_cut_and_lengths_follow(spark, docs, folder):
    cut = stages.cut_repeated_passages(spark, docs, folder)
    assert cut.columns == docs.columns and cut.count() == docs.count()
    rows = [(r["doc_id"], r["text"]) for r in docs.collect() if r["doc_id"] is not None]
    removed = {doc: (words, gone) for doc, words, gone, _ in brute.passages_removed(rows, 50)}
    for row in cut.where("doc_id is not null").collect():
        words, gone = removed[row["doc_id"]]
        assert len(brute.words(row["text"])) == words - gone
        assert row["n_chars"] == (None if row["text"] is None else len(row["text"]))
        assert (row["_kept"], row["_text"], row["stays"], row["cut_text"], row["key"], row["a.b"]) == ("k", "t", 1, 2, 3, 4)


def test_pipeline_packs_what_its_stages_keep(spark, folder):
    from tokenizers import Tokenizer

    packed = corpus_pipeline.run(spark, folder).toPandas()
    library = Tokenizer.from_str(bpe.tokenizer_text(bpe.word_tokenizer_path()))
    texts = {r[0]: r[1] for r in brute.made_up_documents() if r[0] is not None}
    tokens = packed.groupby("doc_id").length.sum()
    assert {0, 12, 13} & set(tokens.index) == {13}  # copies of one text
    assert {1, 14} & set(tokens.index) == {1}  # near copies
    assert {4, 6, 7, 8, 9, 10, 11} <= set(tokens.index)  # texts of their own stay whole
    assert not {20, 21, 22, 27} & set(tokens.index)  # no letter, no language
    for doc in (4, 6, 7):
        assert tokens[doc] == len(library.encode(texts[doc], add_special_tokens=False).ids) + 1
    for _, own in packed.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *np.cumsum(own.length)[:-1]] and own.length.sum() <= 4096


def test_pipeline_without_documents(spark, docs, tmp_path):
    docs.where("false").write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
