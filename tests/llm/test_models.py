"""The quality classifier on held-out rows, and the tokenizer against the sentencepiece library."""

from __future__ import annotations

import random

import numpy as np
import sentencepiece

import corpus_pipeline
from casetrail.llm import pieces
from casetrail.llm.jobs import quality_scores, token_ids, tokenizer_file
from casetrail.llm.pieces import CharacterMap, PieceModel, encode_documents
from casetrail.llm.quality import fit_additive_model, score_quality, train_quality_model


def test_additive_model_learns_an_interaction():
    draw = np.random.default_rng(2)
    features = draw.random((6000, 4))
    labels = ((features[:, 0] > 0.5) ^ (features[:, 1] > 0.5)).astype(int)
    model = fit_additive_model(features[:4000], labels[:4000])
    assert ((model.score(features[4000:]) >= 0.5) == labels[4000:]).mean() > 0.95


def test_quality_on_documents_the_model_never_saw(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    held_out = quality_scores(spark, sf001).where("held_out").join(labels, "doc_id").toPandas()
    assert len(held_out) > 50 and (held_out.predicted == held_out.quality).mean() > 0.95


def test_quality_of_odd_tables(spark):
    docs = spark.createDataFrame([(1, None, "own"), (2, "", "own"), (2, "", "own"), (3, "a b " * 9, "own")], "doc_id bigint, text string, score string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, None), (None, 1)], "doc_id bigint, quality int")
    for model in (train_quality_model(docs, labels), train_quality_model(docs, labels.limit(0))):
        rows = score_quality(docs, model).collect()
        assert len(rows) == 4 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    assert {r.score for r in rows} == {0.5}


def test_encoding_equals_the_library(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file())
    draw = random.Random(5)
    # Made-up texts with marks, control strings, several scripts and long runs.
    texts = ["".join(draw.choices(" ▁\n\tabcthe日ﬁ🎉\x00</s>[] é", k=draw.randrange(50))) for _ in range(400)]
    texts += ["", " ", "a" * 3000, "  " * 900, "<s></s><unk>", "Hello  world "]
    docs = spark.createDataFrame([*enumerate(texts), (999, None)], "doc_id int, text string")
    rows = {r.doc_id: r for r in encode_documents(docs, tokenizer_file(), spans=True, decoded=True).collect()}
    assert rows[999].ids == [2]
    for i, text in enumerate(texts):
        assert rows[i].ids == library.encode(text, add_eos=True), text
        assert rows[i].decoded == library.decode(rows[i].ids)
        spans, at = rows[i].piece_spans, 0
        for span in spans:  # in order, without gaps, up to the end of the text
            assert span.start in (at, *(s.start for s in spans if s.end == at)) and span.end >= at
            at = span.end
        assert at == len(text.encode())


def test_parts_merged_together_equal_single_ones(monkeypatch):
    with open(tokenizer_file(), "rb") as file:
        model = PieceModel(file.read())
    draw = random.Random(3)
    # Words made up for the test, some with characters that no piece has.
    parts = ["▁" + "".join(draw.choices("aaeinorstth.é語\U0001f600", k=draw.randrange(0, 60))) for _ in range(3000)]
    want = {p: model._merge(p) for p in parts}
    ids, sizes = model._merge_all(parts)
    assert [i.tolist() for i in np.split(ids, np.cumsum(sizes)[:-1])] == [want[p] for p in parts]
    monkeypatch.setattr(pieces, "REMEMBERED_PARTS", 500)
    for at in range(0, 3000, 300):  # parts are remembered, forgotten and learnt again
        texts = [" ".join(p[1:] for p in parts[at : at + n]) for n in (300, 200, 0)]
        for text, found in zip(texts, model.encode(texts)[0]):
            assert found.tolist() == [i for p in pieces._PARTS.findall(model.normalize(text)[0]) for i in model._merge(p)] + [model.end]


def test_every_document_gets_its_piece_spans(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    library = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file())
    spans = {r.doc_id: r.piece_spans for r in token_ids(spark, sf0001).collect()}
    encoded = corpus_pipeline.encode_texts(spark, docs, sf0001).collect()
    assert len(encoded) == len(spans) > 0
    for r in encoded:
        assert r.piece_spans == spans[r.doc_id] and len(r.piece_spans) == len(r.ids)
        data = (r.text or "").encode()
        for n, (i, span) in enumerate(zip(r.ids, r.piece_spans)):
            if not library.is_byte(i) and not library.is_control(i):
                piece = library.id_to_piece(i).replace("▁", " ")
                assert data[span.start : span.end].decode() == (piece[1:] if n == 0 else piece)


def test_character_map_takes_the_longest_prefix():
    # A trie made by hand for "A" -> "a" and "AB" -> "x": unit = offset << 10 | has_leaf << 8 | label.
    units = [0] * 512
    units[0] = 1 << 10
    after_a = 1 ^ ord("A")
    units[after_a] = 128 << 10 | 1 << 8 | ord("A")
    leaf = after_a ^ 128
    units[leaf] = 1 << 31 | 0
    units[leaf ^ ord("B")] = 256 << 10 | 1 << 8 | ord("B")
    units[leaf ^ ord("B") ^ 256] = 1 << 31 | 2
    data = np.array(units, "<u4").tobytes()
    found = CharacterMap(len(data).to_bytes(4, "little") + data + b"a\0x\0")
    assert found.longest(b"ABC", 0) == (2, b"x") and found.longest(b"AC", 0) == (1, b"a") and found.longest(b"C", 0) is None
    with open(tokenizer_file(), "rb") as file:
        model = PieceModel(file.read())
    model.map = found
    text, source = model.normalize("zABé A")
    assert (text, source.tolist()) == ("▁zxé▁a", [0, 0, 1, 3, 5, 6])
