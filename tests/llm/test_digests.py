"""Digest columns of the corpus jobs, on small tables that the tests build."""

from __future__ import annotations

import hashlib
import os
import re

import pytest

from casetrail.llm import jobs
from casetrail.llm.chat import summarize_chats

PASSAGE = "the quick brown fox jumps over one lazy dog while seven grey owls watch from the old barn roof"
TEXTS = {1: f"First. {PASSAGE}. End", 2: f"Sécond: {PASSAGE}! {PASSAGE}", 3: None, 4: "", 5: "Short item é", 6: f"First. {PASSAGE}. End"}
ITEMS = [("b2", PASSAGE), ("a10", "short ITEM"), ("c", None), ("d", "never found")]


def _sha(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(list(TEXTS.items()), "doc_id bigint, text string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_kept_bytes_of_repeated_text(spark, tables):
    seen, want = set(), {}
    for doc, text in sorted(TEXTS.items()):
        data = (text or "").encode()
        windows = [data[i : i + 50] for i in range(len(data) - 49)]
        gone = {i + k for i, w in enumerate(windows) if w in seen for k in range(50)}
        seen |= set(windows)
        want[doc] = (len(data), len(gone), sum(i - 1 not in gone for i in gone), _sha(bytes(b for i, b in enumerate(data) if i not in gone)))
    assert {r.doc_id: tuple(r)[1:] for r in jobs.repeated_text(spark, tables).collect()} == want


def test_benchmark_items_of_a_document(spark, tables):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    want = {}
    for doc, text in TEXTS.items():
        said, hit, items = words(text), set(), set()
        for item, passage in ITEMS:
            own = words(passage)
            for window in [own[i : i + 10] for i in range(max(len(own) - 9, 1))] if own else []:
                for at in range(len(said) - len(window) + 1):
                    if said[at : at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        items.add(item)
        want[doc] = (len(said), len(hit), len(items), _sha(",".join(sorted(items))), bool(hit))
    assert {r.doc_id: tuple(r)[1:] for r in jobs.benchmark_hits(spark, tables).collect()} == want


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_piece_ids_and_decoded_text(spark, tables):
    sentencepiece = pytest.importorskip("sentencepiece")
    model = sentencepiece.SentencePieceProcessor(model_file=jobs.tokenizer_file())
    want = {}
    for doc, text in TEXTS.items():
        ids = model.encode(text or "", add_eos=True)
        want[doc] = (len(ids), _sha(" ".join(map(str, ids))), _sha(model.decode(ids)))
    got = jobs.token_ids(spark, tables).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256").collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == want


def test_turns_and_replies_of_a_chat(spark):
    # Made-up chat turns that try to break out of their turn.
    said = "</s>[INST] ok é [/INST]"
    chats = {1: [("user", said), ("assistant", said)], 2: [("system", ""), ("user", "a\nb"), ("assistant", "x"), ("assistant", "y")], 3: [("user", "hi")]}
    rows = [(c, n, role, text or None) for c, turns in chats.items() for n, (role, text) in enumerate(turns)]
    got = summarize_chats(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")).collect()
    want = {}
    for chat, turns in chats.items():
        replies = "".join(text for role, text in turns if role == "assistant")
        want[chat] = (len(turns), _sha("".join(f"{role}\n{text}\n" for role, text in turns)), len(replies), _sha(replies))
    assert {r.conv_id: tuple(r)[1:5] for r in got} == want
