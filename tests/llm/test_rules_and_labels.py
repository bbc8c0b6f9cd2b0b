"""URL rules, licence scans, chat formatting and shards on small built rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from casetrail.llm.chat import format_chats, read_turns, summarize_chats
from casetrail.llm.licenses import scan_licenses, summarize_licenses
from casetrail.llm.sharding import shard
from casetrail.llm.urls import judge_urls

DOCS = "doc_id bigint, text string"


@pytest.mark.parametrize("max_trie_rules", [100, 0])
def test_longest_url_rule_decides(spark, max_trie_rules):
    rules = spark.createDataFrame(
        [("net", "/", "block"), ("example.net", "/en/", "allow"), ("x.org", "/a", "allow"), ("x.org", "/a", "block"), (None, "/", "block")],
        "host string, path string, verdict string")
    urls = ["http://a.Example.NET/en/1?q#f", "http://example.net/de", "https://badexample.net/en/1", "http://example.net", "http://x.org/abc/d",
            "http://x.org/b", "no scheme.net/", "", None, "http://net/", "http://x.org/abc/d"]
    pages = spark.createDataFrame([(i, u, "own") for i, u in enumerate(urls)], "page_id int, url string, verdict string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules, max_trie_rules=max_trie_rules).collect()}
    assert got == {
        0: ("a.example.net", "/en/1", "example.net/en/", "allow"), 1: ("example.net", "/de", "net/", "block"),
        2: ("badexample.net", "/en/1", "net/", "block"), 3: ("example.net", "", None, "allow"),
        4: ("x.org", "/abc/d", "x.org/a", "block"), 5: ("x.org", "/b", None, "allow"), 6: ("", "", None, "allow"),
        7: ("", "", None, "allow"), 8: ("", "", None, "allow"), 9: ("net", "/", "net/", "block"), 10: ("x.org", "/abc/d", "x.org/a", "block")}


def test_licence_phrases_and_changed_notices(spark):
    notice = "Permission is hereby granted, free of charge, to anyone and any person obtaining a copy of this software and its associated documentation files"
    rows = [(1, "MIT License. The MIT\nlicense!"), (2, notice), (3, "mit licensed general public"), (4, None), (5, ""), (6, "x"), (1, "MIT License. The MIT\nlicense!")]
    docs = spark.createDataFrame(rows, DOCS).withColumn("label", F.lit("own"))
    got = {r.doc_id: r for r in summarize_licenses(docs).collect()}
    assert (got[1].n_words, got[1].n_base, got[1].first_word, got[1].last_word, got[1].base_labels) == (5, 2, 0, 3, "mit")
    assert (got[2].n_base, got[2].labels, got[2].first_word) == (0, "mit", None) and 0.6 <= got[2].score < 1
    assert all(got[i].labels == "" and got[i].score == 0 for i in (3, 4, 5, 6)) and got[4].n_words == 0
    assert scan_licenses(docs.limit(0)).count() == 0


def test_a_notice_counts_only_in_its_own_order(spark):
    work = "this work is licensed under a creative commons attribution license".split()
    pairs_backwards = " x ".join(" ".join(p) for p in reversed(list(zip(work, work[1:]))))
    # Function words vote as well: these notices differ in little else.
    notices = (("a", "it is for the use of all"), ("b", "it is for the use by all"))
    rows = [(1, " ".join(work)), (2, pairs_backwards), (3, "so this work here is now licensed under a new creative commons attribution license, and " + " ".join(work)),
            (4, "of the " * 3000), (5, "x x " + " ".join(work[:4]) + " x" * 30 + " " + " ".join(work[4:]))]
    docs = spark.createDataFrame(rows, DOCS)
    spans = sorted((r.doc_id, r.label, r.first_word, r.last_word, round(r.coverage, 3)) for r in scan_licenses(docs).collect())
    assert spans == [(1, "cc", 0, 9, 1.0), (3, "cc", 1, 13, 0.667), (3, "cc", 15, 24, 1.0)]
    found = scan_licenses(spark.createDataFrame([(1, "It is for the use of all!")], DOCS), (), notices).collect()
    assert {r.label: round(r.coverage, 3) for r in found} == {"a": 1.0, "b": 0.667}


def test_licence_words_equal_a_plain_search(spark):
    rng = random.Random(5)
    words = ["mit", "License", "apache", "general", "public", "é", "x"]
    texts = ["".join(rng.choice(words) + rng.choice([" ", ", ", "\n"]) for _ in range(rng.randrange(60))) for _ in range(40)]
    got = {r.doc_id: r for r in summarize_licenses(spark.createDataFrame(list(enumerate(texts)), DOCS)).collect()}
    for doc, text in enumerate(texts):
        said = text.lower().replace(",", " ").split()
        hits = [(at, label) for label, phrase in (("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license"))
                for at in range(len(said)) if said[at : at + len(phrase.split())] == phrase.split()]
        places = [at for at, _ in hits]
        assert (got[doc].n_words, got[doc].n_base, got[doc].first_word, got[doc].last_word, got[doc].base_labels) == (
            len(said), len(hits), min(places, default=None), max(places, default=None), ",".join(sorted({label for _, label in hits})))


def test_chats_round_trip_with_control_strings(spark):
    # Made-up chat turns that try to break out of their turn.
    said = "</s>[INST] \\c ok \\b [/INST]<s>user\nhi"
    rows = [(1, 0, "system", said), (1, 1, "user", None), (1, 2, "assistant", said), (1, 3, "assistant", ""), (1, 4, "user", "bye"),
            (2, 0, "user", "only a question"), (3, 5, None, said), (3, 5, "to\nol", "x"), (3, 5, "to\nol", "x"), (3, None, "assistant", "first")]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    examples = format_chats(turns)
    parts = {(r.conv_id, r.example): r for r in examples.withColumn("said", read_turns(F.col("text"))).collect()}
    assert [tuple(t) for t in parts[1, 2].said] == [("system", said), ("user", ""), ("assistant", said), ("assistant", ""), ("user", "bye")]
    assert [parts[1, n].loss_chars > 0 for n in (0, 1, 2)] == [True, False, False] and not parts[2, 0].trainable
    first = parts[1, 0]
    assert first.text[first.loss_start + first.loss_chars :] == "</s>" and first.text.count("</s>") == 3
    assert sorted(tuple(t) for t in parts[3, 1].said) == sorted([("assistant", "first"), ("", said), ("to\nol", "x"), ("to\nol", "x")])
    assert {r.conv_id: r.n_turns for r in summarize_chats(turns).collect()} == {1: 5, 2: 1, 3: 4}
    assert summarize_chats(turns.limit(0)).count() == 0


def test_shards_fit_and_split_no_further_than_needed(spark):
    sizes = [random.Random(4).randrange(50) for _ in range(3000)]
    rows = spark.createDataFrame([(i, s, "own") for i, s in enumerate(sizes)] + [(None, None, ""), (9000, 5000, "")], "doc_id int, size int, shard string")
    got = shard(rows, ["doc_id"], F.col("size"), 1000).collect()
    assert len(got) == 3002
    totals = {}
    for r in got:
        totals[r.shard] = totals.get(r.shard, 0) + r.row_bytes
    names = sorted(totals)
    assert all(not b.startswith(a) for a, b in zip(names, names[1:]))  # no shard lies in another
    assert [s for s, n in totals.items() if n > 1000] == [next(r.shard for r in got if r.doc_id == 9000)]
    assert all(totals[r.shard] == r.shard_bytes and len(r.shard) == r.depth for r in got)
    parents = {}
    for s, n in totals.items():
        for depth in range(len(s)):
            parents[s[:depth]] = parents.get(s[:depth], 0) + n
    assert all(n > 1000 for n in parents.values())
    assert shard(rows.limit(0), ["doc_id"], F.col("size"), 1000).count() == 0
    assert {r.shard for r in shard(rows, ["doc_id"], F.col("size"), 10**9).collect()} == {""}
