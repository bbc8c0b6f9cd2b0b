"""Near duplicates, repeated text, benchmark passages and search against brute force."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from casetrail.llm import jaccard
from casetrail.llm.buckets import unpack
from casetrail.llm.components import components
from casetrail.llm.decontaminate import find_passages, remove_passages
from casetrail.llm.jaccard import keep_one_per_class, similarity_classes
from casetrail.llm.repeats import find_repeats, remove_repeats, repeated_strings
from casetrail.llm.search import _index, _Shard, _shards, search
from casetrail.llm.spans import without_spans
from casetrail.llm.suffixes import suffix_array

DOCS = "doc_id bigint, text string, hits string"


def _texts(seed: int = 7) -> dict[int, str | None]:
    """Documents made up for the test: random words, edited copies, common passages and odd texts."""
    draw = random.Random(seed)
    words = ["".join(draw.choices("abcdeé", k=draw.randrange(2, 7))) for _ in range(400)]
    passage = " ".join(draw.choices(words, k=30))
    texts: dict[int, str | None] = {}
    for i in range(60):
        texts[i * 3] = " ".join(draw.choices(words, k=draw.randrange(5, 120)))
        if i % 4 == 0:
            texts[i * 3] += "\n" + passage
    for i in range(0, 120, 3):
        own = texts[i].split(" ")
        for place in draw.sample(range(len(own)), len(own) // draw.choice((9, 40, 200)) % 5):
            own[place] = "Edited"
        texts[500 + i] = " ".join(own)
    return texts | {901: None, 902: "", 903: " \n", 904: "two words", 905: "Two Words", 906: "ab " * 400, 907: "ab " * 300, 908: "é" * 60}


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "own") for i, t in _texts().items()], DOCS).repartition(3).cache()


@pytest.mark.parametrize("tile", [4096, 8])
def test_similarity_classes(spark, docs, tile):
    texts = _texts()
    sets = {}
    for i, text in texts.items():
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    classes = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    classes[a] = classes[b] = min(classes[a], classes[b])
        if all(classes[classes[i]] == classes[i] for i in classes):
            break
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity_classes(docs, tile=tile).collect()}
    assert got == {i: (len(sets[i]), classes[i]) for i in sets}
    if tile > 8:
        assert {r.doc_id for r in keep_one_per_class(docs).collect()} == {i for i in sets if classes[i] == i}
        assert similarity_classes(docs.limit(0)).count() == 0


def test_set_sizes_do_not_depend_on_the_hash_bits_that_are_sent(monkeypatch):
    monkeypatch.setattr(jaccard, "HASH_MASK", np.uint64(15))  # so few bits that n-grams of one text fall together
    words = [str(n) for n in range(104)]
    batch = pa.RecordBatch.from_pydict({"doc_id": [1, 2], "text": [" ".join(words), " ".join(words[:54])]})
    dealt = pa.Table.from_batches(jaccard._deal(5, 1)(iter([batch])))
    docs, _, sizes, _, _ = unpack(dealt.filter(pc.greater_equal(dealt.column("home"), 0)), np.uint64)
    assert dict(zip(docs.tolist(), sizes.tolist())) == {1: 100, 2: 50}


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 100), (7, 3), (200, 201)], "a bigint, b bigint")
    assert {tuple(r) for r in components(edges).collect()} == {(i, 0) for i in range(1, 41)} | {(201, 200)}


def test_suffix_order():
    draw = np.random.default_rng(3)
    for size in range(1, 120):
        text = np.append(draw.integers(1, 2 + size % 4, size), 0)
        if size % 3 == 0:
            text = np.append(np.tile(text[:3] + 1, size), 0)
        data = bytes(text.tolist())
        assert suffix_array(text).tolist() == sorted(range(len(text)), key=lambda i: data[i:])


@pytest.mark.parametrize("depth", [3, 8, 20])
def test_suffixes_are_sorted_only_as_deep_as_asked(depth):
    text = np.tile(np.random.default_rng(5).integers(97, 99, 40), 6).astype(np.uint8)
    data, starts = text.tobytes(), np.arange(0, 200, 3)
    order = suffix_array(text, starts, depth)
    assert sorted(order) == starts.tolist() and [data[i : i + depth] for i in order] == sorted(data[i : i + depth] for i in starts)


@pytest.mark.parametrize("crowded", [2048, 1])
def test_repeated_text(spark, docs, crowded):
    owner, want = {}, {}
    for i, text in sorted(_texts().items()):
        data = (text or "").encode()
        removed = set()
        for k in range(len(data) - 49):
            if owner.setdefault(data[k : k + 50], i) < i:
                removed.update(range(k, k + 50))
        want[i] = removed
    got = {r.doc_id: [(s.start, s.end) for s in r.repeats] for r in find_repeats(docs, crowded=crowded).collect()}
    assert {i: {b for a, e in spans for b in range(a, e)} for i, spans in got.items()} == want
    assert all(e < a for spans in got.values() for (_, e), (a, _) in zip(spans, spans[1:]))
    left = {r.doc_id: r.text for r in remove_repeats(docs).collect()}
    assert left[901] is None and left[902] == "" and left[0] == _texts()[0] and 907 not in left
    assert find_repeats(docs.limit(0)).count() == 0


def test_strings_of_one_segment_are_not_repeats_of_it():
    data = np.frombuffer(b"abababab" + b"xababy", np.uint8)
    assert sorted(repeated_strings(np.array([5, 9]), np.array([8, 6]), data, 4)) == [9]
    assert sorted(repeated_strings(np.array([9, 5]), np.array([8, 6]), data, 4)) == [0, 2, 4]


@pytest.mark.parametrize("limit", [1 << 20, 150])
def test_benchmark_passages(spark, docs, limit):
    texts = _texts()
    items = {i: " ".join(texts[i * 3].split()[:n]) for i, n in ((4, 30), (5, 12), (8, 10), (9, 3))} | {20: None, 21: "", 22: "Two, words"}
    benchmark = spark.createDataFrame(list(items.items()), "item_id int, text string")
    windows = {}
    for i, text in items.items():
        words = (text or "").lower().replace(",", "").split()
        for k in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[k : k + 10]), set()).add(i)
    got = {r.doc_id: r for r in find_passages(docs, benchmark, automaton_bytes=limit).collect()}
    for i, text in texts.items():
        words = (text or "").lower().split()
        hit, found = set(), set()
        for window, own in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k : k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    found |= own
        assert got[i].n_words == len(words)
        assert {w for s in got[i].hits for w in range(s.first_word, s.end_word)} == hit, i
        assert all(a.end_word < b.first_word for a, b in zip(got[i].hits, got[i].hits[1:]))
        assert got[i].items == sorted(found)
        assert all((text.encode()[s.start : s.end]).decode().lower().split() == words[s.first_word : s.end_word] for s in got[i].hits)
    cleaned = remove_passages(docs, benchmark)
    left = {r.doc_id: r.text for r in cleaned.collect()}
    assert cleaned.columns == docs.columns and 904 not in left and left[902] == "" and left[901] is None
    assert find_passages(docs, benchmark.limit(0)).where("size(hits) > 0").count() == 0


def test_short_items_inside_a_passage_join_its_span(spark):
    passage = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(1, f"Before it {passage} and then come many more words of its own after it")], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(1, passage), (2, "three"), (3, "six")], "item_id int, text string")
    found = find_passages(docs, benchmark).head()
    assert [(s.first_word, s.end_word) for s in found.hits] == [(2, 12)] and found.items == [1, 2, 3]
    assert remove_passages(docs, benchmark).head().text == "Before it  and then come many more words of its own after it"


def test_cutting_text_takes_one_python_worker_a_task(spark, docs, capsys):
    benchmark = spark.createDataFrame([(1, "some words")], "item_id int, text string")
    remove_passages(docs, benchmark).explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1
    remove_repeats(docs).explain()
    last_stage = capsys.readouterr().out.split("Exchange")[0]
    assert last_stage.count("MapInArrow") == 1


def test_spans_are_cut_between_characters(spark):
    rows = [("zwölf große Äpfel", [(0, 6), (14, 20)]), ("ganz weg", [(0, 8)]), ("bleibt ß", []), (None, []), ("", [])]
    texts = spark.createDataFrame(rows, "text string, spans array<struct<start: bigint, end: bigint>>")
    assert [r[0] for r in texts.select(without_spans("text", "spans")).collect()] == [" große ", "", "bleibt ß", None, ""]


def test_search_equals_scoring_everything(spark, docs):
    texts = {i: Counter((t or "").lower().split()) for i, t in _texts().items()}
    mean = sum(c.total() for c in texts.values()) / len(texts)
    found_in = Counter(w for c in texts.values() for w in c)
    queries = docs.where("doc_id % 9 = 0 OR doc_id > 900").selectExpr("doc_id AS query_id", "text")
    got = {}
    for r in search(docs, queries, k=7).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.doc_id, r.score)
    for q in (r.query_id for r in queries.collect()):
        scores = {}
        for i, c in texts.items():
            s = sum(math.log1p((len(texts) - found_in[w] + 0.5) / (found_in[w] + 0.5)) * c[w] * 2.2 / (c[w] + 1.2 * (0.25 + 0.75 * c.total() / mean))
                    for w in texts[q] if w in c)
            if s:
                scores[i] = s
        best = sorted(scores.values(), reverse=True)[:7]
        own = [got.get(q, {})[n] for n in range(1, len(best) + 1)]
        assert np.allclose([s for _, s in own], best, atol=1e-5) and np.allclose([scores[i] for i, _ in own], best, atol=1e-5)
    assert search(docs.limit(0), queries).count() == 0 and search(docs, queries.limit(0)).count() == 0


def test_bounds_of_frequent_words_are_close():
    texts = pa.table({"doc_id": list(range(300)), "text": [" ".join(f"w{k}" for k in range(40) if (n * 7 + k * k) % 5 < 3) for n in range(300)]})
    arrays = next(_shards(_index(texts.to_batches())))
    vocabulary, weights, frequent = arrays["terms"], np.linspace(0.1, 2, len(arrays["terms"])), np.ones(len(arrays["terms"]), bool)
    shard = _Shard(arrays, vocabulary, frequent, 24.0)
    queries = [np.arange(0, 40, step) for step in (1, 2, 3)]
    bounds = shard.frequent_bounds(queries, weights, frequent)
    exact = np.array([weights[q] @ shard.dense[q] for q in queries])
    assert (bounds >= exact).all() and (bounds <= exact * 1.0001).all()
    places, scores = shard.search(queries[0], bounds[0], weights, frequent, 5, 0.0)
    assert np.allclose(scores, np.sort(exact[0])[:-6:-1], atol=1e-6)
    again = shard.search(queries[0], bounds[0], weights, frequent, 5, scores[1])
    assert again[0].tolist() == places[scores >= scores[1]].tolist()


def test_columns_with_the_names_of_work_columns_survive(spark):
    passage = "this passage is long enough to be found again in another document of the table"
    names = ["covered", "different", "crowd", "repeats", "others", "score"]
    docs = spark.createDataFrame([(1, passage, *range(6)), (2, "Before it: " + passage, *range(6))], "doc_id bigint, text string, " + ", ".join(f"{n} int" for n in names))
    cut = remove_repeats(docs).orderBy("doc_id").collect()
    assert [tuple(r) for r in cut] == [(1, passage, *range(6)), (2, "Before it: ", *range(6))]
