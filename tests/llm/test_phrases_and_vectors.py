"""Fingerprint classes, collocations and whitening against plain versions."""

from __future__ import annotations

import random
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from casetrail.llm import collocations, whitening, wordblocks
from casetrail.llm.collocations import mine_phrases
from casetrail.llm.simhash import fingerprint, fingerprint_classes, near_pairs
from casetrail.llm.whitening import whitened_components
from casetrail.llm.wordblocks import word_blocks

DOCS = "doc_id bigint, text string, lang string, node string, mask int, n int, rank int"


def _documents(seed: int = 5) -> list[tuple]:
    """Documents made up for the test: random words, edited copies, common phrases and odd texts."""
    draw = random.Random(seed)
    words = ["".join(draw.choices("abcdeé", k=draw.randrange(1, 5))) for _ in range(60)]
    texts = []
    for _ in range(50):
        parts = draw.choices(words, k=draw.randrange(5, 200))
        texts.append(" ".join(w + draw.choice(("", "", "", ",", ".\n", "\t")) for w in parts))
        texts.append(texts[-1] if draw.random() < 0.5 else texts[-1].replace("b", "B", 1) + " end")
        texts.append("New York city hall, " * draw.randrange(4) + "New York " + texts[-1][:40])
    texts += [None, "", " \n", "one", "one two", "One\vtwo", "ab " * 500, "ab " * 500 + "!", None]
    return [(i * 7 % 1009, t, ("en", "fr", None, "en")[i % 4], "own", 1, 2, 3) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_documents(), DOCS).repartition(3).cache()


def test_blocks_hold_every_run_of_words_once():
    text = b"a bb ccc  d\te f g " * 20 + b" " * 30 + b"last"
    for block in (1, 7, 25, 10_000):
        blocks = list(word_blocks(text, 2, block))
        runs = [run for words, _ in blocks for run in zip(words, words[1:], words[2:])]
        words = text.split()
        assert runs == list(zip(words, words[1:], words[2:])) and [last for _, last in blocks] == [False] * (len(blocks) - 1) + [True]
    assert list(word_blocks(b"", 2)) == [([], True)]


def _plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("group", [4096, 8])
def test_fingerprint_classes(spark, docs, group):
    prints = {d[0]: _plain_fingerprint(d[1]) for d in _documents()}
    classes = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if classes[a] < classes[b] and (prints[a] ^ prints[b]).bit_count() <= 3:
                    classes[b], changed = classes[a], True
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in fingerprint_classes(docs, group=group).collect()}
    assert got == {i: (f"{p:016x}", classes[i]) for i, p in prints.items()}
    assert len(set(classes.values())) < len(prints) - 20


def test_fingerprint_classes_of_few_rows(spark, docs):
    assert fingerprint_classes(docs.limit(0)).count() == 0
    rows = spark.createDataFrame([(None, "a"), (4, None), (4, "a b c d"), (2, "")], "doc_id bigint, text string")
    assert sorted((r.doc_id, r.component_id) for r in fingerprint_classes(rows).collect()) == [(2, 2), (4, 2), (4, 4)]


def test_long_texts_have_the_same_fingerprint_in_blocks(monkeypatch):
    text = " ".join(str(n) for n in range(400))
    monkeypatch.setattr(wordblocks.word_blocks, "__defaults__", (50,))
    assert fingerprint(text.encode()) == _plain_fingerprint(text)


def test_near_pairs_connect_what_all_pairs_connect():
    draw = np.random.default_rng(2)
    seeds = draw.integers(0, 1 << 63, 12, dtype=np.uint64)
    prints = seeds[draw.integers(0, 12, 600)]
    for _ in range(3):
        prints = prints ^ (np.uint64(1) << draw.integers(0, 64, 600, dtype=np.uint64))
    groups = draw.integers(0, 3, 600)

    def classes(pairs):
        own = list(range(600))
        for a, b in pairs:
            own = [own[a] if c == own[b] else c for c in own]
        return [own.index(c) for c in own]

    everything = [(i, j) for i in range(600) for j in range(i) if groups[i] == groups[j] and int(prints[i] ^ prints[j]).bit_count() <= 3]
    some = list(zip(*[side.tolist() for side in near_pairs(groups, prints, 3)]))
    assert classes(some) == classes(everything) and set(some) <= {p for a, b in everything for p in ((a, b), (b, a))}


def _plain_collocations(rows, least):
    counts, totals = {}, Counter()
    for row in rows:
        lang = row[2] or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), row[1] or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                for k in range(len(words) - size + 1):
                    counts.setdefault(lang, Counter())[tuple(words[k : k + size])] += 1
    found = []
    for lang, own in counts.items():
        frequent = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        ranked = []
        for phrase, a in frequent.items():
            score, k = min((int(Fraction(2000000 * a, own[phrase[:k]] + own[phrase[k:]])), k) for k in range(1, len(phrase)))
            inside = any(100 * b >= 80 * a and len(p) > len(phrase) and any(p[i : i + len(phrase)] == phrase for i in range(len(p))) for p, b in frequent.items())
            if not inside:
                ranked.append((-score, -a, " ".join(phrase).encode(), own[phrase[:k]], own[phrase[k:]]))
        found += [(lang, rank, p.decode(), -a, left, right, totals[lang], -score) for rank, (score, a, p, left, right) in enumerate(sorted(ranked), 1)]
    return sorted(found)


@pytest.mark.parametrize("small", [False, True])
def test_collocations(docs, monkeypatch, small):
    if small:  # so that containers burst and subtrees are spilled all the time
        monkeypatch.setattr(collocations, "BURST", 40)
        monkeypatch.setattr(collocations, "FULL", 90)
        monkeypatch.setattr(collocations, "CHILDREN", 3)
        trie = collocations.PhraseTrie()
        trie.add([b"a", b"b"] * 50 + [b"%d" % n for n in range(60)], 4)
        assert len(trie.children) == 3 and {w[0] for w, _ in trie.take(50)} and trie.held <= 50
    want = _plain_collocations(_documents(), 4)
    got = sorted(tuple(r) for r in mine_phrases(docs, least=4).collect())
    assert got == want and len(want) > 100
    assert sorted(tuple(r) for r in mine_phrases(docs, least=4, most=7).collect()) == [w for w in want if w[1] <= 7]


def test_runs_do_not_depend_on_the_numbers_of_words():
    words = [b"", b"b", b"a", b"new", "é".encode(), b"york"]
    windows = {(1, 2, 3, 4): 2, (1, 2, 3, 5): 1, (1, 2, 0, 0): 4, (2, 0, 0, 0): 3, (5, 5, 5, 0): 1}
    want = Counter()
    for window, n in windows.items():
        text = [words[i] for i in window if i]
        want.update({(b" ".join(text[:size]), text[3] if size == 3 and len(text) == 4 else b""): n for size in range(1, min(len(text), 3) + 1)})
    seen = []
    for order in ([0, 1, 2, 3, 4, 5], [0, 4, 5, 1, 3, 2]):
        numbered = [(tuple(order.index(i) for i in w), n) for w, n in windows.items()]
        runs = collocations._runs(numbered, pa.array([words[i] for i in order], pa.binary()), 7, 4)
        rows = [(part, *row.values()) for part, run in runs for row in pa.ipc.open_stream(run).read_all().to_pylist()]
        totals, places = Counter(), {}
        for part, head, tail, n in rows:
            totals[head, tail] += n
            assert places.setdefault(head, part) == part
        seen.append((totals, places))
    assert seen[0] == seen[1]
    # A phrase of three words has its places in rows with and without a fourth word.
    assert seen[0][0] == want


def test_collocations_of_few_rows(docs):
    assert mine_phrases(docs.limit(0)).count() == 0 and mine_phrases(docs.where("text IS NULL")).count() == 0


def _vectors(size: int, count: int) -> list[tuple]:
    draw = np.random.default_rng(size)
    made = draw.normal(0, 0.1 + np.arange(size) % 5 / 10, (count, size)).astype(np.float32)
    odd = [None, [], [1.0], [None] * size, [float("nan")] * size, [float("inf")] * size, [1e30] * size]
    return [(i, v, 7) for i, v in enumerate([*made.tolist(), *odd, *[made[0].tolist()] * 9])] + [(None, made[1].tolist(), 7)]


@pytest.mark.parametrize("size", [3, 40])
def test_whitening(spark, size):
    rows = _vectors(size, 300)
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, whitened int").repartition(4)
    used = [(i, [int(np.floor(256 * float(c))) for c in v]) for i, v, _ in rows
            if v and len(v) == size and all(c is not None and np.isfinite(c) and abs(c) < 1e9 for c in v)]
    fit = np.array(sorted({tuple(x) for _, x in used}))
    values, vectors = np.linalg.eigh(np.cov(fit.T.astype(float), bias=True))
    values, vectors, k = values[::-1], vectors[:, ::-1], min(4, size)
    got = whitened_components(table, "vec_id").collect()
    assert len(got) == k * len(used) and {r.n for r in got} == {len(fit)} and got[0].identity_error < 1e-10
    by_key = {(r.vec_id, r.component): r for r in got}
    sums = fit.sum(0).tolist()
    for i, x in used:
        white = (np.array(x) - fit.mean(0)) @ vectors[:, :k] / np.sqrt(values[:k])
        for c in range(k):
            row = by_key[i, c + 1]
            assert abs(abs(row.whitened) - abs(white[c])) < 1e-9 and abs(row.explained - values[c] / values.sum()) < 1e-12
            assert int(row.deviation) == sum((len(fit) * a - s) ** 2 for a, s in zip(x, sums))


def test_whitening_of_few_rows(spark):
    schema = "vec_id bigint, embedding array<float>"
    assert whitened_components(spark.createDataFrame([], schema), "vec_id").count() == 0
    assert whitened_components(spark.createDataFrame([(1, None)], schema), "vec_id").count() == 0
    assert whitened_components(spark.createDataFrame([(1, [0.5, 1.0]), (2, [0.5, 1.0])], schema), "vec_id").count() == 0
    line = whitened_components(spark.createDataFrame([(1, [0.5, 1.0]), (2, [0.5, 3.0])], schema), "vec_id").collect()
    assert sorted((r.component, abs(round(r.whitened, 9)), round(r.explained, 9)) for r in line) == [(1, 1.0, 1.0)] * 2


def test_components_of_a_nearly_flat_spectrum():
    draw = np.random.default_rng(1)
    turn = np.linalg.qr(draw.standard_normal((200, 200)))[0]
    matrix = turn * np.append([50, 1.02, 1.015, 1.01], np.linspace(1.005, 0.5, 196)) @ turn.T
    values, vectors = whitening.leading_components(lambda block: matrix @ block, 200, 4)
    assert np.allclose(values, [50, 1.02, 1.015, 1.01], rtol=1e-12) and np.allclose(np.abs((vectors * turn[:, :4]).sum(0)), 1)
