"""Phrases whose words stand together more often than their parts explain.

Every word opens a window of up to ``longest`` words, and each task counts the
windows in a HAT-trie: hash containers under a shallow trie of words. All windows
start in one container; when it has grown too large it bursts, and windows of its
commonest first words get containers of their own. When the trie is full, whole
subtrees are spilled as sorted runs, dealt by the prefix of their phrases. In each
prefix partition the runs are merged, and a phrase's count is the sum over the
windows that begin with it, so one entry per word counts phrases of all lengths.
"""

from __future__ import annotations

import gc
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain, compress, count
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casetrail.llm.buckets import bucket_count
from casetrail.llm.wordblocks import word_blocks
from casetrail.llm.wordhash import mix

#: Windows in the first container at which it bursts, and in the whole trie at which subtrees are spilled.
BURST, FULL = 100_000, 400_000
#: Distinct words that a task numbers before it spills everything and starts anew.
VOCABULARY = 1_000_000
#: First words that get containers of their own at each burst.
CHILDREN = 256

#: Punctuation marks and line breaks end a piece; the byte that stands for them is never part of UTF-8.
PIECE_END = b"\xff"
PIECES = bytes(255 if b in b".,;:!?\n\x0b\x0c\r" else b for b in range(256))
_BYTE_HASHES = mix(np.arange(1, 257, dtype=np.uint64))
_RUN = pa.schema([("head", pa.binary()), ("tail", pa.binary()), ("n", pa.int64())])
_DEALT = "part int, lang string, run binary"
_DEALT_ARROW = pa.schema([("part", pa.int32()), ("lang", pa.string()), ("run", pa.binary())])


class PhraseTrie:
    """Counts of word windows (tuples of word ids, filled up with 0 beyond the end of their piece)."""

    def __init__(self) -> None:
        self.rest: dict[tuple, int] = defaultdict(int)
        self.children: dict[int, dict[tuple, int]] = {}
        self.held = 0

    def add(self, words: list[int], longest: int) -> None:
        """Count every window of ``longest`` words that begins with one."""
        child, rest = self.children.get, self.rest
        for window in compress(zip(*[words[k:] for k in range(longest)]), words):
            child(window[0], rest)[window] += 1
        if len(rest) > BURST:
            self._burst()

    def _burst(self) -> None:
        firsts = Counter(window[0] for window in self.rest)
        for word, _ in firsts.most_common(CHILDREN):
            self.children[word] = defaultdict(int)
        for window in [w for w in self.rest if w[0] in self.children]:
            self.children[window[0]][window] = self.rest.pop(window)

    def take(self, limit: int) -> list[tuple[tuple, int]]:
        """Remove the largest subtrees until ``limit`` windows are left; returns their windows."""
        held = len(self.rest) + sum(map(len, self.children.values()))
        taken: list[tuple[tuple, int]] = []
        for word in sorted(self.children, key=lambda w: -len(self.children[w])):
            if held - len(taken) <= limit:
                break
            taken += self.children.pop(word).items()
        if held - len(taken) > limit:
            taken += self.rest.items()
            self.rest = defaultdict(int)
        self.held = held - len(taken)
        return taken


def _byte_sums(words: pa.Array) -> np.ndarray:
    """The summed hashes of each word's bytes."""
    _, offsets, data = words.buffers()
    ends = np.frombuffer(offsets, np.int32)[: len(words) + 1]
    return np.diff(np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE_HASHES[np.frombuffer(data, np.uint8)[: ends[-1]]], dtype=np.uint64)))[ends])


def _runs(windows: list[tuple[tuple, int]], vocabulary: pa.Array, parts: int, longest: int) -> Iterator[tuple[int, bytes]]:
    """One sorted run for each prefix partition: windows, and the sums of their short prefixes.

    Windows are sorted and dealt by the numbers of their words; only then they become text.
    """
    ids = np.fromiter(chain.from_iterable(map(itemgetter(0), windows)), np.int32, len(windows) * longest).reshape(-1, longest).T.astype(np.int64)
    order = np.lexsort([(ids[k] << 32) + (ids[k + 1] if k + 1 < longest else 0) for k in range(0, longest, 2)][::-1])
    ids, n = ids[:, order], np.fromiter(map(itemgetter(1), windows), np.int64, len(windows))[order]
    dealt, new = [], np.arange(len(windows)) == 0
    for size in range(1, longest):
        own, sums = ids, n
        new[1:] |= ids[size - 1, 1:] != ids[size - 1, :-1]
        if size < longest - 1:
            starts = np.flatnonzero(new)
            own, sums = ids[:, starts], np.add.reduceat(n, starts)
            own[size:] = 0
        filled = np.flatnonzero(own[size - 1])
        dealt.append((own[:, filled], sums[filled]))
    ids, n = np.concatenate([own for own, _ in dealt], 1), np.concatenate([sums for _, sums in dealt])
    # The partition depends on the bytes of the head and its spaces, in any order.
    word_sums, hashes = _byte_sums(vocabulary) + _BYTE_HASHES[ord(" ")], np.zeros(len(n), np.uint64) - _BYTE_HASHES[ord(" ")]
    word_sums[0] = 0
    for head in ids[:-1]:
        hashes += word_sums[head]
    places = (mix(hashes) % np.uint64(parts)).astype(np.int32)
    order = np.argsort(places.astype(np.uint16) if parts < 1 << 16 else places, kind="stable")
    ids, places = ids[:, order], places[order]
    heads = [vocabulary.take(pa.array(c, mask=c == 0)) for c in ids[:-1]]
    run = pa.table([pc.binary_join_element_wise(*heads, b" ", null_handling="skip"), vocabulary.take(pa.array(ids[-1])), n[order]], schema=_RUN)
    starts = np.flatnonzero(np.diff(places, prepend=-1))
    for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(run)]):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, _RUN, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
            out.write_table(run.slice(start, end - start))
        yield int(places[start]), sink.getvalue().to_pybytes()


def _numbering() -> dict[bytes, int]:
    """Numbers words as they are looked up, in order; the end of a piece is 0."""
    numbers = defaultdict(count().__next__)
    numbers[PIECE_END]
    return numbers


def _count(longest: int, parts: int):
    """Count the windows of a task's documents and spill them as runs."""
    def spill(tries: dict[str, PhraseTrie], known: dict[bytes, int], limit: int) -> Iterator[pa.RecordBatch]:
        vocabulary = pa.array([b"", *list(known)[1:]], pa.binary())
        for lang, trie in tries.items():
            windows = trie.take(limit)
            if windows:
                rows = [(part, lang, run) for part, run in _runs(windows, vocabulary, parts, longest)]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _DEALT_ARROW)], schema=_DEALT_ARROW)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tries: dict[str, PhraseTrie] = defaultdict(PhraseTrie)
        known = _numbering()
        held = 0
        end = [0] * (longest - 1)
        apart = b" " + (PIECE_END + b" ") * (longest - 1)  # no window reaches into the next piece
        collecting = gc.isenabled()
        gc.disable()  # millions of tuples without cycles: collecting them takes as long as counting
        try:
            for batch in batches:
                for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                    trie = tries[lang]
                    pieces = (text.as_py() or "").encode().lower().translate(PIECES).replace(PIECE_END, apart)
                    for words, last in word_blocks(pieces, longest - 1):
                        ids = list(map(known.__getitem__, words))
                        trie.add(ids + end if last else ids, longest)
                        held += len(ids) - ids.count(0)
                        if held > FULL:
                            renumber = len(known) > VOCABULARY
                            yield from spill(tries, known, 0 if renumber else FULL // 4 // len(tries))
                            known = _numbering() if renumber else known
                            held = sum(t.held for t in tries.values())
            yield from spill(tries, known, 0)
        finally:
            if collecting:
                gc.enable()

    return run


def _merge(least: int):
    """In one prefix partition: the counts of its phrases that reach ``least``, and of all words."""
    def run(key: tuple, table: pa.Table) -> pa.Table:
        merged = pa.table({c: pa.array([], t) for c, t in zip(_RUN.names, _RUN.types)})
        waiting, size = [], 0
        runs = table.column("run")
        for place, packed in enumerate(runs, 1):
            waiting.append(pa.ipc.open_stream(packed.as_buffer()).read_all())
            size += len(waiting[-1])
            if size > len(merged) or place == len(runs):
                merged = pa.concat_tables([merged, *waiting]).group_by(["head", "tail"]).aggregate([("n", "sum")]).rename_columns(_RUN.names)
                waiting, size = [], 0
        merged = merged.cast(pa.schema([("head", pa.string()), ("tail", pa.string()), ("n", pa.int64())]))
        heads = merged.group_by("head").aggregate([("n", "sum")]).rename_columns(["phrase", "n"])
        words = heads.filter(pc.invert(pc.match_substring(heads.column("phrase"), " ")))
        whole = merged.filter(pc.and_(pc.greater_equal(merged.column("n"), least), pc.not_equal(merged.column("tail"), "")))
        whole = pa.table({"phrase": pc.binary_join_element_wise(whole.column("head"), whole.column("tail"), " "), "n": whole.column("n")})
        kept = pa.concat_tables([heads.filter(pc.greater_equal(heads.column("n"), least)), whole,
                                 pa.table({"phrase": [""], "n": pa.array([pc.sum(words.column("n")).as_py() or 0], pa.int64())})])
        return kept.append_column("lang", pa.array([key[1].as_py()] * len(kept), pa.string())).select(["lang", "phrase", "n"])

    return run


def count_phrases(documents: DataFrame, longest: int = 4, least: int = 30) -> DataFrame:
    """``lang``, ``phrase`` and ``n``: all phrases of up to ``longest`` words with ``least`` places or more.

    A phrase is a run of words, space-joined, within a piece of text between
    punctuation marks or line breaks; places may overlap. A row with an empty
    phrase has the number of all words. ``longest`` is 3 or more.
    """
    parts = bucket_count(documents)
    return (documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").mapInArrow(_count(longest, parts), _DEALT)
            .groupBy("part", "lang").applyInArrow(_merge(least), "lang string, phrase string, n bigint")
            .groupBy("lang", "phrase").agg(F.sum("n").alias("n")))


def mine_phrases(documents: DataFrame, longest: int = 4, least: int = 30, most: int = 2000) -> DataFrame:
    """The phrases of each language that their parts explain least.

    ``documents`` has ``lang`` (null counts as ``und``) and ``text`` (null counts
    as empty); other columns are ignored, and repeated rows count each time.
    Candidates have 2 to ``longest`` words and ``a`` >= ``least`` places. Cut in
    two, whose places number ``l`` and ``r``, a candidate scores
    floor(2000000 * a / (l + r)); its lowest cut counts, the first of equal ones.
    Candidates that stand inside a longer one at 80% of their places or more are
    left out. Returns the best ``most`` of each language with ``rank``, ``phrase``,
    ``a``, ``l``, ``r``, ``n`` (all words of the language) and ``score``. A language
    without candidates has no rows.
    """
    counted = count_phrases(documents, longest, least).checkpoint()
    total = counted.where("phrase = ''").select("lang", F.col("n").alias("words"))
    phrases = counted.where("phrase != ''").withColumn("w", F.split("phrase", " "))
    candidates = phrases.where(F.size("w") > 1)

    def part(start, length):
        return F.array_join(F.slice("w", start, length), " ")

    cuts = candidates.select("lang", "phrase", F.col("n").alias("a"), "w", F.explode(F.sequence(F.lit(1), F.size("w") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("first"), part(F.col("k") + 1, F.size("w") - F.col("k")).alias("rest"))
    known = phrases.select("lang", "phrase", "n")
    scored = (cuts.join(known.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
              .join(known.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
              .withColumn("score", F.expr("cast(cast(a as decimal(25, 0)) * 2000000 div (cast(l as decimal(25, 0)) + r) as bigint)"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    spans = F.expr("flatten(transform(sequence(2, size(w) - 1), s -> transform(sequence(1, size(w) - s + 1), k -> array_join(slice(w, k, s), ' '))))")
    inside = (candidates.where(F.size("w") > 2).select("lang", F.explode(spans).alias("phrase"), "n")
              .groupBy("lang", "phrase").agg(F.max("n").alias("longer")))
    kept = scored.join(inside, ["lang", "phrase"], "left").where("longer IS NULL OR 100 * cast(longer as decimal(25, 0)) < 80 * cast(a as decimal(25, 0))")
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    # One row for each language.
    return ranked.join(total, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "cut.l", "cut.r",
                                             F.col("words").alias("n"), "cut.score")
