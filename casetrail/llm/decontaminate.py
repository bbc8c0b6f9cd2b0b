"""Finding and removing benchmark passages with a suffix automaton.

All test items go into one generalised suffix automaton over words. A document
streams through it word by word; the automaton's state always stands for the
longest passage of any item that ends at the current word. Only stretches made
of item words are walked, as nothing else can match.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casetrail.llm.columns import with_batch_columns
from casetrail.llm.spans import without_spans
from casetrail.llm.wordhash import ALNUM_SEPARATORS, Words, split_words, text_buffer

#: Bytes of item text in one automaton (about 150 MB in a task); more items take further passes.
AUTOMATON_BYTES = 1 << 20

SPAN = T.StructType([T.StructField(n, T.LongType()) for n in ("first_word", "end_word", "start", "end")])


class PassageAutomaton:
    """The passages of ``window`` words, and shorter whole items, of a set of items."""

    def __init__(self, items: Iterable[tuple[int, np.ndarray]], window: int) -> None:
        items = [(item, words) for item, words in items if len(words)]
        self.window = window
        self.vocabulary = np.unique(np.concatenate([w for _, w in items])) if items else np.empty(0, np.uint64)
        self.shortest = min((min(window, len(w)) for _, w in items), default=window)
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        coded = [(item, np.searchsorted(self.vocabulary, words).tolist()) for item, words in items]
        for _, words in coded:
            last = 0
            for word in words:
                last = self._extend(last, word)
        #: Items by the state that holds the passage: a full window, or a shorter whole item.
        self.items: dict[int, list[int]] = {}
        self.short: dict[int, tuple[int, list[int]]] = {}
        for item, words in coded:
            state = matched = 0
            for word in words:
                state, matched = self.next[state][word], matched + 1
                if matched >= window:
                    found = self.items.setdefault(self.holder(state, window), [])
                    if found[-1:] != [item]:
                        found.append(item)
            if len(words) < window:
                self.short.setdefault(self.holder(state, len(words)), (len(words), []))[1].append(item)

    def _add(self, length: int, following: dict[int, int], link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, state: int, target: int, word: int) -> int:
        """The state of the passage that ends ``state``'s by ``word``, parted from longer ones if needed."""
        if self.length[target] == self.length[state] + 1:
            return target
        part = self._add(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = part
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = part
            state = self.link[state]
        return part

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, self.next[last][word], word)
        new = self._add(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, self.next[last][word], word)
        return new

    def holder(self, state: int, length: int) -> int:
        """The state on the suffix links of ``state`` that holds its last ``length`` words."""
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state

    def _walk(self, words: list[int], at: int, spans: list[list[int]], found: set[int]) -> None:
        state = matched = 0
        for word in words:
            at += 1
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.next[state]:
                state, matched = self.next[state][word], matched + 1
            hit = 0
            if matched >= self.window:
                hit = self.window
                found.update(self.items[self.holder(state, hit)])
            if self.short and matched >= self.shortest:
                up = state
                while up > 0:
                    length, items = self.short.get(up, (0, ()))
                    if 0 < length <= matched:
                        hit = max(hit, length)
                        found.update(items)
                    up = self.link[up]
            if hit:
                first = at - hit
                while spans and spans[-1][1] >= first:  # a long hit can reach back over several short ones
                    first = min(first, spans.pop()[0])
                spans.append([first, at])

    def scan(self, words: Words) -> list[tuple[list[list[int]], list[int]]]:
        """For each text its hit spans (first word, end word), merged, and the items found."""
        results: list[tuple[list, set]] = [([], set()) for _ in range(len(words.first) - 1)]
        if len(self.vocabulary) and len(words.hashes):
            code = np.searchsorted(self.vocabulary, words.hashes)
            code[self.vocabulary[np.minimum(code, len(self.vocabulary) - 1)] != words.hashes] = -1
            cuts = np.zeros(len(code) + 1, bool)
            cuts[words.first] = True
            known = np.concatenate(([False], code >= 0, [False]))
            begins = np.flatnonzero(known[1:-1] & (~known[:-2] | cuts[:-1]))
            ends = np.flatnonzero(known[1:-1] & (~known[2:] | cuts[1:])) + 1
            long = ends - begins >= self.shortest
            texts = np.searchsorted(words.first, begins[long], "right") - 1
            for text, begin, end in zip(texts.tolist(), begins[long].tolist(), ends[long].tolist()):
                self._walk(code[begin:end].tolist(), begin - int(words.first[text]), *results[text])
        return [(spans, sorted(found)) for spans, found in results]


def _automata(benchmark: DataFrame, window: int, limit: int) -> list:
    """The items in automata of at most ``limit`` text bytes each (or one item)."""
    spark = benchmark.sparkSession
    items = benchmark.select("item_id", "text").na.drop()
    total = items.agg(F.sum(F.octet_length("text"))).head()[0] or 0
    parts = max(1, -(-2 * total // limit)) if total > limit else 1
    made = []
    for part in range(parts):
        table = (items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part) if parts > 1 else items).toArrow()
        data, offsets = text_buffer(table.column("text"))
        words = split_words(data, offsets, ALNUM_SEPARATORS)
        rows = [(i, words.hashes[a:b]) for i, a, b in zip(table.column("item_id").to_pylist(), words.first, words.first[1:])]
        made.append(spark.sparkContext.broadcast(PassageAutomaton(rows, window)))
    return made


def find_passages(documents: DataFrame, benchmark: DataFrame, window: int = 10, automaton_bytes: int = AUTOMATON_BYTES) -> DataFrame:
    """``documents`` with ``n_words``, ``hits`` and ``items``.

    A word is hit if it lies in ``window`` consecutive words that also stand in
    an item, or in a whole item of fewer words. ``hits`` holds the maximal hit
    runs, by word (from 0, end exclusive) and by byte of the text; ``items``
    the sorted ids of the items found. Words are ASCII letters in lower case,
    digits and non-ASCII characters. Null and empty texts have no words; items
    without words or id are ignored. A benchmark above ``automaton_bytes`` is
    searched in several passes. Input columns with the names of the new ones
    are replaced.
    """
    result, automata = documents.drop("n_words", "hits", "items"), _automata(benchmark, window, automaton_bytes)
    fields = [T.StructField("n_words", T.LongType()), T.StructField("hits", T.ArrayType(SPAN)), T.StructField("items", T.ArrayType(benchmark.schema["item_id"].dataType))]
    for n, shared in enumerate(automata):
        def scan(part: pa.RecordBatch, shared=shared) -> list:
            data, offsets = text_buffer(part.column("text"))
            words = split_words(data, offsets, ALNUM_SEPARATORS)
            found = shared.value.scan(words)
            hits = []
            for text, (spans, _) in enumerate(found):
                first, zero = words.first[text], offsets[text]
                hits.append([(a, b, words.starts[first + a] - zero, words.ends[first + b - 1] - zero) for a, b in spans])
            return [np.diff(words.first).tolist(), hits, [items for _, items in found]]

        if n:
            result = result.withColumnsRenamed({"hits": "_hits", "items": "_items"})
        result = with_batch_columns(result, ["text"], T.StructType(fields), scan)
        if n:
            result = result.withColumns({"hits": merge_spans("_hits", "hits"), "items": F.array_sort(F.array_union("_items", "items"))}).drop("_hits", "_items")
        if n + 1 < len(automata):
            result = result.checkpoint()  # else all automata would be in memory at once
    return result


def merge_spans(*columns: str):
    """The union of the spans in several columns, as maximal runs in order."""
    spans = F.array_sort(F.concat(*columns))
    empty = F.expr("cast(array() as array<struct<first_word bigint, end_word bigint, start bigint, end bigint>>)")

    def add(done, span):
        last = F.element_at(done, -1)
        joined = F.struct(last["first_word"].alias("first_word"), F.greatest(last["end_word"], span["end_word"]).alias("end_word"),
                          last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        touches = (F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end_word"] >= span["first_word"])
        return F.when(touches, F.concat(F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(0))), F.array(joined))).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(spans, empty, lambda done, span: add(done, span))


def remove_passages(documents: DataFrame, benchmark: DataFrame, window: int = 10, most_coverage: float = 0.5) -> DataFrame:
    """``documents`` without benchmark passages, with the same columns.

    Hit spans are cut from the text; a document with more than
    ``most_coverage`` of its words hit is dropped. Others stay unchanged.
    """
    kept = documents.columns
    found = find_passages(documents.withColumns({f"_kept_{c}": F.col(c) for c in ("n_words", "hits", "items") if c in kept}), benchmark, window)
    hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, s: n + s["end_word"] - s["first_word"])
    found = found.where(hit <= most_coverage * F.col("n_words")).withColumn("text", without_spans("text", "hits"))
    return found.select(*[F.col(f"_kept_{c}" if f"_kept_{c}" in found.columns else c).alias(c) for c in kept])
