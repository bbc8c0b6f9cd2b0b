"""Removing text that already stands in an earlier document.

Every string of ``length`` bytes is assigned to an anchor, the smallest hash of
the short strings inside it. Equal strings have equal anchors, so neighbouring
strings with one anchor travel as one segment to the anchor's bucket. There,
segments that are equal as a whole are settled at once; those that share an anchor
but differ are put into one text, whose suffix array and common prefixes show which
strings they have in common. It is sorted only as deep as the strings are long.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetrail.llm.buckets import HASH_MASK, PACKED, bucket_count, home_of, pack, packed_batch, unpack
from casetrail.llm.columns import release_memory, text_slices
from casetrail.llm.spans import cut_spans
from casetrail.llm.suffixes import common_prefixes, suffix_array
from casetrail.llm.wordhash import BLOCK, mix, text_buffer

#: Bytes of the short strings that serve as anchors.
ANCHOR_BYTES = 20
#: Segment bytes whose suffixes are sorted at once, or those of one anchor.
SORTED_BYTES = 1 << 20
#: An anchor with more different segments than this, of some 64 bytes each, fills more than one sort.
#: Its strings are dealt one by one, which takes over ten times the bytes.
CROWDED = SORTED_BYTES // 64
#: Text bytes that are prepared at once; repeats among them are settled there.
SLICE_BYTES = 3 << 20

_BASE = 0x9E3779B97F4A7C15
_ENTRY = np.dtype([("anchor", "<u4"), ("segment", "<u8")])
COVERED, DIFFERENT, CROWD = 1, 2, 3
_MARKS = "doc_id bigint, covered array<bigint>, different array<bigint>, crowd array<bigint>"
_SEGMENTS = "bucket int, docs binary, starts binary, sizes binary, anchors binary, data binary"
_SEGMENTS_ARROW = pa.schema([("bucket", pa.int32()), *[(c, pa.binary()) for c in ("docs", "starts", "sizes", "anchors", "data")]])
_SPANS = "doc_id bigint, start bigint, end bigint"
_REPEATS = "array<struct<start: bigint, end: bigint>>"
_SPANS_ARROW = pa.schema([(c, pa.int64()) for c in ("doc_id", "start", "end")])


def _window_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of each ``length`` consecutive bytes."""
    part, size, power, made, taken = data.astype(np.uint64) + np.uint64(1), 1, _BASE, None, 0
    n = len(data) - length + 1
    while True:
        if length & size:
            made = part[taken : taken + n] if made is None else made * np.uint64(power) + part[taken : taken + n]
            taken += size
        if size * 2 > length:
            return mix(made)
        part = part[:-size] * np.uint64(power) + part[size:]
        size, power = size * 2, power * power % (1 << 64)


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size :])


def _blocks(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of some BLOCK bytes that hold whole texts, or equal parts of one long text.

    So a text is cut into the same segments whatever stands around it.
    """
    text = 0
    while text + 1 < len(offsets):
        after = max(text + 1, int(np.searchsorted(offsets, offsets[text] + BLOCK, "right")) - 1)
        start, end = int(offsets[text]), int(offsets[after])
        yield from ((at, min(at + BLOCK, end)) for at in range(start, end, BLOCK))
        text = after


def _segments(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring strings with one anchor: text, first and last start, anchor, and a hash of the whole run."""
    found = []
    for at, end in _blocks(offsets):
        part = data[at : end + length - 1]
        if len(part) < length:
            continue
        anchors = _window_minima(_window_hashes(part, ANCHOR_BYTES), length - ANCHOR_BYTES + 1)
        whole = _window_hashes(part, length)
        n = len(whole)
        crossing = np.zeros(n + 1, np.int64)  # strings that don't end in their own text
        ends = offsets[1:][(offsets[1:] > at) & (offsets[1:] < at + n + length)]
        np.add.at(crossing, np.clip(ends - length + 1 - at, 0, n), 1)
        np.add.at(crossing, np.clip(ends - at, 0, n), -1)
        inside = np.cumsum(crossing[:-1]) == 0
        first = inside & np.concatenate(([True], (anchors[1:] != anchors[:-1]) | ~inside[:-1]))
        starts = np.flatnonzero(first)
        lasts = np.flatnonzero(inside & np.concatenate((first[1:] | ~inside[1:], [True])))
        cuts = (lasts - starts) // length  # long runs are cut, so that both end strings cover a segment
        if cuts.any():
            step = np.arange((cuts + 1).sum()) - np.repeat(np.cumsum(cuts + 1) - cuts - 1, cuts + 1)
            starts, ends_of = np.repeat(starts, cuts + 1) + step * length, np.repeat(lasts, cuts + 1)
            lasts = np.minimum(starts + length - 1, ends_of)
        marks = mix(whole[starts] * np.uint64(_BASE) + whole[lasts] + (lasts - starts).astype(np.uint64))
        found.append((starts + at, lasts + at, mix(anchors[starts]), marks))
    if not found:
        return tuple(np.empty(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    starts, lasts, anchors, marks = (np.concatenate(c) for c in zip(*found))
    return np.searchsorted(offsets, starts, "right") - 1, starts, lasts, anchors, marks


def _sorted_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, pa.RecordBatch]]:
    """Slices of documents in the order of their ids."""
    for batch in batches:
        for part in text_slices(batch, "text", SLICE_BYTES):
            docs = np.asarray(part.column("doc_id"), np.int64)
            order = np.argsort(docs, kind="stable")
            yield docs[order], part.take(pa.array(order))


def _rows_home(docs: np.ndarray, kind: int, owner: np.ndarray, segments: np.ndarray, buckets: int) -> Iterator[tuple]:
    """Packed rows that tell documents that ``kind`` holds for some of their segments."""
    columns = (docs, np.zeros(len(docs), np.uint64), np.full(len(docs), kind, np.int64))
    return pack(home_of(docs, buckets)[owner], columns, owner, segments)


def _deal(length: int, buckets: int):
    """Send each different segment of a slice, with its first document, to its anchor's bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs, part in _sorted_slices(batches):
            text, _, _, anchors, marks = _segments(*text_buffer(part.column("text")), length)
            values, firsts, place = np.unique(marks, return_index=True, return_inverse=True)
            later = docs[text] > docs[text[firsts[place]]]
            rows = [(int(docs[0]) % buckets, *row) for row in _rows_home(docs, COVERED, text[later], marks[later], buckets)]
            entries = np.empty(len(values), _ENTRY)
            entries["anchor"], entries["segment"] = anchors[firsts] >> np.uint64(32), values
            zeros = np.zeros(len(docs), np.int64)
            rows += [(bucket, -1, *row) for bucket, *row in
                     pack((anchors[firsts] % np.uint64(buckets)).astype(np.int64), (docs, zeros.view(np.uint64), zeros), text[firsts], entries)]
            if rows:
                yield packed_batch(rows)
        release_memory()

    return run


def _settle(buckets: int, crowded: int):
    """In one bucket: tell documents which segments an earlier one has too, and which must be compared."""
    def run(table: pa.Table) -> pa.Table:
        dealt = pc.less(table.column("home"), 0)
        passed = table.filter(pc.invert(dealt))
        docs, _, _, owner, entries = unpack(table.filter(dealt), _ENTRY)
        if not len(entries):
            return passed
        order = np.lexsort((docs[owner], entries["segment"]))
        owner, entries = owner[order], entries[order]
        first = np.concatenate(([True], entries["segment"][1:] != entries["segment"][:-1]))
        least = docs[owner[first]][np.cumsum(first) - 1]
        kind = np.where(docs[owner] > least, COVERED, 0)
        own = np.flatnonzero(first)
        _, place, counts = np.unique(entries["anchor"][own], return_inverse=True, return_counts=True)
        kind[own] = np.where(counts[place] > crowded, CROWD, np.where(counts[place] > 1, DIFFERENT, 0))
        rows = [(0, *row) for k in (COVERED, DIFFERENT, CROWD) for row in _rows_home(docs, k, owner[kind == k], entries["segment"][kind == k], buckets)]
        return pa.concat_tables([passed, pa.Table.from_batches([packed_batch(rows)])]) if rows else passed

    return run


def _gather(table: pa.Table) -> pa.Table:
    """What is known about each document's segments, one row per document."""
    docs, _, kinds, owner, segments = unpack(table, np.int64)
    ids, place = np.unique(docs, return_inverse=True)
    columns: list[pa.Array] = [pa.array(ids)]
    for kind in (COVERED, DIFFERENT, CROWD):
        own = np.flatnonzero(kinds[owner] == kind)
        own = own[np.argsort(place[owner[own]], kind="stable")]
        ends = np.cumsum(np.bincount(place[owner[own]], minlength=len(ids)))
        columns.append(pa.ListArray.from_arrays(pa.array(np.concatenate(([0], ends)), pa.int32()), pa.array(segments[own])))
    return pa.table(columns, names=["doc_id", "covered", "different", "crowd"])


def _joined(starts: np.ndarray, ends: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans of each owner, overlapping and touching ones joined."""
    if not len(starts):
        return starts, ends, owner
    order = np.lexsort((starts, owner))
    starts, ends, owner = starts[order], ends[order], owner[order]
    shift = (owner - owner[0]) * (int(ends.max()) + 2)
    reach = np.maximum.accumulate(ends + shift)
    first = np.concatenate(([True], (starts + shift)[1:] > reach[:-1]))
    at = np.flatnonzero(first)
    return starts[at], np.maximum.reduceat(ends, at), owner[at]


def _segment_row(bucket: int, docs: np.ndarray, starts: np.ndarray, sizes: np.ndarray, anchors: np.ndarray, data: bytes | None) -> tuple:
    return bucket, *[c.astype(np.int64).tobytes() for c in (docs, starts, sizes, anchors)], data


def _cut_segments(length: int, buckets: int):
    """Turn covered segments into spans, and send the bytes of those to compare to their bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = (batch.filter(pc.is_valid(batch.column("covered"))) for batch in batches)
        for docs, part in _sorted_slices(known):
            data, offsets = text_buffer(part.column("text"))
            text, starts, lasts, anchors, marks = _segments(data, offsets, length)
            salt = mix(np.arange(len(docs), dtype=np.uint64))
            keys = (marks & HASH_MASK) ^ salt[text]

            def marked(column: str) -> np.ndarray:
                lists = part.column(column)
                owner = np.repeat(np.arange(len(docs)), np.asarray(pc.list_value_length(lists).fill_null(0)))
                return np.isin(keys, np.asarray(lists.flatten()).view(np.uint64) ^ salt[owner])

            covered, different, crowd = (np.flatnonzero(marked(c)) for c in ("covered", "different", "crowd"))
            # Strings of crowded anchors go on singly, and each only once.
            widths = lasts[crowd] - starts[crowd] + 1
            single = np.repeat(starts[crowd] - np.cumsum(widths) + widths, widths) + np.arange(widths.sum())
            owner = np.repeat(text[crowd], widths)
            strings = np.empty(0, np.uint64)
            if len(single):
                strings = mix(np.bitwise_xor.reduce(mix(np.lib.stride_tricks.sliding_window_view(data, length)[single].astype(np.uint64) + (np.arange(length, dtype=np.uint64) << np.uint64(8))), axis=1))
            _, firsts, place = np.unique(strings, return_index=True, return_inverse=True)
            later = docs[owner] > docs[owner[firsts[place]]] if len(single) else np.zeros(0, bool)
            spans = _joined(np.concatenate((starts[covered], single[later])), np.concatenate((lasts[covered], single[later])) + length,
                            np.concatenate((text[covered], owner[later])))
            rows = [_segment_row(int(docs[0]) % buckets, docs[spans[2]], spans[0] - offsets[spans[2]], spans[1] - spans[0], spans[2], None)]
            begin = np.concatenate((starts[different], single[firsts]))
            size = np.concatenate((lasts[different] - starts[different], np.zeros(len(firsts), np.int64))) + length
            of = np.concatenate((text[different], owner[firsts]))
            shared = np.concatenate((anchors[different], strings[firsts]))
            target = shared % np.uint64(buckets)
            order = np.argsort(target, kind="stable")
            for bucket in np.unique(target):
                own = order[slice(*np.searchsorted(target, [bucket, bucket + np.uint64(1)], sorter=order))]
                inside = np.arange(size[own].sum()) + np.repeat(begin[own] - np.cumsum(size[own]) + size[own], size[own])
                rows.append(_segment_row(int(bucket), docs[of[own]], begin[own] - offsets[of[own]], size[own], shared[own] >> np.uint64(1), data[inside].tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _SEGMENTS_ARROW)], schema=_SEGMENTS_ARROW)
        release_memory()

    return run


def repeated_strings(docs: np.ndarray, sizes: np.ndarray, data: np.ndarray, length: int) -> np.ndarray:
    """The starts in ``data`` of strings of ``length`` bytes that a segment of an earlier document has too.

    ``data`` holds the segments one after the other; ``docs`` and ``sizes`` have one value for each.
    """
    segment = np.repeat(np.arange(len(sizes)), sizes)
    starts = np.flatnonzero(np.repeat(np.cumsum(sizes), sizes) - np.arange(len(data)) >= length)
    if not len(starts):
        return starts
    order = suffix_array(data, starts, length)
    classes = np.flatnonzero(common_prefixes(data, order, length) < length)
    own = docs[segment[order]]
    return order[own > np.repeat(np.minimum.reduceat(own, classes), np.diff(np.append(classes, len(order))))]


def _compare(length: int):
    """In one bucket: the spans of settled segments, and those that sorting the others' suffixes finds."""
    def run(table: pa.Table) -> pa.Table:
        settled = pc.is_null(table.column("data"))

        def columns(rows: pa.Table) -> list[np.ndarray]:
            return [np.frombuffer(b"".join(rows.column(c).to_pylist()), np.int64) for c in ("docs", "starts", "sizes", "anchors")]

        docs, starts, sizes, _ = columns(table.filter(settled))
        made = [(docs, starts, starts + sizes)]
        rest = table.filter(pc.invert(settled))
        docs, starts, sizes, anchors = columns(rest)
        data = np.frombuffer(b"".join(rest.column("data").to_pylist()), np.uint8)
        places = np.cumsum(sizes) - sizes
        order = np.argsort(anchors, kind="stable")
        first = np.concatenate(([True], np.diff(anchors[order]) != 0))[: len(order)]
        reached = (np.cumsum(sizes[order]) - sizes[order])[np.flatnonzero(first)][np.cumsum(first) - 1]
        # Only segments with the same anchor can agree, so some anchors at a time are sorted.
        for own in np.split(order, np.flatnonzero(np.diff(reached // SORTED_BYTES)) + 1) if len(order) else []:
            size = sizes[own]
            shift = np.cumsum(size) - size
            found = repeated_strings(docs[own], size, data[np.arange(size.sum()) + np.repeat(places[own] - shift, size)], length)
            segment = np.searchsorted(shift + size, found, "right")
            begin = found - shift[segment] + starts[own][segment]
            begin, end, segment = _joined(begin, begin + length, segment)
            made.append((docs[own][segment], begin, end))
        return pa.Table.from_arrays([pa.array(np.concatenate(c), pa.int64()) for c in zip(*made)], schema=_SPANS_ARROW)

    return run


def _join_spans(table: pa.Table) -> pa.Table:
    """One row per document with its spans, maximal and in order."""
    docs, starts, ends = (np.asarray(table.column(c), np.int64) for c in ("doc_id", "start", "end"))
    ids, owner = np.unique(docs, return_inverse=True)
    starts, ends, owner = _joined(starts, ends, owner)
    spans = pa.StructArray.from_arrays([pa.array(starts), pa.array(ends)], names=["start", "end"])
    first = pa.array(np.searchsorted(owner, np.arange(len(ids) + 1)), pa.int32())
    return pa.table({"doc_id": pa.array(ids), "repeats": pa.ListArray.from_arrays(first, spans)})


def find_repeats(documents: DataFrame, length: int = 50, crowded: int = CROWDED) -> DataFrame:
    """``documents`` with ``repeats``: the byte spans to remove from ``text``.

    A byte is removed if a string of ``length`` bytes that covers it, within its
    document, also starts in a document with a smaller doc_id. Spans (start,
    end) are maximal, in order and may part a character. Null, empty and shorter
    texts have none. ``doc_id`` tells documents apart: rows that share one, or
    have none, aren't compared with each other, and rows without one have no
    spans. An input column ``repeats`` is replaced. ``crowded`` only changes how
    the work is spread, see CROWDED.
    """
    buckets = bucket_count(documents)
    marks = (documents.select("doc_id", "text").where("doc_id IS NOT NULL AND text IS NOT NULL").mapInArrow(_deal(length, buckets), PACKED)
             .groupBy("bucket").applyInArrow(_settle(buckets, crowded), PACKED)
             .groupBy("home").applyInArrow(_gather, _MARKS))
    # Both joins are left joins over the same columns, so Spark can shuffle the texts once for both.
    spans = (documents.select("doc_id", "text").join(marks.hint("shuffle_hash"), "doc_id", "left").select("doc_id", "text", "covered", "different", "crowd")
             .mapInArrow(_cut_segments(length, buckets), _SEGMENTS)
             .groupBy("bucket").applyInArrow(_compare(length), _SPANS)
             .withColumn("home", F.pmod(F.xxhash64("doc_id"), F.lit(buckets)))
             .groupBy("home").applyInArrow(_join_spans, f"doc_id bigint, repeats {_REPEATS}"))
    # The spans are ready before they meet the texts, so a task that goes on to cut these needs one Python worker, not two.
    found = documents.drop("repeats").join(spans.hint("shuffle_hash"), "doc_id", "left")
    return found.withColumn("repeats", F.coalesce("repeats", F.array().cast(_REPEATS)))


def remove_repeats(documents: DataFrame, length: int = 50) -> DataFrame:
    """``documents`` without text that an earlier document has too; emptied documents are dropped."""
    size = F.octet_length("text")
    removed = F.aggregate("repeats", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    # Columns of any name stay apart from those that are made here.
    packed = documents.select("doc_id", "text", F.struct(*[c for c in documents.columns if c != "text"]).alias("others"))
    kept = find_repeats(packed, length).where((removed == 0) | (removed < size) | size.isNull())
    return cut_spans(kept, "repeats").select(*[F.col("text") if c == "text" else F.col(f"others.`{c}`") for c in documents.columns])
