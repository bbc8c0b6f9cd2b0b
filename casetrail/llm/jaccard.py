"""Exact Jaccard similarity join of documents on word n-grams.

A document that has a partner at similarity t shares at least the share t of its
n-grams with other texts. So the n-gram hashes are first dealt to buckets, which
find the shared ones; only documents with enough of them go on. These are put
into groups by their first shared n-grams in a global order, a rule that parts no
pair of partners. In each group, tiles of similar set size are compared: hashed
bitmaps bound the overlap from above, and what they let pass is settled by
intersecting the sorted n-gram arrays.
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
from casetrail.llm.components import components
from casetrail.llm.lookup import look_up
from casetrail.llm.wordhash import SPACE_SEPARATORS, mix, shingles, split_words, text_buffer

#: Documents of one tile that are compared with each other in a task.
TILE = 4096
#: 64-bit words of a bitmap signature.
SIGNATURE_WORDS = 16
#: Stands for the several documents of a slice that have an n-gram in common.
NOBODY = np.iinfo(np.int64).min
#: Text bytes that are prepared at once; copies among them are sent once.
SLICE_BYTES = 3 << 20

_SETS = "doc_id bigint, print bigint, n bigint, grams array<bigint>"
_SETS_ARROW = pa.schema([("doc_id", pa.int64()), ("print", pa.int64()), ("n", pa.int64()), ("grams", pa.list_(pa.int64()))])


def _deal(size: int, buckets: int):
    """Send each n-gram of each distinct set to its bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", SLICE_BYTES):
                docs = np.asarray(part.column("doc_id"), np.int64)
                order = np.argsort(docs, kind="stable")
                docs, part = docs[order], part.take(pa.array(order))
                grams, first = shingles(split_words(*text_buffer(part.column("text")), SPACE_SEPARATORS), size)
                sets = [np.unique(grams[a:b]) for a, b in zip(first, first[1:])]
                sizes = np.array([len(s) for s in sets], np.int64)
                prints = np.array([np.bitwise_xor.reduce(mix(s)) if len(s) else 0 for s in sets], np.uint64)
                # Sizes and prints stand for the whole hashes; only what is sent is cut.
                sets = [np.unique(s & HASH_MASK) for s in sets]
                _, leaders = np.unique(prints, return_index=True)
                held = np.zeros(len(docs), np.int64)
                held[leaders] = [len(sets[i]) for i in leaders]
                owner = np.repeat(np.arange(len(docs)), held)
                grams = np.concatenate([sets[i] for i in np.flatnonzero(held)] or [np.empty(0, np.uint64)])
                # An n-gram of several sets here is known to be shared: one entry tells the others.
                values, places, counts = np.unique(grams, return_inverse=True, return_counts=True)
                shared = counts[places] > 1
                told = values[counts > 1]
                crowd = len(docs)
                rows = [(int(docs[0]) % buckets, *packed) for packed in
                        pack(home_of(docs, buckets), (docs, prints, sizes), owner[shared], grams[shared], every=True)]
                marks = np.append(prints, np.bitwise_xor.reduce(told, initial=np.uint64(0)))
                owner = np.concatenate((owner[~shared], np.full(len(told), crowd)))
                grams = np.concatenate((grams[~shared], told))
                rows += [(bucket, -1, *packed) for bucket, *packed in
                         pack((grams % np.uint64(buckets)).astype(np.int64), (np.append(docs, NOBODY), marks, np.zeros(len(marks), np.int64)), owner, grams)]
                yield packed_batch(rows)
        release_memory()

    return run


def _find_shared(buckets: int):
    """In one bucket: the n-grams that stand in sets with different prints, sent home to their documents."""
    def run(table: pa.Table) -> pa.Table:
        dealt = pc.less(table.column("home"), 0)
        passed = table.filter(pc.invert(dealt))
        docs, prints, _, owner, grams = unpack(table.filter(dealt), np.uint64)
        if not len(grams):
            return passed
        order = np.argsort(grams)
        starts = np.flatnonzero(np.concatenate(([True], np.diff(grams[order]) != 0)))
        marks = prints[owner[order]]
        apart = np.minimum.reduceat(marks, starts) != np.maximum.reduceat(marks, starts)
        shared = np.zeros(len(grams), bool)
        shared[order] = np.repeat(apart, np.diff(np.append(starts, len(grams))))
        shared &= docs[owner] != NOBODY
        owner, grams = owner[shared], grams[shared]
        rows = [(0, *packed) for packed in pack(home_of(docs, buckets)[owner], (docs, np.zeros_like(prints), np.full(len(docs), -1)), owner, grams)]
        return pa.concat_tables([passed, pa.Table.from_batches([packed_batch(rows)])]) if rows else passed

    return run


def _gather_sets(percent: int):
    """Each document with its print and size, and its shared n-grams if they are enough for a partner."""
    def run(table: pa.Table) -> pa.Table:
        docs, prints, sizes, owner, grams = unpack(table, np.uint64)
        ids, place = np.unique(docs, return_inverse=True)
        own = sizes >= 0
        n, mark = np.zeros(len(ids), np.int64), np.zeros(len(ids), np.uint64)
        n[place[own]], mark[place[own]] = sizes[own], prints[own]
        of_doc = place[owner]
        order = np.lexsort((grams, of_doc))
        of_doc, grams = of_doc[order], grams[order]
        counts = np.bincount(of_doc, minlength=len(ids))
        enough = (100 * counts >= percent * n) & (n > 0)
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(np.where(enough, counts, 0)))), pa.int32()),
                                         pa.array(grams[enough[of_doc]].view(np.int64)))
        kept = pc.if_else(pa.array(enough), lists, pa.scalar(None, lists.type))
        return pa.Table.from_arrays([pa.array(ids), pa.array(mark.view(np.int64)), pa.array(n), kept], schema=_SETS_ARROW)

    return run


def _link(docs: np.ndarray, sizes: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all documents that similarities of ``percent`` connect."""
    bits = np.zeros((len(docs), SIGNATURE_WORDS * 64), bool)
    for row, grams in enumerate(sets):
        bits[row] = np.bincount((grams.view(np.uint64) >> np.uint64(20)) % np.uint64(bits.shape[1]), minlength=bits.shape[1]) & 1
    signatures = np.packbits(bits, axis=1).view(np.uint64)
    held = np.array([len(s) for s in sets])
    left, links = np.arange(len(docs)), []
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            one = reached.pop()
            # Bits that differ stem from n-grams that only one of the two has.
            differ = np.bitwise_count(signatures[left] ^ signatures[one]).sum(1, dtype=np.int64)
            overlap = np.minimum((held[left] + held[one] - differ) // 2, np.minimum(held[left], held[one]))
            near = left[(100 + percent) * overlap >= percent * (sizes[left] + sizes[one])]
            if not len(near):
                continue
            grams = np.concatenate([sets[i] for i in near])
            at = np.minimum(np.searchsorted(sets[one], grams), len(sets[one]) - 1)
            common = np.add.reduceat((sets[one][at] == grams).astype(np.int64), np.concatenate(([0], np.cumsum(held[near])[:-1])))
            linked = near[(100 + percent) * common >= percent * (sizes[near] + sizes[one])]
            links += [(int(docs[one]), int(docs[i])) for i in linked]
            reached += linked.tolist()
            left = np.setdiff1d(left, linked, assume_unique=True)
    return links


def _tiles(nodes: DataFrame, tile: int, percent: int) -> DataFrame:
    """Give each document of a group the tiles in which it is compared.

    A group of up to ``tile`` documents is one tile. A larger one is cut into
    bands of set size, so wide that partners are in the same or the next band,
    and each band into cells; every two cells that can hold partners meet.
    """
    band = F.floor(F.log("n") / F.log(F.lit(100 / percent)) - 1e-9)
    totals = nodes.groupBy("group").agg(F.count("*").alias("total"))
    nodes = nodes.join(totals, "group").where("total > 1").withColumn("band", F.when(F.col("total") > tile, band).otherwise(0))
    cells = nodes.groupBy("group", "band").agg(F.ceil(F.count("*") * 2 / tile).alias("cells"))
    after = cells.select("group", (F.col("band") - 1).alias("band"), F.col("cells").alias("cells_after"))
    before = cells.select("group", (F.col("band") + 1).alias("band"), F.col("cells").alias("cells_before"))
    placed = nodes.join(cells, ["group", "band"]).join(after, ["group", "band"], "left").join(before, ["group", "band"], "left")
    placed = placed.withColumn("cell", F.when(F.col("total") > tile, F.pmod(F.xxhash64("node"), "cells")).otherwise(0))
    meets = F.expr("""
        case when total <= {tile} then array(struct(band as b, 0L as low, 0L as high, false as next))
        else concat(
            transform(sequence(0L, cells - 1), c -> struct(band as b, least(c, cell) as low, greatest(c, cell) as high, false as next)),
            case when cells_after is null then array() else transform(sequence(0L, cells_after - 1), c -> struct(band as b, cell as low, c as high, true as next)) end,
            case when cells_before is null then array() else transform(sequence(0L, cells_before - 1), c -> struct(band - 1 as b, c as low, cell as high, true as next)) end)
        end""".format(tile=tile))
    return placed.withColumn("meet", F.explode(meets)).select("group", "meet", "node", "n", "grams")


def _compare(percent: int):
    def run(table: pa.Table) -> pa.Table:
        sizes = np.asarray(table.column("n"), np.int64)
        table = table.take(pa.array(np.argsort(sizes, kind="stable")))
        column = table.column("grams").combine_chunks()
        flat, offsets = np.asarray(column.flatten()).view(np.uint64), np.concatenate(([0], np.cumsum(np.asarray(pc.list_value_length(column)))))
        sets = [flat[a:b] for a, b in zip(offsets, offsets[1:])]
        links = _link(np.asarray(table.column("node"), np.int64), np.sort(sizes), sets, percent)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return run


def similarity_classes(documents: DataFrame, size: int = 5, percent: int = 80, tile: int = TILE) -> DataFrame:
    """For each document its number of n-grams and its class of similar documents.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored. The
    n-grams are the distinct runs of ``size`` words (between white space, A-Z in
    lower case); a shorter text counts as one n-gram. Two documents are linked if
    ``percent`` of the n-grams that either has are in both. Returns ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest doc_id reachable by links.
    Null and empty texts have no n-grams and no links. Rows with a null doc_id
    are left out; rows that share a doc_id give one row.
    """
    documents = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).where("doc_id IS NOT NULL")
    buckets = bucket_count(documents)
    sets = (documents.mapInArrow(_deal(size, buckets), PACKED)
            .groupBy("bucket").applyInArrow(_find_shared(buckets), PACKED)
            .groupBy("home").applyInArrow(_gather_sets(percent), _SETS).checkpoint())
    texts = sets.where("n > 0").groupBy("print", "n").agg(F.min("doc_id").alias("node"), F.count("*").alias("copies")).checkpoint()
    # Copies in different slices have the same n-grams: one of them stands for all.
    nodes = (look_up(sets.where("grams IS NOT NULL"), texts, ["print", "n"], "copies").dropDuplicates(["node"])
             .select("node", "n", "grams").checkpoint())
    ahead = F.expr(f"n - cast(ceil(n * {percent} / 100.0) as bigint) + 1 - (n - size(grams))")
    keys = nodes.where(ahead > 0).select("node", F.explode(F.slice("grams", F.lit(1), ahead.cast("int"))).alias("gram"))
    firsts = keys.groupBy("gram").agg(F.min("node").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n")
    groups = components(keys.join(firsts, "gram").select(F.col("node").alias("a"), "b"))
    grouped = nodes.join(groups, "node", "left").withColumn("group", F.coalesce("component", "node")).drop("component")
    links = _tiles(grouped, tile, percent).groupBy("group", "meet").applyInArrow(_compare(percent), "a bigint, b bigint")
    classes = components(links)
    known = texts.join(classes, "node", "left").select("print", "n", "copies", F.coalesce("component", "node").alias("component_id"))
    return look_up(sets, known, ["print", "n"], "copies").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_per_class(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` without those that are linked, directly or not, to one with a smaller doc_id."""
    classes = similarity_classes(documents, size, percent)
    return documents.join(classes.where("component_id < doc_id").select("doc_id"), "doc_id", "left_anti").select(*documents.columns)
