"""Near duplicates by SimHash fingerprints, compared through distances to pivots.

Equal fingerprints are one node. Two fingerprints that differ in at most d bits
agree in one of d + 1 bands of bits, so only those with a band in common are
compared; a band value that too many share is told apart by further bands of
the remaining bits. In each group, a table holds every fingerprint's Hamming
distance to fixed reference fingerprints, the pivots. Distances obey the
triangle inequality: a pair whose distances to any pivot differ by more than d
can't be within d bits. Sorting by the first pivot limits the pairs that are
looked at, the largest difference over all pivots discards most of the others,
and the survivors are verified on the fingerprints themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetrail.llm.components import components
from casetrail.llm.lookup import look_up
from casetrail.llm.wordblocks import word_blocks
from casetrail.llm.wordhash import mix

BITS = 64
#: Reference fingerprints, spread over all bit patterns.
PIVOTS = mix(np.arange(1, 17, dtype=np.uint64))
#: Fingerprints with one band value in common that are compared in one group.
GROUP = 4096
#: Fingerprints, each once for every band, that one task compares.
BUCKET = 200_000
SEED = 42


def fingerprint(text: bytes, size: int = 3) -> int:
    """The SimHash of a text's runs of ``size`` words, repeats included.

    A bit is set if it is set in over half of the runs' 64-bit hashes. A shorter
    text is one run, and one without words has no bit set.
    """
    ones, total = np.zeros(BITS, np.int64), 0
    for words, last in word_blocks(text.lower(), size - 1):
        runs = zip(*[words[k:] for k in range(size)])
        if last and not total and 0 < len(words) < size:
            runs = [words]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in runs], "<u8")
        total += len(hashes)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0]) if total else 0


def fingerprints(documents: DataFrame, size: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (64 bits in a signed bigint) of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [fingerprint((text.as_py() or "").encode(), size) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(np.array(made, np.uint64).view(np.int64))],
                                             names=["doc_id", "fingerprint"])

    return documents.where("doc_id IS NOT NULL").select("doc_id", "text").mapInArrow(run, "doc_id bigint, fingerprint bigint")


def bands(mask: int, parts: int) -> list[int]:
    """``mask`` with each of ``parts`` equal shares of the bits that it lacks."""
    free = [b for b in range(BITS) if not mask >> b & 1]
    return [mask | sum(1 << b for b in free[len(free) * k // parts : len(free) * (k + 1) // parts]) for k in range(parts)]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> BITS - 1 else mask


def _groups(nodes: DataFrame, most: int, group: int) -> DataFrame:
    """Each node with the bands that it shares with others, so that no group is larger than ``group``."""
    session, ready = nodes.sparkSession, None
    masks, dealt = [0], nodes.withColumn("mask", F.lit(0).cast("bigint"))
    while True:
        finer = [(_signed(m), _signed(b)) for m in masks for b in bands(m, most + 1)]
        # One row for each band: a few at first, and only as many more as crowded bands need.
        steps = F.broadcast(session.createDataFrame(finer, "mask bigint, finer bigint"))
        dealt = (dealt.join(steps, "mask").select("fingerprint", "node", F.col("finer").alias("mask"))
                 .withColumn("value", F.col("fingerprint").bitwiseAND(F.col("mask"))))
        held = dealt.groupBy("mask", "value").agg(F.count("*").alias("held")).where("held > 1")
        dealt = dealt.join(held, ["mask", "value"]).checkpoint()
        small = dealt.where(F.col("held") <= group).drop("held")
        ready = small if ready is None else ready.unionByName(small)
        dealt = dealt.where(F.col("held") > group).select("fingerprint", "node", "mask")
        masks = [r.mask % (1 << BITS) for r in dealt.select("mask").distinct().collect()]
        if not masks:
            return ready


def near_pairs(groups: np.ndarray, prints: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of places in one group within ``most`` bits: enough to connect all that such pairs connect."""
    distances = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    order = np.lexsort((distances[:, 0], groups))
    groups, prints, distances = groups[order], prints[order], distances[order]
    classes = np.arange(len(order))
    begin, end = np.searchsorted(groups, groups), np.searchsorted(groups, groups, "right")
    left, step, found = np.arange(len(order) - 1), 1, []
    while len(left):
        # Places further on are in the same group and as near to the first pivot, or none after them is.
        left = left[(groups[left + step] == groups[left]) & (distances[left + step, 0] - distances[left, 0] <= most)]
        one = left[classes[left] != classes[left + step]]
        one = one[np.abs(distances[one + step] - distances[one]).max(1, initial=0) <= most]
        one = one[np.bitwise_count(prints[one] ^ prints[one + step]) <= most]
        for a in one.tolist():
            mine, other = classes[a], classes[a + step]
            if mine != other:
                found.append((a, a + step))
                own = classes[begin[a] : end[a]]
                own[own == other] = mine
        step += 1
        left = left[left + step < len(order)]
    pairs = np.array(found, np.int64).reshape(-1, 2)
    return order[pairs[:, 0]], order[pairs[:, 1]]


def _compare(most: int):
    def run(table: pa.Table) -> pa.Table:
        masks, values, nodes, prints = (np.asarray(table.column(c), np.int64) for c in ("mask", "value", "node", "fingerprint"))
        order = np.lexsort((values, masks))
        opens = np.concatenate(([True], (np.diff(masks[order]) != 0) | (np.diff(values[order]) != 0)))
        a, b = near_pairs(np.cumsum(opens), prints[order].view(np.uint64), most)
        return pa.table({"a": nodes[order][a], "b": nodes[order][b]})

    return run


def fingerprint_classes(documents: DataFrame, size: int = 3, most: int = 3, group: int = GROUP) -> DataFrame:
    """For each document its fingerprint and its class of near duplicates.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored. Two
    documents are linked if their fingerprints differ in at most ``most`` bits.
    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest doc_id reachable by links. Null and empty
    texts have the fingerprint zero and are linked like any other. Rows with a
    null doc_id are left out; rows that share a doc_id give one row each.
    ``group`` only changes how the work is spread, see GROUP.
    """
    marked = fingerprints(documents, size).checkpoint()
    nodes = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node"), F.count("*").alias("copies")).checkpoint()
    compared = _groups(nodes.drop("copies"), most, group)
    buckets = max(1, -(-nodes.count() * (most + 1) // BUCKET))
    links = (compared.withColumn("bucket", F.pmod(F.xxhash64("mask", "value"), F.lit(buckets)))
             .groupBy("bucket").applyInArrow(_compare(most), "a bigint, b bigint"))
    classes = components(links).withColumnRenamed("component", "component_id")
    known = nodes.join(classes, "node", "left").select("fingerprint", "copies", F.coalesce("component_id", "node").alias("component_id"))
    return look_up(marked, known, ["fingerprint"], "copies").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
