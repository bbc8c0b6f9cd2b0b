"""Byte-bounded shards by extendible hashing.

A directory maps prefixes of a 64-bit hash to shards. It starts with one
bucket; only a bucket over the byte limit is split, on its next hash bit, until
every shard fits. Sizes are summed once per short hash cell, so the splitting
itself never touches the rows again.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASH_BITS = 60
#: Bits of a cell beyond those that an even spread needs.
SPARE_BITS = 6


def _prefix(bits: int) -> Column:
    """The first ``bits`` of the hash."""
    return F.shiftrightunsigned("_hash", HASH_BITS - bits)


def _leaves(cells: DataFrame, known: int, bits: int, limit: int) -> DataFrame:
    """For cells of ``bits`` hash bits, the shortest prefix longer than ``known`` that fits ``limit``; null where none does."""
    levels = cells.withColumn("_depth", F.explode(F.sequence(F.lit(known), F.lit(bits))))
    levels = levels.withColumn("_bucket", F.expr(f"shiftrightunsigned(_cell, {bits} - _depth)"))
    buckets = levels.groupBy("_depth", "_bucket").agg(F.sum("_cell_bytes").alias("shard_bytes"))
    fitting = buckets.where(F.col("shard_bytes") <= limit)
    found = levels.join(fitting, ["_depth", "_bucket"]).groupBy("_cell").agg(
        F.min(F.struct("_depth", "_bucket", "shard_bytes")).alias("_leaf"))
    return cells.join(found, "_cell", "left").select("_cell", "_leaf", "_cell_bytes")


def shard(frame: DataFrame, keys: list[str], n_bytes: Column, limit: int) -> DataFrame:
    """``frame`` with ``shard``, ``depth``, ``row_bytes`` and ``shard_bytes``.

    ``shard`` is the hash prefix in binary digits ('' while one shard holds
    all), ``depth`` its length. No shard exceeds ``limit`` bytes, except where
    hash bits cannot part the rows: a single row over the limit, or rows equal
    in all ``keys``; ``keys`` should tell rows apart. A null size counts as 0,
    null keys hash like any value, and an empty table gives an empty result.
    Input columns with the names of the new ones are replaced.
    """
    rows = frame.withColumns({
        "row_bytes": F.coalesce(n_bytes.cast("long"), F.lit(0)),
        "_hash": F.shiftrightunsigned(F.xxhash64(*keys), 64 - HASH_BITS)})
    total = rows.agg(F.sum("row_bytes")).head()[0] or 0
    known, bits = 0, min(HASH_BITS, max(0, math.ceil(math.log2(max(1, total / limit)))) + SPARE_BITS)
    left, parts = rows.select("_hash", "row_bytes"), []
    while True:
        cells = left.groupBy(_prefix(bits).alias("_cell")).agg(F.sum("row_bytes").alias("_cell_bytes"))
        leaves = _leaves(cells, known, bits, limit)
        last = bits == HASH_BITS
        if last:
            whole = F.struct(F.lit(bits).alias("_depth"), F.col("_cell").alias("_bucket"), F.col("_cell_bytes").alias("shard_bytes"))
            leaves = leaves.withColumn("_leaf", F.coalesce("_leaf", whole))
        parts.append((bits, leaves.where("_leaf IS NOT NULL").select("_cell", "_leaf")))
        over = leaves.where("_leaf IS NULL").select("_cell")
        if last or over.isEmpty():
            break
        left = left.withColumn("_cell", _prefix(bits)).join(over, "_cell", "left_semi").select("_hash", "row_bytes")
        known, bits = bits + 1, min(HASH_BITS, bits + 2 * SPARE_BITS)
    leaf = None
    for n, (bits, directory) in enumerate(parts):
        rows = rows.withColumn("_cell", _prefix(bits)).join(directory.withColumnRenamed("_leaf", f"_leaf{n}"), "_cell", "left").drop("_cell")
        leaf = F.col(f"_leaf{n}") if leaf is None else F.coalesce(leaf, F.col(f"_leaf{n}"))
    digits = F.when(leaf["_depth"] == 0, "").otherwise(F.lpad(F.bin(leaf["_bucket"]), leaf["_depth"], F.lit("0")))
    new = {"shard": digits, "depth": leaf["_depth"], "shard_bytes": leaf["shard_bytes"], "row_bytes": F.col("row_bytes")}
    return rows.select(*[c for c in frame.columns if c not in new], *[c.alias(n) for n, c in new.items()])
