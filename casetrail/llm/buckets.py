"""Dealing hashes to buckets in packed rows.

One row holds what a slice of documents sends to one bucket: the documents, how
many hashes each holds, and the hashes, all as plain bytes. That keeps the
number of rows small and costs Spark little more than the hashes themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetrail.llm.wordhash import mix

#: Text bytes whose hashes meet in one bucket.
BUCKET_BYTES = 12 << 20

#: Plain hashes are sent with this many bytes; equality is only asked for among few of them.
HASH_BYTES = 6
HASH_MASK = np.uint64((1 << 8 * HASH_BYTES) - 1)

COLUMNS = {"doc_id": np.int64, "print": np.uint64, "n": np.int64, "held": np.int32}
PACKED = "bucket int, home int, doc_id binary, print binary, n binary, held binary, hashes binary"
_ARROW = pa.schema([("bucket", pa.int32()), ("home", pa.int32()), *[(c, pa.binary()) for c in (*COLUMNS, "hashes")]])


def bucket_count(documents: DataFrame) -> int:
    """Buckets that keep each one's share of the text near BUCKET_BYTES."""
    total = documents.agg(F.sum(F.octet_length("text"))).head()[0] or 0
    return max(int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // BUCKET_BYTES)


def home_of(docs: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket that gathers what is found about a document."""
    return (mix(docs.view(np.uint64)) % np.uint64(buckets)).astype(np.int64)


def _squeezed(hashes: np.ndarray) -> bytes:
    """The lower HASH_BYTES of plain hashes; records as they are."""
    if hashes.dtype.names:
        return hashes.tobytes()
    return hashes.view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES].tobytes()


def _spread(data: bytes, kind: np.dtype) -> np.ndarray:
    if np.dtype(kind).names:
        return np.frombuffer(data, kind)
    short = np.frombuffer(data, np.uint8).reshape(-1, HASH_BYTES)
    spread = np.zeros((len(short), 8), np.uint8)
    spread[:, :HASH_BYTES] = short
    return spread.view(np.uint64)[:, 0].view(kind)


def pack(target: np.ndarray, columns: tuple[np.ndarray, ...], owner: np.ndarray, hashes: np.ndarray, every: bool = False) -> Iterator[tuple]:
    """Cut (owner, hash) pairs by target; yields each target and its packed columns.

    ``columns`` has the documents' ids, prints and sizes. ``target`` has one
    value per hash or, with ``every``, per document, and documents without
    hashes are sent too.
    """
    of_hash = target[owner] if every else target
    order = np.argsort(of_hash, kind="stable")
    for t in np.unique(target).tolist():
        own = order[slice(*np.searchsorted(of_hash, [t, t + 1], sorter=order))]
        members = np.flatnonzero(target == t) if every else np.unique(owner[own])
        place = np.searchsorted(members, owner[own])
        by_member = np.argsort(place, kind="stable")
        held = np.bincount(place, minlength=len(members)).astype(np.int32)
        yield t, *[c[members].tobytes() for c in columns], held.tobytes(), _squeezed(hashes[own[by_member]])


def unpack(table: pa.Table, kind: np.dtype) -> tuple[np.ndarray, ...]:
    """Ids, prints and sizes of the documents, and the owner of each hash and the hash."""
    docs, prints, sizes, held = (np.frombuffer(b"".join(table.column(c).to_pylist()), t) for c, t in COLUMNS.items())
    return docs, prints, sizes, np.repeat(np.arange(len(docs)), held), _spread(b"".join(table.column("hashes").to_pylist()), kind)


def packed_batch(rows: list[tuple]) -> pa.RecordBatch:
    """Rows of (bucket, home, packed columns) as an Arrow batch."""
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _ARROW)], schema=_ARROW)
