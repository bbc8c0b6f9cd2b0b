"""Adding columns that are computed on Arrow batches inside Spark tasks."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: Text bytes handed to a batch function at once (a longer single text comes alone).
BATCH_BYTES = 4 << 20


def text_slices(batch: pa.RecordBatch, column: str, limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each slice holds at most ``limit`` bytes of ``column``, or one row."""
    lengths = pc.binary_length(batch.column(column)).fill_null(0)
    ends = np.cumsum(np.asarray(lengths, np.int64)) if len(batch) else np.zeros(0, np.int64)
    at = 0
    while at < len(batch):
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + limit, "right")))
        yield batch.slice(at, to - at)
        at = to


def with_batch_columns(
    frame: DataFrame, inputs: list[str], fields: T.StructType, compute: Callable[[pa.RecordBatch], list],
    finish: Callable[[], None] | None = None
) -> DataFrame:
    """``frame`` with the columns ``fields``, computed from the columns ``inputs``.

    The first input is a text column; ``compute`` gets slices of a few MB of it
    and returns one array or list per field. Input columns that have the name
    of a new column are replaced. ``finish`` is called at the end of each task.
    """
    kept = [f for f in frame.schema.fields if f.name not in fields.names]
    schema = T.StructType(kept + list(fields))
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, inputs[0]):
                made = compute(part)
                arrays = [part.column(f.name) for f in kept]
                arrays += [x if isinstance(x, pa.Array) else pa.array(x, arrow.field(n).type) for n, x in zip(fields.names, made)]
                yield pa.RecordBatch.from_arrays([a.cast(t) for a, t in zip(arrays, arrow.types)], names=arrow.names)
        if finish:
            finish()
        release_memory()

    names = [f.name for f in kept]
    return frame.select(*names, *[c for c in inputs if c not in names]).mapInArrow(run, schema)


def release_memory() -> None:
    """Give memory that a task no longer uses back to the system.

    Spark goes on using its Python workers, and what they keep adds up over the
    stages of a long job.
    """
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)
