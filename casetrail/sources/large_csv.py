"""Reading one large CSV file with line breaks inside its values in parallel.

A reader that starts in the middle of the file can't know whether it stands inside
a quoted value. So the readers first count lines and quotation marks in their byte
ranges; summed up in file order, the counts tell where every range stands: inside a
value or not, at which line, and at which record. Then all ranges are read again, each
parsing its own records. Only a record that reaches over the end of a range is put
together from its pieces.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casetrail.sources.fs import hadoop_path

#: Bytes of a file that one task reads alone at most, even where an input split may be larger.
ONE_TASK_BYTES = 16 << 20
_COUNTS = "at bigint, lines bigint, marks bigint, outside bigint"
_PIECES = "record_no bigint, first_line bigint, at bigint, whole boolean, text binary"
_PIECES_ARROW = pa.schema([("record_no", pa.int64()), ("first_line", pa.int64()), ("at", pa.int64()), ("whole", pa.bool_()), ("text", pa.binary())])


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """The file's lines, in order within each byte range ``at``; only LF ends a line."""
    return spark.read.option("lineSep", "\n").text(path).select(F.col("_metadata.file_block_start").alias("at"), F.col("value").cast("binary").alias("value"))


def _by_range(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        places = np.asarray(batch.column("at"))
        starts = [0, *(np.flatnonzero(np.diff(places)) + 1).tolist(), len(places)]
        yield from ((int(places[a]), batch.slice(a, b - a)) for a, b in zip(starts, starts[1:]) if b > a)


def _marks(lines: pa.Array) -> np.ndarray:
    """Quotation marks up to the end of each line."""
    return np.cumsum(np.asarray(pc.count_substring(lines, b'"'), np.int64))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: dict[int, list[int]] = {}
    for at, lines in _by_range(batches):
        own = found.setdefault(at, [0, 0, 0])
        before = own[1] + np.concatenate(([0], _marks(lines.column("value"))))
        own[0], own[1], own[2] = own[0] + len(lines), int(before[-1]), own[2] + int((before[:-1] % 2 == 0).sum())
    yield pa.RecordBatch.from_pydict({"at": list(found), **{c: [v[k] for v in found.values()] for k, c in enumerate(("lines", "marks", "outside"))}},
                                     schema=pa.schema([(c, pa.int64()) for c in ("at", "lines", "marks", "outside")]))


def _cut(starts: dict[int, tuple[int, int, int]]):
    """Records, or pieces of one, with their number and first line.

    ``starts`` has for each range: the quotation marks, lines and records before it.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, marks, line, record, held, first, begun = -1, 0, 0, 0, [], 0, True

        def piece(ended: bool) -> tuple:
            return record, first, at, begun and ended, b"\n".join(held)

        for place, part in _by_range(batches):
            made = []
            if place != at:
                if held:
                    made.append(piece(marks % 2 == 0))
                at, (marks, line, record) = place, starts[place]
                held, first, begun = [], 0, marks % 2 == 0
            for value, after in zip(part.column("value").to_pylist(), (marks + _marks(part.column("value"))).tolist()):
                line += 1
                if marks % 2 == 0:
                    if held:
                        made.append(piece(True))
                    held, first, begun, record = [], line, True, record + 1
                held.append(value)
                marks = after
            if made:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*made), _PIECES_ARROW)], schema=_PIECES_ARROW)
        if held:
            yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(piece(marks % 2 == 0), _PIECES_ARROW)], schema=_PIECES_ARROW)

    return run


def _odd_marks(sep: str):
    """Whether a byte range has quotation marks that don't enclose a whole value, if it starts outside or inside of one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, list[int]] = {}
        for at, part in _by_range(batches):
            own = found.setdefault(at, [0, 0, 0])
            # A line break around each line, so that every mark has neighbours.
            data = np.frombuffer(b"\n" + b"\n".join(part.column("value").to_pylist()) + b"\n", np.uint8)
            marks = np.flatnonzero(data == ord('"'))
            opens = np.isin(data[marks - 1], [ord(sep), ord("\n"), ord('"')])
            closes = np.isin(data[marks + 1], [ord(sep), ord("\n"), ord('"')])
            first = (np.arange(len(marks)) + own[0]) % 2 == 0
            own[1] += int((~np.where(first, opens, closes)).sum())
            own[2] += int((~np.where(first, closes, opens)).sum())
            own[0] += len(marks)
        yield pa.RecordBatch.from_pydict({"at": list(found), **{c: [v[k] for v in found.values()] for k, c in enumerate(("marks", "outside", "inside"))}},
                                         schema=pa.schema([(c, pa.int64()) for c in ("at", "marks", "outside", "inside")]))

    return run


def split_file(spark: SparkSession, path: str, sep: str, encoding: str) -> DataFrame | None:
    """``record_no``, from 1 for the header, and the bytes of each record of a large file.

    None for a folder, a file of up to one input split or ``ONE_TASK_BYTES``, and one whose records can't be told
    apart by LF and quotation marks alone: with other line ends, another kind of
    encoding, or quotation marks inside plain values.
    """
    file, fs = hadoop_path(spark, path)
    limit = min(ONE_TASK_BYTES, spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes())
    if not fs.exists(file) or not fs.getFileStatus(file).isFile() or fs.getFileStatus(file).getLen() <= limit:
        return None
    if len(sep) != 1 or encoding.upper() not in ("UTF-8", "ISO-8859-1", "US-ASCII") or b"\r" in bytes(_lines(spark, path).where("at = 0").head().value):
        return None
    marks = 0
    for r in sorted(_lines(spark, path).mapInArrow(_odd_marks(sep), "at bigint, marks bigint, outside bigint, inside bigint").collect(), key=lambda r: r["at"]):
        if r["inside" if marks % 2 else "outside"]:
            return None
        marks += r["marks"]
    return None if marks % 2 else _file_records(spark, path).select("record_no", "text")


def split_record(record: str, sep: str = ",") -> list[str | None]:
    """The values of one record; doubled quotation marks stand for one, and an empty value is None."""
    field = re.compile(rf'(?:"([^"]*(?:""[^"]*)*)"|(?!")([^{re.escape(sep)}]*))(?:{re.escape(sep)}|\Z)')
    values, at = [], 0
    while True:
        found = field.match(record, at)
        if found is None:
            raise ValueError(f"malformed record: {record[:200]!r}")
        quoted, plain = found.groups()
        values.append((plain if quoted is None else quoted.replace('""', '"')) or None)
        if found.end() == len(record) and not found[0].endswith(sep):
            return values
        if found.end() == len(record):
            return [*values, None]
        at = found.end()


def _file_records(spark: SparkSession, path: str) -> DataFrame:
    """Number, first line and bytes of each record, the header included."""
    lines = _lines(spark, path)
    starts, marks, line, record = {}, 0, 0, 0
    # One row for each byte range of the file.
    for r in sorted(lines.mapInArrow(_count, _COUNTS).collect(), key=lambda r: r["at"]):
        starts[r["at"]] = marks, line, record
        record += r["outside"] if marks % 2 == 0 else r["lines"] - r["outside"]
        marks, line = marks + r["marks"], line + r["lines"]
    if marks % 2:
        raise ValueError(f"{path} ends inside a quoted value")
    pieces = lines.mapInArrow(_cut(starts), _PIECES)
    joined = pieces.where("NOT whole").groupBy("record_no").agg(
        F.max("first_line").alias("first_line"), F.array_sort(F.collect_list(F.struct("at", "text"))).alias("parts"))
    joined = joined.select("record_no", "first_line", F.expr("aggregate(slice(parts, 2, size(parts)), parts[0].text, (a, p) -> concat(a, X'0A', p.text))").alias("text"))
    return pieces.where("whole").select("record_no", "first_line", "text").unionByName(joined)


def read_large_csv(spark: SparkSession, path: str, sep: str = ",", encoding: str = "UTF-8") -> DataFrame:
    """The records of one CSV file as text, read by several tasks.

    Adds ``record_no``, from 1 without the header, and ``first_line``, the line of the
    file on which a record starts. ``encoding`` must write quotation marks, separators
    and LF as single ASCII bytes, as UTF-8 and Latin-1 do. A record with more or fewer
    values than the header raises.
    """
    records = _file_records(spark, path)
    header = split_record(_header(spark, path).decode(encoding), sep)
    schema = T.StructType([T.StructField("record_no", T.LongType()), T.StructField("first_line", T.LongType()), *[T.StructField(c, T.StringType()) for c in header]])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [split_record(text.decode(encoding), sep) for text in batch.column("text").to_pylist()]
            columns = zip(*rows, strict=True) if rows else [[]] * len(header)
            arrays = [pa.array(c, pa.string()) for c in columns]
            if len(arrays) != len(header):
                raise ValueError(f"records with {len(arrays)} values under a header with {len(header)}")
            yield pa.RecordBatch.from_arrays([pc.subtract(batch.column("record_no"), 1), batch.column("first_line"), *arrays], names=schema.names)

    return records.where("record_no > 1").mapInArrow(parse, schema)


def _header(spark: SparkSession, path: str) -> bytes:
    """The first record, which may span lines."""
    held: list[bytes] = []
    for row in _lines(spark, path).where("at = 0").toLocalIterator():
        held.append(bytes(row.value))
        if b"".join(held).count(b'"') % 2 == 0:
            break
    return b"\n".join(held)
