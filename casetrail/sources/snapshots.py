"""History snapshots that readers see whole or not at all.

Layout under a store's root::

    snapshots/<id>-<token>/part-*.parquet             one folder per write, never reused
    snapshots/<id>-<token>/_part=<n>/part-*.parquet   the same, for a table kept in parts
    manifest/part-*.json                              one line per published snapshot

A publish writes the rows to a new folder and only then appends a line to the
manifest; readers take the newest snapshot the manifest lists. A write that
fails (or a run that stops) leaves an unlisted folder that no reader sees,
and the previous snapshot stays current. The path being read is never
overwritten. One writer per store is assumed.

A table kept in parts (ranges of ids, months) is published part by part: a
manifest line names the folder of each part, so a snapshot holds new folders for
what changed and those of earlier snapshots for everything else. It also has the
table's columns; a part written before a column was added reads as NULL there.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casetrail.sources.fs import exists

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("run_key", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("stats", T.MapType(T.StringType(), T.LongType())),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("parts", T.MapType(T.StringType(), T.StringType())),
        T.StructField("part_rows", T.MapType(T.StringType(), T.LongType())),
        T.StructField("columns", T.StringType()),
    ]
)


@dataclass(frozen=True)
class Snapshot:
    snapshot_id: int
    path: str
    rows: int
    run_key: str | None
    label: str | None
    stats: dict
    parts: dict[int, str] | None = None  #: the folder of each part
    part_rows: dict[int, int] | None = None
    columns: T.StructType | None = None


def _snapshot(r) -> Snapshot:
    if r.columns is None:
        return Snapshot(r.snapshot_id, r.path, r.rows, r.run_key, r.label, dict(r.stats or {}))
    parts, rows = ({int(k): v for k, v in (m or {}).items()} for m in (r.parts, r.part_rows))
    return Snapshot(r.snapshot_id, r.path, r.rows, r.run_key, r.label, dict(r.stats or {}), parts, rows,
                    T.StructType.fromJson(json.loads(r.columns)))


class SnapshotStore:
    """A folder of published snapshots of one table.

    The manifest is read once per store object and then kept up to date by
    its own commits (one writer per store); a reader in another process makes
    its own store and sees every snapshot published before it looked.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.manifest_path = f"{self.root}/manifest"
        self._known: list[Snapshot] | None = None

    def entries(self) -> DataFrame:
        """The manifest: one row per published snapshot."""
        if not exists(self.spark, self.manifest_path):
            return self.spark.createDataFrame([], MANIFEST_SCHEMA)
        return self.spark.read.schema(MANIFEST_SCHEMA).json(self.manifest_path)

    def snapshots(self) -> list[Snapshot]:
        """Published snapshots, oldest first (a small driver-side list)."""
        if self._known is None:
            rows = []
            if exists(self.spark, self.manifest_path):
                rows = self.spark.read.schema(MANIFEST_SCHEMA).json(self.manifest_path).collect()
            self._known = sorted(map(_snapshot, rows), key=lambda snap: snap.snapshot_id)
        return list(self._known)

    def refresh(self) -> None:
        """Forget the cached manifest, to see other writers' publishes."""
        self._known = None

    def latest(self) -> Snapshot | None:
        """The current snapshot, or None before the first publish."""
        known = self.snapshots()
        return known[-1] if known else None

    def find(self, run_key: str) -> Snapshot | None:
        """The newest snapshot published by a run with this key."""
        hits = [s for s in self.snapshots() if s.run_key == run_key]
        return hits[-1] if hits else None

    def read_all(self) -> DataFrame:
        """Every published snapshot's rows, with its ``snapshot_id`` (one scan
        per snapshot, unioned into one plan)."""
        parts = [self.read(s).withColumn("snapshot_id", F.lit(s.snapshot_id).cast("bigint"))
                 for s in self.snapshots()]
        if not parts:
            raise LookupError(f"no snapshot has been published under {self.root}")
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part, allowMissingColumns=True)
        return out

    def read(self, snapshot: Snapshot | None = None) -> DataFrame:
        """The rows of ``snapshot`` (default: the current one)."""
        snap = snapshot or self.latest()
        if snap is None:
            raise LookupError(f"no snapshot has been published under {self.root}")
        return self.spark.read.parquet(snap.path) if snap.parts is None else self.read_parts(snap)

    def read_parts(self, snapshot: Snapshot, parts: Iterable[int] | None = None) -> DataFrame:
        """The rows of some parts of ``snapshot`` (default: all), those that it has."""
        wanted = snapshot.parts if parts is None else snapshot.parts.keys() & set(parts)
        folders = [snapshot.parts[p] for p in sorted(wanted)]
        if not folders:
            return self.spark.createDataFrame([], snapshot.columns)
        return self.spark.read.schema(snapshot.columns).parquet(*folders)

    def stage(self, df: DataFrame) -> str:
        """Write ``df`` to a new, unpublished folder and return its path."""
        latest = self.latest()
        next_id = (latest.snapshot_id if latest else 0) + 1
        path = f"{self.root}/snapshots/{next_id:08d}-{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").parquet(path)
        return path

    def publish_parts(self, df: DataFrame, part: Column, replaced: Iterable[int] | None = None, run_key: str | None = None,
                      label: str | None = None, stats: dict | Callable[[], dict] | None = None) -> Snapshot:
        """Publish ``df`` as the whole new content of the parts ``replaced`` (default: of all).

        ``part`` is a whole number that tells the part of a row; it is the same
        expression in every publish of a store. Parts that aren't replaced are
        taken over from the current snapshot unwritten. That needs a snapshot in
        parts whose columns have the same types as those of ``df``. A part should
        fit one task, which writes it. ``stats`` may be a function, called once the rows are written.
        """
        latest = self.latest()
        if replaced is not None and (latest is None or latest.parts is None):
            raise ValueError("the current snapshot is not kept in parts")
        columns = T.StructType([T.StructField(f.name, f.dataType) for f in df.schema])
        types = {f.name: f.dataType for f in columns}
        kept: dict[int, str] = {}
        if replaced is not None:
            replaced = set(replaced)
            kept = {p: folder for p, folder in latest.parts.items() if p not in replaced}
            if kept and any(types.get(f.name) != f.dataType for f in latest.columns):
                raise ValueError("the columns of the kept parts have other types or are missing")
        path = f"{self.root}/snapshots/{(latest.snapshot_id if latest else 0) + 1:08d}-{uuid.uuid4().hex[:12]}"
        rows: dict[int, int] = {p: latest.part_rows[p] for p in kept}
        if replaced is None or replaced:
            df.withColumn("_part", part.cast("bigint")).repartition("_part").write.partitionBy("_part").parquet(path)
            # The counts come from the footers of the new files.
            written = self.spark.read.schema("_part bigint").option("basePath", path).parquet(path).groupBy("_part").count().collect()
            rows |= {r["_part"]: r["count"] for r in written}
            kept |= {r["_part"]: f"{path}/_part={r['_part']}" for r in written}
        return self.commit(path, run_key, label, stats() if callable(stats) else stats, sum(rows.values()), kept, rows, columns)

    def update_parts(self, df: DataFrame, part: Column, merge: Callable[[DataFrame], DataFrame], run_key: str | None = None,
                     label: str | None = None) -> Snapshot:
        """Publish ``merge`` of ``df`` and the current rows of the parts that it touches; the others stay unwritten."""
        current = self.latest()
        if current is None:
            return self.publish_parts(merge(df), part, run_key=run_key, label=label)
        touched = [r[0] for r in df.select(part.cast("bigint")).distinct().collect()]
        return self.publish_parts(merge(self.read_parts(current, touched).unionByName(df)), part, touched, run_key, label)

    def commit(self, path: str, run_key: str | None = None, label: str | None = None,
               stats: dict | None = None, rows: int | None = None, parts: dict[int, str] | None = None,
               part_rows: dict[int, int] | None = None, columns: T.StructType | None = None) -> Snapshot:
        """Publish a staged folder: append its manifest line."""
        latest = self.latest()
        next_id = (latest.snapshot_id if latest else 0) + 1
        if rows is None:
            rows = self.spark.read.parquet(path).count()
        stats = {k: int(v) for k, v in (stats or {}).items() if v is not None}
        line = self.spark.createDataFrame(
            [(next_id, path, int(rows), run_key, label, stats, {str(k): v for k, v in (parts or {}).items()},
              {str(k): v for k, v in (part_rows or {}).items()}, columns and columns.json())],
            "snapshot_id bigint, path string, rows bigint, run_key string, label string, stats map<string,bigint>, "
            "parts map<string,string>, part_rows map<string,bigint>, columns string",
        ).withColumn("published_at", F.current_timestamp())
        line.coalesce(1).write.mode("append").json(self.manifest_path)
        snap = Snapshot(next_id, path, int(rows), run_key, label, stats, parts, part_rows, columns)
        self._known = self.snapshots() + [snap]
        return snap

    def publish(self, df: DataFrame, run_key: str | None = None, label: str | None = None,
                stats: dict | None = None) -> Snapshot:
        """Write ``df`` as the new current snapshot."""
        return self.commit(self.stage(df), run_key, label, stats)
