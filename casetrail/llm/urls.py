"""Allow and block rules for URLs, matched by host suffix and path prefix."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casetrail.llm.columns import with_batch_columns

#: Rule tables up to this many rows are broadcast as a trie (some 100 MB); larger ones are joined.
MAX_TRIE_RULES = 500_000

JUDGED = T.StructType([
    T.StructField("host", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("rule", T.StringType()),
    T.StructField("verdict", T.StringType()),
])


class Rule(NamedTuple):
    """``host`` and its subdomains, for paths that start with ``path``."""

    host: str
    path: str
    verdict: str  # "allow" or "block"


_ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z in lower case) and path; both empty without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    end = min((i for i in (rest.find("?"), rest.find("#")) if i >= 0), default=len(rest))
    slash = rest.find("/", 0, end)
    host_end = end if slash < 0 else slash
    return rest[:host_end].translate(_ASCII_LOWER), rest[host_end:end]


class _Node:
    __slots__ = ("children", "tails")

    def __init__(self) -> None:
        self.children: dict[str, _Node] = {}
        #: Beginnings of the next path segment at which a rule ends.
        self.tails: dict[str, tuple[str, str]] = {}


class UrlTrie:
    """A trie over reversed host labels whose nodes carry tries over path segments."""

    def __init__(self, rules: Iterable[Rule]) -> None:
        self.hosts = _Node()
        self.paths: dict[int, _Node] = {}
        for host, path, verdict in rules:
            node = self.hosts
            for label in reversed(host.translate(_ASCII_LOWER).split(".")):
                node = node.children.setdefault(label, _Node())
            node = node.children.setdefault("/", _Node())  # no host label holds a slash
            *segments, tail = path.split("/")
            for segment in segments:
                node = node.children.setdefault(segment, _Node())
            if node.tails.get(tail, ("", ""))[1] != "block":
                node.tails[tail] = (host + path, verdict)

    def find(self, host: str, path: str) -> tuple[str, str] | None:
        """Rule text and verdict of the longest match: the longest host first, then the longest path."""
        found, node = None, self.hosts
        segments = path.split("/")
        for label in reversed(host.split(".")):
            node = node.children.get(label)
            if node is None:
                break
            if "/" in node.children:
                found = self._find_path(node.children["/"], segments) or found
        return found

    @staticmethod
    def _find_path(node: _Node | None, segments: list[str]) -> tuple[str, str] | None:
        found = None
        for segment in segments:
            fits = [tail for tail in node.tails if segment.startswith(tail)]
            if fits:
                found = node.tails[max(fits, key=len)]
            node = node.children.get(segment)
            if node is None:
                break
        return found


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow", max_trie_rules: int = MAX_TRIE_RULES) -> DataFrame:
    """``pages`` with ``host``, ``path``, the ``rule`` that decides and its ``verdict``.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``. The rule with
    the longest host decides, among these the one with the longest path; of two
    equal rules the blocking one. Without a rule, ``rule`` is null and
    ``verdict`` is ``default``. Null URLs and URLs without ``://`` have an
    empty host and path. Repeated pages are judged alike; input columns with
    the names of the four result columns are replaced.
    """
    rules = rules.select("host", "path", "verdict").na.drop()
    few = rules.limit(max_trie_rules + 1).collect()
    if len(few) > max_trie_rules:
        return _judge_by_join(pages, rules, url, default)
    shared = pages.sparkSession.sparkContext.broadcast(UrlTrie(Rule(*r) for r in few))

    def judge(part: pa.RecordBatch) -> list:
        trie = shared.value
        parts = [split_url(u) for u in part.column(url).to_pylist()]
        found = [trie.find(*p) or (None, default) for p in parts]
        return [[p[0] for p in parts], [p[1] for p in parts], [f[0] for f in found], [f[1] for f in found]]

    return with_batch_columns(pages, [url], JUDGED, judge)


def _judge_by_join(pages: DataFrame, rules: DataFrame, url: str, default: str) -> DataFrame:
    """The same verdicts by an equi-join on host suffixes, for rule tables too large to broadcast."""
    def parts(part: pa.RecordBatch) -> list:
        split = [split_url(u) for u in part.column(url).to_pylist()]
        return [[p[0] for p in split], [p[1] for p in split]]

    split = with_batch_columns(pages.drop("rule", "verdict"), [url], T.StructType(JUDGED.fields[:2]), parts)
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    places = split.select("host", "path").distinct().withColumn("suffix", F.explode(suffixes))
    known = rules.select(F.translate("host", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz").alias("suffix"),
                         F.col("path").alias("prefix"), F.concat("host", "path").alias("rule"), "verdict")
    rank = F.struct(F.length("suffix"), F.length("prefix"), F.col("verdict") == "block")
    best = (places.join(known, "suffix").where(F.col("path").startswith(F.col("prefix")))
            .groupBy("host", "path").agg(F.max_by(F.struct("rule", "verdict"), rank).alias("best")))
    return (split.join(best, ["host", "path"], "left")
            .select(*split.columns, F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")))
