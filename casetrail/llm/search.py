"""Exact BM25 search for the best k documents per query.

Documents are indexed in shards of some megabytes, each an inverted index in a few
packed arrays. Queries run against all shards in blocks of bounded size. In a
shard, a query's rarer terms are scored by their postings. What the frequent ones
add is first bounded for many queries at once, by a matrix product in single
precision; only documents whose bound reaches the k-th best score so far are scored
exactly. All shards use the same corpus statistics, so merging their best documents
gives the exact result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetrail.llm.columns import text_slices
from casetrail.llm.wordhash import ALNUM_SEPARATORS, split_words, text_buffer

K1, B = 1.2, 0.75
#: Text bytes of one index shard.
SHARD_BYTES = 16 << 20
#: Query text bytes that are sent to all shards at once.
QUERY_BLOCK_BYTES = 16 << 20
#: Terms in more than this share of the documents are scored last.
FREQUENT = 0.05
#: Queries whose bounds are computed at once.
QUERY_LOT = 256
#: Scores are compared after rounding to this many decimals, so that copies tie.
DECIMALS = 6
#: Parts into which vectors over the query terms are cut for summing and merging.
RANGES = 64

_INDEX = "n_docs bigint, n_words bigint, docs binary, lengths binary, terms binary, counts binary, places binary, times binary"
_INDEX_TYPES = {"docs": np.int64, "lengths": np.int64, "terms": np.uint64, "counts": np.int32, "places": np.int32, "times": np.int32}
_INDEX_ARROW = pa.schema([("n_docs", pa.int64()), ("n_words", pa.int64()), *[(c, pa.binary()) for c in _INDEX_TYPES]])
_PART = "part int, data binary"
_PART_ARROW = pa.schema([("part", pa.int32()), ("data", pa.binary())])
_FOUND = np.dtype([("query", "<i8"), ("doc", "<i8"), ("score", "<f8")])
_RESULT = "query_id bigint, rank int, doc_id bigint, score double"


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per slice of documents: its terms, and for each the documents and how often they have it."""
    for batch in batches:
        for part in text_slices(batch, "text", SHARD_BYTES):
            words = split_words(*text_buffer(part.column("text")), ALNUM_SEPARATORS)
            lengths = np.diff(words.first)
            place = np.repeat(np.arange(len(lengths)), lengths)
            order = np.argsort(words.hashes, kind="stable")  # documents stay in order within a term
            terms, place = words.hashes[order], place[order]
            new_term = np.concatenate(([True], terms[1:] != terms[:-1]))[: len(terms)]
            posting = np.flatnonzero(new_term | np.concatenate(([True], place[1:] != place[:-1]))[: len(terms)])
            first = np.flatnonzero(new_term[posting])
            arrays = {"docs": np.asarray(part.column("doc_id")), "lengths": lengths, "terms": terms[posting][first],
                      "counts": np.diff(np.append(first, len(posting))), "places": place[posting], "times": np.diff(np.append(posting, len(terms)))}
            row = [len(lengths), int(lengths.sum()), *[arrays[c].astype(t).tobytes() for c, t in _INDEX_TYPES.items()]]
            yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, _INDEX_ARROW)], schema=_INDEX_ARROW)


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each query's distinct terms."""
    for batch in batches:
        for part in text_slices(batch, "text"):
            words = split_words(*text_buffer(part.column("text")), ALNUM_SEPARATORS)
            terms = [np.unique(words.hashes[a:b]).tobytes() for a, b in zip(words.first, words.first[1:])]
            yield pa.RecordBatch.from_arrays([part.column("query_id").cast(pa.int64()), pa.array(terms, pa.binary())], names=["query_id", "terms"])


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
    for batch in batches:
        for row in range(len(batch)):
            yield {c: np.frombuffer(batch.column(c)[row].as_py(), t) for c, t in _INDEX_TYPES.items() if c in batch.schema.names}


def _postings(terms: np.ndarray, vocabulary: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First posting and number of postings of each vocabulary term in a shard."""
    at = np.minimum(np.searchsorted(terms, vocabulary), max(len(terms) - 1, 0))
    if not len(terms):
        return np.zeros(len(vocabulary), np.int64), np.zeros(len(vocabulary), np.int64)
    known = terms[at] == vocabulary
    return (np.cumsum(counts) - counts)[at], np.where(known, counts[at], 0).astype(np.int64)


def _document_counts(index: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """In how many documents each vocabulary term occurs."""
    shared = index.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(shared.value), np.int64)
        for shard in _shards(batches):
            total += _postings(shard["terms"], shared.value, shard["counts"])[1]
        parts = np.array_split(total, RANGES)
        yield pa.RecordBatch.from_arrays([pa.array(range(RANGES), pa.int32()), pa.array([p.tobytes() for p in parts], pa.binary())], schema=_PART_ARROW)

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x, np.int64) for x in table.column("data").to_pylist())
        return pa.Table.from_arrays([table.column("part").combine_chunks()[:1], pa.array([total.tobytes()], pa.binary())], schema=_PART_ARROW)

    parts = index.select("terms", "counts").mapInArrow(count, _PART).groupBy("part").applyInArrow(add, _PART).orderBy("part").collect()
    return np.concatenate([np.frombuffer(p.data, np.int64) for p in parts]) if parts else np.zeros(len(vocabulary), np.int64)


def _best(scores: np.ndarray, docs: np.ndarray, k: int) -> np.ndarray:
    """The places of the k highest scores, of equal ones the smallest ids."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        chosen = np.flatnonzero(scores >= least)
    else:
        chosen = np.arange(len(scores))
    return chosen[np.lexsort((docs[chosen], -scores[chosen]))][:k]


class _Shard:
    """A shard made ready for one block of queries."""

    def __init__(self, shard: dict[str, np.ndarray], vocabulary: np.ndarray, frequent: np.ndarray, mean_length: float) -> None:
        self.docs, self.places = shard["docs"], shard["places"]
        self.starts, self.counts = _postings(shard["terms"], vocabulary, shard["counts"])
        times = shard["times"].astype(float)
        self.impacts = times * (K1 + 1) / (times + K1 * (1 - B + B * shard["lengths"][self.places] / mean_length))
        self.row = np.cumsum(frequent) - 1
        self.dense = np.zeros((int(frequent.sum()), len(self.docs)))
        for row, term in enumerate(np.flatnonzero(frequent)):
            own = slice(self.starts[term], self.starts[term] + self.counts[term])
            self.dense[row, self.places[own]] = self.impacts[own]
        self.rough = self.dense.astype(np.float32)

    def frequent_bounds(self, queries: list[np.ndarray], weights: np.ndarray, frequent: np.ndarray) -> np.ndarray:
        """For each query and document, at least what the query's frequent terms add to the score."""
        matrix = np.zeros((len(queries), len(self.rough)), np.float32)
        for row, terms in zip(matrix, queries):
            common = terms[frequent[terms]]
            row[self.row[common]] = weights[common]
        # No summand is negative, so each rounding takes away at most this share.
        return (matrix @ self.rough) * np.float32(1 + (len(self.rough) + 8) * np.finfo(np.float32).eps)

    def search(self, terms: np.ndarray, bounds: np.ndarray, weights: np.ndarray, frequent: np.ndarray, k: int, least: float) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the shard's k best documents for one query, without those that score below ``least``.

        ``bounds`` has the query's row of :meth:`frequent_bounds`.
        """
        rare = terms[~frequent[terms] & (self.counts[terms] > 0)]
        counts = self.counts[rare]
        own = np.arange(counts.sum()) + np.repeat(self.starts[rare] - np.cumsum(counts) + counts, counts)
        scores = np.bincount(self.places[own], np.repeat(weights[rare], counts) * self.impacts[own], len(self.docs))
        common = terms[frequent[terms]]
        rows, weight = self.row[common], weights[common]
        bounds = scores + bounds

        def whole(places: np.ndarray) -> np.ndarray:
            return np.round(scores[places] + (weight[:, None] * self.dense[np.ix_(rows, places)]).sum(0), DECIMALS)

        # The likeliest documents set the score that all others' bounds must reach.
        if len(bounds) > k:
            least = max(least, whole(np.argpartition(-bounds, k - 1)[:k]).min())
        places = np.flatnonzero((bounds >= least - 10.0 ** (1 - DECIMALS)) & (bounds > 0))
        total = whole(places)
        best = _best(total, self.docs[places], k)
        best = best[(total[best] > 0) & (total[best] >= least)]
        return places[best], total[best]


def _search_block(index: DataFrame, queries: list, n_docs: int, mean_length: float, k: int) -> DataFrame:
    """Search all shards for one block of queries and merge their results."""
    terms = [np.frombuffer(q.terms, np.uint64) for q in queries]
    vocabulary = np.unique(np.concatenate(terms)) if terms else np.empty(0, np.uint64)
    found_in = _document_counts(index, vocabulary)
    weights = np.log1p((n_docs - found_in + 0.5) / (found_in + 0.5))
    coded = [np.searchsorted(vocabulary, t) for t in terms]
    shared = index.sparkSession.sparkContext.broadcast((vocabulary, weights, found_in > FREQUENT * n_docs, [q.query_id for q in queries], coded))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, weights, frequent, ids, coded = shared.value
        found: list[list[np.ndarray]] = [[] for _ in range(RANGES)]
        least = np.zeros(len(ids))  # the k-th best score that each query has reached in a shard
        for arrays in _shards(batches):
            shard = _Shard(arrays, vocabulary, frequent, mean_length)
            for lot in range(0, len(ids), QUERY_LOT):
                for n, bounds in enumerate(shard.frequent_bounds(coded[lot : lot + QUERY_LOT], weights, frequent), lot):
                    places, scores = shard.search(coded[n], bounds, weights, frequent, k, least[n])
                    if len(places) == k:
                        least[n] = scores[-1]
                    rows = np.empty(len(places), _FOUND)
                    rows["query"], rows["doc"], rows["score"] = ids[n], shard.docs[places], scores
                    found[n % RANGES].append(rows)
        data = [np.concatenate(rows).tobytes() if rows else b"" for rows in found]
        yield pa.RecordBatch.from_arrays([pa.array(range(RANGES), pa.int32()), pa.array(data, pa.binary())], schema=_PART_ARROW)

    def merge(table: pa.Table) -> pa.Table:
        rows = np.frombuffer(b"".join(table.column("data").to_pylist()), _FOUND)
        rows = rows[np.lexsort((rows["doc"], -rows["score"], rows["query"]))]
        first = np.concatenate(([True], rows["query"][1:] != rows["query"][:-1]))[: len(rows)]
        rank = np.arange(len(rows)) - np.flatnonzero(first)[np.cumsum(first) - 1] + 1
        kept = rank <= k
        return pa.table({"query_id": rows["query"][kept], "rank": rank[kept].astype(np.int32), "doc_id": rows["doc"][kept], "score": rows["score"][kept]})

    return index.drop("n_docs", "n_words").mapInArrow(search, _PART).groupBy("part").applyInArrow(merge, _RESULT)


def search(documents: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents (doc_id, text) for each of ``queries`` (query_id, text).

    Returns ``query_id``, ``rank`` (from 1), ``doc_id`` and ``score``: BM25 over
    the query's distinct words, whole texts on both sides. Of equal scores the
    smaller doc_id comes first. Documents without a common word aren't returned,
    so queries without words have no rows. Rows with a null id are left out;
    repeated documents are all found, and query ids should be distinct. Other
    columns are ignored.
    """
    index = documents.select("doc_id", "text").where("doc_id IS NOT NULL").mapInArrow(_index, _INDEX).checkpoint()
    n_docs, n_words = index.agg(F.sum("n_docs"), F.sum("n_words")).head()
    queries = queries.select("query_id", "text").where("query_id IS NOT NULL")
    size = queries.agg(F.sum(F.octet_length("text"))).head()[0] or 0
    blocks = -(-size // QUERY_BLOCK_BYTES) or 1
    results = []
    for block in range(blocks):
        own = queries.where(F.pmod(F.xxhash64("query_id"), F.lit(blocks)) == block) if blocks > 1 else queries
        rows = own.mapInArrow(_query_terms, "query_id bigint, terms binary").collect()
        results.append(_search_block(index, rows, n_docs or 0, (n_words or 0) / (n_docs or 1) or 1.0, k))
    return reduce(DataFrame.unionByName, results)
