"""Corpus jobs over a folder of tables; each takes ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetrail.llm.collocations import mine_phrases
from casetrail.llm.decontaminate import find_passages
from casetrail.llm.jaccard import similarity_classes
from casetrail.llm.licenses import summarize_licenses
from casetrail.llm.pieces import encode_documents
from casetrail.llm.quality import score_quality, train_quality_model
from casetrail.llm.repeats import find_repeats
from casetrail.llm.search import search
from casetrail.llm.sharding import shard
from casetrail.llm.simhash import fingerprint_classes
from casetrail.llm.spans import with_kept_bytes
from casetrail.llm.urls import judge_urls
from casetrail.llm.whitening import whitened_components

#: Host suffix, path prefix and verdict of the crawl's URL rules.
URL_RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))
SHARD_BYTES = 64 << 20


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file() -> str:
    """The BPE model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every crawled page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(_table(spark, tables_dir, "pages").select("page_id", "url"), rules).select("page_id", "host", "path", "rule", "verdict")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, from a model that never saw the held-out third."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    documents, labels = (_table(spark, tables_dir, t) for t in ("documents", "labels"))
    model = train_quality_model(documents, labels.where(~held_out))
    return score_quality(documents.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return summarize_licenses(_table(spark, tables_dir, "documents"))


def repeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document keeps once text of earlier documents is removed."""
    found = with_kept_bytes(find_repeats(_table(spark, tables_dir, "documents").select("doc_id", "text")), "repeats")
    removed = F.aggregate("repeats", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", (F.length("kept") + removed).cast("long").alias("n_bytes"), removed.alias("n_removed"),
                        F.size("repeats").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's class of near duplicates."""
    return similarity_classes(_table(spark, tables_dir, "documents"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A shard of at most SHARD_BYTES of text for every document."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return shard(documents, ["doc_id"], F.octet_length("text"), SHARD_BYTES).drop("text")


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document lie in benchmark passages, and of which items."""
    found = find_passages(_table(spark, tables_dir, "documents").select("doc_id", "text"), _table(spark, tables_dir, "benchmark"))
    hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, s: n + s["end_word"] - s["first_word"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(F.array_sort(F.col("items").cast("array<string>")), ","), 256).alias("items_sha256"),
                        (F.size("hits") > 0).alias("contaminated"))


def token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's piece ids and of the text they decode to, and the bytes behind each piece."""
    encoded = encode_documents(_table(spark, tables_dir, "documents").select("doc_id", "text"), tokenizer_file(), spans=True, decoded=True)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"), "piece_spans")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches in the whole corpus for every hundredth document's text."""
    documents = _table(spark, tables_dir, "documents")
    return search(documents, documents.where(F.col("doc_id") % 100 == 0).select(F.col("doc_id").alias("query_id"), "text"))


def fingerprint_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and class of near duplicates."""
    return fingerprint_classes(_table(spark, tables_dir, "documents"))


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language."""
    return mine_phrases(_table(spark, tables_dir, "documents"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the four leading components; a deviation beyond 64 bits is only in ``exact_deviation``."""
    rows = whitened_components(_table(spark, tables_dir, "embeddings"), "vec_id")
    return rows.withColumns({"exact_deviation": F.col("deviation"), "deviation": F.col("deviation").try_cast("bigint")})
