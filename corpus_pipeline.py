"""The corpus pipeline: from raw documents to token ids.

Each stage takes ``(spark, docs, tables_dir)`` and works on all that the one
before it kept. :func:`run` writes every stage's result under the shared folder
and reads it back, so a lost executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetrail.llm.decontaminate import remove_passages
from casetrail.llm.jaccard import keep_one_per_class
from casetrail.llm.jobs import tokenizer_file
from casetrail.llm.pieces import encode_documents
from casetrail.llm.quality import score_quality, train_quality_model
from casetrail.llm.repeats import remove_repeats
from casetrail.session import fresh_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = train_quality_model(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    # Columns of any name stay apart from the scores.
    packed = docs.select("text", F.struct(*[c for c in docs.columns if c != "text"]).alias("others"))
    good = score_quality(packed, model).where("predicted = 1")
    return good.select(*[F.col("text") if c == "text" else F.col(f"others.`{c}`") for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each class of near duplicates."""
    return keep_one_per_class(docs)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove passages that an earlier document has too."""
    return remove_repeats(docs).withColumn("n_chars", F.length("text").cast("long"))


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove passages of benchmark items, and documents that mostly consist of them."""
    cut = remove_passages(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return cut.withColumn("n_chars", F.length("text").cast("long"))


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Turn each text into token ids, with the bytes of the text behind each."""
    return encode_documents(docs, tokenizer_file(), spans=True, forget=True)


STAGES = [
    ("quality", keep_good_documents),
    ("near duplicates", drop_near_duplicates),
    ("repeated text", cut_repeated_text),
    ("benchmark passages", cut_benchmark_passages),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_dir(spark, "pipeline/" + name.replace(" ", "_"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
