"""From raw documents to tokens for training: filtering, de-duplication, decontamination, encoding.

``STAGES`` lists the steps in order. Each is a function of ``(spark, docs, location)`` that works on all
documents its predecessor kept; ``location`` is a folder of tables (``labels`` and ``benchmark`` are read from
it). Every stage is written as Parquet and read back, so a lost executor costs at most one stage's work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reefcat.llm import bpe, jobs
from reefcat.llm.decontamination import contamination
from reefcat.llm.lines import remove_boilerplate
from reefcat.llm.minhash import near_duplicates
from reefcat.llm.staging import staged
from reefcat.llm.toxicity import toxicity_scores


def _key() -> Column:
    """Tells rows apart even where ids are null or repeated; rows that repeat as a whole have one key."""
    return F.struct("doc_id", F.xxhash64("text").alias("version")).alias("key")


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the rows whose key is in ``rejected``."""
    rows = docs.select(F.struct("*").alias("row"), _key())
    return rows.join(rejected.select("key").distinct(), "key", "left_anti").select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents with a toxicity score below 0.3."""
    labels = spark.read.parquet(f"{location}/labels.parquet")
    scores = toxicity_scores(docs.select(_key(), "text"), jobs.labelled_texts(docs, labels), id_col="key")
    return _without(docs, scores.where(F.col("score") >= jobs.TOXIC).select(F.col("id").alias("key")))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """All documents, without lines that ten or more sources share."""
    return remove_boilerplate(docs).withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """One document of each group with a similarity of 0.8 or more in runs of five words."""
    copies = near_duplicates(docs).where(~F.col("kept")).select("id").distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("version"))
    return rows.join(copies, "id", "left_anti").dropDuplicates(["id", "version"]).select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents of which less than 5% are passages of benchmark items."""
    found = contamination(docs.select(_key(), "text"), spark.read.parquet(f"{location}/benchmark.parquet"), id_col="key")
    return _without(docs, found.where("contaminated").select(F.col("id").alias("key")))


def encode_tokens(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """The token ids of each document, and the text they decode to."""
    return bpe.encode(docs, jobs.tokenizer_file(), decoded=True).withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_shared_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("encoding", encode_tokens),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """All stages applied to the ``documents`` of ``location``."""
    docs = spark.read.parquet(f"{location}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, location), name)
    return docs
