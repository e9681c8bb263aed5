"""The operators applied to a folder of tables, ``<location>/<table>.parquet``, with production parameters.

Each function takes ``(spark, location)``, works on every row and whole texts, and returns a DataFrame. Texts,
token ids and spans are summed up as hashes and counts, so that results of two runs or systems can be compared.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reefcat.llm import bpe, personal, repeats
from reefcat.llm.chat import ChatTemplate, format_conversations, read_back
from reefcat.llm.decontamination import contamination
from reefcat.llm.embeddings import near_duplicate_vectors
from reefcat.llm.lines import remove_boilerplate
from reefcat.llm.minhash import near_duplicates
from reefcat.llm.sharding import assign_shards
from reefcat.llm.staging import staged
from reefcat.llm.toxicity import toxicity_scores
from reefcat.operators.common import ship_to_executors

ship_to_executors(__name__)

TOXIC = 0.3
SHARDS = 40


def _table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations and sums up what the formatted windows hold, read back from them.

    Per conversation: ``n_turns``, ``turns_sha256`` (role and text of each turn, a line feed after both),
    ``loss_chars`` and ``loss_sha256`` (all text under the loss mask) and ``formatted_chars``.
    """
    template = ChatTemplate()
    windows = staged(format_conversations(turns, template), "windows")
    parts = read_back(windows, template).where("not repeated").repartition("conv_id").sortWithinPartitions("conv_id", "at")
    kind = windows.schema["conv_id"].dataType.simpleString()
    digests = parts.select("conv_id", "role", "text", "loss").mapInArrow(
        _digest, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string"
    )
    sizes = windows.groupBy(F.col("conv_id").alias("conv")).agg(F.sum(F.length("text")).alias("formatted_chars"), F.count("*").alias("n_windows"))
    return digests.join(sizes, F.col("conv_id").eqNullSafe(F.col("conv"))).drop("conv")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation from its turns in order, hashed as they come."""
    conv, kind, rows = None, None, []

    def row() -> tuple:
        return conv.as_py(), count, turns.hexdigest(), chars, loss.hexdigest()

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        types = [kind, pa.int64(), pa.string(), pa.int64(), pa.string()]
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256"]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    for batch in batches:
        columns = [batch.column(c).to_pylist() for c in ("role", "text", "loss")]
        for of, role, text, counts in zip(batch.column("conv_id"), *columns, strict=True):
            if conv is None or not of.equals(conv):
                if conv is not None:
                    rows.append(row())
                conv, kind, count, chars, turns, loss = of, of.type, 0, 0, hashlib.sha256(), hashlib.sha256()
            count += 1
            turns.update(f"{role}\n{text}\n".encode())
            if counts:
                chars += len(text)
                loss.update(text.encode())
        if rows:
            yield batch_of(rows)
            rows = []
    if conv is not None:
        yield batch_of([row()])


def benchmark_contamination(spark: SparkSession, location: str) -> DataFrame:
    """Per document the words inside passages of 13 benchmark words, the items they come from, and whether they are 5% or more."""
    found = contamination(_table(spark, location, "documents"), _table(spark, location, "benchmark"))
    return found.select(
        F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated", "spans",
    )


def boilerplate_removal(spark: SparkSession, location: str) -> DataFrame:
    """All documents without the lines that ten or more sources share."""
    return remove_boilerplate(_table(spark, location, "documents"))


def document_shards(spark: SparkSession, location: str) -> DataFrame:
    """A place in one of 40 shards of nearly equal bytes for every document."""
    placed = assign_shards(_table(spark, location, "documents"), SHARDS)
    return placed.select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "tokens",
    )


def near_duplicate_documents(spark: SparkSession, location: str) -> DataFrame:
    """Groups of documents whose sets of word pairs have a Jaccard similarity of 0.8 or more."""
    return near_duplicates(_table(spark, location, "documents"), n_words=2).withColumnRenamed("id", "doc_id")


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Whether a document is kept away from learning: a quarter of all, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def labelled_texts(docs: DataFrame, labels: DataFrame, sample: int = 10_000) -> DataFrame:
    """``text`` and ``label`` of up to ``sample`` documents that may be learned from, equal texts once.

    They are drawn from the labels by a hash of their id, so only their texts are read out of ``docs``.
    """
    known = labels.where(~held_out() & F.col("toxic").isNotNull()).select("doc_id", F.col("toxic").alias("label"))
    drawn = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "label").distinct()


def document_toxicity(spark: SparkSession, location: str) -> DataFrame:
    """A calibrated toxicity score for every document, learned from the labelled ones that aren't held out."""
    docs = _table(spark, location, "documents")
    scores = toxicity_scores(docs, labelled_texts(docs, _table(spark, location, "labels")))
    scores = scores.withColumnRenamed("id", "doc_id")
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, location: str) -> DataFrame:
    """Documents without the passages of 50 bytes or more that a document with a smaller id has too, as counts and a hash."""
    return repeats.remove_repeats(_table(spark, location, "documents")).select(
        F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def token_round_trip(spark: SparkSession, location: str) -> DataFrame:
    """Every document encoded as byte-level BPE tokens and decoded again, as counts and hashes."""
    decoded = bpe.encode(_table(spark, location, "documents"), tokenizer_file(), decoded=True)
    return decoded.select(
        F.col("id").alias("doc_id"), F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"),
    )


def near_duplicate_embeddings(spark: SparkSession, location: str) -> DataFrame:
    """Groups of vectors of one label that are connected by cosines of 0.98 or more."""
    return near_duplicate_vectors(_table(spark, location, "embeddings")).withColumnRenamed("id", "vec_id")


def personal_data(spark: SparkSession, location: str) -> DataFrame:
    """Where each document has e-mail and IP addresses, card and phone numbers: counts of plain forms, and all spans."""
    docs = _table(spark, location, "documents")
    found = personal.personal_data(docs, personal.learn_tagger(docs))
    plain = F.filter("spans", lambda s: s["plain"])

    def listed(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    kinds = F.transform(plain, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in personal.KINDS]
    return found.select(F.col("id").alias("doc_id"), *counts, F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
