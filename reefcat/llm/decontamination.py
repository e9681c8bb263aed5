"""Texts that contain passages of benchmark questions and answers.

All windows of consecutive benchmark words go into one Aho-Corasick automaton, which finds every
occurrence of any of them in a single pass over a text's words, however many windows there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import repeat

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reefcat.llm.staging import staged
from reefcat.llm.words import give_back_memory, text_bytes
from reefcat.operators.common import ship_to_executors

ship_to_executors(__name__)

# Benchmark text per automaton; its nodes take about a hundred times as much memory.
BLOCK_BYTES = 1 << 20

# A-Z become a-z; other ASCII characters than letters and digits separate words; all others belong to words.
_NORMAL = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)
FOUND = "n_words long, hits array<struct<start:long,end:long>>, items array<string>, spans array<struct<start:long,end:long>>"
_RANGES = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_IN_WORD = np.frombuffer(_NORMAL, np.uint8) != 32


def contamination(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", window: int = 13, percent: int = 5,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Which benchmark passages each text contains, and where.

    Returns one row per document, repeated rows included: ``id``, ``n_words``, ``n_hit`` (words inside an
    occurrence of any run of ``window`` benchmark words), ``items`` (sorted ids, as strings, of the items such
    runs come from), ``spans`` (``start`` and ``end`` of the hit passages in the original text, in
    characters) and ``contaminated`` (something is hit, and at least ``percent`` of 100 words are).
    An item of fewer words is one run as a whole; items and texts that are null or have no word match
    nothing. An item with a null id is named by the empty string.

    Texts stay where they are: no shuffle. A benchmark of more than about ``block_bytes``, the size of one
    automaton, is split into blocks. Texts are then written once, scanned for one block after the other, so that
    a task holds a single automaton, and only what was found is brought together.
    """
    named = items.select(
        F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("item"), F.col(item_text_col).alias("text")
    ).where("text is not null")
    size = named.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    if blocks == 1:
        found, _ = _scanned(texts, named, window)
    else:
        texts = staged(texts.select(F.struct("id", F.monotonically_increasing_id().alias("row")).alias("id"), "text"), "texts")
        found = _joined(texts, named.withColumn("block", F.pmod(F.xxhash64("item", "text"), F.lit(blocks))), blocks, window)
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, hit: n + hit["end"] - hit["start"])
    found = found.select("id", "n_words", n_hit.alias("n_hit"), "items", "spans")
    return found.withColumn("contaminated", (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words")))


def _scanned(texts: DataFrame, items: DataFrame, window: int) -> tuple[DataFrame, Broadcast]:
    """What the texts share with one block of the benchmark, and the broadcast block."""
    passages = texts.sparkSession.sparkContext.broadcast([(r.item, r.text) for r in items.toLocalIterator()])
    schema = T.StructType([texts.schema["id"], *T.StructType.fromDDL(FOUND).fields])
    return texts.mapInArrow(partial(_scan, passages=passages, window=window), schema), passages


def _joined(texts: DataFrame, items: DataFrame, blocks: int, window: int) -> DataFrame:
    """What the texts, numbered by ``id.row``, share with any block. All rows of the first one are kept, for those without a hit."""
    parts = []
    for k in range(blocks):
        part, passages = _scanned(texts, items.where(F.col("block") == k), window)
        parts.append(staged(part.where(F.lit(k == 0) | (F.size("hits") > 0)), "hits"))
        passages.unpersist()
    gathered = reduce(DataFrame.unionByName, parts).groupBy("id.row").agg(
        F.first("id.id").alias("id"), F.max("n_words").alias("n_words"), F.flatten(F.collect_list("hits")).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"), F.flatten(F.collect_list("spans")).alias("spans"),
    ).drop("row")
    return gathered.mapInArrow(_merge_blocks, gathered.schema)


class _Passages:
    """The automaton over word numbers of one block of the benchmark."""

    def __init__(self, passages: list[tuple[str, str]], window: int) -> None:
        self.numbers: dict[bytes, int] = {}
        runs: dict[tuple[int, ...], set[str]] = {}
        for item, text in passages:
            words = text.encode().translate(_NORMAL).split()
            numbers = tuple(self.numbers.setdefault(w, len(self.numbers) + 1) for w in words)
            for i in range(max(1, len(numbers) - window + 1) if numbers else 0):
                runs.setdefault(numbers[i : i + window], set()).add(item)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for run, names in runs.items():
            self.automaton.add_word(run, (len(run), names))
        if runs:
            self.automaton.make_automaton()
        self.empty = not runs


def _scan(batches: Iterator[pa.RecordBatch], passages: Broadcast, window: int) -> Iterator[pa.RecordBatch]:
    known = _Passages(passages.value, window)
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        counts, hits, items, spans = [], *([[] for _ in range(len(batch))] for _ in range(3))
        for i in range(len(batch)):
            raw = data[offsets[i] : offsets[i + 1]]
            words = raw.tobytes().translate(_NORMAL).split()
            counts.append(len(words))
            if known.empty:
                continue
            marks, names = [], set()
            for end, (length, of) in known.automaton.iter(tuple(map(known.numbers.get, words, repeat(0)))):
                marks.append((end + 1 - length, end + 1))
                names |= of
            if marks:
                ranges = _merged(marks)
                hits[i] = [{"start": start, "end": end} for start, end in ranges]
                items[i] = sorted(names)
                spans[i] = _characters(raw, ranges)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("id"), pa.array(counts, pa.int64()), pa.array(hits, _RANGES),
                pa.array(items, pa.list_(pa.string())), pa.array(spans, _RANGES),
            ],
            ["id", "n_words", "hits", "items", "spans"],
        )
    give_back_memory()


def _merge_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unite the hits of several blocks, which may overlap. The characters of a hit's ends are known from its parts."""
    for batch in batches:
        hits, spans = batch.column("hits").to_pylist(), batch.column("spans").to_pylist()
        for i, (words, characters) in enumerate(zip(hits, spans, strict=True)):
            first = {w["start"]: c["start"] for w, c in zip(words, characters, strict=True)}
            last = {w["end"]: c["end"] for w, c in zip(words, characters, strict=True)}
            ranges = _merged([(w["start"], w["end"]) for w in words])
            hits[i] = [{"start": start, "end": end} for start, end in ranges]
            spans[i] = [{"start": first[start], "end": last[end]} for start, end in ranges]
        columns = {**dict(zip(batch.schema.names, batch.columns, strict=True)), "hits": pa.array(hits, _RANGES), "spans": pa.array(spans, _RANGES)}
        yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def _merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The union of half-open ranges as sorted ranges that neither overlap nor touch."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _characters(raw: np.ndarray, ranges: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Ranges of words as ranges of characters. Normalising keeps every byte in its place."""
    inside = np.concatenate([[False], _IN_WORD[raw], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    before = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
    return [{"start": int(before[edges[2 * a]]), "end": int(before[edges[2 * b - 1]])} for a, b in ranges]
