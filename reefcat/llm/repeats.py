"""Removal of long passages that an earlier document has too, exact to the byte.

A suffix array finds repeats by sorting all suffixes, at many times the size of the text. Here only sampled
positions are sorted. The sample depends on content alone: of every ``length`` consecutive bytes, the run of
``GRAM`` bytes with the smallest hash is an anchor. Equal passages therefore have equal anchors, about one in
seventeen bytes, and all passages around an anchor are settled where occurrences of that anchor meet:

1. Occurrences are sorted by anchor and by a hash of everything within reach. One whose surroundings an
   earlier document has too is a repeat as a whole.
2. What remains are the ends of repeats, one occurrence for each distinct surrounding. Their bytes are
   fetched and compared passage by passage. For an anchor with very many of them, such as a common phrase, an
   aggregation over the hashes of all passages finds the first document of each, so no task needs to hold them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reefcat.llm.staging import staged
from reefcat.llm.words import mix, slices, text_bytes
from reefcat.operators.common import ship_to_executors

ship_to_executors(__name__)

GRAM = 16
PIECE_BYTES = 1 << 20
SALTS = 64  # parts of a frequent passage's occurrences

_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_VALUES = np.random.default_rng(5).integers(1, 1 << 63, 256, np.uint64)
# An occurrence: its anchor, the hash of its surroundings, document, version of its text, and place.
# Packed, each takes so many of its lower bytes; places in a text stay below 2 ** 40.
_BYTES = {"anchor": 6, "around": 6, "id": 8, "version": 2, "at": 5}
_FOUND = [(name, "<i8") for name in _BYTES]


def _powers(factor: int, n: int) -> np.ndarray:
    powers = np.full(n, factor, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def remove_repeats(
    docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text", frequent: int = 10_000
) -> DataFrame:
    """Cut every byte that lies in a passage of ``length`` bytes that also begins in a document of smaller id.

    Returns one row per input row: ``id``, ``n_bytes`` of the text in UTF-8, ``n_removed``, ``n_spans`` (unbroken
    stretches that were removed) and ``kept`` (the other bytes, which need not be valid UTF-8). Passages don't cross
    documents and are looked for in the texts as given, so the first document with a passage keeps it. A null text
    counts as empty. Rows that repeat an id are one document to others; a row with a null id is left whole.
    The distinct surroundings of an anchor are compared in one task if they are at most ``frequent``.
    """
    if length < 2 * GRAM:
        raise ValueError(f"passages need {2 * GRAM} bytes or more")
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text")).withColumn("version", F.hash("text").bitwiseAND((1 << 15) - 1))
    # Both joins below take the texts in this very form, so that Spark shuffles them once for the two.
    named = texts.where(F.col("id").isNotNull())
    long = named.where(F.octet_length("text") >= length)

    # Packed occurrences: about twenty bytes each instead of a row. Buckets are as many as fit the shuffle.
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    packed = long.mapInArrow(partial(_anchors, length=length, buckets=4 * partitions), "bucket int, found binary")
    packed = packed.repartition(partitions, "bucket").sortWithinPartitions("bucket")
    met = staged(packed.mapInArrow(_meet, "id long, version int, at long, anchor long"), "anchors")

    reach = length - GRAM
    whole = met.where("anchor is null").select("id", "version", F.greatest(F.lit(0), F.col("at") - reach).alias("start"), (F.col("at") + length).alias("end"))
    ends = met.where("anchor is not null").groupBy("id", "version").agg(F.collect_list(F.struct("at", "anchor")).alias("ends"))
    around = named.join(ends, ["id", "version"]).mapInArrow(
        partial(_surroundings, length=length), "id long, version int, at long, anchor long, before int, around binary"
    )
    common = met.where("anchor is not null").groupBy("anchor").count().where(F.col("count") > frequent).select("anchor")
    common = staged(common, "common")
    if common.isEmpty():
        around = around.repartition("anchor").sortWithinPartitions("anchor")
        parts = around.mapInArrow(partial(_compare, length=length), "id long, version int, start long, end long")
    else:
        around = around.join(F.broadcast(common.withColumn("common", F.lit(True))), "anchor", "left")
        around = around.withColumn("common", F.coalesce("common", F.lit(False)))
        # The functions below choose their rows themselves: all then read the same shuffled table.
        around = around.repartition("anchor", F.when(F.col("common"), F.xxhash64("id", "at")))
        parts = around.sortWithinPartitions("anchor").mapInArrow(partial(_compare, length=length), "id long, version int, start long, end long")
        parts = parts.unionByName(_common_passages(around, length, frequent))
    cuts = whole.unionByName(parts).groupBy("id", "version").agg(F.collect_list(F.struct("start", "end")).alias("cuts"))
    found = named.join(cuts, ["id", "version"], "left").select("id", "text", "cuts")
    nameless = texts.where(F.col("id").isNull()).select("id", "text", F.lit(None).cast(found.schema["cuts"].dataType).alias("cuts"))
    return found.unionByName(nameless).mapInArrow(_cut, "id long, n_bytes long, n_removed long, n_spans long, kept binary")


def _common_passages(around: DataFrame, length: int, frequent: int) -> DataFrame:
    """Passages at common anchors that an earlier document has too, by the first document of each passage."""
    passages = around.mapInArrow(partial(_hashed, length=length), "anchor long, passage long, id long, version int, start long")
    key = ["anchor", "passage"]
    first = passages.groupBy(*key).agg(F.min("id").alias("first"), F.max("id").alias("last"), F.count("*").alias("n")).where("first < last")
    hot = F.broadcast(first.where(F.col("n") > frequent).select(*key, F.lit(SALTS).alias("salts")))
    salts = F.when(F.col("n") > frequent, F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0)))
    salted = passages.join(hot, key, "left").withColumn("salt", F.coalesce(F.pmod(F.xxhash64("id", "start"), "salts").cast("int"), F.lit(0)))
    found = salted.join(first.select(*key, "first", F.explode(salts).alias("salt")), [*key, "salt"]).where("id > first")
    return found.select("id", "version", "start", (F.col("start") + length).alias("end"))


def _pieces(batch: pa.RecordBatch, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Bytes of some texts, their bounds, their rows, and where in its text each begins.

    A text beyond ``PIECE_BYTES`` comes in pieces that share ``3 * length`` bytes.
    """
    data, offsets = text_bytes(batch.column("text"))
    for first, last in slices(offsets, PIECE_BYTES):
        bounds = offsets[first : last + 1]
        if bounds[-1] - bounds[0] <= PIECE_BYTES:
            yield data[bounds[0] : bounds[-1]], bounds - bounds[0], np.arange(first, last), np.zeros(last - first, np.int64)
            continue
        step = PIECE_BYTES - 3 * length
        for start in range(0, int(bounds[1] - bounds[0]) - 3 * length, step):
            part = data[bounds[0] + start : min(bounds[0] + start + PIECE_BYTES, bounds[1])]
            yield part, np.array([0, len(part)]), np.array([first]), np.array([start])


def _prefix_sums(data: np.ndarray, up: np.ndarray) -> np.ndarray:
    """Sums from which the hash of any stretch of ``data`` follows."""
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(_VALUES[data] * up[: len(data)], dtype=np.uint64)])


def _stretch(sums: np.ndarray, start: np.ndarray, end: np.ndarray, down: np.ndarray) -> np.ndarray:
    return mix((sums[end] - sums[start]) * down[start])


def _anchors(batches: Iterator[pa.RecordBatch], length: int, buckets: int) -> Iterator[pa.RecordBatch]:
    reach, up, down = length - GRAM, _powers(_FACTOR, PIECE_BYTES + 1), _powers(_INVERSE, PIECE_BYTES + 1)
    for batch in batches:
        ids, versions, found = batch.column("id").to_numpy(), batch.column("version").to_numpy(), []
        for data, bounds, rows, begins in _pieces(batch, length):
            if len(data) < length:
                continue
            sums = _prefix_sums(data, up)
            grams = mix((sums[GRAM:] - sums[:-GRAM]) * down[: len(data) - GRAM + 1])
            # The smallest of each reach + 1 grams in a row, with its place; of equal ones the first.
            least = (grams & np.uint64(0xFFFFFFFFFFF00000)) | np.arange(len(grams), dtype=np.uint64) % np.uint64(1 << 20)
            width = 1
            while 2 * width <= reach + 1:
                least, width = np.minimum(least[:-width], least[width:]), 2 * width
            rest = reach + 1 - width
            least = np.minimum(least[: len(least) - rest], least[rest:])
            starts = np.arange(len(least))
            text = np.searchsorted(bounds, starts, "right") - 1
            inside = starts + length <= bounds[text + 1]
            at = (least & np.uint64(0xFFFFF)).astype(np.int64)[inside]
            text = text[inside]
            new = np.append(True, (at[1:] != at[:-1]) | (text[1:] != text[:-1])) if len(at) else np.zeros(0, bool)
            at, text = at[new], text[new]
            start, end = np.maximum(at - reach, bounds[text]), np.minimum(at + length, bounds[text + 1])
            part = np.zeros(len(at), _FOUND)
            part["anchor"] = grams[at] >> np.uint64(16)
            part["around"] = mix(_stretch(sums, start, end, down) + (at - start).astype(np.uint64)) >> np.uint64(16)
            part["id"], part["version"] = ids[rows[text]], versions[rows[text]]
            part["at"] = at - bounds[text] + begins[text]
            found.append(part)
        found = np.concatenate(found) if found else np.zeros(0, _FOUND)
        bucket = (found["anchor"] % buckets).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        found, bucket = found[order], bucket[order]
        borders = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])) if len(found) else np.zeros(0, int)
        # Column by column, as that compresses better.
        packed = [_pack(found[a:b]) for a, b in zip(borders, [*borders[1:], len(found)], strict=False)]
        yield pa.RecordBatch.from_arrays([pa.array(bucket[borders], pa.int32()), pa.array(packed, pa.binary())], ["bucket", "found"])


def _pack(found: np.ndarray) -> bytes:
    """All lowest bytes of a column, then all second ones and so on: the higher ones are mostly zero and compress well."""
    return b"".join(np.ascontiguousarray(found[c]).view(np.uint8).reshape(-1, 8)[:, :n].T.tobytes() for c, n in _BYTES.items())


def _unpack(packed: bytes) -> np.ndarray:
    n, start = len(packed) // sum(_BYTES.values()), 0
    found = np.zeros(n, _FOUND)
    for name, width in _BYTES.items():
        whole = np.zeros((n, 8), np.uint8)
        whole[:, :width] = np.frombuffer(packed, np.uint8, n * width, start).reshape(width, n).T
        found[name] = whole.view("<i8").ravel()
        start += n * width
    return found


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences that repeat as a whole (``anchor`` null), and those to be compared in detail."""
    bucket, parts = None, []
    for batch in batches:
        for b, packed in zip(batch.column("bucket").to_numpy(), batch.column("found"), strict=True):
            if b != bucket and parts:
                yield _settle(np.concatenate(parts))
                parts = []
            bucket = b
            parts.append(_unpack(packed.as_py()))
    if parts:
        yield _settle(np.concatenate(parts))


def _settle(found: np.ndarray) -> pa.RecordBatch:
    found = found[np.lexsort([found["id"], found["around"], found["anchor"]])]
    anchor, around = found["anchor"], found["around"]
    new_anchor = np.append(True, anchor[1:] != anchor[:-1])
    new = new_anchor | np.append(True, around[1:] != around[:-1])
    group = np.cumsum(new) - 1
    repeated = found["id"] > found["id"][new][group]
    kinds = np.bincount(np.cumsum(new_anchor) - 1, new)[np.cumsum(new_anchor) - 1]
    # Repeats within reach, and first occurrences that differ from others of their anchor.
    chosen = repeated | (kinds > 1)
    found, repeated = found[chosen], repeated[chosen]
    return pa.RecordBatch.from_arrays(
        [pa.array(found["id"]), pa.array(found["version"].astype(np.int32)), pa.array(found["at"]), pa.array(found["anchor"], mask=repeated)],
        ["id", "version", "at", "anchor"],
    )


def _surroundings(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The bytes within reach of each end of a repeat, and how many of them stand before the anchor."""
    reach = length - GRAM
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        ends = batch.column("ends")
        rows = np.repeat(np.arange(len(batch)), np.asarray(ends.value_lengths()))
        ends = ends.flatten()
        at = ends.field("at").to_numpy()
        start = np.maximum(at - reach, 0) + offsets[rows]
        end = np.minimum(at + length + offsets[rows], offsets[rows + 1])
        around = [data[a:b].tobytes() for a, b in zip(start, end, strict=True)]
        before = pa.array(np.minimum(at, reach), pa.int32())
        yield pa.RecordBatch.from_arrays(
            [batch.column("id").take(pa.array(rows)), batch.column("version").take(pa.array(rows)), pa.array(at), ends.field("anchor"), before, pa.array(around, pa.binary())],
            ["id", "version", "at", "anchor", "before", "around"],
        )


def _compare(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Ranges of passages that an earlier document has at the same anchor. Rows come in order of anchors."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if "common" in batch.schema.names:
            batch = batch.filter(pa.compute.invert(batch.column("common")))
        anchors = batch.column("anchor").to_numpy()
        last = int(np.searchsorted(anchors, anchors[-1])) if len(anchors) else 0
        if last:
            yield _passages(pa.Table.from_batches([*held, batch.slice(0, last)]), length)
            held = []
        held.append(batch.slice(last))
    if held:
        yield _passages(pa.Table.from_batches(held), length)


def _hashed(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """A hash of every passage around a common anchor."""
    for batch in batches:
        ends = pa.Table.from_batches([batch.filter(batch.column("common"))]).combine_chunks()
        at, reach = ends.column("at").to_numpy(), length - GRAM
        for k, rows, key in _keys(ends, length):
            taken = ends.select(["anchor", "id", "version"]).take(pa.array(rows)).combine_chunks()
            columns = [c.combine_chunks() for c in taken.columns]
            yield pa.RecordBatch.from_arrays(
                [columns[0], pa.array(key.view(np.int64)), *columns[1:], pa.array(at[rows] - reach + k)], ["anchor", "passage", "id", "version", "start"]
            )


def _keys(ends: pa.Table, length: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each place of a passage, counted from the farthest before the anchor: the rows that have one there, and its hashes."""
    reach = length - GRAM
    if not len(ends):
        return
    before, anchors = (ends.column(c).to_numpy() for c in ("before", "anchor"))
    around = ends.column("around").combine_chunks()
    sizes = pa.compute.binary_length(around).to_numpy().astype(np.int64)
    # One row of bytes for each end, with the anchor at the same place in all.
    places = np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes - (reach - before), sizes)
    grid = np.zeros((len(ends), reach + length), np.uint64)
    grid[np.repeat(np.arange(len(ends)), sizes), places] = _VALUES[np.frombuffer(b"".join(around.to_pylist()), np.uint8)]
    sums = np.zeros((len(ends), reach + length + 1), np.uint64)
    np.cumsum(grid * _powers(_FACTOR, reach + length), axis=1, dtype=np.uint64, out=sums[:, 1:])
    for k in range(reach + 1):
        fits = np.flatnonzero((k >= reach - before) & (k + length <= reach - before + sizes))
        if len(fits):
            yield k, fits, mix((sums[fits, k + length] - sums[fits, k]) * _powers(_INVERSE, reach + 1)[k]) ^ anchors[fits].view(np.uint64)


def _passages(ends: pa.Table, length: int) -> pa.RecordBatch:
    reach, ends = length - GRAM, ends.combine_chunks()
    ids, at = (ends.column(c).to_numpy() for c in ("id", "at"))
    found = []
    for k, fits, key in _keys(ends, length):
        order = np.lexsort([ids[fits], key])
        new = np.append(True, key[order][1:] != key[order][:-1])
        rows = fits[order][ids[fits][order] > ids[fits][order][new][np.cumsum(new) - 1]]
        found.append((rows, at[rows] - reach + k))
    rows, start = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, int), np.zeros(0, np.int64))
    # Passages side by side become one range.
    order = np.lexsort([start, rows])
    rows, start = rows[order], start[order]
    new = np.append(True, (rows[1:] != rows[:-1]) | (start[1:] != start[:-1] + 1))[: len(rows)]
    last = np.append(new[1:], True)[: len(rows)]
    taken = pa.array(rows[new])
    return pa.RecordBatch.from_arrays(
        [ends.column("id").combine_chunks().take(taken), ends.column("version").combine_chunks().take(taken), pa.array(start[new]), pa.array(start[last] + length)],
        ["id", "version", "start", "end"],
    )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        removed, spans, kept = [], [], []
        for i, cuts in enumerate(batch.column("cuts")):
            text = data[offsets[i] : offsets[i + 1]]
            gone = np.zeros(len(text) + 1, np.int64)
            if cuts.is_valid:
                np.add.at(gone, cuts.values.field("start").to_numpy(), 1)
                np.add.at(gone, np.minimum(cuts.values.field("end").to_numpy(), len(text)), -1)
            gone = np.cumsum(gone)[:-1] > 0
            removed.append(int(gone.sum()))
            spans.append(int(np.count_nonzero(gone[1:] & ~gone[:-1]) + (len(gone) > 0 and gone[0])))
            kept.append(text[~gone].tobytes())
        sizes = pa.array(np.diff(offsets), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), sizes, pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
            ["id", "n_bytes", "n_removed", "n_spans", "kept"],
        )
