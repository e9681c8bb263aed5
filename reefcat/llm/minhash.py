"""Near-duplicate texts by the similarity of their word shingles.

Every text gets a similarity sketch of fixed length by *fast similarity sketching* (Dahlgaard, Knudsen
and Thorup, 2017): in each round every shingle is thrown into one of the sketch's bins, a bin keeps its
smallest value, and later rounds only reach bins that are still empty, since their values are larger.
The first rounds throw at random; the last ones visit each bin in turn, so no bin stays empty however
small the text. The share of equal bins of two sketches then estimates the Jaccard similarity with the
concentration bounds of independent samples, at a cost near that of reading the text once.

Sketches are cut into bands; texts that agree on a whole band are candidates, and candidates are linked
only when their full shingle sets are similar enough.

Bands find nearly all links, and by them the groups. What they may miss is found by *marks*, which leave out
nothing: shingles are dealt into a fixed number of parts by their hash, and two sets that differ by at most d
shingles differ in at most d parts. So if each text orders its parts by one common rule and marks the first
d + 1, similar texts share a mark (prefix filtering, over parts instead of single shingles). The rule puts
parts of rare shingles first, so other texts seldom share one.

Texts that share a mark by chance are told apart by their *outlines*, bitmaps of the parity of shingles per cell:
two sets differ by at least as many shingles as their outlines differ in bits. So only texts that may well be
similar are read again and compared.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reefcat.llm.components import connected_components
from reefcat.llm.staging import staged
from reefcat.llm.words import give_back_memory, mix, shingle_sets
from reefcat.operators.common import ship_to_executors

ship_to_executors(__name__)

VISITED, ASKING = 1000, 250

# Shingles are weighed by the cell of a table that their hash falls into; those not seen often weigh most.
CELL_BITS, RARE = 22, 40

SIGNED = "id long, n long, key1 long, key2 long, outline binary, bands array<long>"

# Texts are looked up through a bitmap of their ids, in words of 64 bits; its size is bounded, whatever the number of texts.
LOOKUP_BITS = 20


def fast_sketch(shingles: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` bins of a non-empty set of 64-bit hashes, all filled."""
    bins = np.full(size, np.iinfo(np.uint64).max, np.uint64)
    step = max(1, math.ceil(1.3 * size * math.log(size) / len(shingles)))
    done = 0
    while done < 2 * size:
        rounds = np.arange(done, min(done + step, 2 * size), dtype=np.uint64)[:, None]
        thrown = mix(shingles[None, :] + (rounds + np.uint64(1)) * np.uint64(0xD1B54A32D192ED03))
        at = np.where(rounds < size, (thrown & np.uint64(0xFFFFF)) % np.uint64(size), rounds - np.uint64(size))
        np.minimum.at(bins, at.astype(np.int64).ravel(), ((rounds << np.uint64(44)) | (thrown >> np.uint64(20))).ravel())
        done += step
        if bins.max() < np.iinfo(np.uint64).max:
            break
        step = max(1, step // 3)
    return bins


def part_marks(shingles: np.ndarray, percent: int, table: np.ndarray) -> np.ndarray:
    """Marks of a non-empty set of 64-bit hashes: sets with a Jaccard similarity of ``percent`` or more share one.

    ``table`` weighs the shingles of a cell; any weights from 1 to ``RARE`` do, if they are the same for all sets.
    The number of parts depends on the bit length of the larger set's size, so a set has marks for each bit length
    that a similar set of at least its own size can have.
    """
    n, largest = len(shingles), 100 * len(shingles) // percent
    weights = table[shingles >> np.uint64(64 - CELL_BITS)]
    hashes = mix(shingles ^ np.uint64(0x2545F4914F6CDD1D))
    low, high = (hashes & np.uint64(0xFFFFFFFF)).astype(float), (hashes >> np.uint64(32)).astype(float)
    found = []
    for bits in range(n.bit_length(), largest.bit_length() + 1):
        top = (1 << bits) - 1
        n_parts = (100 - percent) * top // percent * 5 // 4 + 8
        differing = (100 - percent) * (n + min(top, largest)) // (100 + percent)
        part = (mix(hashes + np.uint64(bits)) % np.uint64(n_parts)).astype(np.int64)
        # Sums of whole numbers below 2 ** 53, so they are exact and do not depend on the order.
        heavy = np.minimum(np.bincount(part, weights, n_parts), 4095).astype(np.uint64)
        content = mix(np.arange(n_parts, dtype=np.uint64) + np.uint64(bits << 40))
        for half in (low, high):
            content = mix(content + np.bincount(part, half, n_parts).astype(np.uint64))
        found.append(np.unique((heavy << np.uint64(52)) | (content >> np.uint64(12)))[::-1][: differing + 1])
    return np.concatenate(found).view(np.int64)


def _count_cells(batches: Iterator[pa.RecordBatch], n_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cells = [np.unique(s >> np.uint64(64 - CELL_BITS)) for s in shingle_sets(batch.column("text"), n_words)]
        cells, counts = np.unique(np.concatenate(cells), return_counts=True) if cells else (np.zeros(0), np.zeros(0))
        yield pa.RecordBatch.from_arrays([pa.array(cells.astype(np.int64)), pa.array(counts.astype(np.int64))], ["cell", "texts"])


def common_cells(texts: DataFrame, n_words: int, sample: int = 5000) -> tuple[np.ndarray, np.ndarray]:
    """Cells of shingles that more than one in 500 texts has, and their weights: the more common, the lighter.

    Counted over about ``sample`` texts. Weights only decide how many texts are compared in vain, never which are linked.
    """
    drawn = F.xxhash64("id")
    last = texts.select(drawn.alias("drawn")).orderBy("drawn").limit(sample).agg(F.max("drawn"), F.count("*")).first()
    if not last[1]:
        return np.zeros(0, np.int64), np.zeros(0, np.uint8)
    counted = texts.where(drawn <= last[0]).mapInArrow(partial(_count_cells, n_words=n_words), "cell long, texts long")
    counted = counted.groupBy("cell").agg(F.sum("texts").alias("texts")).where(F.col("texts") > max(4, last[1] // 500)).toPandas()
    share = np.minimum(counted["texts"].to_numpy() / last[1], 1)
    return counted["cell"].to_numpy(), np.minimum(1 - 4 * np.log2(share), RARE).astype(np.uint8)


def outline(shingles: np.ndarray) -> bytes:
    """The size of a set of 64-bit hashes, and a bit for each cell that tells whether it holds an odd number of them."""
    n_cells = 1 << max(6, len(shingles).bit_length())
    cells = np.bincount((shingles & np.uint64(n_cells - 1)).astype(np.int64), minlength=n_cells)
    return np.append(np.uint64(len(shingles)), np.packbits((cells & 1).astype(np.uint8)).view(np.uint64)).tobytes()


def may_be_similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """False only if the sets of two outlines have a Jaccard similarity below ``percent``."""
    sizes, (a, b) = int(a[0]) + int(b[0]), sorted((a[1:], b[1:]), key=len)
    while len(b) > len(a):
        b = b[: len(b) // 2] ^ b[len(b) // 2 :]
    return (100 + percent) * int(np.bitwise_count(a ^ b).sum()) <= (100 - percent) * sizes


def are_similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets have a Jaccard similarity of ``percent`` or more."""
    small, large = sorted((a, b), key=len)
    if not len(small) or 100 * len(small) < percent * len(large):
        return False
    at = np.searchsorted(large, small)
    common = int(np.count_nonzero(large[np.minimum(at, len(large) - 1)] == small))
    return 100 * common >= percent * (len(small) + len(large) - common)


def _outlines(column: pa.Array) -> Iterator[np.ndarray]:
    return (np.frombuffer(o, np.uint64) for o in column.to_pylist())


def _sign(batches: Iterator[pa.RecordBatch], n_words: int, bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    weights = mix(np.arange(1, bands * rows + 1, dtype=np.uint64)).reshape(bands, rows) | np.uint64(1)
    for batch in batches:
        sizes, keys, found, outlines = [], [], [], []
        for shingles in shingle_sets(batch.column("text"), n_words):
            sizes.append(len(shingles))
            keys.append((shingles.sum(dtype=np.uint64), mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64)))
            outlines.append(outline(shingles))
            if len(shingles):
                sketch = fast_sketch(shingles, bands * rows).reshape(bands, rows)
                found.append(mix((mix(sketch) * weights).sum(1, dtype=np.uint64)).view(np.int64))
        ends = np.cumsum([0, *(bands * (n > 0) for n in sizes)])
        flat = np.concatenate(found) if found else np.zeros(0, np.int64)
        keys = np.array(keys, np.uint64).reshape(-1, 2).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("id"), pa.array(sizes, pa.int64()), pa.array(keys[:, 0]), pa.array(keys[:, 1]), pa.array(outlines, pa.binary()),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat)),
            ],
            ["id", "n", "key1", "key2", "outline", "bands"],
        )
    give_back_memory()


def _mark(batches: Iterator[pa.RecordBatch], n_words: int, percent: int, common: tuple[np.ndarray, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """A row for each mark of each set; equal sets have equal marks, so a task gives them once."""
    table = np.full(1 << CELL_BITS, RARE, np.uint8)
    table[common[0]] = common[1]
    marked: set[int] = set()
    for batch in batches:
        keys, marks = [], [np.zeros(0, np.int64)]
        for shingles in shingle_sets(batch.column("text"), n_words):
            key = int(shingles.sum(dtype=np.uint64).view(np.int64))
            if len(shingles) and key not in marked:
                marked.add(key)
                keys.append(key)
                marks.append(part_marks(shingles, percent, table))
        owners = np.repeat(np.array(keys, np.int64), [len(m) for m in marks[1:]])
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(marks)), pa.array(owners)], ["mark", "key1"])
    give_back_memory()


def _visit(batches: Iterator[pa.RecordBatch], column: str, sets: Callable, similar: Callable) -> Iterator[pa.RecordBatch]:
    """Links between the texts that ask in a cell and all others there. Rows come cell by cell, asking ones first.

    ``sets`` reads what ``similar`` compares from ``column``.
    """
    cell, asking = None, []
    for batch in batches:
        links: list[tuple[int, int]] = []
        cells = zip(*(batch.column(c).to_pylist() for c in ("cell", "part", "turn")), strict=True)
        rows = zip(cells, batch.column("id").to_pylist(), batch.column("asks").to_pylist(), sets(batch.column(column)), strict=True)
        for key, i, asks, value in rows:
            if key != cell:
                cell, asking = key, []
            links += [(other, i) for other, known in asking if similar(known, value)]
            if asks:
                asking.append((i, value))
        a, b = zip(*links, strict=True) if links else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])
    give_back_memory()


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n_words: int = 5, percent: int = 80,
    bands: int = 40, rows: int = 6,
) -> DataFrame:
    """Groups of texts connected by a Jaccard similarity of at least ``percent`` of 100.

    Returns one row per input row: ``id``, ``n_shingles``, ``component_id`` (the smallest id that can be
    reached over links, itself included) and ``kept`` (true for that smallest id). Shingles are runs of
    ``n_words`` words separated by ASCII white space, without regard to the case of A-Z; a shorter text
    is one shingle. Null texts and texts without words link with nothing. Rows that repeat an id count
    as one document. A null id gets a null component and is never linked.

    No link between groups is missed: bands find the groups, and marks then lead to every link that may be left.

    Texts with equal shingle sets are first reduced to one representative each. In every bucket of a band
    all members are compared with two of them only, which joins a large group of near copies by a number
    of comparisons in proportion to its size. Where texts of several components share a mark, those outside
    the largest one are compared with each other and with all of the largest that share such a mark. Tasks
    read such cells as a stream and emit links only, not pairs.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    texts = texts.where("id is not null")
    signed = staged(texts.mapInArrow(partial(_sign, n_words=n_words, bands=bands, rows=rows), SIGNED), "signatures")
    classes = signed.where("n > 0").groupBy("key1", "key2").agg(
        F.min("id").alias("rep"), F.min_by(F.struct("n", "bands"), "id").alias("of")
    )
    classes = staged(classes.select("key1", "key2", "rep", "of.n", "of.bands"), "classes")
    entries = classes.select(F.col("rep").alias("id"), "n", F.posexplode("bands").alias("band", "value"))
    entries = entries.select("id", "n", F.xxhash64("band", "value").alias("bucket"))

    same = Window.partitionBy("bucket")
    shared = entries.select("*", F.min("id").over(same).alias("low"), F.max("id").over(same).alias("high")).where("low != high")
    shared = staged(shared, "buckets")  # the few buckets of several texts
    met = shared.select("id", "n", F.explode(F.array("low", "high")).alias("cell")).distinct()
    met = met.join(classes.select(F.col("rep").alias("cell"), F.col("n").alias("m")), "cell")
    met = met.where(100 * F.least("n", "m") >= percent * F.greatest("n", "m")).select("cell", "id", (F.col("cell") == F.col("id")).alias("asks"))
    links = _linked(met, signed, texts, n_words, percent)

    parts = staged(connected_components(links, "a", "b"), "parts")
    marks = texts.mapInArrow(partial(_mark, n_words=n_words, percent=percent, common=common_cells(texts, n_words)), "mark long, key1 long")
    left = staged(_left_to_compare(marks, classes, parts, percent), "left")
    more = _linked(left, signed, texts, n_words, percent)

    groups = connected_components(links.unionByName(more), "a", "b")
    members = classes.join(groups, classes.rep == groups.id, "left").select(
        "key1", "key2", F.coalesce("component", "rep").alias("component")
    )
    known = signed.select("id", "n", "key1", "key2").join(members, ["key1", "key2"], "left")
    found = known.select(
        "id", F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("id")).alias("component_id"),
    ).withColumn("kept", F.col("id") == F.col("component_id"))
    nameless = docs.where(F.col(id_col).isNull()).select(
        F.lit(None).cast("long").alias("id"), F.lit(None).cast("long").alias("n_shingles"),
        F.lit(None).cast("long").alias("component_id"), F.lit(True).alias("kept"),
    )
    return found.unionByName(nameless)


def _left_to_compare(marks: DataFrame, classes: DataFrame, parts: DataFrame, percent: int) -> DataFrame:
    """Meetings for all representatives of different components that share a mark and can be similar by their sizes.

    Where a mark is shared by several components, its texts meet in the largest one, and those from outside it ask.
    """
    same = Window.partitionBy("mark")
    marks = marks.select("mark", "key1", F.min("key1").over(same).alias("low"), F.max("key1").over(same).alias("high"))
    marks = staged(marks.where("low != high").select("mark", "key1"), "marks")  # few are shared

    sizes = parts.groupBy("component").agg(F.count("*").alias("members"))
    known = classes.select("key1", F.col("rep").alias("id"), "n").join(parts, "id", "left").join(sizes, "component", "left")
    known = known.select("key1", "id", "n", F.coalesce("component", "id").alias("component"), F.coalesce("members", F.lit(1)).alias("members"))
    by_size = same.orderBy("n")
    placed = marks.join(known, "key1").select("*", F.lag("n").over(by_size).alias("smaller"), F.lead("n").over(by_size).alias("larger"))
    placed = placed.where((100 * F.col("smaller") >= percent * F.col("n")) | (100 * F.col("n") >= percent * F.col("larger")))
    placed = placed.select(
        "id", "component", F.max(F.struct("members", "component")).over(same)["component"].alias("cell"),
        F.min("component").over(same).alias("first"), F.max("component").over(same).alias("last"),
    )
    return placed.where("first != last").select("cell", "id", (F.col("component") != F.col("cell")).alias("asks")).distinct()


def _linked(meetings: DataFrame, signed: DataFrame, texts: DataFrame, n_words: int, percent: int) -> DataFrame:
    """Links between similar texts that meet: those whose outlines allow it are compared by their full shingle sets."""
    glance = partial(_visit, column="outline", sets=_outlines, similar=partial(may_be_similar, percent=percent))
    confirm = partial(_visit, column="text", sets=partial(shingle_sets, n_words=n_words), similar=partial(are_similar, percent=percent))
    close = staged(_links(meetings, signed.select("id", "outline"), glance), "close")
    close = close.select(F.col("a").alias("cell"), F.explode(F.array("a", "b")).alias("id")).distinct()
    return staged(_links(close.withColumn("asks", F.col("cell") == F.col("id")), texts, confirm), "links")


def _may_be_in(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose id is in ``wanted``, and few others, without a shuffle of ``texts``."""
    word = F.shiftrightunsigned(F.xxhash64("id"), 64 - LOOKUP_BITS).alias("word")
    bit = F.xxhash64("id").bitwiseAND(F.lit(63)).cast("int")
    words = wanted.select(word, F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("bit")).groupBy("word").agg(F.bit_or("bit").alias("bits"))
    return texts.select("*", word).join(F.broadcast(words), "word").where(F.getbit("bits", bit) == 1).select(texts.columns)


def _links(meetings: DataFrame, texts: DataFrame, visit: Callable) -> DataFrame:
    """Links that ``visit`` finds between texts that meet in a cell where at least one of them asks.

    Cells are split so that a task holds no more than ``ASKING`` texts: each part of a cell's texts meets each
    turn of its asking ones.
    """
    sizes = meetings.groupBy("cell").agg(F.ceil(F.count("*") / VISITED).alias("parts"), F.ceil(F.count_if("asks") / ASKING).alias("turns"))
    dealt = meetings.join(sizes, "cell").withColumn("part", F.pmod(F.xxhash64("id"), "parts")).withColumn("turn", F.pmod(F.xxhash64("id", F.lit(1)), "turns"))

    def up_to(count: str) -> Column:
        return F.sequence(F.lit(0).cast("long"), F.col(count) - 1)

    asking = dealt.where("asks").select("cell", F.explode(up_to("parts")).alias("part"), "turn", "id", "asks")
    asked = dealt.select("cell", "part", F.explode(up_to("turns")).alias("turn"), "id", F.lit(False).alias("asks"))
    rows = staged(asking.unionByName(asked), "meetings")
    rows = rows.join(_may_be_in(texts, rows), "id")
    keys = ["cell", "part", "turn"]
    rows = rows.repartition(*keys).sortWithinPartitions(*keys, F.desc("asks"))
    return rows.select(*keys, *texts.columns, "asks").mapInArrow(visit, "a long, b long").where("a != b").distinct()
