"""Dealing documents into shards of equal bytes, tokens and rows.

Balancing three sums at once is vector bin packing. It is solved over a bounded number of units, not
over documents, so the packing itself stays small however large the corpus is.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reefcat.llm.staging import staged

UNITS_PER_SHARD = 250
LOADS = ["bytes", "tokens", "rows"]
IMPORTANCE = np.array([1, 0.01, 0.01])  # of each load when shards are evened out in the end
LEVEL = 0.001  # shards whose bytes differ by less than this share of a shard are even


def assign_shards(
    docs: DataFrame, n_shards: int, id_col: str = "doc_id", text_col: str = "text", overhead: int = 16,
    units_per_shard: int = UNITS_PER_SHARD,
) -> DataFrame:
    """A shard and a place in it for every document.

    Returns one row per input row: ``id``, ``size`` (UTF-8 bytes of the text plus ``overhead``), ``tokens``
    (estimated by words), ``text_crc32``, ``shard`` (from 0) and ``slot`` (places in the shard from 0, without
    gaps). Shards get nearly the same sums of bytes, tokens and rows.

    Equal texts form a group, and groups are hashed into units that are placed as a whole, each where the dot
    product of its loads with what the shard still has room for is highest, largest first. A group that
    outweighs a unit is a unit of its own, so equal texts share a shard. Only a group that no shard could hold is
    split by id, into pieces of about a quarter of a shard, which even out. In the end, units are moved between the
    fullest and the emptiest shard until their bytes are level. Rows of a heavy unit are numbered in parts. There are at most a few units for each
    of ``n_shards * units_per_shard``; only their sums reach Spark's driver. A null text counts as empty; null and
    repeated ids are placed like any other.
    """
    text, units = F.coalesce(F.col(text_col).cast("string"), F.lit("")), n_shards * units_per_shard
    rows = staged(
        docs.select(
            F.col(id_col).alias("id"), (F.octet_length(text) + overhead).cast("long").alias("size"),
            (F.length(text) - F.length(F.replace(text, F.lit(" "))) + 1).cast("long").alias("tokens"),
            F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("group"),
        ),
        "sizes",
    )
    sums = [F.sum("size").alias("bytes"), F.sum("tokens").alias("tokens"), F.count("*").alias("rows")]
    total = rows.agg(*sums).first()
    share = F.greatest(*[F.col(c) / float(total[c] or 1) for c in LOADS])
    # At most three groups in each unit's worth of load can weigh more than a unit, so this table is bounded.
    pieces = F.when(share > 1 / n_shards, F.ceil(4 * share * n_shards)).otherwise(1)
    heavy = rows.groupBy("group").agg(*sums).where(share > 1 / units).select(
        "group", pieces.alias("pieces"), F.ceil(share * units).alias("parts")
    )
    piece = F.pmod(F.xxhash64("id", F.lit("piece")), "pieces")
    unit = F.when(F.col("pieces").isNull(), F.pmod("group", F.lit(units))).otherwise(F.xxhash64("group", piece))
    part = F.coalesce(F.pmod(F.xxhash64("id", F.lit("part")), "parts"), F.lit(0))
    rows = rows.join(F.broadcast(heavy), "group", "left").withColumns({"unit": unit, "part": part})
    cells = rows.groupBy("unit", "part").agg(*sums).orderBy("unit", "part").toPandas()
    loads = cells.groupby("unit")[LOADS].sum()
    cells["shard"] = _pack(loads.to_numpy(float), n_shards)[loads.index.get_indexer(cells["unit"])]
    cells["before"] = cells.groupby("shard")["rows"].cumsum() - cells["rows"]
    placed = docs.sparkSession.createDataFrame(
        list(cells[["unit", "part", "shard", "before"]].astype(int).itertuples(index=False, name=None)),
        "unit long, part long, shard int, before long",
    )
    place = F.row_number().over(Window.partitionBy("unit", "part").orderBy("id", "text_crc32", "size")) - 1
    return rows.join(F.broadcast(placed), ["unit", "part"]).select(
        "id", "size", "tokens", "text_crc32", "shard", (F.col("before") + place).alias("slot")
    )


def _pack(loads: np.ndarray, n_shards: int) -> np.ndarray:
    """The shard of each unit."""
    weights = loads / np.maximum(loads.sum(0), 1)
    room = np.full((n_shards, loads.shape[1]), 1 / n_shards)
    shards = np.zeros(len(loads), int)
    for i in np.argsort(-weights.max(1), kind="stable"):
        shards[i] = np.argmax(room @ weights[i])
        room[shards[i]] -= weights[i]
    return _levelled(weights, shards, room)


def _levelled(weights: np.ndarray, shards: np.ndarray, room: np.ndarray) -> np.ndarray:
    """Move or swap units between the fullest and the emptiest shard by bytes, as long as that evens them out."""
    nothing = np.zeros((1, weights.shape[1]))
    while True:
        full, empty = int(np.argmin(room[:, 0])), int(np.argmax(room[:, 0]))
        gap = room[empty] - room[full]
        if gap[0] * len(room) <= LEVEL:
            return shards
        give, take = np.flatnonzero(shards == full), np.flatnonzero(shards == empty)
        moved = np.concatenate([weights[give], nothing])[:, None] - np.concatenate([weights[take], nothing])[None]
        uneven = (gap - 2 * moved) ** 2 @ IMPORTANCE
        a, b = np.unravel_index(np.argmin(uneven), uneven.shape)
        if uneven[a, b] >= gap**2 @ IMPORTANCE * (1 - 1e-9):
            return shards
        room[full] += moved[a, b]
        room[empty] -= moved[a, b]
        shards[give[a : a + 1]], shards[take[b : b + 1]] = empty, full
