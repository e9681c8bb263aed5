"""Groups of nearly equal embedding vectors, by NN-descent.

Every vector keeps a short list of its nearest neighbours so far. Lists begin with what a few sorted orders
of random projections put side by side, and improve by looking at the neighbours of neighbours, which are
likely to be close too. Only links at or above the threshold count in the end.

A list full of such links may hide more. It is enlarged by all vectors that are connected with its own: these
are compared exactly, so they needn't be listed, and the list has room for neighbours outside that group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reefcat.llm.components import connected_components
from reefcat.llm.staging import staged
from reefcat.operators.common import ship_to_executors

ship_to_executors(__name__)

SIDE_BY_SIDE = 128  # vectors compared with each other around a place in a sorted order
BLOCK = 1000  # vectors on each side of one exact comparison
AUDITED = 1000  # vectors in an audit, doubled up to MOST_AUDITED while they have fewer than ENOUGH_LINKS
MOST_AUDITED = 32_000
ENOUGH_LINKS = 100
AUDITS = 8
SPEAKERS = 32  # members of a group in every second sorted order, so that large groups meet others there


def near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding",
    label_col: str = "label", neighbours: int = 10, orders: int = 12, recall: float = 0.999,
) -> DataFrame:
    """Groups of vectors of one label that are connected by cosines of at least ``threshold``.

    Returns one row per input row: ``id``, ``n_links`` (other vectors at or above the threshold),
    ``component_id`` (the smallest id that can be reached over links, itself included) and ``kept`` (true for
    that id). A vector links with nothing if its label is null, or it is null, empty or zero or holds a null or
    non-finite number; vectors of different lengths never link. Repeated rows count as one vector.

    Equal vectors are reduced to one first. While any list of ``neighbours`` is full of links, the search goes on
    for neighbours outside the groups found so far. The members of a group are compared exactly, in blocks, so all
    their links count. An audit compares a sample of vectors, large enough to have some links, with all others; while less than the share ``recall``
    of their links to different vectors is found, ``orders`` more sorted orders are searched. After ``AUDITS``
    failed audits it is an error.
    """
    vector = F.col(vector_col).cast("array<double>")
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"), vector.alias("vector"))
    rows = rows.withColumn("norm", norm)
    usable = F.col("id").isNotNull() & F.col("label").isNotNull() & (F.col("norm") > 0) & (F.col("norm") < float("inf"))
    sound = rows.where(usable).select(
        "id", F.concat_ws(":", "label", F.size("vector")).alias("space"), F.transform("vector", lambda x: x / F.col("norm")).alias("unit")
    ).distinct()
    classes = sound.groupBy("space", "unit").agg(F.min("id").alias("rep"), F.count("*").alias("copies"))
    points = staged(classes.select(F.col("rep").alias("id"), "space", "unit", "copies"), "points")

    least, grouped, lists, groups = 2 * threshold**2 - 1, _grouped(points, None), None, None
    audits = 0
    for attempt in count():
        found = _sorted_orders(grouped, orders, attempt, neighbours, least)
        lists = _best(found if lists is None else lists.unionByName(found), neighbours)
        lists = _descend(grouped, staged(lists, "lists"), neighbours, least)
        links = lists.where(~F.col("inside") & (F.col("cosine") >= threshold)).select("id", "other")
        full = not links.groupBy("id").count().where(F.col("count") >= neighbours).isEmpty()
        known = links if groups is None else links.unionByName(groups.select("id", F.col("component").alias("other")))
        groups = staged(connected_components(known, "id", "other"), "groups")
        if not full:
            counts = staged(_count_links(points, groups, threshold), "counts")
            share = _recall(points, counts, threshold)
            if share >= recall:
                break
            audits += 1
            if audits == AUDITS:
                raise RuntimeError(f"only {share:.2%} of the links of sampled vectors were found")
        grouped = staged(_grouped(points, groups), "grouped")
        lists = _regrouped(lists, grouped)

    named = points.join(groups, "id", "left").join(counts, "id", "left").select(
        "space", "unit", F.coalesce("component", "id").alias("component_id"), (F.coalesce("near", "copies") - 1).alias("n_links")
    )
    linked = sound.join(named, ["space", "unit"]).select("id", "n_links", "component_id").dropDuplicates(["id"])
    return rows.select("id").join(linked, "id", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id")
    ).withColumn("kept", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _grouped(points: DataFrame, groups: DataFrame | None) -> DataFrame:
    """``points`` with the group each is in, by itself at first, and the number of its members."""
    if groups is None:
        return points.select("id", "space", "unit", F.col("id").alias("component"), F.lit(1).cast("long").alias("members"))
    sizes = groups.groupBy("component").agg(F.count("*").alias("members"))
    return points.join(groups.join(sizes, "component"), "id", "left").select(
        "id", "space", "unit", F.coalesce("component", "id").alias("component"), F.coalesce("members", F.lit(1)).alias("members")
    )


def _regrouped(lists: DataFrame, grouped: DataFrame) -> DataFrame:
    """``lists`` with each neighbour marked as inside or outside the vector's present group."""
    of = grouped.select("id", "component")
    inside = F.col("component") == F.col("component_other")
    return lists.drop("inside").join(of, "id").join(of.toDF("other", "component_other"), "other").select("id", "other", "cosine", inside.alias("inside"))


def _best(lists: DataFrame, neighbours: int) -> DataFrame:
    """The nearest neighbours of each vector, as many inside its group as outside."""
    order = Window.partitionBy("id", "inside").orderBy(F.desc("cosine"), "other")
    lists = lists.groupBy("id", "other", "inside").agg(F.max("cosine").alias("cosine"))
    return lists.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours).drop("rank")


def _sorted_orders(grouped: DataFrame, orders: int, seed: int, neighbours: int, least: float) -> DataFrame:
    """Neighbours of other groups found side by side when vectors are sorted by the signs of random projections."""
    coded = grouped.mapInArrow(
        partial(_codes, orders=orders, seed=seed),
        "id long, space string, unit array<double>, component long, members long, codes array<long>",
    )
    coded = coded.select("id", "space", "unit", "component", "members", F.posexplode("codes").alias("order", "code"))
    speaks = F.pmod(F.xxhash64("id", "order", F.lit(seed)), "members") < SPEAKERS
    coded = coded.where((F.col("order") % 2 == 0) | speaks).drop("members")
    keys = ["space", "order", "code", "id"]
    return coded.repartitionByRange(*keys).sortWithinPartitions(*keys).mapInArrow(
        partial(_side_by_side, neighbours=neighbours, least=least), "id long, other long, cosine double"
    ).withColumn("inside", F.lit(False))


def _codes(batches: Iterator[pa.RecordBatch], orders: int, seed: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes = np.zeros((len(batch), orders), np.int64)
        lengths = np.asarray(batch.column("unit").value_lengths())
        for length in np.unique(lengths):
            of = np.flatnonzero(lengths == length)
            planes = np.random.default_rng((seed, int(length))).normal(size=(int(length), orders * 48))
            signs = (_matrix(batch.column("unit").take(pa.array(of))) @ planes > 0).reshape(len(of), orders, 48)
            codes[of] = signs @ (1 << np.arange(48, dtype=np.int64))
        ends = pa.array(np.arange(len(batch) + 1) * orders, pa.int32())
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(ends, pa.array(codes.ravel()))], [*batch.schema.names, "codes"])


def _side_by_side(batches: Iterator[pa.RecordBatch], neighbours: int, least: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spaces = pa.compute.rank(batch.column("space"), tiebreaker="min").to_numpy().astype(np.int64) * 4096 + batch.column("order").to_numpy()
        borders = [0, *(np.flatnonzero(np.diff(spaces)) + 1), len(batch)]
        ids, groups, found = batch.column("id").to_numpy(), batch.column("component").to_numpy(), []
        for first, last in zip(borders[:-1], borders[1:], strict=True):
            unit = _matrix(batch.column("unit").slice(first, last - first))
            for start in range(0, last - first, SIDE_BY_SIDE // 2):  # half of each stretch is in the next one too
                part = unit[start : start + SIDE_BY_SIDE]
                cosine = part @ part.T
                group = groups[first + start : first + start + len(part)]
                cosine[group[:, None] == group] = -2
                near = np.argsort(-cosine, axis=1)[:, :neighbours]
                rows = np.repeat(np.arange(len(part)), near.shape[1])
                best = cosine[rows, near.ravel()]
                good = best >= least
                found.append((ids[first + start + rows[good]], ids[first + start + near.ravel()[good]], best[good]))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "other", "cosine"])


def _descend(grouped: DataFrame, lists: DataFrame, neighbours: int, least: float) -> DataFrame:
    """Compare each two neighbours of a vector, if they are of different groups, until hardly any list gets better."""
    unit = grouped.select("id", "unit", "component")
    while True:
        back = lists.select(F.col("other").alias("id"), F.col("id").alias("other"), "cosine", "inside")
        around = _best(lists.unionByName(back), neighbours).select("id", "other", "inside")
        pairs = around.join(around.toDF("id", "next", "inside_next"), "id").where("other < next and not (inside and inside_next)")
        pairs = pairs.select("other", "next").distinct()
        pairs = pairs.join(lists.select(F.col("id").alias("other"), F.col("other").alias("next")), ["other", "next"], "left_anti")
        cosine = F.aggregate(F.zip_with("unit", "unit_next", lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)
        met = pairs.join(unit.toDF("other", "unit", "component"), "other").join(unit.toDF("next", "unit_next", "component_next"), "next")
        met = met.where("component != component_next").select("other", "next", cosine.alias("cosine")).where(F.col("cosine") >= least)
        both = F.explode(F.array(F.struct(F.col("other").alias("id"), F.col("next").alias("other"), "cosine"), F.struct(F.col("next").alias("id"), "other", "cosine")))
        met = met.select(both.alias("found")).select("found.*").withColumn("inside", F.lit(False))
        better = staged(_best(lists.unionByName(met), neighbours), "lists")
        gained = better.join(lists, ["id", "other"], "left_anti").count()
        lists = better
        if gained <= 0.01 * lists.count():
            return lists


def _count_links(points: DataFrame, groups: DataFrame, threshold: float) -> DataFrame:
    """For every vector in a group, how many rows of the group (its own included) and how many different vectors are near."""
    members = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    dealt = groups.join(members, "component").join(points, "id").withColumn("own", F.pmod(F.xxhash64("id"), "blocks"))
    cells = dealt.withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    cells = cells.select("component", F.least("own", "with").alias("a"), F.greatest("own", "with").alias("b"), "own", "id", "unit", "copies")
    counted = cells.groupBy("component", "a", "b").applyInPandas(partial(_near, threshold=threshold), "id long, near long, different long")
    return counted.groupBy("id").agg(F.sum("near").alias("near"), F.sum("different").alias("different"))


def _near(cell: pd.DataFrame, threshold: float) -> pd.DataFrame:
    first = (cell["own"] == cell["a"]).to_numpy()
    unit, copies = np.stack(cell["unit"].to_numpy()), cell["copies"].to_numpy()
    if first.all():
        near = unit @ unit.T >= threshold
        np.fill_diagonal(near, True)
        return pd.DataFrame({"id": cell["id"], "near": near @ copies, "different": near.sum(1) - 1})
    near = unit[first] @ unit[~first].T >= threshold
    return pd.DataFrame({
        "id": np.concatenate([cell["id"][first], cell["id"][~first]]),
        "near": np.concatenate([near @ copies[~first], near.T @ copies[first]]),
        "different": np.concatenate([near.sum(1), near.sum(0)]),
    })


def _recall(points: DataFrame, counts: DataFrame, threshold: float) -> float:
    """The share of the links of some vectors to different ones, looked for among all, that the groups hold."""
    known = points.join(counts, "id", "left").select("id", "space", "unit", F.coalesce("different", F.lit(0)).alias("different"))
    size = AUDITED
    while True:
        asked = known.orderBy(F.xxhash64("id")).limit(size).toPandas()
        queries = {s: (g["id"].to_numpy(), np.stack(g["unit"].to_numpy())) for s, g in asked.groupby("space")}
        queries = points.sparkSession.sparkContext.broadcast(queries)
        linked = points.select("id", "space", "unit").mapInArrow(partial(_all_links, queries=queries, threshold=threshold), "links long")
        links = linked.agg(F.sum("links")).first()[0] or 0
        if links >= ENOUGH_LINKS or len(asked) < size or size >= MOST_AUDITED:
            return float(asked["different"].sum() / links) if links else 1.0
        size *= 2


def _all_links(batches: Iterator[pa.RecordBatch], queries: Broadcast, threshold: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spaces, total = np.array(batch.column("space").to_pylist()), 0
        for space in np.unique(spaces):
            if space in queries.value:
                of, (ids, unit) = np.flatnonzero(spaces == space), queries.value[space]
                near = _matrix(batch.column("unit").take(pa.array(of))) @ unit.T >= threshold
                total += int((near & (batch.column("id").to_numpy()[of][:, None] != ids)).sum())
        yield pa.RecordBatch.from_arrays([pa.array([total], pa.int64())], ["links"])
