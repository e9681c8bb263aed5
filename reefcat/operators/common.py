"""Building blocks shared by the operators: camera lookup, usable copies, update joins."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Sequence

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ship_to_executors(module_name: str) -> None:
    """Serialise the per-partition functions of ``module_name`` by value.

    Executors then run them without having this package installed.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def camera_ids(cameras: DataFrame) -> DataFrame:
    """``serial_number -> camera_idx``, one row per serial (the smallest idx if a serial repeats)."""
    return (
        cameras.where(F.col("serial_number").isNotNull())
        .groupBy("serial_number")
        .agg(F.min("idx").alias("camera_idx"))
    )


def with_camera_idx(frames: DataFrame, cameras: DataFrame, serial: str = "camera_sn") -> DataFrame:
    """Add ``camera_idx``: the camera whose serial equals ``serial`` exactly, else null."""
    ids = camera_ids(cameras).withColumnRenamed("serial_number", "__serial")
    return frames.join(ids, frames[serial] == ids["__serial"], "left").drop("__serial")


def canonical_paths(canonical: DataFrame) -> DataFrame:
    return canonical.select(F.col("path").alias("dive")).where(F.col("dive").isNotNull())


def usable_copies(images: DataFrame, canonical: DataFrame) -> DataFrame:
    """Non-ignored images rows with a checksum whose folder is a canonical dive.

    A checksum with at least one usable copy is *known*: its raw file can be served and its frames
    can be queued.
    """
    return (
        images.where(~F.col("ignore") & F.col("image_md5").isNotNull())
        .join(canonical_paths(canonical), "dive", "left_semi")
    )


def known_checksums(images: DataFrame, canonical: DataFrame) -> DataFrame:
    """Distinct checksums (column ``cksum``) with a usable copy."""
    return usable_copies(images, canonical).select(F.col("image_md5").alias("cksum")).distinct()


def update_join(
    target: DataFrame,
    changes: DataFrame,
    on: Sequence[str] | str,
    columns: Iterable[str],
    target_on: Sequence[str] | str | None = None,
    keep_on_null: bool = False,
) -> DataFrame:
    """Table update as a join: where a change row matches, its ``columns`` replace the target's.

    ``changes`` must hold at most one row per key; callers reduce it first (``max_by`` and similar).
    Rows without a match keep their values, nothing is inserted and nothing is dropped.
    Keys are matched on ``target_on`` in the target (default: the same names as ``on``). With
    ``keep_on_null``, a null in a change row leaves that column as it is, so changes to several columns can
    share one table and one join.
    """
    on = [on] if isinstance(on, str) else list(on)
    target_on = on if target_on is None else ([target_on] if isinstance(target_on, str) else list(target_on))
    columns = list(columns)
    # Rows with a null key never match; keeping them out of the join keeps them out of one
    # shuffle partition (most frames carry no job id, for example).
    no_key = None
    for k in target_on:
        term = F.col(k).isNull()
        no_key = term if no_key is None else no_key | term
    unmatched = target.where(no_key)
    target = target.where(~no_key)
    renamed = changes.select(
        *[F.col(k).alias(f"__k{i}") for i, k in enumerate(on)],
        *[F.col(c).alias(f"__v_{c}") for c in columns],
        F.lit(True).alias("__matched"),
    )
    cond: Column | None = None
    for i, k in enumerate(target_on):
        term = target[k] == renamed[f"__k{i}"]
        cond = term if cond is None else cond & term
    joined = target.join(renamed, cond, "left")
    out = []
    for c in target.columns:
        if c in columns:
            replaced = F.col(f"__v_{c}").isNotNull() if keep_on_null else F.col("__matched")
            out.append(F.when(replaced, F.col(f"__v_{c}")).otherwise(target[c]).alias(c))
        else:
            out.append(target[c])
    return joined.select(*out).unionByName(unmatched)


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
