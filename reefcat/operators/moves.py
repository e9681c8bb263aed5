"""Canonical dives whose folder was moved: found again by the fingerprint of their frames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def plan_relocations(images: DataFrame, fingerprints: DataFrame, canonical: DataFrame) -> DataFrame:
    """Where canonical dives without frames have gone: ``old_path, path, data_path, n_places``.

    ``fingerprints`` (``dive, checksum``) are those of the present folders. A dive can move to any folder with its
    checksum that isn't a canonical dive itself; of several (``n_places``), the smallest path is taken.
    ``data_path`` is the smallest root that has frames there. A dive without a checksum, or one that shares it
    with another lost dive, finds nothing: ``path`` is null.
    """
    dives = canonical.where("path is not null").groupBy("path").agg(F.min("checksum").alias("checksum"))
    lost = dives.join(images.select(F.col("dive").alias("path")), "path", "left_anti")
    sole = lost.where("checksum is not null").groupBy("checksum").agg(F.min("path").alias("old_path"), F.count("*").alias("n")).where("n = 1")
    free = fingerprints.join(dives.select(F.col("path").alias("dive")), "dive", "left_anti")
    places = free.join(sole, "checksum").groupBy("old_path").agg(F.min("dive").alias("dive"), F.count("*").alias("n_places"))
    roots = images.join(places.select("dive"), "dive", "left_semi").groupBy("dive").agg(F.min("data_path").alias("data_path"))
    found = places.join(roots, "dive", "left").withColumnRenamed("dive", "path")
    return lost.select(F.col("path").alias("old_path")).join(found, "old_path", "left").select(
        "old_path", "path", "data_path", F.coalesce("n_places", F.lit(0)).cast("long").alias("n_places")
    )


def relocate(canonical: DataFrame, moves: DataFrame) -> DataFrame:
    """``canonical`` with the new path and root of each moved dive; ``slate_images`` naming an old path follow."""
    moved = moves.where("path is not null")
    place = moved.select(F.col("old_path").alias("__old"), F.col("path").alias("__new"), F.col("data_path").alias("__root"))
    slate = moved.select(F.col("old_path").alias("__slate_old"), F.col("path").alias("__slate_new"))
    joined = canonical.join(place, F.col("path") == F.col("__old"), "left").join(slate, F.col("slate_images") == F.col("__slate_old"), "left")
    return joined.withColumns({
        "path": F.coalesce("__new", "path"),
        "data_path": F.when(F.col("__new").isNotNull(), F.col("__root")).otherwise(F.col("data_path")),
        "slate_images": F.coalesce("__slate_new", "slate_images"),
    }).select(canonical.columns)
