"""Incremental discovery: a pass that touches only what new files change.

``images`` and ``dives`` are stored in partitions by folder. A pass reads narrow columns to find out which folders
gain a file or change a capture time or serial, rewrites the partitions of those folders and leaves all other
files as they are. What a pass is going to do is written before anything is changed, so a pass that was
interrupted can be run again and does the same.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from reefcat.functions.paths import parent_folder
from reefcat.operators import dives as D
from reefcat.operators import ingest as G
from reefcat.sources.catalog import SCHEMAS, table_path
from reefcat.sources.sinks import is_written, replace_partitions, write_table

# Rows whose folder isn't that of their path are kept apart, so a path is always looked up in one place.
STRAY = -1


@dataclass(frozen=True)
class FolderCatalog:
    """``images`` and ``dives`` below ``location``, in ``parts`` partitions by folder.

    One partition for about a million frames keeps both rewriting and the number of files small.
    """

    spark: SparkSession
    location: str
    parts: int = 16

    def start(self, images: DataFrame, dives: DataFrame) -> FolderCatalog:
        """Store both tables, unless a pass has already begun with them."""
        if not is_written(self.spark, self.location, "started"):
            for name, table in (("images", images), ("dives", dives)):
                self.replace(name, table)
            write_table(self.spark.range(1), self.location, "started")
        return self

    def part(self, name: str) -> Column:
        if name == "dives":
            return G.folder_part("path", self.parts)
        stray = ~F.col("dive").eqNullSafe(parent_folder("path"))
        return F.when(stray, STRAY).otherwise(G.folder_part("dive", self.parts))

    def read(self, name: str) -> DataFrame:
        """The table and its ``part``; a filter on ``part`` opens those partitions only."""
        schema = StructType([*SCHEMAS[name].fields, StructField("part", IntegerType())])
        return self.spark.read.schema(schema).parquet(table_path(self.location, name))

    def replace(self, name: str, rows: DataFrame) -> None:
        """Write ``rows`` over the partitions they belong to."""
        columns = SCHEMAS[name].names
        replace_partitions(rows.select(*columns, self.part(name).alias("part")), table_path(self.location, name), "part")


def discover_changed_folders(
    catalog: FolderCatalog, canonical: DataFrame, listing: DataFrame, out: str, tags: DataFrame | None = None, cameras: DataFrame | None = None
) -> DataFrame:
    """Catalogue new files of ``listing``, read missing capture times and serials, and refresh changed folders.

    A folder is changed if it gained a file, or if the capture time or serial of one of its frames did. Only changed
    folders get a new fingerprint, date and flags; they are dated by :func:`~reefcat.operators.dives.dive_dates` and
    keep their date without a dated frame. Returns and writes ``changed_folders``: ``dive, n_new, checksum, date,
    invalid_image, multiple_date, proposed``, the last saying whether the folder is now proposed as canonical. All
    proposals are written for review. ``tags`` are the listing rows to read times and serials from, if more are known
    than ``listing`` holds. With ``cameras``, changed canonical folders get their camera, and ``canonical_dives`` is written.

    ``out`` is a folder of this pass alone. A pass that ended halfway is completed by running it again with the same
    ``out``; a later pass over the same files changes nothing.
    """
    added, times, serials, changed = _plan(catalog, listing, listing if tags is None else tags, out)

    # Frames: new rows, and values read from tags, in the partitions of changed rows.
    touched = _values(changed, "part")
    images = catalog.read("images").where(F.col("part").isin(touched)).drop("part")
    new_rows, _ = G.catalogue_rows(added)
    # After an interruption some are there already. Only paths are compared, so stored rows stay where they are.
    images = images.unionByName(new_rows.join(images.select("path"), "path", "left_anti").select(images.columns))
    catalog.replace("images", G.enrich_frame_metadata(images, times, serials))

    # Folders: fingerprints and dates of the changed ones.
    folders = write_table(changed.where("dive is not null").groupBy("dive").agg(F.sum("n_new").alias("n_new")), out, "folders")
    homes = _values(folders.select(G.folder_part("dive", catalog.parts).alias("part")), "part")
    frames = catalog.read("images").where(F.col("part").isin([*touched, *homes, STRAY])).join(folders.select("dive"), "dive", "left_semi")
    dates = D.dive_dates(frames, folders.select(F.col("dive").alias("path")))
    found = (
        folders.join(D.dive_fingerprints(frames), "dive", "left")
        .join(dates.select(F.col("path").alias("dive"), F.struct("date", "invalid_image", "multiple_date").alias("dated")), "dive", "left")
        .join(frames.groupBy("dive").agg(F.min("data_path").alias("root")), "dive", "left")
    )
    found = write_table(found, out, "refreshed_folders")
    stored = catalog.read("dives").where(F.col("part").isin(homes)).drop("part")
    catalog.replace("dives", _refreshed(stored, found))

    if cameras is not None:
        assigned = D.dive_cameras(frames, canonical.join(folders.select(F.col("dive").alias("path")), "path", "left_semi"), cameras)
        canonical = write_table(D.apply_dive_cameras(canonical, write_table(assigned, out, "folder_cameras")), out, "canonical_dives")
    dives = catalog.read("dives").drop("part")
    proposals = write_table(D.elect_canonical_dives(dives, canonical), out, "proposals")
    now = dives.groupBy(F.col("path").alias("dive")).agg(F.min(F.struct("checksum", "date", "invalid_image", "multiple_date")).alias("now"))
    proposed = proposals.select(F.col("path").alias("dive"), F.lit(True).alias("proposed"))
    result = folders.join(now, "dive").join(proposed, "dive", "left").select(
        "dive", "n_new", "now.*", F.coalesce("proposed", F.lit(False)).alias("proposed")
    )
    return write_table(result, out, "changed_folders")


def _plan(catalog: FolderCatalog, listing: DataFrame, tags: DataFrame, out: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """New files, times and serials by checksum, and the folders and partitions of all rows that change.

    If this pass wrote its plan before, that one is used: part of it may be carried out already.
    """
    spark, names = catalog.spark, ["registered_files", "capture_times", "camera_serials", "planned_changes"]
    if is_written(spark, out, names[-1]):
        return tuple(spark.read.parquet(table_path(out, name)) for name in names)
    images = catalog.read("images")
    # A path can only be known in the partition of its folder.
    homes = _values(G.scan_raw_files(listing).select(G.folder_part("dive", catalog.parts).alias("part")), "part")
    known = images.where(F.col("part").isin([*homes, STRAY]))
    added = write_table(G.new_files(listing, known, catalog.read("dives")), out, names[0])

    new_rows, _ = G.catalogue_rows(added)
    frames = images.unionByName(new_rows.withColumn("part", catalog.part("images")))
    times = write_table(G.extract_capture_times(frames, tags), out, names[1])
    serials = write_table(G.extract_camera_serials(frames, tags), out, names[2])
    # Only few columns of the other partitions are read, to find copies whose values change.
    read = times.where("date is not null").select("cksum", F.col("date").alias("new_date")).join(
        serials.where("camera_sn is not null").select("cksum", F.col("camera_sn").alias("new_sn")), "cksum", "full"
    )
    differs = ~F.coalesce("new_date", "date").eqNullSafe(F.col("date")) | ~F.coalesce("new_sn", "camera_sn").eqNullSafe(F.col("camera_sn"))
    altered = images.join(read, images["image_md5"] == read["cksum"]).where(differs).select("dive", "part", F.lit(0).alias("n_new"))
    gained = new_rows.select("dive", catalog.part("images").alias("part"), F.lit(1).alias("n_new"))
    changed = altered.unionByName(gained).groupBy("dive", "part").agg(F.sum("n_new").alias("n_new"))
    return added, times, serials, write_table(changed, out, names[3])


def _values(rows: DataFrame, column: str) -> list[int]:
    """The distinct partition numbers in a column: as many as there are partitions at most."""
    return [r[0] for r in rows.select(column).distinct().collect()]


def _refreshed(stored: DataFrame, found: DataFrame) -> DataFrame:
    """``stored`` folders with the values of ``found``, and a row for each of those that wasn't stored."""
    new = found.withColumnRenamed("dive", "path").select("path", F.col("checksum").alias("new_checksum"), "dated", "root", F.lit(True).alias("seen"))
    both = stored.join(new, "path", "full")
    dated = {c: F.when(F.col("dated").isNotNull(), F.col(f"dated.{c}")).otherwise(F.col(c)) for c in ("date", "invalid_image", "multiple_date")}
    values = {"checksum": F.when(F.col("seen"), F.col("new_checksum")).otherwise(F.col("checksum")), "data_path": F.coalesce("data_path", "root"), **dated}
    return both.select(*[values.get(c, F.col(c)).alias(c) for c in stored.columns])
