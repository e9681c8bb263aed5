"""Ingest: raw-file listings become catalogue rows; capture times and serials come from file tags.

A *listing* is a table of files under the storage roots: ``data_path`` (root), ``path`` (relative),
``modification_time``, ``length``, ``content`` and the decoded tags ``tag_datetime`` (EXIF time of a
sidecar JPEG) and ``tag_serial`` (maker-note serial of a raw file). :mod:`reefcat.sources.files`
builds one from real folders; any table with those columns works.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reefcat.functions.paths import is_raw_file, parent_folder, sidecar_jpeg, under_root
from reefcat.functions.values import exif_time, strip_whitespace
from reefcat.operators.common import update_join
from reefcat.sources.catalog import SCHEMAS


def scan_raw_files(listing: DataFrame) -> DataFrame:
    """Raw camera files of a listing, one row per (root, path): ``data_path, path, dive``.

    A raw file ends in '.orf' in any case; names starting with '_' or '.', empty files and paths with
    spaces count. ``dive`` is the folder (``'.'`` at the root). Repeated listing rows collapse.
    """
    return (
        listing.where(is_raw_file("path"))
        .select("data_path", "path")
        .distinct()
        .withColumn("dive", parent_folder("path"))
    )


SCAN_RAW_FILES_SQL = """
SELECT DISTINCT data_path, path,
       CASE WHEN strpos(path, '/') > 0 THEN regexp_extract(path, '^(.*)/[^/]*$', 1) ELSE '.' END AS dive
FROM raw_files WHERE lower(path) LIKE '%.orf'
"""


def latest_listing(listing: DataFrame) -> DataFrame:
    """One row per (root, path): the latest ``modification_time``, ties broken by the larger checksum.

    Adds ``image_md5`` (lowercase hex MD5 of the content) and ``length`` (its byte count).
    """
    hashed = listing.select(
        "data_path", "path", "modification_time", "tag_datetime", "tag_serial",
        F.md5("content").alias("image_md5"), F.octet_length("content").cast("bigint").alias("length"),
    )
    return hashed.groupBy("data_path", "path").agg(
        F.max_by(
            F.struct("image_md5", "length", "tag_datetime", "tag_serial", "modification_time"),
            F.struct("modification_time", "image_md5"),
        ).alias("f")
    ).select("data_path", "path", "f.*")


def file_checksums(listing: DataFrame) -> DataFrame:
    """Content checksum of every listed raw file: ``data_path, path, image_md5, length``."""
    raw = listing.where(is_raw_file("path"))
    return latest_listing(raw).select("data_path", "path", "image_md5", "length")


FILE_CHECKSUMS_SQL = """
SELECT data_path, path, md5(content) AS image_md5, CAST(octet_length(content) AS BIGINT) AS length
FROM raw_files WHERE lower(path) LIKE '%.orf'
QUALIFY row_number() OVER (PARTITION BY data_path, path ORDER BY modification_time DESC, md5(content) DESC) = 1
"""


def new_files(listing: DataFrame, images: DataFrame, dives: DataFrame) -> DataFrame:
    """Raw files whose relative path is not catalogued yet: ``path, dive, data_path, image_md5, ignore, new_dive``.

    The catalogue key is the relative path alone, so a path listed under several roots is added once,
    with the smallest root. Known paths are dropped by an anti-join on the path-only listing before
    any content is hashed. ``new_dive`` marks folders not yet in ``dives``.
    """
    candidates = scan_raw_files(listing)
    new_paths = (
        candidates.join(images.select("path"), "path", "left_anti")
        .groupBy("path").agg(F.min("data_path").alias("data_path"))
    )
    raw = listing.where(is_raw_file("path")).join(new_paths, ["data_path", "path"], "left_semi")
    hashed = latest_listing(raw).select("data_path", "path", "image_md5")
    known_dives = dives.select(F.col("path").alias("dive")).distinct().withColumn("__had", F.lit(True))
    return (
        hashed.withColumn("dive", parent_folder("path"))
        .join(known_dives, "dive", "left")
        .select(
            "path", "dive", "data_path", "image_md5", F.lit(False).alias("ignore"),
            F.col("__had").isNull().alias("new_dive"),
        )
    )


def folder_part(folder: str, parts: int) -> Column:
    """Which of ``parts`` partitions a folder's rows are stored in."""
    return F.coalesce(F.pmod(F.xxhash64(folder), F.lit(parts)), F.lit(0)).cast("int")


def catalogue_rows(added: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of :func:`new_files` in the layout of ``images``, and their new folders, once each, as ``dives``."""
    image_rows = added.select(
        *[
            (F.col(f.name) if f.name in ("path", "dive", "data_path", "image_md5", "ignore")
             else F.lit(False) if f.name == "field_cal_ignore" else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in SCHEMAS["images"].fields
        ]
    )
    dive_rows = added.where("new_dive").groupBy("dive").agg(F.min("data_path").alias("data_path")).select(
        *[
            (F.col("dive") if f.name == "path" else F.col("data_path") if f.name == "data_path"
             else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in SCHEMAS["dives"].fields
        ]
    )
    return image_rows, dive_rows


def append_new_files(added: DataFrame, images: DataFrame, dives: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``images`` and ``dives`` with the rows of :func:`new_files` appended (new folders once each).

    Pass the stored ``added`` table so the appended tables read it rather than hash files again; the
    old tables are read as they are, so only the new rows are ever written before the next step.
    """
    image_rows, dive_rows = catalogue_rows(added)
    return images.unionByName(image_rows.select(*images.columns)), dives.unionByName(dive_rows.select(*dives.columns))


def register_new_files(listing: DataFrame, images: DataFrame, dives: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Add raw files whose relative path is not catalogued yet, and their folders.

    Returns ``(added, images, dives)``: ``added`` is :func:`new_files`; the new tables are the old ones
    with the rows appended (:func:`append_new_files`). A second run on the new tables adds nothing.
    """
    added = new_files(listing, images, dives)
    return (added, *append_new_files(added, images, dives))


REGISTER_NEW_FILES_SQL = f"""
WITH c AS ({SCAN_RAW_FILES_SQL}),
n AS (SELECT path, min(data_path) AS data_path FROM c WHERE path NOT IN (SELECT path FROM images) GROUP BY path),
f AS ({FILE_CHECKSUMS_SQL})
SELECT n.path,
       CASE WHEN strpos(n.path, '/') > 0 THEN regexp_extract(n.path, '^(.*)/[^/]*$', 1) ELSE '.' END AS dive,
       n.data_path, f.image_md5, FALSE AS ignore,
       (CASE WHEN strpos(n.path, '/') > 0 THEN regexp_extract(n.path, '^(.*)/[^/]*$', 1) ELSE '.' END)
         NOT IN (SELECT path FROM dives) AS new_dive
FROM n JOIN f ON f.path = n.path AND f.data_path = n.data_path
"""


def pending_metadata(images: DataFrame, data_paths: DataFrame, field: str) -> DataFrame:
    """Frames still needing a capture time (``'date'``) or serial (``'serial'``), with the file to read.

    Non-ignored frames whose field is null. The serial is read from the raw file; the time from its
    sidecar JPEG (a final upper-case '.ORF' becomes '.JPG'; other names stay). ``full_path`` is the
    root's network name followed by that file, null without a known root. Columns ``path, image_md5,
    field, full_path``; repeated checksums stay.
    """
    if field not in ("date", "serial"):
        raise ValueError("field must be 'date' or 'serial'")
    column, file = ("date", sidecar_jpeg("path")) if field == "date" else ("camera_sn", F.col("path"))
    roots = data_paths.select(F.col("idx").alias("data_path"), F.col("unc_path").alias("__root"))
    return (
        images.where(~F.col("ignore") & F.col(column).isNull())
        .join(roots, "data_path", "left")
        .select("path", "image_md5", F.lit(field).alias("field"), under_root("__root", file).alias("full_path"))
    )


PENDING_METADATA_SQL = """
SELECT i.path, i.image_md5, 'date' AS field, dp.unc_path || regexp_replace(i.path, '\\.ORF$', '.JPG') AS full_path
FROM images i LEFT JOIN data_paths dp ON dp.idx = i.data_path WHERE NOT i.ignore AND i.date IS NULL
UNION ALL
SELECT i.path, i.image_md5, 'serial', dp.unc_path || i.path
FROM images i LEFT JOIN data_paths dp ON dp.idx = i.data_path WHERE NOT i.ignore AND i.camera_sn IS NULL
"""


def _first_frames(images: DataFrame, missing: str, file) -> DataFrame:
    """Per checksum, the first frame by path among non-ignored frames lacking ``missing``."""
    return (
        images.where(~F.col("ignore") & F.col(missing).isNull() & F.col("image_md5").isNotNull())
        .groupBy(F.col("image_md5").alias("cksum"))
        .agg(F.min_by(F.struct("path", "data_path"), "path").alias("f"))
        .select("cksum", F.col("f.data_path").alias("__root"), file(F.col("f.path")).alias("__file"))
    )


def _tag_of(frames: DataFrame, listing: DataFrame, tag: str) -> DataFrame:
    """Join frames to the listing row of their file: same path, same root when the frame has one.

    When the frame's root is unknown, the file under the smallest root is read. Adds ``__found`` and
    the tag column.
    """
    # Only tags of files that some frame names are read, never their contents.
    needed = frames.select(F.col("__file").alias("path")).where(F.col("path").isNotNull()).distinct()
    files = listing.join(needed, "path", "left_semi").groupBy("data_path", "path").agg(
        F.max(F.struct("modification_time", tag)).alias("latest")
    ).select(F.col("data_path").alias("__ldp"), F.col("path").alias("__lpath"), F.col(f"latest.{tag}").alias("__tag"))
    cond = (F.col("__file") == F.col("__lpath")) & (F.col("__root").isNull() | (F.col("__root") == F.col("__ldp")))
    matched = frames.join(files, cond, "left")
    return matched.groupBy("cksum").agg(
        F.min_by(F.struct(F.col("__lpath").isNotNull().alias("found"), F.col("__tag").alias("tag")),
                 F.coalesce(F.col("__ldp"), F.lit(0))).alias("m")
    ).select("cksum", F.col("m.found").alias("__found"), F.col("m.tag").alias(tag))


def extract_capture_times(images: DataFrame, listing: DataFrame) -> DataFrame:
    """Capture time of each undated checksum from its sidecar JPEG's EXIF tag, with error rows.

    One row per checksum (its first frame by path decides): ``cksum, date, error``. ``error`` is
    ``no_sidecar``, ``no_tag`` or ``unparseable_tag`` when ``date`` is null.
    """
    frames = _first_frames(images, "date", sidecar_jpeg)
    tagged = _tag_of(frames, listing, "tag_datetime")
    parsed = exif_time("tag_datetime")
    error = (
        F.when(~F.col("__found"), F.lit("no_sidecar"))
        .when(F.col("tag_datetime").isNull(), F.lit("no_tag"))
        .when(parsed.isNull(), F.lit("unparseable_tag"))
    )
    return tagged.select("cksum", parsed.alias("date"), error.alias("error"))


def extract_camera_serials(images: DataFrame, listing: DataFrame) -> DataFrame:
    """Camera serial of each checksum without one, from its raw file's maker-note tag.

    One row per checksum (first frame by path decides): ``cksum, camera_sn, error``. Leading and
    trailing whitespace is removed and an empty tag is no tag. No tag gives null without an error
    (nothing to set; tried again next pass); ``error`` is ``no_raw_file`` when the file is not listed.
    """
    frames = _first_frames(images, "camera_sn", lambda p: p)
    tagged = _tag_of(frames, listing, "tag_serial")
    return tagged.select(
        "cksum", strip_whitespace("tag_serial").alias("camera_sn"),
        F.when(~F.col("__found"), F.lit("no_raw_file")).alias("error"),
    )


_LATEST_FILES_SQL = """lf AS (
  SELECT * FROM raw_files
  QUALIFY row_number() OVER (PARTITION BY data_path, path ORDER BY modification_time DESC, md5(content) DESC) = 1
)"""


def _tag_sql(missing: str, file_expr: str, tag: str) -> str:
    return f"""
WITH {_LATEST_FILES_SQL},
fr AS (
  SELECT image_md5 AS cksum, data_path AS root, {file_expr} AS file FROM images
  WHERE NOT ignore AND {missing} IS NULL AND image_md5 IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY image_md5 ORDER BY path) = 1
),
m AS (
  SELECT fr.cksum, lf.path IS NOT NULL AS found, lf.{tag} AS tag,
         row_number() OVER (PARTITION BY fr.cksum ORDER BY coalesce(lf.data_path, 0)) AS rn
  FROM fr LEFT JOIN lf ON lf.path = fr.file AND (fr.root IS NULL OR fr.root = lf.data_path)
)
SELECT * FROM m WHERE rn = 1
"""


EXTRACT_CAPTURE_TIMES_SQL = f"""
WITH t AS ({_tag_sql('date', "regexp_replace(path, '\\.ORF$', '.JPG')", 'tag_datetime')}),
p AS (SELECT *, CASE WHEN regexp_full_match(tag, '\\d{{4}}:\\d{{2}}:\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
                     THEN try_strptime(tag, '%Y:%m:%d %H:%M:%S') END AS d FROM t)
SELECT cksum, CASE WHEN year(d) >= 1 THEN d END AS date,
       CASE WHEN NOT found THEN 'no_sidecar' WHEN tag IS NULL THEN 'no_tag'
            WHEN d IS NULL OR year(d) < 1 THEN 'unparseable_tag' END AS error
FROM p
"""

EXTRACT_CAMERA_SERIALS_SQL = f"""
WITH t AS ({_tag_sql('camera_sn', 'path', 'tag_serial')}),
s AS (SELECT *, regexp_replace(tag, '^\\s+|\\s+$', '', 'g') AS sn FROM t)
SELECT cksum, CASE WHEN sn <> '' THEN sn END AS camera_sn, CASE WHEN NOT found THEN 'no_raw_file' END AS error
FROM s
"""


def enrich_frame_metadata(images: DataFrame, times: DataFrame, serials: DataFrame) -> DataFrame:
    """Write extracted capture times and serials onto every copy of each checksum.

    Only successful values are written (ignored copies included, replacing what was there); failed
    extractions and empty serials change nothing, and no row is added or dropped.
    """
    dated = times.where(F.col("date").isNotNull()).select(F.col("cksum").alias("image_md5"), "date")
    named = serials.where(F.col("camera_sn").isNotNull()).select(F.col("cksum").alias("image_md5"), "camera_sn")
    found = dated.unionByName(named, allowMissingColumns=True).groupBy("image_md5").agg(
        F.max("date").alias("date"), F.max("camera_sn").alias("camera_sn")
    )
    return update_join(images, found, "image_md5", ["date", "camera_sn"], keep_on_null=True)


ENRICH_FRAME_METADATA_SQL = f"""
WITH t AS ({EXTRACT_CAPTURE_TIMES_SQL}), s AS ({EXTRACT_CAMERA_SERIALS_SQL})
SELECT i.path, i.image_md5,
       CASE WHEN t.date IS NOT NULL THEN t.date ELSE i.date END AS date,
       CASE WHEN s.camera_sn IS NOT NULL THEN s.camera_sn ELSE i.camera_sn END AS camera_sn
FROM images i LEFT JOIN t ON t.cksum = i.image_md5 LEFT JOIN s ON s.cksum = i.image_md5
"""
