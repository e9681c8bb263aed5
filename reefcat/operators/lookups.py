"""Lookups by checksum or folder: raw paths, frame metadata, folder frames, mounts, calibrations.

The service answered these one key at a time; here each takes a whole key table and is one join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reefcat.functions.paths import component_prefixes, under_root
from reefcat.operators.common import known_checksums, usable_copies, with_camera_idx


def checksum_keys(images: DataFrame, laser_labels: DataFrame) -> DataFrame:
    """Distinct non-null checksums named by images or laser labels (column ``cksum``)."""
    return (
        images.select(F.col("image_md5").alias("cksum"))
        .unionByName(laser_labels.select("cksum"))
        .where(F.col("cksum").isNotNull())
        .distinct()
    )


def resolve_raw_paths(keys: DataFrame, images: DataFrame, canonical: DataFrame, data_paths: DataFrame) -> DataFrame:
    """Network path of a usable raw copy of each key: ``cksum, unc_path, known``.

    The usable copy with the smallest path is served; ``unc_path`` is its root's network name followed
    by its path, null when unknown or when its root is missing.
    """
    first = usable_copies(images, canonical).groupBy(F.col("image_md5").alias("cksum")).agg(
        F.min_by(F.struct("path", "data_path"), "path").alias("copy")
    )
    roots = data_paths.select(F.col("idx").alias("__idx"), F.col("unc_path").alias("__unc"))
    return (
        keys.select("cksum").join(first, "cksum", "left")
        .join(roots, F.col("copy.data_path") == F.col("__idx"), "left")
        .select(
            "cksum",
            under_root("__unc", "copy.path").alias("unc_path"),
            F.col("copy").isNotNull().alias("known"),
        )
    )


_USABLE_SQL = """usable AS (
  SELECT * FROM images
  WHERE NOT ignore AND image_md5 IS NOT NULL AND dive IN (SELECT path FROM canonical_dives)
)"""

RESOLVE_RAW_PATHS_SQL = f"""
WITH keys AS (
  SELECT image_md5 AS cksum FROM images WHERE image_md5 IS NOT NULL
  UNION SELECT cksum FROM laser_labels WHERE cksum IS NOT NULL
),
{_USABLE_SQL},
first AS (SELECT image_md5, path, data_path FROM usable QUALIFY row_number() OVER (PARTITION BY image_md5 ORDER BY path) = 1)
SELECT k.cksum, dp.unc_path || f.path AS unc_path, f.image_md5 IS NOT NULL AS known
FROM keys k LEFT JOIN first f ON f.image_md5 = k.cksum LEFT JOIN data_paths dp ON dp.idx = f.data_path
"""


def frame_metadata(keys: DataFrame, images: DataFrame, canonical: DataFrame, cameras: DataFrame) -> DataFrame:
    """Metadata of each known key's first copy by path (that copy may be ignored or not canonical).

    Columns ``cksum, image_path, dive, camera_idx, date``; unknown keys are left out.
    """
    known = known_checksums(images, canonical).join(keys.select("cksum").distinct(), "cksum", "left_semi")
    first = images.where(F.col("image_md5").isNotNull()).groupBy(F.col("image_md5").alias("cksum")).agg(
        F.min_by(F.struct("path", "dive", "camera_sn", "date"), "path").alias("f")
    )
    rows = known.join(first, "cksum").select(
        "cksum", F.col("f.path").alias("image_path"), F.col("f.dive").alias("dive"),
        F.col("f.camera_sn").alias("camera_sn"), F.col("f.date").alias("date"),
    )
    return with_camera_idx(rows, cameras).select("cksum", "image_path", "dive", "camera_idx", "date")


_CAMERA_IDS_SQL = """ids AS (
  SELECT serial_number, min(idx) AS camera_idx FROM cameras WHERE serial_number IS NOT NULL GROUP BY 1
)"""

FRAME_METADATA_SQL = f"""
WITH {_USABLE_SQL}, {_CAMERA_IDS_SQL},
first AS (SELECT * FROM images WHERE image_md5 IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY image_md5 ORDER BY path) = 1)
SELECT f.image_md5 AS cksum, f.path AS image_path, f.dive, ids.camera_idx, f.date
FROM first f LEFT JOIN ids ON ids.serial_number = f.camera_sn
WHERE f.image_md5 IN (SELECT image_md5 FROM usable)
"""


def dive_frames(images: DataFrame, canonical: DataFrame) -> DataFrame:
    """Frame checksums of each canonical dive, by the dive's fingerprint.

    ``frames`` keeps ignored frames, repeats and nulls, sorted ascending with nulls first; a dive with
    no images gives ``[null]``; ``n_frames`` counts its images rows. The array is one row per dive,
    so it is as long as the dive; :func:`dive_frame_rows` is the unbounded, row-per-frame form.
    """
    rows = dive_frame_rows(images, canonical)
    return rows.groupBy("checksum").agg(
        F.sort_array(F.transform(F.collect_list(F.struct("image_md5")), lambda s: s["image_md5"])).alias("frames"),
        F.count("path").cast("int").alias("n_frames"),
    )


def dive_frame_rows(images: DataFrame, canonical: DataFrame) -> DataFrame:
    """One row per (canonical checksum, images row of that dive): ``checksum, path, image_md5``.

    A canonical dive without images gives one row with null path and checksum.
    """
    dives = canonical.where(F.col("checksum").isNotNull()).select(F.col("path").alias("dive"), "checksum")
    return dives.join(images.select("dive", "path", "image_md5"), "dive", "left").select(
        "checksum", "path", "image_md5"
    )


DIVE_FRAMES_SQL = """
SELECT c.checksum, list_sort(list(i.image_md5), 'ASC', 'NULLS FIRST') AS frames,
       CAST(count(i.path) AS INTEGER) AS n_frames
FROM canonical_dives c LEFT JOIN images i ON i.dive = c.path
WHERE c.checksum IS NOT NULL
GROUP BY c.checksum
"""


# Mount tables up to this many rows are matched inside each row by an ordered prefix test (no shuffle).
INLINE_MOUNTS = 64


def remap_paths(
    paths: DataFrame, mounts: DataFrame, column: str = "unc", key: str = "path", inline_limit: int = INLINE_MOUNTS,
) -> DataFrame:
    """Local mount path of each network path in ``column``: adds ``local_path, n_matches``.

    ``mounts`` has ``idx`` (configured order), ``unc_path`` and ``path``. Both count as ending in '/', written
    or not, so only whole components match. The first matching mount in ``idx`` order wins, not the longest; no match
    gives a null local path and ``n_matches`` 0.

    A mount table of at most ``inline_limit`` rows (storage roots are few) is read once and tested in
    each row as an ordered chain of prefix tests, so the paths are never shuffled. A larger one is
    matched by an equi-join of each path's '/'-terminated prefixes; ``key`` identifies a row there.
    """
    folder = {c: F.regexp_replace(c, "(?<!/)\\z", "/").alias(c) for c in ("unc_path", "path")}
    mounts = mounts.select("idx", folder["unc_path"], folder["path"])
    rows = mounts.limit(inline_limit + 1).collect()
    if len(rows) <= inline_limit:
        return _remap_inline(paths, rows, column)
    return _remap_by_join(paths, mounts, column, key)


def _remap_inline(paths: DataFrame, rows: list, column: str) -> DataFrame:
    unc = F.col(column)
    mounts = [r for r in rows if r["unc_path"] is not None]
    ranked = sorted((r for r in mounts if r["idx"] is not None), key=lambda r: r["idx"])
    local = F.lit(None).cast("string")
    for r in reversed(ranked):
        local = F.when(unc.startswith(r["unc_path"]),
                       F.concat(F.lit(r["path"]), F.substring(unc, len(r["unc_path"]) + 1, 1 << 30))).otherwise(local)
    n = F.lit(0)
    for r in mounts:
        n = n + F.coalesce(unc.startswith(r["unc_path"]).cast("int"), F.lit(0))
    return paths.select("*", local.alias("local_path"), n.cast("int").alias("n_matches"))


def _remap_by_join(paths: DataFrame, mounts: DataFrame, column: str, key: str) -> DataFrame:
    keyed = paths.withColumn("__row", F.col(key))
    offers = keyed.select("__row", column, F.explode(component_prefixes(column)).alias("__prefix"))
    m = mounts.select(F.col("idx").alias("__m_idx"), F.col("unc_path").alias("__prefix"), F.col("path").alias("__mount"))
    hits = offers.join(m, "__prefix").groupBy("__row").agg(
        F.count(F.lit(1)).cast("int").alias("__n"),
        F.min_by(F.struct("__mount", "__prefix"), "__m_idx").alias("__first"),
    )
    local = F.concat(
        F.col("__first.__mount"), F.expr(f"substring({column}, length(__first.__prefix) + 1)")
    )
    return keyed.join(hits, "__row", "left").select(
        *[F.col(c) for c in paths.columns],
        local.alias("local_path"),
        F.coalesce(F.col("__n"), F.lit(0)).alias("n_matches"),
    )


def image_unc_paths(images: DataFrame, data_paths: DataFrame) -> DataFrame:
    """``path, unc``: each image's network path (root name followed by path); images without a root are left out."""
    roots = data_paths.select(F.col("idx").alias("data_path"), F.col("unc_path").alias("__root"))
    return images.join(roots, "data_path").select("path", under_root("__root", "path").alias("unc"))


REMAP_PATHS_SQL = """
WITH p AS (SELECT i.path, dp.unc_path || i.path AS unc FROM images i JOIN data_paths dp ON dp.idx = i.data_path),
m AS (
  SELECT p.path, d.idx, d.path || substr(p.unc, length(d.unc_path) + 1) AS local_path
  FROM p JOIN data_paths d ON starts_with(p.unc, d.unc_path)
),
agg AS (SELECT path, arg_min(local_path, idx) AS local_path, CAST(count(*) AS INTEGER) AS n FROM m GROUP BY path)
SELECT p.path, p.unc, agg.local_path, coalesce(agg.n, 0) AS n_matches
FROM p LEFT JOIN agg ON agg.path = p.path
"""


def completed_labels(laser_labels: DataFrame, images: DataFrame, canonical: DataFrame) -> DataFrame:
    """Complete laser labels of known checksums: ``cksum, task_id, x, y`` as stored."""
    return (
        laser_labels.where(F.col("complete"))
        .join(known_checksums(images, canonical), "cksum", "left_semi")
        .select("cksum", "task_id", "x", "y")
    )


COMPLETED_LABELS_SQL = f"""
WITH {_USABLE_SQL}
SELECT cksum, task_id, x, y FROM laser_labels
WHERE complete AND cksum IN (SELECT image_md5 FROM usable)
"""


def completed_headtail_labels(headtail_labels: DataFrame, images: DataFrame, canonical: DataFrame) -> DataFrame:
    """Complete head/tail labels of known checksums, with their coordinates as stored."""
    return (
        headtail_labels.where(F.col("complete"))
        .join(known_checksums(images, canonical), "cksum", "left_semi")
        .select("cksum", "task_id", "head_x", "head_y", "tail_x", "tail_y")
    )


COMPLETED_HEADTAIL_LABELS_SQL = f"""
WITH {_USABLE_SQL}
SELECT cksum, task_id, head_x, head_y, tail_x, tail_y FROM headtail_labels
WHERE complete AND cksum IN (SELECT image_md5 FROM usable)
"""


def measurement_inputs(
    images: DataFrame, canonical: DataFrame, laser_labels: DataFrame, headtail_labels: DataFrame,
    cameras: DataFrame, lens_cal: DataFrame, depth_cal: DataFrame,
) -> DataFrame:
    """What measuring a fish needs, for each checksum with a complete laser and head/tail label.

    Gives the usable copy with the smallest path, its camera, the label points, and the ids of all lens
    calibrations of that camera and depth calibrations of that folder (empty when there are none; no date is
    preferred). ``ready`` says that no coordinate is missing and both kinds of calibration exist.
    """
    laser = laser_labels.where("complete").select("cksum", F.col("x").alias("laser_x"), F.col("y").alias("laser_y"))
    points = ["head_x", "head_y", "tail_x", "tail_y"]
    labelled = laser.join(headtail_labels.where("complete").select("cksum", *points), "cksum")
    copies = usable_copies(images, canonical).groupBy(F.col("image_md5").alias("cksum")).agg(
        F.min(F.struct("path", "dive", "camera_sn")).alias("copy")
    )
    frames = labelled.join(copies, "cksum").select("*", "copy.path", "copy.dive", "copy.camera_sn")
    serials = cameras.where("serial_number is not null").groupBy(F.col("serial_number").alias("camera_sn")).agg(
        F.min("idx").alias("camera_idx")
    )
    lenses = lens_cal.groupBy("camera_idx").agg(F.sort_array(F.collect_list("idx")).alias("lens_cals"))
    depths = depth_cal.groupBy(F.col("calibration_data").alias("checksum")).agg(F.sort_array(F.collect_list("idx")).alias("depth_cals"))
    dives = canonical.select(F.col("path").alias("dive"), "checksum").join(depths, "checksum").select("dive", "depth_cals")
    none = F.array().cast("array<bigint>")
    found = frames.join(serials, "camera_sn", "left").join(lenses, "camera_idx", "left").join(dives, "dive", "left").select(
        "cksum", "path", "dive", "camera_idx", "laser_x", "laser_y", *points,
        F.coalesce("lens_cals", none).alias("lens_cals"), F.coalesce("depth_cals", none).alias("depth_cals"),
    )
    complete = F.array_size(F.array_compact(F.array("laser_x", "laser_y", *points))) == 6
    return found.withColumn("ready", complete & (F.size("lens_cals") > 0) & (F.size("depth_cals") > 0))


MEASUREMENT_INPUTS_SQL = f"""
WITH {_USABLE_SQL},
copy AS (SELECT image_md5, path, dive, camera_sn FROM usable QUALIFY row_number() OVER (PARTITION BY image_md5 ORDER BY path) = 1),
f AS (
  SELECT l.cksum, c.path, c.dive, (SELECT min(idx) FROM cameras WHERE serial_number = c.camera_sn) AS camera_idx,
         l.x AS laser_x, l.y AS laser_y, h.head_x, h.head_y, h.tail_x, h.tail_y
  FROM laser_labels l JOIN headtail_labels h ON h.cksum = l.cksum AND h.complete JOIN copy c ON c.image_md5 = l.cksum
  WHERE l.complete
),
lens AS (SELECT camera_idx, list_sort(list(idx)) AS ids FROM lens_cal GROUP BY camera_idx),
depth AS (
  SELECT d.path AS dive, list_sort(list(p.idx)) AS ids
  FROM canonical_dives d JOIN depth_cal p ON p.calibration_data = d.checksum GROUP BY d.path
),
g AS (
  SELECT f.*, coalesce(lens.ids, []) AS lens_cals, coalesce(depth.ids, []) AS depth_cals
  FROM f LEFT JOIN lens ON lens.camera_idx = f.camera_idx LEFT JOIN depth ON depth.dive = f.dive
)
SELECT *, laser_x IS NOT NULL AND laser_y IS NOT NULL AND head_x IS NOT NULL AND head_y IS NOT NULL
       AND tail_x IS NOT NULL AND tail_y IS NOT NULL AND len(lens_cals) > 0 AND len(depth_cals) > 0 AS ready
FROM g
"""


def calibration_lookup(lens_cal: DataFrame, depth_cal: DataFrame, cameras: DataFrame) -> DataFrame:
    """Every calibration with what it is looked up by: ``kind, key, idx, date, parameters, ...``.

    Lens calibrations are keyed by camera (``key`` is the camera idx as text, ``serial_number`` given);
    depth calibrations by the fingerprint of the dive they were measured on, with their lens
    calibration's parameters. No rule picks one date, so all calibrations are returned.
    ``calibration_type`` is the JSON ``type`` field of the parameters.
    """
    cams = cameras.select(F.col("idx").alias("camera_idx"), "serial_number")
    lens = lens_cal.join(cams, "camera_idx", "left").select(
        F.lit("lens").alias("kind"),
        F.col("camera_idx").cast("string").alias("key"),
        "idx", "date", "parameters",
        F.get_json_object("parameters", "$.type").alias("calibration_type"),
        "serial_number",
        F.lit(None).cast("bigint").alias("lens_cal"),
        F.lit(None).cast("string").alias("lens_parameters"),
    )
    lens_params = lens_cal.select(F.col("idx").alias("lens_cal"), F.col("parameters").alias("lens_parameters"))
    depth = depth_cal.join(lens_params, "lens_cal", "left").select(
        F.lit("depth").alias("kind"),
        F.col("calibration_data").alias("key"),
        "idx", "date", "parameters",
        F.get_json_object("parameters", "$.type").alias("calibration_type"),
        F.lit(None).cast("string").alias("serial_number"),
        "lens_cal", "lens_parameters",
    )
    return lens.unionByName(depth)
