"""Processing backlogs: frames waiting for the next step, cut to a budget and batched per camera."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reefcat.functions.paths import under_root
from reefcat.operators.common import with_camera_idx
from reefcat.sources.catalog import PRIORITY_NAMES


def priority_rank(priority: str | Column = "priority") -> Column:
    """0 for HIGH, 1 for MEDIUM, 2 for LOW, null for anything else."""
    p = F.col(priority) if isinstance(priority, str) else priority
    pos = F.array_position(F.array(*[F.lit(n) for n in PRIORITY_NAMES]), p)
    return F.when(pos > 0, (pos - 1).cast("int"))


def canonical_frames(images: DataFrame, canonical: DataFrame, priority: str | None = None) -> DataFrame:
    """Images rows of canonical dives with the dive's ``priority``; only ``priority`` when given."""
    dives = canonical.select(F.col("path").alias("dive"), "priority")
    if priority is not None:
        dives = dives.where(F.col("priority") == priority)
    return images.join(dives, "dive")


def preprocess_backlog(
    images: DataFrame, canonical: DataFrame, cameras: DataFrame, priority: str | None = "HIGH",
    exclude_assigned: bool = False,
) -> DataFrame:
    """Frames waiting for a preprocessed JPEG: ``path, cksum, camera_idx`` (+ ``priority`` when None).

    Non-ignored frames of canonical dives of that priority without a preprocessed JPEG. A checksum
    copied into several canonical dives appears once per copy. Recorded assignments do not exclude a
    frame unless ``exclude_assigned`` is set (then frames holding a preprocess job id are left out).
    """
    rows = canonical_frames(images, canonical, priority).where(
        ~F.col("ignore") & F.col("preprocess_jpeg_path").isNull()
    )
    if exclude_assigned:
        rows = rows.where(F.col("preprocess_job_id").isNull())
    return _backlog_columns(with_camera_idx(rows, cameras), priority)


def laser_jpeg_backlog(
    images: DataFrame, canonical: DataFrame, laser_labels: DataFrame, cameras: DataFrame,
    priority: str | None = "HIGH", exclude_assigned: bool = False,
) -> DataFrame:
    """Frames with a complete laser label still waiting for a laser JPEG; columns as the preprocess backlog.

    ``exclude_assigned`` leaves out frames that already hold a laser preprocessing job id.
    """
    done = laser_labels.where(F.col("complete")).select(F.col("cksum").alias("image_md5"))
    rows = (
        canonical_frames(images, canonical, priority)
        .where(~F.col("ignore") & F.col("preprocess_laser_jpeg_path").isNull())
        .join(done, "image_md5", "left_semi")
    )
    if exclude_assigned:
        rows = rows.where(F.col("preprocess_laser_job_id").isNull())
    return _backlog_columns(with_camera_idx(rows, cameras), priority)


def _backlog_columns(rows: DataFrame, priority: str | None) -> DataFrame:
    cols = ["path", F.col("image_md5").alias("cksum"), "camera_idx"]
    if priority is None:
        cols.append("priority")
    return rows.select(*cols)


def _backlog_order() -> list[Column]:
    """Camera ascending with nulls last, then checksum (nulls last), then path."""
    return [F.col("camera_idx").asc_nulls_last(), F.col("cksum").asc_nulls_last(), F.col("path").asc()]


def _ordered_checksums() -> Column:
    """The batch's checksums in backlog order (cksum nulls last, then path), repeats kept."""
    entries = F.array_sort(F.collect_list(F.struct(F.col("cksum").isNull(), "cksum", "path")))
    return F.transform(entries, lambda e: e["cksum"])


def camera_batches(backlog: DataFrame, limit: int = 1000) -> DataFrame:
    """First ``limit`` backlog frames by camera (nulls last), checksum and path, then one array per camera.

    The limit counts frames before grouping; it is a bounded top-N, kept by every partition and merged.
    """
    top = backlog.orderBy(*_backlog_order()).limit(limit)
    return top.groupBy("camera_idx").agg(_ordered_checksums().alias("checksums"))


_CAMERA_IDS_QUERY = (
    "SELECT serial_number, min(idx) AS camera_idx FROM cameras WHERE serial_number IS NOT NULL GROUP BY 1"
)
_CAMERA_IDS_SQL = f"ids AS ({_CAMERA_IDS_QUERY})"


def preprocess_backlog_sql(priority: str = "HIGH") -> str:
    return f"""
SELECT i.path, i.image_md5 AS cksum, ids.camera_idx
FROM images i LEFT JOIN ({_CAMERA_IDS_QUERY}) ids ON ids.serial_number = i.camera_sn
WHERE NOT i.ignore AND i.preprocess_jpeg_path IS NULL
  AND i.dive IN (SELECT path FROM canonical_dives WHERE priority = '{priority}')
"""


def laser_jpeg_backlog_sql(priority: str = "HIGH") -> str:
    return f"""
SELECT i.path, i.image_md5 AS cksum, ids.camera_idx
FROM images i LEFT JOIN ({_CAMERA_IDS_QUERY}) ids ON ids.serial_number = i.camera_sn
WHERE NOT i.ignore AND i.preprocess_laser_jpeg_path IS NULL
  AND i.dive IN (SELECT path FROM canonical_dives WHERE priority = '{priority}')
  AND i.image_md5 IN (SELECT cksum FROM laser_labels WHERE complete)
"""


PREPROCESS_BACKLOG_SQL = preprocess_backlog_sql("HIGH")
LASER_JPEG_BACKLOG_SQL = laser_jpeg_backlog_sql("HIGH")

CAMERA_BATCHES_SQL = f"""
WITH top AS (
  SELECT * FROM ({PREPROCESS_BACKLOG_SQL}) b
  ORDER BY camera_idx ASC NULLS LAST, cksum ASC NULLS LAST, path LIMIT 1000
)
SELECT camera_idx, list(cksum ORDER BY cksum ASC NULLS LAST, path) AS checksums FROM top GROUP BY camera_idx
"""

# The four backlog tiers in the order they fill a budget: (tier, operation, backlog kind, priority).
DEFAULT_TIERS = [
    (1, "preprocess_laser", "laser_jpeg", "HIGH"),
    (2, "preprocess", "preprocess", "HIGH"),
    (3, "preprocess_laser", "laser_jpeg", "LOW"),
    (4, "preprocess", "preprocess", "LOW"),
]


def _with_label_state(frames: DataFrame, labels: DataFrame, name: str) -> DataFrame:
    """Add ``name``: whether the frame's checksum has a complete label (true), an open one (false) or none (null)."""
    state = labels.where(F.col("cksum").isNotNull()).groupBy(F.col("cksum").alias("image_md5")).agg(
        F.max(F.coalesce("complete", F.lit(False))).alias(name)
    )
    return frames.join(state, "image_md5", "left")


def tiered_backlog(
    images: DataFrame, canonical: DataFrame, laser_labels: DataFrame, cameras: DataFrame,
    tiers: Sequence[tuple[int, str, str, str]] = DEFAULT_TIERS, exclude_assigned: bool = False,
) -> DataFrame:
    """All tier rows at once: ``tier, operation, path, cksum, camera_idx``.

    ``images`` is read once: each frame is tested for every tier, and gives one row for each it belongs to.
    The rows of a tier are those of :func:`preprocess_backlog` or :func:`laser_jpeg_backlog`.
    """
    waits = {
        "preprocess": F.col("preprocess_jpeg_path").isNull(),
        "laser_jpeg": F.col("preprocess_laser_jpeg_path").isNull(),
    }
    if unknown := {kind for _, _, kind, _ in tiers} - set(waits):
        raise ValueError(f"unknown backlog kinds {sorted(unknown)}")
    if exclude_assigned:
        waits["preprocess"] &= F.col("preprocess_job_id").isNull()
        waits["laser_jpeg"] &= F.col("preprocess_laser_job_id").isNull()
    dives = canonical.where(F.col("priority").isin(sorted({priority for *_, priority in tiers})))
    frames = canonical_frames(images.where(~F.col("ignore") & (waits["preprocess"] | waits["laser_jpeg"])), dives)
    frames = with_camera_idx(_with_label_state(frames, laser_labels, "__labelled"), cameras)
    waits["laser_jpeg"] &= F.col("__labelled")
    member = [
        F.when((F.col("priority") == priority) & waits[kind], F.struct(F.lit(tier).alias("tier"), F.lit(operation).alias("operation")))
        for tier, operation, kind, priority in tiers
    ]
    return frames.select(
        F.explode(F.array_compact(F.array(*member))).alias("__in"), "path", F.col("image_md5").alias("cksum"), "camera_idx"
    ).select("__in.*", "path", "cksum", "camera_idx")


def priority_batches(tiered: DataFrame, n_images: int = 1000) -> DataFrame:
    """Fill one budget of ``n_images`` frames from the tiers in order; one batch per tier and camera.

    Each tier takes up to the remaining budget, ordered by camera (nulls last), checksum and path, so
    the whole fill is one global top-N over (tier, camera, checksum, path): every partition keeps its
    first ``n_images`` rows and the merge keeps the overall first ones.
    """
    top = tiered.orderBy(F.col("tier").asc(), *_backlog_order()).limit(n_images)
    return top.groupBy("tier", "operation", "camera_idx").agg(_ordered_checksums().alias("checksums")).select(
        F.col("tier").cast("int").alias("tier"), "operation", "camera_idx", "checksums"
    )


PRIORITY_BATCHES_SQL = f"""
WITH t AS (
  SELECT 1 AS tier, 'preprocess_laser' AS operation, * FROM ({laser_jpeg_backlog_sql('HIGH')})
  UNION ALL SELECT 2, 'preprocess', * FROM ({preprocess_backlog_sql('HIGH')})
  UNION ALL SELECT 3, 'preprocess_laser', * FROM ({laser_jpeg_backlog_sql('LOW')})
  UNION ALL SELECT 4, 'preprocess', * FROM ({preprocess_backlog_sql('LOW')})
),
top AS (SELECT * FROM t ORDER BY tier, camera_idx ASC NULLS LAST, cksum ASC NULLS LAST, path LIMIT 1000)
SELECT CAST(tier AS INTEGER) AS tier, operation, camera_idx,
       list(cksum ORDER BY cksum ASC NULLS LAST, path) AS checksums
FROM top GROUP BY tier, operation, camera_idx
"""


def labeling_candidates(
    images: DataFrame, canonical: DataFrame, labels: DataFrame, derived_column: str, priority: str | None = None
) -> DataFrame:
    """Images rows whose checksum is ready for labelling: a derived JPEG exists and no label row does.

    ``derived_column`` is ``preprocess_jpeg_path`` (laser labels) or ``preprocess_laser_jpeg_path``
    (head/tail labels). ``ignore`` is not tested. Keeps ``priority``.
    """
    return (
        canonical_frames(images, canonical, priority)
        .where(F.col("image_md5").isNotNull() & F.col(derived_column).isNotNull())
        .join(labels.select(F.col("cksum").alias("image_md5")), "image_md5", "left_anti")
    )


def backlog_by_priority(
    images: DataFrame, canonical: DataFrame, laser_labels: DataFrame, headtail_labels: DataFrame,
    cameras: DataFrame,
) -> DataFrame:
    """Size of every backlog per priority and camera: ``stage, priority, camera_idx, n_rows, n_checksums``.

    Stages: ``preprocess`` and ``laser_jpeg`` (backlog rows), ``laser_label`` and ``headtail_label``
    (images rows whose checksum would be queued for that label kind at that priority, routing aside).
    ``images`` is read once; a frame gives one row for each stage it waits for.
    """
    frames = canonical_frames(images, canonical.where(F.col("priority").isin(PRIORITY_NAMES)))
    frames = _with_label_state(_with_label_state(frames, laser_labels, "__laser"), headtail_labels, "__headtail")
    has_jpeg, has_laser_jpeg = F.col("preprocess_jpeg_path").isNotNull(), F.col("preprocess_laser_jpeg_path").isNotNull()
    has_sum = F.col("image_md5").isNotNull()
    stages = {
        "preprocess": ~F.col("ignore") & ~has_jpeg,
        "laser_jpeg": ~F.col("ignore") & ~has_laser_jpeg & F.col("__laser"),
        "laser_label": has_sum & has_jpeg & F.col("__laser").isNull(),
        "headtail_label": has_sum & has_laser_jpeg & F.col("__headtail").isNull(),
    }
    waiting = F.array_compact(F.array(*[F.when(waits, F.lit(stage)) for stage, waits in stages.items()]))
    return (
        with_camera_idx(frames, cameras)
        .select(F.explode(waiting).alias("stage"), "priority", "camera_idx", "image_md5")
        .groupBy("stage", "priority", "camera_idx")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("image_md5").alias("n_checksums"))
    )


BACKLOG_BY_PRIORITY_SQL = f"""
WITH {_CAMERA_IDS_SQL},
f AS (
  SELECT i.*, c.priority, ids.camera_idx FROM images i
  JOIN canonical_dives c ON c.path = i.dive
  LEFT JOIN ids ON ids.serial_number = i.camera_sn
  WHERE c.priority IN ('HIGH', 'MEDIUM', 'LOW')
),
s AS (
  SELECT 'preprocess' AS stage, priority, camera_idx, image_md5 FROM f
  WHERE NOT ignore AND preprocess_jpeg_path IS NULL
  UNION ALL
  SELECT 'laser_jpeg', priority, camera_idx, image_md5 FROM f
  WHERE NOT ignore AND preprocess_laser_jpeg_path IS NULL
    AND image_md5 IN (SELECT cksum FROM laser_labels WHERE complete)
  UNION ALL
  SELECT 'laser_label', priority, camera_idx, image_md5 FROM f
  WHERE image_md5 IS NOT NULL AND preprocess_jpeg_path IS NOT NULL
    AND image_md5 NOT IN (SELECT cksum FROM laser_labels)
  UNION ALL
  SELECT 'headtail_label', priority, camera_idx, image_md5 FROM f
  WHERE image_md5 IS NOT NULL AND preprocess_laser_jpeg_path IS NOT NULL
    AND image_md5 NOT IN (SELECT cksum FROM headtail_labels)
)
SELECT stage, priority, camera_idx, count(*) AS n_rows, count(DISTINCT image_md5) AS n_checksums
FROM s GROUP BY ALL
"""


def dive_label_funnel(
    images: DataFrame, canonical: DataFrame, laser_labels: DataFrame, headtail_labels: DataFrame
) -> DataFrame:
    """How many non-ignored frames of each canonical dive reached each stage; dives without frames give zeros."""
    laser_done = laser_labels.where(F.col("complete")).select(F.col("cksum").alias("image_md5")).distinct() \
        .withColumn("__laser", F.lit(1))
    ht_done = headtail_labels.where(F.col("complete")).select(F.col("cksum").alias("image_md5")).distinct() \
        .withColumn("__ht", F.lit(1))
    frames = (
        images.where(~F.col("ignore"))
        .join(canonical.select(F.col("path").alias("dive")), "dive", "left_semi")
        .join(laser_done, "image_md5", "left")
        .join(ht_done, "image_md5", "left")
    )
    counts = frames.groupBy("dive").agg(
        F.count(F.lit(1)).alias("n_frames"),
        F.count("preprocess_jpeg_path").alias("n_preprocessed"),
        F.count("__laser").alias("n_laser_labelled"),
        F.count("preprocess_laser_jpeg_path").alias("n_laser_jpeg"),
        F.count("__ht").alias("n_headtail_labelled"),
    )
    names = ["n_frames", "n_preprocessed", "n_laser_labelled", "n_laser_jpeg", "n_headtail_labelled"]
    return canonical.select("path", "priority").join(counts, canonical["path"] == counts["dive"], "left").select(
        "path", "priority", *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in names]
    )


DIVE_LABEL_FUNNEL_SQL = """
WITH f AS (
  SELECT i.*, i.image_md5 IN (SELECT cksum FROM laser_labels WHERE complete) AS laser_done,
         i.image_md5 IN (SELECT cksum FROM headtail_labels WHERE complete) AS ht_done
  FROM images i WHERE NOT i.ignore
)
SELECT c.path, c.priority,
       count(f.path) AS n_frames,
       count(f.preprocess_jpeg_path) AS n_preprocessed,
       count(*) FILTER (WHERE f.laser_done) AS n_laser_labelled,
       count(f.preprocess_laser_jpeg_path) AS n_laser_jpeg,
       count(*) FILTER (WHERE f.ht_done) AS n_headtail_labelled
FROM canonical_dives c LEFT JOIN f ON f.dive = c.path
GROUP BY c.path, c.priority
"""


def export_job_manifest(
    images: DataFrame, canonical: DataFrame, laser_labels: DataFrame, data_paths: DataFrame,
    cameras: DataFrame, limit: int = 1000, output: str = "/out",
    rewrites: Sequence[tuple[str, str]] = (),
) -> DataFrame:
    """Manifest of the first ``limit`` canonical frames without a laser task, one job per camera serial.

    Frames are taken by priority rank (HIGH, MEDIUM, LOW) then path, ignored ones included. Each
    frame's path is its root's local mount followed by its path; ``rewrites`` replace literal
    prefixes in that path, in order. Columns: ``camera_sn, display_name, job_name, data,
    lens_calibration, format, output``.
    """
    tasked = laser_labels.where(F.col("task_id").isNotNull()).select(F.col("cksum").alias("image_md5"))
    frames = canonical_frames(images, canonical).join(tasked, "image_md5", "left_anti")
    top = frames.select(
        "path", "camera_sn", "data_path", priority_rank("priority").alias("__rank")
    ).orderBy(F.col("__rank").asc_nulls_last(), F.col("path")).limit(limit)
    roots = data_paths.select(F.col("idx").alias("data_path"), F.col("path").alias("__root"))
    full = under_root("__root", "path")
    for old, new in rewrites:
        full = F.replace(full, F.lit(old), F.lit(new))
    located = top.join(roots, "data_path", "left").select("camera_sn", "__rank", "path", full.alias("__full"))
    groups = located.groupBy("camera_sn").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct(F.col("__rank").isNull(), "__rank", "path", "__full"))),
            lambda e: e["__full"],
        ).alias("data")
    )
    cams = cameras.where(F.col("serial_number").isNotNull()).groupBy("serial_number").agg(
        F.min_by(F.struct("name", "lens_cal_path"), "idx").alias("__cam")
    )
    return groups.join(cams, groups["camera_sn"] == cams["serial_number"], "left").select(
        "camera_sn",
        F.col("__cam.name").alias("display_name"),
        F.lit("preprocess").alias("job_name"),
        "data",
        F.col("__cam.lens_cal_path").alias("lens_calibration"),
        F.lit("JPG").alias("format"),
        F.lit(output).alias("output"),
    )


EXPORT_JOB_MANIFEST_SQL = """
WITH f AS (
  SELECT i.path, i.camera_sn, i.data_path,
         CASE c.priority WHEN 'HIGH' THEN 0 WHEN 'MEDIUM' THEN 1 WHEN 'LOW' THEN 2 END AS rnk
  FROM images i JOIN canonical_dives c ON c.path = i.dive
  WHERE i.image_md5 IS NULL OR i.image_md5 NOT IN (SELECT cksum FROM laser_labels WHERE task_id IS NOT NULL)
),
top AS (SELECT * FROM f ORDER BY rnk ASC NULLS LAST, path LIMIT 1000),
g AS (
  SELECT top.camera_sn, list(dp.path || top.path ORDER BY rnk ASC NULLS LAST, top.path) AS data
  FROM top LEFT JOIN data_paths dp ON dp.idx = top.data_path GROUP BY top.camera_sn
),
cams AS (SELECT serial_number, arg_min(name, idx) AS name, arg_min(lens_cal_path, idx) AS lens FROM cameras GROUP BY 1)
SELECT g.camera_sn, cams.name AS display_name, 'preprocess' AS job_name, g.data,
       cams.lens AS lens_calibration, 'JPG' AS format, '/out' AS output
FROM g LEFT JOIN cams ON cams.serial_number = g.camera_sn
"""


def manifest_document(manifest: DataFrame) -> DataFrame:
    """The manifest as one JSON document ``{jobs: [{display_name, job_name, parameters: {...}}]}``.

    One row per job collapses to a single row; the job count is bounded by the number of cameras.
    """
    job = F.struct(
        F.col("display_name"), F.col("job_name"),
        F.struct(
            F.col("data"), F.col("lens_calibration").alias("lens-calibration"), F.col("format"), F.col("output")
        ).alias("parameters"),
    )
    return manifest.agg(
        F.to_json(
            F.struct(F.coalesce(F.collect_list(job), F.array()).alias("jobs")), {"ignoreNullFields": "false"}
        ).alias("doc")
    )
