"""Reports on the catalogue: headline counts, constraint audits, progress, estimates, exceptions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reefcat.operators.common import union_all


def catalog_summary(
    images: DataFrame, dives: DataFrame, canonical: DataFrame, laser_labels: DataFrame,
    headtail_labels: DataFrame, jobs: DataFrame, proposals: DataFrame,
) -> DataFrame:
    """Headline counts, one row per metric: ``metric, n``."""
    def count(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("metric"), "n")

    def complete(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count_if(F.col("complete")).alias("n")).select(F.lit(name).alias("metric"), "n")

    return union_all([
        count(images, "images"), count(dives, "dives"), count(canonical, "canonical_dives"),
        count(laser_labels, "laser_labels"), count(headtail_labels, "headtail_labels"), count(jobs, "jobs"),
        complete(laser_labels, "laser_complete"), complete(headtail_labels, "headtail_complete"),
        count(proposals, "proposed_canonical"),
    ]).select("metric", F.col("n").cast("bigint").alias("n"))


def catalog_summary_sql(proposals_sql: str) -> str:
    return f"""
SELECT 'images' AS metric, count(*) AS n FROM images
UNION ALL SELECT 'dives', count(*) FROM dives
UNION ALL SELECT 'canonical_dives', count(*) FROM canonical_dives
UNION ALL SELECT 'laser_labels', count(*) FROM laser_labels
UNION ALL SELECT 'headtail_labels', count(*) FROM headtail_labels
UNION ALL SELECT 'jobs', count(*) FROM jobs
UNION ALL SELECT 'laser_complete', count(*) FILTER (WHERE complete) FROM laser_labels
UNION ALL SELECT 'headtail_complete', count(*) FILTER (WHERE complete) FROM headtail_labels
UNION ALL SELECT 'proposed_canonical', count(*) FROM ({proposals_sql})
"""


# (table, key column) of every table with a primary key.
PRIMARY_KEYS = [
    ("images", "path"), ("dives", "path"), ("canonical_dives", "path"), ("laser_labels", "cksum"),
    ("headtail_labels", "cksum"), ("jobs", "job_id"), ("data_paths", "idx"), ("cameras", "idx"),
    ("dive_slates", "idx"),
]
# (table, column, referenced table, referenced column) of every reference.
FOREIGN_KEYS = [
    ("images", "dive", "dives", "path"),
    ("images", "data_path", "data_paths", "idx"),
    ("dives", "data_path", "data_paths", "idx"),
    ("dives", "camera", "cameras", "idx"),
    ("canonical_dives", "camera", "cameras", "idx"),
    ("canonical_dives", "slate_id", "dive_slates", "idx"),
    ("canonical_dives", "slate_images", "canonical_dives", "path"),
    ("images", "preprocess_job_id", "jobs", "job_id"),
    ("images", "preprocess_laser_job_id", "jobs", "job_id"),
]
# (table, column) that must not be null.
NOT_NULL = [("images", "ignore"), ("canonical_dives", "priority"), ("jobs", "job_status")]
UNIQUE = [("canonical_dives", "checksum")]


def audit_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows that break the catalogue's key, uniqueness, not-null and reference rules.

    One row per violation: ``table, rule, column, key``. ``pk``: a repeated or null key, one row per
    offending value; ``unique``: a repeated non-null unique value; ``fk``: a non-null reference with no
    target, keyed by the referencing row's key; ``not_null``: a null in a required column.

    Each table is read once to check its own rows: references are looked up on the way, and one aggregation by
    key brings together what is wrong with each key. Only the key columns that others refer to are read besides.
    """
    parts = []
    for table, key in PRIMARY_KEYS:
        if table not in tables:
            continue
        rows, problems = tables[table], {}
        for i, (_, column, target, target_column) in enumerate(r for r in FOREIGN_KEYS if r[0] == table and r[2] in tables):
            known = tables[target].select(F.col(target_column).alias(f"__target{i}")).distinct()
            rows = rows.join(known, F.col(column) == F.col(f"__target{i}"), "left")
            problems["fk", column] = F.col(column).isNotNull() & F.col(f"__target{i}").isNull()
        problems |= {("not_null", column): F.col(column).isNull() for of, column in NOT_NULL if of == table}
        found = rows.groupBy(F.col(key).cast("string").alias("key")).agg(
            (F.col("key").isNull() | (F.count("*") > 1)).alias("p0"), *[F.max(p).alias(f"p{i}") for i, p in enumerate(problems.values(), 1)]
        )
        broken = F.array_compact(F.array(*[
            F.when(F.col(f"p{i}"), F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column")))
            for i, (rule, column) in enumerate([("pk", key), *problems])
        ]))
        parts.append(found.select(F.lit(table).alias("table"), F.inline(broken), "key"))
    for table, column in UNIQUE:
        if table in tables:
            repeated = tables[table].where(F.col(column).isNotNull()).groupBy(F.col(column).cast("string").alias("key")).count().where("count > 1")
            parts.append(repeated.select(F.lit(table).alias("table"), F.lit("unique").alias("rule"), F.lit(column).alias("column"), "key"))
    return union_all(parts)


def _audit_sql() -> str:
    keys = dict(PRIMARY_KEYS)
    parts = []
    for t, c in PRIMARY_KEYS:
        parts.append(f"SELECT '{t}' AS \"table\", 'pk' AS rule, '{c}' AS \"column\", CAST({c} AS VARCHAR) AS key "
                     f"FROM {t} GROUP BY {c} HAVING {c} IS NULL OR count(*) > 1")
    for t, c in UNIQUE:
        parts.append(f"SELECT '{t}', 'unique', '{c}', CAST({c} AS VARCHAR) FROM {t} "
                     f"WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1")
    for t, c, r, rc in FOREIGN_KEYS:
        parts.append(f"SELECT '{t}', 'fk', '{c}', CAST({keys[t]} AS VARCHAR) FROM {t} "
                     f"WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {rc} FROM {r} WHERE {rc} IS NOT NULL)")
    for t, c in NOT_NULL:
        parts.append(f"SELECT '{t}', 'not_null', '{c}', CAST({keys[t]} AS VARCHAR) FROM {t} WHERE {c} IS NULL")
    return "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(parts) + "\n)"


AUDIT_CONSTRAINTS_SQL = _audit_sql()


def progress_report(canonical: DataFrame, cameras: DataFrame, dive_slates: DataFrame) -> DataFrame:
    """Every canonical dive, ordered by path: ``path, date, site, priority, camera, slate``.

    ``camera`` is the camera's name followed by ``D`` (null when the camera, its row or its name is
    missing); ``slate`` the slate's name.
    """
    cams = cameras.select(F.col("idx").alias("__cam"), F.col("name").alias("__cam_name"))
    slates = dive_slates.select(F.col("idx").alias("__slate"), F.col("name").alias("slate"))
    return (
        canonical.join(cams, canonical["camera"] == cams["__cam"], "left")
        .join(slates, canonical["slate_id"] == slates["__slate"], "left")
        .select("path", "date", "site", "priority", F.concat("__cam_name", F.lit("D")).alias("camera"), "slate")
        .orderBy("path")
    )


PROGRESS_REPORT_SQL = """
SELECT c.path, c.date, c.site, c.priority, cam.name || 'D' AS camera, s.name AS slate
FROM canonical_dives c
LEFT JOIN cameras cam ON cam.idx = c.camera
LEFT JOIN dive_slates s ON s.idx = c.slate_id
ORDER BY c.path
"""


def approx_distinct_frames(images: DataFrame, relative_sd: float = 0.02) -> DataFrame:
    """Estimated distinct checksums per root and capture month: ``data_path, month, approx_checksums, n_rows``.

    HyperLogLog++ sketches merge across partitions, so the estimate costs one partial aggregation
    per partition. ``relative_sd`` 0.02 keeps two standard deviations under 5%. Null roots and null
    dates are their own groups; ``n_rows`` is exact.
    """
    return (
        images.select("data_path", F.trunc(F.to_date("date"), "month").alias("month"), "image_md5")
        .groupBy("data_path", "month")
        .agg(
            F.approx_count_distinct("image_md5", rsd=relative_sd).alias("approx_checksums"),
            F.count(F.lit(1)).alias("n_rows"),
        )
    )


EXACT_DISTINCT_FRAMES_SQL = """
SELECT data_path, CAST(date_trunc('month', date) AS DATE) AS month,
       count(DISTINCT image_md5) AS exact_checksums, count(*) AS n_rows
FROM images GROUP BY ALL
"""


def exception_reports(
    capture_times: DataFrame, camera_conflicts: DataFrame, proposals: DataFrame, unknown_labels: DataFrame
) -> DataFrame:
    """One pass's exceptions: ``kind, key, detail``.

    ``unreadable`` (checksums whose capture time failed), ``multi_camera`` (canonical dives whose
    frames disagree on the camera), ``proposal`` (proposed canonical dives), ``unknown_checksum``
    (label checksums without a usable raw copy).
    """
    return union_all([
        capture_times.where(F.col("error").isNotNull()).select(
            F.lit("unreadable").alias("kind"), F.col("cksum").alias("key"), F.col("error").alias("detail")),
        camera_conflicts.where("conflict").select(
            F.lit("multi_camera").alias("kind"), F.col("path").alias("key"),
            F.format_string("%d cameras", F.col("n_cameras")).alias("detail")),
        proposals.select(
            F.lit("proposal").alias("kind"), F.col("path").alias("key"),
            F.concat(F.lit("checksum "), F.col("checksum")).alias("detail")),
        unknown_labels.select(
            F.lit("unknown_checksum").alias("kind"), F.col("cksum").alias("key"),
            F.lit("no usable raw copy").alias("detail")),
    ])


def label_bounds_audit(tasks: DataFrame, laser_labels: DataFrame, headtail_labels: DataFrame) -> DataFrame:
    """Label points outside the image they were drawn on.

    Every point has its own image size: the ``original_width`` and ``original_height`` of its result (head:
    ``Snout``, tail: ``Fork``, laser: the first one) in the latest annotated task (largest ``seq``) of the
    checksum. One row per point outside ``0 <= x < width`` or ``0 <= y < height``: ``kind, project_id, cksum,
    task_id, point, x, y, width, height``, where ``project_id`` is the project of that task. Points without
    coordinates or without a sized result are not checked.
    """
    from reefcat.functions.values import HEADTAIL_PROJECTS, LASER_PROJECTS
    from reefcat.operators.labels import keyed_tasks

    def outside(labels: DataFrame, projects: list[int], kind: str, point: str, x: str, y: str, label: str | None = None) -> DataFrame:
        results = F.get(F.col("annotations"), 0)["result"]
        if label:
            results = F.filter(results, lambda r: F.get(r["value"]["keypointlabels"], 0) == label)
        drawn = F.get(results, 0)
        sized = keyed_tasks(tasks, projects).select(
            "cksum", "seq", "project_id", drawn["original_width"].alias("width"), drawn["original_height"].alias("height")
        ).where("width is not null and height is not null")
        latest = sized.groupBy("cksum").agg(F.max_by(F.struct("project_id", "width", "height"), "seq").alias("of"))
        points = labels.join(latest, "cksum").select(
            F.lit(kind).alias("kind"), "of.project_id", "cksum", "task_id", F.lit(point).alias("point"),
            F.col(x).alias("x"), F.col(y).alias("y"), "of.width", "of.height",
        )
        return points.where("x < 0 or x >= width or y < 0 or y >= height").where("x is not null and y is not null")

    return union_all([
        outside(laser_labels, LASER_PROJECTS, "laser", "laser", "x", "y"),
        outside(headtail_labels, HEADTAIL_PROJECTS, "headtail", "head", "head_x", "head_y", "Snout"),
        outside(headtail_labels, HEADTAIL_PROJECTS, "headtail", "tail", "tail_x", "tail_y", "Fork"),
    ])


LABEL_BOUNDS_AUDIT_SQL = """
WITH latest AS (
  SELECT project_id, seq, data.img AS url, annotations[1].result AS res FROM annotation_tasks
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
),
keyed AS (
  SELECT *, regexp_replace(regexp_extract(regexp_extract(url, '^([^?#]*)', 1), '[^/]*$'), '\\.[^.]*$', '') AS cksum FROM latest
),
drawn AS (
  SELECT 'laser' AS point, cksum, seq, project_id, res[1] AS r FROM keyed WHERE project_id IN (42, 43)
  UNION ALL SELECT 'head', cksum, seq, project_id, [r FOR r IN res IF r.value.keypointlabels[1] = 'Snout'][1] FROM keyed WHERE project_id IN (44, 45)
  UNION ALL SELECT 'tail', cksum, seq, project_id, [r FOR r IN res IF r.value.keypointlabels[1] = 'Fork'][1] FROM keyed WHERE project_id IN (44, 45)
),
sizes AS (
  SELECT point, cksum, project_id, r.original_width AS width, r.original_height AS height FROM drawn
  WHERE r.original_width IS NOT NULL AND r.original_height IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY point, cksum ORDER BY seq DESC) = 1
),
pts AS (
  SELECT 'laser' AS kind, cksum, task_id, 'laser' AS point, x, y FROM laser_labels
  UNION ALL SELECT 'headtail', cksum, task_id, 'head', head_x, head_y FROM headtail_labels
  UNION ALL SELECT 'headtail', cksum, task_id, 'tail', tail_x, tail_y FROM headtail_labels
)
SELECT p.kind, s.project_id, p.cksum, p.task_id, p.point, p.x, p.y, s.width, s.height
FROM pts p JOIN sizes s ON s.point = p.point AND s.cksum = p.cksum
WHERE p.x IS NOT NULL AND p.y IS NOT NULL AND (p.x < 0 OR p.x >= s.width OR p.y < 0 OR p.y >= s.height)
"""


def orphan_derivatives(images: DataFrame, canonical: DataFrame) -> DataFrame:
    """Derived JPEG paths recorded on frames whose checksum has no usable raw copy.

    Such files can no longer be served or regenerated from a curated copy. One row per (frame,
    column): ``path, column, file, image_md5``.
    """
    from reefcat.operators.common import known_checksums

    known = known_checksums(images, canonical).select(F.col("cksum").alias("image_md5"))
    parts = [
        images.where(F.col(c).isNotNull()).select("path", F.lit(c).alias("column"), F.col(c).alias("file"), "image_md5")
        for c in ("preprocess_jpeg_path", "preprocess_laser_jpeg_path")
    ]
    rows = union_all(parts)
    return rows.where(F.col("image_md5").isNull()).unionByName(rows.join(known, "image_md5", "left_anti")
                                                               .select("path", "column", "file", "image_md5")).distinct()


ORPHAN_DERIVATIVES_SQL = """
WITH known AS (
  SELECT DISTINCT image_md5 FROM images
  WHERE NOT ignore AND image_md5 IS NOT NULL AND dive IN (SELECT path FROM canonical_dives)
),
d AS (
  SELECT path, 'preprocess_jpeg_path' AS "column", preprocess_jpeg_path AS file, image_md5 FROM images
  WHERE preprocess_jpeg_path IS NOT NULL
  UNION ALL
  SELECT path, 'preprocess_laser_jpeg_path', preprocess_laser_jpeg_path, image_md5 FROM images
  WHERE preprocess_laser_jpeg_path IS NOT NULL
)
SELECT DISTINCT * FROM d WHERE image_md5 IS NULL OR image_md5 NOT IN (SELECT image_md5 FROM known)
"""


def uncovered_frames(images: DataFrame, canonical: DataFrame) -> DataFrame:
    """Per folder, the frames no curated copy can serve: ``dive, n_frames, n_uncovered``.

    A checksum is covered when a non-ignored copy of it sits in a canonical folder; only covered
    frames are ever queued for preprocessing and labelling. ``n_frames`` counts a folder's distinct
    non-null checksums and ``n_uncovered`` those that are not covered, so a copy that holds frames
    missing from its canonical version shows up here. Every folder with a checksum gets a row.
    """
    from reefcat.operators.common import known_checksums

    held = images.where(F.col("dive").isNotNull() & F.col("image_md5").isNotNull()) \
        .select("dive", "image_md5").distinct()
    known = known_checksums(images, canonical).select(F.col("cksum").alias("image_md5"), F.lit(True).alias("__known"))
    return held.join(known, "image_md5", "left").groupBy("dive").agg(
        F.count(F.lit(1)).alias("n_frames"),
        F.count_if(F.col("__known").isNull()).alias("n_uncovered"),
    )


UNCOVERED_FRAMES_SQL = """
WITH held AS (SELECT DISTINCT dive, image_md5 FROM images WHERE dive IS NOT NULL AND image_md5 IS NOT NULL),
known AS (
  SELECT DISTINCT image_md5 FROM images
  WHERE NOT ignore AND image_md5 IS NOT NULL AND dive IN (SELECT path FROM canonical_dives)
)
SELECT h.dive, count(*) AS n_frames, count(*) FILTER (WHERE k.image_md5 IS NULL) AS n_uncovered
FROM held h LEFT JOIN known k ON k.image_md5 = h.image_md5
GROUP BY h.dive
"""


def backup_gaps(images: DataFrame) -> DataFrame:
    """Per folder, the frames that a single storage root holds: ``dive, n_checksums, n_single_root``.

    Those would be lost with the root. Copies on one root are no backup of each other, and an unknown root
    is none. Ignored frames count.
    """
    held = images.where("image_md5 is not null")
    roots = held.groupBy("image_md5").agg((F.min("data_path") < F.max("data_path")).alias("spread"))
    single = ~F.coalesce("spread", F.lit(False))
    return held.where("dive is not null").select("dive", "image_md5").distinct().join(roots, "image_md5").groupBy("dive").agg(
        F.count("*").alias("n_checksums"), F.count_if(single).alias("n_single_root")
    )


BACKUP_GAPS_SQL = """
WITH r AS (SELECT image_md5, count(DISTINCT data_path) AS roots FROM images WHERE image_md5 IS NOT NULL GROUP BY image_md5),
h AS (SELECT DISTINCT dive, image_md5 FROM images WHERE dive IS NOT NULL AND image_md5 IS NOT NULL)
SELECT dive, count(*) AS n_checksums, count(*) FILTER (WHERE roots <= 1) AS n_single_root
FROM h JOIN r ON r.image_md5 = h.image_md5 GROUP BY dive
"""


def verify_archive(images: DataFrame, files: DataFrame) -> DataFrame:
    """Compare recorded checksums with the files' present ones: ``path, data_path, recorded, actual, status, ...``.

    ``files`` are checksums of listed files (``data_path, path, image_md5``). ``status`` is ``unrecorded``,
    ``intact`` or ``changed``; for changed frames ``restore_root`` and ``restore_path`` name a file that still
    has the recorded content, from the smallest root and path. A frame without a root takes the file on the
    smallest root; frames whose file isn't listed give no row.
    """
    listed = files.select(F.col("data_path").alias("root"), F.col("path").alias("file"), F.col("image_md5").alias("actual"))
    frames = images.select("path", "data_path", F.col("image_md5").alias("recorded"))
    first = listed.groupBy("file").agg(F.min(F.struct("root", "actual")).alias("first")).select("file", "first.*")
    rooted = frames.join(listed, (F.col("file") == F.col("path")) & (F.col("root") == F.col("data_path")))
    loose = frames.where("data_path is null").join(first, F.col("file") == F.col("path"))
    columns = ["path", F.col("root").alias("data_path"), "recorded", "actual"]
    status = F.when(F.col("recorded").isNull(), "unrecorded").when(F.col("recorded") == F.col("actual"), "intact").otherwise("changed")
    found = rooted.select(*columns).unionByName(loose.select(*columns)).withColumn("status", status)
    intact = listed.groupBy(F.col("actual").alias("wanted")).agg(F.min(F.struct("root", "file")).alias("copy"))
    return found.join(intact, (F.col("wanted") == F.col("recorded")) & (F.col("status") == "changed"), "left").select(
        "path", "data_path", "recorded", "actual", "status", F.col("copy.root").alias("restore_root"), F.col("copy.file").alias("restore_path")
    )


VERIFY_ARCHIVE_SQL = """
WITH files AS (
  SELECT data_path, path, md5(content) AS actual FROM raw_files WHERE lower(path) LIKE '%.orf'
  QUALIFY row_number() OVER (PARTITION BY data_path, path ORDER BY modification_time DESC, md5(content) DESC) = 1
),
m AS (
  SELECT i.path, f.data_path, i.image_md5 AS recorded, f.actual,
         CASE WHEN i.image_md5 IS NULL THEN 'unrecorded' WHEN i.image_md5 = f.actual THEN 'intact' ELSE 'changed' END AS status
  FROM images i JOIN files f ON f.path = i.path
   AND f.data_path = coalesce(i.data_path, (SELECT min(data_path) FROM files WHERE files.path = i.path))
),
r AS (SELECT actual, data_path, path FROM files QUALIFY row_number() OVER (PARTITION BY actual ORDER BY data_path, path) = 1)
SELECT m.*, r.data_path AS restore_root, r.path AS restore_path
FROM m LEFT JOIN r ON m.status = 'changed' AND r.actual = m.recorded
"""


def camera_clock_drift(images: DataFrame, unset_before: str = "2001-01-01", gap_days: int = 2) -> DataFrame:
    """Frames whose camera clock looks wrong: ``path, dive, camera_sn, date, first_day, last_day, problem``.

    ``unset_clock``: captured before ``unset_before`` (a camera that lost its time falls back to its epoch).
    ``outside_dive``: outside the day range of its folder, ``first_day`` to ``last_day``. That range is the run
    of days, at most ``gap_days`` apart, with most of the folder's frames (of equal ones the earliest), so a dive
    may last any number of days. Undated frames are not checked.
    """
    dated = images.where("date is not null").select("path", "dive", "camera_sn", "date", F.to_date("date").alias("day"))
    unset = F.col("day") < F.lit(unset_before).cast("date")
    order = Window.partitionBy("dive").orderBy("day")
    days = dated.where(~unset & F.col("dive").isNotNull()).groupBy("dive", "day").agg(F.count("*").alias("n"))
    days = days.withColumn("starts", (F.datediff("day", F.lag("day").over(order)) > gap_days).cast("int"))
    days = days.withColumn("run", F.coalesce(F.sum("starts").over(order), F.lit(0)))
    spans = days.groupBy("dive", "run").agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.sum("n").alias("n"))
    ranges = spans.groupBy("dive").agg(F.max_by(F.struct("first_day", "last_day"), F.struct("n", -F.col("run"))).alias("of"))
    checked = dated.join(ranges, "dive", "left").select("path", "dive", "camera_sn", "date", "day", "of.first_day", "of.last_day")
    problem = F.when(unset, "unset_clock").when(~F.col("day").between(F.col("first_day"), F.col("last_day")), "outside_dive")
    return checked.withColumn("problem", problem).drop("day").where("problem is not null")


CAMERA_CLOCK_DRIFT_SQL = """
WITH c AS (SELECT path, dive, camera_sn, date, CAST(date AS DATE) AS day FROM images WHERE date IS NOT NULL),
d AS (SELECT dive, day, count(*) AS n FROM c WHERE dive IS NOT NULL AND day >= DATE '2001-01-01' GROUP BY dive, day),
g AS (SELECT *, day - lag(day) OVER (PARTITION BY dive ORDER BY day) > 2 AS starts FROM d),
r AS (SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY dive ORDER BY day) AS run FROM g),
s AS (
  SELECT dive, min(day) AS first_day, max(day) AS last_day FROM r GROUP BY dive, run
  QUALIFY row_number() OVER (PARTITION BY dive ORDER BY sum(n) DESC, min(day)) = 1
)
SELECT path, c.dive, camera_sn, date, first_day, last_day,
       CASE WHEN day < DATE '2001-01-01' THEN 'unset_clock' ELSE 'outside_dive' END AS problem
FROM c LEFT JOIN s ON s.dive = c.dive
WHERE day < DATE '2001-01-01' OR day < first_day OR day > last_day
"""


def reclaimable_folders(images: DataFrame, dives: DataFrame, canonical: DataFrame) -> DataFrame:
    """Folders that can all be deleted together without any storage root losing a frame: ``dive, n_frames, n_surplus, removable``.

    Of all frames with one checksum on one root, one is kept: in a canonical folder if there is one, else in the smallest
    folder. The others are surplus. Frames without a checksum or root are always kept; a frame without a root takes
    that of its folder. A folder is removable if all its frames are surplus and it isn't canonical. Kept frames are
    counted per folder, so frames are never ordered or joined with each other.
    """
    roots = dives.groupBy(F.col("path").alias("dive")).agg(F.min("data_path").alias("folder_root"))
    curated = canonical.select(F.col("path").alias("dive"), F.lit(True).alias("curated")).distinct()
    frames = images.select("dive", "image_md5", "data_path").join(roots, "dive", "left").join(curated, "dive", "left").select(
        "dive", "image_md5", F.coalesce("data_path", "folder_root").alias("root"), F.col("curated").isNull().alias("uncurated")
    )
    single = F.col("image_md5").isNull() | F.col("root").isNull()
    kept = frames.where(~single).groupBy("image_md5", "root").agg(F.min(F.struct("uncurated", "dive")).alias("first")).select("first.dive")
    counts = frames.groupBy("dive", "uncurated").agg(F.count("*").alias("n_frames"), F.count_if(single).alias("n_single"))
    found = counts.where("dive is not null").join(kept.groupBy("dive").agg(F.count("*").alias("n_kept")), "dive", "left")
    surplus = F.col("n_frames") - F.col("n_single") - F.coalesce("n_kept", F.lit(0))
    return found.select("dive", "n_frames", surplus.alias("n_surplus"), (F.col("uncurated") & (surplus == F.col("n_frames"))).alias("removable"))


RECLAIMABLE_FOLDERS_SQL = """
WITH f AS (
  SELECT i.dive, i.path, i.image_md5, coalesce(i.data_path, (SELECT min(d.data_path) FROM dives d WHERE d.path = i.dive)) AS root,
         coalesce(i.dive IN (SELECT path FROM canonical_dives), FALSE) AS curated FROM images i
),
r AS (
  SELECT *, image_md5 IS NOT NULL AND root IS NOT NULL AND row_number() OVER (
    PARTITION BY image_md5, root ORDER BY curated DESC, dive NULLS FIRST, path) > 1 AS surplus FROM f
)
SELECT dive, count(*) AS n_frames, count(*) FILTER (WHERE surplus) AS n_surplus, bool_and(surplus) AND NOT bool_or(curated) AS removable
FROM r WHERE dive IS NOT NULL GROUP BY dive
"""
