"""Labelling: queues for the annotation tool, task correlation, point import and label table updates.

Two label kinds exist. *Laser* labels mark one laser dot per preprocessed JPEG (projects 42 HIGH and 43
LOW); *head/tail* labels mark a fish's snout and fork on the JPEG with laser (projects 44 and 45).
An annotation export is a table of tasks with nested annotations; points are percents of the image
size and become pixels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reefcat.functions.urls import last_segment, query_key, stem
from reefcat.functions.values import HEADTAIL_PROJECTS, LASER_PROJECTS, PROJECT_ROUTES, to_pixel
from reefcat.operators.backlog import labeling_candidates, priority_rank
from reefcat.operators.common import known_checksums, update_join

DEFAULT_ROOT_URL = "https://annotate.example.invalid"

# ---------------------------------------------------------------------------------------------
# Reading tasks
# ---------------------------------------------------------------------------------------------


def latest_tasks(tasks: DataFrame, projects: list[int] | None = None) -> DataFrame:
    """One row per task id, the one with the largest ``seq`` (the export's last word on a task).

    Columns ``task_id, project_id, seq, url, annotations``; ``projects`` keeps only those projects.
    """
    rows = tasks.select(
        F.col("id").alias("task_id"), "project_id", "seq", F.col("data.img").alias("url"), "annotations"
    )
    if projects is not None:
        rows = rows.where(F.col("project_id").isin(projects))
    latest = rows.groupBy("task_id").agg(
        F.max_by(F.struct("project_id", "seq", "url", "annotations"), "seq").alias("t")
    )
    return latest.select("task_id", "t.project_id", "t.seq", "t.url", "t.annotations")


def read_annotation_export(tasks: DataFrame) -> DataFrame:
    """Typed summary of each task: ``task_id, project_id, seq, url, n_annotations, n_results``."""
    t = latest_tasks(tasks)
    first = F.get(F.col("annotations"), 0)
    return t.select(
        "task_id", "project_id", "seq", "url",
        F.when(F.col("annotations").isNull(), 0).otherwise(F.size("annotations")).cast("int").alias("n_annotations"),
        F.when(first["result"].isNull(), 0).otherwise(F.size(first["result"])).cast("int").alias("n_results"),
    )


_LATEST_TASKS_SQL = """latest AS (
  SELECT id AS task_id, project_id, seq, data.img AS url, annotations FROM annotation_tasks
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
)"""

READ_ANNOTATION_EXPORT_SQL = f"""
WITH {_LATEST_TASKS_SQL}
SELECT task_id, project_id, seq, url,
       CAST(coalesce(len(annotations), 0) AS INTEGER) AS n_annotations,
       CAST(coalesce(len(annotations[1].result), 0) AS INTEGER) AS n_results
FROM latest
"""


def task_image_keys(tasks: DataFrame) -> DataFrame:
    """Image key of each task by the three URL conventions: ``task_id, last, stem, query``."""
    return latest_tasks(tasks).select(
        "task_id", last_segment("url").alias("last"), stem("url").alias("stem"), query_key("url").alias("query")
    )


_KEYS_SQL = """keyed AS (
  SELECT *, regexp_extract(regexp_extract(url, '^([^?#]*)', 1), '[^/]*$') AS last,
         regexp_replace(regexp_extract(regexp_extract(url, '^([^?#]*)', 1), '[^/]*$'), '\\.[^.]*$', '') AS stem,
         CASE WHEN regexp_matches(url, '[?&]d=') THEN regexp_extract(url, '[?&]d=([^&#]*)', 1) END AS raw_d
  FROM latest
),
decoded AS (
  SELECT *, CASE WHEN regexp_matches(raw_d, '%([^0-9A-Fa-f]|[0-9A-Fa-f][^0-9A-Fa-f]|[0-9A-Fa-f]?$)') THEN raw_d
                 ELSE url_decode(raw_d) END AS d
  FROM keyed
),
tkeys AS (
  SELECT *, regexp_replace(CASE WHEN starts_with(d, 'survey_data/REEF/data/') THEN substr(d, 23) ELSE d END,
                           '\\.[^./]*$', '.ORF') AS query
  FROM decoded
)"""

TASK_IMAGE_KEYS_SQL = f"""
WITH {_LATEST_TASKS_SQL}, {_KEYS_SQL}
SELECT task_id, last, stem, query FROM tkeys
"""


def keyed_tasks(tasks: DataFrame, projects: list[int] | None = None) -> DataFrame:
    """Latest tasks with their ``cksum`` (URL stem) and ``query`` (catalogue path) keys."""
    return latest_tasks(tasks, projects).withColumn("cksum", stem("url")).withColumn("query", query_key("url"))


def task_checksums(tasks: DataFrame, images: DataFrame) -> DataFrame:
    """The frame checksum of each task: ``task_id, project_id, seq, cksum``.

    It is the checksum catalogued for the path in the task's URL, or else the name of the file in that path;
    URLs without such a path name the checksum as their last segment. Null unless it is 32 lowercase hex digits.
    """
    frames = images.where("path is not null and image_md5 is not null").groupBy(F.col("path").alias("query")).agg(F.min("image_md5").alias("found"))
    file = F.regexp_replace(F.substring_index("query", "/", -1), r"\.[^.]*$", "")
    cksum = F.coalesce("found", file, "cksum")
    return keyed_tasks(tasks, LASER_PROJECTS + HEADTAIL_PROJECTS).join(frames, "query", "left").select(
        "task_id", "project_id", "seq", F.when(cksum.rlike(r"^[0-9a-f]{32}\z"), cksum).alias("cksum")
    )


# ---------------------------------------------------------------------------------------------
# Points
# ---------------------------------------------------------------------------------------------


def laser_points(tasks: DataFrame) -> DataFrame:
    """Pixel laser point of each annotated laser task: ``task_id, cksum, x, y`` (plus ``seq``).

    The first result of the first annotation; tasks without one give no row.
    """
    t = keyed_tasks(tasks, LASER_PROJECTS)
    first = F.get(F.get(F.col("annotations"), 0)["result"], 0)
    return t.select("task_id", "cksum", "seq", first.alias("r")).where(F.col("r").isNotNull()).select(
        "task_id", "cksum",
        to_pixel("r.value.x", "r.original_width").alias("x"),
        to_pixel("r.value.y", "r.original_height").alias("y"),
        "seq",
    )


LASER_POINTS_SQL = f"""
WITH {_LATEST_TASKS_SQL}, {_KEYS_SQL},
r AS (SELECT task_id, stem AS cksum, annotations[1].result[1] AS r FROM tkeys WHERE project_id IN (42, 43))
SELECT task_id, cksum, CAST(trunc(r.value.x / 100 * r.original_width) AS INTEGER) AS x,
       CAST(trunc(r.value.y / 100 * r.original_height) AS INTEGER) AS y
FROM r WHERE r IS NOT NULL
"""


def _first_label(result: Column) -> Column:
    return F.get(result["value"]["keypointlabels"], 0)


def headtail_points(tasks: DataFrame) -> DataFrame:
    """Head (``Snout``) and tail (``Fork``) pixels of each annotated head/tail task.

    The first annotation must hold exactly two results whose first keypoint labels are one Snout and
    one Fork, in either order; otherwise ``accepted`` is false and the points are null. Each point
    scales by its own image size. Columns ``task_id, cksum, head_x, head_y, tail_x, tail_y,
    accepted`` (plus ``seq`` and ``reason``).
    """
    t = keyed_tasks(tasks, HEADTAIL_PROJECTS).where(F.size("annotations") > 0)
    results = F.coalesce(F.get(F.col("annotations"), 0)["result"], F.array())
    snouts = F.filter(results, lambda r: _first_label(r) == "Snout")
    forks = F.filter(results, lambda r: _first_label(r) == "Fork")
    staged = t.select("task_id", "cksum", "seq", results.alias("res"), snouts.alias("sn"), forks.alias("fk"))
    ok = (F.size("res") == 2) & (F.size("sn") == 1) & (F.size("fk") == 1)
    reason = (
        F.when(F.size("res") != 2, F.format_string("%d points", F.size("res")))
        .when(F.size("sn") != 1, F.format_string("%d Snout labels", F.size("sn")))
        .when(F.size("fk") != 1, F.format_string("%d Fork labels", F.size("fk")))
    )
    head, tail = F.get(F.col("sn"), 0), F.get(F.col("fk"), 0)

    def pix(point: Column, axis: str, size: str) -> Column:
        return F.when(ok, to_pixel(point["value"][axis], point[size]))

    return staged.select(
        "task_id", "cksum",
        pix(head, "x", "original_width").alias("head_x"),
        pix(head, "y", "original_height").alias("head_y"),
        pix(tail, "x", "original_width").alias("tail_x"),
        pix(tail, "y", "original_height").alias("tail_y"),
        ok.alias("accepted"),
        "seq",
        reason.alias("reason"),
    )


HEADTAIL_POINTS_SQL = f"""
WITH {_LATEST_TASKS_SQL}, {_KEYS_SQL},
r AS (
  SELECT task_id, stem AS cksum, coalesce(annotations[1].result, []) AS res FROM tkeys
  WHERE project_id IN (44, 45) AND len(annotations) > 0
),
s AS (
  SELECT *, list_filter(res, lambda x: x.value.keypointlabels[1] = 'Snout') AS sn,
            list_filter(res, lambda x: x.value.keypointlabels[1] = 'Fork') AS fk FROM r
),
o AS (SELECT *, len(res) = 2 AND len(sn) = 1 AND len(fk) = 1 AS ok FROM s)
SELECT task_id, cksum,
  CASE WHEN ok THEN CAST(trunc(sn[1].value.x / 100 * sn[1].original_width) AS INTEGER) END AS head_x,
  CASE WHEN ok THEN CAST(trunc(sn[1].value.y / 100 * sn[1].original_height) AS INTEGER) END AS head_y,
  CASE WHEN ok THEN CAST(trunc(fk[1].value.x / 100 * fk[1].original_width) AS INTEGER) END AS tail_x,
  CASE WHEN ok THEN CAST(trunc(fk[1].value.y / 100 * fk[1].original_height) AS INTEGER) END AS tail_y,
  ok AS accepted
FROM o
"""

# ---------------------------------------------------------------------------------------------
# Queues
# ---------------------------------------------------------------------------------------------


def _labeling_queue(
    images: DataFrame, canonical: DataFrame, labels: DataFrame, kind: str, derived_column: str,
    url_segment: str, root_url: str, routes: dict[tuple[str, str], int],
) -> DataFrame:
    routed = {p: project for (k, p), project in routes.items() if k == kind}
    route_expr = F.lit(None).cast("int")
    for priority, project in routed.items():
        route_expr = F.when(F.col("priority") == priority, F.lit(project)).otherwise(route_expr)
    rows = labeling_candidates(images, canonical, labels, derived_column).where(
        F.col("priority").isin(list(routed))
    )
    per_sum = rows.groupBy(F.col("image_md5").alias("cksum")).agg(
        F.min_by(route_expr, priority_rank("priority")).alias("project_id")
    )
    return per_sum.select(
        "cksum", F.col("project_id").cast("int").alias("project_id"),
        F.concat(F.lit(f"{root_url.rstrip('/')}/api/v1/data/{url_segment}/"), F.col("cksum")).alias("url"),
    )


def laser_labeling_queue(
    images: DataFrame, canonical: DataFrame, laser_labels: DataFrame, root_url: str = DEFAULT_ROOT_URL,
    routes: dict[tuple[str, str], int] = PROJECT_ROUTES,
) -> DataFrame:
    """Checksums ready for laser labelling, one row each: ``cksum, project_id, url``.

    Ready: a copy with a preprocessed JPEG lies in a canonical dive of a routed priority and no laser
    label row exists (``ignore`` is not tested). The most urgent routed priority wins.
    """
    return _labeling_queue(images, canonical, laser_labels, "laser", "preprocess_jpeg_path",
                           "preprocess_jpeg", root_url, routes)


def headtail_labeling_queue(
    images: DataFrame, canonical: DataFrame, headtail_labels: DataFrame, root_url: str = DEFAULT_ROOT_URL,
    routes: dict[tuple[str, str], int] = PROJECT_ROUTES,
) -> DataFrame:
    """Checksums with a laser JPEG ready for head/tail labelling: ``cksum, project_id, url``."""
    return _labeling_queue(images, canonical, headtail_labels, "headtail", "preprocess_laser_jpeg_path",
                           "laser_jpeg", root_url, routes)


def _queue_sql(labels: str, column: str, high: int, low: int, segment: str) -> str:
    return f"""
WITH q AS (
  SELECT i.image_md5 AS cksum, min(CASE c.priority WHEN 'HIGH' THEN 0 ELSE 2 END) AS rnk
  FROM images i JOIN canonical_dives c ON c.path = i.dive
  WHERE i.image_md5 IS NOT NULL AND i.{column} IS NOT NULL AND c.priority IN ('HIGH', 'LOW')
    AND i.image_md5 NOT IN (SELECT cksum FROM {labels})
  GROUP BY 1
)
SELECT cksum, CAST(CASE WHEN rnk = 0 THEN {high} ELSE {low} END AS INTEGER) AS project_id,
       'https://annotate.example.invalid/api/v1/data/{segment}/' || cksum AS url
FROM q
"""


LASER_LABELING_QUEUE_SQL = _queue_sql("laser_labels", "preprocess_jpeg_path", 42, 43, "preprocess_jpeg")
HEADTAIL_LABELING_QUEUE_SQL = _queue_sql("headtail_labels", "preprocess_laser_jpeg_path", 44, 45, "laser_jpeg")


def new_task_ids(rows: DataFrame, run_id: str, *cols: str) -> Column:
    """A positive 63-bit task id from the run id and ``cols``: stable when a run is retried."""
    return F.xxhash64(F.lit(run_id), *[F.col(c) for c in cols]).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))


# ---------------------------------------------------------------------------------------------
# Task correlation
# ---------------------------------------------------------------------------------------------


def correlate_tasks_by_path(tasks: DataFrame, images: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Match laser tasks to frames by the catalogue path in their URL.

    Returns ``(matches, images)``. ``matches`` has one row per task with a path key: ``task_id, path,
    cksum, matched``. In the new images, a matched frame's ``laser_task_id`` is the task with the
    largest ``seq`` for that path.
    """
    t = keyed_tasks(tasks, LASER_PROJECTS).where(F.col("query").isNotNull())
    frames = images.select(F.col("path").alias("__path"), F.col("image_md5").alias("__md5"))
    matches = t.join(frames, F.col("query") == F.col("__path"), "left").select(
        "task_id", F.col("query").alias("path"), F.col("__md5").alias("cksum"),
        F.col("__path").isNotNull().alias("matched"), "seq",
    )
    stamps = matches.where("matched").groupBy("path").agg(F.max_by("task_id", "seq").alias("laser_task_id"))
    return matches.drop("seq"), update_join(images, stamps, "path", ["laser_task_id"])


CORRELATE_TASKS_BY_PATH_SQL = f"""
WITH {_LATEST_TASKS_SQL}, {_KEYS_SQL}
SELECT t.task_id, t.query AS path, i.image_md5 AS cksum, i.path IS NOT NULL AS matched
FROM tkeys t LEFT JOIN images i ON i.path = t.query
WHERE t.project_id IN (42, 43) AND t.query IS NOT NULL
"""


def correlate_tasks_by_checksum(tasks: DataFrame, images: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Stamp head/tail task ids on every copy of each task's checksum (URL stem).

    Per checksum the task with the largest ``seq`` wins. Returns ``(stamped, images, orphans)``:
    ``stamped`` is ``path, image_md5, headtail_task_id`` for every copy that matched, ``orphans`` the
    checksums (with task ids) that no image has.
    """
    t = keyed_tasks(tasks, HEADTAIL_PROJECTS)
    winners = t.groupBy("cksum").agg(F.max_by("task_id", "seq").alias("headtail_task_id"))
    copies = images.select("path", "image_md5").join(
        winners.withColumnRenamed("cksum", "image_md5"), "image_md5"
    ).select("path", "image_md5", "headtail_task_id")
    updated = update_join(images, winners.withColumnRenamed("cksum", "image_md5"), "image_md5",
                          ["headtail_task_id"])
    orphans = winners.join(images.select(F.col("image_md5").alias("cksum")), "cksum", "left_anti")
    return copies, updated, orphans


CORRELATE_TASKS_BY_CHECKSUM_SQL = f"""
WITH {_LATEST_TASKS_SQL}, {_KEYS_SQL},
w AS (SELECT stem AS cksum, arg_max(task_id, seq) AS task_id FROM tkeys WHERE project_id IN (44, 45) GROUP BY 1)
SELECT i.path, i.image_md5, w.task_id AS headtail_task_id FROM images i JOIN w ON w.cksum = i.image_md5
"""


def duplicate_task_groups(unmatched: DataFrame, raw_files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Group unmatched laser tasks by the content of the file their path names.

    ``unmatched`` has ``task_id, path``. A task's file is the listing row with that relative path
    (any root; the smallest ``data_path`` when listed more than once). Returns ``(groups, bad_paths)``:
    ``md5, task_ids, n_tasks`` per content (groups of one included) and the tasks without a file.
    """
    # Only files some task names are hashed, not the whole listing.
    wanted = unmatched.select(F.col("path").alias("__fp")).where(F.col("__fp").isNotNull()).distinct()
    named = raw_files.join(wanted, raw_files["path"] == wanted["__fp"], "left_semi")
    files = named.groupBy(F.col("path").alias("__fp")).agg(
        F.min_by(F.md5("content"), F.struct("data_path", F.md5("content"))).alias("md5")
    )
    located = unmatched.select("task_id", "path").join(files, F.col("path") == F.col("__fp"), "left")
    groups = located.where(F.col("md5").isNotNull()).groupBy("md5").agg(
        F.sort_array(F.collect_list("task_id")).alias("task_ids"),
        F.count(F.lit(1)).cast("int").alias("n_tasks"),
    )
    bad = located.where(F.col("md5").isNull()).select("task_id", "path")
    return groups, bad


DUPLICATE_TASK_GROUPS_SQL = f"""
WITH {_LATEST_TASKS_SQL}, {_KEYS_SQL},
u AS (
  SELECT t.task_id, t.query AS path FROM tkeys t
  WHERE t.project_id IN (42, 43) AND t.query IS NOT NULL AND t.query NOT IN (SELECT path FROM images)
),
f AS (SELECT path, md5(content) AS md5 FROM raw_files
      QUALIFY row_number() OVER (PARTITION BY path ORDER BY data_path, md5(content)) = 1)
SELECT f.md5, list_sort(list(u.task_id)) AS task_ids, CAST(count(*) AS INTEGER) AS n_tasks
FROM u JOIN f ON f.path = u.path GROUP BY f.md5
"""


def promote_dives(
    tasks: DataFrame, images: DataFrame, canonical: DataFrame, laser_labels: DataFrame,
    headtail_labels: DataFrame, dive_filter: Column, run_id: str, new_ids: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Move unannotated LOW-project tasks of chosen dives to the HIGH project, for both label kinds.

    Chosen dives are the canonical dives matching ``dive_filter``. A task moves when it is in project
    43 or 45, its checksum is a frame of a chosen dive and it has no annotation. ``new_ids``
    (``old_task_id, new_task_id``) gives the ids the annotation tool assigned; without it, ids derive
    from ``run_id``. Returns ``(moves, laser_labels, headtail_labels)``; the label row of each moved
    checksum takes the new id. The dives' own priority is unchanged.
    """
    chosen = canonical.where(dive_filter).select(F.col("path").alias("dive"))
    sums = images.join(chosen, "dive", "left_semi").where(F.col("image_md5").isNotNull()) \
        .select(F.col("image_md5").alias("cksum")).distinct()
    low_to_high = {43: (42, "laser"), 45: (44, "headtail")}
    to_project = F.when(F.col("project_id") == 43, F.lit(42)).when(F.col("project_id") == 45, F.lit(44))
    kind = F.when(F.col("project_id") == 43, F.lit("laser")).otherwise(F.lit("headtail"))
    moves = (
        keyed_tasks(tasks, list(low_to_high))
        .where(F.col("annotations").isNull() | (F.size("annotations") == 0))
        .join(sums, "cksum", "left_semi")
        .select(F.col("task_id").alias("old_task_id"), kind.alias("kind"), "cksum", to_project.alias("to_project"))
    )
    if new_ids is None:
        moves = moves.withColumn("new_task_id", new_task_ids(moves, run_id, "old_task_id", "to_project"))
    else:
        moves = moves.join(new_ids.select("old_task_id", "new_task_id"), "old_task_id", "left")
    per_sum = {
        k: moves.where(F.col("kind") == k).groupBy("cksum").agg(
            F.max_by("new_task_id", "old_task_id").alias("task_id")
        )
        for k in ("laser", "headtail")
    }
    laser = update_join(laser_labels, per_sum["laser"], "cksum", ["task_id"])
    headtail = update_join(headtail_labels, per_sum["headtail"], "cksum", ["task_id"])
    return moves, laser, headtail


PROMOTE_DIVES_SQL = f"""
WITH {_LATEST_TASKS_SQL}, {_KEYS_SQL},
s AS (SELECT DISTINCT image_md5 FROM images WHERE image_md5 IS NOT NULL
      AND dive IN (SELECT path FROM canonical_dives WHERE site = 'Kingman Reef'))
SELECT task_id AS old_task_id, CASE project_id WHEN 43 THEN 'laser' ELSE 'headtail' END AS kind,
       stem AS cksum, CASE project_id WHEN 43 THEN 42 ELSE 44 END AS to_project
FROM tkeys
WHERE project_id IN (43, 45) AND coalesce(len(annotations), 0) = 0 AND stem IN (SELECT image_md5 FROM s)
"""

# ---------------------------------------------------------------------------------------------
# Label table updates
# ---------------------------------------------------------------------------------------------


def new_label_rows(table: DataFrame, tasks: DataFrame) -> DataFrame:
    """Incomplete rows, in the layout of ``table``, for the checksums of ``tasks`` that it lacks.

    Among several tasks (``task_id, cksum, seq``) of one checksum the smallest ``seq`` wins. Tasks whose
    checksum is null or empty add nothing.
    """
    first = tasks.where("cksum != ''").groupBy("cksum").agg(F.min_by("task_id", "seq").alias("task_id"))
    return first.join(table.select("cksum"), "cksum", "left_anti").select(
        *[
            (F.col(f.name) if f.name in ("cksum", "task_id") else
             F.lit(False) if f.name == "complete" else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in table.schema.fields
        ]
    )


def register_label_tasks(
    laser_labels: DataFrame, headtail_labels: DataFrame, tasks: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Record new tasks as incomplete label rows, never replacing existing ones.

    Laser tasks go to laser labels, head/tail tasks to head/tail labels; a checksum already in the
    table keeps its row, and among new tasks for one checksum the smallest ``seq`` wins. Returns
    ``(added, laser_labels, headtail_labels)`` with ``added`` = ``kind, cksum, task_id``.
    """
    t = keyed_tasks(tasks, LASER_PROJECTS + HEADTAIL_PROJECTS).withColumn(
        "kind", F.when(F.col("project_id").isin(LASER_PROJECTS), F.lit("laser")).otherwise(F.lit("headtail"))
    )
    added_parts = []
    tables = {}
    for kind, table in (("laser", laser_labels), ("headtail", headtail_labels)):
        new = new_label_rows(table, t.where(F.col("kind") == kind))
        added_parts.append(new.select(F.lit(kind).alias("kind"), "cksum", "task_id"))
        tables[kind] = table.unionByName(new)
    return added_parts[0].unionByName(added_parts[1]), tables["laser"], tables["headtail"]


REGISTER_LABEL_TASKS_SQL = f"""
WITH {_LATEST_TASKS_SQL}, {_KEYS_SQL},
k AS (SELECT *, CASE WHEN project_id IN (42, 43) THEN 'laser' ELSE 'headtail' END AS kind
      FROM tkeys WHERE project_id IN (42, 43, 44, 45)),
n AS (SELECT kind, stem AS cksum, arg_min(task_id, seq) AS task_id FROM k WHERE stem <> '' GROUP BY 1, 2)
SELECT * FROM n
WHERE (kind = 'laser' AND cksum NOT IN (SELECT cksum FROM laser_labels))
   OR (kind = 'headtail' AND cksum NOT IN (SELECT cksum FROM headtail_labels))
"""


def apply_laser_labels(
    laser_labels: DataFrame, points: DataFrame, by: str = "cksum", mark_complete: bool = True
) -> DataFrame:
    """Write imported laser points onto existing rows, matched by ``by`` (``cksum`` or ``task_id``).

    Among several points for one row the largest ``seq`` wins. Matched rows get ``x, y`` and, with
    ``mark_complete``, ``complete`` true; ``task_id`` is unchanged and nothing is inserted.
    """
    if by not in ("cksum", "task_id"):
        raise ValueError("by must be 'cksum' or 'task_id'")
    latest = points.where(F.col(by).isNotNull()).groupBy(by).agg(
        F.max_by(F.struct("x", "y"), "seq").alias("p")
    ).select(by, "p.x", "p.y", F.lit(True).alias("complete"))
    cols = ["x", "y"] + (["complete"] if mark_complete else [])
    return update_join(laser_labels, latest, by, cols)


APPLY_LASER_LABELS_SQL = f"""
WITH {_LATEST_TASKS_SQL}, {_KEYS_SQL},
r AS (SELECT task_id, stem AS cksum, seq, annotations[1].result[1] AS r FROM tkeys WHERE project_id IN (42, 43)),
p AS (SELECT cksum, CAST(trunc(r.value.x / 100 * r.original_width) AS INTEGER) AS x,
             CAST(trunc(r.value.y / 100 * r.original_height) AS INTEGER) AS y, seq FROM r WHERE r IS NOT NULL),
w AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY cksum ORDER BY seq DESC) = 1)
SELECT l.cksum, l.task_id, CASE WHEN w.cksum IS NULL THEN l.x ELSE w.x END AS x,
       CASE WHEN w.cksum IS NULL THEN l.y ELSE w.y END AS y, l.complete OR w.cksum IS NOT NULL AS complete
FROM laser_labels l LEFT JOIN w ON w.cksum = l.cksum
"""


def apply_headtail_labels(headtail_labels: DataFrame, points: DataFrame, mark_complete: bool = True) -> DataFrame:
    """Write accepted head/tail points onto existing rows by checksum; the largest ``seq`` wins."""
    cols = ["head_x", "head_y", "tail_x", "tail_y"]
    latest = points.where(F.col("accepted") & F.col("cksum").isNotNull()).groupBy("cksum").agg(
        F.max_by(F.struct(*cols), "seq").alias("p")
    ).select("cksum", *[F.col(f"p.{c}").alias(c) for c in cols], F.lit(True).alias("complete"))
    return update_join(headtail_labels, latest, "cksum", cols + (["complete"] if mark_complete else []))


APPLY_HEADTAIL_LABELS_SQL = f"""
WITH p AS ({HEADTAIL_POINTS_SQL.replace("ok AS accepted", "ok AS accepted, seq").replace("SELECT task_id, stem AS cksum, coalesce", "SELECT task_id, seq, stem AS cksum, coalesce")}),
w AS (SELECT * FROM p WHERE accepted QUALIFY row_number() OVER (PARTITION BY cksum ORDER BY seq DESC) = 1)
SELECT h.cksum, h.task_id,
       CASE WHEN w.cksum IS NULL THEN h.head_x ELSE w.head_x END AS head_x,
       CASE WHEN w.cksum IS NULL THEN h.head_y ELSE w.head_y END AS head_y,
       CASE WHEN w.cksum IS NULL THEN h.tail_x ELSE w.tail_x END AS tail_x,
       CASE WHEN w.cksum IS NULL THEN h.tail_y ELSE w.tail_y END AS tail_y,
       h.complete OR w.cksum IS NOT NULL AS complete
FROM headtail_labels h LEFT JOIN w ON w.cksum = h.cksum
"""


def delete_headtail_labels(
    headtail_labels: DataFrame, keys: DataFrame, images: DataFrame, canonical: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Remove head/tail labels of the chosen known checksums, which re-queues those frames.

    Returns ``(removed, remaining)``; ``removed`` is ``cksum, task_id``.
    """
    doomed = keys.select("cksum").distinct().join(known_checksums(images, canonical), "cksum", "left_semi")
    removed = headtail_labels.join(doomed, "cksum", "left_semi")
    remaining = headtail_labels.join(doomed, "cksum", "left_anti")
    return removed.select("cksum", "task_id"), remaining


DELETE_HEADTAIL_LABELS_SQL = """
SELECT cksum, task_id FROM headtail_labels
WHERE NOT complete AND cksum IN (
  SELECT image_md5 FROM images
  WHERE NOT ignore AND image_md5 IS NOT NULL AND dive IN (SELECT path FROM canonical_dives))
"""


def retract_laser_jpegs(images: DataFrame, keys: DataFrame, canonical: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clear the laser JPEG path on every copy of the chosen known checksums.

    Returns ``(files, images)``: the distinct old paths to delete (``file, cksum``) and the new images.
    Files are listed, not deleted.
    """
    doomed = keys.select("cksum").distinct().join(known_checksums(images, canonical), "cksum", "left_semi")
    hit = doomed.select(F.col("cksum").alias("image_md5"), F.lit(None).cast("string").alias("preprocess_laser_jpeg_path"))
    files = (
        images.where(F.col("preprocess_laser_jpeg_path").isNotNull())
        .join(doomed.withColumnRenamed("cksum", "image_md5"), "image_md5", "left_semi")
        .select(F.col("preprocess_laser_jpeg_path").alias("file"), F.col("image_md5").alias("cksum"))
        .distinct()
    )
    return files, update_join(images, hit, "image_md5", ["preprocess_laser_jpeg_path"])


RETRACT_LASER_JPEGS_SQL = """
SELECT DISTINCT preprocess_laser_jpeg_path AS file, image_md5 AS cksum FROM images
WHERE preprocess_laser_jpeg_path IS NOT NULL
  AND image_md5 IN (SELECT cksum FROM laser_labels WHERE NOT complete)
  AND image_md5 IN (SELECT image_md5 FROM images
                    WHERE NOT ignore AND image_md5 IS NOT NULL AND dive IN (SELECT path FROM canonical_dives))
"""
