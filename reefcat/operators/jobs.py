"""Work assignment and job state: batches become jobs, status reports fold into job state.

A job hands a batch of frames to a worker. Frames carry the id of the job that holds them, in the
column for the job's type. Workers report status changes; reports are validated, folded in arrival
(``seq``) order, and cancelled or overdue jobs release their frames.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reefcat.functions.values import (
    CANCELLED, CLOSED_STATUSES, COMPLETED, EXPIRED, FAILED, IN_PROGRESS, JOB_COLUMNS, PENDING,
    STATUS_NAMES, status_code,
)
from reefcat.operators.common import union_all, update_join

JOB_ID_PATTERN = r"^[0-9a-f]{32}\z"

# Reasons a status report is rejected, in the order the checks run.
REJECT_REASONS = ["malformed_job_id", "unknown_job_id", "unknown_status", "progress_out_of_range"]

# ---------------------------------------------------------------------------------------------
# Status reports
# ---------------------------------------------------------------------------------------------


def validate_status_events(events: DataFrame, jobs: DataFrame) -> DataFrame:
    """Check each status report once (repeated ``seq`` rows are copies) and map status to its code.

    Accepted: the job id is 32 lowercase hex digits naming a known job, the status is exactly one of
    the six names, and progress is null or within 0..100. ``reject_reason`` names the first failed
    check. Columns ``seq, job_id, job_status, progress, accepted, reject_reason, status, ts``.
    """
    unique = events.dropDuplicates(["seq"])
    known = jobs.select(F.col("job_id").alias("__known")).distinct()
    checked = unique.join(known, unique["job_id"] == known["__known"], "left")
    code = status_code("status")
    reason = (
        F.when(~F.coalesce(F.col("job_id").rlike(JOB_ID_PATTERN), F.lit(False)), F.lit(REJECT_REASONS[0]))
        .when(F.col("__known").isNull(), F.lit(REJECT_REASONS[1]))
        .when(code.isNull(), F.lit(REJECT_REASONS[2]))
        .when(F.col("progress").isNotNull() & ~F.col("progress").between(0, 100), F.lit(REJECT_REASONS[3]))
    )
    return checked.select(
        "seq", "job_id",
        F.when(reason.isNull(), code).alias("job_status"),
        "progress",
        reason.isNull().alias("accepted"),
        reason.alias("reject_reason"),
        "status", "ts",
    )


def _status_case_sql(col: str) -> str:
    whens = " ".join(f"WHEN {col} = '{n}' THEN {i}" for i, n in enumerate(STATUS_NAMES))
    return f"CASE {whens} END"


VALIDATE_STATUS_EVENTS_SQL = f"""
WITH e AS (SELECT DISTINCT ON (seq) * FROM status_events ORDER BY seq),
c AS (
  SELECT e.*, {_status_case_sql('e.status')} AS code,
    CASE WHEN NOT coalesce(regexp_full_match(e.job_id, '[0-9a-f]{{32}}'), FALSE) THEN 'malformed_job_id'
         WHEN e.job_id NOT IN (SELECT job_id FROM jobs) THEN 'unknown_job_id'
         WHEN {_status_case_sql('e.status')} IS NULL THEN 'unknown_status'
         WHEN e.progress IS NOT NULL AND NOT (e.progress BETWEEN 0 AND 100) THEN 'progress_out_of_range'
    END AS reason
  FROM e
)
SELECT seq, job_id, CASE WHEN reason IS NULL THEN code END AS job_status, progress,
       reason IS NULL AS accepted, reason AS reject_reason
FROM c
"""


def latest_job_state(jobs: DataFrame, validated: DataFrame) -> DataFrame:
    """Each job's status, progress and update time after its accepted reports, in ``seq`` order.

    Status and time come from the report with the largest ``seq``; progress from the largest-``seq``
    report that carries one. Jobs without reports keep their stored values; any transition counts.
    Columns ``job_id, job_status, job_progress, last_updated``.
    """
    return _folded_jobs(jobs, validated).select("job_id", "job_status", "job_progress", "last_updated")


def _job_folds(validated: DataFrame) -> DataFrame:
    ok = validated.where("accepted")
    return ok.groupBy(F.col("job_id").alias("__job")).agg(
        F.max_by("job_status", "seq").alias("__status"),
        F.max_by("ts", "seq").alias("__ts"),
        F.max_by("progress", F.when(F.col("progress").isNotNull(), F.col("seq"))).alias("__progress"),
        F.max("ts").alias("__max_ts"),
    )


def _folded_jobs(jobs: DataFrame, validated: DataFrame) -> DataFrame:
    folds = _job_folds(validated)
    joined = jobs.join(folds, jobs["job_id"] == folds["__job"], "left")
    replaced = {
        "job_status": F.coalesce("__status", "job_status"),
        "job_progress": F.coalesce("__progress", "job_progress"),
        "last_updated": F.coalesce("__ts", "last_updated"),
    }
    return joined.select(*[replaced.get(c, jobs[c]).alias(c) for c in jobs.columns])


LATEST_JOB_STATE_SQL = f"""
WITH v AS ({VALIDATE_STATUS_EVENTS_SQL.replace("reason AS reject_reason", "reason AS reject_reason, ts")}),
a AS (SELECT * FROM v WHERE accepted),
f AS (
  SELECT job_id, arg_max(job_status, seq) AS s, arg_max(ts, seq) AS t,
         arg_max(progress, seq) FILTER (WHERE progress IS NOT NULL) AS p
  FROM a GROUP BY job_id
)
SELECT j.job_id, coalesce(f.s, j.job_status) AS job_status, coalesce(f.p, j.job_progress) AS job_progress,
       coalesce(f.t, j.last_updated) AS last_updated
FROM jobs j LEFT JOIN f ON f.job_id = j.job_id
"""


def apply_status_events(jobs: DataFrame, validated: DataFrame) -> DataFrame:
    """The jobs table with accepted reports folded in (see :func:`latest_job_state`), other columns unchanged."""
    return _folded_jobs(jobs, validated)


APPLY_STATUS_EVENTS_SQL = LATEST_JOB_STATE_SQL.replace(
    "SELECT j.job_id, coalesce(f.s, j.job_status)", "SELECT j.job_id, j.job_type, coalesce(f.s, j.job_status)"
).replace("AS last_updated\nFROM jobs j", "AS last_updated, j.expiration\nFROM jobs j")


def job_status_history(validated: DataFrame) -> DataFrame:
    """Accepted status changes of each job in ``seq`` order, with the time since the previous one.

    Columns ``job_id, seq, job_status, ts, step, seconds_since_previous`` (negative for a report whose
    time is earlier than its predecessor's; null for the first step). A job lives for an hour, so no job
    has more than a small share of the reports.
    """
    steps = Window.partitionBy("job_id").orderBy("seq")
    since = F.unix_micros("ts") - F.lag(F.unix_micros("ts")).over(steps)
    return validated.where("accepted").select(
        "job_id", "seq", "job_status", "ts", F.row_number().over(steps).alias("step"),
        (since / F.lit(1e6)).alias("seconds_since_previous"),
    )


JOB_STATUS_HISTORY_SQL = f"""
WITH v AS ({VALIDATE_STATUS_EVENTS_SQL.replace("reason AS reject_reason", "reason AS reject_reason, ts")})
SELECT job_id, seq, job_status, ts, CAST(row_number() OVER w AS INTEGER) AS step,
       (epoch_us(ts) - epoch_us(lag(ts) OVER w)) / 1e6 AS seconds_since_previous
FROM v WHERE accepted
WINDOW w AS (PARTITION BY job_id ORDER BY seq)
"""

# ---------------------------------------------------------------------------------------------
# Releasing frames
# ---------------------------------------------------------------------------------------------


def cancelled_jobs(jobs: DataFrame, validated: DataFrame) -> DataFrame:
    """Jobs that were ever cancelled (an accepted cancel report, or stored status cancelled): ``job_id, job_type``."""
    reported = validated.where(F.col("accepted") & (F.col("job_status") == CANCELLED)).select("job_id").distinct()
    stored = jobs.where(F.col("job_status") == CANCELLED).select("job_id")
    ids = reported.unionByName(stored).distinct()
    return jobs.select("job_id", "job_type").join(ids, "job_id", "left_semi")


def release_jobs(images: DataFrame, released: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clear the job-id column of each released job (``job_id, job_type``) on every frame holding it.

    Returns ``(changed, images)``: the changed rows (``path`` and both job columns after the change)
    and the whole new images table. Each frame is marked by the same join that clears it, so the
    changed rows are a filter of the new table rather than a second join on the path.
    """
    marked = images
    hits = []
    for job_type, column in JOB_COLUMNS.items():
        hit = f"__hit_{column}"
        ids = released.where(F.col("job_type") == job_type).select(F.col("job_id").alias("__rel")).distinct() \
            .withColumn(hit, F.lit(True))
        # Frames without a job id pass around the join, so their null keys never meet in one partition.
        stamped = marked.where(F.col(column).isNotNull()).join(ids, F.col(column) == ids["__rel"], "left").drop("__rel")
        marked = stamped.unionByName(marked.where(F.col(column).isNull()).withColumn(hit, F.lit(None).cast("boolean")))
        hits.append(hit)
    columns = {column: f"__hit_{column}" for column in JOB_COLUMNS.values()}
    cleared = marked.select(
        *[F.when(F.col(columns[c]), F.lit(None).cast("string")).otherwise(F.col(c)).alias(c) if c in columns
          else F.col(c) for c in images.columns],
        F.greatest(*[F.coalesce(F.col(h), F.lit(False)) for h in hits]).alias("__changed"),
    )
    changed = cleared.where("__changed").select("path", "preprocess_job_id", "preprocess_laser_job_id")
    return changed, cleared.drop("__changed")


def release_cancelled(images: DataFrame, jobs: DataFrame, validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Release the frames of every job that was ever cancelled; failure and completion release nothing."""
    return release_jobs(images, cancelled_jobs(jobs, validated))


RELEASE_CANCELLED_SQL = f"""
WITH v AS ({VALIDATE_STATUS_EVENTS_SQL}),
c AS (
  SELECT job_id, job_type FROM jobs
  WHERE job_status = 2 OR job_id IN (SELECT job_id FROM v WHERE accepted AND job_status = 2)
)
SELECT path,
  CASE WHEN preprocess_job_id IN (SELECT job_id FROM c WHERE job_type = 'preprocess') THEN NULL
       ELSE preprocess_job_id END AS preprocess_job_id,
  CASE WHEN preprocess_laser_job_id IN (SELECT job_id FROM c WHERE job_type = 'preprocess_laser') THEN NULL
       ELSE preprocess_laser_job_id END AS preprocess_laser_job_id
FROM images
WHERE preprocess_job_id IN (SELECT job_id FROM c WHERE job_type = 'preprocess')
   OR preprocess_laser_job_id IN (SELECT job_id FROM c WHERE job_type = 'preprocess_laser')
"""


def expire_assignments(
    jobs: DataFrame, images: DataFrame, as_of: datetime, job_types: tuple[str, ...] = ("preprocess",),
    statuses: tuple[int, ...] = (PENDING,),
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Expire overdue jobs that hold frames and release those frames.

    Overdue: status in ``statuses``, type in ``job_types`` and expiration strictly before ``as_of``.
    Only overdue jobs holding at least one frame become expired (status 4, ``last_updated`` =
    ``as_of``). Returns ``(released, jobs, images)``; ``released`` is ``path, image_md5, job_id`` per
    released frame, and its row count is the number of frames reaped.
    """
    overdue = jobs.where(
        F.col("job_status").isin(list(statuses)) & F.col("job_type").isin(list(job_types))
        & (F.col("expiration") < F.lit(as_of))
    ).select("job_id", "job_type")
    parts = []
    for job_type in job_types:
        column = JOB_COLUMNS[job_type]
        ids = overdue.where(F.col("job_type") == job_type).select(F.col("job_id").alias("__j"))
        parts.append(
            images.join(ids, images[column] == ids["__j"]).select("path", "image_md5", F.col("__j").alias("job_id"))
        )
    released = union_all(parts)
    holders = released.select("job_id").distinct().withColumn("job_status", F.lit(EXPIRED)) \
        .withColumn("last_updated", F.lit(as_of))
    new_jobs = update_join(jobs, holders, "job_id", ["job_status", "last_updated"])
    _, new_images = release_jobs(images, overdue)
    return released, new_jobs, new_images


def expire_assignments_sql(as_of: str) -> str:
    return f"""
SELECT i.path, i.image_md5, i.preprocess_job_id AS job_id
FROM images i JOIN jobs j ON j.job_id = i.preprocess_job_id
WHERE j.job_status = 0 AND j.job_type = 'preprocess' AND j.expiration < TIMESTAMPTZ '{as_of}'
"""


EXPIRE_ASSIGNMENTS_SQL = expire_assignments_sql("2025-10-01 00:00:00+00")

# ---------------------------------------------------------------------------------------------
# Reports on jobs
# ---------------------------------------------------------------------------------------------


def worker_job_summary(jobs: DataFrame) -> DataFrame:
    """Per worker and job type: job counts by status and mean minutes to completion.

    Takes the jobs table after status reports are applied. ``n_open`` counts pending and in-progress
    jobs; ``mean_minutes_completed`` is null when no job completed.
    """
    def n(*codes: int) -> Column:
        return F.count(F.when(F.col("job_status").isin(list(codes)), F.lit(1)))

    minutes = (F.unix_micros("last_updated") - F.unix_micros("created_on")) / F.lit(60e6)
    return jobs.groupBy("worker", "job_type").agg(
        F.count(F.lit(1)).alias("n_jobs"),
        n(COMPLETED).alias("n_completed"),
        n(FAILED).alias("n_failed"),
        n(CANCELLED).alias("n_cancelled"),
        n(EXPIRED).alias("n_expired"),
        n(PENDING, IN_PROGRESS).alias("n_open"),
        F.avg(F.when(F.col("job_status") == COMPLETED, minutes)).alias("mean_minutes_completed"),
    )


WORKER_JOB_SUMMARY_SQL = f"""
WITH j AS ({APPLY_STATUS_EVENTS_SQL.replace("SELECT j.job_id, j.job_type,", "SELECT j.job_id, j.worker, j.created_on, j.job_type,")})
SELECT worker, job_type, count(*) AS n_jobs,
       count(*) FILTER (WHERE job_status = 5) AS n_completed,
       count(*) FILTER (WHERE job_status = 3) AS n_failed,
       count(*) FILTER (WHERE job_status = 2) AS n_cancelled,
       count(*) FILTER (WHERE job_status = 4) AS n_expired,
       count(*) FILTER (WHERE job_status IN (0, 1)) AS n_open,
       avg((epoch_us(last_updated) - epoch_us(created_on)) / 60e6) FILTER (WHERE job_status = 5)
         AS mean_minutes_completed
FROM j GROUP BY worker, job_type
"""


def job_assignment_audit(images: DataFrame, jobs: DataFrame) -> DataFrame:
    """Frames stamped with a job id that no job has, a job of the other type, or a closed job.

    One row per (frame, column) with a problem: ``path, column, job_id, problem`` where problem is
    ``unknown``, ``wrong_type`` or ``closed`` (the first that applies).
    """
    stamps = union_all([
        images.where(F.col(column).isNotNull()).select(
            "path", F.lit(column).alias("column"), F.col(column).alias("job_id"), F.lit(job_type).alias("__type")
        )
        for job_type, column in JOB_COLUMNS.items()
    ])
    j = jobs.select(F.col("job_id").alias("__id"), "job_type", "job_status")
    checked = stamps.join(j, stamps["job_id"] == j["__id"], "left")
    problem = (
        F.when(F.col("__id").isNull(), F.lit("unknown"))
        .when(~F.coalesce(F.col("job_type") == F.col("__type"), F.lit(False)), F.lit("wrong_type"))
        .when(F.col("job_status").isin(CLOSED_STATUSES), F.lit("closed"))
    )
    return checked.select("path", "column", "job_id", problem.alias("problem")).where(F.col("problem").isNotNull())


JOB_ASSIGNMENT_AUDIT_SQL = """
WITH s AS (
  SELECT path, 'preprocess_job_id' AS "column", preprocess_job_id AS job_id, 'preprocess' AS t
  FROM images WHERE preprocess_job_id IS NOT NULL
  UNION ALL
  SELECT path, 'preprocess_laser_job_id', preprocess_laser_job_id, 'preprocess_laser'
  FROM images WHERE preprocess_laser_job_id IS NOT NULL
),
c AS (
  SELECT s.*, CASE WHEN j.job_id IS NULL THEN 'unknown'
                   WHEN j.job_type IS DISTINCT FROM s.t THEN 'wrong_type'
                   WHEN j.job_status IN (2, 3, 4, 5) THEN 'closed' END AS problem
  FROM s LEFT JOIN jobs j ON j.job_id = s.job_id
)
SELECT path, "column", job_id, problem FROM c WHERE problem IS NOT NULL
"""

# ---------------------------------------------------------------------------------------------
# Recording assignments
# ---------------------------------------------------------------------------------------------


def assign_job_ids(batches: DataFrame, run_id: str) -> DataFrame:
    """Give each batch (``tier, operation, camera_idx, checksums``) a 32-hex job id.

    The id is the MD5 of the run id, tier and camera, so a retried run gives the same ids and two runs
    never collide.
    """
    key = F.concat_ws(":", F.lit(run_id), F.col("tier").cast("string"),
                      F.coalesce(F.col("camera_idx").cast("string"), F.lit("none")))
    return batches.withColumn("job_id", F.md5(key))


def record_assignments(
    batches: DataFrame, images: DataFrame, worker: str, origin: str, as_of: datetime,
    ttl_seconds: int = 3600,
) -> tuple[DataFrame, DataFrame]:
    """One pending job per batch, and its id stamped on every copy of its frames.

    ``batches`` carry ``job_id`` (see :func:`assign_job_ids`). A frame's id goes into the column of the
    job's type; when several batches hold one checksum, the later tier wins, then the later camera. ``origin`` is a caller
    label (never a credential). Returns ``(new_jobs, images)``; ``new_jobs`` has the jobs columns plus
    ``camera_idx`` and ``frames``.

    The batches hold at most the requested frame budget; Spark broadcasts their frames when they are few.
    """
    expires = F.lit(as_of) + F.make_dt_interval(secs=F.lit(ttl_seconds))
    new_jobs = batches.select(
        "job_id", F.lit(worker).alias("worker"), F.lit(as_of).alias("created_on"),
        F.lit(as_of).alias("last_updated"), F.col("operation").alias("job_type"),
        F.lit(PENDING).alias("job_status"), F.lit(0).alias("job_progress"),
        expires.alias("expiration"), F.lit(origin).alias("origin"),
        "camera_idx", F.col("checksums").alias("frames"), "tier",
    )
    order = F.struct("tier", F.col("camera_idx").isNull(), "camera_idx", "job_id").alias("order")
    frames = batches.select("job_id", "operation", order, F.explode("checksums").alias("image_md5")) \
        .where(F.col("image_md5").isNotNull())
    stamps = frames.groupBy("image_md5").agg(*[
        F.max_by("job_id", F.when(F.col("operation") == job_type, F.col("order"))).alias(column)
        for job_type, column in JOB_COLUMNS.items()
    ])
    return new_jobs, update_join(images, stamps, "image_md5", list(JOB_COLUMNS.values()), keep_on_null=True)


def job_document(batches: DataFrame) -> DataFrame:
    """The job document for a worker: one row ``doc, n_jobs``.

    ``doc`` is ``{"jobs": [{jobId, frameIds, cameraId, operation, diveId}]}`` ordered by tier then
    camera (nulls last); ``diveId`` is always null and no batch gives an empty array. The number of
    batches is bounded by tiers times cameras.
    """
    entry = F.struct(
        F.col("tier").alias("__tier"), F.col("camera_idx").isNull().alias("__nullcam"),
        F.col("camera_idx").alias("__cam"),
        F.struct(
            F.col("job_id").alias("jobId"), F.col("checksums").alias("frameIds"),
            F.col("camera_idx").alias("cameraId"), F.col("operation").alias("operation"),
            F.lit(None).cast("string").alias("diveId"),
        ).alias("job"),
    )
    jobs = F.transform(F.array_sort(F.collect_list(entry)), lambda e: e["job"])
    return batches.agg(jobs.alias("jobs")).select(
        F.to_json(F.struct("jobs"), {"ignoreNullFields": "false"}).alias("doc"),
        F.size("jobs").cast("int").alias("n_jobs"),
    )
