"""Activity per hour from a stream of status reports, with late reports counted in their own hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reefcat.operators import jobs as J
from reefcat.sources.sinks import write_table
from reefcat.streaming.state import run_batches

REPORTS = "seq bigint, hour timestamp, label string, job_id string"
HOURS = "hour timestamp, label string, n bigint, n_jobs bigint, n_frames bigint"


def stream_hourly_activity(events: DataFrame, jobs: DataFrame, images: DataFrame, out: str) -> DataFrame:
    """Reports, jobs and frames per hour and status: ``hour, label, n, n_jobs, n_frames``.

    ``hour`` is the start of the UTC hour a report's ``ts`` lies in, however late it arrives. ``label`` is the status of
    accepted reports and ``rejected`` for all others, whose jobs and frames are null. A job counts once per hour and
    label, with all frames that carry its id in either job column.

    No watermark ends an hour: workers may be offline for days, and no report is dropped. Instead reports are
    stored by day. Each batch counts the hours anew that its reports belong to, reading only their days, and writes
    them to ``<out>/hours``, where a later count of an hour replaces an earlier one.
    """
    spark, reports, hours = events.sparkSession, f"{out}/reports", f"{out}/hours"
    held = F.explode(F.array_distinct(F.array_compact(F.array(*J.JOB_COLUMNS.values())))).alias("job_id")
    frames = write_table(images.select(held).groupBy("job_id").agg(F.count("*").alias("frames")), out, "frames_of_jobs")

    def handle(batch: DataFrame, batch_id: int) -> None:
        label = F.when(F.col("accepted"), F.col("status")).otherwise("rejected").alias("label")
        found = J.validate_status_events(batch, jobs).select("seq", F.window("ts", "1 hour").start.alias("hour"), label, "job_id")
        day = F.date_format(F.to_utc_timestamp("hour", F.current_timezone()), "yyyy-MM-dd")
        found.withColumn("day", day).write.mode("overwrite").partitionBy("day").parquet(f"{reports}/batch_id={batch_id}")
        stored = spark.read.schema(f"{REPORTS}, batch_id int, day string").parquet(reports).where(F.col("batch_id") <= batch_id)
        mine = stored.where(F.col("batch_id") == batch_id)
        days = [r.day for r in mine.select("day").distinct().collect()]
        touched = stored.where(F.col("day").isin(days)).join(mine.select("hour").distinct(), "hour", "left_semi")
        hourly_activity(touched, frames).write.mode("overwrite").parquet(f"{hours}/batch_id={batch_id}")

    # A count of nothing, so that there is a table before the first batch.
    spark.createDataFrame([], HOURS).write.mode("overwrite").parquet(f"{hours}/batch_id=-1")
    run_batches(events, hours, handle)
    return latest_hours(spark.read.schema(f"{HOURS}, batch_id int").parquet(hours))


def hourly_activity(reports: DataFrame, frames: DataFrame) -> DataFrame:
    """Totals per hour and label of reports (``seq, hour, label, job_id``, possibly repeated)."""
    per_job = reports.dropDuplicates(["seq"]).groupBy("hour", "label", "job_id").agg(F.count("*").alias("n"))
    accepted = F.col("label") != "rejected"
    return per_job.join(frames, "job_id", "left").groupBy("hour", "label").agg(
        F.sum("n").alias("n"), F.when(accepted, F.count("job_id")).alias("n_jobs"),
        F.when(accepted, F.sum(F.coalesce("frames", F.lit(0)))).alias("n_frames"),
    )


def latest_hours(counted: DataFrame) -> DataFrame:
    """The last count of each hour and label."""
    count = F.max_by(F.struct("n", "n_jobs", "n_frames"), "batch_id").alias("count")
    return counted.groupBy("hour", "label").agg(count).select("hour", "label", "count.*")


STREAM_HOURLY_ACTIVITY_SQL = f"""
WITH v AS ({J.VALIDATE_STATUS_EVENTS_SQL.replace("reason AS reject_reason", "reason AS reject_reason, status, ts")}),
e AS (SELECT date_trunc('hour', ts) AS hour, CASE WHEN accepted THEN status ELSE 'rejected' END AS label, job_id FROM v),
f AS (
  SELECT job_id, count(*) AS frames FROM (
    SELECT preprocess_job_id AS job_id FROM images WHERE preprocess_job_id IS NOT NULL
    UNION ALL SELECT preprocess_laser_job_id FROM images
    WHERE preprocess_laser_job_id IS NOT NULL AND preprocess_laser_job_id IS DISTINCT FROM preprocess_job_id
  ) GROUP BY job_id
),
p AS (SELECT hour, label, job_id, count(*) AS n FROM e GROUP BY ALL)
SELECT hour, label, CAST(sum(n) AS BIGINT) AS n, CASE WHEN label <> 'rejected' THEN count(p.job_id) END AS n_jobs,
       CASE WHEN label <> 'rejected' THEN CAST(sum(coalesce(frames, 0)) AS BIGINT) END AS n_frames
FROM p LEFT JOIN f ON f.job_id = p.job_id GROUP BY hour, label
"""
