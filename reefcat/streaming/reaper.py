"""Expiring overdue jobs while status reports stream in.

Event time is a clock that each accepted report may move on. A pending job whose expiry the clock has passed loses
its frames at that very report, wherever micro-batches begin and end. So the clock is followed report by report:
blocks of reports are summed up first, then each block is read on its own, beginning with what came before it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reefcat.operators import jobs as J
from reefcat.operators.common import update_join
from reefcat.sources.sinks import write_table
from reefcat.streaming.state import add_rows, latest_version, run_batches, stored_rows

REPORTS_PER_BLOCK = 10_000
EXPIRED = "job_id string, seq bigint, expired_at timestamp, n_frames bigint"
LATEST = "job_id string, seq bigint, job_status int, clock timestamp"


def running(rows: DataFrame, name: str, fold: Callable[[Column], Column], value: str, block: Column, *order: Column) -> DataFrame:
    """``rows`` with ``name``: the minimum or maximum (``fold``) of ``value`` over all rows up to each one.

    Rows are ordered by ``block`` and then by ``order``. Only the totals of blocks are brought together in one place.
    """
    rows = rows.withColumn("__block", block)
    earlier = Window.orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("__block").agg(fold(F.col(value)).alias("__total")).select("__block", fold(F.col("__total")).over(earlier).alias("__before"))
    inside = fold(F.col(value)).over(Window.partitionBy("__block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    both = F.array_compact(F.array("__inside", "__before"))
    least = fold is F.min
    return rows.withColumn("__inside", inside).join(totals, "__block").withColumn(
        name, (F.array_min if least else F.array_max)(both)
    ).drop("__block", "__inside", "__before")


def stream_expire_jobs(events: DataFrame, jobs: DataFrame, images: DataFrame, out: str) -> DataFrame:
    """Expire each overdue pending preprocess job that holds frames, and release its frames.

    ``events`` arrive in the order of ``seq``; repeated reports count once. The clock is the latest ``ts`` of all
    accepted reports so far. After each of them, a job expires if its status is pending and its expiration lies before
    the clock. Each batch writes the jobs that expired in it to ``<out>/expired``, before the next batch begins.
    Returns ``job_id``, ``seq`` (the report after which it expired), ``expired_at`` (the clock then), ``n_frames`` and ``job_status``
    after the whole stream, as later reports still count. Writes ``jobs`` with all final statuses and ``images``
    without the ids of expired jobs.
    """
    spark = events.sparkSession
    frames = images.where("preprocess_job_id is not null").groupBy(F.col("preprocess_job_id").alias("job_id")).agg(F.count("*").alias("n_frames"))
    at_risk = jobs.where("job_type = 'preprocess' and expiration is not null").select("job_id", "expiration", "job_status").join(frames, "job_id")
    at_risk = write_table(at_risk, out, "jobs_with_frames")

    def handle(batch: DataFrame, batch_id: int) -> None:
        earlier = stored_rows(spark, f"{out}/latest", batch_id - 1)
        earlier = spark.createDataFrame([], LATEST) if earlier is None else _latest(earlier)
        seen = earlier.agg(F.max("seq").alias("seq"), F.max("clock").alias("clock")).first()
        reports = J.validate_status_events(batch, jobs).where("accepted").select("job_id", "seq", "job_status", "ts")
        if seen.seq is not None:
            reports = reports.where(F.col("seq") > seen.seq)
        reports = write_table(reports, f"{out}/reports", str(batch_id))
        gone = stored_rows(spark, f"{out}/expired", batch_id - 1)
        open_jobs = at_risk if gone is None else at_risk.join(gone.select("job_id"), "job_id", "left_anti")
        add_rows(_expired(reports, open_jobs, earlier, seen.clock).select("job_id", "seq", "expired_at", "n_frames"), f"{out}/expired", batch_id, DataFrame.distinct)
        add_rows(_latest(reports.withColumnRenamed("ts", "clock")), f"{out}/latest", batch_id, _latest)

    run_batches(events, f"{out}/latest", handle)
    last = latest_version(spark, f"{out}/latest")
    expired = spark.createDataFrame([], EXPIRED) if last is None else stored_rows(spark, f"{out}/expired", last)
    latest = spark.createDataFrame([], LATEST) if last is None else _latest(stored_rows(spark, f"{out}/latest", last))
    final = latest.select("job_id", F.col("seq").alias("last"), "job_status").join(expired, "job_id", "full").select(
        "job_id", "seq", "expired_at", "n_frames",
        F.when(F.coalesce(F.col("last") > F.col("seq"), F.col("seq").isNull()), F.col("job_status")).otherwise(J.EXPIRED).alias("job_status"),
    )
    final = write_table(final, out, "final_statuses")
    write_table(update_join(jobs, final, "job_id", ["job_status"]), out, "jobs")
    expired = final.where("seq is not null")
    write_table(J.release_jobs(images, expired.select("job_id", F.lit("preprocess").alias("job_type")))[1], out, "images")
    return expired


def _latest(rows: DataFrame) -> DataFrame:
    """The last status of each job, and the latest time any of its reports had."""
    return rows.groupBy("job_id").agg(F.max("seq").alias("seq"), F.max_by("job_status", "seq").alias("job_status"), F.max("clock").alias("clock"))


def _expired(reports: DataFrame, open_jobs: DataFrame, earlier: DataFrame, clock: object) -> DataFrame:
    """The open jobs that expire during ``reports``, given each job's state and the clock before them."""
    clocks = running(reports, "clock", F.max, "ts", F.floor(F.col("seq") / REPORTS_PER_BLOCK), F.col("seq"))
    # The first report later than each expiry, by reading reports and expiries together from the latest time back.
    times = reports.select(F.unix_micros("ts").alias("at"), "seq").unionByName(
        open_jobs.select(F.unix_micros("expiration").alias("at"), F.lit(None).cast("bigint").alias("seq")).distinct()
    )
    hour = F.floor(F.col("at") / -3_600_000_000)
    passed = running(times, "passed", F.min, "seq", hour, F.col("at").desc(), F.col("seq").asc_nulls_first())
    passed = passed.where("seq is null").select("at", "passed")
    before = F.lit(clock).cast("timestamp")
    due = open_jobs.join(passed, F.unix_micros("expiration") == F.col("at")).select(
        "job_id", "n_frames", F.when(F.col("expiration") < before, 0).otherwise(F.col("passed")).alias("passed"), "job_status"
    ).where("passed is not null")
    # A status holds from its report until the job's next one.
    known = due.select("job_id", "job_status").join(earlier.select("job_id", F.col("job_status").alias("newer")), "job_id", "left")
    states = known.select("job_id", F.lit(-1).cast("bigint").alias("seq"), F.coalesce("newer", "job_status").alias("job_status")).unionByName(
        reports.select("job_id", "seq", "job_status")
    )
    until = F.lead("seq").over(Window.partitionBy("job_id").orderBy("seq"))
    pending = states.withColumn("until", until).where(F.col("job_status") == J.PENDING).join(due.drop("job_status"), "job_id")
    at = F.greatest("seq", "passed")
    first = pending.where(F.col("until").isNull() | (at < F.col("until"))).groupBy("job_id", "n_frames").agg(F.min(at).alias("seq"))
    return first.join(clocks.select("seq", F.greatest("clock", before).alias("expired_at")), "seq")


STREAM_EXPIRE_JOBS_SQL = f"""
WITH v AS ({J.VALIDATE_STATUS_EVENTS_SQL.replace("reason AS reject_reason", "reason AS reject_reason, ts")}),
a AS (SELECT *, max(ts) OVER (ORDER BY seq) AS clock FROM v WHERE accepted),
f AS (SELECT preprocess_job_id AS job_id, count(*) AS n_frames FROM images WHERE preprocess_job_id IS NOT NULL GROUP BY 1),
j AS (
  SELECT jobs.job_id, n_frames, (SELECT min(seq) FROM a WHERE a.ts > jobs.expiration) AS passed
  FROM jobs JOIN f ON f.job_id = jobs.job_id WHERE job_type = 'preprocess'
),
s AS (
  SELECT *, lead(seq) OVER (PARTITION BY job_id ORDER BY seq) AS until
  FROM (SELECT job_id, seq, job_status FROM a UNION ALL SELECT job_id, -1, job_status FROM jobs)
),
x AS (
  SELECT j.job_id, n_frames, min(greatest(s.seq, passed)) AS seq FROM s JOIN j ON j.job_id = s.job_id
  WHERE s.job_status = 0 AND (until IS NULL OR greatest(s.seq, passed) < until) AND passed IS NOT NULL GROUP BY 1, 2
)
SELECT x.job_id, x.seq, a.clock AS expired_at, x.n_frames,
       coalesce((SELECT arg_max(l.job_status, l.seq) FROM a l WHERE l.job_id = x.job_id AND l.seq > x.seq), 4) AS job_status
FROM x JOIN a ON a.seq = x.seq
"""
