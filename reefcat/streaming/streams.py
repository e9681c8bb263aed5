"""Streaming forms of ingest, job state, activity totals, label queues and discovery.

Each micro-batch adds its own rows to a stored result (:mod:`reefcat.streaming.state`) which, once the
stream is drained, equals the batch form over all rows seen. Sources are read with ``readStream`` and a
declared schema; catalogue tables that do not change during the stream are joined as static tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reefcat.functions.paths import is_raw_file, parent_folder
from reefcat.operators import jobs as J
from reefcat.operators import labels as L
from reefcat.operators.backlog import priority_rank
from reefcat.operators.ingest import catalogue_rows, folder_part, latest_listing
from reefcat.plans import curation
from reefcat.plans.upkeep import FolderCatalog, discover_changed_folders
from reefcat.sources.catalog import SCHEMAS, Catalog, table_path
from reefcat.sources.sinks import is_written, replace_partitions
from reefcat.streaming.state import (
    add_rows, latest_version, run_batches, run_reducing_stream,
)


def stream_source(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A typed Parquet stream of catalogue rows of kind ``name`` (``raw_files``, ``status_events``...).

    ``path`` is a folder that receives new Parquet files, or one Parquet file.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        # A single file: watch its folder for files of that name.
        return reader.option("pathGlobFilter", hpath.getName()).parquet(hpath.getParent().toString())
    return reader.parquet(path)


# ---------------------------------------------------------------------------------------------
# File registration
# ---------------------------------------------------------------------------------------------

def stream_file_registration(listing: DataFrame, images: DataFrame, dives: DataFrame, out: str, parts: int = 32) -> DataFrame:
    """Register raw files as they arrive, each path once, surviving restarts.

    A new path gets its smallest root and the checksum of the latest copy there, however its copies fall
    into batches; a path already catalogued when the stream started is never a candidate. The new rows of the
    catalogue are kept in ``<out>/appended/images`` and ``<out>/appended/dives``, in the layout of those tables and
    in ``parts`` partitions by folder. Each batch rewrites the partitions of its folders, so a row whose
    smaller root arrives later is corrected there. Returns ``path, dive, data_path, image_md5, new_dive``.
    """
    catalogued = images.select("path").distinct()
    known_dives = dives.select(F.col("path").alias("dive")).distinct().withColumn("__had", F.lit(True))
    spark = listing.sparkSession

    def reduce(rows: DataFrame) -> DataFrame:
        copy = F.struct("dive", "data_path", "image_md5", "modification_time")
        rank = F.struct(-F.col("data_path"), "modification_time", "image_md5")
        return rows.groupBy("path").agg(F.max_by(copy, rank).alias("copy")).select("path", "copy.*")

    def contribute(batch: DataFrame, earlier: DataFrame | None, batch_id: int) -> DataFrame:
        # Catalogued paths are dropped before any content is hashed.
        raw = batch.where(is_raw_file("path")).join(catalogued, "path", "left_anti")
        found = latest_listing(raw).withColumn("dive", parent_folder("path"))
        rows = reduce(found.select("path", "dive", "data_path", "image_md5", "modification_time"))
        hashed = f"{out}/hashed/batch_id={batch_id}"
        rows.write.mode("overwrite").parquet(hashed)
        rows = spark.read.schema(rows.schema).parquet(hashed)
        part = folder_part("dive", parts)
        touched = [r.part for r in rows.select(part.alias("part")).distinct().collect()]
        so_far = rows if earlier is None else reduce(earlier.where(part.isin(touched)).unionByName(rows))
        added = so_far.join(known_dives, "dive", "left").select("*", F.lit(False).alias("ignore"), F.col("__had").isNull().alias("new_dive"))
        for name, folder, new in zip(("images", "dives"), ("dive", "path"), catalogue_rows(added), strict=True):
            replace_partitions(new.withColumn("part", folder_part(folder, parts)), f"{out}/appended/{name}", "part")
        return rows

    state = run_reducing_stream(listing, f"{out}/registered", contribute, reduce)
    if state is None:
        return spark.createDataFrame([], "path string, dive string, data_path int, image_md5 string, new_dive boolean")
    return state.join(known_dives, "dive", "left").select(
        "path", "dive", "data_path", "image_md5", F.col("__had").isNull().alias("new_dive")
    )


# ---------------------------------------------------------------------------------------------
# Job state
# ---------------------------------------------------------------------------------------------


def stream_job_state(events: DataFrame, jobs: DataFrame, out: str) -> DataFrame:
    """Job state from a stream of status reports, out of order and repeated rows included.

    State per job: the largest accepted ``seq`` with its status and time, the largest ``seq`` that
    carried a progress with that progress, and the largest accepted time. Folding is by ``seq``
    maxima, so repeats and any batch order give the same state. Returns ``job_id, job_status,
    job_progress, last_updated, overdue`` (pending and expired before the largest accepted time).
    """
    def reduce(rows: DataFrame) -> DataFrame:
        return rows.groupBy("job_id").agg(
            F.max("last").alias("last"), F.max("prog").alias("prog"), F.max("max_ts").alias("max_ts")
        )

    def contribute(batch: DataFrame, earlier: DataFrame | None, batch_id: int) -> DataFrame:
        ok = J.validate_status_events(batch, jobs).where("accepted")
        return reduce(ok.select(
            "job_id",
            F.struct("seq", "job_status", "ts").alias("last"),
            F.when(F.col("progress").isNotNull(), F.struct("seq", "progress")).alias("prog"),
            F.col("ts").alias("max_ts"),
        ))

    state = run_reducing_stream(events, f"{out}/job_state", contribute, reduce)
    return job_state_result(jobs, state)


def job_state_result(jobs: DataFrame, state: DataFrame | None) -> DataFrame:
    if state is None:
        state = jobs.sparkSession.createDataFrame(
            [], "job_id string, last struct<seq:bigint,job_status:int,ts:timestamp>, "
                "prog struct<seq:bigint,progress:int>, max_ts timestamp")
    s = state.select(F.col("job_id").alias("__job"), "last", "prog", "max_ts")
    horizon = state.agg(F.max("max_ts")).first()[0]
    joined = jobs.join(s, jobs["job_id"] == s["__job"], "left").withColumn(
        "__horizon", F.lit(horizon).cast("timestamp"))
    status = F.coalesce(F.col("last.job_status"), F.col("job_status"))
    return joined.select(
        "job_id",
        status.alias("job_status"),
        F.coalesce(F.col("prog.progress"), F.col("job_progress")).alias("job_progress"),
        F.coalesce(F.col("last.ts"), F.col("last_updated")).alias("last_updated"),
        ((status == J.PENDING) & F.coalesce(F.col("expiration") < F.col("__horizon"), F.lit(False))).alias("overdue"),
    )


STREAM_JOB_STATE_SQL = f"""
WITH s AS ({J.LATEST_JOB_STATE_SQL}),
v AS ({J.VALIDATE_STATUS_EVENTS_SQL.replace("reason AS reject_reason", "reason AS reject_reason, ts")}),
h AS (SELECT max(ts) AS horizon FROM v WHERE accepted)
SELECT s.job_id, s.job_status, s.job_progress, s.last_updated,
       s.job_status = 0 AND coalesce(j.expiration < h.horizon, FALSE) AS overdue
FROM s JOIN jobs j ON j.job_id = s.job_id CROSS JOIN h
"""


# ---------------------------------------------------------------------------------------------
# Activity totals
# ---------------------------------------------------------------------------------------------


def stream_activity_totals(events: DataFrame, jobs: DataFrame, out: str) -> DataFrame:
    """Running totals of status reports: one row per status name and one for rejected reports.

    State is one row per distinct report ``seq`` with its label, job key and progress, so repeats
    collapse however batches fall; totals are an aggregate of that state. Returns ``label, n,
    n_jobs, progress_sum`` (``progress_sum`` null for rejected reports).
    """
    def reduce(rows: DataFrame) -> DataFrame:
        return rows.dropDuplicates(["seq"])

    def contribute(batch: DataFrame, earlier: DataFrame | None, batch_id: int) -> DataFrame:
        v = J.validate_status_events(batch, jobs).select(
            "seq",
            F.when(F.col("accepted"), F.col("status")).otherwise(F.lit("rejected")).alias("label"),
            "job_id", "progress",
        )
        return reduce(v)

    state = run_reducing_stream(events, f"{out}/activity", contribute, reduce)
    if state is None:  # nothing has arrived yet
        state = events.sparkSession.createDataFrame([], "seq long, label string, job_id string, progress int")
    return activity_totals(state)


def activity_totals(state: DataFrame) -> DataFrame:
    return state.groupBy("label").agg(
        F.count(F.lit(1)).alias("n"),
        F.countDistinct("job_id").alias("n_jobs"),
        F.when(F.col("label") != "rejected", F.sum("progress")).cast("bigint").alias("progress_sum"),
    )


STREAM_ACTIVITY_TOTALS_SQL = f"""
WITH v AS ({J.VALIDATE_STATUS_EVENTS_SQL.replace("reason AS reject_reason", "reason AS reject_reason, status")})
SELECT CASE WHEN accepted THEN status ELSE 'rejected' END AS label, count(*) AS n,
       count(DISTINCT job_id) AS n_jobs,
       CASE WHEN bool_and(accepted) THEN CAST(sum(progress) AS BIGINT) END AS progress_sum
FROM v GROUP BY 1
"""


# ---------------------------------------------------------------------------------------------
# Label queue
# ---------------------------------------------------------------------------------------------


def stream_labeling_queue(
    image_updates: DataFrame, canonical: DataFrame, laser_labels: DataFrame, headtail_labels: DataFrame,
    out: str, root_url: str = L.DEFAULT_ROOT_URL,
) -> DataFrame:
    """Emit each newly ready frame once per label kind, from a stream of images rows.

    State is one row per (kind, checksum) with the most urgent priority seen, so a HIGH copy that
    arrives after a LOW one still routes to the HIGH project. Returns ``kind, cksum, project_id, url``.
    """
    def reduce(rows: DataFrame) -> DataFrame:
        return rows.groupBy("kind", "cksum").agg(F.min("project_id").alias("project_id"), F.min("url").alias("url"))

    def contribute(batch: DataFrame, earlier: DataFrame | None, batch_id: int) -> DataFrame:
        laser = L.laser_labeling_queue(batch, canonical, laser_labels, root_url)
        ht = L.headtail_labeling_queue(batch, canonical, headtail_labels, root_url)
        return reduce(laser.select(F.lit("laser").alias("kind"), "*").unionByName(
            ht.select(F.lit("headtail").alias("kind"), "*")))

    state = run_reducing_stream(image_updates, f"{out}/label_queue", contribute, reduce)
    if state is None:
        return canonical.sparkSession.createDataFrame([], "kind string, cksum string, project_id int, url string")
    return state.select("kind", "cksum", F.col("project_id").cast("int"), "url")


# ---------------------------------------------------------------------------------------------
# Discovery
# ---------------------------------------------------------------------------------------------


TAG_COLUMNS = ["data_path", "path", "modification_time", "tag_datetime", "tag_serial"]


def stream_discovery(listing: DataFrame, catalog: Catalog, out: str, parts: int = 16) -> DataFrame:
    """The discovery pass as a stream: each micro-batch of newly listed files updates only what it changes.

    The starting catalogue is brought up to date once, as a whole, and stored in ``parts`` partitions by folder. Then
    each batch runs :func:`~reefcat.plans.upkeep.discover_changed_folders`, which rewrites the partitions of folders that
    gained a file, a capture time or a serial. Tags are looked up among all files listed so far, so a sidecar may
    arrive before or after its raw file; file contents are not kept. A replayed batch finds its own plan and does the
    same again. Returns all folders after the last batch with their proposal flag: ``path, checksum, date,
    invalid_image, multiple_date, data_path, proposed``.
    """
    spark, where = listing.sparkSession, f"{out}/discovery"
    store = FolderCatalog(spark, f"{where}/catalog", parts)
    nothing = spark.createDataFrame([], listing.schema)
    if not is_written(spark, f"{where}/catalog", "started"):
        first = curation.discovery_pass(catalog, nothing, f"{where}/first")
        store.start(first.images, first.dives)

    def passed(batch_id: int | None) -> str:
        return f"{where}/first" if batch_id is None or batch_id < 0 else f"{where}/pass/{batch_id}"

    def written(name: str, batch_id: int | None) -> DataFrame:
        return spark.read.schema(SCHEMAS["canonical_dives" if name == "canonical_dives" else "dives"]).parquet(table_path(passed(batch_id), name))

    def handle(batch: DataFrame, batch_id: int) -> None:
        tags = add_rows(batch.select(*TAG_COLUMNS).distinct(), f"{where}/listed", batch_id, DataFrame.distinct)
        discover_changed_folders(store, written("canonical_dives", batch_id - 1), batch, passed(batch_id), tags, catalog.cameras)

    run_batches(listing, where, handle)
    proposed = written("proposals", latest_version(spark, f"{where}/listed")).select("path", F.lit(True).alias("proposed"))
    return store.read("dives").join(proposed, "path", "left").select(
        "path", "checksum", "date", "invalid_image", "multiple_date", "data_path", F.coalesce("proposed", F.lit(False)).alias("proposed")
    )
