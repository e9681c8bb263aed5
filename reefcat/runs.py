"""Named jobs over a catalogue location, each a function of ``(spark, location)``.

``location`` is a folder of catalogue tables (``<location>/<table>.parquet``). Each function reads what
it needs, runs one job with its standard parameters and returns the result as a DataFrame. Jobs that
change tables write the new versions under a fresh folder of the session's work root
(:func:`reefcat.session.run_folder`) and return what they wrote.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reefcat.operators import backlog as B
from reefcat.operators import dives as D
from reefcat.operators import ingest as G
from reefcat.operators import jobs as J
from reefcat.operators import labels as L
from reefcat.operators import lookups as K
from reefcat.operators import reports as R
from reefcat.plans import curation, labelling, work
from reefcat.session import run_folder
from reefcat.sources.catalog import Catalog, table_path
from reefcat.streaming import activity, reaper
from reefcat.streaming import streams as S

# Standard parameters of the scheduled jobs.
WORKER = "gpu-node-01"
ORIGIN = "scheduler"
ASSIGN_AS_OF = datetime(2025, 12, 31, tzinfo=timezone.utc)
EXPIRE_AS_OF = datetime(2025, 10, 1, tzinfo=timezone.utc)
PROMOTED_SITE = "Kingman Reef"


def _cat(spark: SparkSession, location: str) -> Catalog:
    return Catalog(spark, location)


# --- folders ---------------------------------------------------------------------------------

def dive_fingerprints(spark: SparkSession, location: str) -> DataFrame:
    return D.dive_fingerprints(_cat(spark, location).images)


def elect_canonical_dives(spark: SparkSession, location: str) -> DataFrame:
    c = _cat(spark, location)
    return D.elect_canonical_dives(c.dives, c.canonical_dives)


def consolidate_dives(spark: SparkSession, location: str) -> DataFrame:
    return curation.consolidate_dives(_cat(spark, location), run_folder(spark, "consolidate_dives"))


def dive_dates(spark: SparkSession, location: str) -> DataFrame:
    c = _cat(spark, location)
    return D.dive_dates(c.images, c.dives)


def dive_cameras(spark: SparkSession, location: str) -> DataFrame:
    c = _cat(spark, location)
    return D.dive_cameras(c.images, c.canonical_dives, c.cameras)


def list_fingerprints(spark: SparkSession, location: str) -> DataFrame:
    return D.list_fingerprints(_cat(spark, location).dives)


def accept_canonical_dives(spark: SparkSession, location: str) -> DataFrame:
    decided = curation.accept_canonical_dives(_cat(spark, location), run_folder(spark, "accept_canonical_dives"))
    return decided.select("path", "checksum", "priority", "accepted")


def refresh_canonical_checksums(spark: SparkSession, location: str) -> DataFrame:
    c = _cat(spark, location)
    return D.refresh_canonical_checksums(c.dives, c.canonical_dives)


def apply_canonical_checksums(spark: SparkSession, location: str) -> DataFrame:
    return curation.apply_canonical_checksums(_cat(spark, location), run_folder(spark, "apply_canonical_checksums"))


def dive_locations(spark: SparkSession, location: str) -> DataFrame:
    c = _cat(spark, location)
    return D.dive_locations(c.dives, c.canonical_dives, c.data_paths, "all")


def resolve_slate_chains(spark: SparkSession, location: str) -> DataFrame:
    return D.resolve_slate_chains(_cat(spark, location).canonical_dives)


def copy_coverage(spark: SparkSession, location: str) -> DataFrame:
    return D.copy_coverage(_cat(spark, location).images)


# --- lookups ---------------------------------------------------------------------------------

def resolve_raw_paths(spark: SparkSession, location: str) -> DataFrame:
    c = _cat(spark, location)
    return K.resolve_raw_paths(K.checksum_keys(c.images, c.laser_labels), c.images, c.canonical_dives, c.data_paths)


def frame_metadata(spark: SparkSession, location: str) -> DataFrame:
    c = _cat(spark, location)
    return K.frame_metadata(K.checksum_keys(c.images, c.laser_labels), c.images, c.canonical_dives, c.cameras)


def dive_frames(spark: SparkSession, location: str) -> DataFrame:
    c = _cat(spark, location)
    return K.dive_frames(c.images, c.canonical_dives)


def remap_paths(spark: SparkSession, location: str) -> DataFrame:
    c = _cat(spark, location)
    return K.remap_paths(K.image_unc_paths(c.images, c.data_paths), c.data_paths)


def completed_labels(spark: SparkSession, location: str) -> DataFrame:
    c = _cat(spark, location)
    return K.completed_labels(c.laser_labels, c.images, c.canonical_dives)


def completed_headtail_labels(spark: SparkSession, location: str) -> DataFrame:
    c = _cat(spark, location)
    return K.completed_headtail_labels(c.headtail_labels, c.images, c.canonical_dives)


def measurement_inputs(spark: SparkSession, location: str) -> DataFrame:
    c = _cat(spark, location)
    return K.measurement_inputs(
        c.images, c.canonical_dives, c.laser_labels, c.headtail_labels, c.cameras, c.lens_cal, c.depth_cal
    )


def calibration_lookup(spark: SparkSession, location: str) -> DataFrame:
    c = _cat(spark, location)
    return K.calibration_lookup(c.lens_cal, c.depth_cal, c.cameras)


# --- backlogs --------------------------------------------------------------------------------

def preprocess_backlog(spark: SparkSession, location: str) -> DataFrame:
    c = _cat(spark, location)
    return B.preprocess_backlog(c.images, c.canonical_dives, c.cameras, "HIGH")


def laser_jpeg_backlog(spark: SparkSession, location: str) -> DataFrame:
    c = _cat(spark, location)
    return B.laser_jpeg_backlog(c.images, c.canonical_dives, c.laser_labels, c.cameras, "HIGH")


def camera_batches(spark: SparkSession, location: str) -> DataFrame:
    c = _cat(spark, location)
    return B.camera_batches(B.preprocess_backlog(c.images, c.canonical_dives, c.cameras, "HIGH"), 1000)


def priority_batches(spark: SparkSession, location: str) -> DataFrame:
    c = _cat(spark, location)
    return B.priority_batches(B.tiered_backlog(c.images, c.canonical_dives, c.laser_labels, c.cameras), 1000)


def assign_work_batch(spark: SparkSession, location: str) -> DataFrame:
    return work.assign_work_batch(
        _cat(spark, location), run_folder(spark, "assign_work_batch"), WORKER, ORIGIN, ASSIGN_AS_OF
    )


def job_documents(spark: SparkSession, location: str) -> DataFrame:
    return work.job_documents(_cat(spark, location), f"{WORKER}@{ASSIGN_AS_OF.isoformat()}")


def export_job_manifest(spark: SparkSession, location: str) -> DataFrame:
    return work.export_job_manifest(_cat(spark, location), run_folder(spark, "export_job_manifest"))


def backlog_by_priority(spark: SparkSession, location: str) -> DataFrame:
    c = _cat(spark, location)
    return B.backlog_by_priority(c.images, c.canonical_dives, c.laser_labels, c.headtail_labels, c.cameras)


def dive_label_funnel(spark: SparkSession, location: str) -> DataFrame:
    c = _cat(spark, location)
    return B.dive_label_funnel(c.images, c.canonical_dives, c.laser_labels, c.headtail_labels)


# --- ingest ----------------------------------------------------------------------------------

def scan_raw_files(spark: SparkSession, location: str) -> DataFrame:
    return G.scan_raw_files(_cat(spark, location).raw_files)


def file_checksums(spark: SparkSession, location: str) -> DataFrame:
    return G.file_checksums(_cat(spark, location).raw_files)


def register_new_files(spark: SparkSession, location: str) -> DataFrame:
    c = _cat(spark, location)
    return curation.register_new_files(c, c.raw_files, run_folder(spark, "register_new_files"))


def pending_metadata(spark: SparkSession, location: str) -> DataFrame:
    c = _cat(spark, location)
    return G.pending_metadata(c.images, c.data_paths, "date").unionByName(
        G.pending_metadata(c.images, c.data_paths, "serial")
    )


def extract_capture_times(spark: SparkSession, location: str) -> DataFrame:
    c = _cat(spark, location)
    return G.extract_capture_times(c.images, c.raw_files)


def extract_camera_serials(spark: SparkSession, location: str) -> DataFrame:
    c = _cat(spark, location)
    return G.extract_camera_serials(c.images, c.raw_files)


def enrich_frame_metadata(spark: SparkSession, location: str) -> DataFrame:
    c = _cat(spark, location)
    images = curation.enrich_frame_metadata(c, c.raw_files, run_folder(spark, "enrich_frame_metadata"))
    return images.select("path", "image_md5", "date", "camera_sn")


def discovery_pass(spark: SparkSession, location: str) -> DataFrame:
    """Runs the whole pass and returns its per-folder result: path, checksum, date and flags, proposal."""
    c = _cat(spark, location)
    result = curation.discovery_pass(c, c.raw_files, run_folder(spark, "discovery_pass"))
    proposed = result.proposals.select("path", F.lit(True).alias("proposed"))
    return result.dives.join(proposed, "path", "left").select(
        "path", "checksum", "date", "invalid_image", "multiple_date", "data_path",
        F.coalesce("proposed", F.lit(False)).alias("proposed"),
    )


# --- jobs ------------------------------------------------------------------------------------

def validate_status_events(spark: SparkSession, location: str) -> DataFrame:
    c = _cat(spark, location)
    return J.validate_status_events(c.status_events, c.jobs).select(
        "seq", "job_id", "job_status", "progress", "accepted", "reject_reason"
    )


def latest_job_state(spark: SparkSession, location: str) -> DataFrame:
    c = _cat(spark, location)
    return J.latest_job_state(c.jobs, J.validate_status_events(c.status_events, c.jobs))


def apply_status_events(spark: SparkSession, location: str) -> DataFrame:
    return work.apply_status_events(_cat(spark, location), run_folder(spark, "apply_status_events"))


def release_cancelled(spark: SparkSession, location: str) -> DataFrame:
    c = _cat(spark, location)
    changed, _ = J.release_cancelled(c.images, c.jobs, J.validate_status_events(c.status_events, c.jobs))
    return changed


def expire_assignments(spark: SparkSession, location: str) -> DataFrame:
    return work.expire_assignments(_cat(spark, location), run_folder(spark, "expire_assignments"), EXPIRE_AS_OF)


def worker_job_summary(spark: SparkSession, location: str) -> DataFrame:
    c = _cat(spark, location)
    return J.worker_job_summary(J.apply_status_events(c.jobs, J.validate_status_events(c.status_events, c.jobs)))


def job_assignment_audit(spark: SparkSession, location: str) -> DataFrame:
    c = _cat(spark, location)
    return J.job_assignment_audit(c.images, c.jobs)


def job_status_history(spark: SparkSession, location: str) -> DataFrame:
    c = _cat(spark, location)
    return J.job_status_history(J.validate_status_events(c.status_events, c.jobs))


# --- labels ----------------------------------------------------------------------------------

def read_annotation_export(spark: SparkSession, location: str) -> DataFrame:
    return L.read_annotation_export(_cat(spark, location).annotation_tasks)


def task_image_keys(spark: SparkSession, location: str) -> DataFrame:
    return L.task_image_keys(_cat(spark, location).annotation_tasks)


def laser_points(spark: SparkSession, location: str) -> DataFrame:
    return L.laser_points(_cat(spark, location).annotation_tasks).drop("seq")


def headtail_points(spark: SparkSession, location: str) -> DataFrame:
    return L.headtail_points(_cat(spark, location).annotation_tasks).drop("seq", "reason")


def laser_labeling_queue(spark: SparkSession, location: str) -> DataFrame:
    c = _cat(spark, location)
    return L.laser_labeling_queue(c.images, c.canonical_dives, c.laser_labels)


def headtail_labeling_queue(spark: SparkSession, location: str) -> DataFrame:
    c = _cat(spark, location)
    return L.headtail_labeling_queue(c.images, c.canonical_dives, c.headtail_labels)


def label_queue_sync(spark: SparkSession, location: str) -> DataFrame:
    folder = run_folder(spark, "label_queue_sync")
    return labelling.label_queue_sync(_cat(spark, location), folder, run_id=folder)


def register_label_tasks(spark: SparkSession, location: str) -> DataFrame:
    return labelling.register_label_tasks(_cat(spark, location), run_folder(spark, "register_label_tasks"))


def apply_laser_labels(spark: SparkSession, location: str) -> DataFrame:
    c = _cat(spark, location)
    return L.apply_laser_labels(c.laser_labels, L.laser_points(c.annotation_tasks), by="cksum")


def apply_headtail_labels(spark: SparkSession, location: str) -> DataFrame:
    c = _cat(spark, location)
    return L.apply_headtail_labels(c.headtail_labels, L.headtail_points(c.annotation_tasks))


def laser_label_import(spark: SparkSession, location: str) -> DataFrame:
    return labelling.laser_label_import(_cat(spark, location), run_folder(spark, "laser_label_import"))


def headtail_label_import(spark: SparkSession, location: str) -> DataFrame:
    return labelling.headtail_label_import(_cat(spark, location), run_folder(spark, "headtail_label_import"))


def correlate_tasks_by_path(spark: SparkSession, location: str) -> DataFrame:
    return labelling.correlate_tasks_by_path(_cat(spark, location), run_folder(spark, "correlate_tasks_by_path"))


def correlate_tasks_by_checksum(spark: SparkSession, location: str) -> DataFrame:
    return labelling.correlate_tasks_by_checksum(
        _cat(spark, location), run_folder(spark, "correlate_tasks_by_checksum")
    )


def duplicate_task_groups(spark: SparkSession, location: str) -> DataFrame:
    return labelling.duplicate_task_groups(_cat(spark, location), run_folder(spark, "duplicate_task_groups"))


def promote_dives(spark: SparkSession, location: str) -> DataFrame:
    folder = run_folder(spark, "promote_dives")
    return labelling.promote_dives(_cat(spark, location), folder, F.col("site") == PROMOTED_SITE, run_id=folder)


def delete_headtail_labels(spark: SparkSession, location: str) -> DataFrame:
    c = _cat(spark, location)
    keys = c.headtail_labels.where(~F.col("complete")).select("cksum")
    return labelling.delete_headtail_labels(c, run_folder(spark, "delete_headtail_labels"), keys)


def retract_laser_jpegs(spark: SparkSession, location: str) -> DataFrame:
    c = _cat(spark, location)
    keys = c.laser_labels.where(~F.col("complete")).select("cksum")
    return labelling.retract_laser_jpegs(c, run_folder(spark, "retract_laser_jpegs"), keys)


# --- reports ---------------------------------------------------------------------------------

def progress_report(spark: SparkSession, location: str) -> DataFrame:
    c = _cat(spark, location)
    return R.progress_report(c.canonical_dives, c.cameras, c.dive_slates)


def catalog_summary(spark: SparkSession, location: str) -> DataFrame:
    c = _cat(spark, location)
    return R.catalog_summary(
        c.images, c.dives, c.canonical_dives, c.laser_labels, c.headtail_labels, c.jobs,
        D.elect_canonical_dives(c.dives, c.canonical_dives),
    )


def audit_constraints(spark: SparkSession, location: str) -> DataFrame:
    c = _cat(spark, location)
    names = ["images", "dives", "canonical_dives", "data_paths", "cameras", "dive_slates", "laser_labels",
             "headtail_labels", "jobs"]
    return R.audit_constraints({n: c.table(n) for n in names})


def exception_reports(spark: SparkSession, location: str) -> DataFrame:
    return curation.exception_reports(_cat(spark, location), run_folder(spark, "exception_reports"))


def approx_distinct_frames(spark: SparkSession, location: str) -> DataFrame:
    return R.approx_distinct_frames(_cat(spark, location).images)


# --- streams ---------------------------------------------------------------------------------

def stream_file_registration(spark: SparkSession, location: str) -> DataFrame:
    c = _cat(spark, location)
    listing = S.stream_source(spark, table_path(location, "raw_files"), "raw_files")
    return S.stream_file_registration(listing, c.images, c.dives, run_folder(spark, "stream_file_registration"))


def stream_job_state(spark: SparkSession, location: str) -> DataFrame:
    events = S.stream_source(spark, table_path(location, "status_events"), "status_events")
    return S.stream_job_state(events, _cat(spark, location).jobs, run_folder(spark, "stream_job_state"))


def stream_activity_totals(spark: SparkSession, location: str) -> DataFrame:
    events = S.stream_source(spark, table_path(location, "status_events"), "status_events")
    return S.stream_activity_totals(events, _cat(spark, location).jobs, run_folder(spark, "stream_activity_totals"))


def stream_labeling_queue(spark: SparkSession, location: str) -> DataFrame:
    c = _cat(spark, location)
    updates = S.stream_source(spark, table_path(location, "images"), "images")
    return S.stream_labeling_queue(updates, c.canonical_dives, c.laser_labels, c.headtail_labels,
                                   run_folder(spark, "stream_labeling_queue"))


def stream_discovery(spark: SparkSession, location: str) -> DataFrame:
    c = _cat(spark, location)
    listing = S.stream_source(spark, table_path(location, "raw_files"), "raw_files")
    return S.stream_discovery(listing, c, run_folder(spark, "stream_discovery"))


def stream_expire_jobs(spark: SparkSession, location: str) -> DataFrame:
    c = _cat(spark, location)
    events = S.stream_source(spark, table_path(location, "status_events"), "status_events")
    return reaper.stream_expire_jobs(events, c.jobs, c.images, run_folder(spark, "stream_expire_jobs"))


def stream_hourly_activity(spark: SparkSession, location: str) -> DataFrame:
    c = _cat(spark, location)
    events = S.stream_source(spark, table_path(location, "status_events"), "status_events")
    return activity.stream_hourly_activity(events, c.jobs, c.images, run_folder(spark, "stream_hourly_activity"))


# --- catalogue -------------------------------------------------------------------------------

def read_catalog(spark: SparkSession, location: str) -> DataFrame:
    """Typed read of ``images`` with defaults for columns that older data lacks."""
    return _cat(spark, location).images.select("path", "dive", "image_md5", "ignore", "field_cal_ignore")


def label_bounds_audit(spark: SparkSession, location: str) -> DataFrame:
    c = _cat(spark, location)
    return R.label_bounds_audit(c.annotation_tasks, c.laser_labels, c.headtail_labels)


def orphan_derivatives(spark: SparkSession, location: str) -> DataFrame:
    c = _cat(spark, location)
    return R.orphan_derivatives(c.images, c.canonical_dives)


def backup_gaps(spark: SparkSession, location: str) -> DataFrame:
    return R.backup_gaps(_cat(spark, location).images)


def verify_archive(spark: SparkSession, location: str) -> DataFrame:
    c = _cat(spark, location)
    return R.verify_archive(c.images, G.file_checksums(c.raw_files))


def uncovered_frames(spark: SparkSession, location: str) -> DataFrame:
    c = _cat(spark, location)
    return R.uncovered_frames(c.images, c.canonical_dives)


def camera_clock_drift(spark: SparkSession, location: str) -> DataFrame:
    return R.camera_clock_drift(_cat(spark, location).images)


def reclaimable_folders(spark: SparkSession, location: str) -> DataFrame:
    c = _cat(spark, location)
    return R.reclaimable_folders(c.images, c.dives, c.canonical_dives)
