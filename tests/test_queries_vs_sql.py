"""Every job that has reference SQL gives the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from oracle import assert_same, duck
from reefcat import runs
from reefcat.operators import backlog as B
from reefcat.operators import dives as D
from reefcat.operators import ingest as G
from reefcat.operators import jobs as J
from reefcat.operators import labels as L
from reefcat.operators import lookups as K
from reefcat.operators import reports as R
from reefcat.streaming import activity, reaper
from reefcat.streaming import streams as S

CASES = [
    ("resolve_raw_paths", K.RESOLVE_RAW_PATHS_SQL),
    ("frame_metadata", K.FRAME_METADATA_SQL),
    ("dive_frames", K.DIVE_FRAMES_SQL),
    ("remap_paths", K.REMAP_PATHS_SQL),
    ("completed_labels", K.COMPLETED_LABELS_SQL),
    ("completed_headtail_labels", K.COMPLETED_HEADTAIL_LABELS_SQL),
    ("measurement_inputs", K.MEASUREMENT_INPUTS_SQL),
    ("backup_gaps", R.BACKUP_GAPS_SQL),
    ("verify_archive", R.VERIFY_ARCHIVE_SQL),
    ("preprocess_backlog", B.PREPROCESS_BACKLOG_SQL),
    ("laser_jpeg_backlog", B.LASER_JPEG_BACKLOG_SQL),
    ("camera_batches", B.CAMERA_BATCHES_SQL),
    ("priority_batches", B.PRIORITY_BATCHES_SQL),
    ("export_job_manifest", B.EXPORT_JOB_MANIFEST_SQL),
    ("backlog_by_priority", B.BACKLOG_BY_PRIORITY_SQL),
    ("dive_label_funnel", B.DIVE_LABEL_FUNNEL_SQL),
    ("dive_fingerprints", D.DIVE_FINGERPRINTS_SQL),
    ("elect_canonical_dives", D.ELECT_CANONICAL_DIVES_SQL),
    ("consolidate_dives", D.CONSOLIDATE_DIVES_SQL),
    ("dive_dates", D.DIVE_DATES_SQL),
    ("dive_cameras", D.DIVE_CAMERAS_SQL),
    ("list_fingerprints", D.LIST_FINGERPRINTS_SQL),
    ("accept_canonical_dives", D.ACCEPT_CANONICAL_DIVES_SQL),
    ("refresh_canonical_checksums", D.REFRESH_CANONICAL_CHECKSUMS_SQL),
    ("apply_canonical_checksums", D.APPLY_CANONICAL_CHECKSUMS_SQL),
    ("dive_locations", D.DIVE_LOCATIONS_SQL),
    ("resolve_slate_chains", D.RESOLVE_SLATE_CHAINS_SQL),
    ("copy_coverage", D.COPY_COVERAGE_SQL),
    ("scan_raw_files", G.SCAN_RAW_FILES_SQL),
    ("file_checksums", G.FILE_CHECKSUMS_SQL),
    ("register_new_files", G.REGISTER_NEW_FILES_SQL),
    ("pending_metadata", G.PENDING_METADATA_SQL),
    ("extract_capture_times", G.EXTRACT_CAPTURE_TIMES_SQL),
    ("extract_camera_serials", G.EXTRACT_CAMERA_SERIALS_SQL),
    ("enrich_frame_metadata", G.ENRICH_FRAME_METADATA_SQL),
    ("validate_status_events", J.VALIDATE_STATUS_EVENTS_SQL),
    ("latest_job_state", J.LATEST_JOB_STATE_SQL),
    ("apply_status_events", J.APPLY_STATUS_EVENTS_SQL),
    ("release_cancelled", J.RELEASE_CANCELLED_SQL),
    ("expire_assignments", J.EXPIRE_ASSIGNMENTS_SQL),
    ("worker_job_summary", J.WORKER_JOB_SUMMARY_SQL),
    ("job_assignment_audit", J.JOB_ASSIGNMENT_AUDIT_SQL),
    ("job_status_history", J.JOB_STATUS_HISTORY_SQL),
    ("stream_job_state", S.STREAM_JOB_STATE_SQL),
    ("stream_activity_totals", S.STREAM_ACTIVITY_TOTALS_SQL),
    ("read_annotation_export", L.READ_ANNOTATION_EXPORT_SQL),
    ("task_image_keys", L.TASK_IMAGE_KEYS_SQL),
    ("laser_points", L.LASER_POINTS_SQL),
    ("headtail_points", L.HEADTAIL_POINTS_SQL),
    ("laser_labeling_queue", L.LASER_LABELING_QUEUE_SQL),
    ("headtail_labeling_queue", L.HEADTAIL_LABELING_QUEUE_SQL),
    ("correlate_tasks_by_path", L.CORRELATE_TASKS_BY_PATH_SQL),
    ("correlate_tasks_by_checksum", L.CORRELATE_TASKS_BY_CHECKSUM_SQL),
    ("duplicate_task_groups", L.DUPLICATE_TASK_GROUPS_SQL),
    ("promote_dives", L.PROMOTE_DIVES_SQL),
    ("register_label_tasks", L.REGISTER_LABEL_TASKS_SQL),
    ("apply_laser_labels", L.APPLY_LASER_LABELS_SQL),
    ("apply_headtail_labels", L.APPLY_HEADTAIL_LABELS_SQL),
    ("delete_headtail_labels", L.DELETE_HEADTAIL_LABELS_SQL),
    ("retract_laser_jpegs", L.RETRACT_LASER_JPEGS_SQL),
    ("progress_report", R.PROGRESS_REPORT_SQL),
    ("catalog_summary", R.catalog_summary_sql(D.ELECT_CANONICAL_DIVES_SQL)),
    ("audit_constraints", R.AUDIT_CONSTRAINTS_SQL),
    ("label_bounds_audit", R.LABEL_BOUNDS_AUDIT_SQL),
    ("orphan_derivatives", R.ORPHAN_DERIVATIVES_SQL),
    ("camera_clock_drift", R.CAMERA_CLOCK_DRIFT_SQL),
    ("uncovered_frames", R.UNCOVERED_FRAMES_SQL),
    ("reclaimable_folders", R.RECLAIMABLE_FOLDERS_SQL),
    ("stream_expire_jobs", reaper.STREAM_EXPIRE_JOBS_SQL),
    ("stream_hourly_activity", activity.STREAM_HOURLY_ACTIVITY_SQL),
]

SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module")
def connections(data_dir):
    return {s: duck(data_dir / s) for s in SCALES if (data_dir / s).exists()}


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_dir, connections, scale, name, sql):
    if scale not in connections:
        pytest.skip(f"no {scale} tables")
    df = getattr(runs, name)(spark, str(data_dir / scale))
    assert_same(df, connections[scale], sql)


def test_progress_report_is_ordered_by_path(spark, data_dir):
    rows = runs.progress_report(spark, str(data_dir / "sf0.01")).collect()
    paths = [r["path"] for r in rows]
    assert paths == sorted(paths, key=lambda p: p.encode("utf-8"))


def test_approx_distinct_frames_within_five_percent(spark, data_dir, connections):
    got = {(r["data_path"], r["month"]): (r["approx_checksums"], r["n_rows"])
           for r in runs.approx_distinct_frames(spark, str(data_dir / "sf0.01")).collect()}
    want = connections["sf0.01"].execute(R.EXACT_DISTINCT_FRAMES_SQL).fetchall()
    assert len(got) == len(want)
    for data_path, month, exact, n_rows in want:
        approx, n = got[(data_path, month)]
        assert n == n_rows
        assert abs(approx - exact) <= max(1, 0.05 * exact)
