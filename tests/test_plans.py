"""Physical plans: no cartesian products, no row-at-a-time Python, filters reach the scan."""

from __future__ import annotations

import pytest

from reefcat import runs

# Jobs that may run Python on executors: per-partition hashing of sorted folder lines.
ARROW_ALLOWED = {"dive_fingerprints", "consolidate_dives"}

PLANNED = [
    "resolve_raw_paths", "frame_metadata", "dive_frames", "preprocess_backlog", "laser_jpeg_backlog",
    "camera_batches", "priority_batches", "dive_fingerprints", "elect_canonical_dives", "dive_dates",
    "dive_cameras", "dive_locations", "remap_paths", "completed_labels", "backlog_by_priority",
    "dive_label_funnel", "scan_raw_files", "file_checksums", "pending_metadata", "extract_capture_times",
    "extract_camera_serials", "validate_status_events", "latest_job_state", "release_cancelled",
    "worker_job_summary", "job_assignment_audit", "job_status_history", "read_annotation_export",
    "task_image_keys", "laser_points", "headtail_points", "laser_labeling_queue", "headtail_labeling_queue",
    "apply_laser_labels", "apply_headtail_labels", "progress_report", "catalog_summary", "audit_constraints",
    "approx_distinct_frames", "copy_coverage", "refresh_canonical_checksums", "uncovered_frames",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANNED)
def test_plan_shape(spark, data_dir, name):
    plan = _plan(getattr(runs, name)(spark, str(data_dir / "sf0.01")))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan
    if name not in ARROW_ALLOWED:
        assert "MapInArrow" not in plan and "PythonMapInArrow" not in plan


def test_filters_and_columns_reach_the_scan(spark, data_dir):
    plan = _plan(runs.preprocess_backlog(spark, str(data_dir / "sf0.01")))
    assert "PushedFilters: [IsNotNull(dive)" in plan or "PushedFilters: [IsNotNull(" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "images" in line][0]
    assert "laser_task_id" not in scan and "headtail_task_id" not in scan


def test_fingerprint_pieces_meet_in_order_per_folder(spark, data_dir):
    plan = _plan(runs.dive_fingerprints(spark, str(data_dir / "sf0.01")))
    assert "Exchange hashpartitioning(dive" in plan
    assert "Sort [dive" in plan
