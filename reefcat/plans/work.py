"""Work jobs: hand out prioritised batches, fold worker reports, reap overdue jobs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reefcat.operators import backlog as B
from reefcat.operators import jobs as J
from reefcat.sources.catalog import Catalog
from reefcat.sources.sinks import write_table, write_text_document


def assign_work_batch(
    catalog: Catalog, out: str, worker: str, origin: str, as_of: datetime, n_images: int = 1000,
    ttl_seconds: int = 3600, run_id: str | None = None,
) -> DataFrame:
    """Answer one work request: pick a prioritised batch, record its jobs, stamp frames, emit the document.

    ``origin`` is a caller label, never a credential. ``run_id`` (default: worker and ``as_of``) fixes
    the job ids, so a retried run writes the same jobs. Writes ``jobs`` (appended), ``images`` (job ids
    stamped on every copy) and ``job_document``; returns one row per new job.
    """
    run_id = run_id or f"{worker}@{as_of.isoformat()}"
    tiered = B.tiered_backlog(catalog.images, catalog.canonical_dives, catalog.laser_labels, catalog.cameras)
    batches = J.assign_job_ids(B.priority_batches(tiered, n_images), run_id)
    batches = write_table(batches, out, "batches")
    new_jobs, images = J.record_assignments(batches, catalog.images, worker, origin, as_of, ttl_seconds)
    new_jobs = write_table(new_jobs, out, "new_jobs")
    existing = catalog.jobs.join(new_jobs.select("job_id"), "job_id", "left_anti")
    write_table(existing.unionByName(new_jobs.select(*catalog.jobs.columns)), out, "jobs")
    write_table(images, out, "images")
    write_text_document(J.job_document(batches).select("doc"), out, "job_document")
    return new_jobs.select(
        "job_id", "job_type", "camera_idx", "frames", "job_status", "job_progress", "expiration"
    )


def job_documents(catalog: Catalog, run_id: str, n_images: int = 1000) -> DataFrame:
    """The job document a worker would receive for the current batches: ``doc, n_jobs``."""
    tiered = B.tiered_backlog(catalog.images, catalog.canonical_dives, catalog.laser_labels, catalog.cameras)
    return J.job_document(J.assign_job_ids(B.priority_batches(tiered, n_images), run_id))


def apply_status_events(catalog: Catalog, out: str) -> DataFrame:
    """Fold worker status reports into jobs and release frames of cancelled jobs.

    Writes ``status_quarantine`` (rejected reports with reasons), ``jobs`` and ``images``; returns the
    new jobs table.
    """
    validated = write_table(J.validate_status_events(catalog.status_events, catalog.jobs), out, "validated_events")
    write_table(validated.where(~F.col("accepted")), out, "status_quarantine")
    jobs = write_table(J.apply_status_events(catalog.jobs, validated), out, "jobs")
    _, images = J.release_cancelled(catalog.images, catalog.jobs, validated)
    write_table(images, out, "images")
    return jobs.select("job_id", "job_type", "job_status", "job_progress", "last_updated", "expiration")


def expire_assignments(catalog: Catalog, out: str, as_of: datetime) -> DataFrame:
    """Reap overdue pending preprocess jobs that hold frames.

    Writes ``images`` (frames released), ``jobs`` (reaped jobs expired) and ``reaped_count``; returns
    the released frames.
    """
    released, jobs, images = J.expire_assignments(catalog.jobs, catalog.images, as_of)
    released = write_table(released, out, "released_frames")
    write_table(jobs, out, "jobs")
    write_table(images, out, "images")
    write_table(released.agg(F.count(F.lit(1)).alias("released_frames")), out, "reaped_count")
    return released


def export_job_manifest(catalog: Catalog, out: str, limit: int = 1000, output: str = "/out") -> DataFrame:
    """Write the preprocessing manifest document and return its jobs, one per camera serial."""
    manifest = B.export_job_manifest(
        catalog.images, catalog.canonical_dives, catalog.laser_labels, catalog.data_paths, catalog.cameras,
        limit=limit, output=output,
    )
    manifest = write_table(manifest, out, "manifest_jobs")
    write_text_document(B.manifest_document(manifest), out, "manifest")
    return manifest
