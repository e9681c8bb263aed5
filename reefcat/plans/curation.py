"""Curation jobs: the discovery pass and its parts, each writing the table versions it changes.

Every job takes a :class:`~reefcat.sources.catalog.Catalog` and an output folder and writes the next
version of each changed table there under its catalogue name, so ``Catalog(spark, out)`` reads it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reefcat.operators import dives as D
from reefcat.operators import ingest as G
from reefcat.operators import lookups as K
from reefcat.operators import moves
from reefcat.operators import reports as R
from reefcat.operators import versions
from reefcat.sources import files
from reefcat.sources.catalog import Catalog
from reefcat.sources.sinks import write_table


def consolidate_dives(catalog: Catalog, out: str) -> DataFrame:
    """Refingerprint every folder, store the fingerprints on ``dives``, propose canonical copies.

    Writes ``dives`` and the ``proposals`` report (replaced on each pass); returns the proposals
    (``path, checksum, data_path, n_copies``).
    """
    updated, proposals = D.consolidation_proposals(catalog.images, catalog.dives, catalog.canonical_dives)
    written = write_table(updated, out, "dives")
    return write_table(
        D.elect_canonical_dives(written, catalog.canonical_dives, with_copies=True)
        .select("path", "checksum", "data_path", "n_copies"),
        out, "proposals",
    )


def accept_canonical_dives(catalog: Catalog, out: str) -> DataFrame:
    """Accept every current proposal as reviewed; writes ``canonical_dives`` and ``rejected_proposals``."""
    proposals = D.elect_canonical_dives(catalog.dives, catalog.canonical_dives)
    new_canonical, decisions = D.accept_canonical_dives(catalog.canonical_dives, proposals)
    decided = write_table(decisions, out, "proposal_decisions")
    write_table(decided.where(~F.col("accepted")), out, "rejected_proposals")
    write_table(new_canonical, out, "canonical_dives")
    return decided


def apply_canonical_checksums(catalog: Catalog, out: str) -> DataFrame:
    """Give canonical dives the fingerprint of their present frames; writes them and both calibration tables."""
    lens, depth = catalog.lens_cal, catalog.depth_cal
    calibrations = lens.select("calibration_data").unionByName(depth.select("calibration_data"))
    planned = D.plan_canonical_checksums(D.dive_fingerprints(catalog.images), catalog.dives, catalog.canonical_dives, calibrations)
    decided = write_table(planned, out, "checksum_changes")
    write_table(D.replace_checksums(catalog.canonical_dives, "checksum", decided), out, "canonical_dives")
    write_table(D.replace_checksums(lens, "calibration_data", decided), out, "lens_cal")
    write_table(D.replace_checksums(depth, "calibration_data", decided), out, "depth_cal")
    return decided


def relocate_canonical_dives(images: DataFrame, canonical: DataFrame, out: str) -> DataFrame:
    """Point canonical dives whose folder was moved to its new place, recognised by its fingerprint.

    Returns and writes ``relocations``, one row per dive without frames (:func:`~reefcat.operators.moves.plan_relocations`).
    Writes ``canonical_dives``, and ``lost_dives`` with those found nowhere.
    """
    found = write_table(moves.plan_relocations(images, D.dive_fingerprints(images), canonical), out, "relocations")
    write_table(found.where("path is null").select("old_path"), out, "lost_dives")
    write_table(moves.relocate(canonical, found), out, "canonical_dives")
    return found


def log_changes(old: DataFrame, new: DataFrame, out: str) -> DataFrame:
    """What a pass changed in a table keyed by path: ``path, change, columns``.

    Writes ``change_log``, which also has the old and new rows, so that
    :func:`~reefcat.operators.versions.restore_version` can undo the pass.
    """
    return write_table(versions.compare_versions(old, new), out, "change_log").select("path", "change", "columns")


def register_new_files(catalog: Catalog, listing: DataFrame, out: str) -> DataFrame:
    """Ingest: append new raw files to ``images`` and their folders to ``dives``; returns the added rows."""
    added = write_table(G.new_files(listing, catalog.images, catalog.dives), out, "registered_files")
    images, dives = G.append_new_files(added, catalog.images, catalog.dives)
    write_table(images, out, "images")
    write_table(dives, out, "dives")
    return added


def catalogue_folders(catalog: Catalog, roots: DataFrame, out: str) -> DataFrame:
    """Ingest from storage: add the raw files found below ``roots`` (``idx, local_root``), report lost frames.

    Only files whose path is not catalogued are opened, once each, to hash them. Returns and writes
    ``folder_changes``: ``path, status, dive, data_path, image_md5`` with status ``new`` for added files (from the
    smallest root holding the path) and ``gone`` for catalogued frames whose folder is there but whose file is
    not. Frames without a root are never gone. Files that cannot be read go to ``unreadable_files`` and are
    tried again next time. Writes ``images`` and ``dives`` with the new rows; nothing is removed from them.
    """
    tree = files.walk_roots(roots, f"{out.rstrip('/')}/listing")
    listed = tree.where("not is_folder").drop("is_folder")
    raw = G.scan_raw_files(listed).join(catalog.images.select("path"), "path", "left_anti")
    first = raw.groupBy("path", "dive").agg(F.min("data_path").alias("data_path"))
    hashed = write_table(files.hash_files(first, roots, tree.count()), out, "hashed_files")
    write_table(hashed.where("image_md5 is null").select("data_path", "path"), out, "unreadable_files")

    known = catalog.dives.select(F.col("path").alias("dive"), F.lit(True).alias("known")).distinct()
    added = hashed.where("image_md5 is not null").join(known, "dive", "left")
    added = added.select("path", "dive", "data_path", "image_md5", F.lit(False).alias("ignore"), F.col("known").isNull().alias("new_dive"))
    images, dives = G.append_new_files(added, catalog.images, catalog.dives)

    folders = tree.where("is_folder").select("data_path", F.col("path").alias("dive"))
    gone = catalog.images.join(folders, ["data_path", "dive"], "left_semi").join(listed, ["data_path", "path"], "left_anti")
    columns = ["path", "status", "dive", "data_path", "image_md5"]
    changes = added.withColumn("status", F.lit("new")).select(columns).unionByName(
        gone.withColumn("status", F.lit("gone")).select(columns).distinct()
    )
    changes = write_table(changes, out, "folder_changes")
    write_table(images, out, "images")
    write_table(dives, out, "dives")
    return changes


def enrich_frame_metadata(catalog: Catalog, listing: DataFrame, out: str) -> DataFrame:
    """Set extracted capture times and serials on every copy; writes ``images`` and ``tag_errors``."""
    times = write_table(G.extract_capture_times(catalog.images, listing), out, "capture_times")
    serials = write_table(G.extract_camera_serials(catalog.images, listing), out, "camera_serials")
    errors = times.where(F.col("error").isNotNull()).select("cksum", F.lit("date").alias("field"), "error") \
        .unionByName(serials.where(F.col("error").isNotNull()).select("cksum", F.lit("serial").alias("field"), "error"))
    write_table(errors, out, "tag_errors")
    return write_table(G.enrich_frame_metadata(catalog.images, times, serials), out, "images")


@dataclass
class DiscoveryResult:
    registered: DataFrame
    images: DataFrame
    dives: DataFrame
    canonical_dives: DataFrame
    proposals: DataFrame
    exceptions: DataFrame


def discovery_pass(catalog: Catalog, listing: DataFrame, out: str, tags: DataFrame | None = None) -> DiscoveryResult:
    """The whole discovery pass over a file listing.

    Ingest new files (hashing only those), read capture times and serials once per checksum and set
    them on every copy, refingerprint and date every folder, assign cameras to canonical folders,
    propose canonical copies and write the pass's exception report. Every intermediate table is
    written to ``out`` and read back, so each step starts from stored data. The appended files are
    stored on their own and read beside the old tables, so ``images`` is written once per pass, after
    enrichment, and only new files are hashed. ``tags`` are the listing rows to read times and serials from,
    if more files are known than ``listing`` holds.
    """
    tags = listing if tags is None else tags
    registered = write_table(G.new_files(listing, catalog.images, catalog.dives), out, "registered_files")
    images, dives = G.append_new_files(registered, catalog.images, catalog.dives)

    times = write_table(G.extract_capture_times(images, tags), out, "capture_times")
    serials = write_table(G.extract_camera_serials(images, tags), out, "camera_serials")
    images = write_table(G.enrich_frame_metadata(images, times, serials), out, "images")

    refreshed = D.refingerprint_dives(dives, D.dive_fingerprints(images))
    dated = D.apply_dive_dates(refreshed, D.dive_dates(images, refreshed))
    dives = write_table(dated, out, "dives")

    cameras = D.dive_cameras(images, catalog.canonical_dives, catalog.cameras)
    canonical = write_table(D.apply_dive_cameras(catalog.canonical_dives, cameras), out, "canonical_dives")
    proposals = write_table(D.elect_canonical_dives(dives, canonical), out, "proposals")

    known = K.resolve_raw_paths(K.checksum_keys(images, catalog.laser_labels), images, canonical, catalog.data_paths)
    unknown = catalog.laser_labels.select("cksum").join(known.where("known").select("cksum"), "cksum", "left_anti")
    exceptions = write_table(
        R.exception_reports(times, cameras, proposals, unknown), out, "exception_reports", partition_by=["kind"]
    )
    return DiscoveryResult(registered, images, dives, canonical, proposals, exceptions)


def exception_reports(catalog: Catalog, out: str) -> DataFrame:
    """This pass's exception report over the stored catalogue, replaced on each pass."""
    times = G.extract_capture_times(catalog.images, catalog.raw_files)
    conflicts = D.dive_cameras(catalog.images, catalog.canonical_dives, catalog.cameras)
    proposals = D.elect_canonical_dives(catalog.dives, catalog.canonical_dives)
    keys = catalog.laser_labels.select("cksum").where(F.col("cksum").isNotNull()).distinct()
    known = K.resolve_raw_paths(keys, catalog.images, catalog.canonical_dives, catalog.data_paths)
    unknown = known.where(~F.col("known")).select("cksum")
    report = R.exception_reports(times, conflicts, proposals, unknown)
    return write_table(report, out, "exception_reports", partition_by=["kind"]).select("kind", "key", "detail")
