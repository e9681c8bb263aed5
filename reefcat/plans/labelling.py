"""Labelling jobs: queue frames for the annotation tool and import what comes back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reefcat.functions.values import HEADTAIL_PROJECTS, LASER_PROJECTS
from reefcat.operators import labels as L
from reefcat.sources.catalog import Catalog
from reefcat.sources.sinks import write_table


def laser_label_import(catalog: Catalog, out: str) -> DataFrame:
    """Import laser points from an export: register unknown tasks, then write pixels onto label rows.

    Tasks without a usable point go to ``laser_quarantine``; writes and returns ``laser_labels``.
    """
    tasks = catalog.annotation_tasks.where(F.col("project_id").isin(LASER_PROJECTS))
    _, laser, _ = L.register_label_tasks(catalog.laser_labels, catalog.headtail_labels, tasks)
    points = L.laser_points(tasks).where("x is not null and y is not null")
    quarantined = L.keyed_tasks(tasks, LASER_PROJECTS).join(points.select("task_id"), "task_id", "left_anti") \
        .select("task_id", "cksum", F.lit("no usable point").alias("reason"))
    write_table(quarantined, out, "laser_quarantine")
    return write_table(L.apply_laser_labels(laser, points), out, "laser_labels")


def headtail_label_import(catalog: Catalog, out: str) -> DataFrame:
    """Import head/tail points: register unknown tasks, reject malformed point sets, update label rows.

    Rejected tasks and their reasons go to ``headtail_rejects``; writes and returns ``headtail_labels``.
    """
    tasks = catalog.annotation_tasks.where(F.col("project_id").isin(HEADTAIL_PROJECTS))
    _, _, headtail = L.register_label_tasks(catalog.laser_labels, catalog.headtail_labels, tasks)
    points = write_table(L.headtail_points(tasks), out, "headtail_points")
    write_table(points.where(~F.col("accepted")).select("task_id", "cksum", "reason"), out, "headtail_rejects")
    return write_table(L.apply_headtail_labels(headtail, points), out, "headtail_labels")


def import_exports(catalog: Catalog, exports: DataFrame, out: str) -> DataFrame:
    """Update both label tables from the annotation tool's exports (:func:`read_export_files`).

    Frames without a label row get one; then usable points are written to the row of their checksum, which
    becomes complete. Importing the same exports again changes nothing. Tasks without a checksum, and annotated
    ones without usable points, go to ``import_quarantine`` with a reason. Returns the rows of both tables, written
    as ``laser_labels`` and ``headtail_labels``: ``kind, cksum, task_id, x, y, tail_x, tail_y, complete``.
    """
    exports = write_table(exports, out, "exported_tasks")
    keys = write_table(L.task_checksums(exports, catalog.images), out, "task_checksums")
    named = keys.select("task_id", "cksum")
    laser = L.laser_points(exports).drop("cksum").join(named, "task_id")
    headtail = L.headtail_points(exports).drop("cksum").join(named, "task_id")
    located = F.col("x").isNotNull() & F.col("y").isNotNull()
    complete = F.col("accepted") & F.forall(F.array("head_x", "head_y", "tail_x", "tail_y"), lambda v: v.isNotNull())

    refused = keys.where("cksum is null").select("task_id", F.lit("no checksum").alias("reason")).unionByName(
        L.latest_tasks(exports, LASER_PROJECTS).where(F.size("annotations") > 0)
        .join(laser.where(located), "task_id", "left_anti").select("task_id", F.lit("no usable point").alias("reason"))
    ).unionByName(headtail.where(~complete).select("task_id", F.coalesce("reason", F.lit("no usable point")).alias("reason")))
    write_table(refused, out, "import_quarantine")

    def with_new(table: DataFrame, projects: list[int]) -> DataFrame:
        return table.unionByName(L.new_label_rows(table, keys.where(F.col("project_id").isin(projects))))

    laser = write_table(L.apply_laser_labels(with_new(catalog.laser_labels, LASER_PROJECTS), laser.where(located)), out, "laser_labels")
    headtail = write_table(
        L.apply_headtail_labels(with_new(catalog.headtail_labels, HEADTAIL_PROJECTS), headtail.where(complete)), out, "headtail_labels"
    )
    none = F.lit(None).cast("int")
    return laser.select(
        F.lit("laser").alias("kind"), "cksum", "task_id", "x", "y", none.alias("tail_x"), none.alias("tail_y"), "complete"
    ).unionByName(headtail.select(
        F.lit("headtail").alias("kind"), "cksum", "task_id", F.col("head_x").alias("x"), F.col("head_y").alias("y"),
        "tail_x", "tail_y", "complete",
    ))


def label_queue_sync(catalog: Catalog, out: str, run_id: str, root_url: str = L.DEFAULT_ROOT_URL) -> DataFrame:
    """Emit both label queues as one task table and record each task as an incomplete label row.

    Task ids derive from ``run_id``. Writes ``label_tasks`` (for the annotation tool) and both label
    tables with the new rows, so a second run over the written tables emits nothing.
    """
    laser_q = L.laser_labeling_queue(catalog.images, catalog.canonical_dives, catalog.laser_labels, root_url)
    ht_q = L.headtail_labeling_queue(catalog.images, catalog.canonical_dives, catalog.headtail_labels, root_url)
    queue = laser_q.select(F.lit("laser").alias("kind"), "*").unionByName(
        ht_q.select(F.lit("headtail").alias("kind"), "*")
    )
    queue = queue.withColumn("task_id", L.new_task_ids(queue, run_id, "kind", "cksum"))
    queue = write_table(queue, out, "label_tasks")
    for kind, table, name in (("laser", catalog.laser_labels, "laser_labels"),
                              ("headtail", catalog.headtail_labels, "headtail_labels")):
        rows = queue.where(F.col("kind") == kind).select(
            *[(F.col(f.name) if f.name in ("cksum", "task_id") else
               F.lit(False) if f.name == "complete" else F.lit(None)).cast(f.dataType).alias(f.name)
              for f in table.schema.fields]
        )
        write_table(table.unionByName(rows), out, name)
    return queue.select("kind", "cksum", "project_id", "url")


def register_label_tasks(catalog: Catalog, out: str) -> DataFrame:
    """Record new export tasks as incomplete label rows in both label tables; returns the added rows."""
    added, laser, headtail = L.register_label_tasks(catalog.laser_labels, catalog.headtail_labels,
                                                    catalog.annotation_tasks)
    added = write_table(added, out, "registered_tasks")
    write_table(laser, out, "laser_labels")
    write_table(headtail, out, "headtail_labels")
    return added


def correlate_tasks_by_path(catalog: Catalog, out: str) -> DataFrame:
    """Stamp laser task ids on frames by URL path; writes ``images`` and ``task_orphans``."""
    matches, images = L.correlate_tasks_by_path(catalog.annotation_tasks, catalog.images)
    matches = write_table(matches, out, "task_matches")
    write_table(matches.where(~F.col("matched")), out, "task_orphans")
    write_table(images, out, "images")
    return matches


def correlate_tasks_by_checksum(catalog: Catalog, out: str) -> DataFrame:
    """Stamp head/tail task ids on every copy; writes ``images`` and ``checksum_orphans``."""
    stamped, images, orphans = L.correlate_tasks_by_checksum(catalog.annotation_tasks, catalog.images)
    write_table(orphans, out, "checksum_orphans")
    write_table(images, out, "images")
    return write_table(stamped, out, "stamped_frames")


def duplicate_task_groups(catalog: Catalog, out: str) -> DataFrame:
    """Group unmatched laser tasks by the content of the file they name; writes ``bad_task_paths``."""
    matches, _ = L.correlate_tasks_by_path(catalog.annotation_tasks, catalog.images)
    groups, bad = L.duplicate_task_groups(matches.where(~F.col("matched")), catalog.raw_files)
    write_table(bad, out, "bad_task_paths")
    return write_table(groups, out, "task_groups")


def promote_dives(catalog: Catalog, out: str, dive_filter: Column, run_id: str) -> DataFrame:
    """Move unannotated LOW tasks of the chosen dives to the HIGH project; writes moves and label tables."""
    moves, laser, headtail = L.promote_dives(
        catalog.annotation_tasks, catalog.images, catalog.canonical_dives, catalog.laser_labels,
        catalog.headtail_labels, dive_filter, run_id,
    )
    moves = write_table(moves, out, "task_moves")
    write_table(laser, out, "laser_labels")
    write_table(headtail, out, "headtail_labels")
    return moves.select("old_task_id", "kind", "cksum", "to_project")


def delete_headtail_labels(catalog: Catalog, out: str, keys: DataFrame) -> DataFrame:
    """Remove head/tail labels of the chosen known checksums; writes ``headtail_labels``."""
    removed, remaining = L.delete_headtail_labels(catalog.headtail_labels, keys, catalog.images,
                                                  catalog.canonical_dives)
    removed = write_table(removed, out, "removed_headtail_labels")
    write_table(remaining, out, "headtail_labels")
    return removed


def retract_laser_jpegs(catalog: Catalog, out: str, keys: DataFrame) -> DataFrame:
    """Clear laser JPEG paths of the chosen known checksums; writes ``images`` and the files to delete."""
    files, images = L.retract_laser_jpegs(catalog.images, keys, catalog.canonical_dives)
    files = write_table(files, out, "files_to_delete")
    write_table(images, out, "images")
    return files
