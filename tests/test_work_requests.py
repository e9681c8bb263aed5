"""Handing out work, queueing label tasks and reporting exceptions, on a small catalogue worked by hand."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

import pytest

from helpers import table
from reefcat.plans import curation, labelling, work
from reefcat.sources.catalog import SCHEMAS, Catalog, table_path

AS_OF = datetime(2025, 6, 1, tzinfo=timezone.utc)
TABLES = {
    "canonical_dives": [{"path": "high", "priority": "HIGH"}, {"path": "low", "priority": "LOW"}, {"path": "mid", "priority": "MEDIUM"}],
    "cameras": [{"idx": 7, "serial_number": "S7"}],
    "laser_labels": [{"cksum": "b", "task_id": 1, "complete": True}, {"cksum": "x", "task_id": 2, "complete": False}],
    "images": [
        {"path": "high/1", "dive": "high", "image_md5": "a", "camera_sn": "S7"},
        {"path": "high/2", "dive": "high", "image_md5": "b", "preprocess_jpeg_path": "b.jpg"},
        {"path": "high/3", "dive": "high", "image_md5": "i", "ignore": True},
        {"path": "low/1", "dive": "low", "image_md5": "b", "camera_sn": "S7"},
        {"path": "low/2", "dive": "low", "image_md5": "c", "preprocess_jpeg_path": "c.jpg", "preprocess_laser_jpeg_path": "c2.jpg"},
        {"path": "mid/1", "dive": "mid", "image_md5": "d"},
        {"path": "copy/1", "dive": "copy", "image_md5": "a", "preprocess_laser_job_id": "earlier"},
    ],
}


@pytest.fixture(scope="module")
def catalog(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("catalog"))
    for name in SCHEMAS:
        rows = [{"ignore": False, **r} if name == "images" else r for r in TABLES.get(name, [])]
        df = table(spark, name, rows) if rows else spark.createDataFrame([], SCHEMAS[name])
        df.write.parquet(table_path(base, name))
    return Catalog(spark, base)


def test_a_work_request_records_stamps_and_describes_its_jobs(catalog, tmp_path):
    out = str(tmp_path / "first")
    rows = work.assign_work_batch(catalog, out, "node", "label", AS_OF).collect()
    # b waits for its laser JPEG in both folders, and in the second one for its plain JPEG too.
    assert sorted((r["job_type"], r["camera_idx"] or 0, r["frames"]) for r in rows) == [
        ("preprocess", 7, ["a"]), ("preprocess", 7, ["b"]), ("preprocess_laser", 0, ["b"]), ("preprocess_laser", 7, ["b"]),
    ]
    assert {(r["job_status"], r["job_progress"]) for r in rows} == {(0, 0)}
    after = Catalog(catalog.images.sparkSession, out)
    jobs = after.jobs.collect()
    assert {r["job_id"] for r in jobs} == {r["job_id"] for r in rows} and len(jobs) == 4
    assert {(r["worker"], r["origin"], r["expiration"] - r["created_on"]) for r in jobs} == {("node", "label", timedelta(hours=1))}

    ids = {(r["job_type"], tuple(r["frames"]), r["camera_idx"]): r["job_id"] for r in rows}
    stamped = {r["path"]: (r["preprocess_job_id"], r["preprocess_laser_job_id"]) for r in after.images.collect()}
    plain, laser = ids["preprocess", ("b",), 7], ids["preprocess_laser", ("b",), 7]  # the later tier wins
    assert stamped == {
        "high/1": (ids["preprocess", ("a",), 7], None), "copy/1": (ids["preprocess", ("a",), 7], "earlier"),
        "high/2": (plain, laser), "low/1": (plain, laser),
        "high/3": (None, None), "low/2": (None, None), "mid/1": (None, None),
    }
    document = json.loads(catalog.images.sparkSession.read.text(f"{out}/job_document").first()[0])
    assert [(j["operation"], j["cameraId"], j["frameIds"], j["diveId"]) for j in document["jobs"]] == [
        ("preprocess_laser", None, ["b"], None), ("preprocess", 7, ["a"], None),
        ("preprocess_laser", 7, ["b"], None), ("preprocess", 7, ["b"], None),
    ]
    again = work.assign_work_batch(catalog, str(tmp_path / "again"), "node", "label", AS_OF).collect()
    assert {r["job_id"] for r in again} == {r["job_id"] for r in rows}


def test_a_job_document_keeps_to_its_budget(catalog):
    row = work.job_documents(catalog, "run", n_images=2).first()
    assert row["n_jobs"] == 2 and [j["frameIds"] for j in json.loads(row["doc"])["jobs"]] == [["b"], ["a"]]
    empty = work.job_documents(catalog, "run", n_images=0).first()
    assert (empty["doc"], empty["n_jobs"]) == ('{"jobs":[]}', 0)


def test_label_tasks_are_queued_once(catalog, tmp_path):
    out = str(tmp_path / "labels")
    rows = labelling.label_queue_sync(catalog, out, "run").collect()
    assert sorted((r["kind"], r["cksum"]) for r in rows) == [("headtail", "c"), ("laser", "c")]
    spark = catalog.images.sparkSession
    laser = spark.read.parquet(table_path(out, "laser_labels"))
    assert sorted((r["cksum"], r["complete"]) for r in laser.collect()) == [("b", True), ("c", False), ("x", False)]
    for name in ("images", "canonical_dives"):
        getattr(catalog, name).write.parquet(table_path(out, name))
    assert labelling.label_queue_sync(Catalog(spark, out), str(tmp_path / "again"), "later").isEmpty()


def test_exceptions_name_labels_without_a_file(catalog, tmp_path):
    rows = curation.exception_reports(catalog, str(tmp_path)).where("kind = 'unknown_checksum'").collect()
    assert [(r["key"], r["detail"]) for r in rows] == [("x", "no usable raw copy")]
