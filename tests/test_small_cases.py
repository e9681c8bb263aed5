"""Hand-worked cases for the edge rules of each operator."""

from __future__ import annotations

import hashlib
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from helpers import table
from reefcat.functions.values import exif_time
from reefcat.operators import backlog as B
from reefcat.operators import dives as D
from reefcat.operators import ingest as G
from reefcat.operators import jobs as J
from reefcat.operators import labels as L
from reefcat.operators import lookups as K
from reefcat.operators import reports as R

MD5_A = hashlib.md5(b"a").hexdigest()
MD5_B = hashlib.md5(b"b").hexdigest()
UTC = timezone.utc


def test_fingerprint_of_two_files(spark):
    images = table(spark, "images", [
        {"path": "x/P1.ORF", "dive": "x", "image_md5": MD5_A},
        {"path": "x/P2.ORF", "dive": "x", "image_md5": MD5_B, "ignore": True},
        {"path": "y/P1.ORF", "dive": "y", "image_md5": None},
    ])
    got = {r["dive"]: r["checksum"] for r in D.dive_fingerprints(images).collect()}
    assert got == {"x": "e6c04b2fff1b51e3a55e39057aa02cb1", "y": None}


def test_fingerprint_ignores_row_order_and_folder_name(spark):
    rows = [{"path": f"f/P{i}.ORF", "dive": "f", "image_md5": hashlib.md5(str(i).encode()).hexdigest()}
            for i in range(50)]
    moved = [dict(r, path=r["path"].replace("f/", "g/"), dive="g") for r in reversed(rows)]
    got = {r["dive"]: r["checksum"] for r in D.dive_fingerprints(table(spark, "images", rows + moved)).collect()}
    lines = sorted(f"P{i}.ORF:{hashlib.md5(str(i).encode()).hexdigest()}\n".encode() for i in range(50))
    assert got["f"] == got["g"] == hashlib.md5(b"".join(lines)).hexdigest()


def _brute_fingerprints(rows):
    by_dive: dict = {}
    for r in rows:
        by_dive.setdefault(r["dive"], [])
        if r["image_md5"] is not None:
            by_dive[r["dive"]].append(f"{r['path'].rsplit('/', 1)[-1]}:{r['image_md5']}\n".encode())
    return {d: hashlib.md5(b"".join(sorted(ls))).hexdigest() if ls else None for d, ls in by_dive.items()}


@pytest.mark.parametrize("piece_bytes, buffer_bytes", [(50, 100), (7, 10), (1 << 20, 1 << 22)])
def test_hot_folder_split_over_partitions_matches_brute_force(spark, piece_bytes, buffer_bytes):
    rows = [{"path": f"hot/P{i:05d}.ORF", "dive": "hot", "image_md5": hashlib.md5(str(i).encode()).hexdigest()}
            for i in range(1500)]
    rows += [{"path": f"d{j}/P{i}.ORF", "dive": f"d{j}", "image_md5": hashlib.md5(f"{j}-{i}".encode()).hexdigest()}
             for j in range(30) for i in range(j % 4 + 1)]
    rows += [{"path": "hot/NOSUM.ORF", "dive": "hot", "image_md5": None},
             {"path": "empty/P1.ORF", "dive": "empty", "image_md5": None},
             {"path": "twin/P1.ORF", "dive": "twin", "image_md5": MD5_A},
             {"path": "twin/P1.ORF", "dive": "twin", "image_md5": MD5_A}]
    got = D.dive_fingerprints(table(spark, "images", rows), piece_bytes=piece_bytes, buffer_bytes=buffer_bytes,
                              partitions=4)
    pairs = [(r["dive"], r["checksum"]) for r in got.collect()]
    assert len(pairs) == len({d for d, _ in pairs})
    assert dict(pairs) == _brute_fingerprints(rows)


def test_election_takes_smallest_path_unless_canonical(spark):
    dives = table(spark, "dives", [{"path": "b/d1", "checksum": "c1"}, {"path": "a/d1", "checksum": "c1"},
                                   {"path": "n", "checksum": None}])
    none = table(spark, "canonical_dives", [])
    assert [r["path"] for r in D.elect_canonical_dives(dives, none).collect()] == ["a/d1"]
    by_path = table(spark, "canonical_dives", [{"path": "b/d1", "checksum": "other"}])
    assert D.elect_canonical_dives(dives, by_path).count() == 0
    by_sum = table(spark, "canonical_dives", [{"path": "z", "checksum": "c1"}])
    assert D.elect_canonical_dives(dives, by_sum).count() == 0


def test_dive_date_is_mean_of_distinct_days(spark):
    rows = [{"path": f"d/P{i}.ORF", "dive": "d", "date": datetime(2024, 3, 1, 10, i % 60)} for i in range(100)]
    rows += [{"path": "d/Q.ORF", "dive": "d", "date": datetime(2024, 3, 4)}, {"path": "d/R.ORF", "dive": "d"}]
    rows += [{"path": "u/P.ORF", "dive": "u"}]
    dives = table(spark, "dives", [{"path": "d"}, {"path": "u"}])
    got = D.dive_dates(table(spark, "images", rows), dives).collect()
    assert len(got) == 1
    assert (str(got[0]["date"]), got[0]["invalid_image"], got[0]["multiple_date"]) == ("2024-03-02", True, True)


def test_dive_camera_conflict_with_null_serial(spark):
    images = table(spark, "images", [{"path": "d/1", "dive": "d", "camera_sn": "SN1"},
                                     {"path": "d/2", "dive": "d", "camera_sn": None},
                                     {"path": "e/1", "dive": "e", "camera_sn": "SN9"}])
    canonical = table(spark, "canonical_dives", [{"path": "d", "camera": 7, "priority": "LOW"},
                                                 {"path": "e", "camera": 7, "priority": "LOW"}])
    cameras = table(spark, "cameras", [{"idx": 1, "serial_number": "SN1"}])
    got = {r["path"]: (r["camera"], r["n_cameras"], r["conflict"])
           for r in D.dive_cameras(images, canonical, cameras).collect()}
    assert got == {"d": (7, 2, True), "e": (None, 1, False)}


def test_first_configured_mount_wins(spark):
    mounts = table(spark, "data_paths", [{"idx": 1, "unc_path": "//h/a/", "path": "/m1/"},
                                         {"idx": 2, "unc_path": "//h/a/b/", "path": "/m2/"}])
    paths = spark.createDataFrame([("p1", "//h/a/b/f"), ("p2", "//h/ab/f")], "path string, unc string")
    got = {r["path"]: (r["local_path"], r["n_matches"]) for r in K.remap_paths(paths, mounts).collect()}
    assert got == {"p1": ("/m1/b/f", 2), "p2": (None, 0)}
    joined = {r["path"]: (r["local_path"], r["n_matches"])
              for r in K.remap_paths(paths, mounts, inline_limit=0).collect()}
    assert joined == got


def test_mount_lookup_in_rows_equals_join(spark):
    mounts = table(spark, "data_paths", [{"idx": 3, "unc_path": "//h/a/", "path": "/m3/"},
                                         {"idx": 1, "unc_path": "//h/a/", "path": "/m1/"},
                                         {"idx": None, "unc_path": "//h/a/b/", "path": "/mx/"},
                                         {"idx": 5, "unc_path": "//h/c/", "path": "/m5/"},
                                         {"idx": 6, "unc_path": None, "path": "/m6/"}])
    paths = spark.createDataFrame(
        [("p1", "//h/a/b/f"), ("p2", "//h/c/d/e"), ("p3", "//h/z"), ("p4", None), ("p5", "//h/a/b/")],
        "path string, unc string")
    inline = sorted(tuple(r) for r in K.remap_paths(paths, mounts).collect())
    joined = sorted(tuple(r) for r in K.remap_paths(paths, mounts, inline_limit=0).collect())
    assert inline == joined
    assert dict((r[0], (r[2], r[3])) for r in inline)["p1"] == ("/m1/b/f", 3)


def _task(spark, rows):
    return table(spark, "annotation_tasks", rows)


def _point(x, y, w=4000, h=3000, label=None):
    return {"original_width": w, "original_height": h,
            "value": {"x": float(x), "y": float(y), "keypointlabels": [label] if label else []}}


def test_laser_pixels_truncate(spark):
    tasks = _task(spark, [
        {"id": 1, "project_id": 42, "seq": 1, "data": {"img": "u/preprocess_jpeg/k1"},
         "annotations": [{"result": [_point(48.82, 47.39)]}]},
        {"id": 2, "project_id": 42, "seq": 2, "data": {"img": "u/preprocess_jpeg/k2"},
         "annotations": [{"result": [_point(29.0, 0.0, w=100, h=100)]}]},
        {"id": 3, "project_id": 42, "seq": 3, "data": {"img": "u/preprocess_jpeg/k3"}, "annotations": []},
    ])
    got = {r["task_id"]: (r["cksum"], r["x"], r["y"]) for r in L.laser_points(tasks).collect()}
    assert got == {1: ("k1", 1952, 1421), 2: ("k2", 28, 0)}


def test_headtail_pairs(spark):
    tasks = _task(spark, [
        {"id": 1, "project_id": 44, "seq": 1, "data": {"img": "u/laser_jpeg/a"},
         "annotations": [{"result": [_point(10, 10, label="Fork"), _point(50, 50, w=100, h=100, label="Snout")]}]},
        {"id": 2, "project_id": 44, "seq": 2, "data": {"img": "u/laser_jpeg/b"},
         "annotations": [{"result": [_point(10, 10, label="Snout")]}]},
        {"id": 3, "project_id": 45, "seq": 3, "data": {"img": "u/laser_jpeg/c"},
         "annotations": [{"result": [_point(1, 1, label="Snout"), _point(2, 2, label="Fork"),
                                     _point(3, 3, label="Fork")]}]},
        {"id": 4, "project_id": 45, "seq": 4, "data": {"img": "u/laser_jpeg/d"},
         "annotations": [{"result": [_point(1, 1, label="Snout"), _point(2, 2, label="Snout")]}]},
    ])
    got = {r["task_id"]: r for r in L.headtail_points(tasks).collect()}
    assert got[1]["accepted"] and (got[1]["head_x"], got[1]["head_y"], got[1]["tail_x"], got[1]["tail_y"]) == (
        50, 50, 400, 300)
    assert [got[i]["accepted"] for i in (2, 3, 4)] == [False, False, False]
    assert got[2]["head_x"] is None


def test_query_key_decoding(spark):
    tasks = _task(spark, [
        {"id": 1, "project_id": 42, "seq": 1,
         "data": {"img": "https://x/data/?d=survey_data/REEF/data/a%20b/P1.JPG"}},
        {"id": 2, "project_id": 42, "seq": 2, "data": {"img": "https://x/data/?d=survey_data/REEF/data/a%2b c/P2.JPG"}},
        {"id": 3, "project_id": 42, "seq": 3, "data": {"img": "https://x/data/?d=w/100%/P3.JPG"}},
        {"id": 4, "project_id": 42, "seq": 4, "data": {"img": "https://x/api/v1/data/preprocess_jpeg/abc.JPG"}},
    ])
    got = {r["task_id"]: (r["last"], r["stem"], r["query"]) for r in L.task_image_keys(tasks).collect()}
    assert got[1][2] == "a b/P1.ORF"
    assert got[2][2] == "a+ c/P2.ORF"
    assert got[3][2] == "w/100%/P3.ORF"
    assert got[4] == ("abc.JPG", "abc", None)


def test_dive_frames_keep_null_for_empty_dive(spark):
    images = table(spark, "images", [{"path": "d/1", "dive": "d", "image_md5": "m2"},
                                     {"path": "d/2", "dive": "d", "image_md5": None},
                                     {"path": "d/3", "dive": "d", "image_md5": "m1"}])
    canonical = table(spark, "canonical_dives", [{"path": "d", "checksum": "cd", "priority": "LOW"},
                                                 {"path": "e", "checksum": "ce", "priority": "LOW"}])
    got = {r["checksum"]: (r["frames"], r["n_frames"]) for r in K.dive_frames(images, canonical).collect()}
    assert got == {"cd": ([None, "m1", "m2"], 3), "ce": ([None], 0)}


def test_high_route_wins_for_shared_checksum(spark):
    images = table(spark, "images", [
        {"path": "h/1", "dive": "h", "image_md5": "k", "preprocess_jpeg_path": "/j/k.JPG"},
        {"path": "l/1", "dive": "l", "image_md5": "k", "preprocess_jpeg_path": "/j/k.JPG"},
        {"path": "m/1", "dive": "m", "image_md5": "q", "preprocess_jpeg_path": "/j/q.JPG"},
    ])
    canonical = table(spark, "canonical_dives", [{"path": "h", "priority": "HIGH"}, {"path": "l", "priority": "LOW"},
                                                 {"path": "m", "priority": "MEDIUM"}])
    got = [tuple(r) for r in L.laser_labeling_queue(images, canonical, table(spark, "laser_labels", [])).collect()]
    assert got == [("k", 42, "https://annotate.example.invalid/api/v1/data/preprocess_jpeg/k")]


def test_camera_batches_limit_before_grouping(spark):
    backlog = spark.createDataFrame(
        [("p0", "c0", None), ("p1", "c1", 1), ("p2", "c2", 1), ("p3", "c3", 2)],
        "path string, cksum string, camera_idx int",
    )
    got = {r["camera_idx"]: r["checksums"] for r in B.camera_batches(backlog, 3).collect()}
    assert got == {1: ["c1", "c2"], 2: ["c3"]}


def test_budget_spills_into_later_tiers_only(spark):
    sizes = {1: 2, 2: 3, 3: 4, 4: 5}
    rows = [(t, "op", f"p{t}_{i}", f"c{t}_{i}", 1) for t, n in sizes.items() for i in range(n)]
    tiered = spark.createDataFrame(rows, "tier int, operation string, path string, cksum string, camera_idx int")
    got = {r["tier"]: len(r["checksums"]) for r in B.priority_batches(tiered, 6).collect()}
    assert got == {1: 2, 2: 3, 3: 1}


JOB = "0" * 31 + "1"


def _jobs(spark, status=0, job_type="preprocess", expiration=datetime(2025, 1, 1, tzinfo=UTC), job_id=JOB):
    return table(spark, "jobs", [{"job_id": job_id, "worker": "w", "origin": "o", "job_type": job_type,
                                  "job_status": status, "job_progress": 0,
                                  "created_on": datetime(2024, 12, 31, 23, tzinfo=UTC),
                                  "last_updated": datetime(2024, 12, 31, 23, tzinfo=UTC), "expiration": expiration}])


def _events(spark, rows):
    return table(spark, "status_events", [
        {"job_id": j, "status": s, "progress": p, "ts": datetime(2025, 1, 1, 0, i, tzinfo=UTC), "seq": i}
        for i, (j, s, p) in enumerate(rows)
    ])


def test_progress_is_last_non_null(spark):
    jobs = _jobs(spark)
    events = _events(spark, [(JOB, "in_progress", 40), (JOB, "failed", None), ("BAD", "failed", 1),
                             (JOB, "Failed", None), (JOB, "completed", 101)])
    validated = J.validate_status_events(events, jobs)
    reasons = {r["seq"]: r["reject_reason"] for r in validated.collect()}
    assert reasons == {0: None, 1: None, 2: "malformed_job_id", 3: "unknown_status", 4: "progress_out_of_range"}
    state = J.latest_job_state(jobs, validated).collect()[0]
    assert (state["job_status"], state["job_progress"]) == (3, 40)


def test_cancelled_once_stays_released(spark):
    jobs = _jobs(spark)
    images = table(spark, "images", [{"path": "a", "preprocess_job_id": JOB}, {"path": "b"}])
    events = _events(spark, [(JOB, "cancelled", None), (JOB, "in_progress", 10)])
    changed, new_images = J.release_cancelled(images, jobs, J.validate_status_events(events, jobs))
    assert [tuple(r) for r in changed.collect()] == [("a", None, None)]
    assert new_images.where(F.col("preprocess_job_id").isNotNull()).count() == 0


def test_only_overdue_pending_preprocess_jobs_with_frames_expire(spark):
    as_of = datetime(2025, 1, 1, tzinfo=UTC)
    ids = [f"{i:032x}" for i in range(4)]
    jobs = _jobs(spark, expiration=datetime(2024, 12, 31, tzinfo=UTC), job_id=ids[0]) \
        .unionByName(_jobs(spark, expiration=datetime(2024, 12, 31, tzinfo=UTC), job_id=ids[1])) \
        .unionByName(_jobs(spark, expiration=as_of, job_id=ids[2])) \
        .unionByName(_jobs(spark, expiration=datetime(2024, 12, 31, tzinfo=UTC), job_type="preprocess_laser",
                           job_id=ids[3]))
    images = table(spark, "images", [{"path": "a", "preprocess_job_id": ids[0]},
                                     {"path": "c", "preprocess_job_id": ids[2]},
                                     {"path": "d", "preprocess_laser_job_id": ids[3]}])
    released, new_jobs, _ = J.expire_assignments(jobs, images, as_of)
    assert [r["path"] for r in released.collect()] == ["a"]
    expired = {r["job_id"] for r in new_jobs.where(F.col("job_status") == 4).collect()}
    assert expired == {ids[0]}


def test_unset_camera_clock_is_an_error(spark):
    df = spark.createDataFrame([("0000:00:00 00:00:00",), ("2024:13:01 00:00:00",), ("2024:05:11 17:49:01",)], "t string")
    got = [r[0] for r in df.select(exif_time("t")).collect()]
    assert got == [None, None, datetime(2024, 5, 11, 17, 49, 1)]
    images = table(spark, "images", [{"path": "d/P1.ORF", "dive": "d", "image_md5": "k1"},
                                     {"path": "d/P2.ORF", "dive": "d", "image_md5": "k2"}])
    listing = table(spark, "raw_files", [
        {"data_path": 1, "path": "d/P1.JPG", "content": b"x", "tag_datetime": "0000:00:00 00:00:00",
         "modification_time": datetime(2025, 1, 1, tzinfo=UTC), "length": 1},
    ])
    got = {r["cksum"]: (r["date"], r["error"]) for r in G.extract_capture_times(images, listing).collect()}
    assert got == {"k1": (None, "unparseable_tag"), "k2": (None, "no_sidecar")}


def test_registration_is_idempotent(spark):
    listing = table(spark, "raw_files", [
        {"data_path": 2, "path": "n/P1.ORF", "content": b"a", "modification_time": datetime(2025, 1, 1, tzinfo=UTC),
         "length": 1},
        {"data_path": 1, "path": "n/P1.ORF", "content": b"a", "modification_time": datetime(2025, 1, 1, tzinfo=UTC),
         "length": 1},
        {"data_path": 1, "path": "n/_P2.orf", "content": b"", "modification_time": datetime(2025, 1, 1, tzinfo=UTC),
         "length": 0},
        {"data_path": 1, "path": "old/P3.ORF", "content": b"b", "modification_time": datetime(2025, 1, 1, tzinfo=UTC),
         "length": 1},
        {"data_path": 1, "path": "n/P1.JPG", "content": b"j", "modification_time": datetime(2025, 1, 1, tzinfo=UTC),
         "length": 1},
    ])
    images = table(spark, "images", [{"path": "old/P3.ORF", "dive": "old"}])
    dives = table(spark, "dives", [{"path": "old"}])
    added, images2, dives2 = G.register_new_files(listing, images, dives)
    got = {r["path"]: (r["data_path"], r["image_md5"], r["new_dive"]) for r in added.collect()}
    assert got == {"n/P1.ORF": (1, MD5_A, True), "n/_P2.orf": (1, "d41d8cd98f00b204e9800998ecf8427e", True)}
    assert dives2.count() == 2
    assert G.register_new_files(listing, images2, dives2)[0].count() == 0


def test_uncovered_frames_count_checksums_without_a_curated_copy(spark):
    images = table(spark, "images", [
        {"path": "c/P1.ORF", "dive": "c", "image_md5": MD5_A, "ignore": False},
        {"path": "c/P2.ORF", "dive": "c", "image_md5": MD5_B, "ignore": True},
        {"path": "k/P1.ORF", "dive": "k", "image_md5": MD5_A, "ignore": False},
        {"path": "k/P2.ORF", "dive": "k", "image_md5": MD5_B, "ignore": False},
        {"path": "k/P3.ORF", "dive": "k", "image_md5": MD5_B, "ignore": False},
        {"path": "k/P4.ORF", "dive": "k", "image_md5": None, "ignore": False},
        {"path": "n/P1.ORF", "dive": "n", "image_md5": None, "ignore": False},
    ])
    canonical = table(spark, "canonical_dives", [{"path": "c", "priority": "LOW"}])
    got = {r["dive"]: (r["n_frames"], r["n_uncovered"]) for r in R.uncovered_frames(images, canonical).collect()}
    assert got == {"c": (2, 1), "k": (2, 1)}


def test_head_and_tail_are_checked_against_their_own_image_size(spark):
    def result(width, label):
        return {"original_width": width, "original_height": 100, "value": {"x": 1.0, "y": 1.0, "keypointlabels": [label]}}

    tasks = table(spark, "annotation_tasks", [{
        "id": 1, "project_id": 44, "seq": 1, "data": {"img": "http://host/preprocess_jpeg/aa"},
        "annotations": [{"result": [result(100, "Snout"), result(200, "Fork")]}],
    }])
    labels = table(spark, "headtail_labels", [
        {"cksum": "aa", "task_id": 1, "head_x": 150, "head_y": 5, "tail_x": 150, "tail_y": 5, "complete": True}])
    found = R.label_bounds_audit(tasks, table(spark, "laser_labels", [{"cksum": "zz"}]), labels).collect()
    assert [(r.project_id, r.point, r.width) for r in found] == [(44, "head", 100)]


def test_all_days_of_a_long_dive_are_inside_it(spark):
    days = [datetime(2024, 5, d) for d in (1, 2, 3, 4, 5, 20)] + [datetime(2000, 1, 1)]
    images = table(spark, "images", [{"path": f"a/{i}.ORF", "dive": "a", "camera_sn": "s", "date": d} for i, d in enumerate(days)])
    assert {(r.path, r.problem) for r in R.camera_clock_drift(images).collect()} == {("a/5.ORF", "outside_dive"), ("a/6.ORF", "unset_clock")}


def test_changed_checksums_stay_unique_and_take_their_calibrations_along(spark):
    fingerprints = spark.createDataFrame([("a", "new"), ("b", "same"), ("c", "same"), ("d", "old e"), ("gone", "x")], "dive string, checksum string")
    dives = table(spark, "dives", [{"path": p} for p in "abcde"])
    canonical = table(spark, "canonical_dives", [{"path": p, "checksum": f"old {p}"} for p in ("a", "b", "c", "d", "e", "gone")])
    lenses = table(spark, "lens_cal", [{"idx": 1, "calibration_data": "old a"}, {"idx": 2, "calibration_data": "old b"}, {"idx": 3, "calibration_data": None}])
    decided = D.plan_canonical_checksums(fingerprints, dives, canonical, lenses)
    assert sorted((r.path, r.checksum, r.changed, r.clash, r.n_calibrations) for r in decided.collect()) == [
        ("a", "new", True, False, 1), ("b", "old b", False, True, 0), ("c", "old c", False, True, 0),
        ("d", "old d", False, True, 0), ("e", "old e", False, False, 0), ("gone", "old gone", False, False, 0),
    ]
    carried = D.replace_checksums(lenses, "calibration_data", decided)
    assert sorted((r.idx, r.calibration_data) for r in carried.collect()) == [(1, "new"), (2, "old b"), (3, None)]
