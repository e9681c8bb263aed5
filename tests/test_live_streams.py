"""Streams that act while they run, compared with plain versions that read one report or folder after another."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from helpers import table
from reefcat.functions.values import STATUS_NAMES
from reefcat.streaming import reaper
from reefcat.streaming import streams as S
from reefcat.streaming.activity import stream_hourly_activity
from reefcat.streaming.reaper import stream_expire_jobs

START = datetime(2024, 6, 1, tzinfo=timezone.utc)
JOBS = [f"{i:032x}" for i in range(40)]


@pytest.fixture(scope="module")
def made_up(spark):
    """Random jobs, frames and reports, with late, repeated and invalid reports."""
    rng = random.Random(4)
    jobs = [{"job_id": j, "job_type": rng.choice(["preprocess", "preprocess", "preprocess_laser"]), "job_status": rng.choice([0, 0, 1]), "job_progress": 0,
             "worker": "w", "origin": "o", "created_on": START, "last_updated": START, "expiration": START + timedelta(minutes=rng.randint(0, 300))} for j in JOBS]
    images = [{"path": f"p{i}", "dive": "d", "preprocess_job_id": rng.choice([*JOBS[:30], None]), "preprocess_laser_job_id": rng.choice([*JOBS, None, None])} for i in range(150)]
    events = []
    for seq in range(300):
        late = rng.choice([0, 0, 0, 200])
        events.append({"seq": seq, "job_id": rng.choice([*JOBS, "no job"]), "status": rng.choice([*STATUS_NAMES, "pending", "pending", "odd"]), "progress": rng.choice([None, 5, 101]),
                       "ts": START + timedelta(minutes=seq - late, seconds=rng.randint(0, 59))})
    return jobs, images, events


def _accepted(event: dict) -> bool:
    return event["job_id"] in JOBS and event["status"] in STATUS_NAMES and event["progress"] != 101


def _feed(spark, events, cuts, folder, first=0):
    for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
        rows = [e for e in events if a - 2 <= e["seq"] < b]  # the last two reports come again
        table(spark, "status_events", rows).coalesce(1).write.mode("append").parquet(f"{folder}")
    return S.stream_source(spark, str(folder), "status_events", max_files_per_trigger=1)


def test_jobs_expire_at_the_report_that_passes_their_expiry(spark, made_up, tmp_path, monkeypatch):
    jobs, images, events = made_up
    status, held = {j["job_id"]: j["job_status"] for j in jobs}, defaultdict(int)
    for i in images:
        held[i["preprocess_job_id"]] += 1
    clock, expected = None, {}
    for event in filter(_accepted, events):
        status[event["job_id"]] = STATUS_NAMES.index(event["status"])
        clock = max(clock or event["ts"], event["ts"])
        for job in jobs:
            j = job["job_id"]
            if status[j] == 0 and job["job_type"] == "preprocess" and job["expiration"] < clock and held[j] and j not in expected:
                expected[j], status[j] = (event["seq"], clock.replace(tzinfo=None), held[j]), 4
    assert len(expected) > 10

    monkeypatch.setattr(reaper, "REPORTS_PER_BLOCK", 7)
    tables = table(spark, "jobs", jobs), table(spark, "images", images)
    feed, out = tmp_path / "feed", str(tmp_path / "out")
    stream_expire_jobs(_feed(spark, events, [0, 90, 131], feed), *tables, out)
    early = {r["job_id"] for r in spark.read.parquet(f"{out}/expired").collect()}
    assert early == {j for j, (seq, *_) in expected.items() if seq < 131}  # written before the stream ends
    found = stream_expire_jobs(_feed(spark, events, [131, 300], feed), *tables, out).collect()
    assert {r["job_id"]: (r["seq"], r["expired_at"], r["n_frames"]) for r in found} == expected
    assert {r["job_id"]: r["job_status"] for r in found} == {j: status[j] for j in expected}
    assert {r["job_id"]: r["job_status"] for r in spark.read.parquet(f"{out}/jobs.parquet").collect()} == status
    assert {r["preprocess_job_id"] for r in spark.read.parquet(f"{out}/images.parquet").collect()}.isdisjoint(expected)


def test_late_reports_correct_their_hour(spark, made_up, tmp_path):
    jobs, images, events = made_up
    frames = defaultdict(set)
    for i in images:
        for column in ("preprocess_job_id", "preprocess_laser_job_id"):
            frames[i[column]].add(i["path"])
    groups = defaultdict(list)
    for e in events:
        groups[e["ts"].replace(minute=0, second=0, tzinfo=None), e["status"] if _accepted(e) else "rejected"].append(e["job_id"])
    expected = {
        (*key, len(ids), *((None, None) if key[1] == "rejected" else (len(set(ids)), sum(len(frames[j]) for j in set(ids))))) for key, ids in groups.items()
    }
    tables = table(spark, "jobs", jobs), table(spark, "images", images)
    feed, out = tmp_path / "feed", str(tmp_path / "out")
    (tmp_path / "feed").mkdir()
    assert stream_hourly_activity(S.stream_source(spark, str(feed), "status_events"), *tables, out).count() == 0
    stream_hourly_activity(_feed(spark, events, [0, 100, 170], feed), *tables, out)
    found = stream_hourly_activity(_feed(spark, events, [170, 300], feed), *tables, out)
    assert {tuple(r) for r in found.collect()} == expected
