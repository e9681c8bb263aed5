"""Streams equal their batch forms across micro-batches and restarts; file listing and blob round trips."""

from __future__ import annotations

import hashlib
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from helpers import table
from reefcat.operators import ingest as G
from reefcat.operators import jobs as J
from reefcat.operators import labels as L
from reefcat.sources.catalog import Catalog
from reefcat.streaming import streams as S


def _split(source: str, folder, parts: int, name: str) -> None:
    """Copy a Parquet table into ``parts`` files, one micro-batch each."""
    t = pq.read_table(source)
    step = (t.num_rows + parts - 1) // parts
    folder.mkdir(parents=True, exist_ok=True)
    for i in range(parts):
        pq.write_table(t.slice(i * step, step), folder / f"{name}-{i:03d}.parquet")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_file_registration_stream_equals_batch_across_restart(spark, data_dir, tmp_path):
    loc = str(data_dir / "sf0.01")
    c = Catalog(spark, loc)
    feed = tmp_path / "feed"
    t = pq.read_table(f"{loc}/raw_files.parquet")
    half = t.num_rows // 2
    feed.mkdir()
    for i, (lo, n) in enumerate([(0, half // 2), (half // 2, half - half // 2)]):
        pq.write_table(t.slice(lo, n), feed / f"raw-{i}.parquet")
    out = str(tmp_path / "out")
    first = S.stream_file_registration(
        S.stream_source(spark, str(feed), "raw_files", max_files_per_trigger=1), c.images, c.dives, out)
    first_paths = {r["path"] for r in first.collect()}
    pq.write_table(t.slice(half), feed / "raw-2.parquet")
    pq.write_table(t.slice(0, 100), feed / "raw-3.parquet")
    resumed = S.stream_file_registration(
        S.stream_source(spark, str(feed), "raw_files", max_files_per_trigger=1), c.images, c.dives, out)
    added, _, _ = G.register_new_files(c.raw_files, c.images, c.dives)
    assert _rows(resumed) == _rows(added.select("path", "dive", "data_path", "image_md5", "new_dive"))
    assert first_paths <= {r["path"] for r in resumed.collect()}
    assert resumed.count() > len(first_paths)


def test_job_state_and_totals_streams_equal_batch(spark, data_dir, tmp_path):
    loc = str(data_dir / "sf0.01")
    c = Catalog(spark, loc)
    _split(f"{loc}/status_events.parquet", tmp_path / "events", 4, "events")
    stream = S.stream_source(spark, str(tmp_path / "events"), "status_events", max_files_per_trigger=1)
    state = S.stream_job_state(stream, c.jobs, str(tmp_path / "state"))
    batch = J.latest_job_state(c.jobs, J.validate_status_events(c.status_events, c.jobs))
    assert _rows(state.drop("overdue")) == _rows(batch)
    stream = S.stream_source(spark, str(tmp_path / "events"), "status_events", max_files_per_trigger=1)
    totals = S.stream_activity_totals(stream, c.jobs, str(tmp_path / "totals"))
    v = J.validate_status_events(c.status_events, c.jobs).select(
        "seq", F.when(F.col("accepted"), F.col("status")).otherwise(F.lit("rejected")).alias("label"),
        "job_id", "progress")
    assert _rows(totals) == _rows(S.activity_totals(v))


def test_label_queue_stream_equals_batch(spark, data_dir, tmp_path):
    loc = str(data_dir / "sf0.01")
    c = Catalog(spark, loc)
    _split(f"{loc}/images.parquet", tmp_path / "img", 3, "images")
    stream = S.stream_source(spark, str(tmp_path / "img"), "images", max_files_per_trigger=1)
    got = S.stream_labeling_queue(stream, c.canonical_dives, c.laser_labels, c.headtail_labels, str(tmp_path / "q"))
    laser = L.laser_labeling_queue(c.images, c.canonical_dives, c.laser_labels)
    ht = L.headtail_labeling_queue(c.images, c.canonical_dives, c.headtail_labels)
    want = laser.select(F.lit("laser").alias("kind"), "*").unionByName(ht.select(F.lit("headtail").alias("kind"), "*"))
    assert _rows(got) == _rows(want)


def _make_tree(root):
    # Made-up file tree for the listing test: odd names, an empty file and a sidecar.
    d = root / "a b"
    d.mkdir(parents=True)
    (d / "P1.ORF").write_bytes(b"one")
    (d / "P2.orf").write_bytes(b"two")
    (d / "_P3.ORF").write_bytes(b"three")
    (d / "E.ORF").write_bytes(b"")
    (d / "P1.JPG").write_bytes(b"jpg")
