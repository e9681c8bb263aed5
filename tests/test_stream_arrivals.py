"""Streams whose files arrive late, out of order or not at all."""

from __future__ import annotations

from datetime import datetime

import pytest

from helpers import table
from reefcat.sources.catalog import SCHEMAS, Catalog, table_path
from reefcat.streaming import streams as S

OLD, NEW = datetime(2024, 5, 1), datetime(2024, 6, 1)


def _arrive(spark, feed, *batches):
    """One file, and so one micro-batch, for each list of made-up ``raw_files`` rows."""
    for rows in batches:
        table(spark, "raw_files", rows).coalesce(1).write.mode("append").parquet(str(feed))


def _feed(spark, feed):
    return S.stream_source(spark, str(feed), "raw_files", max_files_per_trigger=1)


@pytest.fixture()
def catalog(spark, tmp_path) -> Catalog:
    """A catalogue with no rows."""
    for name in ("images", "dives", "canonical_dives", "cameras", "laser_labels", "headtail_labels", "data_paths"):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(table_path(str(tmp_path / "catalog"), name))
    return Catalog(spark, str(tmp_path / "catalog"))


def test_discovery_dates_a_folder_whose_sidecar_came_first(spark, catalog, tmp_path):
    sidecar = {"data_path": 1, "path": "d/P1.JPG", "modification_time": OLD, "content": b"jpg", "tag_datetime": "2024:05:11 17:49:01"}
    raw = {"data_path": 1, "path": "d/P1.ORF", "modification_time": OLD, "content": b"raw"}
    _arrive(spark, tmp_path / "feed", [sidecar])
    S.stream_discovery(_feed(spark, tmp_path / "feed"), catalog, str(tmp_path / "out"))
    _arrive(spark, tmp_path / "feed", [raw])
    folders = S.stream_discovery(_feed(spark, tmp_path / "feed"), catalog, str(tmp_path / "out")).collect()
    assert [(r["path"], r["date"].day) for r in folders] == [("d", 11)]


def test_feeds_without_files(spark, catalog, tmp_path):
    (tmp_path / "feed").mkdir()
    feed = _feed(spark, tmp_path / "feed")
    assert S.stream_file_registration(feed, catalog.images, catalog.dives, str(tmp_path / "a")).count() == 0
    assert S.stream_discovery(feed, catalog, str(tmp_path / "b")).count() == 0


def test_smaller_root_arriving_late_corrects_the_written_row(spark, catalog, tmp_path):
    first = {"data_path": 2, "path": "d/P1.ORF", "modification_time": NEW, "content": b"second root"}
    other = {**first, "path": "e/P2.ORF"}
    _arrive(spark, tmp_path / "feed", [first, other], [{**first, "data_path": 1, "content": b"new"}], [first])
    out = tmp_path / "out"
    got = S.stream_file_registration(_feed(spark, tmp_path / "feed"), catalog.images, catalog.dives, str(out))
    written = spark.read.parquet(str(out / "appended" / "images"))
    columns = ["path", "dive", "data_path", "image_md5"]
    assert sorted(written.select(columns).collect()) == sorted(got.select(columns).collect())
    assert {r["path"]: r["data_path"] for r in written.collect()} == {"d/P1.ORF": 1, "e/P2.ORF": 2}
    assert {r["path"]: r["data_path"] for r in spark.read.parquet(str(out / "appended" / "dives")).collect()} == {"d": 1, "e": 2}
