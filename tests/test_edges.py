"""Hand-worked edge cases of reading, matching and importing."""

from __future__ import annotations

from pyspark.sql import functions as F

from helpers import table
from reefcat.operators import jobs as J
from reefcat.operators.lookups import remap_paths
from reefcat.operators.reports import backup_gaps, verify_archive
from reefcat.sources.catalog import read_table
from reefcat.sources.sinks import write_table


def test_defaults_fill_only_rows_of_files_that_lack_the_column(spark, scratch):
    path = f"{scratch}/images.parquet"
    spark.sql("SELECT 'old' AS path").write.parquet(path)
    spark.sql("SELECT 'new' AS path, true AS ignore UNION ALL SELECT 'unknown', CAST(null AS boolean)").write.mode("append").parquet(path)
    got = {r.path: r.ignore for r in read_table(spark, str(scratch), "images").collect()}
    assert got == {"old": False, "new": True, "unknown": None}


def test_mounts_match_whole_components_at_any_table_size(spark):
    mounts = spark.createDataFrame([(0, "//h/a", "/m"), (1, "//h/b/", "/n/")], "idx int, unc_path string, path string")
    paths = spark.createDataFrame([(1, "//h/a/f"), (2, "//h/ab/f"), (3, "//h/b/f")], "path int, unc string")
    for limit in (64, 0):
        got = {r.path: (r.local_path, r.n_matches) for r in remap_paths(paths, mounts, inline_limit=limit).collect()}
        assert got == {1: ("/m/f", 1), 2: (None, 0), 3: ("/n/f", 1)}


def test_a_job_id_followed_by_a_newline_is_malformed(spark):
    jobs = table(spark, "jobs", [{"job_id": "a" * 32}])
    events = table(spark, "status_events", [{"seq": 1, "job_id": "a" * 32 + "\n", "status": "pending"}])
    assert J.validate_status_events(events, jobs).first().reject_reason == "malformed_job_id"


def test_an_empty_partitioned_table_reads_back(spark, scratch):
    empty = spark.createDataFrame([], "kind string, n long")
    back = write_table(empty, str(scratch), "report", partition_by=["kind"])
    assert back.columns == ["kind", "n"] and back.count() == 0


def test_copies_on_one_root_are_no_backup(spark):
    rows = [("d/1", "d", "m1", 1), ("e/1", "e", "m1", 1), ("d/2", "d", "m2", 1), ("e/2", "e", "m2", 2), ("d/3", "d", "m3", None)]
    images = spark.createDataFrame(rows, "path string, dive string, image_md5 string, data_path int")
    assert {r.dive: (r.n_checksums, r.n_single_root) for r in backup_gaps(images).collect()} == {"d": (3, 2), "e": (2, 1)}


def test_changed_files_name_an_intact_copy(spark):
    images = spark.createDataFrame([("a", 1, "m1"), ("b", None, "m2"), ("c", 1, None), ("gone", 1, "m1")], "path string, data_path int, image_md5 string")
    files = spark.createDataFrame([(1, "a", "bad"), (2, "x", "m1"), (2, "b", "m2"), (1, "c", "m9")], "data_path int, path string, image_md5 string")
    got = {r.path: (r.data_path, r.status, r.restore_root, r.restore_path) for r in verify_archive(images, files).select("*", F.lit(1)).collect()}
    assert got == {"a": (1, "changed", 2, "x"), "b": (2, "intact", None, None), "c": (1, "unrecorded", None, None)}
