"""Paths and URIs resolve to the same local files in any order."""

from __future__ import annotations

import pyarrow.parquet as pq
from reefcat.sources.sinks import replace_partitions, write_table
from reefcat.sources.storage import Files


def test_uri_forms_resolve_to_one_local_path(tmp_path):
    files = Files()
    target = tmp_path / "d" / "x.bin"
    files.write_atomic(f"file:{target}", b"abc")
    assert target.read_bytes() == b"abc"
    for form in (f"file:{target}", f"file://{target}", str(target)):
        assert files.resolve(form)[1] == str(target)
        assert files.size(form) == 3
        assert files.read(form, 10) == b"abc"
    assert files.size(f"file://{tmp_path}/missing") is None
    assert [p for p, *_ in files.entries(f"file://{tmp_path}", "d")] == ["d/x.bin"]


def test_uris_with_spaces(tmp_path):
    files = Files()
    for uri in (f"file:{tmp_path}/a b/c%20d.txt", f"{tmp_path}/a b/e f.txt"):
        files.write_atomic(uri, b"x")
        assert files.size(uri) == 1
    assert sorted(p.name for p in (tmp_path / "a b").iterdir()) == ["c%20d.txt", "e f.txt"]


def test_tables_are_stored_with_the_denser_compression(spark, tmp_path):
    rows = spark.range(100).selectExpr("id", "cast(id % 2 as int) part")
    assert write_table(rows, str(tmp_path), "whole").count() == 100
    replace_partitions(rows, f"{tmp_path}/parts.parquet", "part")
    written = list(tmp_path.glob("*/**/*.parquet"))
    assert {pq.ParquetFile(f).metadata.row_group(0).column(0).compression for f in written if f.is_file()} == {"ZSTD"}
