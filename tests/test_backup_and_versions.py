"""Backing up single copies, logging what a pass changed, and finding moved folders again."""

from __future__ import annotations

import hashlib
from collections import Counter

from helpers import table
from reefcat.operators.dives import dive_fingerprints
from reefcat.operators.versions import compare_versions, restore_version
from reefcat.plans import curation
from reefcat.sources.catalog import table_path
from reefcat.sources.storage import Files


def _md5(content: bytes) -> str:
    return hashlib.md5(content).hexdigest()


def _files(folder):
    return {str(p.relative_to(folder)): p.read_bytes() for p in folder.rglob("*") if p.is_file()}


def test_a_source_that_changed_is_not_copied(tmp_path):
    (tmp_path / "source").write_bytes(b"new content")
    try:
        Files().copy_verified(f"{tmp_path}/source", f"{tmp_path}/backup/file", f"{tmp_path}/partial", _md5(b"listed content"))
        raise AssertionError("copied")
    except OSError:
        assert not (tmp_path / "backup" / "file").exists()


OLD = [("same", 1, None), ("value", 1, "x"), ("null", None, "x"), ("case", 1, "a"), ("gone", 1, "x"), ("twin", 1, "x"), ("twin", 1, "x"), (None, 1, "x")]
NEW = [("same", 1, None), ("value", 2, "x"), ("null", 0, "x"), ("case", 1, "A "), ("here", 1, "x"), ("twin", 1, "x"), ("twin", 2, "x"), (None, 1, "x")]


def test_changes_are_named_and_can_be_undone(spark):
    old, new = (spark.createDataFrame(rows, "path string, n int, columns string") for rows in (OLD, NEW))
    log = compare_versions(old, new)
    assert {r["path"]: (r["change"], r["columns"]) for r in log.collect()} == {
        "value": ("changed", ["n"]), "null": ("changed", ["n"]), "case": ("changed", ["columns"]),
        "gone": ("removed", []), "here": ("added", []), "twin": ("changed", ["n"]),
    }
    assert Counter(map(tuple, restore_version(new, log).collect())) == Counter(OLD)
    back = {r["path"]: r["change"] for r in compare_versions(new, old).collect()}
    assert (back.pop("gone"), back.pop("here")) == ("added", "removed") and set(back.values()) == {"changed"}
    assert compare_versions(old, old).isEmpty() and compare_versions(old.limit(0), new.limit(0)).isEmpty()


def test_moved_folders_are_found_by_their_frames(spark, tmp_path):
    frames = [("new/b", "P1.ORF", 3), ("new/b", "P1.ORF", 2), ("new/a", "P1.ORF", 4), ("kept", "P2.ORF", 1), ("free", "P3.ORF", 1)]
    images = table(spark, "images", [
        {"path": f"{dive}/{name}", "dive": dive, "data_path": root, "image_md5": _md5(name.encode())} for dive, name, root in frames
    ]).dropDuplicates(["path"])
    prints = {r["dive"]: r["checksum"] for r in dive_fingerprints(images).collect()}
    assert prints["new/a"] == prints["new/b"]
    canonical = table(spark, "canonical_dives", [
        {"path": "old", "checksum": prints["new/a"], "data_path": 9, "site": "reef"},
        {"path": "kept", "checksum": prints["kept"], "data_path": 1, "slate_images": "old"},
        {"path": "never", "checksum": None, "data_path": 5}, {"path": "unknown", "checksum": "u", "data_path": 5},
        {"path": "one", "checksum": prints["free"]}, {"path": "two", "checksum": prints["free"]},
    ])
    got = curation.relocate_canonical_dives(images, canonical, str(tmp_path))
    assert sorted(tuple(r) for r in got.collect()) == [
        ("never", None, None, 0), ("old", "new/a", 4, 2), ("one", None, None, 0), ("two", None, None, 0), ("unknown", None, None, 0),
    ]
    after = {r["path"]: r for r in spark.read.parquet(table_path(str(tmp_path), "canonical_dives")).collect()}
    assert set(after) == {"new/a", "kept", "never", "unknown", "one", "two"}
    assert (after["new/a"]["data_path"], after["new/a"]["site"], after["kept"]["slate_images"]) == (4, "reef", "new/a")
    assert spark.read.parquet(table_path(str(tmp_path), "lost_dives")).count() == 4
