"""Cataloguing real folders: new files, known files, lost files."""

from __future__ import annotations

import hashlib

from helpers import table
from reefcat.plans import curation
from reefcat.sources.catalog import Catalog, table_path


def test_folders_are_catalogued_once_and_lost_frames_reported(spark, tmp_path):
    # A made-up archive of two roots: hidden, empty and repeated files, and a folder that lost all its files.
    for path, content in {
        "1/top.orf": b"top", "1/a b/deep/_P1.ORF": b"", "1/a b/known.ORF": b"changed", "1/a b/notes.txt": b"x",
        "2/top.orf": b"other root", "2/c/.P2.ORF": b"two",
    }.items():
        file = tmp_path / "roots" / path
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(content)
    (tmp_path / "roots" / "1" / "emptied").mkdir()
    base = str(tmp_path / "catalog")
    table(spark, "images", [
        {"path": "a b/known.ORF", "dive": "a b", "data_path": 1, "image_md5": "k"},
        {"path": "emptied/P.ORF", "dive": "emptied", "data_path": 1, "image_md5": "g"},
        {"path": "offline/P.ORF", "dive": "offline", "data_path": 1, "image_md5": "o"},
        {"path": "emptied/Q.ORF", "dive": "emptied", "data_path": None, "image_md5": "n"},
        {"path": "lost.ORF", "dive": ".", "data_path": 2, "image_md5": "r"},
    ]).write.parquet(table_path(base, "images"))
    table(spark, "dives", [{"path": "a b", "data_path": 1}]).write.parquet(table_path(base, "dives"))
    roots = spark.createDataFrame([(i, f"{tmp_path}/roots/{i}/") for i in (1, 2)], "idx int, local_root string")

    out = str(tmp_path / "out")
    got = curation.catalogue_folders(Catalog(spark, base), roots, out)
    gone = [("emptied/P.ORF", "gone", "emptied", 1, "g"), ("lost.ORF", "gone", ".", 2, "r")]
    assert sorted(tuple(r) for r in got.collect()) == sorted([
        ("top.orf", "new", ".", 1, hashlib.md5(b"top").hexdigest()),
        ("a b/deep/_P1.ORF", "new", "a b/deep", 1, hashlib.md5(b"").hexdigest()),
        ("c/.P2.ORF", "new", "c", 2, hashlib.md5(b"two").hexdigest()), *gone,
    ])
    after = Catalog(spark, out)
    assert after.images.count() == 8
    assert {r["path"]: r["data_path"] for r in after.dives.collect()} == {"a b": 1, ".": 1, "a b/deep": 1, "c": 2}
    hashed = spark.read.parquet(table_path(out, "hashed_files"))
    assert "a b/known.ORF" not in {r["path"] for r in hashed.collect()}  # known files are never opened
    again = curation.catalogue_folders(after, roots, str(tmp_path / "again"))
    assert sorted(tuple(r) for r in again.collect()) == gone
