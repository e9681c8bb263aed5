"""Incremental discovery: only changed folders are touched, and the result is that of a whole pass."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from helpers import table
from reefcat.plans import curation, upkeep
from reefcat.sources.catalog import Catalog
from reefcat.streaming import streams as S

T = datetime(2024, 6, 1)


def _files(store: upkeep.FolderCatalog, name: str) -> dict[str, set[str]]:
    """The data files in each partition folder of a stored table."""
    found: dict[str, set[str]] = {}
    for file in Path(store.location, f"{name}.parquet").glob("part=*/*.parquet"):
        found.setdefault(file.parent.name, set()).add(file.name)
    return found


@pytest.fixture()
def store(spark, tmp_path) -> upkeep.FolderCatalog:
    """Thirty made-up folders of two dated frames, a copy of the first one, and frames without a folder."""
    rows = [{"path": f"d{i:02}/P{k}.ORF", "dive": f"d{i:02}", "image_md5": f"{i}-{k}", "data_path": 1, "date": T, "camera_sn": "A"} for i in range(30) for k in (1, 2)]
    rows += [{**r, "path": "copy/" + r["path"], "dive": "copy/d00"} for r in rows[:2]]
    rows += [{"path": "lost/P9.ORF", "dive": None, "image_md5": "n"}]
    dives = [{"path": f"d{i:02}", "checksum": f"old {i}", "data_path": 1} for i in range(30)] + [{"path": "copy/d00", "checksum": "old copy"}]
    return upkeep.FolderCatalog(spark, str(tmp_path / "store"), 8).start(table(spark, "images", rows), table(spark, "dives", dives))


def test_one_new_file_touches_one_folder(spark, store, tmp_path):
    listing = table(spark, "raw_files", [
        {"data_path": 2, "path": "d07/P3.ORF", "modification_time": T, "content": b"new", "tag_serial": "B"},
        {"data_path": 2, "path": "d07/P3.JPG", "modification_time": T, "content": b"", "tag_datetime": "2024:06:03 10:00:00"},
        {"data_path": 2, "path": "d08/P1.ORF", "modification_time": T, "content": b"known"},
    ])
    none = table(spark, "canonical_dives", [])
    before = {name: _files(store, name) for name in ("images", "dives")}
    changed = upkeep.discover_changed_folders(store, none, listing, str(tmp_path / "pass"))
    assert [(r["dive"], r["n_new"], r["multiple_date"], r["proposed"]) for r in changed.collect()] == [("d07", 1, True, True)]
    for name, files in before.items():
        after = _files(store, name)
        assert [part for part in after if after[part] != files.get(part)] == [f"part={_part(spark, 'd07', 8)}"]
    assert store.read("images").count() == 64
    stored = {r["path"]: r["checksum"] for r in store.read("dives").collect()}
    assert stored["d08"] == "old 8" and stored["d07"] == changed.first()["checksum"] != "old 7"

    again = upkeep.discover_changed_folders(store, none, listing, str(tmp_path / "again"))
    assert again.count() == 0


def _part(spark, folder: str, parts: int) -> int:
    from reefcat.operators.ingest import folder_part
    return spark.createDataFrame([(folder,)], "f string").select(folder_part("f", parts)).first()[0]


def test_interrupted_pass_is_completed(spark, store, tmp_path, monkeypatch):
    listing = table(spark, "raw_files", [{"data_path": 1, "path": "d03/P3.ORF", "modification_time": T, "content": b"new"}])
    none, out = table(spark, "canonical_dives", []), str(tmp_path / "pass")

    def fail(*_):
        raise RuntimeError("lost")

    # Frames are written, folders are not.
    monkeypatch.setattr(upkeep, "_refreshed", fail)
    with pytest.raises(RuntimeError, match="lost"):
        upkeep.discover_changed_folders(store, none, listing, out)
    monkeypatch.undo()
    assert store.read("images").count() == 64
    changed = upkeep.discover_changed_folders(store, none, listing, out).collect()
    assert [(r["dive"], r["n_new"]) for r in changed] == [("d03", 1)]
    assert store.read("images").count() == 64


def test_stream_equals_one_whole_pass(spark, data_dir, tmp_path):
    location = str(data_dir / "sf0.001")
    c = Catalog(spark, location)
    files = pq.read_table(f"{location}/raw_files.parquet")
    (tmp_path / "feed").mkdir()
    half = files.num_rows // 2
    pq.write_table(files.slice(0, half), tmp_path / "feed" / "a.parquet")
    out = str(tmp_path / "out")

    def run():
        return S.stream_discovery(S.stream_source(spark, str(tmp_path / "feed"), "raw_files", max_files_per_trigger=1), c, out, parts=4)

    run()
    pq.write_table(files.slice(half), tmp_path / "feed" / "b.parquet")
    streamed = run()
    whole = curation.discovery_pass(c, c.raw_files, str(tmp_path / "whole"))
    columns = ["path", "checksum", "date", "invalid_image", "multiple_date", "data_path"]
    assert sorted(map(str, streamed.select(columns).collect())) == sorted(map(str, whole.dives.select(columns).collect()))
    assert {r["path"] for r in streamed.where("proposed").collect()} == {r["path"] for r in whole.proposals.collect()}
