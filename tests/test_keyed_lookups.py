"""Hand-worked cases of calibrations, debug archives, label imports and tables with older files."""

from __future__ import annotations

import hashlib

from helpers import table
from reefcat.plans import labelling
from reefcat.sources.catalog import Catalog, read_table, table_path

JOB = "0123456789abcdef0123456789abcdef"


def test_import_adds_no_label_for_tasks_without_a_checksum(spark, tmp_path):
    def task(number: int, url: str) -> dict:
        point = {"original_width": 200, "original_height": 100, "value": {"x": 50.0, "y": 10.0, "keypointlabels": ["Laser"]}}
        return {"id": number, "project_id": 42, "seq": number, "data": {"img": url}, "annotations": [{"result": [point]}]}

    base = str(tmp_path / "catalog")
    tasks = [task(1, "https://made.up/preprocess_jpeg/abc"), task(2, "https://made.up/local-files/?d=x/P1.JPG")]
    for name, rows in (("annotation_tasks", tasks), ("laser_labels", []), ("headtail_labels", [])):
        table(spark, name, rows).write.parquet(table_path(base, name))
    found = labelling.laser_label_import(Catalog(spark, base), str(tmp_path / "out"))
    assert [tuple(r) for r in found.collect()] == [("abc", 1, 100, 10, True)]


def test_files_older_than_a_column_take_its_default(spark, tmp_path):
    path = table_path(str(tmp_path), "images")
    for k, columns in enumerate(["path", "path", "path, cast(null as boolean) as ignore"]):
        spark.createDataFrame([(f"p {k}",)], "path string").selectExpr(*columns.split(", ")).coalesce(1).write.mode("append").parquet(path)
    assert {r["path"]: r["ignore"] for r in read_table(spark, str(tmp_path), "images").collect()} == {"p 0": False, "p 1": False, "p 2": None}
