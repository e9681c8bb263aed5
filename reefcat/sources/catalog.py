"""Typed catalogue tables.

The catalogue is a folder of Parquet tables, one per name (``<location>/<name>.parquet``, a file or a
folder of part files). Every table has a declared schema. Older data may lack columns that were added
later; a read fills those with their declared defaults and leaves stored nulls alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reefcat.operators.common import ship_to_executors
from reefcat.sources.storage import Files

ship_to_executors(__name__)

S, I, L, B = T.StringType(), T.IntegerType(), T.LongType(), T.BooleanType()
TS, NTZ, D = T.TimestampType(), T.TimestampNTZType(), T.DateType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


_DIVE_COLUMNS = (
    ("path", S), ("date", D), ("invalid_image", B), ("multiple_date", B),
    ("checksum", S), ("data_path", I), ("camera", I),
)

KEYPOINT_RESULT = T.StructType([
    T.StructField("original_width", I),
    T.StructField("original_height", I),
    T.StructField("value", T.StructType([
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("keypointlabels", T.ArrayType(S)),
    ])),
])

ANNOTATIONS = T.ArrayType(T.StructType([T.StructField("result", T.ArrayType(KEYPOINT_RESULT))]))

SCHEMAS: dict[str, T.StructType] = {
    "images": _schema(
        ("path", S), ("dive", S), ("camera_sn", S), ("image_md5", S), ("laser_task_id", L),
        ("data_path", I), ("ignore", B), ("date", NTZ), ("headtail_task_id", L),
        ("preprocess_job_id", S), ("preprocess_laser_job_id", S), ("field_cal_ignore", B),
        ("preprocess_jpeg_path", S), ("preprocess_laser_jpeg_path", S),
    ),
    "dives": _schema(*_DIVE_COLUMNS),
    "canonical_dives": _schema(
        *_DIVE_COLUMNS, ("site", S), ("slate_id", I), ("priority", S), ("spin_slate", B),
        ("slate_images", S),
    ),
    "data_paths": _schema(("idx", I), ("path", S), ("unc_path", S)),
    "cameras": _schema(("idx", I), ("serial_number", S), ("name", S), ("lens_cal_path", S)),
    "dive_slates": _schema(("idx", I), ("name", S), ("scan_path", S)),
    "priorities": _schema(("idx", I), ("name", S)),
    "laser_labels": _schema(("cksum", S), ("task_id", L), ("x", I), ("y", I), ("complete", B)),
    "headtail_labels": _schema(
        ("cksum", S), ("task_id", L), ("head_x", I), ("head_y", I), ("tail_x", I), ("tail_y", I),
        ("complete", B),
    ),
    "jobs": _schema(
        ("job_id", S), ("worker", S), ("created_on", TS), ("last_updated", TS), ("job_type", S),
        ("job_status", I), ("job_progress", I), ("expiration", TS), ("origin", S),
    ),
    "lens_cal": _schema(
        ("idx", L), ("camera_idx", I), ("parameters", S), ("calibration_data", S), ("date", D),
    ),
    "depth_cal": _schema(
        ("idx", L), ("lens_cal", L), ("parameters", S), ("calibration_data", S), ("date", D),
    ),
    "status_events": _schema(("job_id", S), ("status", S), ("progress", I), ("ts", TS), ("seq", L)),
    "annotation_tasks": T.StructType([
        T.StructField("id", L), T.StructField("project_id", I), T.StructField("seq", L),
        T.StructField("data", T.StructType([T.StructField("img", S)])),
        T.StructField("annotations", ANNOTATIONS),
    ]),
    "raw_files": _schema(
        ("data_path", I), ("path", S), ("modification_time", TS), ("length", L),
        ("content", T.BinaryType()), ("tag_datetime", S), ("tag_serial", S),
    ),
}

# Declared defaults of columns that later schema versions added with a default value.
DEFAULTS: dict[str, dict[str, object]] = {
    "images": {"ignore": False, "field_cal_ignore": False},
    "canonical_dives": {"priority": "LOW"},
    "laser_labels": {"complete": False},
    "headtail_labels": {"complete": False},
    "jobs": {"job_status": 0, "job_progress": 0},
}

# The priority names in rank order, as seeded in the catalogue.
PRIORITY_NAMES = ["HIGH", "MEDIUM", "LOW"]

KEYS: dict[str, list[str]] = {
    "images": ["path"], "dives": ["path"], "canonical_dives": ["path"], "data_paths": ["idx"],
    "cameras": ["idx"], "dive_slates": ["idx"], "laser_labels": ["cksum"],
    "headtail_labels": ["cksum"], "jobs": ["job_id"], "lens_cal": ["idx"], "depth_cal": ["idx"],
}


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, name: str) -> DataFrame:
    """Cast ``df`` to the declared schema of ``name``, filling defaults for absent columns."""
    present = set(df.columns)
    defaults = DEFAULTS.get(name, {})
    cols: list[Column] = []
    for field in SCHEMAS[name].fields:
        if field.name in present:
            col = F.col(field.name)
            if df.schema[field.name].dataType != field.dataType:
                col = col.cast(field.dataType)
        else:
            col = F.lit(defaults.get(field.name)).cast(field.dataType)
        cols.append(col.alias(field.name))
    return df.select(*cols)


# A stored schema and the files that have it; no files stand for the whole table.
Stored = list[tuple[T.StructType, list[str]]]
_STORED_SCHEMAS: dict[tuple[str, int], Stored] = {}


def _footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The columns that each file's footer names, as text."""
    files = Files()
    for batch in batches:
        columns = []
        for uri in batch.column("file").to_pylist():
            fs, path = files.resolve(unquote(uri))
            columns.append(str(pq.read_schema(path, filesystem=fs).remove_metadata()))
        yield batch.append_column("columns", pa.array(columns, pa.string()))


def _infer_schemas(spark: SparkSession, path: str) -> Stored:
    """Footers are read in tasks; Spark's schema is asked for once for each set of columns that occurs."""
    whole = spark.read.parquet(path)
    files = whole.inputFiles()
    if len(files) < 2:
        return [(whole.schema, [])]
    listed = spark.createDataFrame([(f,) for f in files], "file string").repartition(min(len(files), spark.sparkContext.defaultParallelism * 4))
    groups: dict[str, list[str]] = {}
    for file, columns in listed.mapInArrow(_footers, "file string, columns string").collect():
        groups.setdefault(columns, []).append(file)
    if len(groups) == 1:
        return [(whole.schema, [])]
    return [(spark.read.option("basePath", path).parquet(found[0]).schema, found) for found in groups.values()]


def stored_schemas(spark: SparkSession, path: str) -> Stored:
    """The schemas stored in the Parquet table at ``path``: one, unless some files are older than a column.

    Inferring them reads file footers, so they are remembered per path and modification time; a table
    whose modification time is unknown is inferred every time.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    mtime = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hpath) \
        .getModificationTime()
    key = (path, mtime)
    if mtime <= 0 or key not in _STORED_SCHEMAS:
        found = _infer_schemas(spark, path)
        if mtime <= 0:
            return found
        _STORED_SCHEMAS[key] = found
    return _STORED_SCHEMAS[key]


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Typed scan of one catalogue table.

    A column takes its default only in rows of files that lack it; stored values and nulls stay.
    """
    path = table_path(location, name)
    reader = spark.read.option("basePath", path)
    parts = [
        conform((reader if files else spark.read).schema(schema).parquet(*(files or [path])), name)
        for schema, files in stored_schemas(spark, path)
    ]
    return reduce(DataFrame.unionByName, parts)


def priority_ranks(spark: SparkSession) -> DataFrame:
    """The ``priorities`` dimension: ``idx`` (rank, 0 is most urgent) and ``name``."""
    return spark.createDataFrame(list(enumerate(PRIORITY_NAMES)), SCHEMAS["priorities"])


class Catalog:
    """Lazily read catalogue tables from one location; each table is read at most once per object."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self._tables: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.location, name)
        return self._tables[name]

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)
