"""Writing results: catalogue tables, reports and JSON documents.

Parquet tables cannot be updated in place, so a job writes the next version of each table it changes
to a new location and later steps read that version back. Reading back also cuts the lineage: a lost
executor never forces the whole job to be recomputed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reefcat.sources.catalog import table_path

# Paths and checksums take up most of a catalogue, and this makes them smaller than Spark's default does.
COMPRESSION = "zstd"


def write_table(df: DataFrame, location: str, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as ``<location>/<name>.parquet`` (replacing it) and return the written table."""
    path = table_path(location, name)
    writer = df.write.mode("overwrite").option("compression", COMPRESSION)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    reader = df.sparkSession.read
    # The written schema is known, so reading it back needs no footer read and works for an empty table;
    # partition columns move to the end on read.
    return reader.schema(df.schema).parquet(path).select(*df.columns)


def write_text_document(doc: DataFrame, location: str, name: str) -> str:
    """Write a one-row, one-column text DataFrame (a JSON document) as a text file; returns its folder."""
    path = f"{location.rstrip('/')}/{name}"
    doc.coalesce(1).write.mode("overwrite").text(path)
    return path


def replace_partitions(df: DataFrame, path: str, column: str) -> None:
    """Write ``df`` to the table at ``path``, over the partitions (values of ``column``) that its rows belong to.

    All other partitions keep their files. ``df`` may read the table itself, as old files go only when all new
    ones are written. Large partitions are written by several tasks and small ones together.
    """
    rows = df.hint("rebalance", column)
    writer = rows.write.mode("overwrite").option("compression", COMPRESSION).option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(column).parquet(path)


def is_written(spark: SparkSession, location: str, name: str) -> bool:
    """Whether :func:`write_table` has completed this table."""
    jvm = spark.sparkContext._jvm
    mark = jvm.org.apache.hadoop.fs.Path(f"{table_path(location, name)}/_SUCCESS")
    return mark.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(mark)
