"""Small typed tables built inside a test."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reefcat.sources.catalog import SCHEMAS, conform


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """A catalogue table of kind ``name`` from dicts; absent columns take defaults or null."""
    schema = SCHEMAS[name]
    full = [{f.name: r.get(f.name) for f in schema.fields} for r in rows]
    df = spark.createDataFrame(full, schema)
    present = {k for r in rows for k in r}
    return conform(df.select(*[c for c in df.columns if c in present]), name)
