"""Intermediate tables in the shared work folder.

A written table cuts the lineage: when an executor is lost, later steps reread it instead of
computing everything again, and steps that use it twice see the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from reefcat.session import run_folder


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under a new folder of the work root and return the written table."""
    path = run_folder(df.sparkSession, f"llm-{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
