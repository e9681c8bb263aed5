"""Comparing two versions of a catalogue table, and going back to the older one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compare_versions(old: DataFrame, new: DataFrame, key: str = "path") -> DataFrame:
    """A log of the rows that two versions of a table don't share, one row per ``key``.

    Columns: ``key``; ``change``, ``'added'`` or ``'removed'`` if only the new or only the old version has the key,
    else ``'changed'``; ``columns``, the sorted names of the columns that differ in a changed row; ``old_rows`` and
    ``new_rows``, the rows themselves. Null equals null only. Both versions have the same columns.

    Rows are first counted as a whole, so only those that differ are gathered by key. Keys may be null or repeat:
    rows are then compared as a bag, and only those without an equal partner in the other version are logged.
    """
    names = old.columns
    sides = old.withColumn("__side", F.lit(1)).unionByName(new.select(names).withColumn("__side", F.lit(-1)))
    # Rows of one key are equally placed for both groupings, so the tables are shuffled once.
    counted = sides.repartition(key).groupBy(*names).agg(
        F.sum("__side").alias("__surplus"), F.max("__side").alias("__max"), F.min("__side").alias("__min")
    )
    row = F.struct(*names)

    def surplus(of_old: bool) -> Column:
        times = F.col("__surplus") if of_old else -F.col("__surplus")
        return F.flatten(F.collect_list(F.when(times > 0, F.array_repeat(row, times.cast("int")))))

    log = counted.groupBy(F.col(key)).agg(
        F.max("__max").alias("__max"), F.min("__min").alias("__min"), surplus(True).alias("old_rows"), surplus(False).alias("new_rows")
    ).where((F.size("old_rows") > 0) | (F.size("new_rows") > 0))
    change = F.when(F.col("__max") < 0, "added").when(F.col("__min") > 0, "removed").otherwise("changed")
    differs = [
        F.when(~F.array_sort(F.col("old_rows")[name]).eqNullSafe(F.array_sort(F.col("new_rows")[name])), F.lit(name))
        for name in sorted(names, key=str.encode) if name != key
    ]
    columns = F.when(F.col("change") == "changed", F.array_compact(F.array(*differs))).otherwise(F.array().cast("array<string>"))
    return log.withColumn("change", change).select(key, "change", columns.alias("columns"), "old_rows", "new_rows")


def restore_version(new: DataFrame, log: DataFrame, key: str = "path") -> DataFrame:
    """The older version of a table, from the newer one and the log of :func:`compare_versions`.

    Rows of keys that aren't logged are taken as they are; only those of logged keys are counted.
    """
    names = new.columns
    logged = log.select(F.col(key).alias("__key"))
    touched = F.col(key).eqNullSafe(F.col("__key"))
    counted = new.join(logged, touched, "left_semi").withColumn("__times", F.lit(1))
    for rows, times in (("old_rows", 1), ("new_rows", -1)):
        counted = counted.unionByName(log.select(F.explode(rows).alias("row")).select("row.*", F.lit(times).alias("__times")))
    counted = counted.groupBy(*names).agg(F.sum("__times").cast("int").alias("__times")).where("__times > 0")
    again = counted.withColumn("__copy", F.explode(F.sequence(F.lit(1), "__times"))).select(names)
    return new.join(logged, touched, "left_anti").unionByName(again)
