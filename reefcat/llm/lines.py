"""Removal of boilerplate: lines that very many sites share, such as menus and notices.

Everything here is built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reefcat.llm.staging import staged


def remove_boilerplate(
    docs: DataFrame, sites: int = 10, id_col: str = "doc_id", text_col: str = "text", site_col: str = "source",
    lg_k: int = 10,
) -> DataFrame:
    """``docs`` without the lines that occur on at least ``sites`` distinct sites.

    The number of sites per line comes from HyperLogLog sketches, which Spark merges by aggregation, so a
    line found everywhere costs no more than others. Lines whose estimate is within four standard errors of
    ``sites`` are counted exactly. Lines are compared without the white space around them; blank lines stay.

    All copies of a text count as one page on one of their sites, so a text isn't boilerplate for being copied;
    near-duplicate detection decides about copies. Shared lines go from every page, even if they are all it has.

    All rows and columns stay, in whatever number a row is repeated; only texts change. Null texts stay
    null, a null site counts as no site, and lines keep their order.
    """
    text, key = F.col(text_col).cast("string"), [F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version")]
    site = F.when(F.col(site_col).isNotNull(), F.xxhash64(F.col(site_col).cast("string")))
    rows = docs.where(text.isNotNull()).select(*key, site.alias("site"), F.posexplode(F.split(text, "\n")).alias("at", "line"))
    line = F.trim(F.regexp_replace("line", "[\t\r]", " "))
    lines = staged(rows.where(line != "").select("id", "version", "site", "at", F.xxhash64(line).alias("line")), "lines")
    spread = _pages(lines).groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(lg_k))).alias("sites"))
    margin = max(1.0, 4 * 1.04 / 2 ** (lg_k / 2) * sites)
    spread = staged(spread.where(F.col("sites") >= sites - margin), "spread")
    unsure = spread.where(F.col("sites") <= sites + margin).select("line")
    exact = _pages(lines.join(unsure, "line", "left_semi")).groupBy("line").agg(F.count_distinct("site").alias("sites"))
    common = spread.where(F.col("sites") > sites + margin).select("line").unionByName(exact.where(F.col("sites") >= sites).select("line"))

    found = lines.join(common, "line", "left_semi").groupBy("id", "version").agg(F.array_sort(F.collect_set("at")).alias("gone"))
    found = found.select(F.struct("id", "version").alias("key"), "gone")
    joined = docs.select(F.struct("*").alias("row"), F.struct(*key).alias("key")).join(found, "key", "left")
    text = F.col("row").getField(text_col)
    changed = F.when(F.col("gone").isNull(), text).otherwise(_without(text, F.col("gone")))
    return joined.select(F.col("row").withField(text_col, changed).alias("row")).select("row.*")


def _pages(lines: DataFrame) -> DataFrame:
    """Each line once for all copies of a text, with one of their sites."""
    # The text's hash decides which site it is, so that texts copied between the same sites don't all take one.
    chosen = F.min(F.col("site").bitwiseXOR(F.col("version"))).bitwiseXOR(F.col("version"))
    return lines.groupBy("line", "version").agg(chosen.alias("site"))


def _without(text: Column, gone: Column) -> Column:
    """``text`` without the lines at the sorted positions ``gone``: the stretches between them, joined."""
    end = F.array(F.lit(1 << 30))

    def stretches(lines: Column) -> Column:
        return F.flatten(
            F.zip_with(F.concat(F.array(F.lit(-1)), gone), F.concat(gone, end), lambda a, b: F.slice(lines, a + 2, b - a - 1))
        )

    # The array of one element binds the split text to a name, so it is split once.
    return F.array_join(F.get(F.transform(F.array(F.split(text, "\n")), stretches), F.lit(0)), "\n")
