"""Grouping spelling variants: rare words one letter away from a much more frequent one.

Two words that differ by one letter share one of any two halves. So each word gives its two halves, as
disjoint chunks, and looks for the chunks of others among its own positional grams, shifted by one place where
the other word is a letter longer. Words that meet are compared exactly.

Some chunks, like common endings, belong to very many words. Their words are not compared with each other:
the half that may differ is cut in two again, until few words share all but one small piece.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reefcat.llm.staging import staged

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def text_words(docs: DataFrame, min_length: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``word`` for each run of Latin letters of ``min_length`` or more in the whole texts, A-Z in lower case.

    Null and empty texts have no words; a word that occurs several times has several rows.
    """
    lower = F.translate(F.col(text_col).cast("string"), CAPITALS, CAPITALS.lower())
    runs = F.regexp_extract_all(lower, F.lit(f"[a-zÀ-ÿ]{{{min_length},}}"), F.lit(0))
    return docs.select(F.col(id_col).alias("id"), F.explode(runs).alias("word"))


def group_variants(words: DataFrame, min_length: int = 7, min_count: int = 2, dominance: int = 10, crowd: int = 64) -> DataFrame:
    """The usual form of each word, from all occurrences of words (column ``word``).

    Words of ``min_length`` letters and ``min_count`` occurrences or more have a row each: ``word``, ``n``
    (occurrences), ``n_near`` (words that differ by exactly one inserted, deleted or replaced letter), ``form``
    (the most frequent of those, the first in code-point order among equals, if it is ``dominance`` times as frequent
    as the word), ``form_n`` and ``root`` (the last word reached by following forms; the word itself without one).
    Null words count for nothing, and no words give no rows. ``crowd`` is the number of words that may share a
    chunk before it is refined; it doesn't change the result.
    """
    counts = words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
    counts = staged(counts.where(F.col("n") >= min_count), "words")
    pairs = near_words(counts, crowd)
    both = pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    usual = -F.col("best.col1") >= dominance * F.col("n")
    forms = counts.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.col1")).alias("form_n"),
    )
    forms = staged(forms, "forms")
    roots = _last_forms(forms.where("form is not null").select("word", F.col("form").alias("root")))
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def near_words(counts: DataFrame, crowd: int = 64) -> DataFrame:
    """Each pair of distinct words one letter apart, once: ``word, n, near, near_n``.

    ``counts`` has distinct words with their number ``n``.
    """
    size = F.length("word")
    # A word offers chunks to words of its own length and to those a letter shorter, which look for them.
    sides = F.array(
        F.struct(F.lit(True).alias("offers"), F.lit(0).alias("shift"), size.alias("size")),
        F.struct(F.lit(False).alias("offers"), F.lit(0).alias("shift"), size.alias("size")),
        F.struct(F.lit(False).alias("offers"), F.lit(1).alias("shift"), (size + 1).alias("size")),
    )
    whole = counts.select("word", "n", F.inline(sides)).withColumn("start", F.lit(0)).withColumn("end", F.col("size"))
    rows, found = _halved(whole), []
    while True:
        rows = staged(rows, "chunks")
        crowded = rows.groupBy("key").agg(F.count("*").alias("members"), F.max(F.col("end") - F.col("start")).alias("open"))
        crowded = staged(crowded.where((F.col("members") > crowd) & (F.col("open") > 1)).select("key"), "crowded")
        found.append(_met(rows.join(crowded, "key", "left_anti")))
        if crowded.isEmpty():
            return staged(reduce(DataFrame.unionByName, found).distinct(), "near-words")
        rows = _halved(rows.join(crowded, "key", "left_semi"))


def _halved(rows: DataFrame) -> DataFrame:
    """Two rows for each: one word's piece from ``start`` to ``end`` may differ in its first or its second half.

    ``key`` stands for all the rest, which has to be equal. In a shorter word what follows the piece lies one
    place (``shift``) further left.
    """
    middle = F.floor((F.col("start") + F.col("end")) / 2).cast("int")
    halves = F.array(F.struct(F.col("start").alias("a"), middle.alias("b")), F.struct(middle.alias("a"), F.col("end").alias("b")))
    halved = rows.select("word", "n", "offers", "shift", "size", F.inline(halves))
    rest = F.concat(F.substr("word", F.lit(1), F.col("a")), F.substr("word", F.col("b") - F.col("shift") + 1))
    return halved.select("word", "n", "offers", "shift", "size", F.col("a").alias("start"), F.col("b").alias("end"), F.xxhash64("size", "a", "b", rest).alias("key"))


def _met(rows: DataFrame) -> DataFrame:
    """Words that share a chunk and are one letter apart."""
    offered = rows.where("offers").select("key", "word", "n")
    sought = rows.where("not offers").select("key", "shift", F.col("word").alias("near"), F.col("n").alias("near_n"))
    # Words of equal length meet both ways.
    once: Column = (F.col("shift") == 1) | (F.col("word") < F.col("near"))
    return offered.join(sought, "key").where(once & (F.levenshtein("word", "near", 1) == 1)).select("word", "n", "near", "near_n")


def _last_forms(forms: DataFrame) -> DataFrame:
    """``root`` followed to its end; each round doubles the steps taken."""
    while True:
        onward = forms.select(F.col("word").alias("root"), F.col("root").alias("further"))
        joined = staged(forms.join(onward, "root", "left"), "roots")
        forms = joined.select("word", F.coalesce("further", "root").alias("root"))
        if joined.where("further is not null").isEmpty():
            return forms
