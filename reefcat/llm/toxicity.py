"""A toxicity score for texts: gradient-boosted trees over a few dense features, calibrated.

The features say how much abuse a text holds and how it is put: the density of abusive words, how close
they stand to a second person, capitals, punctuation and disguised spelling. Abusive words come from a
short list and, for all languages of the corpus, from the labelled texts themselves.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reefcat.llm.staging import staged
from reefcat.llm.words import give_back_memory
from reefcat.operators.common import ship_to_executors

ship_to_executors(__name__)

# Common English insults.
INSULTS = ["clown", "disgusting", "fool", "idiot", "loser", "moron", "pathetic", "scum", "stupid", "trash", "worthless"]

# "You" and "your" in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours you're u ur du dich dir dein deine deinen ihr euch tu te toi ton ta tes vous votre vos tú ti tus usted ustedes vosotros".split()
)

FEATURES = ["abuse_count", "abuse_share", "abuse_kinds", "near_second_person", "capitals", "punctuation", "disguised", "shouted"]

STEM_LENGTHS = (4, 5, 6)

_WORD = re.compile(r"[^\W_]+")
_DISGUISED = re.compile(r"[^\W\d_](?:[*@$!#%+.-]+[^\W\d_]|\d+[^\W\d_])")


def terms(text_col: str) -> F.Column:
    """The distinct lower-case words of a text and their first few letters, marked by ``*``."""
    words = F.array_distinct(F.regexp_extract_all(F.lower(F.col(text_col)), F.lit(r"[\p{L}\p{N}]+"), F.lit(0)))
    stems = [F.transform(F.filter(words, lambda w, n=n: F.length(w) >= n), lambda w, n=n: F.concat(F.substring(w, 1, n), F.lit("*"))) for n in STEM_LENGTHS]
    return F.array_distinct(F.concat(words, *stems))


def learn_lexicon(labelled: DataFrame, size: int = 2000, support: int = 4) -> list[str]:
    """Words and beginnings of words that mark toxic texts.

    ``labelled`` has ``text`` and ``label`` (1 for toxic). A term needs ``support`` distinct toxic texts and has
    to be at least thirty times as frequent in them as in others.
    """
    totals = labelled.agg(F.sum("label").alias("toxic"), F.count("*").alias("n")).first()
    toxic, clean = totals["toxic"] or 0, totals["n"] - (totals["toxic"] or 0)
    counts = labelled.select("label", F.explode(terms("text")).alias("term")).groupBy("term").agg(
        F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")
    )
    odds = (F.col("toxic") / F.lit(max(toxic, 1))) / ((F.col("clean") + 0.5) / F.lit(max(clean, 1)))
    found = counts.where((F.col("toxic") >= support) & (odds >= 30)).orderBy(F.desc("toxic"), "term").limit(size)
    return [r.term for r in found.select("term").collect()]


class _Lexicon(dict):
    """Whether a word is abusive, remembered for words seen before."""

    def __init__(self, terms: list[str]) -> None:
        self.terms = frozenset(terms) | frozenset(INSULTS)

    def __missing__(self, word: str) -> bool:
        if len(self) > 500_000:
            self.clear()
        self[word] = known = word in self.terms or any(len(word) >= n and f"{word[:n]}*" in self.terms for n in STEM_LENGTHS)
        return known


def with_features(texts: DataFrame, lexicon: list[str]) -> DataFrame:
    """``texts`` with one column per feature, computed from the whole ``text``."""
    shared = texts.sparkSession.sparkContext.broadcast(lexicon)
    schema = texts.select("*", *[F.lit(0.0).alias(f) for f in FEATURES]).drop("text").schema
    return texts.mapInArrow(partial(_features, lexicon=shared), schema)


def _features(batches: Iterator[pa.RecordBatch], lexicon: Broadcast) -> Iterator[pa.RecordBatch]:
    known = _Lexicon(lexicon.value)
    for batch in batches:
        rows = np.zeros((len(batch), len(FEATURES)))
        for i, text in enumerate(batch.column("text")):
            text = text.as_py() or ""
            words = _WORD.findall(text.lower())
            abusive = [k for k, w in enumerate(words) if known[w]]
            aimed = sum(not SECOND_PERSON.isdisjoint(words[max(0, k - 5) : k + 6]) for k in abusive)
            letters, n = max(1, len(text)), max(1, len(words))
            raw = text.encode()
            capitals, marks = (len(raw) - len(raw.translate(None, of)) for of in (_CAPITALS, _MARKS))
            rows[i] = (
                len(abusive), len(abusive) / n, len({words[k] for k in abusive}), aimed / n, capitals / letters,
                marks / letters, len(_DISGUISED.findall(text)) / n, (text.count("!") + text.count("?")) / letters,
            )
        kept = [c for c in batch.schema.names if c != "text"]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *(pa.array(c) for c in rows.T)], [*kept, *FEATURES])
    give_back_memory()


_CAPITALS = bytes(range(65, 91))
_MARKS = b"!?.,;:*#$%&@'\"-()"


def toxicity_scores(
    docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = 10_000, trees: int = 20,
    calibrated: int = 200,
) -> DataFrame:
    """``id`` and ``score`` (0 to 1, higher for texts likelier to be toxic), one row per row of ``docs``.

    ``labelled`` has ``text`` and ``label`` (1 for toxic, else 0); rows where either is null teach nothing. At
    most ``sample`` of its rows, drawn by a hash of the text, are learned from: three quarters by the word
    list and the trees, one quarter by the isotonic calibration. If that quarter has fewer than ``calibrated`` rows,
    each quarter is scored by what the others teach, and all calibrate. So no row calibrates what it taught. Labels of one kind only give all texts their
    mean as score, and no labels the score 0. A null text scores like an empty one.
    """
    labelled = labelled.where("text is not null and label is not null").select("text", F.col("label").cast("double").alias("label"))
    known = staged(labelled.orderBy(F.xxhash64("text"), "label").limit(sample).repartition(16, F.xxhash64("text")).withColumn("part", F.pmod(F.xxhash64("text", F.lit(1)), F.lit(4))), "labelled")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kinds = known.agg(F.avg("label").alias("mean"), F.count_distinct(F.when(F.col("part") > 0, F.col("label"))).alias("kinds")).first()
    if kinds["kinds"] < 2:
        return texts.select("id", F.lit(float(kinds["mean"] or 0)).alias("score"))
    lexicon, model, calibration = _learn(known, 0, trees)
    if known.where("part = 0").count() < calibrated:
        for part in range(1, 4):
            calibration = calibration.unionByName(_learn(known, part, trees)[2])
    curve = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="score").fit(calibration)
    return curve.transform(_raw(model, _vector().transform(with_features(texts, lexicon)))).select("id", "score")


def _learn(known: DataFrame, held: int, trees: int) -> tuple[list[str], GBTClassificationModel | None, DataFrame]:
    """The word list and trees learned without the part ``held``, and that part's ``raw`` scores and labels.

    If the other parts have labels of one kind only, there are no trees and their mean is the raw score.
    """
    others = F.col("part") != held
    mean = known.where(others).agg(F.avg("label")).first()[0]
    if mean in (None, 0.0, 1.0):
        return [], None, known.where(~others).select(F.lit(mean or 0.0).alias("raw"), "label")
    lexicon = learn_lexicon(known.where(others))
    examples = staged(_vector().transform(with_features(known, lexicon)).select("label", "part", "features").coalesce(2), "features").cache()
    model = GBTClassifier(maxIter=trees, maxDepth=3, stepSize=0.3, seed=7).fit(examples.where(others))
    examples.unpersist()
    return lexicon, model, _raw(model, examples.where(~others)).select("raw", "label")


def _vector() -> VectorAssembler:
    return VectorAssembler(inputCols=FEATURES, outputCol="features")


def _raw(model: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    return model.transform(rows).withColumn("raw", F.round(F.get(vector_to_array("probability"), F.lit(1)), 6))
