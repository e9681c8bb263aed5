from __future__ import annotations

import itertools
import re
from random import Random

import numpy as np
import pytest

from reefcat.llm.personal import KINDS, N_CODES, learn_tagger, personal_data, plain_spans, reconciled, training_windows
from reefcat.llm.tagger import Tagger

# All names and numbers here are made up.
PLAIN = [
    "write to a.b+c@mail.example.org, x@y, @z.com or _q@w-e.rt.yu.", "1.2.3.4.5.6.7.8 and 999.1.1.1 and 0010.0.0.1",
    "4539 1488 0343 6467 4539148803436467 4539148803436468", "+1 (310) 555-4510 or +12 or +1234567890123456", "a@b.co_x@y.org",
    "é" * 40 + "a@b.co", "a" * 50_000 + "@", "1" * 50_000, "a@" * 5_000, "",
]
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _passes(kind: str, text: str) -> bool:
    digits = [int(c) for c in text if c in "0123456789"]
    if kind == "card":
        total = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits[::-1]))
        return 16 <= len(digits) <= 19 and total % 10 == 0
    if kind == "ip":
        return max(map(int, text.split("."))) <= 255
    return kind == "email" or 8 <= len(digits) <= 15


def test_plain_forms_equal_the_patterns():
    rng = Random(2)
    texts = [t for t in PLAIN if len(t) < 1000] + ["".join(rng.choices("a1+@.- 2(", k=60)) for _ in range(3000)]
    for text in texts:
        expected = [(k, m.start(), m.end()) for k in KINDS for m in re.finditer(PATTERNS[k], text) if _passes(k, m[0])]
        assert plain_spans(text) == expected, text
    assert [plain_spans(t) for t in PLAIN if len(t) >= 1000] == [[], [], []]


def test_derivatives_and_best_tags():
    tagger, rng = Tagger.untrained(6, 3, 4, dtype=np.float64), np.random.default_rng(0)
    codes, tags = rng.integers(0, 6, (5, 3)), rng.integers(0, 3, (5, 3))
    _, slopes = tagger.loss(codes, tags)
    for name, weight in tagger.weights.items():
        at = tuple(rng.integers(0, n) for n in weight.shape)
        value, losses = weight[at], []
        for step in (1e-5, -1e-5):
            weight[at] = value + step
            losses.append(tagger.loss(codes, tags)[0])
        weight[at] = value
        assert (losses[0] - losses[1]) / 2e-5 == pytest.approx(slopes[name][at], abs=1e-6)
    scores, moves = tagger.scores(codes), tagger.weights["moves"]
    for i, found in enumerate(tagger.best_tags(scores).T):
        def total(path: tuple, i: int = i) -> float:
            return sum(scores[t, i, k] for t, k in enumerate(path)) + sum(moves[a, b] for a, b in itertools.pairwise(path))
        assert tuple(found) == max(itertools.product(range(3), repeat=5), key=total)


def test_spans_of_windows_are_reconciled():
    cut = [("email", 0, 20, 3.0), ("email", 10, 30, 4.0), ("phone", 25, 40, 2.0), ("ip", 30, 38, 1.5), ("card", 50, 60, 1.0), ("card", 50, 60, 1.0)]
    assert reconciled(cut) == [("email", 0, 30), ("ip", 30, 38), ("card", 50, 60)]


def test_tagger_finds_disguised_data_and_leaves_other_numbers(spark, data_dir):
    docs = spark.read.parquet(str(data_dir / "sf0.001" / "documents.parquet"))
    tagger = learn_tagger(docs)
    codes, tags = training_windows(["the river was high and we went home early that day"], 500, seed=77)
    assert (tagger.best_tags(tagger.scores(codes)) == tags).mean() > 0.97

    texts = [
        "please ask anna (at) mail dot org about it", "the host 10[.]0[.]3[.]17 is down", "we met on 2024-01-05 at 12:30 and paid 1,200.50",
        None, "", "mail bob@mail.example.org" + " and then we went home" * 5000 + " or call (310) 555-4510 now",
    ]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").withColumnRenamed("doc_id", "spans")
    found = {r.id: [(s.kind, texts[r.id][s.start : s.end], s.plain) for s in r.spans] for r in personal_data(table, tagger, "spans").collect()}
    assert found == {
        0: [("email", "anna (at) mail dot org", False)], 1: [("ip", "10[.]0[.]3[.]17", False)], 2: [], 3: [], 4: [],
        5: [("email", "bob@mail.example.org", True), ("phone", "(310) 555-4510", False)],
    }
    assert N_CODES > codes.max()
    assert personal_data(docs.limit(0), tagger).count() == 0
