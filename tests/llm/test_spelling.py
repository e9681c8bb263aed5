from __future__ import annotations

import random
from collections import Counter

from reefcat.llm.spelling import group_variants, near_words, text_words


def _near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _expected(words: list[str], min_length: int, min_count: int, dominance: int) -> dict[str, tuple]:
    counts = {w: n for w, n in Counter(words).items() if len(w) >= min_length and n >= min_count}
    near = {w: [v for v in counts if _near(w, v)] for w in counts}
    form = {}
    for word, n in counts.items():
        best = min(near[word], key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= dominance * n else None
    out = {}
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        out[word] = (form[word], root, n, len(near[word]), counts.get(form[word]))
    return out


def _rows(found) -> dict[str, tuple]:
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found.collect()}


def test_variants_equal_comparing_all_words(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("abü", k=rng.randint(3, 6))) for _ in range(3000)] + ["abab"] * 900 + ["ababa"] * 12_000
    expected = _expected(words, 3, 2, 10)
    table = spark.createDataFrame([(w,) for w in [*words, None]], "word string")
    assert len(expected) > 300 and any(v[0] != v[1] and v[0] for v in expected.values())
    # Chunks with more than two words are refined in one run, hardly any in the other.
    for crowd in (2, 10_000):
        assert _rows(group_variants(table, 3, 2, 10, crowd)) == expected


def test_long_words_with_one_common_half(spark):
    words = ["x" * 3000 + a + b for a in "abcdefgh" for b in "abcdefgh"]
    table = spark.createDataFrame([(w, 2) for w in words], "word string, n long")
    found = {frozenset((r.word, r.near)) for r in near_words(table, crowd=4).collect()}
    assert found == {frozenset((v, w)) for v in words for w in words if _near(v, w)}


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Été ÉTÉ don't x2y", "clash"), (2, None, ""), (3, "", None)], "doc_id int, text string, word string")
    assert sorted(r.word for r in text_words(docs).collect()) == sorted(["Été", "ÉtÉ", "don", "t", "x", "y"])
    assert group_variants(text_words(docs.limit(0))).count() == 0
