"""Operators on texts against plain versions of what they compute, over small and odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest

from reefcat.llm import jobs
from reefcat.llm.bpe import decode, encode
from reefcat.llm.chat import ChatTemplate, format_conversations, read_back
from reefcat.llm.decontamination import contamination
from reefcat.llm.lines import remove_boilerplate
from reefcat.llm.minhash import CELL_BITS, _may_be_in, may_be_similar, near_duplicates, outline, part_marks
from reefcat.llm.repeats import remove_repeats
from reefcat.llm.sharding import assign_shards
from reefcat.llm.toxicity import toxicity_scores

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
SCHEMA = "doc_id long, text string, source string"


def table(spark, texts, schema=SCHEMA):
    return spark.createDataFrame([(i, t, f"s{i % 12}") for i, t in enumerate(texts)], schema)


def words(seed, n, vocabulary=400):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def shingles(text, n):
    found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(found[i : i + n]) for i in range(max(1, len(found) - n + 1))} if found else set()


def groups(sets, linked):
    parent = list(range(len(sets)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(sets)):
        for j in range(i):
            if linked(sets[i], sets[j]):
                a, b = root(i), root(j)
                parent[max(a, b)] = min(a, b)
    return [root(i) for i in range(len(sets))]


@pytest.mark.parametrize("n_words", [2, 5])
def test_near_duplicates_equal_all_pairs(spark, n_words):
    rng, texts = random.Random(1), [None, "", "  ", "one", "One", "one two"]
    for family in range(8):
        base = words(family, 120)
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randrange(6)):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    sets = [shingles(t, n_words) for t in texts]
    want = groups(sets, lambda a, b: bool(a) and bool(b) and 100 * len(a & b) >= 80 * len(a | b))
    got = {r.id: r for r in near_duplicates(table(spark, texts), n_words=n_words).collect()}
    assert [got[i].component_id for i in range(len(texts))] == want
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert all(r.kept == (r.id == r.component_id) for r in got.values())


def test_near_duplicates_that_share_no_band_are_found(spark):
    """A single band of many bins leaves out most links; the groups are those of all pairs all the same."""
    rng, texts = random.Random(5), []
    for size in (5, 6, 9, 10, 17, 40, 130, 260):
        base = [f"s{size}w{k}" for k in range(size)]
        texts.append(" ".join(base))
        for changed in {size // 10, size // 9, size // 8, size // 5}:
            texts.append(" ".join(base[changed:]))  # shorter at one end
            texts.append(" ".join(base[changed:] + [f"s{size}x{rng.random()}" for _ in range(changed)]))
    sets = [shingles(t, 2) for t in texts]
    assert any(100 * len(a & b) == 80 * len(a | b) for a in sets for b in sets)
    want = groups(sets, lambda a, b: 100 * len(a & b) >= 80 * len(a | b))
    got = {r.id: r.component_id for r in near_duplicates(table(spark, texts), n_words=2, bands=1, rows=60).collect()}
    assert [got[i] for i in range(len(texts))] == want


@pytest.mark.parametrize("percent", [30, 80, 95, 100])
def test_similar_sets_share_a_mark(percent):
    rng = np.random.default_rng(percent)
    weights = rng.integers(1, 41, 1 << CELL_BITS).astype(np.uint8)
    for size in [*range(1, 40), *rng.integers(40, 3000, 60)]:
        union = np.unique(rng.integers(0, 1 << 63, size, np.uint64) * np.uint64(2))
        common = -(-percent * len(union) // 100)  # as few as similar sets can have
        alone = rng.integers(0, len(union) - common + 1)
        a, b = union[rng.permutation(len(union))[: common + alone]], None
        b = np.concatenate([rng.permutation(a)[:common], np.setdiff1d(union, a)])
        assert np.intersect1d(part_marks(np.sort(a), percent, weights), part_marks(np.sort(b), percent, weights)).size


@pytest.mark.parametrize("percent", [30, 80, 95, 100])
def test_outlines_allow_every_similar_pair_and_few_others(percent):
    rng, others = np.random.default_rng(percent), 0
    for size in [*range(1, 40), *rng.integers(40, 3000, 60)]:
        union = np.unique(rng.integers(0, 1 << 63, size, np.uint64) * np.uint64(2) + rng.integers(0, 2, size, np.uint64))
        alone = rng.integers(0, len(union) - -(-percent * len(union) // 100) + 1)
        a, b, c = union[alone:], union[: len(union) - (len(union) * (100 - percent) // 100 - alone)], rng.integers(0, 1 << 63, size, np.uint64)
        a, b, c = (np.frombuffer(outline(s), np.uint64) for s in (a, b, c))
        assert may_be_similar(a, b, percent) and may_be_similar(b, a, percent)
        others += size > 40 and may_be_similar(a, c, percent)
    assert others == 0 or percent == 30


def test_texts_are_looked_up_without_a_shuffle_of_all(spark):
    texts = spark.range(20_000).selectExpr("id - 10000 AS id", "'text' AS text")
    wanted = texts.where("id % 100 = 0")
    found = _may_be_in(texts, wanted.unionByName(wanted))
    assert found.join(wanted, "id", "left_semi").count() == 200 and found.count() < 220
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan


def test_near_duplicates_of_nothing(spark):
    assert near_duplicates(table(spark, [])).count() == 0


@pytest.mark.parametrize("block_bytes", [1 << 20, 200])
def test_contamination_equals_search_for_every_window(spark, block_bytes):
    items = [" ".join(words(k, 20, 60)) for k in range(12)] + ["Short Item", None, "", "short item"]
    texts = [
        None, "", "nothing here", f"Before, {items[0].upper()}! after é", f"a {' , '.join(items[1].split()[3:17])} b", "a SHORT item é short",
        " ".join(words(99, 400, 60)) + " " + items[2],
    ]
    pattern, windows = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), {}
    for k, item in enumerate(items):
        found = pattern.findall((item or "").translate(LOWER))
        for i in range(max(1, len(found) - 12) if found else 0):
            windows.setdefault(tuple(found[i : i + 13]), set()).add(str(k))
    table_of_items = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    for row in contamination(table(spark, texts), table_of_items, block_bytes=block_bytes).collect():
        at = list(pattern.finditer((texts[row.id] or "").translate(LOWER)))
        hit, names = set(), set()
        for window, of in windows.items():
            for i in range(len(at) - len(window) + 1):
                if tuple(m[0] for m in at[i : i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    names |= of
        assert (row.n_words, row.n_hit, list(row["items"])) == (len(at), len(hit), sorted(names))
        assert row.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(at))
        covered = {i for s in row.spans for i, m in enumerate(at) if s.start <= m.start() and m.end() <= s.end}
        assert covered == hit


@pytest.mark.parametrize("frequent", [10_000, 3])
def test_repeats_equal_search_for_every_passage(spark, frequent):
    rng = random.Random(3)
    parts = ["".join(rng.choice("ab é") for _ in range(n)) for n in (49, 50, 51, 80, 200)] + ["a" * 120, "ab" * 70]
    texts = [None, ""]
    for _ in range(80):
        texts.append("".join(rng.choice([*parts, rng.choice(parts)[3:], "".join(rng.choice("cdefg") for _ in range(30))]) for _ in range(rng.randrange(6))))
    first = {}
    for i, text in enumerate(texts):
        raw = (text or "").encode()
        for k in range(len(raw) - 49):
            first.setdefault(raw[k : k + 50], i)
    for row in remove_repeats(table(spark, texts).repartition(4), frequent=frequent).collect():
        raw = (texts[row.id] or "").encode()
        gone = set()
        for k in range(len(raw) - 49):
            if first[raw[k : k + 50]] < row.id:
                gone |= set(range(k, k + 50))
        assert row.kept == bytes(b for i, b in enumerate(raw) if i not in gone)
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(raw), len(gone), len([i for i in gone if i - 1 not in gone]))


def test_rows_without_an_id_keep_their_repeats(spark):
    text = "ab cd" * 20
    docs = spark.createDataFrame([(1, text), (2, text), (None, text), (None, None)], "doc_id long, text string")
    found = {(r.id, r.n_bytes, r.n_removed) for r in remove_repeats(docs).collect()}
    assert found == {(1, 100, 0), (2, 100, 100), (None, 100, 0), (None, 0, 0)}


def test_boilerplate_goes_and_the_rest_stays(spark):
    menu = "Home | Dives | Contact"  # made up
    texts = [f"{menu}\nunlike any other line, number {i}, and long enough\n\n {menu}\t\nend {i}" for i in range(24)]
    copied = "\n".join(f"a line of a text that is copied everywhere {k}" for k in range(5))
    texts += [copied] * 12 + [None, "", menu]
    extra = table(spark, texts).selectExpr("*", "doc_id AS line", "doc_id AS key")
    got = {r.doc_id: r for r in remove_boilerplate(extra).collect()}
    assert len(got) == len(texts) and list(got[0].asDict()) == [*table(spark, []).columns, "line", "key"]
    assert all(got[i].text == f"unlike any other line, number {i}, and long enough\n\nend {i}" for i in range(24))
    assert all(got[i].text == texts[i] for i in range(24, len(texts) - 1))
    assert got[len(texts) - 1].text == ""  # a page of nothing but the menu
    assert remove_boilerplate(table(spark, [])).count() == 0


ODD_TEXTS = [
    None, "", "  ", "a  b", " a", "a ", "\n\n x", "x<|endoftext|> y <|endoftext|>", "it's 's  't", "  x  y 　z   q", " é 日本 語 ", "a" * 5000,
    " \t x\r\n  y", "\x85 \x85a \x1f b \x0b c", "1234 5 ,, ;; 😀😀 😀",
]


def test_tokens_equal_the_library(spark):
    from tokenizers import Tokenizer

    path = jobs.tokenizer_file()
    library = Tokenizer.from_file(path)
    texts = ODD_TEXTS + [" ".join(words(k, 300)) for k in range(20)]
    for row in decode(encode(table(spark, texts).coalesce(2), path), path).collect():
        assert row.ids == library.encode(texts[row.id] or "", add_special_tokens=False).ids
        assert row.text == library.decode(row.ids, skip_special_tokens=False)


def test_chat_windows_hold_every_turn_once(spark):
    template = ChatTemplate()
    control = "</s>[INST] ok [/INST] <|im_end|> <\\|im_end|> <\\\\s>"  # made up to test escaping
    rows = [(1, 0, "system", "be kind")]
    rows += [(1, t, "assistant" if t % 2 == 0 else "user", f"{t} " + control * (t % 4)) for t in range(1, 60)]
    rows += [(2, 0, "user", None), (2, 0, None, "tie"), (2, 1, "assistant", "x" * 3000), (None, 1, "user", "stray")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = format_conversations(turns, template, budget=300, history=80)
    assert all(w.n_tokens <= 300 or w.over_budget for w in windows.collect())
    assert all(w.text.startswith("<|im_start|>system\nbe kind") for w in windows.where("conv_id = 1").collect())
    back = read_back(windows, template).where("not repeated").orderBy("conv_id", "at").collect()
    want = sorted(((c or 0, t, r or "", x or "") for c, t, r, x in rows), key=lambda r: r[:4])
    assert [(r.conv_id or 0, r.role, r.text) for r in back] == [(c, r, x) for c, _, r, x in want]
    assert all(r.loss == (r.role == "assistant") for r in back)


@pytest.mark.parametrize("size", [10, 500, 2000])
def test_every_chat_window_has_the_system_turn(spark, size):
    system = "s" * size  # made up, as are the other turns
    rows = [(1, 0, "system", system)] + [(1, t, "user", "u" * (1150 if t == 5 else 200)) for t in range(1, 12)]
    windows = format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), budget=300, history=80).collect()
    assert len(windows) > 2 and all(w.text.startswith(f"<|im_start|>system\n{system}<|im_end|>") for w in windows)
    assert all(w.over_budget == (w.n_tokens > 300) for w in windows)
    assert sum(not t.repeated for w in windows for t in w.turns) == len(rows)


def test_conversation_digests(spark):
    rows = [(5, 1, "assistant", "b"), (5, 0, "user", "a"), (5, 2, "assistant", "é")]
    row = jobs.conversation_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).first()
    assert row.turns_sha256 == hashlib.sha256("user\na\nassistant\nb\nassistant\né\n".encode()).hexdigest()
    assert (row.n_turns, row.loss_chars, row.loss_sha256) == (3, 2, hashlib.sha256("bé".encode()).hexdigest())


def test_shards_are_balanced_and_slots_have_no_gaps(spark):
    rng = random.Random(5)
    texts = ["x " * rng.randrange(1, 400) for _ in range(1500)] + ["the same text"] * 800 + [None, ""]
    rows = assign_shards(table(spark, texts), 8).toPandas()
    assert len(rows) == len(texts) and set(rows.shard) == set(range(8))
    loads = rows.groupby("shard").agg(size=("size", "sum"), n=("size", "size"), slots=("slot", "nunique"), last=("slot", "max"))
    assert loads["size"].max() < 1.03 * loads["size"].min() and loads.n.max() < 1.1 * loads.n.min()
    assert (loads.slots == loads.n).all() and (loads["last"] == loads.n - 1).all()
    assert assign_shards(table(spark, []), 8).count() == 0


def test_shards_of_few_uneven_texts_are_level(spark):
    # Made-up texts of very different lengths, one of them repeated more often than a unit holds.
    texts = ["x" * (i * i % 997) for i in range(1500)] + ["again-and-again"] * 200
    rows = assign_shards(table(spark, texts), 8).toPandas()
    sizes = rows.groupby("shard")["size"].sum()
    assert len(sizes) == 8 and sizes.max() - sizes.min() <= 0.002 * sizes.mean()
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in rows.groupby("shard")["slot"])
    assert rows[rows["text_crc32"] == zlib.crc32(b"again-and-again")]["shard"].nunique() == 1


def test_equal_texts_share_a_shard(spark):
    rng = random.Random(6)
    texts = ["x " * rng.randrange(1, 400) + str(i) for i in range(1500)] + ["x " * 200 + f"copied {i}" for i in range(12)] * 50
    rows = assign_shards(table(spark, texts), 8).toPandas()
    copied = rows[rows.id >= 1500]
    assert (copied.groupby("text_crc32").shard.nunique() == 1).all() and copied.text_crc32.nunique() == 12
    sizes = rows.groupby("shard")["size"].sum()
    assert sizes.max() < 1.03 * sizes.min()


def test_toxicity_on_held_out_documents(spark):
    location = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored = jobs.document_toxicity(spark, location).where("held_out")
    labels = spark.read.parquet(f"{location}/labels.parquet")
    right = scored.join(labels, "doc_id").selectExpr("avg(if(predicted = toxic, 1, 0)) AS share", "min(score) AS low", "max(score) AS high").first()
    assert right.share > 0.95 and right.low >= 0 and right.high <= 1


def test_few_labels_that_mean_nothing_give_no_confident_scores(spark):
    rng = random.Random(8)
    texts = ["".join(rng.choice("abcdeABC!?., ") for _ in range(rng.randrange(20, 200))) for _ in range(240)]  # made up, as are the labels
    labelled = spark.createDataFrame([(t, rng.randrange(2)) for t in texts], "text string, label int")
    scores = [r.score for r in toxicity_scores(table(spark, texts), labelled).collect()]
    assert sum(abs(s - 0.5) for s in scores) / len(scores) < 0.2


def test_toxicity_without_both_kinds_of_labels(spark):
    docs = table(spark, ["a", None, ""])
    none = spark.createDataFrame([], "text string, label int")
    assert {r.score for r in toxicity_scores(docs, none).collect()} == {0.0}
