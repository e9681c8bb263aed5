"""Personal data in texts: e-mail addresses, IP addresses, card numbers and phone numbers.

Plain forms follow fixed rules. People also write them so that rules miss them, like ``ann (at) mail dot org``. A
tagger reads the characters around everything that could belong to such data and marks what looks like it.
"""

from __future__ import annotations

import pickle
import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import partial
from random import Random

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reefcat.llm.tagger import Tagger
from reefcat.operators.common import ship_to_executors

ship_to_executors(__name__)

KINDS = ["email", "ip", "card", "phone"]

# What each kind's text looks like in its plain form; only ASCII letters and digits count.
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_PLAIN = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}

# Signs without which a text holds none of these kinds, however written.
_SIGN = re.compile(r"[0-9@]|[\[({<] ?at ?[\])}>]| dot ")

# Characters are read in windows; each is in two of them, so data of up to half a window is whole in one.
WINDOW, STRIDE, MARGIN = 80, 40, 24

Span = tuple[str, int, int]


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _valid(kind: str, text: str) -> bool:
    if kind == "ip":
        return all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in text.split("."))
    digits = _digits(text)
    return 16 <= len(digits) <= 19 and _luhn(digits) if kind == "card" else kind == "email" or 8 <= len(digits) <= 15


def plain_spans(text: str) -> list[Span]:
    """``(kind, start, end)`` of everything written in its plain form, by kind and start.

    Each kind is searched from left to right without overlaps; what fails its check is passed over.
    """
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        # Names are looked for backwards from the sign, so a long run of letters is read once.
        start = at
        while start > done and _LOCAL.match(text, start - 1, start):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append(("email", start, domain.end()))
        done = domain.end() if domain else at + 1
        at = text.find("@", done)
    for kind, pattern in _PLAIN.items():
        found += [(kind, m.start(), m.end()) for m in pattern.finditer(text) if _valid(kind, m[0])]
    return found


# An address whose signs are written out or set apart, like "ann (at) mail dot org".
_AT = r"(?: ?[\[({<] ?at ?[\])}>] ?| at | ?@ ?)"
_DOT = r"(?: ?[\[({<] ?(?:dot|\.) ?[\])}>] ?| dot | \. |\.)"
_WRITTEN_OUT = re.compile(rf"[A-Za-z0-9._%+-]+{_AT}[A-Za-z0-9-]+(?:{_DOT}[A-Za-z0-9-]+)*{_DOT}[A-Za-z]{{2,}}(?![A-Za-z])")


def checked(kind: str, text: str, start: int, end: int) -> tuple[int, int] | None:
    """The exact place of the data marked between ``start`` and ``end``, if it has a valid plain form."""
    if kind == "email":
        # The mark may miss a word of it, or have one too many.
        for found in _WRITTEN_OUT.finditer(text, max(0, start - 32), end + 16):
            if found.start() < end and start < found.end():
                return found.span()
        return None
    data = text[start:end]
    parts = re.findall("[0-9]+", data)
    between = set(re.sub("[0-9]", "", data))
    if kind == "ip":
        valid = len(parts) == 4 and between <= set(" .,[]()") and _valid("ip", ".".join(parts))
    elif kind == "card":
        valid = between <= set(" ./_–-") and _valid("card", data)
    else:
        valid = len(parts) > 2 and between <= set(" ()./+-–") and max(map(len, parts)) < 9 and _valid("phone", data)
    return (start, end) if valid else None


# --- what the tagger learns from ---------------------------------------------------------------


def invented_data(rng: Random) -> tuple[str | None, str]:
    """Made-up data of a random kind in a plain or unusual form; or, without a kind, something that only resembles it."""
    def digits(n: int) -> str:
        return "".join(rng.choices("0123456789", k=n))

    def name() -> str:
        return "".join(rng.choices("abcdefghijklmnoprstuvwz", k=rng.randint(3, 8)))

    kind = rng.choice([*KINDS, None])
    if kind == "email":
        at = rng.choice(["@", "@", " @ ", " (at) ", "(at)", "[at]", " [at] ", " at ", " {at} "])
        dot = " dot " if at == " at " else rng.choice([".", ".", " . ", " dot ", "[dot]", " (dot) "])
        return kind, f"{name()}{rng.choice(['', '.' + name(), '_' + digits(2), '.' + digits(2)])}{at}{name()}{dot}{rng.choice(['com', 'org', 'net', 'de', 'fr', 'example'])}"
    if kind == "ip":
        return kind, rng.choice([".", ".", "[.]", " . ", ", ", "(.)"]).join(str(rng.randint(0, 255)) for _ in range(4))
    if kind == "card":
        number = digits(15)
        number += next(d for d in "0123456789" if _luhn(number + d))
        return kind, rng.choice(["", " ", "-", ".", "/", " - ", "_"]).join(number[i : i + 4] for i in range(0, 16, 4))
    if kind == "phone":
        gap = rng.choice([" ", "-", ".", "/"])
        area, rest = digits(3), gap.join([digits(3), digits(4)])
        return kind, rng.choice(["+1 ", "+49 ", "00 33 ", "0", "", "1-"]) + rng.choice([f"({area}) {rest}", f"{area}{gap}{rest}"])
    hour, day = f"{rng.randint(0, 23):02}:{digits(2)}", f"20{digits(2)}-0{rng.randint(1, 9)}-1{digits(1)}"
    code = "".join(rng.choices("0123456789abcdef", k=rng.randint(8, 40)))
    number = f"{digits(2)},{digits(3)}.{digits(2)}"
    return None, rng.choice([hour, day, f"{day} {hour}", code, number, f"v{digits(1)}.{digits(2)}.{digits(1)}", digits(rng.randint(1, 17)), f"{digits(1)} at {digits(2)}", "@" + name()])


def training_windows(snippets: list[str], count: int = 3000, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Characters and their tags, a column for each window: snippets of texts with invented data put between words."""
    rng = Random(seed)
    codes, tags = np.zeros((WINDOW, count), np.int64), np.zeros((WINDOW, count), np.int64)
    for i in range(count):
        snippet = rng.choice(snippets) if snippets else ""
        cuts = [k for k, c in enumerate(snippet[:WINDOW]) if c.isspace()] or [0]
        cut = rng.choice(cuts)
        kind, data = invented_data(rng)
        before, after = snippet[:cut] + " " * bool(cut), rng.choice([" ", " ", ", ", ". ", "\n"]) + snippet[cut:].lstrip()
        text = before + data + after
        spans = [s for part, shift in ((before, 0), (after, len(before) + len(data))) for s in ((k, a + shift, b + shift) for k, a, b in plain_spans(part))]
        if kind:
            spans.append((kind, len(before), len(before) + len(data)))
        start = rng.randint(0, max(0, len(text) - WINDOW))
        codes[:, i] = _codes(text[start : start + WINDOW])
        marks = np.zeros(len(text), np.int64)
        for k, a, b in spans:
            marks[a:b] = 2 * KINDS.index(k) + 2
            marks[a] -= 1
        marks = marks[start : start + WINDOW]
        tags[: len(marks), i] = marks
    return codes, tags


_OTHER_LETTER, _OTHER, N_CODES = 126, 127, 128


def _codes(text: str) -> np.ndarray:
    """A number below ``N_CODES`` for each character of a window; all digits are alike, and so are cases."""
    points = np.frombuffer(text.lower().ljust(WINDOW, "\0")[:WINDOW].encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    points[(points >= 48) & (points < 58)] = 48
    return np.where(points < 126, points, np.where(points < 0x250, _OTHER_LETTER, _OTHER))


def learn_tagger(docs: DataFrame, text_col: str = "text", sample: int = 2000, steps: int = 600) -> Tagger:
    """A tagger trained on snippets of up to ``sample`` distinct texts, drawn by a hash of the text."""
    text = F.col(text_col).cast("string")
    drawn = docs.where(F.length(text) > 0).select(F.xxhash64(text).alias("draw"), text.alias("text"))
    start = F.pmod("draw", F.length("text")).cast("int") + 1
    drawn = drawn.select("draw", F.substr("text", start, F.lit(WINDOW)).alias("snippet")).distinct()
    rows = drawn.orderBy("draw", "snippet").limit(sample).collect()
    tagger = Tagger.untrained(N_CODES, 2 * len(KINDS) + 1)
    tagger.fit(*training_windows([r.snippet for r in rows]), steps=steps)
    return tagger


# --- reading texts -----------------------------------------------------------------------------


def _windows(text: str) -> list[int]:
    """Where windows start so that every sign stands in two of them, with some text around it."""
    starts: list[int] = []
    for sign in _SIGN.finditer(text):
        first = max(0, sign.start() - MARGIN) // STRIDE - 1
        for k in range(max(first, starts[-1] + 1 if starts else 0, 0), (sign.end() + MARGIN) // STRIDE + 1):
            starts.append(k)
    return [k * STRIDE for k in starts]


def _decoded(tagger: Tagger, texts: list[str], places: list[tuple[int, int]]) -> list[tuple[int, str, int, int, float]]:
    """``(text, kind, start, end, weight)`` of what the tagger marks in each window ``(text, start)``.

    The weight says how much likelier the characters are inside such data than outside.
    """
    codes = np.stack([_codes(texts[i][a : a + WINDOW]) for i, a in places], axis=1)
    scores = tagger.scores(codes)
    tags = tagger.best_tags(scores).astype(np.int64)
    gain = np.take_along_axis(scores, tags[:, :, None], 2)[:, :, 0] - scores[:, :, 0]
    found = []
    for column in np.flatnonzero(tags.any(axis=0)):
        i, offset = places[column]
        line = tags[:, column]
        kinds = np.where(line > 0, (line + 1) // 2, 0)
        starts = np.flatnonzero((kinds > 0) & ((line % 2 == 1) | (np.append(0, kinds[:-1]) != kinds)))
        for a in starts:
            b = a + 1
            while b < WINDOW and kinds[b] == kinds[a] and line[b] % 2 == 0:
                b += 1
            found.append((i, KINDS[kinds[a] - 1], offset + int(a), offset + int(b), float(gain[a:b, column].sum())))
    return found


def reconciled(spans: list[tuple[str, int, int, float]]) -> list[Span]:
    """The spans without overlaps that weigh most together, from those of all windows of a text.

    Spans of one kind that overlap are parts of one, as a window may cut it.
    """
    joined: list[list] = []
    for kind, start, end, weight in sorted(spans):
        if joined and joined[-1][0] == kind and start < joined[-1][2]:
            joined[-1][2:] = max(end, joined[-1][2]), max(weight, joined[-1][3])
        else:
            joined.append([kind, start, end, weight])
    joined.sort(key=lambda s: s[2])
    ends = [s[2] for s in joined]
    best: list[tuple[float, int | None]] = [(0.0, None)]
    for i, (_, start, _, weight) in enumerate(joined):
        taken = best[bisect_right(ends, start, 0, i)][0] + weight
        best.append((taken, i) if taken > best[-1][0] else (best[-1][0], None))
    chosen, at = [], len(joined)
    while at:
        i = best[at][1]
        if i is None:
            at -= 1
        else:
            chosen.append(tuple(joined[i][:3]))
            at = bisect_right(ends, joined[i][1], 0, i)
    return chosen[::-1]


def personal_data(docs: DataFrame, tagger: Tagger, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``spans`` of each text: ``kind``, ``start``, ``end`` (in characters) and whether the form is ``plain``.

    Spans are ordered by kind (as in ``KINDS``) and start. What the tagger marks counts if it has a valid plain form and
    doesn't overlap plain data. Texts are read as a whole; null and empty ones have no spans. There is one
    row per input row.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = rows.select("id", F.lit(None).cast("array<struct<kind:string,start:long,end:long,plain:boolean>>").alias("spans")).schema
    return rows.mapInArrow(partial(_find, tagger=docs.sparkSession.sparkContext.broadcast(cloudpickle.dumps(tagger))), schema)


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("plain", pa.bool_())]))
_WINDOWS_AT_ONCE = 2048


def _find(batches: Iterator[pa.RecordBatch], tagger: Broadcast) -> Iterator[pa.RecordBatch]:
    trained = pickle.loads(tagger.value)
    for batch in batches:
        out: list[list[dict]] = [[] for _ in range(len(batch))]
        texts, places, rows = [], [], []
        for row, text in enumerate(batch.column("text")):
            text = text.as_py()
            if text and (starts := _windows(text)):
                places += [(len(texts), a) for a in starts]
                texts.append(text)
                rows.append(row)
        marked: list[list] = [[] for _ in texts]
        for k in range(0, len(places), _WINDOWS_AT_ONCE):
            for i, *span in _decoded(trained, texts, places[k : k + _WINDOWS_AT_ONCE]):
                marked[i].append(tuple(span))
        for row, text, spans in zip(rows, texts, marked, strict=True):
            out[row] = _all_spans(text, spans)
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(out, _SPANS)], ["id", "spans"])


def _all_spans(text: str, marked: list[tuple[str, int, int, float]]) -> list[dict]:
    plain = plain_spans(text)
    taken = sorted((a, b) for _, a, b in plain)
    ends = np.maximum.accumulate([b for _, b in taken]) if taken else []
    spans = [(KINDS.index(k), a, b, True) for k, a, b in plain]
    for kind, start, end in reconciled(marked):
        place = checked(kind, text, start, end)
        if place is None:
            continue
        # Plain data that begins before this ends must have ended before this starts.
        before = bisect_right(taken, (place[1] - 1, len(text)))
        if not before or ends[before - 1] <= place[0]:
            spans.append((KINDS.index(kind), *place, False))
    return [{"kind": KINDS[k], "start": a, "end": b, "plain": p} for k, a, b, p in sorted(set(spans))]
