"""Conversations as training examples of a limited number of tokens.

A long conversation becomes several windows. Each begins with the system turn, repeats some of what was
said before, and then has new turns; a loss mask covers each assistant turn in one window only.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reefcat.operators.common import ship_to_executors

ship_to_executors(__name__)

WINDOW = (
    "conv_id {id}, window long, text string, n_tokens long, over_budget boolean, "
    "turns array<struct<role:string,start:long,end:long,repeated:boolean,loss:boolean>>"
)
_TURNS = pa.list_(
    pa.struct([("role", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("repeated", pa.bool_()), ("loss", pa.bool_())])
)
WINDOWS_PER_BATCH = 256


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are marked, and which strings must not occur inside a text.

    ``begin`` and ``end`` enclose a turn, whose first line is the role. A control string inside a text gets
    a backslash after its first character, one more than it has there, and loses one on the way back, so
    every text is restored exactly.
    """

    begin: str = "<|im_start|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")

    @cached_property
    def _control(self) -> re.Pattern:
        strings = [self.begin, self.end, *self.reserved]
        first = "".join(sorted({s[0] for s in strings}))
        return re.compile(f"([{re.escape(first)}])(\\\\*)(?={'|'.join(re.escape(s[1:]) for s in strings)})")

    def escape(self, text: str) -> str:
        return self._control.sub(r"\1\\\2", text)

    def unescape(self, text: str) -> str:
        return self._control.sub(lambda m: m[1] + m[2][1:], text)


def format_conversations(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), budget: int = 2048, history: int = 512,
    conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
) -> DataFrame:
    """Windows of ``budget`` tokens, if turns allow, that together hold every turn of every conversation.

    Returns ``conv_id``, ``window`` (from 0), the formatted ``text``, ``n_tokens``, ``over_budget`` and
    ``turns``: for each turn its role, the range of characters its (escaped) text has in ``text``, whether an
    earlier window had it (``repeated``) and whether it counts for the loss. Windows begin and end between
    turns; running sums of the turns' tokens say where. The first system turn begins every later window, whatever
    its size; up to ``history`` tokens of the latest turns are repeated after it, as far as they fit. A turn that
    doesn't fit with the system turn has a window with it alone, marked ``over_budget``. Tokens are estimated as a
    quarter of the UTF-8 bytes.

    Turns are ordered by turn number, role and text, nulls first, so ties have a fixed order, and repeated
    rows are repeated turns. A null text or role counts as empty; rows without a conversation id form one
    conversation. A conversation is read in order as a stream, and no more than one window of it is held.
    """
    rows = turns.select(
        F.col(conv_col).alias("conv_id"), F.col(turn_col).alias("turn"), F.coalesce(F.col(role_col).cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
    )
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    kind = rows.schema["conv_id"].dataType.simpleString()
    return rows.mapInArrow(partial(_windows, template=template, budget=budget, history=history), WINDOW.format(id=kind))


def read_back(windows: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """The turns inside formatted windows: ``conv_id``, ``at`` (window and place), ``role``, ``text``, ``repeated``, ``loss``."""
    kind = windows.schema["conv_id"].dataType.simpleString()
    return windows.select("conv_id", "window", "text", "turns").mapInArrow(
        partial(_read, template=template),
        f"conv_id {kind}, at struct<window:long,place:long>, role string, text string, repeated boolean, loss boolean",
    )


@dataclass
class _Turn:
    role: str
    text: str
    tokens: int
    repeated: bool = False


def _windows(batches: Iterator[pa.RecordBatch], template: ChatTemplate, budget: int, history: int) -> Iterator[pa.RecordBatch]:
    kind, out = None, []
    for conv, number, turns in _spans(batches, template, budget, history):
        parts, places, start = [], [], 0
        for turn in turns:
            head, tail = f"{template.begin}{template.escape(turn.role)}\n", f"{template.end}\n"
            parts += [head, turn.text, tail]
            start, end = start + len(head), start + len(head) + len(turn.text)
            loss = turn.role == "assistant" and not turn.repeated
            places.append({"role": turn.role, "start": start, "end": end, "repeated": turn.repeated, "loss": loss})
            start = end + len(tail)
        tokens = sum(t.tokens for t in turns)
        kind = conv.type
        out.append((conv.as_py(), number, "".join(parts), tokens, tokens > budget, places))
        if len(out) >= WINDOWS_PER_BATCH:
            yield _batch(out, kind)
            out = []
    if out:
        yield _batch(out, kind)


def _batch(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    types = [kind, pa.int64(), pa.string(), pa.int64(), pa.bool_(), _TURNS]
    names = ["conv_id", "window", "text", "n_tokens", "over_budget", "turns"]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)


def _spans(
    batches: Iterator[pa.RecordBatch], template: ChatTemplate, budget: int, history: int
) -> Iterator[tuple[pa.Scalar, int, list[_Turn]]]:
    """The turns of each window, from rows in order."""
    conv, number, system, past, new, used = None, 0, None, deque(), [], 0
    for batch in batches:
        for row_conv, role, text in zip(batch.column("conv_id"), batch.column("role").to_pylist(), batch.column("text").to_pylist(), strict=True):
            if conv is None or not row_conv.equals(conv):
                if new:
                    yield conv, number, [*past, *new]
                conv, number, system, past, new, used = row_conv, 0, None, deque(), [], 0
            text = template.escape(text)
            turn = _Turn(role, text, -(-len(f"{template.begin}{role}\n{text}{template.end}\n".encode()) // 4))
            if new and used + turn.tokens > budget:
                yield conv, number, [*past, *new]
                past = _history(system, [*past, *new], history, budget - turn.tokens)
                number, new, used = number + 1, [], sum(t.tokens for t in past)
            new.append(turn)
            used += turn.tokens
            if system is None and role == "system":
                system = turn
    if new:
        yield conv, number, [*past, *new]


def _history(system: _Turn | None, turns: list[_Turn], history: int, room: int) -> deque[_Turn]:
    """The system turn, and the latest other turns as far as they fit."""
    kept: deque[_Turn] = deque()
    room -= system.tokens if system else 0
    for turn in reversed(turns):
        if system and turn.role == system.role and turn.text == system.text:
            continue
        if turn.tokens > min(history, room):
            break
        kept.appendleft(_Turn(turn.role, turn.text, turn.tokens, repeated=True))
        history, room = history - turn.tokens, room - turn.tokens
    if system:
        kept.appendleft(_Turn(system.role, system.text, system.tokens, repeated=True))
    return kept


def _read(batches: Iterator[pa.RecordBatch], template: ChatTemplate) -> Iterator[pa.RecordBatch]:
    at = pa.struct([("window", pa.int64()), ("place", pa.int64())])
    for batch in batches:
        turns = batch.column("turns").to_pylist()
        rows = pa.array([i for i, found in enumerate(turns) for _ in found], pa.int64())
        windows, texts = batch.column("window").to_pylist(), batch.column("text").to_pylist()
        flat = [(windows[i], k, t, template.unescape(texts[i][t["start"] : t["end"]])) for i, found in enumerate(turns) for k, t in enumerate(found)]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("conv_id").take(rows), pa.array([{"window": w, "place": k} for w, k, _, _ in flat], at),
                pa.array([t["role"] for _, _, t, _ in flat], pa.string()), pa.array([x for *_, x in flat], pa.string()),
                pa.array([t["repeated"] for _, _, t, _ in flat], pa.bool_()), pa.array([t["loss"] for _, _, t, _ in flat], pa.bool_()),
            ],
            ["conv_id", "at", "role", "text", "repeated", "loss"],
        )
