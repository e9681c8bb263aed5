"""Encoding texts as byte-level BPE tokens and decoding them, with reuse of repeated chunks.

Corpora repeat themselves. So texts are cut where a rolling hash of the last few bytes says so: equal passages are
cut alike, wherever they stand, and each distinct chunk is encoded once per task. A cut may fall into a word, so the
tokens next to it can be wrong. Every join is repaired: the words around it are encoded again, out to places where
tokens of both sides are sure to begin.
"""

from __future__ import annotations

import hashlib
import json
import os
import pickle
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reefcat.llm.words import gather_runs, give_back_memory, slices, text_bytes
from reefcat.operators.common import ship_to_executors

ship_to_executors(__name__)

# A task remembers about this many bytes of chunks, and as many of words. Beyond it, chunks are forgotten, and so are
# the words that have not been met for long.
REMEMBERED_BYTES = 64 << 20

# The library needs about a hundred bytes for each token it returns, so it gets this much text at a time.
TEXT_BYTES = 256 << 10

# Chunks have this many bytes on average.
CHUNK_BYTES = 2048

_BYTES = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)
_MULTIPLIER = 0x9E3779B97F4A7C15

# First bytes of characters that are surely not white space: visible ASCII and multi-byte leads
# other than those of the Unicode spaces (U+0085, U+00A0, U+1680, U+2000 to U+205F, U+3000).
_VISIBLE = np.zeros(256, bool)
_VISIBLE[0x21:0x7F] = _VISIBLE[0xC3:0xE0] = _VISIBLE[0xE4:0xF5] = True

# ASCII letters, digits, other visible characters and white space. A word ends wherever one of the first three is followed by
# another kind, but for an apostrophe, as it may begin an ending like "'s".
_KINDS = np.zeros(256, np.uint8)
_KINDS[0x21:0x7F] = 3
_KINDS[0x30:0x3A] = 2
_KINDS[0x41:0x5B] = _KINDS[0x61:0x7B] = 1
_KINDS[[9, 10, 11, 12, 13, 32]] = 4
_ENDS = np.where(_KINDS == 4, 0, _KINDS)
_ENDS[ord("'")] = 0


def encode(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", decoded: bool = False) -> DataFrame:
    """``id`` and ``ids``, the token ids of each text, as the tokenizers library gives them.

    ``tokenizer_path`` is a tokenizer file that the session's own process can read. No special tokens are
    added, nothing is cut or padded; strings of special tokens inside a text become those tokens. A null
    or empty text has no tokens. There is one row per input row. With ``decoded``, ``text`` is what the ids stand
    for, as :func:`decode` gives it.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        encoder = docs.sparkSession.sparkContext.broadcast(cloudpickle.dumps(_Encoder(file.read())))
    columns = [F.col(id_col).alias("id"), F.array().cast("array<int>").alias("ids"), *([F.lit("").alias("text")] if decoded else [])]
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        partial(_encode, encoder=encoder, decoded=decoded), docs.select(columns).schema
    )


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """The rows of :func:`encode` with ``text``, what their ids stand for, special tokens included."""
    schema = encoded.select("id", "ids", F.lit("").alias("text")).schema
    with open(tokenizer_path, encoding="utf-8") as file:
        vocabulary = encoded.sparkSession.sparkContext.broadcast(cloudpickle.dumps(_Vocabulary(json.loads(file.read()))))
    return encoded.select("id", "ids").mapInArrow(partial(_decode, vocabulary=vocabulary), schema)


class _Vocabulary:
    """The bytes of every token, one after another."""

    def __init__(self, settings: dict) -> None:
        # Byte-level vocabularies write each byte as a visible character: itself where it has one, else
        # the next of the characters from U+0100 on.
        plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
        others = iter(range(256, 512))
        byte_of = {chr(b if b in plain else next(others)): b for b in range(256)}
        tokens = {i: bytes(byte_of[c] for c in text) for text, i in settings["model"]["vocab"].items()}
        tokens |= {t["id"]: t["content"].encode() for t in settings["added_tokens"]}
        parts = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.lengths = np.array([len(p) for p in parts], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.data = np.frombuffer(b"".join(parts), np.uint8)

    def bytes_of(self, ids: np.ndarray) -> np.ndarray:
        return gather_runs(self.data, self.starts[ids], self.lengths[ids])

    def text(self, ids: np.ndarray) -> str:
        return self.bytes_of(ids).tobytes().decode(errors="replace")


class _Encoder:
    """A tokenizer and what it takes to cut texts for it; sent to tasks with its code."""

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        settings = json.loads(definition)
        self.vocabulary = _Vocabulary(settings)
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        before = settings["pre_tokenizer"] or {}
        # With this pre-tokenizer a space before a visible character always begins a new word, and merges
        # never cross words. With any other, texts are encoded whole; so are texts with added tokens inside.
        self.cuts = before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before["add_prefix_space"] and not settings["normalizer"]
        self.added = [t["content"].encode() for t in settings["added_tokens"]]

    def whole(self, texts: list[bytes]) -> list[np.ndarray]:
        ids: list[np.ndarray] = []
        for first, last in slices(np.cumsum([0, *map(len, texts)]), TEXT_BYTES):
            found = self.tokenizer.encode_batch_fast([t.decode() for t in texts[first:last]], add_special_tokens=False)
            ids += [np.array(e.ids, np.int32) for e in found]
        return ids


def _cuts(data: np.ndarray) -> np.ndarray:
    """Where chunks end: a hash of the sixteen bytes before such a place is zero in its last bits."""
    mixed, factor = _BYTES[data], _MULTIPLIER
    for width in (1, 2, 4, 8):
        mixed[width:] += mixed[:-width] * np.uint64(factor)
        factor = factor * factor % (1 << 64)
    places = np.flatnonzero(mixed >> np.uint64(40) & np.uint64(CHUNK_BYTES - 1) == 0) + 1
    places = places[places < len(data)]
    return places[data[places] & 0xC0 != 0x80]  # never inside a character


def _spaced_words(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where a space begins a word, as a visible character of the same text follows; texts end at ``bounds``."""
    last = np.zeros(len(data) + 1, bool)
    last[bounds - 1] = True
    return np.flatnonzero((data[:-1] == 32) & _VISIBLE[data[1:]] & ~last[: len(data) - 1])


def _word_bounds(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """``bounds`` and all places between them where words are sure to begin, whatever stands around them."""
    ends, kinds = _ENDS[data[:-1]], _KINDS[data[1:]]
    begins = np.zeros(len(data) + 1, bool)
    begins[1:-1] = (ends != 0) & (kinds != 0) & (ends != kinds)
    begins[_spaced_words(data, bounds)] = begins[bounds] = True
    return np.flatnonzero(begins)


class _Memory:
    """Tokens of the chunks that a task has met, and of the words in them."""

    def __init__(self, encoder: _Encoder) -> None:
        self.encoder, self.known, self.size = encoder, {}, 0
        self.words, self.older_words = {}, {}

    def tokens(self, chunks: list[bytes]) -> list[np.ndarray]:
        """The tokens of each chunk by itself; only new ones are encoded."""
        if self.size > REMEMBERED_BYTES:
            self.known, self.size = {}, 0
        names = [hashlib.blake2b(c, digest_size=16).digest() for c in chunks]
        new = {n: c for n, c in zip(names, chunks, strict=True) if n not in self.known}
        for name, ids in zip(new, self._encoded([*new.values()]), strict=True):
            self.known[name] = ids
            self.size += ids.nbytes + 200
        return [self.known[n] for n in names]

    def _encoded(self, chunks: list[bytes]) -> list[np.ndarray]:
        """Chunks are put together from words, as the library takes most of the time and words come again and again."""
        if not chunks:
            return []
        raw, bounds = b"".join(chunks), np.cumsum([0, *map(len, chunks)])
        places = _word_bounds(np.frombuffer(raw, np.uint8), bounds)
        words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(places) - 1, [None, pa.py_buffer(places), pa.py_buffer(raw)]).dictionary_encode()
        found = self._tokens_of_words(words.dictionary.to_numpy(zero_copy_only=False).tolist())
        lengths, at = np.fromiter(map(len, found), np.int64, len(found)) // 4, words.indices.to_numpy()
        ids = gather_runs(np.frombuffer(b"".join(found), np.int32), (np.cumsum(lengths) - lengths)[at], lengths[at])
        ends = np.append(0, np.cumsum(lengths[at]))[np.searchsorted(places, bounds)]
        return [ids[a:b].copy() for a, b in zip(ends[:-1], ends[1:], strict=True)]

    def _tokens_of_words(self, words: list[bytes]) -> list[bytes]:
        """The tokens of distinct words, each as the bytes of its ids."""
        if 250 * len(self.words) > REMEMBERED_BYTES:
            self.words, self.older_words = {}, self.words
        new = []
        for word in words:
            if word not in self.words:
                ids = self.older_words.get(word)
                if ids is None:
                    new.append(word)
                else:
                    self.words[word] = ids
        together = [word for word in new if word[0] == 32 and len(word) > 1 and _VISIBLE[word[1]]]
        for first, last in slices(np.cumsum([0, *map(len, together)]), TEXT_BYTES):
            self._remember_together(together[first:last])
        alone = [word for word in new if word not in self.words]
        self.words |= zip(alone, (ids.tobytes() for ids in self.encoder.whole(alone)), strict=True)
        return [self.words[word] for word in words]

    def _remember_together(self, words: list[bytes]) -> None:
        """Encode words as one text, which is faster, and deal out its tokens, if none belongs to two words."""
        ids = self.encoder.whole([b"".join(words)])[0]
        edges = np.concatenate([[0], np.cumsum(self.encoder.vocabulary.lengths[ids])])
        ends = np.cumsum([0, *map(len, words)])
        at = np.searchsorted(edges, ends)
        if np.array_equal(edges[np.minimum(at, len(ids))], ends):
            raw, at = ids.tobytes(), (at * 4).tolist()
            self.words |= ((word, raw[a:b]) for word, a, b in zip(words, at[:-1], at[1:], strict=True))

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
        """The ids of the texts ``data[bounds[i]:bounds[i + 1]]``."""
        raw, encoder = data.tobytes(), self.encoder
        texts = [raw[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        if not encoder.cuts or not raw:
            return encoder.whole(texts)
        places = np.unique(np.concatenate([_cuts(data), bounds]))
        chunks = self.tokens([raw[a:b] for a, b in zip(places[:-1], places[1:], strict=True)])
        words = _spaced_words(data, bounds)
        # A word that begins with the last byte of a chunk can't be told there.
        first = np.append(words, len(data))[np.searchsorted(words, places[:-1])]
        last = np.append(-1, words)[np.searchsorted(words, places[1:] - 1)]

        # Inside a chunk, tokens from its first word to its last are right. The rest, around each join, is encoded anew.
        parts: list[list] = []
        at = np.searchsorted(places, bounds)
        for a, b in zip(at[:-1], at[1:], strict=True):
            pieces, done = [], int(places[a])
            for k in range(a, b):
                start = int(places[k]) if k == a else int(first[k])
                end = int(places[k + 1]) if k == b - 1 else int(last[k])
                if start < end:
                    inner = self._between(chunks[k], start - int(places[k]), end - int(places[k]))
                    if inner is not None:
                        pieces += [raw[done:start], inner]
                        done = end
            parts.append([*pieces, raw[done : int(places[b])]])
        joins = [p for text in parts for p in text if isinstance(p, bytes) and p]
        again = iter(self.tokens(joins))
        found = [[next(again) if isinstance(p, bytes) else p for p in text if not isinstance(p, bytes) or p] for text in parts]
        ids = [np.concatenate(f) if f else np.zeros(0, np.int32) for f in found]
        odd = [i for i, t in enumerate(texts) if any(a in t for a in encoder.added)]
        for i, right in zip(odd, encoder.whole([texts[i] for i in odd]), strict=True):
            ids[i] = right
        return ids

    def _between(self, ids: np.ndarray, start: int, end: int) -> np.ndarray | None:
        """The tokens of a chunk from byte ``start`` to ``end``, if tokens begin and end there."""
        edges = np.concatenate([[0], np.cumsum(self.encoder.vocabulary.lengths[ids])])
        a, b = np.searchsorted(edges, (start, end))
        return ids[a:b] if edges[a] == start and edges[b] == end else None


def _encode(batches: Iterator[pa.RecordBatch], encoder: Broadcast, decoded: bool) -> Iterator[pa.RecordBatch]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks run side by side already
    memory = _Memory(pickle.loads(encoder.value))
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        for first, last in slices(offsets):
            bounds = offsets[first : last + 1]
            ids = memory.encode(data[bounds[0] : bounds[-1]], bounds - bounds[0])
            ends = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
            columns = {"id": batch.column("id")[first:last], "ids": pa.ListArray.from_arrays(ends, pa.array(np.concatenate(ids), pa.int32()))}
            if decoded:
                columns["text"] = pa.array([memory.encoder.vocabulary.text(i) for i in ids], pa.string())
            yield pa.RecordBatch.from_pydict(columns)
    give_back_memory()


def _decode(batches: Iterator[pa.RecordBatch], vocabulary: Broadcast) -> Iterator[pa.RecordBatch]:
    known = pickle.loads(vocabulary.value)
    for batch in batches:
        ids = batch.column("ids")
        texts = [known.text(x.values.to_numpy()) if x.is_valid else None for x in ids]
        yield pa.RecordBatch.from_arrays([batch.column("id"), ids, pa.array(texts, pa.string())], ["id", "ids", "text"])
