from __future__ import annotations

import json
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from reefcat.llm import bpe


@pytest.fixture(scope="module")
def definition() -> str:
    """A tokenizer that also has a token of two spaces, so what follows spaces matters."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        settings = json.load(file)
    model = settings["model"]
    model["vocab"]["ĠĠ"] = 50257
    model["merges"].insert(0, ["Ġ", "Ġ"] if isinstance(model["merges"][0], list) else "Ġ Ġ")
    return json.dumps(settings)


def test_joined_chunks_equal_the_library(definition, monkeypatch):
    monkeypatch.setattr(bpe, "CHUNK_BYTES", 16)  # many joins
    monkeypatch.setattr(bpe, "REMEMBERED_BYTES", 5000)  # and a memory that often starts anew
    rng = random.Random(6)
    passage = "the same passage, with  two spaces and a word in many texts. " * 3
    texts = ["x  <|endoftext|> y", "", "   ", "a" * 5000, " é　 中" * 300, passage, "q" + passage, passage + "\n\n  z"]
    texts += ["".join(rng.choices(" \n\tab'sté　中1.", k=200)) for _ in range(300)]
    library = Tokenizer.from_str(definition)
    memory = bpe._Memory(bpe._Encoder(definition))
    for k in range(0, len(texts), 50):
        raw = [t.encode() for t in texts[k : k + 50]]
        found = memory.encode(np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)]))
        assert [f.tolist() for f in found] == [library.encode(t, add_special_tokens=False).ids for t in texts[k : k + 50]]


def test_shared_chunks_are_encoded_once(definition, monkeypatch):
    monkeypatch.setattr(bpe, "CHUNK_BYTES", 512)
    rng = random.Random(7)
    passage = " ".join("".join(rng.choices("abcdefg", k=6)) for _ in range(5000)).encode()
    memory = bpe._Memory(bpe._Encoder(definition))
    memory.encode(np.frombuffer(passage, np.uint8), np.array([0, len(passage)]))
    before = len(memory.known)
    shifted = b"something else first " + passage
    memory.encode(np.frombuffer(shifted, np.uint8), np.array([0, len(shifted)]))
    assert before > 50 and len(memory.known) - before < 5


def _encoded_bytes(memory: bpe._Memory, texts: list[bytes]) -> int:
    """How many bytes the library gets while ``texts`` are encoded, one after the other."""
    given, whole = [], memory.encoder.whole
    memory.encoder.whole = lambda parts: given.extend(map(len, parts)) or whole(parts)
    for text in texts:
        memory.encode(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
    return sum(given)


def test_a_word_is_encoded_once_whatever_follows_it(definition):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefg", k=8)) for _ in range(2000)]
    texts = [f"{end} ".join(words).encode() for end in ("", ",", ".", ":", ".\n", "'s", "|")]
    assert _encoded_bytes(bpe._Memory(bpe._Encoder(definition)), texts) < 1.2 * len(texts[0])


def test_frequent_words_stay_known_when_memory_is_full(definition, monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED_BYTES", 250 * 3000)
    rng = random.Random(9)
    frequent = ["".join(rng.choices("abcdefg", k=8)) for _ in range(2000)]
    rare = [["".join(rng.choices("hijklmn", k=8)) for _ in range(500)] for _ in range(20)]
    texts = [" ".join(rng.sample(frequent, 2000) + part).encode() for part in rare]
    assert _encoded_bytes(bpe._Memory(bpe._Encoder(definition)), texts) < 1.2 * 9 * (2000 + 20 * 500)
