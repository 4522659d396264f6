"""Byte-pair ids against the tiktoken library, and exact round trips, on texts made up for the test."""

import os
import random
import sys
import unicodedata

import numpy as np
import pytest
import tiktoken

from reelstat.llm import byte_pairs

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def library(vocabulary):
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=byte_pairs.read_ranks(vocabulary), special_tokens={})


def ids(data):
    return np.frombuffer(data, dtype="<u4").tolist()


def test_every_character_and_random_texts(vocabulary, library):
    encoder = byte_pairs.PieceEncoder(byte_pairs.read_ranks(vocabulary))
    every = [chr(c) for c in range(sys.maxunicode + 1) if unicodedata.category(chr(c)) not in ("Cn", "Cs")]
    for start in range(0, len(every), 4096):
        text = "a".join(every[start:start + 4096])
        assert ids(encoder.encode(text)) == library.encode_ordinary(text), hex(start)
    rng = random.Random(3)
    signs = "aaabcdeéßж漢🙂 \n\t\x0b\x1c\x85 '''stm.,!129٣"
    for _ in range(3000):
        text = "".join(rng.choice(signs) for _ in range(rng.randrange(60)))
        assert ids(encoder.encode(text)) == library.encode_ordinary(text), repr(text)


def test_long_texts_are_cut_between_pieces(vocabulary, library, monkeypatch):
    monkeypatch.setattr(byte_pairs, "_BLOCK_CHARS", 7)
    monkeypatch.setattr(byte_pairs, "_KEPT_BYTES", 900)
    encoder = byte_pairs.PieceEncoder(byte_pairs.read_ranks(vocabulary))
    for text in ("it's  a   long\n\n text, isn't it?  " * 50, "x" * 5000, " " * 5000, "ab" * 40_000 + " end"):
        assert ids(encoder.encode(text)) == library.encode_ordinary(text)


def test_documents_survive_encoding_and_decoding(spark, vocabulary, library):
    texts = ["plain words, it's 12 o'clock", None, "", " \n\t two\x1cgaps \x85 ", "<|endoftext|> inside", "漢字 and кириллица",
             "word " * 20_000, "plain words, it's 12 o'clock"]
    rows = [(i % 7, text, b"clash") for i, text in enumerate(texts)] + [(None, "no id", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids binary")
    encoded = byte_pairs.encode_texts(docs, vocabulary)
    found = byte_pairs.decode_texts(encoded, vocabulary).collect()
    expected = [(doc_id, library.encode_ordinary(text or ""), (text or "").encode()) for doc_id, text, _ in rows]
    assert sorted(((r.doc_id, ids(r["ids"]), bytes(r.decoded)) for r in found), key=str) == sorted(expected, key=str)
    assert byte_pairs.decode_texts(byte_pairs.encode_texts(docs.limit(0), vocabulary), vocabulary).count() == 0
