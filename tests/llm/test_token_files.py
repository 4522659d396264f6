"""Token files: exact round trips of ranks and of documents made up for the test."""

import json
import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from reelstat.llm import token_files

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ranks_survive_packing():
    ranks = np.array([0, 1, 255, 256, 65_535, 65_536, 2 ** 24, 2 ** 32 - 1, 7], dtype=np.uint32)
    for count in range(len(ranks) + 1):
        assert token_files.unpack(*token_files.pack(ranks[:count]), count).tolist() == ranks[:count].tolist()


def test_pieces_pack_like_the_whole(monkeypatch):
    monkeypatch.setattr(token_files, "PIECE_IDS", 8)
    ranks = np.random.default_rng(2).integers(0, 2 ** 32, 61, dtype=np.uint32) >> np.arange(61, dtype=np.uint32) % 32
    packer = token_files.Packer()
    for part in np.split(ranks, [1, 4, 4, 31, 60]):
        packer.add(part)
    control, data = (b"".join(sections) for sections in packer.finish())
    assert (control, data) == token_files.pack(ranks)
    assert np.concatenate(list(token_files.unpack_pieces(control, data, 61))).tolist() == ranks.tolist()


def test_documents_survive_the_files(spark):
    texts = ["plain words, it's 12 o'clock", None, "", " \n\t two\x1cgaps \x85 ", "<|endoftext|> inside", "漢字 and кириллица",
             "word " * 20_000, "a b " * 1_200_000, "plain words, it's 12 o'clock"]
    docs = spark.createDataFrame([(50 - i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(3)
    tokenizer, start, expected = Tokenizer.from_file(VOCABULARY), 0, []
    for i, text in reversed(list(enumerate(texts))):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((50 - i, start, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes())))
        start += len(ids)
    found = token_files.tokens_on_disk(docs, VOCABULARY, 2)
    assert [tuple(r) for r in found.orderBy("doc_id").collect()] == expected
    assert token_files.tokens_on_disk(docs.limit(0), VOCABULARY, 2).count() == 0


def test_rows_pack_one_by_one():
    counts = np.array([1, 4, 0, 7, 2, 3])
    ranks = np.random.default_rng(3).integers(0, 2 ** 32, counts.sum(), dtype=np.uint32) >> np.arange(17, dtype=np.uint32)
    places = token_files.row_places(counts)
    together = token_files.pack(ranks, places)
    alone = [token_files.pack(row) for row in np.split(ranks, np.cumsum(counts)[:-1])]
    assert together == tuple(b"".join(sections) for sections in zip(*alone))
    assert token_files.unpack(*together, len(ranks), places).tolist() == ranks.tolist()


@pytest.mark.parametrize("prefix", [False, True])
def test_cut_texts_keep_their_ids(prefix):
    # Made-up texts of signs that begin, end or join words.
    signs = [*"ab Z19'.,-\n\t\r\x0b\x1c\x85\xa0　 ​é×ñ漢кा́😀", "'s", "'ve", " '", "  ", "<|endoftext|>"]
    picked = np.random.default_rng(4).integers(0, len(signs), (6_000, 12))
    texts = ["".join(signs[i] for i in row[:n % 13]) for n, row in enumerate(picked)]
    vocabulary = json.loads(Path(VOCABULARY).read_bytes())
    vocabulary["pre_tokenizer"]["add_prefix_space"] = prefix
    words = token_files.WordTokenizer(json.dumps(vocabulary).encode())
    assert words.encode(pa.array(["", ""]))[1].tolist() == [0, 0]
    ids, ends = words.encode(pa.array(texts))
    found = [part.tolist() for part in np.split(ids, ends[:-1])]
    assert found == [e.ids for e in words.tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_common_words_are_encoded_once():
    words = token_files.WordTokenizer(Path(VOCABULARY).read_bytes())
    words.encode(pa.array(["кино и théâtre, 2 films", "漢字 and more"]))
    known = len(words.words)
    words.encode(pa.array(["more théâtre, и 2 films", None, "films and 2 films"]).fill_null(""))
    # Only the first word of a text lacks the space before it.
    assert set(words.words[known:].to_pylist()) == {"more", "films"}
