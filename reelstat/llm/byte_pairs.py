"""Encode texts by byte-level byte-pair merges, and decode them.

A split pattern cuts a text into pieces, and the bytes of each piece are merged
pair by pair, the pair of the lowest rank first and the leftmost of equal ones.
A segment tree over the byte positions of a piece holds that pair at its root,
so each merge costs a few updates on the way up, however long the piece is.

What counts as a letter or digit follows the Unicode version of the ``regex``
package.  Texts in letters newer than the Unicode version of another encoder
may be cut differently there.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the vocabulary's texts were cut into pieces: endings, letters, digits, other signs, white space.
PIECES = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
          r"|\p{White_Space}+(?![^\p{White_Space}])|\p{White_Space}+")
#: Long texts are cut into blocks of about so many characters.
_BLOCK_CHARS = 1 << 19
#: An encoder sets its pieces aside when they take this many bytes, and forgets those set aside before.
_KEPT_BYTES = 1 << 25
_NO_PAIR = 1 << 62
_GAP = regex.compile(r"[^\p{White_Space}]\p{White_Space}")


def read_ranks(vocabulary: bytes) -> dict[bytes, int]:
    """Ranks of byte sequences from lines of a Base64 sequence and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in vocabulary.splitlines() if line)}


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of a piece: a known piece is one id, any other is merged from its bytes."""
    if piece in ranks:
        return [ranks[piece]]
    count, rank_of = len(piece), ranks.get
    size = 1 << (count - 1).bit_length()
    # A part spans from its start to after[start]; before[start] is where the part on its left starts.
    after, before = list(range(1, count + 1)), list(range(-1, count))
    ids = [ranks[piece[start:start + 1]] for start in range(count)]
    # A leaf holds the rank and position of the pair that starts there: the smallest is the leftmost of the lowest rank.
    tree = [_NO_PAIR] * (2 * size)
    for start in range(count - 1):
        rank = rank_of(piece[start:start + 2])
        if rank is not None:
            tree[size + start] = rank * size + start
    for node in range(size - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right

    while tree[1] != _NO_PAIR:
        rank, start = divmod(tree[1], size)
        ids[start], gone = rank, after[start]
        middle = after[start] = after[gone]
        before[middle] = start
        changed = [(gone, None), (start, rank_of(piece[start:after[middle]]) if middle < count else None)]
        if start:
            changed.append((before[start], rank_of(piece[before[start]:middle])))
        for place, rank in changed:
            node = size + place
            least = tree[node] = _NO_PAIR if rank is None else rank * size + place
            while node > 1:
                beside = tree[node ^ 1]
                if beside < least:
                    least = beside
                node >>= 1
                if tree[node] == least:
                    break
                tree[node] = least
    found, start = [], 0
    while start < count:
        found.append(ids[start])
        start = after[start]
    return found


class PieceEncoder(dict):
    """Maps a piece to its ids as little-endian 32-bit numbers; each distinct piece is merged once."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PIECES):
        super().__init__()
        self.ranks, self.pieces, self.held, self.aside = ranks, regex.compile(pattern), 0, {}

    def __missing__(self, piece: str) -> bytes:
        found = self.aside.get(piece)
        if found is None:
            ids = merge_bytes(piece.encode(), self.ranks)
            found = struct.pack(f"<{len(ids)}I", *ids)
        self.held += len(piece) + len(found) + 150
        self[piece] = found
        return found

    def encode(self, text: str) -> bytes:
        found, start = [], 0
        while start < len(text):
            # No piece runs from a sign that is not white space into white space, so blocks end there.
            gap = _GAP.search(text, start + _BLOCK_CHARS)
            end = gap.start() + 1 if gap else len(text)
            found.append(b"".join(map(self.__getitem__, self.pieces.findall(text, start, end))))
            start = end
            if self.held > _KEPT_BYTES:
                self.aside, self.held = dict(self), 0
                self.clear()
        return b"".join(found)


def encode_texts(docs: DataFrame, vocabulary: bytes, pattern: str = PIECES) -> DataFrame:
    """``doc_id, ids`` for each row: the ids of its whole text as little-endian 32-bit numbers.

    ``vocabulary`` is the content of a rank file; texts that look like special
    tokens are ordinary text.  ``pattern`` must end a piece where white space
    follows another sign.  Null and empty texts have no ids; every row gives
    one row, repeated rows too.  Only ``doc_id`` and ``text`` are read.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(read_ranks(vocabulary), pattern)
        for batch in batches:
            ids = [encoder.encode(text.as_py() or "") for text in batch.column("text")]
            yield pa.record_batch([batch.column("doc_id"), pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encode, "doc_id long, ids binary")


def decode_texts(encoded: DataFrame, vocabulary: bytes) -> DataFrame:
    """``doc_id, ids, decoded`` for each row of ``doc_id, ids``: the bytes that the ids stand for.

    Null ids stay null; an id that the vocabulary lacks is an error.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = {rank: token for token, rank in read_ranks(vocabulary).items()}
        for batch in batches:
            decoded = [None if ids is None else b"".join(map(tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))
                       for ids in batch.column("ids").to_pylist()]
            yield pa.record_batch([batch.column("doc_id"), batch.column("ids"), pa.array(decoded, pa.binary())],
                                  names=["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, decoded binary")
