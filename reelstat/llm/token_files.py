"""Write token ids of documents to compact binary files and read them back.

Ids are replaced by their frequency rank over the whole corpus, so the common
ones are small.  Ranks are stored in as many whole bytes as they need, one to
four; two bits per rank in a separate control section tell how many.  A reader
looks up four lengths per control byte in a table and gathers all ranks at once.

File layout, little-endian: ``RTOK``, number of documents, number of ids, number
of data bytes (64-bit each); ``doc_id`` and id count per document (64-bit each);
control bytes; data bytes.
"""

from __future__ import annotations

import codecs
import json
import os
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from reelstat.llm.shared_files import open_folder
from reelstat.session import materialize, run_dir

MAGIC = b"RTOK"
#: Texts are handed to the tokenizer in groups of up to this many bytes, short of a single longer text.
_GROUP_BYTES = 1 << 22
#: A tokenizer forgets its words when they take more bytes than this.
_BYTES_KEPT = 1 << 24
#: Largest number of ids in one file, short of a single longer document.
FILE_IDS = 1 << 25
#: Ranks are packed and unpacked in pieces of this many, a multiple of four.
PIECE_IDS = 1 << 20
_LENGTHS = np.array([[(byte >> (2 * i)) & 3 for i in range(4)] for byte in range(256)], dtype=np.uint8) + 1


def _extra_bytes(ranks: np.ndarray) -> np.ndarray:
    extra = (ranks > 0xFF).astype(np.uint8)
    return extra if ranks.itemsize <= 2 else extra + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)


def _used_bytes(extra: np.ndarray, width: int) -> np.ndarray:
    """Which bytes of ranks of ``width`` bytes are written, when each has so many beyond its first."""
    used = np.ones((len(extra), width), dtype=bool)
    for byte in range(1, width):
        used[:, byte] = extra >= byte
    return used.ravel()


def pack(ranks: np.ndarray, places: np.ndarray | None = None) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of an array of 16-bit or 32-bit ranks.

    ``places`` marks the quarters of control bytes that the ranks take, by default the first ones.
    """
    ranks = ranks.astype(f"<u{ranks.itemsize}", copy=False)
    extra = _extra_bytes(ranks)
    padded = np.zeros(-(-len(ranks) // 4) * 4 if places is None else len(places), dtype=np.uint8)
    padded[slice(len(ranks)) if places is None else places] = extra
    control = padded.view("<u4")
    # The lengths of four ranks, a byte each, move together into the lowest byte.
    control = (control | control >> 6 | control >> 12 | control >> 18).astype(np.uint8)
    return control.tobytes(), ranks.view(np.uint8)[_used_bytes(extra, ranks.itemsize)].tobytes()


def unpack(control: bytes, data: bytes, count: int, places: np.ndarray | None = None) -> np.ndarray:
    lengths = _LENGTHS[np.frombuffer(control, dtype=np.uint8)].ravel()[slice(count) if places is None else places]
    width = 2 if count and lengths.max() <= 2 else 4
    ranks = np.zeros(count * width, dtype=np.uint8)
    ranks[_used_bytes(lengths - 1, width)] = np.frombuffer(data, dtype=np.uint8)
    return ranks.view(f"<u{width}").astype("<u4", copy=False)


def row_places(counts: np.ndarray) -> np.ndarray:
    """The quarters of control bytes that ranks take when each row of so many ranks starts a new byte."""
    room = -(-counts // 4) * 4
    ends = np.cumsum(room)
    places = np.ones(room.sum(), dtype=bool)
    for back in (1, 2, 3):
        places[ends[room - counts >= back] - back] = False
    return places


def row_groups(ends: np.ndarray, most: int) -> Iterator[slice]:
    """Rows that follow each other and hold up to ``most`` together, or a single one that holds more.

    ``ends`` tells where each row ends.
    """
    start = 0
    while start < len(ends):
        limit = most + (ends[start - 1] if start else 0)
        end = max(start + 1, int(np.searchsorted(ends, limit, side="right")))
        yield slice(start, end)
        start = end


def binary_rows(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """One binary value per row from the numbers of all rows and where those of each row end."""
    offsets = np.concatenate([[0], ends * values.itemsize]).astype(np.int64)
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(values)])


def row_values(rows: pa.Array, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """The reverse of ``binary_rows``."""
    rows = rows.cast(pa.large_binary())
    _, offsets, data = rows.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[rows.offset:rows.offset + len(rows) + 1]
    values = np.frombuffer(data or b"", dtype=np.uint8)[offsets[0]:offsets[-1]].view(kind)
    return values, (offsets[1:] - offsets[0]) // values.itemsize


class Packer:
    """Packs arrays of ranks that follow each other, holding few of them unpacked."""

    def __init__(self) -> None:
        self.control, self.data, self.waiting, self.held = [], [], [], 0

    def add(self, ranks: np.ndarray) -> None:
        self.waiting.append(ranks)
        self.held += len(ranks)
        if self.held >= PIECE_IDS:
            # A control byte holds four ranks, so up to three wait for the next piece.
            self._pack(self.held - self.held % 4)

    def _pack(self, count: int) -> None:
        ranks = np.concatenate(self.waiting)
        for start in range(0, count, PIECE_IDS):
            control, data = pack(ranks[start:min(start + PIECE_IDS, count)])
            self.control.append(control)
            self.data.append(data)
        self.waiting, self.held = [ranks[count:].copy()], self.held - count

    def finish(self) -> tuple[list[bytes], list[bytes]]:
        """Control bytes and data bytes of all ranks, each in pieces."""
        if self.held:
            self._pack(self.held)
        return self.control, self.data


def unpack_pieces(control: bytes, data: bytes, count: int) -> Iterator[np.ndarray]:
    """The same ranks as ``unpack``, up to ``PIECE_IDS`` at a time."""
    used = 0
    for start in range(0, count, PIECE_IDS):
        part, size = control[start // 4:(start + PIECE_IDS) // 4], min(PIECE_IDS, count - start)
        end = used + int(_LENGTHS[np.frombuffer(part, dtype=np.uint8)].ravel()[:size].sum())
        yield unpack(part, data[used:end], size)
        used = end


#: How byte-level vocabularies write each byte: as itself if it can be seen in Latin-1, else as a character from U+0100 on.
_SEEN = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_SIGNS = "".join(chr(b if b in _SEEN else 256 + b - sum(s < b for s in _SEEN)) for b in range(256))


def _borders() -> np.ndarray:
    """Where texts may be cut, for each two bytes that follow each other, the second one times 256.

    1 stands for a cut between the two bytes, 2 for one before the first of them.
    """
    byte = np.arange(256)
    letter = (byte < 128) & (byte | 32 >= ord("a")) & (byte | 32 <= ord("z"))
    digit = (byte >= ord("0")) & (byte <= ord("9"))
    shown = (byte < 128) & ~np.isin(byte, [*range(9, 14), *range(28, 33)])
    kind = letter + 2 * digit
    cut = shown & shown[:, None] & (kind != kind[:, None])
    cut[ord("'"), letter] = False  # It may start an ending such as 's.
    cut |= shown[:, None] & np.isin(byte, [9, 10, 13, 32])
    # Some characters that start with the bytes C2, E1, E2 or E3 are white space.
    before = (byte == ord(" "))[:, None] & (shown | (byte > 0xC2) & ~np.isin(byte, [0xE1, 0xE2, 0xE3]))
    return (cut + 2 * before).astype(np.uint8).T.ravel()


class WordTokenizer:
    """Encodes texts with a byte-level BPE tokenizer, each distinct word only once while it is remembered.

    Such a tokenizer splits texts into letters, digits, other signs and white
    space, and never merges across these borders.  So texts can be cut at any of
    them, and the ids of a text are those of its parts in turn.  Cuts are made
    only where plain ASCII or a single space shows a border.  Texts with special
    tokens, and all texts if the tokenizer splits in another way, stay whole.
    """

    BORDERS = _borders()

    def __init__(self, vocabulary: bytes):
        self.tokenizer = Tokenizer.from_buffer(vocabulary)
        spec = json.loads(vocabulary)
        split = spec.get("pre_tokenizer") or {}
        self.cuts = (spec.get("normalizer") is None and split.get("type") == "ByteLevel"
                     and split.get("use_regex", True) and not split.get("add_prefix_space", True))
        self.special = "|".join(re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values())
        self._forget()

    def _forget(self) -> None:
        self.words, self.ids = pa.array([], pa.string()), pa.array([], pa.large_binary())

    def _cut(self, texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
        """The parts of all texts, and how many of them lie before each text and before the end."""
        _, offsets, data = texts.buffers()
        starts = np.frombuffer(offsets, dtype=np.int32)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(data or b"", dtype=np.uint8)[starts[0]:starts[-1]]
        starts = starts - starts[0]
        cut = np.zeros(len(data) + 1, dtype=bool)
        if self.cuts and len(data) > 1:
            found = self.BORDERS[data[1:].astype(np.uint16) << 8 | data[:-1]]
            # The first byte of a text says nothing about the text before it.
            found[starts[(starts > 0) & (starts < len(data))] - 1] = 0
            cut[1:-1] = found & 1
            cut[:-2] |= found > 1
            if self.special:
                for row in np.flatnonzero(pc.match_substring_regex(texts, self.special)):
                    cut[starts[row]:starts[row + 1]] = False
        cut[starts] = True
        at = np.flatnonzero(cut).astype(np.int32)
        parts = pa.StringArray.from_buffers(len(at) - 1, pa.py_buffer(at), pa.py_buffer(data))
        return parts, np.searchsorted(at, starts)

    def _ids_of(self, words: pa.StringArray) -> pa.Array:
        """The ids of each distinct word as little-endian 32-bit numbers; new words are remembered."""
        places = pc.fill_null(pc.index_in(words, value_set=self.words), -1).to_numpy().copy()
        new = words.filter(pa.array(places < 0))
        if len(new):
            if self.words.nbytes + new.nbytes > _BYTES_KEPT:
                self._forget()
                places[:], new = -1, words
            single = self._single(new)
            at = np.flatnonzero(places < 0)
            places[np.concatenate([at[single], at[~single]])] = np.arange(len(self.words), len(self.words) + len(new))
            single, others = new.filter(pa.array(single)), new.filter(pa.array(~single))
            found = self._merge(single) + [
                e.ids for e in self.tokenizer.encode_batch_fast(others.to_pylist(), add_special_tokens=False)]
            ids = np.fromiter(chain.from_iterable(found), dtype="<u4")
            self.words = pa.concat_arrays([self.words, single, others])
            self.ids = pa.concat_arrays([self.ids, binary_rows(ids, np.cumsum([len(i) for i in found]))])
        return self.ids.take(pa.array(places))

    def _single(self, words: pa.StringArray) -> np.ndarray:
        """Which words the tokenizer surely does not split: Latin letters, after a space or not."""
        if not self.cuts:
            return np.zeros(len(words), dtype=bool)
        single = pc.match_substring_regex(words, "^ ?[A-Za-zÀ-ÖØ-öø-ɏ]+$").to_numpy(zero_copy_only=False)
        if self.special:
            single &= ~pc.match_substring_regex(words, self.special).to_numpy(zero_copy_only=False)
        return single

    def _merge(self, words: pa.StringArray) -> list[list[int]]:
        """The ids of words that are not split: only the tokenizer's merges are left to do."""
        if not len(words):
            return []
        signs, _ = codecs.charmap_decode("\n".join(words.to_pylist()).encode(), "strict", _BYTE_SIGNS)
        merge = self.tokenizer.model.tokenize
        return [[token.id for token in merge(word)] for word in signs.split(_BYTE_SIGNS[ord("\n")])]

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, none of them null, and where those of each text end."""
        parts, rows = self._cut(texts)
        coded = parts.dictionary_encode()
        ids, ends = row_values(self._ids_of(coded.dictionary).take(coded.indices), "<u4")
        return ids, np.concatenate([[0], ends])[rows[1:]]


@lru_cache(maxsize=1)
def worker_tokenizer(vocabulary: bytes) -> WordTokenizer:
    """The tokenizer of this process; the tasks that it runs share it and the words it knows."""
    # Tasks already keep all cores busy.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordTokenizer(vocabulary)


def tokenize(docs: DataFrame, vocabulary: bytes, end_id: int) -> DataFrame:
    """``doc_id, ids``: the token ids of each whole text as little-endian numbers, ``end_id`` last.

    Numbers have 16 bits if the vocabulary allows it, else 32.
    """
    kind = id_type(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = worker_tokenizer(vocabulary)
        for batch in batches:
            texts = pc.fill_null(batch.column("text"), "")
            for rows in row_groups(np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64), _GROUP_BYTES):
                ids, ends = tokenizer.encode(texts[rows].cast(pa.string()))
                ids = np.insert(ids.astype(kind), ends, end_id)
                ends += np.arange(1, len(ends) + 1)
                yield pa.record_batch([batch.column("doc_id")[rows], binary_rows(ids, ends).cast(pa.binary())],
                                      names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        encode, "doc_id long, ids binary")


def id_type(vocabulary: bytes) -> str:
    return "<u2" if Tokenizer.from_buffer(vocabulary).get_vocab_size() <= 1 << 16 else "<u4"


def frequency_order(tokens: DataFrame, kind: str) -> np.ndarray:
    """All ids that occur in ``tokens``, the most frequent first; ties go to the smaller id."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, dtype=np.int64)
        for batch in batches:
            ids, ends = row_values(batch.column("ids"), kind)
            for start in range(0, len(ids), PIECE_IDS):
                found = np.bincount(ids[start:start + PIECE_IDS])
                if len(found) > len(seen):
                    seen = np.concatenate([seen, np.zeros(len(found) - len(seen), dtype=np.int64)])
                seen[:len(found)] += found
        used = np.flatnonzero(seen)
        yield pa.record_batch([pa.array(used, pa.int64()), pa.array(seen[used], pa.int64())], names=["id", "n"])

    found = tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    return found.sort_values(["n", "id"], ascending=[False, True])["id"].to_numpy(dtype=np.uint32)


def write_token_files(tokens: DataFrame, folder: str, order: np.ndarray, kind: str) -> DataFrame:
    """Write ``tokens`` to files in ascending ``doc_id`` order, null first.

    Returns ``path, part, piece, n_docs, n_ids``, one row per file; files follow
    each other by ``part`` and ``piece``.  A task that is run again writes new
    files, and only those of the run that succeeded are in the result.
    """
    rank = np.zeros(int(order.max()) + 1 if len(order) else 1, dtype=kind)
    rank[order] = np.arange(len(order), dtype=kind)

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, ends = row_values(batch.column("ids"), kind)
            counts = np.diff(ends, prepend=0)
            for rows in row_groups(ends, PIECE_IDS):
                ranks, count = rank[ids[ends[rows][0] - counts[rows][0]:ends[rows][-1]]], counts[rows]
                control, data = (np.frombuffer(part, dtype=np.uint8) for part in pack(ranks, row_places(count)))
                sizes = np.concatenate([[0], np.cumsum(_extra_bytes(ranks) + 1, dtype=np.int64)])[np.cumsum(count)]
                yield pa.record_batch([batch.column("doc_id")[rows], pa.array(count, pa.int64()),
                                       binary_rows(control, np.cumsum(-(-count // 4))).cast(pa.binary()),
                                       binary_rows(data, sizes).cast(pa.binary())],
                                      names=["doc_id", "n_ids", "control", "data"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = open_folder(folder)
        system.create_dir(base, recursive=True)
        part, piece = TaskContext.get().partitionId(), 0
        docs, counts, packer, total = [], [], Packer(), 0

        def flush() -> pa.RecordBatch:
            path = f"{base}/{part:06d}-{piece:06d}-{uuid.uuid4().hex}.rtok"
            control, data = packer.finish()
            ids, numbers = (np.concatenate(parts).astype("<i8") for parts in (docs, counts))
            with system.open_output_stream(path) as out:
                out.write(MAGIC + np.array([len(ids), total, sum(map(len, data))], dtype="<i8").tobytes())
                out.write(ids.tobytes() + numbers.tobytes())
                for section in (*control, *data):
                    out.write(section)
            return pa.record_batch([pa.array([v]) for v in (path, part, piece, len(ids), total)],
                                   names=["path", "part", "piece", "n_docs", "n_ids"])

        for batch in batches:
            count = batch.column("n_ids").to_numpy()
            for rows in row_groups(np.cumsum(count), PIECE_IDS):
                held = int(count[rows].sum())
                if docs and total + held > FILE_IDS:
                    yield flush()
                    piece, docs, counts, packer, total = piece + 1, [], [], Packer(), 0
                packed = (row_values(batch.column(name)[rows], "u1")[0] for name in ("control", "data"))
                docs.append(pc.fill_null(batch.column("doc_id")[rows], 0).to_numpy())
                counts.append(count[rows])
                packer.add(unpack(*packed, held, row_places(count[rows])))
                total += held
        if docs:
            yield flush()

    short = tokens.mapInArrow(shorten, "doc_id long, n_ids long, control binary, data binary")
    ordered = short.repartitionByRange("doc_id", F.xxhash64("data")).sortWithinPartitions("doc_id", "data")
    return materialize(ordered.mapInArrow(write, "path string, part long, piece long, n_docs long, n_ids long"),
                       "token_file_list")


def read_token_files(files: DataFrame, folder: str, order: np.ndarray) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of each document in the files.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the
    checksum of its ids as little-endian 32-bit numbers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, _ = open_folder(folder)
        for batch in batches:
            for path, first in zip(batch.column("path").to_pylist(), batch.column("first").to_pylist()):
                with system.open_input_stream(path) as source:
                    head = source.read(28)
                    n_docs, n_ids, n_data = np.frombuffer(head[4:], dtype="<i8").tolist()
                    if head[:4] != MAGIC:
                        raise ValueError(f"{path} is not a token file")
                    docs, counts = (np.frombuffer(source.read(8 * n_docs), dtype="<i8") for _ in range(2))
                    control, data = source.read(-(-n_ids // 4)), source.read(n_data)
                ends, sums, row, start = np.cumsum(counts), [0] * n_docs, 0, 0
                for ranks in unpack_pieces(control, data, n_ids):
                    ids, at = order[ranks].astype("<u4"), 0
                    while at < len(ids):
                        # A document may go on in the next piece.
                        end = min(len(ids), int(ends[row]) - start)
                        sums[row] = zlib.crc32(ids[at:end], sums[row])
                        at, row = end, row + (start + end == ends[row])
                    start += len(ids)
                yield pa.record_batch([pa.array(docs), pa.array(first + ends - counts), pa.array(counts),
                                       pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    # One row per file of up to 32 million ids: its order fits one task.
    before = F.sum("n_ids").over(Window.orderBy("part", "piece")) - F.col("n_ids")
    listed = materialize(files.withColumn("first", before), "token_file_starts")
    return listed.repartition(max(1, files.count()), "part", "piece").select("path", "first").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokens_on_disk(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Write the tokens of ``docs`` to files in the shared folder and describe what they hold.

    A null text counts as empty and still gets its end id.  Rows without an id
    come first and read back with id 0; repeated rows are written repeatedly.
    An empty table writes no file.
    """
    with open(tokenizer_file, "rb") as source:
        vocabulary = source.read()
    spark, kind = docs.sparkSession, id_type(vocabulary)
    path = run_dir(spark, "tokens")
    tokenize(docs, vocabulary, end_id).write.option("compression", "zstd").parquet(path)
    tokens = spark.read.parquet(path)
    order = frequency_order(tokens, kind)
    folder = run_dir(spark, "token_files")
    return read_token_files(write_token_files(tokens, folder, order, kind), folder, order)
