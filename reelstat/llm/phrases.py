"""Find words that occur together far more often than apart.

Every position of a text starts a suffix of up to ``longest`` words.  Equal
suffixes of a batch are added up where they are read, then all suffixes with
the same two leading words meet in one group.  There a multikey three-way
quicksort orders pointers to the suffixes word by word: the rows equal to a
pivot are the occurrences of one phrase, so their number is its count, and a
partition too small to hold a frequent phrase is left unsorted.

Phrases are then scored by how often their two halves occur without each other.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelstat.llm.wordhash import WordHasher, mix
from reelstat.session import materialize

LONGEST = 3
LEAST = 10
#: A phrase goes if a longer one that holds it has at least this many hundredths of its count.
COVERED_PERCENT = 50
TOP = 2000
UNKNOWN = "und"
#: Text is read in slices of about so many bytes, and suffixes are sorted in groups from about so many.
_SLICE_BYTES = 1 << 22
_GROUP_BYTES = 1 << 21
#: Suffixes meet by this many leading words; the counts of shorter phrases travel as records of their own.
_ROUTED = 2
_BLANK, _BREAK = 1, 2
_KIND = np.zeros(256, dtype=np.uint8)
_KIND[[0x20, 0x09]] = _BLANK
_KIND[[*b".,;:!?", 0x0A, 0x0B, 0x0C, 0x0D]] = _BREAK
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _joined(*values: bytes) -> list[pa.Scalar]:
    return [pa.scalar(value, pa.large_binary()) for value in values]


class Words:
    """The words of a text as numbers.

    ``ids`` numbers each word in ``names``, ``starts`` is its first byte, and
    ``piece`` counts the punctuation marks and line ends before it.
    """

    def __init__(self, data: np.ndarray):
        kind = _KIND[data]
        inside = np.concatenate([[False], kind == 0, [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.starts, sizes = edges[::2], edges[1::2] - edges[::2]
        ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        letters = _LOWER[data[inside[1:-1]]]
        coded = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(letters)]).dictionary_encode()
        self.ids = coded.indices.to_numpy().astype(np.int64)
        self.names = coded.dictionary
        self.piece = np.searchsorted(np.flatnonzero(kind == _BREAK), self.starts)

    def at(self, step: int) -> np.ndarray:
        """The word ``step`` places after each word in its piece, counted from 1; 0 where the piece ends."""
        found = np.zeros(len(self.ids), dtype=np.int64)
        rest = len(found) - step
        if rest > 0:
            found[:rest] = np.where(self.piece[step:] == self.piece[:rest], self.ids[step:] + 1, 0)
        return found


def _lines(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values, each with a line end, and where each value starts and the last one ends."""
    ended = pc.binary_join_element_wise(column.cast(pa.large_binary()).fill_null(b""), *_joined(b"\n", b""))
    offsets = np.frombuffer(ended.buffers()[1], dtype=np.int64)[ended.offset:ended.offset + len(ended) + 1]
    return np.frombuffer(ended.buffers()[2] or b"", dtype=np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def _packed(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    ).cast(pa.binary())


def _distinct(columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """One row of each combination of values, and how many rows have it."""
    code, room = columns[0], int(columns[0].max()) + 1
    for column in columns[1:]:
        size = int(column.max()) + 1
        if room * size >= 1 << 62:
            code = np.unique(code, return_inverse=True)[1]
            room = int(code.max()) + 1
        code, room = code * size + column, room * size
    _, first, count = np.unique(code, return_index=True, return_counts=True)
    return first, count


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    sizes = pc.binary_length(batch.column("text")).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    part = np.cumsum(sizes) // _SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(part)]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def suffix_counts(longest: int, groups: int):
    """A function from batches of ``lang, text`` to ``route, lang, suffixes, counts``.

    A row packs all suffixes of a slice that go to one group: one per line, and
    their counts as 32-bit numbers.  Single words and the number of all words
    (an empty line) come beside the suffixes of two words and more.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in (part for whole in batches for part in _slices(whole)):
            data, offsets = _lines(batch.column("text"))
            words = Words(data)
            if not len(words.ids):
                continue
            langs = batch.column("lang").dictionary_encode()
            lang = langs.indices.to_numpy()[np.searchsorted(offsets[1:], words.starts, side="right")].astype(np.int64)
            lang_hash = np.array([zlib.crc32(v.encode()) for v in langs.dictionary.to_pylist()], dtype=np.uint64)
            word_hash = np.concatenate([np.zeros(1, dtype=np.uint64), hasher.words(_lines(words.names)[0])])
            steps = [words.at(step) for step in range(longest)]
            everywhere = np.arange(len(lang))
            followed = np.flatnonzero(steps[1]) if longest > 1 else everywhere[:0]
            for used, rows in ((steps, followed), (steps[:1], everywhere), ([], everywhere)):
                if not len(rows):
                    continue
                first, n = _distinct([lang[rows], *(s[rows] for s in used)])
                rows = rows[first]
                route = lang_hash[lang[rows]]
                for step in used[:_ROUTED]:
                    route = mix(route + word_hash[step[rows]])
                route = (route % np.uint64(groups)).astype(np.int64)
                order = np.lexsort((route, lang[rows]))
                rows, route, n = rows[order], route[order], n[order]
                parts = [words.names.take(pa.array(s[rows] - 1, mask=s[rows] == 0)) for s in used]
                phrase = (pc.binary_join_element_wise(*parts, *_joined(b" "), null_handling="skip") if parts
                          else pa.array([b""] * len(rows), pa.large_binary()))
                lines, ends = _lines(phrase)
                cuts = np.flatnonzero((np.diff(route, prepend=-1) != 0) | (np.diff(lang[rows], prepend=-1) != 0))
                bounds = np.append(cuts, len(rows))
                yield pa.record_batch(
                    [pa.array(route[cuts]), langs.dictionary.take(pa.array(lang[rows[cuts]])), _packed(lines, ends[bounds]),
                     _packed(n.astype("<u4").view(np.uint8), 4 * bounds)], names=["route", "lang", "suffixes", "counts"])
    return count


def frequent_prefixes(keys: np.ndarray, weight: np.ndarray, least: int) -> tuple[np.ndarray, ...]:
    """Depth, one row and total weight of every prefix of the rows ``keys[:, i]`` that weighs at least ``least``.

    A row ends at its first 0, and such an end counts as a prefix too.  This is
    a multikey three-way quicksort to full depth.  All partitions are split in
    the same sweep: rows below, equal to and above each one's pivot.  Those
    equal move on to their next key; partitions lighter than ``least`` stop.
    """
    rows = np.arange(keys.shape[1])
    label, depth = np.zeros(len(rows), dtype=np.int64), np.zeros(1, dtype=np.int64)
    found = []
    while len(rows):
        starts = np.flatnonzero(np.diff(label, prepend=-1))
        part = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(rows)))
        key = keys[depth[part], rows]
        pivot = key[(starts + np.append(starts[1:], len(rows))) // 2]
        mine = pivot[part]
        label = 3 * part + (key >= mine) + (key > mine)
        order = np.argsort(label, kind="stable")
        rows, label = rows[order], label[order]
        starts = np.flatnonzero(np.diff(label, prepend=-1))
        sizes = np.diff(starts, append=len(rows))
        total = np.add.reduceat(weight[rows], starts)
        came_from, equal = label[starts] // 3, label[starts] % 3 == 1
        depth = depth[came_from]
        heavy = total >= least
        named = heavy & equal
        found.append((depth[named], rows[starts[named]], total[named], pivot[came_from[named]] == 0))
        depth = depth + equal
        goes_on = heavy & ~(equal & ((pivot[came_from] == 0) | (depth == len(keys))))
        keep = np.repeat(goes_on, sizes)
        rows, label, depth = rows[keep], label[keep], depth[goes_on]
    if not found:
        return tuple(np.empty(0, dtype=np.int64) for _ in range(4))
    return tuple(np.concatenate(column) for column in zip(*found))


def phrase_counts(docs: DataFrame, longest: int = LONGEST, least: int = LEAST) -> DataFrame:
    """``lang, phrase, words, n`` for each phrase of up to ``longest`` words that occurs ``least`` times or more.

    ``words`` counts the words of the phrase; the row with 0 words holds the
    number of all words of its language.  A-Z count as a-z, words end at blanks
    and tabs, and no phrase runs across ``. , ; : ! ?`` or a line end.  A null
    language counts as ``und``; null, empty and wordless texts add nothing, and
    repeated rows count as often as they occur.  Only ``lang`` and ``text`` are
    read.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN)).alias("lang"), "text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = 1 + size // _GROUP_BYTES
    records = texts.mapInArrow(suffix_counts(longest, groups),
                               "route long, lang string, suffixes binary, counts binary")

    def count(group: pa.Table) -> pa.Table:
        packed = [np.frombuffer(v.as_buffer(), dtype=np.uint8) for v in group.column("suffixes")]
        data = np.concatenate(packed)
        n = np.concatenate([np.frombuffer(v.as_buffer(), dtype="<u4") for v in group.column("counts")]).astype(np.int64)
        langs = group.column("lang").combine_chunks().dictionary_encode()
        held = [len(v.as_py()) // 4 for v in group.column("counts")]
        lang = np.repeat(langs.indices.to_numpy(), held)
        words = Words(data)
        sizes = np.bincount(words.piece, minlength=len(n))
        first = np.cumsum(sizes) - sizes
        keys = np.zeros((1 + longest, len(n)), dtype=np.int64)
        keys[0] = lang + 1
        for place in range(longest):
            has = sizes > place
            keys[1 + place, has] = words.ids[first[has] + place] + 1
        depth, row, total, ends = frequent_prefixes(keys, n, least)
        # Short prefixes are whole only as records of their own; longer ones as all rows that share them.
        length = np.where(ends, depth - 1, depth)
        whole = np.where(ends, length < _ROUTED, length >= _ROUTED)
        row, length, total = row[whole], length[whole], total[whole]
        phrases = [b" ".join([words.names[i - 1].as_py() for i in keys[1:1 + size, at]]).decode()
                   for at, size in zip(row, length)]
        return pa.table({"lang": langs.dictionary.take(pa.array(lang[row])), "phrase": pa.array(phrases, pa.string()),
                         "words": pa.array(length, pa.int32()), "n": pa.array(total)})

    return records.groupBy("route").applyInArrow(count, "lang string, phrase string, words int, n long")


def collocations(docs: DataFrame, longest: int = LONGEST, least: int = LEAST, covered_percent: int = COVERED_PERCENT,
                 top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` counts the phrase, ``l`` and ``r`` its two parts at the weakest cut,
    and ``n`` all words of the language.  ``score`` is a million times
    ``a * a / (l * r)``, rounded down: 1,000,000 if neither part occurs alone.
    Phrases that mostly occur inside a longer one are left out.  Equal scores
    are ranked by count, then by the bytes of the phrase.  Texts are read as in
    :func:`phrase_counts`; a table without frequent phrases gives no rows.
    """
    counts = materialize(phrase_counts(docs, longest, least), "phrase_counts")
    several = counts.where("words > 1")
    cuts = (
        several.select("lang", "phrase", "words", F.col("n").alias("a"),
                       F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
        .withColumn("left", F.expr("substring_index(phrase, ' ', cut)"))
        .withColumn("right", F.expr("substring_index(phrase, ' ', cut - words)"))
    )
    parts = counts.where("words > 0")
    scored = (
        cuts.join(parts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
        .join(parts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
        # Fifteen digits hold any count; their products need up to 37 and stay exact.
        .withColumn("score", F.expr("cast(a as decimal(15)) * cast(a as decimal(15)) * cast(1000000 as decimal(7))"
                                    " div (cast(l as decimal(15)) * cast(r as decimal(15)))"))
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("weakest"))
    )
    inner = several.where("words > 2").select(
        "lang", F.split("phrase", " ").alias("w"), "words", F.col("n").alias("longer"),
        F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("size"))
    inner = inner.select("lang", "longer", F.explode(F.expr(
        "transform(sequence(1, words - size + 1), i -> array_join(slice(w, i, size), ' '))")).alias("phrase"))
    covered = inner.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    ranked = (
        scored.join(covered, ["lang", "phrase"], "left")
        .where(F.coalesce(100 * F.col("longer") < covered_percent * F.col("a"), F.lit(True)))
        .select("lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.score")
    )
    # The best of many parts, then of few, then of all: no task orders a whole language.
    for shares in (512, 16, 1):
        best = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(shares))).orderBy(
            F.desc("score"), F.desc("a"), "phrase")
        ranked = ranked.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    totals = counts.where("words = 0").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
