"""Phrase counts and scores against plain Python counting, on texts made up for the test."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from reelstat.llm import phrases

SCHEMA = "doc_id long, text string, lang string, n string"


def brute_force(rows, longest, least, top):
    count, total = Counter(), Counter()
    for _, text, lang, _ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for size in range(1, longest + 1):
                count.update((lang, tuple(words[i:i + size])) for i in range(len(words) - size + 1))
    frequent = {key: a for key, a in count.items() if len(key[1]) > 1 and a >= least}
    covered = set()
    for (lang, phrase), longer in frequent.items():
        for size in range(2, len(phrase)):
            for i in range(len(phrase) - size + 1):
                if 2 * longer >= count[lang, phrase[i:i + size]]:
                    covered.add((lang, phrase[i:i + size]))
    found = []
    for (lang, phrase), a in frequent.items():
        if (lang, phrase) not in covered:
            halves = [(count[lang, phrase[:k]], count[lang, phrase[k:]]) for k in range(1, len(phrase))]
            score, _, left, right = min((10**6 * a * a // (x * y), k, x, y) for k, (x, y) in enumerate(halves))
            found.append((lang, -score, -a, " ".join(phrase).encode(), left, right))
    ranked, rank = [], Counter()
    for lang, score, a, phrase, left, right in sorted(found):
        rank[lang] += 1
        if rank[lang] <= top:
            ranked.append((lang, rank[lang], phrase.decode(), -a, left, right, total[lang], -score))
    return ranked


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    signs = [" ", " ", " ", " ", "  ", "\t", ". ", ",", "\n", "\x0b", " ? "]
    words = ["The", "the", "old", "Old", "mill", "é", "É", "漢字", "a-b", "x\x00y", "\x85", *map(str, range(20))]
    rows = [(i, "".join(rng.choice(words[:rng.choice([6, 31])]) + rng.choice(signs) for _ in range(rng.randrange(80))),
             rng.choice(["en", "en", "fr", None, ""]), None) for i in range(400)]
    rows += [(500 + i, "exact copies of one text, many of them", "en", None) for i in range(50)]
    return rows + [(600, None, "en", None), (601, "", None, None), (602, " .,\t", "xx", None), rows[3], rows[3],
                   (603, "very long " * 30_000, "fr", None), (604, "y" * 300_000, "fr", None)]


@pytest.mark.parametrize("longest, least, top", [(3, 10, 2000), (4, 3, 40), (2, 10, 5)])
def test_same_as_counting_everything(spark, rows, monkeypatch, longest, least, top):
    monkeypatch.setattr(phrases, "_GROUP_BYTES", 1 << 16)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = phrases.collocations(docs, longest, least, top=top).orderBy("lang", "rank").collect()
    assert [tuple(r) for r in found] == brute_force(rows, longest, least, top)


def test_no_texts(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    assert phrases.collocations(docs.limit(0)).count() == 0
    assert phrases.collocations(docs.where("doc_id in (600, 601, 602)")).count() == 0


def test_prefixes_of_sorted_rows():
    rng = np.random.default_rng(2)
    keys = np.sort(rng.integers(0, 5, (3, 2000)), axis=0)[::-1].copy()
    keys[0] += 1
    weight = rng.integers(1, 4, 2000)
    expected = Counter()
    for row, n in zip(keys.T.tolist(), weight.tolist()):
        prefix = ()
        for key in row:
            prefix += (key,)
            expected[prefix] += n
            if not key:
                break
    depth, row, total, ends = phrases.frequent_prefixes(keys, weight, 30)
    found = {tuple(keys[:d + 1, i].tolist()): n for d, i, n in zip(depth, row, total)}
    assert found == {prefix: n for prefix, n in expected.items() if n >= 30}
    assert (ends == (keys[depth, row] == 0)).all()
