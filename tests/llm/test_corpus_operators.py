"""Corpus operators on small rows made up for the tests, against plain Python versions."""

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelstat.llm import (
    decontamination, language, mixing, near_duplicates, quality, sharding, toxicity, vector_search, web_archives,
)
from reelstat.llm.wordhash import WordHasher

SCHEMA = "doc_id long, text string, lang string, source string, size string"
WORDS = [f"{a}{b}" for a in "bdfglmnprst" for b in ("a", "el", "in", "or", "ux")]


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, odd and repeated rows; ``size`` clashes with a result column."""
    rows = [(i, prose(i, 60), "xx", f"s{i % 3}", "old") for i in range(40)]
    base = prose(1000, 200).split()
    for i in range(12):
        changed = list(base)
        changed[17 * i % 200] = "changed"
        rows.append((100 + i, " ".join(changed), "xx", "s0", "old"))
    rows += [(200, rows[3][1], None, None, None), (201, None, "xx", "s1", None), (202, "", "xx", None, None),
             (203, " \t\n", None, "s1", None), (204, "one two", None, "s2", None), (205, "One  TWO", None, "s2", None),
             (206, prose(77, 30_000), "xx", "s2", None), (None, prose(78, 50), "xx", "s2", None), rows[5], rows[5]]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    size = min(5, len(words))
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if words else set()


def test_shingles_of_odd_texts():
    hasher = WordHasher()
    for text in ("", " ", "a", "a b c", "A b\tc\nd e F", "é" * 9, "x " * 400_000, "y" * 600_000 + " z"):
        assert len(hasher.shingles(np.frombuffer(text.encode(), dtype=np.uint8), 5)) == len(shingle_set(text))


def test_near_duplicate_groups_match_brute_force(docs):
    rows = docs.collect()
    sets = [shingle_set(r.text) for r in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                root[find(i)] = find(j)
    groups = defaultdict(list)
    for i in range(len(rows)):
        groups[find(i)].append(rows[i].doc_id)
    expected = Counter((r.doc_id, len(sets[i]), min((d for d in groups[find(i)] if d is not None), default=None))
                       for i, r in enumerate(rows))
    found = near_duplicates.near_duplicate_groups(docs).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in found) == expected
    assert all(r.kept == (r.doc_id is not None and r.doc_id == r.component_id) for r in found)
    kept = near_duplicates.one_per_group(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len(groups) and kept.where("doc_id = 5").count() == 1


def test_pairs_hidden_in_a_template_family_are_found(spark):
    """3,000 texts fill in one template and are 81 to 83% alike; 40 more are 85.4% like one of them each."""
    template = [f"w{i}" for i in range(12 * 19 * 5 + 4)]

    def fill(slots, names):
        words = list(template)
        for block, (slot, name) in enumerate(zip(slots, names)):
            words[5 * (19 * block + slot % 19) + 4] = f"{name}x{block}"
        return " ".join(words)

    # Polynomials of degree two agree in two blocks at most; the cubic term keeps the 40 apart from all but their twins.
    slots = [[i % 19 + i // 19 % 19 * b + i // 361 * b * b for b in range(12)] for i in range(3000)]
    rows = [(i, fill(slots[i], [i] * 12)) for i in range(3000)]
    rows += [(5000 + i, fill([s + b**3 * (b > 2) for b, s in enumerate(slots[i])], [i] * 3 + [5000 + i] * 9))
             for i in range(0, 3000, 75)]
    family = spark.createDataFrame(rows, "doc_id long, text string").repartition(8)
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(family).collect()}
    assert found == {i: i - 5000 if i >= 5000 else i for i, _ in rows}


def test_benchmark_hits_match_brute_force(spark, docs):
    texts = {r.doc_id: r.text for r in docs.collect()}
    passage = " ".join(texts[7].split()[10:40])
    items = [(1, passage.upper()), (2, "one two"), (3, None), (4, "..."), (5, prose(5555, 40)), (2, "one two")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    word = re.compile(decontamination.WORD)

    def words(text):
        return word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows = defaultdict(set)
    for item, text in items:
        w = words(text)
        n = min(13, len(w))
        for i in range(len(w) - n + 1 if n else 0):
            windows[tuple(w[i:i + n])].add(str(item))
    for r in decontamination.benchmark_hits(docs, benchmark).collect():
        w, hit, met = words(texts[r.doc_id]), set(), set()
        for n in {len(k) for k in windows}:
            for i in range(len(w) - n + 1):
                if tuple(w[i:i + n]) in windows:
                    hit |= set(range(i, i + n))
                    met |= windows[tuple(w[i:i + n])]
        assert (r.n_words, r.n_hit, r["items"]) == (len(w), len(hit), sorted(met))
        assert r.contaminated == (bool(hit) and 20 * len(hit) >= len(w))
    clean = decontamination.clean_documents(docs, benchmark)
    assert clean.columns == docs.columns and {7, 204, 205} & {r.doc_id for r in clean.collect()} == set()


def test_mix_reaches_targets(docs):
    rows = mixing.source_mix(docs.where("doc_id != 206 or doc_id is null")).collect()
    total = sum(r.size for r in rows)
    by_source = defaultdict(list)
    for r in rows:
        by_source[r.source].append(r)
    targets = {s: v[0].target for s, v in by_source.items()}
    assert abs(sum(targets.values()) - total) < 1e-6
    for members in by_source.values():
        assert members[0].source_size == sum(r.size for r in members)
        assert members[0].target <= 3 * members[0].source_size + 1e-9
        assert abs(sum(r.taken for r in members) - members[0].target) <= 200
        assert all(0 <= r.taken <= 3 * r.size for r in members)
    assert mixing.repeat_to_mix(docs).columns == docs.columns


def test_mix_repeats_each_row_as_planned(docs):
    rows = docs.where("doc_id != 206 or doc_id is null")
    planned = Counter()
    for r in mixing.source_mix(rows).collect():
        planned[r.doc_id] += r.repeats
    assert 0 in planned.values() and max(planned.values()) > 1
    assert Counter(r.doc_id for r in mixing.repeat_to_mix(rows).collect()) == +planned


def test_clamped_sources_hand_on_their_excess(spark):
    totals = spark.createDataFrame([("a", 100), ("b", 10), (None, 90)], "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(totals).collect()}
    # b may take 30 at most; the other 170 are shared 1 to 3.
    assert found == pytest.approx({"a": 42.5, "b": 30.0, None: 127.5})


def test_shards_are_even_and_gapless(docs):
    rows = sharding.place_rows(docs.where("doc_id != 206 or doc_id is null"), 4).collect()
    slots, sizes = defaultdict(list), Counter()
    for r in rows:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r["size"]
    assert len(rows) == docs.count() - 1 and set(slots) == {0, 1, 2, 3}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(r["size"] for r in rows)
    empty = next(r for r in rows if r.doc_id == 201)
    assert (empty["size"], empty.text_crc32) == (16, zlib.crc32(b""))


def test_languages_are_told_apart(spark):
    # Two invented languages with sounds of their own.
    def text(lang, seed):
        rng = random.Random(seed)
        return " ".join("".join(rng.choice(("ka", "ti", "ro") if lang == "k" else ("wu", "esh", "olm"))
                                for _ in range(3)) for _ in range(30))

    rows = [(i, text("kw"[i % 2], i), "kw"[i % 2]) for i in range(200)] + [(900, None, "k"), (901, "12 34", "w"), (902, "", None),
                                                                   (903, "\u00bd \u00b2 \u2167", None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_languages(frame.where("doc_id < 100 or doc_id >= 900"))
    found = {r.doc_id: r for r in language.predict_languages(frame, model).collect()}
    assert all(found[i].lang_pred == "kw"[i % 2] and found[i].accepted for i in range(200))
    assert all((found[i].lang_pred, found[i].score, found[i].accepted) == ("und", 0, False) for i in (900, 901, 902, 903))
    assert language.known_language_rows(frame, model).columns == frame.columns


def test_toxicity_and_quality_learn_from_labels(spark):
    # "grobnik" stands for an insult; shouted pages stand for bad quality.
    rows = [(i, prose(i, 40) + (" grobnik" if i % 4 == 0 else ""), "xx", "s", None) for i in range(400)]
    rows = [(i, text.upper() + "!!" * 20 if i % 5 == 0 else text, *rest) for i, text, *rest in rows] + [(999, None, None, None, None)]
    frame = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 5 != 0), int(i % 4 == 0)) for i in range(200)],
                                   "doc_id long, quality int, toxic int")
    toxic = {r.doc_id: r for r in toxicity.score_toxicity(frame, toxicity.fit_toxicity(frame, labels)).collect()}
    assert sum(toxic[i].predicted == (i % 4 == 0) for i in range(200, 400)) >= 190 and toxic[999].predicted == 0
    good = {r.doc_id: r for r in quality.score_quality(frame, quality.fit_quality(frame, labels)).collect()}
    assert sum(good[i].kept == (i % 5 != 0) for i in range(200, 400)) >= 190 and 0 <= good[999].score <= 1


def test_block_index_is_exact():
    rng = np.random.default_rng(1)
    vectors = [{int(t): float(rng.random()) for t in rng.choice(40, 4, replace=False)} for _ in range(500)]
    index = toxicity.BlockMaxIndex(vectors, 40)
    for query in vectors[:20]:
        close = np.array([sum(w * v.get(t, 0) for t, w in query.items()) for v in vectors])
        expected = [i for i in np.lexsort((np.arange(500), -close))[:10]]
        assert index.nearest(query, 10)[0].tolist() == expected


def test_nearest_vectors_of_few_rows_are_exact(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.standard_normal(8) * (1 + i % 3)]) for i in range(300)]
    odd = [(400, None), (420, [0.0] * 8), (440, [float("nan")] * 8), (460, [None] * 8), rows[20]]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    table = np.array([v for _, v in rows], dtype=np.float32).astype(float)
    found = defaultdict(list)
    for r in vector_search.nearest_vectors(frame, 20).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
    assert set(found) == set(range(0, 300, 20))
    for query, near in found.items():
        score = table @ table[query]
        score[query] = -np.inf
        assert len(set(near) & set(np.argsort(-score)[:20].tolist())) >= 19 and len(near) == 20


def test_nearest_vectors_of_many_lists(spark, monkeypatch):
    """Several column blocks, lists and passes; the sample holds only part of the rows."""
    monkeypatch.setattr(vector_search, "LIST_ROWS", 60)
    monkeypatch.setattr(vector_search, "SAMPLE", 500)
    monkeypatch.setattr(vector_search, "PASS_GROWTH", 4)
    rng = np.random.default_rng(4)
    table = rng.standard_normal((2400, 64)).astype(np.float32)
    table[1000:1100] = table[20]
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(table)], "vec_id long, embedding array<float>")
    found = defaultdict(list)
    for r in vector_search.nearest_vectors(frame, 20).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    exact, right = table.astype(float) @ table.astype(float).T, 0
    np.fill_diagonal(exact, -np.inf)
    assert set(found) == set(range(0, 2400, 20))
    for query, near in found.items():
        ids = [i for i, _ in near]
        assert len(set(ids)) == 20 and ids == sorted(ids, key=lambda i: (-round(exact[query, i], 9), i))
        assert [s for _, s in near] == pytest.approx(exact[query, ids])
        right += sum(s >= np.sort(exact[query])[-20] - 1e-9 for _, s in near)
    assert right >= 0.9 * 20 * len(found)
    assert [i for i, _ in found[20]] == list(range(1000, 1020))


def test_pages_survive_the_archive(spark):
    long = "<p>" + "é" * 600
    rows = [(1, "http://a/\r\nb", long), (2, None, long), (3, "u", "short"), (4, "u", "short"), (5, "u", None), (None, "u", long)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    expected = {(i, len((h or "").encode()), hashlib.sha1((h or "").encode()).hexdigest(),
                 "revisit" if h == long and i != 2 else "response", 2 if h == long and i != 2 else None) for i, _, h in rows}
    assert {tuple(r) for r in web_archives.archived_pages(pages).collect()} == expected


def test_empty_tables(spark, no_docs):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert mixing.source_mix(no_docs).count() == 0
    assert sharding.place_rows(no_docs).count() == 0
    assert near_duplicates.one_per_group(no_docs).count() == 0
    assert decontamination.benchmark_hits(no_docs, benchmark).count() == 0
    assert language.predict_languages(no_docs, language.fit_languages(no_docs)).count() == 0
    assert toxicity.score_toxicity(no_docs, toxicity.fit_toxicity(no_docs, labels)).count() == 0
    assert quality.score_quality(no_docs, quality.fit_quality(no_docs, labels)).count() == 0
    assert web_archives.archived_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vector_search.nearest_vectors(vectors, 20).count() == 0


def test_targets_equal_step_by_step_sharing(spark):
    """Sources of small mixes, many of them tied in size over weight, against clamping them one round at a time."""
    rng = random.Random(8)
    mixes = [[10, 20], [10, 20, 30], [0, 0], [7], [5, 0, 5]]
    mixes += [[rng.choice([0, 1, 10, 20, 30, 60, 90, 1000]) for _ in range(rng.randrange(1, 8))] for _ in range(20)]
    for sizes in mixes:
        weights = [1 + i % 3 for i in range(len(sizes))]
        expected, left, free = [0.0] * len(sizes), float(sum(sizes)), set(range(len(sizes)))
        while free:
            level = left / sum(weights[i] for i in free)
            full = {i for i in free if level * weights[i] > 3 * sizes[i]}
            for i in full or free:
                expected[i] = 3.0 * sizes[i] if full else level * weights[i]
            left -= sum(expected[i] for i in full)
            free = free - full if full else set()
        totals = spark.createDataFrame([(f"s{i}", n) for i, n in enumerate(sizes)], "source string, source_size long")
        found = {r.source: r.target for r in mixing.source_targets(totals.coalesce(1)).collect()}
        assert [found[f"s{i}"] for i in range(len(sizes))] == pytest.approx(expected), sizes
