"""Hard negatives against a search of all pairs, on vectors made up for the test."""

import math
import random

import numpy as np
import pytest

from reelstat.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def brute_force(rows, every):
    usable = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label, _ in rows
              if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)}
    found = []
    for anchor, (label, v) in usable.items():
        if anchor % every:
            continue
        scores = sorted((-sum(map(int.__mul__, v, w)), i, other) for i, (other, w) in usable.items() if i != anchor)
        for score, positive, _ in [s for s in scores if s[2] == label][:5]:
            near = [(-s, i) for s, i, other in scores if other != label and 80 * -score <= 100 * -s <= 100 * -score][:5]
            found += [(anchor, positive, rank, i, -score, s) for rank, (s, i) in enumerate(near, 1)]
    return sorted(found)


@pytest.mark.parametrize("width", [3, 70])
def test_same_as_comparing_all_pairs(spark, monkeypatch, width):
    for name, size in (("ANCHOR_BLOCK", 16), ("ROW_BLOCK", 100), ("_STEP", 5)):
        monkeypatch.setattr(hard_negatives, name, size)
    rng = np.random.default_rng(width)
    centres = rng.normal(size=(6, width))
    vectors = centres[rng.integers(0, 6, 900)] + rng.normal(size=(900, width)) * rng.choice([0.05, 0.6], (900, 1))
    vectors = np.round(vectors / np.linalg.norm(vectors, axis=1)[:, None], 2).astype(np.float32)
    rows = [(i, v.tolist(), random.Random(i).randrange(4), "clash") for i, v in enumerate(vectors)]
    rows += [(900 + i, rows[40][1], i % 4, None) for i in range(60)]
    odd = [None, [None] * width, [float("nan")] * width, [float("inf")] * width]
    rows += [(1000 + 10 * i, v, 1, None) for i, v in enumerate(odd)]
    rows += [(1040, rows[0][1], None, None), (1050, [0.0] * width, 2, None), (None, rows[1][1], 1, None)]
    found = hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), every=10)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, 10)


def test_few_rows_repeated_rows_and_none(spark):
    rows = [(0, [1.0, 0.5], 1, None), (1, [1.0, 0.25], 1, None), (2, [0.95], 2, None), (2, [0.95], 2, None)]
    frame = spark.createDataFrame(rows, SCHEMA)
    assert [tuple(r) for r in hard_negatives.hard_negatives(frame, every=100).collect()] == [(0, 1, 1, 2, 73728, 62208)]
    assert hard_negatives.hard_negatives(frame.limit(0), every=100).count() == 0


def test_threshold_join_keeps_every_pair_at_the_limit():
    rng = np.random.default_rng(1)
    queries, rows = (np.floor(rng.normal(size=(n, 50)) * rng.choice([1, 40], (n, 1))) for n in (30, 400))
    whole = queries @ rows.T
    for share in (0.999, 0.9, 0.5, 0.0):
        limit = np.quantile(whole, share, axis=1, method="nearest")
        a, b, score = hard_negatives.threshold_join(queries, rows, limit)
        assert set(zip(a, b)) == set(zip(*np.nonzero(whole >= limit[:, None]))) and (score == whole[a, b]).all()
