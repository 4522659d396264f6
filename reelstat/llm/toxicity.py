"""Score texts for toxicity by their nearest labelled examples.

Terms are words and their first four letters.  Those whose presence goes with
the label beyond chance span the vector space; texts and examples are
normalised TF-IDF vectors in it.  The examples sit in an inverted index whose
postings are cut into blocks with their largest weights, so that most blocks
are skipped while the nearest examples stay exact.  These vote on the score,
each by its similarity, and are reported as evidence.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat.llm import sampling
from reelstat.session import materialize

_WORD = re.compile(r"[^\W\d_]+")
STEM = 4
#: Expected number of labelled examples per class.
EXAMPLES = 3000
#: Least log-likelihood ratio of a term with the label, and the most terms taken.
MIN_SIGNAL = 15.0
MAX_TERMS = 4096
NEIGHBOURS = 15
_BLOCK = 64
_FIRST_BLOCKS = 8
#: Weight of the score that a text without any term gets.
_PRIOR_VOTES = 0.7


def term_counts(text: str | None) -> Counter:
    """How often each word and each longer word's stem occurs."""
    words = Counter(_WORD.findall((text or "").lower()))
    terms = Counter(words)
    for word, count in words.items():
        if len(word) > STEM:
            terms[word[:STEM] + "*"] += count
    return terms


class BlockMaxIndex:
    """Exact nearest vectors by cosine over an inverted index with block maxima."""

    def __init__(self, vectors: list[dict[int, float]], terms: int):
        self.size = len(vectors)
        blocks = -(-self.size // _BLOCK)
        self.highest = np.zeros((terms, blocks), dtype=np.float64)
        postings: list[list[tuple[int, float]]] = [[] for _ in range(terms)]
        for row, vector in enumerate(vectors):
            for term, weight in vector.items():
                postings[term].append((row, weight))
                self.highest[term, row // _BLOCK] = max(self.highest[term, row // _BLOCK], weight)
        # All postings stand in one array; cuts say where those of a term begin in each block.
        self.rows = np.array([r for p in postings for r, _ in p], dtype=np.int64)
        self.weights = np.array([w for p in postings for _, w in p])
        starts = np.cumsum([0, *map(len, postings)])
        edges = np.arange(blocks + 1) * _BLOCK
        self.cuts = np.array([start + np.searchsorted(self.rows[start:end], edges) for start, end in zip(starts, starts[1:])],
                             dtype=np.int64).reshape(terms, blocks + 1)

    def _cosines(self, terms: np.ndarray, weights: np.ndarray, blocks: np.ndarray) -> np.ndarray:
        """Cosine of each row in ``blocks`` with the query, zero for all other rows."""
        starts = self.cuts[terms[:, None], blocks].ravel()
        counts = self.cuts[terms[:, None], blocks + 1].ravel() - starts
        at = np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        parts = np.repeat(np.repeat(weights, len(blocks)), counts) * self.weights[at]
        return np.bincount(self.rows[at], weights=parts, minlength=self.size)

    def nearest(self, query: dict[int, float], count: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and cosines of the ``count`` nearest vectors that share a term; ties go to the smaller row."""
        if not self.size or not query:
            return np.empty(0, dtype=np.int64), np.empty(0)
        terms, weights = np.array(list(query)), np.array(list(query.values()))
        bounds = weights @ self.highest[terms]
        order = np.argsort(-bounds, kind="stable")
        # The most promising blocks set a limit; of the others, only those that can reach it are read.
        scores = self._cosines(terms, weights, order[:_FIRST_BLOCKS])
        least = np.partition(scores, -count)[-count] if self.size > count else 0.0
        rest = order[_FIRST_BLOCKS:]
        rest = rest[(bounds[rest] > 0) & (bounds[rest] >= least - 1e-12)]
        if len(rest):
            scores += self._cosines(terms, weights, rest)
        least = np.partition(scores, -count)[-count] if self.size > count else 0.0
        rows = np.flatnonzero((scores > 0) & (scores >= least))
        rows = rows[np.lexsort((rows, -scores[rows]))[:count]]
        return rows, scores[rows]


class ToxicityModel:
    def __init__(self, idf: dict[str, float], examples: list[tuple[int | None, int, float, Counter]]):
        self.place = {term: i for i, term in enumerate(sorted(idf))}
        self.idf = idf
        vectors = [self.vector(counts) for *_, counts in examples]
        used = [i for i, vector in enumerate(vectors) if vector]
        self.ids = [examples[i][0] for i in used]
        self.labels = np.array([examples[i][1] for i in used], dtype=float)
        self.weights = np.array([examples[i][2] for i in used])
        self.index = BlockMaxIndex([vectors[i] for i in used], len(self.place))
        # Texts without a term score as the examples without one do.
        rest = [(1.0, 0.05), *((examples[i][2], examples[i][1]) for i, vector in enumerate(vectors) if not vector)]
        self.prior = sum(w * y for w, y in rest) / sum(w for w, _ in rest)

    def vector(self, counts: Counter) -> dict[int, float]:
        found = {self.place[t]: (1 + np.log(counts[t])) * self.idf[t] for t in counts.keys() & self.place.keys()}
        norm = np.sqrt(sum(w * w for w in found.values()))
        return {t: w / norm for t, w in sorted(found.items())} if norm else {}

    def score(self, counts: Counter) -> tuple[float, list[int]]:
        """Score from 0 to 1 and the ids of the three nearest examples."""
        query = self.vector(counts)
        if not query:
            return self.prior, []
        rows, close = self.index.nearest(query, NEIGHBOURS)
        votes = close ** 2 * self.weights[rows]
        # A vote counts by how many rows its example stands for, relative to the rarest class.
        votes /= self.weights.min() if len(self.weights) else 1.0
        total = votes.sum() + _PRIOR_VOTES
        share = (votes @ self.labels[rows] + _PRIOR_VOTES * self.prior) / total
        return float(min(1.0, max(0.0, share))), [self.ids[r] for r in rows[:3] if self.ids[r] is not None]


def _signal(n_both: Column, n_term: Column, n_label: Column, n: Column) -> Column:
    """Log-likelihood ratio of a term's presence and the label."""
    def part(seen, expected):
        return F.when(seen > 0, 2 * seen * F.log(seen / expected)).otherwise(0.0)

    return (part(n_both, n_term * n_label / n) + part(n_term - n_both, n_term * (n - n_label) / n)
            + part(n_label - n_both, (n - n_term) * n_label / n)
            + part(n - n_term - n_label + n_both, (n - n_term) * (n - n_label) / n))


def fit_toxicity(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> ToxicityModel:
    """Learn from the ``doc_id, toxic`` rows of ``labels`` and the texts of ``docs``.

    A seeded sample of about ``examples`` documents per class gives the terms
    and the examples; the terms' document frequencies count all of ``docs``.
    Without labels every text gets a low score.
    """
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    drawn = materialize(sampling.per_class(known, "toxic", F.col("doc_id"), examples), "labelled_ids")

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [term_counts(t) for t in batch.column("text").to_pylist()]
            yield pa.record_batch([*(batch.column(c) for c in ("doc_id", "toxic", "weight")),
                                   pa.array([list(c) for c in counts], pa.list_(pa.string())),
                                   pa.array([list(c.values()) for c in counts], pa.list_(pa.int64()))],
                                  names=["doc_id", "toxic", "weight", "terms", "counts"])

    read = docs.select("doc_id", "text").join(drawn, "doc_id").select("doc_id", "toxic", "weight", "text")
    sample = materialize(read.mapInArrow(
        terms, "doc_id long, toxic int, weight double, terms array<string>, counts array<long>"), "labelled_examples")
    total, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    seen = sample.select("toxic", F.explode("terms").alias("term")).groupBy("term").agg(
        F.sum("toxic").cast("double").alias("with_label"), F.count("*").cast("double").alias("with_term"))
    signal = _signal(F.col("with_label"), F.col("with_term"), F.lit(float(toxic)), F.lit(float(total)))
    chosen = [r["term"] for r in seen.withColumn("signal", signal).where(F.col("signal") >= MIN_SIGNAL)
              .orderBy(F.desc("signal"), "term").limit(MAX_TERMS).select("term").collect()]

    wanted = frozenset(chosen)

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, texts = Counter(), 0
        for batch in batches:
            for text in batch.column("text").to_pylist():
                found.update(term_counts(text).keys() & wanted)
                texts += 1
        yield pa.record_batch([pa.array([*found, ""], pa.string()), pa.array([*found.values(), texts], pa.int64())],
                              names=["term", "n"])

    totals = {r["term"]: r["n"] for r in docs.select("text").mapInArrow(frequencies, "term string, n long")
              .groupBy("term").agg(F.sum("n").alias("n")).collect()}
    idf = {t: float(np.log((1 + totals.get("", 0)) / (1 + totals.get(t, 0))) + 0.01) for t in chosen}
    picked = F.filter(F.arrays_zip("terms", "counts"), lambda p: p["terms"].isin(chosen))
    rows = sample.select("doc_id", "toxic", "weight", picked.alias("found")).orderBy("doc_id").collect()
    return ToxicityModel(idf, [(r["doc_id"], r["toxic"], r["weight"], Counter({p["terms"]: p["counts"] for p in r["found"]}))
                               for r in rows])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score, predicted, evidence`` for each row of ``docs``, from its whole ``text`` alone.

    Null and empty texts, and texts without any telling term, get the score
    of such examples.  ``evidence`` holds up to three ids of labelled examples.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.score(term_counts(text)) for text in batch.column("text").to_pylist()]
            yield pa.record_batch([batch.column("doc_id"), pa.array([s for s, _ in found], pa.float64()),
                                   pa.array([int(s >= 0.5) for s, _ in found], pa.int32()),
                                   pa.array([ids for _, ids in found], pa.list_(pa.int64()))],
                                  names=["doc_id", "score", "predicted", "evidence"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        score, "doc_id long, score double, predicted int, evidence array<long>")
