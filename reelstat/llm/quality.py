"""Score document quality by co-training two classifiers.

One classifier reads the text's content (hashed byte trigrams), the other only
the page's metadata: its source, language label, length and layout figures.
In each round, each hands the documents it is surest about to the other as
further examples.  Their probabilities, calibrated on labelled documents that
neither was trained on, are combined into one score for every document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.llm import sampling
from reelstat.llm.wordhash import text_bytes
from reelstat.session import materialize

CONTENT_COLUMNS = 1024
_NAMES = 32
_LAYOUT = 12
#: Expected number of labelled documents per class, and of unlabelled ones that the views exchange.
EXAMPLES = 2500
POOL = 4000
ROUNDS = 3
#: Part of the pool that a view hands over per class and round, and how sure it must be.
HANDED_OVER = 0.05
SURE = 0.9


def content_features(data: np.ndarray) -> np.ndarray:
    """Normalised log counts of hashed byte trigrams."""
    if len(data) < 3:
        return np.zeros(CONTENT_COLUMNS, dtype=np.float32)
    wide = data.astype(np.uint32)
    code = ((wide[:-2] << 16) | (wide[1:-1] << 8) | wide[2:]) * np.uint32(2654435761)
    counts = np.log1p(np.bincount(code >> np.uint32(22), minlength=CONTENT_COLUMNS)).astype(np.float32)
    return counts / np.linalg.norm(counts)


def metadata_features(data: np.ndarray, source: str | None, lang: str | None) -> np.ndarray:
    """Length and layout figures of a page, and its source and language label as hashed flags."""
    found = np.zeros(_LAYOUT + _NAMES, dtype=np.float32)
    for name in (f"source {source}", f"lang {lang}"):
        found[_LAYOUT + zlib.crc32(name.encode()) % _NAMES] = 1
    size = len(data)
    if not size:
        return found
    kinds = np.bincount(data, minlength=256) / size
    breaks = np.flatnonzero(data == 10)
    lines = np.diff(np.concatenate([[-1], breaks, [size]])) - 1
    found[:_LAYOUT] = (
        np.log1p(size) / 10, np.log1p(len(lines)) / 5, np.log1p(lines.mean()) / 8, np.log1p(lines.std()) / 8,
        kinds[65:91].sum() * 4, kinds[48:58].sum() * 4, kinds[33:48].sum() * 4, kinds[58:65].sum() * 4,
        kinds[91:97].sum() * 4 + kinds[123:127].sum() * 4, kinds[32] * 4, kinds[128:].sum() * 2,
        np.log1p(len(np.unique(lines)) / len(lines)))
    return found


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Linear:
    """Logistic regression on standardised columns."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, steps: int = 120) -> Linear:
        centre, scale = x.mean(axis=0), x.std(axis=0) + 1e-3
        z = ((x - centre) / scale).astype(np.float32)
        balance = np.where(y == 1, 0.5 / max(1, (y == 1).sum()), 0.5 / max(1, (y == 0).sum()))
        weights, bias = np.zeros(x.shape[1]), 0.0
        speed, force, rate = np.zeros(x.shape[1]), np.zeros(x.shape[1]), 0.04
        for step in range(1, steps + 1):
            error = (_sigmoid(z @ weights.astype(np.float32) + bias) - y) * balance
            slope = error.astype(np.float32) @ z + 1e-3 * weights
            speed, force = 0.9 * speed + 0.1 * slope, 0.99 * force + 0.01 * slope ** 2
            weights -= rate * (speed / (1 - 0.9 ** step)) / (np.sqrt(force / (1 - 0.99 ** step)) + 1e-8)
            bias -= error.sum()
        return cls(centre, scale, weights.astype(np.float32), bias)

    def margin(self, x: np.ndarray) -> np.ndarray:
        return ((x - self.centre) / self.scale) @ self.weights + self.bias


@dataclass
class QualityModel:
    content: Linear | None = None
    metadata: Linear | None = None
    #: Slopes and offset that turn both margins into one calibrated log-odds.
    combine: Linear | None = None

    def score(self, content: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        """Content, metadata and combined probability of good quality, in three columns."""
        if self.combine is None:
            return np.full((len(content), 3), 0.5)
        margins = np.stack([self.content.margin(content), self.metadata.margin(metadata)], axis=1).clip(-15, 15)
        return np.column_stack([_sigmoid(margins), _sigmoid(self.combine.margin(margins))])


def _features(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    texts = [data if data is not None else np.empty(0, dtype=np.uint8) for data in text_bytes(batch.column("text"))]
    names = zip(batch.column("source").to_pylist(), batch.column("lang").to_pylist())
    content = np.stack([content_features(data) for data in texts])
    return content, np.stack([metadata_features(data, *pair) for data, pair in zip(texts, names)])


def co_train(content: np.ndarray, metadata: np.ndarray, labels: np.ndarray) -> QualityModel:
    """Fit both views on ``labels`` (1 good, 0 bad, -1 unlabelled); every fifth labelled row only calibrates."""
    labelled = np.flatnonzero(labels >= 0)
    if len(np.unique(labels[labelled])) < 2:
        return QualityModel()
    held = labelled[::5] if all(len(np.unique(part)) == 2 for part in (
        labels[labelled[::5]], labels[np.setdiff1d(labelled, labelled[::5])])) else labelled
    own = np.setdiff1d(labelled, held) if len(held) < len(labelled) else labelled
    views = (content, metadata)
    rows, targets = [own, own], [labels[own], labels[own]]
    pool = np.flatnonzero(labels < 0)
    models = [Linear.fit(view[own], labels[own]) for view in views]
    for _ in range(ROUNDS if len(pool) else 0):
        handed = []
        for model, view in zip(models, views):
            sure = _sigmoid(model.margin(view[pool]))
            most = max(1, int(HANDED_OVER * len(pool)))
            high, low = np.argsort(-sure, kind="stable")[:most], np.argsort(sure, kind="stable")[:most]
            high, low = high[sure[high] >= SURE], low[sure[low] <= 1 - SURE]
            handed.append((pool[np.concatenate([high, low])], np.repeat([1, 0], [len(high), len(low)])))
        taken = np.concatenate([h for h, _ in handed])
        for mine, (given, values) in enumerate(reversed(handed)):
            rows[mine], targets[mine] = np.concatenate([rows[mine], given]), np.concatenate([targets[mine], values])
            models[mine] = Linear.fit(views[mine][rows[mine]], targets[mine])
        pool = np.setdiff1d(pool, taken)
    margins = np.stack([m.margin(v[held]) for m, v in zip(models, views)], axis=1).clip(-15, 15)
    return QualityModel(*models, Linear.fit(margins, labels[held], 400))


def fit_quality(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES, pool: int = POOL) -> QualityModel:
    """Learn from the ``doc_id, quality`` rows of ``labels``, with a pool of documents that they do not name.

    About ``examples`` documents per class and ``pool`` others are drawn by a
    hash of their ids.  Without both classes every score is 0.5.
    """
    known = labels.where("doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    marked = docs.select("doc_id").distinct().join(known, "doc_id", "left").select(
        "doc_id", F.coalesce("quality", F.lit(-1)).alias("quality"))
    drawn = sampling.per_class(marked, "quality", F.col("doc_id"), max(examples, pool))
    luck = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(3)), 11) / F.lit(float(1 << 53))
    part = F.when(F.col("quality") < 0, pool / max(examples, pool)).otherwise(examples / max(examples, pool))
    drawn = materialize(drawn.where(luck < part).select("doc_id", "quality"), "quality_ids")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(start, 512) for start in range(0, len(batch), 512)):
                content, metadata = _features(part)
                yield pa.record_batch([part.column("doc_id"), part.column("quality"),
                                       pa.array([row.tobytes() for row in content]),
                                       pa.array([row.tobytes() for row in metadata])],
                                      names=["doc_id", "quality", "content", "metadata"])

    read = docs.select("doc_id", "text", "source", "lang").join(drawn, "doc_id")
    rows = read.mapInArrow(features, "doc_id long, quality int, content binary, metadata binary").toArrow()
    if not rows.num_rows:
        return QualityModel()
    rows = rows.sort_by("doc_id")
    content, metadata = (np.stack([np.frombuffer(v, dtype=np.float32) for v in rows[c].to_pylist()])
                         for c in ("content", "metadata"))
    return co_train(content, metadata, rows["quality"].to_numpy())


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, content_score, metadata_score, score, kept`` for each row of ``docs``.

    ``kept`` marks a score of at least 0.5.  Null texts count as empty.
    """
    names = ["doc_id", "content_score", "metadata_score", "score", "kept"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(start, 512) for start in range(0, len(batch), 512)):
                scores = model.score(*_features(part))
                yield pa.record_batch([part.column("doc_id"), *(pa.array(scores[:, i].astype(float)) for i in range(3)),
                                       pa.array(scores[:, 2] >= 0.5)], names=names)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "source", "lang").mapInArrow(
        score, "doc_id long, content_score double, metadata_score double, score double, kept boolean")
