"""Identify the language of texts by the nearest of several centroids per language.

A text becomes a normalised TF-IDF vector of its letter trigrams (over lower-case
UTF-8 bytes, hashed into 4,096 columns).  Each language is described by a few
clustered centroids; the nearest centroid by cosine names the language.  Texts
that are much farther from every centroid than texts of their length usually
are get rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.llm import sampling
from reelstat.session import materialize

UNKNOWN = "und"
COLUMNS = 4096
CENTROIDS = 4
#: Expected number of texts per language that centroids are fitted on; document frequencies use all texts.
SAMPLE = 1500
#: A text is rejected below this part of the similarity that 99.5% of texts of its length reach.
REJECT_BELOW = 0.5
_NOT_LETTERS = re.compile(r"[\W\d_]+")


@dataclass
class LanguageModel:
    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    #: Lowest similarity accepted, by the bit length of a text's trigram count.
    floor: np.ndarray


def trigrams(text: str | None) -> np.ndarray | None:
    """Hashed letter trigrams of a text, with word edges; None without letters."""
    letters = _NOT_LETTERS.sub(" ", text or "").strip()
    # Signs such as fractions pass for word characters but are no letters.
    if not any(map(str.isalpha, letters)):
        return None
    data = np.frombuffer(f" {letters.lower()} ".encode("utf-8", "replace"), dtype=np.uint8).astype(np.uint32)
    code = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:]
    return (code * np.uint32(2654435761)) >> np.uint32(20)


def _vectors(grams: list[np.ndarray], idf: np.ndarray) -> np.ndarray:
    table = np.zeros((len(grams), COLUMNS), dtype=np.float32)
    for row, codes in enumerate(grams):
        table[row] = np.bincount(codes, minlength=COLUMNS)
    np.log1p(table, out=table)
    table *= idf
    table /= np.maximum(np.sqrt((table * table).sum(axis=1, keepdims=True)), 1e-12)
    return table


def _length_class(grams: list[np.ndarray]) -> np.ndarray:
    return np.array([min(31, len(codes).bit_length()) for codes in grams], dtype=int)


def _document_frequencies(rows: DataFrame) -> np.ndarray:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, texts = np.zeros(COLUMNS, dtype=np.int64), 0
        for batch in batches:
            for text in batch.column("text"):
                codes = trigrams(text.as_py())
                if codes is not None:
                    seen += np.bincount(codes, minlength=COLUMNS) > 0
                    texts += 1
        yield pa.record_batch([pa.array([*range(COLUMNS), -1]), pa.array([*seen.tolist(), texts])], names=["gram", "n"])

    found = rows.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    totals = np.zeros(COLUMNS + 1)
    for row in found.collect():
        totals[row["gram"]] = row["n"]
    return np.log((1 + totals[-1]) / (1 + totals[:-1])).astype(np.float32) + np.float32(0.01)


def _cluster(vectors: np.ndarray, count: int) -> np.ndarray:
    """Spherical k-means from spread-out seeds."""
    seeds = [0]
    nearest = vectors @ vectors[0]
    for _ in range(min(count, len(vectors)) - 1):
        seeds.append(int(np.argmin(nearest)))
        nearest = np.maximum(nearest, vectors @ vectors[seeds[-1]])
    centres = vectors[seeds]
    for _ in range(12):
        owner = np.argmax(vectors @ centres.T, axis=1)
        sums = np.stack([vectors[owner == k].sum(axis=0) for k in range(len(centres))])
        sums = sums[np.linalg.norm(sums, axis=1) > 0]
        centres = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return centres.astype(np.float32)


def fit_languages(rows: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Learn from ``text`` and ``lang``; rows without either are left out.

    Centroids come from a seeded sample of about ``sample`` texts per language.
    A centroid whose neighbourhood mostly bears another language's label (a
    cluster of mislabelled texts) is dropped.  Without labels the model knows
    no language.
    """
    rows = rows.select("text", "lang").where("text is not null and lang is not null")
    idf = _document_frequencies(rows)
    drawn = materialize(sampling.per_class(rows, "lang", F.col("text"), sample).select("lang", "text"), "language_sample")

    def centroids(group: pd.DataFrame) -> pd.DataFrame:
        texts = sorted(group["text"])
        grams = [codes for codes in map(trigrams, texts) if codes is not None]
        found = _cluster(_vectors(grams, idf), CENTROIDS) if grams else []
        return pd.DataFrame({"lang": group["lang"].iloc[0], "centroid": [c.tobytes() for c in found]})

    fitted = sorted((r["lang"], r["centroid"]) for r in
                    drawn.groupBy("lang").applyInPandas(centroids, "lang string, centroid binary").collect())
    languages = [lang for lang, _ in fitted]
    table = np.array([np.frombuffer(c, dtype=np.float32) for _, c in fitted]).reshape(len(fitted), COLUMNS)

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                grams = [trigrams(t.as_py()) for t in part.column("text")]
                known = [i for i, codes in enumerate(grams) if codes is not None]
                grams = [grams[i] for i in known]
                if grams:
                    close = _vectors(grams, idf) @ table.T
                    yield pa.record_batch([part.column("lang").take(pa.array(known)), pa.array(close.argmax(axis=1)),
                                           pa.array(close.max(axis=1).astype(float)), pa.array(_length_class(grams))],
                                          names=["lang", "centroid", "similarity", "length"])

    close = drawn.mapInArrow(nearest, "lang string, centroid long, similarity double, length long").toPandas()
    votes = close.groupby("centroid")["lang"].agg(lambda labels: labels.value_counts().sort_index().idxmax())
    keep = [i for i, lang in enumerate(languages) if votes.get(i, lang) == lang]
    floor = np.zeros(32)
    for length, group in close.groupby("length"):
        if len(group) >= 20:
            floor[length] = REJECT_BELOW * np.quantile(group["similarity"], 0.005)
    return LanguageModel(idf, table[keep], [languages[i] for i in keep], floor)


def _predict(texts: list[str | None], model: LanguageModel) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Language, confidence and acceptance of each text."""
    names = [UNKNOWN] * len(texts)
    score, accepted = np.zeros(len(texts)), np.zeros(len(texts), dtype=bool)
    grams = [trigrams(text) for text in texts]
    known = [i for i, codes in enumerate(grams) if codes is not None]
    if not known or not model.languages:
        accepted[known] = True
        return names, score, accepted
    labels = np.array(model.languages)
    kept = [grams[i] for i in known]
    close = _vectors(kept, model.idf) @ model.centroids.T
    best = close.argmax(axis=1)
    top = close.max(axis=1)
    rival = np.where(labels[None, :] == labels[best][:, None], 0, close).max(axis=1)
    for i, name in zip(known, labels[best]):
        names[i] = str(name)
    score[known] = np.where(top > 0, top / np.maximum(top + rival, 1e-12), 0)
    accepted[known] = (top > 0) & (top >= model.floor[_length_class(kept)])
    return names, np.clip(score, 0, 1), accepted


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score, accepted`` for each row of ``docs``, from its whole ``text`` alone.

    Texts that are null or hold no letter get language ``und``, score 0, and
    are rejected.  ``accepted`` is false for texts far from every language.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                names, score, accepted = _predict(part.column("text").to_pylist(), model)
                yield pa.record_batch([part.column("doc_id"), pa.array(names), pa.array(score), pa.array(accepted)],
                                      names=["doc_id", "lang_pred", "score", "accepted"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double, accepted boolean")


def known_language_rows(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs`` whose ``text`` the model accepts, with all their columns."""
    place = docs.columns.index("text")

    def accept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                accepted = _predict(part.column(place).to_pylist(), model)[2]
                yield part.filter(pa.array(accepted))

    return docs.mapInArrow(accept, docs.schema)
