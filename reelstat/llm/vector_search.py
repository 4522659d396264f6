"""Nearest vectors by inner product with an adaptive dimension scan.

Vectors get one more column that makes all of them equally long, after which
the largest inner product is the smallest distance.  They are rotated at
random, so that any few columns give a fair estimate of the whole distance, and
dealt into lists by their nearest centroid.  A query scans its nearest lists in
blocks of columns: a candidate goes as soon as its partial distance says, at a
given certainty, that it cannot be among the nearest.

Each query first gets the nearest vectors of a bounded sample.  Its lists are
then scanned in a few passes, the nearest lists first, and every pass returns
only what beats the nearest found before it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelstat.session import materialize

NEIGHBOURS = 20
#: Vectors that the centroids are fitted on, at most lists, and rows per list aimed at below that.
SAMPLE = 20_000
MAX_LISTS = 1024
LIST_ROWS = 1024
#: Part of the lists that a query scans.  Vectors without clear clusters need this many for 90% recall.
PROBED = 0.65
#: A list is scanned in blocks of about this many rows, each in a task group of its own.
BLOCK_ROWS = 4096
COLUMN_BLOCK = 24
#: A task compares about this many pairs at once, to bound its memory.
SCANNED_PAIRS = 1 << 19
#: Each pass scans up to this many times the lists of all passes before it.
PASS_GROWTH = 16
#: Width of the test on partial distances, in standard deviations of their estimate.
CERTAINTY = 2.1


def rotation(size: int) -> np.ndarray:
    """A fixed random orthogonal matrix."""
    q, r = np.linalg.qr(np.random.default_rng(7).standard_normal((size, size)))
    return (q * np.sign(np.diag(r))).astype(np.float32)


def _augmented(vectors: np.ndarray, longest: float, query: bool = False) -> np.ndarray:
    if query:
        rest = np.zeros(len(vectors))
    else:
        rest = np.sqrt(np.maximum(longest ** 2 - (vectors.astype(np.float64) ** 2).sum(axis=1), 0))
    return np.column_stack([vectors, rest]).astype(np.float32)


def _centroids(vectors: np.ndarray, count: int) -> np.ndarray:
    rng = np.random.default_rng(5)
    centres = vectors[rng.choice(len(vectors), count, replace=False)]
    for _ in range(8):
        owner = _nearest_centres(vectors, centres, 1)[:, 0]
        sums = np.zeros_like(centres)
        np.add.at(sums, owner, vectors)
        sizes = np.bincount(owner, minlength=count)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres).astype(np.float32)
    return centres


def _nearest_centres(vectors: np.ndarray, centres: np.ndarray, count: int) -> np.ndarray:
    found = []
    for start in range(0, len(vectors), 1024):
        part = vectors[start:start + 1024]
        far = (centres ** 2).sum(axis=1) - 2 * part @ centres.T
        found.append(np.argsort(far, axis=1, kind="stable")[:, :count])
    return np.concatenate(found) if found else np.empty((0, count), dtype=int)


def scan_block(queries: np.ndarray, vectors: np.ndarray, count: int,
               known: np.ndarray | float = np.inf) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query row, vector row) that survive the scan of rotated vectors.

    Whole distances of some candidates that are near in the first columns give
    a limit that the true neighbours cannot exceed, as does ``known``, the
    squared distance of the last neighbour found elsewhere; all others are
    tested against it after each block of columns.
    """
    width = queries.shape[1]
    first = min(COLUMN_BLOCK, width)
    q, v = queries[:, :first], vectors[:, :first]
    part = np.maximum((q ** 2).sum(axis=1)[:, None] + (v ** 2).sum(axis=1) - 2 * q @ v.T, 0)
    if len(vectors) <= count:
        return tuple(np.nonzero(np.ones_like(part, dtype=bool)))
    tried = min(len(vectors), 4 * count)
    seeds = np.argpartition(part, tried - 1, axis=1)[:, :tried]
    whole = ((vectors[seeds] - queries[:, None, :]) ** 2).sum(axis=2)
    limit = np.minimum(np.partition(whole, count - 1, axis=1)[:, count - 1] * (1 + 1e-5) + 1e-9, known)
    done = first
    rows, columns = np.nonzero(part * (width / done) <= (limit * (1 + CERTAINTY / np.sqrt(done)) ** 2)[:, None])
    partial = part[rows, columns]
    while done < width:
        step = slice(done, min(done + COLUMN_BLOCK, width))
        partial = partial + ((vectors[columns, step] - queries[rows, step]) ** 2).sum(axis=1)
        done = step.stop
        slack = (1 + CERTAINTY / np.sqrt(done)) ** 2 if done < width else 1.0
        near = partial * (width / done) <= limit[rows] * slack
        rows, columns, partial = rows[near], columns[near], partial[near]
    return rows, columns


def _best(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
          pairs: tuple[np.ndarray, np.ndarray], count: int, least: np.ndarray | None = None) -> pd.DataFrame:
    """The ``count`` best-scoring pairs of each query, without the query itself and without scores below ``least``."""
    rows, columns = pairs
    other = query_ids[rows] != ids[columns]
    rows, columns = rows[other], columns[other]
    score = np.einsum("ij,ij->i", queries[rows].astype(np.float64), vectors[columns].astype(np.float64))
    if least is not None:
        good = score >= least[rows]
        rows, columns, score = rows[good], columns[good], score[good]
    order = np.lexsort((ids[columns], -score, rows))
    rows, columns, score = rows[order], columns[order], score[order]
    best = np.arange(len(rows)) - np.searchsorted(rows, rows) < count
    return pd.DataFrame({"query_id": query_ids[rows[best]], "vec_id": ids[columns[best]], "score": score[best]})


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack([np.asarray(v, dtype=np.float32) for v in column])


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id, embedding`` of the vectors that can take part; of a repeated id, the smallest vector."""
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<float>")
                          .alias("embedding"))
        .where("vec_id is not null and size(embedding) > 0").where(sound & F.exists("embedding", lambda x: x != 0))
        .groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    )


def nearest_vectors(embeddings: DataFrame, every: int, count: int = NEIGHBOURS, probed_share: float = PROBED) -> DataFrame:
    """The ``count`` nearest found for each vector whose id is divisible by ``every``.

    Returns ``query_id, rank, vec_id, score``, nearest first; ties go to the
    smaller id.  ``score`` is the inner product of the original vectors in
    double precision.  Null, zero and non-finite vectors take no part; a table
    without other vectors gives no rows.  Vectors must be equally long.
    """
    vectors = materialize(usable_vectors(embeddings), "usable_vectors")
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    total, longest, width = vectors.agg(F.count("*"), F.max(norm), F.max(F.size("embedding"))).first()
    schema = "query_id long, rank int, vec_id long, score double"
    if not total:
        return embeddings.sparkSession.createDataFrame([], schema)
    turn = rotation(width + 1)
    luck = F.shiftrightunsigned(F.xxhash64("vec_id"), 11) / F.lit(float(1 << 53))
    sample = vectors.where(luck * total < SAMPLE).orderBy("vec_id").toPandas()
    if sample.empty:
        sample = vectors.limit(1).toPandas()
    drawn = _augmented(_matrix(sample["embedding"]), longest) @ turn
    centres = _centroids(drawn, max(1, min(MAX_LISTS, total // LIST_ROWS, len(drawn))))

    def lists(batches):
        for batch in batches:
            rotated = _augmented(_matrix(batch.column("embedding").to_pandas()), longest) @ turn
            yield pa.record_batch([batch.column("vec_id"), batch.column("embedding"),
                                   pa.array(_nearest_centres(rotated, centres, 1)[:, 0], pa.int32())],
                                  names=["vec_id", "embedding", "list"])

    listed = materialize(vectors.mapInArrow(lists, "vec_id long, embedding array<float>, list int"), "vector_lists")
    sizes = {r["list"]: r["count"] for r in listed.groupBy("list").count().collect()}
    held = np.array([sizes.get(i, 0) for i in range(len(centres))])
    wanted = min(total, max(50 * count, 1))

    drawn_original, drawn_ids = _matrix(sample["embedding"]), sample["vec_id"].to_numpy()

    def probed(batches):
        for batch in batches:
            original, ids = _matrix(batch.column("embedding").to_pandas()), batch.column("vec_id").to_numpy()
            rotated = _augmented(original, longest, query=True) @ turn
            order = _nearest_centres(rotated, centres, len(centres))
            enough = np.cumsum(held[order], axis=1)
            # Further lists are probed until the lists hold enough candidates.
            last = np.maximum((enough < wanted).sum(axis=1) + 1, int(np.ceil(probed_share * len(centres))))
            chosen = [row[:n][held[row[:n]] > 0].tolist() for row, n in zip(order, last)]
            near = {i: ([], []) for i in ids.tolist()}
            for start in range(0, len(ids), 256):
                part = slice(start, start + 256)
                product = original[part] @ drawn_original.T
                # More than asked for, as a query finds itself and single precision may swap close ones.
                tried = min(4 * count, len(drawn_ids))
                columns = np.argpartition(-product, tried - 1, axis=1)[:, :tried]
                pairs = np.repeat(np.arange(len(product)), tried), columns.ravel()
                for query, vec_id, score in _best(original[part], ids[part], drawn_original, drawn_ids, pairs,
                                                  count).itertuples(index=False):
                    near[query][0].append(vec_id)
                    near[query][1].append(score)
            yield pa.record_batch([batch.column("vec_id"), batch.column("embedding"), pa.array(chosen, pa.list_(pa.int32())),
                                   pa.array([near[i][0] for i in ids.tolist()], pa.list_(pa.int64())),
                                   pa.array([near[i][1] for i in ids.tolist()], pa.list_(pa.float64()))],
                                  names=["vec_id", "embedding", "lists", "near", "scores"])

    asking = materialize(
        listed.where(F.col("vec_id") % every == 0).select("vec_id", "embedding").mapInArrow(
            probed, "vec_id long, embedding array<float>, lists array<int>, near array<long>, scores array<double>"),
        "vector_queries")
    blocks = F.create_map(*[F.lit(int(x)) for i, n in sizes.items() for x in (i, -(-n // BLOCK_ROWS))])
    stored = listed.withColumn("block", F.pmod(F.xxhash64("vec_id"), blocks[F.col("list")]).cast("int"))

    def scan(asked: pd.DataFrame, holding: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(holding):
            original, ids = _matrix(holding["embedding"]), holding["vec_id"].to_numpy()
            rotated = _augmented(original, longest) @ turn
            step = max(1, SCANNED_PAIRS // len(ids))
            for start in range(0, len(asked), step):
                part = asked.iloc[start:start + step]
                vectors_asked, least = _matrix(part["embedding"]), part["least"].to_numpy()
                # Squared lengths turn the score to beat into a distance; the slack covers single precision.
                lengths = (vectors_asked.astype(np.float64) ** 2).sum(axis=1) + longest ** 2
                # One more than asked for, as a query finds itself.
                pairs = scan_block(_augmented(vectors_asked, longest, query=True) @ turn, rotated, count + 1,
                                   lengths * (1 + 1e-5) - 2 * least)
                found.append(_best(vectors_asked, part["vec_id"].to_numpy(), original, ids, pairs, count, least))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    def ranked(pairs: DataFrame) -> DataFrame:
        # A vector of the sample is found again in its list.
        once = pairs.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
        best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return once.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count).select(
            "query_id", "rank", "vec_id", "score")

    near = asking.select(F.col("vec_id").alias("query_id"), F.explode(F.arrays_zip("near", "scores")).alias("n")).select(
        "query_id", F.col("n.near").alias("vec_id"), F.col("n.scores").alias("score"))
    least = asking.select("vec_id", F.when(F.size("scores") >= count, F.array_min("scores")).alias("least"))
    most, done = asking.agg(F.max(F.size("lists"))).first()[0] or 0, 0
    while done < most:
        step = max(done * PASS_GROWTH - done, PASS_GROWTH)
        asked = (
            asking.join(least, "vec_id", "left")
            .select("vec_id", "embedding", F.coalesce("least", F.lit(float("-inf"))).alias("least"),
                    F.explode(F.slice("lists", done + 1, step)).alias("list"))
            .select("*", F.explode(F.sequence(F.lit(0), blocks[F.col("list")] - 1)).alias("block"))
        )
        hits = asked.groupBy("list", "block").cogroup(stored.groupBy("list", "block")).applyInPandas(
            scan, "query_id long, vec_id long, score double")
        found = materialize(ranked(near.unionByName(hits)), "nearest_found")
        near = found.drop("rank")
        least = found.where(F.col("rank") == count).select(F.col("query_id").alias("vec_id"), F.col("score").alias("least"))
        done += step
    return found if most else ranked(near)
