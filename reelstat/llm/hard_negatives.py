"""Mine hard negatives: near rows of other labels, a little less similar than a true positive.

Scores are inner products of whole numbers.  Anchors meet all rows in tiles of
bounded size.  Within a tile the search runs as a threshold join: rows are
indexed only under the leading columns, since the norm of the columns left out
bounds what they can add.  Partial scores are summed up over the index, pairs
go as soon as the remaining norms cannot lift them to the threshold, and the
threshold of an anchor is lowered until its windows are full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelstat.session import materialize

SCALE = 256
POSITIVES = 5
NEGATIVES = 5
#: A negative scores at least this many hundredths of its positive.
NEAR_PERCENT = 80
#: Anchors and rows of one tile, and anchors that are searched at once.
ANCHOR_BLOCK, ROW_BLOCK, _STEP = 1024, 4096, 128
#: One row in so many is searched first, to tell the other tiles what is worth returning.
SCOUTS = 8
_COLUMNS = 16
#: How far thresholds lie above the lowest useful score, as parts of the way to the highest; 0 finds all.
_LEVELS = (0.9, 0.6, 0.3, 0.0)
_LARGEST = float(1 << 62)


def _rest_norms(vectors: np.ndarray) -> np.ndarray:
    """For each vector the norm of its columns from each block on; the last one is 0."""
    cuts = range(0, vectors.shape[1], _COLUMNS)
    squares = np.stack([(vectors[:, c:c + _COLUMNS] ** 2).sum(axis=1) for c in cuts] + [np.zeros(len(vectors))], axis=1)
    # Rounded up, so that a bound is never too low.
    return np.sqrt(squares[:, ::-1].cumsum(axis=1)[:, ::-1]) * (1 + 1e-12)


def threshold_join(queries: np.ndarray, rows: np.ndarray, limit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs (query, row) with an inner product of at least the query's ``limit``, and that product."""
    query_rest, row_rest = _rest_norms(queries), _rest_norms(rows)
    blocks = query_rest.shape[1] - 1
    # A row is listed under a block of columns if these and later ones could reach the lowest threshold by themselves.
    listed = (row_rest[:, :-1] * query_rest[:, :-1].max(axis=0) >= limit.min()).sum(axis=1)
    order = np.argsort(-listed, kind="stable")
    rows, row_rest, listed = rows[order], row_rest[order], listed[order]
    partial = np.zeros((len(queries), len(rows)))
    for block in range(blocks):
        columns, held = slice(block * _COLUMNS, (block + 1) * _COLUMNS), int((listed > block).sum())
        partial[:, :held] += queries[:, columns] @ rows[:held, columns].T
    possible = partial + query_rest[:, listed] * row_rest[np.arange(len(rows)), listed] >= limit[:, None]
    a, b = np.nonzero(possible)
    score = partial[a, b]
    for block in range(blocks):
        columns, late = slice(block * _COLUMNS, (block + 1) * _COLUMNS), np.flatnonzero(listed[b] <= block)
        if len(late):
            score[late] += np.einsum("ij,ij->i", queries[a[late], columns], rows[b[late], columns])
            alive = np.ones(len(a), dtype=bool)
            alive[late] = score[late] + query_rest[a[late], block + 1] * row_rest[b[late], block + 1] >= limit[a[late]]
            a, b, score = a[alive], b[alive], score[alive]
    near = score >= limit[a]
    return a[near], order[b[near]], score[near]


def fill_windows(queries: np.ndarray, rows: np.ndarray, ids: np.ndarray, fits, low: np.ndarray, high: np.ndarray,
                 count: int) -> list[tuple[np.ndarray, ...]]:
    """The first ``count`` rows of each query and score window, as (query, window, row, score).

    ``low`` and ``high`` bound the windows (one row per query); ``fits(query,
    row)`` says which pairs count.  Rows come by falling score, then by id.
    """
    found = []
    reach = np.linalg.norm(queries, axis=1) * np.linalg.norm(rows, axis=1).max() * (1 + 1e-12)
    is_open = low <= high
    for level in _LEVELS:
        waiting = np.flatnonzero(is_open.any(axis=1))
        if not len(waiting):
            break
        still = is_open[waiting]
        top = np.where(still, np.minimum(high[waiting], reach[waiting, None]), np.inf).min(axis=1)
        floor = np.maximum(np.where(still, low[waiting], np.inf).min(axis=1), -reach[waiting])
        a, b, score = threshold_join(queries[waiting], rows, floor + level * np.maximum(top - floor, 0))
        a = waiting[a]
        counts = fits(a, b)
        a, b, score = a[counts], b[counts], score[counts]
        order = np.lexsort((ids[b], -score, a))
        a, b, score = a[order], b[order], score[order]
        for window in range(low.shape[1]):
            inside = np.flatnonzero(is_open[a, window] & (low[a, window] <= score) & (score <= high[a, window]))
            owner = a[inside]
            place = np.arange(len(inside)) - np.searchsorted(owner, owner)
            full = np.bincount(owner, minlength=len(queries)) >= count
            taken = inside[(place < count) & (full[owner] | (level == 0))]
            found.append((a[taken], np.full(len(taken), window), b[taken], score[taken]))
            is_open[:, window] &= ~full
    return found


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    column = column.combine_chunks()
    sizes = column.value_lengths().to_numpy()
    whole = np.zeros((len(sizes), width))
    whole[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return whole


def _bounds(column: pa.ChunkedArray) -> np.ndarray:
    return np.array(column.to_pylist(), dtype=np.float64)


def _search(asked: DataFrame, rows: DataFrame, total: int, anchors: int, count: int, same_label: bool) -> DataFrame:
    """``anchor_id, window, vec_id, score``: the first ``count`` rows in each window of each anchor.

    Every tile holds a block of anchors and a block of rows.
    """
    anchor_blocks, row_blocks = 1 + anchors // ANCHOR_BLOCK, 1 + total // ROW_BLOCK

    def dealt(frame: DataFrame, own: int, other: int, names: list[str]) -> DataFrame:
        # New column names keep the two sides apart where both come from one table.
        frame = frame.toDF(*frame.columns)
        return frame.withColumn(names[0], F.pmod(F.xxhash64("vec_id"), F.lit(own)).cast("int")).withColumn(
            names[1], F.explode(F.sequence(F.lit(0), F.lit(other - 1))))

    def tile(asking: pa.Table, holding: pa.Table) -> pa.Table:
        found = [tuple(np.empty(0, dtype=np.int64) for _ in range(4))]
        if len(asking) and len(holding):
            width = max(1, *(t.column("v").combine_chunks().value_lengths().to_numpy().max() for t in (asking, holding)))
            queries, vectors = _matrix(asking.column("v"), width), _matrix(holding.column("v"), width)
            low, high = _bounds(asking.column("low")), _bounds(asking.column("high"))
            ids, asked_ids = holding.column("vec_id").to_numpy(), asking.column("vec_id").to_numpy()
            labels, asked_labels = holding.column("label").to_numpy(), asking.column("label").to_numpy()
            for start in range(0, len(queries), _STEP):
                own_ids, own_labels = asked_ids[start:start + _STEP], asked_labels[start:start + _STEP]

                def fits(a: np.ndarray, b: np.ndarray) -> np.ndarray:
                    return (own_ids[a] != ids[b]) & ((own_labels[a] == labels[b]) == same_label)

                for a, window, b, score in fill_windows(queries[start:start + _STEP], vectors, ids, fits,
                                                        low[start:start + _STEP], high[start:start + _STEP], count):
                    found.append((own_ids[a], window, ids[b], np.clip(score, -_LARGEST, _LARGEST).astype(np.int64)))
        return pa.table([np.concatenate(c) for c in zip(*found)], names=["anchor_id", "window", "vec_id", "score"])

    near = (
        dealt(asked, anchor_blocks, row_blocks, ["anchors", "rows"]).groupBy("anchors", "rows")
        .cogroup(dealt(rows, row_blocks, anchor_blocks, ["rows", "anchors"]).groupBy("anchors", "rows"))
        .applyInArrow(tile, "anchor_id long, window long, vec_id long, score long")
    )
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def _first_in_windows(asked: DataFrame, rows: DataFrame, total: int, anchors: int, count: int, same_label: bool,
                      name: str) -> DataFrame:
    """As :func:`_search`, after a search of few rows that raised the lower bounds of the windows.

    So the tiles together return about ``SCOUTS * count`` rows a window, however many rows there are.
    """
    scouts = rows.where(F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(SCOUTS)) == 0)
    seen = _search(asked, scouts, total // SCOUTS, anchors, count, same_label).where(F.col("rank") == count)
    seen = seen.groupBy("anchor_id").agg(F.map_from_entries(F.collect_list(F.struct("window", "score"))).alias("seen"))
    raised = F.transform("low", lambda low, i: F.greatest(low, F.col("seen")[i.cast("long")].cast("double")))
    asked = (
        asked.join(seen.withColumnRenamed("anchor_id", "vec_id"), "vec_id", "left")
        .withColumn("low", F.when(F.col("seen").isNull(), F.col("low")).otherwise(raised)).drop("seen")
    )
    return materialize(_search(asked, rows, total, anchors, count, same_label), name)


def _usable(rows: DataFrame, scale: int) -> DataFrame:
    whole = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * scale).cast("double"))
    sound = F.forall(F.col("embedding").cast("array<double>"),
                     lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        rows.where("vec_id is not null and label is not null and embedding is not null").where(sound)
        .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), whole.alias("v"))
        .groupBy("vec_id").agg(F.min(F.struct("label", "v")).alias("row")).select("vec_id", "row.label", "row.v")
    )


def hard_negatives(rows: DataFrame, every: int, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   near_percent: int = NEAR_PERCENT, scale: int = SCALE) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Anchors are the rows of ``rows`` (``vec_id, embedding, label``) whose id is
    divisible by ``every``.  Components are multiplied by ``scale`` and rounded
    down; the score of a row is its inner product with the anchor.  An anchor's
    positives are the ``positives`` best rows of its label.  Each gets the best
    ``negatives`` rows of other labels that score no higher than it and at least
    ``near_percent`` hundredths of it.  Equal scores are ranked by id.

    Rows with a null id, label, vector or component, or a component that is not
    finite, take no part.  Of rows with the same id one takes part, that of the
    smallest label and vector.  Shorter vectors count as filled up with zeros.
    Scores are exact below 2**53.  Anchors without partners give no rows.
    """
    rows = materialize(_usable(rows, scale), "scored_vectors")
    is_anchor = F.col("vec_id") % every == 0
    total, anchors = rows.agg(F.count("*"), F.count_if(is_anchor)).first()

    def bounds(*values: Column) -> Column:
        return F.array(*[F.coalesce(v, F.lit(float("nan"))) for v in values])

    asked = rows.where(is_anchor)
    everything = asked.withColumn("low", bounds(F.lit(float("-inf")))).withColumn("high", bounds(F.lit(float("inf"))))
    found = _first_in_windows(everything, rows, total, anchors, positives, True, "positives")
    found = found.select("anchor_id", (F.col("rank") - 1).cast("long").alias("window"),
                         F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    high = found.groupBy("anchor_id").agg(F.map_from_entries(F.collect_list(F.struct("window", "positive_score"))).alias("p"))
    scores = [F.col("p")[F.lit(w).cast("long")].cast("double") for w in range(positives)]
    windows = asked.join(high.withColumnRenamed("anchor_id", "vec_id"), "vec_id").select(
        "vec_id", "label", "v", bounds(*[F.ceil(s * near_percent / 100).cast("double") for s in scores]).alias("low"),
        bounds(*scores).alias("high"))
    near = _first_in_windows(windows, rows, total, anchors, negatives, False, "negatives")
    return near.join(found, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
