"""Global positions and top-k without funnelling rows through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from reelstat.session import materialize

_LOW_BITS = (1 << 33) - 1  # monotonically_increasing_id keeps the row index in its low 33 bits


def with_global_position(df: DataFrame, order: list[Column], name: str = "position",
                         partitions: int | None = None) -> DataFrame:
    """Add a 1-based position following ``order`` over the whole frame.

    An unpartitioned ``row_number()`` window moves every row into one task.
    Instead the rows are range-partitioned on the sort keys and sorted inside
    each partition; each row's index inside its partition comes from
    ``monotonically_increasing_id``.  The indexed rows are written once: the
    per-partition counts and the positions must come from one and the same
    partitioning, and a range partitioning that is computed again may draw
    other boundaries.  A running sum over the counts (one small row per
    partition, a proven bound that is safe to broadcast) gives each
    partition's offset.  Equal keys may be split over partitions, so one very
    frequent key does not make a hot task.
    """
    n = partitions or max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = (ranged.withColumn("_rid", F.monotonically_increasing_id())
              .withColumn("_part", F.shiftright("_rid", 33))
              .withColumn("_idx", F.col("_rid").bitwiseAND(F.lit(_LOW_BITS))))
    tagged = materialize(tagged, "ordered_rows")
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_off"))
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_off") + F.col("_idx") + F.lit(1))
            .drop("_rid", "_part", "_idx", "_off"))


def top_k(df: DataFrame, order: list[Column], k: int, name: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based position.

    ``orderBy().limit(k)`` runs as a per-partition top-k followed by one
    merge of at most k rows per partition, so the window that numbers the
    rows sees only k rows.
    """
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(name, F.row_number().over(Window.orderBy(*order)))
