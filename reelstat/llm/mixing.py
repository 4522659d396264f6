"""Mix sources to target weights with a cap on how often a source repeats.

Each source asks for a share of the mix in proportion to its weight.  No source
may be repeated more than ``max_epochs`` times; what a clamped source cannot
take goes to the others by weight, until every target is feasible.  A source's
target then becomes whole repetitions of all its rows plus one more copy of a
seeded selection of rows that fills the remaining fraction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelstat.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1.0, 2.0, 3.0)
MAX_EPOCHS = 3.0
SEED = 20
_BUCKET_BITS = 12


def word_count(text: Column) -> Column:
    """Words of a text, cut at ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def row_ticket(key: Column, seed: int) -> Column:
    """A seeded number from 0 to 2**63 - 1 for each key; rows with small tickets are chosen first."""
    return F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 1)


def source_targets(totals: DataFrame, weights=WEIGHTS, share: float = 1.0,
                   max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to one row per ``source`` with its ``source_size``.

    Weights go to the sources by code point, null last, and repeat when there
    are more sources than weights.  Sources reach their cap in the order of
    cap / weight, so one pass in that order gives the level at which clamping
    and sharing the excess anew would settle.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_level = Window.orderBy("_fills_at", F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_level.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    levels = (
        totals.withColumn("_weight", weight)
        .withColumn("_cap", F.col("source_size") * F.lit(float(max_epochs)))
        .withColumn("_fills_at", F.col("_cap") / F.col("_weight"))
        .withColumn("_left", F.sum("source_size").over(everything) * F.lit(float(share))
                    - F.coalesce(F.sum("_cap").over(before), F.lit(0.0)))
        .withColumn("_level", F.col("_left") / F.sum("_weight").over(onwards))
        # Levels rise while sources are clamped, and fall from the first source that its level does not fill.
        .withColumn("_settled", F.max(F.when(F.col("_level") <= F.col("_fills_at"), F.col("_level"))).over(everything))
    )
    target = F.least(F.col("_cap"), F.coalesce(F.col("_settled") * F.col("_weight"), F.col("_cap")))
    return levels.select("source", "source_size", target.alias("target"))


def plan_mix(rows: DataFrame, weights=WEIGHTS, share: float = 1.0, max_epochs: float = MAX_EPOCHS,
             seed: int = SEED) -> DataFrame:
    """One row per source: its target, whole repetitions, and the last ticket that gets one copy more.

    ``rows`` has ``source``, ``size`` and ``ticket``.  The ticket is found in
    two steps, so that no task orders a whole source: sums over 4,096 ticket
    ranges show the range in which the fraction is filled, and only the rows of
    that range are ordered.  Rows enter while more than half of each fits.
    """
    bucket = F.shiftright("ticket", 63 - _BUCKET_BITS)
    cells = rows.groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("cell_size"))
    cells = materialize(cells, "mix_cells")
    targets = source_targets(cells.groupBy("source").agg(F.sum("cell_size").alias("source_size")),
                             weights, share, max_epochs)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = materialize(
        targets.withColumn("whole", F.floor(rate + 1e-12).cast("long"))
        .withColumn("rest", F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("source_size"))),
        "mix_targets")

    running = Window.partitionBy("source").orderBy("bucket")
    edge = (
        cells.withColumn("before", F.sum("cell_size").over(running) - F.col("cell_size"))
        .alias("c").join(targets.alias("t"), F.expr("c.source <=> t.source"))
        .where("before + cell_size >= rest and rest > 0")
        .groupBy("c.source").agg(F.min(F.struct("bucket", F.col("rest") - F.col("before"))).alias("edge"))
        .select("source", F.col("edge.bucket").alias("bucket"), F.col("edge.col2").alias("room"))
    )
    edge = materialize(edge, "mix_edges")
    in_edge = (
        rows.withColumn("bucket", bucket).alias("r")
        .join(edge.alias("e"), F.expr("r.source <=> e.source and r.bucket = e.bucket"))
        .select("r.source", "ticket", "size", "room")
        .withColumn("filled", F.sum("size").over(Window.partitionBy("source").orderBy("ticket")))
        .where("filled - size / 2 <= room")
        .groupBy("source").agg(F.max("ticket").alias("ticket"))
    )
    last = (
        edge.alias("e").join(in_edge.alias("i"), F.expr("e.source <=> i.source"), "left")
        .select("e.source", F.coalesce("ticket", F.shiftleft(F.col("bucket").cast("long"), 63 - _BUCKET_BITS) - 1)
                .alias("last_ticket"))
    )
    plan = (
        targets.alias("t").join(last.alias("l"), F.expr("t.source <=> l.source"), "left")
        .select("t.source", "source_size", "target", "whole", F.coalesce("last_ticket", F.lit(-1)).alias("last_ticket"))
    )
    return materialize(plan, "mix_plan")


def source_mix(docs: DataFrame, weights=WEIGHTS, share: float = 1.0, max_epochs: float = MAX_EPOCHS,
               seed: int = SEED) -> DataFrame:
    """How often the mix takes each document: ``doc_id, source, size, source_size, target, repeats, taken``.

    ``size`` counts words.  Every row gets a result, repeated rows too; rows
    with equal ids are chosen together.  A null source is a source of its own.
    An empty table gives no rows, and a source without words has target 0.
    Columns other than ``doc_id``, ``text`` and ``source`` are not read.
    """
    rows = materialize(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                                   row_ticket(F.col("doc_id"), seed).alias("ticket")), "mix_sizes")
    plan = plan_mix(rows, weights, share, max_epochs, seed)
    repeats = F.col("whole") + (F.col("ticket") <= F.col("last_ticket")).cast("long")
    return (
        rows.alias("r").join(plan.alias("p"), F.expr("r.source <=> p.source"))
        .select("doc_id", "r.source", "size", "source_size", "target", repeats.alias("repeats"))
        .withColumn("taken", F.col("size") * F.col("repeats"))
    )


def repeat_to_mix(docs: DataFrame, weights=WEIGHTS, share: float = 1.0, max_epochs: float = MAX_EPOCHS,
                  seed: int = SEED) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as its source's target asks, with the columns of ``docs``.

    Same rules as :func:`source_mix`; further columns stay as they are,
    whatever their names.
    """
    rows = docs.select("source", word_count(F.col("text")).alias("size"),
                       row_ticket(F.col("doc_id"), seed).alias("ticket"))
    plan = plan_mix(materialize(rows, "mix_sizes"), weights, share, max_epochs, seed)
    packed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    repeats = F.col("whole") + (row_ticket(F.col("row.doc_id"), seed) <= F.col("last_ticket")).cast("long")
    return (
        packed.join(plan, packed["row.source"].eqNullSafe(plan["source"]))
        .withColumn("copy", F.explode(F.array_repeat(F.lit(True), repeats.cast("int")))).select("row.*")
    )
