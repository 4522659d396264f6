"""Put rows into shards of nearly equal bytes by sampled splitters.

Rows are ordered by (hash of the text, hash of the id), so equal texts stand
together.  A size-weighted sample gives splitters for many small ranges; exact
sums of those ranges show which of them hold a shard boundary, and only these
are ordered row by row to place it.  The result is a short list of boundary
keys: any row finds its shard from its own key.
"""

from __future__ import annotations

from bisect import bisect_left
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelstat.session import materialize

SHARDS = 40
RANGES_PER_SHARD = 16
SAMPLES_PER_RANGE = 16
ROW_OVERHEAD = 16
#: Equal texts that fill less than this part of a shard are never split.
WHOLE_GROUP = 0.02

Boundary = tuple[int, int]


def row_size(text: Column) -> Column:
    """UTF-8 bytes of the text (null: none) plus a fixed cost per row."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_OVERHEAD).cast("long")


def group_key(text: Column) -> Column:
    return F.xxhash64(text)


def row_key(doc_id: Column) -> Column:
    return F.xxhash64(doc_id, F.lit(7))


def boundaries_passed(group: Column, row: Column, boundaries: list[Boundary]) -> Column:
    """How many of the sorted boundary keys are at or below a row's key, by binary search."""
    if not boundaries:
        return F.lit(0)
    groups = F.lit([int(g) for g, _ in boundaries]).cast("array<long>")
    rows = F.lit([int(r) for _, r in boundaries]).cast("array<long>")
    steps = [1 << bit for bit in reversed(range(len(boundaries).bit_length()))]

    def step(found, width):
        at = found + width
        inside = at <= len(boundaries)
        g, r = F.get(groups, at - 1), F.get(rows, at - 1)
        return F.when(inside & ((g < group) | ((g == group) & (r <= row))), at).otherwise(found)

    return F.aggregate(F.lit(steps), F.lit(0), step)


def _splitters(keys: DataFrame, total: int, ranges: int) -> list[Boundary]:
    """Quantile keys of a sample in which a row's chance grows with its size."""
    wanted = ranges * SAMPLES_PER_RANGE
    chance = F.col("size") * F.lit(wanted / total)
    luck = F.shiftrightunsigned(F.xxhash64("row_key", F.lit(11)), 11) / F.lit(float(1 << 53))
    sample = keys.withColumn("copies", F.floor(chance + luck).cast("long")).where("copies > 0")
    order = Window.orderBy("group_key", "row_key")
    placed = sample.withColumn("seen", F.sum("copies").over(order))
    last = Window.partitionBy()
    part = F.floor(F.col("seen") * ranges / (F.max("seen").over(last) + 1))
    cuts = (
        placed.withColumn("part", part).groupBy("part")
        .agg(F.min(F.struct("group_key", "row_key")).alias("cut")).where("part > 0")
    )
    return sorted({(r["cut"][0], r["cut"][1]) for r in cuts.collect()})


def shard_boundaries(keys: DataFrame, shards: int = SHARDS) -> list[Boundary]:
    """The ``shards - 1`` keys at which the next shard begins.

    ``keys`` has ``group_key``, ``row_key`` and ``size``.  The driver only gets
    sums of the sampled ranges (16 a shard) and one row per boundary.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    if not total:
        return []
    splitters = _splitters(keys, total, shards * RANGES_PER_SHARD)
    in_range = boundaries_passed(F.col("group_key"), F.col("row_key"), splitters)
    sizes = {r["part"]: r["size"] for r in
             keys.groupBy(in_range.alias("part")).agg(F.sum("size").alias("size")).collect()}
    ends = list(accumulate(sizes.get(p, 0) for p in range(len(splitters) + 1)))
    goals = [total * n / shards for n in range(1, shards)]
    held = [bisect_left(ends, goal) for goal in goals]
    goal_rows = keys.sparkSession.createDataFrame(
        [(n, p, goal - (ends[p - 1] if p else 0)) for n, (p, goal) in enumerate(zip(held, goals))],
        "boundary int, part int, room double")
    running = Window.partitionBy("part").orderBy("group_key", "row_key")
    ordered = (
        keys.withColumn("part", in_range).where(F.col("part").isin(sorted(set(held))))
        .withColumn("filled", F.sum("size").over(running))
    )
    cuts = (
        ordered.join(F.broadcast(goal_rows), "part").where("filled - size / 2 >= room")
        .groupBy("boundary").agg(F.min(F.struct("group_key", "row_key")).alias("cut")).collect()
    )
    found = {r["boundary"]: (r["cut"][0], r["cut"][1]) for r in cuts}
    # A goal within half a row of a range's end starts at the next range.
    for n, part in enumerate(held):
        if n not in found and part < len(splitters):
            found[n] = splitters[part]
    return sorted(_keep_groups(keys, list(found.values()), total / shards))


def _keep_groups(keys: DataFrame, cuts: list[Boundary], shard_size: float) -> list[Boundary]:
    """Move boundaries that would split a small group of equal texts to the nearer end of the group."""
    if not cuts:
        return []
    wanted = keys.where(F.col("group_key").isin(sorted({g for g, _ in cuts})))
    cut_keys = keys.sparkSession.createDataFrame(sorted(set(cuts)), "group_key long, cut long")
    groups = wanted.join(F.broadcast(cut_keys), "group_key").groupBy("group_key", "cut").agg(
        F.sum("size").alias("size"),
        F.sum(F.when(F.col("row_key") < F.col("cut"), F.col("size")).otherwise(0)).alias("before"))
    sums = {(r["group_key"], r["cut"]): (r["size"], r["before"]) for r in groups.collect()}
    least = -(1 << 63)
    moved = []
    for group, row in cuts:
        size, before = sums.get((group, row), (0, 0))
        if size > WHOLE_GROUP * shard_size:
            moved.append((group, row))
        elif 2 * before < size or group == (1 << 63) - 1:
            moved.append((group, least))
        else:
            moved.append((group + 1, least))
    return moved


def shard_keys(docs: DataFrame) -> DataFrame:
    text = F.col("text")
    return docs.select("doc_id", row_size(text).alias("size"), F.crc32(F.coalesce(text, F.lit("")).cast("binary"))
                       .alias("text_crc32"), group_key(text).alias("group_key"),
                       row_key(F.col("doc_id")).alias("row_key"))


def place_rows(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Shard and slot of each row: ``doc_id, size, text_crc32, shard, slot``.

    Slots count from 0 without gaps in every shard.  Every row is placed,
    repeated rows too, each in a slot of its own; a null text counts as empty.
    An empty table gives no rows.  Only ``doc_id`` and ``text`` are read.
    """
    keys = materialize(shard_keys(docs), "shard_keys")
    cuts = shard_boundaries(keys, shards)
    spread = F.pmod(F.col("row_key"), F.lit(shards * RANGES_PER_SHARD // 4))
    placed = keys.withColumn("shard", boundaries_passed(F.col("group_key"), F.col("row_key"), cuts)).withColumn(
        "cell", spread)
    cells = placed.groupBy("shard", "cell").agg(F.count("*").alias("rows"))
    starts = materialize(cells.withColumn(
        "first_slot", F.sum("rows").over(Window.partitionBy("shard").orderBy("cell")) - F.col("rows")), "shard_cells")
    inside = Window.partitionBy("shard", "cell").orderBy("group_key", "row_key")
    return (
        placed.withColumn("place", F.row_number().over(inside) - 1)
        .join(starts.select("shard", "cell", "first_slot"), ["shard", "cell"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("first_slot") + F.col("place")).alias("slot"))
    )


def add_shard(docs: DataFrame, shards: int = SHARDS, name: str = "shard") -> DataFrame:
    """``docs`` with the shard of each row under ``name``, which replaces a column of that name."""
    keys = materialize(shard_keys(docs), "shard_keys")
    cuts = shard_boundaries(keys, shards)
    return docs.withColumn(name, boundaries_passed(group_key(F.col("text")), row_key(F.col("doc_id")), cuts))
