"""Group near-duplicate documents with an LSH forest over MinHash signatures.

A document is the set of its 5-word shingles.  Its signature gives one label of
eight minimum hashes for each of twelve trees; in each tree, similar documents
share a long prefix of their labels.  Candidates of a document are

* its neighbours in the sorted order of each tree, and
* the most central documents of each region around it, at three prefix lengths.

How deep a region reaches adapts to how crowded it is: in crowded regions the
sorted order is cut at the longest prefix, and central documents take over
the links to everything around it.  Every candidate link is confirmed on the
full shingle sets, and confirmed links are joined into components.

This finds most links cheaply, but not those between two members of a family
that shares a template and is not similar enough as a whole.  So wherever a
region still holds several components, all its documents are then compared
with each other, block by block, on their full shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelstat.llm.wordhash import WordHasher, mix, text_bytes
from reelstat.session import materialize, recording, remove_made

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 85
TREES = 12
DEPTH = 8
#: Prefix lengths at which regions name their central documents.
REGION_DEPTHS = (3, 5, 8)
#: Each region's documents are dealt into so many parts, and each part names its most central one.
CENTRES = 4
#: Sorted neighbours compared on each side, and the crowd at which a region is cut deeper.
NEIGHBOURS = 3
CROWD = 1000
#: Documents of a region are compared in blocks of about so many, and their shingles in slices.
BLOCK = 400
_SLICE = 4096
_LABEL_BYTES = 4 * DEPTH
_HASHES = TREES * DEPTH
#: Two documents at the similarity sought differ in about 15 of 192 sketch bits; 36 lies five deviations above.
_SKETCH_DISTANCE = 36


def _multipliers() -> np.ndarray:
    return mix(np.arange(1, _HASHES + 1, dtype=np.uint64)) | np.uint64(1)


def minhash(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set, as 32-bit numbers."""
    least = np.full(len(multipliers), np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(shingles), 1024):
        np.minimum(least, (shingles[start:start + 1024, None] * multipliers).min(axis=0), out=least)
    return (least >> np.uint64(32)).astype(np.uint32)


def _sketch(signature: np.ndarray) -> np.ndarray:
    bits = np.stack([signature & 1, (signature >> 1) & 1], axis=1).astype(np.uint8)
    return np.packbits(bits.ravel()).view(np.int64)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher, multipliers = WordHasher(), _multipliers()
    for batch in batches:
        counts, nodes, signatures, sketches = [], [], [], []
        for data in text_bytes(batch.column("text")):
            shingles = hasher.shingles(data, SHINGLE_WORDS) if data is not None else ()
            counts.append(len(shingles))
            if not len(shingles):
                nodes.append(None), signatures.append(None), sketches.append(None)
                continue
            signature = minhash(shingles, multipliers)
            nodes.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
            signatures.append(signature.byteswap().tobytes())
            sketches.append(_sketch(signature))
        yield pa.record_batch([
            batch.column("doc_id"), batch.column("text_key"), pa.array(counts, pa.int64()), pa.array(nodes, pa.binary()),
            pa.array(signatures, pa.binary()), pa.array(sketches, pa.list_(pa.int64()))], names=_SIGNED)


_SIGNED = ["doc_id", "text_key", "n_shingles", "node", "signature", "sketch"]


def sign_documents(docs: DataFrame) -> DataFrame:
    """Shingle count, set key and MinHash signature of each document."""
    read = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_key"))
    return read.mapInArrow(_sign, "doc_id long, text_key long, n_shingles long, node binary, signature binary, "
                                  "sketch array<long>")


def _prefix(depth: int) -> Column:
    return F.substring("label", 1, 4 * depth)


def forest_leaves(nodes: DataFrame) -> DataFrame:
    """The label of each shingle set in each tree, where others share its region; ``crowd`` counts them."""
    label = F.array(*[F.substring("signature", 1 + t * _LABEL_BYTES, _LABEL_BYTES) for t in range(TREES)])
    leaves = nodes.select("node", F.posexplode(label).alias("tree", "label"))
    shallow = REGION_DEPTHS[0]
    shared = (
        leaves.groupBy("tree", _prefix(shallow).alias("region")).agg(F.count("*").alias("crowd")).where("crowd > 1")
    )
    return materialize(
        leaves.withColumn("region", _prefix(shallow)).join(shared, ["tree", "region"])
        .select("tree", "label", "node", "crowd"), "forest_leaves")


def candidate_pairs(leaves: DataFrame) -> DataFrame:
    """Pairs ``a < b`` of distinct shingle sets that are neighbours in some tree, or a region's centre and a member."""
    # A document in the middle of its group shares whole labels with many others in many trees.
    full = leaves.groupBy("tree", "label").agg(F.count("*").alias("same")).where("same > 1")
    centrality = leaves.join(full, ["tree", "label"]).groupBy("node").agg(F.sum("same").alias("central"))
    centrality = materialize(centrality, "forest_centrality")
    ranked = materialize(leaves.join(centrality, "node", "left").select(
        "tree", "label", "node", "crowd", F.coalesce("central", F.lit(0)).alias("central")), "forest_ranked")

    found = []
    for depth in REGION_DEPTHS:
        region = ranked.withColumn("region", _prefix(depth))
        centre = region.groupBy("tree", "region", F.pmod(F.xxhash64("node"), F.lit(CENTRES))).agg(
            F.max(F.struct("central", "node"))["node"].alias("centre"))
        found.append(region.join(centre, ["tree", "region"]).select(F.col("centre").alias("a"), F.col("node").alias("b")))

    crowded = F.col("crowd") > CROWD
    cut = F.when(crowded, F.pmod(F.xxhash64("node"), F.ceil(F.col("crowd") / CROWD))).otherwise(0)
    order = Window.partitionBy("tree", "region", "cut").orderBy("label", "node")
    in_order = ranked.select("tree", "label", "node", F.when(crowded, F.col("label")).otherwise(_prefix(REGION_DEPTHS[0]))
                             .alias("region"), cut.alias("cut"))
    followers = F.array(*[F.lead("node", n).over(order) for n in range(1, NEIGHBOURS + 1)])
    found.append(in_order.select(F.col("node").alias("a"), followers.alias("followers"))
                 .select("a", F.explode("followers").alias("b")).where("b is not null"))
    return (
        reduce(DataFrame.union, found).where("a != b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    )


def plausible_pairs(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Drop pairs whose set sizes or sketches rule out the similarity sought."""
    a = nodes.select(F.col("node").alias("a"), F.col("n_shingles").alias("n_a"), F.col("sketch").alias("s_a"))
    b = nodes.select(F.col("node").alias("b"), F.col("n_shingles").alias("n_b"), F.col("sketch").alias("s_b"))
    apart = reduce(Column.__add__, [F.bit_count(F.col("s_a")[i].bitwiseXOR(F.col("s_b")[i])) for i in range(3)])
    return (
        pairs.join(a, "a").join(b, "b")
        .where(100 * F.least("n_a", "n_b") >= SIMILARITY_PERCENT * F.greatest("n_a", "n_b"))
        .where(apart <= _SKETCH_DISTANCE).select("a", "b")
    )


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher()
    for batch in batches:
        sets = [hasher.shingles(data, SHINGLE_WORDS).tobytes() for data in text_bytes(batch.column("text"))]
        yield pa.record_batch([batch.column("node"), pa.array(sets, pa.binary())], names=["node", "shingles"])


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for a, b in zip(batch.column("set_a"), batch.column("set_b")):
            x, y = (np.frombuffer(v.as_buffer(), dtype=np.uint64) for v in (a, b))
            both = np.concatenate([x, y])
            both.sort(kind="stable")
            common = int(np.count_nonzero(both[1:] == both[:-1]))
            keep.append(100 * common >= SIMILARITY_PERCENT * (len(both) - common))
        yield pa.record_batch([batch.column("a"), batch.column("b")], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))


def shingle_sets(wanted: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """The full shingle set of each ``node`` of ``wanted``, made anew from its text."""
    wanted = materialize(nodes.join(wanted, "node", "left_semi").select("node", "text_key"), "texts_compared")
    # Copies are dropped before the only shuffle of texts, which also serves the join.
    texts = docs.groupBy(F.xxhash64("text").alias("text_key")).agg(F.min("text").alias("text")).join(wanted, "text_key")
    return materialize(texts.mapInArrow(_shingle_sets, "node binary, shingles binary"), "shingle_sets")


def confirmed_links(pairs: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    sets = shingle_sets(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), nodes, docs)
    compared = (
        pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a")), "a")
        .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b")), "b")
    )
    return compared.select("a", "b", "set_a", "set_b").mapInArrow(_confirm, "a binary, b binary")


def similar_groups(sets: list[np.ndarray]) -> np.ndarray:
    """For each shingle set the first one that links of sufficient similarity lead to."""
    sizes = np.array([len(s) for s in sets])
    row = np.repeat(np.arange(len(sets)), sizes)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    row, column = row[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.float64)
    for start in range(0, int(shared.sum()), _SLICE):
        low, high = np.searchsorted(column, (start, start + _SLICE))
        has = np.zeros((len(sets), min(_SLICE, int(shared.sum()) - start)), dtype=np.float32)
        has[row[low:high], column[low:high] - start] = 1
        common += has @ has.T
    linked = 100 * common >= SIMILARITY_PERCENT * (sizes[:, None] + sizes[None, :] - common)
    np.fill_diagonal(linked, True)
    first = np.arange(len(sets))
    while True:
        least = np.where(linked, first[None, :], len(sets)).min(axis=1)
        if (least == first).all():
            return first
        first = least


def _compare_tile(tile: pa.Table) -> pa.Table:
    sets = [np.frombuffer(v.as_buffer(), dtype=np.uint64) for v in tile.column("shingles").combine_chunks()]
    first = similar_groups(sets)
    found = np.flatnonzero(first != np.arange(len(sets)))
    nodes = tile.column("node").combine_chunks()
    return pa.table({"a": nodes.take(pa.array(first[found])), "b": nodes.take(pa.array(found))})


def remaining_links(leaves: DataFrame, roots: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """Links ``a, b`` between the components ``roots`` that share a region of some tree.

    A component that fills blocks of its own is compared with the others only,
    so the work does not grow with the square of its size.
    """
    place = ["tree", "region"]
    placed = leaves.select("tree", _prefix(REGION_DEPTHS[0]).alias("region"), "node").join(roots, "node", "left")
    placed = placed.withColumn("root", F.coalesce("root", "node"))
    parts = materialize(placed.groupBy(*place, "root").agg(F.count("*").alias("part")), "region_parts")
    mixed = parts.groupBy(place).agg(F.count("*").alias("parts"), F.sum(F.when(F.col("part") < BLOCK, F.col("part")))
                                     .alias("small")).where("parts > 1")
    own = F.col("part") >= BLOCK
    placed = placed.join(parts.join(mixed, place), [*place, "root"]).select(
        *place, "node", F.when(own, F.col("root")).alias("owner"),
        F.when(own, F.pmod(F.xxhash64("node"), F.ceil(F.col("part") / BLOCK)))
        .otherwise(F.pmod(F.xxhash64("root"), F.ceil(F.col("small") / BLOCK))).alias("block"))
    placed = materialize(placed.withColumn("block", F.struct(F.coalesce("owner", F.lit(b"")).alias("owner"), "block"))
                         .drop("owner"), "region_blocks")
    blocks = placed.select(*place, "block").distinct()
    tiles = (
        blocks.withColumnRenamed("block", "one").join(blocks.withColumnRenamed("block", "two"), place)
        .where("one <= two and (one.owner != two.owner or one.owner = X'')")
        .select(*place, F.struct("one", "two").alias("tile"), F.explode(F.array_distinct(F.array("one", "two"))).alias("block"))
    )
    sets = shingle_sets(placed.select("node").distinct(), nodes, docs)
    return (
        placed.join(tiles, [*place, "block"]).join(sets, "node")
        .select(F.xxhash64(*place, "tile").alias("tile"), "node", "shingles")
        .groupBy("tile").applyInArrow(_compare_tile, "a binary, b binary").distinct()
    )


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of the undirected ``links`` (``a, b``); ``root`` is the smallest node reachable.

    Each pass hangs the larger neighbours of every node, then its smaller
    ones, onto the smallest of them, until all nodes hang directly on a root.
    Every pass is written, so lost executors only repeat the current one.
    """
    edges = materialize(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
                        .where("node != root").distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least("node", F.min("root")).alias("least"))
        edges = (both.join(least, "node").where("root > node")
                 .select(F.col("root").alias("node"), F.col("least").alias("root")).distinct())
        edges = materialize(edges, "links")
        least = edges.groupBy("node").agg(F.min("root").alias("least"))
        edges = (edges.join(least, "node")
                 .select(F.explode(F.array("node", "root")).alias("node"), F.col("least").alias("root"))
                 .where("node != root").distinct())
        edges = materialize(edges, "links")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if now == state:
            return edges
        state = now


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept, text_key, root`` for each row of ``docs``.

    Documents are linked when their shingle sets are at least 85% similar
    (size of the intersection over size of the union).  ``component_id`` is
    the smallest id that links lead to; ``kept`` marks the document of that id.
    Null, empty and wordless texts have no shingles and stand alone.  Texts
    with equal shingle sets always share a component, so repeated rows do too.
    ``root`` names the component even where no document has an id.
    Only ``doc_id`` and ``text`` are read.
    """
    signed = materialize(sign_documents(docs), "signatures")
    nodes = signed.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("first_doc"), F.min("text_key").alias("text_key"), F.first("n_shingles").alias("n_shingles"),
        F.first("signature").alias("signature"), F.first("sketch").alias("sketch"))
    nodes = materialize(nodes, "shingle_classes")
    forest, passing, spark = [], [], docs.sparkSession
    with recording(forest):
        leaves = forest_leaves(nodes)
    with recording(passing):
        pairs = materialize(plausible_pairs(candidate_pairs(leaves), nodes), "plausible_pairs")
        roots = connected_components(confirmed_links(pairs, nodes, docs))
    roots = materialize(roots, "roots")
    remove_made(spark, passing)
    with recording(passing):
        more = materialize(remaining_links(leaves, roots, nodes, docs), "remaining_links")
        joined = None if more.isEmpty() else connected_components(more.union(roots.select("root", "node")))
    roots = roots if joined is None else materialize(joined, "roots")
    remove_made(spark, forest + passing)
    rooted = nodes.join(roots, "node", "left").select("node", F.coalesce("root", "node").alias("root"), "first_doc")
    smallest = rooted.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    members = rooted.join(smallest, "root").select("node", "component_id", "root")
    component = F.coalesce("component_id", "doc_id")
    return signed.join(members, "node", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept"), "text_key", "root")


def one_per_group(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, that of the smallest id; columns stay as they are.

    Rows without shingles are all kept.  Where an id and its text are repeated,
    one of the equal rows stays.
    """
    members = materialize(near_duplicate_groups(docs).where("root is not null"), "group_members")
    first = members.groupBy("root").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "text_key")).alias("first"))
    rows = members.groupBy("root", "doc_id", "text_key").agg(F.count("*").alias("copies")).join(first, "root")
    rows = materialize(rows.select(
        F.col("doc_id").alias("member_id"), "text_key", "copies",
        F.expr("doc_id <=> first.doc_id and text_key = first.text_key").alias("stays")), "group_rows")

    packed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"))

    def same(keys: DataFrame) -> Column:
        row = packed["row"]
        return (F.xxhash64(row["text"]) == keys["text_key"]) & row["doc_id"].cast("long").eqNullSafe(keys["member_id"])

    dropped, repeated = rows.where("not stays"), rows.where("stays and copies > 1")
    kept = packed.join(dropped, same(dropped), "left_anti")
    if repeated.isEmpty():
        return kept.select("row.*")
    single = kept.join(repeated, same(repeated), "left_anti")
    again = packed.join(repeated, same(repeated)).groupBy("member_id", "text_key").agg(F.first("row").alias("row"))
    return single.union(again.select("row")).select("row.*")
