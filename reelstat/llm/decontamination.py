"""Find benchmark passages inside documents by winnowed fingerprints.

A text's fingerprints are the smallest hash of its 8-word runs in each window
of 6 consecutive runs.  Two texts that share 13 consecutive words share such a
window, hence its smallest hash: no shared passage of that length is missed.
Documents and benchmark meet on these few fingerprints; each meeting is then
extended to the 13-word windows around it, which are compared in full.

Benchmark items of fewer than 13 words count as one window of their own
length.  For each such length that occurs, documents also carry the hashes of
all runs of that length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelstat.session import materialize

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW_WORDS = 13
RUN_WORDS = 8
_REACH = WINDOW_WORDS - RUN_WORDS
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """Words of a text with A-Z in lower case; none for null."""
    lowered = F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER)
    return F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0))


def _starts(words: Column, width: int) -> Column:
    """1-based starts of all runs of ``width`` words; none if there are fewer words."""
    count = F.size(words)
    return F.when(count >= width, F.sequence(F.lit(1), count - (width - 1))).otherwise(F.array().cast("array<int>"))


def run_hashes(words: Column, width: int) -> Column:
    return F.transform(_starts(words, width), lambda i: F.xxhash64(F.slice(words, i, F.lit(width))))


def winnow(hashes: Column) -> Column:
    """The smallest hash of each window of consecutive run hashes, once each."""
    width = _REACH + 1
    return F.array_distinct(F.transform(_starts(hashes, width), lambda i: F.array_min(F.slice(hashes, i, F.lit(width)))))


def _fingerprints(rows: DataFrame, short: list[int]) -> DataFrame:
    """Add ``fingerprints`` to rows with ``words``."""
    hashed = rows.withColumn("runs", run_hashes(F.col("words"), RUN_WORDS))
    short_runs = [run_hashes(F.col("words"), width) for width in short]
    return hashed.withColumn("fingerprints", F.concat(winnow(F.col("runs")), *short_runs)).drop("runs")


def _near_hits(words: Column, hits: Column, run: int, reach: int) -> Column:
    """Windows of ``run + reach`` words that hold a run whose hash is among ``hits``."""
    width = run + reach
    runs = F.transform(run_hashes(words, run), lambda h, i: F.when(F.array_contains(hits, h), i + 1))
    starts = F.transform(F.filter(runs, lambda i: i.isNotNull()),
                         lambda i: F.sequence(F.greatest(i - reach, F.lit(1)), i))
    return F.transform(
        F.filter(F.array_distinct(F.flatten(starts)), lambda s: s + width - 1 <= F.size(words)),
        lambda s: F.struct(s.alias("start"), F.lit(width).alias("width"),
                           F.slice(words, s, F.lit(width)).alias("words")))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Count the words of each document that stand inside a benchmark window.

    Returns ``doc_id, n_words, n_hit, items, contaminated, text_key``, one row
    for each row of ``docs``.  ``items`` lists the ids of the items met, as
    sorted strings; ``text_key`` is a hash of the text.  A document is
    contaminated if at least one word in 20 is hit.  Null and wordless texts
    have no words and no hits; null and wordless items match nothing; repeated
    items count once, and items without an id hit words but are not listed.
    Only ``doc_id``, ``text`` and ``item_id`` are read.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), words_of(F.col("text")).alias("words"))
    items = materialize(items.where(F.size("words") > 0).distinct(), "benchmark_words")
    short = sorted(r[0] for r in items.select(F.size("words")).where(F.size("words") < WINDOW_WORDS)
                   .distinct().collect())
    marks = materialize(_fingerprints(items, short).select(F.explode("fingerprints").alias("mark")).distinct(),
                        "benchmark_marks")
    width = F.least(F.size("words"), F.lit(WINDOW_WORDS))
    windows = items.select("item", "words", width.alias("width"),
                           F.explode(F.sequence(F.lit(1), F.size("words") - width + 1)).alias("at"))
    windows = materialize(windows.select("item", F.slice("words", F.col("at"), F.col("width")).alias("words")).distinct(),
                          "benchmark_windows")

    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    marked = materialize(
        _fingerprints(keyed.select("doc_id", "text_key", words_of(F.col("text")).alias("words")), short)
        .select("doc_id", "text_key", F.size("words").alias("n_words"), "fingerprints"), "document_marks")
    met = materialize(marked.select("text_key", F.explode("fingerprints").alias("mark")).join(marks, "mark")
                      .groupBy("text_key").agg(F.collect_set("mark").alias("hits")), "texts_met")

    # Equal texts have equal hits: extend them once.
    suspects = keyed.join(met, "text_key").groupBy("text_key").agg(
        F.min("text").alias("text"), F.first("hits").alias("hits"))
    suspects = suspects.select("text_key", "hits", words_of(F.col("text")).alias("words"))
    near = [_near_hits(F.col("words"), F.col("hits"), RUN_WORDS, _REACH)]
    near += [_near_hits(F.col("words"), F.col("hits"), width, 0) for width in short]
    found = (
        suspects.select("text_key", F.explode(F.concat(*near)).alias("window"))
        .select("text_key", "window.start", "window.width", "window.words")
        .join(windows, "words").select("text_key", "start", "width", "item")
    )
    hits = materialize(_hit_words(materialize(found, "benchmark_matches")), "benchmark_hits")
    n_hit = F.coalesce("n_hit", F.lit(0))
    return marked.join(hits, "text_key", "left").select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), n_hit.cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"), "text_key")


def _hit_words(found: DataFrame) -> DataFrame:
    """Words covered by the matched windows of each text, and the items they belong to."""
    earlier = Window.partitionBy("text_key").orderBy("start", "width").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("width") - 1
    reached = F.greatest(F.coalesce(F.max(end).over(earlier), F.lit(0)), F.col("start") - 1)
    covered = (
        found.select("text_key", "start", "width").distinct()
        .withColumn("gained", F.greatest(end - reached, F.lit(0)))
        .groupBy("text_key").agg(F.sum("gained").alias("n_hit"))
    )
    items = found.groupBy("text_key").agg(F.array_sort(F.collect_set("item")).alias("items"))
    return covered.join(items, "text_key")


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, unchanged."""
    dirty = benchmark_hits(docs, benchmark).where("contaminated").select(F.col("text_key").alias("dirty")).distinct()
    dirty = materialize(dirty, "contaminated_texts")
    return docs.join(dirty, F.xxhash64(docs["text"]) == dirty["dirty"], "left_anti")
