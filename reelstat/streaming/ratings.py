"""Structured Streaming: the rating fact and per-movie statistics kept up to date.

Both queries read rating files as they land in a folder, reuse the batch
operators unchanged, and keep their progress (and, for statistics, their
aggregation state) in a checkpoint below the shared folder, so a stopped
query resumes where it left off without losing or repeating rows.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession, types as T

from reelstat.operators import ratings
from reelstat.session import output_dir, use_utc
from reelstat.sinks import published
from reelstat.sources.tables import table_path

RATINGS_SCHEMA = T.StructType([
    T.StructField("userId", T.LongType()),
    T.StructField("movieId", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("timestamp", T.LongType()),
])


def rating_stream(spark: SparkSession, path: str, files_per_batch: int = 1000) -> DataFrame:
    """Rating files at ``path`` (a folder or one file) as an unbounded stream.

    The schema is fixed, so nothing is inferred from the files.  A plain
    path is turned into an equivalent glob (its last character as a
    one-letter class): the file source then lists what the glob matches
    instead of requiring ``path`` to be a folder, so one landed file works
    as well as a landing folder.
    """
    return (spark.readStream.schema(RATINGS_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
            .parquet(as_glob(path)))


def as_glob(path: str) -> str:
    """The same path written as a Hadoop glob that matches only itself."""
    path = path.rstrip("/")
    if any(ch in path for ch in "*?[]{}"):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def start_fact_stream(stream: DataFrame, out: str, checkpoint: str):
    """Append fact rows, partitioned by rating year, with exactly-once file commits.

    The file sink records each committed batch in its own log; together with
    the checkpointed source offsets a restarted query writes every input
    row exactly once.  Late rows are kept: there is no watermark.
    """
    fact = ratings.fact_ratings(ratings.valid_ratings(stream))
    return (fact.writeStream.format("parquet").outputMode("append").partitionBy("rating_year")
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(out))


def start_stats_stream(stream: DataFrame, out: str, checkpoint: str):
    """Keep per-movie count, mean and sample standard deviation in the state store.

    Each micro-batch publishes the complete, updated table ``movie_stats`` as
    a new version under ``out``; readers keep the last one until it is whole.
    """
    stats = ratings.movie_rating_stats(ratings.fact_ratings(ratings.valid_ratings(stream)))

    def replace(batch: DataFrame, epoch_id: int) -> None:
        published.publish({"movie_stats": batch}, out)

    return (stats.writeStream.outputMode("complete").foreachBatch(replace)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def _source_files(spark: SparkSession, source: str) -> dict[str, list[int]]:
    """Length and time of every file at or below a path."""
    context = spark.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path(source)
    listing = path.getFileSystem(context._jsc.hadoopConfiguration()).listFiles(path, True)
    found = {}
    while listing.hasNext():
        file = listing.next()
        found[file.getPath().toString()] = [file.getLen(), file.getModificationTime()]
    return found


def stream_dir(spark: SparkSession, name: str, source: str) -> str:
    """Where a stream over ``source`` keeps its output and progress; a later call continues there.

    Files may be added.  If a file that an earlier call saw is gone or has
    changed, the earlier result no longer holds, and the stream begins anew in
    another folder.
    """
    base = f"{output_dir(spark, name)}/{hashlib.sha256(source.encode()).hexdigest()[:16]}"
    seen = json.loads(published.read_text(spark, f"{base}/_SOURCE") or '{"start": 0, "files": {}}')
    files = _source_files(spark, source)
    start = seen["start"] + any(files.get(path) != file for path, file in seen["files"].items())
    published.write_text(spark, f"{base}/_SOURCE", json.dumps({"start": start, "files": files}))
    return f"{base}/{start}"


def stream_rating_fact(spark: SparkSession, root: str) -> DataFrame:
    """Stream the ratings into the fact, stop, restart from the checkpoint, and read the result."""
    use_utc(spark)
    source = table_path(root, "film_ratings")
    base = stream_dir(spark, "stream_fact", source)
    for _ in range(2):  # the second start resumes from saved progress and must add nothing
        query = start_fact_stream(rating_stream(spark, source), f"{base}/fact_ratings", f"{base}/_checkpoint")
        query.awaitTermination()
    return spark.read.parquet(f"{base}/fact_ratings").select(
        "user_id", "movie_id", "rating", "rating_timestamp", "rated_at", "rating_year")


def stream_movie_stats(spark: SparkSession, root: str) -> DataFrame:
    """Stream the ratings into per-movie statistics, restart once from saved state, read the table."""
    use_utc(spark)
    source = table_path(root, "film_ratings")
    base = stream_dir(spark, "stream_stats", source)
    for _ in range(2):
        query = start_stats_stream(rating_stream(spark, source), f"{base}/movie_stats", f"{base}/_checkpoint")
        query.awaitTermination()
    return published.read_published(spark, f"{base}/movie_stats", "movie_stats")
