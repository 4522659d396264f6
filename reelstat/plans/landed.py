"""The core pipeline from landed raw files alone: archives and gzip extracts in a folder."""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, functions as F

from reelstat.plans import jobs
from reelstat.plans.enrichment import EnrichmentFrames
from reelstat.session import materialize, output_dir
from reelstat.sinks import files, published
from reelstat.sources import archives
from reelstat.sources.landing import land_files, read_landed_files
from reelstat.sources.tables import Inputs


def newest_records(records: DataFrame, landed: DataFrame, key: str) -> DataFrame:
    """One record per ``key``, from the file fetched last; ties go to the greatest file name, then record.

    The maximum is taken before the shuffle too, so a key in every extract
    costs one row per input partition.
    """
    times = landed.select("file_name", "fetched_at")
    rest = [c for c in records.columns if c not in ("file_name", key)]
    newest = F.max(F.struct("fetched_at", "file_name", *rest)).alias("newest")
    found = records.where(F.col(key).isNotNull()).join(times, "file_name").groupBy(key).agg(newest)
    return found.select(key, *[f"newest.{c}" for c in rest])


class LandedInputs(Inputs):
    """The raw tables of the core pipeline, parsed from a folder of landed files.

    Rejected archives and extracts give no rows; ``rejected`` lists them.
    """

    def __init__(self, spark: SparkSession, folder: str, made: list[str]):
        super().__init__(spark, folder)
        self.files = read_landed_files(spark, folder)
        self.made = made

    @property
    def archive_files(self) -> DataFrame:
        return self.files

    @cached_property
    def ingested(self) -> tuple[DataFrame, DataFrame]:
        return jobs.archive_ingest(self.spark, self.root, landed=self.files)

    @cached_property
    def ratings(self) -> DataFrame:
        return materialize(jobs.rating_records(self.ingested[0]).select(
            F.col("user_id").alias("userId"), F.col("movie_id").alias("movieId"), "rating",
            F.col("rating_timestamp").alias("timestamp")), "landed_ratings", self.made)

    @cached_property
    def titles(self) -> DataFrame:
        return jobs.movie_records(self.ingested[0]).where("movie_id is not null").select(
            F.col("movie_id").alias("movieId"), "title", "genres")

    @cached_property
    def links(self) -> DataFrame:
        return jobs.link_records(self.ingested[0]).where("movie_id is not null").select(
            F.col("movie_id").alias("movieId"), F.col("imdb_id").alias("imdbId"), F.col("tmdb_id").alias("tmdbId"))

    @cached_property
    def basics(self) -> DataFrame:
        records = jobs.extract_records(self.files, "title.basics", jobs.TSV_COLUMNS)
        newest = newest_records(records, self.files, "tconst")
        return materialize(newest.select("tconst", F.col("start_year").alias("startYear"),
                                         F.col("runtime_minutes").alias("runtimeMinutes")), "landed_basics", self.made)

    @cached_property
    def scores(self) -> DataFrame:
        records = jobs.extract_records(self.files, "title.ratings", jobs.SCORE_COLUMNS)
        newest = newest_records(records, self.files, "tconst")
        return materialize(newest.select("tconst", F.col("average_rating").try_cast("double").alias("averageRating"),
                                         F.col("num_votes").try_cast("long").alias("numVotes")), "landed_scores", self.made)

    @property
    def rejected(self) -> DataFrame:
        """``file_name, reason`` of each archive and extract that gave no rows."""
        bad_archives = self.ingested[1].where("not accepted").select(F.col("archive").alias("file_name"), "reason")
        bad_extracts = archives.check_gzip_headers(self.files).where("not passed").select(
            "file_name", F.lit("not_a_gzip_extract_with_header").alias("reason"))
        return bad_archives.union(bad_extracts)


def build_from_folder(spark: SparkSession, folder: str, place: str) -> None:
    """Write the four core tables and the list of rejected files, read from a landing folder only, below ``place``."""
    frames = EnrichmentFrames(spark, folder)
    frames.inputs = inputs = LandedInputs(spark, folder, frames.made)
    jobs.run_core_transform(spark, folder, place, frames)
    files.write_table(inputs.rejected, f"{place}/rejected_files")
    frames.release()


def landed_catalog_job(spark: SparkSession, root: str) -> DataFrame:
    """Land all archives and extracts in a folder, build the core tables from that folder, and return the movie metrics.

    Each run keeps its raw files beside the tables made of them and then
    switches readers to both, so a rerun replaces what they see.
    """
    target, version = output_dir(spark, "landed_core"), uuid.uuid4().hex
    place = published.version_path(target, version)
    land_files(Inputs(spark, root).archive_files, f"{place}/landed_files")
    build_from_folder(spark, f"{place}/landed_files", place)
    published.switch_to(spark, target, version)
    return published.read_published(spark, target, "movie_metrics")
