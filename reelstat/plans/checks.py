"""Check and report queries over the raw, core and enrichment tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from reelstat.operators import quality, views
from reelstat.plans.enrichment import LOOKUP_CTES, EnrichmentFrames
from reelstat.session import run_dir
from reelstat.sinks.files import write_report
from reelstat.sources import archives, award_files
from reelstat.sources.snapshots import landed_snapshot_index as snapshot_index


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Raw, valid and rejected ratings, movies and scored movies in one row."""
    f = EnrichmentFrames(spark, root)
    return quality.quality_report(f.raw_ratings, f.dim)


def core_quality_gate(spark: SparkSession, root: str) -> DataFrame:
    """The four gate checks of the quality report (expected counts taken from the raw tables).

    The rows are the result; :func:`reelstat.operators.quality.enforce` turns
    a failing row into an error for a job that must stop.
    """
    f = EnrichmentFrames(spark, root)
    report = quality.quality_report(f.raw_ratings, f.dim)
    return quality.quality_gate(report, quality.expected_counts(f.raw_ratings, f.inputs.titles))


def check_keys(spark: SparkSession, root: str) -> DataFrame:
    """Uniqueness and NOT NULL rules of the tables to publish."""
    f = EnrichmentFrames(spark, root)
    return quality.check_keys(f.top_grossing_films, f.api_films, f.awards, f.dim, f.metrics)


def match_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Total, matched and unmatched rows of each enrichment view."""
    f = EnrichmentFrames(spark, root)
    return quality.match_coverage(f.box_office, f.wikidata_movies, f.oscars_movies)


def landed_snapshot_index(spark: SparkSession, root: str) -> DataFrame:
    """Every landed file with source, time, size and SHA-256."""
    i = EnrichmentFrames(spark, root).inputs
    return snapshot_index(i.gross_pages, i.lookup_responses, i.award_files, i.archive_files)


def enrichment_report(spark: SparkSession, root: str) -> DataFrame:
    """One row of enrichment volumes, coverage, matches and snapshot hashes, saved as JSON and read back."""
    f = EnrichmentFrames(spark, root)
    coverage = quality.match_coverage(f.box_office, f.wikidata_movies, f.oscars_movies)
    i = f.inputs
    snaps = snapshot_index(i.gross_pages, i.lookup_responses, i.award_files, i.archive_files)
    report = quality.enrichment_report(f.top_grossing_films, f.api_films, f.awards, f.lookup_ids, coverage, snaps,
                                       f.lookup_batch_size)
    path = run_dir(spark, "enrichment_report")
    write_report(report, path)
    return spark.read.schema(report.schema).json(path)


def missing_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Required inputs that are absent: sidecars, archive members, lookup batches."""
    f = EnrichmentFrames(spark, root)
    files = f.inputs.archive_files
    return quality.missing_inputs(files, archives.audit_archives(files), f.missing_batches)


def check_headers(spark: SparkSession, root: str) -> DataFrame:
    """First-line checks of the gzip catalog extracts and the award files."""
    f = EnrichmentFrames(spark, root)
    extracts = archives.check_gzip_headers(f.inputs.archive_files).select(
        F.lit("archive_files").alias("source"), "file_name", "passed")
    headers = award_files.award_file_headers(f.decoded_awards)
    awards = headers.join(f.inputs.award_files.select("file_id", "file_name"), "file_id").select(
        F.lit("award_files").alias("source"), "file_name", F.col("header_ok").alias("passed"))
    return reduce(DataFrame.unionByName, [extracts, awards])


def reconcile_tables(spark: SparkSession, root: str) -> DataFrame:
    """Reconciliation checks computed over the lazily planned (unwritten) tables."""
    f = EnrichmentFrames(spark, root)
    report = quality.quality_report(f.raw_ratings, f.dim)
    return quality.reconcile(report, f.fact, f.dim, f.metrics, f.movies_view, views.catalog_overview(f.metrics),
                             f.release_years, f.genres_view)


# Equivalent SQL (DuckDB) for the checks that the SQL dialect can state.
LANDED_SNAPSHOT_INDEX_SQL = """
SELECT 'gross_pages' AS source, CAST(page_id AS VARCHAR) AS file_name, fetched_at AT TIME ZONE 'UTC' AS fetched_at,
       CAST(octet_length(encode(html)) AS BIGINT) AS length, sha256(encode(html)) AS sha256 FROM gross_pages
UNION ALL
SELECT 'lookup_responses', file_name, fetched_at AT TIME ZONE 'UTC', CAST(octet_length(encode(body)) AS BIGINT),
       sha256(encode(body)) FROM lookup_responses
UNION ALL
SELECT 'award_files', file_name, fetched_at AT TIME ZONE 'UTC', CAST(octet_length(content) AS BIGINT),
       sha256(content) FROM award_files
UNION ALL
SELECT 'archive_files', file_name, fetched_at AT TIME ZONE 'UTC', CAST(octet_length(content) AS BIGINT),
       sha256(content) FROM archive_files
"""
QUALITY_GATE_SQL = LOOKUP_CTES + """
, report AS (
    SELECT (SELECT count(*) FROM film_ratings) AS raw_rating_rows,
           (SELECT count(*) FROM valid) AS valid_rating_rows,
           (SELECT count(*) FROM dim) AS movie_rows,
           (SELECT count(imdb_average_rating) FROM dim) AS movies_with_imdb_rating,
           (SELECT count(DISTINCT movieId) FROM film_titles) AS expected_movies
)
SELECT 'raw_rating_count' AS check_name, raw_rating_rows AS observed, true AS passed FROM report
UNION ALL SELECT 'no_rejects', raw_rating_rows - valid_rating_rows, raw_rating_rows = valid_rating_rows FROM report
UNION ALL SELECT 'movie_count', movie_rows, movie_rows = expected_movies FROM report
UNION ALL SELECT 'imdb_matches', movies_with_imdb_rating, movies_with_imdb_rating > 0 FROM report
"""
