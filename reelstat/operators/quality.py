"""Data-quality reports and gates.

Checks compute a DataFrame of results on Spark; :func:`enforce` raises when
any row failed, so a job can report every check before it stops.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from reelstat.functions import percent
from reelstat.operators.measures import one_row
from reelstat.operators.ratings import rating_is_valid

SOURCE_LABEL = "film ratings, catalog and title-score tables"


class CheckFailed(RuntimeError):
    """Raised after reporting when a gate has failing rows."""

    def __init__(self, name: str, failures: list):
        super().__init__(f"{name}: {len(failures)} failing check(s): {failures}")
        self.failures = failures


def enforce(checks: DataFrame, name: str, label: str = "check_name") -> DataFrame:
    """Raise :class:`CheckFailed` when any row has ``passed`` false; return the checks otherwise.

    Only the failing rows (at most one per check) reach the driver.
    """
    failing = [r[label] for r in checks.where(~F.col("passed")).select(label).collect()]
    if failing:
        raise CheckFailed(name, failing)
    return checks


def _rows(*entries: Column) -> Column:
    return F.explode(F.array(*entries))


def quality_report(raw: DataFrame, dim: DataFrame, source: str = SOURCE_LABEL) -> DataFrame:
    """Raw, valid and rejected ratings, movies and movies with a title score, in one row."""
    valid = rating_is_valid(F.col("userId"), F.col("movieId"), F.col("rating"), F.col("timestamp"))
    ratings = raw.agg(F.count(F.lit(1)).alias("raw_rating_rows"), F.count_if(valid).alias("valid_rating_rows"))
    movies = dim.agg(F.count(F.lit(1)).alias("movie_rows"),
                     F.count("imdb_average_rating").alias("movies_with_imdb_rating"))
    return report_row(one_row(ratings, movies), source)


def report_row(counts: DataFrame, source: str = SOURCE_LABEL) -> DataFrame:
    """Shape (raw, valid, movies, scored) counts into the report row."""
    return counts.select(
        F.col("raw_rating_rows").cast("long"), F.col("valid_rating_rows").cast("long"),
        (F.col("raw_rating_rows") - F.col("valid_rating_rows")).cast("long").alias("rejected_rating_rows"),
        F.col("movie_rows").cast("long"), F.col("movies_with_imdb_rating").cast("long"),
        F.current_timestamp().alias("created_at_utc"), F.lit(source).alias("source"))


def quality_gate(report: DataFrame, expected: DataFrame) -> DataFrame:
    """Four checks over the report: expected rating count, no rejects, expected movies, some scores.

    ``expected`` is one row with ``expected_ratings`` and ``expected_movies``.
    """
    both = one_row(report.select("raw_rating_rows", "rejected_rating_rows", "movie_rows",
                                 "movies_with_imdb_rating"), expected)

    def check(name: str, observed: str, passed: Column) -> Column:
        return F.struct(F.lit(name).alias("check_name"), F.col(observed).cast("long").alias("observed"),
                        F.coalesce(passed, F.lit(False)).alias("passed"))

    return both.select(_rows(
        check("raw_rating_count", "raw_rating_rows", F.col("raw_rating_rows") == F.col("expected_ratings")),
        check("no_rejects", "rejected_rating_rows", F.col("rejected_rating_rows") == 0),
        check("movie_count", "movie_rows", F.col("movie_rows") == F.col("expected_movies")),
        check("imdb_matches", "movies_with_imdb_rating", F.col("movies_with_imdb_rating") > 0),
    ).alias("c")).select("c.*")


def expected_counts(raw: DataFrame, titles: DataFrame) -> DataFrame:
    """Expected rating rows (all raw rows) and movies (distinct ids in the catalog)."""
    return one_row(raw.agg(F.count(F.lit(1)).alias("expected_ratings")),
                   titles.agg(F.count_distinct("movieId").alias("expected_movies")))


def _count(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(name))


def reconcile(report: DataFrame, fact: DataFrame, dim: DataFrame, metrics: DataFrame, movies_view: DataFrame,
              overview: DataFrame, release_years: DataFrame, genres_view: DataFrame) -> DataFrame:
    """Seven reconciliation checks between the report and the written tables and views."""
    counts = one_row(
        report.select("valid_rating_rows", "movie_rows"),
        _count(fact, "fact_rows"), _count(dim, "dim_rows"), _count(metrics, "metric_rows"),
        _count(movies_view, "view_rows"), overview.select(F.col("movielens_rating_count").alias("overview_total")),
        _count(release_years, "year_rows"), _count(genres_view, "genre_rows"))

    def check(name: str, left: str, right: str | None, greater: bool = False) -> Column:
        right_col = F.col(right).cast("long") if right else F.lit(0).cast("long")
        left_col = F.col(left).cast("long")
        passed = (left_col > right_col) if greater else (left_col == right_col)
        return F.struct(F.lit(name).alias("check_name"), left_col.alias("left_value"),
                        right_col.alias("right_value"), F.coalesce(passed, F.lit(False)).alias("passed"))

    return counts.select(_rows(
        check("fact_vs_valid", "fact_rows", "valid_rating_rows"),
        check("dim_vs_report", "dim_rows", "movie_rows"),
        check("metrics_vs_dim", "metric_rows", "dim_rows"),
        check("movies_view_vs_dim", "view_rows", "dim_rows"),
        check("overview_vs_fact", "overview_total", "fact_rows"),
        check("year_view_not_empty", "year_rows", None, greater=True),
        check("genre_view_not_empty", "genre_rows", None, greater=True),
    ).alias("c")).select("c.*")


def key_checks(df: DataFrame, table: str, keys: list[str], not_null: list[str]) -> DataFrame:
    """Rows ('unique', violations = rows - distinct keys) and ('not_null:<c>', NULL count) for one table."""
    groups = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    unique = groups.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit("unique").alias("rule"), "violations")
    if not not_null:
        return unique
    nulls = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in not_null]).select(_rows(*[
        F.struct(F.lit(table).alias("table_name"), F.lit(f"not_null:{c}").alias("rule"),
                 F.col(c).cast("long").alias("violations")) for c in not_null]).alias("r")).select("r.*")
    return unique.unionByName(nulls)


def check_keys(top_grossing: DataFrame, api_films: DataFrame, awards: DataFrame, dim: DataFrame,
               metrics: DataFrame) -> DataFrame:
    """Uniqueness and NOT NULL rules of the tables about to be published."""
    parts = [
        key_checks(top_grossing, "top_grossing", ["page_id", "rank"], top_grossing.columns),
        key_checks(api_films, "api_wikidata_films", ["imdb_id", "wikidata_id"],
                   ["imdb_id", "wikidata_id", "source_url", "snapshot_at_utc"]),
        key_checks(awards, "oscars_awards", ["award_id"],
                   ["award_id", "ceremony_year", "category", "won", "source_url", "snapshot_at_utc"]),
        key_checks(dim, "dim_movies", ["movie_id"], []),
        key_checks(metrics, "movie_metrics", ["movie_id"], []),
    ]
    return reduce(DataFrame.unionByName, parts).withColumn("passed", F.col("violations") == 0)


def match_coverage(box_office: DataFrame, wikidata_movies: DataFrame, film_years: DataFrame) -> DataFrame:
    """Total, matched and unmatched rows per enrichment view; zero matches fails."""
    def part(df: DataFrame, source: str, column: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("total_rows"), F.count(column).alias("matched_rows")).select(
            F.lit(source).alias("source"), "total_rows", "matched_rows",
            (F.col("total_rows") - F.col("matched_rows")).alias("unmatched_rows"),
            (F.col("matched_rows") > 0).alias("passed"))
    return reduce(DataFrame.unionByName, [
        part(box_office, "box_office", "movie_id"),
        part(wikidata_movies, "wikidata", "wikidata_id"),
        part(film_years, "oscars", "movie_id"),
    ])


def enrichment_report(top_grossing: DataFrame, api_films: DataFrame, awards: DataFrame, ids: DataFrame,
                      coverage: DataFrame, snapshots: DataFrame, batch_size: int) -> DataFrame:
    """One row of enrichment volumes, lookup coverage, matches and snapshot hashes."""
    matched = {r: F.first(F.when(F.col("source") == r, F.col("matched_rows")), ignorenulls=True)
               for r in ("box_office", "wikidata", "oscars")}
    landed = snapshots.where(F.col("source").isin("gross_pages", "lookup_responses", "award_files"))
    row = one_row(
        _count(top_grossing, "web_scraped_rows"),
        api_films.agg(F.count(F.lit(1)).alias("wikidata_api_rows"),
                      F.count_distinct("imdb_id").alias("wikidata_matched_ids")),
        _count(awards, "oscars_award_rows"),
        _count(ids, "wikidata_requested_ids"),
        coverage.agg(matched["box_office"].alias("web_matched_movies"),
                     matched["wikidata"].alias("wikidata_matched_movies"),
                     matched["oscars"].alias("oscars_matched_movies")),
        landed.agg(F.map_from_entries(F.collect_list(F.struct(
            F.concat_ws("/", "source", "file_name"), F.col("sha256")))).alias("snapshot_sha256")),
    )
    return row.select(
        F.col("web_scraped_rows").cast("long"), F.col("wikidata_api_rows").cast("long"),
        F.col("oscars_award_rows").cast("long"), F.col("wikidata_requested_ids").cast("long"),
        F.col("wikidata_matched_ids").cast("long"),
        (F.col("wikidata_requested_ids") - F.col("wikidata_matched_ids")).cast("long").alias("wikidata_unmatched_ids"),
        percent(F.col("wikidata_matched_ids"), F.col("wikidata_requested_ids")).alias("wikidata_coverage_percent"),
        F.lit(batch_size).cast("int").alias("wikidata_batch_size"),
        F.col("web_matched_movies").cast("long"), F.col("wikidata_matched_movies").cast("long"),
        F.col("oscars_matched_movies").cast("long"), "snapshot_sha256",
        F.current_timestamp().alias("created_at_utc"))


def missing_inputs(archive_files: DataFrame, audit: DataFrame, missing_batches: DataFrame) -> DataFrame:
    """Absent inputs: archive sidecars, required archive members and planned lookup batches."""
    archives = archive_files.where(F.col("file_name").endswith(".zip")).select(
        F.concat(F.col("file_name"), F.lit(".md5")).alias("missing_name"))
    sidecars = archive_files.select(F.col("file_name").alias("missing_name"))
    no_sidecar = archives.join(sidecars, "missing_name", "left_anti")
    members = audit.select("archive", F.explode("missing_required").alias("_m")).select(
        F.concat(F.col("archive"), F.lit(":"), F.col("_m")).alias("missing_name"))
    batches = missing_batches.select(F.col("file_name").alias("missing_name"))
    return reduce(DataFrame.unionByName, [
        no_sidecar.select(F.lit("archive_files").alias("source"), "missing_name"),
        members.select(F.lit("archive_files").alias("source"), "missing_name"),
        batches.select(F.lit("lookup_responses").alias("source"), "missing_name"),
    ])
