"""Jobs that write tables: core transform, ingestion, publishing and exports.

A job's tables have a lasting place (see :func:`reelstat.session.output_dir`).
Each run writes a new version there and then switches readers to it, so a
rerun replaces what they see without mixing partial output with earlier
output.  Earlier versions are never removed; intermediate files lie below the
session's shared folder.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from reelstat.functions import blank_to_null, csv_fields
from reelstat.operators import catalog, quality, ratings, views
from reelstat.operators.lookup import quarantined_bindings
from reelstat.plans.checks import landed_snapshot_index as snapshot_index_query
from reelstat.plans.enrichment import EnrichmentFrames
from reelstat.session import materialize, output_dir, run_dir
from reelstat.sinks import files, published
from reelstat.sources import archives

METRICS_SCHEMA = T.StructType([
    T.StructField("movie_id", T.LongType()), T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()), T.StructField("imdb_id", T.StringType()),
    T.StructField("tmdb_id", T.StringType()), T.StructField("tconst", T.StringType()),
    T.StructField("release_year", T.IntegerType()), T.StructField("runtime_minutes", T.IntegerType()),
    T.StructField("imdb_average_rating", T.DoubleType()), T.StructField("imdb_vote_count", T.LongType()),
    T.StructField("movielens_rating_count", T.LongType()),
    T.StructField("movielens_average_rating", T.DoubleType()),
    T.StructField("movielens_rating_stddev", T.DoubleType()),
])


class JobFailed(RuntimeError):
    """A job stopped because a gate did not pass; its report was written first."""


@dataclass
class CoreRun:
    """Paths and counts of one core transform run."""

    out: str
    counts: dict = field(default_factory=dict)

    def path(self, name: str) -> str:
        return f"{self.out}/{name}"


def run_core_transform(spark: SparkSession, root: str, out: str | None = None,
                       frames: EnrichmentFrames | None = None) -> CoreRun:
    """Clean ratings, build the dimension, write fact, dimension and both summaries.

    The report counts what was written, so that repeated tasks count once.
    The written fact is aggregated once: its per-movie partials are written
    too and serve both summaries.
    """
    f = frames or EnrichmentFrames(spark, root)
    run = CoreRun(out or run_dir(spark, "core"))
    # Without a shuffle every input task would write one small file per rating
    # year.  The rebalance hint shuffles by year once and lets AQE cut each
    # year into partitions of the advisory size, so files come out evenly
    # sized however the input was split, and a busy year spreads over many tasks.
    files.write_table(f.fact.hint("rebalance", "rating_year"), run.path("fact_ratings"), ["rating_year"])
    files.write_table(f.dim, run.path("dim_movies"))

    fact_back = files.read_table_at(spark, run.path("fact_ratings"))
    dim_back = files.read_table_at(spark, run.path("dim_movies"))
    partials = materialize(ratings.movie_partials(fact_back), "movie_partials")
    metrics = catalog.movie_metrics(dim_back, ratings.rating_stats_from_partials(partials))
    files.write_table(metrics, run.path("movie_metrics"))
    genre = catalog.genre_metrics_from_partials(partials, catalog.movie_genres(dim_back))
    files.write_table(genre, run.path("genre_metrics"))

    movies, scored = dim_back.agg(F.count(F.lit(1)), F.count("imdb_average_rating")).first()
    run.counts = {
        "raw_rating_rows": f.raw_ratings.count(),
        "valid_rating_rows": fact_back.count(),
        "movie_rows": movies,
        "movies_with_imdb_rating": scored,
    }
    files.write_report(core_report(spark, run), run.path("quality_report"))
    return run


def core_report(spark: SparkSession, run: CoreRun) -> DataFrame:
    c = run.counts
    counts = spark.createDataFrame(
        [(c["raw_rating_rows"], c["valid_rating_rows"], c["movie_rows"], c["movies_with_imdb_rating"])],
        "raw_rating_rows long, valid_rating_rows long, movie_rows long, movies_with_imdb_rating long")
    return quality.report_row(counts)


def core_transform_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the core transform, switch readers to its tables, and return its quality report row."""
    target, version = output_dir(spark, "core"), uuid.uuid4().hex
    run = run_core_transform(spark, root, published.version_path(target, version))
    published.switch_to(spark, target, version)
    return core_report(spark, run)


def fact_partition_counts(spark: SparkSession, root: str) -> DataFrame:
    """Write the fact partitioned by rating year and count rows per partition."""
    f = EnrichmentFrames(spark, root)
    path = f"{run_dir(spark, 'fact')}/fact_ratings"
    files.write_table(f.fact.hint("rebalance", "rating_year"), path, ["rating_year"])
    return files.read_table_at(spark, path).groupBy("rating_year").agg(F.count(F.lit(1)).alias("rating_count"))


def serving_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Write movie_metrics as headerless bulk-load CSV parts and read them back by the same rules."""
    f = EnrichmentFrames(spark, root)
    path = f"{run_dir(spark, 'bulk_csv')}/movie_metrics"
    files.write_bulk_csv(f.metrics, path)
    return files.read_bulk_csv(spark, path, METRICS_SCHEMA)


def stage_core(spark: SparkSession, root: str, target: str) -> CoreRun:
    """Run the core transform into a new version under ``target`` that no reader sees yet."""
    return run_core_transform(spark, root, published.version_path(target, uuid.uuid4().hex))


def publish_core(spark: SparkSession, run: CoreRun, target: str) -> str:
    """Add the four core views to a staged run and switch readers to its tables and views at once."""
    metrics = files.read_table_at(spark, run.path("movie_metrics"))
    genre = files.read_table_at(spark, run.path("genre_metrics"))
    for name, view in {
        "overview": views.catalog_overview(metrics), "movies": views.movies_view(metrics),
        "release_year": views.release_year_summary(metrics), "genres": views.genres_view(genre),
    }.items():
        files.write_table(view, run.path(name))
    version = run.out.rpartition("/v=")[2]
    published.switch_to(spark, target, version)
    return version


def publish_core_jdbc(spark: SparkSession, run: CoreRun, url: str, properties: dict | None = None) -> None:
    """Publish a core run to a serving database: staging loads, then one swap transaction with the views."""
    from reelstat.sinks import jdbc
    frames = {name: files.read_table_at(spark, run.path(name))
              for name in ("dim_movies", "movie_metrics", "genre_metrics", "fact_ratings")}
    frames["fact_ratings"] = frames["fact_ratings"].select(
        "user_id", "movie_id", "rating", "rating_timestamp", "rated_at", "rating_year")
    metrics, genre = frames["movie_metrics"], frames["genre_metrics"]
    frames |= {"overview": views.catalog_overview(metrics), "movies": views.movies_view(metrics),
               "release_year": views.release_year_summary(metrics), "genres": views.genres_view(genre)}
    jdbc.publish_tables(frames, url, properties)


def publish_core_tables(spark: SparkSession, root: str) -> DataFrame:
    """Run the core transform, publish tables and views together, and list what is published."""
    target = output_dir(spark, "serving")
    run = stage_core(spark, root, target)
    version = publish_core(spark, run, target)
    names = ["fact_ratings", "dim_movies", "movie_metrics", "genre_metrics", "overview", "movies",
             "release_year", "genres"]
    parts = [published.read_published(spark, target, n).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(n).alias("table_name"), F.lit(version).alias("version"), "row_count") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reconcile_run(spark: SparkSession, run: CoreRun, target: str | None = None) -> DataFrame:
    """Seven checks between a core run's report and its written (or published) tables."""
    def read(name: str) -> DataFrame:
        if target:
            return published.read_published(spark, target, name)
        return files.read_table_at(spark, run.path(name))
    metrics = read("movie_metrics")
    genre = read("genre_metrics")
    return quality.reconcile(core_report(spark, run), read("fact_ratings"), read("dim_movies"), metrics,
                             views.movies_view(metrics), views.catalog_overview(metrics),
                             views.release_year_summary(metrics), views.genres_view(genre))


def reconcile_published(spark: SparkSession, root: str) -> DataFrame:
    """Run, publish and reconcile the core tables; the rows are the result (see ``enforce``)."""
    target = output_dir(spark, "serving")
    run = stage_core(spark, root, target)
    publish_core(spark, run, target)
    return reconcile_run(spark, run, target)


def archive_ingest(spark: SparkSession, root: str, out: str | None = None,
                   landed: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Accepted archives' member lines and a report of every archive's checks.

    An archive is accepted when its digest matches its sidecar and every
    member passes its CRC with all four CSV members present.  Rejected
    archives are written to the report with their reason.  The files are those
    of ``landed`` if given, else of the ``archive_files`` table.
    """
    out = out or run_dir(spark, "archives")
    files_df = EnrichmentFrames(spark, root).inputs.archive_files if landed is None else landed
    checks = (archives.verify_checksums(files_df).select("archive", F.col("passed").alias("digest_ok"))
              .join(archives.audit_archives(files_df).select("archive", F.col("passed").alias("members_ok"),
                                                             "damaged_members", "missing_required"),
                    "archive", "full"))
    reason = (F.when(~F.coalesce("digest_ok", F.lit(False)), "digest_mismatch")
              .when(~F.coalesce("members_ok", F.lit(False)), "damaged_or_missing_members"))
    report = checks.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    files.write_table(report, f"{out}/archive_checks")
    report_back = files.read_table_at(spark, f"{out}/archive_checks")
    accepted = files_df.join(report_back.where("accepted").select(F.col("archive").alias("file_name")),
                             "file_name", "left_semi")
    files.write_table(archives.extract_member_lines(accepted), f"{out}/member_lines")
    return files.read_table_at(spark, f"{out}/member_lines"), report_back


def archive_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    """Lines of the four required members of every accepted archive."""
    return archive_ingest(spark, root)[0]


def _member_fields(lines: DataFrame, member: str) -> DataFrame:
    """Records after the header of one required member, split into fields on the JVM."""
    body = lines.where(F.col("member").endswith(f"/{member}") & (F.col("line_no") > 1))
    return body.select("archive", csv_fields("line").alias("f"))


def rating_records(lines: DataFrame) -> DataFrame:
    f = F.col("f")
    return _member_fields(lines, "ratings.csv").select(
        "archive", F.get(f, 0).try_cast("long").alias("user_id"), F.get(f, 1).try_cast("long").alias("movie_id"),
        F.get(f, 2).try_cast("double").alias("rating"), F.get(f, 3).try_cast("long").alias("rating_timestamp"))


def movie_records(lines: DataFrame) -> DataFrame:
    f = F.col("f")
    return _member_fields(lines, "movies.csv").select(
        "archive", F.get(f, 0).try_cast("long").alias("movie_id"), F.get(f, 1).alias("title"), F.get(f, 2).alias("genres"))


def link_records(lines: DataFrame) -> DataFrame:
    """Records of the links members; external ids stay text, and an empty one is NULL."""
    f = F.col("f")
    return _member_fields(lines, "links.csv").select(
        "archive", F.get(f, 0).try_cast("long").alias("movie_id"), F.nullif(F.get(f, 1), F.lit("")).alias("imdb_id"),
        F.nullif(F.get(f, 2), F.lit("")).alias("tmdb_id"))


def archive_ratings_rows(spark: SparkSession, root: str) -> DataFrame:
    """Typed records of the ratings member of every accepted archive; unparsable fields are NULL."""
    return rating_records(archive_ingest(spark, root)[0])


def archive_movie_rows(spark: SparkSession, root: str) -> DataFrame:
    """Records of the movies member of every accepted archive; quoted titles stay whole, nothing is trimmed."""
    return movie_records(archive_ingest(spark, root)[0])


def tag_counts(tags: DataFrame) -> DataFrame:
    """Records and distinct users per movie and tag, and the movie's records over all its tags.

    ``tags`` has ``user_id, movie_id, tag``.  Tags that differ in case or outer
    white space are one; rows without a movie or a tag are left out.
    """
    named = tags.withColumn("tag", F.lower(blank_to_null("tag"))).where("movie_id is not null and tag is not null")
    counts = named.groupBy("movie_id", "tag").agg(
        F.count("*").alias("tag_count"), F.countDistinct("user_id").alias("user_count"))
    totals = named.groupBy("movie_id").agg(F.count("*").alias("movie_tag_count"))
    return counts.join(totals, "movie_id").select("movie_id", "tag", "tag_count", "user_count", "movie_tag_count")


def movie_tag_counts(spark: SparkSession, root: str) -> DataFrame:
    """How often users gave each tag to each movie, over all accepted archives."""
    fields, f = _member_fields(archive_ingest(spark, root)[0], "tags.csv"), F.col("f")
    return tag_counts(fields.select(F.get(f, 0).try_cast("long").alias("user_id"),
                                    F.get(f, 1).try_cast("long").alias("movie_id"), F.get(f, 2).alias("tag")))


TSV_COLUMNS = ["tconst", "title_type", "primary_title", "original_title", "is_adult", "start_year", "end_year",
               "runtime_minutes", "genres"]


SCORE_COLUMNS = ["tconst", "average_rating", "num_votes"]


def extract_records(files_df: DataFrame, kind: str, columns: list[str]) -> DataFrame:
    """Fields of the gzip extracts ``<kind>-*.tsv.gz`` with a sound header, split at every tab."""
    extracts = files_df.where(F.col("file_name").rlike(rf"^{re.escape(kind)}-.*\.tsv\.gz$"))
    good = archives.check_gzip_headers(extracts).where("passed").select("file_name")
    lines = archives.gzip_text_lines(extracts.join(good, "file_name", "left_semi"))
    fields = lines.where(F.col("line_no") > 1).select("file_name", F.split("line", "\t", -1).alias("f"))
    null_marker = "\\N"
    return fields.select("file_name", *[
        F.when(F.get("f", i) != null_marker, F.get("f", i)).alias(name) for i, name in enumerate(columns)])


def catalog_tsv_rows(spark: SparkSession, root: str) -> DataFrame:
    """Fields of the catalog extracts, split at every tab with quotes as plain characters."""
    return extract_records(EnrichmentFrames(spark, root).inputs.archive_files, "title.basics", TSV_COLUMNS)


def box_office_ingest_job(spark: SparkSession, root: str, frames: EnrichmentFrames | None = None,
                          out: str | None = None) -> DataFrame:
    """Ranked film rows of every page passing its rank check; rejected pages are reported.

    The table and the rejection report replace those of an earlier run.
    """
    f = frames or EnrichmentFrames(spark, root)
    out = out or output_dir(spark, "box_office")
    published.publish({"rejected_pages": f.rank_checks.where(~F.col("passed")), "top_grossing": f.top_grossing_films}, out)
    return published.read_published(spark, out, "top_grossing")


def award_ingest_job(spark: SparkSession, root: str, frames: EnrichmentFrames | None = None,
                     out: str | None = None) -> DataFrame:
    """Nominations of award files passing every check; failing files are reported and withheld.

    The tables replace those of an earlier run.
    """
    f = frames or EnrichmentFrames(spark, root)
    out = out or output_dir(spark, "awards")
    keys = quality.key_checks(f.awards, "oscars_awards", ["award_id"], [])
    if keys.where(F.col("violations") > 0).limit(1).count():
        raise JobFailed("award ids repeat across accepted files; nothing published")
    published.publish({"rejected_files": f.award_checks.where(~F.col("passed")), "oscars_awards": f.awards}, out)
    return published.read_published(spark, out, "oscars_awards")


def lookup_refresh(spark: SparkSession, root: str, out: str | None = None,
                   frames: EnrichmentFrames | None = None) -> dict[str, str]:
    f = frames or EnrichmentFrames(spark, root)
    out = out or output_dir(spark, "lookup")
    if f.api_films.isEmpty():
        raise JobFailed("the lookup answers hold no accepted binding; the published table stays as it was")
    version = published.publish({"resume_batches": f.missing_batches,
                                 "quarantine": quarantined_bindings(f.bindings, f.batch_plan),
                                 "api_wikidata_films": f.api_films}, out)
    base = published.version_path(out, version)
    return {"resume": f"{base}/resume_batches", "quarantine": f"{base}/quarantine", "api": f"{base}/api_wikidata_films"}


def lookup_refresh_job(spark: SparkSession, root: str, frames: EnrichmentFrames | None = None) -> DataFrame:
    """Rebuild the id-lookup table from landed answers; list unlanded batches; quarantine bad bindings."""
    paths = lookup_refresh(spark, root, frames=frames)
    return files.read_table_at(spark, paths["api"])


EXPORT_BOX_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()), T.StructField("rank", T.IntegerType()),
    T.StructField("title", T.StringType()), T.StructField("worldwide_gross_usd", T.LongType()),
    T.StructField("release_year", T.IntegerType()),
])
EXPORT_LOOKUP_SCHEMA = T.StructType([
    T.StructField("imdb_id", T.StringType()), T.StructField("wikidata_id", T.StringType()),
    T.StructField("country_of_origin", T.StringType()),
])


def export_box_office_csv(spark: SparkSession, root: str) -> DataFrame:
    """Export accepted top-grossing rows as one CSV with header, in page order, and read it back."""
    f = EnrichmentFrames(spark, root)
    out = run_dir(spark, "export")
    target = f"{out}/top_grossing.csv"
    files.export_csv(f.top_grossing_films.select(*EXPORT_BOX_SCHEMA.fieldNames()), target,
                     ["page_id", "rank"], f"{out}/_scratch")
    return files.read_export_csv(spark, target, EXPORT_BOX_SCHEMA)


def export_lookup_csv(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Export the id-lookup rows as one CSV ordered by ids; refuse while planned batches are missing.

    When batches are missing no export is written, the result is empty, and
    the refusal is recorded with the number of batches under ``refused_export``
    among the job's tables; with ``strict`` the refusal raises :class:`JobFailed` naming the count.
    """
    f = EnrichmentFrames(spark, root)
    missing = f.missing_batches.count()
    if missing:
        if strict:
            raise JobFailed(f"{missing} planned lookup batch(es) have not landed")
        refusal = spark.createDataFrame([("wikidata_films.csv", missing)], "export string, missing_batches long")
        published.publish({"refusals": refusal}, output_dir(spark, "refused_export"))
        return spark.createDataFrame([], T.StructType([T.StructField("line_no", T.LongType()),
                                                       *EXPORT_LOOKUP_SCHEMA.fields]))
    out = run_dir(spark, "export")
    target = f"{out}/wikidata_films.csv"
    files.export_csv(f.api_films.select(*EXPORT_LOOKUP_SCHEMA.fieldNames()), target,
                     ["imdb_id", "wikidata_id"], f"{out}/_scratch")
    return files.read_export_csv(spark, target, EXPORT_LOOKUP_SCHEMA)


def enrichment_publish(spark: SparkSession, root: str, target: str,
                       frames: EnrichmentFrames | None = None) -> DataFrame:
    """Publish the three enrichment tables and five matched views together, behind three gates.

    Gates: no key or NOT NULL violation, no planned lookup batch missing,
    every source matching some movie.  On failure nothing is published and
    :class:`JobFailed` is raised.
    """
    f = frames or EnrichmentFrames(spark, root)
    out = run_dir(spark, "enrichment")
    staged = {"top_grossing": f.top_grossing_films, "api_wikidata_films": f.api_films, "oscars_awards": f.awards}
    for name, df in staged.items():
        files.write_table(df, f"{out}/{name}")
    key_rows = quality.check_keys(*(files.read_table_at(spark, f"{out}/{n}") for n in staged), f.dim, f.metrics)
    coverage = quality.match_coverage(f.box_office, f.wikidata_movies, f.oscars_movies)
    files.write_table(key_rows, f"{out}/check_keys")
    files.write_table(coverage, f"{out}/match_coverage")
    problems = [f"key rule {r.table_name}/{r.rule}" for r in
                files.read_table_at(spark, f"{out}/check_keys").where(~F.col("passed")).collect()]
    missing = f.missing_batches.count()
    if missing:
        problems.append(f"{missing} lookup batch(es) missing")
    problems += [f"{r.source} matches no movie" for r in
                 files.read_table_at(spark, f"{out}/match_coverage").where(~F.col("passed")).collect()]
    report = quality.enrichment_report(f.top_grossing_films, f.api_films, f.awards, f.lookup_ids,
                                       files.read_table_at(spark, f"{out}/match_coverage"),
                                       snapshot_index_query(spark, root), f.lookup_batch_size)
    if problems:
        raise JobFailed("enrichment not published: " + "; ".join(problems))
    frames = {**{n: files.read_table_at(spark, f"{out}/{n}") for n in staged},
              "box_office": f.box_office, "wikidata_movies": f.wikidata_movies,
              "wikidata_countries": f.wikidata_countries, "oscars_movies": f.oscars_movies,
              "award_details": f.award_details}
    files.write_report(report, f"{out}/enrichment_report")
    published.publish(frames, target)
    return spark.read.schema(report.schema).json(f"{out}/enrichment_report")


def enrichment_publish_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish the enrichment when every gate passes and return the report row; fail when blocked."""
    return enrichment_publish(spark, root, output_dir(spark, "enrichment_serving"))


def full_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    """The whole chain, each step recorded as passed, failed or skipped.

    Order: archive checks, core transform, quality gate, publish, reconcile,
    the three enrichment ingests, then the enrichment publish.  A failed
    quality gate stops the core publish and everything that reads the
    published tables (reconcile, enrichment publish); the ingests, which read
    only landed files, still run and report.
    """
    steps: list[tuple[str, str, str]] = []

    def record(name: str, fn) -> bool:
        try:
            detail = fn()
            steps.append((name, "passed", str(detail if detail is not None else "")))
            return True
        except Exception as error:
            steps.append((name, "failed", str(error)))
            return False

    def skip(name: str, reason: str) -> None:
        steps.append((name, "skipped", reason))

    frames = EnrichmentFrames(spark, root)
    record("archive_checks", lambda: archive_ingest(spark, root)[1].where(~F.col("accepted")).count())
    state: dict = {}
    target = output_dir(spark, "serving")
    core_ok = record("core_transform", lambda: state.setdefault("run", stage_core(spark, root, target)).counts)
    published_ok = False
    if core_ok:
        run = state["run"]
        frames.metrics = files.read_table_at(spark, run.path("movie_metrics"))
        gate = quality.quality_gate(core_report(spark, run),
                                    quality.expected_counts(frames.raw_ratings, frames.inputs.titles))
        if record("quality_gate", lambda: quality.enforce(gate, "quality gate").count()):
            published_ok = record("publish_core", lambda: publish_core(spark, run, target))
            if published_ok:
                record("reconcile", lambda: quality.enforce(reconcile_run(spark, run, target), "reconcile").count())
            else:
                skip("reconcile", "core tables not published")
        else:
            skip("publish_core", "quality gate failed")
            skip("reconcile", "quality gate failed")
    else:
        for name in ("quality_gate", "publish_core", "reconcile"):
            skip(name, "core transform failed")
    record("box_office_ingest", lambda: box_office_ingest_job(spark, root, frames).count())
    record("lookup_refresh", lambda: lookup_refresh_job(spark, root, frames).count())
    record("award_ingest", lambda: award_ingest_job(spark, root, frames).count())
    if published_ok:
        record("enrichment_publish",
               lambda: enrichment_publish(spark, root, output_dir(spark, "enrichment_serving"),
                                          frames=frames).count())
    else:
        skip("enrichment_publish", "core tables not published")
    # Every step wrote its own output; the shared intermediates are no longer read.
    frames.release()
    return spark.createDataFrame(steps, "step string, status string, detail string")
