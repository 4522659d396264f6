"""Jobs that write: round trips, reruns, gates and exports."""

import pytest
from pyspark.sql import functions as F

from reelstat.operators import quality
from reelstat.sinks.published import read_published
from reelstat.plans import enrichment, jobs
from reelstat.plans.enrichment import EnrichmentFrames
from tests.compare import spark_rows


def test_bulk_csv_keeps_hard_strings(spark):
    from reelstat.sinks import files
    rows = [(1, 'A, "B"', " pad "), (2, "", None), (3, "line\nbreak", "雪")]
    df = spark.createDataFrame(rows, "id long, a string, b string")
    path = f"{jobs.run_dir(spark, 'csv')}/t"
    files.write_bulk_csv(df, path)
    back = files.read_bulk_csv(spark, path, df.schema)
    assert spark_rows(back) == spark_rows(df)


def test_export_box_office_csv_round_trip(spark, small_root):
    out = jobs.export_box_office_csv(spark, small_root).orderBy("line_no").collect()
    rows = EnrichmentFrames(spark, small_root).top_grossing_films.orderBy("page_id", "rank").collect()
    assert [r.line_no for r in out] == list(range(1, len(rows) + 1))
    assert [(r.page_id, r["rank"], r.title, r.worldwide_gross_usd, r.release_year) for r in out] == [
        (r.page_id, r["rank"], r.title, r.worldwide_gross_usd, r.release_year) for r in rows]


def test_export_lookup_csv_refuses_while_batches_missing(spark):
    from tests.compare import data_root
    root = data_root("sf0.1")
    assert EnrichmentFrames(spark, root).missing_batches.count() > 0
    assert jobs.export_lookup_csv(spark, root).count() == 0
    with pytest.raises(jobs.JobFailed):
        jobs.export_lookup_csv(spark, root, strict=True)


def test_ingest_jobs(spark, small_root):
    box = jobs.box_office_ingest_job(spark, small_root)
    assert box.where(F.greatest(*[F.col(c).isNull() for c in box.columns])).count() == 0
    assert box.count() == box.select("page_id", "rank").distinct().count()
    awards = jobs.award_ingest_job(spark, small_root)
    assert awards.count() == awards.select("award_id").distinct().count()
    api = jobs.lookup_refresh_job(spark, small_root)
    assert spark_rows(api) == spark_rows(enrichment.api_wikidata_films(spark, small_root))


def test_quality_gate_fails_on_dirty_ratings(spark, small_root):
    from reelstat.plans.checks import core_quality_gate
    gate = core_quality_gate(spark, small_root)
    rows = {r.check_name: r.passed for r in gate.collect()}
    assert rows == {"raw_rating_count": True, "no_rejects": False, "movie_count": True, "imdb_matches": True}
    with pytest.raises(quality.CheckFailed):
        quality.enforce(gate, "quality gate")


def test_publish_switches_all_tables_together(spark, small_root):
    from reelstat.sinks import published
    target = jobs.run_dir(spark, "publish")
    a = spark.createDataFrame([(1,)], "x int")
    b = spark.createDataFrame([(2,), (3,)], "x int")
    first = published.publish({"t1": a, "t2": a}, target)
    second = published.publish({"t1": b, "t2": b}, target)
    assert first != second and published.current_version(spark, target) == second
    assert published.read_published(spark, target, "t1").count() == 2
    bad = spark.createDataFrame([(1,)], "x int").selectExpr("raise_error('boom') AS x")
    with pytest.raises(Exception):
        published.publish({"t1": b, "t2": bad}, target)
    assert published.current_version(spark, target) == second


def test_archive_rows(spark, small_root):
    lines, report = jobs.archive_ingest(spark, small_root)
    accepted = {r.archive for r in report.where("accepted").collect()}
    assert {r.archive for r in lines.select("archive").distinct().collect()} == accepted
    ratings = jobs.archive_ratings_rows(spark, small_root)
    assert ratings.count() == lines.where(F.col("member").endswith("/ratings.csv") & (F.col("line_no") > 1)).count()
    movies = jobs.archive_movie_rows(spark, small_root)
    assert movies.where(F.col("title").contains(",")).count() > 0
    tsv = jobs.catalog_tsv_rows(spark, small_root)
    assert tsv.where(F.col("tconst").isNull()).count() == 0


def test_full_refresh_stops_publishing_after_a_failed_gate(spark, small_root):
    steps = {r.step: r.status for r in jobs.full_refresh_job(spark, small_root).collect()}
    assert steps["core_transform"] == "passed"
    assert steps["quality_gate"] == "failed"
    assert steps["publish_core"] == steps["reconcile"] == steps["enrichment_publish"] == "skipped"
    assert steps["box_office_ingest"] == steps["lookup_refresh"] == steps["award_ingest"] == "passed"


def test_ingest_reruns_replace_rows(spark, small_root):
    out = jobs.run_dir(spark, "ingest")
    first = jobs.box_office_ingest_job(spark, small_root, out=out).count()
    again = jobs.box_office_ingest_job(spark, small_root, out=out).count()
    assert first == again == read_published(spark, out, "top_grossing").count()
    awards = jobs.run_dir(spark, "ingest")
    a1 = jobs.award_ingest_job(spark, small_root, out=awards).count()
    assert jobs.award_ingest_job(spark, small_root, out=awards).count() == a1


def test_release_removes_only_what_the_frames_wrote(spark, small_root):
    import os
    f = EnrichmentFrames(spark, small_root)
    f.metrics, f.parsed_pages
    made = [p.replace("file:", "") for p in f.made]
    assert len(made) == 2 and all(os.path.isdir(p) for p in made)
    f.release()
    assert not any(os.path.exists(p) for p in made) and f.made == []
    assert os.path.exists(os.path.join(small_root, "film_ratings.parquet"))


def test_tags_differing_in_case_and_space_are_one(spark):
    # Tags made up for the test.
    rows = [(1, 7, "Sci-Fi "), (1, 7, "sci-fi"), (2, 7, " SCI-FI"), (None, 7, "old"), (3, 7, "  "), (3, None, "old"), (3, 8, None)]
    found = jobs.tag_counts(spark.createDataFrame(rows, "user_id long, movie_id long, tag string"))
    assert {tuple(r) for r in found.collect()} == {(7, "sci-fi", 3, 2, 4), (7, "old", 1, 0, 4)}


def test_lookup_requests_encode_the_whole_query(spark):
    # Batches made up for the test; the second holds a malformed id.
    from urllib.parse import quote_plus

    from reelstat.functions import batch_request
    from reelstat.operators.lookup import lookup_requests
    plan = spark.createDataFrame([(0, "a.json", ["tt0000001", "tt0000002"]), (1, "b.json", ["tt1"])],
                                 "batch_index long, file_name string, ids array<string>")
    plan = plan.withColumn("request_values", batch_request("ids"))
    good, bad = lookup_requests(plan, spark.createDataFrame([("a.json",)], "file_name string")).orderBy("batch_index").collect()
    assert good.landed and 'VALUES ?imdb { "tt0000001" "tt0000002" }' in good.query
    assert good.request_url.endswith(f"?query={quote_plus(good.query)}&format=json")
    assert (bad.landed, bad.query, bad.request_url) == (False, None, None)


def test_grouped_measures_add_up(spark, small_root):
    from reelstat.plans import dashboard
    groups = dashboard.measures_by_group(spark, small_root).collect()
    whole = dashboard.movie_means(spark, small_root).first()
    gross = dashboard.box_office_measures(spark, small_root).first()
    assert sum(r.movie_count for r in groups) == whole.movie_count
    assert sum(r.movie_ratings for r in groups) == whole.movie_ratings
    assert sum(r.total_gross for r in groups) == gross.total_gross and sum(r.box_office_rows for r in groups) == gross.all_rows
