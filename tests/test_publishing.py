"""What readers see after publishing, and after a run that must not publish.

The catalog is the made-up one of test_golden.
"""

import os

import pytest

from reelstat.plans import jobs
from reelstat.plans.enrichment import EnrichmentFrames
from reelstat.sinks import published
from reelstat.streaming import ratings as streaming
from tests.test_golden import GoldenFrames, golden


@pytest.fixture
def without_answers(spark, golden, tmp_path):
    """The same catalog, but no lookup answer has landed."""
    for name in os.listdir(golden.root):
        if name != "lookup_responses.parquet":
            (tmp_path / name).symlink_to(os.path.join(golden.root, name))
    golden.inputs.lookup_responses.limit(0).write.parquet(str(tmp_path / "lookup_responses.parquet"))
    return str(tmp_path)


def test_enrichment_is_published_or_left_alone(spark, golden, without_answers, tmp_path):
    target = str(tmp_path / "served")
    report = jobs.enrichment_publish(spark, golden.root, target, golden)
    assert report.count() == 1
    matched = published.read_published(spark, target, "box_office").where("movie_id is not null")
    assert [(r["rank"], r.movie_id) for r in matched.collect()] == [(1, 1)]
    assert published.read_published(spark, target, "award_details").count() == 5
    version = published.current_version(spark, target)
    with pytest.raises(jobs.JobFailed, match="1 lookup batch"):
        jobs.enrichment_publish(spark, without_answers, target, GoldenFrames(spark, without_answers))
    assert published.current_version(spark, target) == version


def test_empty_lookup_result_keeps_the_served_table(spark, golden, without_answers, tmp_path):
    target = str(tmp_path / "lookup")
    jobs.lookup_refresh(spark, golden.root, target)
    before = published.read_published(spark, target, "api_wikidata_films").count()
    with pytest.raises(jobs.JobFailed):
        jobs.lookup_refresh(spark, without_answers, target, EnrichmentFrames(spark, without_answers))
    assert before == published.read_published(spark, target, "api_wikidata_films").count() == 3


def test_stream_begins_anew_over_a_table_written_anew(spark, tmp_path):
    path = str(tmp_path / "film_ratings.parquet")
    for rows in ([(1, 10, 4.0, 100), (2, 11, 3.0, 100)], [(3, 12, 2.0, 100)]):
        spark.createDataFrame(rows, streaming.RATINGS_SCHEMA).write.mode("overwrite").parquet(path)
        for _ in range(2):
            assert {r.movie_id for r in streaming.stream_movie_stats(spark, str(tmp_path)).collect()} == {r[1] for r in rows}
            assert {r.movie_id for r in streaming.stream_rating_fact(spark, str(tmp_path)).collect()} == {r[1] for r in rows}
    more = [(4, 13, 2.0, 100)]
    spark.createDataFrame(more, streaming.RATINGS_SCHEMA).write.mode("append").parquet(path)
    assert {r.movie_id for r in streaming.stream_movie_stats(spark, str(tmp_path)).collect()} == {12, 13}
