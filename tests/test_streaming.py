"""Streaming results equal the batch results after a stop and restart."""
from reelstat.sinks.published import read_published
from reelstat.streaming import ratings as streaming


def test_stream_over_several_files_and_restart(spark, tmp_path):
    # Rows made up for the test, landed as three files; the stream takes one file per batch.
    src = tmp_path / "landing"
    rows = [(1, 10, 4.0, 100), (1, 10, 4.0, 100), (2, 10, 9.0, 100), (3, 11, 2.5, 5), (None, 11, 3.0, 5)]
    for i in range(3):
        spark.createDataFrame(rows[i::3], streaming.RATINGS_SCHEMA).coalesce(1).write.parquet(str(src / f"part{i}"))
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    for _ in range(2):
        streaming.start_stats_stream(streaming.rating_stream(spark, str(src) + "/*"), out, ckpt).awaitTermination()
    got = {r.movie_id: (r.movielens_rating_count, r.movielens_average_rating) for r in read_published(spark, out, "movie_stats").collect()}
    assert got == {10: (2, 4.0), 11: (1, 2.5)}


def test_restart_picks_up_only_new_files(spark, tmp_path):
    # Made-up ratings for the test, landing in two steps with a restart in between.
    src = tmp_path / "landing"
    first = [(1, 10, 4.0, 100), (1, 10, 4.0, 100), (2, 11, 9.0, 100)]
    second = [(3, 10, 2.0, 1262304000), (4, 12, 3.5, 5)]
    fact_out, fact_ckpt = str(tmp_path / "fact"), str(tmp_path / "fact_ckpt")
    stats_out, stats_ckpt = str(tmp_path / "stats"), str(tmp_path / "stats_ckpt")

    def run_both():
        streaming.start_fact_stream(streaming.rating_stream(spark, str(src) + "/*"), fact_out, fact_ckpt) \
            .awaitTermination()
        streaming.start_stats_stream(streaming.rating_stream(spark, str(src) + "/*"), stats_out, stats_ckpt) \
            .awaitTermination()

    spark.createDataFrame(first, streaming.RATINGS_SCHEMA).coalesce(1).write.parquet(str(src / "a"))
    run_both()
    assert spark.read.parquet(fact_out).count() == 2
    spark.createDataFrame(second, streaming.RATINGS_SCHEMA).coalesce(1).write.parquet(str(src / "b"))
    run_both()
    fact = sorted((r.user_id, r.movie_id, r.rating_year) for r in spark.read.parquet(fact_out).collect())
    assert fact == [(1, 10, 1970), (1, 10, 1970), (3, 10, 2010), (4, 12, 1970)]
    stats = {r.movie_id: (r.movielens_rating_count, round(r.movielens_average_rating, 6))
             for r in read_published(spark, stats_out, "movie_stats").collect()}
    assert stats == {10: (3, round(10.0 / 3, 6)), 12: (1, 3.5)}
