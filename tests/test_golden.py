"""A five-movie catalog built here, with expected values worked out by hand.

All names, ids, pages, lookup answers and award rows are made up for the test.
"""

import datetime as dt
import hashlib
import json

import pytest

from reelstat.operators import measures, quality, views
from reelstat.plans.enrichment import EnrichmentFrames

SNAP = dt.datetime(2025, 1, 1, 12, 0, 0)


class GoldenFrames(EnrichmentFrames):
    award_min_rows = 1


def _page() -> str:
    rows = [("1", "RED HARBOR", "$1,000", "1996"), ("2", "Twin", "$900", "2001"),
            ("3", "The Voyage", "$800", "1978"), ("4", "Red Harbor", "$700", "1995")]
    body = "".join(f"<tr><td>{r}</td><td>1</td><th><i>{t}</i></th><td>{g}</td><td>{y}</td></tr>"
                   for r, t, g, y in rows)
    return ("<html><body><table class='wikitable'><caption>Highest-grossing films</caption>"
            "<tr><th>Rank</th><th>Peak</th><th>Title</th><th>Gross</th><th>Year</th></tr>" + body +
            "</table></body></html>")


def _lookup_body() -> str:
    def b(imdb, item, country=None):
        d = {"imdb": {"value": imdb}, "film": {"value": f"http://entity.example.org/entity/{item}"}}
        if country:
            d["countryLabel"] = {"value": country}
        return d
    return json.dumps({"results": {"bindings": [
        b("tt0001234", "Q9", "France"), b("tt0001234", "Q9", "Italy"), b("tt0001234", "Q10", "France"),
        b("tt12345678", "Q2")]}})


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("golden"))

    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")

    write("film_ratings", [(1, 1, 4.0, 946684799), (2, 1, 5.0, 946684800), (1, 2, 0.5, 1000000000),
                           (1, 3, 3.5, 1000000000), (2, 5, 3.0, 1000000000), (3, 1, 5.5, 1000000000),
                           (None, 1, 4.0, 1000000000), (3, 2, 4.0, 0)],
          "userId long, movieId long, rating double, timestamp long")
    write("film_titles", [(1, "Red Harbor (1995)", "Drama|Comedy"), (2, "Twin (2001)", "Drama"),
                          (3, "Twin! (2001)", "(no genres listed)"), (4, "Voyage, The (1978)", "Comedy"),
                          (5, "Untitled", "Drama")], "movieId long, title string, genres string")
    write("film_links", [(1, "1234", "11"), (2, "12345678", "22"), (3, None, "33"), (4, "0000044", "44")],
          "movieId long, imdbId string, tmdbId string")
    basics = "tconst string, titleType string, primaryTitle string, originalTitle string, isAdult string, " \
             "startYear string, endYear string, runtimeMinutes string, genres string"
    write("title_basics", [("tt0001234", "movie", "a", "a", "0", "1996", None, "100", None),
                           ("tt12345678", "movie", "b", "b", "0", None, None, "abc", None)], basics)
    write("title_scores", [("tt0001234", 8.0, 3000), ("tt12345678", 6.0, 1000), ("tt0000044", 7.0, 1500)],
          "tconst string, averageRating double, numVotes long")
    write("gross_pages", [(1, "https://pages.example.org/top", SNAP, _page())],
          "page_id long, url string, fetched_at timestamp, html string")
    ids = ["tt0000044", "tt0001234", "tt12345678"]
    name = f"wikidata_000_{hashlib.sha256(chr(10).join(ids).encode()).hexdigest()[:12]}.json"
    write("lookup_responses", [(name, 0, SNAP, _lookup_body())],
          "file_name string, batch_index long, fetched_at timestamp, body string")
    csv = ("id,year,category,film,nominee,won\n1,1997,A,Red Harbor,x,1\n2,1997,B,Red Harbor,y,0\n"
           "3,1979,A,\"Voyage, The\",z,1\n4,2002,A,Twin,w,0\n5,1997,C,,v,1\n").encode()
    write("award_files", [(1, "awards.csv", SNAP, bytearray(csv))],
          "file_id long, file_name string, fetched_at timestamp, content binary")
    write("archive_files", [("none.txt", SNAP, bytearray(b""))], "file_name string, fetched_at timestamp, content binary")
    return GoldenFrames(spark, root)


def test_report_and_years(golden):
    report = quality.quality_report(golden.raw_ratings, golden.dim).first()
    assert (report.raw_rating_rows, report.valid_rating_rows, report.rejected_rating_rows, report.movie_rows,
            report.movies_with_imdb_rating) == (8, 5, 3, 5, 3)
    assert sorted(r.rating_year for r in golden.fact.collect()) == [1999, 2000, 2001, 2001, 2001]


def test_movie_metrics(golden):
    got = {r.movie_id: (r.tconst, r.release_year, r.runtime_minutes, r.movielens_rating_count,
                        r.movielens_average_rating,
                        None if r.movielens_rating_stddev is None else round(r.movielens_rating_stddev, 4))
           for r in golden.metrics.collect()}
    assert got == {1: ("tt0001234", 1996, 100, 2, 4.5, 0.7071), 2: ("tt12345678", 2001, None, 1, 0.5, None),
                   3: (None, 2001, None, 1, 3.5, None), 4: ("tt0000044", 1978, None, None, None, None),
                   5: (None, None, None, 1, 3.0, None)}


def test_summaries(golden):
    assert {tuple(r) for r in golden.genre_metrics.collect()} == {
        ("Comedy", 1996, 2, 4.5), ("Drama", 1996, 2, 4.5), ("Drama", 2001, 1, 0.5), ("Drama", None, 1, 3.0)}
    assert tuple(views.catalog_overview(golden.metrics).first()) == (5, 4, 5, 3, 5500)
    assert sorted(tuple(r) for r in golden.release_years.collect()) == [
        (1978, 0, 0, None, 1, 1500, 7.0), (1996, 1, 2, 4.5, 1, 3000, 8.0), (2001, 2, 2, 2.0, 1, 1000, 6.0)]


def test_box_office_matches(golden):
    got = {r["rank"]: r.movie_id for r in golden.box_office.collect()}
    assert got == {1: 1, 2: None, 3: None, 4: None}


def test_lookup_views(golden):
    movies = {r.movie_id: (r.wikidata_id, r.country_of_origin) for r in golden.wikidata_movies.collect()}
    assert movies[1] == ("Q10; Q9", "France; France; Italy")
    assert movies[2] == ("Q2", None)
    assert movies[3] == movies[4] == movies[5] == (None, None)
    first = golden.wikidata_movies.where("movie_id = 1").drop("country_of_origin", "snapshot_at_utc").first()
    assert tuple(first) == (1, "Red Harbor (1995)", 1996, 2, 4.5, 3000, 8.0, "Q10; Q9")
    assert sorted(tuple(r) for r in golden.wikidata_countries.collect()) == [
        (1, "France", 2, 2, 4.5, 3000, 8.0), (1, "Italy", 2, 2, 4.5, 3000, 8.0)]


def test_awards(golden):
    got = sorted((r.ceremony_year, r.film_title, r.nomination_count, r.win_count, r.movie_id)
                 for r in golden.oscars_movies.collect())
    assert got == [(1979, "Voyage, The", 1, 1, None), (1997, "Red Harbor", 2, 1, 1), (2002, "Twin", 1, 0, None)]
    details = {r.award_id: r.movie_id for r in golden.award_details.collect()}
    assert details == {1: 1, 2: 1, 3: None, 4: None, 5: None}
    cohorts = measures.award_cohorts(golden.oscars_movies, golden.never_nominated).first()
    assert (cohorts.winner_mean, cohorts.nominee_mean, cohorts.never_nominated_mean) == (8.0, None, 6.0)
