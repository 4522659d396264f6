"""Matching enrichment rows (box office, awards) to catalog movies by title and year."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from reelstat.functions import key_text, loose_key, loose_title_key, null_safe_key, title_key

RATING_COLUMNS = ["movielens_rating_count", "movielens_average_rating", "imdb_vote_count", "imdb_average_rating"]
AWARD_MATCH_FROM = 1980  # first ceremony year that is matched to the catalog
AWARD_RELEASE_LAG = 1    # a film is honoured at the ceremony one year after release
YEARS_APART = 1          # how far the year of a suggested movie may lie from the one wanted


def title_candidates(metrics: DataFrame) -> DataFrame:
    """Each movie's title key and the number of movies sharing (key, release year).

    The count is an aggregation joined back on the key rather than a window:
    the aggregation is partial, and AQE can split a very frequent key (such
    as the empty key of non-Latin titles) in the join.  NULL key parts count
    as equal, as the null-safe join condition states.
    """
    keyed = metrics.select("movie_id", "title", "release_year", title_key("title").alias("title_key"),
                           *RATING_COLUMNS)
    counts = keyed.groupBy("title_key", "release_year").agg(F.count(F.lit(1)).alias("match_count"))
    c = counts.alias("c")
    k = keyed.alias("k")
    joined = k.join(c, F.col("k.title_key").eqNullSafe(F.col("c.title_key"))
                    & F.col("k.release_year").eqNullSafe(F.col("c.release_year")), "inner")
    return joined.select("k.movie_id", "k.title", "k.release_year", "k.title_key", "c.match_count",
                         *[f"k.{c}" for c in RATING_COLUMNS])


def unique_movies(metrics: DataFrame) -> DataFrame:
    """Movies that alone hold their title key and release year: the only ones that may match.

    One aggregation finds them; a group of one row has that row as its minimum.
    """
    row = F.struct("movie_id", "title", *RATING_COLUMNS)
    groups = metrics.where(F.col("release_year").isNotNull()).groupBy(
        title_key("title").alias("title_key"), "release_year").agg(F.count(F.lit(1)).alias("movies"), F.min(row).alias("row"))
    return groups.where("movies = 1").select("title_key", "release_year", "row.*")


def box_office_matches(web_rows: DataFrame, movies: DataFrame) -> DataFrame:
    """Each top-grossing row with the one catalog movie of equal key and year, else NULLs."""
    web = web_rows.select(
        "page_id", "rank", F.col("title").alias("web_title"), "release_year", "worldwide_gross_usd",
        "source_url", "snapshot_at_utc", key_text("title").alias("_key"))
    movie = movies.select(
        F.col("title_key").alias("_key"), F.col("release_year").alias("_year"), "movie_id",
        F.col("title").alias("movielens_title"), *RATING_COLUMNS)
    joined = web.join(movie, (web["_key"] == movie["_key"]) & (web["release_year"] == movie["_year"]), "left")
    return joined.select("page_id", "rank", "web_title", "release_year", "worldwide_gross_usd", "source_url",
                         "snapshot_at_utc", "movie_id", "movielens_title", *RATING_COLUMNS)


def award_tallies(awards: DataFrame) -> DataFrame:
    """Nominations and wins per ceremony year and exact film title."""
    return (awards.where(F.col("film_title").isNotNull())
            .groupBy("ceremony_year", "film_title")
            .agg(F.count(F.lit(1)).alias("nomination_count"),
                 F.count_if(F.col("won")).alias("win_count"),
                 F.min("source_url").alias("source_url"),
                 F.min("snapshot_at_utc").alias("snapshot_at_utc"))
            .withColumn("title_key", key_text("film_title")))


def oscars_movies(tallies: DataFrame, movies: DataFrame, from_year: int = AWARD_MATCH_FROM,
                  lag: int = AWARD_RELEASE_LAG) -> DataFrame:
    """Each award film-year with the unique movie released ``lag`` years earlier.

    The year floor is part of the join condition, so earlier film-years stay
    as unmatched rows instead of being filtered out.
    """
    t = tallies.alias("t")
    m = movies.alias("m")
    cond = ((F.col("t.ceremony_year") >= F.lit(from_year))
            & (F.col("m.release_year") == F.col("t.ceremony_year") - F.lit(lag))
            & (F.col("m.title_key") == F.col("t.title_key")))
    return t.join(m, cond, "left").select(
        "t.ceremony_year", "t.film_title", "t.nomination_count", "t.win_count", "t.source_url",
        "t.snapshot_at_utc", "m.movie_id", F.col("m.title").alias("movielens_title"), "m.release_year",
        *[f"m.{c}" for c in RATING_COLUMNS])


def award_details(awards: DataFrame, film_years: DataFrame) -> DataFrame:
    """Every nomination with the movie and scores its film-year matched.

    Nominations without a film title never match; their NULL title is
    replaced by a salted placeholder for the join so they do not all land in
    one task.
    """
    a = awards.withColumn("_title", null_safe_key("film_title", "award_id")).alias("a")
    o = film_years.withColumn("_title", F.col("film_title")).alias("o")
    cond = (F.col("a.ceremony_year") == F.col("o.ceremony_year")) & (F.col("a._title") == F.col("o._title"))
    return a.join(o, cond, "left").select(
        "a.award_id", "a.ceremony_year", "a.category", "a.film_title", "a.nominee", "a.won",
        "a.source_url", "a.snapshot_at_utc", "o.movie_id", "o.movielens_average_rating",
        "o.movielens_rating_count", "o.imdb_average_rating", "o.imdb_vote_count")


def never_nominated(movies: DataFrame, film_years: DataFrame) -> DataFrame:
    """Movies whose id is not among the matched nominees (anti-join, not NOT IN)."""
    nominated = film_years.where(F.col("movie_id").isNotNull()).select("movie_id")
    return movies.join(nominated, "movie_id", "left_anti")


def unmatched_titles(box_office: DataFrame, film_years: DataFrame) -> DataFrame:
    """``source, title, wanted_year, source_rows``: the films of both sources that matched no movie."""
    web = box_office.where("movie_id is null").select(
        F.lit("box_office").alias("source"), F.col("web_title").alias("title"), F.col("release_year").alias("wanted_year"))
    awards = film_years.where(F.col("movie_id").isNull() & (F.col("ceremony_year") >= AWARD_MATCH_FROM)).select(
        F.lit("oscars").alias("source"), F.col("film_title").alias("title"),
        (F.col("ceremony_year") - AWARD_RELEASE_LAG).alias("wanted_year"))
    return web.union(awards).groupBy("source", "title", "wanted_year").agg(F.count("*").alias("source_rows"))


def suggest_matches(unmatched: DataFrame, dim: DataFrame) -> DataFrame:
    """Movies with the same loose title key, released at most a year from the one wanted.

    Each wanted title asks for every year that would do, so the search is an
    equi-join on key and year: a common key is spread by year, and no title is
    compared with movies of other years.
    """
    asked = unmatched.withColumn("key", loose_key("title")).withColumn("release_year", F.explode(F.sequence(
        F.col("wanted_year") - YEARS_APART, F.col("wanted_year") + YEARS_APART))).where("key != ''")
    movies = dim.select("movie_id", F.col("title").alias("movie_title"), "release_year", loose_title_key("title").alias("key"))
    return asked.join(movies, ["key", "release_year"]).select(
        "source", "title", "wanted_year", "movie_id", "movie_title", "release_year", "source_rows")
