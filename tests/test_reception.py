"""Reception by year, one-off raters and leading groups, on rows made up for the test and against known totals."""

import pytest
from pyspark.sql import functions as F

from reelstat.operators import ranking, reception
from reelstat.plans import dashboard, enrichment
from tests.compare import spark_rows


@pytest.fixture(scope="module")
def fact(spark):
    rows = [(1, 7, 4.0, 2001), (1, 7, 2.0, 2003), (1, 7, 2.0, 2003),  # rated movie 7 only, three times
            (2, 7, 5.0, 2001), (2, 99, 1.0, 2001),                    # movie 99 is not in the catalog, but counts as one
            (3, 8, 3.0, 2002), (4, 8, 5.0, 2002), (5, 99, 1.0, 2002)]
    return spark.createDataFrame(rows, "user_id long, movie_id long, rating double, rating_year int")


@pytest.fixture(scope="module")
def movies(spark):
    return spark.createDataFrame([(7, "Seven", "x"), (8, None, "x"), (9, "Unrated", "x")],
                                 "movie_id long, title string, genres string")


def test_running_totals(fact, movies):
    assert spark_rows(reception.reception_by_year(fact, movies)) == [
        (7, 2001, "Seven", 2, 4.5, 2, 4.5), (7, 2003, "Seven", 2, 2.0, 4, 3.25), (8, 2002, None, 2, 4.0, 2, 4.0)]


def test_one_off_raters(fact, movies):
    assert spark_rows(reception.one_off_effect(fact, movies)) == [
        (7, "Seven", 4, 3, 3.25, 5.0), (8, None, 2, 2, 4.0, None)]


def test_leading_groups_keep_ties_and_nulls(spark):
    rows = [("a", 1), ("a", 1), ("a", 2), ("b", 3), ("b", 4), (None, 5), (None, 6), ("A", 7), ("c", None)]
    df = spark.createDataFrame(rows, "k string, v long")
    kept = {n: sorted({str(r.k) for r in ranking.keep_top_groups(df, "k", F.sum("v"), n).collect()}) for n in range(1, 7)}
    assert kept == {1: ["None"], 2: ["A", "None", "b"], 3: ["A", "None", "b"], 4: ["A", "None", "a", "b"],
                    5: ["A", "None", "a", "b", "c"], 6: ["A", "None", "a", "b", "c"]}
    assert ranking.keep_top_groups(df, "k", F.count("*"), 1).count() == 3


def test_leading_countries_are_the_top_countries(spark, small_root):
    kept = enrichment.leading_country_movies(spark, small_root)
    top = {r.country for r in dashboard.top_countries(spark, small_root).collect()}
    whole = enrichment.wikidata_countries(spark, small_root)
    assert spark_rows(kept) == spark_rows(whole.where(F.col("country").isin(list(top))))
