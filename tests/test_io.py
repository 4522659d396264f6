"""File readers and view helpers on files written by the test."""

import gzip

from pyspark.sql import functions as F

from reelstat.operators.ranking import keep_top_groups
from reelstat.sinks import views
from reelstat.sources import delimited, snapshots


def test_read_quoted_csv(spark, tmp_path):
    # Made-up rows: a title with a comma and doubled quotes, a non-numeric id, a short row and \N.
    path = tmp_path / "movies.csv"
    path.write_text('movieId,title,genres\n1,"Dawn, The ""Red"" (1990)",Drama\nx,Plain,\\N\n3,Short\n',
                    encoding="utf-8")
    rows = delimited.read_quoted_csv(spark, str(path), delimited.MOVIES_SCHEMA).collect()
    assert [tuple(r) for r in rows] == [(1, 'Dawn, The "Red" (1990)', "Drama"), (None, "Plain", None),
                                        (3, "Short", None)]


def test_read_raw_tsv_keeps_leading_quote(spark, tmp_path):
    path = tmp_path / "basics.tsv.gz"
    lines = "\t".join(f.name for f in delimited.TITLE_BASICS_SCHEMA.fields) + "\n"
    lines += 'tt0000001\tmovie\t"Quoted start\tx\t0\t1999\t\\N\t90\tDrama\n'
    path.write_bytes(gzip.compress(lines.encode()))
    row = delimited.read_raw_tsv(spark, str(path), delimited.TITLE_BASICS_SCHEMA).first()
    assert row.primaryTitle == '"Quoted start' and row.startYear == "1999" and row.endYear is None


def test_read_snapshots(spark, tmp_path):
    (tmp_path / "a.json").write_text("{}")
    (tmp_path / "b.json").write_text("[]")
    files = snapshots.read_snapshots(spark, str(tmp_path / "*.json"))
    assert files.count() == 2
    assert spark.range(1).select(snapshots.latest_snapshot(files).alias("t")).first().t is not None


def test_register_views_needs_all_enrichment_tables(spark):
    df = spark.range(1)
    names = views.register_views({"overview": df, "box_office": df}, {"top_grossing": df})
    assert names == ["overview"]
    names = views.register_views({"overview": df, "box_office": df},
                                 {"top_grossing": df, "api_wikidata_films": df, "oscars_awards": df})
    assert names == ["overview", "box_office"]


def test_dashboard_table_drops_zone(spark):
    df = spark.sql("SELECT 7L AS page_id, 1 AS rank, 'a' AS web_title, 2000 AS release_year, 5L AS worldwide_gross_usd, "
                   "'u' AS source_url, TIMESTAMP'2025-01-01 10:00:00' AS snapshot_at_utc, NULL AS movie_id, "
                   "NULL AS movielens_title, NULL AS movielens_rating_count, NULL AS movielens_average_rating, "
                   "NULL AS imdb_vote_count, NULL AS imdb_average_rating, 'x' AS extra")
    out = views.dashboard_table(df, "box_office")
    assert "extra" not in out.columns and "source_url" not in out.columns and "page_id" in out.columns
    assert dict(out.dtypes)["snapshot_at_utc"] == "timestamp_ntz"


def test_keep_top_groups_keeps_ties(spark):
    rows = [("a", 1), ("a", 2), ("b", 3), ("b", 4), ("c", 5)]
    df = spark.createDataFrame(rows, "k string, v long")
    kept = keep_top_groups(df, "k", F.count(F.lit(1)), 1)
    assert sorted(r.k for r in kept.collect()) == ["a", "a", "b", "b"]


def test_jdbc_publish_loads_everything_before_one_swap(spark, monkeypatch):
    from reelstat.sinks import jdbc
    calls = []
    monkeypatch.setattr(jdbc, "load_staging", lambda df, url, name, properties=None: calls.append(("load", name)))

    def fake_swap(spark, url, names, statements_after=None, properties=None, statements_before=None,
                  rename_sql=jdbc.RENAME_SQL):
        calls.append(("swap", tuple(names), tuple(statements_before), tuple(statements_after)))

    monkeypatch.setattr(jdbc, "swap_in", fake_swap)
    df = spark.range(1)
    jdbc.publish_tables({"a": df, "b": df}, "jdbc:example", views={"v": "SELECT 1"})
    assert calls == [("load", "a"), ("load", "b"),
                     ("swap", ("a", "b"), ("DROP VIEW IF EXISTS v",), ("CREATE VIEW v AS SELECT 1",))]


def test_jdbc_publish_swaps_nothing_when_a_load_fails(spark, monkeypatch):
    from reelstat.sinks import jdbc
    swapped = []

    def failing_load(df, url, name, properties=None):
        if name == "b":
            raise RuntimeError("load failed")

    monkeypatch.setattr(jdbc, "load_staging", failing_load)
    monkeypatch.setattr(jdbc, "swap_in", lambda *a, **k: swapped.append(True))
    import pytest
    with pytest.raises(RuntimeError):
        jdbc.publish_tables({"a": spark.range(1), "b": spark.range(1)}, "jdbc:example")
    assert swapped == []
