"""The tables published for the dashboard: their content, their times, and what a failed run leaves."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reelstat.functions import to_utc_naive
from reelstat.plans import dashboard_import, enrichment
from reelstat.session import output_dir
from reelstat.sinks import published


def test_all_tables_or_none_are_replaced(spark, small_root, monkeypatch):
    report = {r.table_name: r for r in dashboard_import.dashboard_import_job(spark, small_root).collect()}
    tables = dashboard_import.open_dashboard(spark)
    assert set(report) == set(tables) and len(report) == 8
    for name, query, dropped in (("box_office", enrichment.box_office_matches, "source_url"),
                                 ("oscars_movies", enrichment.oscars_movies, "source_url"),
                                 ("wikidata_countries", enrichment.wikidata_countries, "none")):
        expected = query(spark, small_root).drop(dropped)
        if "snapshot_at_utc" in expected.columns:  # the session is in UTC here
            expected = expected.withColumn("snapshot_at_utc", F.col("snapshot_at_utc").cast("timestamp_ntz"))
            assert report[name].latest_snapshot == expected.agg(F.max("snapshot_at_utc")).first()[0]
        assert report[name].column_names == sorted(expected.columns)
        assert report[name].row_count == expected.count()
        assert expected.select(tables[name].columns).exceptAll(tables[name]).isEmpty()

    version = published.current_version(spark, output_dir(spark, "dashboard"))
    write = published.write_table

    def fail_at_the_last(df, path, partition_by=None):
        if path.endswith("oscars_movies"):
            raise OSError("disk full")
        return write(df, path, partition_by)

    monkeypatch.setattr(published, "write_table", fail_at_the_last)
    with pytest.raises(OSError):
        dashboard_import.dashboard_import_job(spark, small_root)
    assert published.current_version(spark, output_dir(spark, "dashboard")) == version
    assert {n: t.count() for n, t in dashboard_import.open_dashboard(spark).items()} == {
        n: r.row_count for n, r in report.items()}
    assert spark.table("dashboard_movies").count() == report["movies"].row_count


def test_times_survive_clock_changes(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        hours = spark.range(1730611800 - 7200, 1730611800 + 7200, 1800).union(spark.range(-86401, -86400))
        rows = hours.select("id", to_utc_naive(F.timestamp_seconds("id")).alias("t")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert all(r.t == dt.datetime(1970, 1, 1) + dt.timedelta(seconds=r.id) for r in rows)
