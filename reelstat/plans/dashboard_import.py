"""Publish the tables that the dashboard imports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from reelstat.operators import views
from reelstat.plans.enrichment import EnrichmentFrames
from reelstat.session import output_dir
from reelstat.sinks import published
from reelstat.sinks.views import DASHBOARD_COLUMNS, dashboard_table


def dashboard_tables(f: EnrichmentFrames) -> dict[str, DataFrame]:
    """The eight imported tables by name."""
    found = {
        "overview": views.catalog_overview(f.metrics), "movies": f.movies_view, "release_year": f.release_years,
        "genres": f.genres_view, "box_office": f.box_office, "wikidata_movies": f.wikidata_movies,
        "wikidata_countries": f.wikidata_countries, "oscars_movies": f.oscars_movies,
    }
    return {name: dashboard_table(found[name], name) for name in DASHBOARD_COLUMNS}


def open_dashboard(spark: SparkSession, target: str | None = None) -> dict[str, DataFrame]:
    """The published tables by name, all of one version, also registered as views ``dashboard_<name>`` of the session."""
    target = target or output_dir(spark, "dashboard")
    version = published.current_version(spark, target)
    if version is None:
        raise FileNotFoundError(f"no dashboard tables under {target}")
    found = {name: spark.read.parquet(f"{published.version_path(target, version)}/{name}") for name in DASHBOARD_COLUMNS}
    for name, table in found.items():
        table.createOrReplaceTempView(f"dashboard_{name}")
    return found


def table_report(name: str, table: DataFrame) -> DataFrame:
    """One row with a table's name, its column names by code point, its rows and its latest snapshot time."""
    latest = F.max("snapshot_at_utc") if "snapshot_at_utc" in table.columns else F.lit(None).cast("timestamp_ntz")
    return table.agg(F.count("*").alias("row_count"), latest.alias("latest_snapshot")).select(
        F.lit(name).alias("table_name"), F.array(*map(F.lit, sorted(table.columns))).alias("column_names"),
        "row_count", "latest_snapshot")


def dashboard_import_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish the eight tables together and report what each holds, read back from where readers find it.

    Readers see the earlier eight tables until all new ones are written; a run
    that fails leaves them as they were.  Lookup batches that have not landed
    do not stop the job.
    """
    frames = EnrichmentFrames(spark, root)
    target = output_dir(spark, "dashboard")
    published.publish(dashboard_tables(frames), target)
    frames.release()
    return reduce(DataFrame.union, [table_report(name, table) for name, table in open_dashboard(spark, target).items()])
