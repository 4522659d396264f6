"""Top-grossing pages: table rows to ranked film rows, rank checks and ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from reelstat.functions import parse_rank, parse_usd, parse_year, strip_marks


def box_office_rows(cells: DataFrame) -> DataFrame:
    """Rank, title, gross and year from table rows with at least 5 cells.

    Header, note and incomplete rows drop out because a field does not parse.
    """
    c = F.col("cells")
    parsed = cells.where(F.size(c) >= 5).select(
        "page_id", "row_no",
        parse_rank(F.get(c, 0)).alias("rank"),
        strip_marks(F.get(c, 2)).alias("title"),
        parse_usd(F.get(c, 3)).alias("worldwide_gross_usd"),
        parse_year(F.get(c, 4)).alias("release_year"),
    )
    return parsed.where(F.col("rank").isNotNull() & F.col("worldwide_gross_usd").isNotNull()
                        & F.col("release_year").isNotNull() & (F.col("title") != ""))


def check_rank_sequence(pages_found: DataFrame, rows: DataFrame) -> DataFrame:
    """Per page: target table found, rows parsed, and ranks exactly 1..n."""
    per_page = rows.groupBy("page_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("rank").alias("min_rank"),
        F.max("rank").alias("max_rank"),
        F.count_distinct("rank").alias("distinct_ranks"),
    )
    out = pages_found.join(per_page, "page_id", "left")
    n = F.coalesce(F.col("row_count"), F.lit(0).cast("long"))
    d = F.coalesce(F.col("distinct_ranks"), F.lit(0).cast("long"))
    passed = (F.col("table_found") & (n > 0) & (F.col("min_rank") == 1)
              & (F.col("max_rank") == n) & (d == n))
    return out.select("page_id", "table_found", n.alias("row_count"), "min_rank", "max_rank",
                      d.alias("distinct_ranks"), F.coalesce(passed, F.lit(False)).alias("passed"))


def accepted_box_office(rows: DataFrame, checks: DataFrame, pages: DataFrame) -> DataFrame:
    """Rows of pages that pass the rank check, with the page's url and fetch time."""
    good = checks.where("passed").select("page_id")
    provenance = pages.select("page_id", F.col("url").alias("source_url"), F.col("fetched_at").alias("snapshot_at_utc"))
    return (rows.join(good, "page_id", "left_semi").join(provenance, "page_id", "inner")
            .select("page_id", "rank", "title", "worldwide_gross_usd", "release_year", "source_url",
                    "snapshot_at_utc"))
