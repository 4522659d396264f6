"""Award nominations: typing decoded records, per-file checks and publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from reelstat.functions import blank_to_null, strip_unicode, whole_int

FIRST_CEREMONY = 1929
LAST_CEREMONY = 2024
MIN_ROWS = 10000  # rows expected in a complete nominations file


def award_rows(records: DataFrame) -> DataFrame:
    """Typed records: integer id and year, stripped text, blank film or nominee as NULL."""
    return records.select(
        "file_id",
        whole_int(strip_unicode("id")).alias("award_id"),
        whole_int(strip_unicode("year")).alias("ceremony_year"),
        strip_unicode("category").alias("category"),
        blank_to_null("film").alias("film_title"),
        blank_to_null("nominee").alias("nominee"),
        F.coalesce(F.col("won") == "1", F.lit(False)).alias("won"),
    )


def check_awards(headers: DataFrame, records: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    """Per file: header, record count and counts of records breaking each rule."""
    typed = records.select(
        "file_id",
        whole_int(strip_unicode("id")).alias("_id"),
        whole_int(strip_unicode("year")).alias("_year"),
        "won", "category")
    per_file = typed.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("_id").isNull()).alias("bad_id"),
        F.count_if(F.coalesce(~F.col("_year").between(FIRST_CEREMONY, LAST_CEREMONY), F.lit(True))).alias("bad_year"),
        F.count_if(~F.coalesce(F.col("won").isin("0", "1"), F.lit(False))).alias("bad_won"),
        F.count_if(F.coalesce(strip_unicode("category") == "", F.lit(True))).alias("blank_category"),
        (F.count("_id") - F.count_distinct("_id")).alias("repeated_ids"),
    )
    out = headers.join(per_file, "file_id", "left")
    zero = F.lit(0).cast("long")
    counts = {name: F.coalesce(F.col(name), zero)
              for name in ["records", "bad_id", "bad_year", "bad_won", "blank_category", "repeated_ids"]}
    passed = (F.col("header_ok") & (counts["records"] >= min_rows)
              & (counts["bad_id"] == 0) & (counts["bad_year"] == 0) & (counts["bad_won"] == 0)
              & (counts["blank_category"] == 0) & (counts["repeated_ids"] == 0))
    return out.select("file_id", "header_ok", *[v.alias(k) for k, v in counts.items()],
                      passed.alias("passed"))


def accepted_awards(rows: DataFrame, checks: DataFrame, files: DataFrame) -> DataFrame:
    """Nominations of files that pass every check, with file name and fetch time as provenance."""
    good = checks.where("passed").select("file_id")
    provenance = files.select("file_id", F.col("file_name").alias("source_url"),
                              F.col("fetched_at").alias("snapshot_at_utc"))
    return (rows.join(good, "file_id", "left_semi").join(provenance, "file_id", "inner")
            .select("award_id", "ceremony_year", "category", "film_title", "nominee", "won",
                    "source_url", "snapshot_at_utc"))
