"""Seeded samples of bounded expected size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat.session import materialize


def per_class(rows: DataFrame, label: str, key: Column, limit: int) -> DataFrame:
    """About ``limit`` rows of each value of ``label``, chosen by a hash of ``key``; all rows of rarer values.

    Adds ``weight``, the number of rows that each chosen row stands for.
    """
    counts = materialize(rows.groupBy(label).agg(F.count("*").alias("weight")), "class_counts")
    ticket = F.shiftrightunsigned(F.xxhash64(key), 11) / F.lit(float(1 << 53))
    drawn = rows.join(counts, label).where(ticket * F.col("weight") < limit)
    return drawn.withColumn("weight", F.greatest(F.lit(1.0), F.col("weight") / F.lit(float(limit))))
