"""reelstat: a Spark-native batch engine for film catalogs and audience scores.

The package cleans raw rating events, builds a star schema (fact, movie
dimension, per-movie and per-genre summaries), enriches it from landed web
pages, id-lookup answers and award files, and serves dashboard measures,
rankings and data-quality checks.  Every operator is a function from
DataFrames to a DataFrame; the jobs in :mod:`reelstat.plans` wire them to
Parquet tables under a root folder.
"""

__version__ = "0.1.0"
