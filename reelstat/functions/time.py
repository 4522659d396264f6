"""Time expressions that do not depend on the session or machine time zone."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def epoch_to_timestamp(seconds: Column | str) -> Column:
    """Epoch seconds to a timestamp instant (UTC based)."""
    c = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.timestamp_seconds(c)


def utc_year(seconds: Column | str) -> Column:
    """UTC calendar year of epoch seconds, computed on the day number.

    ``year(timestamp)`` follows the session time zone; counting whole days
    since 1970-01-01 does not.
    """
    c = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.year(F.date_from_unix_date(F.floor(c / F.lit(86400)).cast("int")))


def to_utc_naive(ts: Column | str) -> Column:
    """A timestamp as UTC wall time without a zone, counted from 1970 so that no clock change can shift it."""
    c = F.col(ts) if isinstance(ts, str) else ts
    seconds = F.unix_micros(c).cast("decimal(18,0)") * F.lit("0.000001").cast("decimal(6,6)")
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))
