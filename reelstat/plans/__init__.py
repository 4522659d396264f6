"""Named queries and jobs.

Every public function here takes ``(spark, root)``: a session and the folder
that holds the raw Parquet tables.  It reads what it needs, wires the
operators of :mod:`reelstat.operators` together and returns a DataFrame.
Jobs that write tables put them in a fresh folder below the session's
shared checkpoint folder and return what they wrote, read back.
"""
