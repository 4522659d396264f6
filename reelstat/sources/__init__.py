"""Readers: Parquet inputs, landed snapshots, delimited files, HTML tables, award files, archives, JDBC."""
