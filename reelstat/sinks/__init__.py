"""Writers: Parquet tables, bulk-load CSV, single-file exports, reports, versioned publishing, JDBC."""
