"""File sinks: Parquet tables, bulk-load CSV parts, single-file CSV exports and JSON reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

# CSV rules shared by the bulk writer and its reader: quotes doubled inside
# quoted fields, NULL as an empty unquoted field, the empty string as "",
# surrounding spaces kept.
BULK_CSV_OPTIONS = {
    "header": "false",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
    "encoding": "UTF-8",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
# On read, the CSV parser hands back ``nullValue`` for an unquoted empty
# field and ``emptyValue`` for "".  A sentinel no data holds keeps NULL and
# the empty string apart.
READ_NULL_SENTINEL = "\u0000<null>\u0000"
BULK_CSV_READ_OPTIONS = {
    "header": "false",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": READ_NULL_SENTINEL,
    "emptyValue": "",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
    "lineSep": "\n",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write Parquet, replacing whatever the path held, so a rerun adds no rows."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_table_at(spark: SparkSession, path: str) -> DataFrame:
    """Parquet read-back; partition columns come back from the folder names."""
    return spark.read.parquet(path)


def write_bulk_csv(df: DataFrame, path: str) -> str:
    """Headerless UTF-8 CSV parts for bulk loading, one part per partition."""
    df.write.mode("overwrite").options(**BULK_CSV_OPTIONS).csv(path)
    return path


def read_bulk_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read bulk-load CSV parts back by the rules they were written with."""
    return spark.read.options(**BULK_CSV_READ_OPTIONS).schema(schema).csv(path)


def _hadoop(spark: SparkSession):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jvm, conf


def _replace(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` onto ``target`` in one step, replacing an earlier file."""
    jvm, conf = _hadoop(spark)
    src = jvm.org.apache.hadoop.fs.Path(source)
    dst = jvm.org.apache.hadoop.fs.Path(target)
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(dst.toUri(), conf)
    fc.mkdir(dst.getParent(), None, True)
    overwrite = getattr(jvm.org.apache.hadoop.fs.Options.Rename, "OVERWRITE")
    fc.rename(src, dst, _rename_args(spark, overwrite))


def _rename_args(spark: SparkSession, option):
    gateway = spark.sparkContext._gateway
    arr = gateway.new_array(gateway.jvm.org.apache.hadoop.fs.Options.Rename, 1)
    arr[0] = option
    return arr


def _list_parts(spark: SparkSession, folder: str, suffix: str) -> list[str]:
    jvm, conf = _hadoop(spark)
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(conf)
    return sorted(s.getPath().toString() for s in fs.listStatus(path) if s.getPath().getName().endswith(suffix))


def _delete_own(spark: SparkSession, folder: str) -> None:
    """Remove a scratch folder this module created in the same run."""
    jvm, conf = _hadoop(spark)
    path = jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(conf).delete(path, True)


def export_csv(df: DataFrame, target: str, order_by: list[str], scratch: str) -> str:
    """Write one UTF-8 CSV file with header, rows in ``order_by`` order, replacing ``target`` atomically.

    The sort is distributed (range partitions); ``coalesce(1)`` then
    concatenates the sorted ranges in order into a single writer task, which
    streams rows to the file without holding them.  The file is written in
    ``scratch`` (a folder made for this call) and renamed onto the target
    only after the write succeeded, so readers see the old file or the whole
    new one.
    """
    options = dict(BULK_CSV_OPTIONS, header="true")
    df.orderBy(*order_by).coalesce(1).write.mode("overwrite").options(**options).csv(scratch)
    parts = _list_parts(df.sparkSession, scratch, ".csv")
    if len(parts) != 1:
        raise RuntimeError(f"expected one CSV part in {scratch}, found {len(parts)}")
    _replace(df.sparkSession, parts[0], target)
    _delete_own(df.sparkSession, scratch)
    return target


def read_export_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a single-file export back with ``line_no`` = 1-based place after the header.

    A single file is one split when multi-line parsing is on, so row order
    within it is the file order.
    """
    options = dict(BULK_CSV_READ_OPTIONS, header="true")
    rows = spark.read.options(**options).schema(schema).csv(path)
    return rows.withColumn("line_no", F.monotonically_increasing_id() + F.lit(1)).select(
        "line_no", *schema.fieldNames())


def write_report(report: DataFrame, path: str) -> str:
    """Save a report as JSON (one object per row)."""
    report.coalesce(1).write.mode("overwrite").json(path)
    return path
