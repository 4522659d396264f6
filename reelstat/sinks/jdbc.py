"""Loading tables into a serving database over JDBC and swapping them in together.

Spark loads each frame into a ``<name>_load`` staging table in parallel
(one connection per partition).  The swap is a handful of statements run
in one transaction of the target database, so readers see either all old or
all new tables.  Spark itself has no multi-table transaction; the
atomicity is the database's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def load_staging(df: DataFrame, url: str, name: str, properties: dict | None = None,
                 workers: int = 4, batch_size: int = 10000) -> str:
    """Recreate ``<name>_load`` from the frame's schema and load it with ``workers`` connections."""
    staging = f"{name}_load"
    props = dict(properties or {}, batchsize=str(batch_size), numPartitions=str(workers))
    df.write.jdbc(url, staging, mode="overwrite", properties=props)
    return staging


RENAME_SQL = "ALTER TABLE {src} RENAME TO {dst}"


def swap_in(spark: SparkSession, url: str, names: list[str], statements_after: list[str] | None = None,
            properties: dict | None = None, statements_before: list[str] | None = None,
            rename_sql: str = RENAME_SQL) -> None:
    """Rename every staged table into place in one transaction, then run extra statements (views).

    ``statements_before`` run first in the same transaction (for example
    dropping views that depend on the tables); ``rename_sql`` is the target
    dialect's rename statement.
    """
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for key, value in (properties or {}).items():
        props.setProperty(key, str(value))
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        meta = conn.getMetaData()
        for sql in statements_before or []:
            stmt.execute(sql)
        for name in names:
            existing = meta.getTables(None, None, name, None)
            found = existing.next()
            if not found:
                found = meta.getTables(None, None, name.upper(), None).next()
            if found:
                stmt.execute(f"DROP TABLE {name}")
            stmt.execute(rename_sql.format(src=f"{name}_load", dst=name))
        for sql in statements_after or []:
            stmt.execute(sql)
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def publish_tables(frames: dict[str, DataFrame], url: str, properties: dict | None = None,
                   views: dict[str, str] | None = None, rename_sql: str = RENAME_SQL) -> None:
    """Load every frame to staging first; only when all loads succeeded, swap them in together.

    ``views`` maps view names to their SELECT text; they are dropped before
    and recreated after the renames, inside the same transaction.
    """
    if not frames:
        return
    spark = next(iter(frames.values())).sparkSession
    for name, df in frames.items():
        load_staging(df, url, name, properties)
    views = views or {}
    swap_in(spark, url, list(frames),
            statements_after=[f"CREATE VIEW {name} AS {select}" for name, select in views.items()],
            statements_before=[f"DROP VIEW IF EXISTS {name}" for name in views],
            properties=properties, rename_sql=rename_sql)
