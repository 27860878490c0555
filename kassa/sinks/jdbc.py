"""Delivery of keyed tables to a relational database through JDBC.

Spark's JDBC writer appends or overwrites; it has no upsert. Each delivery
therefore reduces the rows to one per key, writes them to a staging table in
batches of ``batch_size`` rows, and runs one set-based upsert from the staging
table into the target. The upsert is idempotent, so a failed delivery is
simply retried, up to ``retries`` times, and a replayed micro-batch changes
nothing. On a stream, a processing-time trigger of ``flush_interval`` bounds
how long a row waits.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BATCH_SIZE = 1000
FLUSH_INTERVAL = "200 milliseconds"
RETRIES = 5

_SQL_TYPES = {
    T.StringType: "VARCHAR(255)",
    T.DoubleType: "DOUBLE PRECISION",
    T.IntegerType: "INT",
    T.LongType: "BIGINT",
    T.DateType: "DATE",
    T.TimestampNTZType: "TIMESTAMP",
    T.TimestampType: "TIMESTAMP",
}


def create_table_sql(table: str, schema: T.StructType, keys: Sequence[str]) -> str:
    """``CREATE TABLE IF NOT EXISTS`` with a primary key, derived from a Spark schema."""
    cols = ", ".join(f"{f.name} {_SQL_TYPES[type(f.dataType)]}" for f in schema.fields)
    return f"CREATE TABLE IF NOT EXISTS {table} ({cols}, PRIMARY KEY ({', '.join(keys)}))"


def upsert_sql(table: str, staging: str, columns: Sequence[str], keys: Sequence[str]) -> str:
    """PostgreSQL upsert of every staging row: on a key conflict all other columns are replaced."""
    cols = ", ".join(columns)
    sets = ", ".join(f"{c} = EXCLUDED.{c}" for c in columns if c not in keys)
    return (f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {staging} "
            f"ON CONFLICT ({', '.join(keys)}) DO UPDATE SET {sets}")


def execute(spark: SparkSession, url: str, properties: dict, statements: Sequence[str]) -> None:
    """Run SQL statements on the database from the driver, in one transaction.

    Uses the JVM's JDBC driver manager through the session's gateway; this is
    the one place that needs it, as Spark has no public API for DDL or DML.
    """
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, str(v))
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        for s in statements:
            stmt.execute(s)
        conn.commit()
    finally:
        conn.close()


def upsert_table(rows: DataFrame, url: str, table: str, keys: Sequence[str], properties: dict,
                 batch_size: int = BATCH_SIZE, retries: int = RETRIES,
                 create: bool = True, staging: str | None = None) -> None:
    """Upsert ``rows`` (one per key) into ``table``, creating it first if absent."""
    spark = rows.sparkSession
    staging = staging or f"{table}_staging"
    if create:
        execute(spark, url, properties, [create_table_sql(table, rows.schema, keys)])
    attempt = 0
    while True:
        try:
            (rows.write.mode("overwrite").option("batchsize", str(batch_size))
             .option("truncate", "true").jdbc(url, staging, properties=properties))
            execute(spark, url, properties, [upsert_sql(table, staging, rows.columns, keys)])
            return
        except Exception:
            attempt += 1
            if attempt > retries:
                raise
            time.sleep(min(2 ** attempt, 30) * 0.1)


def upsert_transactions_to_database(spark: SparkSession, stored: DataFrame, decoded: DataFrame,
                                    url: str, properties: dict, table: str = "transactions",
                                    batch_size: int = BATCH_SIZE, retries: int = RETRIES) -> DataFrame:
    """Deliver the latest version of every decoded transaction to the database and read it back."""
    from kassa import schema as S
    from kassa.operators.latest import latest_transactions
    if stored is not None:
        upsert_table(stored.select(*S.TXN_COLUMNS), url, table, S.TXN_KEY, properties,
                     batch_size, retries)
    newest = latest_transactions(decoded).select(*S.TXN_COLUMNS)
    upsert_table(newest, url, table, S.TXN_KEY, properties, batch_size, retries, create=False)
    return spark.read.jdbc(url, table, properties=properties)
