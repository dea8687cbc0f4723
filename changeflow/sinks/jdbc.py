"""JDBC tables: parallel range scans, per-batch appends and in-place replacement.

Needs the database's JDBC driver on the classpath. ``replace`` truncates
instead of dropping the table, so its declared column types and NOT NULL
constraints survive each refresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Scan a table, in ``num_partitions`` parallel id ranges when a column is given.

    The bounds only set the range stride: rows outside them land in the first
    and last ranges, so every row is read exactly once.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**properties)
    if partition_column:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    return reader.load()


def append(df: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Append rows to a JDBC table (at least once; see :func:`exactly_once_writer`)."""
    df.write.format("jdbc").mode("append").option("url", url).option("dbtable", table).options(**properties).save()


def replace(df: DataFrame, *, url: str, table: str, properties: dict[str, str]) -> None:
    """Overwrite the rows of a table while keeping its DDL."""
    (
        df.write.format("jdbc").mode("overwrite").option("truncate", "true")
        .option("url", url).option("dbtable", table).options(**properties).save()
    )


def exactly_once_writer(url: str, table: str, columns: list[str], properties: dict[str, str], query_name: str,
                        ledger: str = "changeflow_batches"):
    """foreachBatch function appending each micro-batch to a JDBC table exactly once.

    The batch is first written (by the executors, in parallel) to a staging
    table; then one database transaction moves the rows into ``table`` and
    records ``(query_name, batch_id)`` in ``ledger``, unless that batch is
    already recorded. A batch replayed after a crash is therefore skipped, and
    a crash before the commit leaves nothing behind. Rows move inside the
    database, never through Spark's driver.
    """
    staging = f"{table}_staging_{query_name}"
    col_list = ", ".join(columns)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        (batch.select(*columns).write.format("jdbc").mode("overwrite").option("truncate", "true")
         .option("url", url).option("dbtable", staging).options(**properties).save())
        jvm = spark.sparkContext._jvm
        conn = jvm.java.sql.DriverManager.getConnection(url, properties.get("user"), properties.get("password"))
        try:
            conn.setAutoCommit(False)
            stmt = conn.createStatement()
            stmt.executeUpdate(
                f"CREATE TABLE IF NOT EXISTS {ledger} (query_name VARCHAR(200) NOT NULL, batch_id BIGINT NOT NULL, "
                f"PRIMARY KEY (query_name, batch_id))"
            )
            check = conn.prepareStatement(f"SELECT 1 FROM {ledger} WHERE query_name = ? AND batch_id = ?")
            check.setString(1, query_name)
            check.setLong(2, batch_id)
            if not check.executeQuery().next():
                stmt.executeUpdate(f"INSERT INTO {table} ({col_list}) SELECT {col_list} FROM {staging}")
                mark = conn.prepareStatement(f"INSERT INTO {ledger} (query_name, batch_id) VALUES (?, ?)")
                mark.setString(1, query_name)
                mark.setLong(2, batch_id)
                mark.executeUpdate()
            conn.commit()
        except Exception:
            conn.rollback()
            raise
        finally:
            conn.close()

    return write
