"""Report tables in a relational database over JDBC.

Spark's JDBC writer inserts in parallel, batched, one connection per task,
but has no upsert.  An upsert therefore lands the batch's rows in a staging
table with the writer and then runs one set-based statement that merges the
staging table into the target by key.  Values are absolute totals, so
replaying a batch merges the same values again and changes nothing.

Not exercised in the test suite: no database may run in this environment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _quoted(names: list[str], quote: str) -> list[str]:
    return [f"{quote}{n}{quote}" for n in names]


def mysql_upsert_statement(target: str, staging: str, columns: list[str],
                           key: list[str]) -> str:
    """``INSERT ... SELECT ... ON DUPLICATE KEY UPDATE`` (the target needs a
    primary or unique key on ``key``)."""
    cols = ", ".join(_quoted(columns, "`"))
    updates = ", ".join(f"`{c}` = VALUES(`{c}`)" for c in columns if c not in key)
    return (f"INSERT INTO {target} ({cols}) SELECT {cols} FROM {staging} "
            f"ON DUPLICATE KEY UPDATE {updates}")


def merge_statement(target: str, staging: str, columns: list[str], key: list[str]) -> str:
    """Standard ``MERGE`` for databases that have it."""
    on = " AND ".join(f't."{k}" = s."{k}"' for k in key)
    sets = ", ".join(f'"{c}" = s."{c}"' for c in columns if c not in key)
    cols = ", ".join(_quoted(columns, '"'))
    values = ", ".join(f's."{c}"' for c in columns)
    return (f"MERGE INTO {target} t USING {staging} s ON {on} "
            f"WHEN MATCHED THEN UPDATE SET {sets} "
            f"WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({values})")


def _execute(spark: SparkSession, url: str, properties: dict[str, str], sql: str) -> None:
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    connection = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        statement = connection.createStatement()
        try:
            statement.executeUpdate(sql)
        finally:
            statement.close()
    finally:
        connection.close()


def upsert(df: DataFrame, url: str, target: str, key: list[str], properties: dict[str, str],
           batch_id: int, dialect: str = "mysql") -> None:
    """Insert or overwrite ``df``'s rows in ``target`` by ``key``; never deletes."""
    spark = df.sparkSession
    staging = f"{target}_staging_{batch_id}"
    df.write.mode("overwrite").jdbc(url, staging, properties=properties)
    build = mysql_upsert_statement if dialect == "mysql" else merge_statement
    _execute(spark, url, properties, build(target, staging, df.columns, key))
    _execute(spark, url, properties, f"DROP TABLE {staging}")


def append(df: DataFrame, url: str, target: str, properties: dict[str, str]) -> None:
    """Plain inserts (rerunning a job inserts its rows again)."""
    df.write.mode("append").jdbc(url, target, properties=properties)
