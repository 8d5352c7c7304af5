"""Archived JSON-lines log files.

Each ``(file_name, line_no)`` is one record: a line the gateway repeated on
the next line is a second record and counts twice.  Blank, whitespace-only
and truncated lines are flagged corrupt and carry no fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topupwatch.functions.payload import LOG_FIELDS, decode_payload

LINE_KEY = ["file_name", "line_no"]


def source_json_lines(lines: DataFrame, fields: tuple[str, ...] = LOG_FIELDS) -> DataFrame:
    """Decode ``(file_name, line_no, line)`` rows into the log fields."""
    return decode_payload(lines, "line", LINE_KEY, fields)



def _decoded_lines_sql() -> str:
    from topupwatch.functions.payload import DECODED_LINES_SQL
    return DECODED_LINES_SQL


# DuckDB: every archived line with its fields.
SOURCE_JSON_LINES_SQL = (
    f"WITH {_decoded_lines_sql()}\n"
    "SELECT file_name, line_no, corrupt, " + ", ".join(LOG_FIELDS) + " FROM lfields")


def read_log_files(spark: SparkSession, path: str,
                   max_block_rows: int = 10_000_000) -> DataFrame:
    """Raw JSON-lines log files as ``(file_name, line_no, line)``.

    Large files are read in blocks by many tasks, so a line's number within
    its file is assembled from three parts: the lines of the file's earlier
    blocks (a running sum over a small per-block count table), plus the
    line's position inside its block (a block is read in order by one task,
    where the generated row ids are consecutive).  Lines are split on ``\\n``
    only, so a trailing carriage return stays part of the line.
    """
    from topupwatch.operators.lookup import broadcast_if_small

    rows = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
        F.col("value").alias("line"))
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    blocks = (rows.groupBy("file_name", "_block")
              .agg(F.count(F.lit(1)).alias("_lines"), F.min("_row").alias("_first_row"))
              .withColumn("_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)))
              .drop("_lines"))
    blocks = broadcast_if_small(blocks, max_rows=max_block_rows)
    numbered = rows.join(blocks, ["file_name", "_block"])
    return numbered.select(
        "file_name",
        (F.col("_before") + F.col("_row") - F.col("_first_row") + 1).alias("line_no"),
        "line")
