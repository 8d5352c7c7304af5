"""The province dimension: headerless ``code<TAB>name`` lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topupwatch.operators.lookup import size_checked


def _code_names(lines: DataFrame) -> DataFrame:
    parts = F.split(F.col("line"), "\t", -1)
    name = F.when(F.size(parts) >= 2, F.get(parts, 1)).otherwise(
        F.raise_error(F.concat(F.lit("province line without a name: line_no="),
                               F.col("line_no").cast("string"))))
    return lines.select(F.get(parts, 0).alias("code"), name.alias("province"), "line_no")


def province_code_conflicts(lines: DataFrame) -> DataFrame:
    """Why reports merge or rename provinces: (kind, code, province, current_province).

    ``shared``: the code's current name is also another code's, so reports
    merge them.  ``renamed``: an earlier line gave the code another name.
    """
    names = _code_names(lines)
    current = names.groupBy("code").agg(F.max_by("province", "line_no").alias("current_province"))
    codes = current.groupBy("current_province").agg(F.count("*").alias("codes")).where("codes > 1")
    shared = current.join(codes, "current_province").select(
        F.lit("shared").alias("kind"), "code", F.col("current_province").alias("province"), "current_province")
    renamed = names.join(current, "code").where("province <> current_province").select(
        F.lit("renamed").alias("kind"), "code", "province", "current_province").distinct()
    return shared.unionByName(renamed)


def source_province_tsv(lines: DataFrame) -> DataFrame:
    """``(line_no, line)`` rows to ``(code, province)``, one row per code.

    Fields are taken exactly as written (no trimming, quoting or case change);
    columns after the second are ignored; when a code repeats, the line with
    the largest ``line_no`` wins.  A line without a name fails the job: a
    silently missing name would drop that province from every report.
    """
    dimension = (_code_names(lines).groupBy("code")
                 .agg(F.max_by("province", "line_no").alias("province")))
    if lines.isStreaming:
        return dimension
    # Never more rows or characters than its lines: their count proves the size.
    return size_checked(dimension, evidence=lines.select("line"))


# DuckDB: the dimension as CTE ``dim`` (last line per code wins).
PROVINCE_DIMENSION_SQL = """dim AS (
  SELECT parts[1] AS code, arg_max(parts[2], line_no) AS province
  FROM (SELECT line_no, string_split(line, chr(9)) AS parts FROM province_lines)
  GROUP BY parts[1]
)"""

PROVINCE_CODE_CONFLICTS_SQL = f"""WITH {PROVINCE_DIMENSION_SQL}
SELECT 'shared' AS kind, code, province, province AS current_province FROM dim
WHERE province IN (SELECT province FROM dim GROUP BY province HAVING count(*) > 1)
UNION ALL
SELECT DISTINCT 'renamed', l.code, l.province, dim.province
FROM (SELECT split_part(line, chr(9), 1) AS code, split_part(line, chr(9), 2) AS province FROM province_lines) l
JOIN dim ON l.code = dim.code WHERE l.province <> dim.province"""

SOURCE_PROVINCE_TSV_SQL = f"WITH {PROVINCE_DIMENSION_SQL} SELECT code, province FROM dim"


def read_province_file(spark: SparkSession, path: str) -> DataFrame:
    """The dimension from one headerless ``code<TAB>name`` file.

    Lines are numbered exactly within the file (see ``read_log_files``), so
    the last line of a repeated code wins as in the table form.
    """
    from topupwatch.sources.json_lines import read_log_files
    lines = read_log_files(spark, path)
    files = lines.select("file_name").distinct().limit(2).count()
    if files > 1:
        raise ValueError(f"{path} holds several files; the dimension is one file")
    return source_province_tsv(lines.select("line_no", "line"))
