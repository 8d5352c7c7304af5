"""The nightly load of archived log files into the province-hour request totals.

Gateways put each day's log file into the archive at night.  A load takes the
files that no load has taken before, adds their top-ups to the totals, and
records every figure that a night added or changed.  The list of loaded files is
written last, so a load that was stopped is simply done again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topupwatch.functions.money import FEE_AMOUNT_SQL, fee_amount
from topupwatch.functions.outcomes import REQUEST_SQL
from topupwatch.functions.payload import DECODED_LINES_SQL
from topupwatch.functions.stamps import START_STAMP_VALID_SQL, key_hour, start_stamp_valid
from topupwatch.operators.filters import request_success
from topupwatch.operators.lookup import aggregate_by_province, broadcast_if_small
from topupwatch.plans import inputs
from topupwatch.session import new_run_dir
from topupwatch.sinks import snapshots
from topupwatch.sources.json_lines import source_json_lines
from topupwatch.sources.province import PROVINCE_DIMENSION_SQL
from topupwatch.sources.tables import read_table

_GROUP = ["province", "hour"]


@dataclass
class NightlyTables:
    """Folders of the load: current totals, the record of changes, the files
    taken, and those set aside because their name has no day."""

    totals: str
    changes: str
    files: str

    @classmethod
    def below(cls, root: str) -> NightlyTables:
        return cls(*(f"{root.rstrip('/')}/{name}" for name in ("totals", "changes", "files")))


def load_day(file_name: str = "file_name") -> Column:
    """The write day in a log file's name, NULL without one."""
    return F.regexp_extract(file_name, r"([0-9]{8})\.log\z", 1)


def night_totals(lines: DataFrame, dimension: DataFrame) -> DataFrame:
    """Successful accepted requests per (load day, province name, hour)."""
    fee = fee_amount()
    rows = lines.where(request_success() & start_stamp_valid() & fee.isNotNull()).select(
        load_day().alias("load_day"), "provinceCode", key_hour().alias("hour"), fee.alias("fee"))
    return aggregate_by_province(rows, ["load_day", "hour"], {"new_orders": F.count(F.lit(1)), "fees": F.sum("fee")}, dimension)


def load_new_files(spark: SparkSession, archive: DataFrame, dimension: DataFrame, tables: NightlyTables) -> None:
    """Load the archive's files (rows of file_name, line_no, line) not loaded before, night by night.

    Files whose name has no day are listed with an empty one and count nowhere.
    A file that comes in after later days were loaded adds to their totals.
    """
    done = snapshots.latest_version(spark, tables.files)
    version = (done or 0) + 1
    if done:
        archive = archive.join(broadcast_if_small(snapshots.read_version(spark, tables.files, done).select("file_name")), "file_name", "left_anti")
    nights = night_totals(source_json_lines(archive.where(load_day() != "")), dimension)
    so_far = Window.partitionBy(*_GROUP).orderBy("load_day")
    sums = [F.sum(c).over(so_far).cast(t).alias(n) for c, t, n in (("new_orders", "long", "orders"), ("fees", "decimal(38,2)", "amount_exact"))]
    changes = nights.select("load_day", *_GROUP, F.col("new_orders").cast("long").alias("new_orders"), *sums)
    if done:
        before = snapshots.read_version(spark, tables.totals, done).toDF(*_GROUP, "_orders", "_amount")
        changes = changes.join(before, _GROUP, "left").select(
            "load_day", *_GROUP, "new_orders", (F.col("orders") + F.coalesce("_orders", F.lit(0))).alias("orders"),
            (F.col("amount_exact") + F.coalesce("_amount", F.lit(0))).cast("decimal(38,2)").alias("amount_exact"))
    written = f"{tables.changes}/load={version}"
    changes.write.mode("overwrite").parquet(written)
    latest = spark.read.parquet(written).groupBy(*_GROUP).agg(F.max_by(F.struct("orders", "amount_exact"), "load_day").alias("now")).select(*_GROUP, "now.*")
    snapshots.upsert_version(spark, tables.totals, latest, _GROUP, version)
    files = archive.select("file_name", load_day().alias("load_day")).distinct()
    snapshots.write_version(files.unionByName(snapshots.read_version(spark, tables.files, done)) if done else files, tables.files, version)


def recorded_changes(spark: SparkSession, tables: NightlyTables) -> DataFrame:
    """Every figure that a finished load added or changed."""
    finished = snapshots.latest_version(spark, tables.files) or 0
    return spark.read.parquet(tables.changes).where(F.col("load") <= finished).select(
        "load_day", *_GROUP, "new_orders", "orders", F.col("amount_exact").cast("double").alias("amount"))


def nightly_archive_load(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load the archive's new files and return every figure that a night changed."""
    tables = NightlyTables.below(root or new_run_dir(spark, "nightly_archive_load"))
    load_new_files(spark, read_table(spark, data_dir, inputs.ARCHIVE), inputs.dimension(spark, data_dir), tables)
    return recorded_changes(spark, tables)


# DuckDB: each night's groups, with running sums over the nights.
NIGHTLY_ARCHIVE_LOAD_SQL = f"""WITH {DECODED_LINES_SQL},
{PROVINCE_DIMENSION_SQL},
n AS (
  SELECT regexp_extract(file_name, '([0-9]{{8}})\\.log$', 1) AS load_day, d.province, substr(requestId, 1, 10) AS hour,
    count(*) AS new_orders, sum({FEE_AMOUNT_SQL}) AS fees
  FROM lfields f JOIN dim d ON f.provinceCode = d.code
  WHERE {REQUEST_SQL} AND bussinessRst = '0000' AND {START_STAMP_VALID_SQL} AND {FEE_AMOUNT_SQL} IS NOT NULL
    AND regexp_matches(file_name, '[0-9]{{8}}\\.log$')
  GROUP BY ALL
)
SELECT load_day, province, hour, new_orders, (sum(new_orders) OVER w)::BIGINT AS orders, (sum(fees) OVER w)::DOUBLE AS amount
FROM n WINDOW w AS (PARTITION BY province, hour ORDER BY load_day)"""
