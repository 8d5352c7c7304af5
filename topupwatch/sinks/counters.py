"""The daily overview published as one counter hash per day.

Each day is a hash keyed ``yyyyMMdd`` with the fields ``rechargeCount``,
``successRechargeCount``, ``rechargeMoney``, ``rechargeTime`` and one
``HHmm`` field per minute.  Values are absolute totals, so writing them again
changes nothing (increments would double count a retried task).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HASH_KEY = ["hash_key", "field"]


def counter_rows(minutes: DataFrame, latency: str = "latency_digits") -> DataFrame:
    """``(hash_key, field, value)`` rows from per-minute overview figures.

    ``latency`` picks the published ``rechargeTime``: the legacy digit
    difference (default, what existing dashboards read) or ``latency_ms``.
    Success fields are left out for a day without any success.

    One lineage: a rollup adds the per-day totals beside the per-minute
    rows, and a single generator emits each row's hash fields, so the
    figures are computed once.
    """
    measures = ["orders", "successes", "amount_exact", latency]
    levels = (minutes.rollup("day", "minute_of_day")
              .agg(*[F.sum(m).alias(m) for m in measures], F.grouping_id().alias("_level"))
              .where(F.col("_level") < 3))
    has_success = F.col("successes") > 0
    money = F.col("amount_exact").cast("decimal(38,2)").cast("string")

    def field(name, value):
        return F.struct(F.lit(name).alias("field"), value.cast("string").alias("value"))

    day_fields = F.array(
        field("rechargeCount", F.col("orders")),
        field("successRechargeCount", F.when(has_success, F.col("successes"))),
        field("rechargeMoney", F.when(has_success, money)),
        field("rechargeTime", F.col(latency)))
    minute_field = F.array(F.struct(F.col("minute_of_day").alias("field"),
                                    F.col("orders").cast("string").alias("value")))
    fields = F.when(F.col("_level") == 1, day_fields).otherwise(minute_field)
    return (levels.select(F.col("day").alias("hash_key"), F.inline(fields))
            .where(F.col("value").isNotNull()))


def write_counters_to_client(rows: DataFrame, client_factory) -> None:
    """Publish counter rows through a key-value client, one batch per task.

    ``client_factory()`` is called once per partition on the executors and
    must return an object with ``hset(key, mapping)``; values are absolute,
    so a retried task rewrites the same values.
    """
    def publish(partition):
        client = client_factory()
        pending: dict[str, dict[str, str]] = {}
        for row in partition:
            pending.setdefault(row["hash_key"], {})[row["field"]] = row["value"]
        for key, mapping in pending.items():
            client.hset(key, mapping)

    rows.foreachPartition(publish)
