"""The broker-record stream.

Live deployments subscribe to the top-up topics through Spark's Kafka
source; offline, the same records are replayed from Parquet files of
broker records (one row per record with the envelope columns).  Both give a
streaming DataFrame ``(topic, partition, offset, timestamp, key, value)``.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topupwatch.sources.messages import LANDED_SCHEMA, mark_distinct

LIVE_TRIGGER = "10 seconds"
RECORDS_PER_PARTITION_PER_TRIGGER = 1200

BROKER_RECORD_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])


def kafka_options(bootstrap_servers: str, topics: list[str], partitions: int,
                  per_partition: int = RECORDS_PER_PARTITION_PER_TRIGGER,
                  starting_offsets: str = "earliest") -> dict[str, str]:
    """Options for ``readStream.format('kafka')``.

    Subscribes to the comma-separated topic list, starts from the earliest
    offset when the checkpoint holds no position (``starting_offsets`` may
    also be a JSON map of saved positions), and caps each trigger at
    ``per_partition`` records per topic partition.
    """
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": ",".join(topics),
        "startingOffsets": starting_offsets,
        "maxOffsetsPerTrigger": str(per_partition * partitions),
        "failOnDataLoss": "true",
    }


def starting_offsets_json(positions: DataFrame) -> str:
    """Saved positions ``(topic, partition, next_offset)`` as Kafka's JSON map.

    Used once to seed a new query from the offset ledger; later restarts
    read positions from the checkpoint.  One entry per topic partition, so
    the collected map is bounded by the partition count.
    """
    out: dict[str, dict[str, int]] = {}
    for r in positions.collect():
        out.setdefault(r["topic"], {})[str(r["partition"])] = int(r["next_offset"])
    return json.dumps(out)


def kafka_stream(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """Broker records from Kafka in the envelope layout used everywhere else.

    The source delivers each offset once, so the rows are marked distinct and
    no job keeps state to remove copies.
    """
    raw = spark.readStream.format("kafka").options(**options).load()
    return broker_records(raw)


def broker_records(raw: DataFrame) -> DataFrame:
    """The source's binary keys and values as text, each record once."""
    return mark_distinct(raw.select("topic", "partition", "offset", "timestamp",
                                    F.col("key").cast("string").alias("key"),
                                    F.col("value").cast("string").alias("value")))


def file_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Broker records replayed from Parquet files under ``path`` (a folder or glob).

    New files are picked up as they appear; ``files_per_trigger`` bounds the
    work of one micro-batch.
    """
    reader = spark.readStream.schema(BROKER_RECORD_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def table_glob(data_dir: str, name: str) -> str:
    """A glob that streams the single file ``<data_dir>/<name>.parquet``.

    The file source wants a folder or a pattern, not a file path.
    """
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def landed_stream(spark: SparkSession, landed_dir: str,
                  files_per_trigger: int | None = None) -> DataFrame:
    """The landed table (written by the ingest job) read as a stream.

    The file sink's commit log tells the source which files are complete.
    Rows are already decoded and hold each record once, so they are marked
    distinct: report streams over them keep only their aggregate state.
    """
    reader = spark.readStream.schema(LANDED_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return mark_distinct(reader.parquet(landed_dir).drop("day"))
