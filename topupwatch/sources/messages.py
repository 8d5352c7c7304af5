"""Broker records and their decoded log fields.

A broker record is identified by ``(topic, partition, offset)``.  The same
record can be delivered more than once (a replayed fetch, a copied file);
such copies are identical rows and count once.  A payload resent by the
gateway lands at a new offset and is a separate record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topupwatch.functions.payload import LOG_FIELDS, decode_payload

RECORD_KEY = ["topic", "partition", "offset"]
MESSAGE_COLUMNS = ["topic", "partition", "offset", "timestamp", "key", "value"]

# The landed table: each record once, decoded, partitioned by ``day``.
LANDED_SCHEMA = T.StructType(
    [T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
     T.StructField("offset", T.LongType()), T.StructField("timestamp", T.TimestampType()),
     T.StructField("corrupt", T.BooleanType())]
    + [T.StructField(f, T.StringType()) for f in LOG_FIELDS]
    + [T.StructField("day", T.StringType())])

# Column metadata on ``offset`` saying the rows already hold each record once
# (a landed table written by the ingest job).  Spark keeps it through
# projections and filters, so copy removal can be skipped downstream.
DISTINCT_MARK = "topupwatch.records_distinct"


def mark_distinct(df: DataFrame) -> DataFrame:
    """Declare that ``df`` holds every record once (no copy removal needed)."""
    return df.withColumn("offset", F.col("offset").alias("offset", metadata={DISTINCT_MARK: True}))


def is_marked_distinct(df: DataFrame) -> bool:
    return "offset" in df.columns and bool(df.schema["offset"].metadata.get(DISTINCT_MARK))


def distinct_records(df: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Keep one row per record key.

    Call it after filtering and narrowing: copies are whole-row equal, so a
    filter keeps or drops all of them alike, and only the narrow surviving
    rows travel through the de-duplication shuffle (hash-partitioned on a
    near-unique key, so hot provinces or partitions cannot skew it).  A
    stream of replayed files keeps every key it has seen, so the result is
    exact in any arrival order; rows marked distinct, such as Kafka's, pass.
    """
    key = list(key or RECORD_KEY)
    if is_marked_distinct(df):
        return df
    if df.isStreaming:
        return df.dropDuplicates(key)
    # In batch, copies are equal in every column, so grouping by the whole
    # narrow row is the same as keeping one row per key.  String columns sit
    # in the grouping key (a hash aggregate, no sort); the broker time, equal
    # across copies, rides along as a fixed-width first() that Catalyst
    # prunes, with its scan column, when nothing downstream reads it.  The
    # aggregate is partial before its shuffle, so even a record copied a
    # billion times leaves each task as one row.
    missing = [k for k in key if k not in df.columns]
    if missing:
        raise ValueError(f"record key columns missing: {missing}")
    return df.dropDuplicates([c for c in df.columns if c != "timestamp"])


def spread_stream_by_key(stream: DataFrame) -> DataFrame:
    """Hash-partition a record stream on its key before decoding.

    Used where copies are removed on whole decoded records: the shuffle
    moves about as many bytes as the copy removal's own shuffle would, and
    it matches the state partitioning of that removal (same key, the
    session's shuffle partition count), so it replaces that shuffle while
    letting every task decode.
    """
    partitions = int(stream.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return stream.repartition(partitions, *RECORD_KEY)


def as_decoded(rows: DataFrame) -> DataFrame:
    """Decode broker records, or pass through rows that are already decoded."""
    return rows if "corrupt" in rows.columns else decoded_messages(rows)


def decoded_messages(messages: DataFrame, extra: list[str] | None = None,
                     fields: tuple[str, ...] = LOG_FIELDS) -> DataFrame:
    """Decode every broker row (copies included) into the log fields."""
    keep = RECORD_KEY + ["timestamp"] + list(extra or [])
    return decode_payload(messages, "value", keep, fields)


def parse_log_json(messages: DataFrame) -> DataFrame:
    """One row per distinct record: envelope, ``corrupt`` and the 16 fields."""
    parsed = decoded_messages(messages)
    return distinct_records(parsed).select(*RECORD_KEY, "corrupt", *LOG_FIELDS)


def _decoded_records_sql() -> str:
    from topupwatch.functions.payload import DECODED_RECORDS_SQL
    return DECODED_RECORDS_SQL


# DuckDB: every distinct record with its fields.
PARSE_LOG_JSON_SQL = (
    f"WITH {_decoded_records_sql()}\n"
    "SELECT topic, \"partition\", \"offset\", corrupt, "
    + ", ".join(LOG_FIELDS) + " FROM fields")
