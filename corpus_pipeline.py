"""The text pipeline: from raw documents to token ids for language-model training.

Each stage takes (spark, docs, folder) and returns the documents it keeps.
Its result is written as Parquet and read again as the next stage's input, so
a lost executor costs part of one stage.  All stages but the last keep the
documents' columns, whatever their names.  A null text counts as empty; it has
no letters, so the first stage drops it.  Empty tables stay empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topupwatch.llm.common import hinted, read_table, stored
from topupwatch.llm.decontamination import contamination
from topupwatch.llm.language_id import UNDETERMINED, fit_languages, identify_language
from topupwatch.llm.line_dedup import remove_repeated_lines
from topupwatch.llm.queries import sentencepiece_model
from topupwatch.llm.sentencepiece_scan import decode_documents, encode_documents
from topupwatch.llm.simhash import near_duplicate_groups

# A document goes when its best language has fewer than this share of its n-grams.
MIN_LANGUAGE_SHARE = 0.3


def _packed(docs: DataFrame, *used: str) -> DataFrame:
    """The columns that an operator uses; the others in one column, where no name can clash."""
    others = [c for c in docs.columns if c not in used]
    return docs.select(*used, F.struct(F.lit(True), *(docs[f"`{c}`"] for c in others)).alias("others"))


def _unpacked(packed: DataFrame, columns: list[str], *used: str) -> list[Column]:
    return [packed[c] if c in used else packed["others"].getField(c).alias(c) for c in columns]


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters and those in none of the labelled languages."""
    named = identify_language(_packed(docs, "text"), fit_languages(docs))
    known = named.where((F.col("lang_pred") != UNDETERMINED) & (F.col("lang_score") >= MIN_LANGUAGE_SHARE))
    return known.select(_unpacked(known, docs.columns, "text"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep each line where it first occurs; ``n_chars`` follows the new text."""
    left = remove_repeated_lines(_packed(docs, "doc_id", "text"))
    return left.select(_unpacked(left, docs.columns, "doc_id", "text")).withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    first = stored(near_duplicate_groups(docs).where("doc_id = component_id").select("doc_id"), "first-of-groups")
    return docs.join(hinted(first), "doc_id", "left_semi").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    leaks = stored(contamination(docs, read_table(spark, folder, "benchmark")).where("contaminated").select("doc_id"), "leaks")
    return docs.join(hinted(leaks), "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the piece ids of every text and whether they decode to it again.

    Input columns named ids or round_trip are replaced.  The ids are stored before
    they are decoded, so an executor runs one model per core at a time.
    """
    model = sentencepiece_model()
    encoded = stored(encode_documents(_packed(docs, "text"), model), "piece-ids")
    decoded = decode_documents(encoded, model)
    columns = [c for c in docs.columns if c not in ("ids", "round_trip")]
    return decoded.select(*_unpacked(decoded, columns, "text"), "ids",
                          (F.coalesce("text", F.lit("")) == F.col("decoded")).alias("round_trip"))


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return stored(STAGES[-1][1](spark, docs, folder), "encoded-documents")
