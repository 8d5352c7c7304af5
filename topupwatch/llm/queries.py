"""Ready-to-run jobs: each applies one operator to its whole table below a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topupwatch.llm.common import id_fold, read_table
from topupwatch.llm.decontamination import contamination
from topupwatch.llm.filter_audit import audit_filters
from topupwatch.llm.html_text import extract_main_text, fit_block_weights
from topupwatch.llm.language_id import fit_languages, identify_language
from topupwatch.llm.line_dedup import remove_repeated_lines
from topupwatch.llm.lm_scoring import score_documents
from topupwatch.llm.personal_data import KINDS, find_personal_data, fit_judge
from topupwatch.llm.sentencepiece_scan import decode_documents, encode_documents
from topupwatch.llm.simhash import near_duplicate_groups
from topupwatch.llm.token_alignment import align_tokens, weigh_links
from topupwatch.llm.token_counts import apply_budget, store_prefix_counts
from topupwatch.llm.toxicity import fit_toxicity, labelled_sample, score_toxicity
from topupwatch.llm.vector_search import scaled, top_inner_products


def sentencepiece_model(path: str | None = None) -> bytes:
    """The model file's bytes; by default the one in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def byte_vocabulary(path: str | None = None) -> bytes:
    """The byte-level vocabulary's file; by default the one in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "rb") as file:
        return file.read()


def encode_and_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's piece ids, their number, the text decoded from them,
    and whether that is the document's text again."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    model = sentencepiece_model()
    return decode_documents(encode_documents(documents, model), model).select(
        "doc_id", "ids", F.coalesce(F.size("ids"), F.lit(0)).alias("n_ids"), "decoded",
        (F.coalesce("text", F.lit("")) == F.col("decoded")).alias("round_trip"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two of three id folds."""
    documents = read_table(spark, folder, "documents")
    held_out = id_fold("doc_id", 3) == 1
    model = fit_languages(documents.where(~held_out))
    return identify_language(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in passages of benchmark items."""
    found = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without lines that an earlier line (nearly) equals."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeated_lines(documents)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of every document, learned from nine of ten id folds."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = id_fold("doc_id", 10) == 0
    return score_documents(documents, documents.where(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from the labels of two of three id folds."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = id_fold("doc_id", 3) == 1
    model = fit_toxicity(labelled_sample(documents, read_table(spark, folder, "labels").where(~held_out)))
    return score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.7).cast("int").alias("predicted"), "offending")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts of the strict matches, and all spans."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_personal_data(documents, fit_judge(documents))
    kinds = F.array(*map(F.lit, KINDS))

    def listed(spans: str):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")

    counts = [F.size(F.expr(f"filter(base, s -> s.kind = {k})")).cast("long").alias(f"n_{name}") for k, name in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(listed("base").cast("binary"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best inner products of every fiftieth vector with all others."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    vectors = read_table(spark, folder, "embeddings").where(finite).select("vec_id", scaled(F.col("embedding")).alias("vector"))
    return top_inner_products(vectors, F.col("vec_id") % 50 == 0)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_main_text(pages, fit_block_weights(pages)).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove in every order, per source."""
    return audit_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens, and how much of it fits into 1,024 of them."""
    return apply_budget(store_prefix_counts(read_table(spark, folder, "documents"), byte_vocabulary()), 1024)


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document."""
    aligned = align_tokens(read_table(spark, folder, "documents"), byte_vocabulary(), sentencepiece_model())
    written = F.when(F.col("n_a") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    return weigh_links(aligned.withColumn("groups_sha256", written).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
