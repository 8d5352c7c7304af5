"""Benchmark decontamination by winnowing, in DataFrame functions only.

A document is contaminated where it repeats a run of ``WINDOW`` consecutive
words of a benchmark item (of the whole item, if it is shorter).  Both sides
hash every run of k words and keep the smallest hash of each window, so equal
windows always keep an equal hash.  Documents and items are joined on those
fingerprints, and each match is extended word by word to the run around it.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topupwatch.llm.common import stored

WINDOW = 10
# Everything in ASCII but letters and digits separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Fingerprints broadcast at once (about 300 bytes each); a larger benchmark is
# matched in blocks of this many.
BLOCK_ROWS = 100_000


def words_of(text: Column) -> Column:
    """The text's words with A-Z in lower case; none for null."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def _with_grams(rows: DataFrame, text: str, window: int) -> DataFrame:
    """Add ``words`` and ``grams``, the hash of every run of k words.  The
    generator evaluates the words once per row."""
    k = _gram_words(window)
    worded = rows.select(*(c for c in rows.columns if c != text), F.explode(F.array(words_of(F.col(text)))).alias("words"))
    grams = F.transform(F.sequence(F.lit(0), F.size("words") - k),
                        lambda i: F.xxhash64(*(F.get("words", i + j) for j in range(k))))
    return worded.where(F.size("words") >= window).withColumn("grams", F.explode(F.array(grams)))


def _gram_words(window: int) -> int:
    return max(1, window // 2)


def _winnowed(window: int) -> Column:
    """The distinct smallest hashes of all windows of a row's ``grams``."""
    span = window - _gram_words(window) + 1
    return F.array_distinct(F.transform(
        F.sequence(F.lit(0), F.size("grams") - span),
        lambda i: F.least(*(F.get("grams", i + j) for j in range(span))) if span > 1 else F.get("grams", i)))


def _around(position: Column, window: int) -> Column:
    """The k words at ``position`` and the window - k words on either side."""
    k = _gram_words(window)
    return F.transform(F.sequence(position - (window - k), position + (window - 1)), lambda i: F.get("words", i))


def _positions() -> Column:
    return F.filter(F.sequence(F.lit(0), F.size("grams") - 1), lambda i: F.get("grams", i) == F.col("mark"))


def _matches(documents: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """Runs (doc_id, item_id, start, end) of at least ``window`` words."""
    k, side = _gram_words(window), window - _gram_words(window)
    marks = stored(
        _with_grams(items, "text", window).withColumn("mark", F.explode(_winnowed(window)))
        .withColumn("at", F.explode(_positions()))
        .select("mark", "item_id", _around(F.col("at"), window).alias("item_words")), "benchmark-fingerprints")
    blocks = -(-marks.count() // BLOCK_ROWS)
    prints = _with_grams(documents.select("doc_id", "text"), "text", window).select(
        "doc_id", "words", "grams", F.explode(_winnowed(window)).alias("mark"))
    runs = None
    for block in range(blocks):
        part = marks.where(F.pmod(F.xxhash64("mark", "item_id"), F.lit(blocks)) == block) if blocks > 1 else marks
        found = (prints.join(F.broadcast(part), "mark")
                 .withColumn("at", F.explode(_positions()))
                 .select("doc_id", "item_id", "at", F.explode(F.array(F.zip_with(
                     _around(F.col("at"), window), "item_words",
                     lambda a, b: F.coalesce(a == b, F.lit(False)).cast("int")))).alias("same")))
        left = right = F.lit(0)
        for i in range(side):   # innermost first: the farthest word counts only if all nearer ones match
            left = F.get("same", F.lit(i)) * (left + 1)
            right = F.get("same", F.lit(window + side - 1 - i)) * (right + 1)
        whole = F.forall(F.slice("same", side + 1, k), lambda x: x == 1)
        run = (found.where(whole).select("doc_id", "item_id", (F.col("at") - left).alias("start"),
                                         (F.col("at") + k + right).alias("end"))
               .where(F.col("end") - F.col("start") >= window))
        runs = run if runs is None else runs.unionByName(run)
    return runs


def benchmark_runs(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct word runs (doc_id, item_id, start, end) that documents share with items.

    Items shorter than the window count as a whole; items and documents
    without words match nothing.
    """
    lengths = benchmark.select("item_id", "text", F.least(F.regexp_count("text", F.lit(WORD)), F.lit(window)).alias("n"))
    runs = documents.sparkSession.createDataFrame([], "doc_id long, item_id long, start int, end int")
    # At most `window` sizes, whatever the benchmark holds.
    for (n,) in lengths.where("n > 0").select("n").distinct().orderBy("n").collect():
        runs = runs.unionByName(_matches(documents, lengths.where(F.col("n") == n).drop("n"), n))
    return runs.distinct()


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document row: doc_id, n_words, n_hit, n_items, items, contaminated.

    ``n_hit`` counts words inside any shared run, ``items`` lists the matched
    item ids as text.  A null text has no words.  Rows that repeat a doc_id
    share the hits found under it.  Other columns are ignored.
    """
    runs = stored(benchmark_runs(documents, benchmark, window), "benchmark-runs")
    items = runs.groupBy("doc_id").agg(
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    hit = (runs.select("doc_id", "start", "end").distinct()
           .select("doc_id", F.explode(F.expr("sequence(start, end - 1)")).alias("at"))
           .distinct().groupBy("doc_id").agg(F.count("*").alias("n_hit")))
    sizes = documents.select("doc_id", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("n_words"))
    return (sizes.join(items.join(hit, "doc_id"), "doc_id", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                    F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                    F.col("n_hit").isNotNull().alias("contaminated")))
