"""Toxicity scores by multiple-instance learning.

Labels say whether a document is toxic, not where.  Each sentence gets the
chance of being toxic from a logistic model of its words, and a document is
toxic if any sentence is (noisy-or): 1 - product of (1 - sentence chance).
Training fits the word weights through that product to the document labels;
afterwards the sentence chances show which sentences offend.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topupwatch.llm.common import map_batches, stored, text_slices

# Labelled documents the model is fitted on at most, chosen by a hash of the id.
TRAINING_ROWS = 20_000
# Words that tell toxic from clean documents best get a weight.
LEXICON_WORDS = 2_000
LEAST_DOCUMENTS = 3
SENTENCE_END = re.compile(r"[.!?\n]+")
WORD = re.compile(r"\w+")
ROUNDS = 400


@dataclass(frozen=True)
class ToxicityModel:
    weights: dict[str, float]
    bias: float

    def sentences(self, text: str) -> list[tuple[int, int, float]]:
        """(start, end, chance) of the sentences that hold a weighted word."""
        out, start, find = [], 0, self.weights.get
        for end in (*(m.end() for m in SENTENCE_END.finditer(text)), len(text)):
            found = [w for w in map(find, WORD.findall(text[start:end].lower())) if w is not None]
            if found:
                out.append((start, end, float(1 / (1 + np.exp(-self.bias - sum(found))))))
            start = end
        return out


def _word_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = {0: Counter(), 1: Counter()}
    for batch, texts in text_slices(batches):
        for toxic, text in zip(batch.column("toxic").to_pylist(), texts):
            counts[int(toxic > 0)].update(set(WORD.findall(text.lower())))
    for toxic, own in counts.items():
        yield pa.RecordBatch.from_pydict({"word": pa.array(list(own), pa.string()), "toxic": pa.repeat(toxic, len(own)).cast(pa.int32()),
                                          "n": pa.array(list(own.values()), pa.int64())})


def fit_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Learn from a bounded sample of ``labelled`` (text, toxic 0/1).

    Null texts count as empty, null labels are left out.  With labels of one
    kind only, every text gets that share of toxic documents as its score.
    """
    n_toxic, n_clean = (labelled.agg(F.sum((F.col("toxic") > 0).cast("long")), F.sum((F.col("toxic") <= 0).cast("long")))
                        .select(*(F.coalesce(c, F.lit(0)) for c in ("sum(CAST((toxic > 0) AS BIGINT))", "sum(CAST((toxic <= 0) AS BIGINT))"))).first())
    if not n_toxic or not n_clean:
        return ToxicityModel({}, 5.0 if n_toxic else -5.0)
    words = labelled.where("toxic is not null").select("text", "toxic").transform(map_batches, _word_rows, "word string, toxic int, n long")
    by_word = words.groupBy("word").agg(F.sum(F.expr("n * toxic")).alias("toxic"), F.sum(F.expr("n * (1 - toxic)")).alias("clean"))
    # How far a word's toxic documents exceed what its frequency lets expect, in standard deviations.
    share = n_toxic / (n_toxic + n_clean)
    excess = (F.col("toxic") - (F.col("toxic") + F.col("clean")) * share) / F.sqrt((F.col("toxic") + F.col("clean")) * share * (1 - share))
    lexicon = [r["word"] for r in by_word.where(F.col("toxic") >= LEAST_DOCUMENTS).withColumn("excess", excess)
               .where("excess > 3").orderBy(F.desc("excess"), "word").limit(LEXICON_WORDS).collect()]
    number = {w: i for i, w in enumerate(lexicon)}

    def instances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            found = [[[number[w] for w in WORD.findall(s.lower()) if w in number] for s in SENTENCE_END.split(t)] for t in texts]
            yield pa.RecordBatch.from_pydict({
                "toxic": pa.array([int(x > 0) for x in batch.column("toxic").to_pylist()], pa.int32()),
                "others": pa.array([sum(not s for s in own) for own in found], pa.int32()),
                "sentences": pa.array([[s for s in own if s] for own in found], pa.list_(pa.list_(pa.int32())))})

    rows = (labelled.where("toxic is not null").select("text", "toxic")
            .transform(map_batches, instances, "toxic int, others int, sentences array<array<int>>").toArrow())
    weights, bias = _fit_noisy_or(rows.column("toxic").to_numpy(), rows.column("others").to_numpy(),
                                  rows.column("sentences").to_pylist(), len(lexicon))
    return ToxicityModel(dict(zip(lexicon, weights.tolist())), bias)


def _fit_noisy_or(toxic: np.ndarray, others: np.ndarray, documents: list[list[list[int]]], n_words: int) -> tuple[np.ndarray, float]:
    """Gradient steps (Adam) on the log-likelihood of the document labels."""
    doc = np.repeat(np.arange(len(documents)), [len(d) for d in documents])
    sizes = [len(s) for d in documents for s in d]
    sentence = np.repeat(np.arange(len(sizes)), sizes)
    word = np.array([w for d in documents for s in d for w in s], np.int64)
    # The last parameter is the bias, which sentences without a weighted word have alone.
    theta = np.append(np.full(n_words, 1.0), -6.0)
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, ROUNDS + 1):
        z = theta[-1] + np.bincount(sentence, theta[word], len(sizes))
        chance, rest = 1 / (1 + np.exp(-z)), 1 / (1 + np.exp(-theta[-1]))
        clean = np.exp(-np.bincount(doc, np.logaddexp(0, z), len(documents)) - others * np.logaddexp(0, theta[-1]))
        pull = np.where(toxic == 1, -clean / np.maximum(1 - clean, 1e-9), 1.0)
        by_sentence = pull[doc] * chance
        gradient = np.append(np.bincount(word, by_sentence[sentence], n_words), by_sentence.sum() + (pull * others * rest).sum())
        gradient = gradient / max(len(documents), 1) + 1e-5 * np.append(theta[:-1], 0)
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient ** 2
        theta -= 0.1 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
        theta[-1] = min(theta[-1], -4.0)   # a sentence without any weighted word is no evidence
    return theta[:-1], float(theta[-1])


def labelled_sample(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """(text, toxic) of at most ``rows`` labelled documents; their ids are
    few enough to broadcast."""
    chosen = (labels.where("toxic is not null").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return stored(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic"), "toxicity-sample")


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``offending``, the sentences (start, end,
    chance) more likely toxic than not, to every row.

    Null and empty texts score as clean.  Input columns of those names are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    kept = documents.drop("toxicity", "offending")
    span = T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()), T.StructField("chance", T.DoubleType())])
    schema = T.StructType([*kept.schema.fields, T.StructField("toxicity", T.DoubleType()), T.StructField("offending", T.ArrayType(span))])
    spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("chance", pa.float64())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        base = 1 / (1 + np.exp(-own.bias)) if not own.weights else 0.0
        for batch, texts in text_slices(batches):
            found = [own.sentences(t) for t in texts]
            chances = [1 - float(np.prod([1 - p for _, _, p in x])) if x else base for x in found]
            offending = [[{"start": a, "end": b, "chance": p} for a, b, p in x if p >= 0.5] for x in found]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(chances, pa.float64()), pa.array(offending, spans)], names=schema.names)

    return kept.transform(map_batches, score, schema)
