"""Language identification with language-bitmask n-gram filters.

Every letter 4-gram that makes up at least ``MIN_SHARE`` of a language's
n-grams goes into one bit-sliced Bloom filter: each slot holds one bit per
language, so two slot reads and an AND give all languages that contain an
n-gram.  A text's hits are counted per language, corrected for the filter's
false positives, and the language with the largest share wins.

Scripts that write whole words or syllables with a sign have so many 4-grams
that hardly any reaches ``MIN_SHARE`` in a large corpus; there each sign stands
alone as an n-gram.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topupwatch.llm.common import map_batches, text_slices

# An n-gram enters a language's filter from this share of the language's
# n-grams on, so a language adds at most 1 / MIN_SHARE entries at any input size.
MIN_SHARE = 1e-5
# Languages that share a slot; further ones have slots of their own.
SLOT_BITS = 64
UNDETERMINED = "und"
# Names of the signs that stand alone.
SINGLE_SIGNS = re.compile("IDEOGRAPH|TANGUT|KHITAN|HANGUL SYLLABLE|YI SYLLABLE|HIRAGANA|KATAKANA")
# n-grams merged in a task's memory before they are handed on.
MERGE_AT = 3_000_000


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


@cache
def _single_signs() -> np.ndarray:
    return np.fromiter((bool(SINGLE_SIGNS.search(unicodedata.name(chr(i), ""))) for i in range(0x110000)), bool, 0x110000)


def letter_grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Packed letter 4-grams of all texts, and where each text's grams start.

    Letters are lower-cased; anything else is a word boundary, which can only
    be the first or last sign of a gram, so no gram spans two words or texts.
    A gram whose second letter is one of ``SINGLE_SIGNS`` is that letter alone.
    """
    lowered = [t.lower() for t in texts]
    signs = np.frombuffer(("\n" + "\n".join(lowered) + "\n").encode("utf-32-le", "surrogatepass"), np.uint32)
    is_letter = _letters()[signs]
    kept = is_letter.copy()
    kept[1:] |= is_letter[:-1]
    kept[0] = True
    starts = np.cumsum([0, *(len(t) + 1 for t in lowered)])
    starts = np.concatenate(([0], np.cumsum(kept)))[starts]
    codes = np.where(is_letter, signs & 0xFFFF, 0)[kept].astype(np.uint64)
    if len(codes) < 4:
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    inner = (codes[1:-2] != 0) & (codes[2:-1] != 0)
    grams = (codes[:-3] << np.uint64(48)) | (codes[1:-2] << np.uint64(32)) | (codes[2:-1] << np.uint64(16)) | codes[3:]
    if signs.max() >= 0x1100:   # no single sign is below
        single = _single_signs()[signs][kept][1:-2]
        grams[single] = codes[1:-2][single] << np.uint64(32)
    before = np.concatenate(([0], np.cumsum(inner)))
    # A text's first boundary sign belongs to the text before it.
    at = np.clip(starts - 1, 0, len(inner))
    at[-1] = len(inner)
    return grams[inner], before[at]


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}

    def merged(parts):
        grams, inverse = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
        return grams, np.bincount(inverse, np.concatenate([n for _, n in parts])).astype(np.int64)

    def rows():
        for lang, parts in pending.items():
            grams, n = merged(parts)
            yield pa.RecordBatch.from_pydict({"lang": pa.repeat(lang, len(grams)), "gram": grams.view(np.int64), "n": n})

    for batch, texts in text_slices(batches):
        by_lang: dict[str, list[str]] = {}
        for lang, text in zip(batch.column("lang").to_pylist(), texts):
            by_lang.setdefault(lang, []).append(text)
        for lang, own in by_lang.items():
            parts = pending.setdefault(lang, [])
            parts.append(np.unique(letter_grams(own)[0], return_counts=True))
            if len(parts) > 8:
                pending[lang] = [merged(parts)]
        if sum(len(g) for parts in pending.values() for g, _ in parts) > MERGE_AT:
            yield from rows()
            pending.clear()
    yield from rows()


@dataclass(frozen=True)
class LanguageFilter:
    """``slots[g, i]`` has bit l set if an n-gram of language ``SLOT_BITS`` * g + l fell there."""

    languages: tuple[str, ...]
    slots: np.ndarray

    def _at(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        shift = np.uint64(64 - (self.slots.shape[1].bit_length() - 1))
        mixed = (grams ^ (grams >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
        return mixed >> shift, ((mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xC2B2AE3D27D4EB4F)) >> shift

    @classmethod
    def build(cls, languages: list[str], grams: list[np.ndarray]) -> "LanguageFilter":
        size = 1 << max(10, int(16 * sum(map(len, grams))).bit_length())
        width = next(t for t in (np.uint8, np.uint16, np.uint32, np.uint64) if min(len(languages), SLOT_BITS) <= 8 * t().itemsize)
        built = cls(tuple(languages), np.zeros((-(-len(languages) // SLOT_BITS), size), width))
        for i, own in enumerate(grams):
            group, bit = divmod(i, SLOT_BITS)
            for at in built._at(own.astype(np.uint64)):
                built.slots[group, at] |= width(1 << bit)
        return built

    def shares(self, texts: list[str]) -> np.ndarray:
        """Per text and language, the share of n-grams the language contains."""
        grams, starts = letter_grams(texts)
        first, second = self._at(grams)
        out = np.zeros((len(texts), len(self.languages)))
        n = np.maximum(np.diff(starts), 1)
        for i in range(len(self.languages)):
            group, bit = divmod(i, SLOT_BITS)
            slots, mark = self.slots[group], self.slots.dtype.type(1 << bit)
            if not bit:
                found = slots[first] & slots[second]
            hits = np.concatenate(([0], np.cumsum((found & mark) != 0)))
            false_share = np.mean((slots & mark) != 0) ** 2
            out[:, i] = np.clip((np.diff(hits[starts]) / n - false_share) / (1 - false_share), 0, 1)
        return out


def fit_languages(labelled: DataFrame, min_share: float = MIN_SHARE) -> LanguageFilter:
    """Learn the filter from all rows of ``labelled`` (columns text, lang).

    Rows with a null language or text are left out.  Only the n-grams above
    ``min_share`` reach the driver.  Without any usable row the filter knows no language.
    """
    usable = labelled.select("text", "lang").where("lang is not null and text is not null")
    counts = (usable.transform(map_batches, _count_grams, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    frequent = (counts.join(totals, "lang").where(F.col("n") >= F.col("total") * min_share)
                .select("lang", "gram", "total").toArrow().to_pandas())
    by_size = frequent.groupby("lang")["total"].first().reset_index().sort_values(
        ["total", "lang"], ascending=[False, True])["lang"].tolist()
    return LanguageFilter.build(by_size, [frequent.loc[frequent["lang"] == lang, "gram"].to_numpy() for lang in by_size])


def identify_language(documents: DataFrame, languages: LanguageFilter) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` (0 to 1) to every row.

    The score is the share of the text's n-grams that the language contains.
    A null text or one without letters is ``und`` with score 0; ties and texts
    without a known n-gram go to the language with the most training text.
    Input columns of the same names are replaced.
    """
    known = documents.sparkSession.sparkContext.broadcast(languages)
    kept = documents.drop("lang_pred", "lang_score")
    schema = T.StructType([*kept.schema.fields, T.StructField("lang_pred", T.StringType()),
                           T.StructField("lang_score", T.DoubleType())])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = known.value
        names = np.array([*model.languages, UNDETERMINED], object)
        for batch, texts in text_slices(batches):
            shares = model.shares(texts)
            has_letter = np.array([any(map(str.isalpha, t)) for t in texts], bool)
            best = shares.argmax(axis=1) if model.languages else np.zeros(len(texts), int)
            score = shares.max(axis=1, initial=0.0) * has_letter
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names[np.where(has_letter, best, -1)], pa.string()), pa.array(score)],
                names=schema.names)

    return kept.transform(map_batches, predict, schema)
