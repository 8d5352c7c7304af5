"""Exact token counts of every prefix of a text.

Prefix dynamic programming: the last token of a prefix is the one tail that
BPE keeps apart from the last token before it, so each prefix costs one token
more than an earlier one.  The counts are stored as steps, one per character.
Any question about cuts and budgets is then a sum over the steps; no text is
encoded again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from topupwatch.llm.byte_vocabulary import vocabulary
from topupwatch.llm.common import map_batches, text_slices

STORED = "doc_id long, n_bytes long, token_steps binary"
ANSWERED = "doc_id long, n_bytes long, n_tokens long, over_limit boolean, fitting_chars long"


def store_prefix_counts(documents: DataFrame, file: bytes) -> DataFrame:
    """(doc_id, n_bytes, token_steps) of every row, repeated rows included.

    ``token_steps`` holds a 16-bit integer per character: by how much it changes
    the token count of the text so far.  ``file`` is the vocabulary's.  A null
    text counts as empty; special strings in a text are special tokens; columns
    other than ``doc_id`` and ``text`` are ignored.
    """
    file = documents.sparkSession.sparkContext.broadcast(file)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(file.value)
        for batch, texts in text_slices(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(t.encode()) for t in texts], pa.int64()),
                 pa.array(map(words.prefix_steps, texts), pa.binary())], ["doc_id", "n_bytes", "token_steps"])

    return map_batches(documents.select("doc_id", "text"), count, STORED)


def apply_budget(stored: DataFrame, budget: int) -> DataFrame:
    """Answers from stored prefix counts: each text's tokens, whether they exceed
    ``budget``, and the most characters one can keep within it."""
    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, fitting = [], []
            for steps in batch.column("token_steps"):
                counts = np.cumsum(np.frombuffer(steps.as_buffer(), "i2"), dtype=np.int64)
                tokens.append(int(counts[-1]) if len(counts) else 0)
                # Counts can fall where a character completes a token, so the last fitting prefix decides.
                fits = np.flatnonzero(counts <= budget)
                fitting.append(int(fits[-1]) + 1 if len(fits) else 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(tokens, pa.int64()),
                 pa.array([n > budget for n in tokens], pa.bool_()), pa.array(fitting, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens", "over_limit", "fitting_chars"])

    return map_batches(stored, answer, ANSWERED)
