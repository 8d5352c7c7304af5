"""The whole text pipeline over a small folder of made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.test_text_operators import words

ENGLISH, GERMAN = "the cat sat there with another thing and then went home ", "der Hund und die Katze schlafen heute nicht zusammen im Haus "


def test_every_stage_takes_effect(spark, tmp_path):
    rng = random.Random(8)
    clean = [f"{lead}{words(rng, 200)}" for lead in (ENGLISH, GERMAN) * 10]
    line, passage = words(rng, 40), words(rng, 30)
    short_lines = "\n".join((ENGLISH + words(rng, 1) + "\n" + words(rng, 1)).replace(" and ", "\n").replace("with ", "\n") for _ in range(9))
    texts = dict(enumerate(clean))
    texts |= {100: None, 101: "12 34 !?", 102: "жуки " * 40,                            # no text, no letters, no known language
              110: f"{ENGLISH}{words(rng, 50)}\n{line}", 111: f"{GERMAN}{words(rng, 50)}\n{line}\n{words(rng, 60)}",   # a repeated line
              119: short_lines, 120: short_lines, 130: f"{ENGLISH}{words(rng, 90)} {passage} {words(rng, 90)}"}        # a copy that only its group gives away, a benchmark passage
    # The extra columns have names that the stages use themselves.
    rows = [(i, t, {0: "en", 1: "de"}.get(i % 2) if i < 100 else None, "web", len(t or ""), "a", 2, "c", 4, "e")
            for i, t in texts.items()]
    schema = ("doc_id long, text string, lang string, source string, n_chars long, lang_pred string, ids int, repeated_lines string, "
              "n_removed int, others string")
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(7, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert sorted(got) == [*range(20), 110, 111, 119]
    assert got[111].text == "\n".join(texts[111].split("\n")[::2]) and got[111].n_chars == len(got[111].text)
    assert all(r.round_trip and len(r.ids) > 10 for r in got.values())
    assert all((r.lang_pred, r.repeated_lines, r.n_removed, r.others) == ("a", "c", 4, "e") for r in got.values())


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
