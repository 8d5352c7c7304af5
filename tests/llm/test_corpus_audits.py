"""Filter audit, prefix token counts and token alignment against brute force on made-up rows."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import permutations

import pytest
import sentencepiece
from tokenizers import Tokenizer

from topupwatch.llm import filter_audit
from topupwatch.llm.byte_vocabulary import vocabulary
from topupwatch.llm.queries import (
    byte_vocabulary, document_alignment, document_token_counts, filter_interactions, sentencepiece_model,
)

BITS = ["'re", "'", "s", "'ll", "l", " ", "  ", "\n", "\t", "\xa0", "<|endoftext|>", "<|endo", "foo", "the", "日本", "é", "🙂", "12",
        "!!", "-" * 40, "a" * 50, " ", "\x1c", "͸", "꟎", "it's", "\r\n", "\x00", "́", "<s>", "▁", "word " * 30]


def texts(seed, n):
    rng = random.Random(seed)
    return ["".join(rng.choice(BITS) for _ in range(rng.randrange(12))) for _ in range(n)]


def save(spark, folder, documents, labels=()):
    """Tables with clashing extra columns, in the layout that the jobs read."""
    rows = [(i, t, s, "x", 1) for i, t, s in documents]
    spark.createDataFrame(rows, "doc_id long, text string, source string, part string, links int").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(labels), "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_every_prefix_costs_what_the_library_says(library):
    words = vocabulary(byte_vocabulary())
    for text in texts(1, 400):
        prefixes = library.encode_batch([text[:i] for i in range(len(text) + 1)], add_special_tokens=False)
        assert words.count_prefixes(text) == [len(e.ids) for e in prefixes]


def test_token_counts(spark, tmp_path, library):
    rows = [*enumerate([None, "", "x" * 20_000, "日本語" * 900, *texts(2, 60)]), (5, "again"), (5, "again"), (None, "no id")]
    got = document_token_counts(spark, save(spark, tmp_path, [(*r, None) for r in rows])).collect()
    want = [(i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in rows]
    assert sorted(map(str, (tuple(r)[:3] for r in got))) == sorted(map(str, want))
    text = dict(rows[:60])
    for r in got:
        assert r.over_limit == (r.n_tokens > 1024)
        if r.over_limit:
            kept = [len(library.encode(text[r.doc_id][:n], add_special_tokens=False).ids) for n in (r.fitting_chars, r.fitting_chars + 1)]
            assert kept[0] <= 1024 < kept[1]


def aligned_by_hand(library, pieces, text):
    """(a ids, b ids, groups) of one text, or nothing."""
    library.encode_special_tokens = True
    spaced = " " + (text or "")
    marks = {chr(b): b for b in [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]}
    marks |= {chr(0x100 + i): b for i, b in enumerate(b for b in range(256) if chr(b) not in marks)}
    a = library.encode(spaced, add_special_tokens=False)
    a = [(i, bytes(map(marks.get, t))) for i, t in zip(a.ids, a.tokens)]
    b = [(i, bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode())
         for i, p in ((i, pieces.id_to_piece(i)) for i in pieces.encode(text or ""))]
    if not text or b"".join(x for _, x in b) != spaced.encode():
        return []
    groups, left, right, at_a, at_b = [], [], [], 0, 0
    while a or b:
        if at_a <= at_b:
            left.append(a[0][0])
            at_a += len(a.pop(0)[1])
        else:
            right.append(b[0][0])
            at_b += len(b.pop(0)[1])
        if at_a == at_b:
            groups.append((left, right))
            left, right = [], []
    return groups


def test_alignment(spark, tmp_path, library):
    rows = [*enumerate([None, "", "word " * 2000, "odd ▁ mark", *texts(3, 80), *["the same words here"] * 3]), (9, "again"), (9, "again")]
    got = document_alignment(spark, save(spark, tmp_path, [(*r, None) for r in rows])).collect()
    pieces = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model())
    groups = [aligned_by_hand(library, pieces, t) for _, t in rows]
    library.encode_special_tokens = False
    links = [[(a, b) for left, right in g for a in left for b in right] for g in groups]
    count = Counter(pair for found in links for pair in set(found))
    best = defaultdict(int)
    for (a, _), n in count.items():
        best[a] = max(best[a], n)
    want = []
    for (doc_id, _), g, found in zip(rows, groups, links):
        written = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in g)
        want.append((doc_id, sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), len(found),
                     sum(count[p] == best[p[0]] for p in found), sum(count[p] for p in found),
                     sha256(written.encode()).hexdigest() if g else ""))
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


def audit_by_hand(documents, labels):
    """Apply the filters one after the other in every order."""
    first = {}
    for i, text, _ in documents:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    failed = []
    for i, text, _ in documents:
        text = text or ""
        words = [w for w in text.translate({c: " " for c in range(9, 14)}).split(" ") if w]
        failed.append({name for name, fails in zip("ABCDE", (
            len(words) < 200, 100 * len(set(words)) < 50 * len(words),
            100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text), any(c in "#$%&*|" for c in text),
            i is not None and first[text] < i)) if fails})
    rows = []
    for part in {s or "" for *_, s in documents}:
        own = [(i, f) for (i, _, s), f in zip(documents, failed) if (s or "") == part]
        removed_in_all = Counter(next(x for x in order if x in f) for order in permutations("ABCDE") for _, f in own if f)
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                removed = [(i, f) for i, f in left if name in f]
                left = [(i, f) for i, f in left if name not in f]
                rows.append((part, "".join(order), step, len(left), len(removed),
                             sum(name in f for _, f in own) - len(removed), sum(f == {name} for _, f in own),
                             sum(labels.get(i, (0, 0))[0] == 1 for i, _ in removed),
                             sum(labels.get(i, (0, 0))[1] == 1 for i, _ in removed), removed_in_all[name]))
    return rows


@pytest.mark.parametrize("texts_per_block", [512, 4])
def test_filter_audit(spark, tmp_path, monkeypatch, texts_per_block):
    monkeypatch.setattr(filter_audit, "TEXTS_PER_BLOCK", texts_per_block)
    rng = random.Random(4)
    long = [" ".join(rng.choice("one two three Four five\x0bsix $7 \x1c sieben".split(" ")) + str(rng.randrange(k)) for _ in range(260)) for k in (3, 90, 900, 900)]
    pool = [None, "", "short", "SHORT", "a|b", *long]
    documents = [(i, rng.choice([*pool, f"text {i}"]), rng.choice(["web", "book", None])) for i in rng.sample(range(10_000), 300)]
    documents += [documents[0], documents[0], (None, "short", "web")]
    labels = {i: (rng.randrange(2), rng.randrange(2)) for i, *_ in documents[:200]}
    got = filter_interactions(spark, save(spark, tmp_path, documents, [(i, *v) for i, v in labels.items()])).collect()
    assert sorted(map(tuple, got)) == sorted(audit_by_hand(documents, labels))


def test_empty_tables(spark, tmp_path):
    folder = save(spark, tmp_path, [])
    for job in (filter_interactions, document_token_counts, document_alignment):
        assert job(spark, folder).collect() == []
