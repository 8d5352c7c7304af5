"""Text operators on small made-up rows, against brute force or a round trip."""

from __future__ import annotations

import os
import random
import re
import time

import numpy as np
import pytest

import corpus_pipeline
from topupwatch.llm import html_text, line_dedup, lm_scoring, personal_data, simhash
from topupwatch.llm.decontamination import contamination
from topupwatch.llm.language_id import fit_languages, identify_language
from topupwatch.llm.line_dedup import remove_repeated_lines
from topupwatch.llm.queries import sentencepiece_model
from topupwatch.llm.sentencepiece_scan import decode_documents, encode_documents
from topupwatch.llm.toxicity import fit_toxicity, score_toxicity

ODD = [None, "", " \n\t ", "a", "日本語 🙂", "word " * 3000]


def documents(spark, texts):
    """Extra columns carry names that operators add."""
    rows = [(i, t, None, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")


def words(rng, n, pool="alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau".split()):
    return " ".join(rng.choice(pool) + str(rng.randrange(40)) for _ in range(n))


def test_languages(spark):
    spoken = {"en": "the cat sat there with another thing and then went home", "de": "der Hund und die Katze schlafen heute nicht zusammen"}
    labelled = spark.createDataFrame([(t, k) for k, t in spoken.items()] + [(None, "en"), ("x", None)], "text string, lang string")
    model = fit_languages(labelled)
    got = identify_language(documents(spark, [*ODD, *spoken.values()]), model).collect()
    assert [r.lang_pred for r in got[:3]] == ["und"] * 3 and [r.lang_pred for r in got[-2:]] == ["en", "de"]
    assert all(0 <= r.lang_score <= 1 for r in got)
    assert identify_language(documents(spark, ["abc"]), fit_languages(labelled.limit(0))).first().lang_pred == "und"


def test_languages_with_thousands_of_signs_are_kept(spark):
    # Made-up texts of random signs: so many distinct 4-grams that none is frequent.
    rng = random.Random(17)
    rows = [(i, "".join(chr(rng.randrange(first, first + 2500)) for _ in range(3000)), lang)
            for lang, first, ids in (("zh", 0x4E00, range(60)), ("ko", 0xAC00, range(60, 120))) for i in ids]
    rows += [(i, words(rng, 300), "el") for i in range(120, 130)]
    docs = spark.createDataFrame([*rows, (130, "\u0436\u0443\u043a\u0438 " * 20, None)], "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert sorted(r.doc_id for r in kept.select("doc_id").collect()) == list(range(130))
    named = identify_language(docs.where("lang is not null"), fit_languages(docs))
    assert named.where("lang_pred != lang").count() == 0


def test_repeated_lines(spark):
    rng = random.Random(1)
    line = words(rng, 60)
    near, far = line.rsplit(" ", 1)[0] + " other", " ".join(line.split()[::-1])
    texts = [*ODD, f"short one\n{line}", f"{near}\nshort one\n{far}", line.upper(), f"{line}\n{line}"]
    got = {r.doc_id: r for r in remove_repeated_lines(documents(spark, texts)).collect()}
    assert [got[i].text for i in range(len(ODD))] == ODD
    assert [got[i].text for i in range(6, 10)] == [texts[6], f"short one\n{far}", "", ""]
    assert [got[i].n_removed for i in range(6, 10)] == [0, 1, 1, 2]
    assert remove_repeated_lines(documents(spark, [])).count() == 0


def test_near_copies_of_a_line_match_brute_force(spark, monkeypatch):
    rng = random.Random(11)
    base = words(rng, 60).split()
    texts = []
    for _ in range(60):   # some copies only resemble late ones
        own = list(base if rng.random() < 0.7 else base[:30] + base[:30][::-1])
        for at in rng.sample(range(60), rng.randrange(4)):
            own[at] = "x" + str(rng.randrange(1000))
        texts.append(" ".join(own))
    sets = [{tuple(t.split()[i:i + 5]) for i in range(56)} for t in texts]
    similar = [any(5 * len(a & b) >= 4 * len(a | b) for b in sets[:i]) for i, a in enumerate(sets)]
    assert 5 < sum(similar) < 55
    for steps in ((1, 16), (1, 2)):
        monkeypatch.setattr(line_dedup, "STEPS", steps)
        got = {r.doc_id: r.n_removed for r in remove_repeated_lines(documents(spark, texts)).collect()}
        assert [got[i] == 1 for i in range(60)] == similar


def test_anchors_bring_all_near_fingerprints_together():
    rng = np.random.default_rng(2)
    points = rng.integers(0, 1 << 63, 50, np.uint64) * np.uint64(2) + rng.integers(0, 2, 50, np.uint64)
    for _ in range(200):
        a = rng.choice(points)
        b = a ^ np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, 2, np.uint64))
        own = [set(simhash.anchors(np.array([x]))[1].tolist()) for x in (a, b)]
        assert own[0] & own[1]


def test_near_duplicate_groups(spark):
    rng = random.Random(3)
    texts = [*ODD, *(words(rng, 300) for _ in range(20))]
    texts += [t + " end" for t in texts[-20:]] + texts[-3:]
    got = {r.doc_id: r for r in simhash.near_duplicate_groups(documents(spark, texts)).collect()}
    prints = [got[i].fingerprint & (1 << 64) - 1 for i in range(len(texts))]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 2:
                a, b = sorted((group[i], group[j]))
                group = [a if g == b else g for g in group]
    assert [got[i].component_id for i in range(len(texts))] == group and prints[:3] == [0, 0, 0]


def test_contamination(spark):
    rng = random.Random(4)
    item, brief = words(rng, 30), "only four words here"
    benchmark = spark.createDataFrame([(7, item), (8, brief), (9, None), (10, "")], "item_id long, text string")
    cut = item.split()
    texts = [*ODD, "x " + ", ".join(cut[5:15]).upper() + " y", " ".join(cut[5:14]), f"see: {brief}!", item + " and " + item]
    got = {r.doc_id: (r.n_words, r.n_hit, r.items) for r in contamination(documents(spark, texts), benchmark).collect()}
    assert got[6] == (12, 10, ["7"]) and got[7] == (9, 0, []) and got[8] == (5, 4, ["8"]) and got[9] == (61, 60, ["7"])
    assert all(got[i][1] == 0 for i in range(6)) and got[0][0] == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files named")
def test_encoding_in_chunks_equals_encoding_whole(spark):
    import sentencepiece
    model = sentencepiece_model()
    rng = random.Random(5)
    texts = [*ODD, words(rng, 400), "ab" * 900, " " * 700 + "x", "日本語" * 300, "".join(rng.choice("thean io\n") for _ in range(3000))]
    want = sentencepiece.SentencePieceProcessor(model_proto=model).encode([t or "" for t in texts])
    got = {r.doc_id: r for r in decode_documents(encode_documents(documents(spark, texts), model, chunk=200), model).collect()}
    assert [got[i].ids for i in range(len(texts))] == want
    assert [got[i].decoded for i in range(len(texts))] == [t or "" for t in texts]


def test_language_model(spark):
    rng = random.Random(6)
    rows = documents(spark, [*ODD, *(words(rng, 200) for _ in range(30))])
    scored = {r.doc_id: r for r in lm_scoring.score_documents(rows.union(rows.where("doc_id = 8")), rows.where("doc_id % 10 > 0")).collect()}
    assert len(scored) == 36 and scored[0].n_tokens == 1 and scored[0].score < 0
    held_out = [scored[i] for i in (10, 20, 30)]
    assert sum(r.score for r in held_out) > sum(r.n_tokens * np.log10(1 / 256) * 6 for r in held_out)
    assert scored[8].n_known == scored[8].n_tokens == 201


def followers(texts):
    """Per context of up to ORDER bytes, how often each byte follows it."""
    data, bounds = lm_scoring.byte_stream([lm_scoring.words_of(t) for t in texts])
    seen = {}
    for start, end in bounds:
        for i in range(start, end):
            for d in range(lm_scoring.ORDER + 1):
                own = seen.setdefault(bytes(data[i - d:i]), {})
                own[data[i]] = own.get(data[i], 0) + 1
    return seen


def test_chances_of_all_bytes_sum_to_one():
    text = "the cat and the hat and the bat"
    runs, n = np.unique(lm_scoring.byte_runs([lm_scoring.words_of(text)])[0], return_counts=True)
    levels = lm_scoring.levels_of(runs, n, lm_scoring.ORDER, [])
    for context in followers([text]):
        top = int.from_bytes(context[::-1].ljust(lm_scoring.ORDER, b"\0") + b"\0", "big")   # no text has the older bytes
        chances = 10.0 ** lm_scoring.log_chances(levels, np.arange(top, top + 256, dtype=np.uint64))
        assert np.isclose(chances.sum(), 1, atol=1e-4)


@pytest.mark.parametrize("share", [lm_scoring.RUN_SHARE, 0.01])
def test_scores_use_every_context(spark, monkeypatch, share):
    monkeypatch.setattr(lm_scoring, "RUN_SHARE", share)
    rng = random.Random(16)
    texts = [words(rng, 40) for _ in range(12)] + ["", "seen once: quixotic zephyrs", "quixotic zephyr and \u4e2d\u6587"]
    seen = followers(texts[:-1])

    def log_chance(context, byte):
        log, excluded = 0.0, set()
        for known in (seen[context[i:]] for i in range(len(context) + 1) if context[i:] in seen):
            left = {b: n for b, n in known.items() if b not in excluded}
            if byte in left:
                return log + np.log10((left[byte] - 0.5) / sum(left.values()))
            log += np.log10(0.5 * len(left) / sum(left.values())) if left else 0
            excluded |= set(known)
        return log - np.log10(256 - len(excluded))

    rows = documents(spark, texts)
    got = {r.doc_id: r.score for r in lm_scoring.score_documents(rows, rows.where(f"doc_id < {len(texts) - 1}")).collect()}
    for i, text in enumerate(texts):
        data, bounds = lm_scoring.byte_stream([lm_scoring.words_of(text)])
        assert np.isclose(got[i], sum(log_chance(bytes(data[j - lm_scoring.ORDER:j]), data[j]) for j in range(*bounds[0])))


def test_toxicity_finds_the_offending_sentence(spark):
    rng = random.Random(7)
    clean = [". ".join(words(rng, 8) for _ in range(5)) for _ in range(200)]
    toxic = [t + ". You awful gremlin" + rng.choice([" go", " you", ""]) for t in clean[:80]]   # a made-up insult
    labelled = spark.createDataFrame([(t, 0) for t in clean[80:]] + [(t, 1) for t in toxic] + [(None, None)], "text string, toxic int")
    got = score_toxicity(documents(spark, [*ODD, "All is well. You gremlin. Bye."]), fit_toxicity(labelled)).collect()
    assert all(r.toxicity < 0.1 for r in got[:-1]) and got[-1].toxicity > 0.7
    assert [(s.start, s.end) for s in got[-1].offending] == [(12, 25)]
    assert score_toxicity(documents(spark, ["x"]), fit_toxicity(labelled.limit(0))).first().toxicity < 0.1


def test_personal_data(spark):
    # Made-up contact data.
    text = "Mail jo.d@mail.example.org or +1 (555) 010-9999, host 10.0.0.300 then 10.0.0.30; card 4111 1111 1111 1111, not 4111 1111 1111 1112."
    rows = personal_data.find_personal_data(documents(spark, [*ODD, text])).collect()
    assert all(r.base == [] for r in rows[:-1])
    assert [text[s.start:s.end] for s in rows[-1].spans] == ["jo.d@mail.example.org", "+1 (555) 010-9999", "10.0.0.30", "4111 1111 1111 1111"]
    assert personal_data.fit_judge(documents(spark, ODD)) is None


def test_personal_data_learns_from_all_examples(spark):
    # Made-up contact data; both kinds of example are repeated so often that either alone would fill a sample.
    rows = documents(spark, [f"note {i}: " + "mail jo@mail.example or host 10.0.0.300, " * 250 for i in range(100)])
    model, threshold = personal_data.fit_judge(rows)
    assert threshold <= 1
    text = "note: mail al (at) mail.example or host 10.0.0.400, "
    found = personal_data.find_personal_data(documents(spark, [text]), (model, threshold)).first()
    assert [text[s.start:s.end] for s in found.spans] == ["al (at) mail.example"]


def test_main_text_and_its_cut():
    page = ("<html><head><title>T</title></head><body><nav><a href=/>Home</a></nav><div class='cookie-notice'>We use cookies.</div>"
            "<article><h1>A  title</h1><p>First &amp; long sentence<br>of it.</p><p>Short.</p></article>"
            "<div id=comments><p>Nice read, thank you all.</p></div><footer>&copy; us</footer><script>var a='<p>no</p>'</script>")
    assert html_text.main_text(page) == "A title\nFirst & long sentence of it.\nShort."
    assert html_text.main_text("") == ""
    rng = np.random.default_rng(8)
    for _ in range(60):
        n = 7
        own = rng.normal(size=n)
        edges = {(i, j): float(rng.random()) for i in range(n) for j in range(i) if rng.random() < 0.5}
        cost = lambda kept: sum(own[i] if own[i] > 0 and not kept[i] else -own[i] if own[i] < 0 and kept[i] else 0 for i in range(n)) + sum(
            w for (i, j), w in edges.items() if kept[i] != kept[j])
        best = min(cost([m >> i & 1 for i in range(n)]) for m in range(1 << n))
        assert abs(cost(html_text.min_cut(own, edges).astype(int)) - best) < 1e-6


def test_main_text_of_odd_pages():
    text = "Some words of the text, which goes on for a while."
    for head in ("<head><title>Name</title>", "<title>Name", "<head><meta charset=x>", "<head></head>"):
        page = f"<html>{head}{'</title>' if head.endswith('Name') else ''}<body class=\"a>b\"><article><p title='1 > 0'>{text}</article></body>"
        assert html_text.main_text(page) == text
    assert html_text.main_text(f"<article><p>{text} <button>Send</button><noscript><p>Turn scripts on.</noscript> Then<p>{text}") == f"{text} Then\n{text}"
    started = time.monotonic()
    for part in ("<a ", '<a href="', "<!", "<script ", "<button>x ", "<p a='b"):
        html_text.main_text(part * 20_000)
    assert time.monotonic() - started < 10


def test_block_weights_learn_from_marked_articles(spark):
    page = ("<article>" + "<p>A long sentence with many words that tells something.</p>" * 4 + "</article><div>" + "<p><a>Link</a></p>" * 8 + "</div>")
    pages = spark.createDataFrame([(i, page) for i in range(3)] + [(None, None), (9, "<p>plain")], "page_id long, html string")
    weights = html_text.fit_block_weights(pages)
    learned = weights - html_text.PRIOR
    assert abs(learned[:html_text.PLACES]).max() < 1e-9 and learned[4] < 0 < learned[6]     # links, ends of sentences
    assert (html_text.fit_block_weights(pages.limit(0)) == html_text.PRIOR).all()
    got = html_text.extract_main_text(pages.withColumn("text", pages.page_id), weights).collect()
    assert sorted(r.text.count("sentence") for r in got) == [0, 0, 4, 4, 4]
    assert html_text.extract_main_text(pages.limit(0), weights).count() == 0


def test_strict_matches_equal_plain_patterns():
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(?:\.[0-9]+)(?:\.[0-9]+)(?:\.[0-9]+)",
             "card": r"[0-9](?:[\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    rng = random.Random(12)
    for _ in range(20_000):
        text = "".join(rng.choice("ab1.@-_ +é2") for _ in range(rng.randrange(25)))
        for kind, pattern in plain.items():
            assert list(personal_data.strict_matches(kind, text)) == [m.span() for m in re.finditer(pattern, text)], (kind, text)
    base = [(5, 0, 9), (6, 1, 20), (30, 2, 31)]
    found = personal_data.proposals("x" * 9 + "1.2.3.4 " + " " * 10 + "1.2.3.4", base)
    assert found == [x for x in personal_data.proposals("x" * 9 + "1.2.3.4 " + " " * 10 + "1.2.3.4", []) if not any(a < x[2] and x[0] < b for a, _, b in base)]
    started = time.monotonic()
    for part in ("a", "1", "1.", "@a", "a@", "+1 ", "1 "):
        personal_data.base_spans(part * (1_000_000 // len(part)))
    assert time.monotonic() - started < 30


def test_more_languages_than_a_slot_has_bits(spark):
    # Made-up languages with three words each.
    rng = random.Random(14)
    spoken = {f"l{i:02}": ["".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(7)) for _ in range(3)] for i in range(70)}
    labelled = spark.createDataFrame([(" ".join(w), k) for k, w in spoken.items()], "text string, lang string")
    got = identify_language(labelled.withColumnRenamed("lang", "score"), fit_languages(labelled)).collect()
    assert len(got) == 70 and all(r.lang_pred == r.score for r in got)
