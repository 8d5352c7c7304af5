"""Personal data by candidate gradient boosting.

Strict patterns with their checks (Luhn digits, octets, digit counts) give the
base spans, which always stay.  Looser generators propose further, possibly
overlapping spans.  Boosted trees judge each proposal by its format and
context.  They learn from the corpus itself: base spans rewritten in looser
formats are positive examples, proposals that fail the checks are negative
ones.  All examples count: equal ones are one row with their number as its
weight.  The threshold is set on held-out documents for a stated precision.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topupwatch.llm.common import map_batches, stored, text_slices

KINDS = ("email", "ip", "card", "phone")
# The strict patterns, each read once through a text: an address is found by its host
# part, and no match can start inside a run of digits that gave none from its start.
MAILBOX = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
BASE = {
    "email": re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    "ip": re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    "card": re.compile(r"[0-9](?:[\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
# Cheap signs that a kind can occur in a text at all.
SIGNS = {"email": re.compile("@"), "ip": re.compile(r"[0-9]\.[0-9]"), "card": re.compile("[0-9]"), "phone": re.compile(r"\+[0-9]")}
LOOSE = {
    "email": re.compile(r"[A-Za-z0-9._%+-]{1,64} ?(?:@|\(at\)|\[at\]) ?[A-Za-z0-9-]{1,63}(?: ?(?:\.|\(dot\)|\[dot\]) ?[A-Za-z0-9-]{2,63}){1,5}", re.I),
    "ip": re.compile(r"(?<![0-9.])[0-9]{1,3}(?: ?(?:\.|\[\.\]) ?[0-9]{1,3}){3}(?![0-9.])"),
    "card": re.compile(r"(?<![0-9])[0-9]{4}(?:[ ./_-]{0,3}[0-9]{3,6}){2,4}(?![0-9])"),
    "phone": re.compile(r"(?<![0-9])(?:00[0-9]{1,3}[ .-]?)?\(?[0-9]{2,4}\)?[ ./-]{1,2}[0-9]{3,4}[ .-][0-9]{3,4}(?![0-9])"),
}
LOOSE_SIGNS = {"email": re.compile(r"@|\(at\)|\[at\]", re.I), "ip": SIGNS["ip"], "card": re.compile("[0-9]{4}"), "phone": re.compile("[0-9]{3}")}
PRECISION = 0.99
CONTEXT = 24
HINTS = {
    "email": re.compile(r"mail|contact|write|@", re.I), "ip": re.compile(r"\bip\b|host|server|address|login", re.I),
    "card": re.compile(r"card|visa|pay|credit|account", re.I), "phone": re.compile(r"phone|call|tel|mobile|fax|\+", re.I),
}


def digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(number: str) -> bool:
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(number))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def valid(kind: str, span: str) -> bool:
    """Whether a match passes its kind's check."""
    if kind == "ip":
        return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in span.split("."))
    if kind == "card":
        number = digits(span)
        return 12 <= len(number) <= 19 and luhn(number)
    return kind == "email" or 9 <= len(digits(span)) <= 15


def strict_matches(kind: str, text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches of a kind's pattern that do not overlap, valid or not."""
    if kind != "email":
        yield from (m.span() for m in BASE[kind].finditer(text))
        return
    last = 0
    for host in BASE[kind].finditer(text):
        start = host.start()
        while start > last and text[start - 1] in MAILBOX:
            start -= 1
        if start < host.start():
            last = host.end()
            yield start, last


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of the strict matches, by start, then kind."""
    return sorted((a, k, b) for k, kind in enumerate(KINDS) if SIGNS[kind].search(text)
                  for a, b in strict_matches(kind, text) if valid(kind, text[a:b]))


def proposals(text: str, base: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Loose matches of every kind that touch no base span."""
    found = [(m.start(), k, m.end()) for k, kind in enumerate(KINDS) if LOOSE_SIGNS[kind].search(text)
             for m in LOOSE[kind].finditer(text)]
    starts, reach = [a for a, _, _ in base], list(accumulate((b for _, _, b in base), max))
    # Of the base spans that start before a match ends, the one reaching furthest decides.
    return [x for x in sorted(found) if not (i := bisect_left(starts, x[2])) or reach[i - 1] <= x[0]]


def features(kind: int, span: str, before: str, after: str) -> list[float]:
    """Format and context of a span; the same for every kind."""
    number = digits(span)
    parts = [int(p) for p in re.findall("[0-9]+", span[:200]) if len(p) < 10]
    hint = HINTS[KINDS[kind]]
    return [float(x) for x in (
        kind, len(span), len(number), luhn(number) if 12 <= len(number) <= 19 else 0, max(parts, default=0) <= 255,
        span.count(" "), span.count("."), span.count("-"), "(" in span, "@" in span, number[:1] == "0", len(set(number)),
        bool(hint.search(before)), bool(hint.search(after)), before[-1:].isalnum(), after[:1].isalnum())]


def loosened(kind: int, span: str) -> str:
    """The same data as people write it to evade or out of habit."""
    return {"email": span.replace("@", " (at) "), "ip": span.replace(".", "[.]"), "card": re.sub("[ -]", ".", span),
            "phone": re.sub(r"^\+[0-9]{1,3} ?", "", span)}[KINDS[kind]]


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct examples and how many there are; every fourth text is held out."""
    for _, texts in text_slices(batches):
        found: Counter[tuple] = Counter()
        for text in texts:
            held_out = zlib.crc32(text.encode("utf-8", "surrogatepass")) % 4 == 0
            base = base_spans(text)
            around = lambda a, b: (text[max(0, a - CONTEXT):a], text[b:b + CONTEXT])
            found.update((held_out, 1.0, *features(k, loosened(k, text[a:b]), *around(a, b))) for a, k, b in base)
            found.update((held_out, 0.0, *features(k, text[a:b], *around(a, b)))
                         for a, k, b in proposals(text, base) if not valid(KINDS[k], text[a:b]))
        yield pa.RecordBatch.from_pydict({
            "held_out": pa.array([x[0] for x in found], pa.bool_()), "label": pa.array([x[1] for x in found], pa.float64()),
            "x": pa.array([x[2:] for x in found], pa.list_(pa.float64())), "n": pa.array(list(found.values()), pa.float64())})


def fit_judge(documents: DataFrame, precision: float = PRECISION):
    """(model, threshold) from the examples of all ``documents``, or None without
    examples of both kinds.  The threshold is the lowest score from which held-out
    examples reach ``precision``; if none does, no proposal is taken."""
    examples = stored(documents.select("text").transform(map_batches, _examples, "held_out boolean, label double, x array<double>, n double")
                      .groupBy("held_out", "label", "x").agg(F.sum("n").alias("n"))
                      .select("held_out", "label", array_to_vector("x").alias("features"), "n"), "personal-data-examples")
    if examples.where("not held_out").select("label").distinct().count() < 2:
        return None
    model = GBTClassifier(maxIter=10, maxDepth=4, seed=7, weightCol="n").fit(examples.where("not held_out"))
    scored = (model.transform(examples.where("held_out")).groupBy(vector_to_array("probability")[1].alias("p"))
              .agg(F.sum(F.col("label") * F.col("n")).alias("right"), F.sum("n").alias("n")).orderBy(F.desc("p")).toPandas())
    reached = scored["right"].cumsum() / scored["n"].cumsum() >= precision
    return model, float(scored["p"][reached].min()) if reached.any() else 1.1


SPAN = "struct<start: int, kind: int, end: int>"


def find_personal_data(documents: DataFrame, judge=None) -> DataFrame:
    """Per document row: doc_id, base and spans, arrays of (start, kind, end)
    in code points, by start and then kind (a number in ``KINDS``).

    ``spans`` adds to ``base`` the proposals that ``judge`` accepts; where
    accepted ones overlap, all are kept.  A null text is empty.  Equal rows
    give equal rows; other columns are ignored.
    """
    span = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())])
    proposal = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("x", pa.list_(pa.float64()))])

    judged = judge is not None

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            base = [base_spans(t) for t in texts]
            loose = [[{"start": a, "kind": k, "end": b, "x": features(k, t[a:b], t[max(0, a - CONTEXT):a], t[b:b + CONTEXT])}
                      for a, k, b in (proposals(t, own) if judged else ())] for t, own in zip(texts, base)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([[dict(zip(("start", "kind", "end"), x)) for x in own] for own in base], pa.list_(span)),
                 pa.array(loose, pa.list_(proposal))], names=["doc_id", "base", "loose"])

    found = documents.select("doc_id", "text").transform(map_batches, 
        find, f"doc_id long, base array<{SPAN}>, loose array<struct<start: int, kind: int, end: int, x: array<double>>>")
    if not judged:
        return found.select("doc_id", "base", F.col("base").alias("spans"))
    model, threshold = judge
    found = stored(found, "personal-data-spans")
    # Proposals are judged on their own and come back by the row they stand in.
    accepted = (model.transform(found.where("size(loose) > 0").select("doc_id", F.explode("loose").alias("p"))
                                .select("doc_id", "p", array_to_vector("p.x").alias("features")))
                .where(vector_to_array("probability")[1] >= threshold)
                .groupBy("doc_id").agg(F.collect_set(F.struct("p.start", "p.kind", "p.end", "p.x")).alias("accepted")))
    added = F.transform(F.array_intersect("loose", "accepted"), lambda p: F.struct(
        p["start"].alias("start"), p["kind"].alias("kind"), p["end"].alias("end")))
    return found.join(accepted, "doc_id", "left").select(
        "doc_id", "base", F.when(F.col("accepted").isNull(), F.col("base")).otherwise(F.array_sort(F.concat("base", added))).alias("spans"))
