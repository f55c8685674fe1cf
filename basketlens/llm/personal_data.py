"""Finding and masking e-mail addresses, IP addresses, card and phone numbers.

Fixed patterns find the well-formed ones.  A character tagger (``tagger``)
adds those written otherwise, such as phone numbers without a country code and
card numbers with a mistyped digit.  It learns from the spans that the patterns find in a sample of the documents,
part of them rewritten into other notations.  Every kind holds a digit or an
@, so the tagger only looks at windows around those characters.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm import tagger
from basketlens.llm.shared import documents, texts_of

KINDS = ["email", "ip", "card", "phone"]
WIDTH, STEP, MARGIN = 64, 32, 16
TRAINING_WINDOWS = 3_000
TRAINING_DOCS = 20_000

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
SPACED_DOMAIN = re.compile(r"[\x20)]*" + DOMAIN.pattern)
NUMBERS = re.compile(r"[0-9]+(?:\.[0-9]+)*")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
TRIGGER = re.compile(r"[0-9@]")

# Character classes of the tagger: each of these marks alone, digits, letters by case, the rest.
MARKS = " @.+-()_%\n\t,:;/\"'="
DIGIT, LOWER, UPPER, OTHER, PADDING = range(len(MARKS), len(MARKS) + 5)
CLASS = np.array([MARKS.index(c) if (c := chr(b)) in MARKS else DIGIT if 48 <= b <= 57 else LOWER if 97 <= b <= 122
                  else UPPER if 65 <= b <= 90 else OTHER for b in range(128)], np.int64)


class Span(NamedTuple):
    """Personal data of one kind at text[start:end]."""

    kind: str
    start: int
    end: int


def digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(number: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(number))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def emails(text: str) -> Iterator[Span]:
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (m := DOMAIN.match(text, at + 1)):
            yield Span("email", start, m.end())
            last = m.end()
        else:
            last = at + 1
        at = text.find("@", last)


def ip_addresses(text: str) -> Iterator[Span]:
    """Four numbers joined by dots; a longer chain is taken four by four."""
    for chain in NUMBERS.finditer(text):
        at, parts = chain.start(), chain[0].split(".")
        for k in range(0, len(parts) - 3, 4):
            four = parts[k:k + 4]
            end = at + len(".".join(four))
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in four):
                yield Span("ip", at, end)
            at = end + 1


def pattern_spans(text: str, mistyped: bool = False) -> list[Span]:
    """Well-formed personal data, by kind and then by place; with ``mistyped`` also cards with a wrong check digit."""
    cards = (m for m in CARD.finditer(text)
             if 16 <= len(digits(m[0])) <= 19 and (mistyped or passes_luhn(digits(m[0]))))
    phones = (m for m in PHONE.finditer(text) if 8 <= len(digits(m[0])) <= 15)
    return [*emails(text), *ip_addresses(text), *(Span("card", *m.span()) for m in cards),
            *(Span("phone", *m.span()) for m in phones)]


def window_starts(text: str) -> list[int]:
    """Starts of overlapping windows that cover every digit and @ with some text around."""
    starts: list[int] = []
    covered = -1
    for m in TRIGGER.finditer(text):
        if m.start() + MARGIN > covered:
            start = max(0, m.start() - MARGIN) if m.start() > covered else starts[-1] + STEP
            starts.append(start)
            covered = start + WIDTH
    return starts


def classes(windows: list[str]) -> np.ndarray:
    """Character classes of the windows, padded to the full width."""
    out = np.full((len(windows), WIDTH), PADDING, np.int64)
    for row, window in zip(out, windows):
        codes = np.frombuffer(window.encode("utf-32-le", "surrogatepass"), np.uint32)
        row[:len(codes)] = np.where(codes < 128, CLASS[np.minimum(codes, 127)], OTHER)
    return out


def tags_of(spans: list[Span], start: int) -> np.ndarray:
    """Tags of a window: 0 outside, 2k+1 where a span of kind k begins, 2k+2 inside it."""
    tags = np.zeros(WIDTH, np.int64)
    for kind, a, b in spans:
        a, b = a - start, b - start
        if b > 0 and a < WIDTH:
            tags[max(a, 0):min(b, WIDTH)] = 2 * KINDS.index(kind) + 2
            if a >= 0:
                tags[a] -= 1
    return tags


def rewrite(kind: str, text: str, rng: random.Random) -> str:
    """The same datum in a notation that the patterns don't know."""
    number = digits(text)
    if kind == "email":
        if rng.random() < 0.5:  # names without digits, also where the documents have few
            text = "".join(rng.choice("aeinorst") if "0" <= c <= "9" else c for c in text)
        return text.replace("@", rng.choice([" @ ", "(@)", " @"]))
    if kind == "ip":
        return text.replace(".", rng.choice([" . ", "-", ". "]))
    if kind == "card":
        return rng.choice([".", "/", " - "]).join(number[i:i + 4] for i in range(0, len(number), 4))
    number = number[-10:]
    return rng.choice(["({}) {}-{}", "{}-{}-{}", "{} {} {}", "0{}/{}{}"]).format(number[:3], number[3:6], number[6:])


def training_windows(text: str, seed: int) -> Iterator[tuple[str, list[int]]]:
    """Windows of a text with their tags, as it stands and with its spans rewritten."""
    spans = sorted(pattern_spans(text, mistyped=True), key=lambda s: s.start)
    rng, out, moved, last = random.Random(seed), [], [], 0
    for span in spans:
        if span.start >= last:
            out.append(text[last:span.start])
            start = sum(map(len, out))
            out.append(rewrite(span.kind, text[span.start:span.end], rng))
            moved.append(Span(span.kind, start, start + len(out[-1])))
            last = span.end
    for source, found in ((text, spans), ("".join(out) + text[last:], moved)):
        for start in window_starts(source):
            yield source[start:start + WIDTH], tags_of(found, start).tolist()


def train(docs: DataFrame, windows: int = TRAINING_WINDOWS, sample_docs: int = TRAINING_DOCS) -> tagger.Params:
    """Fit the tagger on at most ``windows`` windows of about ``sample_docs`` documents, picked by hash."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row for i, text in with_triggers(texts_of(batch)) for row in training_windows(text, i)]
            yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in rows], pa.string()),
                                              pa.array([t for _, t in rows], pa.list_(pa.int64()))], ["w", "tags"])

    every = max(1, docs.count() // sample_docs)
    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0).select("text")
    found = (sample.mapInArrow(run, "w string, tags array<long>").distinct()
             .orderBy(F.xxhash64("w"), "w", "tags").limit(windows).collect())
    return tagger.train(classes([r.w for r in found]), np.array([r.tags for r in found], np.int64).reshape(-1, WIDTH),
                        PADDING + 1, 2 * len(KINDS) + 1)


def with_triggers(texts: pa.Array) -> list[tuple[int, str]]:
    """Row number and text of those texts that hold a digit or an @."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    if data is None:
        return []
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    held = np.frombuffer(data, np.uint8)[ends[0]:ends[-1]]
    at = np.flatnonzero((held - np.uint8(48) < 10) | (held == 64)) + ends[0]
    rows = np.unique(np.searchsorted(ends, at, side="right") - 1)
    return [(i, texts[i].as_py().decode()) for i in rows.tolist()]


def whole_address(span: Span, text: str) -> Span:
    """A tagged address from the start of its name to the end of its domain, which may lie outside the window."""
    at = text.find("@", span.start, span.end)
    if at < 0 or not (m := SPACED_DOMAIN.match(text, at + 1)):
        return span
    start = at
    while start and text[start - 1] in " (":
        start -= 1
    while start and text[start - 1] in LOCAL:
        start -= 1
    return Span(span.kind, start, m.end())


def tagged_spans(texts: list[str], params: tagger.Params, chunk: int = 4096) -> list[list[Span]]:
    """The tagger's spans in each text.

    Windows overlap, so a datum may show up in two of them, once cut off.
    Addresses may be longer than a window and are completed from the text.  Of
    all whole spans of a text those are taken that don't overlap and whose
    scores add up to the most.
    """
    places = [(i, start) for i, text in enumerate(texts) for start in window_starts(text)]
    found: list[dict[Span, float]] = [{} for _ in texts]
    for k in range(0, len(places), chunk):
        part = places[k:k + chunk]
        tags, lead = tagger.decode(params, classes([texts[i][a:a + WIDTH] for i, a in part]))
        for (i, a), row, scores in zip(part, tags, lead):
            edges = np.flatnonzero(np.diff((row + 1) // 2, prepend=0, append=0) | np.append(row % 2, 0))
            for b, e in zip(edges[:-1].tolist(), edges[1:].tolist()):
                if row[b] and a + e <= len(texts[i]):
                    span = Span(KINDS[(row[b] - 1) // 2], a + b, a + e)
                    if span.kind == "email":
                        span = whole_address(span, texts[i])
                    if is_whole(texts[i], span):
                        found[i][span] = max(found[i].get(span, 0.0), float(scores[b:e].sum()))
    return [best_apart(spans) for spans in found]


def best_apart(spans: dict[Span, float]) -> list[Span]:
    """Spans that don't overlap, with the largest sum of scores."""
    order = sorted((s for s in spans if spans[s] > 0), key=lambda s: (s.end, s.start, s.kind))
    totals, taken = [0.0], []
    for k, span in enumerate(order):
        j = next((i for i in range(k, 0, -1) if order[i - 1].end <= span.start), 0)
        take = spans[span] + totals[j] > totals[-1]
        taken.append(j if take else None)
        totals.append(max(totals[-1], spans[span] + totals[j]))
    out, k = [], len(order)
    while k:
        if taken[k - 1] is None:
            k -= 1
        else:
            out.append(order[k - 1])
            k = taken[k - 1]
    return out[::-1]


def is_whole(text: str, span: Span) -> bool:
    """Whether a tagged span has the size of its kind and isn't cut out of a longer word or number."""
    found = text[span.start:span.end]
    n = len(digits(found))
    sized = {"email": "@" in found.strip("@ ") and "." in found, "ip": 4 <= n <= 12, "card": 13 <= n <= 19,
             "phone": 7 <= n <= 15}[span.kind]
    around = text[span.start - 1:span.start] + text[span.end:span.end + 1]
    return sized and not any(c.isalnum() and c.isascii() for c in around)


def find_spans(texts: pa.Array, params: tagger.Params | None) -> list[tuple[int, str, list[Span], list[Span]]]:
    """Row, text, pattern spans and all spans of the texts that may hold any; spans by kind and then place."""
    rows = with_triggers(texts)
    added = tagged_spans([t for _, t in rows], params) if params else [[] for _ in rows]
    out = []
    for (i, text), more in zip(rows, added):
        base = pattern_spans(text)
        more = [s for s in more if all(s.end <= b.start or b.end <= s.start for b in base)]
        out.append((i, text, base, sorted(base + more, key=lambda s: (KINDS.index(s.kind), s.start))))
    return out


SPANS = "array<struct<kind: string, start: long, end: long>>"
SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def find_personal_data(docs: DataFrame, params: tagger.Params | None = None) -> DataFrame:
    """One row per document: doc_id, pattern_spans, and spans, which also has what the tagger adds.

    Offsets count code points.  The tagger's spans never overlap a pattern's.
    A null text counts as an empty one and has no spans.  Null ids stay null,
    repeated rows are searched each, and an empty table gives no rows.  Other
    columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            base, spans = [[] for _ in range(batch.num_rows)], [[] for _ in range(batch.num_rows)]
            for i, _, of_patterns, of_all in find_spans(texts_of(batch), params):
                base[i], spans[i] = ([s._asdict() for s in x] for x in (of_patterns, of_all))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(base, SPAN_TYPE), pa.array(spans, SPAN_TYPE)],
                ["doc_id", "pattern_spans", "spans"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id long, pattern_spans {SPANS}, spans {SPANS}")


def mask_personal_data(docs: DataFrame, params: tagger.Params | None = None) -> DataFrame:
    """The documents with ``[EMAIL]``, ``[IP]``, ``[CARD]`` and ``[PHONE]`` in place of personal data.

    All rows and columns stay; texts without personal data, null ones included, are unchanged.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for i, text, _, spans in find_spans(texts_of(batch), params):
                parts, last = [], 0
                for kind, start, end in sorted(spans, key=lambda s: s.start):
                    parts += [text[last:start], f"[{kind.upper()}]"] if start >= last else []
                    last = max(last, end)
                texts[i] = "".join(parts) + text[last:]
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return docs.mapInArrow(run, docs.schema)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a checksum of the pattern spans, and all spans."""
    docs = documents(spark, data_dir)
    found = find_personal_data(docs, train(docs))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter("pattern_spans", lambda s: s.kind == kind)).cast("long")
    return found.select("doc_id", *(count(k).alias(f"n_{k}") for k in KINDS),
                        F.sha2(listed(F.col("pattern_spans")).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
