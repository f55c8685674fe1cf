"""Finding licence notices and identifier tags in documents.

An Aho-Corasick automaton runs once over each text's words and reports notice
phrases and the words of an identifier tag.  The expression behind a tag, such
as ``MIT OR (Apache-2.0 WITH LLVM-exception)``, is parsed by the shunting-yard
method and evaluated against the licences that the caller allows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.shared import documents, texts_of

# The notices counted as places, and further ones that only add labels.
NOTICES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
MORE_NOTICES = {
    "gnu general public license version 2": "gpl-2", "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl", "gnu affero general public license": "agpl",
    "mozilla public license": "mpl", "bsd 2 clause": "bsd-2-clause", "bsd 3 clause": "bsd-3-clause",
    "creative commons zero": "cc0", "cc by sa": "cc-by-sa", "cc by nd": "cc-by-nd",
    "all rights reserved": "all-rights-reserved",
}
TAG = "spdx license identifier"
LABELS = sorted({*NOTICES.values(), *MORE_NOTICES.values()})
ALLOWED = frozenset({"mit", "apache-2", "bsd-2-clause", "bsd-3-clause", "cc0", "isc", "mpl", "unlicense"})

PRECEDENCE = {"or": 1, "and": 2, "with": 3}
TAG_HEAD = re.compile(r"spdx[^a-z0-9\x80-\U0010ffff]+license[^a-z0-9\x80-\U0010ffff]+identifier\s*:?", re.I)
EXPRESSION = re.compile(r"\s*([()]|[A-Za-z0-9.+-]+)")

# Words are digits, ASCII letters (lower-cased) and everything beyond ASCII.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
                   for b in range(256))


@lru_cache(maxsize=10_000)
def label_of(identifier: str) -> str:
    """The label that the licence's notice has, whatever version the identifier names; else the identifier in lower case."""
    name = identifier.lower().strip(".-")
    plain = re.sub(r"(-only|-or-later|\+)$", "", name)
    return next((label for label in LABELS if re.fullmatch(re.escape(label) + r"([-.][0-9.]+)?", plain)), name)


class Expression(NamedTuple):
    """A parsed licence expression: the labels it names, and whether allowed licences satisfy it."""

    labels: tuple[str, ...]
    allowed: bool


def postfix(tokens: list[str]) -> list[str]:
    """The longest well-formed expression at the start of ``tokens``, operators behind their operands."""
    out: list[str] = []
    stack: list[str] = []
    operand_next = True
    for token in tokens:
        word = token.lower()
        if operand_next:
            if word == "(":
                stack.append(word)
                continue
            if word == ")" or word in PRECEDENCE:
                break
            out.append(token)
            operand_next = False
        elif word in PRECEDENCE:
            while stack and stack[-1] != "(" and PRECEDENCE[stack[-1]] >= PRECEDENCE[word]:
                out.append(stack.pop())
            stack.append(word)
            operand_next = True
        elif word == ")" and "(" in stack:
            while (top := stack.pop()) != "(":
                out.append(top)
        else:
            break
    if operand_next and stack:
        stack.pop()
    return out + [x for x in reversed(stack) if x != "("]


def evaluate(text: str, allowed: frozenset[str] = ALLOWED) -> Expression | None:
    """Parse and evaluate the licence expression at the start of ``text``; None if there is none."""
    tokens, at = [], 0
    while m := EXPRESSION.match(text, at):
        tokens.append(m[1])
        at = m.end()
    labels: list[str] = []
    values: list[bool] = []
    for token in postfix(tokens):
        if token in PRECEDENCE:
            if len(values) < 2:
                continue
            right, left = values.pop(), values.pop()
            values.append(left or right if token == "or" else left and right if token == "and" else left)
        elif token.lower().endswith("-exception"):
            values.append(True)
        else:
            labels.append(label_of(token))
            values.append(labels[-1] in allowed)
    return Expression(tuple(x for x in labels if x), all(values)) if any(labels) else None


def tag_texts(text: str) -> list[str]:
    """What follows each identifier tag, up to the next tag or the end of the line."""
    heads = [m.span() for m in TAG_HEAD.finditer(text)]
    ends = [start for start, _ in heads[1:]] + [len(text)]
    return [text[at:end].partition("\n")[0] for (_, at), end in zip(heads, ends)]


def automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in [*NOTICES, *MORE_NOTICES, TAG]:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


SCAN = ("doc_id long, n_words long, places array<struct<label: string, word: long>>, "
        "more_labels array<string>, expressions array<string>, allowed boolean, score double")


def scan_licenses(docs: DataFrame, allowed: frozenset[str] = ALLOWED) -> DataFrame:
    """One row per document: its words, notices, identifier tags and what they permit.

    ``places`` holds the label and word number of each notice, ``more_labels``
    those of further notices and of tags, ``expressions`` the tags' texts.
    ``allowed`` tells whether all tags are satisfied by allowed licences (null
    without tags).  ``score`` is the confidence that the text states a licence:
    half of the doubt goes with each notice, three quarters with each tag.  A
    null text counts as an empty one: no words, no findings, score 0.  Null ids
    stay null, repeated rows are scanned each, and an empty table gives no
    rows.  Other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = automaton()
        schema = pa.schema([
            ("doc_id", pa.int64()), ("n_words", pa.int64()),
            ("places", pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64())]))),
            ("more_labels", pa.list_(pa.string())), ("expressions", pa.list_(pa.string())), ("allowed", pa.bool_()),
            ("score", pa.float64())])
        for batch in batches:
            rows = [scan_text(text.as_py(), phrases, allowed) for text in texts_of(batch)]
            columns = list(zip(*rows)) or [()] * 6
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()),
                 *(pa.array(c, t) for c, t in zip(columns, schema.types[1:]))], schema=schema)

    return docs.select("doc_id", "text").mapInArrow(run, SCAN)


def scan_text(text: str, phrases: ahocorasick.Automaton, allowed: frozenset[str]) -> tuple:
    words = text.encode().translate(WORD_BYTES).split()
    line = " " + b" ".join(words).decode("latin-1") + " "
    places, more, tagged, notices = [], [], False, 0
    at = word = 0  # the words before this place have been counted
    for end, phrase in phrases.iter(line):
        if phrase in NOTICES:
            start = end - len(phrase) - 1
            word += line.count(" ", at, start) - line.count(" ", start, at)
            at = start
            places.append({"label": NOTICES[phrase], "word": word})
        elif phrase == TAG:
            tagged = True
        else:
            more.append(MORE_NOTICES[phrase])
            notices += 1
    tags = tag_texts(text) if tagged else []
    found = [(tag, e) for tag in tags if (e := evaluate(tag, allowed))]
    more += [label for _, e in found for label in e.labels]
    score = 1 - 0.5 ** (len(places) + notices + 2 * len(found))
    return len(words), places, more, [tag.strip() for tag, _ in found], all(e.allowed for _, e in found) if found else None, score


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices and labels of every document: how many notices, where the first and last lie, which licences."""
    found = scan_licenses(documents(spark, data_dir))
    words, labels = F.col("places.word"), F.col("places.label")
    join = lambda a: F.array_join(F.sort_array(F.array_distinct(a)), ",")
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min(words).alias("first_word"), F.array_max(words).alias("last_word"),
        join(labels).alias("base_labels"), join(F.concat(labels, "more_labels")).alias("labels"), "score",
        "expressions", "allowed")
