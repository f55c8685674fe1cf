"""Text quality scores: boosted trees over simple statistics of a document."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.boosted_trees import Trees, fit
from basketlens.llm.shared import documents, filter_texts, texts_of
from basketlens.plans.inputs import read_table

TRAINING_ROWS = 20_000
ACCEPTED = 0.7
STATISTICS = ["bytes", "upper", "digit", "space", "newline", "sentence_mark", "other_mark", "beyond_ascii", "entropy",
              "word_length", "distinct_words", "top_byte", "distinct_lines", "line_words", "marks_a_word", "one_mark"]

UPPER, DIGIT = slice(65, 91), slice(48, 58)
SENTENCE_MARKS = list(b".,;:?!'\"-")
OTHER_MARKS = [b for b in range(33, 127) if not chr(b).isalnum() and b not in SENTENCE_MARKS]


def statistics(text: bytes) -> list[float]:
    """The figures of ``STATISTICS``: mostly shares of bytes, words and lines.  An empty text has zeros."""
    if not text:
        return [0.0] * len(STATISTICS)
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    n = len(text)
    shares = counts[counts > 0] / n
    words, lines = text.split(), text.split(b"\n")
    sentence, other = counts[SENTENCE_MARKS].sum(), counts[OTHER_MARKS]
    n_words = max(1, len(words))
    return [math.log1p(n), counts[UPPER].sum() / n, counts[DIGIT].sum() / n, counts[32] / n, counts[10] / n,
            sentence / n, other.sum() / n, counts[128:].sum() / n, -(shares * np.log2(shares)).sum(),
            sum(map(len, words)) / n_words, len(set(words)) / n_words, shares.max(), len(set(lines)) / len(lines),
            len(words) / len(lines), (sentence + other.sum()) / n_words, other.max() / n_words]


def matrix(texts: pa.Array) -> np.ndarray:
    rows = [statistics(t.as_py()) for t in texts.cast(pa.binary())]
    return np.array(rows, np.float64).reshape(len(rows), len(STATISTICS))


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Trees:
    """Fit the classifier on at most ``rows`` labelled documents, picked by a hash of their id.

    ``labels`` has doc_id and quality (1 good, 0 bad); rows with a null in
    either are left out.  Only the picked documents' statistics reach Spark's
    driver.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(texts_of(batch))
            yield pa.RecordBatch.from_arrays(
                [batch.column("quality"), pa.array(list(x), pa.list_(pa.float64()))], ["quality", "x"])

    picked = (labels.where("doc_id is not null and quality in (0, 1)")
              .select("doc_id", F.col("quality").cast("int").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(rows))
    found = (docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("doc_id", "quality", "text")
             .select("quality", "text").mapInArrow(run, "quality int, x array<double>").toArrow())
    x = np.array(found.column("x").to_pylist(), np.float64).reshape(found.num_rows, len(STATISTICS))
    y = found.column("quality").to_numpy().astype(np.float64)
    order = np.lexsort([*x.T, y])
    return fit(x[order], y[order])


def score_documents(docs: DataFrame, model: Trees, accepted: float = ACCEPTED) -> DataFrame:
    """One row per document: doc_id, score (0 to 1, higher is better), predicted (1 from ``accepted`` on).

    A null text is scored as an empty one.  Null ids stay null, repeated rows
    are scored each, and an empty table gives no rows.  Other columns are
    ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = model.probabilities(matrix(texts_of(batch)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(score), pa.array((score >= accepted).astype(np.int32))],
                ["doc_id", "score", "predicted"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double, predicted int")


def keep_accepted(docs: DataFrame, model: Trees, accepted: float = ACCEPTED) -> DataFrame:
    """The documents that score at least ``accepted``, with all their columns."""
    return filter_texts(docs, lambda: lambda texts: model.probabilities(matrix(texts)) >= accepted)


def held_out(doc_id: str = "doc_id"):
    """True for the quarter of ids that training never sees."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document by a classifier trained on three quarters of the labels."""
    docs, labels = documents(spark, data_dir), read_table(spark, data_dir, "labels")
    model = train(docs, labels.where(~held_out()))
    return (score_documents(docs, model)
            .select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", "predicted"))
