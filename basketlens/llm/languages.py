"""Which language a text is in, and in what shares several languages mix in it.

A text is taken as words drawn from a mixture of languages.  How likely a word
is in a language follows from counts of short byte strings in texts of known
language; expectation-maximisation then finds the shares.  A language joins the
mixture only if it makes the text likely enough to pay for one more share.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.shared import texts_of
from basketlens.plans.inputs import read_table

TEXTS_PER_LANGUAGE = 2_000  # expected number of texts to learn from
GRAM = 4  # bytes
BIN_BITS = 15
BINS = 2**BIN_BITS
STEPS = 12  # of expectation-maximisation each time a language joins
# Bytes of text worked on at once; a longer text is worked on alone.
CHUNK_BYTES = 1_000_000
UNKNOWN = "und"


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct words (runs of letters, lower-cased), all texts' words in turn as indices into them, and their number a text."""
    texts = pc.if_else(pc.match_substring_regex(texts, r"\p{L}"), texts, "")
    letters = pc.utf8_trim(pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\p{L}\p{M}]+", " "), " ")
    parts = pc.split_pattern(letters, " ")
    coded = parts.flatten().dictionary_encode()
    empty = pc.equal(letters, "").to_numpy(zero_copy_only=False)  # splitting gives one empty word
    counts = np.diff(parts.offsets.to_numpy())
    return coded.dictionary, coded.indices.to_numpy()[~np.repeat(empty, counts)], np.where(empty, 0, counts)


def grams_of(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash bins of the byte strings of all words in turn, and where each word's begin.

    A word stands between spaces, and its last strings are shorter, so each
    byte begins one.
    """
    lengths = pc.binary_length(words).to_numpy().astype(np.int64)
    joined = pc.binary_join(pa.array([words.to_pylist()]), " ")[0].as_py()
    text = np.frombuffer(b" " + joined.encode() + b" " * GRAM, np.uint8).astype(np.uint64)
    n = int(lengths.sum()) + len(words)
    value = np.zeros(n, np.uint64)
    open_ = np.ones(n, bool)
    for k in range(GRAM):
        at = text[k:k + n]
        value = value * np.uint64(257) + np.where(open_, at + np.uint64(1), np.uint64(0))
        if k:
            open_ = open_ & (at != 32)
    value = value * np.uint64(0x9E3779B97F4A7C15)
    return (value >> np.uint64(64 - BIN_BITS)).astype(np.int64), np.concatenate([[0], np.cumsum(lengths + 1)])[:-1]


class Languages(NamedTuple):
    """Names in order, and for each the log-likelihood of every hash bin, as (bin, language)."""

    names: list[str]
    weights: np.ndarray

    def word_likelihoods(self, words: pa.Array) -> np.ndarray:
        """Likelihood of each word in each language, relative to its best one.

        Neighbouring byte strings overlap, so each counts for one byte only.
        """
        bins, starts = grams_of(words)
        total = np.add.reduceat(self.weights[bins], starts) / GRAM
        return np.exp(total - total.max(1, keepdims=True)) + 1e-9

    def shares(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Share of each language in each text, and the texts' words; a text without letters has zeros."""
        words, index, counts = words_of(texts)
        out = np.zeros((len(texts), len(self.names)))
        if len(self.names) and len(index):
            filled = np.flatnonzero(counts)
            out[filled] = mix(self.word_likelihoods(words), index, counts[filled])
        return out, counts


def mix(likelihoods: np.ndarray, index: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Shares of the languages in texts whose words, ``index`` into ``likelihoods``, follow each other.

    Each text starts with the one language that explains it best.  Then the
    language that would gain most from a first small share joins, and stays if
    the gain in log-likelihood is more than half the logarithm of the number
    of words.  Texts that no language can gain that much from are done.
    """
    starts = np.cumsum(counts) - counts
    logs = np.log(likelihoods)
    shares = np.zeros((len(counts), likelihoods.shape[1]))
    shares[np.arange(len(counts)), np.add.reduceat(logs[index], starts).argmax(1)] = 1
    penalty = np.log(counts + 1) / 2
    left = np.arange(len(counts))  # texts that may take one more language
    for _ in range(likelihoods.shape[1] - 1):
        word = np.repeat(np.bincount(left, minlength=len(counts)).astype(bool), counts)
        p, n = likelihoods[index[word]], counts[left]
        at = np.cumsum(n) - n
        owner = np.repeat(np.arange(len(left)), n)
        now = (p * shares[left][owner]).sum(1)
        gain = np.add.reduceat(p / now[:, None], at) - n[:, None]
        # The log-likelihood is concave, so it can rise by no more than the steepest gain.
        worth = gain.max(1) > penalty[left]
        if not worth.any():
            break
        tried = shares[left] * 0.9
        tried[np.arange(len(left)), gain.argmax(1)] += 0.1
        for _ in range(STEPS):
            part = p * tried[owner]
            tried = np.add.reduceat(part / part.sum(1, keepdims=True), at) / n[:, None]
        rise = np.add.reduceat(np.log((p * tried[owner]).sum(1)) - np.log(now), at)
        better = worth & (rise > penalty[left])
        left, tried = left[better], tried[better]
        shares[left] = tried
        if not len(left):
            break
    return shares


def chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """The texts in turn, about ``CHUNK_BYTES`` at a time."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + CHUNK_BYTES, "right")))
        yield texts.slice(start, stop - start)
        start = stop


def train(docs: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> Languages:
    """Learn the languages of ``docs`` (doc_id, text, lang) from about ``texts_per_language`` texts each.

    The texts are picked by a hash of their id.  Spark counts their byte
    strings, and only the counts by language and hash bin reach its driver.
    Rows without a text or language are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang = batch.column("lang").dictionary_encode()
            for k, name in enumerate(lang.dictionary.to_pylist()):
                own = texts_of(batch).filter(pc.equal(lang.indices, k))
                counts = np.zeros(BINS, np.int64)
                for chunk in chunks(own):
                    words, index, _ = words_of(chunk)
                    if len(index):
                        bins, starts = grams_of(words)
                        times = np.bincount(index, minlength=len(words))
                        sizes = np.diff(np.append(starts, len(bins)))
                        counts += np.bincount(bins, np.repeat(times, sizes), BINS).astype(np.int64)
                used = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(used), pa.string()), pa.array(used), pa.array(counts[used])], ["lang", "bin", "n"])

    known = docs.where("lang is not null and text is not null")
    sizes = known.groupBy("lang").agg(F.count("*").alias("_texts"))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(2**32)) / 2**32
    # A row for each language, of which the model that all tasks get holds a whole column each.
    picked = known.join(F.broadcast(sizes), "lang").where(draw * F.col("_texts") < texts_per_language).select("lang", "text")
    found = (picked.mapInArrow(run, "lang string, bin long, n long")
             .groupBy("lang", "bin").agg(F.sum("n").alias("n")).toArrow())
    names = sorted(set(found["lang"].to_pylist()))
    counts = np.full((BINS, len(names)), 0.1)
    if names:
        column = pc.index_in(found["lang"].combine_chunks(), pa.array(names)).to_numpy()
        counts[found["bin"].to_numpy(), column] += found["n"].to_numpy()
    return Languages(names, np.log(counts / counts.sum(0)).astype(np.float32))


def identify(docs: DataFrame, languages: Languages) -> DataFrame:
    """One row per document: doc_id, lang_pred (the language with the largest share), score (that share, 0 to 1).

    The score of short texts is drawn towards an even mixture, as if half a
    word more were spread over all languages.  ``und`` and 0 stand for texts
    that are null or have no letter, and for all if nothing was learned.
    Among equal shares the first name counts.  Repeated rows are judged each,
    other columns are ignored, and an empty table gives no rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*languages.names, UNKNOWN], object)
        for batch in batches:
            done = 0
            for texts in chunks(texts_of(batch)):
                shares, words = languages.shares(texts)
                best, known = np.full(len(texts), len(names) - 1), (words > 0) & (len(names) > 1)
                score = np.zeros(len(texts))
                if known.any():
                    best[known] = shares[known].argmax(1)
                    score[known] = (shares[known].max(1) * words[known] + 0.5 / len(languages.names)) / (words[known] + 0.5)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(done, len(texts)), pa.array(names[best], pa.string()), pa.array(score)],
                    ["doc_id", "lang_pred", "score"])
                done += len(texts)

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def held_out():
    """True for the third of ids that training never sees."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, by a model learned from two thirds of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return identify(docs, train(docs.where(~held_out()))).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
