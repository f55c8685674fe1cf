"""Token counts of documents by a two-tier lookup, without shuffling any words.

Tier one is a broadcast Arrow table of frequent words and their token counts;
tier two is each worker's cache of words it has encoded itself.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.shared import documents, texts_of
from basketlens.llm.words import distinct_chunks, encoder

FREQUENT_WORDS = 32_768
SAMPLE_DOCS = 2_000
LONGEST_WORD = 64
TOKEN_LIMIT = 2_048


def frequent_words(docs: DataFrame, size: int = FREQUENT_WORDS, sample_docs: int = SAMPLE_DOCS) -> list[str]:
    """The most frequent words of about ``sample_docs`` documents, spread over the whole table.

    They only decide what is looked up in the first tier, never a count.  Longer
    words than ``LONGEST_WORD`` are left out, which bounds the table's bytes.
    """
    every = max(1, docs.count() // sample_docs)
    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0)
    words = sample.select(F.explode(F.split("text", r"[ \n]+")).alias("word"))
    top = (words.where(F.length("word").between(1, LONGEST_WORD)).groupBy("word").count()
           .orderBy(F.desc("count"), "word").limit(size))
    return [row.word for row in top.collect()]


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """One row per document: doc_id, n_bytes (UTF-8), n_tokens, over_limit (more than ``limit`` tokens).

    No special tokens are added.  A null text counts as an empty one: no bytes
    and no tokens.  A null doc_id stays null, repeated rows are counted each,
    and an empty table gives no rows.  Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    frequent = frequent_words(docs)
    known = encoder(tokenizer_file)
    lengths = np.array([len(known.encode(w)) // 4 for w in frequent] + [0], np.int64)
    table = spark.sparkContext.broadcast((pa.array(frequent, pa.string()), lengths))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, lengths = table.value
        own = encoder(tokenizer_file)
        for batch in batches:
            texts = texts_of(batch)
            chunks, indices, offsets = distinct_chunks(texts)
            found = pc.index_in(chunks, value_set=words)
            counts = lengths[found.fill_null(-1).to_numpy()]
            missed = found.is_null()
            counts[missed.to_numpy(zero_copy_only=False)] = [len(own.encode(w)) // 4
                                                             for w in chunks.filter(missed).to_pylist()]
            total = np.concatenate([[0], np.cumsum(counts[indices])])
            n_tokens = total[offsets[1:]] - total[offsets[:-1]]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pc.binary_length(texts).cast(pa.int64()), pa.array(n_tokens, pa.int64()),
                 pa.array(n_tokens > limit)], ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 2,048 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(documents(spark, data_dir), f"{folder}/word_bpe_49k.json")
