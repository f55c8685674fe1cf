"""Language shares of texts with known languages, held out from training, and of mixtures made up for the test."""

from __future__ import annotations

import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from basketlens.llm import languages
from basketlens.plans.inputs import read_table


@pytest.fixture(scope="module")
def docs(spark, data_root):
    return read_table(spark, f"{data_root}/sf0.01", "documents")


@pytest.fixture(scope="module")
def model(docs):
    return languages.train(docs.where(~languages.held_out()))


def test_held_out_texts(spark, data_root, docs):
    got = languages.document_languages(spark, f"{data_root}/sf0.01").join(docs.select("doc_id", "lang"), "doc_id")
    right, n, total = got.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*"),
                                                F.count(F.when(~F.col("score").between(0, 1), 1))).first()
    assert n > 300 and right > 0.98 and total == 0


def test_shares_of_a_mixture(docs, model):
    long = {r.lang: r.text for r in docs.where("length(text) between 3000 and 6000").collect()}
    assert sorted(long) == model.names
    words = {lang: re.findall(r"[^\W\d_]+", text)[:300] for lang, text in long.items()}
    first, second = model.names[0], model.names[2]
    text = " ".join(words[first] + words[second][:150])
    shares, _ = model.shares(pa.array([text, " ".join(words[first])]))
    assert shares[0].round(1).tolist() == [0.7, 0, 0.3, 0] and shares[1].round(2).tolist() == [1, 0, 0, 0]


def test_odd_texts(spark, model, docs):
    text = docs.where("lang = 'de' and length(text) > 2000").first().text
    schema = "doc_id long, text string, score string, lang_pred string"
    rows = [(1, None), (2, ""), (3, "12 345 %&!\n"), (4, text), (4, text), (None, text * 400), (5, "́")]
    got = languages.identify(spark.createDataFrame([(*r, "x", "y") for r in rows], schema), model).collect()
    assert sorted((str(r.doc_id), r.lang_pred) for r in got) == [
        ("1", "und"), ("2", "und"), ("3", "und"), ("4", "de"), ("4", "de"), ("5", "und"), ("None", "de")]
    assert all((r.score == 0) == (r.lang_pred == "und") for r in got)
    assert languages.identify(docs.limit(0), model).count() == 0


def test_nothing_to_learn_from(docs):
    nothing = languages.train(docs.withColumn("lang", F.lit(None).cast("string")))
    assert {(r.lang_pred, r.score) for r in languages.identify(docs.limit(20), nothing).collect()} == {("und", 0.0)}
