"""Held-out accuracy and odd rows of language identification."""

import os

from pyspark.sql import functions as F

from denryu.llm.language_id import document_languages, fit_languages, identify_languages


def test_held_out_accuracy(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").where("lang is not null").select("doc_id", "lang")
    found = document_languages(spark, folder).where("held_out and lang_pred <> 'und'").join(truth, "doc_id")
    assert found.count() > 100
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_odd_rows(spark):
    rows = [(1, "the cat and the dog", "en"), (2, "der hund und die katze", "de"), (3, None, "en"), (4, "12 ..", "de"), (5, "the dog", None)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, lang string, score string")
    model = fit_languages(docs)
    got = {r.doc_id: (r.lang_pred, 0 <= r.score <= 1) for r in identify_languages(docs, model).collect()}
    assert got == {1: ("en", True), 2: ("de", True), 3: ("und", True), 4: ("und", True), 5: ("en", True)}
    none = fit_languages(docs.limit(0))
    assert {r.lang_pred for r in identify_languages(docs, none).collect()} == {"und"}
    assert identify_languages(docs.limit(0), model).count() == 0
