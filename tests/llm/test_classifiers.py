"""Language, quality and mixing: accuracy on documents held out, and defined results for odd rows."""

import itertools
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from dqremind.llm import language, mixing, quality


@pytest.fixture()
def tables(data_dir):
    return os.path.join(data_dir, "sf0.1")


def test_held_out_languages(spark, tables):
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang", F.length("text").alias("chars"))
    told = language.document_languages(spark, tables).join(documents, "doc_id").where("held_out AND lang IS NOT NULL")
    right = told.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")).alias("right"), F.count("*").alias("n")).first()
    assert right.n > 1500 and right.right >= 0.98


def test_words_of_mixed_texts_and_odd_rows(spark):
    # Sentences made up for the test.
    english, german = "the house of the people was in the village", "das haus der leute war in dem dorf und nicht weit"
    taught = spark.createDataFrame([(english, "en"), (german, "de"), (None, "en"), ("", "de"), ("x", None)] * 20, "text string, lang string")
    model = language.learn_languages(taught)
    rows = [(1, english), (2, german), (3, None), (4, ""), (5, "12 34 !"), (6, english + " " + german), (6, english + " " + german), (None, german), (7, "ü"), (8, "the " * 5000)]
    found = [(r.doc_id, r.lang_pred, r.score) for r in language.tell_languages(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()]
    assert [p for _, p, _ in found[:5]] == ["en", "de", "und", "und", "und"]
    assert found[5] == found[6] and 0.4 < found[5][2] < 0.7
    assert found[7][1] == "de" and found[8][1] in ("de", "en") and found[9][1] == "en"
    none = language.learn_languages(taught.limit(0))
    assert {r.lang_pred for r in language.tell_languages(spark.createDataFrame(rows, "doc_id long, text string"), none).collect()} == {"und"}


def test_held_out_quality(spark, tables):
    documents, labels = spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/labels.parquet")
    judged = quality.judge(documents, labels.where("doc_id % 3 <> 0"), ["source", "lang"]).join(labels.where("doc_id % 3 = 0"), "doc_id")
    bad = (F.col("toxic") == 1) | (F.col("quality") == 0)
    caught, spared = judged.agg(F.avg(F.when(bad, (~F.col("keep")).cast("int"))), F.avg(F.when(~bad, F.col("keep").cast("int")))).first()
    assert caught >= 0.95 and spared >= 0.99


def test_quality_of_odd_rows(spark):
    rows = [(1, None, None, 1), (2, "", "a", 1), (3, "fine words", "a", 1), (3, "fine words", "a", 1), (None, "!!! !!!", None, 1)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, row int")
    labels = spark.createDataFrame([(3, 1, 0), (9, 0, 1), (1, None, 0)], "doc_id long, quality int, toxic int")
    for taught in (labels, labels.limit(0)):
        assert quality.judge(documents, taught, ["source"]).where("keep").count() == 5
    assert quality.without_rejected(documents, labels, ["source"]).columns == documents.columns
    assert quality.judge(documents.limit(0), labels, ["source"]).count() == 0
    assert quality.judge(documents, labels, []).count() == 5


def test_rates_meet_targets(spark, tables):
    rated = mixing.mixing_rates(spark, tables).cache()
    sums = {r.lang: r.n for r in rated.select(F.explode("domains").alias("lang", "p"), "rate", "n_tokens").groupBy("lang").agg(F.sum(F.col("p") * F.col("rate") * F.col("n_tokens")).alias("n")).collect()}
    for name, share in mixing.LANGUAGE_TARGETS.items():
        assert abs(sums[name] / sum(sums.values()) - share) < 0.005
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    copies = {r.lang: r.n for r in rated.join(documents, "doc_id").groupBy("lang").agg(F.sum(F.col("copies") * F.col("n_tokens")).alias("n")).collect()}
    for name, share in mixing.LANGUAGE_TARGETS.items():
        assert abs(copies[name] / sum(copies.values()) - share) < 0.03
    assert rated.count() == documents.count() and rated.where("rate < 0").isEmpty()


def test_mixing_loses_no_document(spark, tables):
    documents, labels = spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/labels.parquet")
    mixed = mixing.with_rates(documents, mixing.labelled_languages(documents, labels), mixing.LANGUAGE_TARGETS)
    assert mixed.count() == documents.count() and mixed.where("rate < 1 OR copies < 1").isEmpty()


def test_languages_without_target_keep_their_share(spark):
    # Sentences made up for the test.
    texts = {"en": "the house of the people", "de": "das haus der leute dort", "it": "la casa della gente qui"}
    rows = [(i, texts["en" if i < 300 else "de" if i < 400 else "it"]) for i in range(500)]
    labelled = spark.createDataFrame([(k, t) for k, t in texts.items()] * 20, "domain string, text string")
    mixed = mixing.with_rates(spark.createDataFrame(rows, "doc_id long, text string"), labelled, {"en": 0.5, "de": 0.5})
    sums = {r.text: r.n for r in mixed.groupBy("text").agg(F.sum("rate").alias("n")).collect()}
    assert mixed.count() == 500
    for name, share in {"en": 0.4, "de": 0.4, "it": 0.2}.items():
        assert abs(sums[texts[name]] / sum(sums.values()) - share) < 0.005


def test_rates_of_odd_rows(spark):
    rows = [(1, None, 1.0), (2, "", 1.0), (3, "one of the kind", 1.0), (3, "one of the kind", 1.0), (None, "eine von den", 1.0)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, rate double")
    labelled = spark.createDataFrame([("en", "one of the kind"), ("de", "eine von den")], "domain string, text string")
    for taught in (labelled, labelled.limit(1), labelled.limit(0)):
        for targets in ({"en": 0.5, "de": 0.5}, {"fr": 1.0}):
            assert mixing.domain_rates(documents, taught, targets).where("rate >= 0").count() == 5
    assert mixing.domain_rates(documents.limit(0), labelled, {"en": 1.0}).count() == 0


def test_languages_without_blanks_are_learned(spark):
    rng = random.Random(4)
    clause = lambda: "".join(rng.choices("的一是在不了有和人这中大为上个国我以要他时来用们生到作地于出就分对成会可主发年动", k=rng.randrange(15, 60)))
    english = "the of and to in is that it was for on are with as his they at be this from have or by one".split()
    rows = [(i, "，".join(clause() for _ in range(6)) if i % 2 else " ".join(rng.choices(english, k=60)), "zh" if i % 2 else "en") for i in range(160)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.learn_languages(docs.where("doc_id < 100"))
    told = {r.doc_id: r.lang_pred for r in language.tell_languages(docs.where("doc_id >= 100"), model).collect()}
    assert told == {i: lang for i, _, lang in rows if i >= 100}


def test_forward_backward_equals_the_sum_over_all_label_paths():
    rng = np.random.default_rng(0)
    scores, moves = rng.normal(size=(1, 5, 3)), rng.normal(size=(3, 3))
    chance, pairs = np.zeros((5, 3)), np.zeros((3, 3))
    total = 0
    for path in itertools.product(range(3), repeat=5):
        weight = np.exp(sum(scores[0, t, k] for t, k in enumerate(path)) + sum(moves[a, b] for a, b in zip(path, path[1:])))
        total += weight
        for t, k in enumerate(path):
            chance[t, k] += weight
        for a, b in zip(path, path[1:]):
            pairs[a, b] += weight
    got, got_pairs = language._forward_backward(scores, np.ones((1, 5), bool), moves)
    assert np.allclose(got[0], chance / total) and np.allclose(got_pairs, pairs / total)
