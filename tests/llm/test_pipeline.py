"""The corpus pipeline on small tables: columns stay, flawed documents go, clean ones remain."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from dqremind.llm.near_duplicates import near_duplicates
from dqremind.llm.personal_data import find_personal_data


def test_stages_follow_each_other(spark, data_dir, scratch):
    tables = os.path.join(data_dir, "sf0.01")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, tables).write.parquet(f"{scratch}/{k}")
        docs = spark.read.parquet(f"{scratch}/{k}")
        assert docs.columns[: len(columns)] == columns, name
        assert 0.5 * before < docs.count() <= before, name
    assert near_duplicates(docs).where("n_copies > 1").isEmpty()
    assert find_personal_data(docs).where(F.exists("spans", lambda s: s["kind"] != "context")).isEmpty()


def test_stages_take_odd_tables(spark, data_dir, scratch):
    tables = os.path.join(data_dir, "sf0.001")
    rows = [(None, None, None, None, None), (1, "", "en", "a", 0), (2, "x", None, None, 1), (2, "x", None, None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for table in (docs, docs.limit(0)):
        for k, (name, stage) in enumerate(corpus_pipeline.STAGES):
            stage(spark, table, tables).count()
