"""From raw documents to a training mix, as five stages over one table.

Each stage takes (spark, documents, tables folder) and returns the documents that go on,
with all columns. ``run`` applies them one after the other and stores what each returns,
so that a lost executor never repeats an earlier stage. The last stage adds how often to
use each document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dqremind.llm.decontamination import without_contaminated
from dqremind.llm.mixing import LANGUAGE_TARGETS, labelled_languages, with_rates
from dqremind.llm.near_duplicates import one_of_each_group
from dqremind.llm.personal_data import redact
from dqremind.llm.quality import without_rejected
from dqremind.llm.storage import stored


def good_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Toxic documents and those of poor quality go."""
    return without_rejected(docs, spark.read.parquet(f"{tables}/labels.parquet"), ["source", "lang"])


def different_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Of each group of near-duplicates, one document stays."""
    return one_of_each_group(docs)


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents of which a twentieth or more are benchmark passages go."""
    return without_contaminated(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def redacted_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Tags take the place of personal data."""
    return redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def mixed_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Each document gets a rate and a number of copies that bring languages to their target shares."""
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    return with_rates(docs, labelled_languages(docs, labels), LANGUAGE_TARGETS)


STAGES = [
    ("quality classifier", good_documents),
    ("n-gram Jaccard join", different_documents),
    ("benchmark decontamination", uncontaminated_documents),
    ("personal data", redacted_documents),
    ("mixing to target weights", mixed_documents),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
