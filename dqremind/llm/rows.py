"""Matching whole rows of documents with what was found out about them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_rows(documents: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """Joins ``found`` (``doc_id``, ``text_key`` and more) with the documents that have this id and text.

    The result has the whole document as the struct ``row``, so that its column names can't
    clash with those found, and the other columns of ``found``. ``found`` should have one row
    for each id and text.
    """
    rows = documents.select(F.struct("*").alias("row"), F.col("doc_id").alias("row_id"), F.xxhash64("text").alias("row_key"))
    same = F.col("row_id").eqNullSafe(F.col("doc_id")) & (F.col("row_key") == F.col("text_key"))
    return rows.join(found, same, how).drop("row_id", "row_key", "doc_id", "text_key")
