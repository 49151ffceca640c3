"""A table that grows batch by batch and stays quick to read.

Each batch becomes a folder of its own. Eight folders of one level are merged into one of the
next, so a reader opens at most seven folders a level, however many batches came before. A small
file names the folders that are valid. It is written last: until then, readers see the table as
it was, and a batch that is repeated after a stop starts from there.

Folders and these files take turns in a fixed number of places. A place is only written again
long after the last list that named it, so a reader at work isn't disturbed.

The same batch may be added twice, so merging must not depend on how often a row occurs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from dqremind.sources.sinks import read_if_present

MERGED_AT_ONCE = 8
PLACES = 4 * MERGED_AT_ONCE
LISTS = 8

_LIST = T.StructType(
    [T.StructField("version", T.LongType()), T.StructField("level", T.IntegerType()), T.StructField("folder", T.StringType())]
)


def _valid_folders(spark: SparkSession, table: str) -> tuple[int, list[tuple[int, str]]]:
    """The newest list's version and its (level, folder) entries, oldest first; version -1 before the first batch."""
    lists = read_if_present(spark, f"{table}/valid/*", _LIST)
    rows = [] if lists is None else lists.collect()
    version = max((row.version for row in rows), default=-1)
    return version, [(row.level, row.folder) for row in rows if row.version == version]


def add_batch(batch: DataFrame, table: str, merge: Callable[[DataFrame], DataFrame]) -> None:
    """Adds the rows of ``batch``; ``merge`` reduces the rows of several folders to those still needed."""
    spark = batch.sparkSession
    version, folders = _valid_folders(spark, table)
    version += 1

    def write(rows: DataFrame, level: int) -> None:
        place = version // MERGED_AT_ONCE**level % PLACES
        folder = f"rows/level-{level}-place-{place}"
        rows.write.mode("overwrite").parquet(f"{table}/{folder}")
        folders.append((level, folder))

    write(batch, 0)
    level = 0
    while len(full := [entry for entry in folders if entry[0] == level]) == MERGED_AT_ONCE:
        rows = spark.read.schema(batch.schema).parquet(*[f"{table}/{folder}" for _, folder in full])
        folders = [entry for entry in folders if entry[0] != level]
        level += 1
        write(merge(rows), level)
    entries = spark.createDataFrame([(version, *entry) for entry in folders], _LIST)
    entries.coalesce(1).write.mode("overwrite").parquet(f"{table}/valid/{version % LISTS}")


def read_batches(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """The rows of all valid folders, not merged with each other; none before the first batch."""
    _, folders = _valid_folders(spark, table)
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{table}/{folder}" for _, folder in folders])
