"""Writing run outputs so that a retried run replaces only its own rows.

Outputs are partitioned by the run's ``as_of``. A run overwrites the folder
of its own partition, also when it has no rows, so a retry clears what an
earlier attempt left and every other run stays untouched.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from dqremind import schemas
from dqremind.functions import ts_literal

# Messages to many people repeat long texts; a file holds each text once if all of them fit into this many bytes.
REPEATED_TEXTS = {"parquet.dictionary.page.size": str(64 << 20)}


def write_run_partition(df: DataFrame, path: str, as_of: str | _dt.datetime) -> None:
    """Replaces the rows of the run at ``as_of`` under ``path``; keeps all others."""
    time = str(as_of).replace("T", " ").replace(":", "%3A")
    df.drop("as_of").write.mode("overwrite").options(**REPEATED_TEXTS).parquet(f"{path}/as_of={time}")


def read_run_table(
    spark: SparkSession, path: str, schema: T.StructType, as_of: str | _dt.datetime | None = None
) -> DataFrame:
    """Reads a run table written by :func:`write_run_partition`, optionally one run."""
    df = spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])
    if as_of is not None:
        df = df.where(F.col("as_of") == ts_literal(as_of))
    return df


def write_outbox(outbox: DataFrame, path: str, as_of: str | _dt.datetime) -> None:
    """Writes a run's messages; a retry with the same ``as_of`` replaces its own run."""
    write_run_partition(outbox.select(*schemas.OUTBOX_COLUMNS), path, as_of)


def write_undeliverable(undeliverable: DataFrame, path: str, as_of: str | _dt.datetime) -> None:
    write_run_partition(undeliverable.select(*schemas.UNDELIVERABLE_COLUMNS), path, as_of)


def write_send_log(updates: DataFrame, path: str, as_of: str | _dt.datetime) -> None:
    """Appends a run's send stamps; a retry replaces rather than repeats them."""
    write_run_partition(updates.select(*schemas.SEND_LOG_COLUMNS), path, as_of)


def read_send_log(spark: SparkSession, path: str) -> DataFrame:
    return read_run_table(spark, path, schemas.SEND_LOG)


def read_if_present(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The parquet table at ``path`` with ``schema``, or None when nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_state_before(spark: SparkSession, path: str, schema: T.StructType, as_of: str | _dt.datetime) -> DataFrame | None:
    """What the last run before ``as_of`` wrote under ``path``, or None when there was none."""
    states = read_if_present(spark, path, schema)
    if states is None:
        return None
    last = states.where(F.col("as_of") < ts_literal(as_of)).agg(F.max("as_of")).first()[0]
    return None if last is None else states.where(F.col("as_of") == ts_literal(last))


# -- runs that write several tables ------------------------------------------------------------
_ATTEMPTS = T.StructType([T.StructField("as_of", T.TimestampNTZType()), T.StructField("attempt", T.IntegerType())])


def last_attempts(spark: SparkSession, finished: str) -> DataFrame:
    """The last finished attempt of each run, from the folder that :func:`finish_attempt` writes to."""
    found = read_if_present(spark, finished, _ATTEMPTS)
    if found is None:
        found = spark.createDataFrame([], _ATTEMPTS)
    return found.groupBy("as_of").agg(F.max("attempt").alias("attempt"))


def write_attempt(df: DataFrame, path: str, as_of: str | _dt.datetime, attempt: int) -> None:
    """Writes one table of an attempt at the run of ``as_of``; readers see it once the attempt is finished."""
    time = str(as_of).replace("T", " ").replace(":", "%3A")
    df.drop("as_of").write.mode("overwrite").options(**REPEATED_TEXTS).parquet(f"{path}/as_of={time}/attempt={attempt}")


def finish_attempt(spark: SparkSession, finished: str, as_of: str | _dt.datetime, attempt: int) -> None:
    """Makes all tables of an attempt valid at once, by adding one small file."""
    row = spark.range(1).select(ts_literal(as_of).alias("as_of"), F.lit(attempt).alias("attempt"))
    row.coalesce(1).write.mode("append").parquet(finished)


def read_finished(
    spark: SparkSession, path: str, schema: T.StructType, finished: str, as_of: str | _dt.datetime | None = None
) -> DataFrame:
    """The rows that the last finished attempt of each run, or of one run, wrote under ``path``."""
    stored = read_if_present(spark, path, T.StructType(schema.fields + [_ATTEMPTS["attempt"]]))
    if stored is None:
        return spark.createDataFrame([], schema)
    if as_of is not None:
        stored = stored.where(F.col("as_of") == ts_literal(as_of))
    return stored.join(last_attempts(spark, finished), ["as_of", "attempt"], "left_semi").select(*schema.names)
