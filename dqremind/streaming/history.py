"""History arriving as files, kept current with Structured Streaming.

History files may arrive in any order and a file may arrive twice. The
streams here keep no watermark: an old issue can be reopened by a new entry
at any time, so per-issue state must never expire. Where only the latest row
of an issue or rule counts, the written table is that state: each micro-batch
adds its own latest rows, and executors hold nothing between batches. Daily
counts and ingested history need all entries seen so far, which Spark keeps in
its state store; on large inputs use the RocksDB provider for these.

Micro-batches are added with ``foreachBatch`` to tables that merge their
older batches (``levels.py``); adding a batch again after a failure changes
nothing. Readers merge what is left: for "latest" tables the row with the
highest ``res_id`` wins, and counts only grow. Streams do not retract, so
tests such as "is it open" are applied when reading, never before writing.

Ingested history has nothing to merge. It keeps one folder per micro-batch
id, overwritten if the batch is replayed.
"""

from __future__ import annotations

import os
import re

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dqremind import schemas
from dqremind.operators.issues import AWAITING_COLUMNS, awaiting_flag, latest_entries, project_issues
from dqremind.schemas import RESOLUTION_COLUMNS
from dqremind.sources.sinks import read_if_present
from dqremind.streaming.levels import add_batch, read_batches


def stream_path(path: str) -> str:
    """A path the file stream source accepts for either a folder or a single file.

    The file source needs a folder or a glob; a one-character glob class on
    the last character matches exactly the named file or folder.
    """
    if re.search(r"[*?\[\]{}]", path):
        return path
    stripped = path.rstrip("/")
    return f"{stripped[:-1]}[{stripped[-1]}]"


def read_history_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """History files under ``source`` as a stream, read with the declared schema."""
    reader = spark.readStream.schema(schemas.RESOLUTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(source))


def _batch_writer(table: str, merge, transform=None):
    """A foreachBatch function adding each micro-batch to ``table``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        add_batch(transform(batch) if transform else batch, table, merge)

    return write


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _start(df: DataFrame, checkpoint: str, write, output_mode: str, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _start_stateless(rows: DataFrame, checkpoint: str, write, available_now: bool) -> StreamingQuery:
    """Starts a stream whose table is its only state.

    Spark can't continue a checkpoint with a state store without that state. Earlier versions left
    such checkpoints, so this one has a folder within: the files are then read once more, which
    changes nothing in a table of latest rows.
    """
    return _start(rows, os.path.join(checkpoint, "stateless"), write, "append", available_now)


def _read_batches(spark: SparkSession, folder: str, schema) -> DataFrame:
    """All micro-batch folders of a sink table; empty before the first batch."""
    with_batch = schemas.T.StructType(schema.fields + [schemas.T.StructField("batch_id", schemas.T.LongType())])
    try:
        df = spark.read.schema(with_batch).option("basePath", folder).parquet(os.path.join(folder, "batch_id=*"))
        df.inputFiles()
        return df
    except AnalysisException:
        return spark.createDataFrame([], with_batch)


# -- latest entry per issue ------------------------------------------------------------
def _latest_of_issues(history: DataFrame) -> DataFrame:
    return latest_entries(history, RESOLUTION_COLUMNS)


def stream_latest_resolution(
    spark: SparkSession,
    source: str,
    snapshot: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keeps ``snapshot`` equal to every issue's latest entry as history files land.

    With ``available_now`` the query drains what is there and stops; call
    again later (same checkpoint) to take in new files.
    """
    history = read_history_stream(spark, source, max_files_per_trigger)
    query = _start_stateless(history, checkpoint, _batch_writer(snapshot, _latest_of_issues, _latest_of_issues), available_now)
    if available_now:
        _run(query)
    return query


def read_latest_snapshot(spark: SparkSession, snapshot: str) -> DataFrame:
    """The current latest entry per issue from the snapshot's batch folders."""
    return _latest_of_issues(read_batches(spark, snapshot, schemas.RESOLUTIONS))


# -- issues awaiting a response ----------------------------------------------------------------
def stream_awaiting_response(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Maintains a table of awaiting issues: an insert when an issue's latest entry
    awaits a response, a delete (tombstone) when a later entry does not."""
    history = read_history_stream(spark, source, max_files_per_trigger)

    def flag(batch: DataFrame) -> DataFrame:
        changes = latest_entries(
            batch, ["status_id", "res_id", "ts", "user_id", "comment", "current_query_status", "response_requested"]
        )
        return changes.select(
            "status_id",
            "res_id",
            "ts",
            "user_id",
            "comment",
            awaiting_flag(F.col("current_query_status"), F.col("response_requested")).alias("awaiting"),
        )

    query = _start_stateless(history, checkpoint, _batch_writer(table, _latest_changes, flag), available_now)
    if available_now:
        _run(query)
    return query


def _latest_changes(changes: DataFrame) -> DataFrame:
    return latest_entries(changes, schemas.AWAITING_CHANGES.names)


def read_awaiting(spark: SparkSession, table: str, statuses: DataFrame, projects: DataFrame) -> DataFrame:
    """Issues of enabled projects currently awaiting a response, from the change table."""
    current = _latest_changes(read_batches(spark, table, schemas.AWAITING_CHANGES))
    issues = project_issues(statuses, projects).select("status_id", "project_id")
    return current.where("awaiting").join(issues, "status_id").select(*AWAITING_COLUMNS)


# -- daily activity ------------------------------------------------------------------------------
def _current_issue_days(rows: DataFrame) -> DataFrame:
    """Latest count per (project, day, issue): counts only grow, so the largest is current."""
    return rows.groupBy("project_id", "day", "status_id").agg(F.max("entries").alias("entries"))


def _current_days(rows: DataFrame) -> DataFrame:
    """Latest counts per (project, day), which only grow as well."""
    return rows.groupBy("project_id", "day").agg(F.max("entries").alias("entries"), F.max("issues").alias("issues"))


def stream_daily_activity(
    spark: SparkSession,
    source: str,
    statuses: DataFrame,
    folder: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Maintains entries and issues per project and calendar day as history lands.

    State is kept per (project, day, issue): the distinct entry ids of that
    issue on that day, so repeats count once and a late or back-filled row
    simply updates its old day. Each micro-batch writes the changed
    (project, day, issue) counts, then recomputes the daily rows of the days
    it touched into ``folder/daily``.
    """
    history = read_history_stream(spark, source, max_files_per_trigger).where(F.col("ts").isNotNull())
    known = history.join(statuses.select("status_id", "project_id"), "status_id")
    per_issue_day = known.groupBy("project_id", F.to_date("ts").alias("day"), "status_id").agg(
        F.collect_set("res_id").alias("ids")
    )
    issue_days = os.path.join(folder, "issue_days")
    daily = os.path.join(folder, "daily")

    def write(batch: DataFrame, batch_id: int) -> None:
        counts = batch.select("project_id", "day", "status_id", F.size("ids").cast("bigint").alias("entries"))
        add_batch(counts, issue_days, _current_issue_days)
        touched = counts.select("project_id", "day").distinct()
        current = _current_issue_days(read_batches(spark, issue_days, schemas.ISSUE_DAYS)).join(touched, ["project_id", "day"], "left_semi")
        days = current.groupBy("project_id", "day").agg(
            F.sum("entries").alias("entries"), F.count("*").alias("issues")
        )
        add_batch(days, daily, _current_days)

    query = _start(per_issue_day, checkpoint, write, "update", available_now)
    if available_now:
        _run(query)
    return query


def read_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """The daily table: entries and issues per project and day."""
    return _current_days(read_batches(spark, os.path.join(folder, "daily"), schemas.DAILY_ACTIVITY))


# -- ingest with de-duplication ---------------------------------------------------------------------
def stream_ingest_resolutions(
    spark: SparkSession,
    source: str,
    folder: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Appends each distinct complete history row once, across files, stops and restarts.

    Rows with a null ``res_id`` or ``status_id`` go to ``folder/quarantine``.
    Rows sharing a ``res_id`` but differing elsewhere are both kept.
    """
    history = read_history_stream(spark, source, max_files_per_trigger)
    distinct = history.dropDuplicates(RESOLUTION_COLUMNS)
    history_dir = os.path.join(folder, "history")
    quarantine_dir = os.path.join(folder, "quarantine")

    def write(batch: DataFrame, batch_id: int) -> None:
        usable = F.col("res_id").isNotNull() & F.col("status_id").isNotNull()
        name = f"batch_id={batch_id}"
        batch.where(usable).write.mode("overwrite").parquet(os.path.join(history_dir, name))
        batch.where(~usable).withColumn("reason", F.lit("missing_id")).write.mode("overwrite").parquet(
            os.path.join(quarantine_dir, name)
        )

    query = _start(distinct, checkpoint, write, "append", available_now)
    if available_now:
        _run(query)
    return query


def read_ingested(spark: SparkSession, folder: str) -> DataFrame:
    return _read_batches(spark, os.path.join(folder, "history"), schemas.RESOLUTIONS).select(*RESOLUTION_COLUMNS)


# -- send-log state ---------------------------------------------------------------------------------
def _latest_sends(rows: DataFrame) -> DataFrame:
    return rows.groupBy("project_id", "kind", "rule_id").agg(F.max("last_as_of").alias("last_as_of"), F.max("sent").alias("sent"))


def stream_send_log_state(
    spark: SparkSession, source: str, folder: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Folds the send log, read as a stream, into last run and last send per rule."""
    log = spark.readStream.schema(schemas.SEND_LOG).parquet(stream_path(source))

    def sends(batch: DataFrame) -> DataFrame:
        return _latest_sends(batch.withColumnRenamed("as_of", "last_as_of"))

    query = _start_stateless(log, checkpoint, _batch_writer(folder, _latest_sends, sends), available_now)
    if available_now:
        _run(query)
    return query


def read_send_log_state(spark: SparkSession, folder: str) -> DataFrame:
    return _latest_sends(read_batches(spark, folder, schemas.SEND_STATE))


# -- upsert into a stored latest-entry table ----------------------------------------------------------
def _store_bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("status_id"), F.lit(buckets)).cast("int")


def create_latest_store(store: str, history: DataFrame, buckets: int = 64) -> None:
    """Writes a new latest-entry table from ``history``, replacing any table at ``store``.

    The layout is the one ``upsert_latest_resolution`` merges into: one
    folder per hash bucket of ``status_id``.
    """
    (
        latest_entries(history, RESOLUTION_COLUMNS)
        .withColumn("bucket", _store_bucket(buckets))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("bucket")
        .parquet(store)
    )


def upsert_latest_resolution(
    spark: SparkSession, store: str, batch: DataFrame, buckets: int = 64
) -> None:
    """Merges new history entries into a stored latest-entry table.

    The store is partitioned into ``buckets`` by a hash of ``status_id``. Only
    the buckets the batch touches are read, merged (highest ``res_id`` wins)
    and rewritten with dynamic partition overwrite; other buckets stay as
    they are. The merged rows are checkpointed before the write because they
    are read from the partitions being replaced.
    """
    bucket = _store_bucket(buckets)
    incoming = latest_entries(batch, RESOLUTION_COLUMNS).withColumn("bucket", bucket)
    existing = read_if_present(spark, store, schemas.LATEST_STORE)
    if existing is None:
        combined = incoming
    else:
        touched = incoming.select("bucket").distinct()
        current = existing.join(touched, "bucket", "left_semi").select(*RESOLUTION_COLUMNS, "bucket")
        combined = current.unionByName(incoming)
    merged = latest_entries(combined, RESOLUTION_COLUMNS).withColumn("bucket", bucket).checkpoint(eager=True)
    (
        merged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("bucket")
        .parquet(store)
    )


def read_latest_store(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(schemas.RESOLUTIONS).parquet(store).select(*RESOLUTION_COLUMNS)
