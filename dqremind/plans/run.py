"""Running and writing a reminder run, and replaying a schedule of runs.

A run writes its messages, the people who could not be reached and the new
send stamps, each into a folder of this attempt. One small file, written
last, makes all three valid at once. Readers, the next run included, see a
run as its last finished attempt left it: a crash changes nothing, and a
retry with the same ``as_of`` takes the place of the attempt before. A run
ignores log rows of its own ``as_of``, so the retry computes the same result.
"""

from __future__ import annotations

import datetime as _dt
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dqremind import schemas
from dqremind.functions import ts_literal
from dqremind.operators.messages import dealt_out
from dqremind.operators.rules import with_send_times
from dqremind.plans.reminders import MessageSettings, ReminderRun
from dqremind.sources import sinks
from dqremind.sources.tables import TrackerTables


@dataclass(frozen=True)
class RunFolders:
    """Where a run writes: three tables and the list of finished attempts, below one folder."""

    root: str

    @property
    def outbox(self) -> str:
        return os.path.join(self.root, "outbox")

    @property
    def undeliverable(self) -> str:
        return os.path.join(self.root, "undeliverable")

    @property
    def send_log(self) -> str:
        return os.path.join(self.root, "send_log")

    @property
    def finished(self) -> str:
        return os.path.join(self.root, "finished")


def with_written_log(spark: SparkSession, tables: TrackerTables, folders: RunFolders) -> TrackerTables:
    """The tables with the stamps written by earlier runs added to the send log."""
    return tables.replace(send_log=tables.send_log.unionByName(read_written_log(spark, folders.root)))


def run_reminders(
    spark: SparkSession,
    tables: TrackerTables,
    out_dir: str,
    as_of: str | _dt.datetime,
    messages: MessageSettings | None = None,
    path: str | None = None,
) -> ReminderRun:
    """Evaluates one run at ``as_of`` and writes outbox, undeliverable and send stamps.

    ``path`` is ``owner`` or ``group`` to run only that path.
    """
    folders = RunFolders(out_dir)
    run = ReminderRun(with_written_log(spark, tables, folders), as_of, messages)
    write_run(spark, run, folders, path)
    return run


def write_run(spark: SparkSession, run: ReminderRun, folders: RunFolders, path: str | None = None) -> None:
    """Writes all outputs of a run, or those of one path, as one attempt."""
    earlier = sinks.last_attempts(spark, folders.finished).where(F.col("as_of") == ts_literal(run.as_of)).first()
    attempt = earlier.attempt + 1 if earlier else 0
    part = f"{path}_" if path else ""
    sinks.write_attempt(run.outbox_to_write(path), folders.outbox, run.as_of, attempt)
    undeliverable = getattr(run, f"{part}undeliverable").select(*schemas.UNDELIVERABLE_COLUMNS)
    sinks.write_attempt(undeliverable, folders.undeliverable, run.as_of, attempt)
    stamps = getattr(run, f"{part}state" if path else "state_updates").select(*schemas.SEND_LOG_COLUMNS)
    sinks.write_attempt(stamps, folders.send_log, run.as_of, attempt)
    sinks.finish_attempt(spark, folders.finished, run.as_of, attempt)


def _read(spark: SparkSession, out_dir: str, name: str, schema: T.StructType, as_of: str | _dt.datetime | None = None) -> DataFrame:
    folders = RunFolders(out_dir)
    return sinks.read_finished(spark, getattr(folders, name), schema, folders.finished, as_of)


def read_outbox(spark: SparkSession, out_dir: str, as_of: str | _dt.datetime | None = None) -> DataFrame:
    return dealt_out(_read(spark, out_dir, "outbox", schemas.OUTBOX, as_of))


def read_undeliverable(spark: SparkSession, out_dir: str, as_of: str | _dt.datetime | None = None) -> DataFrame:
    return _read(spark, out_dir, "undeliverable", schemas.UNDELIVERABLE, as_of)


def read_written_log(spark: SparkSession, out_dir: str) -> DataFrame:
    return _read(spark, out_dir, "send_log", schemas.SEND_LOG)


def schedule(start: str | _dt.datetime, end: str | _dt.datetime, every_hours: int = 4) -> list[_dt.datetime]:
    """Run times ``start + k * every_hours`` up to and including ``end``."""
    first = start if isinstance(start, _dt.datetime) else _dt.datetime.fromisoformat(str(start))
    last = end if isinstance(end, _dt.datetime) else _dt.datetime.fromisoformat(str(end))
    times = []
    current = first
    while current <= last:
        times.append(current)
        current += _dt.timedelta(hours=every_hours)
    return times


def reminder_schedule_replay(
    spark: SparkSession,
    tables: TrackerTables,
    out_dir: str,
    start: str | _dt.datetime,
    end: str | _dt.datetime,
    messages: MessageSettings | None = None,
    every_hours: int = 4,
) -> DataFrame:
    """Replays the schedule from ``start`` to ``end``; each run sees earlier runs' stamps.

    The runs are sequential by nature: a run's due rules depend on the
    stamps of the run before, which are written before the next run starts.
    What doesn't depend on time, such as the issues awaiting a response, is
    worked out once for all runs. Returns all runs' messages.
    """
    times = schedule(start, end, every_hours)
    folders = RunFolders(out_dir)
    first = ReminderRun(tables, start, messages)
    for as_of in times:
        write_run(spark, first.again(with_written_log(spark, tables, folders), as_of), folders)
    outbox = _read(spark, out_dir, "outbox", schemas.OUTBOX)
    return dealt_out(outbox.where(outbox.as_of.isin([t.isoformat(sep=" ") for t in times])))


def save_send_times(spark: SparkSession, tables: TrackerTables, store: str, as_of: str | _dt.datetime) -> None:
    """Writes the settings with every rule's last send, starting from what the run before wrote to ``store``."""
    saved = sinks.read_state_before(spark, store, schemas.SAVED_SETTINGS, as_of)
    if saved is not None:
        tables = tables.replace(project_settings=saved.select("project_id", "settings"))
    run = ReminderRun(tables, as_of)
    sinks.write_run_partition(with_send_times(tables.project_settings, run.send_times), store, as_of)
