"""Streams fed out of order, with a repeated file and a restart, equal the batch answers."""

import datetime as dt
import os
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from dqremind import schemas
from dqremind.operators import issues as iss
from dqremind.operators import state as st
from dqremind.streaming import history as hist
from tests import handmade

# Made-up extra entries: a repeat of entry 3 and a later entry that closes issue 101.
LATER = [
    (3, 102, dt.datetime(2024, 3, 12, 12, 30, 10), 1, "OPEN", 1, None, "again"),
    (12, 101, dt.datetime(2024, 3, 14, 9, 0, 0), 2, "CLOSED", 0, None, "fixed"),
]


_ARROW_TYPES = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "timestamp_ntz": pa.timestamp("us")}


def _arrow_schema(schema):
    return pa.schema([(f.name, _ARROW_TYPES[f.dataType.simpleString()]) for f in schema.fields])


def _write_files(spark, folder, rows_by_file, schema=schemas.RESOLUTIONS):
    """Lands each list of rows as one parquet file directly in ``folder``."""
    os.makedirs(folder, exist_ok=True)
    arrow = _arrow_schema(schema)
    for name, rows in rows_by_file.items():
        columns = list(zip(*rows)) if rows else [[] for _ in arrow]
        table = pa.table({f.name: pa.array(list(c), f.type) for f, c in zip(arrow, columns)}, schema=arrow)
        pq.write_table(table, os.path.join(folder, f"{name}.parquet"))


def _split_files(rows):
    parts = defaultdict(list)
    for row in rows:
        parts[row[0] % 3].append(row)
    # Newest ids first, and the first part delivered twice.
    files = {f"part-{2 - k}": parts[k] for k in (2, 1, 0)}
    files["part-copy"] = parts[0]
    return files


def _key_rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.fixture()
def landing(spark, scratch):
    folder = os.path.join(scratch, "landing")
    _write_files(spark, folder, _split_files(handmade.RESOLUTIONS))
    return folder


def test_latest_snapshot_equals_batch_across_restart(spark, scratch, landing):
    snapshot, ckpt = os.path.join(scratch, "snap"), os.path.join(scratch, "ckpt")
    hist.stream_latest_resolution(spark, landing, snapshot, ckpt, max_files_per_trigger=1)
    batch = iss.latest_resolution(spark.createDataFrame(handmade.RESOLUTIONS, schemas.RESOLUTIONS))
    cols = schemas.RESOLUTION_COLUMNS
    assert _key_rows(hist.read_latest_snapshot(spark, snapshot), *cols) == _key_rows(batch, *cols)

    _write_files(spark, landing, {"part-later": LATER})
    hist.stream_latest_resolution(spark, landing, snapshot, ckpt, max_files_per_trigger=1)
    everything = spark.createDataFrame(handmade.RESOLUTIONS + LATER, schemas.RESOLUTIONS)
    assert _key_rows(hist.read_latest_snapshot(spark, snapshot), *cols) == _key_rows(
        iss.latest_resolution(everything), *cols
    )


def test_latest_rows_are_kept_in_tables_only(spark, scratch, landing):
    log = os.path.join(scratch, "log")
    _write_files(spark, log, {"a": [(dt.datetime(2024, 3, 1, 8, 0, 5), 1, "owner", -1, dt.datetime(2024, 3, 1, 8, 0))]}, schemas.SEND_LOG)
    streams = {hist.stream_latest_resolution: landing, hist.stream_awaiting_response: landing, hist.stream_send_log_state: log}
    for stream, source in streams.items():
        folder = os.path.join(scratch, stream.__name__)
        query = stream(spark, source, f"{folder}/table", f"{folder}/checkpoint")
        assert query.lastProgress["numInputRows"] > 0
        assert not query.lastProgress["stateOperators"]  # their rows would stay in the executors' memory


def test_a_checkpoint_with_a_state_store_can_be_followed(spark, scratch, landing):
    snapshot, ckpt = os.path.join(scratch, "snap"), os.path.join(scratch, "ckpt")
    counts = hist.read_history_stream(spark, landing).groupBy("status_id").count()
    writer = counts.writeStream.outputMode("update").option("checkpointLocation", ckpt)
    writer.foreachBatch(lambda batch, _: batch.collect()).trigger(availableNow=True).start().awaitTermination()
    _write_files(spark, landing, {"part-later": LATER})
    hist.stream_latest_resolution(spark, landing, snapshot, ckpt)
    everything = spark.createDataFrame(handmade.RESOLUTIONS + LATER, schemas.RESOLUTIONS)
    cols = schemas.RESOLUTION_COLUMNS
    assert _key_rows(hist.read_latest_snapshot(spark, snapshot), *cols) == _key_rows(iss.latest_resolution(everything), *cols)


def test_awaiting_set_gains_and_loses_issues(spark, scratch, landing):
    t = handmade.tables(spark)
    table, ckpt = os.path.join(scratch, "awaiting"), os.path.join(scratch, "ckpt")
    hist.stream_awaiting_response(spark, landing, table, ckpt, max_files_per_trigger=1)
    got = hist.read_awaiting(spark, table, t.statuses, t.projects)
    assert _key_rows(got, "status_id") == [(101,), (102,), (105,), (106,), (107,)]

    _write_files(spark, landing, {"part-later": LATER})
    hist.stream_awaiting_response(spark, landing, table, ckpt, max_files_per_trigger=1)
    got = hist.read_awaiting(spark, table, t.statuses, t.projects)
    everything = spark.createDataFrame(handmade.RESOLUTIONS + LATER, schemas.RESOLUTIONS)
    expected = iss.awaiting_response(everything, t.statuses, t.projects)
    assert _key_rows(got, *iss.AWAITING_COLUMNS) == _key_rows(expected, *iss.AWAITING_COLUMNS)
    assert (101,) not in _key_rows(got, "status_id")


def test_daily_activity_counts_each_entry_once(spark, scratch, landing):
    t = handmade.tables(spark)
    folder, ckpt = os.path.join(scratch, "daily"), os.path.join(scratch, "ckpt")
    hist.stream_daily_activity(spark, landing, t.statuses, folder, ckpt, max_files_per_trigger=1)
    _write_files(spark, landing, {"part-later": LATER})
    hist.stream_daily_activity(spark, landing, t.statuses, folder, ckpt, max_files_per_trigger=1)

    project_of = {row[0]: row[1] for row in handmade.STATUSES}
    entries, issues = defaultdict(set), defaultdict(set)
    for res_id, status_id, ts, *_ in handmade.RESOLUTIONS + LATER:
        if ts is None or status_id not in project_of:
            continue
        key = (project_of[status_id], ts.date())
        entries[key].add(res_id)
        issues[key].add(status_id)
    expected = sorted((p, d, len(entries[(p, d)]), len(issues[(p, d)])) for p, d in entries)
    got = _key_rows(hist.read_daily_activity(spark, folder), "project_id", "day", "entries", "issues")
    assert got == expected


def test_ingest_keeps_each_distinct_row_once(spark, scratch, landing):
    folder, ckpt = os.path.join(scratch, "ingest"), os.path.join(scratch, "ckpt")
    hist.stream_ingest_resolutions(spark, landing, folder, ckpt, max_files_per_trigger=1)
    _write_files(spark, landing, {"part-later": LATER})
    hist.stream_ingest_resolutions(spark, landing, folder, ckpt, max_files_per_trigger=1)
    hist.stream_ingest_resolutions(spark, landing, folder, ckpt, max_files_per_trigger=1)
    cols = schemas.RESOLUTION_COLUMNS
    got = _key_rows(hist.read_ingested(spark, folder), *cols)
    assert got == sorted(set(handmade.RESOLUTIONS + LATER))


def test_upsert_equals_latest_over_all_history(spark, scratch):
    store = os.path.join(scratch, "latest")
    first = spark.createDataFrame(handmade.RESOLUTIONS, schemas.RESOLUTIONS)
    hist.upsert_latest_resolution(spark, store, first, buckets=4)
    hist.upsert_latest_resolution(spark, store, spark.createDataFrame(LATER, schemas.RESOLUTIONS), buckets=4)
    hist.upsert_latest_resolution(spark, store, spark.createDataFrame(LATER, schemas.RESOLUTIONS), buckets=4)
    everything = spark.createDataFrame(handmade.RESOLUTIONS + LATER, schemas.RESOLUTIONS)
    cols = schemas.RESOLUTION_COLUMNS
    assert _key_rows(hist.read_latest_store(spark, store), *cols) == _key_rows(iss.latest_resolution(everything), *cols)


def test_send_log_state_matches_snapshot(spark, scratch):
    rows = [
        (dt.datetime(2024, 3, 1, 8, 0, 5), 1, "owner", -1, dt.datetime(2024, 3, 1, 8, 0)),
        (dt.datetime(2024, 3, 2, 8, 0, 5), 1, "owner", -1, dt.datetime(2024, 3, 2, 8, 0)),
        (dt.datetime(2024, 3, 1, 8, 0, 5), 1, "group", 0, dt.datetime(2024, 3, 1, 8, 0)),
    ]
    source = os.path.join(scratch, "log")
    _write_files(spark, source, {"a": rows[1:] + rows[:1], "b": rows[:1]}, schemas.SEND_LOG)
    folder, ckpt = os.path.join(scratch, "state"), os.path.join(scratch, "ckpt")
    hist.stream_send_log_state(spark, source, folder, ckpt)
    expected = st.send_log_snapshot(spark.createDataFrame(rows, schemas.SEND_LOG), "2030-01-01 00:00:00")
    cols = ["project_id", "kind", "rule_id", "last_as_of", "sent"]
    assert _key_rows(hist.read_send_log_state(spark, folder), *cols) == _key_rows(expected, *cols)
