"""Whole runs: counts without pairs, pages of digests, and attempts that stop half-way."""

import datetime as dt
import os
import random
from dataclasses import replace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from dqremind.operators import matching as mat
from dqremind.operators import messages as msg
from dqremind.plans import run as runs
from dqremind.plans.reminders import MessageSettings, ReminderRun
from dqremind.sources import sinks
from tests import handmade


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_counts_equal_those_of_pairs(spark):
    rng, as_of = random.Random(1), dt.datetime(2026, 7, 1, 12, 30, 45)
    # Many entries lie around the minute at which they become overdue.
    times = [as_of - dt.timedelta(days=rng.randrange(5), seconds=rng.randrange(-90, 90)) for _ in range(300)]
    issues = [(i, rng.randrange(3), i, rng.choice([t, t, None]), rng.choice([1, 2, 3, 4, None])) for i, t in enumerate(times)]
    rules = [(p, r, rng.choice([1, 2]), rng.choice([0, 1, 3, 3, 365, -1, 10**9]), True) for p in range(3) for r in range(12)]
    people = [(p, f"user{u}", u, None) for p in range(3) for u in range(1, 4)]
    awaiting = spark.createDataFrame(issues, "status_id long, project_id long, res_id long, ts timestamp_ntz, user_id long")
    due = spark.createDataFrame(rules, "project_id long, rule_id int, condition int, days int, details boolean")
    roster = spark.createDataFrame(people + people[:2], "project_id long, username string, user_id long, email string")
    audience = [(p, r, f"user{u}", u, None) for p, r, *_ in rules for u in range(1, 5) if rng.random() < 0.5]
    members = spark.createDataFrame(audience, "project_id long, rule_id int, username string, user_id long, email string")
    pairs = mat.scope_to_audience(awaiting, due, members).unionByName(mat.scope_to_project(awaiting, due, roster))
    expected = mat.overdue_issues(pairs, due, due, as_of).groupBy("project_id", "rule_id").agg(F.count("*").alias("n_matches"))
    got = mat.overdue_counts(awaiting, due, members, roster, as_of)
    assert _rows(got) == _rows(expected) and got.count() > 20


def _check_pages(run, digests, size):
    pages = {}
    for row in sorted(run.digest_pages(size).collect(), key=lambda r: r.page):
        pages.setdefault((row.project_id, row.rule_id), []).append(row)
    assert pages.keys() == digests.keys() and pages
    for rule, rows in pages.items():
        assert [r.page for r in rows] == list(range(1, rows[0].pages + 1))
        assert all(len(r["items"]) == size for r in rows[:-1])
        assert [item for r in rows for item in r["items"]] == digests[rule]


def test_readers_see_one_attempt_or_the_other(spark, scratch, monkeypatch):
    tables, as_of = handmade.tables(spark), handmade.AS_OF
    read = lambda: [_rows(t) for t in (runs.read_outbox(spark, scratch), runs.read_undeliverable(spark, scratch), runs.read_written_log(spark, scratch))]
    write = DataFrameWriter.parquet
    before = read()
    assert before == [[], [], []]
    for sender in ("first@example.org", "second@example.org"):
        run = ReminderRun(tables, as_of, replace(MessageSettings(), sender=sender))
        expected = _rows(run.outbox)
        assert run.undeliverable and run.state_updates  # all intermediate tables are written now
        for allowed in range(4):
            left = [allowed]

            def stopping(self, path, *args, **kwargs):
                if not left[0]:
                    raise KeyboardInterrupt
                left[0] -= 1
                return write(self, path, *args, **kwargs)

            monkeypatch.setattr(DataFrameWriter, "parquet", stopping)
            with pytest.raises(KeyboardInterrupt):
                runs.write_run(spark, run, runs.RunFolders(scratch))
            assert read() == before
        monkeypatch.setattr(DataFrameWriter, "parquet", write)
        runs.write_run(spark, run, runs.RunFolders(scratch))
        before = read()
        assert all(sender in row for row in before[0]) and before[0] == expected


def test_recipients_of_a_long_text_are_split(spark, scratch):
    people = [(1, 0, f"user{n}", f"user{n}@example.org") for n in range(400)] + [(1, 1, "ana", "ana@example.org"), (2, 0, "ben", "ben@example.org")]
    recipients = spark.createDataFrame(people, "project_id long, rule_id int, username string, email string")
    long = "<tr><td>x</td></tr>" * 55_000
    bodies = spark.createDataFrame([(1, 0, long), (1, 1, "short"), (3, 0, "nobody's")], "project_id long, rule_id int, body string")
    got = msg.addressed(recipients, bodies)
    plain = recipients.join(bodies, ["project_id", "rule_id"])
    digest = lambda df: df.select("project_id", "rule_id", "username", "email", F.sha2("body", 256))
    assert _rows(digest(got)) == _rows(digest(plain))
    in_task = got.groupBy(F.spark_partition_id()).agg(F.sum(F.length("body")).alias("text"))
    assert in_task.agg(F.max("text")).first()[0] < 5 * msg.TEXT_BYTES < 400 * len(long) // 2
    sinks.write_attempt(got.withColumn("as_of", F.lit(0)), scratch, "2026-07-01 12:30:45", 0)
    files = [os.path.join(folder, name) for folder, _, names in os.walk(scratch) for name in names]
    assert sum(map(os.path.getsize, files)) < 20 * len(long)


def test_no_task_makes_all_copies_of_a_text(spark):
    bodies = spark.createDataFrame([(1, 0, "long", 1000), (1, 1, "short", 1), (2, 0, None, 1), (2, 1, "other", 7)], "project_id long, rule_id int, body string, shares long")
    got = msg.text_copies(bodies, 300)
    expected = bodies.selectExpr("project_id", "rule_id", "body", "explode(sequence(0L, shares - 1)) AS share")
    assert _rows(got) == _rows(expected)
    assert got.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] < 200


def test_a_stored_outbox_is_read_in_small_shares(spark, scratch):
    finished, as_of = runs.RunFolders(scratch), "2026-07-01 12:30:45"
    people = spark.range(400).selectExpr("1L AS project_id", "'group' AS kind", "0 AS rule_id", "concat('user', id) AS username", "concat('user', id, '@example.org') AS recipient")
    fixed = people.selectExpr("*", "'from@example.org' AS sender", "'subject' AS subject", "repeat('<tr><td>x</td></tr>', 55000) AS body", "0 AS as_of")
    sinks.write_attempt(fixed, finished.outbox, as_of, 0)
    sinks.finish_attempt(spark, finished.finished, as_of, 0)
    got = runs.read_outbox(spark, scratch, as_of)
    in_task = got.groupBy(F.spark_partition_id()).agg(F.sum(F.length("body")).alias("text"), F.count("*").alias("n"))
    most, rows = in_task.agg(F.max("text"), F.sum("n")).first()
    assert rows == 400 and most < 3 * msg.TEXT_BYTES
    assert got.select("username").distinct().count() == 400
