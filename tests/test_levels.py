"""Tables of merged batches stay whole and small to read, also when a batch stops half-way."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from dqremind.streaming import levels

SCHEMA = "status_id long, res_id long"


def _newest(rows):
    return rows.groupBy("status_id").agg(F.max("res_id").alias("res_id"))


def _batch(spark, number):
    return spark.createDataFrame([(number % 7, number), (100 + number, number)], SCHEMA).coalesce(1)


def _read(spark, table):
    return {tuple(r) for r in _newest(levels.read_batches(spark, table, spark.createDataFrame([], SCHEMA).schema)).collect()}


def _expected(count):
    newest = {number % 7: number for number in range(count)}
    return set(newest.items()) | {(100 + number, number) for number in range(count)}


def test_readers_open_few_folders(spark, scratch, monkeypatch):
    monkeypatch.setattr(levels, "MERGED_AT_ONCE", 3)
    monkeypatch.setattr(levels, "PLACES", 12)
    assert _read(spark, scratch) == set()
    for number in range(20):
        levels.add_batch(_batch(spark, number), scratch, _newest)
        _, folders = levels._valid_folders(spark, scratch)
        assert len(folders) == len(set(folders)) <= 2 * 3
    assert _read(spark, scratch) == _expected(20)


def test_a_stop_after_any_write_loses_nothing(spark, scratch, monkeypatch):
    monkeypatch.setattr(levels, "MERGED_AT_ONCE", 2)
    monkeypatch.setattr(levels, "PLACES", 8)
    write = DataFrameWriter.parquet
    for number in range(4):
        for allowed in range(6):
            left = [allowed]

            def stopping(self, path, *args, **kwargs):
                if not left[0]:
                    raise KeyboardInterrupt
                left[0] -= 1
                return write(self, path, *args, **kwargs)

            monkeypatch.setattr(DataFrameWriter, "parquet", stopping)
            try:
                levels.add_batch(_batch(spark, number), scratch, _newest)
                break
            except KeyboardInterrupt:
                assert _read(spark, scratch) == _expected(number)
        else:
            pytest.fail("the batch was never added")
        assert _read(spark, scratch) == _expected(number + 1)
