"""The saved copy of the topic against the topic itself."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from meterline.plans import jobs
from meterline.plans import trips as P
from meterline.schemas import MESSAGE_SCHEMA
from meterline.sources.backup import back_up_topic, restore_topic, save_batch
from meterline.sources.messages import parse_trips


def as_set(df):
    rows = [tuple(bytes(v) if isinstance(v, bytearray) else v for v in r) for r in df.select(*MESSAGE_SCHEMA.fieldNames()).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_restores_every_record_once(spark, data_root, tmp_path, folder):
    tables, root = f"{data_root}/{folder}", str(tmp_path)
    once = P.messages(spark, tables).dropDuplicates(["topic", "partition", "offset"])
    restored = jobs.back_up_topic(spark, tables, root)
    assert as_set(restored) == as_set(once)
    trips = lambda messages: sorted(map(repr, parse_trips(messages).collect()))
    assert trips(restored) == trips(once)
    assert jobs.back_up_topic(spark, tables, root).count() == once.count()


def test_copies_arrive_in_later_batches(spark, tmp_path):
    """Made-up records: repeats within and across batches, nulls beside empty values."""
    topic, root, at = f"{tmp_path}/topic", str(tmp_path), datetime(2025, 8, 1, 10, 0, 0, 123456)
    record = lambda offset, value, partition=0, topic="t": (b"1", value, topic, partition, offset, at)
    first = [record(1, b"a"), record(1, b"a"), record(2, None), record(3, b""), record(None, b"n"), record(1, b"c", 1)]
    second = [record(2, None), record(None, b"n"), record(4, b"\xff\x00"), record(1, b"b", 2), record(1, b"d", None, None)]
    for number, rows in enumerate([first, second, second]):
        spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(f"{topic}/part={number}")
        back_up_topic(spark, f"{topic}/part=*", root)
        assert as_set(restore_topic(spark, root)) == set(first + second if number else first)


def test_a_retried_batch_saves_nothing_twice(spark, tmp_path, sf_small):
    messages = P.messages(spark, sf_small).filter(F.col("offset") < 200)
    for batch_id in (0, 1, 1, 0):
        save_batch(messages, f"{tmp_path}/backup", batch_id)
    assert as_set(restore_topic(spark, str(tmp_path))) == as_set(messages.dropDuplicates(["topic", "partition", "offset"]))


def test_nothing_saved(spark, tmp_path):
    assert restore_topic(spark, str(tmp_path)).count() == 0
