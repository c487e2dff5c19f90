"""Prepared months, published topics and replay slices as written data sets,
and orders that spread a busy key over many tasks."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timedelta

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.operators import summaries as Q
from meterline.plans import jobs
from meterline.plans import trips as P
from meterline.sources import messages as MS
from tests.test_bruteforce import late_counts_by_brute_force, report_by_micros


def _files(root: str) -> dict[str, float]:
    out = {}
    for folder, _, names in os.walk(root):
        for name in names:
            if name.endswith(".parquet"):
                path = os.path.join(folder, name)
                out[path] = os.path.getmtime(path)
    return out


def test_published_topic_holds_each_message_once(spark, sf_small):
    prepared = P.month_trips(spark, sf_small)
    messages = MS.trip_messages_from_records(prepared)
    topic = tempfile.mkdtemp(prefix="run-topic-") + "/topic"
    MS.publish_messages(messages, topic, publish_id="first")
    MS.publish_messages(messages, topic, publish_id="first")
    back = MS.read_published(spark, topic)
    assert back.count() == prepared.count()
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, messages.collect()))
    assert sorted(map(tuple, jobs.publish_trip_messages(spark, sf_small).collect())) == sorted(map(tuple, messages.collect()))


def test_records_are_published_in_arrival_order(spark, sf_small, tmp_path):
    MS.publish_records(P.month_trips(spark, sf_small), str(tmp_path), publish_id="one")
    files = sorted((tmp_path / "publish_id=one").glob("part-*"))
    times = [r.timestamp for f in files for r in spark.read.parquet(str(f)).collect()]
    assert len(times) > 0 and times == sorted(times)


def test_backfill_slices_job_writes_every_message_in_its_slice(spark, sf_small):
    got = jobs.backfill_slices(spark, sf_small)
    messages = P.messages(spark, sf_small)
    assert got.columns == messages.columns + ["slice"]
    assert got.count() == messages.count()
    wrong = got.filter(F.col("slice") != F.floor(F.unix_seconds("timestamp") / 3600))
    assert wrong.count() == 0


def _partition_sizes(spark, df) -> list[int]:
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    old = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        return df.rdd.glom().map(len).collect()
    finally:
        spark.conf.set(key, old)


def test_late_report_with_one_busy_broker_instant(spark):
    # Made-up trips: a third of them arrive at one broker instant, some share
    # event times, and some window ends fall exactly on M - 2 hours.
    base = datetime(2025, 8, 4, 0, 0)
    rows = []
    for i in range(600):
        event = base + timedelta(minutes=7 * (i % 97))
        if i % 3 == 0:
            arrival = base + timedelta(hours=5)
        else:
            arrival = base + timedelta(minutes=11 * (i % 53))
        rows.append((event, arrival))
    rows.append((base + timedelta(hours=2, minutes=30), base + timedelta(hours=9)))
    rows.append((base + timedelta(minutes=1), base + timedelta(hours=9, seconds=1)))
    trips = spark.createDataFrame(rows, "event_time timestamp, kafka_timestamp timestamp")
    got = report_by_micros(Q.late_trip_report(trips, slices=4))
    pdf = trips.select(F.unix_micros("event_time").alias("e"), F.unix_micros("kafka_timestamp").alias("a")).toPandas()
    assert got == late_counts_by_brute_force(pdf)
    assert sum(v[1] for v in got.values()) > 0


def test_quarantine_and_readable_rows_cover_every_message(spark, sf_small):
    from meterline.schemas import TRIP_FIELD_NAMES

    messages = P.messages(spark, sf_small)
    path = tempfile.mkdtemp(prefix="run-quarantine-") + "/quarantine"
    readable = MS.set_aside_unreadable(messages, path, run_id="one")
    MS.set_aside_unreadable(messages, path, run_id="one")
    quarantined = MS.read_quarantine(spark, path)
    assert quarantined.count() == MS.quarantine_messages(messages).count()
    assert readable.count() + quarantined.count() == messages.count()
    assert readable.columns == TRIP_FIELD_NAMES + ["kafka_timestamp"]


def test_overwrite_partitions_replaces_only_the_dates_written(spark):
    from meterline.tables import overwrite_partitions

    path = tempfile.mkdtemp(prefix="run-dates-") + "/daily"
    first = spark.createDataFrame(
        [("2025-08-01", "a", 1), ("2025-08-02", "a", 2), ("2025-08-02", "b", 3)], "d string, zone string, n int"
    ).withColumn("event_date", F.to_date("d"))
    overwrite_partitions(first, path, ["event_date"])
    again = spark.createDataFrame([("2025-08-02", "c", 9)], "d string, zone string, n int").withColumn(
        "event_date", F.to_date("d")
    )
    overwrite_partitions(again, path, ["event_date"])
    rows = sorted((r.d, r.zone, r.n) for r in spark.read.parquet(path).collect())
    assert rows == [("2025-08-01", "a", 1), ("2025-08-02", "c", 9)]


def test_published_uploads_match_the_split_messages(spark, sf_small):
    from meterline.sources import uploads as U

    uploads = P.upload_batches(spark, sf_small)
    topic = tempfile.mkdtemp(prefix="run-uploads-") + "/topic"
    U.publish_uploads(uploads, topic, publish_id="u")
    U.publish_uploads(uploads, topic, publish_id="u")
    split = U.split_batches(uploads)
    back = MS.read_published(spark, topic)
    assert sorted((bytes(r.key), bytes(r.value)) for r in back.collect()) == sorted(
        (bytes(r.key), bytes(r.value)) for r in split.collect()
    )


def test_archive_write_spreads_one_busy_date_over_tasks(spark, sf_small):
    from meterline.sources import archive as A

    key = "spark.sql.adaptive.coalescePartitions.enabled"
    old = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        kept = P.kept_trips(spark, sf_small).withColumn("event_date", F.lit(datetime(2025, 8, 2).date()))
        path = tempfile.mkdtemp(prefix="run-busy-") + "/archive"
        A.write_archive(kept, path)
    finally:
        spark.conf.set(key, old)
    files = [f for f in _files(path) if "event_date=2025-08-02" in f]
    assert len(files) > 1
    assert A.read_archive(spark, path).count() == kept.count()


def test_zone_lookup_reads_a_headed_csv(spark, tmp_path):
    from meterline.sources.zones import read_zones

    path = tmp_path / "zones.csv"
    path.write_text('"LocationID","Borough","Zone","service_zone"\n1,"EWR"," Newark  Airport ","EWR"\n2,"Queens","Jamaica Bay, East","Boro Zone"\n265,,"Outside",\n')
    expected = [(1, "EWR", " Newark  Airport ", "EWR"), (2, "Queens", "Jamaica Bay, East", "Boro Zone"), (265, None, "Outside", None)]
    for infer in (False, True):
        zones = read_zones(spark, str(path), infer=infer)
        assert [tuple(r) for r in zones.orderBy("location_id").collect()] == expected
        assert dict(zones.dtypes)["location_id"] == "int"
