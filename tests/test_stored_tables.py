"""Stored tables, archives and topics that several runs write to."""

from __future__ import annotations

import time
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from meterline.operators import metrics as M
from meterline.plans import jobs
from meterline.plans import trips as P
from meterline.sources import archive as A
from meterline.sources import messages as MS
from meterline.streaming import pipeline as SP
from meterline.tables import table_path


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_folders_stay_bounded_over_many_batches(spark, tmp_path, monkeypatch):
    from meterline.streaming import keyed_table

    monkeypatch.setattr(keyed_table, "COMPACT_EVERY", 3)
    rows = spark.createDataFrame([("a", 1), ("b", 1)], "k string, v long").coalesce(1)
    table = SP.keyed_table_for(rows, f"{tmp_path}/t", ["k"])
    for n in range(12):
        table.write_batch(rows.withColumn("v", F.col("v") + n), n)
        assert len(table.writes(spark)) <= 8
    assert table.read_cost(spark)[::2] == (0, 2)
    assert rows_of(table.current(spark)) == [("a", 12), ("b", 12)]
    before = table.writes(spark)
    table.compact(spark)
    assert table.writes(spark) == before
    table.correct(rows.filter("k = 'a'"), ["k"])
    assert rows_of(table.current(spark)) == [("a", 1), ("b", 12)]
    table.write_batch(rows.filter("k = 'a'").withColumn("v", F.lit(40)), 12)
    assert rows_of(table.current(spark)) == [("a", 40), ("b", 12)]


def test_a_table_with_one_write_is_read_without_grouping(spark, tmp_path, capsys):
    rows = spark.createDataFrame([("a", 1), (None, 2)], "k string, v long")
    table = SP.keyed_table_for(rows, f"{tmp_path}/t", ["k"])
    table.write_batch(rows, 0)
    table.current(spark).explain()
    assert "Aggregate" not in capsys.readouterr().out
    assert rows_of(table.current(spark)) == [("a", 1), (None, 2)]
    # A second write changes the row without a key, which stays one row.
    table.write_batch(rows.filter("k IS NULL").withColumn("v", F.lit(3)), 1)
    assert rows_of(table.current(spark)) == [("a", 1), (None, 3)]


def test_archive_decodes_messages_once(spark, sf_small, tmp_path, monkeypatch):
    append, kept_in_between = A.append_batch, []

    def watched(enriched, path, batch_id):
        kept_in_between.append(enriched.storageLevel.useDisk)
        append(enriched, path, batch_id)

    monkeypatch.setattr(A, "append_batch", watched)
    A.run_archive(spark, table_path(sf_small, "trip_messages"), P.zones(spark, sf_small), str(tmp_path))
    assert kept_in_between and all(kept_in_between)


def test_archive_takes_streams_and_rebuilds(spark, sf_small, tmp_path):
    kept = P.kept_trips(spark, sf_small)
    day = kept.groupBy("event_date").count().orderBy(F.desc("count")).first()["event_date"]
    source, zones = table_path(sf_small, "trip_messages"), P.zones(spark, sf_small)
    A.run_archive(spark, source, zones, str(tmp_path))
    path = f"{tmp_path}/archive"
    total = kept.count()
    assert A.read_archive(spark, path).count() == total
    new_day = kept.filter(F.col("event_date") == day).limit(5).withColumn("event_date", F.lit(date(2031, 1, 1)))
    A.write_archive(kept.filter(F.col("event_date") == day).unionByName(new_day), path)
    assert A.read_archive(spark, path).count() == total + 5
    A.run_archive(spark, source, zones, str(tmp_path))
    assert A.read_archive(spark, path).count() == total + 5
    batch = kept.filter(F.col("event_date") == day).limit(3)
    for _ in range(2):
        A.append_batch(batch, path, 9)
    assert A.read_archive(spark, path, start=day, end=day).count() == kept.filter(F.col("event_date") == day).count() + 3


def test_empty_archive_has_no_rows(spark, sf_small, tmp_path):
    A.write_archive(P.kept_trips(spark, sf_small).limit(0), f"{tmp_path}/archive")
    assert A.read_archive(spark, f"{tmp_path}/archive").count() == 0


def test_stream_counts_a_retried_publish_once(spark, sf_small, tmp_path):
    made = MS.trip_messages_from_records(P.month_trips(spark, sf_small))
    topic = f"{tmp_path}/topic"
    totals = []
    for _ in range(2):
        MS.publish_messages(made, topic, publish_id="one")
        out = SP.run_available(spark, f"{topic}/publish_id=*", P.zones(spark, sf_small), ["global_kpis_1d"], str(tmp_path), watermark=None)
        totals.append(out["global_kpis_1d"].current(spark).agg(F.sum("total_trips")).first()[0])
    assert totals[0] == totals[1] > 0


def test_daily_runs_continue_and_keep_corrections(spark, sf_small, tmp_path):
    root = str(tmp_path)
    first = rows_of(jobs.daily_zone_performance(spark, sf_small, root))
    recomputed = rows_of(jobs.recompute_daily_from_trip_files(spark, sf_small, root))
    assert recomputed == rows_of(M.zone_performance(P.file_trips_enriched(spark, sf_small), "1 day"))
    dates = {r[0] for r in recomputed}
    later = rows_of(jobs.daily_zone_performance(spark, sf_small, root))
    assert later == sorted(recomputed + [r for r in first if r[0] not in dates], key=repr)


def test_tables_open_by_name_and_failures_are_raised_at_once(spark, sf_small, tmp_path):
    source, zones = table_path(sf_small, "trip_messages"), P.zones(spark, sf_small)
    queries = SP.start_pipeline(spark, source, zones, str(tmp_path), tables=["zone_performance_30m"], trigger={"availableNow": True}, max_files_per_trigger=1)
    SP.await_all(queries)
    stored = SP.open_table(spark, str(tmp_path), "zone_performance_30m").current(spark)
    assert stored.agg(F.sum("total_trips")).first()[0] == P.kept_trips(spark, sf_small).count()

    def fail(batch, batch_id):
        raise ValueError("made to fail")

    healthy = spark.readStream.format("rate").load().writeStream.format("noop").start()
    failing = spark.readStream.format("rate").load().writeStream.foreachBatch(fail).start()
    began = time.monotonic()
    try:
        with pytest.raises(Exception, match="made to fail"):
            SP.await_all([healthy, failing])
        assert time.monotonic() - began < 15
    finally:
        healthy.stop()


def test_filters_reach_the_scan(spark, sf_small):
    start = datetime(2025, 8, 2)
    plans = {
        "(window_start#": jobs.metrics_in_time_range(spark, sf_small, start=start),
        "pickup_zone#": jobs.zone_series(spark, sf_small, zones=["Market Center", "N/A"]),
    }
    for expected, df in plans.items():
        scan = next(n for n in df._jdf.queryExecution().optimizedPlan().toString().splitlines()[::-1] if "Filter" in n)
        assert expected in scan


ODD_JSON = [
    ('{"trip_distance":1.5}', 1.5, None),
    ('{"trip_distance":1.5} junk', None, "malformed"),
    ('{"trip_distance":1.5}} {"a":{}}', None, "malformed"),
    ("{'trip_distance':1.5}", None, "malformed"),
    ('{"trip_distance":"NaN"}', None, "no trip fields"),
    ('{"trip_distance":1.5,"x":{"y":[1]}}', 1.5, None),
    ("[1]", None, "not an object"),
    (b'{"trip_distance":1.5,"x":"\xff"}', None, "malformed"),
]


def test_one_rule_for_valid_json(spark):
    # Deliberately broken messages, made up for the test.
    values = [v if isinstance(v, bytes) else v.encode() for v, _, _ in ODD_JSON]
    rows = [(None, bytearray(v), "t", 0, k, datetime(2025, 8, 1)) for k, v in enumerate(values)]
    frame = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")
    parsed = MS.parse_trips(frame, keep=["offset"]).orderBy("offset").collect()
    assert [r.trip_distance for r in parsed] == [d for _, d, _ in ODD_JSON]
    reasons = {r.offset: r.reason for r in MS.quarantine_messages(frame).collect()}
    assert [reasons.get(k) for k in range(len(ODD_JSON))] == [r for _, _, r in ODD_JSON]


def test_uploads_must_be_whole_json(spark):
    # Deliberately broken bodies, made up for the test.
    bodies = [("/trips", '[{"VendorID":1}]', 1), ("/trips", '[{"VendorID":1}] junk', 0), ("/trip", '{"VendorID":1}', 1), ("/trip", '{"VendorID":1}] junk', 0), ("/trip", '{"a":1},{"b":2}', 0)]
    from meterline.sources.uploads import upload_acceptance

    rows = [(k, datetime(2025, 8, 1), "h", e, b) for k, (e, b, _) in enumerate(bodies)]
    frame = spark.createDataFrame(rows, "upload_id long, received_at timestamp, client_host string, endpoint string, payload string")
    assert [r.accepted for r in upload_acceptance(frame).orderBy("upload_id").collect()] == [n for _, _, n in bodies]


def test_not_a_number_survives_publishing(spark, sf_small):
    record = P.trip_records(spark, sf_small).limit(1).withColumn("trip_distance", F.lit(float("nan")))
    made = MS.trip_messages_from_records(record)
    assert MS.parse_trips(made).select(F.isnan("trip_distance")).first()[0]
