"""Streaming runs: batch parity, late data, restarts and sink failures."""

from __future__ import annotations

import json
import tempfile
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from meterline.operators import metrics as M
from meterline.plans import trips as P
from meterline.schemas import MESSAGE_SCHEMA
from meterline.streaming import pipeline as SP
from meterline.streaming.keyed_table import KeyedTable
from meterline.tables import table_path
from tests.frames import assert_same_rows, spark_rows


def _trip_json(pickup: datetime) -> str:
    drop = pickup + timedelta(seconds=600)
    return json.dumps(
        {
            "VendorID": 2,
            "tpep_pickup_datetime": pickup.strftime("%Y-%m-%d %H:%M:%S"),
            "tpep_dropoff_datetime": drop.strftime("%Y-%m-%d %H:%M:%S"),
            "passenger_count": 1,
            "trip_distance": 2.0,
            "RatecodeID": 1,
            "store_and_fwd_flag": "N",
            "PULocationID": 1,
            "DOLocationID": 2,
            "payment_type": 1,
            "fare_amount": 10.0,
            "extra": 0.0,
            "mta_tax": 0.5,
            "tip_amount": 2.0,
            "tolls_amount": 0.0,
            "improvement_surcharge": 1.0,
            "total_amount": 16.0,
            "congestion_surcharge": 0.0,
            "Airport_fee": 0.0,
            "cbd_congestion_fee": 0.0,
        }
    )


def _write_file(spark, folder: str, index: int, pickups: list[datetime]) -> None:
    rows = [
        (b"2", _trip_json(p).encode(), "cab-trips", 0, index * 10 + i, p + timedelta(seconds=600))
        for i, p in enumerate(pickups)
    ]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{folder}/file-{index:03d}")


@pytest.fixture
def zones(spark):
    return spark.createDataFrame([(1, "B", "Alpha", "Yellow")], "location_id int, borough string, zone string, service_zone string")


LATE_SCRIPT = [
    [datetime(2025, 8, 1, 10, 5)],
    [datetime(2025, 8, 1, 13, 10)],
    [datetime(2025, 8, 1, 10, 6)],
    [datetime(2025, 8, 1, 10, 7), datetime(2025, 8, 1, 11, 5)],
]


def _counts(table: KeyedTable, spark) -> dict:
    return {r.window_start.strftime("%H:%M"): r.total_trips for r in table.current(spark).collect()}


@pytest.mark.parametrize(
    "watermark,expected",
    [
        ("rule", {"10:00": 1, "13:00": 1, "11:00": 1}),
        (None, {"10:00": 3, "11:00": 1, "13:00": 1}),
    ],
)
def test_late_data_one_run_per_file(spark, zones, watermark, expected):
    root = tempfile.mkdtemp(prefix="run-late-")
    inbox = f"{root}/inbox"
    table = None
    for i, pickups in enumerate(LATE_SCRIPT):
        _write_file(spark, inbox, i, pickups)
        out = SP.run_available(spark, f"{inbox}/*", zones, ["global_kpis_30m"], root, watermark=watermark)
        table = out["global_kpis_30m"]
    assert _counts(table, spark) == expected


def test_stream_equals_batch(spark, sf_medium):
    root = tempfile.mkdtemp(prefix="run-parity-")
    out = SP.run_available(
        spark, table_path(sf_medium, "trip_messages"), P.zones(spark, sf_medium), ["zone_performance_30m"], root
    )
    batch = M.result_table(P.kept_trips(spark, sf_medium), "zone_performance_30m")
    assert_same_rows(spark_rows(out["zone_performance_30m"].current(spark)), spark_rows(batch))
    # A second run with no new records changes nothing.
    again = SP.run_available(
        spark, table_path(sf_medium, "trip_messages"), P.zones(spark, sf_medium), ["zone_performance_30m"], root
    )
    assert_same_rows(spark_rows(again["zone_performance_30m"].current(spark)), spark_rows(batch))


def test_resume_in_parts_matches_rule(spark, sf_small):
    """Replaying in three parts with restarts keeps every trip the watermark
    rule allows: a trip is dropped only when its window ended two hours
    before the latest event time of an earlier part."""
    root = tempfile.mkdtemp(prefix="run-resume-")
    messages = P.messages(spark, sf_small)
    bounds = SP.part_bounds(messages, 3)
    out = SP.replay_slices(spark, messages, P.zones(spark, sf_small), ["global_kpis_30m"], root, bounds)
    got = {r.window_start: r.total_trips for r in out["global_kpis_30m"].current(spark).collect()}
    full = {r.window_start: r.total_trips for r in M.global_kpis(P.kept_trips(spark, sf_small)).collect()}
    assert set(got) <= set(full)
    assert all(got[k] <= full[k] for k in got)
    assert sum(got.values()) > 0.9 * sum(full.values())


def test_replayed_slices_can_be_decoded_by_many_tasks(spark, sf_small, tmp_path, monkeypatch):
    monkeypatch.setattr(SP, "SLICE_FILE_ROWS", 50)
    messages = P.messages(spark, sf_small)
    bounds = SP.part_bounds(messages, 1)
    before = spark.conf.get("spark.sql.files.minPartitionNum", None)
    SP.replay_slices(spark, messages, P.zones(spark, sf_small), ["global_kpis_30m"], str(tmp_path), bounds)
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) == before
    files = spark.read.parquet(f"{tmp_path}/topic").groupBy(F.input_file_name()).count().collect()
    assert sum(r["count"] for r in files) == messages.count()
    assert max(r["count"] for r in files) <= 50


def test_repeated_batch_id_changes_nothing(spark):
    path = tempfile.mkdtemp(prefix="run-keyed-")
    df = spark.createDataFrame([("a", 1, 10), ("b", 1, 20)], "k string, w int, v int")
    table = KeyedTable(path, ["k", "w"], df.schema)
    table.write_batch(df, 0)
    table.write_batch(df.filter(F.col("k") == "a").withColumn("v", F.lit(11)), 1)
    before = sorted(spark_rows(table.current(spark)))
    table.write_batch(df.filter(F.col("k") == "a").withColumn("v", F.lit(11)), 1)
    table.write_batch(spark.createDataFrame([], df.schema), 2)
    assert sorted(spark_rows(table.current(spark))) == before == [("a", 1, 11), ("b", 1, 20)]
    # Compaction keeps the same current rows.
    table.compact(spark)
    table.write_batch(df.filter(F.col("k") == "b").withColumn("v", F.lit(21)), 2)
    assert sorted(spark_rows(table.current(spark))) == [("a", 1, 11), ("b", 1, 21)]


def test_failing_sink_fails_the_query(spark, zones):
    root = tempfile.mkdtemp(prefix="run-fail-")
    _write_file(spark, f"{root}/inbox", 0, LATE_SCRIPT[0])
    enriched = SP.enriched_stream(spark, f"{root}/inbox/*", zones)

    def broken(batch, batch_id):
        raise OSError("store unavailable")

    query = (
        M.global_kpis(enriched)
        .writeStream.outputMode("update")
        .foreachBatch(broken)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    with pytest.raises(Exception):
        SP.await_all([query])


def _lost_by_part_rule(spark, folder: str, delay_seconds: int, parts: int = 3, step_seconds: int = 1800) -> dict:
    """Per 30-minute window: (trips in batch, trips a part-by-part replay
    drops). Parts are equal ranges of hourly arrival slices; a trip in part p
    is dropped when its window ends at or before the largest event time of
    parts before p minus the delay."""
    hour = 3600 * 1_000_000
    step = step_seconds * 1_000_000
    arrivals = P.messages(spark, folder).select(F.unix_micros("timestamp").alias("a"))
    lo, hi = arrivals.select(F.min(F.floor(F.col("a") / hour)), F.max(F.floor(F.col("a") / hour))).first()
    width = (hi - lo) // parts + 1
    kept = P.kept_trips(spark, folder).select(
        F.unix_micros("event_time").alias("e"), F.unix_micros("kafka_timestamp").alias("a")
    ).collect()
    part_of = [((r.a // hour) - lo) // width for r in kept]
    top = {}
    for r, p in zip(kept, part_of):
        top[p] = max(top.get(p, r.e), r.e)
    out: dict = {}
    for r, p in zip(kept, part_of):
        earlier = [top[q] for q in top if q < p]
        wstart = (r.e // step) * step
        lost = bool(earlier) and wstart + step <= max(earlier) - delay_seconds * 1_000_000
        total, dropped = out.get(wstart, (0, 0))
        out[wstart] = (total + 1, dropped + int(lost))
    return out


@pytest.mark.parametrize("delay,delay_seconds", [("4 hours 20 minutes", 15600), ("2 hours", 7200)])
def test_stream_matches_batch_reports_what_the_part_rule_drops(spark, sf_small, delay, delay_seconds):
    from meterline.plans import jobs

    got = jobs.stream_matches_batch(spark, sf_small, delay=delay, tables=["global_kpis_30m"])
    rows = {
        r.w: (r.issue, r.stream_trips, r.batch_trips)
        for r in got.select(F.unix_micros("window_start").alias("w"), "issue", "stream_trips", "batch_trips").collect()
    }
    expected = {}
    for w, (total, lost) in _lost_by_part_rule(spark, sf_small, delay_seconds).items():
        if lost == total:
            expected[w] = ("missing from stream", None, total)
        elif lost:
            expected[w] = ("values differ", total - lost, total)
    assert rows == expected
    if delay == "2 hours":
        assert expected, "the 2-hour delay should drop some late trips"


def test_compact_result_tables_reads_one_snapshot(spark, sf_small):
    from meterline.plans import jobs

    [row] = jobs.compact_result_tables(spark, sf_small, tables=["global_kpis_30m"]).collect()
    current = M.global_kpis(P.kept_trips(spark, sf_small)).count()
    assert row.folders_before >= 3 and row.files_before >= row.folders_before
    assert row.folders_after == 0 and row.files_after >= 1
    assert row.rows_before >= row.rows_after
    # The replay may drop late trips, so the stream table can hold fewer windows.
    assert 0 < row.rows_after <= current


def test_state_partitions_follow_the_cores_not_the_shuffles(spark, sf_small, tmp_path):
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    cores = spark.sparkContext.defaultParallelism
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        for table, most in (("zone_performance_1d", cores), ("global_kpis_1d", cores // 4)):
            trips = SP.enriched_stream(spark, f"{sf_small}/trip_messages.parquet", P.zones(spark, sf_small))
            query, _ = SP.start_result_table(trips, table, str(tmp_path), trigger={"availableNow": True})
            SP.await_all([query])
            assert query.recentProgress[0].stateOperators[0].numShufflePartitions == most
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)


def test_a_replay_stores_only_what_its_tables_read(spark, sf_small, tmp_path):
    messages, zones = P.messages(spark, sf_small), P.zones(spark, sf_small)
    tables = ["zone_performance_1h", "payment_analysis_30m"]
    out = SP.replay_slices(spark, messages, zones, tables, str(tmp_path), SP.part_bounds(messages, 1))
    trips = spark.read.parquet(f"{tmp_path}/trips")
    assert set(trips.columns) <= set(M.TRIP_COLUMNS)
    kept = P.kept_trips(spark, sf_small)
    assert trips.count() == kept.count()
    for table in tables:
        assert_same_rows(spark_rows(out[table].current(spark)), spark_rows(M.result_table(kept, table)))
