"""Whole runs over the topic: all tables at once, replays, repairs, uploads, and the unique archive."""

from __future__ import annotations

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from meterline import rules as R
from meterline.operators import metrics as M
from meterline.plans import jobs
from meterline.plans import trips as P
from meterline.schemas import MESSAGE_SCHEMA, TRIP_FIELD_NAMES
from meterline.sources import archive as A
from meterline.sources import messages as MS
from meterline.sources import uploads as U
from meterline.streaming import late as L
from meterline.streaming import pipeline as SP
from tests.frames import assert_same_rows, spark_rows

# Three slices, with a trip that comes again after its window was closed.
SLICE = 35 * 24 * 3600
LENGTHS = {"30m": 1800, "1h": 3600}


def test_one_run_refreshes_all_tables(spark, sf_small, tmp_path):
    kept = P.kept_trips(spark, sf_small).cache()
    rows = jobs.refresh_result_tables(spark, sf_small, str(tmp_path)).cache()
    assert rows.columns == jobs.RESULT_COLUMNS
    for table in M.RESULT_TABLES:
        expected = M.result_table(kept, table)
        got = rows.filter(F.col("table_name") == table)
        assert_same_rows(spark_rows(got.select(*expected.columns)), spark_rows(expected))
    # Without new messages nothing changes.
    again = jobs.refresh_result_tables(spark, sf_small, str(tmp_path), ["global_kpis_1d", "peak_analysis_15m"])
    assert_same_rows(spark_rows(again), spark_rows(rows.filter("table_name IN ('global_kpis_1d', 'peak_analysis_15m')")))
    with pytest.raises(ValueError, match="zone_performance_2m"):
        jobs.refresh_result_tables(spark, sf_small, str(tmp_path), ["zone_performance_2m"])


def test_legacy_tables_run_side_by_side(spark, sf_small, tmp_path):
    kept = P.kept_trips(spark, sf_small, R.LEGACY).cache()
    rows = jobs.run_legacy_tables(spark, sf_small, str(tmp_path)).cache()
    assert rows.columns == jobs.LEGACY_COLUMNS
    for table in SP.LEGACY_TABLES:
        expected = M.FAMILIES[table].build(kept)
        got = rows.filter(F.col("table_name") == table).select(*expected.columns)
        assert_same_rows(spark_rows(got), spark_rows(expected))


@pytest.fixture(scope="module")
def replay(spark, sf_small, tmp_path_factory):
    """A replay that was stopped after two slices and then went on."""
    root = str(tmp_path_factory.mktemp("replay"))
    messages = P.messages(spark, sf_small)
    bounds = SP.slice_bounds(messages, SLICE)
    assert len(bounds) == 3
    SP.replay_slices(spark, messages, P.zones(spark, sf_small), jobs.REPLAYED_TABLES, root, bounds[:2])
    return root, jobs.replay_history(spark, sf_small, root, SLICE).collect()


def _passed(spark, folder: str, window: int, step: int = SLICE) -> list:
    """Kept trips as (slice, window start, row, dropped), by the rule itself."""
    trips = P.kept_trips(spark, folder).withColumns(
        {"e": F.unix_seconds("event_time"), "a": F.floor(F.unix_micros("kafka_timestamp") / (step * 1_000_000))}
    ).collect()
    latest = {}
    for t in trips:
        latest[t.a] = max(latest.get(t.a, t.e), t.e)
    out = []
    for t in trips:
        earlier = [m for s, m in latest.items() if s < t.a]
        start = t.e // window * window
        out.append((t.a, start, t, bool(earlier) and start + window <= max(earlier) - 7200))
    return out


def test_replay_drops_only_what_came_too_late(spark, sf_small, replay):
    total_dropped = 0
    for table in jobs.REPLAYED_TABLES:
        expected = {}
        dimension = M.FAMILIES[M.RESULT_TABLES[table][0]].dimension
        for _, start, trip, dropped in _passed(spark, sf_small, LENGTHS[table.split("_")[-1]]):
            value = "1" if dimension == "shard_id" else trip["payment_desc" if dimension == "payment_type" else dimension]
            if not dropped:
                expected[start, value] = expected.get((start, value), 0) + 1
            total_dropped += dropped
        got = {
            (int((r.window_start - datetime(1970, 1, 1)).total_seconds()), r[dimension]): r.total_trips
            for r in replay[1]
            if r.table_name == table
        }
        assert got == expected
    assert total_dropped > 0


def test_late_windows_are_repaired_once(spark, sf_small, replay):
    root, before = replay
    kept = P.kept_trips(spark, sf_small)
    A.write_archive(kept, f"{root}/archive")
    archived = A.read_archive(spark, f"{root}/archive")
    table = SP.open_table(spark, root, "zone_performance_30m")
    held = {(r.window_start, r.pickup_zone): r for r in before if r.table_name == "zone_performance_30m"}
    batch = M.zone_performance(kept, "30 minutes")
    expected = {}
    for r in batch.collect():
        old = held.get((r.window_start, r.pickup_zone))
        if old is None or old.total_trips < r.total_trips:
            expected[r.window_start, r.pickup_zone] = (r.total_trips, old.total_trips if old else 0, old and old.total_revenue)
    repaired = L.repair_late_windows(table, archived)
    got = {(r.window_start, r.pickup_zone): (r.total_trips, r.stored_trips, r.stored_revenue) for r in repaired.collect()}
    assert got == expected and expected
    assert_same_rows(spark_rows(table.current(spark)), spark_rows(batch))
    assert L.repair_late_windows(table, archived).count() == 0


def test_dropped_trips_match_what_spark_reports(spark, sf_small):
    late = {r.window_start: r.late_trips for r in jobs.late_trip_report(spark, sf_small).collect()}
    expected = {}
    for number, _, _, dropped in _passed(spark, sf_small, 1800, 10 * 86400):
        kept, lost = expected.get(number, (0, 0))
        expected[number] = (kept + 1, lost + dropped)
    rows = jobs.watermark_drop_counts(spark, sf_small, 10 * 86400).collect()
    assert {r.slice: (r.kept_trips, r.dropped_trips) for r in rows} == expected
    assert sum(r.predicted_trips for r in rows) == sum(late.values())
    assert all(r.reported_rows <= r.dropped_trips <= r.predicted_trips <= r.kept_trips for r in rows)
    assert all((r.reported_rows == 0) == (r.dropped_trips == 0) for r in rows)
    assert any(r.dropped_trips for r in rows)


def test_archive_keeps_each_trip_once(spark, sf_small, tmp_path):
    def key(row):
        return repr([row[n] for n in TRIP_FIELD_NAMES])

    first = {}
    kept = P.kept_trips(spark, sf_small).collect()
    for r in kept:
        first[key(r)] = min(first.get(key(r), r.kafka_timestamp), r.kafka_timestamp)
    assert len(first) < len(kept)
    got = jobs.archive_unique_trips(spark, sf_small, str(tmp_path)).collect()
    assert len(got) == len(first) and {key(r): r.kafka_timestamp for r in got} == first
    path = f"{tmp_path}/archive"
    # Sent again: later copies add nothing, an earlier one moves the arrival, a retry changes nothing.
    some = P.kept_trips(spark, sf_small).filter("VendorID = 1")
    A.append_unique_batch(some.withColumn("kafka_timestamp", F.expr("kafka_timestamp + INTERVAL 90 DAYS")), path, 5)
    again = {key(r): r.kafka_timestamp for r in A.read_unique_archive(spark, path).collect()}
    assert again == first
    for _ in range(2):
        A.append_unique_batch(some.withColumn("kafka_timestamp", F.lit(datetime(2020, 1, 1))), path, 6)
        rows = A.read_unique_archive(spark, path).collect()
        assert len(rows) == len(first)
        assert all((r.kafka_timestamp == datetime(2020, 1, 1)) == (r.VendorID == 1) for r in rows)


def test_uploads_count_with_all_other_trips(spark, sf_small, tmp_path):
    split = U.split_batches(P.upload_batches(spark, sf_small)).select("value", F.col("received_at").alias("timestamp"))
    both = P.messages(spark, sf_small).select("value", "timestamp").unionByName(split)
    from meterline.operators.enrich import enrich_trips

    expected = M.zone_performance(enrich_trips(MS.parse_trips(both), P.zones(spark, sf_small)), "30 minutes")
    for _ in range(2):
        got = jobs.ingest_uploads_to_metrics(spark, sf_small, str(tmp_path))
        assert_same_rows(spark_rows(got), spark_rows(expected))


def test_an_upload_is_taken_apart_once(spark, capsys):
    # Made-up bodies with elements of every kind.
    elements = """[{"VendorID": 2, "a": {"b": [1]}}, {"VendorID": null}, {"VendorID": "x"}, {"vendorid": 1}, {}, null, "{\\"VendorID\\": 3}", 7, [1]]"""
    bodies = [("/trips", elements), ("/trip", '{"VendorID": 1.0}'), ("/trip", "[1]"), ("/trips", "{}"), ("/trips", "[]"), ("/trips", "[1"), ("/other", "[1]"), (None, "[1]"), ("/trips", None)]
    uploads = spark.createDataFrame(
        [(n, datetime(2025, 8, 1), "h", *body) for n, body in enumerate(bodies)],
        "upload_id long, received_at timestamp, client_host string, endpoint string, payload string",
    )
    split = U.split_batches(uploads)
    rows = split.orderBy("upload_id", "element_index").collect()
    assert [(r.upload_id, r.element_index) for r in rows] == [(0, n) for n in range(9)] + [(1, 0)]
    assert [r.key.decode() for r in rows] == ["2", "None", "x", "", "", "", "", "", "", "1.0"]
    assert [json.loads(r.value) for r in rows] == [*json.loads(elements), {"VendorID": 1.0}]
    split.explain("extended")
    plan = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    assert plan.count("from_json(") == 2


def test_bare_nan_in_an_upload_stays_a_number(spark):
    # A body made up for the test, with a NaN that JSON itself doesn't have.
    body = '[{"VendorID":1,"tip_amount":NaN,"x":[NaN, NaN],"note":"a: NaN, b"},{"VendorID":NaN,"tip_amount":"NaN"}]'
    uploads = spark.createDataFrame(
        [(1, datetime(2025, 8, 1), "h", "/trips", body)],
        "upload_id long, received_at timestamp, client_host string, endpoint string, payload string",
    )
    rows = U.split_batches(uploads).orderBy("element_index").collect()
    assert [bytes(r.value).decode() for r in rows] == [
        '{"VendorID":1,"tip_amount":NaN,"x":[NaN,NaN],"note":"a: NaN, b"}',
        '{"VendorID":NaN,"tip_amount":"NaN"}',
    ]
    messages = spark.createDataFrame([(None, r.value, "t", 0, 0, r.received_at) for r in rows], MESSAGE_SCHEMA)
    assert [str(r.tip_amount) for r in MS.parse_trips(messages).collect()] == ["nan", "None"]


def test_merged_archive_keeps_every_trip(spark, sf_small, tmp_path):
    kept = P.kept_trips(spark, sf_small).cache()
    path = f"{tmp_path}/archive"
    for number, part in enumerate(("VendorID = 1", "VendorID = 2", "VendorID NOT IN (1, 2) OR VendorID IS NULL")):
        A.append_batch(kept.filter(part), path, number)
    report = jobs.merge_trip_archive(spark, sf_small, str(tmp_path)).collect()
    assert {r.event_date: r.trips for r in report} == {r[0]: r[1] for r in kept.groupBy("event_date").count().collect()}
    assert all(r.files_after == 1 <= r.files_before for r in report) and any(r.files_before > 1 for r in report)
    assert_same_rows(spark_rows(A.read_archive(spark, path)), spark_rows(kept))
    assert A.merge_dates(spark, path) == []
    # A stream goes on appending to merged dates, and large dates keep several files.
    A.append_batch(kept.filter("VendorID = 1"), path, 3)
    assert A.read_archive(spark, path).count() == kept.count() + kept.filter("VendorID = 1").count()
    assert A.merge_dates(spark, path, max_bytes=1) == []


def test_a_day_of_arrivals_is_archived_without_reading_the_others(spark, sf_small, monkeypatch, capsys):
    class Seen(Exception):
        pass

    def show(batch, path, number):
        batch.explain()
        raise Seen

    monkeypatch.setattr(A, "append_batch", show)
    with pytest.raises(Seen):
        jobs.merge_trip_archive(spark, sf_small)
    assert "PartitionFilters: [isnotnull(slice" in capsys.readouterr().out


def test_a_replay_starts_each_stream_once(spark, sf_small, tmp_path, monkeypatch):
    started = []
    start = SP.start_aggregate
    monkeypatch.setattr(SP, "start_aggregate", lambda *a, **k: started.append(start(*a, **k)) or started[-1])
    jobs.replay_history(spark, sf_small, str(tmp_path), SLICE, ["global_kpis_1h", "peak_analysis_30m"])
    assert len(started) == 2 and not any(query.isActive for query in started)


def test_a_replay_reads_the_messages_once_for_all_slices(spark, sf_small, tmp_path, monkeypatch):
    # Four equally long slices, of which the third has no messages.
    hours = [(h * 3600, (h + 1) * 3600) for h in range(4)]
    seconds = F.element_at(F.array(*map(F.lit, (0.0, 3599.999999, 3600.0, 10800.0))), (F.col("offset") % 4 + 1).cast("int"))
    messages = P.messages(spark, sf_small).withColumn("timestamp", seconds.cast("timestamp"))
    messages.write.parquet(f"{tmp_path}/messages")
    messages = spark.read.parquet(f"{tmp_path}/messages")
    written, fed = [], []
    write, start = SP._write_slices, SP.start_kept_trips
    monkeypatch.setattr(SP, "_write_slices", lambda *a: written.append(a[2]) or write(*a))
    monkeypatch.setattr(SP, "start_kept_trips", lambda *a, **k: fed.append(a[1][-7:]) or start(*a, **k))
    tables, zones, root = ["global_kpis_1h"], P.zones(spark, sf_small), f"{tmp_path}/root"
    out = SP.replay_slices(spark, messages, zones, tables, root, hours, watermark=None)
    assert written == [hours] and len(fed) == 4
    sliced = spark.read.parquet(f"{root}/topic").groupBy("slice").agg(F.min("timestamp"), F.max("timestamp"), F.count("*"))
    expected = messages.groupBy((F.floor(F.unix_seconds("timestamp") / 3600) * 3600).alias("slice"))
    expected = expected.agg(F.min("timestamp"), F.max("timestamp"), F.count("*"))
    assert sorted(map(tuple, sliced.collect())) == sorted(map(tuple, expected.collect()))
    trips = sum(r.total_trips for r in out["global_kpis_1h"].current(spark).collect())
    assert trips == P.kept_trips(spark, sf_small).count()
    # Going on only looks at the last slice again, and adds nothing.
    again = SP.replay_slices(spark, messages, zones, tables, root, hours, watermark=None)
    assert len(written) == 1 and len(fed) == 5
    assert sum(r.total_trips for r in again["global_kpis_1h"].current(spark).collect()) == trips
