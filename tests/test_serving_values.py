"""Dashboard reads and the earlier job's tables on small rows with the results written out."""

from __future__ import annotations

from datetime import datetime

import pytest

from meterline import rules as R
from meterline.operators import metrics as M
from meterline.operators.enrich import enrich_trips
from meterline.schemas import METRIC_FEED_SCHEMA, TRIP_SCHEMA


def at(hour, minute=0):
    return datetime(2025, 8, 1, hour, minute)


@pytest.fixture(scope="module")
def feed(spark):
    """Rewrites, an exact repeat, a tie in revenue and a zone without a name."""

    def row(table, batch, start, trips, revenue=None, **own):
        values = {"table_name": table, "batch_id": batch, "window_start": at(start), "window_end": at(start + 1), "total_trips": trips, "total_revenue": revenue, **own}
        return tuple(values.get(n) for n in METRIC_FEED_SCHEMA.fieldNames())

    rows = [row("zone", b, h, t, r, pickup_zone=z) for b, h, t, r, z in [
        (1, 8, 1, 10.0, "A"), (2, 8, 2, 20.0, "A"), (2, 8, 2, 20.0, "A"), (3, 9, 1, 5.0, "A"),
        (1, 8, 4, 25.0, "B"), (1, 8, 1, 30.0, None), (1, 9, 1, None, "C"),
    ]]
    rows += [row("global", b, h, t, r, shard_id="1", avg_speed_mph=9.0, avg_tip_ratio=0.5) for b, h, t, r in [(1, 8, 3, 30.0), (2, 9, 4, 40.0), (5, 8, 6, 60.0)]]
    rows += [row("peak", 1, h, t, peak_category=c) for h, t, c in [(8, 2, "PM Rush"), (8, 1, "AM Rush"), (9, 7, "Off-Peak")]]
    rows += [row("payment", 1, h, t, payment_type=c, avg_tip_ratio=q) for h, t, c, q in [(8, 2, "Cash", 0.0), (8, 5, "Credit Card", 0.25), (9, 1, "Cash", None)]]
    return spark.createDataFrame(rows, METRIC_FEED_SCHEMA)


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def legacy_trips(spark):
    """Two trips of exactly 10 miles and half an hour, a short one, and one from an unknown zone."""
    base = {"passenger_count": 1, "payment_type": 1, "fare_amount": 20.0, "total_amount": 30.0, "tip_amount": 5.0, "PULocationID": 1, "VendorID": 1}
    trips = [
        {**base, "trip_distance": 10.0}, {**base, "trip_distance": 10.0, "passenger_count": 3, "tip_amount": 10.0},
        {**base, "trip_distance": 1.0, "payment_type": 2, "tip_amount": 0.0}, {**base, "trip_distance": 10.0, "PULocationID": 99},
    ]
    made = [tuple({**t, "tpep_pickup_datetime": at(12), "tpep_dropoff_datetime": at(12, 30)}.get(n) for n in TRIP_SCHEMA.fieldNames()) for t in trips]
    from pyspark.sql import functions as F

    raw = spark.createDataFrame(made, TRIP_SCHEMA).withColumn("kafka_timestamp", F.lit(at(13)))
    zones = spark.createDataFrame([(1, "X", "A", "s")], "location_id int, borough string, zone string, service_zone string")
    return raw, zones


def test_earlier_jobs_tables(legacy_trips):
    trips = enrich_trips(*legacy_trips, R.LEGACY)
    demand = {r.pickup_zone: r for r in M.demand_dynamics(trips).collect()}
    assert set(demand) == {"A", None}
    assert (demand["A"].total_trips, demand["A"].total_revenue, demand["A"].avg_distance) == (3, 90.0, 7.0)
    assert demand["A"].avg_fare_per_mile == pytest.approx((2 + 2 + 20) / 3)
    use = {r.pickup_zone: r for r in M.operational_efficiency(trips).collect()}
    assert (use["A"].avg_speed, use["A"].avg_duration_sec, use["A"].avg_occupancy) == (pytest.approx(14.0), 1800.0, pytest.approx(5 / 3))
    riders = M.rider_behavior(trips, median=True).collect()
    assert sum(r.total_trips for r in riders) == 4
    assert len({(r.payment_type, r.distance_category) for r in riders}) == len(riders) == 2
    card = next(r for r in riders if r.payment_type == 1)
    assert card.total_trips == 3 and card.avg_tip_ratio > card.median_tip_ratio > 0


def test_without_a_zone_lookup_every_zone_is_unknown(legacy_trips):
    assert {r.pickup_zone for r in enrich_trips(legacy_trips[0], None, R.CURRENT).collect()} == {"Unknown"}
