"""Decoding trip messages: field-level leniency and whole-message failures."""

from __future__ import annotations

import math
from datetime import datetime

from meterline.sources.messages import classify_messages, parse_trips
from meterline.schemas import MESSAGE_SCHEMA

BASE = (
    '{"VendorID": 2, "tpep_pickup_datetime": "2025-08-04 08:05:00", '
    '"tpep_dropoff_datetime": "2025-08-04T08:15:00", "passenger_count": 1, "trip_distance": 2.0, '
    '"RatecodeID": 1, "store_and_fwd_flag": "N", "PULocationID": 1, "DOLocationID": 2, '
    '"payment_type": 1, "fare_amount": 10.0, "extra": 0.0, "mta_tax": 0.5, "tip_amount": 2.0, '
    '"tolls_amount": 0.0, "improvement_surcharge": 1.0, "total_amount": 16.0, '
    '"congestion_surcharge": 2.5, "Airport_fee": 0.0, "cbd_congestion_fee": 0.75}'
)


def _messages(spark, values):
    ts = datetime(2025, 8, 4, 8, 15, 0)
    rows = [
        (b"2", None if v is None else v.encode("utf-8"), "cab-trips", 0, i, ts) for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_well_formed_message(spark):
    row = parse_trips(_messages(spark, [BASE])).collect()[0]
    assert row.VendorID == 2
    assert row.tpep_pickup_datetime == datetime(2025, 8, 4, 8, 5, 0)
    assert row.tpep_dropoff_datetime == datetime(2025, 8, 4, 8, 15, 0)
    assert row.total_amount == 16.0
    assert row.kafka_timestamp == datetime(2025, 8, 4, 8, 15, 0)


def test_field_level_faults_null_only_that_field(spark):
    values = [
        BASE.replace('"passenger_count": 1', '"passenger_count": 1.0'),
        BASE.replace('"fare_amount": 10.0', '"fare_amount": "10.0"'),
        BASE.replace('"trip_distance": 2.0', '"trip_distance": NaN'),
        BASE.replace('"2025-08-04 08:05:00"', '"2025-08-04 08:05:00 PM"'),
        BASE.replace('"2025-08-04 08:05:00"', '"unknown"'),
        BASE.replace('"VendorID"', '"vendorId"'),
        BASE.replace('"2025-08-04 08:05:00"', '"2025-08-04T08:05:00.250"'),
        BASE.replace('"RatecodeID": 1', '"RatecodeID": "1"'),
    ]
    rows = parse_trips(_messages(spark, values)).collect()
    assert rows[0].passenger_count is None and rows[0].VendorID == 2
    assert rows[1].fare_amount is None and rows[1].total_amount == 16.0
    assert math.isnan(rows[2].trip_distance)
    assert rows[3].tpep_pickup_datetime is None and rows[3].tpep_dropoff_datetime is not None
    assert rows[4].tpep_pickup_datetime is None
    assert rows[5].VendorID is None and rows[5].PULocationID == 1
    assert rows[6].tpep_pickup_datetime == datetime(2025, 8, 4, 8, 5, 0, 250000)
    assert rows[7].RatecodeID is None


def test_unreadable_messages_give_all_nulls(spark):
    values = [None, BASE[:40], "[" + BASE + "]", "{}", '"text"', "12"]
    rows = parse_trips(_messages(spark, values)).collect()
    for r in rows:
        assert all(r[i] is None for i in range(20)), r


def test_quarantine_reasons(spark):
    values = [BASE, None, BASE[:40], "[" + BASE + "]", "{}", BASE.replace('"trip_distance": 2.0', '"trip_distance": NaN')]
    reasons = [r.reason for r in classify_messages(_messages(spark, values)).orderBy("offset").collect()]
    assert reasons == [None, "null value", "malformed", "not an object", "no trip fields", None]
