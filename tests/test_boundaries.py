"""Boundary rows of the cleaning rules and labels, under both rule sets."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import types as T

from meterline import rules as R
from meterline.operators.enrich import enrich_trips
from meterline.schemas import TRIP_SCHEMA

BASE_PICKUP = datetime(2025, 8, 4, 8, 5, 0)  # a Monday


def _trip(**changes):
    t = {
        "VendorID": 1,
        "tpep_pickup_datetime": BASE_PICKUP,
        "tpep_dropoff_datetime": BASE_PICKUP + timedelta(seconds=600),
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
        "kafka_timestamp": BASE_PICKUP + timedelta(seconds=600),
    }
    if "duration" in changes:
        t["tpep_dropoff_datetime"] = t["tpep_pickup_datetime"] + timedelta(seconds=changes.pop("duration"))
    if "pickup" in changes:
        p = changes.pop("pickup")
        t["tpep_pickup_datetime"] = p
        if p is not None:
            t["tpep_dropoff_datetime"] = p + timedelta(seconds=600)
    t.update(changes)
    return t


SCHEMA = T.StructType(list(TRIP_SCHEMA.fields) + [T.StructField("kafka_timestamp", T.TimestampType())])

# (input change, current-rules outcome, legacy-rules outcome); an outcome is
# (peak category, zone) or None when the trip is dropped.
CASES = [
    ({"duration": 600}, ("AM Rush", "Alpha"), ("Off-Peak", "Alpha")),
    ({"duration": 60}, None, None),
    ({"duration": 61}, ("AM Rush", "Alpha"), ("Off-Peak", "Alpha")),
    ({"duration": 14399}, ("AM Rush", "Alpha"), ("Off-Peak", "Alpha")),
    ({"duration": 14400}, None, None),
    ({"trip_distance": 0.0}, None, None),
    ({"trip_distance": 500.0}, None, ("Off-Peak", "Alpha")),
    ({"trip_distance": 1000.0}, None, None),
    ({"passenger_count": None}, None, None),
    ({"passenger_count": 0}, None, None),
    ({"passenger_count": 10}, ("AM Rush", "Alpha"), None),
    ({"total_amount": 0.0}, None, ("Off-Peak", "Alpha")),
    ({"fare_amount": -1.0}, ("AM Rush", "Alpha"), None),
    ({"fare_amount": None}, ("AM Rush", "Alpha"), None),
    ({"PULocationID": None}, ("AM Rush", "Unknown"), None),
    ({"PULocationID": 0}, ("AM Rush", "Unknown"), ("Off-Peak", None)),
    ({"PULocationID": 264}, ("AM Rush", "N/A"), None),
    ({"pickup": None}, None, None),
    ({"pickup": datetime(2025, 8, 5, 6, 59, 59)}, ("Off-Peak", "Alpha"), ("Off-Peak", "Alpha")),
    ({"pickup": datetime(2025, 8, 5, 9, 59, 59)}, ("AM Rush", "Alpha"), ("AM Rush", "Alpha")),
    ({"pickup": datetime(2025, 8, 5, 10, 0, 0)}, ("Off-Peak", "Alpha"), ("AM Rush", "Alpha")),
    ({"pickup": datetime(2025, 8, 5, 19, 59, 59)}, ("PM Rush", "Alpha"), ("PM Rush", "Alpha")),
    ({"pickup": datetime(2025, 8, 5, 20, 0, 0)}, ("Off-Peak", "Alpha"), ("PM Rush", "Alpha")),
    ({"pickup": datetime(2025, 8, 9, 8, 5, 0)}, ("Off-Peak", "Alpha"), ("AM Rush", "Alpha")),
    ({"pickup": datetime(2025, 8, 10, 8, 5, 0)}, ("Off-Peak", "Alpha"), ("Off-Peak", "Alpha")),
]


@pytest.fixture(scope="module")
def zones(spark):
    # A small made-up lookup: two ids sharing a name, a name with an
    # apostrophe and slashes, and the two special ids.
    rows = [
        (1, "Borough A", "Alpha", "Yellow"),
        (2, "Borough A", "Twin", "Yellow"),
        (3, "Borough A", "Twin", "Yellow"),
        (4, "Borough B", "Saint's Park/North/South", "Boro"),
        (264, "Unknown", "N/A", None),
        (265, None, "Outside of NYC", None),
    ]
    return spark.createDataFrame(rows, "location_id int, borough string, zone string, service_zone string")


@pytest.mark.parametrize("rules,index", [(R.CURRENT, 1), (R.LEGACY, 2)])
def test_boundary_rows(spark, zones, rules, index):
    trips = [_trip(**dict(case[0])) for case in CASES]
    df = spark.createDataFrame([tuple(t[f.name] for f in SCHEMA.fields) for t in trips], SCHEMA)
    enriched = enrich_trips(df, zones, rules)
    got = {}
    for i, t in enumerate(trips):
        single = spark.createDataFrame([tuple(t[f.name] for f in SCHEMA.fields)], SCHEMA)
        out = enrich_trips(single, zones, rules).select("peak_category", "pickup_zone").collect()
        got[i] = (out[0].peak_category, out[0].pickup_zone) if out else None
    expected = {i: case[index] for i, case in enumerate(CASES)}
    assert got == expected
    assert enriched.count() == sum(1 for v in expected.values() if v is not None)


def test_base_trip_measures(spark, zones):
    single = spark.createDataFrame([tuple(_trip()[f.name] for f in SCHEMA.fields)], SCHEMA)
    r = enrich_trips(single, zones, R.CURRENT).collect()[0]
    assert r.speed_mph == pytest.approx(12.0)
    assert r.fare_per_mile == pytest.approx(5.0)
    assert r.tip_ratio == pytest.approx(0.125)
    assert r.payment_desc == "Credit Card"
    assert r.trip_duration_sec == 600
    assert r.pickup_weekday == 2 and r.pickup_hour == 8 and r.is_weekend is False
    legacy = enrich_trips(single, zones, R.LEGACY).collect()[0]
    assert legacy.distance_category == "Medium (2-10m)"
