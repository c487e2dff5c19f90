"""Schemas of trips, messages, enriched trips and result tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 20 trip fields as the message topic and the upload gateway name them
# (case matters), with their Spark types.
TRIP_FIELDS: list[tuple[str, T.DataType]] = [
    ("VendorID", T.IntegerType()),
    ("tpep_pickup_datetime", T.TimestampType()),
    ("tpep_dropoff_datetime", T.TimestampType()),
    ("passenger_count", T.LongType()),
    ("trip_distance", T.DoubleType()),
    ("RatecodeID", T.LongType()),
    ("store_and_fwd_flag", T.StringType()),
    ("PULocationID", T.IntegerType()),
    ("DOLocationID", T.IntegerType()),
    ("payment_type", T.LongType()),
    ("fare_amount", T.DoubleType()),
    ("extra", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("improvement_surcharge", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("congestion_surcharge", T.DoubleType()),
    ("Airport_fee", T.DoubleType()),
    ("cbd_congestion_fee", T.DoubleType()),
]

TRIP_FIELD_NAMES: list[str] = [name for name, _ in TRIP_FIELDS]

TIMESTAMP_FIELDS = ("tpep_pickup_datetime", "tpep_dropoff_datetime")

TRIP_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in TRIP_FIELDS])

# Monthly trip files name the same fields in lower case.
RECORD_FIELD_NAMES: list[str] = [n.lower() for n in TRIP_FIELD_NAMES]

# A message as read from the broker (or its offline Parquet copy).
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
    ]
)

# Columns the enrichment adds after the 20 trip fields, in output order.
ENRICHED_EXTRA_COLUMNS: list[str] = [
    "kafka_timestamp",
    "trip_duration_sec",
    "event_time",
    "event_date",
    "pickup_hour",
    "pickup_weekday",
    "speed_mph",
    "fare_per_mile",
    "tip_ratio",
    "is_weekend",
    "peak_category",
    "payment_desc",
    "pickup_zone",
]

ENRICHED_COLUMNS: list[str] = TRIP_FIELD_NAMES + ENRICHED_EXTRA_COLUMNS

ZONE_SCHEMA = T.StructType(
    [
        T.StructField("location_id", T.IntegerType(), True),
        T.StructField("borough", T.StringType(), True),
        T.StructField("zone", T.StringType(), True),
        T.StructField("service_zone", T.StringType(), True),
    ]
)

# Change feed of the keyed metric tables: one row per metric row written by
# one micro-batch. Only the family's own dimension column is set.
METRIC_FEED_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), True),
        T.StructField("batch_id", T.LongType(), True),
        T.StructField("window_start", T.TimestampType(), True),
        T.StructField("window_end", T.TimestampType(), True),
        T.StructField("shard_id", T.StringType(), True),
        T.StructField("pickup_zone", T.StringType(), True),
        T.StructField("peak_category", T.StringType(), True),
        T.StructField("payment_type", T.StringType(), True),
        T.StructField("total_trips", T.LongType(), True),
        T.StructField("total_revenue", T.DoubleType(), True),
        T.StructField("avg_fare_per_mile", T.DoubleType(), True),
        T.StructField("avg_speed_mph", T.DoubleType(), True),
        T.StructField("avg_duration_sec", T.DoubleType(), True),
        T.StructField("avg_tip_ratio", T.DoubleType(), True),
    ]
)

METRIC_FEED_KEY: list[str] = [
    "table_name",
    "window_start",
    "shard_id",
    "pickup_zone",
    "peak_category",
    "payment_type",
]
