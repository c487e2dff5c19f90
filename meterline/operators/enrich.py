"""Cleaning, derived measures, labels and the zone lookup."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline import rules as R
from meterline.functions import trip as X
from meterline.schemas import TRIP_FIELD_NAMES


def with_duration(trips: DataFrame) -> DataFrame:
    """Add ``trip_duration_sec`` (drop-off minus pickup, whole seconds)."""
    return trips.withColumn(
        "trip_duration_sec", X.duration_seconds("tpep_pickup_datetime", "tpep_dropoff_datetime")
    )


def keep_condition(rules: R.TripRules) -> Column:
    """The cleaning predicate of a rule set.

    Bounds are strict; a null in any tested column fails, and NaN, which
    Spark orders above every number, fails an upper bound.
    """
    dist = F.col("trip_distance")
    pax = F.col("passenger_count")
    dur = F.col("trip_duration_sec")
    cond = (dist > 0) & (dist < rules.max_distance) & (pax > 0)
    if rules.max_passengers is not None:
        cond = cond & (pax < rules.max_passengers)
    if rules.require_positive_total:
        cond = cond & (F.col("total_amount") > 0)
    if rules.require_non_negative_fare:
        cond = cond & (F.col("fare_amount") >= 0)
    cond = cond & (dur > rules.min_duration) & (dur < rules.max_duration)
    if rules.max_pickup_id is not None:
        cond = cond & F.col("PULocationID").isNotNull() & (F.col("PULocationID") < rules.max_pickup_id)
    return F.coalesce(cond, F.lit(False))


def clean_trips(trips: DataFrame, rules: R.TripRules = R.CURRENT) -> DataFrame:
    """Keep trips that pass the rule set's quality filter (needs the duration)."""
    return trips.filter(keep_condition(rules))


def with_event_time(trips: DataFrame) -> DataFrame:
    """``event_time`` = pickup, else broker time; ``event_date`` its UTC date."""
    et = F.coalesce(F.col("tpep_pickup_datetime"), F.col("kafka_timestamp"))
    return trips.withColumn("event_time", et).withColumn("event_date", F.to_date("event_time"))


def with_measures(trips: DataFrame, rules: R.TripRules = R.CURRENT) -> DataFrame:
    """Calendar columns, speed, fare per mile, tip ratio and the labels."""
    weekday = F.dayofweek("event_time")
    df = trips.withColumns(
        {
            "pickup_hour": F.hour("event_time"),
            "pickup_weekday": weekday,
            "speed_mph": X.speed_mph("trip_distance", "trip_duration_sec"),
            "fare_per_mile": X.fare_per_mile("fare_amount", "trip_distance"),
            "tip_ratio": X.tip_ratio("tip_amount", "total_amount"),
            "is_weekend": weekday.isin(*rules.weekend_days),
        }
    )
    return df.withColumns(
        {
            "peak_category": X.peak_category("pickup_hour", "is_weekend", rules),
            "payment_desc": X.payment_label("payment_type"),
        }
    )


def with_pickup_zone(
    trips: DataFrame,
    zones: DataFrame | None,
    *,
    default: str | None = "Unknown",
    with_borough: bool = False,
) -> DataFrame:
    """Left-join the zone name of ``PULocationID`` as ``pickup_zone``.

    Null or unmatched ids get ``default`` (``None`` leaves them null). With
    ``zones=None`` every trip gets ``default``; callers ask for that fallback
    explicitly. ``with_borough`` also adds ``pickup_borough``.
    """
    if zones is None:
        out = trips.withColumn("pickup_zone", F.lit(default).cast("string"))
        if with_borough:
            out = out.withColumn("pickup_borough", F.lit(default).cast("string"))
        return out
    # A few hundred rows: Spark broadcasts them by its own size threshold.
    lookup = zones.select(
        F.col("location_id").alias("_zone_id"), F.col("zone").alias("_zone"), F.col("borough").alias("_borough")
    )
    joined = trips.join(lookup, F.col("PULocationID") == F.col("_zone_id"), "left")
    zone = F.col("_zone") if default is None else F.coalesce(F.col("_zone"), F.lit(default))
    joined = joined.withColumn("pickup_zone", zone)
    if with_borough:
        b = F.col("_borough") if default is None else F.coalesce(F.col("_borough"), F.lit(default))
        joined = joined.withColumn("pickup_borough", b)
    return joined.drop("_zone_id", "_zone", "_borough")


def with_dropoff_zone(trips: DataFrame, zones: DataFrame, default: str = "Unknown") -> DataFrame:
    """Left-join the zone name of ``DOLocationID`` as ``dropoff_zone``."""
    lookup = zones.select(F.col("location_id").alias("_zone_id"), F.col("zone").alias("_zone"))
    joined = trips.join(lookup, F.col("DOLocationID") == F.col("_zone_id"), "left")
    return joined.withColumn("dropoff_zone", F.coalesce("_zone", F.lit(default))).drop("_zone_id", "_zone")


def enrich_trips(
    trips: DataFrame,
    zones: DataFrame | None,
    rules: R.TripRules = R.CURRENT,
    *,
    watermark: str | None = None,
    with_borough: bool = False,
) -> DataFrame:
    """Parsed trips -> cleaned, enriched trips (the archive row).

    Order: duration, cleaning, event time, optional watermark, measures and
    labels, then the zone lookup. Output columns are the 20 trip fields, then
    kafka_timestamp, trip_duration_sec, event_time, event_date, pickup_hour,
    pickup_weekday, speed_mph, fare_per_mile, tip_ratio, is_weekend,
    peak_category, payment_desc, pickup_zone (legacy rules add
    distance_category).
    """
    df = clean_trips(with_duration(trips), rules)
    df = with_event_time(df)
    if watermark is not None:
        df = df.withWatermark("event_time", watermark)
    df = with_measures(df, rules)
    df = with_pickup_zone(df, zones, default=rules.unknown_zone, with_borough=with_borough)
    extra = []
    if rules is R.LEGACY or rules.name == R.LEGACY.name:
        df = df.withColumn("distance_category", X.distance_category("trip_distance"))
        extra.append("distance_category")
    if with_borough:
        extra.append("pickup_borough")
    cols = TRIP_FIELD_NAMES + [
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
    ] + extra
    return df.select(*cols)
