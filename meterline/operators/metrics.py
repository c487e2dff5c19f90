"""Windowed metric families over enriched trips.

Each family groups by an epoch-aligned tumbling window of ``event_time``
plus its dimension. ``total_trips`` counts rows, ``total_revenue`` sums
``total_amount`` and every ``avg_*`` is the plain mean of per-trip values,
ignoring nulls. Spark splits each aggregation into a partial (map-side) and
a final step, so a hot zone is pre-aggregated in every task before the
shuffle. The functions accept streaming input unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.functions.trip import time_bucket

# Window length of each table-name suffix.
GRAINS = {"5m": "5 minutes", "15m": "15 minutes", "30m": "30 minutes", "1h": "1 hour", "1d": "1 day"}


# Trip columns that the families read; distance bands exist under the earlier job's rules only.
TRIP_COLUMNS = [
    "event_time",
    "pickup_zone",
    "peak_category",
    "payment_desc",
    "payment_type",
    "distance_category",
    "passenger_count",
    "trip_distance",
    "trip_duration_sec",
    "total_amount",
    "fare_per_mile",
    "speed_mph",
    "tip_ratio",
]


def measured_columns(trips: DataFrame) -> DataFrame:
    """Trips with only the columns that the families read, to store them for several tables."""
    return trips.select(*[c for c in trips.columns if c in TRIP_COLUMNS])


def _windowed(df: DataFrame, grain: str, *keys: str):
    return df.groupBy(time_bucket("event_time", grain).alias("window"), *keys)


def zone_performance(trips: DataFrame, grain: str = "30 minutes") -> DataFrame:
    """Per pickup zone: trips, revenue, mean fare per mile, speed and duration."""
    agg = _windowed(trips, grain, "pickup_zone").agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.sum("total_amount").alias("total_revenue"),
        F.avg("fare_per_mile").alias("avg_fare_per_mile"),
        F.avg("speed_mph").alias("avg_speed_mph"),
        F.avg("trip_duration_sec").alias("avg_duration_sec"),
    )
    return agg.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "pickup_zone",
        "total_trips",
        "total_revenue",
        "avg_fare_per_mile",
        "avg_speed_mph",
        "avg_duration_sec",
    )


def global_kpis(trips: DataFrame, grain: str = "30 minutes") -> DataFrame:
    """City-wide trips, revenue, mean speed and mean tip ratio (shard '1')."""
    agg = _windowed(trips, grain).agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.sum("total_amount").alias("total_revenue"),
        F.avg("speed_mph").alias("avg_speed_mph"),
        F.avg("tip_ratio").alias("avg_tip_ratio"),
    )
    return agg.select(
        F.lit("1").alias("shard_id"),
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "total_trips",
        "total_revenue",
        "avg_speed_mph",
        "avg_tip_ratio",
    )


def peak_analysis(trips: DataFrame, grain: str = "30 minutes") -> DataFrame:
    """Trips per rush-hour category."""
    agg = _windowed(trips, grain, "peak_category").agg(F.count(F.lit(1)).alias("total_trips"))
    return agg.select(F.col("window.start").alias("window_start"), "peak_category", "total_trips")


def payment_analysis(trips: DataFrame, grain: str = "30 minutes") -> DataFrame:
    """Trips and mean tip ratio per payment label (output as ``payment_type``)."""
    agg = _windowed(trips, grain, "payment_desc").agg(
        F.count(F.lit(1)).alias("total_trips"), F.avg("tip_ratio").alias("avg_tip_ratio")
    )
    return agg.select(
        F.col("window.start").alias("window_start"),
        F.col("payment_desc").alias("payment_type"),
        "total_trips",
        "avg_tip_ratio",
    )


def demand_dynamics(trips: DataFrame, grain: str = "1 hour") -> DataFrame:
    """Earlier job: per zone and rush-hour category, trips, revenue and means."""
    agg = _windowed(trips, grain, "pickup_zone", "peak_category").agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.sum("total_amount").alias("total_revenue"),
        F.avg("trip_distance").alias("avg_distance"),
        F.avg("fare_per_mile").alias("avg_fare_per_mile"),
        F.avg("tip_ratio").alias("avg_tip_ratio"),
    )
    return agg.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "pickup_zone",
        "peak_category",
        "total_trips",
        "total_revenue",
        "avg_distance",
        "avg_fare_per_mile",
        "avg_tip_ratio",
    )


def operational_efficiency(trips: DataFrame, grain: str = "30 minutes") -> DataFrame:
    """Earlier job: per zone, mean speed, duration and passengers."""
    agg = _windowed(trips, grain, "pickup_zone").agg(
        F.avg("speed_mph").alias("avg_speed"),
        F.avg("trip_duration_sec").alias("avg_duration_sec"),
        F.avg("passenger_count").alias("avg_occupancy"),
    )
    return agg.select(
        F.col("window.start").alias("window_start"),
        "pickup_zone",
        "avg_speed",
        "avg_duration_sec",
        "avg_occupancy",
    )


def rider_behavior(
    trips: DataFrame, grain: str = "1 hour", *, median: bool = False, accuracy: int = 10000
) -> DataFrame:
    """Earlier job: per numeric payment code and distance band, trips and mean
    tip ratio; ``median`` adds an approximate median tip ratio whose rank
    error is at most 1/``accuracy`` of the group size."""
    aggs = [F.count(F.lit(1)).alias("total_trips"), F.avg("tip_ratio").alias("avg_tip_ratio")]
    if median:
        aggs.append(F.percentile_approx("tip_ratio", 0.5, accuracy).alias("median_tip_ratio"))
    agg = _windowed(trips, grain, "payment_type", "distance_category").agg(*aggs)
    cols = [
        F.col("window.start").alias("window_start"),
        "payment_type",
        "distance_category",
        "total_trips",
        "avg_tip_ratio",
    ]
    if median:
        cols.append("median_tip_ratio")
    return agg.select(*cols)


@dataclass(frozen=True)
class Family:
    """A metric family: its aggregate, its dimension and its key columns."""

    name: str
    build: Callable[[DataFrame, str], DataFrame]
    dimension: str
    key: tuple[str, ...]


FAMILIES = {
    "zone_performance": Family("zone_performance", zone_performance, "pickup_zone", ("pickup_zone", "window_start")),
    "global_kpis": Family("global_kpis", global_kpis, "shard_id", ("shard_id", "window_start")),
    "peak_analysis": Family("peak_analysis", peak_analysis, "peak_category", ("peak_category", "window_start")),
    "payment_analysis": Family("payment_analysis", payment_analysis, "payment_type", ("payment_type", "window_start")),
    "demand_dynamics": Family(
        "demand_dynamics", demand_dynamics, "pickup_zone", ("window_start", "pickup_zone", "peak_category")
    ),
    "operational_efficiency": Family(
        "operational_efficiency", operational_efficiency, "pickup_zone", ("window_start", "pickup_zone")
    ),
    "rider_behavior": Family(
        "rider_behavior", rider_behavior, "payment_type", ("window_start", "payment_type", "distance_category")
    ),
}

# The fourteen keyed result tables of the live pipeline: family and grain.
RESULT_TABLES = {
    f"{family}_{suffix}": (family, GRAINS[suffix])
    for family, suffixes in (
        ("zone_performance", ("5m", "30m", "1h", "1d")),
        ("global_kpis", ("5m", "30m", "1h", "1d")),
        ("peak_analysis", ("15m", "30m", "1d")),
        ("payment_analysis", ("15m", "30m", "1d")),
    )
    for suffix in suffixes
}


def result_table(trips: DataFrame, table: str) -> DataFrame:
    """Compute result table ``table`` (e.g. ``zone_performance_30m``) from trips."""
    family, grain = RESULT_TABLES[table]
    return FAMILIES[family].build(trips, grain)


def table_key(table: str) -> tuple[str, ...]:
    """Key columns of a result table."""
    family = RESULT_TABLES[table][0] if table in RESULT_TABLES else table
    return FAMILIES[family].key
