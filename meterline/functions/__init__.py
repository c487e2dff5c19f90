"""Column expressions shared by batch and streaming jobs (all JVM built-ins)."""

from meterline.functions.trip import (
    distance_category,
    duration_seconds,
    fare_per_mile,
    floor_div,
    payment_label,
    peak_category,
    speed_mph,
    time_bucket,
    tip_ratio,
)
