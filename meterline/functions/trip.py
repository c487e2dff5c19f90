"""Per-trip derived measures and labels as Spark Column expressions.

Each function returns a Column built from built-in functions only, so the
whole enrichment stays inside whole-stage code generation and works the same
on batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterline import rules as R


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def duration_seconds(pickup: str | Column, dropoff: str | Column) -> Column:
    """Drop-off minus pickup in whole seconds, each cut to the second first."""
    return (F.unix_seconds(_col(dropoff)) - F.unix_seconds(_col(pickup))).cast("bigint")


def speed_mph(distance: str | Column, duration_sec: str | Column) -> Column:
    """Miles per hour; 0.0 when the duration is not positive."""
    d = _col(duration_sec)
    return F.when(d > 0, _col(distance) / (d / F.lit(3600.0))).otherwise(F.lit(0.0))


def fare_per_mile(fare: str | Column, distance: str | Column) -> Column:
    """Fare divided by distance; 0.0 when the distance is not positive."""
    dist = _col(distance)
    return F.when(dist > 0, _col(fare) / dist).otherwise(F.lit(0.0))


def tip_ratio(tip: str | Column, total: str | Column) -> Column:
    """Tip divided by the total; 0.0 when the total is not positive or null."""
    tot = _col(total)
    return F.when(tot > 0, _col(tip) / tot).otherwise(F.lit(0.0))


def peak_category(hour: str | Column, is_weekend: str | Column, rules: R.TripRules) -> Column:
    """Rush-hour label: PM or AM rush on non-weekend days, else off-peak."""
    h = _col(hour)
    weekday = ~_col(is_weekend)
    return (
        F.when(weekday & h.between(*rules.pm_rush), F.lit(R.PM_RUSH))
        .when(weekday & h.between(*rules.am_rush), F.lit(R.AM_RUSH))
        .otherwise(F.lit(R.OFF_PEAK))
    )


def payment_label(payment_type: str | Column) -> Column:
    """1 is a card payment, 2 cash, anything else (null too) other."""
    p = _col(payment_type)
    return (
        F.when(p == 1, F.lit(R.CREDIT_CARD))
        .when(p == 2, F.lit(R.CASH))
        .otherwise(F.lit(R.OTHER_PAYMENT))
    )


def distance_category(distance: str | Column) -> Column:
    """Distance band; exactly 10 miles is long."""
    d = _col(distance)
    return (
        F.when(d < 2, F.lit(R.SHORT_TRIP))
        .when(d < 10, F.lit(R.MEDIUM_TRIP))
        .otherwise(F.lit(R.LONG_TRIP))
    )


def time_bucket(time: str | Column, length: str, slide: str | None = None) -> Column:
    """Epoch-aligned tumbling (or sliding) window struct(start, end)."""
    if slide is None:
        return F.window(_col(time), length)
    return F.window(_col(time), length, slide)


def floor_div(value: Column, divisor: int) -> Column:
    """Integer floor division that is exact for negative values too."""
    d = F.lit(divisor).cast("bigint")
    return ((value - F.pmod(value, d)) / d).cast("bigint")
